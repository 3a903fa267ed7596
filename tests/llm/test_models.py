"""Quality verdicts and toxicity scores, with measures checked by hand and models on held-out labels."""

from __future__ import annotations

import re
from collections import Counter

from tests.conftest import data_dir
from yieldlens.llm import quality_rules, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measured(text: str) -> tuple:
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    seen = Counter(windows)
    covered = {k for i, w in enumerate(windows) if seen[w] > 1 for k in range(i, i + 5)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered)


def test_measures_of_odd_texts(table):
    texts = ["", None, " \x0b\x0c\r\n ", "a b c d e a b c d e", "x " * 40, "#a | b\n#a | b\n\n \n#a | b", "  é é 😀", "one two three four five"]
    found = {r.doc_id: r for r in quality_rules.judge(table(list(enumerate(texts)))).collect()}
    for i, text in enumerate(texts):
        r = found[i]
        expected = measured(text or "")
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (expected[0] < 10 or 100 * expected[4] > 20 * expected[0])
        assert not (r.base_failed and r.kept)


def test_verdicts_agree_with_labels(spark):
    docs, labels = (spark.read.parquet(f"{data_dir('sf0.01')}/{name}.parquet") for name in ("documents", "labels"))
    judged = quality_rules.judge(docs).where("not base_failed").join(labels, "doc_id").select("quality", "kept").collect()
    good = [r.kept for r in judged if r.quality == 1]
    bad = [r.kept for r in judged if r.quality == 0]
    assert sum(good) >= 0.98 * len(good) and sum(bad) <= 0.2 * len(bad)


def test_filter_keeps_whole_rows(table):
    clean = "This is a plain text with enough words to be judged by all of the rules."
    docs = table([(1, clean), (2, "short"), (None, clean), (3, None)])
    kept = quality_rules.keep_good(docs)
    assert kept.columns == docs.columns and sorted(str(r.doc_id) for r in kept.collect()) == ["1", "None"]
    assert quality_rules.judge(table([])).count() == 0


def test_scores_find_held_out_toxic_texts(spark):
    docs, labels = (spark.read.parquet(f"{data_dir('sf0.1')}/{name}.parquet") for name in ("documents", "labels"))
    scored = toxicity.score(docs, labels)
    assert scored.count() == docs.count()
    rows = scored.where("held_out").join(labels.where("toxic is not null"), "doc_id").select("toxic", "score", "predicted").collect()
    found = Counter((r.toxic, r.predicted) for r in rows)
    assert found[1, 1] >= 0.8 * (found[1, 0] + found[1, 1]) and found[0, 1] <= 0.02 * (found[0, 0] + found[0, 1])


def test_scores_without_labels_or_texts(spark, table):
    labels = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, toxic int")
    found = toxicity.score(table([(1, "some text"), (None, None), (2, "")]), labels).collect()
    assert len(found) == 3 and all(r.predicted == 0 and 0 <= r.score <= 1 for r in found)
    assert toxicity.score(table([]), labels).count() == 0
