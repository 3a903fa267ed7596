"""Exact, near, line and repeated-string removal against brute force on small tables."""

from __future__ import annotations

import hashlib
import random
import tracemalloc
from collections import Counter, defaultdict

import pytest

import corpus_pipeline
from yieldlens.llm import exact_index, line_chunks, ngram_join, repeats

LONG = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen"
ODD = [(None, "Same text"), (1, "same TEXT"), (2, "same text"), (2, "same text"), (3, None), (4, ""), (5, "É"), (6, "é"), (7, LONG), (8, LONG + " end")]


@pytest.mark.parametrize("key_digits", [16, 1])
def test_equal_texts_share_a_group(table, tmp_path, key_digits, monkeypatch):
    build = exact_index.build_index
    monkeypatch.setattr(exact_index, "build_index", lambda *a: build(*a, key_digits=key_digits))
    found = exact_index.exact_groups(table(ODD), f"{tmp_path}/index", bucket_rows=2).collect()
    groups = defaultdict(list)
    for doc_id, text in ODD:
        groups[(text or "").encode().lower()].append(doc_id)
    expected = Counter()
    for text, ids in groups.items():
        stays = max((i for i in ids if i is not None), default=None)
        expected.update((i, stays, len(ids), i == stays, hashlib.sha256(text).hexdigest()) for i in ids)
    assert Counter(map(tuple, found)) == expected


def test_one_whole_row_stays_of_equal_texts(table, tmp_path):
    docs = table(ODD)
    kept = exact_index.keep_one(docs, f"{tmp_path}/index")
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 4, 5, 6, 7, 8]


def test_only_texts_with_a_copy_are_moved(table, tmp_path):
    chance = random.Random(5)
    texts = ["".join(chance.choices("abcdefgh", k=20_000)) for _ in range(50)]
    found = exact_index.exact_groups(table([*enumerate(texts), (100, texts[0].upper())]), f"{tmp_path}/index")
    assert sum(f.stat().st_size for f in (tmp_path / "index").iterdir()) < 50_000
    assert {r.doc_id: r.keep_id for r in found.collect()} == {**{i: i for i in range(1, 50)}, 0: 100, 100: 100}


def test_rows_stay_in_place_without_their_copies(table, tmp_path, capsys):
    kept = exact_index.keep_one(table([(1, "same text"), (2, "Same text"), (3, "other text")]), f"{tmp_path}/index")
    kept.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3]


def test_directory_splits_only_overfull_buckets():
    # Two bits of key: 30 texts begin with 1, of which 20 with 11.
    assert exact_index.split_directory({0: 3, 2: 10, 3: 20}, 20, bits=2) == [0, 0, 1, 2]
    assert exact_index.split_directory({}, 20) == [0]
    assert len(exact_index.split_directory({5: 1000}, 10, bits=4)) == 16


def random_texts(chance: random.Random, n: int) -> list[str]:
    words = [f"w{i}" for i in range(400)]
    bases = [chance.choices(words, k=60) for _ in range(8)]
    texts = []
    for _ in range(n):
        text = list(chance.choice(bases))
        for _ in range(chance.randint(0, 3)):
            text[chance.randrange(len(text))] = chance.choice(words)
        texts.append(" ".join(text))
    return texts


@pytest.mark.parametrize("tile", [256, 16])
def test_classes_and_links_are_those_of_all_pairs(table, tile, monkeypatch):
    monkeypatch.setattr(ngram_join, "TILE", tile)
    rows = [*enumerate(random_texts(random.Random(1), 150)), (500, ""), (501, None), (502, "two words"), (503, "Two  words")]
    found = {r.doc_id: r for r in ngram_join.near_duplicates(table(rows), recall=0.9999).collect()}

    def grams(text):
        words = (text or "").lower().split()
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets, least = {i: grams(t) for i, t in rows}, {i: i for i, _ in rows}
    changed = True
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            if least[a] != least[b]:
                least[a] = least[b] = min(least[a], least[b])
                changed = True
    assert {i: r.class_id for i, r in found.items()} == least
    assert found[502].n_links == 1 and found[500].n_links == 0
    copies, others = Counter(), defaultdict(set)
    for a, b in [*links, *((b, a) for a, b in links)]:
        if sets[a] == sets[b]:
            copies[a] += 1
        else:
            others[a].add(frozenset(sets[b]))
    assert {i: r.n_links for i, r in found.items()} == {i: copies[i] + len(others[i]) for i in found}


def test_all_links_of_a_dense_group_are_counted(table):
    words = [f"w{i}" for i in range(100)]
    rows = [(i, " ".join([*words, f"end{i}"])) for i in range(300)]
    assert {r.n_links for r in ngram_join.near_duplicates(table(rows)).collect()} == {299}


def test_texts_are_told_apart_without_their_ids(table):
    def text(name):
        return " ".join(f"{name}{i}" for i in range(60))

    rows = [(None, text("a")), (None, text("a") + " end"), (None, text("a") + " end"), (1, text("b")), (1, text("c")), (2, text("b") + " end"), (3, text("c") + " end")]
    found = Counter((r.doc_id, r.class_id, r.class_size, r.n_links) for r in ngram_join.near_duplicates(table(rows)).collect())
    assert found == Counter({(None, None, 3, 1): 1, (None, None, 3, 2): 2, (1, 1, 2, 1): 2, (2, 1, 2, 1): 1, (3, 1, 2, 1): 1})
    kept = {(r.doc_id, r.text) for r in ngram_join.keep_one_per_class(table(rows)).collect()}
    assert {r for r in kept if r[0]} == {(1, text("b")), (1, text("c"))}
    assert len({r for r in kept if r[0] is None}) == 1


def test_short_texts_keep_their_links(table):
    chance = random.Random(3)
    rows = []
    for i in range(400):
        words = [f"w{chance.randrange(10**9)}" for _ in range(9)]
        rows += [(2 * i, " ".join(words[:8])), (2 * i + 1, " ".join(words))]
    found = ngram_join.near_duplicates(table(rows)).where("n_links = 1 and class_size = 2").count()
    assert found >= 0.97 * len(rows)


def test_bands_reach_the_recall():
    bands, rows = ngram_join.choose_bands(0.8, 0.99)
    assert 1 - (1 - 0.8**rows) ** bands >= 0.99 and bands * rows <= 420


def test_repeated_lines_go_but_for_the_first_occurrence(table):
    chance = random.Random(2)
    lines = [f"line {i}" for i in range(300)]
    passage = "\n".join(f"shared {i}" for i in range(12))
    texts = ["\n".join([*chance.choices(lines, k=9), passage, *chance.choices(lines, k=9)]) for _ in range(20)]
    rows = [*enumerate(texts), (90, ""), (91, None), (92, "\n\n\n"), (93, "\n\n\n"), (94, "x\nx\nx\nx\nx"), (None, texts[0])]
    found = {r.doc_id: r for r in line_chunks.drop_repeated_chunks(table(rows)).collect()}
    first = {}
    for i, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        parts, gone = (text or "").split("\n"), set()
        for k, pair in enumerate(zip(parts, parts[1:], strict=False)):
            doc, place = first.setdefault(pair, (i, k))
            if any(pair) and (doc != i or k >= place + 2):
                gone |= {k, k + 1}
        assert found[i].text == "\n".join(line for k, line in enumerate(parts) if k not in gone)
        assert (found[i].n_lines, found[i].n_removed) == (len(parts), len(gone))
    assert sum(r.n_removed for r in found.values()) > 100


@pytest.mark.parametrize("size", [2, 3, 4, 5])
def test_short_passages_go_whole(table, size):
    passages = [[f"passage {p} line {k}" for k in range(size)] for p in range(30)]
    rows = [(2 * p + side, "\n".join([f"before {p} {side}", *passage, f"behind {p} {side}"])) for p, passage in enumerate(passages) for side in (0, 1)]
    found = {r.doc_id: r.text for r in line_chunks.drop_repeated_chunks(table(rows)).collect()}
    assert found == {i: text if i % 2 == 0 else f"before {i // 2} 1\nbehind {i // 2} 1" for i, text in rows}


def brute_force(texts: list[bytes], length: int) -> list[bytes]:
    seen = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    kept = []
    for t in texts:
        gone = {k for i in range(len(t) - length + 1) if seen[t[i : i + length]] > 1 for k in range(i, i + length)}
        kept.append(bytes(b for i, b in enumerate(t) if i not in gone))
    return kept


@pytest.mark.parametrize("crowd", [5000, 1])
def test_repeated_strings_are_removed_everywhere(table, crowd):
    chance = random.Random(4)
    bases = ["".join(chance.choices("abcdé \n", k=90)) for _ in range(5)]
    texts = ["".join(chance.choice(bases)[chance.randrange(30) : chance.randrange(50, 90)] for _ in range(chance.randint(0, 4))) for _ in range(60)]
    rows = [*enumerate(texts), (70, "xy" * 60), (71, None), (72, None), (None, texts[1])]
    found = repeats.remove_repeats(table(rows), length=40, crowd=crowd).collect()
    expected = brute_force([(t or "").encode() for _, t in rows], 40)
    assert Counter((r.row.doc_id, bytes(r.kept)) for r in found) == Counter(zip((i for i, _ in rows), expected, strict=True))


def test_maximal_repeats_list_all_occurrences():
    texts = [b"-abcdefgh+", b"*abcdefgh=", b"/abcdef?"]
    suffixes, found = repeats.maximal_repeats(texts, 4)
    groups = {size: sorted(map(tuple, suffixes[first:behind].tolist())) for size, first, behind in found}
    assert groups == {8: [(0, 1), (1, 1)], 6: [(0, 1), (1, 1), (2, 1)]}


def test_rows_keep_their_columns_without_repeats(table):
    docs = table([(1, "start " + "é" * 300), (2, "é" * 300 + " end"), (3, None), (4, "\ufffd stays")])
    kept = repeats.drop_repeats(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id: (r.text, r.n_chars) for r in kept.collect()} == {1: ("start ", 6), 2: (" end", 4), 3: ("", 0), 4: ("\ufffd stays", 7)}


def test_very_long_texts_with_repeats(table):
    run, other = "ab" * 2_000_000, "".join(random.Random(2).choices("abcdefgh", k=3_000_000))
    found = repeats.remove_repeats(table([(1, run + "!"), (2, f"start {run[:500]}"), (3, other), (4, other[5:700])])).collect()
    assert {r.row.doc_id: (r.text[:10], r.n_removed) for r in found} == {
        1: ("!", 4_000_000), 2: ("start ", 500), 3: (other[:5] + other[700:705], 695), 4: ("", 695)}


def test_long_runs_need_little_memory():
    # One character a million times, and a text that repeats its whole self.
    tracemalloc.start()
    assert list(repeats.repeated_spans([b"a" * 1_000_000, b"", b"b" * 10], 400)) == [(0, 0, 1_000_000)]
    assert tracemalloc.get_traced_memory()[1] < 500_000_000
    tracemalloc.stop()
    assert list(repeats.repeated_spans([b"xyz" + b"0123456789" * 50, b"0123456789" * 50], 400)) == [(0, 3, 503), (1, 0, 500)]


def test_pipeline_removes_a_passage_of_51_words(table):
    chance = random.Random(6)

    def words(n):
        return " ".join("".join(chance.choices("abcdefgh", k=k % 4 + 3)) for k in range(n))

    passage = words(51)
    assert len(passage) < 300
    docs = table([(i, f"{words(150)}\n{passage}\n{words(150)}") for i in range(2)])
    kept = corpus_pipeline.documents_without_repeats(docs.sparkSession, docs, "").collect()
    assert [r.n_chars for r in kept] == [len(r.text) for r in kept]
    assert not any(word in r.text.split() for r in kept for word in passage.split() if len(word) > 5)


@pytest.mark.parametrize("run", [ngram_join.near_duplicates, line_chunks.drop_repeated_chunks, repeats.remove_repeats])
def test_empty_tables(table, run):
    assert run(table([])).count() == 0


def test_exact_groups_of_an_empty_table(table, tmp_path):
    assert exact_index.exact_groups(table([]), f"{tmp_path}/index").count() == 0
