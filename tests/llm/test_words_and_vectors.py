"""License notices, spelling variants and vector clusters against brute force; all texts and vectors are made up."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from tests.conftest import data_dir
from yieldlens.llm import centroids, jobs
from yieldlens.llm.license_notices import find_notices
from yieldlens.llm.spelling_variants import group_variants, near_words, word_counts

PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}


def places(text: str | None) -> tuple[int, list[tuple[int, str]]]:
    """Number of words, and place and label of every phrase, by looking at each word in turn."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c < "\x7f" else c for c in text or ""))
    return len(words), [(i, label) for i in range(len(words)) for phrase, label in PHRASES.items()
                        if words[i : i + len(phrase.split())] == phrase.split()]


def test_exact_notices(table):
    texts = [None, "", " .,! ", "Under the MIT-License.", "CC BY-NC, cc by nc cc\nBY nc", "xcc by nc", "É cc by ncé", "ünder the mit license",
             "Apache License, Version 2.0" * 3, "word " * 200_000 + "under the mit license", "\x00\x7f{cc}[by]`nc`", "under the mit license"]
    found = {r.doc_id: r for r in find_notices(table([*enumerate(texts), (None, texts[3])])).collect()}
    assert len(found) == len(texts) + 1 and found[None].found == found[3].found
    for i, text in enumerate(texts):
        exact = [(x.first_word, x.label) for x in found[i].found if x.exact]
        assert (found[i].n_words, exact) == places(text)
    assert find_notices(table([])).count() == 0


@pytest.mark.parametrize("text, label, errors", [
    ("Released under the MIT Licence", "mit", 1),
    ("the Apachee License, Version 2.0", "apache-2", 1),
    ("GNU Genral Public Licence version 3", "gpl-3", 2),
    ("GNU General Public License version 2", "gpl-2", 0),
    ("Creative Commons Attribution Non-Commercial", "cc-by-nc", 1),
    ("the BSD license and the bit licence", None, 0),
    ("GNU General Public License version 4", None, 0),
])
def test_notices_with_errors(table, text, label, errors):
    found = [(x.label, x.errors) for x in find_notices(table([(1, f"Once. {text} and more.")])).first().found if not x.exact]
    assert found == ([(label, errors)] if label else [])


def test_license_job_agrees_with_a_plain_scan(spark):
    texts = {r.doc_id: r.text for r in jobs.documents(spark, data_dir("sf0.01")).collect()}
    for r in jobs.named_licenses(spark, data_dir("sf0.01")).collect():
        n_words, found = places(texts[r.doc_id])
        assert (r.n_words, r.n_base, r.base_labels) == (n_words, len(found), ",".join(sorted({label for _, label in found})))
        assert (r.first_word, r.last_word) == ((found[0][0], found[-1][0]) if found else (None, None))
        assert set(r.base_labels.split(",")) - {""} <= set(r.labels.split(",")) and (r.score > 0) == (r.labels != "")


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


@pytest.mark.parametrize("letters, sizes", [("ab", (4, 9)), ("abcé", (6, 8)), ("aaaaab", (6, 12))])
def test_near_words_are_all_found(spark, letters, sizes):
    draw = random.Random(1)
    words = {"".join(draw.choices(letters, k=draw.randint(*sizes))): draw.randint(1, 400) for _ in range(300)}
    found = {(r.word, r.near) for r in near_words(spark.createDataFrame(list(words.items()), "word string, n long")).collect()}
    assert found == {(a, b) for a in words for b in words if one_edit(a, b)}


def test_forms_and_roots(spark):
    counts = {"receive": 1000, "recieve": 4, "receiv": 100, "recei": 10, "received": 1000, "lonely": 7, "colour": 50, "color": 50}
    found = {r.word: tuple(r)[1:] for r in group_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()}
    assert found == {
        "receive": (None, "receive", 1000, 2, None), "received": (None, "received", 1000, 1, None),
        "receiv": ("receive", "receive", 100, 2, 1000), "recei": ("receiv", "receive", 10, 1, 100),
        "recieve": (None, "recieve", 4, 0, None), "lonely": (None, "lonely", 7, 0, None),
        "colour": (None, "colour", 50, 1, None), "color": (None, "color", 50, 1, None)}
    assert group_variants(spark.createDataFrame([], "word string, n long")).count() == 0


def test_words_are_counted_over_all_rows(table):
    text = "Straße ÉCOLES straße écoles-Écoles short x" + "\n" + "longer" * 30_000
    counts = {r.word: r.n for r in word_counts(table([(1, text), (1, text), (None, text), (2, None), (3, "")]), min_count=3).collect()}
    # Only A to Z are put in lower case.
    assert counts == {"straße": 6, "écoles": 3, "Écoles": 6, "longer" * 30_000: 3}


def clusters_by_numpy(rows: list, clusters: int, rounds: int) -> dict:
    ids, v = [i for i, _ in rows], np.floor(np.array([x for _, x in rows]) * 256).astype(int)
    order = sorted(range(len(ids)), key=lambda k: hashlib.sha256(f"2:{ids[k]}".encode()).hexdigest())
    at = v[order[:clusters]].copy()
    for left in range(rounds, -1, -1):
        distances = ((v[:, None] - at[None]) ** 2).sum(2)
        nearest = distances.argmin(1)
        for k in set(nearest) if left else ():
            at[k] = v[nearest == k].sum(0) // (nearest == k).sum()
    return {i: (int(k), int(d[k])) for i, k, d in zip(ids, nearest, distances)}


def test_clusters_equal_those_of_numpy(spark):
    draw = np.random.default_rng(3)
    # Coarse steps make ties and equal vectors.
    rows = [(i, [float(x) for x in draw.integers(-2, 3, 4) / 2]) for i in range(300)]
    odd = [(900, None), (901, [1.0]), (902, [1.0, None, 0.0, 0.0]), (903, [1.0, float("nan"), 0.0, 0.0]), (904, [float("-inf")] * 4), (905, [])]
    vectors = spark.createDataFrame([(i, x, 1) for i, x in rows + odd], "vec_id long, embedding array<double>, cluster int")
    clustered, final = centroids.cluster_vectors(vectors, clusters=7, rounds=3, size=4)
    found = centroids.with_inertia(clustered, final).collect()
    expected = clusters_by_numpy(rows, 7, 3)
    assert {r.vec_id: (r.cluster, r.distance) for r in found} == expected and len(found) == len(rows)
    assert {r.inertia for r in found} == {sum(d for _, d in expected.values())}
    assert all(r.cluster_inertia == sum(d for k, d in expected.values() if k == r.cluster) for r in found)
    assert all(r.centroid_sha256 == hashlib.sha256(",".join(map(str, final[r.cluster])).encode()).hexdigest() for r in found)


def test_few_and_no_vectors(spark):
    one = spark.createDataFrame([(5, [0.5, 0.25])] * 2, "vec_id long, embedding array<float>")
    assert [tuple(r) for r in centroids.cluster_vectors(one, size=2)[0].collect()] == [(5, 0, 0), (5, 0, 0)]
    assert centroids.with_inertia(*centroids.cluster_vectors(one, size=3)).count() == 0
