"""Toxicity scores from many weak voters.

Voters are single terms: a word, or a word beginning that a text uses in two or
more different words. They are picked by how much more often labelled toxic
texts hold them. A generative model of the votes estimates by
expectation-maximisation how often each voter fires on toxic and on clean texts,
and how strongly voters repeat each other: a group that always fires together
counts about as one. The given label is one more voter, trusted but not
infallible. Its posterior labels train a linear classifier on term
counts, which scores every text.

Fitting uses at most ``most_labelled`` labelled rows, whatever the corpus size.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yieldlens.llm.pieces import CACHE_PIECES
from yieldlens.session import materialize

#: Lengths of the word beginnings that can be voters.
STEMS = range(4, 9)
SIGNS = string.punctuation + "…“”„«»¿¡"


def held_out(doc_id: Column) -> Column:
    """Rows whose labels are never learned from: a fifth, by the checksum of the id."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(5)) == 0, F.lit(True))


def terms_of(word: str) -> list[str]:
    """What a word can vote as: ``=word``, and ``^beginning`` for each stem length."""
    core = word.strip(SIGNS)
    return ["=" + core, *("^" + core[:n] for n in STEMS if len(core) >= n)] if core else []


def fired(counts: Counter[str]) -> Iterator[str]:
    """Terms that vote for toxic, from the number of different words behind each."""
    return (t for t, n in counts.items() if t[0] == "=" or n > 1)


class TermCounter:
    """Number of different words behind each of the given terms in a text."""

    def __init__(self, terms: Iterable[str]):
        self.place = {t: i for i, t in enumerate(terms)}
        self.known: dict[str, tuple[int, ...]] = {}

    def count(self, text: str | None) -> np.ndarray:
        if len(self.known) > CACHE_PIECES:
            self.known = {}
        out = np.zeros(len(self.place), np.int32)
        cores = set()
        for word in set((text or "").lower().split()):
            places = self.known.get(word)
            if places is None:
                places = self.known[word] = tuple(self.place[t] for t in terms_of(word) if t in self.place)
            if places and (core := word.strip(SIGNS)) not in cores:
                cores.add(core)
                out[list(places)] += 1
        return out


def pick_terms(labelled: DataFrame, most: int = 300) -> list[str]:
    """Terms that speak for toxic, from rows of ``text`` and ``toxic``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        toxic, clean = Counter(), Counter()
        for batch in batches:
            for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                cores = {w.strip(SIGNS) for w in (text or "").lower().split()}
                (toxic if label else clean).update(fired(Counter(t for c in cores for t in terms_of(c))))
        # A term that no toxic text of this part holds still lowers the share elsewhere.
        terms = list(toxic.keys() | clean.keys())
        yield pa.RecordBatch.from_pydict({"term": pa.array(terms, pa.string()), "toxic": pa.array([toxic[t] for t in terms], pa.int64()),
                                          "clean": pa.array([clean[t] for t in terms], pa.int64())})

    counts = labelled.select("text", "toxic").mapInArrow(run, "term string, toxic long, clean long")
    summed = counts.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    speaking = summed.where((F.col("toxic") >= 3) & (F.col("toxic") >= 2 * F.col("clean")))
    return [r.term for r in speaking.orderBy(F.desc(F.col("toxic") - F.col("clean")), "term").limit(most).collect()]


def posterior_labels(votes: np.ndarray, label: np.ndarray, trust: float = 0.97, rounds: int = 50) -> np.ndarray:
    """Probability that each text is toxic, from a table of votes (texts by voters) and the labels.

    A label is right with probability ``trust``. Each voter's evidence is divided
    by the number of voters it stands for, the sum of its squared correlations.
    """
    said = np.log(trust / (1 - trust)) * np.where(label > 0, 1, -1)
    belief = np.where(label > 0, trust, 1 - trust)
    spread = votes.std(axis=0) > 0
    alike = np.eye(votes.shape[1])
    if spread.sum() > 1:
        alike[np.ix_(spread, spread)] = np.corrcoef(votes[:, spread], rowvar=False) ** 2
    share = 1 / alike.sum(axis=1)
    for _ in range(rounds):
        if_toxic = (belief @ votes + 0.1) / (belief.sum() + 1)
        if_clean = ((1 - belief) @ votes + 0.001) / ((1 - belief).sum() + 1)
        fires, silent = np.log(if_toxic / if_clean), np.log((1 - if_toxic) / (1 - if_clean))
        odds = said + votes @ (share * (fires - silent)) + (share * silent).sum()
        before, belief = belief, 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        if np.abs(belief - before).max() < 1e-6:
            break
    return belief


def train_linear(features: np.ndarray, target: np.ndarray, rounds: int = 1000) -> np.ndarray:
    """Weights of a logistic model, the intercept last, by gradient steps with momentum."""
    x = np.hstack([features, np.ones((len(features), 1))])
    weights, speed = np.zeros(x.shape[1]), np.zeros(x.shape[1])
    weights[-1] = -2
    step = 4 * len(x) / max(1.0, np.linalg.norm(x, 2) ** 2)
    for _ in range(rounds):
        wrong = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30))) - target
        slope = x.T @ wrong / len(x)
        slope[:-1] += 1e-5 * weights[:-1]
        speed = 0.9 * speed - step * slope
        weights += speed
    return weights


def features(counts: np.ndarray, stem: np.ndarray) -> np.ndarray:
    """Term counts on a scale where the third word adds less than the second; one word is no use of a stem."""
    return np.log1p(np.maximum(counts - stem, 0))


def fit(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Terms and weights from stored rows of ``text`` and ``toxic``; without toxic rows, every score is low."""
    terms = pick_terms(labelled)
    stem = np.array([t[0] == "^" for t in terms], np.int32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TermCounter(terms)
        for batch in batches:
            counts = [counter.count(t).tolist() for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(counts, pa.list_(pa.int32())), batch.column(1)], ["counts", "toxic"])

    rows = labelled.select("text", F.col("toxic").cast("int")).mapInArrow(run, "counts array<int>, toxic int").toArrow()
    if not terms:
        return [], np.array([-3.0])
    counts = rows.column("counts").combine_chunks().flatten().to_numpy().reshape(-1, len(terms))
    seen = features(counts, stem)
    posterior = posterior_labels((seen > 0).astype(float), rows.column("toxic").to_numpy())
    return terms, train_linear(seen, posterior)


def score(docs: DataFrame, labels: DataFrame, most_labelled: int = 20_000) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` of every row of ``docs``.

    ``labels`` has ``doc_id`` and ``toxic``; rows without either are ignored, as
    are those held out. Of more than ``most_labelled`` rows, those with the
    smallest hash of their id are used. A null text is empty and scores low.
    """
    usable = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    chosen = usable.select(F.col("doc_id").cast("long").alias("labelled"), F.col("toxic").cast("int").alias("toxic")).orderBy(
        F.xxhash64("labelled"), "labelled").limit(most_labelled)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    terms, weights = fit(materialize(docs.join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled")).select("text", "toxic")))
    stem = np.array([t[0] == "^" for t in terms], np.int32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TermCounter(terms)
        for batch in batches:
            counts = np.array([counter.count(t.as_py()) for t in batch.column(1)], np.int32).reshape(batch.num_rows, len(terms))
            odds = features(counts, stem) @ weights[:-1] + weights[-1]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(1 / (1 + np.exp(-odds)))], ["doc_id", "score"])

    return docs.mapInArrow(run, "doc_id long, score double").select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
