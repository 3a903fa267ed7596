"""Groups of words that differ by one letter, such as misspellings of a common word.

Words one edit apart share a pair of letters at nearly the same place. Of each
word only its three rarest pairs are listed (its prefix), and of these two that
do not overlap are its pivots: one edit leaves one of them whole. Of two near
words, the one whose prefix reaches less far in the order of rarity finds a
pivot of its own in the prefix of the other. So the words are joined on pair,
length and position, and only words that meet there are compared.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldlens.llm.pieces import text_blocks
from yieldlens.session import materialize

#: Words that a worker counts before it passes the counts on.
HELD_WORDS = 500_000
#: What one edit can do to the length of a word and to the place of a pair that it leaves whole.
SHIFTS = ((0, 0), (1, 0), (1, 1), (-1, 0), (-1, -1))


def word_counts(docs: DataFrame, min_letters: int = 6, min_count: int = 5) -> DataFrame:
    """``word`` and its number ``n`` of occurrences, of every word that is long and frequent enough.

    A word is a longest run of Latin letters, with A to Z in lower case. Null
    texts have none. Every row counts, repeated ones too.
    """
    letters = re.compile(f"[a-zÀ-ÿ]{{{min_letters},}}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def passed_on() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

        counts: Counter[str] = Counter()
        for batch in batches:
            for texts in text_blocks(s.as_py() for s in batch.column(0)):
                counts.update(letters.findall("\n".join(texts).encode().lower().decode()))
                if len(counts) > HELD_WORDS:
                    yield passed_on()
                    counts.clear()
        yield passed_on()

    return docs.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def pairs_of(word: str) -> list[str]:
    return [word[i : i + 2] for i in range(len(word) - 1)]


def rarest_pairs(word: str, frequency: dict[str, int]) -> tuple[list[int], list[int]]:
    """Places of the pairs in the prefix of a word, and of its two pivots.

    The prefix has all occurrences of the three rarest pairs. The pivots are the
    two places, at least two letters apart, with the lowest summed frequency:
    going from left to right, each place is joined with the best one that ends
    before it.
    """
    pairs = pairs_of(word)
    rank = [(frequency[p], p) for p in pairs]
    last = sorted(rank)[2]
    prefix = [i for i, r in enumerate(rank) if r <= last]
    cheapest = []  # for each place of the prefix, the rarest one up to there
    best = None
    for k, i in enumerate(prefix):
        left = next((cheapest[j] for j in range(k - 1, max(k - 3, -1), -1) if prefix[j] <= i - 2), None)
        if left is not None:
            pair = rank[left][0] + rank[i][0], left, i
            best = min(best or pair, pair)
        cheapest.append(min(i, cheapest[-1], key=rank.__getitem__) if cheapest else i)
    return prefix, list(best[1:])


def listed_pairs(words: DataFrame) -> DataFrame:
    """A row for every pair in the prefix of every word: ``pair``, its place ``at``, whether it is a ``pivot``, and the word."""
    every = words.select(F.explode(F.transform(F.sequence(F.lit(1), F.char_length("word") - 1), lambda i: F.substring("word", i, F.lit(2)))).alias("pair"))
    # Words consist of 90 letters, so there are at most 8,100 pairs.
    frequency = dict(every.groupBy("pair").count().collect())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for word, n in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                prefix, pivots = rarest_pairs(word, frequency)
                rows.extend((word[i : i + 2], i, i in pivots, len(word), word, n) for i in prefix)
            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows))), names) if rows else pa.RecordBatch.from_pylist([], SCHEMA)

    names = SCHEMA.names
    return words.select("word", "n").mapInArrow(run, "pair string, at long, pivot boolean, letters long, word string, n long")


SCHEMA = pa.schema([("pair", pa.string()), ("at", pa.int64()), ("pivot", pa.bool_()), ("letters", pa.int64()), ("word", pa.string()), ("n", pa.int64())])


def near_words(words: DataFrame) -> DataFrame:
    """Both directions of every two words that are one edit apart: ``word``, ``n``, ``near`` and ``near_n``.

    Words of fewer than four letters have no two separate pairs and are near to none.
    """
    listed = listed_pairs(words.where(F.char_length("word") > 3))
    reach = F.explode(F.array(*[F.struct((F.col("letters") + a).alias("letters"), (F.col("at") + b).alias("at")) for a, b in SHIFTS]))
    pivots = listed.where("pivot").select("pair", reach.alias("to"), "word", "n").select("pair", "to.*", "word", "n")
    others = listed.select("pair", "letters", "at", F.col("word").alias("near"), F.col("n").alias("near_n"))
    met = pivots.join(others, ["pair", "letters", "at"]).where(F.levenshtein("word", "near", 1) == 1)
    one_way = F.struct("word", "n", "near", "near_n")
    other_way = F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return met.select(F.explode(F.array(one_way, other_way)).alias("found")).select("found.*").distinct()


def roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last of the forms that lead on from it.

    ``forms`` has ``word`` and ``form``. Each round doubles the steps taken. As
    every form is several times as frequent as its word, chains are short.
    """
    reached = materialize(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = materialize(reached.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        if further.where("next is not null").isEmpty():
            return further.drop("next")
        reached = further.drop("next")


def group_variants(words: DataFrame, ratio: int = 5) -> DataFrame:
    """The form and root of every word, from a table of distinct ``word`` and ``n``.

    The form is the most frequent word one edit away (of equally frequent ones
    the first in code-point order) if it is at least ``ratio`` times as
    frequent; else null. The root is the last word that forms lead to, or the
    word itself. Also returned are ``n_near``, the number of words one edit
    away, and ``form_n``. Words consist of Latin letters. An empty table gives an
    empty one.
    """
    words = materialize(words.select("word", "n"))
    best = F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near").alias("form"), F.col("near_n").alias("form_n")))
    found = near_words(words).groupBy("word", "n").agg(F.count("*").alias("n_near"), best.alias("best"))
    near = materialize(found.select("word", "n_near", F.when(F.col("best.form_n") >= ratio * F.col("n"), F.col("best")).alias("best")))
    ends = roots(near.where("best is not null").select("word", "best.form"))
    return words.join(near, "word", "left").join(ends, "word", "left").select(
        "word", "best.form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), "best.form_n")
