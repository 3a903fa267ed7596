"""Removal of passages of several lines that recur across documents.

Every two consecutive lines of a document are a chunk, and chunks overlap. So a
recurring passage consists of the same chunks wherever it stands and whatever
lines surround it, and none of its lines is missed at its ends. Chunks that
occur again are removed, except for the first occurrence. Of each line one
occurrence stays, because all chunks around the first one are new. Chunks are
compared by SHA-256 digest, so that texts are not moved for it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yieldlens.llm.columns import let


def lines_of(text: Column) -> Column:
    return F.split(text, "\n")


def chunk_digests(text: Column, n_lines: int) -> Column:
    """For each line of a text, the digest of the ``n_lines`` lines from it on; null if fewer are left or all are blank."""

    def digests(lines: Column) -> Column:
        def digest(chunk: Column) -> Column:
            return F.when(F.trim(chunk, F.lit(" \t\r\n")) != "", F.unhex(F.sha2(chunk, 256)))

        def at(line: Column, i: Column) -> Column:
            return F.when(i + n_lines <= F.size(lines), let(F.array_join(F.slice(lines, i + 1, n_lines), "\n"), digest))

        return F.transform(lines, at)

    return let(lines_of(text), digests)


def without_chunks(lines: Column, places: Column, n_lines: int) -> Column:
    """The lines outside the chunks of ``n_lines`` lines that begin at ``places``."""

    def between(ends: Column) -> Column:
        def gap(end: Column, i: Column) -> Column:
            start = F.coalesce(F.get(ends, i - 1) + n_lines, F.lit(0))
            return F.slice(lines, start + 1, F.greatest(end - start, F.lit(0)))

        return F.flatten(F.transform(ends, gap))

    return let(F.concat(F.array_sort(places), F.array(F.size(lines))), between)


def drop_repeated_chunks(docs: DataFrame, min_lines: int = 2) -> DataFrame:
    """``doc_id``, ``text`` without repeated passages, ``n_lines`` and ``n_removed`` lines of every row.

    Removed is every passage of at least ``min_lines`` lines that occurs before,
    by ``doc_id`` and place. Passages of blank lines only are never removed, and a
    chunk that overlaps its own first occurrence stays. Null texts come back
    empty. Rows that repeat both id and text are treated alike.
    """
    text = F.coalesce("text", F.lit(""))
    keyed = docs.select(F.col("doc_id").cast("long"), F.xxhash64(text).alias("version"), text.alias("text"))
    placed = keyed.select("doc_id", "version", F.posexplode(chunk_digests(F.col("text"), min_lines)).alias("place", "chunk")).where("chunk is not null")
    first = placed.groupBy("chunk").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "version", "place")).alias("first")).where("n > 1").drop("n")
    same_text = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("version") == F.col("first.version"))
    removed = placed.join(first, "chunk").where(~same_text | (F.col("place") >= F.col("first.place") + min_lines))
    by_row = removed.groupBy("doc_id", "version").agg(F.collect_set("place").alias("places")).select(
        F.col("doc_id").alias("id"), F.col("version").alias("of"), "places"
    )

    joined = keyed.join(by_row, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("version") == F.col("of")), "left")
    places = F.coalesce("places", F.array().cast("array<int>"))
    parts = let(lines_of(F.col("text")), lambda lines: F.struct(F.size(lines).alias("n"), without_chunks(lines, places, min_lines).alias("kept")))
    found = joined.select("doc_id", let(parts, lambda p: F.struct(
        F.array_join(p["kept"], "\n").alias("text"), p["n"].cast("long").alias("n_lines"), (p["n"] - F.size(p["kept"])).cast("long").alias("n_removed"))).alias("it"))
    return found.select("doc_id", "it.*")
