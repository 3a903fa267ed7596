"""Exact deduplication through an extendible-hash index on shared files.

A text's key is the head of the SHA-256 of its normalised form. The directory
maps leading key bits to buckets. It starts with one bucket and doubles when an
overfull bucket already uses all of its bits, so buckets hold similar numbers of
texts at any corpus size. Every bucket has one owner task, which reads its key
range in order, chains texts whose keys collide, tells them apart by their
bytes, and writes the bucket to one file of the index folder.

Only texts whose digest occurs again travel to their owner with their bytes; no
other text can have a copy. Equal bytes are merged on the way, so a group of very
many copies reaches its owner as a few rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from yieldlens.operators.joins import broadcast_if_small
from yieldlens.session import materialize

#: Leading hexadecimal digits of a key that the directory can tell apart.
DIGITS = 4
#: Digests up to which a list of them is sent to every task, so that the texts stay where they are.
BROADCAST_DIGESTS = 500_000

ENTRY = "bucket int, text_sha256 string, text binary, keep_id long, group_size long"


def split_directory(cells: dict[int, int], capacity: int, bits: int = 4 * DIGITS) -> list[int]:
    """The bucket of each directory slot, from the number of texts per finest cell.

    The list has 2 to the global depth slots. A bucket with more than
    ``capacity`` texts is split by its next bit, and the directory doubles when
    that bucket's depth equals the global depth. A bucket of one finest cell
    stays as it is.
    """
    directory, depth = [0], 0
    local = {0: (0, 0)}  # bucket -> its depth and leading bits
    fill = {0: sum(cells.values())}
    waiting = [0]
    while waiting:
        bucket = waiting.pop()
        own, prefix = local[bucket]
        if fill[bucket] <= capacity or own == bits:
            continue
        if own == depth:
            directory = [b for b in directory for _ in range(2)]
            depth += 1
        new, shift = len(local), bits - own - 1
        upper = prefix * 2 + 1
        fill[new] = sum(cells.get(c, 0) for c in range(upper << shift, (upper + 1) << shift))
        fill[bucket] -= fill[new]
        local[bucket], local[new] = (own + 1, prefix * 2), (own + 1, upper)
        width = depth - own - 1
        for slot in range(upper << width, (upper + 1) << width):
            directory[slot] = new
        waiting += [bucket, new]
    return directory


def text_digest(text: Column) -> Column:
    """Hexadecimal SHA-256 of a text with A to Z in lower case; null counts as empty."""

    @F.arrow_udf("string")
    def digest(texts: pa.Array) -> pa.Array:
        # Of bytes, lower() changes A to Z only.
        return pa.array([hashlib.sha256(t.as_py().lower()).hexdigest() for t in texts], pa.string())

    # Spark would else hash each text again for a null check in front of a join.
    return digest.asNondeterministic()(F.coalesce(text, F.lit("")).cast("binary"))


def finest_cell(digest: Column) -> Column:
    """The leading bits of a digest that the directory can tell apart, as a number."""
    return F.conv(F.substring(digest, 1, DIGITS), 16, 10).cast("int")


def build_index(docs: DataFrame, hashed: DataFrame, directory: list[int], folder: str, key_digits: int = 16) -> DataFrame:
    """Write one entry per distinct text to ``folder`` and return the index.

    ``hashed`` has the ``doc_id`` and ``text_sha256`` of every row of ``docs``. An
    entry has the largest ``doc_id`` of its text and the number of rows.
    ``key_digits`` is the length of the key in hexadecimal digits.
    """

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Merge the entries of each key: rows arrive in the order of bucket and key."""
        key, chain = None, {}
        for batch in batches:
            done: list[tuple] = []
            for bucket, digest, text, keep_id, n in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if (bucket, digest[:key_digits]) != key:
                    done += links(key, chain)
                    key, chain = (bucket, digest[:key_digits]), {}
                entry = chain.setdefault((digest, text if text is None else text.lower()), [None, 0])
                entry[0] = max((x for x in (entry[0], keep_id) if x is not None), default=None)
                entry[1] += n
            yield entries(done)
        yield entries(links(key, chain))

    copied = materialize(hashed.groupBy("text_sha256").count().where("count > 1").select("text_sha256"))
    listed = broadcast_if_small(copied, BROADCAST_DIGESTS)
    texts = docs.select(F.col("doc_id").cast("long"), text_digest(F.col("text")).alias("text_sha256"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    several = texts.join(listed, "text_sha256", "left_semi").groupBy("text_sha256", "text").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    single = hashed.join(listed, "text_sha256", "left_anti").select("text_sha256", F.lit(None).cast("binary").alias("text"), F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))

    slots = docs.sparkSession.createDataFrame(list(enumerate(directory)), "slot int, bucket int")
    slot = F.shiftright(finest_cell(F.col("text_sha256")), 4 * DIGITS - (len(directory) - 1).bit_length())
    rows = single.union(several).withColumn("slot", slot).join(F.broadcast(slots), "slot").select("bucket", "text_sha256", "text", "keep_id", "group_size")
    owned = rows.repartition("bucket").sortWithinPartitions("bucket", "text_sha256").mapInArrow(own, ENTRY).drop("text")
    owned.write.parquet(folder)
    return docs.sparkSession.read.schema(owned.schema).parquet(folder)


def links(key: tuple[int, str] | None, chain: dict[tuple[str, bytes | None], list]) -> list[tuple]:
    """The entries of one key, which must differ in their digests if they differ in their bytes."""
    if len({digest for digest, _ in chain}) < len(chain):
        raise ValueError("two different texts have the same SHA-256")
    return [(key[0], digest, None, *entry) for (digest, _), entry in chain.items()]


def entries(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int32(), pa.string(), pa.binary(), pa.int64(), pa.int64())
    names = ("bucket", "text_sha256", "text", "keep_id", "group_size")
    return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(kinds)], names)


def exact_groups(docs: DataFrame, folder: str, bucket_rows: int = 20_000) -> DataFrame:
    """Each row's group of equal texts: ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal if they are the same after lower-casing A to Z; null counts
    as empty. The row with the largest ``doc_id`` stays, and any id is larger
    than null. Rows that repeat both id and text stay or go together. ``folder``
    must be new; it keeps the index.
    """
    hashed = materialize(docs.select(F.col("doc_id").cast("long"), text_digest(F.col("text")).alias("text_sha256")))
    cells = {r.cell: r.n for r in hashed.groupBy(finest_cell(F.col("text_sha256")).alias("cell")).agg(F.count("*").alias("n")).collect()}
    index = build_index(docs, hashed, split_directory(cells, bucket_rows), folder).select("text_sha256", "keep_id", "group_size")
    return hashed.join(index, "text_sha256").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def keep_one(docs: DataFrame, folder: str) -> DataFrame:
    """One whole row of ``docs`` for each distinct text: that with the largest ``doc_id``.

    Of rows that repeat both id and text, one stays as well.
    """
    keys = ["id", "no_id", "text_sha256"]
    of_id = [F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("id"), F.col("doc_id").isNull().alias("no_id")]
    fates = exact_groups(docs, folder).select(*of_id, "text_sha256", "kept").groupBy(*keys, "kept").count()
    # Most texts occur once: listing the others leaves nearly all rows where they are.
    others = materialize(fates.where("not kept or count > 1"))
    rows = docs.select(F.struct("*").alias("row"), *of_id, text_digest(F.col("text")).alias("text_sha256"))
    single = rows.join(broadcast_if_small(others.select(*keys), BROADCAST_DIGESTS), keys, "left_anti").select("row.*")
    repeated = others.where("kept").select(*keys)
    if repeated.isEmpty():
        return single
    numbered = rows.join(repeated, keys, "left_semi").withColumn("copy", F.row_number().over(Window.partitionBy(*keys).orderBy(*keys)))
    return single.union(numbered.where("copy = 1").select("row.*"))
