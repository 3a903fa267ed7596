"""Near-duplicate classes by a MinHash-banded join on word n-grams.

Every text becomes its set of word n-grams; texts with equal sets are one node.
The MinHash signature of a node is cut into bands, and nodes that agree on a
band meet in a bucket. The number of rows per band and of bands follows from
the similarity and the recall asked for. Candidate pairs are verified on the
full n-gram sets.

Two passes keep dense groups from producing all of their pairs. First every
node of a bucket is compared with the bucket's first and last node. Then only pairs in
different classes are left to compare, so that no link between two classes is
lost, while a group of very many variants of one text costs a comparison each.
The links within the classes are counted afterwards, on the full sets.
Before a pair leaves its bucket, a few bits of every MinHash value are compared.
Two sets differ in about (1 - similarity) of the values, and pairs that differ in
three standard deviations more are not worth verifying.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yieldlens.llm.columns import words_of
from yieldlens.session import materialize

#: N-grams whose minima are taken at once, so that they stay in the processor's cache.
BLOCK = 1 << 15
#: Sets compared with as many others at once, and n-grams per step of that.
TILE, COLUMNS = 256, 2048
#: Bits kept of every MinHash value; different values look equal in one of 2^BITS cases.
BITS = 4
#: Blocks that a class is dealt into for the sake of speed, and n-grams from which it needs another one.
MOST_BLOCKS, HELD_GRAMS = 32, 4_000_000


def choose_bands(similarity: float, recall: float, most_hashes: int = 420) -> tuple[int, int]:
    """Bands and rows per band: as selective as ``most_hashes`` allow at the recall asked for.

    A pair of the given similarity agrees on a band of r rows with probability
    similarity^r, and on at least one of b bands with 1 - (1 - similarity^r)^b.
    """
    best = None
    for rows in range(1, most_hashes + 1):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows))
        if bands * rows > most_hashes:
            break
        best = bands, rows
    if best is None:
        raise ValueError("no number of bands reaches this recall")
    return best


def word_hashes(text: Column) -> Column:
    """Hashes of the words of a text in lower case."""
    return F.transform(words_of(F.lower(F.coalesce(text, F.lit("")))), lambda w: F.xxhash64(w))


def row_key(docs: DataFrame) -> Column:
    """A hash of id and text: tells texts with one id apart, and rows without an id."""
    return F.xxhash64(docs.doc_id.cast("long"), F.coalesce(docs.text, F.lit("")))


def ngram_sets(words: pa.ListArray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct n-gram hashes of each text, one after another, and where each text's begin and end.

    A text of fewer than ``n`` words has one n-gram of all of them; one without words has none.
    """
    ends = words.offsets.to_numpy().astype(np.int64)
    flat = words.values.to_numpy(zero_copy_only=False).view(np.uint64)
    found = []
    for a, b in zip(ends, ends[1:], strict=False):
        size = min(n, b - a)
        grams = np.full(b - a - size + 1 if size else 0, size, np.uint64)
        for k in range(size):
            grams = (grams ^ flat[a + k : b - size + k + 1]) * np.uint64(0x9E3779B97F4A7C15)
            grams ^= grams >> np.uint64(29)
        found.append(np.unique(grams))
    bounds = np.cumsum([0] + [len(x) for x in found])
    return (np.concatenate(found) if found else np.empty(0, np.uint64)), bounds


def sketch_words(hashes: int) -> int:
    """64-bit numbers that hold one bit of every MinHash value."""
    return -(-hashes // 64)


def band_hashes(grams: np.ndarray, bounds: np.ndarray, bands: int, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """One hash per text and band over its MinHash values, and ``BITS`` bits of each value; texts must not be empty.

    The first bits of all values stand together in whole 64-bit numbers, then the second ones, and so on.
    """
    chance = np.random.default_rng(7)
    factors = chance.integers(0, 1 << 31, bands * rows, np.uint32) * np.uint32(2) + np.uint32(1)
    masks = chance.integers(0, 1 << 32, bands * rows, np.uint32)
    short = (grams >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(bounds) - 1, bands), np.uint64)
    width = sketch_words(bands * rows) * 64
    bits = np.zeros((len(out), BITS * width), bool)
    at = 0
    while at < len(out):
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + BLOCK, "right")) - 1)
        part, starts = short[bounds[at] : bounds[to]], bounds[at:to] - bounds[at]
        for band in range(bands):
            mixed = np.full(to - at, band + 1, np.uint64)
            for k in range(band * rows, (band + 1) * rows):
                least = np.minimum.reduceat((part ^ masks[k]) * factors[k], starts)
                # The low bits of a product with an odd factor are those of the n-gram's hash, so the bits come from the top of another product.
                top = (least ^ least >> np.uint32(15)) * np.uint32(0x2C1B3C6D)
                for bit in range(BITS):
                    bits[at:to, bit * width + k] = top >> np.uint32(31 - bit) & np.uint32(1)
                mixed = (mixed ^ least) * np.uint64(0x9E3779B97F4A7C15)
                mixed ^= mixed >> np.uint64(29)
            out[at:to, band] = mixed
        at = to
    return out, np.packbits(bits, axis=1).view(np.int64)


def signatures(docs: DataFrame, n: int, bands: int, rows: int) -> DataFrame:
    """``doc_id``, ``key``, ``node`` (the hash of its n-gram set), ``size`` of that set, the hashes of its ``bands`` and a ``sketch`` of bits.

    Texts without words have a null node.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams, bounds = ngram_sets(batch.column(2), n)
            sizes = np.diff(bounds)
            some = sizes > 0
            hashes, sketch = band_hashes(grams, np.append(bounds[:-1][some], bounds[-1]), bands, rows)
            nodes = np.zeros(len(sizes), np.int64)
            for i in np.flatnonzero(some):
                digest = hashlib.blake2b(grams[bounds[i] : bounds[i + 1]].tobytes(), digest_size=8).digest()
                nodes[i] = int.from_bytes(digest, "little", signed=True)

            def lists(values: np.ndarray) -> pa.ListArray:
                ends = np.concatenate([[0], np.cumsum(some * values.shape[1])]).astype(np.int32)
                return pa.ListArray.from_arrays(ends, pa.array(values.reshape(-1).view(np.int64)))

            columns = [batch.column(0), batch.column(1), pa.array(nodes, mask=~some), pa.array(sizes.astype(np.int32)),
                       lists(hashes), lists(sketch)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "key", "node", "size", "bands", "sketch"])

    words = docs.select("doc_id", "key", word_hashes(F.col("text")))
    return words.mapInArrow(run, "doc_id long, key long, node long, size int, bands array<long>, sketch array<long>")


def full_sets(docs: DataFrame, n: int) -> DataFrame:
    """``node`` and its whole n-gram set, from rows of ``node`` and ``text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams, bounds = ngram_sets(batch.column(1), n)
            sets = pa.ListArray.from_arrays(bounds.astype(np.int32), pa.array(grams.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column(0), sets], ["node", "grams"])

    return docs.select("node", word_hashes(F.col("text"))).mapInArrow(run, "node long, grams array<long>")


def verified(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs (``a``, ``b``) whose n-gram sets reach the similarity."""
    left, right = (sets.select(F.col("node").alias(x), F.col("grams").alias(f"of_{x}")) for x in ("a", "b"))
    common = F.size(F.array_intersect("of_a", "of_b"))
    both = pairs.join(left, "a").join(right, "b")
    return both.where(common >= similarity * (F.size("of_a") + F.size("of_b") - common)).select("a", "b")


def classes(links: DataFrame) -> DataFrame:
    """``node`` and ``class`` (its smallest node) of every linked node.

    Labels move along the links and then jump to the label of their label, so
    that long chains take few steps. Each step is stored.
    """
    edges = materialize(links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = materialize(edges.groupBy(F.col("a").alias("node")).agg(F.least("a", F.min("b")).alias("class")))
    while True:
        near = edges.join(labels, edges.b == labels.node).groupBy("a").agg(F.min("class").alias("near"))
        moved = labels.join(near, labels.node == near.a).select("node", F.col("class").alias("was"), F.least("class", "near").alias("mid"))
        target = labels.select(F.col("node").alias("mid"), F.col("class").alias("jump"))
        step = materialize(moved.join(target, "mid").select("node", "was", F.least("mid", "jump").alias("class")))
        labels = step.select("node", "class")
        if step.where(F.col("was") != F.col("class")).isEmpty():
            return labels


def similar_texts(docs: DataFrame, n: int, similarity: float, recall: float) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The signatures of all rows, the n-gram sets of nodes that met another, and the ``class`` of every linked node."""
    bands, rows = choose_bands(similarity, recall)
    docs = docs.select(F.col("doc_id").cast("long"), row_key(docs).alias("key"), "text")
    signed = materialize(signatures(docs, n, bands, rows))
    nodes = signed.where("node is not null").groupBy("node").agg(*[F.first(c).alias(c) for c in ("size", "sketch", "bands")])
    dealt = nodes.select("node", F.explode("bands").alias("bucket"))
    shared = dealt.groupBy("bucket").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first != last")
    meeting = materialize(dealt.join(shared, "bucket"))
    # Only nodes that meet another need their size and bits.
    known = materialize(nodes.select("node", F.struct("node", "size", "sketch").alias("it")).join(meeting.select("node").distinct(), "node"))

    def described(rows: DataFrame, column: str, name: str) -> DataFrame:
        return rows.join(known.select(F.col("node").alias(column), F.col("it").alias(name)), column)

    hashes, width = bands * rows, sketch_words(bands * rows)
    share = (1 - similarity) * (1 - 0.5**BITS)
    most_differ = hashes * share + 3 * math.sqrt(hashes * share * (1 - share))

    def worth_verifying(x: Column, y: Column) -> Column:
        def unequal(k: int) -> Column:
            return reduce(Column.bitwiseOR, (x["sketch"][bit * width + k].bitwiseXOR(y["sketch"][bit * width + k]) for bit in range(BITS)))

        differ = sum((F.bit_count(unequal(k)) for k in range(width)), F.lit(0))
        return (F.least(x["size"], y["size"]) >= similarity * F.greatest(x["size"], y["size"])) & (differ <= most_differ)

    def with_end(end: str) -> DataFrame:
        met = meeting.where(F.col("node") != F.col(end)).select(F.least("node", end).alias("a"), F.greatest("node", end).alias("b"))
        both = described(described(met.distinct(), "a", "of_a"), "b", "of_b")
        return both.where(worth_verifying(F.col("of_a"), F.col("of_b"))).select("a", "b")

    pairs = with_end("first").union(with_end("last")).distinct()

    one_each = signed.join(known.select("node"), "node").groupBy("node").agg(F.min("key").alias("key"))
    texts = docs.join(one_each, "key").dropDuplicates(["key"]).select("node", "text")
    sets = materialize(full_sets(texts, n))
    links = materialize(verified(pairs, sets, similarity))

    found = classes(links)
    placed = meeting.join(found, "node", "left").withColumn("class", F.coalesce("class", "node"))
    main = placed.where("node = first").select("bucket", F.col("class").alias("main"))
    # Every node has met the first and the last one of its bucket. Most buckets hold one class and end here.
    mixed = placed.join(main, "bucket").groupBy("bucket").agg(F.max(F.col("class") != F.col("main")).alias("mixed")).where("mixed").select("bucket")
    placed = placed.join(main, "bucket").join(mixed, "bucket").where("node != first and node != last")
    placed = described(placed, "node", "it").select("bucket", "it", "class", "main")
    # A pair of two outsiders meets twice in a bucket, and once is enough.
    outside = placed.where("class != main").select("bucket", F.col("it").alias("other"), F.col("class").alias("of_other"))
    rest = placed.join(outside, "bucket").where(
        (F.col("class") != F.col("of_other")) & ((F.col("class") == F.col("main")) | (F.col("it.node") < F.col("other.node"))) & worth_verifying(F.col("it"), F.col("other")))
    ends = F.col("it.node"), F.col("other.node")
    across = rest.select(F.least(*ends).alias("a"), F.greatest(*ends).alias("b")).distinct()
    links = materialize(links.union(verified(across, sets, similarity)))

    return signed, sets, materialize(classes(links))


def dense(grams: np.ndarray, owner: np.ndarray, first: int, behind: int, n: int) -> np.ndarray:
    """One row per text and one column per n-gram from ``first`` on, with 1 where the text has it; ``grams`` are sorted numbers."""
    a, b = np.searchsorted(grams, [first, behind])
    out = np.zeros((n, behind - first), np.float32)
    out[owner[a:b], grams[a:b] - first] = 1
    return out


def similar_pairs(left: list[np.ndarray], right: list[np.ndarray], similarity: float) -> np.ndarray:
    """For each set of ``left`` and each of ``right``, whether they reach the similarity."""
    sizes = np.array([len(x) for x in (*left, *right)])
    flat, owner = np.concatenate([*left, *right]), np.repeat(np.arange(len(sizes)), sizes)
    order = np.argsort(flat)
    flat, owner = flat[order], owner[order]
    again = flat[1:] == flat[:-1]
    # An n-gram of a single set is in no intersection.
    shared = np.append(again, False) | np.insert(again, 0, False)
    flat, owner = flat[shared], owner[shared]
    grams = np.cumsum(np.insert(flat[1:] != flat[:-1], 0, False)) if len(flat) else np.empty(0, np.int64)
    common = np.zeros((len(left), len(right)))
    for first in range(0, int(grams[-1]) + 1 if len(grams) else 0, COLUMNS):
        part = dense(grams, owner, first, min(first + COLUMNS, int(grams[-1]) + 1), len(sizes))
        common += part[: len(left)] @ part[len(left) :].T
    return common >= similarity * (sizes[: len(left), None] + sizes[None, len(left) :] - common)


def count_links(found: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """``node`` and ``links``: how many other nodes of its class reach the similarity.

    All similar nodes are in one class, so every pair within a class is compared on
    the full sets. Large classes are dealt into blocks, and each task compares two
    blocks and gives out one sum per node.
    """
    sized = found.join(sets, "node")
    per_class = sized.groupBy("class").agg(F.count("*").alias("members"), F.sum(F.size("grams")).alias("held"))
    # More blocks spread the work but copy each set more often; beyond MOST_BLOCKS only memory asks for them.
    blocks = F.greatest(F.least(F.ceil(F.col("members") / TILE), F.lit(MOST_BLOCKS)), F.ceil(F.col("held") / HELD_GRAMS))
    # The two nodes of a class of two are linked.
    pairs = found.join(per_class.where("members = 2"), "class").select("node", F.lit(1).cast("long").alias("links"))
    dealt = sized.join(per_class.where("members > 2").select("class", blocks.alias("blocks")), "class").withColumn("own", F.expr("pmod(node, blocks)"))
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    key = ["class", "low", "high"]
    met = met.select("class", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "node", "grams")

    def links_of(group: tuple, rows: list[tuple]) -> pa.RecordBatch:
        _, low, high = group
        sides = [[r for r in rows if r[0] == side] for side in (low, high)]
        counts = [np.zeros(len(side), np.int64) for side in sides]
        for i in range(0, len(sides[0]), TILE):
            for j in range(0, len(sides[1]), TILE):
                similar = similar_pairs(*([r[2] for r in side[k : k + TILE]] for side, k in zip(sides, (i, j), strict=True)), similarity)
                counts[0][i : i + TILE] += similar.sum(1)
                counts[1][j : j + TILE] += similar.sum(0)
        if low == high:
            # Both sides are the same nodes, and each has met itself.
            sides, counts = sides[:1], [counts[0] - 1]
        return pa.RecordBatch.from_arrays([pa.array([r[1] for side in sides for r in side], pa.int64()), pa.array(np.concatenate(counts))], ["node", "links"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, rows = None, []
        for batch in batches:
            *keys, own, node = (batch.column(k).to_pylist() for k in range(5))
            grams = batch.column(5)
            ends, flat = grams.offsets.to_numpy(), grams.values.to_numpy()
            for i, at in enumerate(zip(*keys, strict=True)):
                if at != group and rows:
                    yield links_of(group, rows)
                    rows = []
                group = at
                rows.append((own[i], node[i], flat[ends[i] : ends[i + 1]]))
        if rows:
            yield links_of(group, rows)

    counted = met.repartition(*key).sortWithinPartitions(*key).mapInArrow(run, "node long, links long")
    return counted.union(pairs).groupBy("node").agg(F.sum("links").alias("links"))


def class_members(signed: DataFrame, found: DataFrame) -> DataFrame:
    """Every ``node`` with its ``copies`` and, of its class, the ``class_size`` and the row that comes ``first``."""
    # Rows without an id come last.
    row = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "key")
    per_node = signed.where("node is not null").groupBy("node").agg(F.count("*").alias("copies"), F.min(row).alias("least"))
    placed = per_node.join(found, "node", "left").withColumn("class", F.coalesce("class", "node"))
    per_class = placed.groupBy("class").agg(F.min("least").alias("first"), F.sum("copies").alias("class_size"))
    return placed.join(per_class, "class").select("node", "copies", "class_size", "first")


def near_duplicates(docs: DataFrame, n: int = 5, similarity: float = 0.8, recall: float = 0.99) -> DataFrame:
    """``doc_id``, ``class_id``, ``class_size`` and ``n_links`` of every row.

    A class holds the texts that similar pairs connect, and ``class_id`` is its
    smallest ``doc_id``. ``n_links`` counts the row's copies with an equal n-gram
    set and all other sets of its class that reach the similarity. Texts without
    words are alone.
    ``recall`` is the chance that a pair just at ``similarity`` shares a bucket; of
    such pairs the bits lose one or two in a thousand. Closer pairs are found more surely.
    """
    signed, sets, found = similar_texts(docs, n, similarity, recall)
    linked = class_members(signed, found).join(count_links(found, sets, similarity), "node", "left").select(
        "node", F.col("first.doc_id").alias("class_id"), "class_size", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    return signed.select("doc_id", "node").join(linked, "node", "left").select(
        "doc_id",
        F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def keep_one_per_class(docs: DataFrame, n: int = 5, similarity: float = 0.8, recall: float = 0.99) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: of each class, the row with the smallest ``doc_id`` stays.

    Rows that repeat both id and text are treated alike.
    """
    signed, _, found = similar_texts(docs, n, similarity, recall)
    extra = signed.join(class_members(signed, found), "node").where(F.col("key") != F.col("first.key")).select(F.col("key").alias("extra")).distinct()
    return docs.join(extra, row_key(docs) == extra.extra, "left_anti")
