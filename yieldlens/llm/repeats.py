"""Removal of long byte strings that occur more than once in a corpus.

Every window of ``length`` bytes belongs to the bucket of its smallest k-gram
hash, so equal windows meet in one bucket wherever they stand. Neighbouring
windows mostly share that hash: a text is cut into stretches of windows of one
bucket. A stretch that occurs twice is repeated throughout. The others of a
bucket are searched with an enhanced suffix array: its intervals of common
prefix form a tree, a scan with a stack visits them bottom-up, and an interval
whose occurrences have different bytes in front is a maximal repeat, given out
with all of its occurrences.

A bucket with very many different stretches, as around a passage that much of
the corpus quotes, or with a very long one is not gathered. Its windows are counted by hash instead,
which spreads them over all tasks.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yieldlens.session import store_path

GRAM = 32
#: Bytes of text hashed at once, and bytes of stretches searched with one suffix array.
BLOCK_BYTES, SEARCH_BYTES = 2_000_000, 500_000
#: Texts that a worker puts together at once.
BLOCK_ROWS = 1000
#: Bytes of different stretches up to which a bucket is searched.
MOST_BYTES = 1_000_000
MIX = np.uint64(0x9E3779B97F4A7C15)


def window_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` bytes from each position on, built from hashes of 1, 2, 4 and so on bytes."""
    count, covered, size = len(data) - length + 1, 0, 1
    out = np.zeros(count, np.uint64)
    part = (data.astype(np.uint64) + np.uint64(1)) * MIX
    while covered < length:
        if length & size:
            out *= MIX
            out ^= out >> np.uint64(31)
            out += part[covered : covered + count]
            covered += size
        if covered < length:
            joined = part[:-size] * np.uint64(0xD6E8FEB86659FD93)
            joined ^= joined >> np.uint64(32)
            joined += part[size:]
            part, size = joined, 2 * size
    return out


def least_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of the ``width`` values from each position on."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def stretches(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """Stretches of windows of one bucket: text number, first byte, byte behind the last, bucket, looped.

    Only a looped stretch, which holds its bucket's k-gram more than once, can repeat a window itself.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    if len(data) < length:
        return tuple(np.empty(0, np.int64) for _ in range(5))
    grams = window_hashes(data, min(GRAM, length))
    width = length - min(GRAM, length) + 1
    bucket = least_in_windows(grams, width)
    ends = np.cumsum([len(t) for t in texts])
    starts = ends - [len(t) for t in texts]
    long = np.flatnonzero(ends - starts >= length)
    # Windows may not cross texts: each text has its own range of window starts.
    new = np.concatenate([[True], bucket[1:] != bucket[:-1]])
    new[starts[long]] = True
    behind = ends[long] - length + 1
    new[behind[behind < len(new)]] = True
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(bucket))
    text = np.searchsorted(ends, first, "right")
    inside = first + length <= ends[text]
    first, last, text = first[inside], last[inside], text[inside]
    own = bucket[first]
    looped = [np.count_nonzero(grams[a : b + width - 1] == k) > 1 for a, b, k in zip(first.tolist(), last.tolist(), own, strict=True)]
    return text, first - starts[text], last - 1 + length - starts[text], own.view(np.int64), np.array(looped, bool)


def string_ranks(symbols: np.ndarray, longest: int) -> list[np.ndarray]:
    """For k = 0, 1, ...: the rank of the 2^k symbols from each position on among all such strings.

    The last entry orders all suffixes. Each entry comes from two ranks of the
    one before, so no string is ever copied.
    """
    ranks = [np.unique(symbols, return_inverse=True)[1].astype(np.int32)]
    size = 1
    while size < longest and ranks[-1].max() < len(symbols) - 1:
        pair = ranks[-1].astype(np.int64) * (len(symbols) + 1)
        pair[:-size] += ranks[-1][size:] + 1
        ranks.append(np.unique(pair, return_inverse=True)[1].astype(np.int32))
        size *= 2
    return ranks


def common_prefixes(ranks: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Number of equal symbols from each position in ``a`` and its partner in ``b`` on."""
    shared = np.zeros(len(a), np.int64)
    for k in reversed(range(len(ranks))):
        # Past the end, positions count as the last one, a symbol that occurs once.
        at, other = (np.minimum(x + shared, len(ranks[k]) - 1) for x in (a, b))
        shared += (ranks[k][at] == ranks[k][other]).astype(np.int64) << k
    return shared


def repeated_windows(texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Text number and start of every window of ``length`` bytes that can begin a maximal repeat.

    These occur again, and not always behind the same byte.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    ends = np.cumsum([len(t) for t in texts])
    starts = ends - [len(t) for t in texts]
    where = np.concatenate([np.arange(a, b - length + 1) for a, b in zip(starts, ends, strict=True)])
    if not len(where):
        return where, where
    hashes = window_hashes(data, length)[where]
    order = np.argsort(hashes)
    where, hashes = where[order], hashes[order]
    # The byte in front; the start of a text differs from every byte and every other start.
    front = data[where - 1].astype(np.int64)
    at_start = np.isin(where, starts)
    front[at_start] = 256 + where[at_start]
    new = np.concatenate([[True], hashes[1:] != hashes[:-1]])
    heads = np.flatnonzero(new)
    diverse = np.minimum.reduceat(front, heads) != np.maximum.reduceat(front, heads)
    where = where[diverse[np.cumsum(new) - 1]]
    text = np.searchsorted(ends, where, "right")
    return text, where - starts[text]


def maximal_repeats(texts: list[bytes], length: int) -> tuple[np.ndarray, list[tuple[int, int, int]]]:
    """Maximal repeats of at least ``length`` bytes within ``texts``.

    Returns sorted suffixes as rows of text number and start and, for each repeat, its size
    and the range of suffixes that begin with it: all of its occurrences. Longer
    repeats come before those that their occurrences also begin with.
    """
    text, start = repeated_windows(texts, length)
    if not len(text):
        return np.empty((0, 2), np.int64), []
    used, text = np.unique(text, return_inverse=True)
    # Behind each text stands a symbol of its own, so that no common prefix reaches beyond it.
    symbols = np.concatenate([np.append(np.frombuffer(texts[t], np.uint8).astype(np.int32), 256 + i) for i, t in enumerate(used)])
    sizes = np.array([len(texts[t]) + 1 for t in used])
    ranks = string_ranks(symbols, int(sizes.max()))
    first = np.cumsum(sizes) - sizes
    where = first[text] + start
    order = np.argsort(ranks[-1][where])
    where, text, start = where[order], text[order], start[order]
    shared_with_next = np.append(common_prefixes(ranks, where[:-1], where[1:]), 0).tolist()
    in_front = symbols[where - 1].tolist()

    # Open intervals: common prefix, first suffix, and the symbol in front of all suffixes or None if they differ.
    found: list[tuple[int, int, int]] = []
    stack: list[tuple[int, int, int | None]] = []
    for i, (shared, symbol) in enumerate(zip(shared_with_next, in_front)):
        begin = i
        while stack and stack[-1][0] >= max(shared, length):
            size, begin, seen = stack.pop()
            symbol = seen if seen == symbol else None
            if size == shared:
                break
            if symbol is None:
                found.append((size, begin, i + 1))
        if shared >= length:
            stack.append((shared, begin, symbol))
    return np.column_stack([used[text], start]), found


def repeated_spans(texts: list[bytes], length: int) -> Iterator[tuple[int, int, int]]:
    """Text number, start and end of the stretches that occurrences of maximal repeats cover together."""
    suffixes, found = maximal_repeats(texts, length)
    # Intervals nest and longer repeats come first, so each suffix is taken once and then skipped.
    after = list(range(1, len(suffixes) + 1))
    sizes = np.zeros(len(suffixes), np.int64)
    for size, first, behind in found:
        i = first
        while i < behind:
            sizes[i] = sizes[i] or size
            following = after[i]
            after[i] = max(following, behind)
            i = following
    # Places on one line, with a gap behind each text.
    base = np.cumsum([0] + [len(t) + 1 for t in texts])
    begin = (base[suffixes[:, 0]] + suffixes[:, 1])[sizes > 0]
    order = np.argsort(begin)
    begin, end = begin[order], np.maximum.accumulate((begin + sizes[sizes > 0])[order])
    new = np.flatnonzero(np.append(True, begin[1:] > end[:-1])[: len(begin)])
    text = np.searchsorted(base, begin[new], "right") - 1
    behind = np.append(end[new[1:] - 1], end[-1:])
    yield from zip(text.tolist(), (begin[new] - base[text]).tolist(), (behind - base[text]).tolist())


KEY = ["doc_id", "version"]


def same_row(left: DataFrame, right: DataFrame) -> Column:
    return left.doc_id.eqNullSafe(right.doc_id) & (left.version == right.version)


def cut_stretches(texts: DataFrame, length: int) -> DataFrame:
    """The stretches of every text with their bucket and a hash of their bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            while at < batch.num_rows:
                block, held, first = [], 0, at
                while at < batch.num_rows and held < BLOCK_BYTES:
                    block.append(batch.column(2)[at].as_py())
                    held += len(block[-1])
                    at += 1
                text, start, end, bucket, looped = stretches(block, length)
                content = [xxhash.xxh3_64_intdigest(block[t][a:b]) for t, a, b in zip(text.tolist(), start.tolist(), end.tolist(), strict=True)]
                rows = pa.array(text + first)
                columns = [batch.column(0).take(rows), batch.column(1).take(rows), pa.array(start, pa.int32()), pa.array(end, pa.int32()),
                           pa.array(bucket), pa.array(looped, pa.bool_()), pa.array(np.array(content, np.uint64).view(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "version", "start", "end", "bucket", "looped", "content"])

    return texts.mapInArrow(run, "doc_id long, version long, start int, end int, bucket long, looped boolean, content long")


def search_buckets(strings: DataFrame, length: int) -> DataFrame:
    """Repeats between the different stretches of each bucket, as spans of their documents."""
    names = ["doc_id", "version", "start", "end"]

    def spans(rows: list[tuple]) -> pa.RecordBatch:
        found = [(*rows[t][1:3], rows[t][3] + a, rows[t][3] + b) for t, a, b in repeated_spans([r[4] for r in rows], length)]
        kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32())
        return pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], t) for k, t in enumerate(kinds)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if held >= SEARCH_BYTES and row[0] != rows[-1][0]:
                    yield spans(rows)
                    rows, held = [], 0
                rows.append(row)
                held += len(row[4])
        if rows:
            yield spans(rows)

    whole = strings.repartition("bucket").sortWithinPartitions("bucket")
    return whole.select("bucket", *KEY, "start", "bytes").mapInArrow(run, "doc_id long, version long, start int, end int")


def count_windows(strings: DataFrame, length: int) -> DataFrame:
    """Windows that occur again within crowded buckets, as spans of their documents.

    Each different window of a stretch is one row. What a stretch repeats itself,
    such as a long run of one character, leaves the task as joined spans.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, text in enumerate(batch.column(3)):
                hashes = window_hashes(np.frombuffer(text.as_py(), np.uint8), length)
                window, first, of, n = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
                again = np.flatnonzero(n[of] > 1)
                new = np.flatnonzero(np.diff(again, prepend=-length - 1) > length)
                begin, behind = again[new], again[np.append(new[1:], len(again)) - 1] + length if len(again) else again
                hashed = pa.array([*window.view(np.int64).tolist(), *[None] * len(begin)], pa.int64())
                at = batch.column(2)[i].as_py()
                start, end = (pa.array(np.concatenate(x) + at, pa.int32()) for x in ((first, begin), (first + length, behind)))
                rows = pa.array(np.full(len(start), i))
                columns = [batch.column(0).take(rows), batch.column(1).take(rows), start, end, hashed, pa.array(np.append(n, np.zeros(len(begin), np.int64)))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "version", "start", "end", "window", "n"])

    windows = strings.select(*KEY, "start", "bytes").mapInArrow(run, "doc_id long, version long, start int, end int, window long, n long")
    again = windows.where("window is not null").groupBy("window").agg(F.sum("n").alias("n")).where("n > 1").select("window")
    return windows.join(again, "window").select(*KEY, "start", "end").union(windows.where("window is null").select(*KEY, "start", "end"))


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder and read again; compressed columns take less disk than a checkpoint."""
    path = store_path(df.sparkSession, "repeats", uuid.uuid4().hex)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def remove_repeats(docs: DataFrame, length: int = 400, crowd: int = 5000) -> DataFrame:
    """What remains of every row: ``kept`` (bytes) and ``text`` (its whole characters), ``n_bytes``, ``n_removed`` and ``n_spans``.

    ``row`` has the other columns of ``docs``.

    Removed is each byte of a ``length``-byte string that also starts anywhere
    else, in the same text or another, on the texts as given; no occurrence
    stays. ``n_spans`` counts the runs of removed bytes. A null text is empty.
    Repeated rows are copies of each other. ``crowd`` is the number of different
    stretches from which a bucket is counted instead of searched; the result is
    the same.
    """
    text = F.coalesce("text", F.lit(""))
    texts_of = F.col("doc_id").cast("long"), F.xxhash64(text).alias("version"), text.cast("binary").alias("bytes")
    texts = docs.select(*texts_of)
    cut = stored(cut_stretches(texts, length))
    kinds = cut.groupBy("bucket", "content").agg(F.count("*").alias("n"), F.min(F.struct(*KEY, "start", "end")).alias("one"), F.max("looped").alias("looped"))
    kinds = stored(kinds)
    copied = cut.join(kinds.where("n > 1").select("bucket", "content"), ["bucket", "content"]).select(*KEY, "start", "end")

    size = F.sum((F.col("one.end") - F.col("one.start")).cast("long"))
    crowded = (F.count("*") > crowd) | (size > MOST_BYTES)
    shared = kinds.groupBy("bucket").agg(F.count("*").alias("kinds"), F.max("looped").alias("looped"), crowded.alias("crowded")).where("kinds > 1 or looped")
    wanted = kinds.join(shared.select("bucket", "crowded"), "bucket").select("one.*", "bucket", "crowded").groupBy(*KEY).agg(
        F.collect_list(F.struct("bucket", "crowded", "start", "end")).alias("parts"))
    part = F.col("part")
    strings = texts.join(wanted, same_row(texts, wanted)).select(texts.doc_id, texts.version, "bytes", F.explode("parts").alias("part")).select(
        *KEY, part["bucket"].alias("bucket"), part["crowded"].alias("crowded"), part["start"].alias("start"),
        F.substring(F.col("bytes"), part["start"] + 1, part["end"] - part["start"]).alias("bytes"))
    strings = stored(strings)
    spans = copied.union(search_buckets(strings.where("not crowded"), length)).union(count_windows(strings.where("crowded"), length))
    by_row = spans.groupBy(*KEY).agg(F.collect_set(F.struct("start", "end")).alias("spans"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(at, BLOCK_ROWS) for whole in batches for at in range(0, whole.num_rows, BLOCK_ROWS)):
            out = []
            for data, found in zip(batch.column(1), batch.column(2), strict=True):
                data, at, runs, kept = data.as_py(), 0, 0, []
                for a, b in sorted((s["start"], s["end"]) for s in found.as_py() or ()):
                    if a > at or not runs:
                        kept.append(data[at:a])
                        runs += 1
                    at = max(at, b)
                kept.append(data[at:])
                # Only a removed string can leave a part of a character, at its ends.
                text = "".join(part.decode(errors="ignore") for part in kept)
                left = b"".join(kept)
                out.append((len(data), len(data) - len(left), runs, left, text))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.string())
            columns = [pa.array([o[k] for o in out], t) for k, t in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["row", "n_bytes", "n_removed", "n_spans", "kept", "text"])

    others = F.struct(*[docs[c] for c in docs.columns if c != "text"]).alias("row")
    whole = docs.select(others, *texts_of)
    joined = whole.join(by_row, same_row(whole, by_row), "left").select("row", "bytes", "spans")
    kind = joined.schema["row"].dataType.simpleString()
    return joined.mapInArrow(run, f"row {kind}, n_bytes long, n_removed long, n_spans long, kept binary, text string")


def drop_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """The rows of ``docs`` with what remains of their texts; ``n_chars`` is brought up to date.

    A character that a removed string cuts apart goes as a whole. All rows stay,
    also those whose text becomes empty.
    """
    found = remove_repeats(docs, length).select("row.*", "text")
    if "n_chars" in docs.columns:
        found = found.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return found.select(*docs.columns)
