"""Packing tokenised documents into as few training sequences as possible.

Only the lengths matter for who fits with whom, and there are no more distinct
lengths than a sequence has tokens. The packing is therefore decided on a table
of counts per length: for each length, from the longest down, an index of sums
gives one, two or three available lengths that fill its sequence exactly, and as
many such combinations are taken at once as their counts allow. What finds no
exact partner is packed best-fit, with the short pieces that were held back. The pieces then take their places by their rank among all
pieces of their length, which a salted window computes without a hot group.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from yieldlens.llm.pieces import library_encoder, text_blocks
from yieldlens.session import materialize

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary"


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = 1024, end_id: int = 2, with_ids: bool = True) -> DataFrame:
    """Pieces of at most ``capacity`` tokens of every document, each document ended by ``end_id``.

    A longer document is cut so that only its first piece may be short. A null
    text is empty and still has its end token. ``ids`` holds unsigned 32-bit
    little-endian integers, or null where only lengths and checksums are wanted.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = library_encoder(tokenizer_path), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            doc_ids = iter(batch.column(0).to_pylist())
            for texts in text_blocks(s.as_py() for s in batch.column(1)):
                rows = []
                for ids in encoder.encode(texts):
                    ids, doc_id = ids + end, next(doc_ids)
                    total = len(ids) // 4
                    cuts = [0, *range((total - 1) % capacity + 1, total + 1, capacity)]
                    for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
                        part = ids[4 * a : 4 * b]
                        rows.append((doc_id, k, a, b - a, zlib.crc32(part), part if with_ids else None))
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
                columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PIECE_SCHEMA)


class Fillings:
    """Available lengths, alone and in twos and threes, by what they sum up to.

    ``left`` has the number of pieces of each length and only shrinks, so a
    length that cannot lead a triple of some sum any more is not tried again.
    """

    def __init__(self, left: np.ndarray):
        self.left = left
        self.lengths = np.flatnonzero(left)
        longer, shorter = (self.lengths[::-1][i] for i in np.triu_indices(len(self.lengths)))
        order = np.argsort(longer + shorter, kind="stable")
        self.longer, self.shorter = longer[order], shorter[order]
        self.starts = np.searchsorted(self.longer + self.shorter, np.arange(len(left) + 1))
        self.leads: dict[int, list[int]] = {}

    def pair(self, total: int) -> tuple[int, ...]:
        at = slice(self.starts[total], self.starts[total + 1])
        a, b = self.longer[at], self.shorter[at]
        fits = np.flatnonzero((self.left[a] > 0) & (self.left[b] > (a == b)))
        return (int(a[fits[0]]), int(b[fits[0]])) if len(fits) else ()

    def find(self, gap: int) -> tuple[int, ...]:
        """One, two or three available lengths that sum to ``gap``, as long as possible; empty if none do."""
        if self.left[gap]:
            return (gap,)
        if found := self.pair(gap):
            return found
        leads = self.leads.setdefault(gap, [a for a in self.lengths.tolist() if 3 * a >= gap > a + 1])
        while leads:
            a = leads[-1]
            if self.left[a]:
                self.left[a] -= 1
                found = self.pair(gap - a)
                self.left[a] += 1
                if found:
                    return (a, *found)
            leads.pop()
        return ()


Plan = list[tuple[tuple[int, ...], int]]


def fill_exactly(counts: dict[int, int], capacity: int, least: int) -> tuple[Plan, dict[int, int]]:
    """Combinations of lengths from ``least`` on that fill sequences exactly, and the counts of what is left over."""
    left = np.zeros(capacity + 1, np.int64)
    rest = {length: n for length, n in counts.items() if length < least}
    for length, n in counts.items():
        left[length] = n if length >= least else 0
    fillings = Fillings(left)
    plan: Plan = []
    for length in range(capacity, least - 1, -1):
        while left[length]:
            left[length] -= 1
            filling = fillings.find(capacity - length) if length < capacity else ()
            left[length] += 1
            if not filling and length < capacity:
                rest[length] = int(left[length])
                left[length] = 0
                break
            group = (length, *filling)
            times = min(int(left[x]) // group.count(x) for x in set(group))
            for x in group:
                left[x] -= times
            plan.append((group, times))
    return plan, rest


def fit_best(counts: dict[int, int], capacity: int) -> Plan:
    """Best fit, longest first: each piece goes where it leaves the least room."""
    # Open sequences are kept by the room they have left.
    room: dict[int, Plan] = defaultdict(list)
    for length, n in sorted(counts.items(), reverse=True):
        while n:
            best = min((r for r, held in room.items() if r >= length and held), default=None)
            if best is None:
                # As many as fit side by side share a new sequence.
                each = min(capacity // length, n)
                group, times = (length,) * each, n // each
                room[capacity - length * each].append((group, times))
                n -= each * times
                continue
            group, times = room[best].pop()
            if times > n:
                room[best].append((group, times - n))
                times = n
            room[best - length].append(((*group, length), times))
            n -= times
    return [x for held in room.values() for x in held]


def plan_packing(counts: dict[int, int], capacity: int) -> Plan:
    """Combinations of lengths and how many sequences hold each of them.

    Short pieces are worth most at the end, for gaps that nothing fills exactly.
    How short they must be to be held back depends on the lengths. So the plan is
    made for several limits, which takes no more than the counts, and the one with
    the fewest sequences is taken. The last limit leaves everything to the best fit.
    """
    plans = []
    for part in (0, 1 / 32, 1 / 16, 1 / 8, 3 / 16, 1 / 4, 3 / 8, 1 / 2):
        exact, rest = fill_exactly(counts, capacity, int(capacity * part) + 1)
        plans.append(exact + fit_best(rest, capacity))
    return min(plans, key=lambda plan: sum(times for _, times in plan))


def pack(pieces: DataFrame, capacity: int = 1024, group_rows: int = 1_000_000) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: a place in a sequence of at most ``capacity`` tokens.

    ``pieces`` needs ``doc_id``, ``piece``, ``start``, ``length`` (1 to
    ``capacity``) and ``ids_crc32``; it is read several times and should be
    stored. An empty table gives an empty result. Repeated rows each get a place
    of their own. ``group_rows`` bounds the pieces ranked in one window.
    """
    counts = {r.length: r.n for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    total = sum(counts.values())
    bound = min(group_rows, max(1000, total // 2000))
    parts = F.array(*[F.lit(-(-counts.get(length, 1) // bound)) for length in range(1, capacity + 1)])
    salted = pieces.withColumn("salt", F.pmod(F.xxhash64("doc_id", "piece"), F.element_at(parts, F.col("length").cast("int"))))
    sizes = salted.groupBy("length", "salt").agg(F.count("*").alias("n")).orderBy("length", "salt").collect()
    before: dict[int, dict[int, int]] = defaultdict(dict)
    seen: dict[int, int] = defaultdict(int)
    for r in sizes:
        before[r.length][r.salt] = seen[r.length]
        seen[r.length] += r.n

    # For each length, runs of ranks that go to consecutive sequences at one offset.
    runs: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
    taken: dict[int, int] = defaultdict(int)
    sequence = 0
    for group, times in plan_packing(counts, capacity):
        offset = 0
        for length in group:
            runs[length].append((taken[length], sequence, offset))
            taken[length] += times
            offset += length
        sequence += times
    places = {length: np.array(x, np.int64).T for length, x in runs.items()}

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, salt, rank = (batch.column(i).to_numpy() for i in (3, 5, 6))
            out = np.empty((2, len(length)), np.int64)
            for x in np.unique(length).tolist():
                at = np.flatnonzero(length == x)
                ranks = rank[at] - 1 + np.array([before[x][s] for s in salt[at].tolist()], np.int64)
                first, sequences, offsets = places[x]
                run = np.searchsorted(first, ranks, "right") - 1
                out[0, at] = sequences[run] + ranks - first[run]
                out[1, at] = offsets[run]
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], *map(pa.array, out)], [*batch.schema.names[:5], "sequence_id", "offset"])

    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    order = Window.partitionBy("length", "salt").orderBy("doc_id", "piece", "start", "ids_crc32")
    ranked = salted.select(*columns, "salt", F.row_number().over(order).cast("long").alias("rank"))
    return ranked.mapInArrow(place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 1024) -> DataFrame:
    """A place for every piece of every document. The lengths are stored once; the ids are not."""
    return pack(materialize(token_pieces(docs, tokenizer_path, capacity, with_ids=False).drop("ids")), capacity)
