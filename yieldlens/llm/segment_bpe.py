"""Byte-pair encoding and decoding with a segment tree over adjacent pairs.

Each leaf of the tree holds the merge rank of one adjacent pair of symbols and
its position, each inner node the smaller of its children. The root therefore
names the leftmost pair of lowest rank. A merge changes three leaves at most,
each with a logarithmic update, until no pair can be merged. Long words cost
n log n steps instead of n squared.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldlens.llm.pieces import PieceEncoder, byte_letters, ids_column, special_ids, text_blocks

#: Lists of ids that a worker decodes at once.
DECODED_ROWS = 500


class SegmentTreeBpe:
    """Merge rules of one byte-level vocabulary, applied word by word."""

    def __init__(self, vocab: dict[str, int], merges: list[tuple[str, str]]):
        letters = byte_letters()
        to_byte = {c: b for b, c in enumerate(letters)}
        self.start = [vocab[c] for c in letters]
        self.shift = max(vocab.values()).bit_length()
        self.rank = {vocab[a] << self.shift | vocab[b]: r for r, (a, b) in enumerate(merges)}
        self.product = [vocab[a + b] for a, b in merges]
        self.spelled = self.spellings({i: bytes(to_byte[c] for c in token) for token, i in vocab.items()})

    @staticmethod
    def spellings(bytes_of: dict[int, bytes]) -> pa.Array:
        """The bytes of each id from 0 on, null for an id without a token."""
        return pa.array([bytes_of.get(i) for i in range(max(bytes_of) + 1)], pa.binary())

    @classmethod
    def from_file(cls, path: str) -> SegmentTreeBpe:
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        bpe = cls(spec["model"]["vocab"], merges)
        added = {t["id"]: t["content"].encode() for t in spec["added_tokens"]}
        bpe.spelled = cls.spellings(dict(enumerate(bpe.spelled.to_pylist())) | added)
        return bpe

    def merge(self, ids: list[int]) -> list[int]:
        """Apply merges to the symbols of one word, lowest rank first and leftmost among equals."""
        n = len(ids)
        if n < 2:
            return ids
        rank, product, shift = self.rank, self.product, self.shift
        never = len(product) * n
        size = 1 << (n - 2).bit_length()
        tree = [never] * (2 * size)
        for i in range(n - 1):
            r = rank.get(ids[i] << shift | ids[i + 1])
            if r is not None:
                tree[size + i] = r * n + i
        for node in range(size - 1, 0, -1):
            low, beside = tree[2 * node], tree[2 * node + 1]
            tree[node] = low if low < beside else beside
        after = list(range(1, n + 1))
        before = list(range(-1, n - 1))
        while tree[1] < never:
            r, at = divmod(tree[1], n)
            gone = after[at]
            ids[at], ids[gone] = product[r], -1
            after[at] = right = after[gone]
            left = before[at]
            changed = [(at, never)]
            if right < n:
                before[right] = at
                r = rank.get(ids[at] << shift | ids[right])
                if r is not None:
                    changed = [(at, r * n + at)]
            if gone < n - 1:
                changed.append((gone, never))
            if left >= 0:
                r = rank.get(ids[left] << shift | ids[at])
                changed.append((left, never if r is None else r * n + left))
            for leaf, low in changed:
                node = size + leaf
                if tree[node] == low:
                    continue
                tree[node] = low
                while node > 1:
                    beside = tree[node ^ 1]
                    if beside < low:
                        low = beside
                    node >>= 1
                    if tree[node] == low:
                        break
                    tree[node] = low
        return [i for i in ids if i >= 0]

    def encode_word(self, word: str) -> list[int]:
        """The ids of one word."""
        return self.merge([self.start[b] for b in word.encode()])

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """The text of each list of ids; bytes that are not UTF-8 become U+FFFD, and a null list is an empty text."""
        first, behind = ids.offsets[0], ids.offsets[-1]
        tokens = self.spelled.take(ids.values.slice(first.as_py(), behind.as_py() - first.as_py()))
        if tokens.null_count:
            raise ValueError("an id has no token")
        joined = pc.binary_join(pa.ListArray.from_arrays(pc.subtract(ids.offsets, first), tokens), b"")
        return pa.array([(text.as_py() or b"").decode("utf-8", "replace") for text in joined], pa.string())


_LOADED: dict[str, tuple[SegmentTreeBpe, PieceEncoder]] = {}


def load(path: str) -> tuple[SegmentTreeBpe, PieceEncoder]:
    """Merge rules and whole-text encoder of a vocabulary file, loaded once per process."""
    if path not in _LOADED:
        bpe = SegmentTreeBpe.from_file(path)
        _LOADED[path] = bpe, PieceEncoder(bpe.encode_word, special_ids(path))
    return _LOADED[path]


def encode_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id`` and ``ids`` (array of int) of every text, null texts as empty ones.

    Each row is encoded on its own, so repeated rows and null ids pass through.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load(tokenizer_path)[1]
        for batch in batches:
            at = 0
            for texts in text_blocks(s.as_py() for s in batch.column(1)):
                ids = ids_column(encoder.encode(texts))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(texts)), ids], ["doc_id", "ids"])
                at += len(texts)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """``encoded`` (doc_id, ids) with the ``text`` that its ids stand for."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(tokenizer_path)[0]
        for batch in (whole.slice(at, DECODED_ROWS) for whole in batches for at in range(0, whole.num_rows, DECODED_ROWS)):
            yield pa.RecordBatch.from_arrays([*batch.columns, bpe.decode(batch.column(1))], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, text string")
