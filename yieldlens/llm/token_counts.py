"""Token counts of whole texts for a sentencepiece model.

Only lengths leave the workers, never ids. Texts are handled in blocks of
about equal size in bytes, and each is cut at the start of every run of blanks:
no piece of the model has a blank behind another character, so the counts of
the parts add up to that of the whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldlens.llm.pieces import CACHE_PIECES, text_blocks

#: Blanks and what follows up to the next blank; the model writes a blank as U+2581.
PART = re.compile("[ ▁]+[^ ▁]*")


class PieceCounter:
    """Counts tokens, remembering the count of each distinct part.

    The model must put a blank before every text and keep texts as they are
    (identity normalisation), with no piece that has a blank behind another
    character; any other model is refused.
    """

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        if any("▁" in p.lstrip("▁") for p in pieces) or self.model.encode("a  b ", out_type=str)[0] != "▁a":
            raise ValueError(f"{path}: its tokens can cross blanks")
        self.known: dict[str, int] = {}

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text."""
        if len(self.known) > CACHE_PIECES:
            self.known = {}
        parts = [PART.findall(" " + t) if t else [] for t in texts]
        new = [p for p in {p for ps in parts for p in ps} if p not in self.known]
        self.known.update(zip(new, self._lengths(new), strict=True))
        return [sum(map(self.known.__getitem__, ps)) for ps in parts]

    def _lengths(self, parts: list[str]) -> list[int]:
        # The model adds the first blank itself. A single blank would then be an empty text.
        found = self.model.encode([p[1:] for p in parts], num_threads=1)
        return [len(ids) or 1 for ids in found]


_LOADED: dict[str, PieceCounter] = {}


def count_tokens(docs: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` of every row; null texts count as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if model_path not in _LOADED:
            _LOADED[model_path] = PieceCounter(model_path)
        counter = _LOADED[model_path]
        for batch in batches:
            counts = [n for texts in text_blocks(s.as_py() for s in batch.column(2)) for n in counter.count(texts)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(counts, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    text = F.coalesce("text", F.lit(""))
    sized = docs.select(F.col("doc_id").cast("long"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    counted = sized.mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
