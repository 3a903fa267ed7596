"""Token ids as flat binary files that training code can map into memory.

A folder holds, for each shard in ascending order of document id:

- ``tokens-N.bin``: the ids of its documents one after another, as unsigned
  integers of the width that ``layout.json`` names;
- ``documents-N.bin``: document id and length of each document (two int64);
- ``offsets-N.bin``: where each document starts among the tokens of all shards,
  and where the last one ends (uint64).

Tokens are written once, at their final place. The offsets need the number of
tokens in all earlier shards, a prefix sum over one figure per shard, and so
follow in a second short pass. Every file is written under a temporary name
and then renamed, so a repeated task leaves the same files.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldlens.llm.pieces import library_encoder, text_blocks

#: Stands for a null document id in the files.
NO_ID = np.iinfo(np.int64).min
DOCUMENT = np.dtype([("doc_id", "<i8"), ("length", "<i8")])


def write_file(folder: str, name: str, chunks: Iterator[bytes]) -> None:
    """Write a file in one step as other readers see it."""
    system, path = fs.FileSystem.from_uri(folder)
    system.create_dir(path)
    hidden = f"{path}/.{name}.{uuid.uuid4().hex}"
    with system.open_output_stream(hidden) as out:
        for chunk in chunks:
            out.write(chunk)
    system.move(hidden, f"{path}/{name}")


def map_file(folder: str, name: str, dtype: np.dtype | str) -> np.ndarray:
    """The integers of a file: mapped into memory where the folder is mounted, else read."""
    system, path = fs.FileSystem.from_uri(folder)
    if isinstance(system, fs.LocalFileSystem):
        source = f"{path}/{name}"
        return np.memmap(source, dtype, "r") if os.path.getsize(source) else np.empty(0, dtype)
    with system.open_input_file(f"{path}/{name}") as f:
        return np.frombuffer(f.read(), dtype)


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = 2, width: int = 2) -> int:
    """Tokenise every text and write the files; returns the number of shards.

    ``folder`` must be new and reachable by all executors. Each document ends
    with ``end_id``; a null text is empty. Rows with equal ids are all kept, in
    order of their texts; null ids come first. ``width`` is the number of bytes
    per id (2 holds vocabularies up to 65,536).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = library_encoder(tokenizer_path), np.array([end_id], "<u4").tobytes()
        shard, documents = [], []

        def tokens() -> Iterator[bytes]:
            for batch in batches:
                if batch.num_rows:
                    shard[:] = [batch.column(0)[0].as_py()]
                at = 0
                for texts in text_blocks(s.as_py() for s in batch.column(2)):
                    encoded = [ids + end for ids in encoder.encode(texts)]
                    rows = np.empty(len(texts), DOCUMENT)
                    rows["doc_id"] = batch.column(1).slice(at, len(texts)).fill_null(NO_ID).to_numpy(zero_copy_only=False)
                    rows["length"] = [len(ids) // 4 for ids in encoded]
                    documents.append(rows)
                    at += len(texts)
                    ids = np.frombuffer(b"".join(encoded), "<u4")
                    if ids.max() >> (8 * width):
                        raise ValueError(f"token id {ids.max()} does not fit {width} bytes")
                    yield ids.astype(f"<u{width}").tobytes()

        # The shard's number comes with its first row, so the first block is read before a file is named.
        blocks = tokens()
        first = next(blocks, None)
        if first is None:
            return
        number = shard[0]
        write_file(folder, f"tokens-{number}.bin", (b for part in ([first], blocks) for b in part))
        rows = np.concatenate(documents)
        write_file(folder, f"documents-{number}.bin", iter([rows.tobytes()]))
        yield pa.RecordBatch.from_pydict({"shard": [number], "n_tokens": [int(rows["length"].sum())]})

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    numbered = ordered.select(F.spark_partition_id().cast("long").alias("shard"), "doc_id", "text")
    sizes = sorted((r.shard, r.n_tokens) for r in numbered.mapInArrow(run, "shard long, n_tokens long").collect())
    shards = [s for s, _ in sizes]
    bases = np.cumsum([0] + [n for _, n in sizes]).tolist()

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in batch.column(0).to_pylist():
                lengths = map_file(folder, f"documents-{shards[i]}.bin", DOCUMENT)["length"]
                offsets = bases[i] + np.cumsum(np.concatenate([[0], lengths]))
                write_file(folder, f"offsets-{shards[i]}.bin", iter([offsets.astype("<u8").tobytes()]))
            yield batch

    spark = docs.sparkSession
    if shards:
        spark.range(0, len(shards), 1, len(shards)).mapInArrow(place, "id long").count()
    write_file(folder, "layout.json", iter([json.dumps({"width": width, "shards": shards}).encode()]))
    return len(shards)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id``, ``start`` and ``ids`` (binary, unsigned 32-bit little-endian) of each stored document."""
    system, path = fs.FileSystem.from_uri(folder)
    with system.open_input_file(f"{path}/layout.json") as f:
        layout = json.loads(f.read())
    shards, width = layout["shards"], layout["width"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (shards[i] for batch in batches for i in batch.column(0).to_pylist()):
            tokens = map_file(folder, f"tokens-{shard}.bin", f"<u{width}")
            offsets = map_file(folder, f"offsets-{shard}.bin", "<u8").astype(np.int64)
            ids = map_file(folder, f"documents-{shard}.bin", DOCUMENT)["doc_id"]
            # Blocks of about a million tokens; a longer document is a block of its own.
            at = 0
            while at < len(ids):
                to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + 1_000_000, "right")) - 1)
                block = tokens[offsets[at] - offsets[0] : offsets[to] - offsets[0]].astype("<u4")
                ends = pa.array(((offsets[at : to + 1] - offsets[at]) * 4).astype(np.int32))
                stored = pa.Array.from_buffers(pa.binary(), to - at, [None, ends.buffers()[1], pa.py_buffer(block.tobytes())])
                ids_here = np.ascontiguousarray(ids[at:to])
                doc_id = pa.array(ids_here, mask=ids_here == NO_ID)
                yield pa.RecordBatch.from_arrays([doc_id, pa.array(offsets[at:to]), stored], ["doc_id", "start", "ids"])
                at = to

    return spark.range(0, len(shards), 1, max(1, len(shards))).mapInArrow(run, "doc_id long, start long, ids binary")
