"""Encoding, counting, storing and packing, compared with the tokenizer libraries on whole texts."""

from __future__ import annotations

import os
import random
import time
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from yieldlens.llm import packing, pieces, segment_bpe, token_counts, token_files
from yieldlens.llm.pieces import library_encoder, text_blocks, tokenizer_file

PARTS = ["a", "b", "word", " ", "  ", "\n", "\t", "'s", "'re", "é", "<|endoftext|>", "12", "\x1c", "\x85", "▁", "日本", "!", "　", "́", "😀", "\x00"]


@pytest.fixture(scope="module")
def bpe_path():
    return tokenizer_file("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def odd_texts():
    chance = random.Random(3)
    texts = ["".join(chance.choices(PARTS, k=chance.randint(0, 30))) for _ in range(3000)]
    return [*texts, "", " ", "a" * 3000, "long words " * 5000]


@pytest.fixture(scope="module")
def rows(odd_texts):
    return [(i * 3, t) for i, t in enumerate(odd_texts[-300:])] + [(None, "no id"), (7_000, None), (7_000, None)]


def library_ids(path, texts):
    return [e.ids for e in Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)]


@pytest.mark.parametrize("encoder", [library_encoder, lambda path: segment_bpe.load(path)[1]])
def test_pieces_give_the_ids_of_whole_texts(encoder, bpe_path, odd_texts):
    found = [np.frombuffer(x, "<u4").tolist() for block in text_blocks(odd_texts) for x in encoder(bpe_path).encode(block)]
    assert found == library_ids(bpe_path, odd_texts)


def test_an_idle_encoder_forgets_what_it_remembered(bpe_path, monkeypatch):
    monkeypatch.setattr(pieces, "IDLE_SECONDS", 0.05, raising=False)
    known = library_encoder(bpe_path)
    encoder = pieces.PieceEncoder(known.encode_word, pieces.special_ids(bpe_path))
    texts = ["some words, and some more", "word<|endoftext|>words"]
    first = encoder.encode(texts)
    until = time.monotonic() + 10
    while (encoder.words or encoder.heads or encoder.tails) and time.monotonic() < until:
        time.sleep(0.02)
    assert not (encoder.words or encoder.heads or encoder.tails)
    assert encoder.encode(texts) == first


def test_encoding_round_trip(table, rows, bpe_path):
    encoded = segment_bpe.encode_documents(table(rows), bpe_path)
    decoded = segment_bpe.decode_documents(encoded, bpe_path).collect()
    assert sorted(map(repr, ((r.doc_id, r.text) for r in decoded))) == sorted(repr((i, t or "")) for i, t in rows)


def test_lists_of_ids_decode_as_in_the_library(bpe_path, odd_texts):
    # Cut in the middle of characters, with a missing list and an empty one.
    lists = [ids[1:-1] for ids in library_ids(bpe_path, odd_texts[:500])] + [None, []]
    library = Tokenizer.from_file(bpe_path)
    found = segment_bpe.load(bpe_path)[0].decode(pa.array(lists, pa.list_(pa.int32())).slice(3))
    assert found.to_pylist() == [library.decode(ids or [], skip_special_tokens=False) for ids in lists[3:]]


def test_counts_equal_the_model(table, rows):
    path = tokenizer_file("piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=path)
    found = token_counts.count_tokens(table(rows), path, limit=20).collect()
    expected = [(i, len((t or "").encode()), n := len(model.encode(t or "")), n > 20) for i, t in rows]
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, expected))


def test_token_files_hold_all_documents_in_order(spark, table, rows, bpe_path, tmp_path):
    folder = f"{tmp_path}/files"
    shards = token_files.write_token_files(table(rows).repartition(5), folder, bpe_path)
    stored = sorted(token_files.read_token_files(spark, folder).collect(), key=lambda r: r.start)
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0))
    at = 0
    for r, (doc_id, _), ids in zip(stored, ordered, library_ids(bpe_path, [t for _, t in ordered]), strict=True):
        assert (r.doc_id, r.start, np.frombuffer(r.ids, "<u4").tolist()) == (doc_id, at, [*ids, 2])
        at += len(ids) + 1
    assert len([f for f in os.listdir(folder) if f.startswith("tokens-")]) == shards


def test_token_files_of_an_empty_table(spark, table, bpe_path, tmp_path):
    assert token_files.write_token_files(table([]), f"{tmp_path}/none", bpe_path) == 0
    assert token_files.read_token_files(spark, f"{tmp_path}/none").count() == 0


def test_packing_places_every_piece_once(table, rows, bpe_path):
    capacity = 64
    placed = packing.pack_documents(table([r for r in rows if r[0] != 7_000]), bpe_path, capacity).collect()
    by_sequence, by_document = {}, {}
    for r in placed:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
        by_document.setdefault(r.doc_id, []).append(r)
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= capacity
    known = [r for r in rows if r[0] != 7_000]
    for (doc_id, _), ids in zip(known, library_ids(bpe_path, [t for _, t in known]), strict=True):
        at, ids = 0, [*ids, 2]
        for k, r in enumerate(sorted(by_document[doc_id], key=lambda r: r.piece)):
            part = np.array(ids[at : at + r.length], "<u4").tobytes()
            assert (r.piece, r.start, r.ids_crc32) == (k, at, zlib.crc32(part))
            assert k == 0 or r.length == capacity
            at += r.length
        assert at == len(ids)


def test_packing_an_empty_table(table, bpe_path):
    assert packing.pack_documents(table([]), bpe_path).count() == 0


def test_plan_uses_every_length_and_fills_exactly():
    # 7 + 3, 6 + 3 + 1 and 5 + 2 + 2 + 1 fill a sequence of 10 each.
    counts = {7: 1, 6: 1, 5: 1, 3: 2, 2: 2, 1: 2}
    plan = packing.plan_packing(counts, 10)
    assert sum(times for _, times in plan) == 3
    used = {length: sum(times * group.count(length) for group, times in plan) for length in counts}
    assert used == counts and all(sum(group) <= 10 for group, _ in plan)


def best_fit(lengths: list[int], capacity: int) -> int:
    """Sequences that plain best fit needs, longest piece first."""
    rooms: list[int] = []
    for length in sorted(lengths, reverse=True):
        fits = [r for r in rooms if r >= length]
        if fits:
            rooms.remove(min(fits))
        rooms.append((min(fits) if fits else capacity) - length)
    return len(rooms)


def test_never_more_sequences_than_plain_best_fit():
    chance = random.Random(8)
    for _ in range(150):
        capacity = chance.choice([10, 100, 1024])
        lengths = [min(capacity, int(chance.lognormvariate(0, 1) * capacity / chance.randint(2, 9)) + 1) for _ in range(chance.randint(1, 200))]
        plan = packing.plan_packing(Counter(lengths), capacity)
        used = Counter()
        for group, times in plan:
            assert sum(group) <= capacity
            used.update({length: n * times for length, n in Counter(group).items()})
        assert used == Counter(lengths)
        assert sum(times for _, times in plan) <= best_fit(lengths, capacity)
