"""Fast exact tokenisation of whole texts by caching independent pieces.

Subword tokenizers never merge across certain boundaries. A text can be cut
there, each distinct piece tokenised once per worker, and the results joined:
the ids equal those of the uncut text. The caches are dropped when full, so a
worker's memory stays bounded however many distinct words a corpus has. They are
also dropped when nothing was tokenised for some seconds: a worker outlives its
tasks, and what it remembers would take memory from whatever runs next.
"""

from __future__ import annotations

import json
import os
import re
import struct
import threading
import time
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex

#: Distinct pieces, and words in them, that a worker remembers before it starts afresh.
CACHE_PIECES = 800_000
CACHE_WORDS = 1_000_000
#: Seconds without use after which a worker forgets them all.
IDLE_SECONDS = 5
#: Texts are cut and looked up in blocks of about this many characters.
BLOCK_CHARS = 1_000_000

#: In byte-level BPE, a blank followed by a visible character always opens a new word.
WORD_START = re.compile(r" (?=\S)")
#: Words of byte-level BPE: English contractions, letters, digits, other signs, white space.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def byte_letters() -> list[str]:
    """The letter that stands for each byte in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves; the others take the code
    points from 256 on, in order.
    """
    spare = iter(range(256, 512))
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    return [chr(b) if b in visible else chr(next(spare)) for b in range(256)]


def split_words(piece: str) -> list[str]:
    """The words of a piece; most pieces are letters, perhaps with a full stop or comma behind."""
    letters = piece[1:] if piece[0] == " " else piece
    if letters.isalpha():
        return [piece]
    if letters[-1:] in (".", ",") and letters[:-1].isalpha():
        return [piece[:-1], piece[-1]]
    return WORDS.findall(piece)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def text_blocks(texts: Iterable[str | None], chars: int = BLOCK_CHARS) -> Iterator[list[str]]:
    """Lists of consecutive texts holding about ``chars`` characters each; null counts as empty."""
    block, held = [], 0
    for text in texts:
        block.append(text or "")
        held += len(block[-1])
        if held >= chars:
            yield block
            block, held = [], 0
    if block:
        yield block


class PieceEncoder:
    """Token ids of whole texts, from a function that encodes single words.

    ``special`` maps strings with an id of their own to that id; a text is
    split at them before anything else.
    """

    def __init__(self, encode_word: Callable[[str], list[int]], special: dict[str, int]):
        self.encode_word = encode_word
        self.words: dict[str, bytes] = {}
        self.special = {text: np.array([i], "<u4").tobytes() for text, i in special.items()}
        longest_first = sorted(special, key=len, reverse=True)
        self.at_special = re.compile("(" + "|".join(map(re.escape, longest_first)) + ")") if special else None
        self.heads: dict[str, bytes] = {}
        self.tails: dict[str, bytes] = {}
        self.last_use = 0.0
        self.watched = False

    def _forget_when_idle(self) -> None:
        while (left := self.last_use + IDLE_SECONDS - time.monotonic()) > 0:
            time.sleep(left)
        self.watched = False
        # New dictionaries: a block that is being encoded keeps those that it began with.
        self.words, self.heads, self.tails = {}, {}, {}

    def _learn(self, known: dict[str, bytes], wanted: set[str], prefix: str) -> None:
        words = self.words
        # Not a difference of sets, which would go through everything that is known.
        for piece in [p for p in wanted if p not in known]:
            found = []
            for word in split_words(prefix + piece) if prefix + piece else ():
                if word not in words:
                    ids = self.encode_word(word)
                    words[word] = struct.pack(f"<{len(ids)}I", *ids)
                found.append(words[word])
            known[piece] = b"".join(found)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        self.last_use = time.monotonic()
        if not self.watched:
            self.watched = True
            threading.Thread(target=self._forget_when_idle, daemon=True).start()
        parts = []
        for text in texts:
            segments = self.at_special.split(text) if self.at_special else [text]
            parts.append([s if s in self.special else WORD_START.split(s) for s in segments if s])
        if len(self.heads) + len(self.tails) > CACHE_PIECES:
            self.heads, self.tails = {}, {}
        if len(self.words) > CACHE_WORDS:
            self.words = {}
        heads, tails, special = self.heads, self.tails, self.special
        cut = [s for segments in parts for s in segments if isinstance(s, list)]
        self._learn(heads, {s[0] for s in cut}, "")
        self._learn(tails, {p for s in cut for p in s[1:]}, " ")
        out = []
        for segments in parts:
            found = []
            for s in segments:
                if isinstance(s, str):
                    found.append(special[s])
                else:
                    found.append(heads[s[0]])
                    found.extend(map(tails.__getitem__, s[1:]))
            out.append(b"".join(found))
        return out


def special_ids(path: str) -> dict[str, int]:
    """Strings that a tokenizer file gives an id of their own wherever they stand in a text."""
    with open(path, encoding="utf-8") as f:
        return {t["content"]: t["id"] for t in json.load(f)["added_tokens"]}


_LOADED: dict[str, PieceEncoder] = {}


def library_encoder(path: str) -> PieceEncoder:
    """Encoder of a byte-level BPE file of the tokenizers library, loaded once per process."""
    if path not in _LOADED:
        from tokenizers import Tokenizer

        model = Tokenizer.from_file(path).model
        letters = dict(enumerate(byte_letters()))

        def encode_word(word: str) -> list[int]:
            return [t.id for t in model.tokenize(word.encode().decode("latin-1").translate(letters))]

        _LOADED[path] = PieceEncoder(encode_word, special_ids(path))
    return _LOADED[path]


def ids_column(encoded: list[bytes]) -> pa.ListArray:
    """An Arrow list<int32> column from the ids of each text."""
    ends = np.cumsum([0] + [len(x) // 4 for x in encoded], dtype=np.int32)
    return pa.ListArray.from_arrays(ends, pa.array(np.frombuffer(b"".join(encoded), "<i4")))
