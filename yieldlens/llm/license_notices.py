"""Search for short license notices, also with typing errors.

A notice is matched on words: letters in lower case, digits and non-ASCII
characters, with one blank between words whatever stood there. With up to k
errors in it, a notice still holds one of k + 1 parts unchanged. These parts
are looked up in one pass over a text, and only the places around them are
compared in full by the ``regex`` library, which counts the errors.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Notice(NamedTuple):
    """Words that name a license, of which ``errors`` letters or blanks may be wrong, missing or too many.

    ``version`` are the words behind them that must be right, as another digit
    is another license.
    """

    label: str
    words: str
    version: str = ""
    errors: int = 0

    def text(self) -> str:
        """The notice between blanks."""
        return f" {self.words} {self.version} " if self.version else f" {self.words} "


#: Notices that count only word for word.
EXACT = (
    Notice("mit", "under the mit license"),
    Notice("apache-2", "apache license version 2"),
    Notice("cc-by-nc", "cc by nc"),
)
#: Notices with one error for every 15 characters.
FUZZY = tuple(Notice(label, words, version, len(words) // 15) for label, words, version in (
    ("apache-2", "apache license version", "2"),
    ("bsd", "redistribution and use in source and binary forms", ""),
    ("cc-by-nc", "creative commons attribution noncommercial", ""),
    ("cc-by-sa", "creative commons attribution sharealike", ""),
    ("gpl-2", "gnu general public license version", "2"),
    ("gpl-3", "gnu general public license version", "3"),
    ("lgpl-3", "gnu lesser general public license version", "3"),
    ("mit", "the mit license", ""),
    ("mpl-2", "mozilla public license version", "2"),
))

#: Turns ASCII letters into lower case and every other ASCII character but digits into a blank.
FOLD = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))

FOUND = pa.list_(pa.struct([("label", pa.string()), ("exact", pa.bool_()), ("first_word", pa.int64()), ("errors", pa.int32()), ("likeness", pa.float64())]))


class NoticeFinder:
    """Places of notices in folded texts."""

    def __init__(self, notices: tuple[Notice, ...]):
        self.notices = notices
        seeds: dict[str, list[tuple[int, int]]] = {}
        self.patterns = []
        for k, notice in enumerate(notices):
            text, parts = notice.text(), notice.errors + 1
            cuts = [len(text) * i // parts for i in range(parts + 1)]
            for start, end in zip(cuts, cuts[1:]):
                seeds.setdefault(text[start:end], []).append((k, start))
            end = f" {re.escape(notice.version)}" if notice.version else ""
            self.patterns.append(regex.compile(f"(?e)(?<= )(?:{re.escape(notice.words)}){{e<={notice.errors}}}{end}(?= )"))
        self.seeds = ahocorasick.Automaton()
        for seed, owners in seeds.items():
            self.seeds.add_word(seed, (len(seed), owners))
        self.seeds.make_automaton()

    def windows(self, text: str) -> Iterator[tuple[int, int, int]]:
        """(notice, start, end) of the stretches that may hold a notice, in order; those of one notice that overlap are one."""
        held: dict[int, tuple[int, int]] = {}
        for last, (length, owners) in self.seeds.iter(text):
            for k, offset in owners:
                spare = self.notices[k].errors
                begin = last + 1 - length - offset
                start, end = max(begin - spare, 0), begin + len(self.notices[k].text()) + spare
                if k in held and spare and start <= held[k][1]:
                    held[k] = held[k][0], max(end, held[k][1])
                    continue
                if k in held:
                    yield k, *held[k]
                held[k] = start, end
        for k, window in held.items():
            yield k, *window

    def find(self, text: str) -> list[tuple[int, int, int]]:
        """(place of the first word, notice, errors) of every notice in a folded text between blanks, in order."""
        found = sorted((m.start(), k, sum(m.fuzzy_counts)) for k, start, end in self.windows(text)
                       for m in self.patterns[k].finditer(text, start, min(end, len(text))))
        out, word, at = [], 0, 1
        for start, k, errors in found:
            word += text.count(" ", at, start)
            at = start
            out.append((word, k, errors))
        return out


def find_notices(docs: DataFrame, notices: tuple[Notice, ...] = EXACT + FUZZY) -> DataFrame:
    """``doc_id``, ``n_words`` and ``found`` of every row: an array of all notices in its text, in order.

    Each has its ``label``, whether the notice counts only word for word
    (``exact``), the place of its ``first_word`` (from 0), the number of
    ``errors`` and its ``likeness``, the share of characters without error. Null and empty texts have no words. Rows that
    repeat an id are searched each on their own, and other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = NoticeFinder(notices)
        for batch in batches:
            counts, found = [], []
            for text in batch.column(1):
                words = (text.as_py() or "").encode().translate(FOLD).split()
                counts.append(len(words))
                places = finder.find(f" {b' '.join(words).decode()} ")
                found.append([(notices[k].label, not notices[k].errors, word, errors, 1 - errors / len(notices[k].words)) for word, k, errors in places])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(found, FOUND)], ["doc_id", "n_words", "found"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_words long, found array<struct<label: string, exact: boolean, first_word: bigint, errors: int, likeness: double>>")
