"""Fill-in-the-middle training texts: a document is cut at two places, and its middle moves
to the end, where a model learns to write it from both sides.

Cuts fall between units: a run of letters, or any other single character. Copied passages need not
be counted again and again. A rolling hash over the last bytes cuts texts into chunks, so that
equal passages give equal chunks wherever they stand. A task remembers each chunk by its content,
with its number of units and whether it begins and ends within a word. Adding these
up counts a text and finds the chunk in which a cut lies."""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textmod.llm.common import frees_memory, text_slices
from textmod.llm.shingles import mix

# A unit in UTF-8: letters from A to Z, or one character of any length.
UNIT = re.compile(rb"[A-Za-z]+|[^A-Za-z\x80-\xBF][\x80-\xBF]*")
LETTERS = frozenset(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")
# The rolling hash covers 16 bytes, and one place in 128 is a cut on average.
BYTE_HASHES = (mix(np.arange(1, 257, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)
DOUBLINGS = (1, 2, 4, 8)
CUT_BITS = 7
# Chunks that a task remembers, some 400 bytes each.
REMEMBERED = 100_000
# Where prefix, suffix and middle begin. No mark may occur across the end of another.
MARKS = ("<P>", "<S>", "<M>")
PLAIN_PERCENT = 10
SUFFIX_FIRST_PERCENT = 20


class Chunk(NamedTuple):
    """What counting needs to know of a chunk."""
    units: int
    starts_in_word: bool
    ends_in_word: bool


def summarise(chunk: bytes) -> Chunk:
    return Chunk(len(UNIT.findall(chunk)), chunk[0] in LETTERS, chunk[-1] in LETTERS)


def cut_chunks(text: bytes) -> list[bytes]:
    """``text`` in chunks whose ends depend on the 16 bytes before them only. No chunk ends
    within a character, and a run of equal bytes is never cut into single ones."""
    codes = np.frombuffer(text, np.uint8)
    rolling = BYTE_HASHES[codes]
    for step in DOUBLINGS:
        rolling[step:] = rolling[step:] + (rolling[:-step] << np.uint32(step))
    hit = rolling >> np.uint32(32 - CUT_BITS) == 0
    ends = np.flatnonzero(hit[1:-1] & ~hit[:-2] & (codes[2:] & 0xC0 != 0x80)) + 2
    return [text[a:b] for a, b in pairwise([0, *ends.tolist(), len(text)]) if a < b]


class CountedText:
    """The units of a text, counted from the summaries of its chunks."""

    def __init__(self, text: bytes, summary: Callable[[bytes], Chunk]):
        self.text, self.chunks = text, cut_chunks(text)
        # For each chunk: units that start before it, and whether its first one did.
        self.before, self.continues, self.units = [], [], 0
        in_word = False
        for chunk in map(summary, self.chunks):
            self.before.append(self.units)
            self.continues.append(in_word and chunk.starts_in_word)
            self.units += chunk.units - self.continues[-1]
            in_word = chunk.ends_in_word

    def start(self, unit: int) -> int:
        """The byte at which ``unit`` starts; the end of the text after the last one."""
        if unit == self.units:
            return len(self.text)
        at = bisect_right(self.before, unit) - 1
        skip = unit - self.before[at] + self.continues[at]
        inside = next(m.start() for i, m in enumerate(UNIT.finditer(self.chunks[at])) if i == skip)
        return sum(map(len, self.chunks[:at])) + inside


def draws(doc_id: object, seed: int) -> list[int]:
    """Four numbers below 2^32 that depend on ``seed`` and ``doc_id`` only."""
    digest = sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[i:i + 4], "big") for i in range(0, 16, 4)]


def rearrange(text: CountedText, drawn: list[int], marks: tuple[str, str, str]) -> tuple[str, int | None, int | None, str]:
    """(form, characters of the prefix, characters of the middle, output)."""
    whole = text.text.decode()
    if not whole or any(mark in whole for mark in marks) or drawn[2] % 100 >= 100 - PLAIN_PERCENT:
        return "plain", None, None, whole
    first, last = map(text.start, sorted(d % (text.units + 1) for d in drawn[:2]))
    prefix, middle, suffix = (part.decode() for part in (text.text[:first], text.text[first:last], text.text[last:]))
    p, s, m = marks
    if drawn[3] % 100 < SUFFIX_FIRST_PERCENT:
        return "spm", len(prefix), len(middle), f"{s}{suffix}{p}{prefix}{m}{middle}"
    return "psm", len(prefix), len(middle), f"{p}{prefix}{s}{suffix}{m}{middle}"


def fill_in_middle(docs: DataFrame, seed: int = 1, marks: tuple[str, str, str] = MARKS) -> DataFrame:
    """One row for each row of ``docs`` (doc_id, text): doc_id, n (units), form,
    prefix_chars, middle_chars and output.

    Form psm is prefix, suffix, middle, each after its mark; spm puts the suffix first. A tenth of
    all texts stay plain, and so do empty ones and those that contain a mark; their character
    counts are null. The cuts and the form follow from ``seed`` and doc_id, so rows that
    share an id share the draws, and rows without one count as one id. A null text counts as empty.
    Other columns of ``docs`` are ignored."""
    check_marks(marks)

    @frees_memory
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summary = lru_cache(REMEMBERED)(summarise)
        for batch in (part for whole in batches for part in text_slices(whole, "text")):
            units, results = [], []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                counted = CountedText((text or "").encode(), summary)
                units.append(counted.units)
                results.append(rearrange(counted, draws(doc_id, seed), marks))
            columns = zip(*results) if results else [[]] * 4
            types = (pa.string(), pa.int64(), pa.int64(), pa.string())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(units, pa.int64()), *map(pa.array, map(list, columns), types)],
                                             ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {kind}, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string")


def check_marks(marks: tuple[str, str, str]) -> None:
    """Marks in angle brackets can't overlap, so the first one found is always the one set."""
    if len(set(marks)) < 3 or not all(re.fullmatch(r"<[^<>]+>", mark) for mark in marks):
        raise ValueError("marks must be three different names in angle brackets")


def restored(output: Column, form: Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The text from which ``fill_in_middle`` made ``output``."""
    check_marks(marks)
    p, s, m = map(re.escape, marks)
    return (F.when(form == "psm", F.regexp_replace(output, f"(?s)^{p}(.*?){s}(.*?){m}(.*)$", "$1$3$2"))
            .when(form == "spm", F.regexp_replace(output, f"(?s)^{s}(.*?){p}(.*?){m}(.*)$", "$2$3$1"))
            .otherwise(output))
