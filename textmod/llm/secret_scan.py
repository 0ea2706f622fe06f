"""Secrets in texts: patterns of known kinds, and random strings that a tokenizer gives away.

A byte-level BPE vocabulary holds the pieces of real words, so a word takes few tokens and a
random string takes many. Runs of key characters with less than two characters for each token are
reported as random. Digests, and identifiers that are random by design, are excluded."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from textmod.llm.byte_bpe import PATTERN, read_ranks
from textmod.llm.common import frees_memory, share_file, text_slices

# Each kind's pattern, the group whose length counts, and the fewest characters it must have.
KINDS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 24),
}
RANDOM = "random"
ORDER = {kind: i for i, kind in enumerate([*KINDS, RANDOM])}
# What keys are written in. Shorter runs are too often words that the vocabulary lacks.
RUN = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
# Random strings take about 1.3 characters a token, and hexadecimal digits 1.7; unusual
# long words take 2.2 or more.
MIN_CHARS_PER_TOKEN = 2.0
# Strings that look random but open nothing: digests by their usual lengths, UUIDs, and numbers
# with separators, such as dates and article numbers.
HARMLESS = re.compile(
    r"(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128}"
    r"|[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}|[0-9+/_=-]+)", re.ASCII | re.IGNORECASE)
REMEMBERED = 10_000
SPANS = "array<struct<kind:string,start:int,end:int>>"

Span = tuple[str, int, int]


@lru_cache(maxsize=1)
def token_counter(content: bytes) -> Callable[[str], int]:
    """Counts the tokens of a string under the ranks in ``content``."""
    library = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=read_ranks(content), special_tokens={})
    return lru_cache(REMEMBERED)(lambda run: len(library.encode_ordinary(run)))


def pattern_spans(text: str) -> list[Span]:
    """What the patterns of ``KINDS`` match, leftmost and without overlaps for each kind."""
    return [(kind, *m.span()) for kind, (pattern, group, least) in KINDS.items()
            for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]


def random_spans(text: str, count: Callable[[str], int]) -> list[Span]:
    """Runs of key characters that take more tokens than words would."""
    return [(RANDOM, *m.span()) for m in RUN.finditer(text)
            if not HARMLESS.fullmatch(m[0]) and len(m[0]) < MIN_CHARS_PER_TOKEN * count(m[0])]


def secret_spans(text: str, count: Callable[[str], int]) -> list[Span]:
    """All spans by start, then kind. A random string within a pattern's match is not repeated."""
    known = pattern_spans(text)
    added = [s for s in random_spans(text, count) if not any(a <= s[1] and s[2] <= b for _, a, b in known)]
    return sorted(known + added, key=lambda span: (span[1], ORDER[span[0]]))


def find_secrets(docs: DataFrame, ranks: str) -> DataFrame:
    """One row for each row of ``docs`` (doc_id, text): doc_id and spans, an array of
    (kind, start, end) in code points with the end exclusive.

    ``ranks`` is the path of a tiktoken rank file. Null and empty texts have no spans.
    Repeated rows each get their own result. Other columns of ``docs`` are ignored."""
    file = share_file(docs.sparkSession, ranks)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    @frees_memory
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = token_counter(file.value)
        for batch in (part for whole in batches for part in text_slices(whole, "text")):
            spans = [[dict(zip(("kind", "start", "end"), s)) for s in secret_spans(t or "", count)] for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(spans, kind)], ["doc_id", "spans"])

    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, spans {SPANS}")
