"""Token counts of whole texts, however long.

A huge text is encoded in overlapping chunks. Two neighbours are spliced where both
have a token boundary between a word and the white space after it: there the split into
words starts afresh in any context, so all tokens to the right depend on nothing to the
left. Where an overlap holds no such place, it is widened."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from textmod.llm.common import share_file, text_slices
from textmod.llm.pieces import TEXT_BYTES, PieceEncoder

# Texts of more characters than this are encoded in chunks of this size.
CHUNK_CHARS = 65_536
OVERLAP_CHARS = 256
# A single space between two characters that are no white space.
STABLE = re.compile(r"(?<=\S) (?=\S)")


def splice_point(text: str, begin: int, end: int, left: np.ndarray, right: np.ndarray) -> int | None:
    """The last stable word boundary in ``text[begin:end]`` at which both neighbours
    start a token."""
    common = set(np.intersect1d(left[left >= begin], right[right < end]).tolist())
    places = (begin + m.start() for m in STABLE.finditer(text[begin:end]))
    return max((p for p in places if p in common), default=None)


def count_spliced(text: str, tokenizer: Tokenizer, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> int:
    """Tokens of ``text``, exactly as if it were encoded at once."""

    def starts(begin: int, end: int) -> np.ndarray:
        spans = tokenizer.encode(text[begin:end], add_special_tokens=False).offsets
        return np.fromiter((begin + a for a, _ in spans), np.int64, len(spans))

    total = since = 0  # since: the last splice; all tokens before it are counted
    left, end = starts(0, chunk), chunk
    while end < len(text):
        wide, point, begin = overlap, None, end
        while point is None and begin > since:
            begin = max(end - wide, since)
            right, right_end = starts(begin, begin + chunk + wide), begin + chunk + wide
            point = splice_point(text, begin, end, left, right)
            wide *= 2
        if point is not None:
            total += int(np.sum((left >= since) & (left < point)))
            since = point
        left, end = right, right_end  # without a point, right starts at the last splice and holds all of left
    return total + int(np.sum(left >= since))


@lru_cache(maxsize=2)
def library_encoder(content: bytes) -> PieceEncoder:
    return PieceEncoder(Tokenizer.from_str(content.decode()))


def count_tokens(docs: DataFrame, tokenizer_path: str, chunk: int = CHUNK_CHARS) -> DataFrame:
    """Size of every text: doc_id, n_bytes (UTF-8) and n_tokens, as the tokenizers
    library gives them for the byte-level BPE file at ``tokenizer_path``.

    One result row for each input row; a null or empty text has no bytes and no tokens.
    No special tokens are added; their names inside a text count as one token each. Other
    columns of ``docs`` are ignored."""
    shared = share_file(docs.sparkSession, tokenizer_path)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = library_encoder(shared.value)
        for batch in (part for whole in batches for part in text_slices(whole, "text", TEXT_BYTES)):
            texts = pc.fill_null(batch["text"], "")
            huge = pc.greater(pc.utf8_length(texts), chunk)
            _, ends = encoder.encode(pc.if_else(huge, "", texts))
            tokens = np.diff(ends)
            for i in np.flatnonzero(huge.to_numpy(zero_copy_only=False)):
                tokens[i] = count_spliced(texts[i].as_py(), encoder.tokenizer, chunk)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pc.binary_length(texts).cast(pa.int64()), pa.array(tokens, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(count, f"doc_id {kind}, n_bytes bigint, n_tokens bigint")
