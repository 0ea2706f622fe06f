"""Word shingles of Arrow text columns as 64-bit hashes, computed with numpy."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa

# Words are split at spaces and the control characters from tab to carriage return.
SPACES = np.isin(np.arange(256), [*b" \t\n\x0b\x0c\r"])
LOWER = np.where(np.isin(np.arange(256), np.arange(65, 91)), np.arange(256) + 32, np.arange(256)).astype(np.uint8)
# Longer words are hashed one by one.
LONG_WORD = 48
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit hash."""
    h = (h ^ h >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ h >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return h ^ h >> np.uint64(31)


def word_hashes(text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the words ``text[start:end]``."""
    hashes = (ends - starts).astype(np.uint64)
    for i in np.flatnonzero(ends - starts > LONG_WORD):
        hashes[i] = int.from_bytes(blake2b(text[starts[i]:ends[i]].tobytes(), digest_size=8).digest(), "little")
    live = np.flatnonzero(ends - starts <= LONG_WORD)
    for at in range(LONG_WORD):
        live = live[starts[live] + at < ends[live]]
        if not live.size:
            break
        hashes[live] = hashes[live] * FACTOR + text[starts[live] + at]
    return mix(hashes)


def text_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(hashes of all words in order, where each text starts in them, with the end as one
    more entry), with A-Z lower-cased. A null text has no words."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    text = LOWER[np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]]] if data is not None else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    inside = ~SPACES[text]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    cuts = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(text))]
    first[cuts] = inside[cuts]
    last[cuts - 1] = inside[cuts - 1]
    starts = np.flatnonzero(first)
    return word_hashes(text, starts, np.flatnonzero(last) + 1), np.searchsorted(starts, offsets)


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of ``words`` words. A text of
    fewer words has one shingle, a null or blank one none."""
    hashes, bounds = text_words(texts)
    for a, b in zip(bounds, bounds[1:]):
        own = hashes[a:b]
        if a == b:
            yield own
            continue
        runs = np.zeros(max(1, len(own) - words + 1), np.uint64)
        for i in range(min(words, len(own))):
            runs = (runs + own[i:i + len(runs)]) * FACTOR
        yield np.unique(mix(runs))
