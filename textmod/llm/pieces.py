"""Fast, exact tokenisation of Arrow text columns.

A tokenizer that splits text into words before merging gives each word the same ids
wherever it stands. Texts are therefore cut at places that are word boundaries in any
context, and the library encodes each distinct piece once per worker."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# Pieces that a worker remembers, about 250 bytes each. Common words come first; the
# library encodes whatever no longer fits each time.
CACHE_PIECES = 700_000
LIBRARY_TEXTS = 4_000
# Bytes of text to encode at a time; each takes some thirty bytes of memory.
TEXT_BYTES = 2_500_000
# Marks a cut. Texts that contain it, or white space before a space (where the split
# patterns look at the whole run), are encoded whole.
CUT = "\x00"
UNSAFE = r"[\x00]|[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ] "
# A letter is never joined with the punctuation or line break after it.
AFTER_WORD = r"([A-Za-z])([,.\n])"


class PieceEncoder:
    """Encodes string arrays with ``tokenizer``; special tokens are not added.

    The tokenizer must split text between a word and a following space, comma, full
    stop or line break, as byte-level and word-end BPE do. ``ignore_case`` says that it
    lower-cases text itself, so that pieces may be lower-cased before they are looked up."""

    def __init__(self, tokenizer: Tokenizer, ignore_case: bool = False, cache_pieces: int = CACHE_PIECES):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = tokenizer
        self.ignore_case = ignore_case
        self.cache_pieces = cache_pieces
        self.cache: dict[str, bytes] = {}

    def _library(self, texts: list[str]) -> list[bytes]:
        # The library's results are large, so it gets a few thousand texts at a time.
        return [np.array(e.ids, "<u4").tobytes() for i in range(0, len(texts), LIBRARY_TEXTS)
                for e in self.tokenizer.encode_batch_fast(texts[i:i + LIBRARY_TEXTS], add_special_tokens=False)]

    def _known(self, pieces: list[str]) -> list[bytes]:
        found = list(map(self.cache.get, pieces))
        missing = [i for i, ids in enumerate(found) if ids is None]
        for i, ids in zip(missing, self._library([pieces[i] for i in missing])):
            found[i] = ids
            if len(self.cache) < self.cache_pieces:
                self.cache[pieces[i]] = ids
        return found

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts in one uint32 array, where each text starts in it, with the
        end as one more entry). A null counts as an empty text."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        whole = pc.match_substring_regex(texts, UNSAFE)
        marked = pc.if_else(whole, "", texts)
        if self.ignore_case:  # a special token's name in other letters must not become one
            marked = pc.if_else(pc.match_substring(marked, "<|"), marked, pc.ascii_lower(marked))
        marked = pc.replace_substring_regex(marked, AFTER_WORD, rf"\1{CUT}\2")
        lists = pc.split_pattern(pc.replace_substring(marked, " ", CUT + " "), CUT)
        coded = lists.flatten().dictionary_encode()
        ids, sizes = self._gather(self._known(coded.dictionary.to_pylist()), coded.indices.to_numpy())
        ends = np.concatenate([[0], np.cumsum(sizes)])[lists.offsets.to_numpy() - lists.offsets[0].as_py()]
        if not (rows := np.flatnonzero(whole.to_numpy(zero_copy_only=False))).size:
            return ids, ends
        parts = np.split(ids, ends[1:-1])
        for i, own in zip(rows, self._library(texts.take(pa.array(rows)).to_pylist())):
            parts[i] = np.frombuffer(own, "<u4")
        return np.concatenate(parts), np.concatenate([[0], np.cumsum([len(p) for p in parts])])

    @staticmethod
    def _gather(values: list[bytes], which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        lengths = np.fromiter(map(len, values), np.int64, len(values)) // 4
        starts = np.cumsum(lengths) - lengths
        sizes = lengths[which]
        first = np.repeat(starts[which] - (np.cumsum(sizes) - sizes), sizes)
        return np.frombuffer(b"".join(values), "<u4")[first + np.arange(len(first))], sizes
