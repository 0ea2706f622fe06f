"""Byte-level BPE from a rank file: encoding to ids and decoding back to bytes.

The tokenizers library works on characters, so every byte stands for one printable
character. The merge list that the library needs follows from the ranks."""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from textmod.llm.common import frees_memory, share_file, text_slices
from textmod.llm.pieces import PieceEncoder

# The split pattern published with the rank files: contractions, words, numbers,
# punctuation and white space.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# Each task starts with an empty memory of pieces, so that idle workers hold none.
ENCODER_PIECES = 100_000
# Bytes of text to encode at a time. A worker needs some 40 MB less than with 2.5 MB, and no more time.
TEXT_BYTES = 1_000_000


def byte_characters() -> list[str]:
    """The character that stands for each byte value: printable Latin-1 characters for
    themselves, the others by the characters from U+0100 on."""
    plain = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    spare = iter(range(256, 512))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes and their ids from lines of ``base64 id``."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


def last_merge(token: bytes, ranks: dict[bytes, int]) -> tuple[bytes, bytes]:
    """The two parts that the last merge joins into ``token``: what merging by rank
    leaves when only tokens of lower rank may form."""
    parts = [bytes([b]) for b in token]
    while len(parts) > 2:
        rank, at = min((ranks.get(a + b, len(ranks) + 256), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
        if rank >= ranks[token]:
            raise ValueError(f"no merges lead to the token {token!r}")
        parts[at:at + 2] = [parts[at] + parts[at + 1]]
    return parts[0], parts[1]


def build_tokenizer(ranks: dict[bytes, int], pattern: str = PATTERN) -> Tokenizer:
    """A tokenizer without special tokens that merges by ``ranks``."""
    characters = byte_characters()
    text = lambda token: "".join(characters[b] for b in token)
    merges = [tuple(map(text, last_merge(t, ranks))) for t in sorted(ranks, key=ranks.get) if len(t) > 1]
    tokenizer = Tokenizer(models.BPE(vocab={text(t): r for t, r in ranks.items()}, merges=merges))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence([
        pre_tokenizers.Split(Regex(pattern), "isolated"),
        pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
    return tokenizer


@lru_cache(maxsize=2)
def rank_tokenizer(content: bytes, pattern: str) -> Tokenizer:
    return build_tokenizer(read_ranks(content), pattern)


@lru_cache(maxsize=2)
def token_table(content: bytes) -> list[bytes]:
    """Token bytes by id; ids that the file leaves out are empty."""
    ranks = read_ranks(content)
    table = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        table[rank] = token
    return table


def character_starts(text: bytes, tokens: list[bytes]) -> np.ndarray:
    """For each token the index of the character that holds its first byte. Tokens that
    split a character share its index."""
    leads = np.frombuffer(text, np.uint8) & 0xC0 != 0x80
    sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
    return (np.cumsum(leads) - 1)[np.cumsum(sizes) - sizes].astype("<i4")


def token_bytes(ids: np.ndarray, table: list[bytes]) -> bytes:
    return b"".join(map(table.__getitem__, ids.tolist()))


def encode_texts(docs: DataFrame, ranks_path: str, pattern: str = PATTERN, offsets: bool = False, decoded: bool = False) -> DataFrame:
    """Token ids of every text: doc_id, n_tokens and token_ids (little-endian unsigned
    32-bit integers). ``offsets`` adds char_starts, the character index at which each
    token starts (little-endian signed 32-bit integers), and ``decoded`` the bytes that the ids
    decode to, as ``decode_ids`` gives them.

    Whole texts are encoded, one result row for each input row; a null or empty text has
    no tokens. Other columns of ``docs`` are ignored."""
    shared = share_file(docs.sparkSession, ranks_path)

    @frees_memory
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(rank_tokenizer(shared.value, pattern), cache_pieces=ENCODER_PIECES)
        table = token_table(shared.value)
        for batch in (part for whole in batches for part in text_slices(whole, "text", TEXT_BYTES)):
            ids, starts = encoder.encode(batch["text"])
            own = [ids[a:b] for a, b in zip(starts, starts[1:])]
            columns = [batch["doc_id"], pa.array(np.diff(starts), pa.int64()), pa.array([x.tobytes() for x in own], pa.binary())]
            if offsets:
                columns.append(pa.array([character_starts((t or "").encode(), [table[i] for i in x]).tobytes()
                                         for t, x in zip(batch["text"].to_pylist(), own)], pa.binary()))
            if decoded:
                columns.append(pa.array([token_bytes(x, table) for x in own], pa.binary()))
            yield pa.RecordBatch.from_arrays(columns, names)

    names = ["doc_id", "n_tokens", "token_ids", *["char_starts"] * offsets, *["decoded"] * decoded]
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_tokens bigint, token_ids binary" + ", char_starts binary" * offsets + ", decoded binary" * decoded
    return docs.select("doc_id", "text").mapInArrow(encode, schema)


def decode_ids(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """``encoded`` with one more column, decoded: the bytes that token_ids stand for.

    Single tokens may hold part of a character, so the result is bytes; a whole text
    casts to a string without loss. Null ids decode to null, unknown ids raise an error."""
    shared = share_file(encoded.sparkSession, ranks_path)

    @frees_memory
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = token_table(shared.value)
        for batch in (part for whole in batches for part in text_slices(whole, "token_ids")):
            texts = [None if ids is None else token_bytes(np.frombuffer(ids, "<u4"), table)
                     for ids in batch["token_ids"].to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], [*batch.schema.names, "decoded"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(decode, f"{kinds}, decoded binary")
