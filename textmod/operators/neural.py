"""Fixed-length encoding of text for neural models, and scoring with a
user-supplied model.

Encoding is built-in Spark work: word tokens are looked up in a token
vocabulary (capped, hence broadcast), truncated to the model length with room
for the start and end markers, padded, and given an attention mask. A
user-supplied subword tokenizer (a ``tokenizers`` JSON file) can replace the
word tokens; it runs over Arrow batches, loaded once per task. Scoring with a
user-supplied model also runs over Arrow batches: the model is loaded once per
task, its six logits become sigmoids by position."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textmod.functions import lexicons as lx
from textmod.functions.text import clean_multilingual
from textmod.operators.ranking import positions

MAX_LEN = 128
VOCAB_SIZE = 30_000
PAD, UNK, CLS, SEP = 0, 1, 2, 3
SPECIAL_TOKENS = ("[PAD]", "[UNK]", "[CLS]", "[SEP]")
TOKEN_PATTERN = r"[\p{L}\p{N}_]+"


def word_tokens(text: str = "text") -> F.Column:
    return F.regexp_extract_all(F.lower(F.coalesce(F.col(text), F.lit(""))), F.lit(TOKEN_PATTERN), 0)


def fit_token_vocabulary(docs: DataFrame, text: str = "text", size: int = VOCAB_SIZE) -> DataFrame:
    """(token, id): the ``size - 4`` most frequent word tokens (ties by token),
    numbered after the four special tokens."""
    counts = docs.select(F.explode(word_tokens(text)).alias("token")).groupBy("token").agg(
        F.count(F.lit(1)).alias("n"))
    bucket = F.struct((-F.col("n")).alias("n"), F.substring("token", 1, 1).alias("c"))
    ranked = positions(counts, [F.col("n").desc(), F.col("token")], bucket, name="_r")
    keep = ranked.filter(F.col("_r") <= size - len(SPECIAL_TOKENS))
    return keep.select("token", (F.col("_r") + len(SPECIAL_TOKENS) - 1).cast("int").alias("id"))


def encode(docs: DataFrame, vocabulary: DataFrame, keys: Sequence[str], text: str = "text",
           max_len: int = MAX_LEN) -> DataFrame:
    """(keys..., input_ids, attention_mask): [CLS] + the first max_len - 2
    token ids (unknown tokens map to [UNK]) + [SEP], padded with [PAD] to
    ``max_len``. ``docs`` holds one row per key."""
    keys = list(keys)
    parted = docs.select(*keys, F.slice(word_tokens(text), 1, max_len - 2).alias("_t")).repartition(*keys)
    ex = parted.select(*keys, F.posexplode("_t").alias("_pos", "token"))
    ids = ex.join(F.broadcast(vocabulary), "token", "left").withColumn("id", F.coalesce("id", F.lit(UNK)))
    grouped = ids.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("_pos", "id"))).alias("_e"))
    j = parted.select(*keys).join(grouped, keys, "left")
    body = F.coalesce(F.col("_e.id"), F.array().cast("array<int>"))
    n = F.size(body) + 2
    pad = F.array_repeat(F.lit(PAD), F.lit(max_len) - n)
    input_ids = F.concat(F.array(F.lit(CLS)), body, F.array(F.lit(SEP)), pad)
    mask = F.concat(F.array_repeat(F.lit(1), n), F.array_repeat(F.lit(0), F.lit(max_len) - n))
    return j.select(*keys, input_ids.cast("array<int>").alias("input_ids"),
                    mask.cast("array<int>").alias("attention_mask"))


def encode_with_tokenizer(docs: DataFrame, tokenizer_file: str, keys: Sequence[str], text: str = "text",
                          max_len: int = MAX_LEN) -> DataFrame:
    """The same encoding with a user-supplied ``tokenizers`` JSON tokenizer
    (its own special tokens, truncation and padding to ``max_len``)."""
    keys = list(keys)
    schema = docs.select(*keys).schema.simpleString()[len("struct<"):-1].replace(":", " ")
    schema += ", input_ids array<int>, attention_mask array<int>"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from tokenizers import Tokenizer
        tok = Tokenizer.from_file(tokenizer_file)
        tok.enable_truncation(max_len)
        tok.enable_padding(length=max_len)
        for pdf in batches:
            enc = tok.encode_batch([t or "" for t in pdf[text].tolist()])
            out = pdf[keys].copy()
            out["input_ids"] = [e.ids for e in enc]
            out["attention_mask"] = [e.attention_mask for e in enc]
            yield out

    return docs.select(*keys, text).mapInPandas(run, schema)


def score_with_model(encoded: DataFrame, model_factory: Callable[[], Callable[[np.ndarray, np.ndarray], np.ndarray]],
                     keys: Sequence[str], guard: str | None = "text") -> DataFrame:
    """(keys..., six scores) from a user-supplied model.

    ``model_factory()`` is called once per task and returns a function from
    (input_ids, attention_mask) arrays of shape (n, max_len) to logits of shape
    (n, >= 6); logits become sigmoids and map to the labels by position. When
    ``guard`` names a text column, rows whose multilingual cleaning is empty
    score 0 on every label."""
    keys = list(keys)
    cols = [*keys, "input_ids", "attention_mask"]
    if guard:
        encoded = encoded.withColumn("_empty", clean_multilingual(F.col(guard)) == "")
        cols.append("_empty")
    schema = encoded.select(*keys).schema.simpleString()[len("struct<"):-1].replace(":", " ")
    schema += ", " + ", ".join(f"{l} double" for l in lx.LABELS)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = model_factory()
        for pdf in batches:
            ids = np.stack(pdf["input_ids"].to_numpy()) if len(pdf) else np.zeros((0, MAX_LEN), dtype=np.int64)
            mask = np.stack(pdf["attention_mask"].to_numpy()) if len(pdf) else np.zeros((0, MAX_LEN), dtype=np.int64)
            logits = np.asarray(model(ids, mask), dtype=float)[:, : len(lx.LABELS)] if len(pdf) else \
                np.zeros((0, len(lx.LABELS)))
            probs = 1.0 / (1.0 + np.exp(-logits))
            if "_empty" in pdf:
                probs[pdf["_empty"].to_numpy(dtype=bool)] = 0.0
            out = pdf[keys].copy()
            for i, l in enumerate(lx.LABELS):
                out[l] = probs[:, i]
            yield out

    return encoded.select(*cols).mapInPandas(run, schema)
