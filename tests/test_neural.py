"""Fixed-length encoding (built-in and with a user-supplied tokenizer) and
scoring with a user-supplied model."""

import numpy as np
from pyspark.sql import functions as F

from textmod.functions import lexicons as lx
from textmod.operators import neural as N


def test_encode_shapes_and_markers(spark):
    docs = spark.createDataFrame([("a", "Hello hello world"), ("b", ""), ("c", "x " * 300)], "k string, text string")
    vocab = N.fit_token_vocabulary(docs, "text", size=7)
    got = {r["k"]: r for r in N.encode(docs, vocab, ["k"], "text").collect()}
    for r in got.values():
        assert len(r["input_ids"]) == N.MAX_LEN and len(r["attention_mask"]) == N.MAX_LEN
        assert r["input_ids"][0] == N.CLS
    assert got["b"]["input_ids"][:3] == [N.CLS, N.SEP, N.PAD] and sum(got["b"]["attention_mask"]) == 2
    assert sum(got["c"]["attention_mask"]) == N.MAX_LEN and got["c"]["input_ids"][-1] == N.SEP
    a = got["a"]["input_ids"]
    assert a[1] == a[2] and a[3] != N.UNK


def test_encode_with_user_tokenizer(spark, tmp_path):
    from tokenizers import Tokenizer
    from tokenizers.models import WordLevel
    from tokenizers.pre_tokenizers import Whitespace
    # A made-up word-level tokenizer standing in for a user's subword tokenizer.
    tok = Tokenizer(WordLevel({"[PAD]": 0, "[UNK]": 1, "hello": 2, "world": 3}, unk_token="[UNK]"))
    tok.pre_tokenizer = Whitespace()
    path = str(tmp_path / "tok.json")
    tok.save(path)
    docs = spark.createDataFrame([("a", "hello there world")], "k string, text string")
    r = N.encode_with_tokenizer(docs, path, ["k"], "text", max_len=6).first()
    assert r["input_ids"] == [2, 1, 3, 0, 0, 0] and r["attention_mask"] == [1, 1, 1, 0, 0, 0]


def test_score_with_user_model(spark):
    docs = spark.createDataFrame([("a", "bad bad"), ("b", "!!!")], "k string, text string")
    vocab = N.fit_token_vocabulary(docs, "text", size=10)
    enc = N.encode(docs, vocab, ["k"], "text").join(docs, "k")

    def factory():
        def model(ids, mask):
            return np.tile(np.array([2.0, 0.0, -2.0, 0.0, 0.0, 0.0]), (ids.shape[0], 1))
        return model

    got = {r["k"]: r for r in N.score_with_model(enc, factory, ["k"], guard="text").collect()}
    assert abs(got["a"]["toxic"] - 1 / (1 + np.exp(-2))) < 1e-12 and got["a"]["severe_toxic"] == 0.5
    assert all(got["b"][l] == 0.0 for l in lx.LABELS)
