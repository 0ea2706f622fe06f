"""The training-data operators against plain Python over one small corpus. Its texts are random words made up for the
tests: fresh ones, copies, copies with a few changed words, and texts that quote benchmark items."""

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from textmod.llm import byte_bpe, decontaminate, exact_dedup, lm_score, near_dedup

SPACE = "\x20\x09-\x0D"
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def invented_texts():
    draw = random.Random(5)
    vocabulary = [f"word{i}" for i in range(60)] + ["Ünal", "It's", "naïve,", "x y", "(1999)", "😀"]
    fresh = lambda n: [draw.choice(vocabulary) for _ in range(n)]
    items = [" ".join(fresh(n)) for n in (3, 9, 10, 14, 30, 30)] + [None, "", "..."]
    texts = [None, "", " \n", "one", "ONE", "a b c d"]
    while len(texts) < 240:
        words = fresh(draw.choice([4, 12, 60, 150]))
        kind = draw.randrange(4)
        if kind == 1:
            words = (draw.choice(texts) or "").upper().split(" ")
        elif kind == 2:
            words = (draw.choice(texts) or "").split(" ")
            for _ in range(draw.randrange(1, 4)):
                words[draw.randrange(len(words))] = draw.choice(vocabulary)
        elif kind == 3:
            words += (items[draw.randrange(6)].split(" ") * 2)[:draw.choice([8, 10, 40])] + fresh(3)
        texts.append(" ".join(words))
    return texts, items


TEXTS, ITEMS = invented_texts()


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").repartition(5).cache()


def words_of(text, pattern=f"[^{SPACE}]+"):
    return re.findall(pattern, (text or "").translate(UPPER))


def test_exact_duplicates(docs):
    groups = {}
    for i, text in enumerate(TEXTS):
        groups.setdefault((text or "").translate(UPPER), []).append(i)
    want = {i: (ids[-1], len(ids), i == ids[-1]) for ids in groups.values() for i in ids}
    assert {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in exact_dedup.exact_duplicates(docs).collect()} == want


def test_near_duplicates(docs):
    words = [words_of(t) for t in TEXTS]
    sets = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for w in words]
    smallest = list(range(len(sets)))
    for a, own in enumerate(sets):
        for b in range(a):
            if 100 * len(own & sets[b]) >= 85 * len(own | sets[b]) > 0:
                low, high = sorted((smallest[a], smallest[b]))
                smallest = [low if s == high else s for s in smallest]
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in near_dedup.near_duplicates(docs, percent=85).collect()}
    assert got == {i: (len(s), smallest[i], smallest[i] == i) for i, s in enumerate(sets)}


def test_benchmark_windows(spark, docs):
    letters = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    items = [words_of(t, letters) for t in ITEMS]
    windows = {}
    for i, w in enumerate(items):
        for at in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[at:at + 10]), set()).add(str(i))
    want = {}
    for i, text in enumerate(TEXTS):
        own, hit, found = words_of(text, letters), set(), set()
        for size in {len(w) for w in windows}:
            for at in range(len(own) - size + 1):
                if (ids := windows.get(tuple(own[at:at + size]))):
                    hit |= set(range(at, at + size))
                    found |= ids
        want[i] = len(own), len(hit), sorted(found)
    table = spark.createDataFrame([(str(i), t) for i, t in enumerate(ITEMS)], "item_id string, text string")
    got = {r["doc_id"]: (r["n_words"], r["n_hit"], list(r["items"])) for r in decontaminate.benchmark_hits(docs, table).collect()}
    assert got == want and any(n for _, n, _ in want.values())


def test_byte_level_ids(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as f:
        library = tiktoken.Encoding("ranks", pat_str=byte_bpe.PATTERN, mergeable_ranks=byte_bpe.read_ranks(f.read()), special_tokens={})
    for row in byte_bpe.encode_texts(docs, path).collect():
        assert np.frombuffer(row["token_ids"], "<u4").tolist() == library.encode_ordinary(TEXTS[row["doc_id"]] or "")


def test_word_baseline_of_language_model_scores(docs):
    learns = [i % 3 != 0 for i in range(len(TEXTS))]
    tokens = [[*words_of(t), None] for t in TEXTS]
    counts = Counter(w for own, use in zip(tokens, learns) if use for w in own)
    total, distinct = sum(counts.values()), len(counts)
    price = lambda w: math.log10((counts[w] + 1) / (total + distinct + 1))
    got = {r["doc_id"]: r for r in lm_score.score_texts(docs, F.col("doc_id") % 3 != 0).collect()}
    assert len(got) == len(TEXTS)
    for i, own in enumerate(tokens):
        row = got[i]
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert row["base_score"] == pytest.approx(sum(map(price, own))) and row["score"] <= 0
