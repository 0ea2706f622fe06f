"""Cleaning and text helpers against a plain-Python statement of the same rules."""

import re

import pytest
from pyspark.sql import functions as F

from textmod.functions import lexicons as lx
from textmod.functions.text import (clean_multilingual, clean_signal_preserving, clean_strict, preview,
                                    single_line, trim_space, word_count)

URL = re.compile(r"(?:http|www)\S+")
TAG = re.compile(r"<[^>\n]*>")
TEMPLATE = re.compile(r"\{\{[^\n]*?\}\}")
DIGIT_WORD = re.compile(r"\w*\d\w*")


def py_strict(text):
    t = (text or "").lower()
    t = TAG.sub("", t)
    t = URL.sub("", t)
    t = DIGIT_WORD.sub("", t)
    t = re.sub(r"[^a-z]", " ", t)
    return " ".join(w for w in t.split() if w not in lx.STOP_WORDS)


def py_multilingual(text):
    t = (text or "").replace("İ", "i").lower()
    t = TAG.sub("", t)
    t = URL.sub("", t)
    t = re.sub(r"[^a-zığüşöç]", " ", t)
    return " ".join(w for w in t.split() if w not in lx.STOP_WORDS)


def py_preserving(text):
    t = (text or "").lower()
    t = TEMPLATE.sub("", t)
    t = TAG.sub("", t)
    t = URL.sub("", t)
    t = re.sub(r"[^a-z]", " ", t)
    reduced = set(lx.STOP_WORDS) - set(lx.PROTECTED_WORDS)
    return " ".join(w for w in t.split() if len(w) >= 2 and w not in reduced)


# Made-up comments covering the cleaning edge cases.
CASES = [
    None, "", "   ", "the and of it", "😀😀 🔥", "hel<b>lo</b> world", "a <tag\nspanning> line",
    "see http://x.y/z now", "visit www.site.com/a?b=1 today", "abc123 and 4you but not you4 x1y",
    "you f*** idiot", "{{cite web}} template {{x}} end", "İSTANBUL güzel şehir ışık", "Idiot idiot IDIOT!!",
    "awwww that is cute", "tabs\tand\nnewlines\r\nhere", "Çok GÜZEL, değil mi?", "naïve café résumé",
    "I would never do that, you know", "<<nested>> <unclosed tag", "ALL CAPS SHOUTING HERE", "x" * 3000 + " end",
]


@pytest.fixture(scope="module")
def cleaned(spark):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(CASES)], "id int, text string")
    rows = df.select("id", clean_strict(F.col("text")).alias("s"), clean_multilingual(F.col("text")).alias("m"),
                     clean_signal_preserving(F.col("text")).alias("p")).collect()
    return {r["id"]: r for r in rows}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_cleaners_match_python_rules(cleaned, i):
    text = CASES[i]
    assert cleaned[i]["s"] == py_strict(text)
    assert cleaned[i]["m"] == py_multilingual(text)
    assert cleaned[i]["p"] == py_preserving(text)


def test_deletions_fuse_neighbours(spark):
    df = spark.createDataFrame([("hel<b>lo wor<i>ld",)], "t string")
    assert df.select(clean_strict(F.col("t"))).first()[0] == "hello world"


def test_helpers(spark):
    df = spark.createDataFrame([("   hi there\t\r\n", "a\r\nb\nc", "abcdef")], "a string, b string, c string")
    r = df.select(trim_space("a").alias("a"), single_line("b").alias("b"), preview("c", 3).alias("p"),
                  preview("c", 3, True).alias("pe"), preview("c", 10).alias("full"),
                  word_count(F.lit("")).alias("w0"), word_count(F.lit("one two")).alias("w2")).first()
    assert r["a"] == "hi there"
    assert r["b"] == "a  b c"
    assert (r["p"], r["pe"], r["full"]) == ("abc", "abc...", "abcdef")
    assert (r["w0"], r["w2"]) == (0, 2)
