"""The training-data operators against brute force, exact round trips and odd rows: nulls,
empty and very long texts, ties, repeated rows, empty tables and clashing column names.
All texts are made up for the tests."""

import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from textmod.llm import (byte_bpe, context_tree, decontaminate, exact_dedup, language, line_dedup, lm_score, near_dedup,
                         token_count, token_store, url_filter)
from textmod.llm.components import connected_components
from textmod.llm.elias_fano import EliasFano
from textmod.llm.pieces import PieceEncoder
from pyspark.sql import functions as F

LONG = "many words in a row " * 8_000
TEXTS = [None, "", "  \n", "One two THREE four five six.", "one two three four five six.", "É one", "é one", LONG, LONG, "x" * 200_000]


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def words(n, seed):
    draw = random.Random(seed)
    return [f"w{draw.randrange(5000)}" for _ in range(n)]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, t, "src", "clash", 1) for i, t in enumerate(TEXTS)] + [(None, "no id", None, None, None)] + [(4, TEXTS[4], "src", "clash", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, kept string, n int")


def test_exact_duplicates(spark, odd):
    got = exact_dedup.exact_duplicates(odd).collect()
    verdict = {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in got}
    assert len(got) == len(TEXTS) + 2
    assert verdict[0] == (1, 2, False) and verdict[3] == (4, 3, False) and verdict[4] == (4, 3, True)
    assert verdict[5] == (5, 1, True) and verdict[7] == (8, 2, False) and verdict[None] == (None, 1, True)
    assert exact_dedup.exact_duplicates(odd.limit(0)).count() == 0


def test_elias_fano_finds_every_value():
    for values in ([], [0], [0, 0, 0], sorted(random.Random(1).randrange(10**6) for _ in range(3000)), list(range(1000))):
        coded = EliasFano.encode(np.array(values, np.int64))
        assert coded.values().tolist() == values
        assert [coded.select(i) for i in range(len(values))] == values


def test_token_store_round_trip(spark, odd, tmp_path):
    path, out = tokenizer_path("word_bpe_49k.json"), str(tmp_path / "store")
    token_store.write_token_store(odd, path, out, end_id=2, ignore_case=True)
    got = sorted(token_store.read_token_store(spark, out).collect(), key=lambda r: r["start"])
    library, start = Tokenizer.from_file(path), 0
    texts = dict(enumerate(TEXTS)) | {None: "no id"}
    for row in got:
        want = library.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids + [2]
        assert (row["start"], row["n_tokens"], np.frombuffer(row["token_ids"], "<u4").tolist()) == (start, len(want), want)
        start += len(want)
    assert [r["doc_id"] for r in got] == [None, 0, 1, 2, 3, 4, 4, *range(5, 10)]


@pytest.mark.parametrize("name, ignore_case", [("byte_bpe_50k.json", False), ("word_bpe_49k.json", True)])
def test_pieces_equal_the_library(name, ignore_case):
    draw = random.Random(2)
    parts = [*"abAB  ..,\n\t\r's09É ", "é", "\x1c", "\x00", " ", "　", "<|endoftext|>", "<|EndOfText|>", "'ll", "İ", "Σ", "😀"]
    texts = ["".join(draw.choices(parts, k=draw.randrange(30))) for _ in range(5000)] + [None, ""]
    library = Tokenizer.from_file(tokenizer_path(name))
    ids, starts = PieceEncoder(library, ignore_case, cache_pieces=500).encode(pa.array(texts))
    want = [e.ids for e in library.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    assert [ids[a:b].tolist() for a, b in zip(starts, starts[1:])] == want


def test_huge_texts_are_spliced_exactly(spark, odd):
    library = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    for text in (LONG, "x" * 5000 + " y" * 900, "a  b\n\n c<|endoftext|> é " * 700, "no_spaces" * 900):
        for chunk, overlap in ((50, 2), (997, 16)):
            assert token_count.count_spliced(text, library, chunk, overlap) == len(library.encode(text, add_special_tokens=False).ids)
    got = {r["doc_id"]: (r["n_bytes"], r["n_tokens"]) for r in token_count.count_tokens(odd, tokenizer_path("byte_bpe_50k.json")).collect()}
    assert got[0] == (0, 0) and got[7] == (len(LONG), len(library.encode(LONG, add_special_tokens=False).ids))


def test_byte_bpe_round_trip_and_offsets(spark, odd):
    path = tokenizer_path("byte_bpe_50k.tiktoken")
    rows = byte_bpe.decode_ids(byte_bpe.encode_texts(odd, path, offsets=True), path).collect()
    texts = dict(enumerate(TEXTS)) | {None: "no id"}
    assert all(bytes(r["decoded"]).decode() == (texts[r["doc_id"]] or "") for r in rows)
    emoji = spark.createDataFrame([(1, "é 🜂!")], "doc_id long, text string")
    starts = np.frombuffer(byte_bpe.encode_texts(emoji, path, offsets=True).first()["char_starts"], "<i4")
    assert starts[0] == 0 and starts[-1] == 3 and np.all(np.diff(starts) >= 0) and 2 in starts


def test_near_duplicates_follow_chains_and_hubs(spark, odd):
    base = words(200, 1)
    edit = lambda at: [*base[:at], "new", *base[at + 1:]]
    copies = [edit(i) for i in range(5, 195, 6)]  # each is close to base, few are close to each other
    texts = [" ".join(t) for t in (*copies[:10], base, *copies[10:], words(200, 2))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["component_id"] for r in near_dedup.near_duplicates(docs, percent=93).collect()}
    assert set(got.values()) == {0, len(texts) - 1}
    marks = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in near_dedup.near_duplicates(odd).collect()}
    assert marks[0] == (0, 0, True) and marks[2] == (0, 2, True) and marks[4] == (2, 3, False) and marks[8][1:] == (7, False)
    assert near_dedup.near_duplicates(odd.limit(0)).count() == 0


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7), (None, 3)], "a long, b long")
    got = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert got == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def test_windows_are_found_wherever_they_stand(spark, odd):
    item = words(14, 3)
    texts = [" ".join(item), "a " + ", ".join(item[2:12]).upper(), " ".join(item[:9]), "Short item!", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, "short, item"), (3, None), (10, "SHORT item")], "item_id long, text string")
    got = {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in decontaminate.benchmark_hits(docs, benchmark).collect()}
    assert got == {0: (14, 14, ["1"]), 1: (11, 10, ["1"]), 2: (9, 0, []), 3: (2, 2, ["10", "2"]), 4: (0, 0, []), 5: (0, 0, [])}
    assert decontaminate.benchmark_hits(odd, benchmark.limit(0)).where("n_hit > 0").count() == 0


def test_boilerplate_goes_and_copies_stay(spark, odd):
    rows = [(i, f"Share this page\n{' '.join(words(9, i))}\n\nown {i}", f"s{i}", i) for i in range(12)]
    rows += [(20 + i, "copied everywhere\nas a whole", f"s{i}", i) for i in range(12)] + [(40, None, "s1", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_removed int")
    got = {r["doc_id"]: (r["text"], r["n_removed"]) for r in line_dedup.remove_shared_lines(docs).collect()}
    assert all(got[i] == (rows[i][1].removeprefix("Share this page\n"), 1) for i in range(12))
    assert got[20] == ("copied everywhere\nas a whole", 0) and got[40] == (None, 0)
    assert line_dedup.remove_shared_lines(odd).columns == [*odd.columns, "n_removed"]


def test_boilerplate_leaves_short_pages_too(spark):
    notice = "All rights reserved by the owners of this page and its parts"
    rows = [(i, f"own {i}\n{notice}", f"s{i}") for i in range(12)]
    got = line_dedup.remove_shared_lines(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert {(r["doc_id"], r["text"], r["n_removed"]) for r in got} == {(i, f"own {i}", 1) for i in range(12)}


def near_copies_on_sites(n):
    """An article of 20 lines with one line changed in each copy, a notice under all of them, and other pages with it."""
    article = [" ".join(words(12, 100 + i)) for i in range(20)]
    edit = lambda i: "\n".join([*article[:i % 20], f"changed {i} " + " ".join(words(8, 500 + i)), *article[i % 20 + 1:]])
    other = lambda i: "\n".join(" ".join(words(12, 1000 * i + j)) for j in range(10))
    notice = "All rights reserved by the owners"
    return [(i, f"{edit(i)}\n{notice}", f"s{i}") for i in range(n)] + [(1000 + i, f"{other(i + 1)}\n{notice}", f"s{i}") for i in range(12)], notice


@pytest.mark.parametrize("n", [12, 150])
def test_near_copies_of_an_article_keep_their_lines(spark, n):
    rows, notice = near_copies_on_sites(n)
    got = line_dedup.remove_shared_lines(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert {r["doc_id"]: r["text"] for r in got} == {i: text.removesuffix("\n" + notice) for i, text, _ in rows}


def test_pipeline_keeps_one_of_an_article_on_many_sites(spark):
    rows, notice = near_copies_on_sites(12)
    docs = spark.createDataFrame([(i, text, "en", site, len(text)) for i, text, site in rows], "doc_id long, text string, lang string, source string, n_chars int")
    lines = corpus_pipeline.own_lines(spark, docs, "")
    kept = {r["doc_id"]: r for r in corpus_pipeline.one_of_each(spark, lines, "").collect()}
    assert lines.columns == docs.columns and set(kept) == {0, *range(1000, 1012)}
    assert kept[0]["text"] == rows[0][1].removesuffix("\n" + notice) and kept[0]["n_chars"] == len(kept[0]["text"])


def test_blocks_reach_aliases_unless_allowed(spark):
    rules = spark.createDataFrame([("bad.net", "/", "block"), ("bad.net", "/ok/", "allow")], "host string, path string, action string")
    urls = ["http://a.org/x", "http://www.BAD.net/y?q", "http://b.org/", "http://bad.net/ok/1", "http://notbad.net/", None, "no scheme"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    links = spark.createDataFrame([(urls[0], urls[1]), (urls[2], urls[3]), (urls[2], "http://bad.net/gone")], "url string, target string")
    got = {r["page_id"]: (r["host"], r["rule"], r["verdict"]) for r in url_filter.judge_pages(pages, rules, links).collect()}
    assert got == {0: ("a.org", None, "block"), 1: ("www.bad.net", "bad.net/", "block"), 2: ("b.org", None, "allow"),
                   3: ("bad.net", "bad.net/ok/", "allow"), 4: ("notbad.net", None, "allow"), 5: ("", None, "allow"), 6: ("", None, "allow")}


def test_languages_of_mixed_and_odd_texts(spark, odd):
    draw = random.Random(5)
    speak = lambda tail, n: " ".join("".join(draw.choices("abdegklmnorst", k=4)) + tail for _ in range(n))
    rows = [(i, speak(tail, 60), lang) for i in range(120) for lang, tail in ((("aa", "zan"), ("bb", "quo"))[i % 2],)]
    docs = spark.createDataFrame(rows + [(200, speak("zan", 30) + " " + speak("quo", 20), None), (201, "12 34!", "aa"), (202, None, "bb")], "doc_id long, text string, lang string")
    got = {r["doc_id"]: r for r in language.identify_languages(docs, F.col("doc_id") < 80, words=True).collect()}
    assert all(got[i]["lang_pred"] == ("aa", "bb")[i % 2] for i in range(80, 120))
    assert got[200]["word_langs"] == ["aa"] * 30 + ["bb"] * 20 and 0.5 < got[200]["score"] < 0.7
    assert [(got[i]["lang_pred"], got[i]["score"]) for i in (201, 202)] == [("und", 0.0)] * 2
    untaught = language.identify_languages(odd.withColumn("lang", F.lit(None).cast("string")), F.lit(True)).collect()
    assert len(untaught) == len(TEXTS) + 2 and {r["lang_pred"] for r in untaught} == {"und"}


def test_clear_texts_in_three_languages_stay(spark):
    draw = random.Random(6)
    speak = lambda tail, n: " ".join("".join(draw.choices("abdegklmnorst", k=4)) + tail for _ in range(n))
    rows = [(i, speak(("zan", "quo", "fip")[i % 3], 60), ("aa", "bb", "cc")[i % 3]) for i in range(120)]
    mixed = " ".join([speak("zan", 40), speak("quo", 30), speak("fip", 30)])
    docs = spark.createDataFrame(rows + [(200, mixed, None), (201, "12 34!", None)], "doc_id long, text string, lang string")
    kept = {r["doc_id"] for r in corpus_pipeline.known_language(spark, docs, "").collect()}
    assert kept == {*range(120), 200}


def test_context_tree_gives_probabilities(spark, odd):
    docs = spark.createDataFrame([(i, " ".join(words(50, i))) for i in range(60)] + [(60, None), (61, "zzz qqq")], "doc_id long, text string")
    got = {r["doc_id"]: r for r in lm_score.score_texts(docs, F.col("doc_id") < 40).collect()}
    assert got[50]["score"] > got[50]["n_tokens"] * -6 and got[60]["n_tokens"] == 1 and got[60]["score"] <= 0
    assert got[61]["score"] / 8 < got[50]["score"] / len(" ".join(words(50, 50))) and got[61]["n_known"] == 1
    blind = lm_score.score_texts(odd, F.lit(False)).where("doc_id = 5").first()
    assert blind["score"] == pytest.approx(-np.log10(256) * (len("É one".encode()) + 1), rel=1e-4)
    assert (blind["n_known"], blind["train_tokens"], blind["base_score"]) == (0, 0, 0)
    patterns, times = np.arange(256), np.bincount([97] * 9 + [98], minlength=256)
    _, top = context_tree.weigh(context_tree.decisions(patterns, times)[0], context_tree.DEPTH, context_tree.TOP + 1)
    assert np.sum(10.0 ** context_tree.pattern_log10(patterns, times, context_tree.fit_top(top))) == pytest.approx(1, abs=1e-4)


def test_rare_contexts_count_in_large_corpora(spark, monkeypatch):
    monkeypatch.setattr(lm_score, "PATTERN_SHARE", 1 / 1000)
    monkeypatch.setattr(lm_score, "GROUP_PATTERNS", 500)
    rows = [(i, " ".join(words(200, i))) for i in range(200)] + [(i, "qzjxkv") for i in range(200, 204)] + [(300, "qzjxkv"), (301, "qzjxvk")]
    got = {r["doc_id"]: r["score"] for r in lm_score.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") < 300).collect()}
    assert got[300] == pytest.approx(got[200]) and got[300] > -7 and got[301] < got[300] - 2
