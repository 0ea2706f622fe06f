"""Benchmark decontamination as a prefix-filtered join.

A benchmark item is cut into windows of consecutive words. A text holds a window only if
it holds the window's rarest word, so only that word is looked up; where it stands
tells where the window would have to start. Windows that fit between the ends of
the text are then compared word by word."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textmod.llm.common import ascii_lower, checkpoint

WINDOW_WORDS = 10
# What separates words: ASCII characters other than letters and digits.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Windows that reach the executors at once, some 300 bytes each. Larger benchmarks take
# one pass over the texts for each such block.
BLOCK_WINDOWS = 200_000


def words_of(text: Column) -> Column:
    """The words of ``text`` with A-Z lower-cased; none for null."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), SEPARATORS), "")


def item_windows(benchmark: DataFrame, size: int) -> DataFrame:
    """(words, items): each distinct window and the items that contain it. An item of
    fewer words is one window; one without words has none."""
    items = benchmark.select("item_id", words_of(F.col("text")).alias("w")).where("size(w) > 0")
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - size + 1, F.lit(1)))
    cut = items.select("item_id", "w", F.explode(starts).alias("at")).select("item_id", F.slice("w", F.col("at"), size).alias("words"))
    return cut.groupBy("words").agg(F.collect_set(F.col("item_id").cast("string")).alias("items"))


def rarest_words(windows: DataFrame, words: DataFrame) -> DataFrame:
    """``windows`` with their rarest word in all texts (``words``, column word) and the
    index at which it stands in the window."""
    places = windows.select("window_id", F.posexplode("words").alias("offset", "word"))
    counts = words.join(F.broadcast(places.select("word").distinct()), "word").groupBy("word").count()
    ranked = places.join(counts, "word", "left").groupBy("window_id").agg(
        F.min(F.struct(F.coalesce("count", F.lit(0)).alias("n"), "word", "offset")).alias("rarest"))
    return windows.join(ranked, "window_id").where("rarest.n > 0").select("words", "items", "rarest.word", "rarest.offset")


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """One row for each row of ``docs`` (doc_id, text): doc_id, n_words, n_hit (words
    inside any window of the benchmark) and items (the item_ids whose windows occur, as sorted
    strings).

    ``benchmark`` has item_id and text. Both sides are split at ASCII characters other than
    letters and digits, with A-Z lower-cased. Null and blank texts have no words, and an empty
    benchmark hits nothing. Rows that share a doc_id share their hits. Other columns are ignored."""
    texts = docs.select("doc_id", words_of(F.col("text")).alias("w"))
    windows = checkpoint(item_windows(benchmark, window_words).withColumn("window_id", F.monotonically_increasing_id()))
    blocks = -(-windows.count() // BLOCK_WINDOWS)
    hits = None
    for block in range(blocks):
        own = windows.where(F.pmod(F.hash("words"), F.lit(blocks)) == block)
        rare = checkpoint(rarest_words(own, texts.select(F.explode("w").alias("word"))))
        start = F.col("at") - F.col("offset")
        fits = (start >= 0) & (start + F.size("words") <= F.size("w"))
        same = F.slice("w", F.greatest(start, F.lit(0)) + 1, F.size("words")) == F.col("words")
        found = (texts.select("doc_id", "w", F.posexplode("w").alias("at", "word")).join(F.broadcast(rare), "word")
                 .where(fits & same).select("doc_id", start.alias("start"), F.size("words").alias("n"), "items"))
        hits = found if hits is None else hits.union(found)
    counted = texts.select("doc_id", F.size("w").cast("long").alias("n_words"))
    if hits is None:
        return counted.withColumns({"n_hit": F.lit(0).cast("long"), "items": F.array().cast("array<string>")})
    hits = checkpoint(hits)
    inside = hits.select("doc_id", F.explode(F.sequence("start", F.col("start") + F.col("n") - 1)).alias("at")).distinct().groupBy("doc_id").agg(F.count("at").alias("n_hit"))
    items = hits.select("doc_id", F.explode("items").alias("item")).distinct().groupBy("doc_id").agg(F.array_sort(F.collect_list("item")).alias("items"))
    found = inside.join(items, inside["doc_id"].eqNullSafe(items["doc_id"])).select(inside["doc_id"].alias("_doc"), "n_hit", "items")
    return counted.join(found, F.col("doc_id").eqNullSafe(F.col("_doc")), "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"))
