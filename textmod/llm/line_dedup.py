"""Removal of boilerplate lines that many sites share.

A HyperLogLog sketch for each line hash estimates on how many distinct sites the line
stands. Lines whose estimate is near the threshold are counted exactly.

The lines of an article that many sites carry are no boilerplate. Texts that hold common lines are
therefore sorted into groups of near copies, and the lines are counted again with one site for
each group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textmod.llm.common import checkpoint, join_groups
from textmod.llm.components import connected_components
from textmod.llm.decontaminate import words_of
from textmod.operators.joins import fits_broadcast, lookup_join

# Sites on which a line must stand to be boilerplate.
MIN_SITES = 10
# Base-2 logarithm of the sketch's buckets: a standard error of 3.3 per cent.
SKETCH_SIZE = 10
# Estimates within this share of the threshold are counted exactly.
NEAR = 0.15
# A text's sketch holds its LOWEST smallest hashes of five-word shingles. Texts that agree in one of KEYS
# parts of it, by the part's KEY_HASHES smallest, are compared. Near copies are those whose sketches
# overlap by NEAR_COPY_PERCENT: documents count as near duplicates from 80 per cent on, and a
# sketch may err by some four.
SHINGLE_WORDS = 5
LOWEST = 100
KEYS, KEY_HASHES = 16, 4
NEAR_COPY_PERCENT = 75
# Two hashes, so that different lines do not meet even in very large corpora.
LINE = ["line_id", "line_id2"]


def line_rows(docs: DataFrame, site: str) -> DataFrame:
    """One row for each line that is not blank, with spaces around it ignored."""
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_id"), F.col(site).cast("string").alias("site"), F.posexplode(F.split("text", "\n")).alias("at", "raw"))
    line = F.trim("raw", F.lit(" \t\r"))
    return rows.where(line != "").select("doc_id", "text_id", "site", "at", F.xxhash64(line).alias(LINE[0]), F.hash(line).alias(LINE[1]))


def sites_once(lines: DataFrame) -> DataFrame:
    """The sites of each line. Rows with one text_id count as one site, so that copies of a text do
    not make its lines boilerplate. A hash picks it, so that no site stands for most texts."""
    return lines.where("site is not null").groupBy(*LINE, "text_id").agg(F.min_by("site", F.xxhash64("site", "text_id")).alias("site"))


def shared_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """The line hashes that stand on at least ``min_sites`` distinct sites in different texts."""
    sites = F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_SIZE)))
    spread = checkpoint(sites_once(lines).groupBy(*LINE).agg(sites.alias("sites")).where(F.col("sites") >= min_sites * (1 - NEAR)))
    near = spread.where(F.col("sites") <= min_sites * (1 + NEAR)).select(*LINE)
    near = F.broadcast(near) if fits_broadcast(near) else near
    exact = sites_once(lines.join(near, LINE)).select(*LINE, "site").distinct().groupBy(*LINE).agg(F.count("site").alias("sites"))
    return spread.where(F.col("sites") > min_sites * (1 + NEAR)).unionByName(exact.where(F.col("sites") >= min_sites)).select(*LINE)


def shingle_hashes(words: Column) -> Column:
    """A hash of each run of five ``words``; fewer words are one run."""
    runs = F.sequence(F.lit(0), F.greatest(F.size(words) - SHINGLE_WORDS, F.lit(0)))
    return F.transform(runs, lambda i: F.xxhash64(*[F.get(words, i + at) for at in range(SHINGLE_WORDS)]))


def shingle_sketch(text: Column) -> Column:
    """The smallest hashes of a text's shingles, in order."""
    # Spark evaluates what a lambda refers to again for each element. As the one element of an
    # array the words are split once.
    hashes = F.transform(F.array(words_of(text)), shingle_hashes)[0]
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, LOWEST)


def sketch_keys(sketch: Column) -> Column:
    """A hash of each part of a sketch that has members."""
    part = lambda key: F.slice(F.filter(sketch, lambda h: F.pmod(h, F.lit(KEYS)) == key), 1, KEY_HASHES)
    return F.array_compact(F.array(*[F.when(F.size(part(key)) > 0, F.xxhash64(F.lit(key), part(key))) for key in range(KEYS)]))


def near_copies(docs: DataFrame) -> DataFrame:
    """(text_id, group) of the texts of ``docs`` (text_id, text) that have near copies.

    Each text is compared with one other for each of its keys, which is enough to link the
    copies of a text however many there are."""
    sketches = checkpoint(docs.select("text_id", shingle_sketch(F.col("text")).alias("sketch")).dropDuplicates(["text_id"]))
    keys = checkpoint(sketches.select("text_id", F.explode(sketch_keys(F.col("sketch"))).alias("key")))
    shared = checkpoint(keys.groupBy("key").agg(F.min("text_id").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1"))
    pairs = join_groups(keys.withColumnRenamed("text_id", "a"), shared, "key", "n", keys.count()).where("a <> b").select("a", "b").distinct()
    side = lambda x: sketches.select(F.col("text_id").alias(x), F.col("sketch").alias(f"sketch_{x}"))
    both = lookup_join(checkpoint(pairs.join(side("a"), "a")), side("b").join(pairs.select("b").distinct(), "b"), ["b"])
    lowest = F.slice(F.sort_array(F.array_union("sketch_a", "sketch_b")), 1, LOWEST)
    common = F.size(F.array_intersect(lowest, F.array_intersect("sketch_a", "sketch_b")))
    links = both.where(100 * common >= NEAR_COPY_PERCENT * F.size(lowest)).select("a", "b")
    return connected_components(links).select(F.col("node").alias("text_id"), F.col("component").alias("group"))


def boilerplate(docs: DataFrame, lines: DataFrame, min_sites: int) -> DataFrame:
    """The rows of ``lines`` that are boilerplate."""
    common = checkpoint(lines_with(lines, checkpoint(shared_lines(lines, min_sites))))
    texts = checkpoint(common.select("text_id").distinct())
    texts = F.broadcast(texts) if fits_broadcast(texts) else texts
    groups = checkpoint(near_copies(docs.select(F.xxhash64("text").alias("text_id"), "text").join(texts, "text_id", "left_semi")))
    groups = F.broadcast(groups) if fits_broadcast(groups) else groups
    regrouped = common.join(groups, "text_id", "left").withColumn("text_id", F.coalesce("group", "text_id"))
    return lines_with(common, checkpoint(shared_lines(regrouped, min_sites)))


def lines_with(lines: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of ``lines`` whose hashes are in the stored table ``wanted``."""
    return lines.join(F.broadcast(wanted) if fits_broadcast(wanted) else wanted, LINE)


def without(text: Column, positions: Column) -> Column:
    """``text`` without the lines at ``positions``."""
    kept = F.filter(F.split(text, "\n"), lambda _, i: ~F.array_contains(positions, i))
    return F.array_join(kept, "\n")


def remove_shared_lines(docs: DataFrame, site: str = "source", min_sites: int = MIN_SITES) -> DataFrame:
    """``docs`` with boilerplate lines taken out of the column text, and how many went as
    n_removed.

    A line is boilerplate when it stands on at least ``min_sites`` distinct values of
    ``site``; a null site adds none, and a group of near copies counts as one site. It goes whatever
    its share of a text. Blank lines stay, null and empty texts too. All other columns pass through; a column n_removed that ``docs`` has already is replaced."""
    found = checkpoint(boilerplate(docs, line_rows(docs, site), min_sites).groupBy(F.col("doc_id").alias("_doc"), F.col("text_id").alias("_text")).agg(F.collect_set("at").alias("_at")))
    found = F.broadcast(found) if fits_broadcast(found) else found
    joined = docs.drop("n_removed").join(found, F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.xxhash64("text") == F.col("_text")), "left")
    found_any = F.col("_at").isNotNull()
    return joined.withColumns({
        "text": F.when(found_any, without(F.col("text"), F.col("_at"))).otherwise(F.col("text")),
        "n_removed": F.when(found_any, F.size("_at")).otherwise(0)}).drop("_doc", "_text", "_at")
