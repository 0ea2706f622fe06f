"""Exact deduplication with two Bloom filter passes.

The first pass over the text hashes finds the bits of a Bloom filter that more than one
row sets. The second asks for each hash whether that holds for all of its bits. Only
those rows, true repeats and a few false alarms, are shuffled and grouped; all others
pass straight through as unique."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textmod.llm.common import ascii_lower, checkpoint, join_groups

PROBES = 3
BITS_PER_ROW = 16
# Bound of the filter that every executor holds: 2^29 bits are 64 MB. With more rows
# than it serves well, more unique rows are shuffled; the result stays the same.
MAX_BITS = 1 << 29
# Bits of one row that Spark's bitmap functions build.
BITMAP_BITS = 32_768


def filter_size(rows: int) -> int:
    """Bits of the filter for ``rows`` hashes: a power of two within the bound."""
    return min(MAX_BITS, max(BITMAP_BITS, 1 << (rows * BITS_PER_ROW).bit_length()))


def probe(sha: Column, i: int, bits: int) -> Column:
    """Number of the bit that probe ``i`` of a hash checks."""
    return F.pmod(F.xxhash64(sha, F.lit(i)), F.lit(bits))


def repeated_bits(hashes: DataFrame, bits: int) -> np.ndarray:
    """First pass: a bit table of what more than one row of ``hashes`` sets.

    It is merged in Spark, and only the finished table of ``bits`` reaches the driver."""
    bit = F.explode(F.array(*[probe(F.col("text_sha256"), i, bits) for i in range(PROBES)])).alias("bit")
    again = hashes.select(bit).groupBy("bit").count().where("count > 1")
    maps = again.groupBy(F.expr(f"bit div {BITMAP_BITS}").alias("at")).agg(
        F.bitmap_construct_agg(F.expr(f"bit % {BITMAP_BITS}")).alias("bits"))
    table = np.zeros((bits // BITMAP_BITS, BITMAP_BITS // 8), np.uint8)
    for row in maps.toLocalIterator():
        table[row["at"]] = np.frombuffer(row["bits"], np.uint8)
    return table.reshape(-1)


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row for each row of ``docs`` (doc_id, text): doc_id, keep_id, group_size,
    kept and text_sha256.

    Texts are equal when they are identical after lower-casing A-Z; null counts as
    empty. Of equal texts the one with the largest doc_id is kept. Rows that repeat a
    doc_id count as copies and get the same verdict; rows without a doc_id lose against any
    other. Other columns of ``docs`` are ignored."""
    text = ascii_lower(F.coalesce("text", F.lit("")))
    hashes = checkpoint(docs.select("doc_id", F.sha2(text, 256).alias("text_sha256")))
    total = hashes.count()
    bits = filter_size(total)
    table = docs.sparkSession.sparkContext.broadcast(repeated_bits(hashes, bits))

    @F.pandas_udf("boolean")
    def all_repeated(*probes: pd.Series) -> pd.Series:
        found = [table.value[p.to_numpy() >> 3] >> (p.to_numpy() & 7) & 1 for p in probes]
        return pd.Series(np.logical_and.reduce(found))

    marked = hashes.withColumn("maybe", all_repeated(*[probe(F.col("text_sha256"), i, bits) for i in range(PROBES)]))
    single = marked.where(~F.col("maybe")).select("doc_id", "text_sha256", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    repeats = checkpoint(marked.where("maybe").drop("maybe"))
    groups = checkpoint(repeats.groupBy("text_sha256").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")))
    found = single.unionByName(join_groups(repeats, groups, "text_sha256", "group_size", total))
    return found.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
