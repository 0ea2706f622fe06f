"""Exact positions in a total order without a global window.

A window with no partition key moves every row into one task. Instead, each
row is given a *bucket* that is monotone in the order (for hash orders, the
leading hex digits of the hash). Rows are counted per bucket, the small table
of bucket totals (bounded by the number of buckets) becomes per-bucket
offsets, and each bucket is ranked on its own. Identical repeated rows can be
collapsed first and carried as a weight, so one hot key never becomes one
huge window partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows of one exploded copy-group handled by one task when copies are restored.
COPY_CHUNK = 100_000


def positions(
    df: DataFrame,
    order: Sequence[Column | str],
    bucket: Column,
    partition_by: Sequence[str] = (),
    weight: str | None = None,
    name: str = "position",
) -> DataFrame:
    """Add 1-based ``name`` (and ``name``_end when ``weight`` is given).

    ``order`` must be a total order within ``partition_by`` and ``bucket`` must
    be non-decreasing along it. With ``weight``, a row stands for that many
    identical rows and occupies positions ``name`` .. ``name``_end.
    """
    w = F.col(weight).cast("long") if weight else F.lit(1).cast("long")
    parts = list(partition_by)
    tagged = df.withColumn("_bkt", bucket).withColumn("_w", w)
    totals = tagged.groupBy(*parts, "_bkt").agg(F.sum("_w").alias("_n"))
    before = Window.partitionBy(*parts).orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*parts, "_bkt", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    # The offsets table has one row per (partition, bucket): its size is bounded
    # by the bucket count times the number of partitions, so it is broadcast.
    joined = tagged.join(F.broadcast(offsets), on=[*parts, "_bkt"], how="inner")
    within = Window.partitionBy(*parts, "_bkt").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    end = F.col("_off") + F.sum("_w").over(within)
    out = joined.withColumn(name + "_end", end).withColumn(name, F.col(name + "_end") - F.col("_w") + 1)
    out = out.drop("_bkt", "_w", "_off")
    if not weight:
        out = out.drop(name + "_end")
    return out


def collapse_copies(df: DataFrame, count_col: str = "_copies") -> DataFrame:
    """One row per distinct row, with the number of copies in ``count_col``."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(count_col))


def restore_copies(df: DataFrame, count_col: str = "_copies") -> DataFrame:
    """Expand each row into ``count_col`` copies and drop the count.

    A row is first cut into chunks of at most ``COPY_CHUNK`` copies, which are dealt
    over tasks, so a row that stands for a large share of all rows is expanded in
    parallel. ``df`` is read once."""
    n = F.col(count_col)
    chunks = df.withColumn("_chunk", F.explode(F.sequence(F.lit(0), F.ceil(n / COPY_CHUNK).cast("int") - 1)))
    dealt = chunks.repartition(*[c for c in chunks.columns if c != count_col])
    size = F.least(F.lit(COPY_CHUNK), n - F.col("_chunk") * COPY_CHUNK).cast("int")
    return dealt.withColumn("_i", F.explode(F.sequence(F.lit(1), size))).drop("_i", "_chunk", count_col)


def first_rows(df: DataFrame, q: int, order: Sequence[Column | str], bucket: Column,
               always: Column | None = None) -> DataFrame:
    """The first ``q`` rows of ``df`` in ``order``, and all rows where ``always`` holds, which don't count.

    Bucket totals show in which bucket the cut falls. Rows of lower buckets pass a filter
    where they are; only the rows of that one bucket are shuffled and ranked. Copies of a row
    are first collapsed into a count, so that they don't burden one task. Rows without a bucket
    come first."""
    free = F.lit(False) if always is None else F.coalesce(always, F.lit(False))
    if q <= 0:
        return df.where(free)
    place = F.coalesce(bucket.cast("string"), F.lit(""))
    totals = df.where(~free).groupBy(place.alias("_bkt")).agg(F.count(F.lit(1)).alias("_n"))
    # One row for each bucket, so a single task can add them up.
    upto = totals.withColumn("_upto", F.sum("_n").over(Window.orderBy("_bkt").rowsBetween(Window.unboundedPreceding, 0)))
    cut = upto.where(F.col("_upto") > q).orderBy("_bkt").first()
    if cut is None:
        return df
    rest = q - (cut["_upto"] - cut["_n"])
    below = df.where(free | (place < cut["_bkt"]))
    if rest == 0:
        return below
    edge = collapse_copies(df.where(~free & (place == cut["_bkt"])))
    end = F.sum("_copies").over(Window.partitionBy(F.lit(0)).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    taken = edge.withColumn("_end", end).withColumn("_copies", F.least("_copies", F.lit(rest) - F.col("_end") + F.col("_copies")))
    return below.unionByName(restore_copies(taken.where("_copies > 0").drop("_end")))


def top_k(
    df: DataFrame,
    k: int,
    order: Sequence[Column | str],
    bucket: Column,
    partition_by: Sequence[str] = (),
    name: str = "rank",
) -> DataFrame:
    """The first ``k`` rows per partition with their 1-based rank."""
    ranked = positions(df, order, bucket, partition_by, name=name)
    return ranked.filter(F.col(name) <= k)
