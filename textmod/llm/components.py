"""Connected components of large graphs as repeated DataFrame joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textmod.llm.common import checkpoint, join_groups, stored


def _star(pairs: DataFrame, total: int) -> DataFrame:
    """Link the larger neighbours b of each node a, and a itself, to the smallest node around a."""
    least = checkpoint(pairs.groupBy("a").agg(F.least(F.min("b"), "a").alias("low"), F.count(F.lit(1)).alias("n")))
    return join_groups(pairs, least, "a", "n", total)


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (columns a and b); the component is
    named by its smallest node.

    Two steps alternate until nothing changes: each node links its larger neighbours to
    the smallest node around it, then its smaller ones. Every component shrinks to a star in
    a few rounds, and no node's neighbours are gathered in one task. Null ends and links
    of a node to itself are ignored."""
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "components")
    before = None
    while True:
        total, state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if not total or (total, state) == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct()
        before = total, state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _star(both, 2 * total).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        large = checkpoint(large)
        small = _star(large, 2 * total)
        edges = stored(small.select("a", F.col("low").alias("b")).unionByName(
            small.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))).distinct(), "components")
