"""Samples and splits are exact, disjoint, complete and independent of partitioning."""

import math

from pyspark.sql import functions as F

from textmod.operators import ranking


def ids_df(spark, n, parts):
    return spark.createDataFrame([(f"{i:016x}", i % 3 == 0) for i in range(n)], "comment_id string, flag boolean") \
        .withColumn("toxic", F.col("flag").cast("int")).repartition(parts)


def test_copies_are_restored_in_chunks(spark, monkeypatch):
    monkeypatch.setattr(ranking, "COPY_CHUNK", 10)
    df = spark.createDataFrame([("a", 1), ("b", 10), ("c", 34), (None, 2)], "k string, _copies long")
    got = {r["k"]: r["count"] for r in ranking.restore_copies(df).groupBy("k").count().collect()}
    assert got == {"a": 1, "b": 10, "c": 34, None: 2}


def test_first_rows_equal_a_sorted_list(spark):
    """Every cut of rows with copies and a missing key, with and without rows that are always kept."""
    keys = [None, "a", *["b"] * 7, *"cdefghijklmnopqrstuvwxyz"]
    df = spark.createDataFrame([(k, k in ("c", "x")) for k in keys], "k string, free boolean").repartition(3)
    bucket = F.when(F.col("k") < "f", "0").when(F.col("k") < "p", "1").when(F.col("k").isNotNull(), "2")
    for q in (1, 4, 99):
        got = [r["k"] for r in ranking.first_rows(df, q, ["k"], bucket).collect()]
        assert sorted(got, key=lambda k: k or "") == keys[:q]
    for q in (0, 9, 20):
        got = [r["k"] for r in ranking.first_rows(df, q, ["k"], bucket, always=F.col("free")).collect()]
        assert sorted(got, key=lambda k: k or "") == sorted([k for k in keys if k not in ("c", "x")][:q] + ["c", "x"], key=lambda k: k or "")


def test_only_the_bucket_of_the_cut_is_shuffled(spark):
    df = spark.range(2_000).selectExpr("id post_id", "repeat('text ', 20) text")
    taken = ranking.first_rows(df, 500, ["post_id"], F.floor(F.col("post_id") / 300))
    plan = taken._jdf.queryExecution().optimizedPlan().toString().splitlines()
    passed = [line for line in plan if line.lstrip().startswith(":")]
    assert passed and not any(step in line for line in passed for step in ("Window", "Aggregate", "Repartition", "Sort"))
    assert any("Window" in line for line in plan)


def test_map_truthy_labels_picks_present_columns(spark):
    from textmod.operators.corpus import map_truthy_labels
    # Made-up rows in a corpus whose columns are named differently.
    df = spark.createDataFrame([(1, "bad words here", "OFF"), (2, "fine words", "NOT"), (3, "x", None)],
                               "id long, comment string, is_offensive string")
    got = {r["source_id"]: (r["toxic"], r["insult"], r["obscene"]) for r in map_truthy_labels(df, "tr", "id").collect()}
    assert got == {"1": (1, 1, 0), "2": (0, 0, 0), "3": (0, 0, 0)}
    no_label = spark.createDataFrame([(1, "words")], "id long, text string")
    assert map_truthy_labels(no_label, "tr", "id").first()["toxic"] == 0
