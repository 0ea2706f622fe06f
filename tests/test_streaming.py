"""Streaming jobs: results after a stop and restart equal the batch results."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from textmod.functions import lexicons as lx
from textmod.streaming.trend import current_trend, level_counts_by_day, start_trend

T0 = dt.datetime(2024, 3, 1, 10, 0, 0)


def score_rows(spark):
    # Made-up score rows over three days, with a failed row and a late re-score.
    rows = []
    for i in range(30):
        v = (i % 10) / 10
        err = "timeout" if i == 7 else None
        rows.append((f"c{i}", "v1" if i % 2 else "v5_2", T0 + dt.timedelta(days=i % 3, hours=i),
                     v, v / 2, v / 3, 0.0, v, 0.1, None, err))
    rows.append(("c1", "v1", T0 + dt.timedelta(days=20), 0.9, 0.1, 0.1, 0.1, 0.1, 0.1, None, None))
    cols = ", ".join(f"{l} double" for l in lx.LABELS)
    return spark.createDataFrame(rows, f"comment_id string, model string, scored_at timestamp, {cols}, "
                                       "irony_score double, error string")


def test_trend_survives_restart(spark, tmp_path):
    scores = score_rows(spark)
    src, out, ck = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ck")
    scores.filter(F.col("scored_at") < T0 + dt.timedelta(days=1)).write.parquet(src, mode="append")
    start_trend(spark, src, scores.schema, out, ck, max_files_per_trigger=1).awaitTermination()
    scores.filter(F.col("scored_at") >= T0 + dt.timedelta(days=1)).write.parquet(src, mode="append")
    start_trend(spark, src, scores.schema, out, ck, max_files_per_trigger=1).awaitTermination()
    start_trend(spark, src, scores.schema, out, ck).awaitTermination()  # nothing new: no change
    got = sorted(tuple(r) for r in current_trend(spark, out).collect())
    want = sorted(tuple(r) for r in level_counts_by_day(scores).collect())
    assert got == want
