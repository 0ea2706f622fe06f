"""Edge cases that stored tables seldom show: time zones, damaged JSON, case folding,
empty halves, missing columns and late failures. All rows are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from textmod.functions import lexicons as lx
from textmod.operators.evaluation import tune_and_report
from textmod.operators.scores import _fold
from textmod.sources.files import read_dataset_splits
from textmod.streaming.trend import level_counts_by_day

LABELS = ", ".join(f"{label} double" for label in lx.LABELS)


def test_trend_days_are_utc_in_any_session(spark):
    row = ("c", "v1", dt.datetime(2024, 1, 1, 1, tzinfo=dt.timezone.utc), *[0.1] * 6, None)
    scores = spark.createDataFrame([row], f"comment_id string, model string, scored_at timestamp, {LABELS}, error string")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert level_counts_by_day(scores).first()["day"] == dt.date(2024, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("text, keyword, found", [("Straße", "STRASSE", True), ("ΟΔΟΣ", "οδος", True), ("ısı", "ISI", False)])
def test_keywords_match_by_case_folding(spark, text, keyword, found):
    assert spark.range(1).select(F.contains(_fold(F.lit(text)), _fold(F.lit(keyword)))).first()[0] is found


def test_thresholds_default_to_half_without_validation_rows(spark):
    elements = spark.createDataFrame([("b", "v5_2", "toxic", 1, 0.7)], "comment_id string, model string, label string, y int, score double")
    found = [r for c in "abcdefghij" for r in tune_and_report(elements.withColumn("comment_id", F.lit(c))).collect()]
    assert any(r["threshold"] == 0.5 and r["f1_validation"] == 0 and r["f1_test_default"] == 1 for r in found)


def test_only_a_missing_path_is_an_absent_split(spark, tmp_path):
    spark.createDataFrame([("x",)], "text string").write.parquet(str(tmp_path / "train"))
    paths = {"train": str(tmp_path / "train"), "test": str(tmp_path / "none")}
    assert read_dataset_splits(spark, paths, ["text"]).count() == 1
    with pytest.raises(Exception, match="label"):
        read_dataset_splits(spark, paths, ["text", "label"]).count()
