"""Decision layer: bands, thresholds, the context rule and the cascade."""

from pyspark.sql import functions as F

from textmod.functions import decisions as D


def test_level_boundaries(spark):
    df = spark.createDataFrame([(0.0,), (0.2999,), (0.3,), (0.5999,), (0.6,), (1.0,), (None,)], "s double")
    got = [r[0] for r in df.select(D.level(F.col("s"))).collect()]
    assert got == ["safe", "safe", "caution", "caution", "toxic", "toxic", None]


def test_fires_is_inclusive_for_serving_and_strict_for_tuning(spark):
    df = spark.createDataFrame([(0.4,)], "s double")
    r = df.select(D.fires(F.col("s"), 0.4).alias("a"), D.fires(F.col("s"), 0.4, strict=True).alias("b")).first()
    assert r["a"] is True and r["b"] is False


def test_context_rule(spark):
    # Made-up comments: Turkish slang with praise, Turkish with attached punctuation,
    # English substring matches, and a plain insult.
    rows = [("manyak helal olsun", 0.5), ("manyak, helal!", 1.0), ("hello, wonderful", 0.55),
            ("damn that was amazing", 0.55), ("you are an idiot", 1.0), ("MANYAK HARIKA", 0.5)]
    df = spark.createDataFrame([(t,) for t, _ in rows], "t string")
    got = [r[0] for r in df.select(D.context_factor(F.col("t"))).collect()]
    assert got == [f for _, f in rows]


def test_cascade_outcomes(spark):
    df = spark.createDataFrame([(True, True), (True, False), (False, True), (False, False)], "t boolean, i boolean")
    got = [r[0] for r in df.select(D.cascade_verdict(F.col("t"), F.col("i"))).collect()]
    assert got == ["sarcastic_toxicity", "direct_insult", "harmless_irony", "safe"]


def test_round4_half_up(spark):
    df = spark.createDataFrame([(0.00005,), (0.12344,), (2.67495,)], "x double")
    got = [r[0] for r in df.select(D.round4(F.col("x"))).collect()]
    assert got[0] == 0.0001 and got[1] == 0.1234
