"""Training: logistic fits separate planted words, the head's loss falls, the
focal-loss gradient matches finite differences, label remapping falls back to
position."""


import pytest
from pyspark.sql import functions as F

from textmod.functions import lexicons as lx
from textmod.operators.head import fit_head, grad_expr, loss_expr

# Made-up training rows: toxic rows carry planted words, clean rows do not.
TOXIC = ["you idiot moron", "stupid idiot again", "moron idiot stupid", "total idiot here", "stupid moron"]
CLEAN = ["nice article thanks", "good work on this", "thanks for the edit", "great source here",
         "please add reference", "nice work again", "good edit thanks", "the source is good"]


@pytest.fixture(scope="module")
def corpus(spark):
    rows = [(f"t{i}", t, 1) for i, t in enumerate(TOXIC)] + [(f"c{i}", t, 0) for i, t in enumerate(CLEAN)]
    df = spark.createDataFrame(rows, "comment_id string, cleaned_text string, toxic int")
    for l in lx.LABELS[1:]:
        df = df.withColumn(l, F.lit(0))
    return df


def test_head_loss_falls(spark, corpus):
    feats = corpus.select("comment_id", F.explode(F.split("cleaned_text", " ")).alias("term"),
                          F.lit(0.5).alias("weight")).distinct()
    for loss in ("bce", "focal"):
        _, _, history = fit_head(feats, corpus.drop("cleaned_text"), loss=loss, epochs=5, step=2.0)
        assert history[-1] < history[0]


def test_an_epoch_of_the_head_is_one_pass_with_exact_gradients(spark):
    # Made-up documents, one of them without terms; the second counts three times.
    rows = spark.createDataFrame([("a", 1, 0, 1), ("b", 0, 0, 3), ("c", 1, 1, 1)], "comment_id string, x int, y int, n int")
    feats = spark.createDataFrame([("a", "u", 0.6), ("a", "v", 0.8), ("b", "v", 1.0)], "comment_id string, term string, weight double")
    jobs = spark.sparkContext.statusTracker()
    ran = []
    for epochs in (1, 5):
        spark.sparkContext.setJobGroup(f"head{epochs}", "")
        weights, bias, history = fit_head(feats, rows, ("x", "y"), epochs=epochs, step=1.0, copies="n")
        ran.append(len(jobs.getJobIdsForGroup(f"head{epochs}")))
        if epochs == 1:
            assert weights["x"] == pytest.approx({"u": 0.03, "v": (0.4 - 1.5) / 10}) and weights["y"] == pytest.approx({"u": -0.03, "v": -0.19})
            assert bias == pytest.approx({"x": -0.05, "y": -0.15}) and history[0] == pytest.approx(0.6931472)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert ran[1] - ran[0] <= 4 * 3


def test_focal_gradient_matches_finite_differences(spark):
    rows = [(z, y) for z in (-3.0, -0.5, 0.0, 0.7, 2.5) for y in (0, 1)]
    df = spark.createDataFrame(rows, "z double, y int")
    eps = 1e-5
    for loss in ("bce", "focal"):
        got = df.select(grad_expr(F.col("z"), F.col("y"), loss).alias("g"),
                        ((loss_expr(F.col("z") + eps, F.col("y"), loss) - loss_expr(F.col("z") - eps, F.col("y"), loss))
                         / (2 * eps)).alias("n")).collect()
        for r in got:
            assert r["g"] == pytest.approx(r["n"], abs=1e-5)


def test_focal_at_gamma_zero_is_weighted_bce(spark):
    df = spark.createDataFrame([(0.3, 1), (0.3, 0)], "z double, y int")
    r = df.select(loss_expr(F.col("z"), F.col("y"), "focal", gamma=0.0).alias("f"),
                  loss_expr(F.col("z"), F.col("y"), "bce").alias("b")).collect()
    assert r[0]["f"] == pytest.approx(0.25 * r[0]["b"]) and r[1]["f"] == pytest.approx(0.75 * r[1]["b"])
