"""Training-run reports: leaderboards, winner selection, per-label flattening,
run-to-run regression and early stopping. The run table has one row per
training run, so these are small ordered computations over it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textmod.functions import lexicons as lx


def latest_per(runs: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """The run with the latest finished_at (then largest run_id) per key."""
    w = Window.partitionBy(*keys).orderBy(F.col("finished_at").desc(), F.col("run_id").desc())
    return runs.withColumn("_r", F.row_number().over(w)).filter("_r = 1").drop("_r")


def _winner_order() -> list[Column]:
    return [F.col("f1_macro").desc(), F.coalesce(F.col("roc_auc"), F.lit(-1.0)).desc(),
            F.col("precision_micro").desc(), F.col("run_id").asc()]


def leaderboard(runs: DataFrame) -> DataFrame:
    """One test row per (version, model), ranked by macro F1, then version, then model."""
    test = latest_per(runs.filter(F.col("split") == "test"), ["version", "model"])
    w = Window.orderBy(F.col("f1_macro").desc(), F.col("version"), F.col("model"))
    return test.select("version", "model", F.row_number().over(w).alias("rank"),
                       "f1_micro", "f1_macro", "roc_auc", "precision_micro")


def winners(runs: DataFrame) -> DataFrame:
    """Per version, the test run with the greatest (macro F1, AUC with null as -1,
    micro precision); the earlier run wins a full tie."""
    w = Window.partitionBy("version").orderBy(*_winner_order())
    test = runs.filter(F.col("split") == "test")
    return test.withColumn("_r", F.row_number().over(w)).filter("_r = 1").drop("_r")


def select_best_model(runs: DataFrame, version: str = "v1") -> DataFrame:
    best = winners(runs.filter(F.col("version") == version))
    return best.select("run_id", "model", "f1_macro", "roc_auc", "precision_micro")


def _version_rank() -> Column:
    expr = None
    for i, v in enumerate(lx.VERSION_ORDER):
        expr = F.when(F.col("version") == v, F.lit(i)) if expr is None else expr.when(F.col("version") == v, F.lit(i))
    return expr


def best_per_version(runs: DataFrame) -> DataFrame:
    """Each known version's winner with its change in macro F1 and AUC from the previous present version."""
    best = winners(runs).withColumn("_vr", _version_rank()).filter(F.col("_vr").isNotNull())
    w = Window.orderBy("_vr")
    return best.select(
        "version", "model", "f1_macro", "roc_auc",
        (F.col("f1_macro") - F.lag("f1_macro").over(w)).alias("f1_change"),
        (F.col("roc_auc") - F.lag("roc_auc").over(w)).alias("auc_change"))


def flatten_label_report(runs: DataFrame) -> DataFrame:
    """One row per (run, label) from the nested per-label metrics."""
    ex = runs.select("run_id", "version", "model", "split", F.explode("per_label").alias("label", "m"))
    return ex.select("run_id", "label", "version", "model", "split",
                     F.col("m.f1").alias("f1"), F.col("m.precision").alias("precision"), F.col("m.recall").alias("recall"))


def normalise_model_name(name: Column) -> Column:
    t = F.trim(name)
    return F.when(t == "Linear SVM", F.lit("SVM")).otherwise(t)


def join_leaderboards(runs: DataFrame, a: str = "v1", b: str = "v2") -> DataFrame:
    """Two versions' test results lined up per model family, with the macro-F1 change."""
    test = runs.filter(F.col("split") == "test").withColumn("name", normalise_model_name(F.col("model")))
    cur = latest_per(test, ["version", "name"])
    ra = cur.filter(F.col("version") == a).select("name", F.col("f1_macro").alias("f1_a"))
    rb = cur.filter(F.col("version") == b).select("name", F.col("f1_macro").alias("f1_b"))
    j = ra.join(rb, "name", "full_outer")
    return j.select(F.col("name").alias("model"), "f1_a", "f1_b", (F.col("f1_b") - F.col("f1_a")).alias("delta"))


# Macro F1 that a new run should reach.
TARGET_F1 = 0.72


def metric_regression(runs: DataFrame, run_a: int, run_b: int, target: float = TARGET_F1) -> DataFrame:
    """Per-label F1 change from run a to run b, plus a macro row with the target check."""
    def labels_of(rid: int, suffix: str) -> DataFrame:
        r = runs.filter(F.col("run_id") == rid)
        return r.select(F.explode("per_label").alias("label", "m")).select("label", F.col("m.f1").alias("f1_" + suffix))

    per = labels_of(run_a, "a").join(labels_of(run_b, "b"), "label", "full_outer")
    ma = runs.filter(F.col("run_id") == run_a).select(F.col("f1_macro").alias("f1_a"), F.lit(1).alias("_k"))
    mb = runs.filter(F.col("run_id") == run_b).select(F.col("f1_macro").alias("f1_b"), F.lit(1).alias("_k"))
    macro = ma.join(mb, "_k", "full_outer").select(F.lit("macro").alias("label"), "f1_a", "f1_b")
    delta = F.col("f1_b") - F.col("f1_a")
    status = F.when(delta > 0.01, "up").when(delta < -0.01, "down").when(delta.isNotNull(), "flat")
    per = per.select("label", "f1_a", "f1_b", delta.alias("delta"), status.alias("status"),
                     F.lit(None).cast("boolean").alias("met"))
    macro = macro.select("label", "f1_a", "f1_b", delta.alias("delta"), status.alias("status"),
                         (F.col("f1_b") >= target).alias("met"))
    return per.unionByName(macro)


def select_best_epoch(runs: DataFrame, patience: int = 2) -> DataFrame:
    """Best validation epoch per (version, model) run, with early stopping after
    ``patience`` consecutive epochs without a strict gain."""
    v = runs.filter((F.col("split") == "validation") & F.col("epoch").isNotNull())
    w = Window.partitionBy("version", "model").orderBy("epoch")
    prev_best = F.max("f1_macro").over(w.rowsBetween(Window.unboundedPreceding, -1))
    v = v.withColumn("improves", F.col("f1_macro") > F.coalesce(prev_best, F.lit(float("-inf"))))
    # Streak of epochs without gain ending at this epoch.
    grp = F.sum(F.col("improves").cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0))
    v = v.withColumn("_g", grp)
    v = v.withColumn("_streak", F.row_number().over(Window.partitionBy("version", "model", "_g").orderBy("epoch")) - 1)
    stops = v.filter(F.col("_streak") >= patience).groupBy("version", "model").agg(F.min("epoch").alias("_stop"))
    last = v.groupBy("version", "model").agg(F.max("epoch").alias("_last"))
    bounds = last.join(stops, ["version", "model"], "left").select(
        "version", "model", F.coalesce("_stop", "_last").alias("stopped_epoch"))
    cand = v.join(bounds, ["version", "model"]).filter(F.col("improves") & (F.col("epoch") <= F.col("stopped_epoch")))
    wb = Window.partitionBy("version", "model").orderBy(F.col("f1_macro").desc(), F.col("epoch").asc())
    best = cand.withColumn("_r", F.row_number().over(wb)).filter("_r = 1")
    return best.select("version", "model", F.col("epoch").cast("int").alias("best_epoch"),
                       F.col("f1_macro").alias("best_f1"), F.col("stopped_epoch").cast("int").alias("stopped_epoch"))
