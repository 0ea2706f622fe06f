"""Evaluation of stored scores against labels: confusion counts, F1, exact AUC,
threshold sweeps and losses.

Every metric is an aggregate over (model, label) after one join of scores to
labels, so partial aggregation happens map-side and only a few rows per
(model, label) are shuffled. Threshold sweeps place each score on the grid
once instead of re-scanning per threshold."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textmod.functions import decisions as D
from textmod.functions import lexicons as lx
from textmod.operators.ranking import positions
from textmod.operators.scores import usable
from textmod.session import shared_dir


def scored_elements(current: DataFrame, labels: DataFrame, models: Sequence[str] | None = None) -> DataFrame:
    """One row per (model, comment_id, label) with score and true label y.

    Uses current usable scores joined to labels that were scored by
    annotators (toxic != -1)."""
    s = usable(current, models).select("comment_id", "model", *[F.col(c).alias("s_" + c) for c in lx.LABELS])
    y = labels.filter(F.col("toxic") != -1).select("comment_id", *[F.col(c).alias("y_" + c) for c in lx.LABELS])
    j = s.join(y, "comment_id")
    elems = F.inline(F.array(*[
        F.struct(F.lit(c).alias("label"), F.col("s_" + c).alias("score"), F.col("y_" + c).alias("y"))
        for c in lx.LABELS]))
    return j.select("model", "comment_id", elems)


def f1_expr(tp: Column, fp: Column, fn: Column) -> Column:
    return D.safe_ratio(2 * tp, 2 * tp + fp + fn)


def confusion(elements: DataFrame, threshold: float = 0.5, strict: bool = False) -> DataFrame:
    """tp, fp, fn, tn per (model, label) at one threshold."""
    pred = D.fires(F.col("score"), threshold, strict)
    pos = F.col("y") == 1
    return elements.groupBy("model", "label").agg(
        F.count_if(pred & pos).alias("tp"), F.count_if(pred & ~pos).alias("fp"),
        F.count_if(~pred & pos).alias("fn"), F.count_if(~pred & ~pos).alias("tn"))


def per_label_metrics(elements: DataFrame, threshold: float = 0.5) -> DataFrame:
    c = confusion(elements, threshold)
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return c.select("model", "label", "tp", "fp", "fn",
                    D.safe_ratio(tp, tp + fp).alias("precision"),
                    D.safe_ratio(tp, tp + fn).alias("recall"),
                    f1_expr(tp, fp, fn).alias("f1"))


def multilabel_metrics(elements: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Micro and macro precision / recall / F1 and exact-match accuracy per model."""
    per = per_label_metrics(elements, threshold)
    micro = per.groupBy("model").agg(
        F.sum("tp").alias("tp"), F.sum("fp").alias("fp"), F.sum("fn").alias("fn"),
        F.avg("precision").alias("precision_macro"), F.avg("recall").alias("recall_macro"),
        F.avg("f1").alias("f1_macro"))
    pred = D.fires(F.col("score"), threshold)
    exact = (elements.groupBy("model", "comment_id")
             .agg(F.bool_and(pred == (F.col("y") == 1)).alias("ok"))
             .groupBy("model").agg(F.count(F.lit(1)).alias("n"), F.avg(F.col("ok").cast("double")).alias("accuracy")))
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return micro.join(exact, "model").select(
        "model", "n", D.safe_ratio(tp, tp + fp).alias("precision_micro"),
        D.safe_ratio(tp, tp + fn).alias("recall_micro"), f1_expr(tp, fp, fn).alias("f1_micro"),
        "precision_macro", "recall_macro", "f1_macro", "accuracy")


# Ranges of distinct scores that are ranked on their own, for each model and label.
SCORE_BUCKETS = 256


def roc_auc(elements: DataFrame) -> DataFrame:
    """Exact ROC AUC per (model, label) by the rank-sum formula, ties at half
    credit, plus the macro mean per model (null if any label's AUC is null).

    Counts are first reduced to one row per distinct score; the running count of
    negatives below each score is computed per score bucket with offsets. The
    buckets lie between approximate quantiles, so they stay even where scores crowd
    near 0, and no single task sees all the scores of a (model, label)."""
    by_score = elements.groupBy("model", "label", "score").agg(
        F.count_if(F.col("y") == 1).alias("p"), F.count_if(F.col("y") != 1).alias("n"))
    # Both are read more than once, and approximate quantiles may differ between two computations.
    shared_dir(elements.sparkSession)
    by_score = by_score.checkpoint()
    cuts = by_score.groupBy("model", "label").agg(F.percentile_approx(
        "score", [i / SCORE_BUCKETS for i in range(1, SCORE_BUCKETS)], 10 * SCORE_BUCKETS).alias("_cuts")).checkpoint()
    placed = by_score.join(F.broadcast(cuts), ["model", "label"])
    bucket = F.coalesce(F.size(F.filter("_cuts", lambda c: c <= F.col("score"))), F.lit(0))
    ranked = positions(placed, [F.col("score")], bucket, partition_by=["model", "label"], weight="n", name="neg_pos")
    contrib = ranked.withColumn("neg_below", F.col("neg_pos") - 1)
    per = contrib.groupBy("model", "label").agg(
        F.sum("p").alias("P"), F.sum("n").alias("N"),
        F.sum(F.col("p") * F.col("neg_below") + 0.5 * F.col("p") * F.col("n")).alias("wins"))
    per = per.select("model", "label", F.when((F.col("P") == 0) | (F.col("N") == 0), F.lit(None))
                     .otherwise(F.col("wins") / (F.col("P").cast("double") * F.col("N"))).alias("auc"))
    macro = per.groupBy("model").agg(
        F.when(F.count_if(F.col("auc").isNull()) > 0, F.lit(None)).otherwise(F.avg("auc")).alias("auc"))
    return per.unionByName(macro.select("model", F.lit("macro").alias("label"), "auc"))


def grid_level(score: Column, denom: int, strict: bool) -> Column:
    """Largest integer k with fires(score, k/denom), exact despite float rounding."""
    k0 = F.floor(score * denom)
    up = F.when(D.fires(score, (k0 + 1) / denom, strict), k0 + 1).otherwise(k0)
    return F.when(D.fires(score, up / denom, strict), up).otherwise(up - 1)


def grid_counts(elements: DataFrame, k_lo: int, k_hi: int, denom: int, strict: bool = False,
                by: Sequence[str] = ("model", "label")) -> DataFrame:
    """tp, fp, fn per (by..., k) for thresholds k/denom, k in [k_lo, k_hi].

    Each element is placed once at the highest grid step at which it fires;
    counts per step are then suffix sums over a table of grid-sized groups."""
    lvl = F.least(F.greatest(grid_level(F.col("score"), denom, strict), F.lit(k_lo - 1)), F.lit(k_hi))
    binned = elements.withColumn("_lvl", lvl.cast("int")).groupBy(*by, "_lvl").agg(
        F.count_if(F.col("y") == 1).alias("_p"), F.count_if(F.col("y") != 1).alias("_n"))
    steps = binned.withColumn("k", F.explode(F.sequence(F.lit(k_lo), F.lit(k_hi))))
    steps = steps.groupBy(*by, "k").agg(
        F.sum(F.when(F.col("_lvl") >= F.col("k"), F.col("_p")).otherwise(0)).alias("tp"),
        F.sum(F.when(F.col("_lvl") >= F.col("k"), F.col("_n")).otherwise(0)).alias("fp"),
        F.sum(F.when(F.col("_lvl") < F.col("k"), F.col("_p")).otherwise(0)).alias("fn"))
    return steps.withColumn("threshold", F.col("k") / denom)


def threshold_curve(elements: DataFrame, k_lo: int = 4, k_hi: int = 27, denom: int = 40) -> DataFrame:
    """Macro F1 per model at each global threshold k/denom (predicted = score >= t)."""
    g = grid_counts(elements, k_lo, k_hi, denom)
    g = g.withColumn("f1", f1_expr(F.col("tp"), F.col("fp"), F.col("fn")))
    return g.groupBy("model", "k", "threshold").agg(F.avg("f1").alias("f1_macro")).select(
        "model", "threshold", "f1_macro", "k")


def _pick_best(df: DataFrame, by: Sequence[str], score: str) -> DataFrame:
    w = Window.partitionBy(*by).orderBy(F.col(score).desc(), F.col("k").asc())
    return df.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).drop("_r")


def tune_global_threshold(elements: DataFrame, k_lo: int = 2, k_hi: int = 13, denom: int = 20) -> DataFrame:
    """Per model, the grid threshold with the highest macro F1 (lowest on ties)."""
    curve = threshold_curve(elements, k_lo, k_hi, denom)
    return _pick_best(curve, ["model"], "f1_macro").select("model", "threshold", "f1_macro")


def tune_label_thresholds(elements: DataFrame, k_lo: int = 2, k_hi: int = 18, denom: int = 20,
                          by: Sequence[str] = ("model", "label")) -> DataFrame:
    """Per (model, label), the threshold with the highest F1 predicting score > t;
    the lowest t wins ties, and 0.5 is used when every F1 is 0."""
    g = grid_counts(elements, k_lo, k_hi, denom, strict=True, by=by)
    g = g.withColumn("f1", f1_expr(F.col("tp"), F.col("fp"), F.col("fn")))
    best = _pick_best(g, list(by), "f1")
    return best.select(*by, F.when(F.col("f1") == 0, F.lit(0.5)).otherwise(F.col("threshold")).alias("threshold"),
                       "f1")


def f1_at(elements: DataFrame, thresholds: DataFrame, by: Sequence[str], strict: bool) -> DataFrame:
    """F1 per group at a per-group threshold (thresholds has by + threshold)."""
    j = elements.join(F.broadcast(thresholds), list(by))
    pred = D.fires(F.col("score"), F.col("threshold"), strict)
    pos = F.col("y") == 1
    c = j.groupBy(*by).agg(F.count_if(pred & pos).alias("tp"), F.count_if(pred & ~pos).alias("fp"),
                           F.count_if(~pred & pos).alias("fn"))
    return c.select(*by, f1_expr(F.col("tp"), F.col("fp"), F.col("fn")).alias("f1"))


def tuning_gain(elements: DataFrame) -> DataFrame:
    """F1 at 0.5 (>=) against F1 at the tuned per-label threshold (>), per label and macro."""
    default = per_label_metrics(elements, 0.5).select("model", "label", F.col("f1").alias("f1_default"))
    tuned = tune_label_thresholds(elements).select("model", "label", "threshold", F.col("f1").alias("f1_tuned"))
    per = default.join(tuned, ["model", "label"]).withColumn("gain", F.col("f1_tuned") - F.col("f1_default"))
    macro = per.groupBy("model").agg(F.avg("f1_default").alias("f1_default"), F.avg("f1_tuned").alias("f1_tuned"))
    macro = macro.select("model", F.lit("macro").alias("label"), F.lit(None).cast("double").alias("threshold"),
                         "f1_default", "f1_tuned", (F.col("f1_tuned") - F.col("f1_default")).alias("gain"))
    return per.select("model", "label", "threshold", "f1_default", "f1_tuned", "gain").unionByName(macro)


def binary_report(elements: DataFrame, label: str = "toxic") -> DataFrame:
    """Two-class report on one label; predicted class 1 only when p > 0.5."""
    e = elements.filter(F.col("label") == label)
    pred = F.col("score") > 0.5
    pos = F.col("y") == 1
    c = e.groupBy("model").agg(
        F.count_if(pred & pos).alias("tp"), F.count_if(pred & ~pos).alias("fp"),
        F.count_if(~pred & pos).alias("fn"), F.count_if(~pred & ~pos).alias("tn"))
    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    n = tp + fp + fn + tn
    p1, r1, f1 = D.safe_ratio(tp, tp + fp), D.safe_ratio(tp, tp + fn), f1_expr(tp, fp, fn)
    p0, r0, f0 = D.safe_ratio(tn, tn + fn), D.safe_ratio(tn, tn + fp), f1_expr(tn, fn, fp)
    s1, s0 = tp + fn, tn + fp

    def row(cls, p, r, f, s):
        return F.struct(F.lit(cls).alias("class"), p.cast("double").alias("precision"),
                        r.cast("double").alias("recall"), f.cast("double").alias("f1"), s.cast("long").alias("support"))

    def wavg(a, b):
        return D.safe_ratio(a * s0 + b * s1, n)

    rows = F.array(
        row("0", p0, r0, f0, s0), row("1", p1, r1, f1, s1),
        row("macro", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n),
        row("weighted", wavg(p0, p1), wavg(r0, r1), wavg(f0, f1), n),
        row("accuracy", F.lit(None), F.lit(None), D.safe_ratio(tp + tn, n), n))
    return c.select("model", F.inline(rows))


def focal_loss_expr(p: Column, y: Column, gamma: float = 2.0, alpha: float = 0.25,
                    eps: float = 1e-6) -> Column:
    """alpha_t * (1 - p_t)^gamma * -ln(p_t), with p clipped to [eps, 1 - eps]."""
    pc = F.least(F.greatest(p, F.lit(eps)), F.lit(1 - eps))
    pt = F.when(y == 1, pc).otherwise(1 - pc)
    at = F.when(y == 1, F.lit(alpha)).otherwise(F.lit(1 - alpha))
    return at * F.pow(1 - pt, F.lit(gamma)) * -F.log(pt)


def focal_loss(elements: DataFrame, gamma: float = 2.0) -> DataFrame:
    loss = focal_loss_expr(F.col("score"), F.col("y"), gamma)
    return elements.groupBy("model").agg(F.count(F.lit(1)).alias("n"), F.avg(loss).alias("mean_loss"),
                                          F.sum(loss).alias("sum_loss"))


def tune_and_report(elements: DataFrame, model: str = "v5_2") -> DataFrame:
    """Tune per-label thresholds (>) on the validation half of the comments and report
    test F1 at the tuned threshold (>) and at 0.5 (>=). The half is fixed by the
    first hex digit of the seeded hash of the comment id (0-7: validation)."""
    from textmod.functions.hashing import seeded_hash

    e = elements.filter(F.col("model") == model)
    e = e.withColumn("half", F.when(F.substring(seeded_hash("comment_id"), 1, 1) < "8", "validation")
                     .otherwise("test"))
    val, test = e.filter(F.col("half") == "validation"), e.filter(F.col("half") == "test")
    labels = e.select("label").distinct()
    tuned = labels.join(tune_label_thresholds(val, by=("label",)), "label", "left").select(
        "label", F.coalesce("threshold", F.lit(0.5)).alias("threshold"), F.coalesce("f1", F.lit(0.0)).alias("f1_validation"))
    on_test = f1_at(test, tuned.select("label", "threshold"), ["label"], strict=True).withColumnRenamed("f1", "f1_test")
    default = (f1_at(test, labels.withColumn("threshold", F.lit(0.5)), ["label"], strict=False)
               .withColumnRenamed("f1", "f1_test_default"))
    return (tuned.join(on_test, "label", "left").join(default, "label", "left")
            .select("label", "threshold", "f1_validation",
                    F.coalesce("f1_test", F.lit(0.0)).alias("f1_test"),
                    F.coalesce("f1_test_default", F.lit(0.0)).alias("f1_test_default")))
