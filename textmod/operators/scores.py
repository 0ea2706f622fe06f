"""The score table and the decisions made on it.

Any scorer produces the wide score table ``(comment_id, model, <six labels>,
irony_score, error, scored_at)``; decisions, evaluation and comparison read
nothing else. ``current_scores`` reduces stored and re-scored rows to one
current row per (comment, model)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textmod.functions import decisions as D
from textmod.functions import lexicons as lx
from textmod.functions.text import clean_multilingual

SCORE_COLUMNS = ("comment_id", "model", "scored_at", *lx.LABELS, "irony_score", "error")


def current_scores(scores: DataFrame) -> DataFrame:
    """One row per (comment_id, model): the newest ``scored_at``; among rows tying
    on it, the smallest scores, irony score and error, nulls first.

    A grouped minimum over a struct keeps this a single aggregation with
    map-side partial results; the result does not depend on input order, so
    merging batches in any order or twice gives the same table."""
    ordered = F.struct(
        (-F.unix_micros("scored_at")).alias("_neg_ts"),
        *[F.col(c) for c in (*lx.LABELS, "irony_score", "error")],
        F.col("scored_at"),
    )
    best = scores.groupBy("comment_id", "model").agg(F.min(ordered).alias("_r"))
    return best.select(
        "comment_id", "model", F.col("_r.scored_at").alias("scored_at"),
        *[F.col("_r." + c).alias(c) for c in lx.LABELS],
        F.col("_r.irony_score").alias("irony_score"), F.col("_r.error").alias("error"),
        F.col("_r.error").isNotNull().alias("failed"),
    )


def usable(current: DataFrame, models: Sequence[str] | None = None) -> DataFrame:
    """Current rows that did not fail (no error and six scores present)."""
    out = current.filter(~D.is_failed())
    if models is not None:
        out = out.filter(F.col("model").isin(*models))
    return out


def to_long(wide: DataFrame, ids: Sequence[str], value: str = "score") -> DataFrame:
    """Unpivot the six label columns to (ids..., label, value)."""
    return wide.unpivot(list(ids), list(lx.LABELS), "label", value)


def with_overall(df: DataFrame) -> DataFrame:
    return df.withColumn("overall", D.overall()).withColumn("level", D.level(F.col("overall")))


def level_counts(current: DataFrame) -> DataFrame:
    """Per model: rows per severity level, failed rows and mean overall score."""
    failed = D.is_failed()
    ov = F.when(~failed, D.overall())
    lv = D.level(ov)
    return current.groupBy("model").agg(
        F.count_if(~failed & (lv == "safe")).alias("n_safe"),
        F.count_if(~failed & (lv == "caution")).alias("n_caution"),
        F.count_if(~failed & (lv == "toxic")).alias("n_toxic"),
        F.count_if(failed).alias("failed"),
        F.avg(ov).alias("mean_score"),
    )


def align_model_outputs(current: DataFrame, models: Sequence[str] = lx.SCORED_MODELS) -> DataFrame:
    """One row per comment with each model's overall score and level side by side."""
    ov = F.when(~D.is_failed(), D.overall())
    pre = current.select("comment_id", "model", ov.alias("o")).withColumn("lv", D.level(F.col("o")))
    wide = pre.groupBy("comment_id").pivot("model", list(models)).agg(
        F.first("o").alias("overall"), F.first("lv").alias("level"))
    return wide.select("comment_id", *[F.col(f"{m}_{k}") for m in models for k in ("overall", "level")])


def decisions_long(current: DataFrame) -> DataFrame:
    """(comment_id, model, label, score, fired) for usable rows under each model's thresholds."""
    long = to_long(usable(current).select("comment_id", "model", *lx.LABELS), ["comment_id", "model"])
    thr = F.col("model")
    fired = None
    for lab in lx.LABELS:
        e = D.fires(F.col("score"), D.threshold_expr(thr, lab))
        fired = F.when(F.col("label") == lab, e) if fired is None else fired.when(F.col("label") == lab, e)
    return long.withColumn("fired", fired)


def label_model_matrix(current: DataFrame, models: Sequence[str] = lx.SCORED_MODELS) -> DataFrame:
    """Per comment and label: every model's score and decision side by side."""
    ok = ~D.is_failed()
    base = current.select("comment_id", "model", *[F.when(ok, F.col(c)).alias(c) for c in lx.LABELS])
    long = to_long(base, ["comment_id", "model"])
    thr = None
    for lab in lx.LABELS:
        e = D.threshold_expr(F.col("model"), lab)
        thr = F.when(F.col("label") == lab, e) if thr is None else thr.when(F.col("label") == lab, e)
    long = long.withColumn("flag", D.fires(F.col("score"), thr))
    wide = long.groupBy("comment_id", "label").pivot("model", list(models)).agg(
        F.first("score").alias("score"), F.first("flag").alias("flag"))
    return wide.select("comment_id", "label", *[F.col(f"{m}_{k}") for m in models for k in ("score", "flag")])


def version_delta(current: DataFrame, a: str = "v5", b: str = "v5_2") -> DataFrame:
    """Per comment scored by both models and label: score change from a to b and both decisions."""
    ok = usable(current)
    ta, tb = lx.thresholds_for(a), lx.thresholds_for(b)
    la = to_long(ok.filter(F.col("model") == a).select("comment_id", *lx.LABELS), ["comment_id"], "score_a")
    lb = to_long(ok.filter(F.col("model") == b).select("comment_id", *lx.LABELS), ["comment_id"], "score_b")
    j = la.join(lb, ["comment_id", "label"])

    def flag(col: str, t: Mapping[str, float]):
        e = None
        for lab in lx.LABELS:
            x = D.fires(F.col(col), t[lab])
            e = F.when(F.col("label") == lab, x) if e is None else e.when(F.col("label") == lab, x)
        return e

    return j.select("comment_id", "label", "score_a", "score_b",
                    (F.col("score_b") - F.col("score_a")).alias("delta"),
                    flag("score_a", ta).alias("flag_a"), flag("score_b", tb).alias("flag_b"))


def consensus_vote(current: DataFrame) -> DataFrame:
    """Per comment: votes of the usable models, the consensus level, mean score,
    mean irony over the cascade model and the number of models flagging a label."""
    ok = ~D.is_failed()
    ov = D.overall()
    lv = D.level(ov)
    flagged = None
    for m in lx.MODEL_THRESHOLDS:
        e = D.any_fires(lx.thresholds_for(m))
        flagged = F.when(F.col("model") == m, e) if flagged is None else flagged.when(F.col("model") == m, e)
    flagged = flagged.otherwise(D.any_fires(dict.fromkeys(lx.LABELS, 0.5)))
    agg = current.groupBy("comment_id").agg(
        F.count_if(ok).cast("int").alias("n_models"),
        F.count_if(ok & (lv == "safe")).cast("int").alias("n_safe"),
        F.count_if(ok & (lv == "caution")).cast("int").alias("n_caution"),
        F.count_if(ok & (lv == "toxic")).cast("int").alias("n_toxic"),
        F.count_if(ok & flagged).cast("int").alias("n_flagged"),
        F.avg(F.when(ok, ov)).alias("mean_score"),
        F.avg(F.when(ok & (F.col("model") == "v5_2"), F.col("irony_score"))).alias("mean_irony"),
    )
    half = F.col("n_models") / 2
    consensus = (F.when(F.col("n_toxic") > half, "toxic")
                 .when(F.col("n_safe") > half, "safe")
                 .when(F.col("n_caution") > 0, "caution")
                 .otherwise("undecided"))
    return agg.select("comment_id", "n_models", "n_safe", "n_caution", "n_toxic", "n_flagged",
                      consensus.alias("consensus"), "mean_score", "mean_irony")


def cascade(current: DataFrame, model: str = "v5_2", irony_threshold: float = 0.5) -> DataFrame:
    """Toxicity decision combined with the irony stage into four outcomes."""
    rows = usable(current, [model]).filter(F.col("irony_score").isNotNull())
    is_toxic = D.any_fires(lx.thresholds_for(model))
    ironic = F.col("irony_score") >= irony_threshold
    return rows.select("comment_id", D.overall().alias("overall_score"), is_toxic.alias("is_toxic"),
                       "irony_score", ironic.alias("ironic"),
                       D.cascade_verdict(is_toxic, ironic).alias("verdict"))


def detected_labels(current: DataFrame, model: str = "v5_2") -> DataFrame:
    """Names of the labels that fired under the model's thresholds, and their joined text."""
    rows = usable(current, [model])
    labels = D.fired_labels(lx.thresholds_for(model))
    return rows.select("comment_id", labels.alias("labels"), F.array_join(labels, ", ").alias("joined"))


def explanation_target(current: DataFrame, model: str = "v5_2") -> DataFrame:
    """Two-class probability used by explanations: toxic = mean of the six scores."""
    mean = sum(F.col(c) for c in lx.LABELS) / len(lx.LABELS)
    return usable(current, [model]).select("comment_id", (1 - mean).alias("p_safe"), mean.alias("p_toxic"))


def _fold(c):
    # Upper case first, so that 'ß' meets 'SS'. The Turkish 'İ' and 'ı' stay distinct from 'i', and
    # both forms of the Greek small sigma are one.
    return F.translate(F.lower(F.upper(F.translate(c, "İı", "\ue000\ue001"))), "ς", "σ")


def keyword_slice(comments: DataFrame, current: DataFrame, keyword: str, model: str = "v5_2",
                  limit: int = 15) -> DataFrame:
    """The first ``limit`` comments by id whose text contains ``keyword`` ignoring case."""
    rows = usable(current, [model]).select("comment_id", "toxic", D.overall().alias("overall_score"))
    hits = comments.filter(F.contains(_fold(F.col("comment_text")), _fold(F.lit(keyword))))
    j = hits.join(rows, "comment_id")
    return j.orderBy("comment_id").limit(limit).select("comment_id", "comment_text", "toxic", "overall_score")


def context_adjust(comments: DataFrame, current: DataFrame, model: str = "v5_2") -> DataFrame:
    """Scale scores down where slang comes with praise, then redo the decisions."""
    rows = usable(current, [model]).select("comment_id", *lx.LABELS)
    j = comments.filter(F.col("comment_text").isNotNull()).join(rows, "comment_id")
    j = j.withColumn("factor", D.context_factor(F.col("comment_text")))
    adj = {c: F.col(c) * F.col("factor") for c in lx.LABELS}
    new_overall = F.greatest(*adj.values())
    t = lx.thresholds_for(model)
    is_toxic = F.greatest(*[D.fires(adj[c], t[c]) for c in lx.LABELS])
    return j.select("comment_id", "factor", new_overall.alias("overall_score"), is_toxic.alias("is_toxic"),
                    D.level(new_overall).alias("level"),
                    (new_overall < D.overall()).alias("modified"))


def clean_for_serving(df: DataFrame, text_col: str, stop: Sequence[str] = lx.STOP_WORDS) -> DataFrame:
    return df.withColumn("cleaned_text", clean_multilingual(F.col(text_col), stop))


# Turkish display names of the labels, in label order.
LABEL_DISPLAY_NAMES = {"toxic": "Toksik", "severe_toxic": "Ağır Toksik", "obscene": "Müstehcen",
                       "threat": "Tehdit", "insult": "Hakaret", "identity_hate": "Kimlik Nefreti"}


def label_dimension(spark, model: str) -> DataFrame:
    """(label, display_name, threshold) for one model: six rows, so it is broadcast."""
    t = lx.thresholds_for(model)
    return spark.createDataFrame([(l, LABEL_DISPLAY_NAMES[l], float(t[l])) for l in lx.LABELS],
                                 "label string, display_name string, threshold double")


def label_lookup(long: DataFrame, dimension: DataFrame, default_threshold: float = 0.5) -> DataFrame:
    """Attach display name and threshold to long (…, label, …) rows; an unknown
    label keeps its name as display name and gets the default threshold."""
    j = long.join(F.broadcast(dimension), "label", "left")
    return j.withColumn("display_name", F.coalesce(F.col("display_name"), F.col("label"))) \
        .withColumn("threshold", F.coalesce(F.col("threshold"), F.lit(default_threshold)))
