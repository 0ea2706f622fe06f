"""Decision-layer expressions: overall score, severity level, thresholds, the
context rule and the irony cascade. All are row-wise Column expressions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from textmod.functions import lexicons as lx
from textmod.functions.text import split_words


def overall(cols: Sequence[str | Column] = lx.LABELS) -> Column:
    """Overall score: the maximum of the label scores."""
    return F.greatest(*[F.col(c) if isinstance(c, str) else c for c in cols])


def level(score: Column) -> Column:
    """Severity band of a score: safe (< 0.3), caution (< 0.6) or toxic."""
    return (F.when(score < lx.SAFE_BELOW, F.lit("safe"))
            .when(score < lx.CAUTION_BELOW, F.lit("caution"))
            .when(score.isNotNull(), F.lit("toxic")))


def fires(score: Column, threshold: float | Column, strict: bool = False) -> Column:
    """Label decision: score >= threshold (serving) or score > threshold (tuning)."""
    return score > threshold if strict else score >= threshold


def any_fires(thresholds: Mapping[str, float], prefix: str = "") -> Column:
    """True when any label score reaches its threshold."""
    return F.greatest(*[fires(F.col(prefix + lab), float(t)) for lab, t in thresholds.items()])


def fired_labels(thresholds: Mapping[str, float]) -> Column:
    """Names of the labels whose score reaches the threshold, in label order."""
    return F.array_compact(F.array(*[
        F.when(fires(F.col(lab), float(thresholds[lab])), F.lit(lab)) for lab in lx.LABELS
    ]))


def is_failed(prefix: str = "") -> Column:
    """A score row failed when its error is set or any label score is null."""
    cond = F.col(prefix + "error").isNotNull()
    for lab in lx.LABELS:
        cond = cond | F.col(prefix + lab).isNull()
    return cond


def threshold_expr(model: Column, label: str) -> Column:
    """Threshold of ``label`` for the model named in a column (0.5 for unknown models)."""
    expr = None
    for m in lx.MODEL_THRESHOLDS:
        t = lx.thresholds_for(m)[label]
        expr = (F.when(model == m, F.lit(t)) if expr is None else expr.when(model == m, F.lit(t)))
    return expr.otherwise(F.lit(0.5))


def context_factor(raw_text: Column) -> Column:
    """Score multiplier of the context rule on the raw text.

    Turkish: a slang word and a praise word both among the lowered white-space
    tokens gives 0.50. Otherwise English: a friendly-profanity entry and a praise
    entry both occurring as substrings of the lowered text gives 0.55. Else 1."""

    def any_sub(t: Column, entries: Sequence[str]) -> Column:
        cond = F.lit(False)
        for e in entries:
            cond = cond | F.contains(t, F.lit(e))
        return cond

    def both(words: Column) -> Column:
        return (F.arrays_overlap(words, F.array(*[F.lit(w) for w in lx.TR_SLANG]))
                & F.arrays_overlap(words, F.array(*[F.lit(w) for w in lx.TR_PRAISE])))

    def factor(t: Column) -> Column:
        tr_hit = F.transform(F.array(split_words(t)), both)[0]
        en_hit = any_sub(t, lx.EN_PROFANITY) & any_sub(t, lx.EN_PRAISE)
        return (F.when(F.coalesce(tr_hit, F.lit(False)), F.lit(lx.TR_CONTEXT_FACTOR))
                .when(F.coalesce(en_hit, F.lit(False)), F.lit(lx.EN_CONTEXT_FACTOR))
                .otherwise(F.lit(1.0)))

    # As the one element of an array, the lowered text and its words are found once and not for each reference to them.
    return F.transform(F.array(F.lower(raw_text)), factor)[0]


def cascade_verdict(is_toxic: Column, ironic: Column) -> Column:
    """Four-way outcome of the toxicity decision and the irony stage."""
    return (F.when(is_toxic & ironic, F.lit("sarcastic_toxicity"))
            .when(is_toxic, F.lit("direct_insult"))
            .when(ironic, F.lit("harmless_irony"))
            .otherwise(F.lit("safe")))


def round4(x: Column) -> Column:
    """Round half up to 4 places, identically in every engine."""
    return F.floor(x * 10000 + 0.5) / 10000


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, or 0 when den is 0 (metric convention)."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den)


def margins_to_scores(probability: Column | None = None, margin: Column | None = None,
                      hard: Column | None = None) -> Column:
    """A score from whatever a scorer returns: its probability, else the sigmoid
    of its margin, else its hard 0/1 label as a last resort."""
    parts = [c for c in (probability,
                         None if margin is None else 1.0 / (1.0 + F.exp(-margin)),
                         None if hard is None else hard.cast("double")) if c is not None]
    return F.coalesce(*parts) if len(parts) > 1 else parts[0]
