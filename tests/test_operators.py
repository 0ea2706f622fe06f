"""Smaller operators: label lookup, score fallbacks, per-label baseline diff,
multi-model scoring with a failing model, and approximate quantile bounds."""

import pytest
from pyspark.sql import functions as F

from textmod.functions import decisions as D
from textmod.functions import lexicons as lx
from textmod.operators.scores import label_dimension, label_lookup
from textmod.plans.corpus import mixed
from textmod.plans.profile import approx_length_quantiles

from conftest import sf_dir


def test_label_lookup_defaults(spark):
    long = spark.createDataFrame([("a", "threat", 0.4), ("a", "spam", 0.9)], "id string, label string, score double")
    got = {r["label"]: r for r in label_lookup(long, label_dimension(spark, "v5")).collect()}
    assert (got["threat"]["display_name"], got["threat"]["threshold"]) == ("Tehdit", 0.10)
    assert (got["spam"]["display_name"], got["spam"]["threshold"]) == ("spam", 0.5)


def test_margins_to_scores(spark):
    df = spark.createDataFrame([(0.7, None, 1), (None, 0.0, 1), (None, None, 1)], "p double, m double, h int")
    got = [r[0] for r in df.select(D.margins_to_scores(F.col("p"), F.col("m"), F.col("h"))).collect()]
    assert got == [0.7, 0.5, 1.0]


def test_approx_quantiles_within_rank_bounds(spark):
    base = sf_dir("0.01")
    got = approx_length_quantiles(spark, base).collect()
    words = F.size(F.filter(F.split(F.col("text"), r"[\s\p{Z}\x0B\x1C-\x1F\x85]+"), lambda t: t != ""))
    m = mixed(spark, base).select(words.alias("w"), *lx.LABELS).collect()
    for r in got:
        vals = sorted(x["w"] for x in m if r["subset"] == "all" or x[r["subset"]] == 1)
        n = len(vals)
        assert r["n"] == n
        lo = sum(1 for v in vals if v < r["value"])
        hi = sum(1 for v in vals if v <= r["value"])
        target = r["p"] * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_terms_are_counted_within_each_text(spark):
    from textmod.operators.features import doc_term_counts

    docs = spark.createDataFrame([(1, "film film film a good"), (2, ""), (3, None), (4, "good")], "id long, cleaned_text string")
    counts = doc_term_counts(docs, "id")
    assert "Aggregate" not in counts._jdf.queryExecution().executedPlan().toString()
    assert {tuple(r) for r in counts.collect()} == {(1, "film", 3), (1, "good", 1), (1, "film film", 2), (1, "film good", 1), (4, "good", 1)}
