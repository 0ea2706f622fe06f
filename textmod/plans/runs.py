"""Jobs over the training-run metric reports (one row per run)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textmod.operators import reports as R
from textmod.sources.tables import read_table


def runs(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "run_metrics")


def leaderboard(spark: SparkSession, base: str) -> DataFrame:
    return R.leaderboard(runs(spark, base))


_LATEST_TEST = """t AS (SELECT * FROM run_metrics WHERE split = 'test'
  QUALIFY row_number() OVER (PARTITION BY version, model ORDER BY finished_at DESC, run_id DESC) = 1)"""

LEADERBOARD_SQL = f"""WITH {_LATEST_TEST}
SELECT version, model, CAST(row_number() OVER (ORDER BY f1_macro DESC, version, model) AS INT) AS rank,
  f1_micro, f1_macro, roc_auc, precision_micro FROM t"""


def select_best_model(spark: SparkSession, base: str, version: str = "v1") -> DataFrame:
    return R.select_best_model(runs(spark, base), version)


_WINNER_ORDER = "f1_macro DESC, coalesce(roc_auc, -1) DESC, precision_micro DESC, run_id"

SELECT_BEST_MODEL_SQL = f"""SELECT run_id, model, f1_macro, roc_auc, precision_micro FROM run_metrics
WHERE version = 'v1' AND split = 'test' ORDER BY {_WINNER_ORDER} LIMIT 1"""


def best_per_version(spark: SparkSession, base: str) -> DataFrame:
    return R.best_per_version(runs(spark, base))


BEST_PER_VERSION_SQL = f"""WITH w AS (
  SELECT * FROM run_metrics WHERE split = 'test'
  QUALIFY row_number() OVER (PARTITION BY version ORDER BY {_WINNER_ORDER}) = 1),
o AS (SELECT *, list_position(['v1', 'v2', 'v2_1', 'v3', 'v4', 'v5', 'v5_2', 'v5_22'], version) AS vr FROM w)
SELECT version, model, f1_macro, roc_auc, f1_macro - lag(f1_macro) OVER (ORDER BY vr) AS f1_change,
  roc_auc - lag(roc_auc) OVER (ORDER BY vr) AS auc_change FROM o WHERE vr IS NOT NULL"""


def flatten_label_report(spark: SparkSession, base: str) -> DataFrame:
    return R.flatten_label_report(runs(spark, base))


FLATTEN_LABEL_REPORT_SQL = """SELECT run_id, e.key AS label, version, model, split, e.value.f1 AS f1,
  e.value.precision AS precision, e.value.recall AS recall
FROM run_metrics, unnest(map_entries(per_label)) t(e)"""


def join_leaderboards(spark: SparkSession, base: str, a: str = "v1", b: str = "v2") -> DataFrame:
    return R.join_leaderboards(runs(spark, base), a, b)


JOIN_LEADERBOARDS_SQL = """WITH t AS (
  SELECT *, CASE WHEN trim(model) = 'Linear SVM' THEN 'SVM' ELSE trim(model) END AS name FROM run_metrics WHERE split = 'test'
  QUALIFY row_number() OVER (PARTITION BY version, name ORDER BY finished_at DESC, run_id DESC) = 1),
a AS (SELECT name, f1_macro AS f1_a FROM t WHERE version = 'v1'),
b AS (SELECT name, f1_macro AS f1_b FROM t WHERE version = 'v2')
SELECT coalesce(a.name, b.name) AS model, f1_a, f1_b, f1_b - f1_a AS delta FROM a FULL OUTER JOIN b ON a.name = b.name"""


def metric_regression(spark: SparkSession, base: str, version_a: str = "v5", version_b: str = "v5_2",
                      target: float = R.TARGET_F1, run_a: int | None = None, run_b: int | None = None) -> DataFrame:
    """Per-label F1 change from run a to run b; by default these are the winning test runs of
    two versions."""
    r = runs(spark, base)
    if run_a is not None and run_b is not None:
        return R.metric_regression(r, run_a, run_b, target)
    ids = {row["version"]: row["run_id"] for row in
           R.winners(r.filter(F.col("version").isin(version_a, version_b))).select("version", "run_id").collect()}
    return R.metric_regression(r, ids.get(version_a, -1), ids.get(version_b, -1), target)


METRIC_REGRESSION_SQL = f"""WITH w AS (
  SELECT * FROM run_metrics WHERE split = 'test' AND version IN ('v5', 'v5_2')
  QUALIFY row_number() OVER (PARTITION BY version ORDER BY {_WINNER_ORDER}) = 1),
a AS (SELECT e.key AS label, e.value.f1 AS f1_a FROM w, unnest(map_entries(per_label)) t(e) WHERE version = 'v5'),
b AS (SELECT e.key AS label, e.value.f1 AS f1_b FROM w, unnest(map_entries(per_label)) t(e) WHERE version = 'v5_2'),
per AS (SELECT coalesce(a.label, b.label) AS label, f1_a, f1_b, f1_b - f1_a AS delta FROM a FULL OUTER JOIN b ON a.label = b.label),
m AS (SELECT 'macro' AS label, (SELECT f1_macro FROM w WHERE version = 'v5') AS f1_a, (SELECT f1_macro FROM w WHERE version = 'v5_2') AS f1_b)
SELECT label, f1_a, f1_b, delta, CASE WHEN delta > 0.01 THEN 'up' WHEN delta < -0.01 THEN 'down' WHEN delta IS NOT NULL THEN 'flat' END AS status,
  CAST(NULL AS BOOLEAN) AS met FROM per
UNION ALL
SELECT label, f1_a, f1_b, f1_b - f1_a, CASE WHEN f1_b - f1_a > 0.01 THEN 'up' WHEN f1_b - f1_a < -0.01 THEN 'down'
  WHEN f1_b - f1_a IS NOT NULL THEN 'flat' END, f1_b >= {R.TARGET_F1} FROM m"""


def select_best_epoch(spark: SparkSession, base: str) -> DataFrame:
    return R.select_best_epoch(runs(spark, base))


SELECT_BEST_EPOCH_SQL = """WITH v AS (
  SELECT *, f1_macro > coalesce(max(f1_macro) OVER (PARTITION BY version, model ORDER BY epoch
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), -1e308) AS imp
  FROM run_metrics WHERE split = 'validation' AND epoch IS NOT NULL),
s AS (SELECT *, lag(imp) OVER (PARTITION BY version, model ORDER BY epoch) AS prev_imp FROM v),
stop AS (SELECT version, model, coalesce(min(epoch) FILTER (WHERE NOT imp AND prev_imp = false), max(epoch)) AS stopped_epoch
  FROM s GROUP BY version, model)
SELECT v.version, v.model, CAST(v.epoch AS INT) AS best_epoch, v.f1_macro AS best_f1, CAST(stop.stopped_epoch AS INT) AS stopped_epoch
FROM v JOIN stop USING (version, model) WHERE v.imp AND v.epoch <= stop.stopped_epoch
QUALIFY row_number() OVER (PARTITION BY v.version, v.model ORDER BY v.f1_macro DESC, v.epoch) = 1"""
