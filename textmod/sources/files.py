"""File sources: labelled CSV exports, stored clean corpora, dataset splits,
metric reports and scored reports.

CSV inputs are meant to be read once and stored as Parquet; every later job reads the
Parquet copy."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from textmod.functions import lexicons as lx
from textmod.functions.text import trim_space
from textmod.sources.quoted_csv import header_names, read_quoted_csv

LABELLED_SCHEMA = StructType([StructField("id", StringType()), StructField("comment_text", StringType()),
                              *[StructField(l, IntegerType()) for l in lx.LABELS]])


def read_labelled_csv(spark: SparkSession, path: str, schema: StructType = LABELLED_SCHEMA) -> DataFrame:
    """A headered CSV export with quoted multi-line comments. A missing file is
    an error (Spark's path-not-found)."""
    return read_quoted_csv(spark, path, schema)


def read_clean_corpus(spark: SparkSession, path: str, text: str = "cleaned_text", schema: StructType | None = None) -> DataFrame:
    """Stored clean rows (CSV when their ``schema`` is given, else Parquet) without null or blank text."""
    df = read_quoted_csv(spark, path, schema) if schema else spark.read.parquet(path)
    return df.filter(F.col(text).isNotNull() & (trim_space(F.col(text)) != ""))


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if there is none. A table that can't be read is an error."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_dataset_splits(spark: SparkSession, paths: dict[str, str], columns: Sequence[str | Sequence[str]]) -> DataFrame:
    """Stack whichever of the named split tables exist, with a ``split`` column;
    an absent optional source gives an empty corpus with the requested columns. A split
    that exists but lacks a column is an error.

    Where splits name a column differently, give all its names: each split's first one is taken, as a
    string under the first name of all."""
    names = [c if isinstance(c, str) else c[0] for c in columns]
    parts = []
    for split, path in paths.items():
        if (stored := read_if_exists(spark, path)) is None:
            continue
        own = [F.col(c) if isinstance(c, str) else F.col(next((n for n in c if n in stored.columns), c[0])).cast("string") for c in columns]
        parts.append(stored.select(*[c.alias(n) for c, n in zip(own, names)], F.lit(split).alias("split")))
    fields = "".join(f"{n} string, " for n in names)
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], f"{fields}split string")


REPORT_FIELDS = {"run_id": "bigint", "version": "string", "model": "string", "split": "string", "f1_micro": "double", "f1_macro": "double",
                 "roc_auc": "double", "precision_micro": "double", "recall_micro": "double",
                 "per_label": "map<string,struct<f1:double,precision:double,recall:double>>"}


def read_metric_reports(spark: SparkSession, path: str, fields: Mapping[str, str] = REPORT_FIELDS) -> DataFrame:
    """Metric reports stored either as a bare JSON list of results or as ``{metadata, results}``, one file for
    each report: one row per result. A field that a result lacks is null."""
    raw = spark.read.text(path, wholetext=True)
    doc = F.try_parse_json(F.col("value"))
    results = F.coalesce(F.try_variant_get(doc, "$.results", "array<variant>"), F.try_variant_get(doc, "$", "array<variant>"))
    return raw.select(F.explode(results).alias("r")).select(*[F.try_variant_get("r", f"$.{name}", kind).alias(name) for name, kind in fields.items()])


SCORE_SUFFIX, LEVEL_SUFFIX = "_genel_skor", "_seviye"


def read_scored_report(spark: SparkSession, path: str, models: Sequence[str] | None = None, key: str = "yorum") -> DataFrame:
    """Reload a wide ';' report (a UTF-8 byte-order mark is tolerated) and
    unpivot it to one row per (comment, model) with overall score and level. Models without
    columns in the report are left out; by default all that it has are read."""
    names = header_names(spark, path, ";")
    found = [n.removesuffix(SCORE_SUFFIX) for n in names if n.endswith(SCORE_SUFFIX)]
    wide = read_quoted_csv(spark, path, StructType([StructField(n, StringType()) for n in names]), ";")
    rows = [F.struct(F.lit(m).alias("model"), F.col(m + SCORE_SUFFIX).cast("double").alias("overall_score"), F.col(m + LEVEL_SUFFIX).alias("level"))
            for m in found if models is None or m in models]
    if not rows:
        return wide.select(F.col(key).alias("comment"), F.lit("").alias("model"), F.lit(0.0).alias("overall_score"), F.lit("").alias("level")).limit(0)
    return wide.select(F.col(key).alias("comment"), F.inline(F.array(*rows)))
