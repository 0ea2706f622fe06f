"""Readers for the stored input tables (one Parquet folder or file per table).

Reading a missing table fails with Spark's path-not-found error, which is the
required behaviour for jobs whose input must exist."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from textmod.session import table_path


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``base``."""
    return spark.read.parquet(table_path(base, name))


def read_tables(spark: SparkSession, base: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, base, n) for n in names]
