"""Sinks: tables, reports and exports.

Every writer writes a folder of part files through Spark, so writes are
distributed and retried task by task. Nothing is gathered on the driver."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textmod.operators.scores import current_scores
from textmod.sources.files import read_if_exists

# Batches merged into a score table before it is compacted.
MAX_DELTAS = 32


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as a Parquet table (replacing an earlier version of it)."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def write_semicolon_csv(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """';'-separated CSV with a header line and quoted fields where needed."""
    w = df.write.mode("overwrite").option("sep", ";").option("header", True).option("escape", '"')
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.csv(path)


def write_quoted_csv(df: DataFrame, path: str, sep: str = ",") -> None:
    """Headered CSV with every field quoted and quotes inside doubled, so that any text keeps its
    line breaks and blanks."""
    (df.write.mode("overwrite").option("header", True).option("sep", sep).option("quoteAll", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def write_json_lines(df: DataFrame, path: str) -> None:
    """One JSON object per line; non-ASCII characters are written as themselves."""
    df.write.mode("overwrite").option("ignoreNullFields", False).json(path)


def write_text_lines(df: DataFrame, column: str, path: str, partition_by: list[str] | None = None) -> None:
    """The values of one string column, one per line."""
    cols = [column, *(partition_by or [])]
    w = df.select(*cols).write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.text(path)


def _generation(stored: DataFrame) -> tuple[int, int]:
    """The newest generation of a score table and the number of its deltas."""
    row = stored.groupBy("generation").agg(F.count_distinct("delta").alias("n")).orderBy(F.desc("generation")).first()
    return (row["generation"], row["n"]) if row else (0, 0)


def read_current_scores(spark: SparkSession, path: str) -> DataFrame:
    """The score table at ``path``: the current row of each comment and model."""
    stored = spark.read.parquet(path)
    return current_scores(stored.where(F.col("generation") == _generation(stored)[0]))


def upsert_current_scores(spark: SparkSession, batch: DataFrame, path: str, max_deltas: int = MAX_DELTAS) -> DataFrame:
    """Merge a batch of score rows into the keyed current-scores table at ``path``.

    New keys are inserted and older rows replaced by the newest one; merging
    the same batch again changes nothing. A batch is appended as a delta, so a
    small batch writes little however large the table is, and readers resolve the
    current rows. After ``max_deltas`` deltas the table is compacted into a new
    generation; the older one stays for its readers and can be deleted later.
    Only one job at a time may merge into a table."""
    stored = read_if_exists(spark, path)
    generation, deltas = _generation(stored) if stored is not None else (0, 0)
    current_scores(batch).drop("failed").write.parquet(f"{path}/generation={generation}/delta=d{uuid.uuid4().hex}")
    if deltas + 1 >= max_deltas:
        read_current_scores(spark, path).drop("failed").write.parquet(f"{path}/generation={generation + 1}/delta=compacted")
    return read_current_scores(spark, path)


# Rows per output file when writing one folder per key.
ROWS_PER_FILE = 1_000_000


def balanced_by_key(df: DataFrame, key: str, rows_per_file: int = ROWS_PER_FILE, counted: DataFrame | None = None) -> DataFrame:
    """Repartition so that each key's rows land in ceil(rows / rows_per_file)
    tasks: one file per folder for ordinary keys, and a hot key split over
    several tasks instead of one. Row counts per key come from one small
    aggregate (one row per key), joined back with a measured lookup join.
    A caller that has counted already gives the table (key, rows) as ``counted``,
    and ``df`` is then read only once."""
    from textmod.operators.joins import lookup_join

    files = lambda rows: F.ceil(rows / rows_per_file).cast("int").alias("_files")
    sizes = df.groupBy(key).agg(files(F.count(F.lit(1)))) if counted is None else counted.select(key, files(F.col("rows")))
    j = lookup_join(df, sizes, [key])
    salt = F.pmod(F.xxhash64(*[c for c in df.columns]), F.col("_files"))
    return j.withColumn("_salt", salt).repartition(key, "_salt").drop("_salt", "_files")
