"""Running daily counts of moderation levels per model over a stream of score rows.

Every score row counts once on its own UTC day of ``scored_at``; re-scores
count on their own day and failed rows count as failed. The aggregation keeps
one state row per (model, day), which grows with the number of days, not with
the rows, so no watermark is needed and late rows are never dropped. Each
micro-batch's updated keys are written under their batch id, so replaying a
batch after a restart overwrites its own output; the current table takes the
newest batch's row per key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from textmod.functions import decisions as D

TREND_COLUMNS = ["model", "day", "n_safe", "n_caution", "n_toxic", "failed"]


def level_counts_by_day(scores: DataFrame) -> DataFrame:
    """(model, day, n_safe, n_caution, n_toxic, failed) over a batch or stream of score rows."""
    failed = D.is_failed()
    lv = D.level(F.when(~failed, D.overall()))
    # The UTC day, whatever the session's time zone.
    day = F.date_from_unix_date(F.floor(F.unix_micros("scored_at") / 86_400_000_000).cast("int"))

    def n(cond: Column) -> Column:
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")

    return scores.groupBy("model", day.alias("day")).agg(
        n(~failed & (lv == "safe")).alias("n_safe"),
        n(~failed & (lv == "caution")).alias("n_caution"),
        n(~failed & (lv == "toxic")).alias("n_toxic"),
        n(failed).alias("failed"))


def start_trend(spark: SparkSession, source: str, schema, out: str, checkpoint: str,
                max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Run the daily trend over the Parquet files arriving in ``source``.
    ``out`` receives one folder per micro-batch with the keys it updated."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    counts = level_counts_by_day(reader.parquet(source))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    w = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def current_trend(spark: SparkSession, out: str) -> DataFrame:
    """The result table: for each (model, day) the row of the newest batch that updated it."""
    rows = spark.read.parquet(out)
    latest = rows.groupBy("model", "day").agg(F.max_by(F.struct(*TREND_COLUMNS[2:]), "batch_id").alias("r"))
    return latest.select("model", "day", *[F.col("r." + c).alias(c) for c in TREND_COLUMNS[2:]])
