"""Small helpers shared by the training-data operators."""

from __future__ import annotations

import ctypes
import string
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textmod.operators.joins import fits_broadcast
from textmod.session import output_dir, shared_dir

# Python stages handle this many bytes of text at a time, whatever the batch size.
SLICE_BYTES = 2_500_000


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def checkpoint(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the cluster's shared checkpoint folder, so a
    lost executor costs only its running tasks."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a table in the cluster's shared folder and read from there.

    Loops need this at least once a round. A checkpoint keeps the planner's size estimate,
    which every join multiplies, so its digits double with each join until they fill the
    driver's memory. A table has its true size."""
    path = output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def text_slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut ``batch`` into runs of rows whose ``column`` holds about ``limit`` bytes. A
    longer text gets a slice of its own."""
    sizes = pc.binary_length(batch.column(column)).fill_null(0).to_pylist()
    start = held = 0
    for i, size in enumerate(sizes):
        if held and held + size > limit:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += size
    if start < batch.num_rows:
        yield batch.slice(start)


def frees_memory(task: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]):
    """A function over Arrow batches that gives freed memory back to the system when it
    ends. Spark keeps its Python workers, and allocators keep what was freed, so idle workers
    would otherwise take room from later stages."""

    @wraps(task)
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from task(batches)
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
        if trim:
            trim(0)

    return run


def share_file(spark: SparkSession, path: str):
    """Broadcast a small local file (a tokenizer) to the executors, which then need no
    copy of it on disk."""
    with open(path, "rb") as f:
        return spark.sparkContext.broadcast(f.read())


# Groups with more than a ten-thousandth of all rows are hot: there are fewer than this
# many, so they can always be broadcast. Groups below HOT_ROWS burden no task.
HOT_GROUPS = 10_000
HOT_ROWS = 10_000


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, total: int) -> DataFrame:
    """Inner join of ``rows`` to the one row that ``groups`` has for each ``key``.

    ``size`` counts the rows of a group, and ``total`` all rows. Hot groups reach their rows by
    broadcast, so that no task receives a whole hot group; the others meet in a shuffle.
    ``groups`` should be a stored table, since it is read three times."""
    limit = max(total / HOT_GROUPS, HOT_ROWS)
    hot = groups.where(F.col(size) > limit)
    if total <= limit or hot.isEmpty():
        return rows.join(groups, key)
    rest = groups.where(F.col(size) <= limit)
    return rows.join(F.broadcast(hot), key).unionByName(
        rows.join(F.broadcast(hot.select(key)), key, "left_anti").join(rest, key))


def drop_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without the ids in ``rejected`` (doc_id). Rows without a doc_id stay. A
    list of ids that is small enough reaches the texts where they are."""
    rejected = checkpoint(rejected.select("doc_id"))
    return docs.join(F.broadcast(rejected) if fits_broadcast(rejected) else rejected, "doc_id", "left_anti")
