"""Token-id files for training: one long array of ids in document order, cut into
blocks, with the document boundaries as Elias-Fano codes.

A store is a Parquet folder, so any file system that Spark reads can hold it and a lost
task is simply written again. A row is one block:

* part, base: the write task, and the ids that this task wrote before the block;
* ids, id_bytes: the ids of all its documents, end ids included, in 2 or 4 bytes each;
* doc_ids: the documents in ascending order;
* ends_*: where each document ends within ids."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from textmod.llm.common import share_file, text_slices
from textmod.llm.elias_fano import EliasFano
from textmod.llm.pieces import TEXT_BYTES, PieceEncoder

# Writing runs one encoder for each core, which leaves room for more remembered pieces.
CACHE_PIECES = 1_000_000
BLOCK_SCHEMA = ("part int, base bigint, n_ids bigint, id_bytes int, ids binary, doc_ids array<bigint>, "
                "ends_low_bits int, ends_low binary, ends_high binary, ends_samples binary")


@lru_cache(maxsize=2)
def word_encoder(content: bytes, ignore_case: bool) -> PieceEncoder:
    return PieceEncoder(Tokenizer.from_str(content.decode()), ignore_case, cache_pieces=CACHE_PIECES)


def write_token_store(docs: DataFrame, tokenizer_path: str, out: str, end_id: int, ignore_case: bool = False) -> None:
    """Encode every whole text of ``docs`` (doc_id bigint, text) and write a store at ``out``.

    Documents follow each other by ascending doc_id, null ids first and repeated ids by
    text. ``end_id`` closes each document; a null or empty text is just that id.
    ``ignore_case`` tells that the tokenizer lower-cases. Other columns are ignored."""
    shared = share_file(docs.sparkSession, tokenizer_path)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(shared.value, ignore_case)
        id_type = "<u2" if max(encoder.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4"
        base = 0
        for batch in (part for whole in batches for part in text_slices(whole, "text", 2 * TEXT_BYTES)):
            ids, starts = encoder.encode(batch["text"])
            ids = np.insert(ids, starts[1:], end_id).astype(id_type)
            ends = EliasFano.encode(starts[1:] + np.arange(1, len(starts)))
            row = {"part": TaskContext.get().partitionId(), "base": base, "n_ids": len(ids), "id_bytes": ids.itemsize,
                   "ids": ids.tobytes(), "doc_ids": batch["doc_id"].to_pylist(), "ends_low_bits": ends.low_bits,
                   "ends_low": ends.low, "ends_high": ends.high, "ends_samples": ends.samples}
            base += len(ids)
            yield pa.RecordBatch.from_pylist([row], schema)

    schema = pa.schema([("part", pa.int32()), ("base", pa.int64()), ("n_ids", pa.int64()), ("id_bytes", pa.int32()),
                        ("ids", pa.binary()), ("doc_ids", pa.list_(pa.int64())), ("ends_low_bits", pa.int32()),
                        ("ends_low", pa.binary()), ("ends_high", pa.binary()), ("ends_samples", pa.binary())])
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(blocks, BLOCK_SCHEMA).write.parquet(out)


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a store: doc_id, start (ids of all documents before it), n_tokens
    (with the end id) and token_ids (little-endian unsigned 32-bit integers)."""
    stored = spark.read.parquet(path)
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # One row for each write task.
    parts = stored.groupBy("part").agg(F.sum("n_ids").alias("n")).select("part", before.alias("before"))
    placed = stored.join(F.broadcast(parts), "part").withColumn("base", F.col("base") + F.col("before"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for i in range(batch.num_rows) for row in batch.slice(i, 1).to_pylist()):
            ids = np.frombuffer(row["ids"], f"<u{row['id_bytes']}").astype("<u4")
            ends = EliasFano(len(row["doc_ids"]), row["ends_low_bits"], row["ends_low"], row["ends_high"], row["ends_samples"]).values()
            starts = np.concatenate([[0], ends[:-1]])
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["doc_ids"], pa.int64()), pa.array(row["base"] + starts), pa.array(ends - starts),
                 pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())],
                ["doc_id", "start", "n_tokens", "token_ids"])

    columns = [c.split()[0] for c in BLOCK_SCHEMA.split(", ")]
    return placed.select(*columns).mapInArrow(documents, "doc_id bigint, start bigint, n_tokens bigint, token_ids binary")
