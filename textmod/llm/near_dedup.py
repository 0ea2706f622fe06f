"""Near-duplicate groups: MinHash bands find candidates, odd sketches screen them, and
the full shingle sets confirm every link.

An odd sketch folds the MinHash samples of a document into a bitmap in which each sample
flips one bit. Samples that two documents share cancel out in the exclusive-or, so its
population count estimates how many differ, most precisely where few do. A second
bitmap folds the whole set in the same way. There the count can never exceed the number of
shingles that only one of two sets has, which rules out most pairs just below the threshold.

Large groups never expand into all pairs. Documents with equal sets count as one.
Within a band's bucket, all first meet the bucket's smallest and largest member only. What
the confirmed links have joined need not be compared again; just members that remain
apart from the bucket's centre are then held against the others."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textmod.llm.common import checkpoint, frees_memory, join_groups, text_slices
from textmod.llm.components import connected_components
from textmod.llm.shingles import FACTOR, mix, shingle_sets
from textmod.operators.joins import lookup_join

SHINGLE_WORDS = 5
# Two documents of similarity 0.85 share none of 25 bands of 5 samples once in two
# million times, and of similarity 0.8 once in twenty thousand.
BANDS, BAND_ROWS = 25, 5
SAMPLES = BANDS * BAND_ROWS
SKETCH_BITS = 512
SET_BITS = 1024
# Candidates are dropped when their estimated similarity lies this many standard
# deviations below the threshold.
MARGIN = 5.0
# Shingles sampled at a time, which bounds memory for very long texts.
BLOCK = 65_536

SCALES = (mix(np.arange(1, SAMPLES + 1, dtype=np.uint64)) | np.uint64(1)).astype(np.uint32)
SHIFTS = mix(np.arange(1001, 1001 + SAMPLES, dtype=np.uint64)).astype(np.uint32)


def min_hashes(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each of ``SAMPLES`` hash functions."""
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    blocks = [(low[i:i + BLOCK, None] * SCALES + SHIFTS).min(axis=0) for i in range(0, len(low), BLOCK)]
    return np.min(blocks, axis=0)


def band_keys(samples: np.ndarray) -> np.ndarray:
    """One hash for each band of each row of samples."""
    keys = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (len(samples), 1))
    for column in samples.reshape(-1, BANDS, BAND_ROWS).transpose(2, 0, 1):
        keys = mix(keys * FACTOR + column)
    return keys.view(np.int64)


def odd_sketches(samples: np.ndarray) -> np.ndarray:
    """Each row of samples as a bitmap of ``SKETCH_BITS`` in 64-bit words."""
    bits = mix(samples + (np.arange(SAMPLES, dtype=np.uint64) << np.uint64(32))) % np.uint64(SKETCH_BITS)
    cells = (np.arange(len(samples))[:, None] * SKETCH_BITS + bits.astype(np.int64)).ravel()
    odd = np.bincount(cells, minlength=len(samples) * SKETCH_BITS).reshape(-1, SKETCH_BITS) & 1
    return np.packbits(odd.astype(bool), axis=1, bitorder="little").view(np.int64)


def set_parity(shingles: np.ndarray) -> np.ndarray:
    """The whole set as a bitmap of ``SET_BITS``, in which each shingle flips one bit."""
    odd = np.bincount((shingles & np.uint64(SET_BITS - 1)).astype(np.int64), minlength=SET_BITS) & 1
    return np.packbits(odd.astype(bool), bitorder="little").view(np.int64)


def most_odd_bits(similarity: float) -> int:
    """The largest population count at which two sketches can still belong to documents
    of at least ``similarity``, within the margin."""
    differ = SAMPLES * (1 - similarity)
    differ = min(SAMPLES, differ + MARGIN * max(1.0, differ * similarity) ** 0.5)
    return int(min(2 * differ, SKETCH_BITS / 2 * (1 - (1 - 2 / SKETCH_BITS) ** (2 * differ)) + MARGIN * differ ** 0.5))


def signatures(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, n_shingles, set_id (equal for equal sets), bands and sketch (both bitmaps) of
    every row."""

    @frees_memory
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in text_slices(whole, "text")):
            sizes, ids, samples = [], [], np.zeros((batch.num_rows, SAMPLES), np.uint32)
            parity = np.zeros((batch.num_rows, SET_BITS // 64), np.int64)
            for i, own in enumerate(shingle_sets(batch["text"], words)):
                sizes.append(len(own))
                ids.append(f"{int(np.sum(own)):016x}{int(np.bitwise_xor.reduce(mix(own + FACTOR))):016x}" if len(own) else None)
                if len(own):
                    samples[i], parity[i] = min_hashes(own), set_parity(own)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(ids, pa.string()),
                 pa.array(list(band_keys(samples)), pa.list_(pa.int64())), pa.array(list(np.hstack([odd_sketches(samples), parity])), pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "set_id", "bands", "sketch"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        sign, f"doc_id {kind}, n_shingles bigint, set_id string, bands array<bigint>, sketch array<bigint>")


def shingle_table(docs: DataFrame, words: int) -> DataFrame:
    """doc_id and the full shingle set of every row."""

    @frees_memory
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in text_slices(whole, "text")):
            own = pa.array([s.view(np.int64) for s in shingle_sets(batch["text"], words)], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], own], ["node", "shingles"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(sets, f"node {kind}, shingles array<bigint>")


def may_link(percent: int) -> Column:
    """Whether the sizes and sketches of two sets (n_a, n_b, sketch_a, sketch_b) allow
    the similarity."""
    odd = [F.bit_count(F.col("sketch_a")[i].bitwiseXOR(F.col("sketch_b")[i])) for i in range((SKETCH_BITS + SET_BITS) // 64)]
    samples, shingles = odd[:SKETCH_BITS // 64], odd[SKETCH_BITS // 64:]
    return ((100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
            & (sum(samples, F.lit(0)) <= most_odd_bits(percent / 100))
            & ((100 + percent) * sum(shingles, F.lit(0)) <= (100 - percent) * (F.col("n_a") + F.col("n_b"))))


def confirmed(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) whose full shingle sets are similar enough."""
    wanted = checkpoint(pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct())
    sets = shingle_table(lookup_join(docs.select("doc_id", "text"), wanted, ["doc_id"]), words)
    sets = checkpoint(sets)
    a = sets.select(F.col("node").alias("a"), F.col("shingles").alias("of_a"))
    b = sets.select(F.col("node").alias("b"), F.col("shingles").alias("of_b"))
    both = F.size(F.array_intersect("of_a", "of_b"))
    return pairs.join(b, "b").join(a, "a").where(100 * both >= percent * (F.size("of_a") + F.size("of_b") - both)).select("a", "b")


def bucket_members(nodes: DataFrame) -> DataFrame:
    """(key, node, low, high) for each band of a node that other nodes share: the
    bucket's key, and its smallest and largest member."""
    rows = nodes.select(F.explode("bands").alias("key"), "node")
    shared = checkpoint(rows.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high"), F.count(F.lit(1)).alias("n")).where("low < high"))
    return checkpoint(join_groups(rows, shared, "key", "n", BANDS * nodes.count()).select("key", "node", "low", "high"))


def screened(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) whose sizes and sketches allow a link."""
    side = lambda x: nodes.select(F.col("node").alias(x), F.col("n").alias(f"n_{x}"), F.col("sketch").alias(f"sketch_{x}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").where(may_link(percent)).select("a", "b").distinct()


def remaining_pairs(members: DataFrame, groups: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Candidates (a, b) that share a bucket but no group yet.

    One of the two is always outside the bucket's largest group, so only such members are
    held against the whole bucket."""
    labelled = checkpoint(members.select("key", "node").join(groups, "node", "left").select(
        "key", "node", F.coalesce("component", "node").alias("label")))
    parts = labelled.groupBy("key", "label").agg(F.count(F.lit(1)).alias("n"))
    main = checkpoint(parts.groupBy("key").agg(F.max_by("label", "n").alias("main"), F.sum("n").alias("n"), F.count(F.lit(1)).alias("parts")).where("parts > 1"))
    split = join_groups(labelled, main.drop("parts"), "key", "n", BANDS * nodes.count()).drop("n")
    split = checkpoint(split.join(nodes.drop("bands"), "node"))
    side = lambda rows, x: rows.select("key", *[F.col(c).alias(f"{c}_{x}") for c in ("node", "label", "n", "sketch")])
    pairs = side(split.where("label <> main"), "a").join(side(split, "b"), "key").where((F.col("label_a") != F.col("label_b")) & may_link(percent))
    return pairs.select(F.least("node_a", "node_b").alias("a"), F.greatest("node_a", "node_b").alias("b")).distinct()


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = 80) -> DataFrame:
    """One row for each row of ``docs`` (doc_id, text): doc_id, n_shingles, component_id
    and kept.

    A document is the set of its distinct runs of ``words`` words, split at ASCII white space
    with A-Z lower-cased; with fewer words the whole text is one run. Documents are linked
    when their sets overlap by at least ``percent`` per cent of their union. component_id is the
    smallest doc_id that links lead to, and that document is kept. Null and blank texts
    are linked with nothing. doc_id should be unique: rows that share one count as the same
    document; rows without one are kept unless an equal text has an id. Other columns of ``docs``
    are ignored."""
    signed = checkpoint(signatures(docs, words))
    total = signed.count()
    sets = checkpoint(signed.where("set_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("node"), F.count(F.lit(1)).alias("copies")))
    nodes = checkpoint(sets.join(signed.withColumnRenamed("doc_id", "node"), ["set_id", "node"])
                       .select("node", "bands", "sketch", F.col("n_shingles").alias("n")))
    members = bucket_members(nodes)
    centred = members.select(F.col("low").alias("a"), F.col("node").alias("b")).union(members.select("node", "high"))
    tried = checkpoint(screened(centred.where("a <> b").distinct(), nodes, percent))
    links = checkpoint(confirmed(tried, docs, words, percent))
    groups = connected_components(links)
    more = checkpoint(remaining_pairs(members, groups, nodes, percent).join(tried, ["a", "b"], "left_anti"))
    if not more.isEmpty():
        groups = connected_components(links.union(confirmed(more, docs, words, percent)))
    found = checkpoint(sets.join(groups, "node", "left").select("set_id", "copies", F.coalesce("component", "node").alias("component_id")))
    unlinked = signed.where("set_id is null").select("doc_id", "n_shingles", F.lit(None).cast(signed.schema["doc_id"].dataType).alias("component_id"))
    linked = join_groups(signed.where("set_id is not null"), found, "set_id", "copies", total).select(*unlinked.columns)
    component = F.coalesce("component_id", "doc_id")
    return linked.union(unlinked).select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))
