"""Language-model scores of whole texts: a context tree over bytes, and a word unigram
baseline with exact counts over the whole training corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textmod.llm.common import checkpoint, text_slices
from textmod.llm.context_tree import DEPTH, TOP, Nodes, byte_patterns, decisions, fit_top, pattern_log10, weigh
from textmod.llm.shingles import text_words

# Words that make up at least this share of all training words, four million at most, are
# looked up on the executors. The rarer ones meet their counts in a join.
WORD_SHARE = 1 / 4_000_000
# The same for byte patterns: ones that make up this share of all training bytes.
PATTERN_SHARE = 1 / 10_000_000
# Patterns that one task weights at a time.
GROUP_PATTERNS = 250_000
# Every byte of text takes some hundred bytes of memory here.
SLICE_BYTES = 4_000_000
# The key that stands for the end of a text among word hashes.
END = 0


def merged(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    values, times = np.unique(keys, return_counts=True)
    return values.view(np.int64), times


def count_patterns(docs: DataFrame, training: Column) -> DataFrame:
    """(kind, key, n): how often each word (kind word, the key is its hash) and each byte pattern
    (kind bytes) occurs in the rows where ``training`` holds. Patterns of other rows are listed
    too, with n = 0 if training lacks them."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in text_slices(whole, "text", SLICE_BYTES)):
            for taught, part in ((1, batch.filter(batch["taught"])), (0, batch.filter(pc.invert(batch["taught"])))):
                key, n = np.unique(byte_patterns(lowered(part["text"]))[0], return_counts=True)
                found = {"bytes": (key, n * taught)}
                if taught:
                    key, n = merged(text_words(part["text"])[0])
                    found["word"] = np.append(key, END), np.append(n, part.num_rows)
                for kind, (key, n) in found.items():
                    yield pa.RecordBatch.from_arrays([pa.array([kind] * len(key), pa.string()), pa.array(key), pa.array(n)], ["kind", "key", "n"])

    rows = docs.select("text", F.coalesce(training, F.lit(False)).alias("taught"))
    return rows.mapInArrow(count, "kind string, key bigint, n bigint").groupBy("kind", "key").agg(F.sum("n").alias("n"))


def lowered(texts: pa.Array) -> list[bytes]:
    """UTF-8 of each text with A-Z lower-cased."""
    return [(t or b"").lower() for t in texts.cast(pa.binary()).to_pylist()]


def group_of(patterns, groups: int):
    """The group of a pattern, a column or an array: the same for all that share the nearest
    ``TOP`` + 1 bytes of context."""
    shifted = F.shiftright(patterns, 8) if isinstance(patterns, Column) else patterns >> 8
    both = (lambda x, y: x.bitwiseAND(y)) if isinstance(patterns, Column) else np.bitwise_and
    return both(both(shifted, (1 << 8 * (TOP + 1)) - 1) * 2_654_435_761, (1 << 32) - 1) % groups


def lists(values: np.ndarray, sizes: list[int]) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes]), pa.int32()), pa.array(values))


def price_patterns(patterns: DataFrame, groups: int, least: float) -> DataFrame:
    """One row for each group of ``patterns`` (key, n): its keys in order, the log10 probability of each under
    the context tree, and those two for the patterns that occur ``least`` times or more."""

    def gather(group: pa.Table) -> pa.Table:
        group = group.sort_by("key")
        columns = [lists(group[c].to_numpy(), [group.num_rows]) for c in ("key", "n")]
        return pa.table([group["group"][:1], *columns], ["group", "keys", "times"])

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, times in each_group(batches):
            _, top = weigh(decisions(keys, times)[0], DEPTH, TOP + 1)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (top.node, top.zeros, top.ones, top.longer)], ["node", "zeros", "ones", "longer"])

    def each_group(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in batches:
            for i in range(batch.num_rows):
                yield tuple(batch[c][i].values.to_numpy() for c in ("keys", "times"))

    grouped = checkpoint(patterns.withColumn("group", group_of(F.col("key"), groups)).groupBy("group").applyInArrow(
        gather, "group bigint, keys array<bigint>, times array<bigint>"))
    nodes = grouped.mapInArrow(summarize, "node bigint, zeros bigint, ones bigint, longer double").groupBy("node").agg(
        *[F.sum(c).alias(c) for c in ("zeros", "ones", "longer")]).toPandas()
    top = patterns.sparkSession.sparkContext.broadcast(fit_top(Nodes(*(nodes[c].to_numpy() for c in nodes.columns))))

    def price(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, (keys, times) in enumerate(each_group([batch])):
                logs, often = pattern_log10(keys, times, top.value).astype(np.float32), times >= least
                columns = [lists(x, [len(x)]) for x in (keys, logs, keys[often], logs[often])]
                yield pa.RecordBatch.from_arrays([batch["group"][i:i + 1], *columns], ["group", "keys", "logs", "often", "often_logs"])

    return checkpoint(grouped.mapInArrow(price, "group bigint, keys array<bigint>, logs array<float>, often array<bigint>, often_logs array<float>"))


def often_sums(texts: pa.Array, often: np.ndarray, logs: np.ndarray) -> tuple[np.ndarray, pa.ListArray]:
    """For each text, the summed ``logs`` of its patterns among ``often``, and its other patterns."""
    patterns, sizes = byte_patterns(lowered(texts))
    row = np.repeat(np.arange(len(texts)), sizes)
    found, which = np.unique(patterns, return_inverse=True)
    often, logs = np.append(often, -1), np.append(logs, 0)
    at = np.searchsorted(often[:-1], found)
    known = often[at] == found
    rest = ~known[which]
    return np.bincount(row, np.where(known, logs[at], 0)[which], len(texts)), lists(patterns[rest], np.bincount(row[rest], minlength=len(texts)))


def rare_sums(texts: DataFrame, priced: DataFrame, groups: int) -> DataFrame:
    """(row, byte_logs): the summed log10 probabilities of the patterns in ``texts`` (row, patterns).

    Texts send their patterns in one piece for each group, so a group meets few and large rows."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.fill_null(pc.list_value_length(batch["patterns"]), 0).to_numpy()
            keys, rows = batch["patterns"].flatten().to_numpy(), np.repeat(batch["row"].to_numpy(), sizes)
            group = group_of(keys, groups)
            order = np.argsort(group, kind="stable")
            found, n = np.unique(group, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), lists(rows[order], n), lists(keys[order], n)], ["group", "rows", "patterns"])

    def look_up(pieces: pa.Table, group: pa.Table) -> pa.Table:
        if not pieces.num_rows:
            return pa.table({"row": pa.array([], pa.int64()), "logs": pa.array([], pa.float64())})
        rows, keys = (pc.list_flatten(pieces[c]).to_numpy() for c in ("rows", "patterns"))
        known, logs = (pc.list_flatten(group[c]).to_numpy() for c in ("keys", "logs"))
        row, at = np.unique(rows, return_inverse=True)
        return pa.table({"row": row, "logs": np.bincount(at, logs[np.searchsorted(known, keys)], len(row))})

    pieces = texts.mapInArrow(deal, "group bigint, rows array<bigint>, patterns array<bigint>")
    found = pieces.groupBy("group").cogroup(priced.select("group", "keys", "logs").groupBy("group")).applyInArrow(look_up, "row bigint, logs double")
    return found.groupBy("row").agg(F.sum("logs").alias("byte_logs"))


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """One row for each row of ``docs`` (doc_id, text): doc_id, n_tokens, n_known,
    train_tokens, base_score and score.

    Both models learn from the rows where ``training`` holds, with A-Z lower-cased. score
    is the log10 probability of the text's bytes and its end under a context tree that keeps every context
    of the training texts. The baseline's tokens are the
    words between ASCII white space and one end for each text: base_score sums log10((c + 1) /
    (N + V + 1)) over them, where c is a token's count in training, N (train_tokens) the count of
    all and V the number of distinct ones; n_known tokens have c > 0. A null text counts as
    empty. Without training rows no token is known, and every byte value is equally likely."""
    counts = checkpoint(count_patterns(docs, training))
    words = counts.where("kind = 'word' and n > 0").select("key", "n")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n")).first()
    common = words.where(F.col("n") >= total * WORD_SHARE).toPandas().sort_values("key")
    keys, times = common["key"].to_numpy(np.int64), common["n"].to_numpy(np.int64)
    patterns = counts.where("kind = 'bytes'").select("key", "n")
    n_bytes, n_patterns = patterns.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n")).first()
    groups = n_patterns // GROUP_PATTERNS + 1
    priced = price_patterns(patterns, groups, max(n_bytes * PATTERN_SHARE, 1))
    often = priced.select(F.explode(F.arrays_zip("often", "often_logs")).alias("p")).select("p.*").toPandas().sort_values("often")
    model = docs.sparkSession.sparkContext.broadcast(
        (often["often"].to_numpy(np.int64), often["often_logs"].to_numpy(np.float32), keys, np.log10(times + 1)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        often, often_logs, keys, logs = model.value
        for batch in (part for whole in batches for part in text_slices(whole, "text", SLICE_BYTES)):
            own, bounds = text_words(batch["text"])
            row = np.concatenate([np.repeat(np.arange(batch.num_rows), np.diff(bounds)), np.arange(batch.num_rows)])
            own = np.append(own.view(np.int64), np.full(batch.num_rows, END))
            at = np.minimum(np.searchsorted(keys, own), max(len(keys) - 1, 0))
            known = keys[at] == own if len(keys) else np.zeros(len(own), bool)
            sums = np.bincount(row[known], logs[at[known]], batch.num_rows).astype(float)
            rare = pd.DataFrame({"row": row[~known], "key": own[~known]}).groupby(["row", "key"]).size().reset_index(name="n")
            cuts = pa.array(np.searchsorted(rare["row"], np.arange(batch.num_rows + 1)), pa.int32())
            columns = [pa.ListArray.from_arrays(cuts, pa.array(rare[c].to_numpy(), pa.int64())) for c in ("key", "n")]
            byte_sums, rest = often_sums(batch["text"], often, often_logs)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(np.diff(bounds) + 1), pa.array(np.bincount(row[known], minlength=batch.num_rows)), pa.array(sums),
                 pa.array(byte_sums), *columns, rest], ["doc_id", "n_tokens", "known", "logs", "score", "rare", "times", "patterns"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = docs.select("doc_id", "text").mapInArrow(
        score, f"doc_id {kind}, n_tokens bigint, known bigint, logs double, score double, rare array<bigint>, times array<bigint>, patterns array<bigint>")
    scored = checkpoint(scored.withColumn("row", F.monotonically_increasing_id()))
    rare = scored.select("row", F.explode(F.arrays_zip("rare", "times")).alias("w")).select("row", F.col("w.rare").alias("key"), F.col("w.times").alias("times"))
    more = rare.join(words, "key").groupBy("row").agg(F.sum("times").alias("more"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("more_logs"))
    logs = F.col("logs") + F.coalesce("more_logs", F.lit(0.0))
    more_bytes = rare_sums(scored.select("row", "patterns"), priced, groups)
    return scored.drop("rare", "times", "patterns").join(more, "row", "left").join(more_bytes, "row", "left").select(
        "doc_id", "n_tokens", (F.col("known") + F.coalesce("more", F.lit(0))).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (logs - F.col("n_tokens") * F.log10(F.lit(float(total + distinct + 1)))).alias("base_score"),
        (F.col("score") + F.coalesce("byte_logs", F.lit(0.0))).alias("score"))
