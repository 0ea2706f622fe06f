"""TF-IDF features in long form ``(doc, term, weight)``.

Terms are the runs of two or more letters of the cleaned text plus the
bigrams of adjacent runs. Documents are hash-partitioned by id once; term
counting, the per-document norm and the vocabulary lookup then all reuse that
partitioning, so building features costs one shuffle of the cleaned text. The
vocabulary is capped (50,000 terms by default), which bounds the broadcast
lookup table."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textmod.functions import lexicons as lx
from textmod.operators.ranking import collapse_copies, positions, restore_copies

TERM_PATTERN = "[a-z]{2,}"
MIN_DF = 3
MAX_DF_SHARE = 0.95
MAX_FEATURES = 50_000


def tokens(cleaned: Column, pattern: str = TERM_PATTERN) -> Column:
    return F.coalesce(F.regexp_extract_all(cleaned, F.lit(pattern), 0), F.array().cast("array<string>"))


def listed_terms(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The terms of lists of tokens, which are the tokens and the pairs of adjacent ones, and the list each is from."""
    flat, row = lists.flatten(), np.repeat(np.arange(len(lists)), pc.list_value_length(lists).fill_null(0).to_numpy(zero_copy_only=False))
    together = row[1:] == row[:-1]
    pairs = pc.binary_join_element_wise(flat[:-1], flat[1:], " ").filter(pa.array(together))
    return pa.concat_arrays([flat, pairs]), np.concatenate([row, row[1:][together]])


def count_terms(lists: pa.Array) -> pa.Array:
    """For each list of tokens its distinct terms with their counts."""
    terms, row = listed_terms(lists)
    found = terms.dictionary_encode()
    size = max(len(found.dictionary), 1)
    held, times = np.unique(row * size + found.indices.to_numpy(), return_counts=True)
    row, term = np.divmod(held, size)
    counts = pa.StructArray.from_arrays([found.dictionary.take(pa.array(term)), pa.array(times.astype(np.int32))], ["term", "n"])
    return pa.ListArray.from_arrays(np.searchsorted(row, np.arange(len(lists) + 1)).astype(np.int32), counts)


def doc_term_counts(docs: DataFrame, key: str = "comment_id", text: str = "cleaned_text",
                    extra: Sequence[str] = ()) -> DataFrame:
    """(key, extra..., term, n): occurrences of each term in each document.

    ``docs`` must hold one row per key. It is hash-partitioned by key first, so
    any later per-document step needs no further shuffle. Each text's terms are counted in
    its own row, so a task holds a batch of texts and not the terms of all of them."""
    return term_counts(docs.select(key, *extra, text).repartition(key), [key, *extra], text)


def term_counts(docs: DataFrame, columns: Sequence[str], text: str = "cleaned_text") -> DataFrame:
    """(columns..., term, n): the term counts of each row of ``docs``, which stays in its task."""
    return docs.select(*columns, F.inline(F.arrow_udf(count_terms, "array<struct<term: string, n: int>>")(tokens(F.col(text)))))


def ngram_counts(corpus: DataFrame, key: str = "comment_id") -> DataFrame:
    """Unigram and bigram counts per distinct document."""
    docs = corpus.dropDuplicates([key])
    return doc_term_counts(docs, key).select(key, "term", "n")


def count_cut(counts: DataFrame, value: str, k: int) -> float | None:
    """The smallest ``value`` that is still among the k largest, from a histogram of
    values (one row per distinct value); None when there are k rows or fewer."""
    hist = counts.groupBy(value).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, 0)
    cum = hist.withColumn("_cum", F.sum("_c").over(w))
    row = cum.filter(F.col("_cum") >= k).agg(F.max(value).alias("cut")).first()
    return None if row is None or row["cut"] is None else row["cut"]


def fit_vocabulary(corpus: DataFrame, key: str = "comment_id", min_df: int = MIN_DF,
                   max_df_share: float = MAX_DF_SHARE, max_features: int = MAX_FEATURES) -> DataFrame:
    """Vocabulary ``(term, df, total, idf, rank)`` of a corpus of cleaned rows in
    which every row counts, identical repeats included."""
    docs = collapse_copies(corpus.select(key, "cleaned_text"), "_copies").persist(StorageLevel.MEMORY_AND_DISK)
    n_docs = docs.agg(F.sum("_copies")).first()[0] or 0
    counts = doc_term_counts(docs, key, extra=["_copies"]).persist(StorageLevel.MEMORY_AND_DISK)
    vocab = vocabulary_from_counts(counts, n_docs, "_copies", min_df, max_df_share, max_features)
    counts.unpersist()
    docs.unpersist()
    return vocab


def vocabulary_from_counts(counts: DataFrame, n_docs: int, copies: str = "_copies", min_df: int = MIN_DF,
                           max_df_share: float = MAX_DF_SHARE, max_features: int = MAX_FEATURES) -> DataFrame:
    """Vocabulary from per-document term counts whose documents carry a repeat count.

    Keeps terms with min_df <= df <= max_df_share * N, then the ``max_features``
    terms with the largest total count, ties by term in byte order;
    idf = ln((1 + N) / (1 + df)) + 1. A histogram of totals gives the cut value
    first, so only the kept terms and the tie group at the cut are ranked. The
    result is materialised and cached: it is bounded by ``max_features`` rows."""
    stats = counts.groupBy("term").agg(F.sum(copies).alias("df"), F.sum(F.col("n") * F.col(copies)).alias("total"))
    stats = stats.filter((F.col("df") >= min_df) & (F.col("df") <= max_df_share * n_docs)) \
        .persist(StorageLevel.MEMORY_AND_DISK)
    cut = count_cut(stats, "total", max_features)
    if cut is not None:
        stats = stats.filter(F.col("total") >= cut)
    bucket = F.struct((-F.col("total")).alias("t"), F.substring("term", 1, 1).alias("c"))
    ranked = positions(stats, [F.col("total").desc(), F.col("term")], bucket, name="rank")
    ranked = ranked.filter(F.col("rank") <= max_features)
    idf = F.log((1 + F.lit(n_docs)) / (1 + F.col("df"))) + 1
    vocab = ranked.select("term", F.col("df").cast("long").alias("df"), F.col("total").cast("long").alias("total"),
                          idf.alias("idf"), F.col("rank").cast("int").alias("rank")).persist()
    vocab.count()
    stats.unpersist()
    return vocab


def tfidf(counts: DataFrame, vocabulary: DataFrame, key: str = "comment_id") -> DataFrame:
    """Sublinear TF x IDF per (document, vocabulary term), L2-normalised per document.

    ``counts`` comes from ``doc_term_counts`` (partitioned by document); the
    vocabulary is capped, so it is broadcast and the partitioning is kept for
    the per-document norm."""
    other = [c for c in counts.columns if c not in (key, "term", "n")]
    j = counts.join(F.broadcast(vocabulary.select("term", "idf")), "term")
    w = (1 + F.log(F.col("n"))) * F.col("idf")
    j = j.withColumn("_w", w)
    norm = F.sqrt(F.sum(F.col("_w") * F.col("_w")).over(Window.partitionBy(key)))
    return j.select(key, *other, "term", (F.col("_w") / norm).alias("weight"))


def tfidf_features(docs: DataFrame, vocabulary: DataFrame, key: str = "comment_id",
                   extra: Sequence[str] = ()) -> DataFrame:
    """Long TF-IDF features of one-row-per-key documents."""
    return tfidf(doc_term_counts(docs, key, extra=extra), vocabulary, key)


def with_copies_restored(features: DataFrame, copies: DataFrame, key: str = "comment_id") -> DataFrame:
    """Repeat each feature row once per copy of its document."""
    j = features.join(copies.select(key, "_copies"), key)
    return restore_copies(j, "_copies")


def balanced_weights(corpus: DataFrame) -> DataFrame:
    """Per (label, y): rows n and the weight N / (2 n) that balances the classes."""
    per = corpus.agg(F.count(F.lit(1)).alias("_rows"), *[F.sum(F.col(l)).alias(l) for l in lx.LABELS])
    rows = per.select("_rows", F.explode(F.array(*[
        F.struct(F.lit(l).alias("label"), F.col(l).cast("long").alias("_pos"))
        for l in lx.LABELS])).alias("s")).select("_rows", "s.*")
    ys = rows.select("label", "_rows", F.explode(F.array(
        F.struct(F.lit(0).alias("y"), (F.col("_rows") - F.col("_pos")).alias("n")),
        F.struct(F.lit(1).alias("y"), F.col("_pos").alias("n")))).alias("c")).select("label", "_rows", "c.*")
    return ys.filter(F.col("n") > 0).select(
        "label", "y", F.col("n").cast("long").alias("n"), (F.col("_rows") / (2.0 * F.col("n"))).alias("weight"))


def positive_weight(corpus: DataFrame, fixed: float | None = None) -> DataFrame:
    """Mean over labels of negatives / max(positives, 1), or a fixed override."""
    if fixed is not None:
        return corpus.sparkSession.range(1).select(F.lit(float(fixed)).alias("weight"))
    n = F.count(F.lit(1))
    ratios = [(n - F.sum(l)) / F.greatest(F.sum(l), F.lit(1)) for l in lx.LABELS]
    return corpus.agg((sum(ratios) / len(ratios)).cast("double").alias("weight"))
