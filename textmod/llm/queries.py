"""The training-data operators applied to whole stored tables.

Every function takes a session and the folder of the tables. Tokenizer files are read
from the folder that the environment variable TOKENIZER_DIR names."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textmod.llm import (byte_bpe, decontaminate, exact_dedup, fill_middle, filter_audit, language, line_dedup, lm_score,
                         near_dedup, secret_scan, token_count, token_store)
from textmod.llm.common import checkpoint
from textmod.session import output_dir
from textmod.sources.tables import read_table

# Closes each document in the token store.
END_ID = 2
TOKEN_LIMIT = 1024
LINK_PERCENT = 85


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(folds: int) -> Column:
    """The fold of a document among ``folds``, from its id alone."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def exact_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents repeat another's text, and which copy stays."""
    return exact_dedup.exact_duplicates(read_table(spark, tables, "documents"))


def token_positions(spark: SparkSession, tables: str) -> DataFrame:
    """Write all documents as token ids and read back where each one lies, with a checksum."""
    out = output_dir(spark, "token_store")
    token_store.write_token_store(read_table(spark, tables, "documents"), tokenizer_file("word_bpe_49k.json"), out, END_ID, ignore_case=True)
    return token_store.read_token_store(spark, out).select("doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents whose five-word shingles overlap by 85 per cent or more."""
    return near_dedup.near_duplicates(read_table(spark, tables, "documents"), percent=LINK_PERCENT)


def token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Tokens of each document, and whether they exceed the context length."""
    counts = token_count.count_tokens(read_table(spark, tables, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def benchmark_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """How much of each document lies within ten-word windows of benchmark items."""
    hits = decontaminate.benchmark_hits(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
    return hits.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                       F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def bpe_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Encode each document to byte-level BPE ids, decode them, and give digests of both."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    return byte_bpe.encode_texts(read_table(spark, tables, "documents"), ranks, decoded=True).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def without_boilerplate(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's text without the lines that ten or more sources share."""
    cleaned = line_dedup.remove_shared_lines(read_table(spark, tables, "documents"))
    return cleaned.select("doc_id", "n_removed", "text")


def language_model_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score all documents under models trained on six of seven folds."""
    docs = read_table(spark, tables, "documents")
    scores = lm_score.score_texts(docs, fold(7) != 2)
    return scores.select("doc_id", (fold(7) == 2).alias("held_out"), *scores.columns[1:])


def languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predict the language of all documents, learning from three of four folds."""
    docs = read_table(spark, tables, "documents")
    found = language.identify_languages(docs, fold(4) != 2)
    return found.select("doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score")


def filter_interactions(spark: SparkSession, tables: str) -> DataFrame:
    """What each of five quality filters removes in every order, for each source, and how many
    good and toxic documents go with it."""
    marked = lambda column: F.coalesce(F.max(F.col(column) == 1), F.lit(False))
    labels = read_table(spark, tables, "labels").groupBy("doc_id").agg(marked("quality").alias("good"), marked("toxic").alias("toxic"))
    failed = filter_audit.failed_filters(read_table(spark, tables, "documents"))
    rows = failed.join(labels, "doc_id", "left").fillna(False, ["good", "toxic"])
    return filter_audit.audit_filters(checkpoint(rows), "ABCDE", ["good", "toxic"])


def secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Where secrets stand in each document: counts by kind, a digest of what the patterns
    match, and all spans as kind:start:end."""
    found = secret_scan.find_secrets(read_table(spark, tables, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))
    number = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    by_pattern = F.filter("spans", lambda s: s["kind"] != secret_scan.RANDOM)
    return found.select("doc_id", *[number(kind).alias(f"n_{kind}") for kind in secret_scan.KINDS],
                        F.sha2(listed(by_pattern), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def middle_last(spark: SparkSession, tables: str) -> DataFrame:
    """Rearrange each document for fill-in-the-middle training and rebuild it, with digests of both."""
    cut = fill_middle.fill_in_middle(read_table(spark, tables, "documents"))
    text = fill_middle.restored(F.col("output"), F.col("form"))
    return cut.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                      F.sha2("output", 256).alias("output_sha256"), F.sha2(text, 256).alias("restored_sha256"))
