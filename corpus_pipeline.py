"""From raw documents to training tokens: each stage filters or rewrites what the one before it
kept, and the last one encodes it.

A stage takes (spark, docs, tables folder). All but the last return the columns of
``docs``, whatever these are beside doc_id, text, lang and source. Rows that repeat a doc_id
share its fate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textmod.llm import byte_bpe, decontaminate, language, line_dedup, near_dedup
from textmod.llm.common import drop_documents
from textmod.llm.queries import tokenizer_file
from textmod.session import output_dir
from textmod.sources.tables import read_table

# Texts whose words are less clearly of one language each are rejected. A text may mix languages.
MIN_CERTAINTY = 0.5


def known_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop texts without words and texts whose words are in no clear language."""
    found = language.identify_languages(docs, F.lit(True), certainty=True)
    return drop_documents(docs, found.where((F.col("lang_pred") == language.UNKNOWN) | (F.col("certainty") < MIN_CERTAINTY)))


def own_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Take out lines that many sources share, and bring n_chars up to date."""
    cleaned = line_dedup.remove_shared_lines(docs)
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        cleaned = cleaned.withColumn("n_chars", F.when(F.col("n_removed") > 0, length).otherwise(F.col("n_chars")))
    return cleaned.select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_documents(docs, near_dedup.near_duplicates(docs).where("not kept"))


def unseen_by_benchmarks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop texts that hold a window of a benchmark item."""
    return drop_documents(docs, decontaminate.benchmark_hits(docs, read_table(spark, tables, "benchmark")).where("n_hit > 0"))


def tokens(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Encode the texts: doc_id, n_tokens, token_ids, and the text that the ids decode to."""
    encoded = byte_bpe.encode_texts(docs, tokenizer_file("byte_bpe_50k.tiktoken"), decoded=True)
    return encoded.select("doc_id", "n_tokens", "token_ids", F.col("decoded").cast("string").alias("text"))


STAGES = [
    ("language", known_language),
    ("lines", own_lines),
    ("near duplicates", one_of_each),
    ("benchmarks", unseen_by_benchmarks),
    ("tokens", tokens),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the table documents. Each result is stored and read again, so a failure
    costs one stage at most."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        out = output_dir(spark, "corpus_pipeline/" + name.replace(" ", "_"))
        stage(spark, docs, tables).write.parquet(out)
        docs = spark.read.parquet(out)
    return docs
