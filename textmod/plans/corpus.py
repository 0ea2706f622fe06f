"""Corpus jobs: clean the training export and the held-out set, audit what
cleaning loses, harmonise the labelled source corpora and export texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textmod.functions import lexicons as lx
from textmod.functions.text import preview, single_line
from textmod.operators import corpus as C
from textmod.operators.sampling import shard_ids
from textmod.plans.sqlparts import (CLEAN_CORPUS_CTE, LABEL_LIST, clean_multilingual_sql,
                                    clean_preserving_sql, clean_strict_sql, n_words_sql)
from textmod.session import output_dir
from textmod.sources.tables import read_table
from textmod.sources.writers import write_json_lines, write_table, write_text_lines


def train(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "train_comments")


def clean_training_corpus(spark: SparkSession, base: str) -> DataFrame:
    return C.clean_corpus(train(spark, base))


def prepare_training_corpus(spark: SparkSession, base: str) -> DataFrame:
    """Clean the raw training export, store it as a table and return the stored table."""
    path = output_dir(spark, "clean_corpus")
    write_table(clean_training_corpus(spark, base), path)
    return spark.read.parquet(path)


PREPARE_TRAINING_CORPUS_SQL = f"WITH {CLEAN_CORPUS_CTE} SELECT * FROM clean"


def clean_signal_preserving(spark: SparkSession, base: str) -> DataFrame:
    return C.signal_preserving(train(spark, base))


CLEAN_SIGNAL_PRESERVING_SQL = f"SELECT comment_id, {clean_preserving_sql('comment_text')} AS cleaned_text FROM train_comments"


def cleaner_diff(spark: SparkSession, base: str) -> DataFrame:
    return C.cleaner_diff(train(spark, base))


CLEANER_DIFF_SQL = f"""WITH d AS (SELECT DISTINCT * FROM train_comments),
c AS (SELECT comment_id, {clean_strict_sql('comment_text')} AS strict, {clean_preserving_sql('comment_text')} AS preserving FROM d)
SELECT comment_id, strict, preserving, strict <> preserving AS changed FROM c"""


def emptied_positive_audit(spark: SparkSession, base: str) -> DataFrame:
    return C.emptied_positive_audit(train(spark, base))


EMPTIED_POSITIVE_AUDIT_SQL = f"""WITH c AS (SELECT {clean_strict_sql('comment_text')} = '' AS e, {LABEL_LIST} FROM train_comments),
u AS (SELECT l.label, l.v, e FROM c, LATERAL (VALUES {', '.join(f"('{x}', {x})" for x in lx.LABELS)}) l(label, v))
SELECT label, count(*) FILTER (WHERE v = 1) AS positives, count(*) FILTER (WHERE v = 1 AND e) AS emptied,
  CASE WHEN count(*) FILTER (WHERE v = 1) = 0 THEN NULL ELSE count(*) FILTER (WHERE v = 1 AND e) / count(*) FILTER (WHERE v = 1) END AS share
FROM u GROUP BY label"""


def data_quality(spark: SparkSession, base: str) -> DataFrame:
    return C.data_quality(train(spark, base))


_BLANK = "(comment_text IS NOT NULL AND regexp_replace(comment_text, '^[\\s\\p{Z}\\x0B\\x1C-\\x1F\\x85]+|[\\s\\p{Z}\\x0B\\x1C-\\x1F\\x85]+$', '', 'g') = '')"

DATA_QUALITY_SQL = f"""WITH a AS (SELECT count(*) AS total, count(*) FILTER (WHERE comment_text IS NULL) AS null_text,
  count(*) FILTER (WHERE {_BLANK}) AS blank_text,
  count(*) FILTER (WHERE comment_text IS NOT NULL AND NOT {_BLANK} AND toxic = 1) AS toxic_rows FROM train_comments),
d AS (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM train_comments))
SELECT total, null_text, blank_text, total - null_text - blank_text AS valid, toxic_rows,
  total - null_text - blank_text - toxic_rows AS clean_rows, total - d.n AS repeated FROM a, d"""


def label_flags(spark: SparkSession, base: str) -> DataFrame:
    return C.label_flags(train(spark, base))


LABEL_FLAGS_SQL = f"""SELECT comment_id, CASE WHEN greatest({LABEL_LIST}) = 1 THEN 1 ELSE 0 END AS any_label,
  CAST({' + '.join(lx.LABELS)} AS INT) AS n_labels FROM (SELECT DISTINCT * FROM train_comments)"""


def text_lengths(spark: SparkSession, base: str) -> DataFrame:
    return C.text_lengths(clean_training_corpus(spark, base))


TEXT_LENGTHS_SQL = f"""WITH {CLEAN_CORPUS_CTE}
SELECT comment_id, CAST({n_words_sql('cleaned_text')} AS INT) AS n_words, CAST(length(cleaned_text) AS INT) AS n_chars FROM clean"""


def build_evaluation_set(spark: SparkSession, base: str) -> DataFrame:
    """Join held-out texts and labels, drop unscored rows, clean, store and return the table."""
    ev = C.evaluation_set(read_table(spark, base, "heldout_comments"), read_table(spark, base, "heldout_labels"))
    path = output_dir(spark, "evaluation_set")
    write_table(ev, path)
    return spark.read.parquet(path)


BUILD_EVALUATION_SET_SQL = f"""WITH j AS (SELECT c.comment_id, {clean_strict_sql('c.comment_text')} AS cleaned_text,
  {', '.join('l.' + x for x in lx.LABELS)} FROM heldout_comments c JOIN heldout_labels l USING (comment_id) WHERE l.toxic <> -1)
SELECT * FROM j WHERE cleaned_text <> ''"""


def clean_multilingual(spark: SparkSession, base: str) -> DataFrame:
    return C.multilingual(read_table(spark, base, "heldout_comments"))


CLEAN_MULTILINGUAL_SQL = f"SELECT comment_id, {clean_multilingual_sql('comment_text')} AS cleaned_text FROM heldout_comments"


def text_preview(spark: SparkSession, base: str, width: int = 200, ellipsis: bool = False) -> DataFrame:
    c = read_table(spark, base, "heldout_comments")
    return c.select("comment_id", preview(F.col("comment_text"), width, ellipsis).alias("preview"))


TEXT_PREVIEW_SQL = """SELECT comment_id, CASE WHEN length(comment_text) <= 200 THEN comment_text
  ELSE substr(comment_text, 1, 200) END AS preview FROM heldout_comments"""


def export_corpus_records(spark: SparkSession, base: str) -> DataFrame:
    """Export held-out texts as JSON Lines and as one line of text per comment."""
    rows = read_table(spark, base, "heldout_comments").filter(F.col("comment_text").isNotNull())
    out = output_dir(spark, "corpus_export")
    write_json_lines(rows.select("comment_id", "comment_text"), out + "/json")
    lines = rows.select("comment_id", single_line(F.col("comment_text")).alias("line"))
    write_text_lines(lines, "line", out + "/text")
    return lines


EXPORT_CORPUS_RECORDS_SQL = """SELECT comment_id, replace(replace(comment_text, chr(13), ' '), chr(10), ' ') AS line
FROM heldout_comments WHERE comment_text IS NOT NULL"""


def write_shards(spark: SparkSession, base: str, max_shards: int = 20) -> DataFrame:
    """Cut the exported lines into contiguous shards in id order and write one text output per shard."""
    rows = read_table(spark, base, "heldout_comments").filter(F.col("comment_text").isNotNull())
    sharded = shard_ids(rows.select("comment_id", single_line(F.col("comment_text")).alias("line")), "comment_id",
                        max_shards).persist()
    write_text_lines(sharded, "line", output_dir(spark, "shards"), partition_by=["shard"])
    return sharded.select("comment_id", "shard")


WRITE_SHARDS_SQL = """WITH r AS (SELECT comment_id, row_number() OVER (ORDER BY comment_id) AS pos, count(*) OVER () AS n
  FROM heldout_comments WHERE comment_text IS NOT NULL)
SELECT comment_id, CAST(floor((pos - 1) / ceil(n / 20)) + 1 AS INT) AS shard FROM r"""


# --- mixed corpus ----------------------------------------------------------------------

def mixed(spark: SparkSession, base: str) -> DataFrame:
    names = ("train_comments", "share_annotations", "category_posts", "flag_posts", "offense_tweets")
    return C.mix_corpora(*[read_table(spark, base, n) for n in names])


def mix_training_corpora(spark: SparkSession, base: str) -> DataFrame:
    """Map every labelled source onto the six labels, stack, store and return the table."""
    path = output_dir(spark, "mixed_corpus")
    write_table(mixed(spark, base), path)
    return spark.read.parquet(path)


_OFFENSE = "('1', 'offensive', 'OFF', 'True', 'true')"

MIXED_CTE = f"""
mixed_all AS (
  SELECT 'main' AS source, comment_id AS source_id, comment_text AS text, {LABEL_LIST} FROM train_comments
  UNION ALL
  SELECT 'shares', CAST(row_id AS VARCHAR), comment_text,
    coalesce(CAST(toxicity >= 0.5 AS INT), 0), coalesce(CAST(severe_toxicity >= 0.5 AS INT), 0),
    coalesce(CAST(obscene >= 0.5 AS INT), 0), coalesce(CAST(threat >= 0.5 AS INT), 0),
    coalesce(CAST(insult >= 0.5 AS INT), 0), coalesce(CAST(identity_attack >= 0.5 AS INT), 0) FROM share_annotations
  UNION ALL
  SELECT 'categories', CAST(post_id AS VARCHAR), text, coalesce(is_toxic, 0), 0,
    coalesce(CAST(target = 'PROFANITY' AS INT), 0), 0, coalesce(CAST(target = 'INSULT' AS INT), 0),
    coalesce(CAST(target IN ('RACIST', 'SEXIST') AS INT), 0) FROM category_posts
  UNION ALL
  SELECT corpus, CAST(post_id AS VARCHAR), text, f, 0, 0, 0,
    CASE WHEN corpus IN ('hate_en', 'irony_en', 'offense_tr') THEN f ELSE 0 END,
    CASE WHEN corpus = 'hate_en' THEN f ELSE 0 END
  FROM (SELECT *, coalesce(CAST(CASE WHEN corpus = 'offense_tr' THEN label IN {_OFFENSE} ELSE label = '1' END AS INT), 0) AS f
        FROM flag_posts)
  UNION ALL
  SELECT 'tweets', CAST(tweet_id AS VARCHAR), tweet, coalesce(CAST(upper(subtask_a) IN ('OFF', '1', 'OFFENSIVE', 'TRUE') AS INT), 0),
    0, 0, 0, coalesce(CAST(subtask_b = 'TIN' AS INT), 0), coalesce(CAST(subtask_c = 'GRP' AS INT), 0) FROM offense_tweets
),
mixed AS (SELECT * FROM mixed_all WHERE text IS NOT NULL AND length(text) > CASE WHEN source = 'sarcasm_en' THEN 10 ELSE 5 END)"""

MIX_TRAINING_CORPORA_SQL = f"WITH {MIXED_CTE} SELECT * FROM mixed"


def mix_census(spark: SparkSession, base: str) -> DataFrame:
    return C.mix_census(mixed(spark, base))


MIX_CENSUS_SQL = f"""WITH {MIXED_CTE}
SELECT source, count(*) AS n_rows, {', '.join(f'avg({x}) AS {x}' for x in lx.LABELS)} FROM mixed GROUP BY ROLLUP (source)"""


# --- irony corpus ----------------------------------------------------------------------

def irony_corpus(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    return C.irony_corpus(read_table(spark, base, "irony_tsv"), read_table(spark, base, "flag_posts"))


def build_irony_corpus(spark: SparkSession, base: str) -> DataFrame:
    """Parse irony lines, add capped sarcasm posts, store the corpus and the count of
    rejected lines by reason, and return the stored corpus."""
    corpus, rejected = irony_corpus(spark, base)
    path = output_dir(spark, "irony_corpus")
    write_table(corpus, path + "/corpus")
    write_table(rejected.groupBy("reason").count(), path + "/rejected")
    return spark.read.parquet(path + "/corpus")


_WS = "[\\s\\p{Z}\\x0B\\x1C-\\x1F\\x85]"

IRONY_CTE = f"""
irony_lines AS (SELECT line_no, string_split(line, chr(9)) AS f FROM irony_tsv WHERE line_no <> 0),
irony_kept AS (
  SELECT 'irony' AS source, CAST(line_no AS VARCHAR) AS source_id, f[3] AS text, CAST(f[2] AS INT) AS label
  FROM irony_lines WHERE len(f) >= 3 AND TRY_CAST(f[2] AS INT) IN (0, 1)
    AND regexp_replace(f[3], '^{_WS}+|{_WS}+$', '', 'g') <> ''),
sarcasm AS (
  SELECT 'sarcasm' AS source, CAST(post_id AS VARCHAR) AS source_id, t AS text, CAST(label AS INT) AS label
  FROM (SELECT *, regexp_replace(text, '^{_WS}+|{_WS}+$', '', 'g') AS t FROM flag_posts
        WHERE corpus = 'sarcasm_en' AND text IS NOT NULL AND label IN ('0', '1'))
  WHERE length(t) > 5
  QUALIFY row_number() OVER (ORDER BY md5('42:' || CAST(post_id AS VARCHAR)), post_id) <= 28000),
irony AS (SELECT * FROM irony_kept UNION ALL SELECT * FROM sarcasm)"""

BUILD_IRONY_CORPUS_SQL = f"WITH {IRONY_CTE} SELECT * FROM irony"
