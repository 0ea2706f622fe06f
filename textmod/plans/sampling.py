"""Sampling and splitting jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textmod.operators import sampling as M
from textmod.operators.corpus import distinct_by_id
from textmod.plans.corpus import IRONY_CTE, MIXED_CTE, clean_training_corpus, irony_corpus, mixed
from textmod.plans.sqlparts import CLEAN_CORPUS_CTE, LABEL_LIST
from textmod.sources.tables import read_table

SARCASM_CAP = 28_000


def downsample_negatives(spark: SparkSession, base: str, k: int = 2) -> DataFrame:
    return M.downsample_negatives(read_table(spark, base, "train_comments"), k)


_ANY = f"greatest({LABEL_LIST}) = 1"

DOWNSAMPLE_NEGATIVES_SQL = f"""WITH q AS (SELECT least(2 * count(*) FILTER (WHERE {_ANY}), count(*) FILTER (WHERE NOT ({_ANY}))) AS q FROM train_comments),
neg AS (SELECT t.* FROM train_comments t WHERE NOT ({_ANY})
  QUALIFY row_number() OVER (ORDER BY md5('42:' || comment_id), comment_id) <= (SELECT q FROM q))
SELECT * FROM train_comments WHERE {_ANY} UNION ALL SELECT * FROM neg"""


def budget_sample(spark: SparkSession, base: str, budget: int = 50_000) -> DataFrame:
    return M.budget_sample(read_table(spark, base, "share_annotations"), budget)


BUDGET_SAMPLE_SQL = """WITH s AS (SELECT * FROM share_annotations WHERE comment_text IS NOT NULL),
q AS (SELECT greatest(50000 - count(*) FILTER (WHERE toxicity >= 0.5), 0) AS q FROM s)
SELECT * FROM s WHERE toxicity >= 0.5
UNION ALL
SELECT * FROM (SELECT * FROM s WHERE NOT (toxicity >= 0.5)
  QUALIFY row_number() OVER (ORDER BY md5('42:' || CAST(row_id AS VARCHAR)), row_id) <= (SELECT q FROM q))"""


def rare_label_sample(spark: SparkSession, base: str, budget: int = 50_000) -> DataFrame:
    return M.rare_label_sample(distinct_by_id(read_table(spark, base, "train_comments")), budget)


RARE_LABEL_SAMPLE_SQL = """WITH d AS (SELECT DISTINCT * FROM train_comments),
r AS (SELECT comment_id FROM d WHERE threat = 1 OR severe_toxic = 1 OR identity_hate = 1),
q AS (SELECT greatest(50000 - count(*), 0) AS q FROM r)
SELECT comment_id, false AS in_budget FROM r
UNION ALL
SELECT comment_id, true FROM (SELECT comment_id FROM d WHERE NOT (threat = 1 OR severe_toxic = 1 OR identity_hate = 1)
  QUALIFY row_number() OVER (ORDER BY md5('42:' || comment_id), comment_id) <= (SELECT q FROM q))"""


def cap_sample(spark: SparkSession, base: str, corpus: str = "sarcasm_en", n: int = SARCASM_CAP) -> DataFrame:
    posts = read_table(spark, base, "flag_posts").filter(F.col("corpus") == corpus)
    return M.cap_sample(posts, n)


CAP_SAMPLE_SQL = f"""SELECT * FROM flag_posts WHERE corpus = 'sarcasm_en'
QUALIFY row_number() OVER (ORDER BY md5('42:' || CAST(post_id AS VARCHAR)), post_id) <= {SARCASM_CAP}"""


def seeded_shuffle(spark: SparkSession, base: str) -> DataFrame:
    return M.seeded_shuffle(mixed(spark, base))


SEEDED_SHUFFLE_SQL = f"""WITH {MIXED_CTE}
SELECT source, source_id, row_number() OVER (ORDER BY md5('42:' || source || ':' || source_id), source, source_id) AS position
FROM mixed"""


def stratified_split(spark: SparkSession, base: str, test_share: float = 0.2) -> DataFrame:
    corpus = distinct_by_id(clean_training_corpus(spark, base))
    return M.stratified_split(corpus, test_share).drop("toxic")


STRATIFIED_SPLIT_SQL = f"""WITH {CLEAN_CORPUS_CTE},
d AS (SELECT DISTINCT comment_id, toxic FROM clean),
r AS (SELECT *, row_number() OVER (PARTITION BY toxic ORDER BY md5('42:' || comment_id), comment_id) AS pos,
  count(*) OVER (PARTITION BY toxic) AS n FROM d)
SELECT comment_id, CASE WHEN pos <= ceil(0.2 * n) THEN 'test' ELSE 'train' END AS split FROM r"""


def holdout_split(spark: SparkSession, base: str, test_share: float = 0.1) -> DataFrame:
    rows = mixed(spark, base).select("source", "source_id").distinct()
    return M.holdout_split(rows, test_share)


HOLDOUT_SPLIT_SQL = f"""WITH {MIXED_CTE},
d AS (SELECT DISTINCT source, source_id FROM mixed),
r AS (SELECT *, row_number() OVER (ORDER BY md5('42:' || source || ':' || source_id), source, source_id) AS pos,
  count(*) OVER () AS n FROM d)
SELECT source, source_id, CASE WHEN pos <= ceil(0.1 * n) THEN 'test' ELSE 'train' END AS split FROM r"""


def three_way_split(spark: SparkSession, base: str) -> DataFrame:
    corpus, _ = irony_corpus(spark, base)
    return M.three_way_split(corpus).drop("label")


THREE_WAY_SPLIT_SQL = f"""WITH {IRONY_CTE},
r AS (SELECT *, row_number() OVER (PARTITION BY label ORDER BY md5('42:' || source || ':' || source_id), source, source_id) AS pos,
  count(*) OVER (PARTITION BY label) AS n FROM irony),
c AS (SELECT *, ceil(0.1 * n) AS t FROM r)
SELECT source, source_id, CASE WHEN pos <= t THEN 'test' WHEN pos <= t + ceil(0.111 * (n - t)) THEN 'validation' ELSE 'train' END AS split
FROM c"""

