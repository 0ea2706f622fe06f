"""Profiling jobs over the clean training corpus and the mixed corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from textmod.functions import lexicons as lx
from textmod.operators import profile as P
from textmod.plans.corpus import clean_training_corpus, mixed
from textmod.plans.sqlparts import CLEAN_CORPUS_CTE, LABEL_LIST, n_words_sql


def _c(spark: SparkSession, base: str) -> DataFrame:
    return clean_training_corpus(spark, base)


_ANY = f"greatest({LABEL_LIST}) = 1"


def _per_label(select: str, where: str = "") -> str:
    return " UNION ALL ".join(select.format(l=l, i=i) + where for i, l in enumerate(lx.LABELS))


def label_distribution(spark: SparkSession, base: str) -> DataFrame:
    return P.label_distribution(_c(spark, base))


LABEL_DISTRIBUTION_SQL = f"""WITH {CLEAN_CORPUS_CTE},
p AS ({_per_label("SELECT '{l}' AS label, {i} AS ord, sum({l}) AS positives, count(*) AS n FROM clean")}),
t AS (SELECT sum(positives) AS s FROM p)
SELECT label, CAST(positives AS BIGINT) AS positives, positives / n AS share_rows,
  CASE WHEN s = 0 THEN NULL ELSE positives / s END AS share_positives,
  CAST(row_number() OVER (ORDER BY positives DESC, ord) AS INT) AS rank FROM p, t"""


def label_imbalance(spark: SparkSession, base: str) -> DataFrame:
    return P.label_imbalance(_c(spark, base))


LABEL_IMBALANCE_SQL = f"""WITH {CLEAN_CORPUS_CTE},
p AS ({_per_label("SELECT '{l}' AS label, sum({l}) AS positives, count(*) AS n FROM clean")})
SELECT label, CAST(positives AS BIGINT) AS positives, CAST(n - positives AS BIGINT) AS negatives,
  100.0 * positives / n AS percent, (n - positives) / greatest(positives, 1) AS ratio FROM p"""


def class_balance(spark: SparkSession, base: str) -> DataFrame:
    return P.class_balance(_c(spark, base))


CLASS_BALANCE_SQL = f"""WITH {CLEAN_CORPUS_CTE},
a AS (SELECT count(*) FILTER (WHERE {_ANY}) AS labelled, count(*) FILTER (WHERE NOT ({_ANY})) AS clean FROM clean)
SELECT labelled, clean, CASE WHEN labelled = 0 THEN NULL ELSE CAST(floor(clean / labelled) AS BIGINT) END AS ratio FROM a"""


def label_cardinality(spark: SparkSession, base: str) -> DataFrame:
    return P.label_cardinality(_c(spark, base))


LABEL_CARDINALITY_SQL = f"""WITH {CLEAN_CORPUS_CTE}
SELECT CAST({' + '.join(lx.LABELS)} AS INT) AS n_labels, count(*) AS n_rows FROM clean GROUP BY ALL"""


def label_correlation(spark: SparkSession, base: str) -> DataFrame:
    return P.label_correlation(_c(spark, base))


LABEL_CORRELATION_SQL = f"""WITH {CLEAN_CORPUS_CTE},
pairs AS (SELECT a.label AS label_a, b.label AS label_b, corr(a.v, b.v) AS r0, stddev_pop(a.v) AS sa, stddev_pop(b.v) AS sb
  FROM clean c,
  LATERAL (VALUES {', '.join(f"('{x}', c.{x})" for x in lx.LABELS)}) a(label, v),
  LATERAL (VALUES {', '.join(f"('{x}', c.{x})" for x in lx.LABELS)}) b(label, v)
  GROUP BY a.label, b.label)
SELECT label_a, label_b, CASE WHEN sa = 0 OR sb = 0 THEN NULL ELSE r0 END AS r,
  coalesce(label_a <> label_b AND abs(CASE WHEN sa = 0 OR sb = 0 THEN NULL ELSE r0 END) > 0.4, false) AS strong FROM pairs"""


def length_stats(spark: SparkSession, base: str) -> DataFrame:
    return P.length_stats(P.with_words(_c(spark, base)))


LENGTH_STATS_SQL = f"""WITH {CLEAN_CORPUS_CTE},
w AS (SELECT {n_words_sql('cleaned_text')} AS n_words, {_ANY} AS pos FROM clean),
s AS (SELECT 'all' AS subset, n_words FROM w UNION ALL SELECT 'positive', n_words FROM w WHERE pos
  UNION ALL SELECT 'negative', n_words FROM w WHERE NOT pos),
k AS (SELECT * FROM (VALUES ('all'), ('positive'), ('negative')) k(subset))
SELECT k.subset, count(n_words) AS n, avg(n_words) AS mean_words, CAST(median(n_words) AS DOUBLE) AS median_words,
  CAST(min(n_words) AS INT) AS min_words, CAST(max(n_words) AS INT) AS max_words
FROM k LEFT JOIN s USING (subset) GROUP BY k.subset"""


def length_histogram(spark: SparkSession, base: str) -> DataFrame:
    return P.length_histogram(_c(spark, base))


LENGTH_HISTOGRAM_SQL = f"""WITH {CLEAN_CORPUS_CTE},
x AS (SELECT CASE WHEN {_ANY} THEN 'positive' ELSE 'negative' END AS class, least({n_words_sql('cleaned_text')}, 200) AS x FROM clean),
r AS (SELECT class, min(x) AS lo, max(x) AS hi, count(*) AS rows FROM x GROUP BY class),
b AS (SELECT x.class, r.lo, r.rows, CASE WHEN r.hi = r.lo THEN NULL ELSE (r.hi - r.lo) / 80 END AS width, x.x, r.hi FROM x JOIN r USING (class)),
bb AS (SELECT *, CAST(CASE WHEN width IS NULL THEN 0 WHEN x = hi THEN 79 ELSE floor((x - lo) / width) END AS INT) AS bin FROM b)
SELECT class, bin, lo + bin * coalesce(width, 0.0) AS lower, count(*) AS n, count(*) / (any_value(rows) * any_value(width)) AS density
FROM bb GROUP BY class, bin, lo, width"""


def length_box_by_label(spark: SparkSession, base: str) -> DataFrame:
    return P.length_box_by_label(_c(spark, base))


LENGTH_BOX_BY_LABEL_SQL = f"""WITH {CLEAN_CORPUS_CTE},
e AS ({_per_label("SELECT '{l}' AS label, least(" + n_words_sql('cleaned_text') + ", 300) AS x FROM clean WHERE {l} = 1")}),
q AS (SELECT label, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3 FROM e GROUP BY label),
wk AS (SELECT q.*, min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)) AS wl, max(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)) AS wh
  FROM q JOIN e USING (label) GROUP BY ALL)
SELECT wk.label, wk.n, q1, median, q3, CAST(wl AS DOUBLE) AS whisker_low, CAST(wh AS DOUBLE) AS whisker_high,
  count(*) FILTER (WHERE e.x < wl OR e.x > wh) AS outliers FROM wk JOIN e USING (label)
GROUP BY wk.label, wk.n, q1, median, q3, wl, wh"""


def mean_length_by_label(spark: SparkSession, base: str) -> DataFrame:
    return P.mean_length_by_label(_c(spark, base))


MEAN_LENGTH_BY_LABEL_SQL = f"""WITH {CLEAN_CORPUS_CTE},
w AS (SELECT *, {n_words_sql('cleaned_text')} AS nw FROM clean)
{_per_label("SELECT '{l}' AS subset, count(*) FILTER (WHERE {l} = 1) AS n, avg(nw) FILTER (WHERE {l} = 1) AS mean_words FROM w")}
UNION ALL SELECT 'not_toxic', count(*) FILTER (WHERE toxic = 0), avg(nw) FILTER (WHERE toxic = 0) FROM w"""


def corpus_summary(spark: SparkSession, base: str) -> DataFrame:
    return P.corpus_summary(_c(spark, base))


CORPUS_SUMMARY_SQL = f"""WITH {CLEAN_CORPUS_CTE},
p AS ({_per_label("SELECT '{l}' AS label, {i} AS ord, sum({l}) AS pos FROM clean")}),
a AS (SELECT count(*) AS n_rows, avg(CASE WHEN toxic = 0 THEN 1.0 ELSE 0.0 END) AS not_toxic_share,
  count(*) FILTER (WHERE {_ANY}) AS labelled, avg({n_words_sql('cleaned_text')}) AS mean_words FROM clean)
SELECT n_rows, not_toxic_share, labelled, mean_words,
  (SELECT label FROM p ORDER BY pos DESC, ord LIMIT 1) AS commonest_label,
  (SELECT label FROM p ORDER BY pos ASC, ord LIMIT 1) AS rarest_label FROM a"""


def top_terms(spark: SparkSession, base: str) -> DataFrame:
    return P.top_terms(_c(spark, base))


_WORDS = "unnest(string_split(cleaned_text, ' '))"

TOP_TERMS_SQL = f"""WITH {CLEAN_CORPUS_CTE},
cs AS (SELECT * FROM clean WHERE toxic = 0 QUALIFY row_number() OVER (ORDER BY md5('42:' || comment_id), comment_id) <= 10000),
w AS (SELECT 'toxic' AS class, {_WORDS} AS term FROM clean WHERE toxic = 1 UNION ALL SELECT 'clean', {_WORDS} FROM cs),
c AS (SELECT class, term, count(*) AS n FROM w GROUP BY class, term)
SELECT class, term, n, CAST(rank AS INT) AS rank FROM (SELECT *, row_number() OVER (PARTITION BY class ORDER BY n DESC, term) AS rank FROM c)
WHERE rank <= 100"""


def term_cloud_weights(spark: SparkSession, base: str) -> DataFrame:
    return P.term_cloud_weights(_c(spark, base))


TERM_CLOUD_WEIGHTS_SQL = f"""WITH {CLEAN_CORPUS_CTE},
k AS (SELECT *, CASE WHEN {_ANY} THEN 'positive' ELSE 'negative' END AS class FROM clean),
s AS (SELECT * FROM k QUALIFY row_number() OVER (PARTITION BY class ORDER BY md5('42:' || comment_id), comment_id) <= 20000),
c AS (SELECT class, term, count(*) AS n FROM (SELECT class, {_WORDS} AS term FROM s) GROUP BY class, term),
r AS (SELECT *, row_number() OVER (PARTITION BY class ORDER BY n DESC, term) AS rk FROM c)
SELECT class, term, n, n / max(n) OVER (PARTITION BY class) AS weight FROM r WHERE rk <= 150"""


def approx_length_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return P.approx_length_quantiles(mixed(spark, base))
