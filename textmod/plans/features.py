"""Feature jobs: n-gram counts, the TF-IDF vocabulary, stored TF-IDF features of
the train and test splits, and class-balancing weights."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textmod.functions import lexicons as lx
from textmod.operators import features as X
from textmod.operators import sampling as M
from textmod.operators.ranking import collapse_copies, restore_copies
from textmod.plans.corpus import clean_training_corpus
from textmod.plans.sqlparts import CLEAN_CORPUS_CTE
from textmod.session import output_dir
from textmod.sources.writers import write_table


def ngram_counts(spark: SparkSession, base: str) -> DataFrame:
    return X.ngram_counts(clean_training_corpus(spark, base))


_TERMS_SQL = ("list_concat(regexp_extract_all(cleaned_text, '[a-z]{2,}'), list_transform(range(1, "
              "len(regexp_extract_all(cleaned_text, '[a-z]{2,}'))), lambda i: regexp_extract_all(cleaned_text, '[a-z]{2,}')[i]"
              " || ' ' || regexp_extract_all(cleaned_text, '[a-z]{2,}')[i + 1]))")

NGRAM_COUNTS_SQL = f"""WITH {CLEAN_CORPUS_CTE},
d AS (SELECT DISTINCT comment_id, cleaned_text FROM clean),
tm AS (SELECT comment_id, unnest({_TERMS_SQL}) AS term FROM d)
SELECT comment_id, term, CAST(count(*) AS INT) AS n FROM tm GROUP BY comment_id, term"""


def fit_vocabulary(spark: SparkSession, base: str) -> DataFrame:
    return X.fit_vocabulary(clean_training_corpus(spark, base))


def _vocab_sql(source: str) -> str:
    """Vocabulary over ``source(comment_id, cleaned_text, copies)``."""
    return f"""
tm AS (SELECT comment_id, copies, unnest({_TERMS_SQL}) AS term FROM {source}),
per AS (SELECT comment_id, copies, term, count(*) AS n FROM tm GROUP BY comment_id, copies, term),
st AS (SELECT term, sum(copies) AS df, sum(n * copies) AS total FROM per GROUP BY term),
nn AS (SELECT sum(copies) AS nd FROM {source}),
vocab AS (SELECT term, CAST(df AS BIGINT) AS df, CAST(total AS BIGINT) AS total, ln((1 + nd) / (1 + df)) + 1 AS idf,
  CAST(row_number() OVER (ORDER BY total DESC, term) AS INT) AS rank
  FROM st, nn WHERE df >= 3 AND df <= 0.95 * nd QUALIFY rank <= 50000)"""


FIT_VOCABULARY_SQL = f"""WITH {CLEAN_CORPUS_CTE},
cp AS (SELECT comment_id, any_value(cleaned_text) AS cleaned_text, count(*) AS copies FROM clean GROUP BY comment_id),
{_vocab_sql('cp')}
SELECT * FROM vocab"""


def split_documents(spark: SparkSession, base: str, test_share: float = 0.2, docs: DataFrame | None = None) -> DataFrame:
    """Distinct clean documents with their repeat count and stratified split. A caller that keeps the
    distinct documents gives them as ``docs``, so that they are not made again for the split."""
    docs = collapse_copies(clean_training_corpus(spark, base), "_copies") if docs is None else docs
    split = M.stratified_split(docs.select("comment_id", "toxic"), test_share).select("comment_id", "split")
    return docs.join(split, "comment_id")


def build_tfidf_features(spark: SparkSession, base: str, test_share: float = 0.2) -> DataFrame:
    """Split the clean corpus, fit the vocabulary on the training split and store
    TF-IDF features and labels of both splits (partitioned by split) and the
    vocabulary. Returns the stored features."""
    # The split and the features both need the clean texts, so these are cleaned and collapsed once.
    distinct = collapse_copies(clean_training_corpus(spark, base), "_copies").persist(StorageLevel.MEMORY_AND_DISK)
    docs = split_documents(spark, base, test_share, distinct).persist(StorageLevel.MEMORY_AND_DISK)
    counts = X.doc_term_counts(docs, extra=["split", "_copies"]).persist(StorageLevel.MEMORY_AND_DISK)
    train = counts.filter(F.col("split") == "train")
    n_train = docs.filter(F.col("split") == "train").agg(F.sum("_copies")).first()[0] or 0
    distinct.unpersist()  # docs hold the texts from here on
    vocab = X.vocabulary_from_counts(train, n_train)
    out = output_dir(spark, "tfidf")
    write_table(vocab, out + "/vocabulary")
    vocab = spark.read.parquet(out + "/vocabulary")
    features = restore_copies(X.tfidf(counts, vocab), "_copies")
    write_table(features.select("comment_id", "split", "term", "weight"), out + "/features", ["split"])
    write_table(restore_copies(docs.select("comment_id", "split", *lx.LABELS, "_copies"), "_copies"),
                out + "/labels", ["split"])
    counts.unpersist()
    docs.unpersist()
    return spark.read.parquet(out + "/features").select("comment_id", "split", "term", "weight")


BUILD_TFIDF_FEATURES_SQL = f"""WITH {CLEAN_CORPUS_CTE},
cp0 AS (SELECT comment_id, any_value(cleaned_text) AS cleaned_text, any_value(toxic) AS toxic, count(*) AS copies
  FROM clean GROUP BY comment_id),
r AS (SELECT *, row_number() OVER (PARTITION BY toxic ORDER BY md5('42:' || comment_id), comment_id) AS pos,
  count(*) OVER (PARTITION BY toxic) AS n FROM cp0),
sp AS (SELECT comment_id, cleaned_text, copies, CASE WHEN pos <= ceil(0.2 * n) THEN 'test' ELSE 'train' END AS split FROM r),
cp AS (SELECT * FROM sp WHERE split = 'train'),
{_vocab_sql('cp')},
all_tm AS (SELECT comment_id, split, copies, unnest({_TERMS_SQL}) AS term FROM sp),
all_per AS (SELECT comment_id, split, copies, term, count(*) AS n FROM all_tm GROUP BY ALL),
w AS (SELECT a.comment_id, a.split, a.copies, a.term, (1 + ln(a.n)) * v.idf AS w FROM all_per a JOIN vocab v USING (term)),
f AS (SELECT comment_id, split, copies, term, w / sqrt(sum(w * w) OVER (PARTITION BY comment_id)) AS weight FROM w)
SELECT comment_id, split, term, weight FROM f, LATERAL (SELECT unnest(range(copies))) g"""


def balanced_weights(spark: SparkSession, base: str) -> DataFrame:
    return X.balanced_weights(clean_training_corpus(spark, base))


BALANCED_WEIGHTS_SQL = f"""WITH {CLEAN_CORPUS_CTE},
u AS (SELECT l.label, l.v FROM clean, LATERAL (VALUES {', '.join(f"('{x}', {x})" for x in lx.LABELS)}) l(label, v)),
n AS (SELECT count(*) AS nn FROM clean)
SELECT label, CAST(v AS INT) AS y, count(*) AS n, any_value(nn) / (2.0 * count(*)) AS weight FROM u, n GROUP BY label, v"""


def positive_weight(spark: SparkSession, base: str, fixed: float | None = None) -> DataFrame:
    return X.positive_weight(clean_training_corpus(spark, base), fixed)


POSITIVE_WEIGHT_SQL = f"""WITH {CLEAN_CORPUS_CTE}
SELECT ({' + '.join(f'(count(*) - sum({x})) / greatest(sum({x}), 1)' for x in lx.LABELS)}) / 6 AS weight FROM clean"""


def encode_fixed_length(spark: SparkSession, base: str, max_len: int = 128, vocab_size: int = 30_000) -> DataFrame:
    """Encode the mixed training corpus for neural training: 128 token ids with
    [CLS]/[SEP] markers and padding, the attention mask, and the six labels as
    a float vector. The token vocabulary is fitted on the same corpus and
    stored next to the encoded table."""
    from textmod.operators import neural as N
    from textmod.plans.corpus import mixed

    rows = collapse_copies(mixed(spark, base), "_copies").persist(StorageLevel.MEMORY_AND_DISK)
    keys = ["source", "source_id"]
    out = output_dir(spark, "encoded")
    write_table(N.fit_token_vocabulary(rows, "text", vocab_size), out + "/vocabulary")
    vocab = spark.read.parquet(out + "/vocabulary")
    enc = N.encode(rows, vocab, keys, "text", max_len)
    labels = F.array(*[F.col(l).cast("double") for l in lx.LABELS]).alias("labels")
    enc = enc.join(rows.select(*keys, labels, "_copies"), keys)
    result = restore_copies(enc.select(*keys, "input_ids", "attention_mask", "labels", "_copies"), "_copies")
    write_table(result, out + "/encoded")
    rows.unpersist()
    return spark.read.parquet(out + "/encoded")
