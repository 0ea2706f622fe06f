"""Corpus preparation: cleaning, evaluation-set assembly and harmonisation of
foreign label schemas onto the six labels.

All steps are row-wise projections and filters (plus one equi-join for the
evaluation set), so they stream through executors without shuffles."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textmod.functions import lexicons as lx
from textmod.functions.text import (clean_multilingual, clean_signal_preserving, clean_strict, trim_space,
                                    word_count)

LABEL_COLS = list(lx.LABELS)


def clean_corpus(train: DataFrame, stop: Iterable[str] = lx.STOP_WORDS) -> DataFrame:
    """Strictly cleaned training rows that keep some text; repeats stay repeated."""
    out = train.select("comment_id", clean_strict(F.col("comment_text"), stop).alias("cleaned_text"), *LABEL_COLS)
    return out.filter(F.col("cleaned_text") != "")


def signal_preserving(train: DataFrame, stop: Iterable[str] = lx.STOP_WORDS,
                      protected: Iterable[str] = lx.PROTECTED_WORDS) -> DataFrame:
    return train.select("comment_id", clean_signal_preserving(F.col("comment_text"), stop, protected).alias("cleaned_text"))


def cleaner_diff(train: DataFrame, stop: Iterable[str] = lx.STOP_WORDS,
                 protected: Iterable[str] = lx.PROTECTED_WORDS) -> DataFrame:
    """Strict and signal-preserving cleaning side by side, one row per distinct comment."""
    rows = distinct_by_id(train)
    strict = clean_strict(F.col("comment_text"), stop)
    keep = clean_signal_preserving(F.col("comment_text"), stop, protected)
    return rows.select("comment_id", strict.alias("strict"), keep.alias("preserving")).withColumn(
        "changed", F.col("strict") != F.col("preserving"))


def distinct_by_id(df: DataFrame, key: str = "comment_id") -> DataFrame:
    """One row per key for tables whose rows sharing a key are identical copies."""
    return df.dropDuplicates([key])


def any_label(cols: Sequence[str] = lx.LABELS) -> Column:
    return F.greatest(*[F.col(c) for c in cols]) == 1


def n_labels(cols: Sequence[str] = lx.LABELS) -> Column:
    return sum(F.col(c) for c in cols).cast("int")


def label_flags(train: DataFrame) -> DataFrame:
    rows = distinct_by_id(train)
    return rows.select("comment_id", any_label().cast("int").alias("any_label"), n_labels().alias("n_labels"))


def text_lengths(corpus: DataFrame) -> DataFrame:
    return corpus.select("comment_id", word_count("cleaned_text").alias("n_words"),
                         F.char_length("cleaned_text").cast("int").alias("n_chars"))


def data_quality(train: DataFrame) -> DataFrame:
    """Null, blank and usable rows of the raw export, every row counted.
    Rows sharing a comment_id are copies, so distinct rows = distinct ids."""
    t = F.col("comment_text")
    blank = t.isNotNull() & (trim_space(t) == "")
    valid = t.isNotNull() & ~blank
    agg = train.agg(
        F.count(F.lit(1)).alias("total"), F.count_if(t.isNull()).alias("null_text"),
        F.count_if(blank).alias("blank_text"), F.count_if(valid & (F.col("toxic") == 1)).alias("toxic_rows"),
        F.count_distinct("comment_id").alias("distinct_rows"))
    valid_n = F.col("total") - F.col("null_text") - F.col("blank_text")
    return agg.select("total", "null_text", "blank_text", valid_n.alias("valid"), "toxic_rows",
                      (valid_n - F.col("toxic_rows")).alias("clean_rows"),
                      (F.col("total") - F.col("distinct_rows")).alias("repeated"))


def emptied_positive_audit(train: DataFrame, stop: Iterable[str] = lx.STOP_WORDS) -> DataFrame:
    """Per label: positives and how many of them strict cleaning leaves empty."""
    emptied = clean_strict(F.col("comment_text"), stop) == ""
    agg = train.agg(*[F.count_if(F.col(c) == 1).alias("p_" + c) for c in LABEL_COLS],
                    *[F.count_if((F.col(c) == 1) & emptied).alias("e_" + c) for c in LABEL_COLS])
    rows = F.array(*[F.struct(F.lit(c).alias("label"), F.col("p_" + c).alias("positives"),
                              F.col("e_" + c).alias("emptied")) for c in LABEL_COLS])
    out = agg.select(F.inline(rows))
    return out.withColumn("share", F.when(F.col("positives") == 0, F.lit(None))
                          .otherwise(F.col("emptied") / F.col("positives")))


def evaluation_set(comments: DataFrame, labels: DataFrame, stop: Iterable[str] = lx.STOP_WORDS) -> DataFrame:
    """Held-out texts joined to their annotated labels, strictly cleaned, empty rows dropped."""
    scored = labels.filter(F.col("toxic") != -1)
    j = comments.join(scored, "comment_id", "inner")
    out = j.select("comment_id", clean_strict(F.col("comment_text"), stop).alias("cleaned_text"), *LABEL_COLS)
    return out.filter(F.col("cleaned_text") != "")


def multilingual(comments: DataFrame, stop: Iterable[str] = lx.STOP_WORDS) -> DataFrame:
    return comments.select("comment_id", clean_multilingual(F.col("comment_text"), stop).alias("cleaned_text"))


# --- harmonisation of source corpora --------------------------------------------------

MIX_COLUMNS = ["source", "source_id", "text", *LABEL_COLS]

# Offensive spellings of the Turkish offence corpus's label (case-sensitive).
OFFENSE_TR_TRUE = ("1", "offensive", "OFF", "True", "true")
# Upper-cased values of the tweet corpus's first subtask that mark offence.
TWEET_OFFENSIVE = ("OFF", "1", "OFFENSIVE", "TRUE")
# Labels set by each binary corpus's flag.
FLAG_FANOUT: dict[str, tuple[str, ...]] = {
    "hate_en": ("toxic", "insult", "identity_hate"),
    "irony_en": ("toxic", "insult"),
    "sarcasm_en": ("toxic",),
    "offense_tr": ("toxic", "insult"),
}
# Minimum text length (exclusive) per source; sarcasm posts need more.
MIN_LENGTH = 5
MIN_LENGTH_BY_SOURCE = {"sarcasm_en": 10}


def _project(df: DataFrame, source: Column, source_id: Column, text: Column, labels: dict[str, Column]) -> DataFrame:
    return df.select(source.alias("source"), source_id.cast("string").alias("source_id"), text.alias("text"),
                     *[F.coalesce(labels.get(c, F.lit(0)), F.lit(0)).cast("int").alias(c) for c in LABEL_COLS])


def from_main(train: DataFrame) -> DataFrame:
    return _project(train, F.lit("main"), F.col("comment_id"), F.col("comment_text"),
                    {c: F.col(c) for c in LABEL_COLS})


SHARE_COLUMNS = {"toxic": "toxicity", "severe_toxic": "severe_toxicity", "obscene": "obscene",
                 "threat": "threat", "insult": "insult", "identity_hate": "identity_attack"}


def binarize_shares(shares: DataFrame) -> DataFrame:
    """Annotator shares >= 0.5 become 1; a missing column or null share becomes 0."""
    labels = {lab: (F.col(src) >= 0.5).cast("int") for lab, src in SHARE_COLUMNS.items() if src in shares.columns}
    return _project(shares, F.lit("shares"), F.col("row_id"), F.col("comment_text"), labels)


def map_categories(posts: DataFrame) -> DataFrame:
    t = F.col("target")
    return _project(posts, F.lit("categories"), F.col("post_id"), F.col("text"), {
        "toxic": F.col("is_toxic"), "obscene": (t == "PROFANITY").cast("int"),
        "insult": (t == "INSULT").cast("int"), "identity_hate": t.isin("RACIST", "SEXIST").cast("int")})


def fan_out_flags(posts: DataFrame) -> DataFrame:
    """Binary corpora: the flag sets each of its corpus's labels."""
    flag = (F.when(F.col("corpus") == "offense_tr", F.col("label").isin(*OFFENSE_TR_TRUE))
            .otherwise(F.col("label") == "1"))
    flag = F.coalesce(flag, F.lit(False)).cast("int")
    labels = {}
    for lab in LABEL_COLS:
        corpora = [c for c, labs in FLAG_FANOUT.items() if lab in labs]
        if corpora:
            labels[lab] = F.when(F.col("corpus").isin(*corpora), flag).otherwise(0)
    return _project(posts, F.col("corpus"), F.col("post_id"), F.col("text"), labels)


# Candidate column names of free-form binary corpora, tried in order.
TEXT_CANDIDATES = ("text", "sentence", "tweet", "comment", "comment_text")
LABEL_CANDIDATES = ("label", "offensive", "is_offensive", "target")


def map_truthy_labels(df: DataFrame, source: str, id_col: str, truthy: tuple[str, ...] = OFFENSE_TR_TRUE,
                      labels: tuple[str, ...] = ("toxic", "insult")) -> DataFrame:
    """A binary corpus whose column names vary: the first candidate text column
    and label column present are used; a label value in ``truthy`` (compared as
    text, case-sensitive) sets ``labels``; without a label column every label is 0."""
    text = next((c for c in TEXT_CANDIDATES if c in df.columns), None)
    if text is None:
        raise ValueError(f"no text column among {TEXT_CANDIDATES}")
    label = next((c for c in LABEL_CANDIDATES if c in df.columns), None)
    flag = F.col(label).cast("string").isin(*truthy).cast("int") if label else F.lit(0)
    return _project(df, F.lit(source), F.col(id_col), F.col(text), {l: flag for l in labels})


def map_hierarchical(tweets: DataFrame) -> DataFrame:
    return _project(tweets, F.lit("tweets"), F.col("tweet_id"), F.col("tweet"), {
        "toxic": F.upper(F.col("subtask_a")).isin(*TWEET_OFFENSIVE).cast("int"),
        "insult": (F.col("subtask_b") == "TIN").cast("int"),
        "identity_hate": (F.col("subtask_c") == "GRP").cast("int")})


def mix_corpora(train: DataFrame, shares: DataFrame, categories: DataFrame, flags: DataFrame,
                tweets: DataFrame) -> DataFrame:
    """Stack every source on the six labels with its source name; no deduplication.
    Null text and text of MIN_LENGTH characters or fewer (10 for sarcasm) is dropped."""
    parts = [from_main(train), binarize_shares(shares), map_categories(categories), fan_out_flags(flags),
             map_hierarchical(tweets)]
    mixed = parts[0]
    for p in parts[1:]:
        mixed = mixed.unionByName(p)
    min_len = F.lit(MIN_LENGTH)
    for src, n in MIN_LENGTH_BY_SOURCE.items():
        min_len = F.when(F.col("source") == src, F.lit(n)).otherwise(min_len)
    return mixed.filter(F.col("text").isNotNull() & (F.char_length("text") > min_len))


def mix_census(mixed: DataFrame) -> DataFrame:
    """Rows and label shares per source, plus a total row with source null."""
    aggs = [F.count(F.lit(1)).alias("n_rows"), *[F.avg(F.col(c).cast("double")).alias(c) for c in LABEL_COLS]]
    return mixed.rollup("source").agg(*aggs).select("source", "n_rows", *LABEL_COLS)


# --- irony corpus ---------------------------------------------------------------------

IRONY_CAP = 28_000


def parse_irony_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse raw tab-separated irony lines (header at line 0, no quoting).

    Returns (kept rows as (source, source_id, text, label), rejected lines with a reason)."""
    body = lines.filter(F.col("line_no") != 0)
    f = F.split(F.col("line"), "\t")
    lab = F.element_at(f, 2)
    txt = F.element_at(f, 3)
    reason = (F.when(F.size(f) < 3, F.lit("too_few_fields"))
              .when(~F.coalesce(lab.try_cast("int").isin(0, 1), F.lit(False)), F.lit("bad_label"))
              .when(trim_space(txt) == "", F.lit("empty_text")))
    tagged = body.select("line_no", "line", reason.alias("reason"), F.when(F.size(f) >= 3, lab).alias("lab"),
                         F.when(F.size(f) >= 3, txt).alias("txt"))
    kept = tagged.filter(F.col("reason").isNull()).select(
        F.lit("irony").alias("source"), F.col("line_no").cast("string").alias("source_id"),
        F.col("txt").alias("text"), F.col("lab").cast("int").alias("label"))
    rejected = tagged.filter(F.col("reason").isNotNull()).select("line_no", "reason")
    return kept, rejected


def irony_corpus(lines: DataFrame, flags: DataFrame, cap: int = IRONY_CAP) -> tuple[DataFrame, DataFrame]:
    """Irony lines plus up to ``cap`` sarcasm posts (by seeded hash of post_id)."""
    from textmod.functions.hashing import hash_bucket, seeded_hash
    from textmod.operators.ranking import first_rows

    kept, rejected = parse_irony_lines(lines)
    s = flags.filter((F.col("corpus") == "sarcasm_en") & F.col("text").isNotNull())
    s = s.withColumn("t", trim_space(F.col("text"))).filter((F.char_length("t") > 5) & F.col("label").isin("0", "1"))
    s = s.withColumn("_h", seeded_hash("post_id"))
    s = first_rows(s, cap, [F.col("_h"), F.col("post_id")], hash_bucket(F.col("_h")))
    sarcasm = s.select(F.lit("sarcasm").alias("source"), F.col("post_id").cast("string").alias("source_id"),
                       F.col("t").alias("text"), F.col("label").cast("int").alias("label"))
    return kept.unionByName(sarcasm), rejected
