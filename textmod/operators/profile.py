"""Corpus profiling: the tables behind label, balance, length and term charts.

Each profile is one or two aggregations with map-side partial results.
Percentiles use Spark's exact ``percentile`` where the values are word counts
(its buffer holds one entry per distinct value) and ``percentile_approx``
where an approximate answer is asked for. Top-term tables rank counts with
the bucketed exact ranking, never a global window."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textmod.functions import lexicons as lx
from textmod.functions.hashing import hash_bucket, seeded_hash
from textmod.functions.text import word_count
from textmod.operators.corpus import any_label, n_labels
from textmod.operators.ranking import collapse_copies, first_rows

LABEL_COLS = list(lx.LABELS)


def _label_rows(agg: DataFrame, fields: dict[str, str]) -> DataFrame:
    """Turn one wide aggregate row into one row per label."""
    rows = F.array(*[F.struct(F.lit(c).alias("label"), *[F.col(f"{p}_{c}").alias(n) for n, p in fields.items()])
                     for c in LABEL_COLS])
    return agg.select("*", F.inline(rows))


def label_distribution(corpus: DataFrame) -> DataFrame:
    agg = corpus.agg(F.count(F.lit(1)).alias("N"), *[F.sum(c).alias("p_" + c) for c in LABEL_COLS])
    total = sum(F.col("p_" + c) for c in LABEL_COLS)
    agg = agg.withColumn("_all", total)
    per = _label_rows(agg, {"positives": "p"})
    order = {c: i for i, c in enumerate(LABEL_COLS)}
    lab_idx = F.create_map(*[x for c, i in order.items() for x in (F.lit(c), F.lit(i))])[F.col("label")]
    # Six rows: rank by positives, ties in label order.
    rank = F.lit(1)
    for c in LABEL_COLS:
        other = F.col("p_" + c)
        beats = (other > F.col("positives")) | ((other == F.col("positives")) & (F.lit(order[c]) < lab_idx))
        rank = rank + beats.cast("int")
    return per.select("label", F.col("positives").cast("long").alias("positives"),
                      (F.col("positives") / F.col("N")).alias("share_rows"),
                      F.when(F.col("_all") == 0, F.lit(None)).otherwise(F.col("positives") / F.col("_all")).alias("share_positives"),
                      rank.cast("int").alias("rank"))


def label_imbalance(corpus: DataFrame) -> DataFrame:
    agg = corpus.agg(F.count(F.lit(1)).alias("N"), *[F.sum(c).alias("p_" + c) for c in LABEL_COLS])
    per = _label_rows(agg, {"positives": "p"})
    neg = F.col("N") - F.col("positives")
    return per.select("label", F.col("positives").cast("long").alias("positives"), neg.cast("long").alias("negatives"),
                      (100.0 * F.col("positives") / F.col("N")).alias("percent"),
                      (neg / F.greatest(F.col("positives"), F.lit(1))).alias("ratio"))


def class_balance(corpus: DataFrame) -> DataFrame:
    agg = corpus.agg(F.count_if(any_label()).alias("labelled"), F.count_if(~any_label()).alias("clean"))
    return agg.select("labelled", "clean", F.when(F.col("labelled") == 0, F.lit(None))
                      .otherwise(F.floor(F.col("clean") / F.col("labelled"))).cast("long").alias("ratio"))


def label_cardinality(corpus: DataFrame) -> DataFrame:
    return corpus.groupBy(n_labels().alias("n_labels")).agg(F.count(F.lit(1)).alias("n_rows"))


def label_correlation(corpus: DataFrame, strong_above: float = 0.4) -> DataFrame:
    """Pearson r for every ordered label pair from one pass of integer sums."""
    sums = [F.sum(F.col(c).cast("long")).alias("s_" + c) for c in LABEL_COLS]
    cross = [F.sum((F.col(a) * F.col(b)).cast("long")).alias(f"x_{a}__{b}")
             for i, a in enumerate(LABEL_COLS) for b in LABEL_COLS[i:]]
    agg = corpus.agg(F.count(F.lit(1)).alias("n"), *sums, *cross)
    n = F.col("n").cast("double")
    rows = []
    for a in LABEL_COLS:
        for b in LABEL_COLS:
            i, j = sorted((LABEL_COLS.index(a), LABEL_COLS.index(b)))
            x = F.col(f"x_{LABEL_COLS[i]}__{LABEL_COLS[j]}").cast("double")
            sa, sb = F.col("s_" + a).cast("double"), F.col("s_" + b).cast("double")
            va, vb = n * sa - sa * sa, n * sb - sb * sb
            r = F.when((va <= 0) | (vb <= 0), F.lit(None)).otherwise((n * x - sa * sb) / F.sqrt(va * vb))
            rows.append(F.struct(F.lit(a).alias("label_a"), F.lit(b).alias("label_b"), r.alias("r")))
    out = agg.select(F.inline(F.array(*rows)))
    return out.withColumn("strong", F.coalesce((F.col("label_a") != F.col("label_b")) & (F.abs("r") > strong_above),
                                               F.lit(False)))


def with_words(corpus: DataFrame) -> DataFrame:
    return corpus.withColumn("n_words", word_count("cleaned_text"))


def length_stats(corpus: DataFrame, positive: Column | None = None) -> DataFrame:
    """Mean, median, min and max words overall and per class, in one aggregation."""
    pos = any_label() if positive is None else positive
    w = F.col("n_words")
    subsets = {"all": F.lit(True), "positive": pos, "negative": ~pos}
    aggs = []
    for name, cond in subsets.items():
        x = F.when(cond, w)
        aggs += [F.count(x).alias(f"n_{name}"), F.avg(x).alias(f"mean_{name}"),
                 F.percentile(x, 0.5).alias(f"median_{name}"), F.min(x).alias(f"min_{name}"),
                 F.max(x).alias(f"max_{name}")]
    agg = with_words(corpus).agg(*aggs)
    rows = F.array(*[F.struct(F.lit(s).alias("subset"), F.col(f"n_{s}").alias("n"), F.col(f"mean_{s}").alias("mean_words"),
                              F.col(f"median_{s}").cast("double").alias("median_words"),
                              F.col(f"min_{s}").cast("int").alias("min_words"), F.col(f"max_{s}").cast("int").alias("max_words"))
                     for s in subsets])
    return agg.select(F.inline(rows))


def length_histogram(corpus: DataFrame, clip: int = 200, bins: int = 80) -> DataFrame:
    """Histogram of clipped word counts per class as densities; bins span each class's own range."""
    x = F.least(word_count("cleaned_text"), F.lit(clip))
    cls = F.when(any_label(), F.lit("positive")).otherwise(F.lit("negative"))
    pts = corpus.select(cls.alias("class"), x.alias("x"))
    rng = pts.groupBy("class").agg(F.min("x").alias("lo"), F.max("x").alias("hi"), F.count(F.lit(1)).alias("rows"))
    # Two classes: the range table is tiny and broadcast.
    j = pts.join(F.broadcast(rng), "class")
    width = F.when(F.col("hi") == F.col("lo"), F.lit(None)).otherwise((F.col("hi") - F.col("lo")) / bins)
    j = j.withColumn("width", width)
    b = (F.when(F.col("width").isNull(), F.lit(0)).when(F.col("x") == F.col("hi"), F.lit(bins - 1))
         .otherwise(F.floor((F.col("x") - F.col("lo")) / F.col("width"))))
    g = j.withColumn("bin", b.cast("int")).groupBy("class", "bin", "lo", "width", "rows").agg(F.count(F.lit(1)).alias("n"))
    return g.select("class", "bin", (F.col("lo") + F.col("bin") * F.coalesce(F.col("width"), F.lit(0.0))).alias("lower"),
                    "n", (F.col("n") / (F.col("rows") * F.col("width"))).alias("density"))


def _positive_elements(corpus: DataFrame, value: Column) -> DataFrame:
    labels = F.filter(F.array(*[F.when(F.col(c) == 1, F.lit(c)) for c in LABEL_COLS]), lambda v: v.isNotNull())
    return corpus.select(F.explode(labels).alias("label"), value.alias("x"))


def length_box_by_label(corpus: DataFrame, clip: int = 300) -> DataFrame:
    """Quartiles (linear interpolation), 1.5 IQR whiskers and outliers of clipped word counts per label.

    One pass counts the rows of each length. A label then has at most ``clip`` + 1 lengths, which
    one row holds as an array."""
    el = _positive_elements(corpus, F.least(word_count("cleaned_text"), F.lit(clip)))
    lengths = el.groupBy("label", "x").agg(F.count(F.lit(1)).alias("rows"))
    box = lengths.groupBy("label").agg(F.sum("rows").alias("n"), F.percentile("x", [0.25, 0.5, 0.75], F.col("rows")).alias("q"),
                                       F.collect_list(F.struct("x", "rows")).alias("lengths"))
    box = box.select("label", "n", "lengths", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"))
    reach = 1.5 * (F.col("q3") - F.col("q1"))
    box = box.select("*", F.array_min(F.filter("lengths.x", lambda x: x >= F.col("q1") - reach)).alias("low"),
                     F.array_max(F.filter("lengths.x", lambda x: x <= F.col("q3") + reach)).alias("high"))
    outside = F.filter("lengths", lambda v: (v["x"] < F.col("low")) | (v["x"] > F.col("high")))
    return box.select("label", "n", "q1", "median", "q3", F.col("low").cast("double").alias("whisker_low"),
                      F.col("high").cast("double").alias("whisker_high"),
                      F.aggregate(outside, F.lit(0).cast("long"), lambda total, v: total + v["rows"]).alias("outliers"))


def mean_length_by_label(corpus: DataFrame) -> DataFrame:
    w = word_count("cleaned_text")
    aggs = []
    for c in LABEL_COLS:
        aggs += [F.count_if(F.col(c) == 1).alias("n_" + c), F.avg(F.when(F.col(c) == 1, w)).alias("m_" + c)]
    aggs += [F.count_if(F.col("toxic") == 0).alias("n_not_toxic"), F.avg(F.when(F.col("toxic") == 0, w)).alias("m_not_toxic")]
    agg = corpus.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(s).alias("subset"), F.col("n_" + s).alias("n"), F.col("m_" + s).alias("mean_words"))
                     for s in [*LABEL_COLS, "not_toxic"]])
    return agg.select(F.inline(rows))


def corpus_summary(corpus: DataFrame) -> DataFrame:
    w = word_count("cleaned_text")
    agg = corpus.agg(F.count(F.lit(1)).alias("n_rows"), F.avg((F.col("toxic") == 0).cast("double")).alias("not_toxic_share"),
                     F.count_if(any_label()).alias("labelled"), F.avg(w).alias("mean_words"),
                     *[F.sum(c).alias("p_" + c) for c in LABEL_COLS])
    # Ties go to the earlier label: compare with strict inequality in label order.
    common, rare = F.lit(LABEL_COLS[0]), F.lit(LABEL_COLS[0])
    best_hi, best_lo = F.col("p_" + LABEL_COLS[0]), F.col("p_" + LABEL_COLS[0])
    for c in LABEL_COLS[1:]:
        p = F.col("p_" + c)
        common = F.when(p > best_hi, F.lit(c)).otherwise(common)
        best_hi = F.greatest(best_hi, p)
        rare = F.when(p < best_lo, F.lit(c)).otherwise(rare)
        best_lo = F.least(best_lo, p)
    return agg.select("n_rows", "not_toxic_share", "labelled", "mean_words", common.alias("commonest_label"),
                      rare.alias("rarest_label"))


def _hash_sample(corpus: DataFrame, cond: Column, n: int) -> DataFrame:
    """The first n rows (copies counted) satisfying cond, by seeded hash of comment_id."""
    rows, h = corpus.filter(cond).select("comment_id", "cleaned_text"), seeded_hash("comment_id")
    return collapse_copies(first_rows(rows, n, [h, F.col("comment_id")], hash_bucket(h)), "_copies")


def _word_counts(rows: DataFrame, cls: str) -> DataFrame:
    words = rows.select(F.explode(F.split("cleaned_text", " ")).alias("term"), F.col("_copies"))
    return words.groupBy("term").agg(F.sum("_copies").alias("n")).withColumn("class", F.lit(cls))


def _rank_terms(k: int, *classes: DataFrame) -> DataFrame:
    """The ``k`` most frequent terms of each class. Only these are ranked; every task keeps
    its own best ``k`` before they meet."""
    order = [F.col("n").desc(), F.col("term")]
    top = reduce(DataFrame.unionByName, [counts.orderBy(*order).limit(k) for counts in classes])
    return top.withColumn("rank", F.row_number().over(Window.partitionBy("class").orderBy(*order)))


def top_terms(corpus: DataFrame, k: int = 100, clean_sample: int = 10_000) -> DataFrame:
    """The k most frequent words of toxic rows and of a fixed sample of non-toxic rows."""
    toxic = collapse_copies(corpus.filter(F.col("toxic") == 1).select("comment_id", "cleaned_text"), "_copies")
    clean = _hash_sample(corpus, F.col("toxic") == 0, clean_sample)
    return _rank_terms(k, _word_counts(toxic, "toxic"), _word_counts(clean, "clean")).select("class", "term", "n", "rank")


def term_cloud_weights(corpus: DataFrame, k: int = 150, per_class: int = 20_000) -> DataFrame:
    """Top words per any-label class over a fixed sample, scaled to the class's top count."""
    pos = _hash_sample(corpus, any_label(), per_class)
    neg = _hash_sample(corpus, ~any_label(), per_class)
    top = _rank_terms(k, _word_counts(pos, "positive"), _word_counts(neg, "negative"))
    return top.select("class", "term", "n", (F.col("n") / F.max("n").over(Window.partitionBy("class"))).alias("weight"))


APPROX_ACCURACY = 10_000


def approx_length_quantiles(mixed: DataFrame, probs=(0.25, 0.5, 0.75, 0.95)) -> DataFrame:
    """Approximate word-count quantiles per label subset and for all rows.

    ``percentile_approx`` keeps a mergeable sketch per group (relative rank error
    1 / APPROX_ACCURACY), so the cost stays a single pass with small partial results."""
    words = F.size(F.filter(F.split(F.col("text"), r"[\s\p{Z}\x0B\x1C-\x1F\x85]+"), lambda t: t != ""))
    subsets = F.filter(F.array(F.lit("all"), *[F.when(F.col(c) == 1, F.lit(c)) for c in LABEL_COLS]),
                       lambda v: v.isNotNull())
    el = mixed.select(F.explode(subsets).alias("subset"), words.alias("w"))
    agg = el.groupBy("subset").agg(F.count(F.lit(1)).alias("n"),
                                   F.percentile_approx("w", list(probs), APPROX_ACCURACY).alias("q"))
    return agg.select("subset", F.inline(F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("p"),
                                                       F.col("q").alias("value"))), "n").select(
        "subset", "p", "n", F.col("value").cast("long").alias("value"))
