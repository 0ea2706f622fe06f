"""A linear multi-label sigmoid head fitted by full-batch gradient descent on
TF-IDF features, under binary cross-entropy or focal loss.

The terms of each document are gathered in its row once. An epoch is then one pass over these rows: margins and
gradients stay in the document's row, each task adds its rows' gradients up by term, and one shuffle of at most
vocabulary-sized partial results adds up the tasks. Only the weights, bounded by the vocabulary cap, live on the
driver between epochs."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textmod.functions import lexicons as lx

FOCAL_GAMMA = 2.0
FOCAL_ALPHA_POS = 0.25
FOCAL_ALPHA_NEG = 0.75
P_CLIP = 1e-6


def _p(z: Column) -> Column:
    p = 1.0 / (1.0 + F.exp(-z))
    return F.least(F.greatest(p, F.lit(P_CLIP)), F.lit(1.0 - P_CLIP))


def loss_expr(z: Column, y: Column, loss: str, gamma: float = FOCAL_GAMMA) -> Column:
    p = _p(z)
    pt = F.when(y == 1, p).otherwise(1 - p)
    if loss == "bce":
        return -F.log(pt)
    alpha = F.when(y == 1, F.lit(FOCAL_ALPHA_POS)).otherwise(F.lit(FOCAL_ALPHA_NEG))
    return alpha * F.pow(1 - pt, gamma) * -F.log(pt)


def grad_expr(z: Column, y: Column, loss: str, gamma: float = FOCAL_GAMMA) -> Column:
    """d loss / d margin."""
    p = 1.0 / (1.0 + F.exp(-z))
    if loss == "bce":
        return p - y
    pc = F.least(F.greatest(p, F.lit(P_CLIP)), F.lit(1.0 - P_CLIP))
    pos = FOCAL_ALPHA_POS * F.pow(1 - pc, gamma) * (gamma * pc * F.log(pc) - (1 - pc))
    neg = FOCAL_ALPHA_NEG * F.pow(pc, gamma) * (pc - gamma * (1 - pc) * F.log(1 - pc))
    return F.when(y == 1, pos).otherwise(neg)


def _packed(numbers: pa.Array) -> pa.Array:
    """The numbers of each list as bytes, which reach Python tasks as they are."""
    ends, values = numbers.offsets.to_numpy(), numbers.values.to_numpy()
    return pa.array([values[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])], pa.binary())


def _flat(at: pa.Array, weight: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, term, weight) of each term of a batch of documents."""
    at, weight = at.to_pylist(), weight.to_pylist()
    return np.repeat(np.arange(len(at)), [len(a) // 4 for a in at]), np.frombuffer(b"".join(at), np.int32), np.frombuffer(b"".join(weight))


def _gradient_sums(docs: DataFrame, table: np.ndarray, labels: Sequence[str], loss: str) -> np.ndarray:
    """For each term one line with its gradient under each label, and its documents' summed loss. ``table`` holds the
    weights, one line for each term."""
    shared = docs.sparkSession.sparkContext.broadcast(table)
    terms, outputs = len(table), len(labels) + 1

    def margins(at: pa.Array, weight: pa.Array) -> pa.Array:
        row, term, x = _flat(at, weight)
        sums = np.stack([np.bincount(row, x * w[term], len(at)) for w in shared.value.T], axis=1)
        return pa.ListArray.from_arrays(np.arange(len(at) + 1, dtype=np.int32) * sums.shape[1], sums.ravel())

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((outputs, terms))
        for batch in batches:
            row, term, x = _flat(batch["at"], batch["weight"])
            for i in range(outputs):
                sums[i] += np.bincount(term, x * batch[f"s{i}"].to_numpy()[row], terms)
        held = np.flatnonzero(sums.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(held.astype(np.int32)), *map(pa.array, sums[:, held])], ["term", *[f"s{i}" for i in range(outputs)]])

    scored = docs.withColumn("z", F.arrow_udf(margins, "array<double>")("at", "weight"))
    found = [grad_expr(F.col("z")[i], F.col(l), loss) for i, l in enumerate(labels)]
    found.append(sum(loss_expr(F.col("z")[i], F.col(l), loss) for i, l in enumerate(labels)))
    parts = scored.select("at", "weight", *[(F.col("_c") * x).alias(f"s{i}") for i, x in enumerate(found)]).mapInArrow(
        add_up, "term int, " + ", ".join(f"s{i} double" for i in range(outputs)))
    added = parts.groupBy("term").agg(*[F.sum(f"s{i}").alias(f"s{i}") for i in range(outputs)]).toArrow()
    sums = np.zeros((terms, outputs))
    sums[added["term"].to_numpy()] = np.stack([added[f"s{i}"].to_numpy() for i in range(outputs)], axis=1)
    shared.unpersist()
    return sums


def fit_head(features: DataFrame, rows: DataFrame, labels: Sequence[str] = lx.LABELS, key: str = "comment_id",
             loss: str = "bce", epochs: int = 20, step: float = 2.0,
             copies: str | None = None) -> tuple[dict, dict, list[float]]:
    """Fit ``(weights[label][term], bias[label], loss per epoch)``.

    ``features`` is ``(key, term, weight)``; ``rows`` is ``(key, labels...)`` with
    one row per distinct training row, carrying its repeat count in ``copies``
    when rows repeat. Weights and biases start at 0; each epoch takes one step
    of size ``step`` along the negative gradient of the mean loss over all rows
    (repeats counted) and labels."""
    labels = tuple(labels)
    features = features.select(key, "term", "weight").persist(StorageLevel.MEMORY_AND_DISK)
    terms = sorted(r["term"] for r in features.select("term").distinct().collect())  # bounded by the vocabulary cap
    places = features.sparkSession.createDataFrame(list(enumerate(terms)), "at int, term string")
    held = features.join(F.broadcast(places), "term").groupBy(key).agg(F.collect_list(F.struct("at", "weight")).alias("_e"))
    # The bias is the weight of one more term, which every document has once.
    own = lambda name, kind, last: F.concat(F.coalesce(F.col(f"_e.{name}"), F.array().cast(f"array<{kind}>")), F.array(F.lit(last)))
    packed = F.arrow_udf(_packed, "binary")
    c = F.col(copies).cast("double") if copies else F.lit(1.0)
    docs = rows.select(key, *labels, c.alias("_c")).join(held, key, "left").select(
        *labels, "_c", packed(own("at", "int", len(terms))).alias("at"), packed(own("weight", "double", 1.0)).alias("weight")).persist(StorageLevel.MEMORY_AND_DISK)
    scale = 1.0 / ((docs.agg(F.sum("_c")).first()[0] or 1.0) * len(labels))
    features.unpersist()
    table = np.zeros((len(terms) + 1, len(labels)))
    history = []
    for epoch in range(epochs + 1):
        sums = _gradient_sums(docs, table, labels, loss)
        history.append(float(sums[-1, -1] * scale))
        if epoch < epochs:
            table -= step * scale * sums[:, :-1]
    docs.unpersist()
    weights = {l: dict(zip(terms, table[:-1, i].tolist())) for i, l in enumerate(labels)}
    return weights, dict(zip(labels, table[-1].tolist())), history


def head_table(spark, weights: dict, bias: dict) -> DataFrame:
    """(label, term, weight): nonzero term weights, plus a null-term row with each bias."""
    rows = [(l, t, float(w)) for l, ws in weights.items() for t, w in ws.items() if w != 0.0]
    rows += [(l, None, float(b)) for l, b in bias.items()]
    return spark.createDataFrame(rows, "label string, term string, weight double")
