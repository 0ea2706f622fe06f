"""A text's TF-IDF terms as a vector, and their weighted sums under linear models.

Spark finds the tokens of each text. An Arrow function then looks up the tokens and their pairs
in the model's terms, so that a text stays one row and nothing is shuffled. The terms of a model are
bounded by the vocabulary cap, and each executor gets them once."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.core.broadcast import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textmod.operators.features import listed_terms


def share_terms(table: DataFrame, outputs: Sequence[str]) -> Broadcast:
    """(terms, idf, one line of weights for each output) of a table with the columns term, idf and ``outputs``."""
    found = table.where("term is not null").select("term", *[F.coalesce(c, F.lit(0.0)).cast("double").alias(c) for c in ("idf", *outputs)]).toArrow()
    return table.sparkSession.sparkContext.broadcast((
        found["term"].combine_chunks().cast(pa.string()), found["idf"].to_numpy(), [found[c].to_numpy() for c in outputs]))


def term_weights(tokens: pa.Array, terms: pa.Array, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(list, place in ``terms``, L2-normalised TF-IDF weight) of each term of each list of tokens, in this order."""
    found, row = listed_terms(tokens)
    place = pc.index_in(found, value_set=terms).fill_null(-1).to_numpy()
    held, times = np.unique((row * max(len(terms), 1) + place)[place >= 0], return_counts=True)
    row, term = np.divmod(held, max(len(terms), 1))
    x = (1 + np.log(times)) * idf[term]
    return row, term, x / np.sqrt(np.bincount(row, x * x, len(tokens)))[row]


def weighted_sums(tokens: pa.Array, terms: pa.Array, idf: np.ndarray, weights: Sequence[np.ndarray]) -> np.ndarray:
    """One line for each list of tokens: the sums of its TF-IDF terms times the weights of each output."""
    row, term, x = term_weights(tokens, terms, idf)
    return np.stack([np.bincount(row, x * w[term], len(tokens)) for w in weights], axis=1)


def margins(tokens: Column, shared: Broadcast) -> Column:
    """An array with the weighted sum of each output for a column of token lists."""

    def add(lists: pa.Array) -> pa.Array:
        sums = weighted_sums(lists, *shared.value)
        return pa.ListArray.from_arrays(np.arange(len(sums) + 1, dtype=np.int32) * sums.shape[1], sums.ravel())

    return F.arrow_udf(add, "array<double>")(tokens)


def sparse_vectors(tokens: Column, shared: Broadcast) -> Column:
    """The fields of an MLlib sparse vector with the TF-IDF terms of each token list, in the order of the shared terms."""

    def build(lists: pa.Array) -> pa.Array:
        terms, idf, _ = shared.value
        row, term, x = term_weights(lists, terms, idf)
        ends = pa.array(np.searchsorted(row, np.arange(len(lists) + 1)).astype(np.int32))
        fields = {"type": pa.array(np.zeros(len(lists), np.int8)), "size": pa.array(np.full(len(lists), len(terms), np.int32)),
                  "indices": pa.ListArray.from_arrays(ends, pa.array(term.astype(np.int32))), "values": pa.ListArray.from_arrays(ends, pa.array(x))}
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    return F.arrow_udf(build, "struct<type: tinyint, size: int, indices: array<int>, values: array<double>>")(tokens)
