"""What taking a word out of a text does to its score under a linear model.

No shortened text is scored. Taking out a word changes the counts of its own terms and of the pairs that close
the gap, so the sums behind the score are corrected by these terms only. All of this happens in the text's own
row, some texts at a time, and nothing is shuffled."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.core.broadcast import Broadcast
from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts handled at a time, which bounds the memory of a task.
TEXTS_AT_ONCE = 500


def count_changes(row: np.ndarray, word: np.ndarray, names: pa.Array, terms: pa.Array) -> tuple[np.ndarray, ...]:
    """(text, word, term, change): how the count of each known term changes when all occurrences of a word are taken out
    of a text, and, for the word ``len(names)``, how often the text has the term. ``word`` numbers ``names``."""
    size = len(names) + 1
    single = pc.index_in(names, value_set=terms).fill_null(-1).to_numpy()
    is_token = pc.greater(pc.utf8_length(names), 1).to_numpy(zero_copy_only=False)[word]
    row, word = row[is_token], word[is_token]
    together = row[1:] == row[:-1]
    in_pair, a, b = row[1:][together], word[:-1][together], word[1:][together]
    # Only the neighbours of a run of one word come together when the word goes.
    first = np.concatenate([[True], (row[1:] != row[:-1]) | (word[1:] != word[:-1])])[:len(row)]
    run, own = row[first], word[first]
    inside = run[2:] == run[:-2]
    closed, gone, left, right = run[1:-1][inside], own[1:-1][inside], own[:-2][inside], own[2:][inside]
    pairs, which = np.unique(np.concatenate([a * size + b, left * size + right]), return_inverse=True)
    joined = pc.binary_join_element_wise(names.take(pa.array(pairs // size)), names.take(pa.array(pairs % size)), " ")
    double = pc.index_in(joined, value_set=terms).fill_null(-1).to_numpy()[which]
    pair, gap, differ = double[:len(a)], double[len(a):], a != b
    text = lambda rows: np.full(len(rows), len(names))
    parts = [(row, text(row), single[word], 1), (row, word, single[word], -1), (in_pair, text(in_pair), pair, 1), (in_pair, a, pair, -1),
             (in_pair[differ], b[differ], pair[differ], -1), (closed, gone, gap, 1)]
    rows, words, found = (np.concatenate([p[i] for p in parts]).astype(np.int64) for i in range(3))
    change = np.repeat([p[3] for p in parts], [len(p[0]) for p in parts])
    known, width = found >= 0, max(len(terms), 1)
    cells, which = np.unique(((rows * size + words) * width + found)[known], return_inverse=True)
    group, term = np.divmod(cells, width)
    return *np.divmod(group, size), term, np.bincount(which, change[known], len(cells))


def strongest(lists: pa.Array, terms: pa.Array, idf: np.ndarray, weights: Sequence[np.ndarray], intercepts: Sequence[float], top: int) -> pa.Array:
    """For each list of words the ``top`` (word, rank, weight) whose removal changes the mean score most."""
    flat = lists.flatten().dictionary_encode()
    names, word = flat.dictionary, flat.indices.to_numpy().astype(np.int64)
    size, texts = len(names) + 1, np.arange(len(lists))
    row = np.repeat(texts, pc.list_value_length(lists).to_numpy())
    at, gone, term, change = count_changes(row, word, names, terms)
    whole, places = gone == len(names), at * max(len(terms), 1) + term
    # How often the text has the term, for the cells of a word; a text's own cells count from nothing.
    held = np.zeros(len(term))
    if whole.any():
        near = np.minimum(np.searchsorted(places[whole], places), whole.sum() - 1)
        held = np.where(~whole & (places[whole][near] == places), change[whole][near], 0.0)
    before, after = ((n > 0) * (1 + np.log(np.maximum(n, 1))) * idf[term] for n in (held, held + change))
    groups = np.unique(np.concatenate([row * size + word, texts * size + len(names)]))
    group = np.searchsorted(groups, at * size + gone)
    values = [(after > 0).astype(float) - (before > 0), after * after - before * before, *[(after - before) * w[term] for w in weights]]
    sums = np.stack([np.bincount(group, v, len(groups)) for v in values])
    text, word = np.divmod(groups, size)
    own = word < len(names)
    full = sums[:, ~own]

    def mean_score(found: np.ndarray) -> np.ndarray:
        some = found[0] > 0
        margins = np.where(some, found[2:] / np.sqrt(np.where(some, found[1], 1.0)), 0.0)
        return (1 / (1 + np.exp(-(np.array(intercepts)[:, None] + margins)))).mean(axis=0)

    text, word = text[own], word[own]
    alone = np.bincount(text, minlength=len(lists))[text] == 1
    shortened = np.where(alone, 0.0, mean_score(full[:, text] + sums[:, own]))
    weight = np.floor((mean_score(full)[text] - shortened) * 1_000_000 + 0.5) / 1_000_000
    alphabet = np.argsort(pc.sort_indices(names).to_numpy())
    order = np.lexsort((alphabet[word], -np.abs(weight), text))
    rank = np.arange(len(order)) - np.searchsorted(text, text) + 1
    best, rank = order[rank <= top], rank[rank <= top]
    rows = pa.StructArray.from_arrays([names.take(pa.array(word[best])), pa.array(rank.astype(np.int32)), pa.array(weight[best])], ["word", "rank", "weight"])
    return pa.ListArray.from_arrays(np.searchsorted(text[best], np.arange(len(lists) + 1)).astype(np.int32), rows)


def strongest_removals(words: Column, shared: Broadcast, intercepts: Sequence[float], top: int) -> Column:
    """An array of (word, rank, weight) for a column of word lists; ``shared`` has the terms of the model."""

    def explain(lists: pa.Array) -> pa.Array:
        return pa.concat_arrays([strongest(lists.slice(i, TEXTS_AT_ONCE), *shared.value, intercepts, top)
                                 for i in range(0, max(len(lists), 1), TEXTS_AT_ONCE)])

    return F.arrow_udf(explain, "array<struct<word: string, rank: int, weight: double>>")(words)
