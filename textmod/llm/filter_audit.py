"""How quality filters interact: what each one removes after the others, in every order.

For each part of a corpus and each filter, a sorted posting list holds the rows that fail. What a
filter removes after others is its list without their union. Unions of lists are
merged by galloping, which skips over stretches where only one list has entries. Rows are
cut into ranges of doc_id, which share no rows, so that sizes found in each range simply add up
and no list is ever held whole."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textmod.llm.common import checkpoint, frees_memory, join_groups

# What separates words.
SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#$%&*|]"
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITAL_PERCENT = 2
# Entries that a merge places at a time.
BLOCK = 1024
# Parts whose sizes a task holds before it passes them on.
HELD_PARTS = 10_000


def lacking(taken: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The entries of ``rows`` that ``taken`` lacks; both are sorted. Each block of ``rows``
    is looked up from where the last one ended, in a stretch that doubles until it reaches
    the block's end."""
    found, at = [], 0
    for i in range(0, len(rows), BLOCK):
        block, reach = rows[i:i + BLOCK], BLOCK
        while at + reach < len(taken) and taken[at + reach] < block[-1]:
            reach *= 2
        near = taken[at:at + reach + 1]
        places = np.searchsorted(near, block)
        known = np.zeros(len(block), bool)
        inside = places < len(near)
        known[inside] = near[places[inside]] == block[inside]
        found.append(block[~known])
        at += int(places[-1])
    return np.concatenate(found) if found else rows


def union(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The entries of two sorted lists, sorted. The shorter list is looked up in the longer one."""
    a, b = sorted((a, b), key=len)
    fresh = lacking(b, a)
    return np.insert(b, np.searchsorted(b, fresh), fresh) if len(fresh) else b


def union_sizes(failing: Sequence[np.ndarray], groups: Sequence[np.ndarray]) -> np.ndarray:
    """For each set of filters (a bit mask) the number of rows that fail any of them, in all
    and within each of ``groups``."""
    unions = [np.zeros(0, np.int64)]
    for mask in range(1, 1 << len(failing)):
        rest = mask & (mask - 1)
        unions.append(union(unions[rest], failing[(mask ^ rest).bit_length() - 1]))
    return np.array([[len(u), *(len(g) - len(lacking(u, g)) for g in groups)] for u in unions], np.int64)


def part_unions(rows: DataFrame, filters: Sequence[str], groups: Sequence[str]) -> DataFrame:
    """(part, total, unions) for each part of ``rows``: its number of rows, and for each measure (all
    rows, then each group) the sizes of the unions of all sets of filters."""
    width = 1 + len(groups)

    @frees_memory
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, int] = {}
        sizes: dict[str, np.ndarray] = {}

        def flush() -> pa.RecordBatch:
            flat = pa.array([s.T.ravel() for s in sizes.values()], pa.list_(pa.int64()))
            out = pa.RecordBatch.from_arrays([pa.array(totals, pa.string()), pa.array(totals.values(), pa.int64()), flat], ["part", "total", "sizes"])
            totals.clear()
            sizes.clear()
            return out

        for batch in batches:
            parts = batch["part"].dictionary_encode()
            which = parts.indices.to_numpy()
            columns = {c: batch[c].to_numpy(zero_copy_only=False) for c in (*filters, *groups)}
            for i, part in enumerate(parts.dictionary.to_pylist()):
                own = which == i
                postings = {c: np.flatnonzero(own & marked) for c, marked in columns.items()}
                totals[part] = totals.get(part, 0) + int(own.sum())
                sizes[part] = sizes.get(part, 0) + union_sizes([postings[c] for c in filters], [postings[c] for c in groups])
            if len(sizes) > HELD_PARTS:
                yield flush()
        if sizes:
            yield flush()

    ranges = rows.repartitionByRange("doc_id").sortWithinPartitions("part", "doc_id")
    found = ranges.select("part", *filters, *groups).mapInArrow(merge, "part string, total bigint, sizes array<bigint>")
    every = 1 << len(filters)
    summed = found.groupBy("part").agg(F.sum("total").alias("total"), *[F.sum(F.col("sizes")[i]).alias(f"s{i}") for i in range(width * every)])
    return summed.select("part", "total", F.array(*[F.array(*[f"s{m * every + i}" for i in range(every)]) for m in range(width)]).alias("unions"))


def audit_filters(rows: DataFrame, filters: Sequence[str], groups: Sequence[str] = ()) -> DataFrame:
    """What each filter does at each step of every order, for each part of ``rows``.

    ``rows`` has doc_id, part (a string, not null), a boolean column for each filter (true: the row
    fails) and one for each of ``groups``; none of them may be null. The result has one row for
    each part, filter_order (the names of the filters in order) and step (from 1), with

    - kept, removed: rows left after this step, and rows that it takes out;
    - redundant: rows that fail its filter, but were removed earlier;
    - unique_fails: rows that fail its filter only;
    - a column <group>_lost for each group: its rows among the removed;
    - shapley: what its filter removes, summed over all orders.

    Rows that repeat a doc_id count each. Without rows the result is empty. All orders of more than
    seven filters are too many to list."""
    every = (1 << len(filters)) - 1
    orders = [(order, step) for order in permutations(range(len(filters))) for step in range(len(filters))]
    before = lambda order, step: sum(1 << f for f in order[:step])
    steps = ", ".join(f"struct('{''.join(filters[f] for f in order)}' as filter_order, {step + 1} as step, "
                      f"{order[step]} as own, {before(order, step)} as earlier)" for order, step in orders)
    size = lambda mask, measure=0: F.col("unions")[measure][mask]
    # A filter follows a given set of s others in s! (n - 1 - s)! orders.
    weight = lambda mask: factorial(mask.bit_count()) * factorial(len(filters) - 1 - mask.bit_count())
    shapley = [sum((weight(m) * (size(m | 1 << f) - size(m)) for m in range(every + 1) if not m >> f & 1), F.lit(0)) for f in range(len(filters))]
    unique = [size(every) - size(every ^ 1 << f) for f in range(len(filters))]
    sizes = checkpoint(part_unions(rows, filters, groups).withColumns({"shapley": F.array(*shapley), "unique_fails": F.array(*unique)}))
    own, earlier = F.col("at.own"), F.col("at.earlier")
    after = earlier.bitwiseOR(F.call_function("shiftleft", F.lit(1), own))
    removed = lambda measure: size(after, measure) - size(earlier, measure)
    alone = size(F.call_function("shiftleft", F.lit(1), own))
    return sizes.withColumn("at", F.explode(F.expr(f"array({steps})"))).select(
        "part", "at.filter_order", "at.step", (F.col("total") - size(after)).alias("kept"), removed(0).alias("removed"),
        (alone - removed(0)).alias("redundant"), F.col("unique_fails")[own].alias("unique_fails"),
        *[removed(i).alias(f"{g}_lost") for i, g in enumerate(groups, 1)], F.col("shapley")[own].alias("shapley"))


def quality_filters(text: Column) -> dict[str, Column]:
    """Whether ``text`` fails each filter that looks at one text: too few words (A), too few
    distinct words (B), too many capitals (C), symbols of markup (D)."""
    words = F.array_remove(F.split(text, SPACES), "")
    return {"A": F.size(words) < MIN_WORDS,
            "B": 100 * F.size(F.array_distinct(words)) < MIN_DISTINCT_PERCENT * F.size(words),
            "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > MAX_CAPITAL_PERCENT * F.length(text),
            "D": text.rlike(SYMBOLS)}


def failed_filters(docs: DataFrame, part: str = "source") -> DataFrame:
    """One row for each row of ``docs`` (doc_id, text and ``part``): doc_id, part, and whether it fails each
    filter of ``quality_filters``, and E: a smaller doc_id has the same text.

    A null text counts as empty, and a null part as the empty string. Rows that share a doc_id are
    not copies of each other, and a row without one is nobody's copy. Other columns are ignored."""
    text = F.coalesce("text", F.lit(""))
    found = docs.select("doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), text.alias("text"))
    marked = checkpoint(found.select("doc_id", "part", *[c.alias(n) for n, c in quality_filters(F.col("text")).items()],
                                     F.unhex(F.sha2("text", 256)).alias("text_id")))
    texts = checkpoint(marked.groupBy("text_id").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("copies")))
    joined = join_groups(marked, texts, "text_id", "copies", marked.count())
    return joined.select("doc_id", "part", *"ABCD", F.coalesce(F.col("doc_id") > F.col("first"), F.lit(False)).alias("E"))
