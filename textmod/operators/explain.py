"""Word-removal explanations of scores, for every comment of a table.

For each comment the distinct words are perturbed: sample 0 keeps every word,
each other sample removes a random non-empty proper subset whose size is
uniform, drawn from a generator seeded with the comment's key, so results do
not depend on partitioning. A weighted ridge regression (exponential kernel on
the cosine distance of the word mask from the full text) then gives signed word
weights, and the ``top`` largest by magnitude are refitted and reported.

A comment stays one row: Spark splits and cleans its words, and an Arrow batch
function makes the masks, scores them under the bundle and fits the regression.
Altered texts are never stored, and nothing is shuffled."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textmod.functions import lexicons as lx
from textmod.operators.features import TERM_PATTERN
from textmod.operators.linear import WEIGHT_PREFIX, LinearBundle

WORD_PATTERN = r"[\p{L}\p{N}_]+"
SAMPLES = 100
TOP = 10
KERNEL_WIDTH = 25.0
RIDGE_ALPHA = 1.0
# Kept words scored at a time, which bounds memory for very long comments.
BLOCK_WORDS = 2_000_000


def word_masks(key: object, words: int, samples: int) -> np.ndarray:
    """(samples, words) booleans: which words each sample keeps."""
    kept = np.ones((samples, words), bool)
    if words > 1:
        draw = np.random.default_rng([lx.SEED, zlib.crc32(str(key).encode())])
        removed = draw.integers(1, words, samples - 1)
        ranks = draw.random((samples - 1, words)).argsort(axis=1).argsort(axis=1)
        kept[1:] = ranks >= removed[:, None]
    return kept


class MaskedScorer:
    """A linear bundle held in memory (its vocabulary is capped) that scores a text under many word masks."""

    def __init__(self, bundle: LinearBundle):
        table = bundle.vocabulary.select("term", "idf").join(bundle.weights, "term", "left").fillna(0.0).toPandas()
        self.column = {term: i for i, term in enumerate(table["term"])}
        self.idf = table["idf"].to_numpy(float)
        self.weights = table[[WEIGHT_PREFIX + label for label in lx.LABELS]].to_numpy(float)
        self.intercepts = np.array([bundle.intercepts[label] for label in lx.LABELS], float)

    def score(self, tokens: np.ndarray, cleaned: list[str], masks: np.ndarray) -> np.ndarray:
        """Mean of the six scores under each mask. ``tokens`` are indexes into the
        distinct words, whose cleaned forms are ``cleaned``; a text that cleaning empties scores 0."""
        runs = [re.findall(TERM_PATTERN, c) for c in cleaned]
        names = sorted({run for own in runs for run in own})
        number = {name: i for i, name in enumerate(names)}
        pieces = [(word, number[run]) for word in tokens for run in runs[word]]
        word, piece = np.array(pieces, np.int64).reshape(-1, 2).T
        single = np.array([self.column.get(name, -1) for name in names], np.int64)
        step = max(1, BLOCK_WORDS // max(1, len(pieces)))
        scores = np.concatenate([self._block(masks[i:i + step][:, word], piece, names, single) for i in range(0, len(masks), step)])
        return np.where(masks[:, [c != "" for c in cleaned]].any(axis=1), scores, 0.0)

    def _block(self, kept: np.ndarray, piece: np.ndarray, names: list[str], single: np.ndarray) -> np.ndarray:
        row, at = np.nonzero(kept)
        own = piece[at]
        together = row[1:] == row[:-1]
        pairs, which = np.unique((own[:-1] * len(names) + own[1:])[together], return_inverse=True)
        double = np.array([self.column.get(f"{names[p // len(names)]} {names[p % len(names)]}", -1) for p in pairs], np.int64)
        rows, terms = np.concatenate([row, row[1:][together]]), np.concatenate([single[own], double[which]])
        cells, times = np.unique((rows * len(self.idf) + terms)[terms >= 0], return_counts=True)
        rows, terms = np.divmod(cells, max(1, len(self.idf)))
        value = (1 + np.log(times)) * self.idf[terms]
        norm = np.sqrt(np.bincount(rows, value ** 2, len(kept)))
        sums = np.stack([np.bincount(rows, value * w, len(kept)) for w in self.weights[terms].T], axis=1)
        margins = sums / np.where(norm > 0, norm, 1.0)[:, None] + self.intercepts
        return (1 / (1 + np.exp(-margins))).mean(axis=1)


def _ridge(x: np.ndarray, y: np.ndarray, w: np.ndarray, alpha: float) -> np.ndarray:
    """Weighted ridge coefficients with an unpenalised intercept."""
    sw = w / w.sum()
    xc = x - sw @ x
    yc = y - sw @ y
    r = np.sqrt(w)[:, None]
    xs, ys = xc * r, yc * r[:, 0]
    n, d = xs.shape
    if d <= n:
        return np.linalg.solve(xs.T @ xs + alpha * np.eye(d), xs.T @ ys)
    return xs.T @ np.linalg.solve(xs @ xs.T + alpha * np.eye(n), ys)


def strongest_words(kept: np.ndarray, scores: np.ndarray, top: int, width: float, alpha: float) -> list[tuple[int, float]]:
    """(word index, weight) of the ``top`` words that move the scores most, largest first."""
    x = kept.astype(float)
    distance = (1.0 - np.sqrt(x.mean(axis=1))) * 100.0
    near = np.sqrt(np.exp(-(distance ** 2) / width ** 2))
    chosen = np.argsort(-np.abs(_ridge(x, scores, near, alpha)), kind="stable")[:top]
    refit = _ridge(x[:, chosen], scores, near, alpha)
    return [(int(chosen[i]), float(refit[i])) for i in np.argsort(-np.abs(refit), kind="stable")]


def token_attributions(docs: DataFrame, bundle: LinearBundle, key: str = "comment_id", text: str = "comment_text",
                       samples: int = SAMPLES, top: int = TOP, kernel_width: float = KERNEL_WIDTH,
                       alpha: float = RIDGE_ALPHA) -> DataFrame:
    """(key, rank, word, weight): the ``top`` signed word weights per comment,
    explaining the mean of its six scores. Comments without a word have no rows."""
    tokens = F.regexp_extract_all(F.coalesce(F.col(text), F.lit("")), F.lit(WORD_PATTERN), 0)
    words = docs.select(F.col(key), tokens.alias("tokens")).where(F.size("tokens") > 0).withColumn("words", F.array_distinct("tokens"))
    # Words are cleaned one by one: cleaning never joins or splits text across a space.
    words = words.withColumn("cleaned", F.transform("words", bundle.clean))
    shared = docs.sparkSession.sparkContext.broadcast(MaskedScorer(bundle))

    def explain(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for ident, own, distinct, cleaned in batch.itertuples(index=False):
                number = {word: i for i, word in enumerate(distinct)}
                kept = word_masks(ident, len(distinct), samples)
                scores = shared.value.score(np.array([number[t] for t in own]), list(cleaned), kept)
                best = strongest_words(kept, scores, top, kernel_width, alpha)
                rows += [(ident, rank, distinct[i], weight) for rank, (i, weight) in enumerate(best, 1)]
            yield pd.DataFrame(rows, columns=[key, "rank", "word", "weight"])

    kind = docs.schema[key].dataType.simpleString()
    return words.mapInPandas(explain, f"{key} {kind}, rank int, word string, weight double")
