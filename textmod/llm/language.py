"""Language identification word by word, for texts that may switch languages."""

from __future__ import annotations

import pickle
import re
from collections.abc import Iterator
from sys import intern

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textmod.llm.common import frees_memory, text_slices
from textmod.llm.crf import LanguageField, marginals

# Labelled texts from which the model learns, for each language. All others are scored
# only.
TRAINING_ROWS = 400
# Words of one chain. Longer texts are labelled in consecutive chains.
PASSAGE_WORDS = 64
UNKNOWN = "und"
# Words whose weights a worker remembers, about 150 bytes each. Common words come first.
CACHE_WORDS = 200_000
NOT_LETTERS = r"\PL+"


def fit_model(docs: DataFrame, rows: int) -> LanguageField:
    """Learn from about ``rows`` random texts of each language. The bounded sample meets in one
    task; only the finished model reaches the driver."""
    labelled = docs.where("lang is not null and text is not null").select("lang", "text", F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_000)).alias("draw"))
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageField.fit([])
    limits = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, int(min(1, rows / n) * 1_000_000))])

    @frees_memory
    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Equal words share one string, which takes a fraction of the memory.
        texts = sorted((r["lang"], list(map(intern, re.findall(r"[^\W\d_]+", r["text"].lower())))) for batch in batches for r in batch.to_pylist())
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(LanguageField.fit(texts))], pa.binary())], ["model"])

    drawn = labelled.where(F.col("draw") <= limits[F.col("lang")]).select("lang", "text").limit(2 * rows * len(sizes)).repartition(1)
    model = drawn.mapInArrow(fit, "model binary").first()
    return pickle.loads(model["model"]) if model else LanguageField.fit([])


class WordLabeller:
    """Applies a model to Arrow text columns; words are runs of letters in lower case."""

    def __init__(self, model: LanguageField):
        self.model = model
        self.cache: dict[str, bytes] = {}

    def _emissions(self, words: list[str]) -> np.ndarray:
        found = []
        for word in words:
            own = self.cache.get(word)
            if own is None:
                own = self.model.emission(word).tobytes()
                if len(self.cache) < CACHE_WORDS:
                    self.cache[word] = own
            found.append(own)
        return np.frombuffer(b"".join(found), np.float32).reshape(len(words), -1)

    def label(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(probability of each language for all words in order, where each text starts in
        them, with the end as one more entry)."""
        plain = pc.utf8_lower(pc.replace_substring_regex(pc.fill_null(texts.cast(pa.large_string()), ""), NOT_LETTERS, " "))
        lists = pc.split_pattern(pc.utf8_trim_whitespace(plain), " ")
        coded = lists.flatten().dictionary_encode()
        which, starts = coded.indices.to_numpy(), lists.offsets.to_numpy() - lists.offsets[0].as_py()
        blank = pc.equal(coded.dictionary, "").to_numpy(zero_copy_only=False)[which]
        starts, which = starts - np.concatenate([[0], np.cumsum(blank)])[starts], which[~blank]
        sizes = np.diff(starts)
        passages = -(-sizes // PASSAGE_WORDS)
        first = np.repeat(starts[:-1] - (np.cumsum(passages) - passages) * PASSAGE_WORDS, passages) + np.arange(passages.sum()) * PASSAGE_WORDS
        lengths = np.minimum(np.repeat(starts[1:], passages) - first, PASSAGE_WORDS)
        emissions = self._emissions(coded.dictionary.to_pylist())
        places = first[:, None] + np.arange(PASSAGE_WORDS)
        found, _ = marginals(emissions[which[np.minimum(places, len(which) - 1)]], self.model.transitions, lengths) if len(which) else (np.zeros((0, 1, len(self.model.languages))), None)
        return found[np.arange(PASSAGE_WORDS) < lengths[:, None]] if len(which) else found[:, 0], starts


def identify_languages(docs: DataFrame, training: Column, rows: int = TRAINING_ROWS, words: bool = False, certainty: bool = False) -> DataFrame:
    """One row for each row of ``docs`` (doc_id, text, lang): doc_id, lang_pred and score.

    A conditional random field learns from up to about ``rows`` random texts of each language among
    those where ``training`` holds and lang is not null. It gives each word of a text, a run of
    letters, a probability of each language. lang_pred is the language with the largest mean over
    the whole text and score that mean. Texts without a letter, null ones too, and all texts
    when there is nothing to learn from, are ``und`` with score 0. ``words`` adds word_langs, the
    most likely language of each word in order. ``certainty`` adds a column of that name: the mean over
    the words of each one's largest probability, which is high for clear texts in several languages too. Other columns of ``docs`` are ignored."""
    model = fit_model(docs.where(training), rows)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @frees_memory
    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labeller = WordLabeller(shared.value)
        languages = np.array([*shared.value.languages, UNKNOWN], object)
        for batch in (part for whole in batches for part in text_slices(whole, "text")):
            if len(languages) > 1:
                found, starts = labeller.label(batch["text"])
            else:
                found, starts = np.zeros((0, 1)), np.zeros(batch.num_rows + 1, np.int64)
            total = np.concatenate([np.zeros((1, found.shape[1])), np.cumsum(found, axis=0, dtype=np.float64)])
            share = (total[starts[1:]] - total[starts[:-1]]) / np.maximum(np.diff(starts), 1)[:, None]
            best = np.where(np.diff(starts) > 0, share.argmax(axis=1), len(languages) - 1)
            columns = [batch["doc_id"], pa.array(languages[best], pa.string()), pa.array(np.clip(share.max(axis=1), 0, 1))]
            if words:
                columns.append(pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(languages[found.argmax(axis=1)], pa.string())))
            if certainty:
                clear = np.concatenate([[0], np.cumsum(found.max(axis=1), dtype=np.float64)])
                columns.append(pa.array((clear[starts[1:]] - clear[starts[:-1]]) / np.maximum(np.diff(starts), 1)))
            yield pa.RecordBatch.from_arrays(columns, names)

    names = ["doc_id", "lang_pred", "score", *["word_langs"] * words, *["certainty"] * certainty]
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(identify, f"doc_id {kind}, lang_pred string, score double" + ", word_langs array<string>" * words + ", certainty double" * certainty)
