"""A linear-chain conditional random field that labels words with languages."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np

# Word features are hashed to this many weights for each language.
FEATURES = 1 << 18
# Words of the lexicon occur at least this often in the training texts.
LEXICON_COUNT = 3
# Training chains join runs of words from texts in different languages.
CHAIN_WORDS, MAX_RUN, CHAINS_PER_STEP = 48, 24, 128
RATE = 0.5


def word_features(word: str, lexicon: set[str]) -> list[int]:
    """Weight numbers of a word: its affixes and n-grams of up to three characters, and
    itself if the lexicon has it."""
    edged = f"^{word}$"
    names = {edged[i:i + n] for n in (2, 3, 4) for i in range(len(edged) - n + 1)} | {word[-1:], word[:1] + "^"}
    if word in lexicon:
        names.add("=" + word)
    return [crc32(n.encode()) % FEATURES for n in names]


def marginals(emissions: np.ndarray, transitions: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over many chains at once.

    ``emissions`` (chain, place, label) and ``transitions`` (from, to) are log weights. Returns the
    probability of each label at each place, zero beyond a chain's length, and the
    expected number of each transition."""
    chains, places, labels = emissions.shape
    weight = np.exp(emissions - emissions.max(axis=2, keepdims=True))
    live = np.arange(places) < lengths[:, None]
    move = np.exp(transitions)
    forward, backward = np.empty_like(weight), np.ones_like(weight)
    state = np.ones((chains, labels), weight.dtype)
    for t in range(places):
        state = weight[:, t] * (state @ move if t else state)
        state /= state.sum(axis=1, keepdims=True)
        forward[:, t] = state
    pairs = np.zeros((labels, labels))
    for t in range(places - 2, -1, -1):
        ahead = weight[:, t + 1] * backward[:, t + 1]
        ahead = np.where(live[:, t + 1, None], ahead / ahead.sum(axis=1, keepdims=True), 0)
        both = forward[:, t, :, None] * move * ahead[:, None, :]
        pairs += (both / np.maximum(both.sum(axis=(1, 2), keepdims=True), 1e-30)).sum(axis=0)
        backward[:, t] = np.where(live[:, t + 1, None], ahead @ move.T, 1)
    found = forward * backward
    return found / found.sum(axis=2, keepdims=True) * live[:, :, None], pairs


@dataclass
class LanguageField:
    """Languages in ascending order, feature weights for each, and transition weights."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray
    lexicon: set[str] = field(default_factory=set)

    @classmethod
    def fit(cls, texts: list[tuple[str, list[str]]], steps: int = 300, seed: int = 7) -> LanguageField:
        """Learn from (language, words of a text) by stochastic gradients with per-weight
        rates. Each chain strings together runs of words from random texts, with all languages
        equally often, so that transitions see both staying and switching."""
        languages = sorted({lang for lang, words in texts if words})
        counts = Counter(w for _, words in texts for w in words)
        model = cls(languages, np.zeros((FEATURES, len(languages)), np.float32), np.zeros((len(languages),) * 2, np.float32),
                    {w for w, n in counts.items() if n >= LEXICON_COUNT})
        by_language = [[words for lang, words in texts if lang == own and words] for own in languages]
        known: dict[str, np.ndarray] = {}
        random = np.random.default_rng(seed)
        seen, moved = np.full(model.weights.shape, 1e-6, np.float32), np.full(model.transitions.shape, 1e-6)
        for _ in range(steps if len(languages) > 1 else 0):
            words, labels = [], np.empty((CHAINS_PER_STEP, CHAIN_WORDS), np.int64)
            for chain in labels:
                at = 0
                while at < CHAIN_WORDS:
                    label = random.integers(len(languages))
                    text = by_language[label][random.integers(len(by_language[label]))]
                    start = random.integers(len(text))
                    run = text[start:start + min(random.integers(1, MAX_RUN + 1), CHAIN_WORDS - at)]
                    words += run
                    chain[at:at + len(run)] = label
                    at += len(run)
            rows = [known.setdefault(w, np.array(word_features(w, model.lexicon))) if w not in known else known[w] for w in words]
            which, at = np.concatenate(rows), np.repeat(np.arange(len(rows)), [len(r) for r in rows])
            emissions = np.stack([np.bincount(at, w, len(rows)) for w in model.weights[which].T], axis=1)
            found, pairs = marginals(emissions.reshape(*labels.shape, -1), model.transitions, np.full(len(labels), CHAIN_WORDS))
            wrong = found.reshape(len(rows), -1)
            wrong[np.arange(len(rows)), labels.ravel()] -= 1
            used, place = np.unique(which, return_inverse=True)
            slope = np.stack([np.bincount(place, w[at], len(used)) for w in wrong.T], axis=1)
            seen[used] += slope**2
            model.weights[used] -= RATE * slope / np.sqrt(seen[used])
            np.add.at(pairs, (labels[:, :-1].ravel(), labels[:, 1:].ravel()), -1)
            moved += pairs**2
            model.transitions -= (RATE * pairs / np.sqrt(moved)).astype(np.float32)
        return model

    def emission(self, word: str) -> np.ndarray:
        """Log weight of each language for one word."""
        return self.weights[word_features(word, self.lexicon)].sum(axis=0)
