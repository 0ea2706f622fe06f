"""Context-tree weighting over bytes.

Each byte is eight binary decisions. For every decision, each context of preceding bytes
has a Krichevsky-Trofimov estimate, and the weighting mixes the estimates of all depths by
how well they explain the training texts. After training the mixtures are constant.

A pattern is a byte after its ``DEPTH`` preceding bytes, as an integer with the last byte lowest.
A node is a decision in a context: the context, with the nearest byte lowest, and below it
eight bits for the decision. The part of the tree below contexts of ``TOP`` bytes is weighted
in separate pieces, so no process holds all of it."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Bytes of context.
DEPTH = 5
# Contexts up to this length are weighted in one place: 65,536 of the longest at most.
TOP = 2
SMALL = 1 << 16


def log_gamma(x: np.ndarray) -> np.ndarray:
    """The logarithm of the gamma function for x > 0, by Stirling's series."""
    shift = sum(np.log(x + i) for i in range(6))
    y = x + 6
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) - shift


HALVES, WHOLES = log_gamma(np.arange(SMALL) + 0.5), log_gamma(np.arange(SMALL) + 1.0)


def evidence(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that the Krichevsky-Trofimov estimator gives to the sequence."""
    total = zeros + ones
    big = total >= SMALL
    found = HALVES[np.where(big, 0, zeros)] + HALVES[np.where(big, 0, ones)] - WHOLES[np.where(big, 0, total)]
    found[big] = log_gamma(zeros[big] + 0.5) + log_gamma(ones[big] + 0.5) - log_gamma(total[big] + 1.0)
    return found - np.log(np.pi)


@dataclass
class Nodes:
    """Nodes of one depth: how often each decision came out 0 and 1, and the summed log
    probabilities of the contexts one byte longer (None at the longest)."""

    node: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    longer: np.ndarray | None


def decisions(patterns: np.ndarray, times: np.ndarray) -> tuple[Nodes, np.ndarray, np.ndarray]:
    """(nodes of the longest contexts, the eight nodes of each pattern, how they come out)."""
    byte, level = patterns[:, None] & 255, np.arange(8)
    bits = byte >> (7 - level) & 1
    node, at = np.unique(patterns[:, None] >> 8 << 8 | (1 << level) - 1 + (byte >> (8 - level)), return_inverse=True)
    at = at.reshape(-1, 8)
    zeros, ones = (np.bincount(at.ravel(), (times[:, None] * (bits == bit)).ravel(), len(node)).astype(np.int64) for bit in (0, 1))
    return Nodes(node, zeros, ones, None), at, bits


def weigh(nodes: Nodes, depth: int, last: int) -> tuple[list[tuple[np.ndarray, ...]], Nodes]:
    """Weight the contexts from ``depth`` bytes down to ``last``: for each depth (which shorter node
    each belongs to, weight of its own estimate, that estimate), and the nodes above them."""
    levels = []
    for size in range(depth, last - 1, -1):
        own = evidence(nodes.zeros, nodes.ones)
        weighted = own if nodes.longer is None else np.logaddexp(own, nodes.longer) - np.log(2)
        stop = np.ones_like(own) if nodes.longer is None else np.exp(own - np.log(2) - weighted)
        node, up = np.unique(nodes.node & (1 << 8 * size) - 1, return_inverse=True)
        levels.append((up, stop, (nodes.ones + 0.5) / (nodes.zeros + nodes.ones + 1)))
        zeros, ones = (np.bincount(up, x, len(node)).astype(np.int64) for x in (nodes.zeros, nodes.ones))
        nodes = Nodes(node, zeros, ones, np.bincount(up, weighted, len(node)))
    return levels, nodes


def mix(levels: list[tuple[np.ndarray, ...]], one: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Carry the mixture from the nodes above ``levels`` to the longest contexts in them:
    (probability of a 1 so far, weight left for longer contexts)."""
    for up, stop, own in reversed(levels):
        one, left = one[up] + left[up] * stop * own, left[up] * (1 - stop)
    return one, left


def fit_top(nodes: Nodes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(nodes, probability of a 1 so far, weight left) of the contexts of ``TOP`` bytes."""
    order = np.argsort(nodes.node)
    nodes = Nodes(*(x[order] for x in (nodes.node, nodes.zeros, nodes.ones, nodes.longer)))
    levels, _ = weigh(nodes, TOP, 0)
    return nodes.node, *mix(levels, np.zeros(1), np.ones(1))


def pattern_log10(patterns: np.ndarray, times: np.ndarray, top: tuple[np.ndarray, np.ndarray, np.ndarray]) -> np.ndarray:
    """log10 probability of the last byte of each pattern. ``patterns`` must hold all patterns that
    end in the same ``TOP`` + 1 bytes of context; ones that training lacks have ``times`` 0."""
    nodes, at, bits = decisions(patterns, times)
    levels, above = weigh(nodes, DEPTH, TOP + 1)
    known = np.searchsorted(top[0], above.node)
    one, _ = mix(levels, top[1][known], top[2][known])
    return np.log10(np.where(bits == 1, one[at], 1 - one[at])).sum(axis=1)


def byte_patterns(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(the patterns of all bytes and of each text's end, how many each text has). Zero bytes before a
    text are its first contexts, and the one after it is its end."""
    pad = bytes(DEPTH)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    stream = np.frombuffer(pad + pad.join(texts) + pad, np.uint8)
    keys = np.zeros(len(stream) - DEPTH, np.int64)
    for back in range(DEPTH, -1, -1):
        keys = keys << 8 | stream[DEPTH - back:len(stream) - back]
    first = np.cumsum(sizes + DEPTH - 1) - (sizes + DEPTH - 1)
    return keys[np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())], sizes
