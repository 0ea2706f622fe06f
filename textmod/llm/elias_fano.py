"""Elias-Fano coding of ascending integers with constant-time access.

Each value keeps its low bits as they are; the high parts become a bitmap with one set bit for
each value. That takes about 2 + log2(largest / count) bits a value."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# The position of every 256th set bit is kept, so that a lookup scans a few bytes only.
SAMPLE = 256


@dataclass
class EliasFano:
    """``count`` ascending values. ``low``, ``high`` and ``samples`` are plain bytes, so
    that they can be stored in any file."""

    count: int
    low_bits: int
    low: bytes
    high: bytes
    samples: bytes

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.int64)
        if values.size and (values[0] < 0 or np.any(np.diff(values) < 0)):
            raise ValueError("values must ascend from 0 or more")
        bits = max(0, int(values[-1] // values.size).bit_length() - 1) if values.size else 0
        low = np.packbits((values[:, None] >> np.arange(bits)) & 1 != 0, bitorder="little")
        ones = (values >> bits) + np.arange(values.size)
        high = np.zeros(int(ones[-1]) + 1 if values.size else 0, bool)
        high[ones] = True
        return cls(values.size, bits, low.tobytes(), np.packbits(high, bitorder="little").tobytes(),
                   ones[::SAMPLE].astype("<u4").tobytes())

    def _low(self, i: int) -> int:
        first, last = i * self.low_bits, (i + 1) * self.low_bits
        part = int.from_bytes(self.low[first // 8:(last + 7) // 8], "little")
        return part >> first % 8 & (1 << self.low_bits) - 1

    def select(self, i: int) -> int:
        """The value number ``i``, from 0."""
        if not 0 <= i < self.count:
            raise IndexError(i)
        at = int.from_bytes(self.samples[i // SAMPLE * 4:i // SAMPLE * 4 + 4], "little")
        byte, rest = at // 8, i % SAMPLE
        word = self.high[byte] >> at % 8 << at % 8
        while word.bit_count() <= rest:
            rest -= word.bit_count()
            byte += 1
            word = self.high[byte]
        for _ in range(rest):
            word &= word - 1
        position = byte * 8 + (word & -word).bit_length() - 1
        return position - i << self.low_bits | self._low(i)

    def values(self) -> np.ndarray:
        """All values at once."""
        high = np.flatnonzero(np.unpackbits(np.frombuffer(self.high, np.uint8), bitorder="little"))
        low = np.unpackbits(np.frombuffer(self.low, np.uint8), count=self.count * self.low_bits, bitorder="little")
        low = low.reshape(self.count, self.low_bits).astype(np.int64) @ (1 << np.arange(self.low_bits))
        return (high - np.arange(self.count) << self.low_bits) + low
