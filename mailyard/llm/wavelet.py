"""A wavelet matrix: how often classes occur up to a place, and where a count is reached."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


class _Bits:
    """Bits packed in 64-bit words, with the number of ones before each word."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.concatenate([packed, np.zeros(16 - len(packed) % 8, np.uint8)]).view("<u8")
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])

    def ones(self, at: np.ndarray) -> np.ndarray:
        """How many of the first ``at`` bits are set, for each of the places given."""
        word = at >> 6
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & below)


class WaveletMatrix:
    """Ranks over an array of classes below ``2**bits``; every query takes and gives whole arrays."""

    def __init__(self, classes: np.ndarray, bits: int):
        self.size, self.levels = len(classes), []
        for level in reversed(range(bits)):
            high = (classes >> level & 1).astype(bool)
            self.levels.append((level, _Bits(high), len(high) - int(np.count_nonzero(high))))
            classes = np.concatenate([classes[~high], classes[high]])

    def rank(self, wanted: int, at: np.ndarray) -> np.ndarray:
        """How often class ``wanted`` stands among the first ``at`` places."""
        start, end = np.zeros(1, np.int64), np.asarray(at, np.int64)
        for level, bits, zeros in self.levels:
            if wanted >> level & 1:
                start, end = zeros + bits.ones(start), zeros + bits.ones(end)
            else:
                start, end = start - bits.ones(start), end - bits.ones(end)
        return end - start

    def count(self, wanted: Sequence[int], at: np.ndarray) -> np.ndarray:
        """How often any of the classes stands among the first ``at`` places."""
        return sum(self.rank(c, at) for c in wanted)

    def find(self, wanted: Sequence[int], number: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Where the occurrence with each ``number``, from 0 after ``low``, stands; ``high`` if there are fewer before it."""
        target = self.count(wanted, low) + number
        low, high = np.array(low, np.int64), np.array(high, np.int64)
        while (low < high).any():
            middle = (low + high) // 2
            past = self.count(wanted, np.minimum(middle + 1, self.size)) > target
            high = np.where(past, middle, high)
            low = np.where(past | (low >= high), low, middle + 1)
        return low
