"""A wavelet matrix: how often each symbol occurs before any place of a sequence."""

from __future__ import annotations

import numpy as np


class BitRanks:
    """How many ones precede places of a bit sequence, from packed bits and a count per word."""

    def __init__(self, bits: np.ndarray):
        packed = np.zeros(8 * (len(bits) // 64 + 1), np.uint8)
        packed[:-(-len(bits) // 8)] = np.packbits(bits, bitorder="little")
        self.words = packed.view("<u8")
        self.before = np.zeros(len(self.words), np.int64)
        np.cumsum(np.bitwise_count(self.words[:-1]), out=self.before[1:])

    def __call__(self, places: np.ndarray) -> np.ndarray:
        word, bit = places >> 6, (places & 63).astype(np.uint64)
        low = self.words[word] & ((np.uint64(1) << bit) - np.uint64(1))
        return self.before[word] + np.bitwise_count(low)


class WaveletMatrix:
    """Ranks over symbols of ``bits`` bits, stored as one bit sequence per bit.

    Each level orders the symbols by the bits above it, zeros first, so a symbol's copies
    lie side by side after the last level.
    """

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels: list[tuple[int, BitRanks, int]] = []
        for bit in reversed(range(bits)):
            ones = (symbols >> bit & 1).astype(bool)
            self.levels.append((bit, BitRanks(ones), len(symbols) - int(np.count_nonzero(ones))))
            if bit:
                symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: int, places: np.ndarray) -> np.ndarray:
        """How often ``symbol`` occurs before each of ``places``."""
        first, last = np.zeros(1, np.int64), places
        for bit, ranks, zeros in self.levels:
            if symbol >> bit & 1:
                first, last = zeros + ranks(first), zeros + ranks(last)
            else:
                first, last = first - ranks(first), last - ranks(last)
        return last - first
