"""Hashes of all substrings of a length, and anchors that equal passages share."""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15                       # odd, so powers can be undone modulo 2**64
UNDO = pow(BASE, -1, 1 << 64)
PLACE_BITS = 28                                 # places in one buffer; the rest orders hashes


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


class RollingHash:
    """Polynomial hashes of any stretch of a sequence, from running sums."""

    def __init__(self, values: np.ndarray):
        n = len(values)
        powers = np.full(n + 1, BASE, np.uint64)
        undo = np.full(n + 1, UNDO, np.uint64)
        powers[0] = undo[0] = 1
        np.multiply.accumulate(powers, out=powers)
        self.undo = np.multiply.accumulate(undo)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum((values.astype(np.uint64) + np.uint64(1)) * powers[:n], out=self.sums[1:])

    def all(self, length: int) -> np.ndarray:
        """Hashes of the stretches of ``length`` at every place."""
        last = len(self.sums) - length
        return mixed((self.sums[length:] - self.sums[:last]) * self.undo[:last])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.undo[starts])


def lowest_places(hashes: np.ndarray, width: int) -> np.ndarray:
    """Place of the lowest hash among each ``width`` neighbours (ties: the first).

    The buffer may hold up to 2**28 hashes; their upper 36 bits are compared.
    """
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    places = np.uint64((1 << PLACE_BITS) - 1)
    keys = np.full(-(-len(hashes) // width) * width, (1 << 64) - 1, np.uint64)
    keys[:len(hashes)] = (hashes & ~places) | np.arange(len(hashes), dtype=np.uint64)
    rows = keys.reshape(-1, width)
    # A window spans two rows at most: the end of one and the start of the next.
    upto = np.minimum.accumulate(rows, axis=1).ravel()
    onward = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return (np.minimum(onward[:n], upto[width - 1:width - 1 + n]) & places).astype(np.int64)


def within(starts: np.ndarray, ends: np.ndarray, length: int, n: int) -> np.ndarray:
    """Mask over n - length + 1 places: the stretch there lies inside one of the texts."""
    inside = np.zeros(max(0, n - length + 1) + 1, np.int64)
    long = ends - starts >= length
    np.add.at(inside, starts[long], 1)
    np.add.at(inside, ends[long] - length + 1, -1)
    return np.cumsum(inside[:-1]) > 0
