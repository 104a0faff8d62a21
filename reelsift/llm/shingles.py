"""Hashed word shingles of whole texts, computed over the bytes of a text at once."""

from __future__ import annotations

import numpy as np

_BLANK = np.zeros(256, bool)
_BLANK[[32, *range(9, 14)]] = True
_CODES = np.random.default_rng(7).integers(1, 2**63, 256).astype(np.uint64)
_CODES[65:91] = _CODES[97:123]  # A-Z count as a-z
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n + 1, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the differences of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Shingles:
    """Distinct shingles of ``size`` words; a text of fewer words is one shingle, an empty has none."""

    def __init__(self, size: int):
        self.size = size
        self.up, self.down = _powers(_BASE, 1 << 16), _powers(_INVERSE, 1 << 16)

    def words(self, text: str | None) -> np.ndarray:
        data = np.frombuffer((text or "").encode(), np.uint8)
        if len(data) >= len(self.up):
            self.up, self.down = _powers(_BASE, 2 * len(data)), _powers(_INVERSE, 2 * len(data))
        inside = np.concatenate([[False], ~_BLANK[data], [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_CODES[data] * self.up[:len(data)], out=sums[1:])
        return mixed((sums[ends] - sums[starts]) * self.down[starts])

    def of(self, text: str | None) -> np.ndarray:
        """Sorted 64-bit codes."""
        words = self.words(text)
        size = min(self.size, len(words))
        if not size:
            return words
        codes = np.full(len(words) - size + 1, size, np.uint64)
        for k in range(size):
            codes = codes * np.uint64(_BASE) + words[k:k + len(codes)]
        return np.unique(mixed(codes))
