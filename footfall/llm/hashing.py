"""Hashes of many words, lines or windows of a batch of texts at once, with numpy.

All texts lie in one byte array. A polynomial hash over its prefixes gives
the hash of any range of bytes in constant time, modulo 2**64.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_rng = np.random.default_rng(20240229)
BYTE_VALUE = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BASE = 0x9E3779B97F4A7C15

WHITE = np.zeros(256, bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True

FOLD = np.arange(256, dtype=np.uint8)  # A-Z to a-z
FOLD[65:91] += 32


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(base: int, size: int) -> np.ndarray:
    """``base`` to the powers 0 to ``size - 1`` modulo 2**64."""
    return _powers(base, 1 << max(16, int(size - 1).bit_length()))[:size]


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of ``x`` over all 64; different inputs stay different."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class RangeHash:
    """Hashes of ranges of ``data``."""

    def __init__(self, data: np.ndarray, base: int = BASE):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_VALUE[data] * powers(base, len(data) + 1)[:-1], out=self.sums[1:])
        self.inverse = powers(pow(base, -1, 2**64), len(data) + 1)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts])


def runs(inside: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of true values; none crosses one of ``bounds``."""
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    cuts = bounds[(bounds > 0) & (bounds < len(inside))]
    starts[cuts] = inside[cuts]
    ends[cuts - 1] = inside[cuts - 1]
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1


def words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words (runs of anything but ASCII white space), and the first word of each text, with the end."""
    starts, ends = runs(~WHITE[data], bounds)
    return starts, ends, np.searchsorted(starts, bounds)


def windows(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of ``size`` consecutive items that lie in one text, each one's text, and its first item.

    ``first``: the first item of each text, with the end. Texts with fewer
    items have no window.
    """
    n = max(len(hashes) - size + 1, 0)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * np.uint64(BASE) + hashes[k:k + n]
    whole = np.flatnonzero(text[:n] == text[size - 1:])
    return mix(total[whole]), text[whole], whole


def by_text(hashes: np.ndarray, text: np.ndarray, n_texts: int) -> tuple[np.ndarray, np.ndarray]:
    """The order of items by text, hash and position, and where an item repeats the one before it in this order."""
    order = np.argsort(hashes, kind="stable")
    short = text.astype(np.uint16 if n_texts < 65536 else np.uint32)
    order = order[np.argsort(short[order], kind="stable")]
    again = np.zeros(len(order), bool)
    again[1:] = (hashes[order[1:]] == hashes[order[:-1]]) & (text[order[1:]] == text[order[:-1]])
    return order, again
