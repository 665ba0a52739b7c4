"""Hashes of all fixed-length windows of byte strings, and the triggers that stand for them."""

from __future__ import annotations

import numpy as np

#: An odd multiplier has an inverse modulo 2^64, so the hash of any window follows from two sums.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


#: Each byte's random-looking 64-bit value; the bytes themselves would leave low bits weak.
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


def powers(base: int, count: int) -> np.ndarray:
    """``base`` to the powers 0 to ``count`` - 1, modulo 2^64."""
    factors = np.full(count, base, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors)


class WindowHasher:
    """Hashes windows of one byte string of up to ``capacity`` bytes at a time."""

    def __init__(self, capacity: int):
        self.up, self.down = powers(BASE, capacity + 1), powers(INVERSE, capacity + 1)
        self.sums = np.zeros(1, np.uint64)

    def load(self, data: bytes) -> None:
        values = BYTE_VALUES[np.frombuffer(data, np.uint8)] * self.up[: len(data)]
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values)])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The hashes of the stretches from ``starts`` to ``ends``."""
        return mix((self.sums[ends] - self.sums[starts]) * self.down[starts])

    def rolling(self, length: int) -> np.ndarray:
        """The hash of every window of this length."""
        count = max(0, len(self.sums) - length)
        return mix((self.sums[length:] - self.sums[:count]) * self.down[:count])


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbours, by doubling."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def triggers(hasher: WindowHasher, window: int, length: int) -> np.ndarray:
    """For every window, the place of the least hash of ``length`` bytes inside it.

    Equal windows have their trigger at the same place; of equal hashes the first one counts.
    """
    ranks = hasher.rolling(length)
    places = np.arange(len(ranks), dtype=np.uint64)
    ranked = (ranks & np.uint64(0xFFFFFFFF00000000)) | places
    return (sliding_minimum(ranked, window - length + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
