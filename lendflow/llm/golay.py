"""Fuzzy keys from the binary Golay code, for finding words that differ in a few bits.

The code's 4,096 codewords of 23 bits lie so that every 23-bit word is within three bits of
exactly one of them. A word's key is the number of that codeword. Words a few bits away have the
same key or one of a few others. As the code is linear, the differences between these keys and the
word's own depend only on the word's syndrome, so they are read from a small table.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

LENGTH = 23
PARITY_BITS = 11
#: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1 generates the code.
GENERATOR = 0b101011100011


def _remainder(word: int) -> int:
    """The word modulo the generator, as polynomials over two elements: its syndrome."""
    for shift in range(LENGTH - 1, PARITY_BITS - 1, -1):
        if word >> shift & 1:
            word ^= GENERATOR << (shift - PARITY_BITS)
    return word


def _tables() -> tuple[np.ndarray, np.ndarray]:
    """Syndromes of the 4,096 upper halves, and the error pattern of each syndrome."""
    upper = np.array([_remainder(m << PARITY_BITS) for m in range(1 << 12)], np.uint32)
    errors = np.zeros(1 << PARITY_BITS, np.uint32)
    for weight in range(4):
        for bits in combinations(range(LENGTH), weight):
            pattern = sum(1 << bit for bit in bits)
            errors[_remainder(pattern)] = pattern
    return upper, errors


UPPER_SYNDROMES, ERRORS = _tables()


def _syndromes(words: np.ndarray) -> np.ndarray:
    return UPPER_SYNDROMES[words >> PARITY_BITS] ^ (words & ((1 << PARITY_BITS) - 1))


def nearest_codeword(words: np.ndarray) -> np.ndarray:
    """The number (0..4095) of the one codeword within three bits of each 23-bit word."""
    return (words ^ ERRORS[_syndromes(words)]) >> PARITY_BITS


class KeySteps:
    """What turns a word's key into the other keys within ``bits`` flips of its lowest ``width`` bits."""

    def __init__(self, width: int, bits: int):
        flips = np.array(
            [sum(1 << b for b in c) for n in range(1, bits + 1) for c in combinations(range(width), n)],
            np.uint32,
        )
        own = np.arange(1 << PARITY_BITS, dtype=np.uint32)[:, None]
        reached = flips ^ ERRORS[own] ^ ERRORS[own ^ _syndromes(flips)]
        steps = [np.setdiff1d(row, 0) for row in reached >> PARITY_BITS]
        self.table = np.zeros((len(steps), max(map(len, steps))), np.int64)
        for row, values in zip(self.table, steps, strict=True):
            row[: len(values)] = values

    def __call__(self, words: np.ndarray) -> np.ndarray:
        """One row per word: each number to XOR its key with, once, then zeros."""
        return self.table[_syndromes(words)]
