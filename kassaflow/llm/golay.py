"""Neighbourhoods in the perfect binary Golay code of length 23, in numpy.

Every 23-bit word lies within distance 3 of exactly one codeword. Words at distance 3 have five more codewords at
distance 4, all others none. Two words that differ in at most one place therefore always share a codeword in this way:
the nearest one of the first is among the (at most six) codewords within distance 4 of the second.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

LENGTH, CHECKS = 23, 11
GENERATOR = 0b110001110101  # x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
MOST = 6


def syndrome(words: np.ndarray) -> np.ndarray:
    """Remainder of each word modulo the generator polynomial; 0 for codewords."""
    left = words.astype(np.uint32)
    for bit in range(LENGTH - 1, CHECKS - 1, -1):
        left ^= (left >> np.uint32(bit) & np.uint32(1)) * np.uint32(GENERATOR << bit - CHECKS)
    return left


def _differences() -> tuple[np.ndarray, np.ndarray]:
    """For each syndrome, the differences to the codewords within distance 4, nearest first, and their number."""
    found = np.zeros((1 << CHECKS, MOST), np.uint32)
    count = np.zeros(1 << CHECKS, np.int64)
    for weight in range(5):
        words = np.array([sum(1 << place for place in places) for places in combinations(range(LENGTH), weight)], np.uint32)
        for word, at in zip(words.tolist(), syndrome(words).tolist()):
            found[at, count[at]] = word
            count[at] += 1
    return found, count


DIFFERENCES, COUNTS = _differences()


def codeword_indices(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each word the 12-bit indices of its codewords within distance 4, nearest first, and which places are used."""
    at = syndrome(words)
    indices = (words.astype(np.uint32)[:, None] ^ DIFFERENCES[at]) >> np.uint32(CHECKS)
    return indices, np.arange(MOST) < COUNTS[at][:, None]
