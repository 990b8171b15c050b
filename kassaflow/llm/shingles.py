"""Word shingles of a text and their circulant MinHash signatures, in numpy.

Words are runs of anything but ASCII white space, with A-Z lower-cased. A document's
set holds its distinct shingles of ``width`` consecutive words, each as a 64-bit hash.
A text of fewer words, but not none, has one shingle: its whole word sequence.
"""

from __future__ import annotations

import numpy as np
import xxhash

WIDTH = 5
BANDS = 32
ROWS = 4

_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93,
                 0xFF51AFD7ED558CCD], dtype=np.uint64)


def words_of(text: str | None) -> list[bytes]:
    """The words of ``text``; none for a null text."""
    return (text or "").encode().lower().split()


def shingle_set(text: str | None, width: int = WIDTH) -> np.ndarray:
    """Sorted distinct shingle hashes of ``text`` (uint64)."""
    words = words_of(text)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(width, len(words))
    if not width:
        return hashes
    count = len(words) - width + 1
    mixed = np.full(count, width, np.uint64)
    for place in range(width):
        mixed ^= hashes[place:place + count]
        mixed *= _ODD[place % len(_ODD)]
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def _permute(x: np.ndarray, first: int, second: int) -> np.ndarray:
    """A fixed permutation of the 32-bit numbers, applied in place: every step can be undone."""
    x *= np.uint32(first)
    x ^= x >> np.uint32(15)
    x *= np.uint32(second)
    x ^= x >> np.uint32(13)
    return x


def signatures(sets: list[np.ndarray], size: int = BANDS * ROWS) -> np.ndarray:
    """One row of ``size`` signature coordinates for each non-empty set.

    A shingle's place in a universe of 2^32 is permuted once. Coordinate k is the
    smallest value that the second permutation, shifted circularly by k places, gives
    to any place of the set. Two permutations so stand in for ``size`` independent ones.
    """
    places = _permute(np.concatenate(sets).astype(np.uint32), 0x85EBCA6B, 0xC2B2AE35)
    starts = np.cumsum([0] + [len(s) for s in sets[:-1]])
    out = np.empty((size, len(sets)), np.uint32)
    for k in range(size):
        out[k] = np.minimum.reduceat(_permute(places - np.uint32(k), 0xCC9E2D51, 0x1B873593), starts)
    return out.T


def band_keys(signature: np.ndarray, bands: int = BANDS) -> np.ndarray:
    """One 64-bit key (as int64) for each row and band; equal keys mean equal bands."""
    rows = signature.shape[1] // bands
    parts = signature.reshape(len(signature), bands, rows).astype(np.uint64)
    keys = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), parts.shape[:2]).copy()
    for r in range(rows):
        keys ^= parts[:, :, r]
        keys *= _ODD[r % len(_ODD)]
        keys ^= keys >> np.uint64(31)
    return keys.view(np.int64)
