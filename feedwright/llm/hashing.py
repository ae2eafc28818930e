"""Hashes of words and shingles, vectorised over one text at a time."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

#: Odd 64-bit multipliers, one per place in a shingle, from the fractional part of the golden ratio.
PLACES = np.array([(0x9E3779B97F4A7C15 * (2 * i + 1)) % 2**64 | 1 for i in range(64)], np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit values that spreads every input bit over all output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: str | None, lower: bool = False) -> np.ndarray:
    """One 64-bit hash per word; words are split at ASCII white space, `lower` folds A-Z only."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = (data.lower() if lower else data).split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct hashes (63 bits) of all runs of `width` words; a shorter text is one shingle."""
    words = word_hashes(text, lower=True)
    if not len(words):
        return words
    n = max(1, len(words) - width + 1)
    total = np.full(n, min(len(words), width), np.uint64)
    for place in range(min(len(words), width)):
        total += words[place : place + n] * PLACES[place]
    return np.unique(mix(total) >> np.uint64(1))
