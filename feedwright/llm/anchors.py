"""Positions in a byte string that depend only on the bytes near them."""

from __future__ import annotations

import numpy as np

from feedwright.llm.hashing import mix

_BASE, _LETTERS = 0x5851F42D4C957F2D | 3, mix(np.arange(1, 257, dtype=np.uint64))


class _Powers:
    """Powers of the rolling hash's base and of its inverse, as far as texts so far needed them."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def to(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = 1 << (n - 1).bit_length()
            start = np.ones(size, np.uint64)
            for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
                steps = np.full(size, base, np.uint64)
                steps[0] = start[0]
                setattr(cls, name, np.multiply.accumulate(steps))
        return cls.up[:n], cls.down[:n]


def gram_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of the `width` bytes from each position on."""
    up, down = _Powers.to(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_LETTERS[data] * up[:-1], out=sums[1:])
    return mix((sums[width:] - sums[:-width]) * down[: len(data) - width + 1])


def _sliding(x: np.ndarray, width: int, best: np.ufunc, rest: int) -> np.ndarray:
    """`best` of each run of `width` values, from running values within blocks of that width."""
    padded = np.full(-(-len(x) // width) * width, rest, np.uint64)
    padded[: len(x)] = x
    blocks = padded.reshape(-1, width)
    ahead = best.accumulate(blocks, axis=1).ravel()
    back = best.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(x) - width + 1
    return best(back[:n], ahead[width - 1 : width - 1 + n])


def anchors(data: np.ndarray, span: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions that hold the least `width`-byte hash of some `span` bytes around them, and those hashes.

    Every run of `span` bytes holds an anchor that its own content selects, so equal runs hold the
    same anchor at the same place wherever they occur.
    """
    if len(data) < span:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    hashes, grams = gram_hashes(data, width), span - width + 1
    least = _sliding(hashes, grams, np.minimum, 2**64 - 1)
    around = np.zeros(len(hashes) + grams - 1, np.uint64)
    around[grams - 1 : grams - 1 + len(least)] = least
    at = np.flatnonzero(_sliding(around, grams, np.maximum, 0) == hashes)
    return at, hashes[at]
