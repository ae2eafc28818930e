"""Sorted runs of byte strings, front-coded for the exchange, and their merge by common prefixes."""

from __future__ import annotations

import pickle
import zlib
from collections.abc import Iterator, Sequence


def common_prefix(a: bytes, b: bytes, start: int = 0) -> int:
    """Length of the common prefix of `a` and `b`, whose first `start` bytes are known to be equal."""
    end, step = min(len(a), len(b)), 64
    while start < end:
        if a[start : start + step] == b[start : start + step]:
            start += step
        elif step == 1:
            return start
        else:
            step >>= 1
    return end


def front_code(run: Sequence[tuple[bytes, int]]) -> bytes:
    """A sorted run of (string, name) as prefix lengths shared with the string before, and what is new."""
    shared, fresh, last = [], [], b""
    for key, _ in run:
        n = common_prefix(last, key)
        shared.append(n)
        fresh.append(key[n:])
        last = key
    return zlib.compress(pickle.dumps((shared, fresh, [name for _, name in run])), 1)


def decode(coded: bytes) -> Iterator[tuple[bytes, int, int]]:
    """(string, prefix length shared with the string before, name) of a front-coded run."""
    last = b""
    for shared, fresh, name in zip(*pickle.loads(zlib.decompress(coded)), strict=True):
        last = last[:shared] + fresh
        yield last, shared, name


def merge(runs: Sequence[Iterator[tuple[bytes, int, int]]]) -> Iterator[tuple[bytes, int, int]]:
    """Merge decoded runs with a loser tree; yields (string, prefix shared with the one before, name).

    Every waiting string knows how long a prefix it shares with the last one put out. Of two, the
    one that shares more comes first; only if both share as much are bytes compared, from there on.
    """
    size = 1 << max(0, len(runs) - 1).bit_length()
    sources = [*runs, *(iter(()) for _ in range(size - len(runs)))]
    heads: list[tuple[bytes, int] | None] = [None] * size
    shared = [-1] * size  # -1: nothing left

    def advance(i: int) -> None:
        row = next(sources[i], None)
        heads[i], shared[i] = ((row[0], row[2]), row[1]) if row else (None, -1)

    def play(a: int, b: int) -> tuple[int, int]:
        """The winner and the loser, who learns what it shares with the winner."""
        if shared[a] != shared[b]:
            return (a, b) if shared[a] > shared[b] else (b, a)
        if shared[a] < 0:
            return a, b
        x, y = heads[a][0], heads[b][0]
        n = common_prefix(x, y, shared[a])
        first, second = (a, b) if x[n : n + 1] <= y[n : n + 1] else (b, a)
        shared[second] = n
        return first, second

    losers = [0] * size
    for i in range(size):
        advance(i)
        if heads[i]:
            shared[i] = 0

    def build(node: int) -> int:
        if node >= size:
            return node - size
        winner, losers[node] = play(build(2 * node), build(2 * node + 1))
        return winner

    winner = build(1)
    while heads[winner]:
        yield heads[winner][0], shared[winner], heads[winner][1]
        advance(winner)
        node = (winner + size) >> 1
        while node:
            winner, losers[node] = play(winner, losers[node])
            node >>= 1
