"""Clusters of vectors against plain integer k-means, on vectors made up here."""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from feedwright.llm import centroids

SCHEMA = "vec_id long, embedding array<float>, cluster string, label int"


def _expected(rows: list[tuple], size: int, k: int, rounds: int, scale: int) -> Counter:
    usable = [(i, v) for i, v in rows if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    vectors = [(i, [math.floor(scale * float(np.float32(x))) for x in v]) for i, v in usable]
    name = lambda row: (hashlib.sha256(f"1:{'' if row[0] is None else row[0]}".encode()).hexdigest(), row[1])
    centres = [v for _, v in sorted(vectors, key=name)[:k]]
    nearest = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), n) for n, c in enumerate(centres))
    for _ in range(rounds):
        own = defaultdict(list)
        for _, v in vectors:
            own[nearest(v)[1]].append(v)
        centres = [[sum(x) // len(own[n]) for x in zip(*own[n], strict=True)] if own[n] else c for n, c in enumerate(centres)]
    found = [(i, *nearest(v)) for i, v in vectors]
    spread = Counter()
    for _, distance, n in found:
        spread[n] += distance
    return Counter((i, n, d, spread[n], sum(spread.values()), tuple(centres[n])) for i, d, n in found)


@pytest.mark.parametrize("size", [6, 7])
def test_clusters_equal_plain_k_means(spark, size):
    rng = random.Random(size)
    rows = [(i, [rng.gauss(i % 4, 0.4) for _ in range(size)]) for i in range(300)]
    rows += [(i, [0.5] * size) for i in range(300, 420)]  # one very common vector, and ties
    rows += [rows[7], (None, [1.0] * size), (500, None), (501, []), (502, [1.0] * (size + 1)), (503, [None] * size)]
    rows += [(504, [math.nan] * size), (505, [math.inf] + [0.0] * (size - 1)), (506, [-900.0] * size)]
    vectors = spark.createDataFrame([(*r, "own", None) for r in rows], SCHEMA)
    got = centroids.cluster_vectors(vectors, size=size, k=9, rounds=3, scale=64)
    assert Counter((*r[:5], tuple(r[5])) for r in got.collect()) == _expected(rows, size, 9, 3, 64)


def test_few_and_no_vectors(spark):
    assert centroids.cluster_vectors(spark.createDataFrame([], SCHEMA), size=2).count() == 0
    two = spark.createDataFrame([(1, [0.0, 1.0], None, None), (2, [0.0, 1.0], None, None)], SCHEMA)
    assert {tuple(r[:3]) for r in centroids.cluster_vectors(two, size=2).collect()} == {(1, 0, 0), (2, 0, 0)}
