"""Cluster vectors around centroids with a vector-approximation file.

Each component is stored a second time as the number of a cell, a few bits long. Tables of the least
and greatest squared distance from every cell to every centroid bound a vector's distances from its
cells alone; only centroids whose intervals overlap are compared with the full vector. All arithmetic
is on integers, so the result doesn't depend on how the vectors are stored or dealt to tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.session import checkpoint

#: Cells per dimension: four bits, so two dimensions share a byte.
CELLS = 16
#: Vectors, first in hash order, whose quantiles mark the cells. They decide speed only.
SAMPLED = 2000
#: Components at least this large have squared distances beyond 64 bits.
TOO_LARGE = float(1 << 20)

RESULT = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid array<long>"


def _vectors(batch: pa.RecordBatch, column: str, kind: type, width: int) -> np.ndarray:
    """A binary column of equally long values as a matrix."""
    return np.frombuffer(b"".join(batch[column].to_pylist()), kind).reshape(-1, width)


def integer_vectors(rows: DataFrame, size: int, scale: int) -> DataFrame:
    """(vec_id, vector): `scale` times each component, rounded down, for vectors of `size` finite components."""
    usable = (F.size("embedding") == size) & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < TOO_LARGE))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("int"))
    return rows.where(usable).select(F.col("vec_id").cast("long"), whole.alias("vector"))


def _extremes(vectors: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest component in every dimension."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                values = batch["vector"].flatten().to_numpy().reshape(-1, size)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(size, dtype=np.int32)), pa.array(values.min(axis=0)), pa.array(values.max(axis=0))],
                    names=["place", "low", "high"],
                )

    ends = vectors.select("vector").mapInArrow(find, "place int, low int, high int").groupBy("place")
    rows = sorted(ends.agg(F.min("low"), F.max("high")).collect())
    return np.array([r[1] for r in rows], np.int64), np.array([r[2] for r in rows], np.int64)


def _approximated(vectors: DataFrame, marks: np.ndarray) -> DataFrame:
    """The vectors as bytes beside their `cells`; `marks` holds the lower ends of all cells but the first."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["vector"].flatten().to_numpy().reshape(-1, marks.shape[1])
            cells = np.zeros(values.shape, np.uint8)
            for mark in marks:
                cells += values >= mark
            pairs = cells[:, ::2] << 4
            pairs[:, : cells.shape[1] // 2] |= cells[:, 1::2]
            packed = [pa.array([row.tobytes() for row in x], pa.binary()) for x in (pairs, values)]
            yield pa.RecordBatch.from_arrays([batch["vec_id"], *packed], names=["vec_id", "cells", "vector"])

    return vectors.mapInArrow(pack, "vec_id long, cells binary, vector binary")


def _tables(centroids: np.ndarray, marks: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest squared distance to every centroid, per byte of cells and value of that byte."""
    begins = np.concatenate([low[None], marks])[:, :, None]
    ends = np.concatenate([marks - 1, high[None]])[:, :, None]
    own = centroids.T[None]
    outside = np.maximum(np.maximum(begins - own, own - ends), 0) ** 2
    farthest = np.maximum(np.abs(own - begins), np.abs(own - ends)) ** 2
    both = []
    for table in (outside, farthest):
        if table.shape[1] % 2:
            table = np.concatenate([table, np.zeros_like(table[:, :1])], axis=1)
        pairs = table[:, None, ::2] + table[None, :, 1::2]  # high bits, low bits, byte, centroid
        both.append(np.ascontiguousarray(pairs.reshape(CELLS * CELLS, -1, len(centroids)).transpose(1, 0, 2)))
    return both[0], both[1]


def nearest(cells: np.ndarray, vectors: np.ndarray, centroids: np.ndarray, tables: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The nearest centroid of each vector, the smaller number in a tie."""
    least, most = (sum(table[i][cells[:, i]] for i in range(cells.shape[1])) for table in tables)
    near = least <= most.min(axis=1, keepdims=True)
    found = near.argmax(axis=1)
    unsure = np.flatnonzero(near.sum(axis=1) > 1)
    if len(unsure):
        row, centroid = np.nonzero(near[unsure])
        exact = np.full((len(unsure), len(centroids)), np.iinfo(np.int64).max)
        exact[row, centroid] = ((vectors[unsure[row]] - centroids[centroid]) ** 2).sum(axis=1)
        found[unsure] = exact.argmin(axis=1)
    return found


def cluster_vectors(rows: DataFrame, size: int = 64, k: int = 16, rounds: int = 3, scale: int = 64) -> DataFrame:
    """Clusters of the vectors in `rows` (vec_id, embedding): RESULT, one row per usable vector.

    A usable vector has `size` components, none null, non-finite or at least TOO_LARGE; others are
    left out. Components count as whole numbers of 1 / `scale`. The first centroids are the vectors
    whose ids have the smallest SHA-256; each round moves every centroid that has vectors to their
    mean, rounded down. Repeated rows count each; with fewer than `k` vectors there are fewer
    centroids. `cluster_inertia` and `inertia` sum the squared `distance` over a cluster and over all.
    """
    spark = rows.sparkSession
    vectors = integer_vectors(rows, size, scale)
    order = F.sha2(F.concat(F.lit("1:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = vectors.select(order.alias("hash"), "vector").orderBy("hash", "vector").limit(SAMPLED).collect()
    if not first:
        return spark.createDataFrame([], RESULT)
    sample = np.array([r["vector"] for r in first], np.int64)
    centroids = sample[:k]
    marks = np.quantile(sample, np.arange(1, CELLS) / CELLS, axis=0, method="lower")
    low, high = _extremes(vectors, size)
    stored = checkpoint(_approximated(vectors, marks))

    def assign(batch: pa.RecordBatch, centroids: np.ndarray, tables: tuple) -> tuple[np.ndarray, np.ndarray]:
        full = _vectors(batch, "vector", np.int32, size).astype(np.int64)
        return full, nearest(_vectors(batch, "cells", np.uint8, (size + 1) // 2), full, centroids, tables)

    def sums(centroids: np.ndarray, tables: tuple):
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((len(centroids), size + 1), np.int64)
            for batch in batches:
                if batch.num_rows:
                    full, found = assign(batch, centroids, tables)
                    by = np.argsort(found, kind="stable")
                    numbers, begins = np.unique(found[by], return_index=True)
                    total[numbers, :size] += np.add.reduceat(full[by], begins, axis=0)
                    total[numbers, size] += np.bincount(found)[numbers]
            cluster, place = np.divmod(np.arange(total.size, dtype=np.int32), size + 1)
            yield pa.RecordBatch.from_arrays([pa.array(cluster), pa.array(place), pa.array(total.ravel())], names=["cluster", "place", "total"])

        return add

    for _ in range(rounds):
        own = stored.mapInArrow(sums(centroids, _tables(centroids, marks, low, high)), "cluster int, place int, total long")
        moved = {(c, p): int(t) for c, p, t in own.groupBy("cluster", "place").agg(F.sum(F.col("total").cast("decimal(38,0)"))).collect()}
        centroids = np.array(
            [[moved[c, p] // moved[c, size] for p in range(size)] if moved[c, size] else old.tolist() for c, old in enumerate(centroids)],
            np.int64,
        )

    tables = _tables(centroids, marks, low, high)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            full, found = assign(batch, centroids, tables)
            distance = ((full - centroids[found]) ** 2).sum(axis=1)
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(found.astype(np.int32)), pa.array(distance)], names=["vec_id", "cluster", "distance"])

    assigned = checkpoint(stored.mapInArrow(measure, "vec_id long, cluster int, distance long"))
    spread = {r[0]: r[1] for r in assigned.groupBy("cluster").agg(F.sum("distance")).collect()}
    known = [(c, own, sum(spread.values()), centroids[c].tolist()) for c, own in spread.items()]
    # One row per centroid.
    clusters = F.broadcast(spark.createDataFrame(known, "cluster int, cluster_inertia long, inertia long, centroid array<long>"))
    return assigned.join(clusters, "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
