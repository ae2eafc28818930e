"""Bounded samples of labelled rows that never depend on how the rows are stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Places that a row's hash can take between 0 and 1.
_PLACES = 1 << 40


def smallest_hashes(rows: DataFrame, by: str, size: int, seed: int) -> DataFrame:
    """(doc_id, `by`, n): the `size` rows with the smallest hashed ids for each value of `by`.

    Values are counted first, so that of a value with very many rows only about twice `size` are
    ranked: no task sorts all rows of one value.
    """
    place = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(_PLACES)) / float(_PLACES)
    placed = rows.select("doc_id", by, place.alias("_place"))
    # One row per value that a model tells apart: never more than the model itself holds.
    totals = placed.groupBy(by).agg(F.count("*").alias("_total"))
    near = placed.join(F.broadcast(totals), by).where(F.col("_place") * F.col("_total") <= 2 * size + 50)
    order = Window.partitionBy(by).orderBy("_place", "doc_id")
    return near.select("doc_id", by, F.row_number().over(order).alias("n")).where(F.col("n") <= size)
