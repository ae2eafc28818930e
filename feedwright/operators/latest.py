"""Latest-wins selection: keep one row per key by an explicit order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str | Column], order: list[Column]) -> DataFrame:
    """Keep the first row of each key under `order` (a top-1 per group).

    Spark plans `row_number() = 1` as a partial WindowGroupLimit before the shuffle and a final
    one after it, so each map task sends at most one row per key: a key holding a large share
    of the rows does not reach a single task whole.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def merge_latest(
    stored: DataFrame, incoming: DataFrame, key: str, order: list[Column]
) -> DataFrame:
    """Keyed merge where the latest version under `order` wins.

    A stored row is replaced only by a later version of its key. Rows with a NULL key never
    match another row; they are all kept, identical ones once, so merging the same batch
    twice changes nothing. Merging batches one at a time or all at once gives the same rows.
    """
    return latest_versions(stored.unionByName(incoming), key, order)


def latest_versions(versions: DataFrame, key: str, order: list[Column]) -> DataFrame:
    """The latest version of every key under `order`, and all rows without a key, identical ones once.

    One shuffle serves both: a row with a key groups by the key, a row without one groups by its
    own values.
    """
    whole_row = F.struct(*[F.col(c) for c in versions.columns])
    group = F.struct(
        F.col(key).alias("key"), F.when(F.col(key).isNull(), whole_row).alias("row")
    )
    return latest_per_key(versions.withColumn("_group", group), ["_group"], order).drop("_group")
