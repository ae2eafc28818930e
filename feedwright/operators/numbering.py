"""Consecutive numbering over a global order without moving all rows to one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedwright.session import checkpoint

# monotonically_increasing_id() puts the partition index above this bit.
_PARTITION_SHIFT = 33


def number_consecutively(
    df: DataFrame, order: list[Column], name: str = "position", start: Column | int = 1
) -> DataFrame:
    """Add `name` = start, start+1, ... following `order`, like row_number() over a global window.

    The rows are range-partitioned and sorted by `order`; each task numbers its rows locally and
    the per-partition row counts (one row per partition, broadcast) give every partition its
    offset. The sorted, tagged rows are checkpointed so the counting pass and the numbering
    pass see the same partitions even if tasks are retried.
    """
    tagged = checkpoint(
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id())
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(
                Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_offset"),
    )
    base = start if isinstance(start, Column) else F.lit(start)
    local_index = F.col("_local") - F.shiftleft(F.col("_part").cast("long"), _PARTITION_SHIFT)
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(name, (base + F.col("_offset") + local_index).cast("long"))
        .drop("_part", "_local", "_offset")
    )
