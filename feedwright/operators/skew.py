"""Joins that stay balanced when one key holds a large share of the rows.

A fact table joined to a dimension on a key such as a member id can be dominated by one key
(a pooled or corporate account). With a plain shuffle join every row of that key lands in one
task. Here the keys holding at least `min_share` of the rows are found with one aggregation of the
key column (map-side combined); there are at most 1/min_share of them, so they are a broadcast of
proven size. The rows of a hot key are dealt into parts of about `min_share` by a salt, and its
dimension row is repeated once per part, so one shuffle join serves hot and other keys alike.

By default a key is hot when it alone would fill a quarter of an average shuffle partition,
so no key can overload a task, and the repeated dimension rows number at most eight times the
shuffle partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_MIN_SHARE = None
HOT_KEYS_PER_PARTITION = 4

_PARTS = "_parts"
_SALT = "_salt"


def default_min_share(spark: SparkSession) -> float:
    setting = spark.conf.get("spark.sql.shuffle.partitions", "200")
    partitions = int(setting) if str(setting).isdigit() else 200
    return 1.0 / (HOT_KEYS_PER_PARTITION * max(partitions, 1))


def _hot_parts(df: DataFrame, key: str, min_share: float | None) -> DataFrame:
    """(key, _PARTS): hot keys and into how many parts of about `min_share` their rows are dealt."""
    if min_share is None:
        min_share = default_min_share(df.sparkSession)
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    total = counts.select(F.sum("_rows")).scalar()
    part = F.greatest(F.lit(1), total * F.lit(min_share))
    hot = counts.where(F.col(key).isNotNull() & (F.col("_rows") >= part))
    return hot.select(key, F.ceil(F.col("_rows") / part).alias(_PARTS))


def hot_keys(df: DataFrame, key: str, min_share: float | None = DEFAULT_MIN_SHARE) -> DataFrame:
    """Keys holding at least `min_share` of all rows: never more than 1/min_share keys.

    One pass over `df`: the per-key counts (combined map-side) also give the total.
    """
    return _hot_parts(df, key, min_share).select(key)


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    how: str = "inner",
    min_share: float | None = DEFAULT_MIN_SHARE,
) -> DataFrame:
    """facts JOIN dimension USING (key), with the dimension unique per key.

    `how` is one of inner, left, left_semi, left_anti. The output equals the plain join.
    """
    hot = F.broadcast(_hot_parts(facts, key, min_share))
    # A row's own values place it, so a task that runs again deals its rows alike.
    values = [f.name for f in facts.schema if isinstance(f.dataType, T.AtomicType) and not isinstance(f.dataType, T.VariantType)]
    place = F.pmod(F.xxhash64(*values), F.col(_PARTS))
    dealt = facts.join(hot, key, "left").withColumn(_SALT, F.coalesce(place, F.lit(0))).drop(_PARTS)
    parts = F.sequence(F.lit(0).cast("long"), F.coalesce(F.col(_PARTS), F.lit(1)) - 1)
    repeated = dimension.join(hot, key, "left").withColumn(_SALT, F.explode(parts)).drop(_PARTS)
    return dealt.join(repeated, [key, _SALT], how).drop(_SALT)
