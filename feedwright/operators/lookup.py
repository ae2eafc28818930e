"""Standardising coded values through a small reference (seed) table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwright.functions.text import trim_spaces


def normalise_code(c: Column) -> Column:
    return F.upper(trim_spaces(c))


def standardize(
    df: DataFrame,
    value: str,
    seed: DataFrame,
    seed_key: str,
    seed_value: str,
    standard: str = "standard_code",
    matched: str = "matched",
) -> DataFrame:
    """Left-join `value`, upper-cased and trimmed, to the seed; add the standard value and a match flag.

    The seed is a fixed reference list that does not grow with the feeds, so it is broadcast.
    Its aliases are reduced to one row each first, so a repeated alias cannot multiply rows.
    """
    aliases = seed.groupBy(F.col(seed_key).alias("_alias")).agg(
        F.min(seed_value).alias(standard)
    )
    joined = df.withColumn("_cleaned", normalise_code(F.col(value))).join(
        F.broadcast(aliases), F.col("_cleaned") == F.col("_alias"), "left"
    )
    return joined.withColumn(matched, F.col("_alias").isNotNull()).drop("_alias", "_cleaned")
