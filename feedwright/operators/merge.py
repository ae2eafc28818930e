"""Upsert, schema conformance and high-water marks for tables rewritten by each run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EPOCH = "1970-01-01 00:00:00"


def conform(df: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    """Project onto a declared schema: listed columns in order, cast, missing ones as typed NULL.

    Columns that the schema lacks are dropped, so a table stored under an older layout can be
    merged with current batches.
    """
    present = set(df.columns)
    return df.select(
        *[
            (F.col(name) if name in present else F.lit(None)).cast(dtype).alias(name)
            for name, dtype in columns
        ]
    )


def upsert(target: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """MERGE semantics without deletes: source rows replace target rows with the same key.

    NULL keys never match, as in SQL. The result is a new DataFrame; the caller writes it to a
    new table version, since a Parquet table cannot be overwritten while it is being read.
    """
    kept = target.join(source.select(*keys), keys, "left_anti")
    return kept.unionByName(source.select(*target.columns))


def watermark(df: DataFrame | None, column: str) -> Column:
    """Greatest value of `column` as a lazily evaluated scalar; the epoch for an empty table."""
    epoch = F.lit(EPOCH).cast("timestamp_ntz")
    if df is None:
        return epoch
    return df.select(F.coalesce(F.max(column), epoch)).scalar()


def after_watermark(df: DataFrame, column: str, mark: Column) -> DataFrame:
    """Rows strictly after the mark; rows at or before it are skipped."""
    return df.where(F.col(column) > mark)
