"""Data-quality checks. Each returns its violating rows or counts; an empty result is a pass."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PASS = "PASS"
FAIL = "FAIL"


def null_counts(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """(table_name, column_name, failures): NULL count of every listed column, in one aggregation."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return agg.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(table).alias("table_name"),
                        F.lit(c).alias("column_name"),
                        F.col(c).alias("failures"),
                    )
                    for c in columns
                ]
            )
        ).alias("r")
    ).select("r.*")


def repeated_values(df: DataFrame, table: str, column: str, value: Column | None = None) -> DataFrame:
    """(table_name, column_name, value, occurrences) for non-NULL values occurring more than once."""
    v = F.col(column) if value is None else value
    counts = (
        df.select(v.cast("string").alias("value"))
        .where(F.col("value").isNotNull())
        .groupBy("value")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )
    return counts.where(F.col("occurrences") > 1).select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "value", "occurrences"
    )


def values_outside(df: DataFrame, table: str, column: str, accepted: list[str]) -> DataFrame:
    """(table_name, column_name, value, rows) per distinct value outside the accepted list; NULL passes."""
    c = F.col(column)
    failing = df.where(c.isNotNull() & ~c.isin(*accepted))
    return failing.groupBy(c.cast("string").alias("value")).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "value", "rows"
    )


def missing_references(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Child rows whose key is not a parent key (referential integrity)."""
    return child.join(parent.select(key), key, "left_anti")


def overlapping_rows(a: DataFrame, b: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of `a` whose composite key is also in `b` (two outputs that must be disjoint)."""
    return a.join(b.select(*keys), keys, "left_semi")


def keys_in_several(tables: dict[str, DataFrame], key: str, label: str = "table") -> DataFrame:
    """(key, tables): keys occurring more than once across the stacked, labelled tables."""
    stacked = reduce(
        DataFrame.unionByName,
        [df.select(key, F.lit(name).alias(label)) for name, df in tables.items()],
    )
    counts = stacked.groupBy(key).agg(F.count(F.lit(1)).alias("tables"))
    return counts.where(F.col("tables") > 1)


def width_violations(df: DataFrame, id_column: str, widths: dict[str, int]) -> DataFrame:
    """(id, column_name, value_length, max_length) for text longer than its declared width.

    Lengths count characters, not bytes; NULL passes.
    """
    checks = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.length(F.col(c)).alias("value_length"),
                F.lit(w).alias("max_length"),
            )
            for c, w in widths.items()
        ]
    )
    return (
        df.select(id_column, F.explode(checks).alias("r"))
        .select(id_column, "r.*")
        .where(F.col("value_length") > F.col("max_length"))
    )


def status_of(failures: Column) -> Column:
    return F.when(failures == 0, F.lit(PASS)).otherwise(F.lit(FAIL))
