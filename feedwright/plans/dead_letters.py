"""Watching the dead-letter tables: how long rows wait in them, and the tests they must pass."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwright.operators.checks import null_counts, repeated_values, status_of
from feedwright.plans.marts import rounded_mean
from feedwright.plans.redemptions import MEMBER_QUARANTINED

#: The column that says why a row lies in each table.
REASONS = {
    "quarantine_members": "quarantine_reason",
    "quarantine_redemptions": "quarantine_reason",
    "orphan_redemptions": "orphan_reason",
}

NOT_NULL = {
    "quarantine_members": [
        "source_file_name", "source_file_row_number", "ingestion_timestamp", "quarantine_reason", "quarantined_at",
    ],
    "quarantine_redemptions": ["quarantine_record_id", "source_file_name", "quarantine_reason", "quarantined_at"],
    "orphan_redemptions": ["txn_id", "member_id", "source_file_name", "orphan_reason", "detected_at"],
}
UNIQUE = {"quarantine_redemptions": ["quarantine_record_id"]}


def dead_letter_aging(
    table: Callable[[str], DataFrame], files: DataFrame, reporting_date: dt.date | None = None
) -> DataFrame:
    """Per dead-letter table and reason: rows waiting, and the days since they were ingested.

    The reporting date defaults to that of the latest load run.
    """
    latest: Column = files.select(F.to_date(F.max("load_run_at"))).scalar()
    until = latest if reporting_date is None else F.lit(reporting_date)
    rows = reduce(
        DataFrame.unionByName,
        [
            table(name).select(F.lit(name).alias("table_name"), F.col(reason).alias("reason"), "ingestion_timestamp")
            for name, reason in REASONS.items()
        ],
    )
    waits = rows.withColumn("_days", F.datediff(until, F.to_date("ingestion_timestamp")))
    return waits.groupBy("table_name", "reason").agg(
        F.count(F.lit(1)).alias("waiting_rows"),
        F.min("_days").alias("min_wait_days"),
        F.max("_days").alias("max_wait_days"),
        F.sum("_days").cast("decimal(38,0)").alias("_total"),
    ).withColumn("avg_wait_days", rounded_mean("_total", "waiting_rows")).drop("_total")


def check_dead_letter_tables(table: Callable[[str], DataFrame]) -> DataFrame:
    """One PASS or FAIL row per declared not-null and unique test of the dead-letter tables."""
    results = [
        null_counts(table(name), name, columns).select(F.lit("not_null").alias("test_name"), "*")
        for name, columns in NOT_NULL.items()
    ] + [
        repeated_values(table(name), name, column).agg(F.count(F.lit(1)).alias("failures")).select(
            F.lit("unique").alias("test_name"), F.lit(name).alias("table_name"), F.lit(column).alias("column_name"), "failures"
        )
        for name, columns in UNIQUE.items()
        for column in columns
    ]
    return reduce(DataFrame.unionByName, results).withColumn("status", status_of(F.col("failures")))


def members_to_repair(orphans: DataFrame, quarantined: DataFrame) -> DataFrame:
    """Per quarantined member with orphaned transactions: what is held back, and the latest line to repair.

    Both sides are summed per member before they meet, so no member's rows are joined with each other.
    """
    held = orphans.where(F.col("orphan_reason") == MEMBER_QUARANTINED).groupBy("member_id").agg(
        F.count("*").alias("held_transactions"),
        F.sum("miles_redeemed").cast("decimal(38,0)").alias("held_miles"),
        F.min("ingestion_timestamp").alias("held_since"),
    )
    place = ("source_file_name", "source_file_row_number")
    lines = quarantined.groupBy(F.col("member_id_raw").alias("member_id")).agg(
        F.count("*").alias("quarantined_rows"),
        F.max(F.struct("ingestion_timestamp", *place, "quarantine_reason")).alias("_latest"),
    )
    latest = [F.col(f"_latest.{c}") for c in ("quarantine_reason", *place)]
    return held.join(lines, "member_id").select(*held.columns, "quarantined_rows", *latest)
