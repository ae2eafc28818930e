"""Marts over the clean tables: the redemption fact, its summary and analytic views."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.functions import age_group, days_between, partner_type, stale_flag, tier_name
from feedwright.session import wall_clock

HOME_PARTNER = "ORBITMILES"

FACT_COLUMNS = [
    "txn_id", "member_id", "feed_date", "txn_date", "partner", "partner_type", "miles_redeemed",
    "redemption_status", "member_name", "member_tier_code", "member_tier_name", "member_country",
    "member_state", "member_is_active", "member_age", "member_age_group",
    "member_enrollment_date", "member_last_flight_date", "member_tenure_days_at_txn",
    "days_since_last_flight_at_txn", "was_stale_at_redemption", "redemption_ingestion_timestamp",
    "mart_loaded_at",
]

SUMMARY_KEYS = ["member_country", "partner", "partner_type", "redemption_status"]


def fct_member_redemptions(stg_with_members: DataFrame, run_ts, home_partner: str = HOME_PARTNER) -> DataFrame:
    """Each clean transaction with its member's current profile and derived attributes."""
    c = F.col
    return stg_with_members.select(
        "txn_id",
        "member_id",
        "feed_date",
        "txn_date",
        "partner",
        partner_type(c("partner"), home_partner).alias("partner_type"),
        "miles_redeemed",
        c("status").alias("redemption_status"),
        "member_name",
        "member_tier_code",
        tier_name(c("member_tier_code")).alias("member_tier_name"),
        "member_country",
        "member_state",
        "member_is_active",
        "member_age",
        age_group(c("member_age")).alias("member_age_group"),
        "member_enrollment_date",
        "member_last_flight_date",
        days_between(c("member_enrollment_date"), c("txn_date")).alias("member_tenure_days_at_txn"),
        days_between(c("member_last_flight_date"), c("txn_date")).alias("days_since_last_flight_at_txn"),
        stale_flag(c("member_last_flight_date"), c("txn_date")).alias("was_stale_at_redemption"),
        c("ingestion_timestamp").alias("redemption_ingestion_timestamp"),
        wall_clock(run_ts).alias("mart_loaded_at"),
    )


def rounded_mean(total: str, rows: str, scale: int = 2):
    """total / rows rounded half away from zero to `scale` places, computed exactly.

    Spark's decimal division keeps six places and rounds, which would round twice, and integer
    division returns 64 bits. So the whole part is an exact decimal division, and only the
    remainder, which is smaller than the row count, is divided as an integer.
    """
    factor = 10**scale
    rest = f"(abs({total}) % {rows})"
    whole = F.expr(f"(abs({total}) - {rest}) / {rows}").cast("decimal(38,0)")
    hundredths = F.expr(f"({rest} * {2 * factor} + {rows}) div (2 * {rows})")
    size = whole + (hundredths.cast("decimal(20,0)") / F.lit(factor)).cast(f"decimal(20,{scale})")
    return F.when(F.col(total) < 0, -size).otherwise(size).cast(f"decimal(38,{scale})")


def agg_country_redemption_summary(fact: DataFrame, run_ts) -> DataFrame:
    """Fact rolled up by member country, partner, partner type and status.

    txn_id is the fact's key, so the distinct transaction count is a plain count; only the
    member count needs a distinct aggregate, which Spark plans without an Expand.
    """
    stale = F.col("was_stale_at_redemption") == F.lit("Y")
    agg = fact.groupBy(*SUMMARY_KEYS).agg(
        F.count("txn_id").alias("total_transactions"),
        F.count_distinct("member_id").alias("unique_redeeming_members"),
        F.sum("miles_redeemed").alias("total_miles_redeemed"),
        F.count(F.lit(1)).alias("_rows"),
        F.min("miles_redeemed").alias("min_miles_redeemed"),
        F.max("miles_redeemed").alias("max_miles_redeemed"),
        F.count_if(stale).alias("stale_member_txn_count"),
        F.sum(F.when(stale, F.col("miles_redeemed")).otherwise(F.lit(0))).alias("_stale_miles"),
        F.min("txn_date").alias("earliest_txn_date"),
        F.max("txn_date").alias("latest_txn_date"),
    )
    return agg.select(
        *SUMMARY_KEYS,
        "total_transactions",
        "unique_redeeming_members",
        F.col("total_miles_redeemed").cast("decimal(38,0)").alias("total_miles_redeemed"),
        rounded_mean("total_miles_redeemed", "_rows").alias("avg_miles_per_txn"),
        F.col("min_miles_redeemed").cast("decimal(38,0)").alias("min_miles_redeemed"),
        F.col("max_miles_redeemed").cast("decimal(38,0)").alias("max_miles_redeemed"),
        "stale_member_txn_count",
        F.coalesce(F.col("_stale_miles"), F.lit(0)).cast("decimal(38,0)").alias("stale_member_miles_redeemed"),
        "earliest_txn_date",
        "latest_txn_date",
        wall_clock(run_ts).alias("mart_loaded_at"),
    )
