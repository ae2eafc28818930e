"""Analytic views over the clean tables, the merged feed and the dead letters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.functions import age_group, days_between, tier_name, trim_blanks, trim_spaces
from feedwright.operators.merge import watermark
from feedwright.operators.rules import CLEAN, QUARANTINED, UNROUTED
from feedwright.plans.redemptions import FEED_SCHEMA
from feedwright.operators.merge import conform
from feedwright.sources.audit import SUCCESSFUL_STATUSES

# Relative standard deviation of the distinct-count sketch; 1% keeps estimates well within 5%.
DISTINCT_SKETCH_RSD = 0.01
# Quantile sketch accuracy: rank error at most 1/accuracy of the rows.
QUANTILE_ACCURACY = 10_000


def approx_redeeming_members_by_country(fact: DataFrame) -> DataFrame:
    """Distinct redeeming members per country from a mergeable sketch (HyperLogLog++)."""
    return fact.groupBy("member_country").agg(
        F.approx_count_distinct("member_id", DISTINCT_SKETCH_RSD).cast("double").alias("approx_members"),
        F.count(F.lit(1)).alias("transactions"),
    )


def approx_miles_quantiles_by_partner_type(fact: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile of miles per partner type from a quantile sketch."""
    q = F.percentile_approx(
        F.col("miles_redeemed").cast("double"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY
    )
    agg = fact.groupBy("partner_type").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select(
        "partner_type",
        "n",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def member_redemption_totals(fact: DataFrame) -> DataFrame:
    completed = F.col("redemption_status") == F.lit("COMPLETED")
    return fact.groupBy("member_id", "member_country").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_if(completed).alias("completed_transactions"),
        F.sum("miles_redeemed").cast("decimal(38,0)").alias("total_miles"),
        F.coalesce(F.sum(F.when(completed, F.col("miles_redeemed"))), F.lit(0))
        .cast("decimal(38,0)")
        .alias("completed_miles"),
        F.min("txn_date").alias("first_txn_date"),
        F.max("txn_date").alias("last_txn_date"),
    )


def monthly_redemptions_by_partner_type(fact: DataFrame) -> DataFrame:
    return fact.groupBy(
        F.trunc("txn_date", "month").alias("txn_month"), "partner_type", "redemption_status"
    ).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("miles_redeemed").cast("decimal(38,0)").alias("total_miles"),
        F.count_distinct("member_id").alias("members"),
    )


def dormant_redeemers(members: DataFrame, fact: DataFrame, as_of: dt.date) -> DataFrame:
    """Stale clean members (no flight for more than 90 days) who still redeem, with their activity."""
    activity = fact.groupBy("member_id").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("miles_redeemed").cast("decimal(38,0)").alias("total_miles"),
        F.max("txn_date").alias("last_txn_date"),
    )
    stale = members.where(F.col("stale_member") == F.lit("Y")).select(
        "member_id",
        "country",
        "last_flight_date",
        days_between(F.col("last_flight_date"), as_of).alias("days_since_last_flight"),
    )
    return stale.join(activity, "member_id").select(
        "member_id", "country", "last_flight_date", "days_since_last_flight", "transactions",
        "total_miles", "last_txn_date",
    )


def partner_spelling_variants(flattened: DataFrame) -> DataFrame:
    """Partner names sent under several spellings that differ only in case or outer white space."""
    named = flattened.where(F.col("partner").isNotNull()).select(
        F.upper(trim_blanks(F.col("partner"))).alias("partner_key"), "partner"
    )
    agg = named.groupBy("partner_key").agg(
        F.array_sort(F.collect_set("partner")).alias("spellings"),
        F.count(F.lit(1)).alias("rows"),
    )
    return agg.where(F.size("spellings") > 1)


def redemption_versions(flattened: DataFrame, state: DataFrame) -> DataFrame:
    """Every version of every transaction sent: flattened rows and the stored rows, repeats kept."""
    return conform(flattened, FEED_SCHEMA).unionByName(conform(state, FEED_SCHEMA))


def redemption_resend_changes(versions: DataFrame) -> DataFrame:
    """Transactions sent more than once: version count, first and last status, and whether any field changed."""
    lineage = ["ingestion_timestamp", "source_file_name", "source_file_row_number", "array_position", "status"]
    compared = F.struct("member_id", "txn_date", "partner", "miles_redeemed", "status")
    agg = versions.where(F.col("txn_id").isNotNull()).groupBy("txn_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("ingestion_timestamp").alias("first_seen"),
        F.max("ingestion_timestamp").alias("last_seen"),
        F.min(F.struct(*lineage)).alias("_first"),
        F.max(F.struct(*lineage)).alias("_last"),
        F.min(compared).alias("_lo"),
        F.max(compared).alias("_hi"),
    )
    return agg.where(F.col("versions") > 1).select(
        "txn_id",
        "versions",
        "first_seen",
        "last_seen",
        F.upper(trim_spaces(F.col("_first.status"))).alias("first_status"),
        F.upper(trim_spaces(F.col("_last.status"))).alias("last_status"),
        (~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("changed"),
    )


def status_transition_counts(changes: DataFrame) -> DataFrame:
    return changes.groupBy("first_status", "last_status").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_if(F.col("changed")).alias("changed_transactions"),
    )


def txn_id_member_conflicts(versions: DataFrame) -> DataFrame:
    """Trimmed transaction ids sent under more than one trimmed member id."""
    txn = trim_spaces(F.col("txn_id"))
    member = trim_spaces(F.col("member_id"))
    rows = versions.select(
        txn.alias("txn_id"), F.when(member != F.lit(""), member).alias("member_id")
    ).where(F.col("txn_id").isNotNull() & (F.col("txn_id") != F.lit("")))
    agg = rows.groupBy("txn_id").agg(
        F.array_sort(F.collect_set("member_id")).alias("member_ids"),
        F.count(F.lit(1)).alias("versions"),
    )
    return agg.where(F.size("member_ids") > 1)


LAG_BUCKETS = [(None, -1, "negative"), (0, 1, "0-1"), (2, 7, "2-7"), (8, 30, "8-30"), (31, 90, "31-90")]
LAG_OVERFLOW_BUCKET = "91+"


def redemption_arrival_lag(stg: DataFrame) -> DataFrame:
    """Clean transactions bucketed by days from transaction date to the ingestion date."""
    lag = F.datediff(F.to_date("ingestion_timestamp"), F.col("txn_date"))
    bucket = None
    for low, high, label in LAG_BUCKETS:
        cond = lag <= high if low is None else lag.between(low, high)
        bucket = (F.when if bucket is None else bucket.when)(cond, F.lit(label))
    bucket = bucket.when(lag.isNotNull(), F.lit(LAG_OVERFLOW_BUCKET))
    return (
        stg.select(bucket.alias("lag_bucket"), lag.alias("_lag"), "miles_redeemed")
        .groupBy("lag_bucket")
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.sum("miles_redeemed").cast("decimal(38,0)").alias("total_miles"),
            F.max("_lag").cast("int").alias("max_lag_days"),
        )
    )


def quarantine_reason_summary(quarantine_members: DataFrame, quarantine_redemptions: DataFrame) -> DataFrame:
    tagged = quarantine_members.select(
        F.lit("quarantine_members").alias("table_name"), "quarantine_reason", "ingestion_timestamp"
    ).unionByName(
        quarantine_redemptions.select(
            F.lit("quarantine_redemptions").alias("table_name"), "quarantine_reason", "ingestion_timestamp"
        )
    )
    return tagged.groupBy("table_name", "quarantine_reason").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("ingestion_timestamp").alias("first_ingested"),
        F.max("ingestion_timestamp").alias("last_ingested"),
    )


def routing_reconciliation(
    member_routed: DataFrame,
    stg_members: DataFrame,
    redemption_routed: DataFrame,
    redemptions_with_members: DataFrame,
    stg_redemptions: DataFrame,
) -> DataFrame:
    """Where every landed member row and merged transaction ended up; outcomes partition each stage.

    Each count is one aggregation (a scalar subquery); the rows are then laid out from them.
    """
    routing = F.col("routing")

    def count(df: DataFrame, condition=None) -> F.Column:
        value = F.count(F.lit(1)) if condition is None else F.count_if(condition)
        return df.select(value).scalar()

    kept_members = count(stg_members)
    kept_txns = count(stg_redemptions)
    known = count(redemptions_with_members, F.col("member_known"))
    outcomes = {
        "member": {
            "clean_kept": kept_members,
            "clean_superseded": count(member_routed, routing == CLEAN) - kept_members,
            "quarantined": count(member_routed, routing == QUARANTINED),
            "unrouted": count(member_routed, routing == UNROUTED),
        },
        "redemption": {
            "clean_kept": kept_txns,
            "clean_superseded": known - kept_txns,
            "quarantined": count(redemption_routed, routing == QUARANTINED),
            "orphan": count(redemptions_with_members, F.col("member_known").isNull()),
            "unrouted": count(redemption_routed, routing == UNROUTED),
        },
    }
    rows = [
        F.struct(F.lit(stage).alias("stage"), F.lit(outcome).alias("outcome"), value.cast("bigint").alias("rows"))
        for stage, counts in outcomes.items()
        for outcome, value in counts.items()
    ]
    spark = member_routed.sparkSession
    return spark.range(1).select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def member_mix_by_country(members: DataFrame) -> DataFrame:
    return members.groupBy(
        "country",
        tier_name(F.col("tier_code")).alias("tier_name"),
        age_group(F.col("age")).alias("age_group"),
        "stale_member",
    ).agg(F.count(F.lit(1)).alias("members"))


FACT_SLICE_COLUMNS = [
    "txn_id", "member_id", "txn_date", "partner", "partner_type", "miles_redeemed", "redemption_status",
]


def fact_country_date_slice(fact: DataFrame, country: str, first: dt.date, last: dt.date) -> DataFrame:
    """One country's fact rows in a date range; on the partitioned fact the filters prune files."""
    return fact.where(
        (F.col("member_country") == F.lit(country))
        & F.col("txn_date").between(F.lit(first).cast("date"), F.lit(last).cast("date"))
    ).select(*FACT_SLICE_COLUMNS)


def new_rows_since_watermark(flattened: DataFrame, log: DataFrame) -> DataFrame:
    """Flattened rows ingested strictly after the last successful load in the log."""
    successful = log.where(F.col("status").isin(*SUCCESSFUL_STATUSES))
    mark = watermark(successful, "load_timestamp")
    return flattened.where(F.col("ingestion_timestamp") > mark)


def orphan_recovery_candidates(earlier_orphans: DataFrame, members_now: DataFrame) -> DataFrame:
    """Earlier orphans whose member is clean now, so the dead letters can be replayed."""
    now = members_now.select("member_id", F.col("country").alias("current_country"))
    return earlier_orphans.join(now, "member_id").select(
        "source_file_name",
        "txn_id",
        "member_id",
        F.col("orphan_reason").alias("earlier_reason"),
        "current_country",
    )
