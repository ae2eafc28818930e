"""How members' profiles changed from load run to load run."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedwright.operators.latest import latest_per_key
from feedwright.operators.skew import join_dimension
from feedwright.plans.members import CLEAN, MEMBER_RECENCY_COLUMNS, member_recency

PROFILE_COLUMNS = (
    "member_name", "enrollment_date", "last_flight_date", "dob", "tier_code", "country",
    "is_active", "agent_name", "state",
)


def member_history(routed: DataFrame) -> DataFrame:
    """One row per version of a member's profile, with the load runs between which it was valid.

    The profile at a run is the clean row that wins among all rows loaded until then. Only the best
    row of each member and run is shuffled; a running maximum over the runs then gives the profiles.
    """
    clean = routed.where(F.col("routing") == CLEAN)
    per_run = latest_per_key(clean, ["member_id", "ingestion_timestamp"], member_recency())
    by_run = Window.partitionBy("member_id").orderBy("ingestion_timestamp")
    # A struct's maximum compares its fields in turn, a NULL flight date being the least.
    best = F.max(F.struct(*MEMBER_RECENCY_COLUMNS, F.struct(*PROFILE_COLUMNS).alias("profile"))).over(
        by_run.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    profiles = per_run.select("member_id", "ingestion_timestamp", best["profile"].alias("profile"))
    changed = ~F.col("profile").eqNullSafe(F.lag("profile").over(by_run))
    versions = profiles.withColumn("_starts", changed).where("_starts")
    return versions.select(
        "member_id",
        F.col("ingestion_timestamp").alias("valid_from"),
        F.lead("ingestion_timestamp").over(by_run).alias("valid_to"),
        F.lead("ingestion_timestamp").over(by_run).isNull().alias("is_current"),
        "profile.*",
    )


def member_tier_changes(routed: DataFrame) -> DataFrame:
    """Members whose clean rows change tier in loading order: first and current tier, and each change."""
    loading = ("ingestion_timestamp", "source_file_name", "source_file_row_number")
    clean = routed.where(F.col("routing") == CLEAN)
    before = F.lag("tier_code").over(Window.partitionBy("member_id").orderBy(*loading))
    change = F.when(before != F.col("tier_code"), F.struct(*loading, "tier_code"))
    per_member = clean.withColumn("_change", change).groupBy("member_id").agg(
        F.min_by("tier_code", F.struct(*loading)).alias("first_tier"),
        F.max_by("tier_code", F.struct(*MEMBER_RECENCY_COLUMNS)).alias("current_tier"),
        F.sort_array(F.collect_list("_change")).alias("_changes"),
    )
    return per_member.where(F.size("_changes") > 0).select(
        "member_id",
        "first_tier",
        "current_tier",
        F.col("_changes.ingestion_timestamp").alias("changed_at"),
        F.col("_changes.tier_code").alias("new_tiers"),
    )


def redemptions_with_profile_at_load(transactions: DataFrame, history: DataFrame, members: DataFrame) -> DataFrame:
    """Clean transactions with their member's tier and country when they were loaded, and today's.

    A member's versions, at most one per load run, travel as one array, so the join is on the member
    alone and no transaction meets more than one row.
    """
    version = F.struct("valid_from", "tier_code", "country")
    versions = history.groupBy("member_id").agg(F.sort_array(F.collect_list(version), asc=False).alias("_versions"))
    today = members.select("member_id", F.col("tier_code").alias("current_tier"), F.col("country").alias("current_country"))
    joined = join_dimension(transactions, today.join(versions, "member_id", "left"), "member_id", "left")
    at_load = F.get(F.filter("_versions", lambda v: v["valid_from"] <= F.col("ingestion_timestamp")), F.lit(0))
    return joined.select(
        "txn_id", "member_id", "txn_date", "miles_redeemed", "status",
        at_load["tier_code"].alias("tier_at_load"),
        at_load["country"].alias("country_at_load"),
        "current_tier", "current_country",
    )
