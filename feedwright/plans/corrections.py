"""Repairs of stored tables after the fact: replayed orphans, a changed alias seed, a post code backfill.

Each repair works on the rows that the change touches and leaves the stored tables as a full rebuild
would: what was fixed moves on, what wasn't stays, and repeating a repair changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.operators.latest import latest_per_key
from feedwright.operators.lookup import normalise_code
from feedwright.operators.rules import CLEAN, QUARANTINED, UNROUTED, RuleSet
from feedwright.operators.skew import join_dimension
from feedwright.plans import members, redemptions
from feedwright.session import wall_clock

WAITING = "WAITING"
REPLAYED = "REPLAYED"
SUPERSEDED = "SUPERSEDED"


def restage_transactions(stored: DataFrame, routed: DataFrame, clean_members: DataFrame, txn_ids: DataFrame) -> DataFrame:
    """The stored clean transactions, those named in `txn_ids` computed anew from the merged feed.

    `routed` is the typed and routed feed. A named transaction without a valid version or a clean
    member leaves the table; all others keep their stored row.
    """
    named = txn_ids.where(F.col("txn_id").isNotNull()).distinct()
    versions = routed.join(named, "txn_id", "left_semi")
    anew = redemptions.stg_redemptions(redemptions.attach_members(versions, clean_members))
    return stored.join(named, "txn_id", "left_anti").unionByName(anew.select(*stored.columns))


def recovered_orphans(orphans: DataFrame, clean_members: DataFrame) -> DataFrame:
    """Orphans not replayed yet whose member is clean now."""
    waiting = orphans.where(F.coalesce(F.col("replay_status"), F.lit(WAITING)) == WAITING)
    return join_dimension(waiting, clean_members.select("member_id"), "member_id", "left_semi")


def replay_marks(orphans: DataFrame, clean_members: DataFrame, stg_redemptions: DataFrame, run_ts) -> DataFrame:
    """The orphans whose replay status changes, with their new status; `stg_redemptions` holds the replayed rows.

    An orphan is replayed when the clean table has its very version, and superseded when its member
    is clean but a later version, valid or not, took its place.
    """
    old = F.coalesce(F.col("replay_status"), F.lit(WAITING))
    known = clean_members.select("member_id", F.lit(True).alias("_known"))
    placed = stg_redemptions.select("txn_id", "member_id", "source_file_name", F.lit(True).alias("_placed"))
    judged = join_dimension(orphans, known, "member_id", "left").join(placed, ["txn_id", "member_id", "source_file_name"], "left")
    new = F.when(F.col("_known").isNull(), WAITING).when(F.col("_placed"), REPLAYED).otherwise(SUPERSEDED)
    status = F.when(old == WAITING, new).otherwise(old)
    changed = judged.withColumn("_new", status).where(~F.col("_new").eqNullSafe(F.col("replay_status")))
    results = {"replay_status": F.col("_new"), "replayed_at": F.when(F.col("_new") == REPLAYED, wall_clock(run_ts))}
    return changed.select(*(results.get(c, F.col(c)).alias(c) for c in orphans.columns))


def extended_aliases(aliases: DataFrame, added: dict[str, str]) -> DataFrame:
    """The alias seed with the `added` aliases (alias to standard code) that it doesn't hold yet."""
    spark = aliases.sparkSession
    new = spark.createDataFrame(list(added.items()), "raw_country_code string, standard_country_code string")
    names = aliases.groupBy("standard_country_code").agg(F.min("country_name").alias("country_name"))
    missing = new.join(aliases, "raw_country_code", "left_anti").join(names, "standard_country_code", "left")
    return aliases.unionByName(missing.select(*aliases.columns))


#: Landed column -> the dead-letter column that keeps its value.
_KEPT_AS = {
    "member_id": "member_id_raw", "enrollment_date": "enrollment_date_raw", "last_flight_date": "last_flight_date_raw",
    "dob": "dob_raw", "post_code": "post_code_raw",
}


def reroute_countries(quarantined: DataFrame, aliases: DataFrame, codes: list[str], as_of) -> DataFrame:
    """Quarantined member rows whose country is one of `codes`, typed and routed again with the seed `aliases`."""
    touched = quarantined.where(normalise_code(F.col("country")).isin(codes))
    kept = [c for c in members.QUARANTINE_MEMBER_COLUMNS if c not in (*_KEPT_AS.values(), "quarantine_reason", "quarantined_at")]
    landed = touched.select(*kept, *(F.col(old).alias(new) for new, old in _KEPT_AS.items()))
    return members.route_members(members.type_members(landed, aliases, as_of), as_of)


def with_released(clean_members: DataFrame, rerouted: DataFrame) -> DataFrame:
    """The clean member table after the rows that now pass have competed with the stored ones."""
    released = rerouted.where(F.col("routing") == CLEAN).select(*members.MEMBER_COLUMNS)
    versions = clean_members.unionByName(released)
    return latest_per_key(versions, ["member_id"], members.member_recency()).select(*members.MEMBER_COLUMNS)


_LINE = ["source_file_name", "source_file_row_number"]


def reroute_outcomes(rerouted: DataFrame, clean_members: DataFrame) -> DataFrame:
    """What became of each rerouted line; `clean_members` is the table with the released rows."""
    kept = clean_members.select(*_LINE, "member_id", F.lit(True).alias("_kept"))
    outcome = (
        F.when(F.col("routing") == QUARANTINED, QUARANTINED)
        .when(F.col("routing") == UNROUTED, UNROUTED)
        .when(F.col("_kept"), "clean_kept")
        .otherwise("clean_superseded")
    )
    reason = F.when(F.col("routing") == QUARANTINED, RuleSet.reason(F.col("failed_rules")))
    joined = rerouted.join(kept, [*_LINE, "member_id"], "left")
    return joined.select(*_LINE, "member_id", "country", outcome.alias("outcome"), reason.alias("remaining_reason"))


def still_quarantined(quarantined: DataFrame, rerouted: DataFrame, run_ts) -> DataFrame:
    """The member dead letters without the lines that were released, the others of them with their new reason."""
    failing = members.quarantine_members(rerouted, run_ts)
    rest = quarantined.join(rerouted.select(*_LINE), _LINE, "left_anti")
    return rest.unionByName(failing.select(*quarantined.columns))


def backfill_outcomes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per member of `before`: whether the same line is kept in `after`, and the post code it now has."""
    old = before.select("member_id", *(F.col(c).alias(f"_{c}") for c in _LINE))
    now = after.select("member_id", "post_code", *_LINE)
    same = (F.col("_source_file_name") == F.col("source_file_name")) & (F.col("_source_file_row_number") == F.col("source_file_row_number"))
    outcome = (
        F.when(F.col("source_file_name").isNull(), "lost")
        .when(~same, "other_record")
        .when(F.col("post_code").isNotNull(), "filled")
        .otherwise("unchanged")
    )
    return old.join(now, "member_id", "left").select("member_id", outcome.alias("outcome"), "post_code", *_LINE)


def late_redemptions(stg: DataFrame, flattened: DataFrame, state: DataFrame, files: DataFrame, late: F.Column) -> DataFrame:
    """Clean transactions whose every version came in files for which `late` holds, with `first_ingested`.

    Versions are all rows of the feeds and of the earlier stored state, valid or not; the state's are on
    time. Only one flag and one time per transaction are joined to the clean table.
    """
    name, ingested = F.trim(F.col("txn_id")).alias("txn_id"), F.col("ingestion_timestamp")
    flags = files.select(F.col("file_path").alias("source_file_name"), late.alias("_late"))
    sent = flattened.select(name, ingested, "source_file_name").join(flags, "source_file_name").drop("source_file_name")
    stored = state.select(name, ingested, F.lit(False).alias("_late"))
    per_txn = sent.unionByName(stored).groupBy("txn_id").agg(F.min("_late").alias("_late"), F.min("ingestion_timestamp").alias("first_ingested"))
    return stg.join(per_txn.where("_late").drop("_late"), "txn_id")


def late_by_month(late: DataFrame) -> DataFrame:
    """Late transactions per month, and what they add after the end of the next month's first day."""
    month = F.trunc("txn_date", "month").cast("date")
    added = F.to_date("first_ingested") > F.add_months("txn_month", 1)
    miles = lambda value: F.coalesce(F.sum(value), F.lit(0)).cast("decimal(38,0)")
    return late.withColumn("txn_month", month).groupBy("txn_month").agg(
        F.count(F.lit(1)).alias("late_transactions"),
        miles(F.col("miles_redeemed")).alias("late_miles"),
        F.count_if(added).alias("added_transactions"),
        miles(F.when(added, F.col("miles_redeemed"))).alias("added_miles"),
    )

