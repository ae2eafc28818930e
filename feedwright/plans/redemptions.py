"""Redemption transactions: flattening, the merged feed, typing, routing and dead letters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwright.functions import parse_compact_date, parse_whole_number, trim_spaces
from feedwright.functions.text import clock_text
from feedwright.operators.latest import latest_per_key, merge_latest
from feedwright.operators.merge import conform
from feedwright.operators.rules import CLEAN, QUARANTINED, UNROUTED, Rule, RuleSet
from feedwright.operators.skew import join_dimension
from feedwright.session import wall_clock
from feedwright.sources.landing import json_object

VALID_STATUSES = ("COMPLETED", "PENDING", "CANCELLED")

FEED_SCHEMA = [
    ("txn_id", "string"),
    ("member_id", "string"),
    ("feed_date", "string"),
    ("txn_date", "string"),
    ("partner", "string"),
    ("miles_redeemed", "string"),
    ("status", "string"),
    ("ingestion_timestamp", "timestamp_ntz"),
    ("source_file_name", "string"),
    ("source_file_row_number", "bigint"),
    ("array_position", "int"),
]
FEED_COLUMNS = [name for name, _ in FEED_SCHEMA]
SYNCED_STATE_COLUMNS = FEED_COLUMNS[:9]

TYPED_COLUMNS = FEED_COLUMNS
STG_REDEMPTION_COLUMNS = FEED_COLUMNS[:9]
ORPHAN_COLUMNS = STG_REDEMPTION_COLUMNS + ["orphan_reason", "detected_at"]
QUARANTINE_REDEMPTION_COLUMNS = [
    "quarantine_record_id", "txn_id_raw", "member_id_raw", "feed_date_raw", "txn_date_raw",
    "partner", "miles_redeemed_raw", "status_raw", "ingestion_timestamp", "source_file_name",
    "quarantine_reason", "quarantined_at",
]

MEMBER_QUARANTINED = "MEMBER_EXISTS_BUT_CURRENTLY_QUARANTINED"
MEMBER_UNKNOWN = "MEMBER_NOT_ENROLLED_OR_UNKNOWN"

# Lineage order of transaction versions, latest first, NULL lowest. The status and the other
# fields only break ties between rows of the stored feed, which carry no line or position.
LINEAGE_COLUMNS = (
    "ingestion_timestamp", "source_file_name", "source_file_row_number", "array_position",
    "status", "member_id", "txn_date", "partner", "miles_redeemed", "feed_date",
)


def lineage_latest_first() -> list[Column]:
    return [F.desc_nulls_last(c) for c in LINEAGE_COLUMNS]


def _text(doc: Column, path: str) -> Column:
    """A JSON value as text: a string's decoded value, a number's JSON text, NULL when missing or null."""
    return F.try_variant_get(doc, path, "string")


TRANSACTION_FIELDS = ("txn_id", "txn_date", "partner", "miles_redeemed", "status")
_TRANSACTIONS_TYPE = "array<struct<{}>>".format(",".join(f"{f}:string" for f in TRANSACTION_FIELDS))


def _transactions(doc: Column) -> Column:
    """The `redemptions` array as structs of text fields, NULL when it is not an array.

    One cast reads every element; when an element is not an object the cast fails as a whole,
    and that document's elements are read one by one instead (a non-object element gives a
    row of NULLs).
    """
    typed = F.try_variant_get(doc, "$.redemptions", _TRANSACTIONS_TYPE)
    generic = F.try_variant_get(doc, "$.redemptions", "array<variant>")
    one_by_one = F.transform(
        generic, lambda e: F.struct(*[_text(e, f"$.{f}").alias(f) for f in TRANSACTION_FIELDS])
    )
    return F.coalesce(typed, one_by_one)


def flatten_documents(docs: DataFrame) -> DataFrame:
    """One text row per element of each document's `redemptions` array.

    `docs` holds a parsed variant column `doc` and the lineage columns. A missing, null, empty
    or non-array value gives no rows; array_position is the element's 0-based index.
    """
    lineage = ("ingestion_timestamp", "source_file_name", "source_file_row_number")
    return flatten_fields(docs.select(*lineage, *document_fields(F.col("doc"))))


def document_fields(doc: Column) -> list[Column]:
    """What a transaction takes from its document: member_id, feed_date and the array `transactions`."""
    return [
        _text(doc, "$.member_id").alias("member_id"),
        _text(doc, "$.feed_date").alias("feed_date"),
        _transactions(doc).alias("transactions"),
    ]


def flatten_fields(docs: DataFrame) -> DataFrame:
    """flatten_documents over documents whose `document_fields` are read already."""
    exploded = docs.select(
        "member_id",
        "feed_date",
        "ingestion_timestamp",
        "source_file_name",
        "source_file_row_number",
        F.posexplode("transactions").alias("array_position", "txn"),
    )
    return exploded.select(
        F.col("txn.txn_id").alias("txn_id"),
        "member_id",
        "feed_date",
        F.col("txn.txn_date").alias("txn_date"),
        F.col("txn.partner").alias("partner"),
        F.col("txn.miles_redeemed").alias("miles_redeemed"),
        F.col("txn.status").alias("status"),
        "ingestion_timestamp",
        "source_file_name",
        "source_file_row_number",
        F.col("array_position").cast("int").alias("array_position"),
    )


def flatten_landed(landed: DataFrame) -> DataFrame:
    """flatten_documents over landed redemption rows (raw_payload holds the JSON text)."""
    return flatten_documents(landed.withColumn("doc", json_object(F.col("raw_payload"))))


def sync_state_schema(state: DataFrame) -> DataFrame:
    """The stored feed in the current layout: feed_date added as NULL, legacy columns dropped."""
    return conform(state, FEED_SCHEMA[:9])


def stored_feed(state: DataFrame) -> DataFrame:
    """The stored feed as merge candidates: current layout, no line number or array position."""
    return conform(state, FEED_SCHEMA)


def merge_feed(stored: DataFrame, flattened: DataFrame) -> DataFrame:
    """Merge flattened transactions into the stored feed by exact txn_id, latest version winning."""
    return merge_latest(stored, conform(flattened, FEED_SCHEMA), "txn_id", lineage_latest_first())


def type_redemptions(feed: DataFrame) -> DataFrame:
    """typed_redemption_records columns plus the feed's raw text as raw_*."""
    t = trim_spaces
    return feed.select(
        t(F.col("txn_id")).alias("txn_id"),
        t(F.col("member_id")).alias("member_id"),
        parse_compact_date(t(F.col("feed_date"))).alias("feed_date"),
        parse_compact_date(t(F.col("txn_date"))).alias("txn_date"),
        t(F.col("partner")).alias("partner"),
        parse_whole_number(F.col("miles_redeemed")).alias("miles_redeemed"),
        F.upper(t(F.col("status"))).alias("status"),
        "ingestion_timestamp",
        "source_file_name",
        "source_file_row_number",
        "array_position",
        *[F.col(c).alias(f"raw_{c}") for c in FEED_COLUMNS[:7]],
    )


def redemption_rules() -> RuleSet:
    c = F.col
    return RuleSet(
        [
            Rule("R01:TXN_ID_NULL_OR_EMPTY", F.coalesce(c("txn_id") != F.lit(""), F.lit(False))),
            Rule("R02:MEMBER_ID_NULL_OR_EMPTY", F.coalesce(c("member_id") != F.lit(""), F.lit(False))),
            Rule("R03:TXN_DATE_UNPARSEABLE", c("txn_date").isNotNull()),
            Rule(
                "R04:MILES_REDEEMED_INVALID_OR_NON_POSITIVE",
                F.coalesce(c("miles_redeemed") > F.lit(0), F.lit(False)),
            ),
            Rule("R05:INVALID_STATUS", c("status").isin(*VALID_STATUSES)),
        ]
    )


def route_redemptions(typed: DataFrame) -> DataFrame:
    """Typed transactions with their routing; only quarantined ones keep the raw text, which no other table shows."""
    routed = redemption_rules().route(typed)
    failed = F.col("routing") == QUARANTINED
    return routed.withColumns({f"raw_{c}": F.when(failed, F.col(f"raw_{c}")) for c in FEED_COLUMNS[:7]})


def member_profiles(members: DataFrame) -> DataFrame:
    """stg_members reduced to the columns transactions carry, prefixed member_*, plus a match flag."""
    return members.select(
        "member_id",
        F.lit(True).alias("member_known"),
        F.col("member_name"),
        F.col("tier_code").alias("member_tier_code"),
        F.col("country").alias("member_country"),
        F.col("state").alias("member_state"),
        F.col("is_active").alias("member_is_active"),
        F.col("age").alias("member_age"),
        F.col("enrollment_date").alias("member_enrollment_date"),
        F.col("last_flight_date").alias("member_last_flight_date"),
    )


def attach_members(routed: DataFrame, members: DataFrame, hot_key_share: float | None = None) -> DataFrame:
    """Valid transactions (all rules true) with their clean member's profile, or member_known NULL.

    One skew-aware left join serves the clean table, the orphans and the fact, so the
    transactions are joined to the members once. The raw text serves the dead letters of failed
    rules only, so it isn't moved along.
    """
    valid = routed.where(F.col("routing") == CLEAN).drop(*[f"raw_{c}" for c in FEED_COLUMNS[:7]])
    return join_dimension(valid, member_profiles(members), "member_id", "left", hot_key_share)


def stg_redemptions(attached: DataFrame) -> DataFrame:
    """Valid transactions of clean members, one per trimmed txn_id, latest in lineage order.

    The member profile columns stay attached for the fact table.
    """
    known = attached.where(F.col("member_known"))
    return latest_per_key(known, ["txn_id"], lineage_latest_first())


def quarantine_redemptions(routed: DataFrame, run_ts) -> DataFrame:
    failed = routed.where(F.col("routing") == QUARANTINED)
    record_id = F.md5(
        F.concat_ws(
            "|",
            F.coalesce(F.col("raw_txn_id"), F.lit("")),
            F.coalesce(F.col("raw_member_id"), F.lit("")),
            F.coalesce(F.col("raw_txn_date"), F.lit("")),
            F.coalesce(F.col("source_file_name"), F.lit("")),
            F.coalesce(clock_text(F.col("ingestion_timestamp"), 3), F.lit("")),
        )
    )
    return failed.select(
        record_id.alias("quarantine_record_id"),
        F.col("raw_txn_id").alias("txn_id_raw"),
        F.col("raw_member_id").alias("member_id_raw"),
        F.col("raw_feed_date").alias("feed_date_raw"),
        F.col("raw_txn_date").alias("txn_date_raw"),
        F.col("raw_partner").alias("partner"),
        F.col("raw_miles_redeemed").alias("miles_redeemed_raw"),
        F.col("raw_status").alias("status_raw"),
        "ingestion_timestamp",
        "source_file_name",
        RuleSet.reason(F.col("failed_rules")).alias("quarantine_reason"),
        wall_clock(run_ts).alias("quarantined_at"),
    )


def orphan_redemptions(attached: DataFrame, quarantined_members: DataFrame, run_ts) -> DataFrame:
    """Valid transactions whose member is not clean, one per (file, txn_id), with the reason."""
    orphans = attached.where(F.col("member_known").isNull())
    latest = latest_per_key(
        orphans,
        ["source_file_name", "txn_id"],
        [F.desc_nulls_last("source_file_row_number"), F.desc_nulls_last("array_position")]
        + lineage_latest_first(),
    )
    held = (
        quarantined_members.where(F.col("member_id_raw").isNotNull())
        .select(F.col("member_id_raw").alias("member_id"))
        .distinct()
        .withColumn("_held", F.lit(True))
    )
    return join_dimension(latest, held, "member_id", "left").select(
        *STG_REDEMPTION_COLUMNS,
        F.when(F.col("_held"), F.lit(MEMBER_QUARANTINED))
        .otherwise(F.lit(MEMBER_UNKNOWN))
        .alias("orphan_reason"),
        wall_clock(run_ts).alias("detected_at"),
    )


def unrouted_redemptions(routed: DataFrame) -> DataFrame:
    return routed.where(F.col("routing") == UNROUTED).select(*TYPED_COLUMNS)


def redemption_rule_failures_by_file(routed: DataFrame) -> DataFrame:
    return (
        redemption_rules()
        .failures_by(routed, ["source_file_name"])
        .select("source_file_name", "rule_code", "failures", F.col("rows").alias("rows_in_file"))
    )
