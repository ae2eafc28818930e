"""Member records: typing, rule routing, the clean current member table and its dead letters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwright.functions import (
    calendar_age,
    parse_compact_date,
    parse_month_first_date,
    parse_whole_number,
    stale_flag,
    trim_spaces,
)
from feedwright.operators.latest import latest_per_key
from feedwright.operators.lookup import normalise_code, standardize
from feedwright.operators.rules import CLEAN, QUARANTINED, UNROUTED, Rule, RuleSet
from feedwright.session import wall_clock

VALID_TIERS = ("GLD", "SLV", "PLT", "BRZ")
VALID_ACTIVE_FLAGS = ("A", "I")

# Standard country code -> name of its country member mart.
COUNTRY_MARTS = {
    "IND": "table_india",
    "USA": "table_usa",
    "CAN": "table_canada",
    "AUS": "table_australia",
    "PHL": "table_philippines",
}

MEMBER_COLUMNS = [
    "member_id", "member_name", "enrollment_date", "last_flight_date", "dob", "tier_code",
    "country", "is_active", "agent_name", "state", "post_code", "age", "stale_member",
    "ingestion_timestamp", "source_file_name", "source_file_row_number",
]

QUARANTINE_MEMBER_COLUMNS = [
    "member_id_raw", "member_name", "enrollment_date_raw", "last_flight_date_raw", "dob_raw",
    "tier_code", "country", "is_active", "agent_name", "state", "post_code_raw",
    "ingestion_timestamp", "source_file_name", "source_file_row_number",
    "quarantine_reason", "quarantined_at",
]

# The landed text columns kept verbatim for dead letters.
_RAW = [
    "member_id", "member_name", "enrollment_date", "last_flight_date", "dob", "tier_code",
    "country", "is_active", "agent_name", "state", "post_code",
]


def _non_empty(c: Column) -> Column:
    return F.coalesce(c != F.lit(""), F.lit(False))


def member_rules(as_of: dt.date) -> RuleSet:
    """The eight member rules, in reporting order, over typed_member_records columns."""
    c = F.col
    return RuleSet(
        [
            Rule("R01:MEMBER_ID_NULL_OR_EMPTY", _non_empty(c("member_id"))),
            Rule("R02:MEMBER_NAME_NULL_OR_EMPTY", _non_empty(c("member_name"))),
            Rule("R03:ENROLLMENT_DATE_UNPARSEABLE", c("enrollment_date").isNotNull()),
            Rule("R04:INVALID_COUNTRY", c("country_matched")),
            Rule("R05:INVALID_TIER_CODE", c("tier_code").isin(*VALID_TIERS)),
            Rule(
                "R06:DOB_INVALID_OR_FUTURE",
                F.coalesce(c("dob") <= F.lit(as_of).cast("date"), F.lit(False)),
            ),
            Rule("R07:INVALID_IS_ACTIVE_FLAG", c("is_active").isin(*VALID_ACTIVE_FLAGS)),
            Rule(
                "R08:POST_CODE_NON_NUMERIC",
                c("raw_post_code").isNull()
                | (trim_spaces(c("raw_post_code")) == F.lit(""))
                | c("post_code").isNotNull(),
            ),
        ]
    )


def type_members(landed: DataFrame, aliases: DataFrame, as_of: dt.date) -> DataFrame:
    """typed_member_records columns plus `country_matched` and the landed values as raw_*."""
    std = standardize(
        landed, "country", aliases, "raw_country_code", "standard_country_code",
        standard="_standard_country", matched="country_matched",
    )
    dob = parse_month_first_date(F.col("dob"))
    last_flight = parse_compact_date(F.col("last_flight_date"))
    typed = std.select(
        trim_spaces(F.col("member_id")).alias("member_id"),
        trim_spaces(F.col("member_name")).alias("member_name"),
        parse_compact_date(F.col("enrollment_date")).alias("enrollment_date"),
        last_flight.alias("last_flight_date"),
        dob.alias("dob"),
        normalise_code(F.col("tier_code")).alias("tier_code"),
        F.coalesce(F.col("_standard_country"), normalise_code(F.col("country"))).alias("country"),
        normalise_code(F.col("is_active")).alias("is_active"),
        trim_spaces(F.col("agent_name")).alias("agent_name"),
        trim_spaces(F.col("state")).alias("state"),
        parse_whole_number(F.col("post_code")).alias("post_code"),
        "ingestion_timestamp",
        "source_file_name",
        "source_file_row_number",
        "country_matched",
        *[F.col(c).alias(f"raw_{c}") for c in _RAW],
    )
    return typed.withColumn("age", calendar_age(F.col("dob"), as_of)).withColumn(
        "stale_member", stale_flag(F.col("last_flight_date"), as_of)
    )


def typed_member_records(typed: DataFrame) -> DataFrame:
    return typed.select(*MEMBER_COLUMNS)


def route_members(typed: DataFrame, as_of: dt.date) -> DataFrame:
    """Typed members with `failed_rules` and `routing` (clean, quarantined, unrouted)."""
    return member_rules(as_of).route(typed)


# Latest-wins order of a member's clean rows: latest flight (NULL last), then latest load,
# then greatest file name and line number.
MEMBER_RECENCY_COLUMNS = (
    "last_flight_date", "ingestion_timestamp", "source_file_name", "source_file_row_number",
)


def member_recency() -> list[Column]:
    return [F.desc_nulls_last(c) for c in MEMBER_RECENCY_COLUMNS]


def stg_members(routed: DataFrame, *within: str) -> DataFrame:
    """One clean row per member_id (case-sensitive): an invalid newer row never displaces an older clean one.

    With columns in `within`, one for each of their values.
    """
    clean = routed.where(F.col("routing") == CLEAN)
    return latest_per_key(clean, ["member_id", *within], member_recency()).select(*MEMBER_COLUMNS)


def quarantine_members(routed: DataFrame, run_ts) -> DataFrame:
    """Landed rows failing at least one rule, with landed values and every failed code."""
    failed = routed.where(F.col("routing") == QUARANTINED)
    return failed.select(
        F.col("raw_member_id").alias("member_id_raw"),
        F.col("raw_member_name").alias("member_name"),
        F.col("raw_enrollment_date").alias("enrollment_date_raw"),
        F.col("raw_last_flight_date").alias("last_flight_date_raw"),
        F.col("raw_dob").alias("dob_raw"),
        F.col("raw_tier_code").alias("tier_code"),
        F.col("raw_country").alias("country"),
        F.col("raw_is_active").alias("is_active"),
        F.col("raw_agent_name").alias("agent_name"),
        F.col("raw_state").alias("state"),
        F.col("raw_post_code").alias("post_code_raw"),
        "ingestion_timestamp",
        "source_file_name",
        "source_file_row_number",
        RuleSet.reason(F.col("failed_rules")).alias("quarantine_reason"),
        wall_clock(run_ts).alias("quarantined_at"),
    )


def unrouted_members(routed: DataFrame, as_of: dt.date) -> DataFrame:
    """Rows neither clean nor quarantined: no rule is false but the tier or flag rule is unknown."""
    rules = member_rules(as_of)
    return routed.where(F.col("routing") == UNROUTED).select(
        "source_file_name",
        "source_file_row_number",
        "member_id",
        RuleSet.reason(rules.unknown_codes()).alias("unknown_rules"),
    )


def member_rule_failures_by_file(routed: DataFrame, as_of: dt.date) -> DataFrame:
    return (
        member_rules(as_of)
        .failures_by(routed, ["source_file_name"])
        .select("source_file_name", "rule_code", "failures", F.col("rows").alias("rows_in_file"))
    )


def standardize_country(landed: DataFrame, aliases: DataFrame) -> DataFrame:
    """Each distinct landed country value (NULL included) with its cleaned form and standard code."""
    values = landed.groupBy(F.col("country").alias("raw_country")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    std = standardize(
        values, "raw_country", aliases, "raw_country_code", "standard_country_code",
        standard="standard_country_code", matched="matched",
    )
    return std.select(
        "raw_country",
        normalise_code(F.col("raw_country")).alias("cleaned"),
        "standard_country_code",
        "matched",
        "rows",
    )


def member_country_moves(routed: DataFrame) -> DataFrame:
    """Members whose clean rows name several countries, with the first and the current one.

    One aggregation per member: the current country is taken with the same recency order as
    stg_members (max over a struct whose fields follow that order), so no join is needed.
    """
    clean = routed.where(F.col("routing") == CLEAN)
    agg = clean.groupBy("member_id").agg(
        F.array_sort(F.collect_set("country")).alias("countries"),
        F.min(
            F.struct("ingestion_timestamp", "source_file_name", "source_file_row_number", "country")
        ).alias("_first"),
        F.max(
            F.struct(
                "last_flight_date", "ingestion_timestamp", "source_file_name",
                "source_file_row_number", "country",
            )
        ).alias("_current"),
        F.count(F.lit(1)).alias("candidate_rows"),
    )
    return agg.where(F.size("countries") > 1).select(
        "member_id",
        "countries",
        F.col("_first.country").alias("first_country"),
        F.col("_current.country").alias("current_country"),
        "candidate_rows",
    )


def country_member_tables(members: DataFrame, run_ts) -> DataFrame:
    """Members of the five mart countries, each tagged with the mart table of their current country."""
    mart = None
    for code, table in COUNTRY_MARTS.items():
        mart = (F.when if mart is None else mart.when)(F.col("country") == code, F.lit(table))
    return members.where(F.col("country").isin(*COUNTRY_MARTS)).select(
        *MEMBER_COLUMNS,
        mart.alias("mart_table"),
        wall_clock(run_ts).alias("mart_loaded_at"),
    )
