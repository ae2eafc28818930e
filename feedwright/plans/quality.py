"""The data-quality suite of the loyalty tables: declared not-null, unique and accepted-value
columns, the referential and exclusivity checks, and one report row per check."""

from __future__ import annotations

from functools import reduce
from typing import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.operators import checks
from feedwright.plans.members import COUNTRY_MARTS, VALID_ACTIVE_FLAGS, VALID_TIERS
from feedwright.plans.redemptions import VALID_STATUSES

Tables = Callable[[str], DataFrame]

NOT_NULL = {
    "raw_redemption_feed": ["txn_id", "member_id", "ingestion_timestamp", "source_file_name"],
    "stg_members": ["member_id", "member_name", "enrollment_date", "country", "tier_code", "is_active"],
    "stg_redemptions": ["txn_id", "member_id", "txn_date", "miles_redeemed", "status"],
    "fct_member_redemptions": ["txn_id", "member_id", "partner", "partner_type", "redemption_status"],
    "agg_country_redemption_summary": ["member_country", "partner", "partner_type", "redemption_status"],
}

ORPHAN_KEY = "source_file_name|txn_id"

# (table, column): a column name, or the orphan table's composite key joined with '|'.
UNIQUE = [
    ("raw_redemption_feed", "txn_id"),
    ("stg_members", "member_id"),
    ("stg_redemptions", "txn_id"),
    ("quarantine_redemptions", "quarantine_record_id"),
    ("orphan_redemptions", ORPHAN_KEY),
    ("fct_member_redemptions", "txn_id"),
    ("country_member_tables", "member_id"),
]

AGE_GROUPS = ["Under 25", "25-39", "40-59", "60+"]

ACCEPTED = [
    ("stg_members", "tier_code", list(VALID_TIERS)),
    ("stg_members", "is_active", list(VALID_ACTIVE_FLAGS)),
    ("stg_members", "stale_member", ["Y", "N"]),
    ("stg_redemptions", "status", list(VALID_STATUSES)),
    ("fct_member_redemptions", "partner_type", ["INTERNAL", "ALLIANCE_PARTNER"]),
    ("fct_member_redemptions", "member_age_group", AGE_GROUPS),
    ("fct_member_redemptions", "was_stale_at_redemption", ["Y", "N"]),
]

# Declared widths of the member table, in characters.
MEMBER_WIDTHS = {
    "member_name": 255,
    "member_id": 18,
    "tier_code": 5,
    "agent_name": 255,
    "state": 5,
    "country": 3,
    "is_active": 1,
    "stale_member": 1,
}


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def check_not_null(tables: Tables) -> DataFrame:
    counts = _union([checks.null_counts(tables(t), t, cols) for t, cols in NOT_NULL.items()])
    return counts.where(F.col("failures") > 0)


def _unique_check(tables: Tables, table: str, column: str) -> DataFrame:
    if column == ORPHAN_KEY:
        value = F.concat_ws("|", F.col("source_file_name"), F.col("txn_id"))
        return checks.repeated_values(tables(table), table, column, value)
    return checks.repeated_values(tables(table), table, column)


def check_unique(tables: Tables) -> DataFrame:
    return _union([_unique_check(tables, t, c) for t, c in UNIQUE])


def check_accepted_values(tables: Tables) -> DataFrame:
    return _union([checks.values_outside(tables(t), t, c, vals) for t, c, vals in ACCEPTED])


def check_redemptions_have_member(tables: Tables) -> DataFrame:
    return checks.missing_references(
        tables("stg_redemptions"), tables("stg_members"), "member_id"
    ).select("txn_id", "member_id")


def check_clean_not_quarantined(tables: Tables) -> DataFrame:
    keys = ["source_file_name", "source_file_row_number"]
    return checks.overlapping_rows(tables("stg_members"), tables("quarantine_members"), keys).select(
        *keys, "member_id"
    )


def check_member_in_one_country(tables: Tables) -> DataFrame:
    marts = tables("country_member_tables")
    per_table = {t: marts.where(F.col("mart_table") == t) for t in COUNTRY_MARTS.values()}
    return checks.keys_in_several(per_table, "member_id", "mart_table")


def check_table_contract(tables: Tables) -> DataFrame:
    return checks.width_violations(tables("stg_members"), "member_id", MEMBER_WIDTHS)


SINGULAR_CHECKS = {
    "check_redemptions_have_member": ("stg_redemptions", check_redemptions_have_member),
    "check_clean_not_quarantined": ("stg_members", check_clean_not_quarantined),
    "check_member_in_one_country": ("country_member_tables", check_member_in_one_country),
    "check_table_contract": ("stg_members", check_table_contract),
}


def _report_row(check: str, table: str, column: str | None, failures: DataFrame) -> DataFrame:
    return failures.agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(check).alias("check_name"),
        F.lit(table).alias("table_name"),
        F.lit(column).cast("string").alias("column_name"),
        "failures",
    )


def data_quality_report(tables: Tables) -> DataFrame:
    """One row per check with its failure count and PASS or FAIL; checks report, they do not stop a build."""
    rows = [
        checks.null_counts(tables(t), t, cols).select(
            F.lit("check_not_null").alias("check_name"), "table_name", "column_name", "failures"
        )
        for t, cols in NOT_NULL.items()
    ]
    rows += [_report_row("check_unique", t, c, _unique_check(tables, t, c)) for t, c in UNIQUE]
    rows += [
        _report_row("check_accepted_values", t, c, checks.values_outside(tables(t), t, c, vals))
        for t, c, vals in ACCEPTED
    ]
    rows += [_report_row(name, table, None, fn(tables)) for name, (table, fn) in SINGULAR_CHECKS.items()]
    report = _union(rows)
    return report.withColumn("failures", F.col("failures").cast("bigint")).withColumn(
        "status", checks.status_of(F.col("failures"))
    )


SEED_RULES = ["not_null", "unique_alias", "not_normalised", "bad_standard_code", "name_conflict"]


def check_seed_aliases(seed: DataFrame) -> DataFrame:
    """(raw_country_code, rule) for each alias row breaking a seed rule."""
    columns = ["raw_country_code", "standard_country_code", "country_name"]
    code = F.col("raw_country_code")
    repeated = seed.groupBy(F.col("raw_country_code").alias("_code")).agg(
        F.count(F.lit(1)).alias("_copies")
    )
    names = seed.groupBy(F.col("standard_country_code").alias("_standard")).agg(
        F.count_distinct("country_name").alias("_names")
    )
    flagged = seed.join(repeated, code.eqNullSafe(F.col("_code")), "left").join(
        names, F.col("standard_country_code").eqNullSafe(F.col("_standard")), "left"
    )
    broken = {
        "not_null": F.greatest(
            *[F.coalesce(F.col(c), F.lit("")) == F.lit("") for c in columns]
        ),
        "unique_alias": F.col("_copies") > 1,
        "not_normalised": ~code.eqNullSafe(F.upper(F.trim(code))),
        "bad_standard_code": ~F.coalesce(
            F.col("standard_country_code").rlike("^[A-Z]{3}$"), F.lit(False)
        ),
        "name_conflict": F.coalesce(F.col("_names") > 1, F.lit(False)),
    }
    rules = F.array(*[F.when(cond, F.lit(rule)) for rule, cond in broken.items()])
    return (
        flagged.select("raw_country_code", F.explode(F.array_compact(rules)).alias("rule"))
        .distinct()
    )
