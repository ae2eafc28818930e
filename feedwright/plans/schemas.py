"""The declared columns of every staging and mart table: names, order, types and widths.

Tables are stored through `declared`, so a column that changes upstream cannot change a published one.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.operators.merge import conform
from feedwright.plans.members import COUNTRY_MARTS

_MEMBER = [
    ("member_id", "string"), ("member_name", "string"), ("enrollment_date", "date"), ("last_flight_date", "date"),
    ("dob", "date"), ("tier_code", "string"), ("country", "string"), ("is_active", "string"),
    ("agent_name", "string"), ("state", "string"), ("post_code", "decimal(38,0)"), ("age", "int"),
    ("stale_member", "string"), ("ingestion_timestamp", "timestamp_ntz"), ("source_file_name", "string"),
    ("source_file_row_number", "bigint"),
]
_LOADED_AT = ("mart_loaded_at", "timestamp_ntz")

TABLE_COLUMNS: dict[str, list[tuple[str, str]]] = {
    "stg_members": _MEMBER,
    "stg_redemptions": [
        ("txn_id", "string"), ("member_id", "string"), ("feed_date", "date"), ("txn_date", "date"),
        ("partner", "string"), ("miles_redeemed", "decimal(38,0)"), ("status", "string"),
        ("ingestion_timestamp", "timestamp_ntz"), ("source_file_name", "string"),
    ],
    # One stored table holds the five country tables, told apart by mart_table.
    "country_member_tables": [*_MEMBER, ("mart_table", "string"), _LOADED_AT],
    "fct_member_redemptions": [
        ("txn_id", "string"), ("member_id", "string"), ("feed_date", "date"), ("txn_date", "date"),
        ("partner", "string"), ("partner_type", "string"), ("miles_redeemed", "decimal(38,0)"),
        ("redemption_status", "string"), ("member_name", "string"), ("member_tier_code", "string"),
        ("member_tier_name", "string"), ("member_country", "string"), ("member_state", "string"),
        ("member_is_active", "string"), ("member_age", "int"), ("member_age_group", "string"),
        ("member_enrollment_date", "date"), ("member_last_flight_date", "date"),
        ("member_tenure_days_at_txn", "int"), ("days_since_last_flight_at_txn", "int"),
        ("was_stale_at_redemption", "string"), ("redemption_ingestion_timestamp", "timestamp_ntz"), _LOADED_AT,
    ],
    "agg_country_redemption_summary": [
        ("member_country", "string"), ("partner", "string"), ("partner_type", "string"), ("redemption_status", "string"),
        ("total_transactions", "bigint"), ("unique_redeeming_members", "bigint"), ("total_miles_redeemed", "decimal(38,0)"),
        ("avg_miles_per_txn", "decimal(38,2)"), ("min_miles_redeemed", "decimal(38,0)"), ("max_miles_redeemed", "decimal(38,0)"),
        ("stale_member_txn_count", "bigint"), ("stale_member_miles_redeemed", "decimal(38,0)"),
        ("earliest_txn_date", "date"), ("latest_txn_date", "date"), _LOADED_AT,
    ],
}

#: Widths in characters, the same with and without a leading `member_`.
WIDTHS = {
    "member_id": 18, "member_name": 255, "agent_name": 255, "tier_name": 20, "age_group": 20, "tier_code": 5,
    "state": 5, "country": 3, "is_active": 1, "stale_member": 1, "was_stale_at_redemption": 1,
}


def width_of(column: str) -> int | None:
    return WIDTHS.get(column, WIDTHS.get(column.removeprefix("member_")))


def declared(name: str, rows: DataFrame) -> DataFrame:
    """`rows` with the declared columns of table `name`; other tables pass as they are."""
    return conform(rows, TABLE_COLUMNS[name]) if name in TABLE_COLUMNS else rows


def published_tables(stored: Callable[[str], DataFrame]) -> dict[str, DataFrame]:
    """The staging and mart tables as readers know them, each country table by its own name."""
    tables = {name: stored(name) for name in TABLE_COLUMNS if name != "country_member_tables"}
    countries = stored("country_member_tables")
    return tables | {name: countries.where(F.col("mart_table") == name).drop("mart_table") for name in COUNTRY_MARTS.values()}


def column_report(name: str, rows: DataFrame) -> DataFrame:
    """Per column of a stored table: place, type, NULLs, declared width and values beyond it. One scan."""
    too_long = lambda c: F.count_if(F.char_length(c) > width_of(c)) if width_of(c) else F.lit(0).cast("bigint")
    counts = rows.agg(*(F.struct(F.count_if(F.col(f"`{c}`").isNull()).alias("n"), too_long(c).alias("long")).alias(c) for c in rows.columns))
    lines = [
        F.struct(
            F.lit(name).alias("table_name"),
            F.lit(position).alias("position"),
            F.lit(field.name).alias("column_name"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            F.col(field.name)["n"].alias("null_rows"),
            F.lit(width_of(field.name)).cast("int").alias("max_length"),
            F.col(field.name)["long"].alias("too_long_rows"),
        )
        for position, field in enumerate(rows.schema, 1)
    ]
    return counts.select(F.inline(F.array(*lines)))


def declared_table_schemas(stored: Callable[[str], DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, [column_report(name, rows) for name, rows in published_tables(stored).items()])
