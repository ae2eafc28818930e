"""Declared tests of published tables, chosen by layer and run with one scan for all row tests of a table."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.operators.checks import keys_in_several, repeated_values, status_of
from feedwright.plans.members import COUNTRY_MARTS
from feedwright.plans.redemptions import VALID_STATUSES

NOT_NULL, UNIQUE, ACCEPTED, ONE_COUNTRY = "not_null", "unique", "accepted_values", "member_in_one_country"
MARTS = "marts"

PARTNER_TYPES = ("INTERNAL", "ALLIANCE_PARTNER")
COUNTRIES = tuple(COUNTRY_MARTS)


@dataclass(frozen=True)
class ColumnTest:
    layer: str
    table: str
    name: str
    column: str
    accepted: tuple[str, ...] = ()


def _tests(layer: str, table: str, unique: list[str], not_null: list[str], accepted: dict[str, tuple]) -> list[ColumnTest]:
    return [
        *(ColumnTest(layer, table, UNIQUE, c) for c in unique),
        *(ColumnTest(layer, table, NOT_NULL, c) for c in not_null),
        *(ColumnTest(layer, table, ACCEPTED, c, tuple(values)) for c, values in accepted.items()),
    ]


TESTS = [
    *(
        test
        for code, table in COUNTRY_MARTS.items()
        for test in _tests(MARTS, table, ["member_id"], ["member_id", "country"], {"country": (code,)})
    ),
    *_tests(
        MARTS, "fct_member_redemptions", ["txn_id"],
        ["txn_id", "member_id", "partner_type", "miles_redeemed", "redemption_status", "member_country"],
        {
            "partner_type": PARTNER_TYPES, "redemption_status": VALID_STATUSES,
            "member_country": COUNTRIES, "was_stale_at_redemption": ("Y", "N"),
        },
    ),
    *_tests(
        MARTS, "agg_country_redemption_summary", [],
        ["member_country", "partner", "partner_type", "redemption_status", "total_transactions", "total_miles_redeemed"],
        {"member_country": COUNTRIES, "partner_type": PARTNER_TYPES, "redemption_status": VALID_STATUSES},
    ),
    ColumnTest(MARTS, "country_member_tables", ONE_COUNTRY, "member_id"),
]

_RESULT = ["test_name", "table_name", "column_name", "failures"]


def _row_failures(rows: DataFrame, table: str, tests: list[ColumnTest]) -> DataFrame:
    """Failures of the not-null and accepted-value tests of one table that fail, from one scan.

    Only failing values leave a row, so a table that passes sends next to nothing on.
    """
    def failing(test: ColumnTest):
        value = F.col(test.column)
        wrong = value.isNull() if test.name == NOT_NULL else ~value.isin(*test.accepted)
        return F.when(wrong, F.struct(F.lit(test.name).alias("test_name"), F.lit(test.column).alias("column_name"), value.cast("string").alias("value")))

    found = rows.select(F.inline(F.array_compact(F.array(*map(failing, tests)))))
    values = found.groupBy("test_name", "column_name", "value").agg(F.count("*").alias("n"))
    # A NULL fails once per row, a value outside its list once in all.
    failures = F.sum(F.when(F.col("test_name") == NOT_NULL, F.col("n")).otherwise(1))
    return values.groupBy("test_name", "column_name").agg(failures.alias("failures")).select("test_name", F.lit(table).alias("table_name"), "column_name", "failures")


def run_tests(table: Callable[[str], DataFrame], layer: str = MARTS) -> DataFrame:
    """One row per test declared for `layer`: its failures, and PASS or FAIL.

    `table` gives a stored table by its name. Tests of other layers, and tables without a test in
    this one, are not touched. NULL passes all tests but not-null.
    """
    chosen = [t for t in TESTS if t.layer == layer]
    frames = []
    for name in dict.fromkeys(t.table for t in chosen):
        own = [t for t in chosen if t.table == name]
        by_row = [t for t in own if t.name in (NOT_NULL, ACCEPTED)]
        if by_row:
            frames.append(_row_failures(table(name), name, by_row))
        for test in own:
            if test.name == UNIQUE:
                failures = repeated_values(table(name), name, test.column)
            elif test.name == ONE_COUNTRY:
                failures = keys_in_several({t: table(t) for t in COUNTRY_MARTS.values()}, test.column)
            else:
                continue
            count = failures.agg(F.count("*").alias("failures"))
            frames.append(count.select(F.lit(test.name).alias("test_name"), F.lit(name).alias("table_name"), F.lit(test.column).alias("column_name"), "failures"))
    failed = reduce(DataFrame.unionByName, frames)
    declared = failed.sparkSession.createDataFrame([(t.name, t.table, t.column) for t in chosen], ", ".join(f"{c} string" for c in _RESULT[:3]))
    failures = F.coalesce(F.col("failures"), F.lit(0)).cast("bigint")
    return declared.join(failed, _RESULT[:3], "left").select(*_RESULT[:3], failures.alias("failures"), status_of(failures).alias("status"))


#: Tables whose readers must find all of them of one build, or none; and what a table is computed from.
TOGETHER = tuple(COUNTRY_MARTS.values())
BUILT_ON = {"agg_country_redemption_summary": ("fct_member_redemptions",)}


def publishing_outcomes(results: DataFrame) -> dict[str, tuple[int, str]]:
    """Per mart table: its failed tests, and whether it is published, held back, or skipped for another.

    The test results are a fixed list, one row per declared test.
    """
    failed = dict.fromkeys([*TOGETHER, *(t.table for t in TESTS if t.table not in ("country_member_tables", *TOGETHER))], 0)
    for row in results.where("failures > 0").collect():
        for name in TOGETHER if row["table_name"] == "country_member_tables" else [row["table_name"]]:
            failed[name] += 1
    hangs_on = BUILT_ON | {name: TOGETHER for name in TOGETHER}
    blocked = lambda name: any(failed[other] for other in hangs_on.get(name, ()))
    return {name: (n, "held_back" if n else "skipped" if blocked(name) else "published") for name, n in failed.items()}
