"""Column functions on small rows built here, including odd values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from feedwright.functions import (
    age_group,
    calendar_age,
    clean_token,
    parse_compact_date,
    parse_month_first_date,
    parse_whole_number,
    partner_type,
    split_fields,
    field,
    stale_flag,
    tier_name,
    trim_blanks,
)


def one_column(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_clean_token_trims_spaces_only_and_maps_null_tokens(spark):
    got = one_column(spark, [" a ", "\ta\t", "", " ", "NULL", "null", "Null", None], clean_token)
    assert got == ["a", "\ta\t", None, None, None, None, "Null", None]


def test_split_fields_keeps_empty_pieces_and_short_records_give_null(spark):
    df = spark.createDataFrame([("|D|a||b",)], "line string")
    fields = split_fields(F.col("line"))
    row = df.select(F.size(fields), field(fields, 1), field(fields, 4), field(fields, 9)).first()
    assert tuple(row) == (5, "", "", None)


def test_compact_date_needs_eight_digits_and_a_real_date(spark):
    values = ["20240229", "20230229", "2024011", "202401011", "2024-01-01", "00000101", None, " 20240101"]
    got = one_column(spark, values, parse_compact_date)
    assert got == [dt.date(2024, 2, 29), None, None, None, None, None, None, None]


def test_month_first_date_restores_dropped_leading_zero(spark):
    values = ["3051985", "03051985", "13011990", "03-05-1985", " 3051985 ", "junk", None]
    got = one_column(spark, values, parse_month_first_date)
    assert got == [dt.date(1985, 3, 5), dt.date(1985, 3, 5), None, None, dt.date(1985, 3, 5), None, None]


def test_whole_number_rounds_half_away_from_zero_and_rejects_other_text(spark):
    values = ["500.5", "-0.5", "0.4", "12", " 7 ", "1e3", "1,000", ".5", "12.", "abc", "", None]
    got = one_column(spark, values, parse_whole_number)
    assert got == [Decimal(501), Decimal(-1), Decimal(0), Decimal(12), Decimal(7)] + [None] * 7


def test_age_counts_calendar_years_and_staleness_is_strictly_above_90_days(spark):
    as_of = dt.date(2024, 1, 31)
    df = spark.createDataFrame(
        [(dt.date(1999, 12, 31), dt.date(2023, 11, 2)), (dt.date(2000, 1, 15), dt.date(2023, 11, 1)), (None, None)],
        "dob date, last date",
    )
    rows = df.select(calendar_age(F.col("dob"), as_of), stale_flag(F.col("last"), as_of)).collect()
    assert [tuple(r) for r in rows] == [(25, "N"), (24, "Y"), (None, None)]


def test_derived_labels(spark):
    df = spark.createDataFrame(
        [("GLD", 24, " orbitmiles "), ("XXX", 25, "Orbit Miles"), ("BRZ", 60, None), ("PLT", 39, "OrbitMiles\t")],
        "tier string, age int, partner string",
    )
    rows = df.select(
        tier_name(F.col("tier")), age_group(F.col("age")), partner_type(F.col("partner"), "OrbitMiles")
    ).collect()
    assert [tuple(r) for r in rows] == [
        ("Gold", "Under 25", "INTERNAL"),
        ("Unknown", "25-39", "ALLIANCE_PARTNER"),
        ("Bronze", "60+", "ALLIANCE_PARTNER"),
        ("Platinum", "25-39", "ALLIANCE_PARTNER"),
    ]


def test_trim_blanks_removes_spaces_and_tabs(spark):
    assert one_column(spark, [" \tOrbit Miles\t "], trim_blanks) == ["Orbit Miles"]
