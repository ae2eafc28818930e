"""Values that must come through exactly: JSON numbers, large means, clock times, number texts."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from feedwright.functions import parse_compact_date, parse_whole_number
from feedwright.functions.text import clock_text
from feedwright.plans.marts import rounded_mean
from feedwright.plans.redemptions import flatten_documents
from feedwright.sources.landing import classify_redemption_lines

# Made-up lines, some deliberately broken.
GOOD = [
    '{"a":1}',
    ' {"a":"x \\" 5, 6 ] }","b":[1,-2.50,3e5]} ',
    '{"member_id":123,"redemptions":[{"txn_id":"R 1, 2","miles_redeemed":12.50},{"txn_id":7,"miles_redeemed":1e3}]}',
]
BAD = [
    '{"a":1}{"b":2}', '{"a":1} junk}', '{"a":1},{"b":2}', '{"a":1},"end of line"', '{"a":01}', '{"a":1 2}', '{"a":1,5:2}', "{ 1 : 2}", '{"a":1, 2 :3}', '{"a":1.5, 2 :3}',
    '{"a":1}]', '[{"a":1}]', '"a"', "5", "", '{"a":"\x01"}', '{"a":-}', '{"a":1.}',
]


def test_a_line_is_one_json_object_or_rejected(spark):
    rows = spark.createDataFrame([(x,) for x in GOOD + BAD], "line string")
    read = {r.line: r.ok for r in classify_redemption_lines(rows).select("line", F.col("doc").isNotNull().alias("ok")).collect()}
    assert [x for x in GOOD if not read[x]] == [] and [x for x in BAD if read[x]] == []


def test_json_numbers_keep_their_text(spark):
    rows = spark.createDataFrame([(GOOD[2], None, "f", 1)], "line string, ingestion_timestamp timestamp_ntz, source_file_name string, source_file_row_number long")
    got = flatten_documents(classify_redemption_lines(rows)).select("member_id", "txn_id", "miles_redeemed").collect()
    assert [tuple(r) for r in got] == [("123", "R 1, 2", "12.50"), ("123", "7", "1e3")]


@pytest.mark.parametrize(
    ("total", "rows", "mean"),
    [("99999999999999999999", 1, "99999999999999999999.00"), ("10", 3, "3.33"), ("-5", 1000, "-0.01"), ("2", 3, "0.67"), ("1999", 1000, "2.00")],
)
def test_mean_of_large_and_halfway_amounts(spark, total, rows, mean):
    one = spark.createDataFrame([(decimal.Decimal(total), rows)], "t decimal(38,0), n long")
    assert one.select(rounded_mean("t", "n")).first()[0] == decimal.Decimal(mean)


def test_clock_text_ignores_the_session_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 02:00 doesn't exist on this day in New York
        rows = spark.createDataFrame([("2024-03-10 02:00:00",), ("2024-03-10 02:00:00.0625",)], "t string").select(F.col("t").cast("timestamp_ntz").alias("t"))
        got = [tuple(r) for r in rows.select(clock_text(F.col("t")), clock_text(F.col("t"), 3)).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == [("2024-03-10 02:00:00", "2024-03-10 02:00:00.000"), ("2024-03-10 02:00:00", "2024-03-10 02:00:00.062")]
    assert dt.datetime.fromisoformat(got[0][0]).hour == 2


def test_trailing_line_feed_is_no_part_of_a_number_or_date(spark):
    rows = spark.createDataFrame([("12\n", "20240105\n"), ("12", "20240105")], "n string, d string")
    got = rows.select(parse_whole_number(F.col("n")), parse_compact_date(F.col("d"))).collect()
    assert tuple(got[0]) == (None, None) and tuple(got[1]) == (decimal.Decimal(12), dt.date(2024, 1, 5))
