"""SQL forms of the member attributes agree with the Column functions; the seed reader keeps types."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from feedwright.functions import calendar_age, parse_compact_date, parse_month_first_date, stale_flag
from feedwright.functions.sql import register_sql_functions
from feedwright.sources.seed import read_seed_csv


def test_sql_functions_match_column_functions(spark):
    register_sql_functions(spark)
    as_of = dt.date(2024, 7, 1)
    df = spark.createDataFrame(
        [("3051985", "20240301", dt.date(2024, 4, 1)), ("junk", "2024011", None), ("12312099", "00000101", dt.date(2024, 3, 1))],
        "dob string, d string, last date",
    )
    df.createOrReplaceTempView("odd_members")
    by_sql = spark.sql(
        "SELECT member_age(dob, DATE'2024-07-01') a, parse_compact_date(d) p, "
        "stale_member_flag(last, DATE'2024-07-01') s FROM odd_members"
    ).collect()
    by_columns = df.select(
        calendar_age(parse_month_first_date(F.col("dob")), as_of).alias("a"),
        parse_compact_date(F.col("d")).alias("p"),
        stale_flag(F.col("last"), as_of).alias("s"),
    ).collect()
    assert [tuple(r) for r in by_sql] == [tuple(r) for r in by_columns]


def test_seed_csv_reads_with_declared_types(spark):
    folder = tempfile.mkdtemp(prefix="seed-", dir="/tmp")
    path = os.path.join(folder, "aliases.csv")
    with open(path, "w") as f:
        f.write("raw_country_code,standard_country_code,country_name\nUS,USA,United States\n007,IND,India\n")
    rows = [tuple(r) for r in read_seed_csv(spark, path).collect()]
    assert rows == [("US", "USA", "United States"), ("007", "IND", "India")]
