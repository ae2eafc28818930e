"""Every check is run on tables built here to break it, so an empty result is never the only evidence."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from feedwright import jobs
from feedwright.plans import quality

D = dt.date(2024, 1, 1)
TS = dt.datetime(2024, 1, 2, 2, 0)

MEMBER_SCHEMA = (
    "member_id string, member_name string, enrollment_date date, last_flight_date date, dob date, "
    "tier_code string, country string, is_active string, agent_name string, state string, "
    "post_code decimal(38,0), age int, stale_member string, ingestion_timestamp timestamp_ntz, "
    "source_file_name string, source_file_row_number bigint"
)


def member(spark, member_id, country="USA", tier="GLD", name="N", row=2):
    return spark.createDataFrame(
        [(member_id, name, D, D, D, tier, country, "A", "agent", "CA", None, 30, "N", TS, "f", row)],
        MEMBER_SCHEMA,
    )


def broken_tables(spark):
    members = member(spark, "1").unionByName(member(spark, "1", row=3)).unionByName(
        member(spark, "2", tier="GOLD", name="x" * 300)
    ).unionByName(member(spark, None, row=9))
    stg_r = spark.createDataFrame(
        [("T1", "1", "COMPLETED"), ("T1", "9", "LOST"), ("T2", None, None)],
        "txn_id string, member_id string, status string",
    )
    quarantine_m = spark.createDataFrame([("f", 3)], "source_file_name string, source_file_row_number bigint")
    marts = members.where(F.col("member_id") == "1").limit(1).withColumn("mart_table", F.lit("table_usa")).unionByName(
        members.where(F.col("member_id") == "1").limit(1).withColumn("mart_table", F.lit("table_india"))
    )
    tables = {
        "stg_members": members,
        "stg_redemptions": stg_r,
        "quarantine_members": quarantine_m,
        "country_member_tables": marts,
    }
    return lambda name: tables[name]


def test_singular_checks_find_their_violations(spark):
    t = broken_tables(spark)
    got = sorted((tuple(r) for r in quality.check_redemptions_have_member(t).collect()), key=str)
    assert got == [("T1", "9"), ("T2", None)]
    assert [tuple(r) for r in quality.check_clean_not_quarantined(t).collect()] == [("f", 3, "1")]
    assert [tuple(r) for r in quality.check_member_in_one_country(t).collect()] == [("1", 2)]
    widths = sorted(tuple(r) for r in quality.check_table_contract(t).collect())
    assert widths == [("2", "member_name", 300, 255)]


def test_column_checks_report_nulls_repeats_and_unexpected_values(spark):
    t = broken_tables(spark)
    from feedwright.operators import checks

    nulls = {tuple(r)[:2]: r["failures"] for r in checks.null_counts(t("stg_members"), "stg_members", ["member_id", "tier_code"]).collect()}
    assert nulls == {("stg_members", "member_id"): 1, ("stg_members", "tier_code"): 0}
    repeated = [tuple(r) for r in checks.repeated_values(t("stg_members"), "stg_members", "member_id").collect()]
    assert repeated == [("stg_members", "member_id", "1", 2)]
    outside = sorted(tuple(r) for r in checks.values_outside(t("stg_redemptions"), "stg_redemptions", "status", ["COMPLETED"]).collect())
    assert outside == [("stg_redemptions", "status", "LOST", 1)]


def test_seed_check_flags_each_broken_alias(spark):
    seed = spark.createDataFrame(
        [("US", "USA", "United States"), ("US", "USA", "United States"), ("in", "IND", "India"),
         ("IN ", "IND", "Bharat"), ("ZZ", "Z1", "Nowhere"), ("XX", None, "X")],
        "raw_country_code string, standard_country_code string, country_name string",
    )
    got = sorted((tuple(r) for r in quality.check_seed_aliases(seed).collect()), key=str)
    assert got == sorted(
        [("US", "unique_alias"), ("in", "not_normalised"), ("in", "name_conflict"),
         ("IN ", "not_normalised"), ("IN ", "name_conflict"), ("ZZ", "bad_standard_code"),
         ("XX", "not_null"), ("XX", "bad_standard_code")],
        key=str,
    )


def test_dead_letter_tables_report_every_declared_test(spark, odd):
    got = {(r.test_name, r.table_name, r.column_name): r for r in jobs.check_dead_letter_tables(spark, odd).collect()}
    assert len(got) == 15
    letters = jobs.quarantine_redemptions(spark, odd)
    repeated = letters.groupBy("quarantine_record_id").count().where("count > 1").count()
    unique = got["unique", "quarantine_redemptions", "quarantine_record_id"]
    assert (unique.failures, unique.status) == (repeated, "FAIL" if repeated else "PASS")
    assert all((r.status == "PASS") == (r.failures == 0) for r in got.values())
