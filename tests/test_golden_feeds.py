"""A small pair of load runs, built here, with every expected row written out.

The feeds are made up for the test. They include odd rows: padded and lower-case values,
null tokens, a 7-digit date of birth, an impossible date, a future birth date, an unknown
country, a missing tier, a repeated member with an older flight, a member who moved, an
unreadable JSON line, an empty transaction list, a resent transaction, id-less rows,
fractional and non-positive miles and a NULL status.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from feedwright.plans.build import LoyaltyBuild
from feedwright.session import RunContext
from feedwright.sources.feeds import FeedTables

AS_OF = dt.date(2024, 1, 31)
RUN_1 = dt.datetime(2024, 1, 15)
RUN_2 = dt.datetime(2024, 1, 16)

MEMBERS_1 = """|H|Name|Id|Enrolled|LastFlight|Tier|Agent|State|Country|DOB|Active
|D|Avery|101|20101012|20231102|GLD|Sam|CA|US|3051985|A
|D| Blair |102|20150601|20231001|slv|Sam|MH|in|12311999|a
|D|Casey|103|20180101|NULL|PLT|Kim|ON|CA|07041964|I
|D|Drew|104|20190101|20230601|BRZ|Kim|NSW|AU|01152000|A
|D|Eden|105|20201345|20230101|XXX|Kim|TX|ZZ|01012099|A
|D|Finley|106|20200101|20230101||Kim|TX|USA|01011990|A
|D||null|20200101|20230101|GLD|Kim|TX|USA|01011990|X
|D|Gray|107|20200101|20231101|GLD|Kim|WA|AUS|01011990|A"""

MEMBERS_2 = """|H|Name|Id|Enrolled|LastFlight|Tier|Agent|State|Country|DOB|Active
|D|Drew|104|20190101|20240112|BRZ|Kim|NCR|PHIL|01152000|A
|D|Avery|101|20101012|20220101|GLD|Sam|ON|CAN|3051985|A
|D|Blair|102|20150601|20240110|slv|Sam|MH|ZZ|12311999|A
|D|Eden|105|20200101|20230101|GLD|Kim|TX|ZZ|01011990|A"""

REDEMPTIONS_1 = """{"member_id":"101","feed_date":"20240115","redemptions":[{"txn_id":"T1","txn_date":"20240110","partner":"AeroLink","miles_redeemed":12000,"status":"COMPLETED"},{"txn_id":"T2","txn_date":"20240111","partner":"AeroLink","miles_redeemed":"500.5","status":"PENDING"}]}
{"member_id":"102","feed_date":"20240115","redemptions":[{"txn_id":"T3","txn_date":"20240110","partner":"SkyPoints","miles_redeemed":3000,"status":"completed"},{"txn_date":"bad","partner":"AeroLink","miles_redeemed":-5,"status":"LOST"}]}
{"member_id":"103","feed_date":"20240115","redemptions":[{"txn_id":"T4","txn_date":"20240110","partner":"StarFlyer","miles_redeemed":700,"status":"CANCELLED"},{"txn_id":"T5","txn_date":"20240110","partner":"StarFlyer","miles_redeemed":100,"status":null}]}
{"member_id":"104","feed_date":"20240115","redemptions":[{"txn_id":"T6","txn_date":"20240110","partner":"AeroLink","miles_redeemed":900,"status":"PENDING"}]}
{"member_id":"105","feed_date":"20240115","redemptions":[{"txn_id":"T7","txn_date":"20240110","partner":"AeroLink","miles_redeemed":100,"status":"COMPLETED"}]}
{"member_id":"999","feed_date":"20240115","redemptions":[{"txn_id":"T8","txn_date":"20240110","partner":"AeroLink","miles_redeemed":100,"status":"COMPLETED"}]}
{"feed_date":"20240115","redemptions":[{"txn_id":"T9","txn_date":"20240110","partner":"AeroLink","miles_redeemed":0.4,"status":"COMPLETED"}]}
{"member_id":"107","feed_date":"20240115","redemptions":[]}
{"member_id":"107","redemptions":["""

REDEMPTIONS_2 = """{"member_id":"101","feed_date":"20240116","redemptions":[{"txn_id":"T2","txn_date":"20240111","partner":"AeroLink","miles_redeemed":"500.5","status":"COMPLETED"}]}"""

# Country aliases of the test seed.
ALIASES = [
    ("USA", "USA", "United States"), ("US", "USA", "United States"),
    ("IND", "IND", "India"), ("IN", "IND", "India"),
    ("CAN", "CAN", "Canada"), ("CA", "CAN", "Canada"),
    ("AU", "AUS", "Australia"), ("AUS", "AUS", "Australia"),
    ("PHIL", "PHL", "Philippines"), ("PH", "PHL", "Philippines"), ("PHL", "PHL", "Philippines"),
]


def lines_of(path, text):
    return [(path, i + 1, line) for i, line in enumerate(text.split("\n"))]


@pytest.fixture(scope="module")
def build(spark):
    files = [
        ("members_1.txt", "member", "s1", dt.date(2024, 1, 14), RUN_1, RUN_1),
        ("members_2.txt", "member", "s1", dt.date(2024, 1, 15), RUN_2, RUN_2),
        ("redemptions_1.json", "redemption", "s1", dt.date(2024, 1, 14), RUN_1, RUN_1),
        ("redemptions_2.json", "redemption", "s1", dt.date(2024, 1, 15), RUN_2, RUN_2),
    ]
    line_schema = "file_path string, line_number bigint, line string"
    inputs = FeedTables(
        feed_files=spark.createDataFrame(
            files,
            "file_path string, feed string, source_system string, file_date date, "
            "delivered_at timestamp_ntz, load_run_at timestamp_ntz",
        ),
        member_lines=spark.createDataFrame(
            lines_of("members_1.txt", MEMBERS_1) + lines_of("members_2.txt", MEMBERS_2), line_schema
        ),
        redemption_lines=spark.createDataFrame(
            lines_of("redemptions_1.json", REDEMPTIONS_1) + lines_of("redemptions_2.json", REDEMPTIONS_2),
            line_schema,
        ),
        country_aliases=spark.createDataFrame(
            ALIASES, "raw_country_code string, standard_country_code string, country_name string"
        ),
        load_history=spark.createDataFrame(
            [], "log_id bigint, batch_id string, target_table string, source_file_name string, "
            "status string, load_timestamp timestamp_ntz, loaded_by string",
        ),
        redemption_txn_state=spark.createDataFrame(
            [], "txn_id string, member_id string, txn_date string, partner string, miles_redeemed string, "
            "status string, ingestion_timestamp timestamp_ntz, source_file_name string, legacy_channel string",
        ),
    )
    return LoyaltyBuild(inputs, RunContext(as_of=AS_OF), home_partner="SkyPoints", materialize=False)


def test_clean_members(build):
    got = {
        r["member_id"]: (r["country"], r["age"], r["stale_member"], r["source_file_name"], r["source_file_row_number"])
        for r in build.stg_members.collect()
    }
    assert got == {
        "101": ("USA", 39, "N", "members_1.txt", 2),
        "102": ("IND", 25, "Y", "members_1.txt", 3),
        "103": ("CAN", 60, None, "members_1.txt", 4),
        "104": ("PHL", 24, "N", "members_2.txt", 2),
        "107": ("AUS", 34, "Y", "members_1.txt", 9),
    }


def test_member_dead_letters_and_unrouted_rows(build):
    got = sorted((r["source_file_name"], r["source_file_row_number"], r["quarantine_reason"]) for r in build.quarantine_members.collect())
    assert got == [
        ("members_1.txt", 6, "R03:ENROLLMENT_DATE_UNPARSEABLE | R04:INVALID_COUNTRY | R05:INVALID_TIER_CODE | R06:DOB_INVALID_OR_FUTURE"),
        ("members_1.txt", 8, "R01:MEMBER_ID_NULL_OR_EMPTY | R02:MEMBER_NAME_NULL_OR_EMPTY | R07:INVALID_IS_ACTIVE_FLAG"),
        ("members_2.txt", 4, "R04:INVALID_COUNTRY"),
        ("members_2.txt", 5, "R04:INVALID_COUNTRY"),
    ]
    assert [(r["member_id"], r["unknown_rules"]) for r in build.unrouted_members.collect()] == [("106", "R05")]


def test_transaction_routing(build):
    quarantined = sorted(((r["txn_id_raw"], r["quarantine_reason"]) for r in build.quarantine_redemptions.collect()), key=str)
    assert quarantined == sorted([
        (None, "R01:TXN_ID_NULL_OR_EMPTY | R03:TXN_DATE_UNPARSEABLE | R04:MILES_REDEEMED_INVALID_OR_NON_POSITIVE | R05:INVALID_STATUS"),
        ("T9", "R02:MEMBER_ID_NULL_OR_EMPTY | R04:MILES_REDEEMED_INVALID_OR_NON_POSITIVE"),
    ], key=str)
    assert [r["txn_id"] for r in build.unrouted_redemptions.collect()] == ["T5"]
    orphans = sorted((r["txn_id"], r["orphan_reason"]) for r in build.orphan_redemptions.collect())
    assert orphans == [("T7", "MEMBER_EXISTS_BUT_CURRENTLY_QUARANTINED"), ("T8", "MEMBER_NOT_ENROLLED_OR_UNKNOWN")]
    assert [r["source_file_row_number"] for r in build.rejected_lines.collect()] == [9]


def test_fact_rows(build):
    got = {
        r["txn_id"]: (r["member_country"], r["miles_redeemed"], r["redemption_status"], r["member_tenure_days_at_txn"],
                      r["days_since_last_flight_at_txn"], r["was_stale_at_redemption"])
        for r in build.fct_member_redemptions.collect()
    }
    assert got == {
        "T1": ("USA", Decimal(12000), "COMPLETED", 4838, 69, "N"),
        "T2": ("USA", Decimal(501), "COMPLETED", 4839, 70, "N"),
        "T3": ("IND", Decimal(3000), "COMPLETED", 3145, 101, "Y"),
        "T4": ("CAN", Decimal(700), "CANCELLED", 2200, None, None),
        "T6": ("PHL", Decimal(900), "PENDING", 1835, -2, "N"),
    }


def test_summary(build):
    rows = {(r["member_country"], r["partner"], r["redemption_status"]): r for r in build.agg_country_redemption_summary.collect()}
    assert len(rows) == 4
    usa = rows[("USA", "AeroLink", "COMPLETED")]
    assert (usa["total_transactions"], usa["unique_redeeming_members"], usa["total_miles_redeemed"], usa["avg_miles_per_txn"]) == (
        2, 1, Decimal(12501), Decimal("6250.50"))
    internal = [k for k, r in rows.items() if r["partner_type"] == "INTERNAL"]
    assert internal == [("IND", "SkyPoints", "COMPLETED")]
    stale = {k: r["stale_member_miles_redeemed"] for k, r in rows.items() if r["stale_member_miles_redeemed"] > 0}
    assert stale == {("IND", "SkyPoints", "COMPLETED"): Decimal(3000)}


def test_every_row_ends_up_somewhere(build):
    routed = build.member_routed.groupBy("routing").count().collect()
    assert sum(r["count"] for r in routed) == build.member_landing.count()
    kept = build.stg_redemptions.count()
    valid = build.redemptions_with_members
    total = (
        kept
        + (valid.where(F.col("member_known")).count() - kept)
        + valid.where(F.col("member_known").isNull()).count()
        + build.redemption_routed.where(F.col("routing") != "clean").count()
    )
    assert total == build.raw_redemption_feed.count()


def test_landing_from_files_equals_landing_from_line_tables(spark, build):
    import os
    import tempfile

    from feedwright.sources.files import land_member_files, land_redemption_files

    root = tempfile.mkdtemp(prefix="feeds-", dir="/tmp")
    for name, text in [("members_1.txt", MEMBERS_1), ("members_2.txt", MEMBERS_2),
                       ("redemptions_1.json", REDEMPTIONS_1), ("redemptions_2.json", REDEMPTIONS_2)]:
        folder = "members" if name.startswith("members") else "redemptions"
        os.makedirs(os.path.join(root, folder), exist_ok=True)
        with open(os.path.join(root, folder, name), "w", encoding="utf-8", newline="") as f:
            f.write(text + "\n")
    listing = build.inputs.feed_files.withColumn(
        "file_path",
        F.concat(F.when(F.col("feed") == "member", F.lit("members/")).otherwise(F.lit("redemptions/")), "file_path"),
    )
    members = land_member_files(spark, root, listing)
    redemptions = land_redemption_files(spark, root, listing)

    def strip(df):
        return sorted(
            (tuple(r) for r in df.withColumn("source_file_name", F.regexp_replace("source_file_name", "^[a-z]+/", "")).collect()),
            key=str,
        )

    assert strip(members) == strip(build.member_landing)
    assert strip(redemptions) == strip(build.redemption_landing)
