"""Repairs of stored tables: against reference SQL, against full rebuilds, and repeated."""

from __future__ import annotations

import datetime as dt
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from feedwright import jobs
from feedwright.plans import reference_sql
from feedwright.plans.build import LoyaltyBuild
from feedwright.plans.merged import dead_letter_table
from feedwright.plans.warehouse import Warehouse
from feedwright.session import RunContext
from feedwright.sources.feeds import FeedTables
from tests.conftest import assert_same_rows, data_dir, duck

LATER = RunContext(as_of=jobs.REPORTING_DATE, run_ts=dt.datetime(2024, 7, 2))


@pytest.fixture
def wh(spark):
    return Warehouse(spark, tempfile.mkdtemp(prefix="wh-", dir="/tmp"))


def _rows(df, *without):
    return Counter(tuple(r) for r in df.drop(*without).collect())


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_released_rows_leave_tables_like_a_full_rebuild(spark, wh, name):
    folder = data_dir(name)
    outcomes = jobs.alias_change_replay(spark, folder, warehouse=wh.root)
    assert_same_rows(outcomes, duck(folder), reference_sql.ALIAS_CHANGE_REPLAY_SQL)
    inputs = FeedTables.from_folder(spark, folder)
    known = inputs.country_aliases
    more = spark.createDataFrame([(a, c, None) for a, c in jobs.ADDED_ALIASES.items()], known.schema)
    more = more.join(known, "raw_country_code", "left_anti").select(*known.columns)
    rebuilt = LoyaltyBuild(FeedTables(**{**vars(inputs), "country_aliases": known.unionByName(more)}), LATER)
    assert _rows(wh.read("stg_members")) == _rows(rebuilt.stg_members)
    letters = dead_letter_table(wh, "quarantine_members", rebuilt.quarantine_members.schema).read()
    assert _rows(letters, "quarantined_at") == _rows(rebuilt.quarantine_members, "quarantined_at")


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_backfilled_post_codes(spark, wh, name):
    folder = data_dir(name)
    assert_same_rows(jobs.post_code_backfill(spark, folder, wh.root), duck(folder), reference_sql.POST_CODE_BACKFILL_SQL)
    schema = LoyaltyBuild(FeedTables.from_folder(spark, folder), LATER).quarantine_members.schema
    letters = dead_letter_table(wh, "quarantine_members", schema).read()
    assert not letters.isEmpty() and letters.where(~F.col("quarantine_reason").contains("R08:")).isEmpty()


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_transactions_that_came_only_in_late_files(spark, wh, name):
    folder = data_dir(name)
    months = jobs.late_file_redemptions(spark, folder, wh.root)
    assert_same_rows(months, duck(folder), reference_sql.LATE_FILE_REDEMPTIONS_SQL)
    assert wh.read("late_redemptions").count() == sum(r["late_transactions"] for r in months.collect())
