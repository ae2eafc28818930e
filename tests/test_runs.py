"""Whole runs that store their tables: counts, reruns, incremental runs, replay and restarts."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from feedwright import jobs
from feedwright.plans.build import LoyaltyBuild
from feedwright.plans.warehouse import Warehouse
from feedwright.session import RunContext
from feedwright.sources.feeds import FeedTables

AS_OF = dt.date(2024, 7, 1)


def counts(df):
    return {r["table_name"]: r["record_count"] for r in df.collect()}


def rows(df, drop=()):
    cols = [c for c in df.columns if c not in drop]
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=str)


def fresh_warehouse(spark):
    return Warehouse(spark, tempfile.mkdtemp(prefix="wh-", dir="/tmp"))


def test_load_new_files_once_lands_nothing_on_a_second_run(spark, sf_small):
    root = fresh_warehouse(spark).root
    first = jobs.load_new_files_once(spark, sf_small, root)
    loaded = {r["source_file_name"] for r in FeedTables.from_folder(spark, sf_small).load_history.where(
        F.col("status").isin("LOADED", "PARTIALLY_LOADED")).collect()}
    assert {r["file_path"] for r in first.collect()}.isdisjoint(loaded)
    assert first.count() > 0
    assert jobs.load_new_files_once(spark, sf_small, root).count() == 0


def test_valid_transactions_leave_their_raw_text_behind(spark, sf_small):
    build = LoyaltyBuild(FeedTables.from_folder(spark, sf_small), RunContext(as_of=AS_OF), materialize=False)
    assert not [c for c in build.redemptions_with_members.columns if c.startswith("raw_")]


def test_partitioned_fact_prunes_country_directories(spark, sf_small):
    sliced = jobs.fact_country_date_slice(spark, sf_small, fresh_warehouse(spark).root)
    plan = sliced._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(member_country" in plan and "USA" in plan
    fact = jobs.fct_member_redemptions(spark, sf_small)
    want = fact.where((F.col("member_country") == "USA") & F.col("txn_date").between(dt.date(2024, 3, 1), dt.date(2024, 3, 31)))
    assert sorted(r["txn_id"] for r in sliced.collect()) == sorted(r["txn_id"] for r in want.collect())


def test_only_quarantined_transactions_keep_their_raw_text(spark, sf_small):
    build = LoyaltyBuild(FeedTables.from_folder(spark, sf_small), RunContext(as_of=AS_OF), materialize=False)
    with_text = build.redemption_routed.where("raw_txn_id IS NOT NULL OR raw_status IS NOT NULL")
    assert {r["routing"] for r in with_text.select("routing").distinct().collect()} == {"quarantined"}
