"""Published tables: their declared columns, their tests, gated publishing, restatements and withdrawals."""

from __future__ import annotations

import datetime as dt
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from feedwright import jobs
from feedwright.plans import mart_tests, reference_sql, schemas
from feedwright.plans.build import LoyaltyBuild
from feedwright.plans.merged import MergedTable, newest_batch_wins
from feedwright.plans.warehouse import Warehouse
from feedwright.session import RunContext
from feedwright.sources.feeds import FeedTables
from tests.conftest import assert_same_rows, duck

CTX = RunContext(as_of=jobs.REPORTING_DATE, run_ts=dt.datetime(2024, 7, 2))


@pytest.fixture
def wh(spark):
    return Warehouse(spark, tempfile.mkdtemp(prefix="wh-", dir="/tmp"))


def _rows(df):
    return Counter(tuple(r) for r in df.drop("mart_loaded_at").collect())


def test_tables_are_stored_with_their_declared_columns(spark, sf_small, wh):
    report = {(r["table_name"], r["column_name"]): r for r in jobs.declared_table_schemas(spark, sf_small, wh.root).collect()}
    for name, columns in schemas.TABLE_COLUMNS.items():
        stored = wh.read(name)
        assert sorted((f.name, f.dataType.simpleString()) for f in stored.schema) == sorted(columns)
        if name != "country_member_tables":
            assert [(c, report[name, c]["data_type"]) for c, _ in columns] == columns
            assert [report[name, c]["position"] for c, _ in columns] == list(range(1, len(columns) + 1))
    members = wh.read("stg_members")
    assert report["stg_members", "last_flight_date"]["null_rows"] == members.where("last_flight_date IS NULL").count()
    long = members.where(F.char_length("member_name") > 255).count()
    assert report["stg_members", "member_name"]["too_long_rows"] == long and report["stg_members", "age"]["max_length"] is None


def test_the_mart_layer_declares_its_tests():
    names = Counter((t.table, t.name) for t in mart_tests.TESTS)
    assert sum(names.values()) == 41 and names["fct_member_redemptions", "not_null"] == 6


def test_only_marts_that_pass_are_published(spark, sf_small, wh):
    first = {r["table_name"]: r for r in jobs.gated_mart_publish(spark, sf_small, warehouse=wh.root).collect()}
    tests = jobs.mart_test_run(spark, sf_small).where("failures > 0").collect()
    failing = {t["table_name"] for t in tests}
    for name in ("fct_member_redemptions", "agg_country_redemption_summary"):
        published = first[name]["outcome"] == "published"
        assert published == (name not in failing and "fct_member_redemptions" not in failing)
        assert len(wh.versions(name)) == 1 + published and wh.read(name).count() == first[name]["record_count"]
    again = jobs.gated_mart_publish(spark, sf_small, warehouse=wh.root)
    assert {r["table_name"]: r for r in again.collect()} == first


def test_restated_summary_equals_a_new_one(spark, sf_small, wh):
    report = jobs.summary_restatements(spark, sf_small, warehouse=wh.root)
    assert_same_rows(report, duck(sf_small), reference_sql.SUMMARY_RESTATEMENTS_SQL)
    whole = LoyaltyBuild(FeedTables.from_folder(spark, sf_small), CTX).agg_country_redemption_summary
    assert _rows(wh.read("agg_country_redemption_summary").select(*whole.columns)) == _rows(whole)


def test_withdrawn_files_no_longer_count(spark, sf_small, wh):
    changes = jobs.withdraw_load_run(spark, sf_small, warehouse=wh.root)
    assert_same_rows(changes, duck(sf_small), reference_sql.WITHDRAW_LOAD_RUN_SQL)
    assert not changes.isEmpty()


def test_members_to_repair(spark, sf_small):
    assert_same_rows(jobs.quarantined_members_to_repair(spark, sf_small), duck(sf_small), reference_sql.QUARANTINED_MEMBERS_TO_REPAIR_SQL)


def test_a_merged_table_appends_and_compacts(spark, wh):
    rows = lambda *values: spark.createDataFrame(values, "k string, v int")
    table = MergedTable(wh, "t", rows(("a", 1)).schema, newest_batch_wins("k"))
    assert table.read() is None and table.next_batch() == 1
    table.start(rows(("a", 1), ("b", 1)))
    table.append(rows(("b", 2), ("b", 3), ("c", 2)), 1)
    table.append(rows(("c", 4)), 2)
    table.append(rows(("c", 5)), 2)  # a retried batch replaces itself
    want = {("a", 1), ("b", 2), ("b", 3), ("c", 5)}
    assert {tuple(r) for r in table.read().collect()} == want
    assert {tuple(r) for r in table.read(until=1).collect()} == {("a", 1), ("b", 2), ("b", 3), ("c", 2)}
    assert spark.read.parquet(wh.batch_path("t", f"{2:09d}")).count() == 1  # a small batch writes only its own rows
    table.compact(2, after=2)
    assert wh.versions("t") == [0, 2] and {tuple(r) for r in table.read().collect()} == want
    table.append(rows(("a", 9)), 3)
    assert {tuple(r) for r in table.read().collect()} == want - {("a", 1)} | {("a", 9)}
    assert {tuple(r) for r in table.replace(rows(("z", 0))).collect()} == {tuple(r) for r in table.read().collect()} == {("z", 0)}
