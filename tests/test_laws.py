"""Laws that hold whatever the data: nothing is lost between landing, routing and dead letters."""

from __future__ import annotations

import pytest

from feedwright import jobs
from feedwright.sources.feeds import FeedTables
from tests.conftest import data_dir


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_routing_outcomes_partition_each_stage(spark, folder_name):
    folder = data_dir(folder_name)
    rows = {(r["stage"], r["outcome"]): r["rows"] for r in jobs.routing_reconciliation(spark, folder).collect()}
    assert len(rows) == 9 and all(v >= 0 for v in rows.values())
    members = sum(v for (stage, _), v in rows.items() if stage == "member")
    transactions = sum(v for (stage, _), v in rows.items() if stage == "redemption")
    assert members == jobs.land_member_feed(spark, folder).count()
    assert transactions == jobs.raw_redemption_feed(spark, folder).count()


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_landed_and_rejected_lines_cover_every_redemption_line_once(spark, folder_name):
    folder = data_dir(folder_name)
    keys = ["source_file_name", "source_file_row_number"]
    landed = jobs.land_redemption_feed(spark, folder).select(*keys)
    rejected = jobs.rejected_feed_lines(spark, folder).select(*keys)
    both = landed.unionByName(rejected)
    lines = FeedTables.from_folder(spark, folder).redemption_lines
    assert both.count() == lines.count() == both.distinct().count()
