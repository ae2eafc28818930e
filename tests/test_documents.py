"""The profile of redemption documents, on documents made up for the test and on the small tables."""

from __future__ import annotations

import datetime as dt

from feedwright import jobs
from tests.conftest import duck


def test_every_landed_document_is_profiled(spark, sf_small, odd):
    for folder in (sf_small, odd):
        rows = jobs.redemption_document_drift(spark, folder).where("path = 'member_id'").collect()
        want = duck(folder).sql("""
            SELECT count(*) FROM redemption_lines JOIN feed_files USING (file_path)
            WHERE CASE WHEN json_valid(line) THEN json_exists(line, '$.member_id') ELSE false END""").fetchall()[0][0]
        assert sum(r["documents"] for r in rows) == want > 0
