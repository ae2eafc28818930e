"""The pipeline's jobs against independent reference SQL run by DuckDB on the same tables."""

from __future__ import annotations

import os

import pytest

from feedwright import jobs
from feedwright.plans import reference_sql as R
from tests.conftest import assert_same_rows, duck

# Values of the run itself (its clock, its user, its own messages), not of the inputs.
RUN_TIME_COLUMNS = (
    "quarantined_at", "detected_at", "mart_loaded_at", "load_timestamp", "loaded_by", "first_error_message",
)

CASES = [
    (jobs.land_member_feed, R.LAND_MEMBER_FEED_SQL),
    (jobs.land_redemption_feed, R.LAND_REDEMPTION_FEED_SQL),
    (jobs.rejected_feed_lines, R.REJECTED_FEED_LINES_SQL),
    (jobs.flatten_redemption_lines, R.FLATTEN_REDEMPTION_LINES_SQL),
    (jobs.typed_member_records, R.TYPED_MEMBER_RECORDS_SQL),
    (jobs.stg_members, R.STG_MEMBERS_SQL),
    (jobs.quarantine_members, R.QUARANTINE_MEMBERS_SQL),
    (jobs.unrouted_members, R.UNROUTED_MEMBERS_SQL),
    (jobs.member_mix_by_country, R.MEMBER_MIX_BY_COUNTRY_SQL),
    (jobs.raw_redemption_feed, R.RAW_REDEMPTION_FEED_SQL),
    (jobs.typed_redemption_records, R.TYPED_REDEMPTION_RECORDS_SQL),
    (jobs.stg_redemptions, R.STG_REDEMPTIONS_SQL),
    (jobs.quarantine_redemptions, R.QUARANTINE_REDEMPTIONS_SQL),
    (jobs.orphan_redemptions, R.ORPHAN_REDEMPTIONS_SQL),
    (jobs.unrouted_redemptions, R.UNROUTED_REDEMPTIONS_SQL),
    (jobs.fct_member_redemptions, R.FCT_MEMBER_REDEMPTIONS_SQL),
    (jobs.agg_country_redemption_summary, R.AGG_COUNTRY_REDEMPTION_SUMMARY_SQL),
    (jobs.landing_row_counts, R.LANDING_ROW_COUNTS_SQL),
    (jobs.audit_log_newest_first, R.AUDIT_LOG_NEWEST_FIRST_SQL),
    (jobs.member_line_shape, R.MEMBER_LINE_SHAPE_SQL),
    (jobs.feed_health_by_source, R.FEED_HEALTH_BY_SOURCE_SQL),
    (jobs.standardize_country, R.STANDARDIZE_COUNTRY_SQL),
    (jobs.member_rule_failures_by_file, R.MEMBER_RULE_FAILURES_BY_FILE_SQL),
    (jobs.redemption_rule_failures_by_file, R.REDEMPTION_RULE_FAILURES_BY_FILE_SQL),
    (jobs.member_country_moves, R.MEMBER_COUNTRY_MOVES_SQL),
    (jobs.txn_state_schema_sync, R.TXN_STATE_SCHEMA_SYNC_SQL),
    (jobs.partner_spelling_variants, R.PARTNER_SPELLING_VARIANTS_SQL),
    (jobs.redemption_resend_changes, R.REDEMPTION_RESEND_CHANGES_SQL),
    (jobs.status_transition_counts, R.STATUS_TRANSITION_COUNTS_SQL),
    (jobs.txn_id_member_conflicts, R.TXN_ID_MEMBER_CONFLICTS_SQL),
    (jobs.redemption_arrival_lag, R.REDEMPTION_ARRIVAL_LAG_SQL),
    (jobs.quarantine_reason_summary, R.QUARANTINE_REASON_SUMMARY_SQL),
    (jobs.routing_reconciliation, R.ROUTING_RECONCILIATION_SQL),
    (jobs.member_redemption_totals, R.MEMBER_REDEMPTION_TOTALS_SQL),
    (jobs.monthly_redemptions_by_partner_type, R.MONTHLY_REDEMPTIONS_BY_PARTNER_TYPE_SQL),
    (jobs.dormant_redeemers, R.DORMANT_REDEEMERS_SQL),
    (jobs.new_rows_since_watermark, R.NEW_ROWS_SINCE_WATERMARK_SQL),
    (jobs.check_seed_aliases, R.CHECK_SEED_ALIASES_SQL),
    (jobs.member_history, R.MEMBER_HISTORY_SQL),
    (jobs.member_tier_changes, R.MEMBER_TIER_CHANGES_SQL),
    (jobs.redemptions_with_profile_at_load, R.REDEMPTIONS_WITH_PROFILE_AT_LOAD_SQL),
    (jobs.dead_letter_aging, R.DEAD_LETTER_AGING_SQL),
    (jobs.repeated_file_deliveries, R.REPEATED_FILE_DELIVERIES_SQL),
    (jobs.check_redemptions_have_member, R.CHECK_REDEMPTIONS_HAVE_MEMBER_SQL),
    (jobs.check_clean_not_quarantined, R.CHECK_CLEAN_NOT_QUARANTINED_SQL),
    (jobs.check_table_contract, R.CHECK_TABLE_CONTRACT_SQL),
    (jobs.ingestion_audit_log, R.INGESTION_AUDIT_LOG_SQL),
    (jobs.country_member_tables, R.COUNTRY_MEMBER_TABLES_SQL),
    (jobs.check_not_null, R.CHECK_NOT_NULL_SQL),
    (jobs.check_unique, R.CHECK_UNIQUE_SQL),
    (jobs.check_accepted_values, R.CHECK_ACCEPTED_VALUES_SQL),
    (jobs.check_member_in_one_country, R.CHECK_MEMBER_IN_ONE_COUNTRY_SQL),
    (jobs.data_quality_report, R.DATA_QUALITY_REPORT_SQL),
    (jobs.orphan_recovery_candidates, R.ORPHAN_RECOVERY_CANDIDATES_SQL),
]


# Table folders under TEST_DATA_DIR to compare on; more scales can be listed in REFERENCE_SCALES.
SCALES = os.environ.get("REFERENCE_SCALES", "sf0.001,odd").split(",")


@pytest.mark.parametrize("folder_name", SCALES)
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, folder_name, job, sql):
    from tests.conftest import data_dir

    folder = data_dir(folder_name)
    assert_same_rows(job(spark, folder), duck(folder), sql, ignore=RUN_TIME_COLUMNS)
