"""Entry points: one function per job, each taking (spark, folder) and returning a DataFrame.

`folder` holds the input tables as `<name>.parquet` (see FeedTables). The reporting date of
the nightly job defaults to REPORTING_DATE, the first day after the half-year feed period;
pass `as_of` to report at another date. Jobs that store tables write to `warehouse`, by
default a new folder under the session's checkpoint folder (shared by all executors).
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.plans import (
    analytics,
    corrections,
    dead_letters,
    documents,
    history,
    mart_tests,
    members,
    operations,
    quality,
    redemptions,
    restatements,
    runs,
    schemas,
)
from feedwright.plans.build import LoyaltyBuild
from feedwright.plans.merged import dead_letter_table
from feedwright.plans.warehouse import Warehouse
from feedwright.session import RunContext, checkpoint_dir, wall_clock
from feedwright.sources import audit
from feedwright.sources.feeds import FeedTables
from feedwright.sources.landing import land_member_lines, rejected_redemption_lines

REPORTING_DATE = dt.date(2024, 7, 1)
# Run 1 of the incremental job sees the files loaded before this time.
INCREMENTAL_SPLIT = dt.datetime(2024, 4, 1)
# Spellings that the alias seed lacks, with their standard codes.
ADDED_ALIASES = {"U.S.A.": "USA", "INDIAA": "IND", "AUST": "AUS"}
# The field that one sender appends to member lines.
POST_CODE_POSITION = 13
# The filtered read served by the partitioned fact.
SLICE_COUNTRY = "USA"
SLICE_FIRST = dt.date(2024, 3, 1)
SLICE_LAST = dt.date(2024, 3, 31)


def _build(spark: SparkSession, folder: str, as_of: dt.date = REPORTING_DATE) -> LoyaltyBuild:
    return LoyaltyBuild(FeedTables.from_folder(spark, folder), RunContext(as_of=as_of))


def _warehouse(spark: SparkSession, warehouse: str | None) -> Warehouse:
    root = warehouse or f"{checkpoint_dir(spark)}/feedwright-warehouse/{uuid.uuid4().hex}"
    return Warehouse(spark, root)


def _stored(spark: SparkSession, folder: str, name: str, warehouse: str | None) -> DataFrame:
    """One table of the pipeline, computed from the inputs, stored, and read back."""
    return runs.store_table(_build(spark, folder), _warehouse(spark, warehouse), name)


def _landed(spark: SparkSession, folder: str, name: str, warehouse: str | None, feed: str | None = None) -> DataFrame:
    """An appended table after landing all listed files (of one feed) with their audit rows."""
    inputs, wh = FeedTables.from_folder(spark, folder), _warehouse(spark, warehouse)
    ctx = RunContext(as_of=REPORTING_DATE)
    runs.land_feed(inputs, wh, ctx, None if feed is None else F.col("feed") == feed)
    schema = audit.AUDIT_SCHEMA if name == "ingestion_logs" else getattr(_build(spark, folder), name).schema
    rows = runs.landed_rows(wh, name, schema)
    return spark.createDataFrame([], schema) if rows is None else rows


# Landing and the audit log -----------------------------------------------------------
def land_member_feed(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Land member files: text fields of every line but each file's first, with lineage, and audit rows."""
    return _landed(spark, folder, "member_landing", warehouse, "member")


def land_redemption_feed(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Land redemption files: lines that are one JSON object, with lineage; others are kept as rejected."""
    return _landed(spark, folder, "redemption_landing", warehouse, "redemption")


def rejected_feed_lines(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Dead letters of landing, stored: redemption lines that are not one JSON object."""
    rejected = rejected_redemption_lines(FeedTables.from_folder(spark, folder).redemption_lines)
    return _warehouse(spark, warehouse).write("rejected_feed_lines", rejected)


def landing_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row count of each landing table after loading every listed file."""
    b = _build(spark, folder)
    return b.member_landing.agg(F.count(F.lit(1)).alias("record_count")).select(
        F.lit("member_landing").alias("table_name"), "record_count"
    ).unionByName(
        b.redemption_landing.agg(F.count(F.lit(1)).alias("record_count")).select(
            F.lit("redemption_landing").alias("table_name"), "record_count"
        )
    )


def _file_stats(inputs: FeedTables) -> DataFrame:
    return audit.files_with_stats(
        inputs.feed_files, audit.line_stats(inputs.member_lines, inputs.redemption_lines)
    )


def ingestion_audit_log(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Land all files; one audit row per file: rows parsed, loaded and rejected, first error line, status."""
    return _landed(spark, folder, "ingestion_logs", warehouse)


def load_new_files_once(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Land the listed files that no successful run has logged, then append their audit rows.

    A file counts as loaded when the earlier loader log or this warehouse's own log has a
    LOADED or PARTIALLY_LOADED row for its path; run again, the job lands nothing.
    """
    inputs = FeedTables.from_folder(spark, folder)
    wh = _warehouse(spark, warehouse)
    ctx = RunContext(as_of=REPORTING_DATE)
    own = wh.read_appended("ingestion_logs", audit.AUDIT_SCHEMA)
    log = inputs.load_history.select("log_id", "source_file_name", "status")
    if own is not None:
        log = log.unionByName(own.select("log_id", "source_file_name", "status"))
    new_files = audit.unloaded_files(inputs.feed_files, log)
    landed = runs.land_files(inputs, wh, ctx, new_files, log)
    if landed is None:
        return new_files.select(
            "file_path", "feed", "load_run_at", F.lit(0).cast("bigint").alias("rows_loaded")
        )
    landed.commit(wh)
    logged = wh.read_appended("ingestion_logs", audit.AUDIT_SCHEMA, [landed.batch])
    return logged.join(
        inputs.feed_files.select("file_path", "feed", "load_run_at"),
        logged["source_file_name"] == F.col("file_path"),
    ).select("file_path", "feed", "load_run_at", "rows_loaded")


def audit_log_newest_first(spark: SparkSession, folder: str) -> DataFrame:
    """The earlier loader log, newest first, with an explicit position."""
    return audit.newest_first(FeedTables.from_folder(spark, folder).load_history)


def member_line_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Per member file: header, data, trailer and other lines, and data lines with too few or many fields."""
    return operations.member_line_shape(FeedTables.from_folder(spark, folder).member_lines)


def repeated_file_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Files delivered more than once under different folders, and whether their lines are identical."""
    inputs = FeedTables.from_folder(spark, folder)
    lines = inputs.member_lines.unionByName(inputs.redemption_lines)
    return operations.repeated_file_deliveries(inputs.feed_files, lines)


def feed_health_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Per source system and feed: files, empty, late and resent files, lines, rejects and landed rows."""
    return operations.feed_health_by_source(_file_stats(FeedTables.from_folder(spark, folder)))


# Members --------------------------------------------------------------------------------
def typed_member_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed member row typed: trimmed text, codes, standard country, dates, age, staleness."""
    return members.typed_member_records(_build(spark, folder).member_typed)


def standardize_country(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw country value with its cleaned form, standard code and whether the seed knows it."""
    b = _build(spark, folder)
    return members.standardize_country(b.member_landing, b.inputs.country_aliases)


def stg_members(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Clean current members: all rules true, one row per member, the latest flight winning."""
    return _stored(spark, folder, "stg_members", warehouse)


def quarantine_members(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Member rows failing any rule, with their landed values and every failed rule code."""
    return _stored(spark, folder, "quarantine_members", warehouse)


def unrouted_members(spark: SparkSession, folder: str) -> DataFrame:
    """Member rows neither clean nor quarantined because a NULL tier or flag leaves a rule unknown."""
    return _build(spark, folder).unrouted_members


def member_rule_failures_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Per member file and rule: failing rows and all rows of the file."""
    return members.member_rule_failures_by_file(_build(spark, folder).member_routed, REPORTING_DATE)


def member_country_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Members whose clean rows name several countries, with the first and the current one."""
    return members.member_country_moves(_build(spark, folder).member_routed)


def country_member_tables(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """The five country member marts as one table tagged with each member's mart."""
    return _stored(spark, folder, "country_member_tables", warehouse)


def member_mix_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Clean members counted by country, tier name, age group and staleness."""
    return analytics.member_mix_by_country(_build(spark, folder).stg_members)


# Redemptions ----------------------------------------------------------------------------
def flatten_redemption_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One text row per transaction of every landed redemption document."""
    return _build(spark, folder).flattened


def raw_redemption_feed(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """The stored feed merged with all flattened transactions, latest version per txn_id."""
    return _stored(spark, folder, "raw_redemption_feed", warehouse)


def txn_state_schema_sync(spark: SparkSession, folder: str) -> DataFrame:
    """The stored feed reshaped from its older layout to the current columns."""
    return redemptions.sync_state_schema(FeedTables.from_folder(spark, folder).redemption_txn_state)


def new_rows_since_watermark(spark: SparkSession, folder: str) -> DataFrame:
    """Flattened transactions ingested after the last successful load in the loader log."""
    b = _build(spark, folder)
    return analytics.new_rows_since_watermark(b.flattened, b.inputs.load_history)


def redemption_document_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Keys and value types in each sender's redemption documents, since when, and whether they are loaded."""
    b = _build(spark, folder)
    return documents.redemption_document_drift(b.redemption_landing, b.inputs.feed_files)


def _versions(b: LoyaltyBuild) -> DataFrame:
    return analytics.redemption_versions(b.flattened, b.inputs.redemption_txn_state)


def redemption_resend_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions sent more than once: versions, first and last status, whether anything changed."""
    return analytics.redemption_resend_changes(_versions(_build(spark, folder)))


def status_transition_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Resent transactions counted by their first and last status."""
    return analytics.status_transition_counts(redemption_resend_changes(spark, folder))


def txn_id_member_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction ids sent under more than one member id."""
    return analytics.txn_id_member_conflicts(_versions(_build(spark, folder)))


def typed_redemption_records(spark: SparkSession, folder: str) -> DataFrame:
    """The merged feed typed: trimmed ids and partner, upper-case status, dates, whole-number miles."""
    return redemptions.type_redemptions(_build(spark, folder).raw_redemption_feed).select(
        *redemptions.TYPED_COLUMNS
    )


def unrouted_redemptions(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions neither clean nor quarantined because a NULL status leaves the status rule unknown."""
    return _build(spark, folder).unrouted_redemptions


def redemption_rule_failures_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Per source file and rule: failing merged transactions and all of the file's transactions."""
    return redemptions.redemption_rule_failures_by_file(_build(spark, folder).redemption_routed)


def stg_redemptions(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Clean current transactions of clean members, one per txn_id, latest version winning."""
    return _stored(spark, folder, "stg_redemptions", warehouse)


def quarantine_redemptions(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Merged transactions failing any rule, raw text kept, with failed codes and a record id."""
    return _stored(spark, folder, "quarantine_redemptions", warehouse)


def orphan_redemptions(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Valid transactions whose member is not clean, one per file and txn_id, with the reason."""
    return _stored(spark, folder, "orphan_redemptions", warehouse)


def orphan_recovery_candidates(
    spark: SparkSession, folder: str, earlier_before: dt.datetime = INCREMENTAL_SPLIT
) -> DataFrame:
    """Orphans of an earlier run (files loaded before `earlier_before`) whose member is clean now."""
    inputs = FeedTables.from_folder(spark, folder)
    ctx = RunContext(as_of=REPORTING_DATE)
    earlier = LoyaltyBuild(
        inputs.with_files(F.col("load_run_at") < wall_clock(earlier_before)), ctx
    )
    now = LoyaltyBuild(inputs, ctx)
    return analytics.orphan_recovery_candidates(earlier.orphan_redemptions, now.stg_members)


def routing_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Where every landed member row and merged transaction ended up; outcomes sum to the inputs."""
    b = _build(spark, folder)
    return analytics.routing_reconciliation(
        b.member_routed, b.stg_members, b.redemption_routed, b.redemptions_with_members, b.stg_redemptions
    )


def quarantine_reason_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Dead-letter rows of both quarantine tables counted by their full reason."""
    b = _build(spark, folder)
    return analytics.quarantine_reason_summary(b.quarantine_members, b.quarantine_redemptions)


# Marts ----------------------------------------------------------------------------------
def fct_member_redemptions(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """The transaction fact: each clean transaction with its member's current profile."""
    return _stored(spark, folder, "fct_member_redemptions", warehouse)


def agg_country_redemption_summary(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """The fact summarised by member country, partner, partner type and status."""
    return _stored(spark, folder, "agg_country_redemption_summary", warehouse)


def partitioned_fact_write(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Store the fact split by country and ordered by date, and return the stored rows."""
    return runs.write_partitioned_fact(_warehouse(spark, warehouse), _build(spark, folder).fct_member_redemptions)


def fact_country_date_slice(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """One country's fact rows for one month, read from the partitioned fact."""
    stored = partitioned_fact_write(spark, folder, warehouse)
    return analytics.fact_country_date_slice(stored, SLICE_COUNTRY, SLICE_FIRST, SLICE_LAST)


def redemption_arrival_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Clean transactions bucketed by days from transaction date to ingestion."""
    return analytics.redemption_arrival_lag(_build(spark, folder).stg_redemptions)


def approx_redeeming_members_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct redeeming members per country, estimated with a mergeable sketch."""
    return analytics.approx_redeeming_members_by_country(_build(spark, folder).fct_member_redemptions)


def approx_miles_quantiles_by_partner_type(spark: SparkSession, folder: str) -> DataFrame:
    """Median, 90th and 99th percentile of miles per partner type, from a quantile sketch."""
    return analytics.approx_miles_quantiles_by_partner_type(_build(spark, folder).fct_member_redemptions)


def member_redemption_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per member: transactions and miles, all statuses and completed only, first and last date."""
    return analytics.member_redemption_totals(_build(spark, folder).fct_member_redemptions)


def monthly_redemptions_by_partner_type(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly transactions, miles and members by partner type and status."""
    return analytics.monthly_redemptions_by_partner_type(_build(spark, folder).fct_member_redemptions)


def dormant_redeemers(spark: SparkSession, folder: str) -> DataFrame:
    """Stale clean members who still redeem, with their redemption activity."""
    b = _build(spark, folder)
    return analytics.dormant_redeemers(b.stg_members, b.fct_member_redemptions, REPORTING_DATE)


def partner_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Partner names sent under spellings that differ only in case or outer white space."""
    return analytics.partner_spelling_variants(_build(spark, folder).flattened)


# Checks ---------------------------------------------------------------------------------
def _tables(b: LoyaltyBuild):
    return lambda name: getattr(b, name)


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """NULL counts of the declared not-null columns, where above zero."""
    return quality.check_not_null(_tables(_build(spark, folder)))


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Values repeated in columns declared unique."""
    return quality.check_unique(_tables(_build(spark, folder)))


def check_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    """Values outside the accepted lists of coded columns; NULL passes."""
    return quality.check_accepted_values(_tables(_build(spark, folder)))


def check_redemptions_have_member(spark: SparkSession, folder: str) -> DataFrame:
    """Clean transactions whose member is not a clean member."""
    return quality.check_redemptions_have_member(_tables(_build(spark, folder)))


def check_clean_not_quarantined(spark: SparkSession, folder: str) -> DataFrame:
    """Landed member lines that are both clean and quarantined."""
    return quality.check_clean_not_quarantined(_tables(_build(spark, folder)))


def check_member_in_one_country(spark: SparkSession, folder: str) -> DataFrame:
    """Members found in more than one country mart."""
    return quality.check_member_in_one_country(_tables(_build(spark, folder)))


def check_table_contract(spark: SparkSession, folder: str) -> DataFrame:
    """Clean member values longer than the declared column widths."""
    return quality.check_table_contract(_tables(_build(spark, folder)))


def data_quality_report(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Build and publish all tables, check what was published, and store one PASS or FAIL row per check."""
    wh = _warehouse(spark, warehouse)
    runs.refresh(spark, FeedTables.from_folder(spark, folder), wh, RunContext(as_of=REPORTING_DATE))
    return wh.read("data_quality_report")


def check_seed_aliases(spark: SparkSession, folder: str) -> DataFrame:
    """Country alias seed rows breaking a seed rule."""
    return quality.check_seed_aliases(FeedTables.from_folder(spark, folder).country_aliases)


# Histories and waiting dead letters ------------------------------------------------------
def member_history(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Every version of each clean member's profile and when it was valid, stored as a table."""
    versions = history.member_history(_build(spark, folder).member_routed)
    return _warehouse(spark, warehouse).write("member_history", versions)


def member_tier_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Members whose tier changed over time, with the load run of each change."""
    return history.member_tier_changes(_build(spark, folder).member_routed)


def redemptions_with_profile_at_load(spark: SparkSession, folder: str) -> DataFrame:
    """Clean transactions with their member's tier and country at loading time and today."""
    b = _build(spark, folder)
    return history.redemptions_with_profile_at_load(
        b.stg_redemptions, history.member_history(b.member_routed), b.stg_members
    )


def dead_letter_aging(spark: SparkSession, folder: str, reporting_date: dt.date | None = None) -> DataFrame:
    """How long quarantined and orphaned rows have waited, per table and reason."""
    b = _build(spark, folder)
    return dead_letters.dead_letter_aging(_tables(b), b.inputs.feed_files, reporting_date)


def check_dead_letter_tables(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Store the dead-letter tables and run their declared tests on the stored rows."""
    b, wh = _build(spark, folder), _warehouse(spark, warehouse)
    stored = {name: wh.write(name, getattr(b, name)) for name in dead_letters.REASONS}
    return dead_letters.check_dead_letter_tables(stored.__getitem__)


def mart_test_run(spark: SparkSession, folder: str, layer: str = mart_tests.MARTS, warehouse: str | None = None) -> DataFrame:
    """Publish the marts and run the tests declared for one layer on them, one PASS or FAIL row per test."""
    b, wh = _build(spark, folder), _warehouse(spark, warehouse)
    stored = {}
    for name in runs.MART_TABLES:
        stored[name] = b.pin(name, runs.store_table(b, wh, name))
    countries = stored["country_member_tables"]
    return mart_tests.run_tests(lambda name: stored[name] if name in stored else countries.where(F.col("mart_table") == name), layer)


def declared_table_schemas(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Store every staging and mart table with its declared columns; per column its type, NULLs and over-long text."""
    stored = runs.store_published(_build(spark, folder), _warehouse(spark, warehouse))
    return schemas.declared_table_schemas(stored.__getitem__)


def gated_mart_publish(
    spark: SparkSession, folder: str, earlier_before: dt.datetime = INCREMENTAL_SPLIT, warehouse: str | None = None
) -> DataFrame:
    """Replace the marts of an earlier run only where the new ones pass their tests; outcome and rows per table."""
    inputs, wh, ctx = FeedTables.from_folder(spark, folder), _warehouse(spark, warehouse), RunContext(as_of=REPORTING_DATE)
    earlier = LoyaltyBuild(inputs.with_files(F.col("load_run_at") < wall_clock(earlier_before)), ctx)
    for name in runs.MART_TABLES:
        if wh.read(name) is None:
            earlier.pin(name, runs.store_table(earlier, wh, name))
    return runs.publish_tested(LoyaltyBuild(inputs, ctx), wh)


def quarantined_members_to_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined members whose transactions wait as orphans, with the line to repair and the miles it would release."""
    b = _build(spark, folder)
    return dead_letters.members_to_repair(b.orphan_redemptions, b.quarantine_members)


# Repairs of stored tables -----------------------------------------------------------------
def orphan_replay(
    spark: SparkSession, folder: str, earlier_before: dt.datetime = INCREMENTAL_SPLIT, warehouse: str | None = None
) -> DataFrame:
    """Replay orphans of an earlier run whose member is clean now, and mark every dead letter's status.

    The earlier run stores its tables. Then the later files come: only transactions with new versions
    and recovered orphans are staged again, and the orphan table gets its marks as one small batch.
    """
    inputs, wh, ctx = FeedTables.from_folder(spark, folder), _warehouse(spark, warehouse), RunContext(as_of=REPORTING_DATE)
    is_early = F.col("load_run_at") < wall_clock(earlier_before)
    earlier, now = LoyaltyBuild(inputs.with_files(is_early), ctx), LoyaltyBuild(inputs, ctx)
    staged = runs.store_table(earlier, wh, "stg_redemptions")
    runs.store_table(earlier, wh, "orphan_redemptions")
    resent = LoyaltyBuild(inputs.with_files(~is_early), ctx).flattened.select(F.trim("txn_id").alias("txn_id"))
    clean = runs.store_table(now, wh, "stg_members")
    staged = wh.write("stg_redemptions", corrections.restage_transactions(staged, now.redemption_routed, clean, resent))
    return runs.replay_orphans(wh, now.redemption_routed, staged, clean, earlier.orphan_redemptions.schema, ctx)


def alias_change_replay(
    spark: SparkSession, folder: str, added: dict[str, str] = ADDED_ALIASES, warehouse: str | None = None
) -> DataFrame:
    """Route quarantined member rows again after aliases are added to the seed, and release those that pass."""
    b, wh = _build(spark, folder), _warehouse(spark, warehouse)
    runs.store_table(b, wh, "stg_members")
    runs.store_table(b, wh, "quarantine_members")
    return runs.apply_aliases(wh, b, added)


def post_code_backfill(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Land member files again with the post code that some lines carry; what it changes per clean member."""
    b, wh = _build(spark, folder), _warehouse(spark, warehouse)
    before = runs.store_table(b, wh, "stg_members")
    again = _build(spark, folder)
    lines, files = again.inputs.member_lines, again.inputs.feed_files
    again.pin("member_landing", land_member_lines(lines, files, post_code_position=POST_CODE_POSITION))
    after = runs.store_table(again, wh, "stg_members")
    failing = again.quarantine_members.where(F.col("quarantine_reason").contains("R08:"))
    table = dead_letter_table(wh, "quarantine_members", failing.schema)
    table.append(failing, table.next_batch())
    return corrections.backfill_outcomes(before, after)


def late_file_redemptions(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Miles per month of transactions that came only in late or resent files; the transactions are stored."""
    b = _build(spark, folder)
    late = operations.delivered_late() | operations.resent()
    found = corrections.late_redemptions(b.stg_redemptions, b.flattened, b.stored_feed, b.inputs.feed_files, late)
    return corrections.late_by_month(_warehouse(spark, warehouse).write("late_redemptions", found))


def summary_restatements(
    spark: SparkSession, folder: str, earlier_before: dt.datetime = INCREMENTAL_SPLIT, warehouse: str | None = None
) -> DataFrame:
    """Bring the summary of an earlier run up to date with later files; each group's new and restated miles."""
    inputs, wh, ctx = FeedTables.from_folder(spark, folder), _warehouse(spark, warehouse), RunContext(as_of=REPORTING_DATE)
    earlier = LoyaltyBuild(inputs.with_files(F.col("load_run_at") < wall_clock(earlier_before)), ctx)
    before = earlier.pin("fct_member_redemptions", runs.store_table(earlier, wh, "fct_member_redemptions"))
    old = runs.store_table(earlier, wh, "agg_country_redemption_summary")
    after = runs.store_table(LoyaltyBuild(inputs, ctx), wh, "fct_member_redemptions")
    new = wh.write("agg_country_redemption_summary", restatements.updated_summary(old, before, after, ctx.run_ts))
    return restatements.summary_restatements(old, new, before, after)


def withdraw_load_run(
    spark: SparkSession, folder: str, load_run: dt.datetime | None = None, warehouse: str | None = None
) -> DataFrame:
    """Take the files of a load run out of the stored tables again; every clean member and transaction that changes.

    The run defaults to the last one before INCREMENTAL_SPLIT. Its files stay landed.
    """
    b, wh = _build(spark, folder), _warehouse(spark, warehouse)
    run_at = F.col("load_run_at")
    earlier = b.inputs.feed_files.where(run_at < wall_clock(INCREMENTAL_SPLIT))
    withdrawn = earlier.select(F.max(run_at)).scalar() if load_run is None else wall_clock(load_run)
    rest = LoyaltyBuild(b.inputs.with_files(~run_at.eqNullSafe(withdrawn)), b.ctx)
    return runs.withdraw(b, rest, wh)


# Whole runs -----------------------------------------------------------------------------
def full_refresh_run(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Build every table from raw files to marts and checks in one run; row count per table."""
    inputs = FeedTables.from_folder(spark, folder)
    return runs.refresh(spark, inputs, _warehouse(spark, warehouse), RunContext(as_of=REPORTING_DATE))


def incremental_refresh_run(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Two runs on one warehouse: early files first, then the rest; row counts after the second."""
    inputs = FeedTables.from_folder(spark, folder)
    return runs.incremental_refresh(
        spark, inputs, _warehouse(spark, warehouse), RunContext(as_of=REPORTING_DATE), INCREMENTAL_SPLIT
    )


def daily_batch_replay(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Replay every load run in order, carrying the stored feed and member state forward."""
    inputs = FeedTables.from_folder(spark, folder)
    return runs.daily_replay(spark, inputs, _warehouse(spark, warehouse), RunContext(as_of=REPORTING_DATE))
