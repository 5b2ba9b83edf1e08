"""Each query against the SQL statement of the same result, run in DuckDB, over the sf0.01 tables and the odd tables.

The odd tables carry NULLs, repeated rows and repeated keys, so NULL groups,
ties and duplicates are exercised on both engines.
"""

from __future__ import annotations

import pytest

from auditload.operators import discovery, estimates, followup, numbering, quality, registry, reports, transitions, upkeep
from auditload.plans import catalogue, registry_run
from auditload.streaming import jobs as streaming
from fixtures import scale_folder
from rowcompare import assert_same_rows, duck_over, duck_rows, spark_rows

# (query function, cross-check SQL, whether the row order is part of the result)
CASES = {
    "pending_batches": (catalogue.pending_batches, reports.PENDING_BATCHES_SQL, True),
    "run_summary": (catalogue.run_summary, reports.RUN_SUMMARY_SQL, False),
    "recently_finalized_count": (catalogue.recently_finalized_count, reports.RECENTLY_FINALIZED_COUNT_SQL, False),
    "finalize_summary": (catalogue.finalize_summary, reports.FINALIZE_SUMMARY_SQL, False),
    "expired_count": (catalogue.expired_count, reports.EXPIRED_COUNT_SQL, False),
    "table_row_counts": (catalogue.table_row_counts, reports.TABLE_ROW_COUNTS_SQL, False),
    "registry_stats": (catalogue.registry_stats, reports.REGISTRY_STATS_SQL, False),
    "ledger_stats": (catalogue.ledger_stats, reports.LEDGER_STATS_SQL, False),
    "daily_summary": (catalogue.daily_summary, reports.DAILY_SUMMARY_SQL, True),
    "batch_progress": (catalogue.batch_progress, reports.BATCH_PROGRESS_SQL, True),
    "flag_counts": (catalogue.flag_counts, reports.FLAG_COUNTS_SQL, False),
    "status_summary": (catalogue.status_summary, reports.STATUS_SUMMARY_SQL, False),
    "live_status": (catalogue.live_status, reports.LIVE_STATUS_SQL, False),
    "duration_stats": (catalogue.duration_stats, reports.DURATION_STATS_SQL, False),
    "failed_items": (catalogue.failed_items, reports.FAILED_ITEMS_SQL, True),
    "latest_pending": (catalogue.latest_pending, reports.LATEST_PENDING_SQL, True),
    "latest_records": (catalogue.latest_records, reports.LATEST_RECORDS_SQL, True),
    "top_errors": (catalogue.top_errors, reports.TOP_ERRORS_SQL, True),
    "stuck_running_items": (catalogue.stuck_running_items, reports.STUCK_RUNNING_ITEMS_SQL, False),
    "job_health_report": (catalogue.job_health_report, reports.JOB_HEALTH_REPORT_SQL, False),
    "pending_items": (catalogue.pending_items, discovery.PENDING_ITEMS_SQL, False),
    "source_items": (catalogue.source_items, discovery.SOURCE_ITEMS_SQL, False),
    "pending_source_items": (catalogue.pending_source_items, discovery.PENDING_SOURCE_ITEMS_SQL, False),
    "discover_items": (catalogue.discover_items, discovery.DISCOVER_ITEMS_SQL, False),
    "unregistered_items": (catalogue.unregistered_items, discovery.UNREGISTERED_ITEMS_SQL, False),
    "pending_records": (catalogue.pending_records, discovery.PENDING_RECORDS_SQL, False),
    "batch_rows": (catalogue.batch_rows, discovery.BATCH_ROWS_SQL, False),
    "assign_batches": (catalogue.assign_batches, numbering.ASSIGN_BATCHES_SQL, False),
    "finalize_items": (catalogue.finalize_items, transitions.FINALIZE_ITEMS_SQL, False),
    "reset_processed": (catalogue.reset_processed, transitions.RESET_PROCESSED_SQL, False),
    "requeue_failed_items": (catalogue.requeue_failed_items, transitions.REQUEUE_FAILED_ITEMS_SQL, False),
    "record_failures": (catalogue.record_failures, transitions.RECORD_FAILURES_SQL, False),
    "mark_running": (catalogue.mark_running, transitions.MARK_RUNNING_SQL, False),
    "purge_processed_staging_rows": (
        catalogue.purge_processed_staging_rows, transitions.PURGE_PROCESSED_STAGING_ROWS_SQL, False),
    "target_count_pending": (catalogue.target_count_pending, quality.TARGET_COUNT_PENDING_SQL, False),
    "reconcile_counts": (catalogue.reconcile_counts, quality.RECONCILE_COUNTS_SQL, False),
    "fill_ledger_counts": (catalogue.fill_ledger_counts, quality.FILL_LEDGER_COUNTS_SQL, False),
    "check_ledger_constraints": (catalogue.check_ledger_constraints, quality.CHECK_LEDGER_CONSTRAINTS_SQL, False),
    "check_registry_constraints": (
        catalogue.check_registry_constraints, quality.CHECK_REGISTRY_CONSTRAINTS_SQL, False),
    "ledger_changes": (catalogue.ledger_changes, quality.LEDGER_CHANGES_SQL, False),
    "close_fully_loaded_items": (catalogue.close_fully_loaded_items, quality.CLOSE_FULLY_LOADED_ITEMS_SQL, False),
    "orphan_ledger_items": (catalogue.orphan_ledger_items, quality.ORPHAN_LEDGER_ITEMS_SQL, False),
    "duplicate_registrations": (catalogue.duplicate_registrations, quality.DUPLICATE_REGISTRATIONS_SQL, False),
    "source_duplicate_rows": (catalogue.source_duplicate_rows, quality.SOURCE_DUPLICATE_ROWS_SQL, False),
    "late_source_rows": (catalogue.late_source_rows, quality.LATE_SOURCE_ROWS_SQL, False),
    "target_duplicate_rows": (catalogue.target_duplicate_rows, quality.TARGET_DUPLICATE_ROWS_SQL, False),
    "item_failure_history": (catalogue.item_failure_history, quality.ITEM_FAILURE_HISTORY_SQL, False),
    "batches_to_resume": (catalogue.batches_to_resume, followup.BATCHES_TO_RESUME_SQL, False),
    "batch_durations": (catalogue.batch_durations, followup.BATCH_DURATIONS_SQL, False),
    "error_trends": (catalogue.error_trends, followup.ERROR_TRENDS_SQL, False),
    "ledger_history": (catalogue.ledger_history, followup.LEDGER_HISTORY_SQL, False),
    "closed_item_gaps": (catalogue.closed_item_gaps, followup.CLOSED_ITEM_GAPS_SQL, False),
    "unrecorded_ledger_changes": (catalogue.unrecorded_ledger_changes, followup.UNRECORDED_LEDGER_CHANGES_SQL, False),
    "requeue_changes": (catalogue.requeue_changes, transitions.REQUEUE_CHANGES_SQL, False),
    "unregistered_items_of_new_files": (
        catalogue.unregistered_items_of_new_files, discovery.UNREGISTERED_ITEMS_SQL, False),
    "quarantine_source_rows": (catalogue.quarantine_source_rows, upkeep.QUARANTINE_SOURCE_ROWS_SQL, False),
    "apply_staged_changes": (catalogue.apply_staged_changes, upkeep.APPLY_STAGED_CHANGES_SQL, False),
    "repair_final_target": (catalogue.repair_final_target, upkeep.REPAIR_FINAL_TARGET_SQL, False),
    "job_lookup": (catalogue.job_lookup, registry.JOB_LOOKUP_SQL, False),
    "check_constraints": (catalogue.check_constraints, quality.CHECK_CONSTRAINTS_SQL, False),
    "job_by_name": (catalogue.job_by_name, registry.JOB_BY_NAME_SQL, False),
    "approx_top_error_codes": (catalogue.approx_top_error_codes, estimates.APPROX_TOP_ERROR_CODES_SQL, False),
    "load_all_jobs": (catalogue.load_all_jobs, registry_run.LOAD_ALL_JOBS_SQL, False),
    "duration_outliers": (catalogue.duration_outliers, estimates.DURATION_OUTLIERS_SQL, False),
    "assign_weighted_batches": (catalogue.assign_weighted_batches, numbering.ASSIGN_WEIGHTED_BATCHES_SQL, False),
    "retention_purge": (catalogue.retention_purge, transitions.RETENTION_PURGE_SQL, False),
    "stream_item_row_counts": (catalogue.stream_item_row_counts, streaming.STREAM_ITEM_ROW_COUNTS_SQL, False),
    "stream_ledger_current_state": (
        catalogue.stream_ledger_current_state, streaming.STREAM_LEDGER_CURRENT_STATE_SQL, False),
    "stream_failure_alerts": (catalogue.stream_failure_alerts, streaming.STREAM_FAILURE_ALERTS_SQL, False),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_its_sql(spark, name, scale):
    query, sql, ordered = CASES[name]
    folder = scale_folder(scale)
    actual = spark_rows(query(spark, folder))
    expected = duck_rows(duck_over(folder), sql)
    assert_same_rows(actual, expected, ordered=ordered)
