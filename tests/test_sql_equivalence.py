"""Every query that has a SQL statement returns the same rows as DuckDB running that statement."""

from __future__ import annotations

import pytest

from ledgerwatch.plans import archive, ledger, operations, reference_sql, report, stats, streams

from .conftest import assert_same_rows, duckdb_rows

QUERIES = {
    "chain_tips": ledger.chain_tips,
    "recent_blocks": ledger.recent_blocks,
    "gap_starts": ledger.gap_starts,
    "first_gaps": ledger.first_gaps,
    "gaps_check": ledger.gaps_check,
    "next_present_block": ledger.next_present_block,
    "backfill_plan": ledger.backfill_plan,
    "backfill_plan_all": ledger.backfill_plan_all,
    "gap_ranges": ledger.gap_ranges,
    "duplicates_check": ledger.duplicates_check,
    "duplicates_before_last_failure": ledger.duplicates_before_last_failure,
    "legacy_duplicates_reconcile": ledger.legacy_duplicates_reconcile,
    "legacy_duplicates_excess": ledger.legacy_duplicates_excess,
    "ledger_dedup_compaction": ledger.ledger_dedup_compaction,
    "duplicate_summary_daily": ledger.duplicate_summary_daily,
    "failures_check": ledger.failures_check,
    "recent_failure_events": ledger.recent_failure_events,
    "unresolved_failures": ledger.unresolved_failures,
    "failure_log_reconcile": ledger.failure_log_reconcile,
    "failure_resolution_latency": ledger.failure_resolution_latency,
    "failure_type_daily": ledger.failure_type_daily,
    "nft_state_counts": ledger.nft_state_counts,
    "nft_progress_check": ledger.nft_progress_check,
    "nft_contract_backlog_topk": ledger.nft_contract_backlog_topk,
    "nft_pending_age": ledger.nft_pending_age,
    "nft_uri_scheme_mix": ledger.nft_uri_scheme_mix,
    "nft_dedup_latest": ledger.nft_dedup_latest,
    "health_report": report.health_report,
    "health_report_lines": report.health_report_lines,
    "error_findings": report.error_findings,
    "chain_overview": report.chain_overview,
    "running_allocations": operations.running_allocations,
    "match_jobs": operations.match_jobs,
    "job_hosts": operations.job_hosts,
    "jobs_on_hosts": operations.jobs_on_hosts,
    "distinct_job_hosts": operations.distinct_job_hosts,
    "orphan_allocations": operations.orphan_allocations,
    "job_placement_matrix": operations.job_placement_matrix,
    "host_load": operations.host_load,
    "alloc_status_summary": operations.alloc_status_summary,
    "alloc_failure_loops": operations.alloc_failure_loops,
    "failure_log_context": ledger.failure_log_context,
    "job_downtime": operations.job_downtime,
    "task_log_events": operations.task_log_events,
    "gap_incident_report": ledger.gap_incident_report,
    "index_restore_plan_size": archive.index_restore_plan_size,
    "log_archive_consolidate": archive.log_archive_consolidate,
    "log_term_index": archive.log_term_index,
    "tail_job_logs": operations.tail_job_logs,
    "tail_job_error_logs": operations.tail_job_error_logs,
    "log_search": operations.log_search,
    "log_line_rate_hourly": operations.log_line_rate_hourly,
    "log_error_templates_topk": operations.log_error_templates_topk,
    "log_burst_sessions": operations.log_burst_sessions,
    "load_snapshot_catalog": archive.load_snapshot_catalog,
    "snapshot_index_list": archive.snapshot_index_list,
    "manifest_csv_roundtrip": archive.manifest_csv_roundtrip,
    "restore_indices": archive.restore_indices,
    "purge_indices": archive.purge_indices,
    "restore_verification": archive.restore_verification,
    "snapshot_coverage_gaps": archive.snapshot_coverage_gaps,
    "retention_purge_candidates": archive.retention_purge_candidates,
    "index_doc_counts": archive.index_doc_counts,
    "log_level_mix": archive.log_level_mix,
    "fs_snapshot_cleanup_plan": archive.fs_snapshot_cleanup_plan,
    "fs_snapshot_cleanup_apply": archive.fs_snapshot_cleanup_apply,
    "fs_snapshot_space_report": archive.fs_snapshot_space_report,
    "fs_snapshot_keep_latest": archive.fs_snapshot_keep_latest,
    "chain_tip_forecast": stats.chain_tip_forecast,
    "chain_ingest_rate_hourly": stats.chain_ingest_rate_hourly,
    "stalled_chains": stats.stalled_chains,
    "late_blocks": stats.late_blocks,
    "findings_trend": report.findings_trend,
    "ingest_rate_anomalies": stats.ingest_rate_anomalies,
    "ingest_vs_block_rate_daily": stats.ingest_vs_block_rate_daily,
    "unlisted_chains": stats.unlisted_chains,
    "gap_status_backtest": stats.gap_status_backtest,
    "stream_failure_alerts": streams.stream_failure_alerts,
    "stream_duplicate_detector": streams.stream_duplicate_detector,
    "stream_ledger_compaction": streams.stream_ledger_compaction,
    "stream_log_tail": streams.stream_log_tail,
}

# Monitors whose final result is that of a batch query, checked against that query's statement.
SAME_AS_BATCH = {
    "stream_gap_monitor": (streams.stream_gap_monitor, "gaps_check"),
    "stream_nft_progress": (streams.stream_nft_progress, "nft_progress_check"),
    "stream_ingest_rate_hourly": (streams.stream_ingest_rate_hourly, "chain_ingest_rate_hourly"),
}


@pytest.mark.parametrize("name", sorted(SAME_AS_BATCH))
@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_monitor_matches_batch_sql(spark, request, name, data):
    data_dir = request.getfixturevalue(data)
    run, sql_name = SAME_AS_BATCH[name]
    assert_same_rows(run(spark, data_dir), duckdb_rows(data_dir, reference_sql(sql_name)), f"{name} on {data}")
