"""Ledger audit jobs: gaps, tips, windows and backfill planning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import duplicates, failures, gaps, incidents, nft
from ..sources.tables import Tables


def chain_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest block and newest storage time per ledger chain."""
    return gaps.chain_tips(Tables(spark, data_dir).scan_state)


def recent_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger rows inside each chain's seven-day window."""
    return gaps.recent_blocks(Tables(spark, data_dir).scan_state)


def gap_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every absent block that follows a recent stored block."""
    return gaps.gap_starts(Tables(spark, data_dir).scan_state)


def first_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest gap start per ledger chain."""
    return gaps.first_gaps(Tables(spark, data_dir).scan_state)


def gaps_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship gap audit over every listed chain."""
    t = Tables(spark, data_dir)
    return gaps.gaps_check(t.chains, t.scan_state)


def next_present_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next stored block above each chain's first gap."""
    return gaps.next_present_block(Tables(spark, data_dir).scan_state)


def backfill_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill range of every chain whose gap check is ERROR."""
    t = Tables(spark, data_dir)
    return gaps.backfill_plan(t.chains, t.scan_state)


def backfill_plan_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill range of every recent gap."""
    return gaps.backfill_plan_all(Tables(spark, data_dir).scan_state)


def gap_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every missing run of blocks over all time."""
    return gaps.gap_ranges(Tables(spark, data_dir).scan_state)


def gap_incident_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every missing run of blocks with its time, failures, NFT items and ingesters."""
    t = Tables(spark, data_dir)
    return incidents.gap_incident_report(t.scan_state, t.scan_log, t.scan_failures, t.nft_tokens, t.allocs)


def failure_log_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every block failure with the ingester's last error before it."""
    t = Tables(spark, data_dir)
    return incidents.failure_log_context(t.scan_log, t.allocs, t.alloc_history, t.task_logs)


def duplicates_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blocks stored more than once above the chain's lowest logged block."""
    t = Tables(spark, data_dir)
    return duplicates.duplicates_check(t.scan_state, t.scan_log)


def duplicates_before_last_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blocks stored more than once below the chain's highest failed block."""
    t = Tables(spark, data_dir)
    return duplicates.duplicates_before_last_failure(t.scan_state, t.scan_failures)


def legacy_duplicates_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Older duplicate rule: OK when the block has any failure record."""
    t = Tables(spark, data_dir)
    return duplicates.legacy_duplicates_reconcile(t.scan_state, t.scan_failures)


def legacy_duplicates_excess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Older duplicate rule: one failure record needed per extra copy."""
    t = Tables(spark, data_dir)
    return duplicates.legacy_duplicates_excess(t.scan_state, t.scan_failures)


def ledger_dedup_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger compacted to one row per block."""
    return duplicates.ledger_dedup_compaction(Tables(spark, data_dir).scan_state)


def duplicate_summary_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily duplicated blocks per chain, exact repeats apart."""
    return duplicates.duplicate_summary_daily(Tables(spark, data_dir).scan_state)


def failures_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failure events of the log over all time."""
    return failures.failures_check(Tables(spark, data_dir).scan_log)


def recent_failure_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failure events inside the window anchored on the ledger's newest row."""
    t = Tables(spark, data_dir)
    return failures.recent_failure_events(t.scan_log, t.scan_state)


def unresolved_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed blocks that were never stored."""
    t = Tables(spark, data_dir)
    return failures.unresolved_failures(t.scan_failures, t.scan_state)


def failure_log_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failure log against failure table and ledger, block by block."""
    t = Tables(spark, data_dir)
    return failures.failure_log_reconcile(t.scan_log, t.scan_failures, t.scan_state)


def failure_type_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failure events per chain, day and type."""
    return failures.failure_type_daily(Tables(spark, data_dir).scan_log)


def nft_state_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """NFT work items per chain and state."""
    return nft.nft_state_counts(Tables(spark, data_dir).nft_tokens)


def nft_progress_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """NFT metadata progress per listed chain."""
    t = Tables(spark, data_dir)
    return nft.nft_progress_check(t.chains, t.nft_tokens)


def nft_contract_backlog_topk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten contracts with the most pending work per chain."""
    return nft.nft_contract_backlog_topk(Tables(spark, data_dir).nft_tokens)


def nft_pending_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age profile of pending NFT work per chain."""
    return nft.nft_pending_age(Tables(spark, data_dir).nft_tokens)


def nft_uri_scheme_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metadata URI schemes per chain and state."""
    return nft.nft_uri_scheme_mix(Tables(spark, data_dir).nft_tokens)


def nft_dedup_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The work-item table with one row per token."""
    return nft.nft_dedup_latest(Tables(spark, data_dir).nft_tokens)


def failure_resolution_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per chain: failed blocks, how many were stored afterwards, and how long that took."""
    t = Tables(spark, data_dir)
    return failures.failure_resolution_latency(t.scan_failures, t.scan_state)
