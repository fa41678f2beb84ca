"""Continuous monitors run over a data set: each starts its streaming query, lets it read every
file of its input table (an ``availableNow`` trigger), and returns what the monitor published.

In production the same ``start_*`` functions of :mod:`ledgerwatch.streaming.monitors` run with a
processing-time trigger against a folder that keeps receiving files; these functions are the
bounded form, used to check that a monitor, after reading a whole table, agrees with the batch
audit over that table.  Every run keeps its checkpoint and output in a new folder under the
session's shared work area, or under ``run_path`` when given (to resume an earlier run).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import fresh_location
from ..sources.tables import Tables
from ..streaming import monitors
from ..streaming.sources import stream_table

ONCE = {"availableNow": True}


def _folders(spark: SparkSession, name: str, run_path: str | None) -> tuple[str, str]:
    base = run_path or fresh_location(spark, name)
    return f"{base}/output", f"{base}/checkpoint"


def _drain(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_failure_alerts(spark: SparkSession, data_dir: str, run_path: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Failure events emitted once each as the event log streams in."""
    out, ckpt = _folders(spark, "stream_failure_alerts", run_path)
    source = stream_table(spark, data_dir, "scan_log", files_per_batch)
    _drain(monitors.start_failure_alerts(source, out, ckpt, ONCE))
    return monitors.read_failure_alerts(spark, out)


def stream_duplicate_detector(spark: SparkSession, data_dir: str, run_path: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Blocks stored more than once, counted in checkpointed streaming state."""
    out, ckpt = _folders(spark, "stream_duplicate_detector", run_path)
    source = stream_table(spark, data_dir, "scan_state", files_per_batch)
    _drain(monitors.start_duplicate_detector(source, out, ckpt, ONCE))
    return monitors.read_duplicate_detector(spark, out)


def stream_nft_progress(spark: SparkSession, data_dir: str, run_path: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Running NFT progress per listed chain."""
    out, ckpt = _folders(spark, "stream_nft_progress", run_path)
    source = stream_table(spark, data_dir, "nft_tokens", files_per_batch)
    _drain(monitors.start_nft_progress(source, out, ckpt, ONCE))
    return monitors.read_nft_progress(spark, out, Tables(spark, data_dir).chains)


def stream_ledger_compaction(spark: SparkSession, data_dir: str, run_path: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """The ledger upserted batch by batch into a table with one row per (chain, block)."""
    out, ckpt = _folders(spark, "stream_ledger_compaction", run_path)
    source = stream_table(spark, data_dir, "scan_state", files_per_batch)
    _drain(monitors.start_ledger_compaction(source, out, ckpt, ONCE))
    return monitors.read_compacted_ledger(spark, out)


def stream_gap_monitor(spark: SparkSession, data_dir: str, run_path: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Gap status per listed chain, kept current as the ledger streams in."""
    out, ckpt = _folders(spark, "stream_gap_monitor", run_path)
    chains = Tables(spark, data_dir).chains
    source = stream_table(spark, data_dir, "scan_state", files_per_batch)
    _drain(monitors.start_gap_monitor(source, chains, out, ckpt, ONCE))
    return monitors.read_gap_monitor(spark, out, chains)


def stream_ingest_rate_hourly(spark: SparkSession, data_dir: str, run_path: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Hourly rows and blocks per chain, late rows included."""
    out, ckpt = _folders(spark, "stream_ingest_rate_hourly", run_path)
    source = stream_table(spark, data_dir, "scan_state", files_per_batch)
    _drain(monitors.start_ingest_rate_hourly(source, out, ckpt, ONCE))
    return monitors.read_ingest_rate_hourly(spark, out)


def stream_log_tail(spark: SparkSession, data_dir: str, run_path: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Last 50 lines of each stream of every running allocation."""
    out, ckpt = _folders(spark, "stream_log_tail", run_path)
    t = Tables(spark, data_dir)
    source = stream_table(spark, data_dir, "task_logs", files_per_batch)
    _drain(monitors.start_log_tail(source, t.allocs, out, ckpt, ONCE))
    return monitors.read_log_tail(spark, out, t.nodes, t.allocs)


def stream_failure_window_alerts(spark: SparkSession, data_dir: str, run_path: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Chains with bursts of failure events in ten-minute event-time windows."""
    out, ckpt = _folders(spark, "stream_failure_window_alerts", run_path)
    source = stream_table(spark, data_dir, "scan_log", files_per_batch)
    _drain(monitors.start_failure_window_alerts(source, out, ckpt, ONCE))
    return monitors.read_failure_window_alerts(spark, out)
