"""Ledger statistics and history jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import backtest, ledger_stats
from ..sources.tables import Tables


def block_interval_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate percentiles of the time between consecutive stored blocks."""
    return ledger_stats.block_interval_percentiles(Tables(spark, data_dir).scan_state)


def approx_distinct_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct blocks per chain and day."""
    return ledger_stats.approx_distinct_blocks(Tables(spark, data_dir).scan_state)


def chain_tip_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recent block rate and forecast tip per chain."""
    return ledger_stats.chain_tip_forecast(Tables(spark, data_dir).scan_state)


def chain_ingest_rate_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct blocks stored per chain and hour."""
    return ledger_stats.chain_ingest_rate_hourly(Tables(spark, data_dir).scan_state)


def stalled_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed chains whose ledger stopped advancing or never started."""
    t = Tables(spark, data_dir)
    return ledger_stats.stalled_chains(t.chains, t.scan_state)


def late_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blocks first stored a day after some higher block."""
    return ledger_stats.late_blocks(Tables(spark, data_dir).scan_state)


def ingest_rate_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours with unusually many or few stored blocks."""
    return ledger_stats.ingest_rate_anomalies(Tables(spark, data_dir).scan_state)


def unlisted_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chains in ledger-side tables but missing from the chain list."""
    t = Tables(spark, data_dir)
    return ledger_stats.unlisted_chains(t.chains, t.scan_state, t.scan_log, t.scan_failures, t.nft_tokens)


def gap_status_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gap check replayed as of the end of every day."""
    t = Tables(spark, data_dir)
    return backtest.gap_status_backtest(t.chains, t.scan_state)


def ingest_vs_block_rate_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blocks first stored per listed chain and day against the chain's production rate."""
    t = Tables(spark, data_dir)
    return ledger_stats.ingest_vs_block_rate_daily(t.chains, t.scan_state)
