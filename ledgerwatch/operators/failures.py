"""Failure events of the ledger's event log and the failure table."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.time import utc_day
from ..session import spread
from .gaps import LOOKBACK_MS, newest_times

FAILURE_TYPES = (2, 5, 14, 25)  # event codes of the log that mean a block failed
KEY = ["chain", "block_number"]


def failure_events(scan_log: DataFrame, types: Iterable[int] = FAILURE_TYPES) -> DataFrame:
    """Every failure-type log row over all time, repeats kept.  All log columns."""
    return scan_log.where(F.col("type").isin(*list(types)))


def failures_check(scan_log: DataFrame, types: Iterable[int] = FAILURE_TYPES) -> DataFrame:
    """Failure events of the log, as a multiset.  Output: chain, block_number, type."""
    return failure_events(scan_log, types).select("chain", "block_number", "type")


def recent_failure_events(
    scan_log: DataFrame,
    scan_state: DataFrame,
    types: Iterable[int] = FAILURE_TYPES,
    lookback_ms: int = LOOKBACK_MS,
) -> DataFrame:
    """Failure events newer than the *ledger's* newest row minus ``lookback_ms`` (strict).

    Chains whose ledger has no timed row give nothing.  All log columns.
    """
    return (
        failure_events(scan_log, types)
        .join(newest_times(scan_state), "chain")
        .where(F.col("ts_ms") > F.col("_newest") - F.lit(lookback_ms))
        .select(*scan_log.columns)
    )


def _stored_blocks(scan_state: DataFrame) -> DataFrame:
    """The key of every ledger row with a block number, repeats kept, spread by block."""
    return spread(scan_state.where(F.col("block_number").isNotNull()).select(*KEY), *KEY)


def unresolved_failures(scan_failures: DataFrame, scan_state: DataFrame) -> DataFrame:
    """Failed blocks never stored: failure count, last failure time and its reason.

    On equal last times the greatest reason wins, NULL reasons last.
    Output: chain, block_number, failures, last_failure_ms, last_reason.
    """
    latest = F.max(F.struct(F.col("ts_ms"), F.col("reason").isNotNull(), F.col("reason")))
    return (
        scan_failures.join(_stored_blocks(scan_state), KEY, "left_anti")
        .groupBy(*KEY)
        .agg(F.count(F.lit(1)).alias("failures"), latest.alias("_last"))
        .select(*KEY, "failures", F.col("_last.ts_ms").alias("last_failure_ms"), F.col("_last.reason").alias("last_reason"))
    )


def failure_log_reconcile(
    scan_log: DataFrame,
    scan_failures: DataFrame,
    scan_state: DataFrame,
    types: Iterable[int] = FAILURE_TYPES,
) -> DataFrame:
    """Per failed block: failure events in the log, rows in the failure table, and whether it is stored.

    The two sources are unioned and counted in one aggregation rather than full-outer-joined.
    Output: chain, block_number, log_failures, failure_rows, stored, source.
    """
    logged = failure_events(scan_log, types).select(*KEY, F.lit(1).alias("_l"), F.lit(0).alias("_f"))
    tabled = scan_failures.select(*KEY, F.lit(0).alias("_l"), F.lit(1).alias("_f"))
    counts = logged.unionByName(tabled).groupBy(*KEY).agg(
        F.sum("_l").cast("long").alias("log_failures"), F.sum("_f").cast("long").alias("failure_rows")
    )
    stored = _stored_blocks(scan_state).distinct().withColumn("_s", F.lit(True))
    source = (
        F.when((F.col("log_failures") > 0) & (F.col("failure_rows") > 0), F.lit("both"))
        .when(F.col("log_failures") > 0, F.lit("log_only"))
        .otherwise(F.lit("table_only"))
    )
    return counts.join(stored, KEY, "left").select(
        *KEY, "log_failures", "failure_rows", F.coalesce(F.col("_s"), F.lit(False)).alias("stored"), source.alias("source")
    )


def failure_type_daily(scan_log: DataFrame, types: Iterable[int] = FAILURE_TYPES) -> DataFrame:
    """Failure events per chain, UTC day and type, with distinct blocks.  Output: chain, day, type, events, blocks."""
    return (
        failure_events(scan_log, types)
        .withColumn("day", utc_day(F.col("ts_ms")))
        .groupBy("chain", "day", "type")
        .agg(F.count(F.lit(1)).alias("events"), F.countDistinct("block_number").alias("blocks"))
    )


def failure_resolution_latency(scan_failures: DataFrame, scan_state: DataFrame) -> DataFrame:
    """How long failed blocks take to be stored, per chain of the failure table.

    For each failed block: first_failed_ms = its earliest failure record; it is resolved when the
    ledger holds a row of it with ts_ms at or after first_failed_ms, and its latency is the
    earliest such ts_ms minus first_failed_ms.  A block stored only before its first failure
    (an earlier copy, later re-attempted) counts as unresolved.  Both sides are reduced to one
    row per (chain, block) before the equi-join, so repeated records never multiply.
    Output: chain, failed_blocks, resolved_blocks, unresolved_blocks, avg_latency_ms, max_latency_ms.
    """
    failed = scan_failures.groupBy(*KEY).agg(F.min("ts_ms").alias("_failed"))
    stored = scan_state.where(F.col("block_number").isNotNull() & F.col("ts_ms").isNotNull()).select(*KEY, "ts_ms")
    resolved = (
        stored.join(failed, KEY)
        .where(F.col("ts_ms") >= F.col("_failed"))
        .groupBy(*KEY)
        .agg((F.min("ts_ms") - F.first("_failed")).alias("_latency"))
    )
    per_block = failed.join(resolved, KEY, "left")
    return per_block.groupBy("chain").agg(
        F.count(F.lit(1)).alias("failed_blocks"),
        F.count("_latency").alias("resolved_blocks"),
        F.count(F.when(F.col("_latency").isNull(), 1)).alias("unresolved_blocks"),
        F.avg("_latency").alias("avg_latency_ms"),
        F.max("_latency").alias("max_latency_ms"),
    )
