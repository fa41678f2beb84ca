"""Ledger statistics: ingest rates, block intervals, forecasts, late rows and registry drift.

Per-block figures (first storage time) are grouped by (chain, block_number) and so spread
evenly.  Ordered comparisons between consecutive blocks use the bucketed helpers of
:mod:`ledgerwatch.functions.sequence` instead of one window per chain.  Per-chain statistics
use mergeable aggregates (sketch-based percentiles, HyperLogLog counts, streaming moments)
that combine map-side, so a chain holding most of the rows is never sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.sequence import min_above, next_greater
from ..functions.time import MS_PER_HOUR, utc_day, utc_hour
from .gaps import LOOKBACK_MS, newest_times

KEY = ["chain", "block_number"]
PERCENTILE_ACCURACY = 10_000  # rank error at most n / 10000
DISTINCT_RSD = 0.01  # relative standard deviation of approximate distinct counts
STALL_MS = 3_600_000  # a chain an hour behind the ledger's newest row is stalled
LATE_MS = 86_400_000  # a block first stored a day after a higher one is late
MAD_SCALE = 1.4826  # makes the median absolute deviation comparable to a standard deviation
ANOMALY_THRESHOLD = 5.0


def first_seen(scan_state: DataFrame) -> DataFrame:
    """Distinct stored blocks with their smallest non-NULL storage time (blocks without one left out).

    Output: chain, block_number, first_ts.
    """
    return (
        scan_state.where(F.col("block_number").isNotNull() & F.col("ts_ms").isNotNull())
        .groupBy(*KEY)
        .agg(F.min("ts_ms").alias("first_ts"))
    )


def block_interval_percentiles(scan_state: DataFrame) -> DataFrame:
    """Approximate p50/p95/p99 of the time between consecutive stored blocks per chain.

    The interval of block b is first_ts(b') - first_ts(b) for the next greater stored block b'
    (possibly negative).  Output: chain, intervals, p50_ms, p95_ms, p99_ms.
    """
    blocks = first_seen(scan_state)
    paired = next_greater(blocks, blocks, ["chain"], "block_number", ["first_ts"])
    intervals = paired.where(F.col("next_block_number").isNotNull()).select(
        "chain", (F.col("next_first_ts") - F.col("first_ts")).alias("interval")
    )
    q = F.percentile_approx("interval", [0.5, 0.95, 0.99], PERCENTILE_ACCURACY)
    return intervals.groupBy("chain").agg(F.count(F.lit(1)).alias("intervals"), q.alias("_q")).select(
        "chain", "intervals",
        F.col("_q")[0].alias("p50_ms"), F.col("_q")[1].alias("p95_ms"), F.col("_q")[2].alias("p99_ms"),
    )


def approx_distinct_blocks(scan_state: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate distinct blocks per chain and UTC day (HyperLogLog++, mergeable map-side).

    Output: chain, day, approx_blocks.
    """
    return (
        scan_state.where(F.col("ts_ms").isNotNull() & F.col("block_number").isNotNull())
        .withColumn("day", utc_day(F.col("ts_ms")))
        .groupBy("chain", "day")
        .agg(F.approx_count_distinct("block_number", rsd).alias("approx_blocks"))
    )


def chain_tip_forecast(scan_state: DataFrame, lookback_ms: int = LOOKBACK_MS, horizon_ms: int = 86_400_000) -> DataFrame:
    """Least-squares block rate over the recent window and the tip it predicts ``horizon_ms`` later.

    Points are (first storage time, block) of distinct blocks first stored within ``lookback_ms``
    of the chain's newest row (inclusive); chains with fewer than two distinct times are left out.
    Output: chain, points, blocks_per_s, forecast_tip.
    """
    points = (
        first_seen(scan_state)
        .join(newest_times(scan_state), "chain")
        .where(F.col("first_ts") >= F.col("_newest") - F.lit(lookback_ms))
        .select("chain", "_newest", F.col("first_ts").cast("double").alias("x"), F.col("block_number").cast("double").alias("y"))
    )
    fit = points.groupBy("chain").agg(
        F.count(F.lit(1)).alias("points"),
        F.first("_newest").alias("_newest"),
        F.min("x").alias("_x_lo"), F.max("x").alias("_x_hi"),
        F.avg("x").alias("_mx"), F.avg("y").alias("_my"),
        F.covar_pop("x", "y").alias("_cxy"), F.var_pop("x").alias("_vx"),
    ).where(F.col("_x_lo") < F.col("_x_hi"))
    slope = F.col("_cxy") / F.col("_vx")
    return fit.select(
        "chain", "points",
        (slope * 1000).alias("blocks_per_s"),
        (F.col("_my") + slope * (F.col("_newest") + F.lit(horizon_ms) - F.col("_mx"))).alias("forecast_tip"),
    )


def chain_ingest_rate_hourly(scan_state: DataFrame) -> DataFrame:
    """Rows and distinct blocks stored per chain and UTC hour.  Output: chain, hour, rows, blocks."""
    return (
        scan_state.where(F.col("ts_ms").isNotNull())
        .withColumn("hour", utc_hour(F.col("ts_ms")))
        .groupBy("chain", "hour")
        .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("block_number").alias("blocks"))
    )


def stalled_chains(chains: DataFrame, scan_state: DataFrame, threshold_ms: int = STALL_MS) -> DataFrame:
    """Listed chains whose newest row lags the ledger's newest row by more than ``threshold_ms`` or
    that have no timed row at all.  Output: chain, newest_ts_ms, lag_ms, stalled.
    """
    as_of = scan_state.select(F.max("ts_ms")).scalar()
    newest = scan_state.groupBy("chain").agg(F.max("ts_ms").alias("newest_ts_ms"))
    out = chains.select("chain").distinct().join(newest, "chain", "left").withColumn("lag_ms", as_of - F.col("newest_ts_ms"))
    stalled = F.col("newest_ts_ms").isNull() | (F.col("lag_ms") > F.lit(threshold_ms))
    return out.select("chain", "newest_ts_ms", "lag_ms", stalled.alias("stalled"))


def late_blocks(scan_state: DataFrame, late_ms: int = LATE_MS) -> DataFrame:
    """Blocks first stored more than ``late_ms`` after the earliest first storage of any higher block.

    Output: chain, block_number, first_ts_ms, successor_min_ts_ms.
    """
    blocks = first_seen(scan_state)
    with_later = min_above(blocks, ["chain"], "block_number", "first_ts", "successor_min_ts_ms")
    return with_later.where(
        F.col("successor_min_ts_ms").isNotNull() & (F.col("first_ts") - F.col("successor_min_ts_ms") > late_ms)
    ).select("chain", "block_number", F.col("first_ts").alias("first_ts_ms"), "successor_min_ts_ms")


def ingest_rate_anomalies(scan_state: DataFrame, threshold: float = ANOMALY_THRESHOLD) -> DataFrame:
    """Hours whose stored-block count is far from the chain's typical hour (robust z-score).

    Every hour from a chain's first to its last hour with rows counts (empty hours as 0).
    median and mad are lower medians; an hour is flagged when mad > 0 and
    |blocks - median| > threshold * 1.4826 * mad.  Output: chain, hour, blocks, score.
    The per-chain hour grid is bounded by the time span covered, not by the number of rows.
    """
    hourly = chain_ingest_rate_hourly(scan_state).select("chain", "hour", "blocks")
    span = hourly.groupBy("chain").agg(F.min("hour").alias("_lo"), F.max("hour").alias("_hi"))
    grid = span.select("chain", F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 HOUR"))).alias("hour"))
    filled = grid.join(hourly, ["chain", "hour"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(0)).cast("long"))
    median = filled.groupBy("chain").agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY blocks)").alias("_median"))
    dev = filled.join(median, "chain").withColumn("_dev", F.abs(F.col("blocks") - F.col("_median")))
    mad = dev.groupBy("chain").agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY _dev)").alias("_mad"))
    scale = F.lit(MAD_SCALE) * F.col("_mad")
    return (
        dev.join(mad, "chain")
        .where((F.col("_mad") > 0) & (F.col("_dev") > F.lit(threshold) * scale))
        .select("chain", "hour", "blocks", ((F.col("blocks") - F.col("_median")) / scale).alias("score"))
    )


def unlisted_chains(
    chains: DataFrame, scan_state: DataFrame, scan_log: DataFrame, scan_failures: DataFrame, nft_tokens: DataFrame
) -> DataFrame:
    """Chains found in ledger-side tables but missing from the chain list, with their row counts.

    Output: chain, ledger_rows, log_rows, failure_rows, item_rows.
    """
    names = ["ledger_rows", "log_rows", "failure_rows", "item_rows"]
    parts = []
    for i, table in enumerate((scan_state, scan_log, scan_failures, nft_tokens)):
        counted = table.groupBy("chain").agg(F.count(F.lit(1)).alias("_n"))
        parts.append(counted.select("chain", *[(F.col("_n") if j == i else F.lit(0).cast("long")).alias(n) for j, n in enumerate(names)]))
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    totals = union.groupBy("chain").agg(*[F.sum(n).cast("long").alias(n) for n in names])
    return totals.join(chains.select("chain"), "chain", "left_anti")


def ingest_vs_block_rate_daily(chains: DataFrame, scan_state: DataFrame) -> DataFrame:
    """Per listed chain and UTC day: blocks first stored that day against what the chain produces.

    new_blocks = distinct blocks whose smallest non-NULL storage time falls on the day;
    expected_blocks = a day's worth of blocks, in fractions, at the chain's registered ``block_time_ms``;
    coverage = new_blocks / expected_blocks.  Days run from the chain's first day with a stored
    block, or the ledger's first day if it has none, to the ledger's last day.  Days without a block
    count 0, so an ingester that stopped or never started shows as a run of zeros.
    Output: chain, day, new_blocks, expected_blocks, coverage.
    """
    per_day = first_seen(scan_state).groupBy("chain", utc_day(F.col("first_ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("new_blocks")
    )
    begun = per_day.groupBy("chain").agg(F.min("day").alias("_begun"))
    first_day, last_day = per_day.select(F.min("day")).scalar(), per_day.select(F.max("day")).scalar()
    listed = chains.select("chain", "block_time_ms").where(F.col("block_time_ms") > 0)
    grid = listed.join(begun, "chain", "left").select(
        "chain", "block_time_ms", F.explode(F.sequence(F.coalesce(F.col("_begun"), first_day), last_day)).alias("day")
    )
    new_blocks = F.coalesce(F.col("new_blocks"), F.lit(0)).cast("long")
    expected = F.lit(86_400_000.0) / F.col("block_time_ms")
    return grid.join(per_day, ["chain", "day"], "left").select(
        "chain",
        "day",
        new_blocks.alias("new_blocks"),
        expected.alias("expected_blocks"),
        (new_blocks / expected).alias("coverage"),
    )
