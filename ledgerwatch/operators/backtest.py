"""Replaying the gap check as of the end of every day.

Recomputing the check once per day would scan the ledger once per day.  Instead, a stored
block ``b`` can only be the start of a gap on day D while its successor ``b + 1`` has not been
stored yet, so only rows whose successor arrives on a *later* day (or never) are candidates --
for a healthy ledger, about one row per chain per day.  Each candidate row is expanded over the
days it could count for and kept where it is inside that day's lookback window; tips and newest
times per day are running maxima over one row per (chain, day).  The per-chain day grid is
bounded by the time span covered, not by the number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.sequence import next_greater
from ..functions.time import day_start_ms, utc_day
from .gaps import LOOKBACK_MS, TOLERANCE, gap_level

KEY = ["chain", "block_number"]


def gap_status_backtest(
    chains: DataFrame, scan_state: DataFrame, lookback_ms: int = LOOKBACK_MS, tolerance: int = TOLERANCE
) -> DataFrame:
    """For every UTC day from the first to the last stored row, the gap check over the rows stored
    before the end of that day, for every listed chain.  Output: as_of, chain, gap_block, tip, level.
    """
    timed = scan_state.where(F.col("ts_ms").isNotNull())
    span = timed.agg(F.min("ts_ms").alias("lo"), F.max("ts_ms").alias("hi")).first()
    first_day, last_day = utc_day(span["lo"]), utc_day(span["hi"])

    stored = timed.where(F.col("block_number").isNotNull()).select(*KEY, "ts_ms", utc_day(F.col("ts_ms")).alias("day"))

    # Tip and newest time as of each day: running maxima over per-(chain, day) maxima.
    daily = stored.groupBy("chain", "day").agg(F.max("block_number").alias("_tip_d"), F.max("ts_ms").alias("_new_d"))
    grid = chains.select("chain").distinct().select("chain", F.explode(F.sequence(first_day, last_day)).alias("as_of"))
    upto = Window.partitionBy("chain").orderBy("as_of").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    status = (
        grid.join(daily.withColumnRenamed("day", "as_of"), ["chain", "as_of"], "left")
        .withColumn("tip", F.max("_tip_d").over(upto))
        .withColumn("_newest", F.max("_new_d").over(upto))
        .select("chain", "as_of", "tip", "_newest")
    )

    # Candidate rows: block b stored at t, successor first stored on a later day or never.
    successor_day = (
        stored.groupBy(*KEY).agg(F.min("day").alias("_succ_day"))
        .select("chain", (F.col("block_number") - 1).alias("block_number"), "_succ_day")
    )
    # A chain's newest time only grows, so all rows of a day leave its window by one later day, if ever.
    left = status.select("chain", F.col("as_of").alias("day"), (day_end_ms(F.col("as_of")) + lookback_ms - 1).alias("_newest"))
    arrivals = status.where(F.col("_newest").isNotNull()).groupBy("chain", "_newest").agg(F.min("as_of").alias("_as_of"))
    left = next_greater(left, arrivals, ["chain"], "_newest", ["_as_of"], out_key="_at", out_carry=["_left"], bucket_bits=36)
    candidates = (
        stored.join(successor_day, KEY, "left")
        .where(F.col("_succ_day").isNull() | (F.col("day") < F.col("_succ_day")))
        .join(left.select("chain", "day", "_left"), ["chain", "day"])
        .withColumn("_until", F.coalesce(F.date_sub(F.least("_succ_day", "_left"), 1), last_day))
        .select("chain", "block_number", "ts_ms", F.explode(F.sequence(F.col("day"), F.col("_until"))).alias("as_of"))
    )
    newest_by_day = status.select("chain", "as_of", "_newest")
    gaps_by_day = (
        candidates.join(newest_by_day, ["chain", "as_of"])
        .where(F.col("ts_ms") > F.col("_newest") - F.lit(lookback_ms))
        .groupBy("chain", "as_of")
        .agg(F.min(F.col("block_number") + 1).alias("gap_block"))
    )
    out = status.join(gaps_by_day, ["chain", "as_of"], "left")
    return out.select("as_of", "chain", "gap_block", "tip", gap_level(F.col("gap_block"), F.col("tip"), tolerance).alias("level"))


def day_end_ms(day_col) -> F.Column:
    """Epoch milliseconds at the start of the day after ``day_col``."""
    return day_start_ms(F.date_add(day_col, 1))
