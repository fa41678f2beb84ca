"""Blocks the ledger stores more than once, and compaction of the ledger to one row per block.

Counting is keyed by (chain, block_number), so it spreads evenly however large one chain is.
The per-chain bounds (lowest logged block, highest failed block) are one row per chain, and are stored
so that Spark knows their size before it joins them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.time import utc_day
from ..session import spread, stored

KEY = ["chain", "block_number"]


def _numbered(rows: DataFrame) -> DataFrame:
    """The rows with a block number, spread by block."""
    return spread(rows.where(F.col("block_number").isNotNull()), *KEY)


def block_copies(scan_state: DataFrame) -> DataFrame:
    """Rows per stored (chain, block_number), NULL block numbers left out.  Output: chain, block_number, copies."""
    return _numbered(scan_state.select(*KEY)).groupBy(*KEY).agg(F.count(F.lit(1)).alias("copies"))


def duplicates_check(scan_state: DataFrame, scan_log: DataFrame) -> DataFrame:
    """Blocks stored at least twice, strictly above the lowest block of the chain's event log.

    The floor counts log rows of every type.  A chain without log rows has no floor and so
    reports no duplicates at all, whatever its ledger holds.  Output: chain, block_number, copies.
    """
    floor = stored(scan_log.groupBy("chain").agg(F.min("block_number").alias("_floor")), "lowest-logged")
    return (
        block_copies(scan_state)
        .where(F.col("copies") >= 2)
        .join(floor, "chain")
        .where(F.col("block_number") > F.col("_floor"))
        .select("chain", "block_number", "copies")
    )


def duplicates_before_last_failure(scan_state: DataFrame, scan_failures: DataFrame) -> DataFrame:
    """Blocks stored at least twice, strictly below the chain's highest failed block.

    Chains without failure rows give nothing.  Output: chain, block_number, copies.
    """
    ceiling = stored(scan_failures.groupBy("chain").agg(F.max("block_number").alias("_ceiling")), "highest-failed")
    return (
        block_copies(scan_state)
        .where(F.col("copies") >= 2)
        .join(ceiling, "chain")
        .where(F.col("block_number") < F.col("_ceiling"))
        .select("chain", "block_number", "copies")
    )


def legacy_duplicates_reconcile(scan_state: DataFrame, scan_failures: DataFrame) -> DataFrame:
    """A duplicate below the highest failed block is OK when the block has any failure row, else ERROR.

    Output: chain, block_number, level.
    """
    failed = scan_failures.select(*KEY).distinct().withColumn("_failed", F.lit(True))
    return (
        duplicates_before_last_failure(scan_state, scan_failures)
        .join(failed, KEY, "left")
        .select(*KEY, F.when(F.col("_failed"), F.lit("OK")).otherwise(F.lit("ERROR")).alias("level"))
    )


def legacy_duplicates_excess(scan_state: DataFrame, scan_failures: DataFrame) -> DataFrame:
    """A duplicate below the highest failed block needs one failure row per extra copy, else ERROR.

    Output: chain, block_number, copies, failures, level.
    """
    failures = scan_failures.groupBy(*KEY).agg(F.count(F.lit(1)).alias("failures"))
    out = duplicates_before_last_failure(scan_state, scan_failures).join(failures, KEY, "left")
    out = out.withColumn("failures", F.coalesce(F.col("failures"), F.lit(0)).cast("long"))
    level = F.when(F.col("failures") < F.col("copies") - 1, F.lit("ERROR")).otherwise(F.lit("OK"))
    return out.select(*KEY, "copies", "failures", level.alias("level"))


def ledger_dedup_compaction(scan_state: DataFrame) -> DataFrame:
    """One row per stored block: first storage time and number of copies.

    Output: chain, block_number, first_ts_ms, copies.
    """
    return (
        _numbered(scan_state.select(*KEY, "ts_ms"))
        .groupBy(*KEY)
        .agg(F.min("ts_ms").alias("first_ts_ms"), F.count(F.lit(1)).alias("copies"))
    )


def merge_ledger(base: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert ``batch`` ledger rows into a compacted ``base`` (chain, block_number, ts_ms) by key.

    A new key is inserted; an existing key keeps the smaller non-NULL ts_ms; NULL block numbers
    are skipped.  Merging the same batch again changes nothing.  Output: chain, block_number, ts_ms.
    """
    rows = base.select("chain", "block_number", "ts_ms").unionByName(batch.select("chain", "block_number", "ts_ms"))
    return _numbered(rows).groupBy(*KEY).agg(F.min("ts_ms").alias("ts_ms"))


def duplicate_summary_daily(scan_state: DataFrame) -> DataFrame:
    """Per chain and UTC day of first storage: duplicated blocks, extra copies and exact-repeat blocks.

    A block counts as an exact repeat when all its rows carry one equal ts_ms (all NULL counts).
    Output: chain, day, dup_blocks, extra_copies, same_ts_blocks.
    """
    per_block = (
        _numbered(scan_state.select(*KEY, "ts_ms"))
        .groupBy(*KEY)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count("ts_ms").alias("timed"),
            F.min("ts_ms").alias("first_ts"),
            F.max("ts_ms").alias("last_ts"),
        )
        .where(F.col("rows") >= 2)
    )
    same = (F.col("timed") == 0) | ((F.col("timed") == F.col("rows")) & (F.col("first_ts") == F.col("last_ts")))
    return (
        per_block.withColumn("day", utc_day(F.col("first_ts")))
        .groupBy("chain", "day")
        .agg(
            F.count(F.lit(1)).alias("dup_blocks"),
            F.sum(F.col("rows") - 1).cast("long").alias("extra_copies"),
            F.count(F.when(same, F.lit(1))).alias("same_ts_blocks"),
        )
    )
