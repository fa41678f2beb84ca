"""Jobs that write: ledger staging, compaction and iterative repair.

Every job writes under locations the caller names (or under the session's shared work folder)
and is safe to rerun: partitions are replaced with dynamic overwrite, and iterative jobs
persist each round so that a stopped run resumes at the next one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.sequence import rows_in_ranges
from ..operators import duplicates, gaps, nft, staging
from ..session import fresh_location, read_or_empty, stored
from ..sources.tables import Tables
from ..streaming.sinks import committed

MAX_ROUNDS = 20
_APPLIED = "batch_id string, version string, seq long"


def _replace_partitions(df: DataFrame, path: str, *cols: str) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*cols).parquet(path)


def stage_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger rows that carry both a block number and a time."""
    return staging.stage_ledger(Tables(spark, data_dir).scan_state)


def run_stage_ledger(spark: SparkSession, ledger: DataFrame, output_path: str, quarantine_path: str) -> None:
    """Write the staged ledger partitioned by chain and the quarantined rows with their reason.

    Only the chains present in ``ledger`` are replaced in either table, so staging one source
    leaves the others alone, and rerunning after a stop produces the same tables.  Where a corrected source
    has no more rows for a table, one row of NULLs takes the place of the old ones; :func:`read_staged` drops it.
    """
    staged = {output_path: staging.stage_ledger(ledger), quarantine_path: staging.quarantined_ledger_rows(ledger)}
    for path, rows in staged.items():
        before = read_or_empty(spark, path, rows.schema).select("chain").distinct()
        emptied = before.join(ledger.select("chain"), "chain", "left_semi").join(rows.select("chain"), "chain", "left_anti")
        _replace_partitions(rows.unionByName(emptied, allowMissingColumns=True), path, "chain")


def read_staged(spark: SparkSession, path: str) -> DataFrame:
    """The staged ledger or its quarantined rows."""
    rows = _read_by_chain(spark, path)
    return rows.na.drop("all", subset=[name for name in rows.columns if name != "chain"])


def run_ledger_compaction(spark: SparkSession, ledger: DataFrame, output_path: str) -> None:
    """Write the ledger compacted to one row per block, partitioned by chain (replacing those chains)."""
    _replace_partitions(duplicates.ledger_dedup_compaction(ledger), output_path, "chain")


def _read_by_chain(spark: SparkSession, path: str) -> DataFrame:
    """A table partitioned by chain, with chain names as text even where all of them look like numbers."""
    found = spark.read.parquet(path).schema
    fields = [T.StructField(f.name, T.StringType()) if f.name == "chain" else f for f in found.fields]
    return spark.read.schema(T.StructType(fields)).parquet(path)


def _applied(spark: SparkSession, applied_path: str) -> DataFrame:
    """The log of merged batches, empty before the first."""
    return read_or_empty(spark, applied_path, _APPLIED)


def _current_version(spark: SparkSession, target_path: str, applied_path: str) -> str:
    """The folder holding the table's latest version: the newest one recorded, else ``target_path``."""
    last = _applied(spark, applied_path).orderBy(F.col("seq").desc()).select("version").first()
    return last["version"] if last else target_path


def _merge_versioned(
    spark: SparkSession,
    target_path: str,
    applied_path: str,
    batch_id: str,
    merge: Callable[[DataFrame], DataFrame],
    name: str,
) -> DataFrame:
    """Apply ``merge`` to the table's latest version once per ``batch_id`` and return the result.

    Each merge writes a new version folder, then appends (batch_id, version, seq) to the log at
    ``applied_path``.  A batch already in the log is skipped.  A run stopped between the two
    writes leaves an unrecorded folder, and the rerun merges again from the same version, so
    the recorded table never holds a batch twice.
    """
    current = _current_version(spark, target_path, applied_path)
    log = _applied(spark, applied_path)
    if not log.where(F.col("batch_id") == batch_id).isEmpty():
        return _read_by_chain(spark, current)
    seq = (log.agg(F.max("seq")).first()[0] or 0) + 1
    new_version = fresh_location(spark, name)
    merge(_read_by_chain(spark, current)).write.partitionBy("chain").parquet(new_version)
    record = spark.createDataFrame([(batch_id, new_version, seq)], _APPLIED)
    record.write.mode("append").parquet(applied_path)
    return _read_by_chain(spark, new_version)


def run_ledger_merge(spark: SparkSession, target_path: str, batch: DataFrame, batch_id: str, applied_path: str) -> DataFrame:
    """Merge a batch of ledger rows into the compacted table first written at ``target_path``.

    Later versions go to new folders recorded in ``applied_path``; a batch already recorded is
    skipped, and merging is idempotent anyway (the smaller time wins).  Returns the merged table.
    """
    return _merge_versioned(
        spark, target_path, applied_path, batch_id, lambda current: duplicates.merge_ledger(current, batch), "ledger-version"
    )


def run_nft_merge(spark: SparkSession, target_path: str, export: DataFrame, export_id: str, applied_path: str) -> DataFrame:
    """Upsert an NFT work-item export into the one-row-per-token table by (chain, contract, token_id).

    The newest update of a token wins.  An export already recorded in ``applied_path`` is
    skipped, and a retried export changes nothing.  Returns the merged table.
    """
    return _merge_versioned(
        spark, target_path, applied_path, export_id, lambda current: nft.merge_tokens(current, export), "nft-version"
    )


def run_backfill(
    spark: SparkSession,
    chains: DataFrame,
    ledger: DataFrame,
    upstream: DataFrame,
    output_path: str,
    lookback_ms: int = gaps.LOOKBACK_MS,
    tolerance: int = gaps.TOLERANCE,
) -> DataFrame:
    """Write the ledger after one repair pass to ``output_path`` and report the chains repaired.

    The ledger is never changed in place: the repaired copy goes to ``output_path/ledger``,
    partitioned by chain.  The plan is written first (``output_path/plan``) and reused when the
    job is started again, so a restart after a stop fills the same ranges and, as only absent
    blocks are added, adds each block at most once.  Returns chain, backfill_from, backfill_to,
    added_blocks for every planned chain.
    """
    plan_path, ledger_path = f"{output_path}/plan", f"{output_path}/ledger"
    if not committed(spark, plan_path):  # first start, or stopped while writing the plan
        gaps.backfill_plan(chains, ledger, lookback_ms, tolerance).write.mode("overwrite").parquet(plan_path)
    plan = spark.read.parquet(plan_path)
    added = gaps.backfill_additions(ledger, upstream, plan)
    repaired = ledger.select("chain", "block_number", "ts_ms").unionByName(added)
    repaired.write.mode("overwrite").partitionBy("chain").parquet(ledger_path)
    written = _read_by_chain(spark, ledger_path)
    counts = (
        rows_in_ranges(written, plan, ["chain"], "block_number", "backfill_from", "backfill_to")
        .groupBy("chain")
        .agg(F.count(F.lit(1)).alias("added_blocks"))
    )
    before = rows_in_ranges(ledger, plan, ["chain"], "block_number", "backfill_from", "backfill_to").groupBy("chain").agg(
        F.count(F.lit(1)).alias("_before")
    )
    return plan.join(counts, "chain", "left").join(before, "chain", "left").select(
        "chain",
        "backfill_from",
        "backfill_to",
        (F.coalesce("added_blocks", F.lit(0)) - F.coalesce("_before", F.lit(0))).cast("long").alias("added_blocks"),
    )


def repair_until_clean(
    spark: SparkSession,
    chains: DataFrame,
    ledger: DataFrame,
    fetch_upstream: Callable[[DataFrame], DataFrame],
    run_path: str | None = None,
    max_rounds: int = MAX_ROUNDS,
    lookback_ms: int = gaps.LOOKBACK_MS,
    tolerance: int = gaps.TOLERANCE,
) -> DataFrame:
    """Plan and backfill every ERROR chain, round after round, until none is ERROR.

    ``fetch_upstream(plan)`` returns upstream ledger rows covering a plan's ranges (for example a
    read of a node export filtered to them); only absent blocks inside the ranges are taken.
    Each round's added rows and repaired chains are written under ``run_path`` (a fresh folder
    in the shared work area by default), so a stopped run resumes after its last finished round.
    The ledger is searched for gaps once, when a run starts or resumes.  After that each round
    plans from the list of open gaps and brings it up to date with the rows it added, so a round
    costs as much as its repairs, however long the ledger is.  The last check reads the whole
    ledger again, with everything added.  Stops after ``max_rounds``, or when no chain repaired in
    the round before is ERROR or none gains a row.  Output: chain, rounds, gap_block, tip, level.
    """
    base = ledger.select("chain", "block_number", "ts_ms")
    run_path = run_path or fresh_location(spark, "repair")
    added_path, repaired_path = f"{run_path}/added", f"{run_path}/repaired"
    plans_path = f"{run_path}/plans"

    def repaired() -> DataFrame:
        return read_or_empty(spark, repaired_path, "chain string, round int")

    def finished_rounds() -> int:
        return repaired().agg(F.max("round")).first()[0] or 0

    def ledger_so_far(upto: int) -> DataFrame:
        if upto == 0:
            return base
        added = spark.read.parquet(added_path).where(F.col("round") <= upto).select("chain", "block_number", "ts_ms")
        return base.unionByName(added)

    def still_open(after: int) -> DataFrame:
        # Only a chain repaired in the last round can still be ERROR: the others are unchanged.
        if after == 0:
            return chains.select("chain")
        return spark.read.parquet(f"{repaired_path}/round={after}").select("chain")

    done = finished_rounds()
    if done < max_rounds:
        found = gaps.open_gaps(ledger_so_far(done).join(still_open(done), "chain", "left_semi"), lookback_ms)
    for round_no in range(done + 1, max_rounds + 1):
        left = stored(found, "open-gaps")
        # The plan is written once and read back: it feeds both the upstream read and the additions.
        plan_path = f"{plans_path}/round={round_no}"
        gaps.plan_open_gaps(left, lookback_ms, tolerance).write.mode("overwrite").parquet(plan_path)
        plan = spark.read.parquet(plan_path)
        if plan.isEmpty():
            break
        # A planned range ends at the next stored block, so the ledger holds none of its blocks.
        gaps.planned_rows(fetch_upstream(plan), plan).write.mode("overwrite").parquet(f"{added_path}/round={round_no}")
        added = spark.read.parquet(f"{added_path}/round={round_no}")
        if added.isEmpty():
            break
        added.select("chain").distinct().write.mode("overwrite").parquet(f"{repaired_path}/round={round_no}")
        found = gaps.remaining_gaps(left, plan, added)
    final = gaps.gaps_check(chains, ledger_so_far(finished_rounds()), lookback_ms, tolerance)
    counts = repaired().groupBy("chain").agg(F.count(F.lit(1)).alias("rounds"))
    return final.join(counts, "chain", "left").select(
        "chain", F.coalesce("rounds", F.lit(0)).cast("int").alias("rounds"), "gap_block", "tip", "level"
    )
