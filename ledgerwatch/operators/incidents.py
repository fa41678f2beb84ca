"""Explains missing blocks from everything else that is recorded about their time and place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.sequence import containing_range, overlapping_intervals, previous_smaller
from ..functions.time import MS_PER_DAY
from ..session import stored
from .failures import failure_events, failures_check
from .gaps import gap_ranges
from .logs import task_log_events
from .placement import RUNNING, TIME_BITS, all_allocations

INGESTER_JOB = "continuous-"  # followed by the chain


def _storage_times(scan_state: DataFrame, gaps: DataFrame) -> DataFrame:
    """``gaps`` with before_ms and after_ms: when the blocks on both sides were first stored."""
    sides = {"before_ms": F.col("gap_from") - 1, "after_ms": F.col("gap_to") + 1}
    edges = gaps.select("chain", "gap_from", F.explode(F.array(*(F.struct(F.lit(name).alias("side"), block.alias("block_number")) for name, block in sides.items()))).alias("e"))
    edges = edges.select("chain", "gap_from", "e.side", "e.block_number")
    rows = scan_state.where(F.col("ts_ms").isNotNull()).join(edges, ["chain", "block_number"])
    times = rows.groupBy("chain", "gap_from").agg(*(F.min(F.when(F.col("side") == name, F.col("ts_ms"))).alias(name) for name in sides))
    return gaps.join(times, ["chain", "gap_from"], "left")


def _ingesters(gaps: DataFrame, allocs: DataFrame) -> DataFrame:
    """Allocations of each chain's ingester that were up at some time between the two sides of a gap."""
    timed = gaps.select("chain", "gap_from", F.least("before_ms", "after_ms").alias("_from"), F.greatest("before_ms", "after_ms").alias("_to")).where(
        F.col("before_ms").isNotNull() & F.col("after_ms").isNotNull()
    )
    newest = timed.select(F.max("_to")).scalar()
    own = allocs.where(F.startswith("job", F.lit(INGESTER_JOB)) & (F.col("status") != "pending"))
    up = own.select(
        F.substring("job", len(INGESTER_JOB) + 1, 1 << 30).alias("chain"),
        F.col("created_ms").alias("_up"),
        F.when(F.col("status") == RUNNING, F.greatest(newest, F.col("created_ms"))).otherwise(F.col("modified_ms")).alias("_down"),
    )
    up = up.withColumns({"_first": F.least("_up", "_down"), "_last": F.greatest("_up", "_down")})
    met = overlapping_intervals(timed, up, ["chain"], ("_from", "_to"), ("_first", "_last"), MS_PER_DAY)
    return met.where("_up <= _to AND _down >= _from").groupBy("chain", "gap_from").agg(F.count(F.lit(1)).alias("ingesters"))


def gap_incident_report(scan_state: DataFrame, scan_log: DataFrame, scan_failures: DataFrame, nft_tokens: DataFrame, allocs: DataFrame) -> DataFrame:
    """One row per missing run of blocks: when it arose, failures and NFT items in it, and ingesters up at the time.

    before_ms and after_ms are the first storage times of the blocks on both sides, NULL if unknown;
    failed_blocks counts distinct blocks of the gap with a failure record or event, tokens the distinct NFT
    items minted in it, and ingesters the allocations of the chain's ingester that were up between the two
    times (NULL if one is unknown).
    Output: chain, gap_from, gap_to, before_ms, after_ms, failed_blocks, tokens, ingesters.
    """
    gaps = stored(gap_ranges(scan_state).select("chain", "gap_from", "gap_to"), "gaps")
    timed = stored(_storage_times(scan_state, gaps), "gap-times")
    key = ["chain", "block_number"]
    failed = scan_failures.select(*key).unionByName(failures_check(scan_log).select(*key)).na.drop().distinct()
    minted = nft_tokens.where(F.col("block_number").isNotNull()).select(*key, "contract", "token_id")
    blocks = containing_range(failed.withColumn("_failed", F.lit(1)).unionByName(minted.select(*key).distinct().withColumn("_failed", F.lit(0))), gaps, ["chain"], "block_number", "gap_from", "gap_to")
    missing = stored(blocks.select(*key, "gap_from", "_failed"), "missing-blocks")
    failures = missing.groupBy("chain", "gap_from").agg(F.sum("_failed").alias("failed_blocks"))
    items = minted.join(missing.where("_failed = 0"), key).select("chain", "gap_from", "contract", "token_id").distinct()
    tokens = items.groupBy("chain", "gap_from").agg(F.count(F.lit(1)).alias("tokens"))
    report = timed
    for counts in (failures, tokens, _ingesters(timed, allocs)):
        report = report.join(counts, ["chain", "gap_from"], "left")
    known = F.col("before_ms").isNotNull() & F.col("after_ms").isNotNull()
    return report.select(
        "chain", "gap_from", "gap_to", "before_ms", "after_ms",
        F.coalesce("failed_blocks", F.lit(0)).alias("failed_blocks"),
        F.coalesce("tokens", F.lit(0)).alias("tokens"),
        F.when(known, F.coalesce("ingesters", F.lit(0))).alias("ingesters"),
    )


def failure_log_context(scan_log: DataFrame, allocs: DataFrame, alloc_history: DataFrame, task_logs: DataFrame) -> DataFrame:
    """Every block failure with the last error that its chain's ingester wrote up to that time.

    Errors are whole events of an ingester's stderr, so a stack trace comes with its error line.  Only logs of
    ingesters are put together, and the lookup by time carries no text.
    Output: chain, block_number, type, ts_ms, error_ms, alloc_id, task, first_line_no, text (NULL without an error).
    """
    ingesters = all_allocations(allocs, alloc_history).where(F.startswith("job", F.lit(INGESTER_JOB)))
    ingesters = ingesters.select("alloc_id", F.substring("job", len(INGESTER_JOB) + 1, 1 << 30).alias("chain"))
    lines = task_logs.where(F.col("stream") == "stderr").join(ingesters.select("alloc_id"), "alloc_id", "left_semi")
    place = ["alloc_id", "task", "first_line_no"]
    events = stored(task_log_events(lines).where(F.col("ts_ms").isNotNull()).select(*place, "ts_ms", "text"), "ingester-errors")
    latest = events.join(ingesters, "alloc_id").groupBy("chain", F.col("ts_ms").alias("_before")).agg(F.max(F.struct(*place)).alias("_e"))
    targets = latest.select("chain", "_before", *(F.col(f"_e.{name}").alias(name) for name in place))
    failures = failure_events(scan_log).select("chain", "block_number", "type", "ts_ms").distinct().withColumn("_before", F.col("ts_ms") + 1)
    found = previous_smaller(failures, targets, ["chain"], "_before", place, out_key="error_ms", out_carry=place, bucket_bits=TIME_BITS)
    return found.join(events.drop("ts_ms"), place, "left").select("chain", "block_number", "type", "ts_ms", "error_ms", *place, "text")
