"""The health report: the four live checks merged into one findings table, and its renderings.

A finding is (checked_at, check_name, chain, level, block_number, message).  The caller passes
``checked_at`` so that a run's findings are reproducible and identify the run in the history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.time import utc_text
from . import duplicates, failures, gaps, nft

CHECKS = ("gaps", "duplicates", "failures", "progress")
FINDING_COLUMNS = ["checked_at", "check_name", "chain", "level", "block_number", "message"]


def _as_timestamp(checked_at: Column | dt.datetime) -> Column:
    if isinstance(checked_at, Column):
        return checked_at.cast("timestamp")
    return F.lit(checked_at).cast("timestamp")


def gap_findings(status: DataFrame, checked_at: Column) -> DataFrame:
    """One finding per listed chain from the gap check; ERROR rows carry the first missing block."""
    message = (
        F.when(F.col("level") == "NO_DATA", F.lit("no ledger rows"))
        .when(
            F.col("level") == "ERROR",
            F.format_string("first missing block %d is %d blocks below tip %d",
                            F.col("gap_block"), F.col("tip") - F.col("gap_block"), F.col("tip")),
        )
        .when(F.col("gap_block").isNull(), F.format_string("tip %d, no recent rows", F.col("tip")))
        .otherwise(F.format_string("tip %d, next block %d", F.col("tip"), F.col("gap_block")))
    )
    return status.select(
        checked_at.alias("checked_at"), F.lit("gaps").alias("check_name"), "chain", "level",
        F.when(F.col("level") == "ERROR", F.col("gap_block")).cast("long").alias("block_number"),
        message.alias("message"),
    )


def duplicate_findings(dups: DataFrame, checked_at: Column) -> DataFrame:
    """One ERROR finding per block stored more than once."""
    return dups.select(
        checked_at.alias("checked_at"), F.lit("duplicates").alias("check_name"), "chain", F.lit("ERROR").alias("level"),
        "block_number", F.format_string("block %d stored %d times", F.col("block_number"), F.col("copies")).alias("message"),
    )


def failure_findings(events: DataFrame, checked_at: Column) -> DataFrame:
    """One ERROR finding per failure event, repeats kept."""
    return events.select(
        checked_at.alias("checked_at"), F.lit("failures").alias("check_name"), "chain", F.lit("ERROR").alias("level"),
        "block_number",
        F.format_string("block %s failed with type %d", F.coalesce(F.col("block_number").cast("string"), F.lit("?")), F.col("type")).alias("message"),
    )


def progress_findings(progress: DataFrame, checked_at: Column) -> DataFrame:
    """One INFO finding per listed chain with its processed and remaining item counts."""
    return progress.select(
        checked_at.alias("checked_at"), F.lit("progress").alias("check_name"), "chain", F.lit("INFO").alias("level"),
        F.lit(None).cast("long").alias("block_number"),
        F.format_string("processed %d, remaining %d", F.col("processed"), F.col("remaining")).alias("message"),
    )


def check_findings(check_name: str, chains: DataFrame, scan_state: DataFrame, scan_log: DataFrame, nft_tokens: DataFrame, checked_at: Column | dt.datetime) -> DataFrame:
    """Findings of one of the four ``CHECKS`` over all chains; only the tables that it needs are read."""
    ts = _as_timestamp(checked_at)
    if check_name == "gaps":
        found = gap_findings(gaps.gaps_check(chains, scan_state), ts)
    elif check_name == "duplicates":
        found = duplicate_findings(duplicates.duplicates_check(scan_state, scan_log), ts)
    elif check_name == "failures":
        found = failure_findings(failures.failures_check(scan_log), ts)
    elif check_name == "progress":
        found = progress_findings(nft.nft_progress_check(chains, nft_tokens), ts)
    else:
        raise ValueError(f"unknown check {check_name!r}: must be one of {', '.join(CHECKS)}")
    return found.select(*FINDING_COLUMNS)


def health_report(
    chains: DataFrame,
    scan_state: DataFrame,
    scan_log: DataFrame,
    nft_tokens: DataFrame,
    checked_at: Column | dt.datetime,
) -> DataFrame:
    """Run the gap, duplicate, failure and progress checks over all chains as one findings table."""
    parts = [check_findings(name, chains, scan_state, scan_log, nft_tokens, checked_at) for name in CHECKS]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def render_findings(findings: DataFrame) -> DataFrame:
    """Report lines ``<UTC time> - <chain> - <LEVEL>: <message>``.  Output: check_name, chain, line."""
    line = F.concat(
        utc_text(F.col("checked_at")), F.lit(" - "), F.col("chain"), F.lit(" - "), F.col("level"), F.lit(": "),
        F.coalesce(F.col("message"), F.lit("")),
    )
    return findings.select("check_name", "chain", line.alias("line"))


def error_findings(findings: DataFrame) -> DataFrame:
    """Only the ERROR findings, for alerting."""
    return findings.where(F.col("level") == "ERROR")


def chain_overview(chains: DataFrame, scan_state: DataFrame, scan_log: DataFrame, nft_tokens: DataFrame) -> DataFrame:
    """One dashboard row per listed chain: gap status, duplicate blocks, failure events, NFT progress."""
    status = gaps.gaps_check(chains, scan_state)
    dup_counts = duplicates.duplicates_check(scan_state, scan_log).groupBy("chain").agg(F.count(F.lit(1)).alias("duplicate_blocks"))
    fail_counts = failures.failures_check(scan_log).groupBy("chain").agg(F.count(F.lit(1)).alias("failure_events"))
    progress = nft.nft_progress_check(chains, nft_tokens)
    out = status.join(dup_counts, "chain", "left").join(fail_counts, "chain", "left").join(progress, "chain", "left")
    return out.select(
        "chain", "tip", "gap_block", "level",
        F.coalesce("duplicate_blocks", F.lit(0)).alias("duplicate_blocks"),
        F.coalesce("failure_events", F.lit(0)).alias("failure_events"),
        F.coalesce("processed", F.lit(0)).alias("processed"),
        F.coalesce("remaining", F.lit(0)).alias("remaining"),
    )


def findings_trend(history: DataFrame) -> DataFrame:
    """One row per run and ERROR finding in it, with the first and last run that hold the finding.

    A finding is a (check_name, chain, block_number), whatever its message.  ``errors`` counts all
    ERROR rows of the same check and chain in that run.
    """
    finding = ["check_name", "chain", "block_number"]
    present = history.where(F.col("level") == "ERROR").groupBy("checked_ms", *finding).agg(F.count(F.lit(1)).alias("n"))
    runs, same_chain = Window.partitionBy(*finding), Window.partitionBy("checked_ms", "check_name", "chain")
    return present.select(
        F.timestamp_millis("checked_ms").alias("checked_at"),
        *finding,
        F.sum("n").over(same_chain).alias("errors"),
        F.timestamp_millis(F.min("checked_ms").over(runs)).alias("first_run"),
        F.timestamp_millis(F.max("checked_ms").over(runs)).alias("last_run"),
    )
