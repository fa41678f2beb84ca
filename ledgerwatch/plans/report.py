"""Health report jobs: findings of the four live checks, their renderings and the dashboard."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import report
from ..session import fresh_location, stored
from ..sources import findings as store
from ..sources.tables import Tables


def report_time(t: Tables) -> Column:
    """Default run time of a report: the newest ledger time it covers, so reruns reproduce it."""
    return F.timestamp_millis(t.scan_state.select(F.max("ts_ms")).scalar())


def health_report(spark: SparkSession, data_dir: str, checked_at: Column | dt.datetime | None = None) -> DataFrame:
    """Findings of the gap, duplicate, failure and progress checks over every chain."""
    t = Tables(spark, data_dir)
    when = report_time(t) if checked_at is None else checked_at
    return report.health_report(t.chains, t.scan_state, t.scan_log, t.nft_tokens, when)


def health_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The health report as one text line per finding."""
    return report.render_findings(health_report(spark, data_dir))


def error_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only the ERROR findings of the health report."""
    return report.error_findings(health_report(spark, data_dir))


def chain_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """One dashboard row per listed chain."""
    t = Tables(spark, data_dir)
    return report.chain_overview(t.chains, t.scan_state, t.scan_log, t.nft_tokens)


def run_health_check(
    spark: SparkSession,
    data_dir: str,
    latest_path: str,
    history_path: str,
    checked_at: Column | dt.datetime | None = None,
) -> DataFrame:
    """Run the health report and record it: replace the latest findings, append to the history.

    All latest findings of the four checks are replaced, so a clean run clears old ones, also those
    of chains that no table holds any more.  The findings are staged once under the session's shared work folder so the two sinks
    and the returned table see the same rows.  Returns the recorded findings.
    """
    return _record(spark, health_report(spark, data_dir, checked_at), report.CHECKS, latest_path, history_path)


def run_check(
    spark: SparkSession,
    data_dir: str,
    check_name: str,
    latest_path: str,
    history_path: str,
    checked_at: Column | dt.datetime | None = None,
) -> DataFrame:
    """Run one of the four checks and record it, leaving the findings of the others as they are.

    A rerun with the same ``checked_at`` leaves the history unchanged.  Returns the recorded findings.
    """
    t = Tables(spark, data_dir)
    when = report_time(t) if checked_at is None else checked_at
    found = report.check_findings(check_name, t.chains, t.scan_state, t.scan_log, t.nft_tokens, when)
    return _record(spark, found, [check_name], latest_path, history_path)


def _record(spark: SparkSession, findings: DataFrame, checks: Sequence[str], latest_path: str, history_path: str) -> DataFrame:
    found = stored(findings, "findings")
    store.write_latest_findings(found, store.recorded_chains(spark, latest_path, *checks), latest_path)
    store.append_findings_history(found, history_path)
    return found


def single_check_run(
    spark: SparkSession,
    data_dir: str,
    check_name: str = "duplicates",
    reported_at: dt.datetime = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc),
    checked_at: dt.datetime = dt.datetime(2026, 10, 1, 6, tzinfo=dt.timezone.utc),
) -> DataFrame:
    """The latest findings after a full report and a later run of one check alone."""
    latest_path, history_path = fresh_location(spark, "latest-findings"), fresh_location(spark, "findings-history")
    run_health_check(spark, data_dir, latest_path, history_path, reported_at)
    run_check(spark, data_dir, check_name, latest_path, history_path, checked_at)
    return store.read_latest_findings(spark, latest_path)


def findings_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """ERROR findings of every recorded run, with the first and last run of each."""
    return report.findings_trend(Tables(spark, data_dir).findings_history)
