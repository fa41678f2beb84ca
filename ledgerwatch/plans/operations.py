"""Scheduler and log jobs: placement of running allocations, log tails, searches and rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import logs, placement
from ..sources.tables import Tables

DEFAULT_JOB = "edge-api"  # the job the single-job views look at unless told otherwise


def running_allocations(spark: SparkSession, data_dir: str, job: str = DEFAULT_JOB) -> DataFrame:
    """Running allocations of one job."""
    return placement.running_allocations(Tables(spark, data_dir).allocs, job)


def match_jobs(spark: SparkSession, data_dir: str, pattern: str = "backfill-") -> DataFrame:
    """Jobs whose name matches a pattern."""
    return placement.match_jobs(Tables(spark, data_dir).jobs, pattern)


def job_hosts(spark: SparkSession, data_dir: str, job: str = DEFAULT_JOB) -> DataFrame:
    """Hosts of a job's running allocations, one row per allocation."""
    t = Tables(spark, data_dir)
    return placement.job_hosts(t.allocs, t.nodes, job)


def jobs_on_hosts(
    spark: SparkSession, data_dir: str, pattern: str = "continuous-", host_pattern: str | None = None
) -> DataFrame:
    """Distinct hosts of every job matching a pattern, NULL host when none."""
    t = Tables(spark, data_dir)
    return placement.jobs_on_hosts(t.jobs, t.allocs, t.nodes, pattern, host_pattern)


def distinct_job_hosts(spark: SparkSession, data_dir: str, pattern: str = "api") -> DataFrame:
    """Distinct (job, host) pairs of running allocations of matching jobs."""
    t = Tables(spark, data_dir)
    return placement.distinct_job_hosts(t.jobs, t.allocs, t.nodes, pattern)


def orphan_allocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running allocations with broken placement."""
    t = Tables(spark, data_dir)
    return placement.orphan_allocations(t.allocs, t.nodes)


def job_placement_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running allocations per job and host."""
    t = Tables(spark, data_dir)
    return placement.job_placement_matrix(t.allocs, t.nodes)


def host_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running allocations and jobs per fleet host."""
    t = Tables(spark, data_dir)
    return placement.host_load(t.allocs, t.nodes)


def alloc_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocations per job and status."""
    return placement.alloc_status_summary(Tables(spark, data_dir).allocs)


def tail_job_logs(spark: SparkSession, data_dir: str, job: str = DEFAULT_JOB) -> DataFrame:
    """Last 50 stdout lines of each running allocation of a job."""
    t = Tables(spark, data_dir)
    return logs.tail_job_logs(t.task_logs, t.allocs, t.nodes, job)


def tail_job_error_logs(spark: SparkSession, data_dir: str, job: str = DEFAULT_JOB) -> DataFrame:
    """Last 50 stderr lines of each running allocation of a job."""
    t = Tables(spark, data_dir)
    return logs.tail_job_error_logs(t.task_logs, t.allocs, t.nodes, job)


def log_search(spark: SparkSession, data_dir: str, job: str = DEFAULT_JOB, pattern: str = "panic|ERROR") -> DataFrame:
    """Lines of a job's allocations matching a pattern."""
    t = Tables(spark, data_dir)
    return logs.log_search(t.task_logs, t.allocs, t.nodes, job, pattern)


def log_line_rate_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log lines per job and hour."""
    t = Tables(spark, data_dir)
    return logs.log_line_rate_hourly(t.task_logs, t.allocs)


def log_error_templates_topk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty most frequent stderr templates per job."""
    t = Tables(spark, data_dir)
    return logs.log_error_templates_topk(t.task_logs, t.allocs)


def log_burst_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bursts of each allocation's log separated by five quiet minutes."""
    return logs.log_burst_sessions(Tables(spark, data_dir).task_logs)


def log_template_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log lines of all jobs grouped into message clusters."""
    t = Tables(spark, data_dir)
    return logs.log_template_clusters(t.task_logs, t.allocs)


def task_log_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Task logs as whole events, such as an error with its stack trace."""
    return logs.task_log_events(Tables(spark, data_dir).task_logs)


def alloc_failure_loops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jobs that fail again and again on one node within a day."""
    t = Tables(spark, data_dir)
    return placement.alloc_failure_loops(t.allocs, t.alloc_history, t.nodes)


def job_downtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods in which a service had nothing running."""
    t = Tables(spark, data_dir)
    return placement.job_downtime(t.jobs, t.allocs, t.alloc_history)
