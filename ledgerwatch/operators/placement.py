"""Where jobs run: running allocations, their nodes and hosts.

Job names and statuses are compared by equality (never substring); user patterns are
unanchored, case-sensitive Java regular expressions applied to one named column.  The
scheduler tables are registries, small next to the logs, so the joins here are cheap; they are
still written as ordinary joins and left to adaptive execution to broadcast when small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.sequence import next_greater, running_max
from ..functions.text import require_pattern
from ..functions.time import MS_PER_DAY

RUNNING = "running"
FAILED = ("failed", "lost")
FOREVER = (1 << 63) - 1
TIME_BITS = 26  # ranges of about 19 hours


def running_allocations(allocs: DataFrame, job: str) -> DataFrame:
    """A job's running allocations.  Output: job, alloc_id, node_id, task."""
    require_pattern(job, "job")
    return allocs.where((F.col("job") == F.lit(job)) & (F.col("status") == RUNNING)).select(
        "job", "alloc_id", "node_id", "task"
    )


def match_jobs(jobs: DataFrame, pattern: str) -> DataFrame:
    """Jobs whose name matches ``pattern`` anywhere.  Output: job."""
    require_pattern(pattern, "pattern")
    return jobs.where(F.col("job").rlike(pattern)).select("job")


def _hosts(nodes: DataFrame) -> DataFrame:
    return nodes.select("node_id", "host")


def job_hosts(allocs: DataFrame, nodes: DataFrame, job: str) -> DataFrame:
    """One row per running allocation of ``job`` on a known node, sorted by host.  Output: job, host."""
    placed = running_allocations(allocs, job).join(_hosts(nodes), "node_id")
    return placed.select("job", "host").orderBy("host")


def _running_job_hosts(allocs: DataFrame, nodes: DataFrame) -> DataFrame:
    running = allocs.where(F.col("status") == RUNNING).select("job", "node_id")
    return running.join(_hosts(nodes), "node_id").select("job", "host").distinct()


def distinct_job_hosts(jobs: DataFrame, allocs: DataFrame, nodes: DataFrame, pattern: str) -> DataFrame:
    """Distinct (job, host) of running allocations of every job matching ``pattern``.  Output: job, host."""
    return _running_job_hosts(allocs, nodes).join(match_jobs(jobs, pattern), "job", "left_semi")


def jobs_on_hosts(
    jobs: DataFrame, allocs: DataFrame, nodes: DataFrame, pattern: str, host_pattern: str | None = None
) -> DataFrame:
    """Every job matching ``pattern`` with its distinct hosts (optionally only those matching
    ``host_pattern``); a job with none gets one row with a NULL host.  Output: job, host.
    """
    pairs = _running_job_hosts(allocs, nodes)
    if host_pattern:
        pairs = pairs.where(F.col("host").rlike(host_pattern))
    return match_jobs(jobs, pattern).distinct().join(pairs, "job", "left").select("job", "host")


def orphan_allocations(allocs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Running allocations with no node, an unknown node or a node marked down.

    Output: alloc_id, job, node_id, reason ('no_node', 'unknown_node', 'down_node').
    """
    known = nodes.select("node_id", F.col("status").alias("_node_status"), F.lit(True).alias("_known"))
    running = allocs.where(F.col("status") == RUNNING).join(known, "node_id", "left")
    reason = (
        F.when(F.col("node_id").isNull(), F.lit("no_node"))
        .when(F.col("_known").isNull(), F.lit("unknown_node"))
        .when(F.col("_node_status") == "down", F.lit("down_node"))
    )
    return running.select("alloc_id", "job", "node_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def job_placement_matrix(allocs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Running allocations per job and host; unknown or missing nodes group under a NULL host.

    Output: job, host, allocs.
    """
    running = allocs.where(F.col("status") == RUNNING).select("job", "node_id")
    return (
        running.join(_hosts(nodes), "node_id", "left")
        .groupBy("job", "host")
        .agg(F.count(F.lit(1)).alias("allocs"))
    )


def host_load(allocs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Running allocations and distinct jobs per fleet host, idle hosts included.

    Output: host, running_allocs, distinct_jobs.
    """
    running = allocs.where(F.col("status") == RUNNING).select("job", "node_id")
    load = (
        running.join(_hosts(nodes), "node_id")
        .groupBy("host")
        .agg(F.count(F.lit(1)).alias("running_allocs"), F.countDistinct("job").alias("distinct_jobs"))
    )
    return nodes.select("host").distinct().join(load, "host", "left").select(
        "host",
        F.coalesce("running_allocs", F.lit(0)).alias("running_allocs"),
        F.coalesce("distinct_jobs", F.lit(0)).alias("distinct_jobs"),
    )


def alloc_status_summary(allocs: DataFrame) -> DataFrame:
    """Allocations and distinct nodes per job and status, jobs missing from the job list included.

    Output: job, status, allocs, nodes.
    """
    return allocs.groupBy("job", "status").agg(
        F.count(F.lit(1)).alias("allocs"), F.countDistinct("node_id").alias("nodes")
    )


def all_allocations(allocs: DataFrame, alloc_history: DataFrame) -> DataFrame:
    """Present and past allocations; one that is in both tables counts once, as the scheduler has it now."""
    return allocs.unionByName(alloc_history.join(allocs.select("alloc_id"), "alloc_id", "left_anti"))


def alloc_failure_loops(allocs: DataFrame, alloc_history: DataFrame, nodes: DataFrame, within_ms: int = MS_PER_DAY) -> DataFrame:
    """Jobs whose allocations fail or are lost repeatedly on one node, at most ``within_ms`` apart.

    Each failure closes a group of all failures of its job and node in the ``within_ms`` up to it; a row
    gives the largest such group, the earliest if several are as large.  A job and node may hold most
    failures, so they are counted by time and split into periods of ``within_ms``; each period also
    gets the failures of the one before it.
    Output: job, node_id, host, failures, first_ms, last_ms, node_jobs (rows with the same node_id).
    """
    failed = all_allocations(allocs, alloc_history).where(F.col("status").isin(*FAILED) & F.col("node_id").isNotNull() & F.col("modified_ms").isNotNull())
    times = failed.groupBy("job", "node_id", "modified_ms").agg(F.count(F.lit(1)).alias("n"))
    period = F.floor(F.col("modified_ms") / within_ms)
    recent = Window.partitionBy("job", "node_id", "_period").orderBy("modified_ms").rangeBetween(-within_ms, Window.currentRow)
    groups = (
        times.withColumn("_period", F.explode(F.array(period, period + 1)))
        .select("job", "node_id", "_period", "modified_ms", F.sum("n").over(recent).alias("failures"), F.min("modified_ms").over(recent).alias("first_ms"))
        .where(F.col("_period") == period)
    )
    largest = F.max(F.struct("failures", (-F.col("modified_ms")).alias("_last"), "first_ms")).alias("_g")
    loops = groups.groupBy("job", "node_id").agg(largest).where(F.col("_g.failures") > 1)
    return loops.join(_hosts(nodes), "node_id", "left").select(
        "job", "node_id", "host", F.col("_g.failures").alias("failures"), F.col("_g.first_ms").alias("first_ms"),
        (-F.col("_g._last")).alias("last_ms"), F.count(F.lit(1)).over(Window.partitionBy("node_id")).alias("node_jobs"),
    )


def job_downtime(jobs: DataFrame, allocs: DataFrame, alloc_history: DataFrame) -> DataFrame:
    """Every period in which a service had no allocation up, after having had one.

    An allocation is up from its creation until just before it ended, or for good while it runs.  A service
    goes down at the latest end among all allocations created so far, if the next one comes later than that.
    Both are looked up by ranges of time, so a service with most allocations is not sorted in one task.
    Output: job, down_from_ms, up_again_ms (NULL if it is still down).
    """
    services = jobs.where(F.col("kind") == "service").select("job").distinct()
    ended = F.when(F.col("status").isin("complete", *FAILED), F.col("modified_ms")).when(F.col("status") == RUNNING, F.lit(FOREVER))
    ups = all_allocations(allocs, alloc_history).join(services, "job", "left_semi").select("job", "created_ms", ended.alias("_end"))
    starts = ups.where(F.col("_end") > F.col("created_ms")).groupBy("job", "created_ms").agg(F.max("_end").alias("_end"))
    down = running_max(starts, ["job"], "created_ms", "_end", "down_from_ms", bucket_bits=TIME_BITS)
    periods = next_greater(down, starts, ["job"], "created_ms", out_key="up_again_ms", bucket_bits=TIME_BITS)
    gone = (F.col("down_from_ms") < FOREVER) & (F.col("up_again_ms").isNull() | (F.col("up_again_ms") > F.col("down_from_ms")))
    return periods.where(gone).select("job", "down_from_ms", "up_again_ms")
