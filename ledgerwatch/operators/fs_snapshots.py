"""Filesystem snapshots across the fleet: cleanup plans and space reports.

Listing rows that agree on (host, snapshot) are copies of one snapshot and count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import require_pattern

SNAPSHOT_COLUMNS = ["host", "snapshot", "used_bytes", "referenced_bytes", "created_ms"]


def fleet_hosts(nodes: DataFrame) -> DataFrame:
    """Distinct host names known to the node inventory."""
    return nodes.select("host").distinct()


def fs_snapshot_cleanup_plan(fs_snapshots: DataFrame, nodes: DataFrame, pattern: str = "data-pool") -> DataFrame:
    """Every snapshot on a fleet host whose name matches ``pattern``; no age or keep-last rule.

    Output: host, snapshot (distinct).
    """
    require_pattern(pattern, "pattern")
    return (
        fs_snapshots.where(F.col("snapshot").rlike(pattern))
        .select("host", "snapshot")
        .distinct()
        .join(fleet_hosts(nodes), "host", "left_semi")
    )


def fs_snapshot_cleanup_apply(fs_snapshots: DataFrame, plan: DataFrame) -> DataFrame:
    """The inventory left after deleting the planned snapshots; repeats kept, all columns."""
    return fs_snapshots.join(plan.select("host", "snapshot"), ["host", "snapshot"], "left_anti").select(*SNAPSHOT_COLUMNS)


def distinct_snapshots(fs_snapshots: DataFrame) -> DataFrame:
    """One row per (host, snapshot)."""
    return fs_snapshots.dropDuplicates(["host", "snapshot"]).select(*SNAPSHOT_COLUMNS)


def fs_snapshot_space_report(fs_snapshots: DataFrame, nodes: DataFrame) -> DataFrame:
    """Snapshots and used bytes per host and pool, flagging hosts outside the fleet.

    Output: host, pool, snapshots, used_bytes, in_fleet.
    """
    fleet = fleet_hosts(nodes).withColumn("in_fleet", F.lit(True))
    per_pool = (
        distinct_snapshots(fs_snapshots)
        .withColumn("pool", F.substring_index(F.col("snapshot"), "/", 1))
        .groupBy("host", "pool")
        .agg(F.count(F.lit(1)).alias("snapshots"), F.sum("used_bytes").cast("long").alias("used_bytes"))
    )
    return per_pool.join(fleet, "host", "left").select(
        "host", "pool", "snapshots", "used_bytes", F.coalesce("in_fleet", F.lit(False)).alias("in_fleet")
    )


def fs_snapshot_keep_latest(fs_snapshots: DataFrame, keep: int = 7) -> DataFrame:
    """Automatic snapshots beyond the newest ``keep`` of each (host, dataset); manual ones never listed.

    A snapshot is automatic when its name after '@' starts with 'auto-'.
    Output: host, snapshot, created_ms.
    """
    snaps = distinct_snapshots(fs_snapshots).withColumn("dataset", F.substring_index(F.col("snapshot"), "@", 1))
    name = F.substring(F.col("snapshot"), F.instr(F.col("snapshot"), "@") + 1, 1 << 30)
    auto = snaps.where((F.instr(F.col("snapshot"), "@") > 0) & name.startswith("auto-"))
    w = Window.partitionBy("host", "dataset").orderBy(F.col("created_ms").desc(), F.col("snapshot").desc())
    return auto.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") > keep).select("host", "snapshot", "created_ms")
