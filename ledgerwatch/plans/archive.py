"""Archive jobs: snapshot catalogs, index manifests, restore and purge, filesystem snapshot cleanup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.time import utc_day
from ..operators import archive, fs_snapshots, log_search_index
from ..session import fresh_location, read_or_empty, stored
from ..sources import catalog, manifest
from ..sources.schemas import CLEANUP_PLAN_SCHEMA, MANIFEST_SCHEMA
from ..sources.tables import Tables

INDEX_PATTERN = "edge-api-"  # indices the manifest lists unless told otherwise
CLEANUP_PATTERN = "data-pool"  # snapshot names the cleanup plan selects unless told otherwise


def load_snapshot_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per snapshot listed on a valid catalog page."""
    return catalog.load_snapshot_catalog(Tables(spark, data_dir).snapshot_pages)


def run_load_catalog(spark: SparkSession, data_dir: str, catalog_path: str, quarantine_path: str) -> DataFrame:
    """Write the parsed catalog to ``catalog_path`` and the invalid pages to ``quarantine_path``.

    Both tables are replaced as a whole, so a rerun after a stop writes the same two tables.
    Returns the quarantined pages (page_id and the raw columns) as written.
    """
    pages = Tables(spark, data_dir).snapshot_pages
    catalog.load_snapshot_catalog(pages).write.mode("overwrite").parquet(catalog_path)
    catalog.quarantined_pages(pages).write.mode("overwrite").parquet(quarantine_path)
    return spark.read.parquet(quarantine_path)


def snapshot_index_list(spark: SparkSession, data_dir: str, pattern: str = INDEX_PATTERN) -> DataFrame:
    """Restorable indices: each snapshot with its first index, filtered and sorted."""
    return archive.snapshot_index_list(load_snapshot_catalog(spark, data_dir), pattern)


def write_index_manifest(spark: SparkSession, data_dir: str, path: str, pattern: str = INDEX_PATTERN) -> None:
    """Write the index list as a headerless, fully quoted CSV manifest, replacing any previous one."""
    manifest.write_manifest(snapshot_index_list(spark, data_dir, pattern), path, quote_all=True)


def manifest_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the index manifest under the shared work folder and read it back with its schema."""
    path = fresh_location(spark, "index-manifest")
    write_index_manifest(spark, data_dir, path)
    return manifest.read_manifest(spark, path, MANIFEST_SCHEMA).orderBy("index_name", "snapshot")


def restore_indices(spark: SparkSession, data_dir: str, pattern: str = INDEX_PATTERN) -> DataFrame:
    """The live log set after restoring the listed indices that are not live yet."""
    listed = snapshot_index_list(spark, data_dir, pattern)
    return archive.restore_indices(Tables(spark, data_dir).log_records, listed)


def purge_indices(spark: SparkSession, data_dir: str, pattern: str = INDEX_PATTERN) -> DataFrame:
    """The live log set without the listed indices."""
    listed = snapshot_index_list(spark, data_dir, pattern)
    return archive.purge_indices(Tables(spark, data_dir).log_records, listed)


def restore_verification(spark: SparkSession, data_dir: str, pattern: str = INDEX_PATTERN) -> DataFrame:
    """Check that each restored index holds exactly its snapshot's documents."""
    records = Tables(spark, data_dir).log_records
    listed = snapshot_index_list(spark, data_dir, pattern)
    return archive.restore_verification(records, listed, archive.restore_indices(records, listed))


def run_restore(spark: SparkSession, data_dir: str, manifest_path: str) -> tuple[DataFrame, DataFrame]:
    """Restore the indices of a (possibly hand-edited) manifest file into a new live set.

    The new live set goes to a new folder, so a rerun after a stop writes the same set again.  Returns it as
    written, and a table that says for each listed index whether it was restored or skipped as already live.
    """
    records = Tables(spark, data_dir).log_records
    listed = manifest.read_edited_manifest(spark, manifest_path, MANIFEST_SCHEMA).na.drop()
    return stored(archive.restore_indices(records, listed), "restored-records"), archive.restore_plan(records, listed)


def run_purge(spark: SparkSession, data_dir: str, manifest_path: str) -> DataFrame:
    """Purge the indices that a manifest file names, which a person may have edited.

    Only the file decides, and only by its first field.  The new live set is written to a new folder, so a
    rerun after a stop writes the same set again.  Returns it as written.
    """
    listed = manifest.read_edited_manifest(spark, manifest_path, MANIFEST_SCHEMA)
    return stored(archive.purge_indices(Tables(spark, data_dir).log_records, listed), "purged-records")


def index_restore_plan_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """What restoring every listed index would bring back, per snapshot."""
    listed = archive.listed_indices(load_snapshot_catalog(spark, data_dir))
    return archive.restore_plan_size(Tables(spark, data_dir).log_records, listed)


def log_archive_consolidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live and archived logs as one table, written in a folder for each service and day."""
    merged = archive.consolidate_records(Tables(spark, data_dir).log_records)
    path = fresh_location(spark, "log-archive")
    # One file for each folder, unless adaptive execution splits a folder that holds far more than others.
    dated = merged.withColumn("day", utc_day(F.col("ts_ms"))).hint("rebalance", "service", "day")
    dated.write.partitionBy("service", "day").parquet(path)
    return spark.read.schema(dated.schema).parquet(path).select(*merged.columns)


def log_term_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The search index over all live and archived logs, as written."""
    path = fresh_location(spark, "log-terms")
    log_search_index.update_term_index(Tables(spark, data_dir).log_records, path)
    return log_search_index.read_term_index(spark, path)


def index_doc_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live documents, archived copies and snapshots per log index."""
    return archive.index_doc_counts(Tables(spark, data_dir).log_records)


def snapshot_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log indices no successful snapshot holds."""
    return archive.snapshot_coverage_gaps(Tables(spark, data_dir).log_records, load_snapshot_catalog(spark, data_dir))


def retention_purge_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Old live indices a successful snapshot holds exactly."""
    return archive.retention_purge_candidates(Tables(spark, data_dir).log_records, load_snapshot_catalog(spark, data_dir))


def log_level_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents per service, day and normalised level."""
    return archive.log_level_mix(Tables(spark, data_dir).log_records)


def fs_snapshot_cleanup_plan(spark: SparkSession, data_dir: str, pattern: str = CLEANUP_PATTERN) -> DataFrame:
    """Snapshots on fleet hosts whose name matches the cleanup pattern."""
    t = Tables(spark, data_dir)
    return fs_snapshots.fs_snapshot_cleanup_plan(t.fs_snapshots, t.nodes, pattern)


def write_cleanup_plan(spark: SparkSession, data_dir: str, path: str, pattern: str = CLEANUP_PATTERN) -> None:
    """Write the cleanup plan as headerless unquoted ``host,snapshot`` lines, replacing any previous one."""
    plan = fs_snapshot_cleanup_plan(spark, data_dir, pattern).orderBy("host", "snapshot")
    manifest.write_manifest(plan, path, quote_all=False)


def fs_snapshot_cleanup_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """The snapshot inventory left after applying the default cleanup plan."""
    t = Tables(spark, data_dir)
    plan = fs_snapshots.fs_snapshot_cleanup_plan(t.fs_snapshots, t.nodes, CLEANUP_PATTERN)
    return fs_snapshots.fs_snapshot_cleanup_apply(t.fs_snapshots, plan)


def run_cleanup(spark: SparkSession, data_dir: str, plan_path: str, journal_path: str) -> tuple[DataFrame, DataFrame]:
    """Apply a cleanup plan file: journal each planned deletion once, write the remaining inventory to a new folder.

    Planned snapshots that the inventory does not list are already gone and are not recorded.  Deletions
    already in the journal (from a stopped earlier run) are not recorded again, so a rerun after a stop
    resumes where it left off.  Returns the remaining inventory and the deletions recorded by this run.
    """
    inventory = Tables(spark, data_dir).fs_snapshots
    plan = manifest.read_manifest(spark, plan_path, CLEANUP_PLAN_SCHEMA).distinct()
    done = read_or_empty(spark, journal_path, "host string, snapshot string")
    present = plan.join(inventory, ["host", "snapshot"], "left_semi")
    todo = present.join(done, ["host", "snapshot"], "left_anti").withColumn("deleted_at", F.current_timestamp())
    recorded = stored(todo, "cleanup-journal")
    recorded.write.mode("append").parquet(journal_path)
    return stored(fs_snapshots.fs_snapshot_cleanup_apply(inventory, plan), "remaining-snapshots"), recorded


def fs_snapshot_space_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot count and space per host and pool."""
    t = Tables(spark, data_dir)
    return fs_snapshots.fs_snapshot_space_report(t.fs_snapshots, t.nodes)


def fs_snapshot_keep_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleanup plan keeping the newest seven automatic snapshots per dataset."""
    return fs_snapshots.fs_snapshot_keep_latest(Tables(spark, data_dir).fs_snapshots)
