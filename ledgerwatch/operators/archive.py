"""Archived log indices: what snapshots hold, what to restore, what is safe to purge.

``log_records`` holds one row per place a document is kept: ``snapshot`` is NULL for the live
index, otherwise the snapshot holding that copy.  Manifests pair an index with a snapshot.
Document-level joins are keyed by (index_name, doc_id), so they spread by document.  Tables with one
row per index are stored before they are joined to documents, so that Spark knows their size and need
not shuffle the documents of a large index to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import normalise_level, require_pattern
from ..functions.time import utc_day
from ..session import stored

RECORD_COLUMNS = ["index_name", "snapshot", "doc_id", "ts_ms", "level", "service", "message"]
SUCCESS = "SUCCESS"


def snapshot_index_list(catalog: DataFrame, pattern: str) -> DataFrame:
    """Each snapshot paired with its *first* index, kept when that name matches ``pattern``.

    One row per (index_name, snapshot), sorted by index_name then snapshot (binary order).
    Output: index_name, snapshot.
    """
    require_pattern(pattern, "pattern")
    firsts = catalog.select(F.get(F.col("indices"), 0).alias("index_name"), "snapshot")
    return (
        firsts.where(F.col("index_name").isNotNull() & F.col("index_name").rlike(pattern))
        .distinct()
        .orderBy("index_name", "snapshot")
    )


def live_records(log_records: DataFrame) -> DataFrame:
    """Documents in live indices."""
    return log_records.where(F.col("snapshot").isNull())


def chosen_snapshots(manifest: DataFrame) -> DataFrame:
    """The snapshot to restore each listed index from: the greatest name when listed twice."""
    return manifest.groupBy("index_name").agg(F.max("snapshot").alias("_chosen"))


def restore_plan(log_records: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per listed index: its chosen snapshot and whether it is restored or skipped as already live.

    Output: index_name, snapshot, action ('restored' or 'skipped_live').
    """
    live_names = live_records(log_records).select("index_name").distinct().withColumn("_live", F.lit(True))
    return chosen_snapshots(manifest).join(live_names, "index_name", "left").select(
        "index_name", F.col("_chosen").alias("snapshot"),
        F.when(F.col("_live"), F.lit("skipped_live")).otherwise(F.lit("restored")).alias("action"),
    )


def _to_restore(log_records: DataFrame, manifest: DataFrame) -> DataFrame:
    """(index_name, snapshot) of the listed indices that are not live yet, as a stored table."""
    plan = restore_plan(log_records, manifest).where(F.col("action") == "restored")
    return stored(plan.select("index_name", "snapshot"), "restore-plan")


def restore_indices(log_records: DataFrame, manifest: DataFrame) -> DataFrame:
    """The live set after restoring every listed index that is not live yet from its snapshot.

    Restored documents get a NULL snapshot; already-live indices are not touched, so running the
    restore again on its own output adds nothing.  Output: the log record columns.
    """
    todo = _to_restore(log_records, manifest).withColumnRenamed("snapshot", "_chosen")
    restored = (
        log_records.join(todo, "index_name")
        .where(F.col("snapshot") == F.col("_chosen"))
        .withColumn("snapshot", F.lit(None).cast("string"))
        .select(*RECORD_COLUMNS)
    )
    return live_records(log_records).select(*RECORD_COLUMNS).unionByName(restored)


def purge_indices(log_records: DataFrame, manifest: DataFrame) -> DataFrame:
    """The live set without the listed indices; the manifest's snapshot column is ignored."""
    return live_records(log_records).join(manifest.select("index_name"), "index_name", "left_anti").select(*RECORD_COLUMNS)


def restore_verification(log_records: DataFrame, manifest: DataFrame, restored: DataFrame) -> DataFrame:
    """For each restored index: do its restored documents equal those of its chosen snapshot?

    Output: index_name, snapshot, archived_docs, restored_docs, ok.
    """
    todo = _to_restore(log_records, manifest)
    archived = log_records.join(todo, ["index_name", "snapshot"], "left_semi").select("index_name", "doc_id").distinct()
    now_live = (
        live_records(restored).join(todo.select("index_name"), "index_name", "left_semi")
        .select("index_name", "doc_id").distinct()
    )
    tagged = archived.withColumn("_a", F.lit(1)).unionByName(now_live.withColumn("_a", F.lit(2)))
    per_doc = tagged.groupBy("index_name", "doc_id").agg(F.sum("_a").alias("_where"))
    per_index = per_doc.groupBy("index_name").agg(
        F.count(F.when(F.col("_where") != 2, 1)).alias("archived_docs"),
        F.count(F.when(F.col("_where") != 1, 1)).alias("restored_docs"),
        F.count(F.when(F.col("_where") != 3, 1)).alias("_mismatched"),
    )
    return todo.join(per_index, "index_name", "left").select(
        "index_name", "snapshot",
        F.coalesce("archived_docs", F.lit(0)).alias("archived_docs"),
        F.coalesce("restored_docs", F.lit(0)).alias("restored_docs"),
        (F.coalesce(F.col("_mismatched"), F.lit(0)) == 0).alias("ok"),
    )


def index_doc_counts(log_records: DataFrame) -> DataFrame:
    """Per index: live documents, archived copies, snapshots holding it and distinct documents."""
    return log_records.groupBy("index_name").agg(
        F.count(F.when(F.col("snapshot").isNull(), 1)).alias("live_docs"),
        F.count("snapshot").alias("archived_rows"),
        F.countDistinct("snapshot").alias("snapshots"),
        F.countDistinct("doc_id").alias("docs"),
    )


def covered_indices(catalog: DataFrame) -> DataFrame:
    """Index names listed anywhere by a successful snapshot."""
    return (
        catalog.where(F.col("state") == SUCCESS)
        .select(F.explode("indices").alias("index_name"))
        .distinct()
    )


def snapshot_coverage_gaps(log_records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Indices that no successful snapshot lists, so losing the live copy would lose them.

    Output: index_name, live, docs.
    """
    per_index = log_records.groupBy("index_name").agg(
        F.max(F.col("snapshot").isNull()).alias("live"), F.countDistinct("doc_id").alias("docs")
    )
    return per_index.join(covered_indices(catalog), "index_name", "left_anti").select("index_name", "live", "docs")


def retention_purge_candidates(log_records: DataFrame, catalog: DataFrame, keep_days: int = 3) -> DataFrame:
    """Live indices older than ``keep_days`` that a successful snapshot holds exactly.

    The index date is the last ten characters of its name (yyyy-MM-dd); ``as_of`` is the UTC
    date of the newest record.  A snapshot qualifies when it is SUCCESS, lists the index and
    holds exactly the live documents.  Output: index_name, snapshot (greatest qualifying), live_docs.
    """
    as_of = utc_day(log_records.select(F.max("ts_ms")).scalar())
    index_day = F.try_to_timestamp(F.right(F.col("index_name"), F.lit(10)), F.lit("yyyy-MM-dd")).cast("date")
    live = live_records(log_records)
    old = live.groupBy("index_name").agg(F.count(F.lit(1)).alias("live_docs")).where(index_day < F.date_sub(as_of, keep_days))
    candidates = stored(old, "old-indices")
    live_docs = live.join(candidates.select("index_name"), "index_name", "left_semi").select("index_name", "doc_id").distinct()
    live_sizes = live_docs.groupBy("index_name").agg(F.count(F.lit(1)).alias("_live_n"))
    listed = (
        catalog.where(F.col("state") == SUCCESS)
        .select("snapshot", F.explode("indices").alias("index_name"))
        .distinct()
        .join(candidates.select("index_name"), "index_name", "left_semi")
    )
    listing = stored(listed, "listed-indices")
    held = (
        log_records.where(F.col("snapshot").isNotNull())
        .join(listing, ["index_name", "snapshot"], "left_semi")
        .select("index_name", "snapshot", "doc_id").distinct()
    )
    matched = held.join(live_docs.withColumn("_in_live", F.lit(1)), ["index_name", "doc_id"], "left")
    per_snapshot = matched.groupBy("index_name", "snapshot").agg(
        F.count(F.lit(1)).alias("_held_n"), F.count("_in_live").alias("_both_n")
    )
    qualifying = (
        per_snapshot.join(live_sizes, "index_name")
        .where((F.col("_held_n") == F.col("_live_n")) & (F.col("_both_n") == F.col("_live_n")))
        .groupBy("index_name").agg(F.max("snapshot").alias("snapshot"))
    )
    return candidates.join(qualifying, "index_name").select("index_name", "snapshot", "live_docs")


def log_level_mix(log_records: DataFrame) -> DataFrame:
    """Distinct documents per service, UTC day and normalised level, live and archived together.

    Output: service, day, level, docs.
    """
    return (
        log_records.select("service", utc_day(F.col("ts_ms")).alias("day"), normalise_level(F.col("level")).alias("level"), "doc_id")
        .groupBy("service", "day", "level")
        .agg(F.countDistinct("doc_id").alias("docs"))
    )


def consolidate_records(log_records: DataFrame) -> DataFrame:
    """Every document once, with all its fields from one copy: the live one, else that of the greatest snapshot name.

    Output: index_name, doc_id, ts_ms, level, service, message, live, snapshots (that hold the document).
    """
    live = F.col("snapshot").isNull()
    fields = ("ts_ms", "level", "service", "message")
    merged = log_records.groupBy("index_name", "doc_id").agg(
        F.max(F.struct(live.alias("live"), "snapshot", *fields)).alias("_best"), F.size(F.collect_set("snapshot")).cast("long").alias("snapshots")
    )
    return merged.select("index_name", "doc_id", *(f"_best.{name}" for name in fields), "_best.live", "snapshots")


def listed_indices(catalog: DataFrame) -> DataFrame:
    """Every index that a snapshot lists, whatever its state.  Output: index_name, snapshot."""
    return catalog.select(F.explode("indices").alias("index_name"), "snapshot")


def restore_plan_size(log_records: DataFrame, manifest: DataFrame) -> DataFrame:
    """What restoring ``manifest`` would bring back from each of its snapshots; nothing is restored.

    The rules are those of :func:`restore_indices`: live indices are skipped, and an index comes from the
    greatest of its snapshot names.  Output: snapshot, listed_indices, indices, documents.
    """
    lines = stored(manifest.select("index_name", "snapshot").na.drop().distinct(), "manifest")
    todo = _to_restore(log_records, lines)
    documents = log_records.join(todo, ["index_name", "snapshot"], "left_semi").groupBy("snapshot").agg(F.count(F.lit(1)).alias("documents"))
    listed = lines.groupBy("snapshot").agg(F.count(F.lit(1)).alias("listed_indices"))
    chosen = todo.groupBy("snapshot").agg(F.count(F.lit(1)).alias("indices"))
    return listed.join(chosen, "snapshot", "left").join(documents, "snapshot", "left").na.fill(0, ["indices", "documents"])
