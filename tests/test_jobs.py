"""Jobs that write: findings sinks, manifests, restore, cleanup, staging and iterative repair."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerwatch.plans import archive, jobs, report
from ledgerwatch.sources import catalog
from ledgerwatch.sources import findings as store
from ledgerwatch.sources.tables import SchemaMismatch, read_table

from .conftest import duckdb_rows


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="run-")


def test_health_check_latest_and_history(spark, sf001):
    base = _scratch()
    latest, history = os.path.join(base, "latest"), os.path.join(base, "history")
    when = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)
    first = report.run_health_check(spark, sf001, latest, history, when)
    n = first.count()
    assert store.read_latest_findings(spark, latest).count() == n
    # A rerun with the same run time replaces its history partitions instead of doubling them.
    report.run_health_check(spark, sf001, latest, history, when)
    assert store.read_findings_history(spark, history).count() == n
    later = dt.datetime(2026, 10, 2, tzinfo=dt.timezone.utc)
    report.run_health_check(spark, sf001, latest, history, later)
    assert store.read_findings_history(spark, history).count() == 2 * n
    assert store.read_latest_findings(spark, latest).select(F.countDistinct("checked_at")).first()[0] == 1


def test_clean_run_clears_latest_findings(spark):
    base = _scratch()
    path = os.path.join(base, "latest")
    when = dt.datetime(2026, 10, 1)
    rows = [(when, "duplicates", "a", "ERROR", 5, "block 5 stored 2 times")]
    findings = spark.createDataFrame(rows, "checked_at timestamp, check_name string, chain string, level string, block_number long, message string")
    ran = spark.createDataFrame([("duplicates", "a"), ("duplicates", "b")], "check_name string, chain string")
    store.write_latest_findings(findings, ran, path)
    assert store.read_latest_findings(spark, path).count() == 1
    store.write_latest_findings(findings.limit(0), ran.where("chain = 'a'"), path)
    assert store.read_latest_findings(spark, path).count() == 0


def test_manifest_round_trip_keeps_quotes_and_commas(spark):
    from ledgerwatch.sources import manifest
    from ledgerwatch.sources.schemas import MANIFEST_SCHEMA

    rows = [('a,b "quoted"', "s:1.2"), (" padded ", "x"), ("plain", "nightly-2026.09.02-12:16:42.832")]
    df = spark.createDataFrame(rows, MANIFEST_SCHEMA)
    path = os.path.join(_scratch(), "manifest")
    manifest.write_manifest(df, path)
    text = "".join(open(os.path.join(path, f)).read() for f in sorted(os.listdir(path)) if f.startswith("part-"))
    assert '"a,b ""quoted"""' in text and "index_name" not in text
    back = manifest.read_manifest(spark, path, MANIFEST_SCHEMA)
    assert sorted(map(tuple, back.collect())) == sorted(rows)


def test_restore_job_reports_and_is_idempotent(spark, sf001):
    base = _scratch()
    manifest_path = os.path.join(base, "manifest")
    archive.write_index_manifest(spark, sf001, manifest_path)
    restored, report_rows = archive.run_restore(spark, sf001, manifest_path)
    actions = {r.index_name: r.action for r in report_rows.collect()}
    assert "restored" in actions.values() and "skipped_live" in actions.values()
    assert restored.where(F.col("snapshot").isNotNull()).count() == 0
    assert restored.count() == archive.restore_indices(spark, sf001).count()


def test_cleanup_job_records_each_deletion_once(spark, sf001):
    base = _scratch()
    plan_path = os.path.join(base, "plan")
    archive.write_cleanup_plan(spark, sf001, plan_path)
    journal = os.path.join(base, "journal")
    first = archive.run_cleanup(spark, sf001, plan_path, journal)[1].count()
    left, recorded = archive.run_cleanup(spark, sf001, plan_path, journal)
    again = recorded.count()
    assert first == archive.fs_snapshot_cleanup_plan(spark, sf001).count() and again == 0
    assert spark.read.parquet(journal).count() == first
    assert left.count() == archive.fs_snapshot_cleanup_apply(spark, sf001).count()


def test_stage_ledger_job_partitions_and_quarantines(spark, odd):
    base = _scratch()
    ledger = read_table(spark, odd, "scan_state")
    out, bad = os.path.join(base, "staged"), os.path.join(base, "quarantine")
    jobs.run_stage_ledger(spark, ledger, out, bad)
    jobs.run_stage_ledger(spark, ledger, out, bad)
    staged, quarantined = spark.read.parquet(out), spark.read.parquet(bad)
    assert staged.count() + quarantined.count() == ledger.count()
    assert quarantined.where(F.col("reason").isNull()).count() == 0
    assert any(d.startswith("chain=") for d in os.listdir(out))


def test_a_corrected_source_clears_its_quarantine(spark):
    base = _scratch()
    out, bad = os.path.join(base, "staged"), os.path.join(base, "quarantine")
    schema = "chain string, block_number long, ts_ms long"
    for rows, staged, quarantined in (
        ([("007", 1, 1), ("007", None, 1), ("b", 1, None)], {("007", 1)}, {("007", None), ("b", 1)}),
        ([("007", 1, 1), ("007", 2, 1)], {("007", 1), ("007", 2)}, {("b", 1)}),
        ([("007", 3, None)], set(), {("007", 3), ("b", 1)}),
    ):
        jobs.run_stage_ledger(spark, spark.createDataFrame(rows, schema), out, bad)
        assert {(r.chain, r.block_number) for r in jobs.read_staged(spark, out).collect()} == staged
        assert {(r.chain, r.block_number) for r in jobs.read_staged(spark, bad).collect()} == quarantined


def test_catalog_takes_only_whole_json_objects(spark):
    docs = {
        1: '{"snapshots":[{"snapshot":"a","indices":["x","y"],"state":"OK","start_time_in_millis":5},{"snapshot":"b","indices":"x"}]} ',
        2: '{"snapshots":["text"}', 3: '{"snapshots":[]} trailing', 4: '{"snapshots":{}}', 5: "[]", 6: None, 7: "", 8: '{"snapshots":[]}',
    }
    pages = spark.createDataFrame([(k, "r", 1, doc) for k, doc in docs.items()], "page_id long, repository string, fetched_ms long, doc string")
    assert [tuple(row) for row in catalog.load_snapshot_catalog(pages).collect()] == [(1, "a", ["x", "y"], "OK", 5), (1, "b", [], None, None)]
    assert sorted(row.page_id for row in catalog.quarantined_pages(pages).collect()) == [2, 3, 4, 5, 6, 7]


def test_schema_mismatch_fails_the_read(spark):
    base = _scratch()
    bad = spark.createDataFrame([("a", "not a number", 1)], "chain string, block_number string, ts_ms long")
    bad.write.parquet(os.path.join(base, "scan_state.parquet"))
    with pytest.raises(SchemaMismatch):
        read_table(spark, base, "scan_state")


def test_missing_source_fails_the_read(spark):
    with pytest.raises(Exception):
        read_table(spark, _scratch(), "scan_state").count()


def test_ledger_merge_applies_each_batch_once_and_chains_versions(spark):
    run = _scratch()
    target, applied = f"{run}/target", f"{run}/applied"
    schema = "chain string, block_number bigint, ts_ms bigint"
    # Made-up compacted ledger and two batches of newly stored rows.
    spark.createDataFrame([("a", 1, 10), ("a", 2, 20)], schema).write.partitionBy("chain").parquet(target)
    first = spark.createDataFrame([("a", 2, 5), ("a", 3, 30), ("b", 1, None), ("b", None, 7)], schema)
    second = spark.createDataFrame([("a", 4, 40), ("a", 1, 99)], schema)

    def rows(df):
        return sorted(tuple(r) for r in df.select("chain", "block_number", "ts_ms").collect())

    after_first = rows(jobs.run_ledger_merge(spark, target, first, "batch-1", applied))
    assert after_first == [("a", 1, 10), ("a", 2, 5), ("a", 3, 30), ("b", 1, None)]
    assert rows(jobs.run_ledger_merge(spark, target, first, "batch-1", applied)) == after_first
    after_second = rows(jobs.run_ledger_merge(spark, target, second, "batch-2", applied))
    assert after_second == sorted(after_first + [("a", 4, 40)])
    assert spark.read.parquet(applied).count() == 2


def test_nft_merge_keeps_the_newest_update_per_token(spark):
    run = _scratch()
    target, applied = f"{run}/target", f"{run}/applied"
    schema = "chain string, contract string, token_id string, block_number bigint, state int, metadata_uri string, updated_ms bigint"
    # Made-up work items: one token updated by the export, one new token, one repeated row.
    base = [("a", "0x1", "1", 5, 0, None, 100), ("a", "0x1", "2", 6, 1, "ipfs://x", 100)]
    export = [("a", "0x1", "1", 5, 2, "https://y", 200), ("a", "0x2", "7", None, 0, None, 150), ("a", "0x2", "7", None, 0, None, 150)]
    spark.createDataFrame(base, schema).write.partitionBy("chain").parquet(target)
    merged = jobs.run_nft_merge(spark, target, spark.createDataFrame(export, schema), "export-1", applied)
    again = jobs.run_nft_merge(spark, target, spark.createDataFrame(export, schema), "export-1", applied)
    cols = ["chain", "contract", "token_id", "block_number", "state", "metadata_uri", "updated_ms"]
    want = sorted([base[1], export[0], export[1]])
    assert sorted(tuple(r) for r in merged.select(*cols).collect()) == want
    assert sorted(tuple(r) for r in again.select(*cols).collect()) == want


def test_catalog_job_quarantines_invalid_pages(spark, sf001):
    run = _scratch()
    quarantined = archive.run_load_catalog(spark, sf001, f"{run}/catalog", f"{run}/quarantine")
    pages = duckdb_rows(sf001, "SELECT page_id FROM snapshot_pages WHERE NOT coalesce(json_valid(doc), false)")
    assert sorted(r.page_id for r in quarantined.collect()) == sorted(r[0] for r in pages)
    assert len(pages) >= 1
    written = spark.read.parquet(f"{run}/catalog")
    assert written.count() == archive.load_snapshot_catalog(spark, sf001).count()
    assert written.join(quarantined.select("page_id"), "page_id", "left_semi").isEmpty()


def test_cleanup_records_only_snapshots_that_were_there(spark, sf001):
    base = _scratch()
    plan_path, journal = os.path.join(base, "plan"), os.path.join(base, "journal")
    first = spark.read.parquet(os.path.join(sf001, "fs_snapshots.parquet")).where("host is not null").first()
    os.mkdir(plan_path)
    with open(os.path.join(plan_path, "part-0.csv"), "w") as plan:
        plan.write(f"{first.host},{first.snapshot}\n{first.host},long-gone@1\n")
    recorded = archive.run_cleanup(spark, sf001, plan_path, journal)[1].collect()
    assert [(r.host, r.snapshot) for r in recorded] == [(first.host, first.snapshot)]


def test_a_chain_that_gains_nothing_counts_no_repair_round(spark):
    day = 86_400_000
    rows = [(chain, block, day) for chain in ("a", "b") for block in (1, 2, 5000)]
    ledger = spark.createDataFrame(rows, "chain string, block_number long, ts_ms long")
    chains = ledger.select("chain").distinct()

    def upstream(plan):  # holds the blocks of chain a alone
        blocks = plan.where("chain = 'a'").select("chain", F.explode(F.sequence("backfill_from", F.col("backfill_to") - 1)).alias("block_number"))
        return blocks.withColumn("ts_ms", F.lit(day))

    found = {r.chain: (r.rounds, r.level) for r in jobs.repair_until_clean(spark, chains, ledger, upstream).collect()}
    assert found == {"a": (1, "INFO"), "b": (0, "ERROR")}
