"""Sources of their own for every chain, single checks, edited manifests and merged archives."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql.utils import AnalysisException

from ledgerwatch.operators import archive as records
from ledgerwatch.plans import archive, report
from ledgerwatch.session import fresh_location
from ledgerwatch.sources import findings as store
from ledgerwatch.sources import ledger_sources
from ledgerwatch.sources.schemas import SCHEMAS
from ledgerwatch.sources.tables import SchemaMismatch


def _sources(spark, ledgers: dict[str, list[tuple]]) -> dict[str, dict[str, str]]:
    """One folder per chain and table; the logs hold the ledger's blocks, and nobody has NFT items."""
    base, sources = tempfile.mkdtemp(prefix="run-"), {}
    for k, (chain, rows) in enumerate(ledgers.items()):
        sources[chain] = {name: os.path.join(base, str(k), name) for name in ledger_sources.SOURCE_TABLES}
        spark.createDataFrame(rows, "block_number long, ts_ms long").write.parquet(sources[chain]["scan_state"])
        spark.createDataFrame([(b, 1, t, None) for b, t in rows], "block_number long, type int, ts_ms long, message string").write.parquet(sources[chain]["scan_log"])
        spark.createDataFrame([], "contract string, token_id string, block_number long, state int, metadata_uri string, updated_ms long").write.parquet(sources[chain]["nft_tokens"])
    return sources


def test_every_chain_arrives_from_its_own_source(spark):
    ledgers = {"007": [(5, 1), (5, 1), (None, 2)], "Ion": [(9, None)], "ion": [], "a b/ü%20": [(1, 1)]}
    tables = ledger_sources.load_chain_sources(spark, _sources(spark, ledgers))
    assert sorted(map(str, tables["scan_state"].collect())) == sorted(map(str, spark.createDataFrame([(chain, *row) for chain, rows in ledgers.items() for row in rows], SCHEMAS["scan_state"]).collect()))
    chains = spark.createDataFrame([(chain, "f", "n", 1, 1) for chain in ledgers], SCHEMAS["chains"])
    found = {(row.chain, row.source_table): tuple(row)[2:] for row in ledger_sources.arrival_report(chains, tables).collect()}
    assert len(found) == 12
    assert found["007", "scan_state"] == found["007", "scan_log"] == (3, 1, 5, 5)
    assert found["Ion", "scan_state"] == (1, 0, 9, 9) and found["ion", "scan_state"] == found["Ion", "nft_tokens"] == (0, 0, None, None)


def test_no_job_copies_more_than_a_few_sources(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "one")
    source = _sources(spark, {"any": [(1, 1), (2, None)]})["any"]
    spark.read.parquet(source["scan_state"]).coalesce(1).write.parquet(path)
    chains = [f"chain-{k}" for k in range(40)]
    tables = ledger_sources.load_chain_sources(spark, {chain: source | {"scan_state": path} for chain in chains})
    assert sorted(map(tuple, tables["scan_state"].select("chain", "block_number").collect())) == sorted((chain, b) for chain in chains for b in (1, 2))
    written = Counter(os.path.dirname(file) for file in tables["scan_state"].inputFiles())
    assert sum(written.values()) == 40 and max(written.values()) <= 16


def test_a_missing_source_fails_the_run(spark):
    sources = _sources(spark, {"a": [(1, 1)], "b": []})
    missing = sources["b"] | {"scan_log": sources["b"]["scan_log"] + "-gone"}
    with pytest.raises(AnalysisException):
        ledger_sources.load_chain_sources(spark, sources | {"b": missing})
    with pytest.raises(SchemaMismatch):
        ledger_sources.load_chain_sources(spark, sources | {"b": sources["b"] | {"scan_log": sources["b"]["scan_state"]}})


def test_database_ranges_follow_its_blocks(spark):
    """A stand-in for the database reader: it notes how a read is split."""
    splits = {}

    class Reader:
        def jdbc(self, url, table, **options):
            splits.update(options)
            if table.startswith("("):
                return spark.createDataFrame([(1 << 33, (1 << 33) + 99)], "lowest long, highest long")
            return spark.createDataFrame([(1 << 33, 5)], "block_number long, timestamp long")

    class Session:
        read = Reader()

    rows = ledger_sources.read_jdbc_ledger(Session(), "ion", "jdbc:none", partitions=4).collect()
    assert [tuple(row) for row in rows] == [("ion", 1 << 33, 5)]
    assert (splits["lowerBound"], splits["upperBound"], splits["numPartitions"]) == (1 << 33, (1 << 33) + 100, 4)


def _tables(spark, **tables: list[tuple]) -> str:
    data_dir = tempfile.mkdtemp(prefix="run-")
    for name in ("chains", "scan_state", "scan_log", "nft_tokens"):
        spark.createDataFrame(tables.get(name, []), SCHEMAS[name]).write.parquet(os.path.join(data_dir, f"{name}.parquet"))
    return data_dir


def test_a_clean_check_clears_its_findings_and_keeps_history(spark):
    latest, history = fresh_location(spark, "latest"), fresh_location(spark, "history")
    chains, times = [("007", "f", "n", 1, 1)], [dt.datetime(2026, 10, 1, hour, tzinfo=dt.timezone.utc) for hour in range(3)]
    # "gone" is not listed, and the second data set no longer knows it.
    bad = _tables(spark, chains=chains, scan_state=[("007", 5, 1)] * 2 + [("gone", 5, 1)] * 2, scan_log=[(c, k, 2, 1, "x") for c in ("007", "gone") for k in (1, 5)])
    clean = _tables(spark, chains=chains, scan_state=[("007", 5, 1)])
    report.run_health_check(spark, bad, latest, history, times[0])

    def found(check: str) -> set:
        return {(row.chain, row.block_number) for row in store.read_latest_findings(spark, latest).collect() if row.check_name == check}

    assert found("duplicates") == {("007", 5), ("gone", 5)} and len(found("failures")) == 4
    for _ in range(2):
        report.run_check(spark, clean, "duplicates", latest, history, times[1])
        assert found("duplicates") == set() and len(found("failures")) == 4
    for _ in range(2):
        report.run_check(spark, bad, "duplicates", latest, history, times[2])
    assert store.read_findings_history(spark, history).where("check_name = 'duplicates'").count() == 4
    with pytest.raises(ValueError):
        report.run_check(spark, bad, "everything", latest, history, times[2])


def _record(index: str, snapshot: str | None, doc: str, message: str | None = "m") -> tuple:
    return (index, snapshot, doc, 1, "INFO", "svc", message)


def test_purge_follows_a_file_edited_by_hand(spark):
    # What a person may leave: fields with and without quotes, blank lines, a trailing comma, a third field, no snapshot.
    text = '"api-1","s1"\n\napi-2\n   \n"api,3"\napi-4,\n"Api-5","s1",checked by me\n"not-live","s9"\napi-2\n'
    folder = tempfile.mkdtemp(prefix="run-")
    with open(os.path.join(folder, "manifest.csv"), "w") as file:
        file.write(text)
    names = ["api-1", "api-2", "api,3", "api-4", "api-5", "Api-5", "api-6"]
    spark.createDataFrame([_record(name, place, "d") for name in names for place in (None, "s1")], SCHEMAS["log_records"]).write.parquet(os.path.join(folder, "log_records.parquet"))
    for _ in range(2):
        left = archive.run_purge(spark, folder, os.path.join(folder, "manifest.csv")).collect()
        assert sorted((row.index_name, row.snapshot) for row in left) == [("api-5", None), ("api-6", None)]


def test_documents_come_whole_from_one_copy(spark):
    rows = [_record("a", "s1", "1", "old"), _record("a", None, "1", None), _record("a", "s2", "2", None), _record("a", "s10", "2", "b"), _record("b", "s1", "1", "c")]
    merged = records.consolidate_records(spark.createDataFrame(rows, SCHEMAS["log_records"])).select("index_name", "doc_id", "message", "live", "snapshots")
    assert {tuple(row) for row in merged.collect()} == {("a", "1", None, True, 1), ("a", "2", None, False, 2), ("b", "1", "c", False, 1)}


def test_restore_size_counts_each_index_once(spark):
    rows = [_record(index, place, str(k)) for index, place, n in [("live", None, 1), ("live", "s2", 3), ("old", "s1", 2), ("old", "s2", 4), ("only", "s1", 5)] for k in range(n)]
    lines = [("live", "s2"), ("old", "s1"), ("old", "s2"), ("old", "s2"), ("only", "s1"), ("empty", "s3"), (None, "s4"), ("old", None), ("live", "s0")]
    size = records.restore_plan_size(spark.createDataFrame(rows, SCHEMAS["log_records"]), spark.createDataFrame(lines, "index_name string, snapshot string"))
    assert {tuple(row) for row in size.collect()} == {("s0", 1, 0, 0), ("s1", 2, 1, 5), ("s2", 2, 1, 4), ("s3", 1, 1, 0)}
