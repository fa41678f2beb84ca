"""Streaming monitors against their batch audits.

Each monitor reads a table written as several files, one file per micro-batch, stops after the
first half, and is started again from its checkpoint once the second half has arrived.  After
that it must agree with the batch audit over all rows: nothing lost, nothing counted twice.
The rows are made up for the test and include repeats, NULLs and late (out-of-order) rows.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerwatch.operators import duplicates, failures, gaps, ledger_stats, logs, nft
from ledgerwatch.plans import streams
from ledgerwatch.sources.schemas import SCHEMAS
from ledgerwatch.streaming import monitors, sinks

from .conftest import normalise

DAY = 86_400_000
T0 = 1_790_000_000_000


def _ledger():
    rows = []
    # chain "a": dense 100..199 with a hole at 150..154 and copies of 120.
    for b in range(100, 200):
        if not 150 <= b <= 154:
            rows.append(("a", b, T0 + b * 1000))
    rows += [("a", 120, T0 + 5), ("a", 120, T0 + 9_999_999)]
    # A late row of an old block arrives among the newest ones, and one block is far ahead.
    rows += [("a", 152, T0 - 30 * DAY), ("a", 5000, T0 + 300_000)]
    # chain "b": old rows outside the window, recent rows with a gap at 12.
    rows += [("b", b, T0 - 20 * DAY + b) for b in range(1, 10)]
    rows += [("b", b, T0 + b) for b in (10, 11, 13, 14)]
    # NULLs: a block without a time, a time without a block; an unlisted chain.
    rows += [("b", 15, None), ("b", None, T0 + 99), ("zz", 1, T0), ("zz", 1, T0)]
    return rows


def _write_parts(spark, data_dir, name, rows, parts):
    """Write ``rows`` of table ``name`` as ``parts`` files, interleaved so each file spans all keys."""
    path = os.path.join(data_dir, f"{name}.parquet")
    schema = SCHEMAS[name]
    chunks = [rows[i::parts] for i in range(parts)]
    for chunk in chunks:
        spark.createDataFrame(chunk, schema).coalesce(1).write.mode("append").parquet(path)
    return path


def _chains(spark, data_dir, names):
    rows = [(c, "test", "testnet", 1000, T0) for c in names]
    spark.createDataFrame(rows, SCHEMAS["chains"]).coalesce(1).write.parquet(os.path.join(data_dir, "chains.parquet"))


def _two_phase(spark, name, rows, run, extra_tables=()):
    """Run monitor ``run`` over the first half of the files, then again after the rest arrive."""
    data_dir = tempfile.mkdtemp(prefix="run-")
    run_path = os.path.join(tempfile.mkdtemp(prefix="run-"), "monitor")
    for setup in extra_tables:
        setup(data_dir)
    half = len(rows) // 2
    _write_parts(spark, data_dir, name, rows[:half], 3)
    first = run(spark, data_dir, run_path=run_path, files_per_batch=1).collect()
    _write_parts(spark, data_dir, name, rows[half:], 3)
    final = run(spark, data_dir, run_path=run_path, files_per_batch=1)
    return data_dir, first, final


def _same(got, want):
    assert normalise(got.collect()) == normalise(want.collect())


def test_gap_monitor_matches_batch_check(spark):
    rows = _ledger()
    listed = ["a", "b", "empty"]
    data_dir, first, final = _two_phase(
        spark, "scan_state", rows, streams.stream_gap_monitor, [lambda d: _chains(spark, d, listed)]
    )
    chains = spark.read.parquet(os.path.join(data_dir, "chains.parquet"))
    ledger = spark.createDataFrame(rows, SCHEMAS["scan_state"])
    _same(final, gaps.gaps_check(chains, ledger))
    assert {r.chain: r.level for r in final.collect()}["empty"] == "NO_DATA"
    assert len(first) == 3


def test_gap_monitor_looks_up_only_the_ends_of_runs(spark, tmp_path, monkeypatch):
    looked_up = []

    def touched(current, ranges, columns):
        looked_up.append({tuple(row) for row in ranges.collect()})
        return sinks.touched_partitions(current, ranges, columns)

    monkeypatch.setattr(monitors, "BLOCK_RANGE", 10)
    monkeypatch.setattr(monitors, "touched_partitions", touched)
    # Chain "a" has a run of 40 recent blocks, and an old one right after it; "b" has no time at all.
    rows = [("a", b, T0 + b) for b in range(40)] + [("a", 40, T0 - 30 * DAY), ("a", 3, T0), ("b", 5, None)]
    _write_parts(spark, str(tmp_path), "scan_state", rows, 1)
    _chains(spark, str(tmp_path), ["a", "b"])
    found = streams.stream_gap_monitor(spark, str(tmp_path), run_path=str(tmp_path / "monitor"))
    assert {tuple(row) for row in found.collect()} == {("a", None, 40, "INFO"), ("b", None, 5, "INFO")}
    assert looked_up == [{("a", 4)}]


def test_duplicate_detector_counts_every_copy_once(spark):
    rows = _ledger()
    _, _, final = _two_phase(spark, "scan_state", rows, streams.stream_duplicate_detector)
    ledger = spark.createDataFrame(rows, SCHEMAS["scan_state"])
    want = duplicates.block_copies(ledger).where(F.col("copies") >= 2)
    _same(final, want)


def test_ledger_compaction_keeps_smallest_time(spark):
    rows = _ledger()
    _, _, final = _two_phase(spark, "scan_state", rows, streams.stream_ledger_compaction)
    ledger = spark.createDataFrame(rows, SCHEMAS["scan_state"])
    empty = spark.createDataFrame([], SCHEMAS["scan_state"])
    _same(final, duplicates.merge_ledger(empty, ledger))


def test_ingest_rate_hourly_includes_late_rows(spark):
    rows = _ledger()
    _, _, final = _two_phase(spark, "scan_state", rows, streams.stream_ingest_rate_hourly)
    ledger = spark.createDataFrame(rows, SCHEMAS["scan_state"])
    _same(final, ledger_stats.chain_ingest_rate_hourly(ledger))


def _log_rows():
    rows = [("f1", i, 2, T0 + i, f"m{i}") for i in range(7)]
    rows += [("f1", 5, 2, T0 + 50, "x"), ("f1", 5, 2, T0 + 50, "x"), ("f2", 9, 3, T0, "not a failure")]
    rows += [("f2", 7, 14, T0 - DAY, "late"), ("f2", 8, 25, T0 + 700_000, "y")]
    return rows


def test_failure_alerts_emit_each_row_once(spark):
    rows = _log_rows()
    _, _, final = _two_phase(spark, "scan_log", rows, streams.stream_failure_alerts)
    log = spark.createDataFrame(rows, SCHEMAS["scan_log"])
    want = failures.failure_events(log).select("chain", "block_number", "type", "ts_ms")
    _same(final, want)


def test_failure_window_alerts_close_windows_behind_the_watermark(spark):
    data_dir = tempfile.mkdtemp(prefix="run-")
    run_path = os.path.join(tempfile.mkdtemp(prefix="run-"), "monitor")
    arrivals = [
        _log_rows(),
        [("f1", 100, 2, T0 + 10 * DAY, "moves the watermark ten days on")],
        [("f1", 3, 2, T0 + 3, "arrives after its window closed")],
    ]
    for rows in arrivals:
        _write_parts(spark, data_dir, "scan_log", rows, 1)
        final = streams.stream_failure_window_alerts(spark, data_dir, run_path=run_path)
    got = {(r.chain, r.failures, r.first_block, r.last_block) for r in final.collect()}
    # f1 has nine failures in its first window, the late one is dropped; f2's events are alone.
    assert got == {("f1", 9, 0, 6)}


def test_nft_progress_matches_batch(spark):
    rows = []
    for i in range(40):
        rows.append(("a", "c1", f"t{i}", None if i % 9 == 0 else 1000 + i, i % 6, "ipfs://x", T0 + i))
    rows += [("a", "c1", "t1", 1001, 1, "ipfs://x", T0 + 1)]  # a copy, counted again
    listed = ["a", "quiet"]
    data_dir, _, final = _two_phase(spark, "nft_tokens", rows, streams.stream_nft_progress, [lambda d: _chains(spark, d, listed)])
    chains = spark.read.parquet(os.path.join(data_dir, "chains.parquet"))
    tokens = spark.createDataFrame(rows, SCHEMAS["nft_tokens"])
    _same(final, nft.nft_progress_check(chains, tokens))


def test_log_tail_keeps_newest_lines_per_stream(spark):
    allocs = [
        ("run1", "web", "g", "main", "n1", "running", T0, T0),
        ("run2", "web", "g", "main", "gone", "running", T0, T0),
        ("done", "web", "g", "main", "n1", "complete", T0, T0),
    ]
    nodes = [("n1", "host-1", "dc", "c", "ready", True, "10.0.0.1")]
    lines = [
        (a, "main", s, i, T0 + i, f"{s} {i}") for a in ("run1", "run2", "done") for s in ("stdout", "stderr") for i in range(120)
    ]
    lines = lines[::-1]  # newest lines first: arrival order must not matter

    def tables(d):
        spark.createDataFrame(allocs, SCHEMAS["allocs"]).write.parquet(os.path.join(d, "allocs.parquet"))
        spark.createDataFrame(nodes, SCHEMAS["nodes"]).write.parquet(os.path.join(d, "nodes.parquet"))

    data_dir, _, final = _two_phase(spark, "task_logs", lines, streams.stream_log_tail, [tables])
    got = final.collect()
    assert len(got) == 2 * 2 * logs.TAIL_LINES
    assert {r.line_no for r in got} == set(range(70, 120))
    assert {(r.alloc_id, r.host) for r in got} == {("run1", "host-1"), ("run2", None)}
    lines_df = spark.createDataFrame(lines, SCHEMAS["task_logs"])
    allocs_df = spark.createDataFrame(allocs, SCHEMAS["allocs"])
    nodes_df = spark.createDataFrame(nodes, SCHEMAS["nodes"])
    batch = logs.tail_logs(lines_df, allocs_df, nodes_df, "web", stream="stderr")
    got_stderr = final.where(F.col("stream") == "stderr").select("alloc_id", "task", "host", "line_no", "line")
    assert normalise(got_stderr.collect()) == normalise(batch.collect())


def test_upsert_replay_changes_nothing(spark):
    scratch = tempfile.mkdtemp(prefix="run-")
    target, stage = f"{scratch}/target", f"{scratch}/stage"
    schema = "chain string, block_range long, block_number long, ts_ms long"
    first = spark.createDataFrame([("a", 0, 1, 10), ("a", 0, 2, 20), ("b", 0, 1, 5)], schema)
    second = spark.createDataFrame([("a", 0, 1, 7), ("a", 0, 3, None)], schema)
    combine = monitors._compact_min
    sinks.upsert_partitions(first, target, stage, 0, ["chain", "block_range"], combine)
    sinks.upsert_partitions(second, target, stage, 1, ["chain", "block_range"], combine)
    before = normalise(monitors.read_compacted_ledger(spark, target).collect())
    # The same batch again, as after a crash before the streaming commit: the staged merge is reused.
    sinks.upsert_partitions(second, target, stage, 1, ["chain", "block_range"], combine)
    after = normalise(monitors.read_compacted_ledger(spark, target).collect())
    assert before == after == normalise([("a", 1, 7), ("a", 2, 20), ("a", 3, None), ("b", 1, 5)])


@pytest.mark.parametrize(
    "name",
    ["stream_gap_monitor", "stream_duplicate_detector", "stream_nft_progress", "stream_ingest_rate_hourly", "stream_log_tail"],
)
def test_monitors_run_over_the_sample_tables(spark, tiny, name):
    df = getattr(streams, name)(spark, tiny)
    assert df.count() >= 0


def test_upsert_goes_on_after_a_batch_that_leaves_nothing(spark, tmp_path):
    target, stage = str(tmp_path / "target"), str(tmp_path / "stage")
    for batch_id, rows in enumerate([[("001", 1)], [], [("001", 2), ("b", 3)]]):
        batch = spark.createDataFrame(rows, "chain string, block_number long")
        sinks.upsert_partitions(batch, target, stage, batch_id, ["chain"], lambda both: both.distinct())
    stored = spark.read.schema("block_number long, chain string").parquet(target)
    assert sorted((row.chain, row.block_number) for row in stored.collect()) == [("001", 1), ("001", 2), ("b", 3)]
