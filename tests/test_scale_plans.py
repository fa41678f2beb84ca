"""Tables too big to broadcast are never shuffled row by row by a key that a third of them may share.

The broadcast limit is set between the small registries and the ledger, as it is on a large data set.
"""

from __future__ import annotations

import re

import pytest

from ledgerwatch import session
from ledgerwatch.functions.sequence import previous_smaller
from ledgerwatch.operators import duplicates, failures, gaps
from ledgerwatch.plans import archive, ledger, report
from ledgerwatch.sources.tables import Tables
from ledgerwatch.streaming.sinks import upsert_partitions

from .test_plans import _plan

BY_CHAIN = {
    name: getattr(ledger, name)
    for name in ("duplicates_check", "duplicates_before_last_failure", "recent_blocks", "gap_starts", "first_gaps", "gaps_check", "next_present_block", "backfill_plan", "backfill_plan_all", "recent_failure_events")
}
BY_INDEX = {name: getattr(archive, name) for name in ("restore_indices", "restore_verification", "retention_purge_candidates")}
# What may be shuffled by such a key: combined rows, small tables in the work folder, and the ordered
# lookup's union of one summary row for each bucket of blocks.
FEW_ROWS = re.compile(r"Aggregate\(|FileScan .*gerwatch/|\+- Union$")
ONE_HOT_KEY = re.compile(r"Exchange hashpartitioning\((chain|index_name)#\d+(, snapshot#\d+)?, \d+\)")


@pytest.fixture
def low_broadcast_limit(spark):
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, str(30_000))
    yield
    spark.conf.set(name, before)


@pytest.mark.parametrize("name", [*BY_CHAIN, *BY_INDEX, "chain_overview"])
def test_rows_are_combined_before_a_shuffle_by_a_hot_key(spark, sf001, low_broadcast_limit, name):
    query = {**BY_CHAIN, **BY_INDEX, "chain_overview": report.chain_overview}[name]
    lines = _plan(query(spark, sf001)).splitlines()
    loose = [below for line, below in zip(lines, lines[1:]) if ONE_HOT_KEY.search(line) and not FEW_ROWS.search(below)]
    assert not loose, loose


LEDGER = "chain string, block_number long, ts_ms long"
BY_BLOCK = {
    "duplicates": lambda rows: duplicates.block_copies(rows),
    "compaction": lambda rows: duplicates.ledger_dedup_compaction(rows),
    "merge": lambda rows: duplicates.merge_ledger(rows, rows.limit(0)),
    "daily summary": lambda rows: duplicates.duplicate_summary_daily(rows),
    "unresolved": lambda rows: failures.unresolved_failures(rows.selectExpr("*", "'x' as reason"), rows),
    "reconcile": lambda rows: failures.failure_log_reconcile(rows.selectExpr("*", "2 as type"), rows, rows),
}


@pytest.mark.parametrize("name", BY_BLOCK)
def test_tasks_that_group_blocks_follow_the_number_of_rows(spark, monkeypatch, name):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 10)
    rows = spark.createDataFrame([("c", k, k) for k in range(400)], LEDGER)
    assert re.search(r"hashpartitioning\(chain#\d+, block_number#\d+L, 40\)", _plan(BY_BLOCK[name](rows)))


def test_a_large_folder_is_written_by_several_tasks(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 100)
    rows = spark.createDataFrame([("c", k, k) for k in range(400)], LEDGER)
    target = str(tmp_path / "target")
    upsert_partitions(rows, target, str(tmp_path / "staged"), 0, ["chain"], lambda merged: merged)
    assert len(list((tmp_path / "target" / "chain=c").glob("*.parquet"))) > 1
    assert spark.read.parquet(target).distinct().count() == 400


def test_gaps_are_found_with_one_shuffle_of_the_ledger(spark, tiny):
    assert "scan_state" not in _plan(ledger.gap_ranges(spark, tiny))  # only the stored ends of runs are looked up
    plan = _plan(gaps._present_keys(Tables(spark, tiny).scan_state))
    assert plan.count("FileScan") == plan.count("Exchange") == 1


def test_a_backward_lookup_joins_rows_by_their_own_key(spark):
    rows = [("a", 5, "x"), ("a", 5, "y"), ("a", 1, "z"), ("a", None, "z"), (None, 5, "z"), ("b", 1 << 20, "z")]
    probes = spark.createDataFrame(rows, "g string, k long, v string")
    targets = spark.createDataFrame([("a", 1, 7), ("a", None, 8), (None, 1, 9), ("b", -3, None)], "g string, k long, c int")
    found = previous_smaller(probes, targets, ["g"], "k", ["c"])
    answers = [(1, 7), (1, 7), (None, None), (None, None), (None, None), (-3, None)]
    assert {(r.g, r.k, r.v, r.prev_k, r.prev_c) for r in found.collect()} == {(*row, *answer) for row, answer in zip(rows, answers)}
    assert not re.search(r"hashpartitioning\([^)]*_neg_key", _plan(found))  # rows grouped by their key stay where they are
