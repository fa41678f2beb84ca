"""Backfill planning and repair over small hand-built ledgers, checked against plain-Python answers."""

from __future__ import annotations

import os
import tempfile

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerwatch.functions.sequence import rows_in_ranges
from ledgerwatch.operators import gaps
from ledgerwatch.plans import jobs
from ledgerwatch.session import stored

from .conftest import normalise
from .repair_model import python_repair

LEDGER_SCHEMA = "chain string, block_number bigint, ts_ms bigint"
PLAN_SCHEMA = "chain string, backfill_from bigint, backfill_to bigint"
DAY = 86_400_000

# A small made-up ledger: chain "a" has two holes (2-4 and 8), a repeat, a NULL block and a NULL
# time; chain "b" is dense; chain "c" has only a row without a block number.
LEDGER = [
    ("a", 1, 10 * DAY), ("a", 5, 10 * DAY), ("a", 5, 10 * DAY), ("a", 6, 11 * DAY), ("a", 7, None),
    ("a", 9, 12 * DAY), ("a", None, 13 * DAY),
    ("b", 1, DAY), ("b", 2, DAY), ("b", 3, 2 * DAY),
    ("c", None, DAY),
]


def _brute_additions(ledger, upstream, plan):
    present = {(c, b) for c, b, _ in ledger if b is not None}
    offered = {}
    for c, b, ts in upstream:
        if b is not None and (c, b) not in present and any(pc == c and lo <= b < hi for pc, lo, hi in plan):
            offered.setdefault((c, b), []).append(ts)
    return [(c, b, min((t for t in times if t is not None), default=None)) for (c, b), times in offered.items()]


def test_apply_backfill_adds_only_absent_planned_blocks(spark):
    ledger = spark.createDataFrame(LEDGER, LEDGER_SCHEMA)
    # Upstream offers planned blocks twice, blocks already stored and blocks outside every range.
    upstream_rows = [("a", b, 20 * DAY + b) for b in range(0, 12)] + [("a", 3, 5 * DAY), ("b", 4, DAY), ("z", 2, DAY)]
    plan_rows = [("a", 2, 5), ("a", 8, 9), ("b", 4, 6)]
    got = gaps.apply_backfill(
        ledger, spark.createDataFrame(upstream_rows, LEDGER_SCHEMA), spark.createDataFrame(plan_rows, PLAN_SCHEMA)
    )
    want = LEDGER + _brute_additions(LEDGER, upstream_rows, plan_rows)
    assert normalise(got.collect()) == normalise(want)
    assert ("a", 3, 5 * DAY) in set(want)


@settings(max_examples=15, deadline=None)
@given(
    rows=st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 60)), max_size=40),
    ranges=st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 60), st.integers(0, 30)), max_size=6),
)
def test_range_join_matches_brute_force(spark, rows, ranges):
    plan = [(c, lo, lo + n) for c, lo, n in ranges]
    df = spark.createDataFrame([(c, b, 0) for c, b in rows], LEDGER_SCHEMA)
    got = rows_in_ranges(df, spark.createDataFrame(plan, PLAN_SCHEMA), ["chain"], "block_number", "backfill_from", "backfill_to", bucket_bits=2)
    want = [(c, b, 0, lo, hi) for c, b in rows for pc, lo, hi in plan if pc == c and lo <= b < hi]
    assert normalise(got.select("chain", "block_number", "ts_ms", "backfill_from", "backfill_to").collect()) == normalise(want)


def _full_upstream(spark, ledger_rows, newest):
    """Every block up to each chain's tip, stamped with the chain's newest time."""
    tips = {}
    for c, b, _ in ledger_rows:
        if b is not None:
            tips[c] = max(tips.get(c, b), b)
    rows = [(c, b, newest[c]) for c, tip in tips.items() for b in range(0, tip + 1)]
    return spark.createDataFrame(rows, LEDGER_SCHEMA)


def test_repair_until_clean_matches_python_model(spark):
    # Made-up ledger: several holes in the recent window, so repair needs more than one round.
    rows = [("a", b, DAY + b) for b in range(0, 40) if b not in (3, 4, 11, 20, 21, 22)] + [("a", 41, None)]
    rows += [("b", b, DAY) for b in range(0, 10)] + [("b", 30, DAY)]
    listed = ["a", "b", "c"]
    newest = {"a": DAY + 39, "b": DAY}
    upstream = _full_upstream(spark, rows, newest)
    chains = spark.createDataFrame([(c,) for c in listed], "chain string")
    got = jobs.repair_until_clean(
        spark,
        chains,
        spark.createDataFrame(rows, LEDGER_SCHEMA),
        lambda plan: upstream,
        run_path=tempfile.mkdtemp(prefix="run-") + "/repair",
        tolerance=5,
    )
    want = python_repair(rows, listed, tolerance=5)
    assert {r.chain: (r.rounds, r.gap_block, r.tip, r.level) for r in got.collect()} == want
    assert want["a"][0] >= 2


def test_repair_reads_the_ledger_no_more_often_for_more_rounds(spark):
    read = spark.sparkContext.accumulator(0)

    def passes(holes: int) -> tuple[float, int]:
        rows = [("a", b, DAY) for b in range(200) if b % 10 or not 0 < b <= 10 * holes]

        def count(row):
            read.add(1)
            return row

        ledger = spark.createDataFrame(spark.sparkContext.parallelize(rows, 2).map(count), LEDGER_SCHEMA)
        before = read.value
        upstream = _full_upstream(spark, rows, {"a": DAY})
        got = jobs.repair_until_clean(spark, spark.createDataFrame([("a",)], "chain string"), ledger, lambda plan: upstream, tolerance=5).first()
        return (read.value - before) / len(rows), got.rounds

    (few, two), (many, six) = passes(2), passes(6)
    assert (two, six) == (2, 6)
    assert many == few


@settings(max_examples=2, deadline=None)
@given(
    held=st.sets(st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 30)), min_size=4),
    offered=st.dictionaries(st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 30)), st.sampled_from([None, 1, 8, 12]), min_size=10),
)
def test_open_gaps_follow_partial_repairs(spark, held, offered):
    """Upstreams that hold some of the blocks, with times that move the window: the same plans as from the whole ledger."""
    rows = [(c, b, 5 + b % 5) for c, b in held]
    chains = spark.createDataFrame([("a",), ("b",)], "chain string")
    upstream = spark.createDataFrame([(c, b, ts) for (c, b), ts in offered.items()], LEDGER_SCHEMA)
    found = gaps.open_gaps(spark.createDataFrame(rows, LEDGER_SCHEMA), 6)
    for _ in range(3):
        left = stored(found, "left")
        plan = stored(gaps.plan_open_gaps(left, 6, 2), "plan")
        whole = gaps.backfill_plan(chains, spark.createDataFrame(rows, LEDGER_SCHEMA), 6, 2)
        gained = [row.chain for row in left.select("chain").distinct().collect()]
        assert normalise(plan.collect()) == normalise(row for row in whole.collect() if row.chain in gained)
        added = stored(gaps.planned_rows(upstream, plan), "added")
        rows += [tuple(row) for row in added.collect()]
        found = gaps.remaining_gaps(left, plan, added)


def test_run_backfill_writes_a_new_copy_and_restarts_cleanly(spark):
    rows = [("a", b, DAY) for b in range(0, 30) if b not in (5, 6)]
    ledger = spark.createDataFrame(rows, LEDGER_SCHEMA)
    chains = spark.createDataFrame([("a",)], "chain string")
    upstream = _full_upstream(spark, rows, {"a": 2 * DAY})
    out = tempfile.mkdtemp(prefix="run-") + "/backfill"
    first = jobs.run_backfill(spark, chains, ledger, upstream, out, tolerance=3).collect()
    assert [(r.chain, r.backfill_from, r.backfill_to, r.added_blocks) for r in first] == [("a", 5, 7, 2)]
    again = jobs.run_backfill(spark, chains, ledger, upstream, out, tolerance=3).collect()
    assert [(r.added_blocks) for r in again] == [2]
    written = spark.read.parquet(out + "/ledger")
    assert written.count() == len(rows) + 2
    assert written.groupBy("chain", "block_number").count().where(F.col("count") > 1).isEmpty()
    assert ledger.count() == len(rows)


def test_run_backfill_rewrites_a_plan_left_unfinished(spark):
    rows = [("a", b, DAY) for b in range(0, 30) if b not in (5, 6)]
    ledger = spark.createDataFrame(rows, LEDGER_SCHEMA)
    chains = spark.createDataFrame([("a",)], "chain string")
    upstream = _full_upstream(spark, rows, {"a": 2 * DAY})
    out = tempfile.mkdtemp(prefix="run-") + "/backfill"
    # A plan folder without its success marker, as a stopped write leaves it (made-up range).
    spark.createDataFrame([("a", 20, 25)], PLAN_SCHEMA).write.parquet(out + "/plan")
    os.remove(out + "/plan/_SUCCESS")
    report = jobs.run_backfill(spark, chains, ledger, upstream, out, tolerance=3).collect()
    assert [(r.backfill_from, r.backfill_to, r.added_blocks) for r in report] == [(5, 7, 2)]
