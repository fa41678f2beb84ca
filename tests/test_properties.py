"""Properties of the gap operators: agreement with plain-Python models on random and skewed
ledgers, and results that do not depend on how the input is partitioned or ordered."""

from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerwatch.operators import gaps

from .conftest import normalise

SCHEMA = "chain string, block_number bigint, ts_ms bigint"


def _python_gaps_check(rows, listed, lookback, tolerance):
    out = []
    for c in listed:
        mine = [(b, t) for cc, b, t in rows if cc == c and b is not None]
        if not mine:
            out.append((c, None, None, "NO_DATA"))
            continue
        present = {b for b, _ in mine}
        tip = max(present)
        timed = [t for _, t in mine if t is not None]
        newest = max(timed) if timed else None
        starts = [b + 1 for b, t in mine if newest is not None and t is not None and t > newest - lookback and b + 1 not in present]
        gap = min(starts) if starts else None
        level = "ERROR" if gap is not None and tip - gap > tolerance else "INFO"
        out.append((c, gap, tip, level))
    return out


@settings(max_examples=20, deadline=None)
@given(
    rows=st.lists(
        st.tuples(
            st.sampled_from(["a", "b"]),
            st.one_of(st.none(), st.integers(0, 40)),
            st.one_of(st.none(), st.integers(0, 100)),
        ),
        max_size=60,
    )
)
def test_gaps_check_matches_python_model(spark, rows):
    listed = ["a", "b", "c"]
    chains = spark.createDataFrame([(c,) for c in listed], "chain string")
    got = gaps.gaps_check(chains, spark.createDataFrame(rows, SCHEMA), lookback_ms=30, tolerance=5)
    assert normalise(got.collect()) == normalise(_python_gaps_check(rows, listed, 30, 5))


def _skewed_ledger(seed: int = 7):
    """A made-up ledger where one chain holds nearly all rows and spans several 2^16-block buckets."""
    rng = random.Random(seed)
    rows = []
    block = 0
    while block < 300_000:
        run = rng.randint(1, 5000)
        rows += [("hot", b, 1000 + b) for b in range(block, block + run)]
        block += run + rng.choice([1, 2, 70_000, 3])
    rows += [("cold", b, 5) for b in (1, 2, 5, 9)]
    rows += [("hot", 10, 1010), ("hot", None, 99)]
    rng.shuffle(rows)
    return rows


def _python_gap_ranges(rows):
    out = []
    for c in {c for c, _, _ in rows}:
        present = sorted({b for cc, b, _ in rows if cc == c and b is not None})
        out += [(c, p + 1, q - 1, q - p - 1) for p, q in zip(present, present[1:]) if q - p > 1]
    return out


def test_gap_ranges_on_a_hot_chain_across_buckets(spark):
    rows = _skewed_ledger()
    got = gaps.gap_ranges(spark.createDataFrame(rows, SCHEMA))
    want = _python_gap_ranges(rows)
    assert any(hi - lo > 65_536 for _, lo, hi, _ in want)
    assert normalise(got.collect()) == normalise(want)


def test_gap_ranges_with_repeats_and_missing_values(spark):
    rows = [("a", b, None) for b in (-3, -3, -1, 4, 4, 4, 5)] + [("a", None, 1), (None, 1, 1), (None, 9, 1), ("one", 7, 7), ("one", 7, 8), ("none", None, 1)]
    got = gaps.gap_ranges(spark.createDataFrame(rows, SCHEMA))
    assert normalise(got.collect()) == normalise([("a", -2, -2, 1), ("a", 0, 3, 4)])
    assert gaps.gap_ranges(spark.createDataFrame([], SCHEMA)).collect() == []


def test_results_do_not_depend_on_partitioning(spark):
    rows = _skewed_ledger(11)
    base = spark.createDataFrame(rows, SCHEMA)
    reshuffled = base.repartition(37).sortWithinPartitions("ts_ms")
    chains = spark.createDataFrame([("hot",), ("cold",), ("none",)], "chain string")
    for run in (
        lambda df: gaps.gaps_check(chains, df, lookback_ms=200_000, tolerance=1000),
        lambda df: gaps.gap_ranges(df),
        lambda df: gaps.backfill_plan_all(df, lookback_ms=200_000),
    ):
        assert normalise(run(base).collect()) == normalise(run(reshuffled).collect())
