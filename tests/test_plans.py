"""Physical plans stay on the JVM and never pair all rows: no Python UDF, no Cartesian product,
no nested-loop join, and no window over a whole chain except over per-chain summary rows."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from ledgerwatch.plans import stats

from .test_sql_equivalence import QUERIES

BATCH = {**QUERIES, "block_interval_percentiles": stats.block_interval_percentiles, "approx_distinct_blocks": stats.approx_distinct_blocks}
BATCH = {name: fn for name, fn in BATCH.items() if not name.startswith("stream_")}

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")

# Windows keyed by the chain alone that run over one row per (chain, day) or per (chain, contract),
# never over ledger rows: the daily status replay and the per-chain top-k contracts.  Windows of
# the ordered-lookup helpers that are keyed by the chain and ordered by the key bucket ``_b`` run
# over one summary row per bucket and are allowed everywhere.
CHAIN_WINDOW_ALLOWED = {"gap_status_backtest", "nft_contract_backlog_topk"}


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize("name", sorted(BATCH))
def test_plan_has_no_slow_path(spark, tiny, name):
    plan = _plan(BATCH[name](spark, tiny))
    found = [op for op in FORBIDDEN if op in plan]
    assert not found, f"{name}: {found}"
    if name not in CHAIN_WINDOW_ALLOWED:
        orders = re.findall(r"Window \[[^\n]*\], \[chain#\d+\], \[([^\]]*)\]", plan)
        assert all(order.startswith("_b#") for order in orders), f"{name}: window over the chain alone"
