"""Approximate queries against exact brute-force answers computed with DuckDB."""

from __future__ import annotations

import math

from ledgerwatch.plans import stats

from .conftest import duckdb_rows

INTERVALS = """
WITH firsts AS (
  SELECT chain, block_number, min(ts_ms) AS first_ts FROM scan_state
  WHERE block_number IS NOT NULL AND ts_ms IS NOT NULL GROUP BY 1, 2
)
SELECT chain, lead(first_ts) OVER (PARTITION BY chain ORDER BY block_number) - first_ts AS interval
FROM firsts
"""

DISTINCT_PER_DAY = """
SELECT chain, DATE '1970-01-01' + CAST(floor(ts_ms / 86400000) AS INTEGER) AS day, count(DISTINCT block_number)
FROM scan_state WHERE ts_ms IS NOT NULL AND block_number IS NOT NULL GROUP BY 1, 2
"""


def _check_percentiles(spark, data_dir):
    exact: dict[str, list[int]] = {}
    for chain, interval in duckdb_rows(data_dir, INTERVALS):
        if interval is not None:
            exact.setdefault(chain, []).append(interval)
    got = {r.chain: r for r in stats.block_interval_percentiles(spark, data_dir).collect()}
    assert set(got) == set(exact)
    for chain, values in exact.items():
        values.sort()
        n = len(values)
        row = got[chain]
        assert row.intervals == n
        for q, v in ((0.5, row.p50_ms), (0.95, row.p95_ms), (0.99, row.p99_ms)):
            # Some rank of v must lie within 1% of n of the exact rank q * n.
            lo = next(i for i, x in enumerate(values) if x == v) + 1
            hi = max(i for i, x in enumerate(values) if x == v) + 1
            target = q * n
            distance = 0 if lo <= target <= hi else min(abs(lo - target), abs(hi - target))
            assert distance <= math.ceil(0.01 * n), (chain, q, v, lo, hi, target)


def test_interval_percentiles_within_rank_tolerance(spark, sf001, odd):
    _check_percentiles(spark, sf001)
    _check_percentiles(spark, odd)


def test_approx_distinct_blocks_within_five_percent(spark, sf001, odd):
    for data_dir in (sf001, odd):
        exact = {(c, d): n for c, d, n in duckdb_rows(data_dir, DISTINCT_PER_DAY)}
        got = {(r.chain, r.day): r.approx_blocks for r in stats.approx_distinct_blocks(spark, data_dir).collect()}
        assert set(got) == set(exact)
        for key, n in exact.items():
            assert abs(got[key] - n) <= 0.05 * n, (key, got[key], n)
