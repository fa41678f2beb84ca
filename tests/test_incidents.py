"""Log events, failure loops and gap incidents over small tables with answers written by hand."""

from __future__ import annotations

import random

import pytest

from ledgerwatch.functions.sequence import overlapping_intervals, running_max
from ledgerwatch.operators import incidents, logs, placement, staging
from ledgerwatch.sources.schemas import SCHEMAS
from ledgerwatch.sources.tables import SchemaMismatch

DAY = 86_400_000


def test_lines_become_events(spark):
    far = 1 << 17  # another range of line numbers
    lines = [
        (3, 30, "  at the start"),
        (4, None, "\tof a rotated log"),
        (7, 70, "\x1b[31mERROR\x1b[0m  failed "),
        (8, 80, "   "),
        (9, 90, "\x1b[2m  at frame é \x1b[0m"),
        (far, 99, " at frame 🙂"),
        (far + 1, None, "next"),
        (far + 2, 101, "\x1b[0m"),
        (far + 3, 102, " not white space here"),
    ]
    rows = [("a", "web", "stderr", *line) for line in lines] + [("a", "web", "stdout", 1, 5, " alone"), ("b", "web", "stderr", 1, 5, "")]
    found = logs.task_log_events(spark.createDataFrame(rows, SCHEMAS["task_logs"]))
    assert {tuple(row) for row in found.collect()} == {
        ("a", "web", "stderr", 3, 4, 2, 30, "  at the start\n\tof a rotated log"),
        ("a", "web", "stderr", 7, far, 3, 70, "ERROR  failed \n  at frame é \n at frame 🙂"),
        ("a", "web", "stderr", far + 1, far + 1, 1, None, "next"),
        ("a", "web", "stderr", far + 3, far + 3, 1, 102, " not white space here"),
        ("a", "web", "stdout", 1, 1, 1, 5, " alone"),
    }


def test_running_max_crosses_ranges_of_keys(spark):
    rng = random.Random(4)
    rows = [(g, k, rng.choice([None, rng.randint(0, 99)])) for g in "ab" for k in rng.sample(range(200), 80)]
    found = running_max(spark.createDataFrame(rows, "g string, k long, v long"), ["g"], "k", "v", "top", bucket_bits=3)
    for g, k, _, top in found.collect():
        assert top == max((v for h, j, v in rows if h == g and j <= k and v is not None), default=None)


def test_failure_loops_slide_over_midnight(spark):
    def alloc(k, job, node, status, ended):
        return (f"{job}-{k}", job, "g", "t", node, status, ended - 10, ended)

    now = [alloc(0, "api", "n1", "running", 5 * DAY), alloc(9, "api", "n1", "failed", 2 * DAY)]
    past = [
        # One day apart is within a day; three failures lie around midnight, two at the same time.
        *(alloc(k, "api", "n1", "failed", at) for k, at in enumerate([DAY // 2, 3 * DAY // 2, 3 * DAY // 2 + 1, 9 * DAY], 1)),
        *(alloc(k, "scan", "n1", status, 3 * DAY - 5 + at) for k, (status, at) in enumerate([("lost", 0), ("failed", 9), ("failed", 9), ("complete", 9)])),
        alloc(0, "api", "n1", "failed", 9 * DAY),  # still in the other table, where it runs
        alloc(9, "api", "n1", "failed", 9 * DAY + 1),  # the other table knows better when it failed
        *(alloc(k, "slow", "n2", "failed", k * (DAY + 1)) for k in range(1, 9)),
        alloc(1, "odd", None, "failed", DAY), alloc(2, "odd", None, "failed", DAY),
        *(alloc(k, "tie", "n3", "failed", at) for k, at in enumerate([-5, 7, 4 * DAY, 4 * DAY])),
    ]
    frames = [spark.createDataFrame(rows, SCHEMAS["allocs"]) for rows in (now, past)]
    nodes = spark.createDataFrame([("n1", "host-1", "d", "c", "ready", True, "x")], SCHEMAS["nodes"])
    assert {tuple(row) for row in placement.alloc_failure_loops(*frames, nodes).collect()} == {
        ("api", "n1", "host-1", 3, 3 * DAY // 2, 2 * DAY, 2),
        ("scan", "n1", "host-1", 3, 3 * DAY - 5, 3 * DAY + 4, 2),
        ("tie", "n3", None, 2, -5, 7, 1),
    }


@pytest.mark.parametrize("width", [1, 7, 100])
def test_intervals_meet_once(spark, width):
    rng = random.Random(width)
    rows = [[(g, k, a := rng.randint(-50, 50), a + rng.randint(-1, 40)) for k, g in enumerate(rng.choices("ab", k=60))] for _ in range(2)]
    left, right = (spark.createDataFrame(part, f"g string, {name} long, {name}1 long, {name}2 long") for part, name in zip(rows, "xy"))
    found = sorted((row.x, row.y) for row in overlapping_intervals(left, right, ["g"], ("x1", "x2"), ("y1", "y2"), width).collect())
    assert found == sorted((k, j) for g, k, a, b in rows[0] for h, j, c, d in rows[1] if g == h and a <= b and c <= d and max(a, c) <= min(b, d))


def test_gaps_are_explained(spark):
    far = 1 << 40
    ledger = [("ion", 1, 100), ("ion", 1, 90), ("ion", 4, 5 * DAY), ("ion", far, None), ("Ion", 1, 5), ("Ion", 3, 3), ("ion", None, 7)]
    log = [("ion", 2, 5, 1, "x"), ("ion", 2, 14, 2, "x"), ("ion", 3, 1, 1, None), ("Ion", 2, 3, 1, None), ("ion", far - 1, 25, 1, "x"), ("ion", far, 2, 1, "x")]
    failures = [("ion", 2, 1, "r"), ("ion", 3, 1, "r"), ("ion", 4, 1, "r"), ("ion", None, 1, "r")]
    tokens = [("ion", "0x1", "7", block, 0, None, 1) for block in (2, 2, 3, 5, None)] + [("ion", "0x1", "8", 3, 0, None, 1)]

    def alloc(k, job, status, created, modified):
        return (str(k), job, "g", "t", None, status, created, modified)

    allocs = [
        alloc(1, "continuous-ion", "running", DAY, DAY),
        alloc(2, "continuous-ion", "complete", 0, 89),
        alloc(3, "continuous-ion", "complete", 0, 90),
        alloc(4, "continuous-ion", "failed", 5 * DAY, 9 * DAY),
        alloc(5, "continuous-ion", "running", 5 * DAY + 1, 9 * DAY),
        alloc(6, "continuous-ion", "pending", DAY, DAY),
        alloc(7, "continuous-Ion", "lost", 4, 4),
        alloc(8, "continuous-", "running", 0, 4),
    ]
    frames = [spark.createDataFrame(rows, SCHEMAS[name]) for name, rows in [("scan_state", ledger), ("scan_log", log), ("scan_failures", failures), ("nft_tokens", tokens), ("allocs", allocs)]]
    assert {tuple(row) for row in incidents.gap_incident_report(*frames).collect()} == {
        ("ion", 2, 3, 90, 5 * DAY, 2, 2, 3),
        ("ion", 5, far - 1, 5 * DAY, None, 1, 1, None),
        ("Ion", 2, 2, 5, 3, 0, 0, 1),
    }
    assert incidents.gap_incident_report(*(frame.limit(0) for frame in frames)).collect() == []


def test_services_go_down_and_up(spark):
    def alloc(k, job, status, created, modified):
        return (f"{job}-{k}", job, "g", "t", None, status, created, modified)

    span = 1 << 27  # more than one range of time
    past = [
        alloc(1, "api", "complete", 0, 10), alloc(2, "api", "failed", 5, 8), alloc(3, "api", "lost", 10, 20),
        alloc(4, "api", "complete", 25, 25), alloc(5, "api", "pending", 21, 99), alloc(6, "api", "complete", 30, span), alloc(7, "api", "complete", 40, 50),
        alloc(1, "up", "complete", 0, 10), alloc(1, "batch", "complete", 0, 10), alloc(1, "gone", "complete", 3, 4),
    ]
    now = [alloc(8, "api", "complete", span + 5, span + 6), alloc(2, "up", "running", 9, 9), alloc(1, "gone", "complete", 3, 7)]
    jobs = [(job, kind, "dead", 1, [], 1) for job, kind in [("api", "service"), ("up", "service"), ("batch", "batch"), ("gone", "service"), ("never", "service")]]
    frames = [spark.createDataFrame(rows, SCHEMAS[name]) for name, rows in (("jobs", jobs), ("allocs", now), ("alloc_history", past))]
    assert {tuple(row) for row in placement.job_downtime(*frames).collect()} == {
        ("api", 20, 30), ("api", span, span + 5), ("api", span + 6, None), ("gone", 7, None),
    }


def test_failures_come_with_the_last_error(spark):
    log = [("ion", 1, 5, 100, "x"), ("ion", 1, 5, 100, "again"), ("ion", 2, 2, 49, "x"), ("ion", 3, 14, 1 << 40, "x"), ("ion", 4, 1, 100, None), ("Ion", 1, 25, 100, "x")]
    allocs = [(k, f"continuous-{chain}", "g", "t", None, "running", 1, 1) for k, chain in (("a", "ion"), ("b", "ion"))]
    lines = [("a", "t", "stderr", 1, 50, "first"), ("a", "t", "stderr", 2, 120, "  at frame"), ("b", "t", "stderr", 7, 50, "same time"), ("b", "t", "stderr", 8, None, "untimed"),
             ("b", "t", "stdout", 1, 99, "no error"), ("a", "t", "stderr", 3, 101, "later"), ("c", "t", "stderr", 1, 100, "not ours")]
    frames = [spark.createDataFrame(rows, SCHEMAS[name]) for name, rows in (("scan_log", log), ("allocs", allocs[1:]), ("alloc_history", allocs), ("task_logs", lines))]
    none = (None,) * 5
    assert {tuple(row) for row in incidents.failure_log_context(*frames).collect()} == {
        ("ion", 1, 5, 100, 50, "b", "t", 7, "same time"), ("ion", 2, 2, 49, *none), ("ion", 3, 14, 1 << 40, 101, "a", "t", 3, "later"), ("Ion", 1, 25, 100, *none),
    }


def test_copies_are_compared_row_by_row(spark):
    schema = "chain string, block_number long, ts_ms long"
    original = spark.createDataFrame([("a", 1, 1), ("a", 1, 1), ("A", None, None), ("a ", 2, None)], schema)
    copy = spark.createDataFrame([("a", 1, 1), ("A", None, None), ("a", 2, None)], schema).select("ts_ms", "chain", "block_number")
    assert {tuple(row) for row in staging.ledger_copy_diff(original, copy).collect()} == {("a", 1, 1, 2, 1), ("a ", 2, None, 1, 0), ("a", 2, None, 0, 1)}
    assert staging.ledger_copy_diff(original, original).collect() == []
    for other in (copy.withColumn("ts_ms", copy.ts_ms.cast("int")), copy.drop("ts_ms"), copy.withColumn("more", copy.ts_ms)):
        with pytest.raises(SchemaMismatch):
            staging.ledger_copy_diff(original, other)
