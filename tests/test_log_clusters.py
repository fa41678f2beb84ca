"""Log clusters join lines that differ in variable words and keep different messages apart."""

from __future__ import annotations

from ledgerwatch.operators.logs import log_template_clusters


def test_clusters_are_learned_from_the_lines(spark):
    # Log lines made up for the test.
    names = ["ann", "bob", "cyd", "dan", "eve", "fay"]
    lines = [f"INFO login ok n={k} user={name}" for k, name in enumerate(names)]
    lines += [f"job {k}b2c3d4e-1111-2222-3333-abcdefabcdef done" for k in range(3)]
    lines += ["disk full", "disk slow", *names, None, ""]
    logs = spark.createDataFrame([("a1", "stdout", line) for line in lines], "alloc_id string, stream string, line string")
    allocs = spark.createDataFrame([("a1", "web")], "alloc_id string, job string")
    for parts in (1, 5):
        found = {r.signature: (r.lines, r.allocations) for r in log_template_clusters(logs.repartition(parts), allocs).collect()}
        assert found == {
            "INFO login ok n=<n> <*>": (6, 1),
            "job <id> done": (3, 1),
            "disk full": (1, 1),
            "disk slow": (1, 1),
            **{name: (1, 1) for name in names},
        }
