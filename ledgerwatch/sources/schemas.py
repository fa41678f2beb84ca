"""Declared schemas of the input tables.

Every reader checks a source against these before any work starts, so a renamed or retyped
column fails the run instead of silently producing NULLs.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, B = T.StringType(), T.LongType(), T.IntegerType(), T.BooleanType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    # Ledger side, keyed by (chain, block_number).
    "chains": _struct(("chain", S), ("family", S), ("network", S), ("block_time_ms", I), ("added_ms", L)),
    "scan_state": _struct(("chain", S), ("block_number", L), ("ts_ms", L)),
    "scan_log": _struct(("chain", S), ("block_number", L), ("type", I), ("ts_ms", L), ("message", S)),
    "scan_failures": _struct(("chain", S), ("block_number", L), ("ts_ms", L), ("reason", S)),
    "nft_tokens": _struct(
        ("chain", S), ("contract", S), ("token_id", S), ("block_number", L), ("state", I),
        ("metadata_uri", S), ("updated_ms", L),
    ),
    "findings_history": _struct(
        ("checked_ms", L), ("check_name", S), ("chain", S), ("level", S), ("block_number", L), ("message", S)
    ),
    # Scheduler side.
    "jobs": _struct(
        ("job", S), ("kind", S), ("status", S), ("priority", I), ("datacenters", T.ArrayType(S)),
        ("submitted_ms", L),
    ),
    "allocs": _struct(
        ("alloc_id", S), ("job", S), ("task_group", S), ("task", S), ("node_id", S), ("status", S),
        ("created_ms", L), ("modified_ms", L),
    ),
    "alloc_history": _struct(
        ("alloc_id", S), ("job", S), ("task_group", S), ("task", S), ("node_id", S), ("status", S),
        ("created_ms", L), ("modified_ms", L),
    ),
    "nodes": _struct(
        ("node_id", S), ("host", S), ("datacenter", S), ("node_class", S), ("status", S),
        ("eligible", B), ("address", S),
    ),
    "task_logs": _struct(
        ("alloc_id", S), ("task", S), ("stream", S), ("line_no", L), ("ts_ms", L), ("line", S),
    ),
    # Archive side.
    "snapshot_pages": _struct(("page_id", L), ("repository", S), ("fetched_ms", L), ("doc", S)),
    "log_records": _struct(
        ("index_name", S), ("snapshot", S), ("doc_id", S), ("ts_ms", L), ("level", S), ("service", S),
        ("message", S),
    ),
    "fs_snapshots": _struct(
        ("host", S), ("snapshot", S), ("used_bytes", L), ("referenced_bytes", L), ("created_ms", L),
    ),
}

# Schema of the findings table every check writes (latest and history).
FINDINGS_SCHEMA = _struct(
    ("checked_at", T.TimestampType()), ("check_name", S), ("chain", S), ("level", S),
    ("block_number", L), ("message", S),
)

# Schema of the index manifest, a headerless CSV a person may edit between list and restore.
MANIFEST_SCHEMA = _struct(("index_name", S), ("snapshot", S))

# Schema of a filesystem snapshot cleanup plan, a headerless unquoted CSV.
CLEANUP_PLAN_SCHEMA = _struct(("host", S), ("snapshot", S))
