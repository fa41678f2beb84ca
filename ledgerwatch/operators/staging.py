"""Staging the ledger: keep rows that carry both a block number and a time, quarantine the rest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.tables import SchemaMismatch, check_schema

LEDGER_COLUMNS = ["chain", "block_number", "ts_ms"]


def stage_ledger(scan_state: DataFrame) -> DataFrame:
    """Ledger rows with a block number and a time, unchanged and with repeats kept."""
    return scan_state.where(F.col("block_number").isNotNull() & F.col("ts_ms").isNotNull()).select(*LEDGER_COLUMNS)


def quarantined_ledger_rows(scan_state: DataFrame) -> DataFrame:
    """Ledger rows lacking a block number or a time, with the reason."""
    reason = (
        F.when(F.col("block_number").isNull() & F.col("ts_ms").isNull(), F.lit("missing block_number and ts_ms"))
        .when(F.col("block_number").isNull(), F.lit("missing block_number"))
        .otherwise(F.lit("missing ts_ms"))
    )
    return scan_state.where(F.col("block_number").isNull() | F.col("ts_ms").isNull()).select(
        *LEDGER_COLUMNS, reason.alias("reason")
    )


def ledger_copy_diff(original: DataFrame, copy: DataFrame) -> DataFrame:
    """Rows that two tables do not hold equally often; NULL equals NULL.  No rows if the tables are equal.

    Fails unless both have the same columns and types, in any order.  The rows are counted before they are
    shuffled.  Output: the tables' columns, original_rows, copy_rows.
    """
    check_schema(copy.schema, original.schema, "the copy")
    if (kinds := dict(copy.dtypes)) != dict(original.dtypes):
        raise SchemaMismatch(f"the copy has {kinds}, expected {dict(original.dtypes)}")
    held = original.withColumn("_side", F.lit(1)).unionByName(copy.withColumn("_side", F.lit(2)))
    counts = {"original_rows": F.count_if(F.col("_side") == 1), "copy_rows": F.count_if(F.col("_side") == 2)}
    return held.groupBy(*original.columns).agg(*(n.alias(name) for name, n in counts.items())).where("original_rows != copy_rows")
