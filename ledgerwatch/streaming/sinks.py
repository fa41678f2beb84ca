"""Idempotent micro-batch sinks for Parquet tables.

Structured Streaming replays a micro-batch after a failure with the same batch id and the same
input.  The sinks here make such a replay harmless:

* :func:`write_batch` writes a micro-batch's rows to their own ``batch_id=<n>`` partition,
  replacing whatever an earlier attempt left there.
* :func:`upsert_partitions` merges a micro-batch into a partitioned table by key.  Only the
  partitions the batch touches are read and rewritten; their merged contents are first staged
  under the batch id, so a replay after a crash at any point re-applies the same staged files.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ..session import tasks_for

NAMED_FOLDERS = 2000


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists at ``path``."""
    try:
        spark.read.text(path).limit(0).collect()
        return True
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False


def committed(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet write to ``path`` finished (its success marker is present)."""
    return exists(spark, f"{path}/_SUCCESS")


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows to ``path/batch_id=<batch_id>``, replacing an earlier attempt."""
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All rows written by :func:`write_batch`, with their ``batch_id``; empty before the first batch."""
    if not exists(spark, path):
        return spark.createDataFrame([], f"{schema}, batch_id long")
    return spark.read.schema(f"{schema}, batch_id long").parquet(path)


def latest_per_key(batches: DataFrame, key: Sequence[str], values: Sequence[str]) -> DataFrame:
    """For each key, the values written by the newest batch that emitted it."""
    newest = F.max_by(F.struct(*values), "batch_id").alias("_v")
    return batches.groupBy(*key).agg(newest).select(*key, *[F.col(f"_v.{v}").alias(v) for v in values])


def touched_partitions(current: DataFrame, touched: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Rows of the partitioned table ``current`` in the partitions listed by ``touched``, which may be none.

    Up to ``NAMED_FOLDERS`` folders are named as literals, so the scan reads those folders alone.  A batch
    that touches more, such as the first one over a large ledger, is joined to the table instead.
    """
    rows = touched.limit(NAMED_FOLDERS + 1).collect()
    if len(rows) > NAMED_FOLDERS:
        return current.join(touched, list(partition_cols), "left_semi").select(*current.columns)
    folders = [F.struct(*[F.lit(row[c]).alias(c) for c in partition_cols]) for row in rows]
    return current.where(F.struct(*partition_cols).isin(folders))


def upsert_partitions(
    batch: DataFrame,
    target_path: str,
    stage_path: str,
    batch_id: int,
    partition_cols: Sequence[str],
    combine: Callable[[DataFrame], DataFrame],
) -> None:
    """Merge ``batch`` into the Parquet table at ``target_path``, partitioned by ``partition_cols``.

    ``combine`` receives the old rows of every touched partition together with the batch's rows
    (same columns) and returns the new contents of those partitions.  Untouched partitions are
    neither read nor written.  Steps: stage ``combine(...)`` at ``stage_path/batch_id=<n>``
    unless an earlier attempt already committed it, then replace the touched partitions of the
    target with the staged rows (dynamic partition overwrite).
    """
    spark = batch.sparkSession
    stage = f"{stage_path}/batch_id={batch_id}"
    if not committed(spark, stage):
        touched = batch.select(*partition_cols).distinct()
        rows = batch
        if exists(spark, target_path):
            current = spark.read.schema(batch.schema).parquet(target_path).select(*batch.columns)
            rows = touched_partitions(current, touched, partition_cols).unionByName(batch)
        combine(rows).write.mode("overwrite").parquet(stage)
    # In order of the partition columns, a folder has one file, or a few where it holds more rows than a task sorts.
    staged = spark.read.schema(batch.schema).parquet(stage)
    others = [name for name in batch.columns if name not in partition_cols]
    staged = staged.repartitionByRange(tasks_for(staged), *partition_cols, *others)
    (
        staged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(target_path)
    )
