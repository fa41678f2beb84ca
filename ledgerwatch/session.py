"""Session settings and shared storage locations.

Jobs that write intermediate or final tables put them under the shared folder the cluster names
in ``spark.checkpoint.dir``; a machine-local temporary folder would vanish with an executor.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

# Settings every job relies on: UTC rendering, adaptive execution (runtime broadcast choice,
# partition coalescing, skew-join splitting) and Arrow for the few pandas steps.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


# Starting points for a large cluster reading tens of terabytes: many initial shuffle partitions
# that adaptive execution coalesces towards 128 MB each, 256 MB input splits, and one broadcast
# limit, so a join side is broadcast only after its measured size is found below it.
CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.files.maxPartitionBytes": str(256 << 20),
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 << 20),
    "spark.sql.autoBroadcastJoinThreshold": str(64 << 20),
    "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 << 20),
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(512 << 20),
}


# Rows that one task groups or sorts in memory.
ROWS_PER_TASK = 1_000_000


def build_session(master: str | None = None, app_name: str = "ledgerwatch", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; raises when the session has none."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set: name a folder every executor can reach")
    return root.rstrip("/")


def fresh_location(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared work root for one run's output."""
    return f"{work_root(spark)}/ledgerwatch/{name}-{uuid.uuid4().hex}"


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` to a new folder under the shared work root and read it back.

    Spark guesses the size of an aggregate from the table beneath it, so it would shuffle a large
    table to join it with its own per-key figures.  The size of a written table is known when the
    next query is planned: a small one is broadcast, and one above the limit is not.
    """
    path = fresh_location(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def tasks_for(frame: DataFrame) -> int:
    """How many tasks the rows of ``frame``, which are counted, ask for.

    Spark sizes tasks by compressed bytes.  Ledger rows compress so well that such a task gets tens of
    millions of them, and holds them all in memory to group or sort them.
    """
    return max(1, math.ceil(frame.count() / ROWS_PER_TASK))


def spread(frame: DataFrame, *keys: str) -> DataFrame:
    """The rows of ``frame`` with equal ``keys`` together, over as many tasks as their number asks for.

    With fewer tasks than other shuffles have, a join would shuffle the rows again.
    """
    least = int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return frame.repartition(max(least, tasks_for(frame)), *keys)


def read_or_empty(spark: SparkSession, path: str, schema: str | T.StructType) -> DataFrame:
    """The Parquet table at ``path``, or no rows if nothing was written there yet; other errors are raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
