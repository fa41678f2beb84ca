"""Findings storage: the latest findings per (check, chain) and the append-only history.

*Latest* is a Parquet table partitioned by ``check_name`` and ``chain`` and written with dynamic
partition overwrite.  Overwrite leaves a partition alone when the new data has no row for it,
so a clean run would never clear an old finding; every (check, chain) that ran therefore also
writes one marker row (NULL level), and readers drop the markers.

*History* is partitioned by ``check_name`` and the run's ``checked_at``; what is recorded for a
check at a time stays as it is, so a rerun neither doubles nor rewrites it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.time import utc_text
from ..session import read_or_empty
from ..streaming.sinks import exists
from .schemas import FINDINGS_SCHEMA

RUN_FORMAT = "yyyyMMdd'T'HHmmss.SSS'Z'"


def _dynamic_overwrite(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def write_latest_findings(findings: DataFrame, checks_ran: DataFrame, path: str) -> None:
    """Replace the latest findings of every (check_name, chain) in ``checks_ran``, even with none.

    ``checks_ran`` has columns check_name, chain (and, optionally, checked_at).
    """
    cols = [f.name for f in FINDINGS_SCHEMA.fields]
    run_time = findings.select(F.max("checked_at")).scalar()
    markers = checks_ran.select(
        run_time.alias("checked_at"), "check_name", "chain", F.lit(None).cast("string").alias("level"),
        F.lit(None).cast("long").alias("block_number"), F.lit(None).cast("string").alias("message"),
    )
    _dynamic_overwrite(findings.select(*cols).unionByName(markers), path, ["check_name", "chain"])


def recorded_chains(spark: SparkSession, path: str, *check_names: str) -> DataFrame:
    """(check_name, chain) of all latest findings of the named checks, cleared ones included."""
    recorded = read_or_empty(spark, path, FINDINGS_SCHEMA)
    return recorded.where(F.col("check_name").isin(*check_names)).select("check_name", "chain").distinct()


def read_latest_findings(spark: SparkSession, path: str) -> DataFrame:
    """The latest findings with the partition markers removed."""
    return spark.read.schema(FINDINGS_SCHEMA).parquet(path).where(F.col("level").isNotNull()).select(*FINDINGS_SCHEMA.fieldNames())


def append_findings_history(findings: DataFrame, path: str) -> None:
    """Add a run's findings to the history, except for checks already recorded at the same ``checked_at``."""
    cols = [f.name for f in FINDINGS_SCHEMA.fields]
    stamped = findings.select(*cols, utc_text(F.col("checked_at"), RUN_FORMAT).alias("run"))
    if exists(findings.sparkSession, path):
        schema = T.StructType([*FINDINGS_SCHEMA.fields, T.StructField("run", T.StringType())])
        recorded = findings.sparkSession.read.schema(schema).parquet(path).select("check_name", "run").distinct()
        stamped = stamped.join(recorded, ["check_name", "run"], "left_anti").select(*cols, "run")
    _dynamic_overwrite(stamped, path, ["check_name", "run"])


def read_findings_history(spark: SparkSession, path: str) -> DataFrame:
    """Every recorded finding of every run."""
    cols = [f.name for f in FINDINGS_SCHEMA.fields]
    return spark.read.parquet(path).select(*cols)
