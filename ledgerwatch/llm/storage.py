"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerwatch.session import fresh_location


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` to a new folder under ``spark.checkpoint.dir`` and read it back.

    What follows starts from the files, so a lost executor never repeats the work before them.
    """
    path = fresh_location(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
