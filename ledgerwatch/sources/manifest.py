"""Headerless CSV manifests a person can review and edit between listing and acting.

The index manifest quotes every field and doubles quotes inside values; the cleanup plan is
plain ``host,snapshot`` lines.  Both are written as a folder of part files (one per task) in
the order of the DataFrame and read back with a declared schema, failing on malformed lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_CSV = {
    "header": "false",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_manifest(df: DataFrame, path: str, quote_all: bool = True) -> None:
    """Write ``df`` as a headerless CSV at ``path``, replacing a previous manifest there."""
    (
        df.write.mode("overwrite")
        .options(**_CSV)
        .option("quoteAll", "true" if quote_all else "false")
        .csv(path)
    )


def read_edited_manifest(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headerless CSV that a person has edited: each line stands alone.

    Quotes around a field are optional, blank lines are skipped, missing fields are NULL and further
    fields are ignored.
    """
    return spark.read.schema(schema).options(**_CSV).option("mode", "PERMISSIVE").csv(path)


def read_manifest(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headerless CSV manifest with ``schema``; a malformed line fails the read."""
    return spark.read.schema(schema).options(**_CSV).option("mode", "FAILFAST").option("multiLine", "true").csv(path)
