"""Reading the input tables with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from .schemas import SCHEMAS


class SchemaMismatch(ValueError):
    """A source lacks a declared column or stores it with an incompatible type."""


# Widening casts that keep every value; anything else is a mismatch.
_WIDENING = {
    (T.IntegerType, T.LongType),
    (T.ShortType, T.IntegerType),
    (T.ShortType, T.LongType),
    (T.ByteType, T.IntegerType),
    (T.ByteType, T.LongType),
}


def check_schema(found: T.StructType, declared: T.StructType, source: str) -> None:
    """Raise :class:`SchemaMismatch` unless ``found`` has every declared column with a compatible type."""
    by_name = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in by_name:
            problems.append(f"missing column {field.name}")
            continue
        have = by_name[field.name]
        if have != field.dataType and (type(have), type(field.dataType)) not in _WIDENING:
            problems.append(f"{field.name} is {have.simpleString()}, expected {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{source}: " + "; ".join(problems))


def conform(df: DataFrame, declared: T.StructType, source: str) -> DataFrame:
    """Check ``df`` against ``declared`` and project it to exactly the declared columns and types."""
    check_schema(df.schema, declared, source)
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in declared.fields])


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under ``data_dir`` (a Parquet file or folder named ``<name>.parquet``)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table, failing on a missing source or a schema mismatch.

    Only the Parquet footer is read here; the select list keeps later column pruning intact,
    so a query that needs two columns still scans only those two.
    """
    declared = SCHEMAS[name]
    raw = spark.read.parquet(table_path(data_dir, name))
    return conform(raw, declared, name)


class Tables:
    """Lazy accessor for the input tables of one data set: ``Tables(spark, path).scan_state``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.data_dir, name)
        return self._cache[name]
