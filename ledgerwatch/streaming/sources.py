"""Input tables read as file streams with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources.schemas import SCHEMAS
from ..sources.tables import check_schema, table_path


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream table ``name`` of ``data_dir`` (a folder of Parquet files, or a single file).

    The schema is taken from the files already present and checked against the declared one,
    then every later file is read with it.  New files dropped into the table folder are picked
    up by the next micro-batch; ``max_files_per_trigger`` bounds the size of one micro-batch.
    """
    declared = SCHEMAS[name]
    path = table_path(data_dir, name)
    found = spark.read.parquet(path).schema
    check_schema(found, declared, name)
    reader = spark.readStream.schema(found)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path.endswith(".parquet") and _is_single_file(spark, path):
        # A table stored as one file: stream its folder, restricted to that file name.
        folder, file_name = path.rsplit("/", 1)
        stream = reader.option("pathGlobFilter", file_name).parquet(folder)
    else:
        stream = reader.parquet(path)
    return stream.select([stream[f.name].cast(f.dataType).alias(f.name) for f in declared.fields])


def _is_single_file(spark: SparkSession, path: str) -> bool:
    files = spark.read.parquet(path).inputFiles()
    return len(files) == 1 and files[0].rstrip("/").endswith(path.rstrip("/").rsplit("/", 1)[-1])
