"""A search index over live and archived logs: which log indices mention a term, and in how many documents.

The stored index has one folder per log index, so a new day's logs are added without touching the others.
Its rows are sorted by term, so looking up one term reads only the pages of each file that can hold it.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import ANSI_ESCAPE
from ..session import read_or_empty, stored
from .archive import consolidate_records

# ASCII characters that are neither letters nor digits.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
SCHEMA = "term string, index_name string, documents bigint, folder string"


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def message_terms(message: Column) -> Column:
    """The different terms of a message: runs of anything but ASCII separators, with A-Z in lower case."""
    plain = F.regexp_replace(message, ANSI_ESCAPE, "")
    return F.array_remove(F.array_distinct(F.split(_lower_ascii(plain), SEPARATORS)), "")


def term_counts(log_records: DataFrame) -> DataFrame:
    """Documents of each log index that contain a term; a document held in several places counts once.

    Messages that are NULL or hold no term give no rows.  Output: term, index_name, documents.
    """
    terms = consolidate_records(log_records).select(F.explode(message_terms(F.col("message"))).alias("term"), "index_name")
    return terms.groupBy("term", "index_name").agg(F.count(F.lit(1)).alias("documents"))


def update_term_index(log_records: DataFrame, path: str, *index_names: str) -> None:
    """Add the log indices that the search index at ``path`` lacks, or index those named again.

    Each indexed log index also gets a row without a term, which marks it as done even if it holds no terms.
    """
    if index_names:
        todo = log_records.where(F.col("index_name").isin(*index_names))
    else:
        marks = read_or_empty(log_records.sparkSession, path, SCHEMA).where(F.col("term").isNull())
        todo = log_records.join(stored(marks.select("index_name"), "indexed-logs"), "index_name", "left_anti")
    done = todo.select("index_name").distinct()
    rows = term_counts(todo).unionByName(done, allowMissingColumns=True).withColumn("folder", F.md5("index_name"))
    # Adaptive execution splits a folder that holds far more terms than others into several sorted files.
    tidy = rows.hint("rebalance", "folder").sortWithinPartitions("folder", "term")
    tidy.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("folder").parquet(path)


def read_term_index(spark: SparkSession, path: str) -> DataFrame:
    """The whole search index.  Output: term, index_name, documents."""
    return read_or_empty(spark, path, SCHEMA).where(F.col("term").isNotNull()).drop("folder")


def find_term(spark: SparkSession, path: str, term: str) -> DataFrame:
    """The log indices that mention one term, in any case of its ASCII letters.  Output: index_name, documents."""
    return read_term_index(spark, path).where(F.col("term") == _lower_ascii(F.lit(term))).select("index_name", "documents")
