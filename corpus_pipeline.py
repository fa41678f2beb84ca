"""From raw documents to packed training sequences: five stages, each written before the next begins.

A stage takes (spark, docs, data_dir), works on all documents that the stage before it kept, and returns
the same columns; the last one returns where each piece of each document stands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerwatch.llm.benchmarks import without_benchmarks
from ledgerwatch.llm.lines import without_repeated_lines
from ledgerwatch.llm.packing import pack_texts
from ledgerwatch.llm.quality import keep_good
from ledgerwatch.llm.queries import END_ID, tokenizer_path
from ledgerwatch.llm.simhash import one_of_each_group
from ledgerwatch.llm.storage import stored


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that a quality rule rejects."""
    return keep_good(docs)


def line_deduplication(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines that a document with a smaller id also holds."""
    return without_repeated_lines(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return one_of_each_group(docs, shingle_words=3, radius=3)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of benchmark items, and drop documents that consist mostly of them."""
    return without_benchmarks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def sequence_packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack what is left into sequences of 1024 ids."""
    return pack_texts(docs, tokenizer_path(), END_ID).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality rules", quality_rules),
    ("line deduplication", line_deduplication),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", benchmark_decontamination),
    ("sequence packing", sequence_packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
