"""Training-data jobs over a data folder: one function of (spark, data_dir) for each operator.

The operators give texts, spans, files and groups; these jobs reduce them to figures and digests that
can be compared between runs.  ``data_dir`` holds ``documents``, ``pages`` and ``benchmark`` as Parquet.
The tokenizer file is looked for in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.llm import benchmarks, filter_audit, lengths, lines, packing, passages, quality, simhash, token_files, url_filter
from ledgerwatch.llm import main_text as pages_text
from ledgerwatch.llm import personal_data as private
from ledgerwatch.session import fresh_location

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2
CONTEXT_LIMITS = tuple(2**k for k in range(9, 21))
ALLOWED_SITES = ("org/", "com/fr/")
BLOCKED_SITES = ("example.org/es/", "example.org/en/1", "com/de/")


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _span_list(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data per document: counts by kind, all spans, and a digest of the four base kinds."""
    found = private.personal_data(_table(spark, data_dir, "documents"))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [F.size(F.array_remove(F.transform(kinds, lambda k: k == F.lit(kind)), False)).cast("long").alias(f"n_{kind}") for kind in private.BASE_KINDS]
    base = F.filter("spans", lambda s: s["kind"].isin(*private.BASE_KINDS))
    return found.select(F.col("id").alias("doc_id"), *counts, F.sha2(_span_list(base), 256).alias("base_sha256"), _span_list(F.col("spans")).alias("spans"))


def token_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact histogram of encoded lengths, with what each length and each usual limit would mean as a context limit."""
    return lengths.length_histogram(lengths.encoded_lengths(_table(spark, data_dir, "documents"), tokenizer_path(), END_ID), CONTEXT_LIMITS)


def _placed(docs: DataFrame) -> DataFrame:
    placed = packing.pack_texts(docs, tokenizer_path(), END_ID)
    return placed.select(F.col("id").alias("doc_id"), "piece", "start", "length", F.col("checksum").alias("ids_crc32"), "sequence_id", "offset")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document stands among training sequences of 1024 ids."""
    return _placed(_table(spark, data_dir, "documents"))


def token_file_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, read the files back, and check-sum what they hold."""
    path = fresh_location(spark, "token-files")
    token_files.write_token_files(_table(spark, data_dir, "documents"), path, tokenizer_path(), END_ID)
    read = token_files.read_token_files(spark, path)
    return read.select(F.col("id").alias("doc_id"), "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(_table(spark, data_dir, "documents"))
    return groups.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), F.col("group").alias("component_id"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document an earlier document already holds, and a digest of the rest."""
    cleaned = passages.without_repeated_passages(_table(spark, data_dir, "documents"))
    return cleaned.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines of each document an earlier document already holds, and a digest of the rest."""
    marked = lines.drop_repeated_lines(_table(spark, data_dir, "documents"))
    return marked.select("row.doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("kept", F.lit("")), 256).alias("kept_sha256"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document stand in passages of benchmark items, and in which items."""
    found = benchmarks.benchmark_matches(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select(
        F.col("id").alias("doc_id"),
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Figures of every document, whether it fails the base rules, and whether all rules keep it."""
    judged = quality.judge(_table(spark, data_dir, "documents"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return judged.select("doc_id", *quality.MEASURES, failed.alias("base_failed"), "kept")


def article_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    found = pages_text.main_text(_table(spark, data_dir, "pages"))
    return found.select(F.col("id").alias("page_id"), "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each web page may be fetched, by its address."""
    return url_filter.judge_urls(_table(spark, data_dir, "pages"), ALLOWED_SITES, BLOCKED_SITES).withColumnRenamed("id", "page_id")


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each of five document filters removes at each place of each order, by language."""
    return filter_audit.filter_interactions(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))
