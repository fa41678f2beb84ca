"""Text logs of past audit checks, imported as findings.

A log line reads ``TIME - CHAIN - TEXT``, and ``FORMS`` lists the texts.  All lines are kept in one table,
partitioned by the log file they came from: those of any other form have no ``check_name`` and count as
quarantined.  Audit logs are appended to, so importing a file again replaces the lines it gave before.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import read_or_empty

LINE = r"(?s)\A([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z) - (.*) - (.*)\z"
# Check, level and text of each kind of line; a name in angle brackets stands for a number, which may be empty.
FORMS = (
    ("gaps", "ERROR", "ERROR: there is a gap at block: <block_number> and blockchain local tip is at <tip>!"),
    ("gaps", "INFO", "INFO: there is no gap until now and blockchain local tip is at <tip>."),
    ("duplicates", "ERROR", "ERROR: block <block_number> is duplicated!"),
    ("failures", "ERROR", "ERROR: block <block_number> has fail record type <type>!"),
    ("progress", "INFO", "processed: <processed> remaining: <remaining>"),
)
NUMBERS = {"block_number": "bigint", "tip": "bigint", "type": "int", "processed": "bigint", "remaining": "bigint"}
FINDINGS = ["checked_at", "check_name", "chain", "level", *NUMBERS]
SCHEMA = (
    "file string, line string, checked_at timestamp, check_name string, chain string, level string, "
    + ", ".join(f"{name} {kind}" for name, kind in NUMBERS.items())
    + ", log string"
)


def _parsed(text: Column, check_name: str, level: str, form: str) -> Column:
    """The fields of ``text`` if it has this form and its numbers fit their types, else NULL."""
    pieces = re.split("<([a-z_]+)>", form)
    pattern = r"\A" + "(-?[0-9]*)".join(re.escape(literal) for literal in pieces[::2]) + r"\z"
    digits = {name: F.nullif(F.regexp_extract(text, pattern, k + 1), F.lit("")) for k, name in enumerate(pieces[1::2])}
    valid = text.rlike(pattern)
    for name, found in digits.items():
        valid &= found.isNull() | found.try_cast(NUMBERS[name]).isNotNull()
    numbers = [digits.get(name, F.lit(None)).try_cast(kind).alias(name) for name, kind in NUMBERS.items()]
    return F.when(valid, F.struct(F.lit(check_name).alias("check_name"), F.lit(level).alias("level"), *numbers))


def parse_check_lines(lines: DataFrame) -> DataFrame:
    """Add the fields of a finding to each row's ``line``; all are NULL if the line has none of the ``FORMS``."""
    time, chain, text = (F.regexp_extract("line", LINE, k) for k in (1, 2, 3))
    split = lines.withColumns({"checked_at": time.try_cast("timestamp"), "chain": chain, "_text": text})
    found = split.withColumn("_found", F.coalesce(*(_parsed(F.col("_text"), *form) for form in FORMS)))
    valid = F.col("checked_at").isNotNull() & F.col("_found").isNotNull()
    own = {name: F.col(name if name in ("checked_at", "chain") else f"_found.{name}") for name in FINDINGS}
    return found.select(*lines.columns, *(F.when(valid, value).alias(name) for name, value in own.items()))


def import_check_logs(spark: SparkSession, logs: str | list[str], path: str) -> None:
    """Import log files, folders or patterns into the table at ``path``; other files' lines stay as they are.

    A file is known by its full path.  One that is gone or has been emptied keeps the lines it gave before.
    """
    lines = spark.read.text(logs, lineSep="\n").select(F.col("_metadata.file_path").alias("file"), F.col("value").alias("line"))
    keyed = parse_check_lines(lines).withColumn("log", F.md5("file")).hint("rebalance", "log")
    keyed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("log").parquet(path)


def read_imported_findings(spark: SparkSession, path: str) -> DataFrame:
    """One row per imported log line, repeats kept.

    Output: checked_at, check_name, chain, level, block_number, tip, type, processed, remaining.
    """
    return read_or_empty(spark, path, SCHEMA).where(F.col("check_name").isNotNull()).select(*FINDINGS)


def read_quarantined_lines(spark: SparkSession, path: str) -> DataFrame:
    """Imported lines that have none of the known forms.  Output: file, line."""
    return read_or_empty(spark, path, SCHEMA).where(F.col("check_name").isNull()).select("file", "line")
