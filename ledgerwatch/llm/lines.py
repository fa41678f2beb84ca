"""Line deduplication with levelled sorted runs of line hashes, in DataFrame operations only.

Documents arrive in batches.  The keys of each batch are merge-joined against the runs written so
far, and those that no run holds become a new run, bucketed and sorted by hash, together with the
smallest document id that holds them.  When a level has ``fanout`` runs they are merged into one run
of the next level, so a batch never meets more than a few runs and each key is rewritten only a few
times.  A run is never shuffled again to be joined.

A line's key is the line without ASCII white space at its ends and with A-Z in lower case; keys are
compared by a 64-bit hash.  Keys shorter than ``min_chars`` code points never count as repeated.
A null or empty text is one empty line.  Rows without an id are returned unchanged.  Rows that share
an id are one document.
"""

from __future__ import annotations

import string
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.session import fresh_location

MIN_CHARS = 10
_WHITE_SPACE = " \t\n\x0b\f\r"


def line_key(line: Column) -> Column:
    """The line as it is compared: trimmed, and ASCII letters in lower case."""
    trimmed = F.btrim(line, F.lit(_WHITE_SPACE))
    ascii_only = F.octet_length(trimmed) == F.char_length(trimmed)
    return F.when(ascii_only, F.lower(trimmed)).otherwise(F.translate(trimmed, string.ascii_uppercase, string.ascii_lowercase))


def text_lines(text: Column) -> Column:
    return F.split(F.coalesce(text.cast("string"), F.lit("")), "\n", -1)


class LineRuns:
    """Sorted runs of (hash, owner), where the owner is the smallest id of the first batch with that line."""

    def __init__(self, spark: SparkSession, buckets: int | None = None, fanout: int = 3):
        self.spark, self.fanout = spark, fanout
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.name, self.written = f"line_runs_{uuid.uuid4().hex[:12]}", 0
        self.levels: list[list[str]] = [[]]

    def _write(self, keys: DataFrame, level: int) -> None:
        table = f"{self.name}_{self.written}"
        self.written += 1
        (
            keys.repartition(self.buckets, "hash")
            .write.option("path", fresh_location(self.spark, table))
            .bucketBy(self.buckets, "hash")
            .sortBy("hash")
            .saveAsTable(table)
        )
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(table)

    def add(self, keys: DataFrame) -> None:
        """Add the keys (hash, owner) that no run holds; ``keys`` has each hash once."""
        for table in [table for level in self.levels for table in level]:
            keys = keys.join(self.spark.table(table).select("hash").hint("merge"), "hash", "left_anti")
        self._write(keys, 0)
        level = 0
        while len(self.levels[level]) >= self.fanout:
            merged, self.levels[level] = self.levels[level], []
            self._write(self._union(merged), level + 1)
            level += 1

    def _union(self, tables: list[str]) -> DataFrame:
        frames = [self.spark.table(table) for table in tables]
        whole = frames[0]
        for frame in frames[1:]:
            whole = whole.unionByName(frame)
        return whole

    def owners(self) -> DataFrame:
        """Every hash once, with its owner."""
        return self._union([table for level in self.levels for table in level])


def _positions(docs: DataFrame, id_col: str, text_col: str, min_chars: int) -> DataFrame:
    """One row (id, position, hash) for each line whose key is long enough to count."""
    lines = docs.select(F.col(id_col).alias("id"), F.posexplode(text_lines(F.col(text_col))).alias("position", "line"))
    keyed = lines.where(F.col("id").isNotNull() & (F.char_length("line") >= min_chars)).select("id", "position", line_key(F.col("line")).alias("key"))
    return keyed.where(F.char_length("key") >= min_chars).select("id", "position", F.xxhash64("key").alias("hash"))


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = MIN_CHARS, batches: int = 4) -> DataFrame:
    """(id, positions) of the lines that a document with a smaller id also holds.

    The ids must be numbers; the batches are ranges of ids in ascending order.
    """
    spark = docs.sparkSession
    share = [k / batches for k in range(1, batches)]
    bounds = docs.agg(F.percentile_approx(id_col, share, 1000).alias("bounds")).first()["bounds"] or [] if share else []
    runs, edges = LineRuns(spark), [None, *sorted(set(bounds)), None]
    for low, high in zip(edges, edges[1:]):
        batch = docs
        if low is not None:
            batch = batch.where(F.col(id_col) > low)
        if high is not None:
            batch = batch.where(F.col(id_col) <= high)
        runs.add(_positions(batch, id_col, text_col, min_chars).groupBy("hash").agg(F.min("id").alias("owner")))
    lines = _positions(docs, id_col, text_col, min_chars)
    later = lines.join(runs.owners().hint("merge"), "hash").where(F.col("id") != F.col("owner"))
    return later.groupBy("id").agg(F.collect_list("position").alias("positions"))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = MIN_CHARS, batches: int = 4) -> DataFrame:
    """The rows of ``docs`` as column ``row``, with ``kept`` (the text without repeated lines), ``n_lines`` and ``n_dropped``."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.struct("*").alias("row"))
    marked = rows.join(repeated_lines(docs, id_col, text_col, min_chars, batches), "id", "left")
    lines = text_lines(F.col("text"))
    kept = F.array_join(F.filter(lines, lambda line, k: ~F.array_contains("positions", k)), "\n")
    return marked.select(
        "row",
        F.when(F.col("positions").isNull(), F.col("text")).otherwise(kept).alias("kept"),
        F.size(lines).cast("long").alias("n_lines"),
        F.coalesce(F.size("positions"), F.lit(0)).cast("long").alias("n_dropped"),
    )


def without_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = MIN_CHARS, batches: int = 4) -> DataFrame:
    """``docs`` with the same columns, each text without the lines that an earlier document holds."""
    marked = drop_repeated_lines(docs, id_col, text_col, min_chars, batches)
    return marked.select(*(F.col("kept").alias(name) if name == text_col else F.col("row")[name].alias(name) for name in docs.columns))
