"""Reading the ledger from many sources at once.

Each chain's ingester may keep its own copy of the ledger tables (one database or one folder
per chain).  These readers load the same table from every source with the declared schema,
tag rows with their chain, and union them into one DataFrame, so every check runs over all
chains in one job instead of one process per chain.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import fresh_location
from .schemas import SCHEMAS
from .tables import conform

SOURCE_TABLES = ("scan_state", "scan_log", "nft_tokens")
READERS = 16  # sources whose files are listed and checked at the same time
JOB_SOURCES = 16  # sources that one job copies
WRITERS = 4  # such jobs at the same time


def _without_chain(name: str) -> T.StructType:
    return T.StructType([f for f in SCHEMAS[name].fields if f.name != "chain"])


def _read_each(spark: SparkSession, sources: Mapping[str, str], name: str) -> list[DataFrame]:
    """Table ``name`` of each chain, with the declared columns."""
    if not sources:
        raise ValueError("no sources given")
    columns = SCHEMAS[name].fieldNames()

    def read(source: tuple[str, str]) -> DataFrame:
        chain, path = source
        rows = conform(spark.read.parquet(path), _without_chain(name), f"{name} of {chain}")
        return rows.withColumn("chain", F.lit(chain)).select(*columns)

    with ThreadPoolExecutor(READERS) as pool:
        return list(pool.map(read, sources.items()))


def _union(parts: list[DataFrame]) -> DataFrame:
    # Pairs first: with thousands of sources, a chain of unions would be analysed again at each link.
    while len(parts) > 1:
        parts = [a.union(b) for a, b in zip(parts[::2], parts[1::2])] + parts[len(parts) & ~1 :]
    return parts[0]


def read_chain_sources(spark: SparkSession, sources: Mapping[str, str], name: str = "scan_state") -> DataFrame:
    """Union table ``name`` read from one Parquet location per chain, tagging each row's chain.

    A source that cannot be read or whose schema does not match fails the whole read.
    """
    return _union(_read_each(spark, sources, name))


def load_chain_sources(spark: SparkSession, sources: Mapping[str, Mapping[str, str]]) -> dict[str, DataFrame]:
    """Copy every chain's own tables into one shared table per kind, and return those tables.

    ``sources`` maps each chain to the locations of its ``SOURCE_TABLES``, which have no chain column.
    Rows arrive unchanged, repeats and NULLs included, tagged with the chain.  Chain names are ordinary
    values, not folder names, so "007" stays text and "Ion" stays apart from "ion"; since each file
    holds rows of one chain, a filter on chain still skips the other files.  A source that is missing, unreadable
    or of another schema fails the run before anything is written.  Each run writes new tables under the
    shared work folder, so a stopped run leaves nothing behind that a later one would read.

    Every task reports figures for each source of its job to the driver.  So a job copies ``JOB_SOURCES``
    sources at most; in a single job these reports would grow with the square of the number of sources.
    """
    read = {name: _read_each(spark, {chain: tables[name] for chain, tables in sources.items()}, name) for name in SOURCE_TABLES}
    paths = {name: fresh_location(spark, f"loaded-{name}") for name in SOURCE_TABLES}
    jobs = [(parts[k : k + JOB_SOURCES], f"{paths[name]}/{k}") for name, parts in read.items() for k in range(0, len(parts), JOB_SOURCES)]
    with ThreadPoolExecutor(WRITERS) as pool:
        list(pool.map(lambda job: _union(job[0]).write.parquet(job[1]), jobs))
    return {name: spark.read.schema(SCHEMAS[name]).option("recursiveFileLookup", "true").parquet(path) for name, path in paths.items()}


def arrival_report(chains: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """What arrived from each chain's source, with zeros for empty sources.

    Output: chain, source_table, row_count, rows_without_block, first_block, last_block.
    """
    found = None
    for name, rows in tables.items():
        counted = rows.groupBy("chain").agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_if(F.col("block_number").isNull()).alias("rows_without_block"),
            F.min("block_number").alias("first_block"),
            F.max("block_number").alias("last_block"),
        ).withColumn("source_table", F.lit(name))
        found = counted if found is None else found.unionByName(counted)
    listed = chains.select("chain", F.explode(F.array(*map(F.lit, tables))).alias("source_table"))
    return listed.join(found, ["chain", "source_table"], "left").select(
        "chain", "source_table", F.coalesce("row_count", F.lit(0)).alias("row_count"),
        F.coalesce("rows_without_block", F.lit(0)).alias("rows_without_block"), "first_block", "last_block",
    )


def read_jdbc_ledger(
    spark: SparkSession,
    chain: str,
    url: str,
    table: str = "scanner_state",
    properties: Mapping[str, str] | None = None,
    partitions: int = 64,
) -> DataFrame:
    """Read one chain's ledger from a database table ``(block_number, timestamp)`` in parallel.

    The database is first asked for its lowest and highest block; the read is then split into
    ``partitions`` ranges between them, so each executor pulls a slice.  Rows without a block come with the
    first range.  The result has the ledger's declared columns with ``chain`` set to ``chain``.
    """
    properties = dict(properties or {})
    ends = f"(SELECT min(block_number) AS lowest, max(block_number) AS highest FROM {table}) ends"
    lowest, highest = spark.read.jdbc(url, ends, properties=properties).first()
    raw = spark.read.jdbc(
        url, table, column="block_number", lowerBound=int(lowest or 0), upperBound=int(highest or 0) + 1,
        numPartitions=partitions, properties=properties,
    )
    renamed = raw.withColumnRenamed("timestamp", "ts_ms") if "timestamp" in raw.columns else raw
    staged = conform(renamed, _without_chain("scan_state"), f"scan_state of {chain}")
    return staged.withColumn("chain", F.lit(chain)).select("chain", "block_number", "ts_ms")
