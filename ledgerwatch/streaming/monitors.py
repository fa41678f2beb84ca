"""The continuous monitors: streaming queries and readers of what they publish.

Every monitor is a pair: ``start_*`` builds and starts the streaming query from a streaming
DataFrame (see :mod:`ledgerwatch.streaming.sources`), and ``read_*`` returns its current result
as a batch DataFrame.  Each query keeps its source offsets and state in ``checkpoint_path``, so
stopping and starting it again resumes exactly where it stopped.

How each one stays exact when batches are replayed or arrive late:

* failure alerts append to a Parquet file sink, whose commit log makes each row land once;
* duplicate counts and NFT progress are Spark streaming aggregations: the running totals live
  in the checkpointed state store, and each batch's changed totals go to their own
  ``batch_id`` partition (the newest value per key wins on read);
* the compacted ledger, the gap monitor's block table, the hourly rates and the log tails are
  merged into tables partitioned by chain (and block range or hour), rewriting only the
  partitions a batch touches (:func:`ledgerwatch.streaming.sinks.upsert_partitions`).

No monitor uses a watermark to drop rows except the windowed failure alert, whose purpose is to
close event-time windows; all other results include late rows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.time import MS_PER_DAY, utc_hour
from ..operators import gaps
from ..operators.failures import FAILURE_TYPES
from ..operators.logs import TAIL_LINES
from ..operators.nft import PENDING_STATES, PROCESSED_STATES
from ..session import spread
from .sinks import exists, latest_per_key, read_batches, touched_partitions, upsert_partitions, write_batch

BLOCK_RANGE = 1 << 20  # blocks per partition folder of the compacted ledger tables
TAIL_BUCKETS = 64  # partition folders of the log-tail table, by hash of the allocation
WINDOW = "10 minutes"
WATERMARK = "30 minutes"
WINDOW_THRESHOLD = 1  # an alert needs more failure events than this per chain and window
DEFAULT_TRIGGER: Mapping[str, object] = {"processingTime": "1 minute"}


def _start(writer, checkpoint_path: str, trigger: Mapping[str, object] | None, name: str) -> StreamingQuery:
    return (
        writer.option("checkpointLocation", checkpoint_path)
        .trigger(**dict(trigger or DEFAULT_TRIGGER))
        .queryName(name)
        .start()
    )


def _block_range(col: str = "block_number"):
    return F.floor(F.col(col) / F.lit(BLOCK_RANGE)).cast("long")


# --- failure alerts ---------------------------------------------------------------------------


def start_failure_alerts(scan_log: DataFrame, output_path: str, checkpoint_path: str, trigger=None) -> StreamingQuery:
    """Append every failure event (types 2, 5, 14, 25) to the Parquet table at ``output_path``.

    Repeated log rows are emitted as often as they occur; a restart never emits a row twice.
    """
    alerts = scan_log.where(F.col("type").isin(*FAILURE_TYPES)).select("chain", "block_number", "type", "ts_ms")
    writer = alerts.writeStream.format("parquet").outputMode("append").option("path", output_path)
    return _start(writer, checkpoint_path, trigger, "failure_alerts")


def read_failure_alerts(spark: SparkSession, output_path: str) -> DataFrame:
    """The alerts committed so far: chain, block_number, type, ts_ms."""
    if not exists(spark, output_path):
        return spark.createDataFrame([], "chain string, block_number long, type int, ts_ms long")
    return spark.read.parquet(output_path)


# --- duplicate detector -----------------------------------------------------------------------


def start_duplicate_detector(scan_state: DataFrame, output_path: str, checkpoint_path: str, trigger=None) -> StreamingQuery:
    """Count copies per (chain, block_number) in checkpointed state; publish keys with 2+ copies.

    Each batch writes the keys whose count changed and reached 2.
    """
    counts = (
        scan_state.where(F.col("block_number").isNotNull())
        .groupBy("chain", "block_number")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )
    writer = counts.writeStream.outputMode("update").foreachBatch(lambda df, bid: write_batch(df, output_path, bid))
    return _start(writer, checkpoint_path, trigger, "duplicate_detector")


def read_duplicate_detector(spark: SparkSession, output_path: str) -> DataFrame:
    """Blocks stored more than once so far: chain, block_number, copies."""
    batches = read_batches(spark, output_path, "chain string, block_number long, copies long")
    # Counts only grow, so the newest value of a key is also its largest.
    return batches.groupBy("chain", "block_number").agg(F.max("copies").alias("copies"))


# --- NFT progress -----------------------------------------------------------------------------


def start_nft_progress(nft_tokens: DataFrame, output_path: str, checkpoint_path: str, trigger=None) -> StreamingQuery:
    """Running processed and remaining item counts per chain, kept in checkpointed state."""
    counted = F.col("block_number").isNotNull()
    totals = nft_tokens.groupBy("chain").agg(
        F.count(F.when(counted & F.col("state").isin(*PROCESSED_STATES), F.lit(1))).alias("processed"),
        F.count(F.when(counted & F.col("state").isin(*PENDING_STATES), F.lit(1))).alias("remaining"),
    )
    writer = totals.writeStream.outputMode("update").foreachBatch(lambda df, bid: write_batch(df, output_path, bid))
    return _start(writer, checkpoint_path, trigger, "nft_progress")


def read_nft_progress(spark: SparkSession, output_path: str, chains: DataFrame) -> DataFrame:
    """Progress per listed chain (0 when no item arrived yet): chain, processed, remaining."""
    batches = read_batches(spark, output_path, "chain string, processed long, remaining long")
    latest = latest_per_key(batches, ["chain"], ["processed", "remaining"])
    return chains.select("chain").distinct().join(latest, "chain", "left").select(
        "chain",
        F.coalesce("processed", F.lit(0)).alias("processed"),
        F.coalesce("remaining", F.lit(0)).alias("remaining"),
    )


# --- compacted ledger -------------------------------------------------------------------------


def _compact_min(rows: DataFrame) -> DataFrame:
    return spread(rows, "chain", "block_number").groupBy("chain", "block_range", "block_number").agg(F.min("ts_ms").alias("ts_ms"))


def _compact_max(rows: DataFrame) -> DataFrame:
    return rows.groupBy("chain", "block_range", "block_number").agg(F.max("ts_ms").alias("ts_ms"))


def _numbered(batch: DataFrame) -> DataFrame:
    """The batch's rows with a block number, repeats kept: the merge into a table combines them."""
    rows = batch.where(F.col("block_number").isNotNull())
    return rows.select("chain", _block_range().alias("block_range"), "block_number", "ts_ms")


def start_ledger_compaction(scan_state: DataFrame, target_path: str, checkpoint_path: str, trigger=None) -> StreamingQuery:
    """Upsert every batch into the compacted ledger at ``target_path`` by (chain, block_number).

    NULL block numbers are skipped; an existing key keeps the smaller non-NULL ts_ms.  The
    table is partitioned by chain and block range, and a batch rewrites only the ranges it
    touches, which for a ledger growing at its tip is one or two folders per chain.
    """
    stage_path = f"{checkpoint_path}/staged"

    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert_partitions(_numbered(batch), target_path, stage_path, batch_id, ["chain", "block_range"], _compact_min)

    writer = scan_state.select("chain", "block_number", "ts_ms").writeStream.foreachBatch(merge)
    return _start(writer, checkpoint_path, trigger, "ledger_compaction")


def read_compacted_ledger(spark: SparkSession, target_path: str) -> DataFrame:
    """The compacted ledger: chain, block_number, ts_ms."""
    if not exists(spark, target_path):
        return spark.createDataFrame([], "chain string, block_number long, ts_ms long")
    schema = "chain string, block_range long, block_number long, ts_ms long"
    return spark.read.schema(schema).parquet(target_path).select("chain", "block_number", "ts_ms")


# --- gap monitor ------------------------------------------------------------------------------


def _window_rows(rows: DataFrame, lookback_ms: int) -> DataFrame:
    """Blocks (newest time per block) inside each chain's lookback window, anchored on its newest block."""
    newest = rows.groupBy("chain").agg(F.max("ts_ms").alias("_newest"))
    recent = (
        rows.join(F.broadcast(newest), "chain")
        .where(F.col("ts_ms") > F.col("_newest") - F.lit(lookback_ms))
        .select("chain", "block_number", "ts_ms")
    )
    return recent.groupBy("chain", "block_number").agg(F.max("ts_ms").alias("ts_ms"))


def _max_tip(rows: DataFrame) -> DataFrame:
    return rows.groupBy("chain").agg(F.max("tip").alias("tip"))


def start_gap_monitor(
    scan_state: DataFrame,
    chains: DataFrame,
    output_path: str,
    checkpoint_path: str,
    trigger=None,
    lookback_ms: int = gaps.LOOKBACK_MS,
    tolerance: int = gaps.TOLERANCE,
) -> StreamingQuery:
    """Keep each listed chain's gap status current as ledger rows arrive, in any order.

    Three tables under ``output_path`` carry the state, each merged per batch with
    :func:`ledgerwatch.streaming.sinks.upsert_partitions`:

    * ``blocks``: every stored block with its newest time, partitioned by chain and block range;
    * ``window``: the blocks inside each chain's lookback window.  A chain's newest time never
      decreases, so a block that leaves the window never returns, and the table stays the size
      of one lookback period however long the ledger grows;
    * ``tips``: each chain's highest block.

    A batch then takes the block after each run of window blocks, looks these few up in the block
    ranges they fall in (and no others), and writes the touched chains' status to
    ``output_path/status``.  Work per batch follows the batch and the window, not the history.
    The result after all rows equals the batch gap check over the whole ledger, late and
    repeated rows included.
    """
    blocks_path, window_path = f"{output_path}/blocks", f"{output_path}/window"
    tips_path, status_path = f"{output_path}/tips", f"{output_path}/status"
    staged = f"{checkpoint_path}/staged"

    def publish(batch: DataFrame, batch_id: int) -> None:
        keys = _compact_max(spread(_numbered(batch), "chain", "block_number")).persist()
        tips = keys.groupBy("chain").agg(F.max("block_number").alias("tip")).persist()
        kept = [keys, tips]
        try:
            spark = batch.sparkSession
            upsert_partitions(keys, blocks_path, f"{staged}/blocks", batch_id, ["chain", "block_range"], _compact_max)
            timed = keys.where(F.col("ts_ms").isNotNull()).select("chain", "block_number", "ts_ms")
            upsert_partitions(timed, window_path, f"{staged}/window", batch_id, ["chain"], lambda rows: _window_rows(rows, lookback_ms))
            upsert_partitions(tips, tips_path, f"{staged}/tips", batch_id, ["chain"], _max_tip)

            touched = tips.select("chain")
            window = spark.read.schema("chain string, block_number long, ts_ms long").parquet(window_path)
            window = window.join(touched, "chain", "left_semi")
            candidates = gaps.run_ends(window).withColumn("block_range", _block_range()).persist()
            kept.append(candidates)
            stored = spark.read.schema(keys.schema).parquet(blocks_path)
            ranges = candidates.select("chain", "block_range").distinct()
            present = touched_partitions(stored, ranges, ["chain", "block_range"]).select("chain", "block_number")
            # Blocks older than the window can hide a candidate too.
            hidden = present.join(candidates, ["chain", "block_number"], "left_semi")
            firsts = (
                candidates.join(hidden, ["chain", "block_number"], "left_anti")
                .groupBy("chain")
                .agg(F.min("block_number").alias("gap_block"))
            )
            tip = spark.read.schema("chain string, tip long").parquet(tips_path).join(touched, "chain", "left_semi")
            listed = chains.select("chain").distinct().join(touched, "chain", "left_semi")
            status = listed.join(tip, "chain", "left").join(firsts, "chain", "left").select(
                "chain", "gap_block", "tip", gaps.gap_level(F.col("gap_block"), F.col("tip"), tolerance).alias("level")
            )
            write_batch(status, status_path, batch_id)
        finally:
            for frame in kept:
                frame.unpersist()

    writer = scan_state.select("chain", "block_number", "ts_ms").writeStream.foreachBatch(publish)
    return _start(writer, checkpoint_path, trigger, "gap_monitor")


def read_gap_monitor(spark: SparkSession, output_path: str, chains: DataFrame) -> DataFrame:
    """Latest status per listed chain (NO_DATA until a block arrives): chain, gap_block, tip, level."""
    batches = read_batches(spark, f"{output_path}/status", "chain string, gap_block long, tip long, level string")
    latest = latest_per_key(batches, ["chain"], ["gap_block", "tip", "level"])
    return chains.select("chain").distinct().join(latest, "chain", "left").select(
        "chain", "gap_block", "tip", F.coalesce("level", F.lit("NO_DATA")).alias("level")
    )


# --- hourly ingest rate -----------------------------------------------------------------------


def _sum_copies(rows: DataFrame) -> DataFrame:
    return spread(rows, "chain", "hour", "block_number").groupBy("chain", "day", "hour", "block_number").agg(F.sum("n").alias("n"))


def start_ingest_rate_hourly(scan_state: DataFrame, target_path: str, checkpoint_path: str, trigger=None) -> StreamingQuery:
    """Maintain per (chain, UTC hour, block) row counts, partitioned by chain and UTC day.

    Late rows update the day and hour they belong to, however long after it they arrive.
    Rows with NULL ts_ms are left out; NULL block numbers count as rows but not as blocks.
    """
    stage_path = f"{checkpoint_path}/staged"

    def merge(batch: DataFrame, batch_id: int) -> None:
        counts = batch.where(F.col("ts_ms").isNotNull()).select(
            "chain",
            F.floor(F.col("ts_ms") / F.lit(MS_PER_DAY)).cast("long").alias("day"),
            utc_hour(F.col("ts_ms")).alias("hour"),
            "block_number",
            F.lit(1).cast("long").alias("n"),
        )
        upsert_partitions(counts, target_path, stage_path, batch_id, ["chain", "day"], _sum_copies)

    writer = scan_state.select("chain", "block_number", "ts_ms").writeStream.foreachBatch(merge)
    return _start(writer, checkpoint_path, trigger, "ingest_rate_hourly")


def read_ingest_rate_hourly(spark: SparkSession, target_path: str) -> DataFrame:
    """Rows and distinct blocks per chain and UTC hour so far: chain, hour, rows, blocks."""
    if not exists(spark, target_path):
        return spark.createDataFrame([], "chain string, hour timestamp, rows long, blocks long")
    schema = "chain string, day long, hour timestamp, block_number long, n long"
    return (
        spark.read.schema(schema).parquet(target_path)
        .groupBy("chain", "hour")
        .agg(F.sum("n").cast("long").alias("rows"), F.count("block_number").alias("blocks"))
    )


# --- log tails --------------------------------------------------------------------------------

TAIL_KEY = ["alloc_id", "task", "stream"]
TAIL_STREAMS = ("stdout", "stderr")


def _keep_tail(rows: DataFrame, n: int = TAIL_LINES) -> DataFrame:
    newest_first = Window.partitionBy(*TAIL_KEY).orderBy(F.col("line_no").desc())
    return (
        rows.dropDuplicates([*TAIL_KEY, "line_no"])
        .withColumn("_rank", F.row_number().over(newest_first))
        .where(F.col("_rank") <= n)
        .drop("_rank")
    )


def start_log_tail(
    task_logs: DataFrame, allocs: DataFrame, target_path: str, checkpoint_path: str, trigger=None, n: int = TAIL_LINES
) -> StreamingQuery:
    """Keep the last ``n`` lines of the stdout and stderr streams of every running allocation.

    Each batch is cut to its own newest ``n`` lines per (alloc_id, task, stream) before it is
    merged, so the table never holds more than ``n`` lines per allocation stream, and a chatty
    allocation costs a partial top-n rather than a shuffle of all its lines.
    """
    stage_path = f"{checkpoint_path}/staged"
    running = allocs.where(F.col("status") == "running").select("alloc_id", "task")

    def merge(batch: DataFrame, batch_id: int) -> None:
        lines = batch.where(F.col("stream").isin(*TAIL_STREAMS)).join(running, ["alloc_id", "task"], "left_semi")
        newest = _keep_tail(lines, n).withColumn(
            "bucket", F.pmod(F.xxhash64("alloc_id"), F.lit(TAIL_BUCKETS)).cast("int")
        )
        upsert_partitions(newest, target_path, stage_path, batch_id, ["bucket"], lambda rows: _keep_tail(rows, n))

    writer = task_logs.select("alloc_id", "task", "stream", "line_no", "line").writeStream.foreachBatch(merge)
    return _start(writer, checkpoint_path, trigger, "log_tail")


def read_log_tail(spark: SparkSession, target_path: str, nodes: DataFrame, allocs: DataFrame) -> DataFrame:
    """Current tails with their host: alloc_id, task, stream, host, line_no, line."""
    if not exists(spark, target_path):
        return spark.createDataFrame(
            [], "alloc_id string, task string, stream string, host string, line_no long, line string"
        )
    placed = allocs.where(F.col("status") == "running").select("alloc_id", "task", "node_id")
    schema = "alloc_id string, task string, stream string, line_no long, line string, bucket int"
    return (
        spark.read.schema(schema).parquet(target_path)
        .join(placed, ["alloc_id", "task"])
        .join(nodes.select("node_id", "host"), "node_id", "left")
        .select("alloc_id", "task", "stream", "host", "line_no", "line")
    )


# --- windowed failure alerts ------------------------------------------------------------------


def start_failure_window_alerts(
    scan_log: DataFrame,
    output_path: str,
    checkpoint_path: str,
    trigger=None,
    threshold: int = WINDOW_THRESHOLD,
    window: str = WINDOW,
    watermark: str = WATERMARK,
) -> StreamingQuery:
    """Alert on chains with more than ``threshold`` failure events in a tumbling event-time window.

    Event time is ts_ms.  A window is final, and its alert appended, once the watermark (the
    newest event time seen minus ``watermark``) passes its end; events later than that are
    dropped by design, which bounds the state to the open windows.
    Output: chain, window_start, window_end, failures, first_block, last_block.
    """
    events = (
        scan_log.where(F.col("type").isin(*FAILURE_TYPES))
        .withColumn("event_time", F.timestamp_millis("ts_ms"))
        .withWatermark("event_time", watermark)
    )
    alerts = (
        events.groupBy("chain", F.window("event_time", window).alias("w"))
        .agg(
            F.count(F.lit(1)).alias("failures"),
            F.min("block_number").alias("first_block"),
            F.max("block_number").alias("last_block"),
        )
        .where(F.col("failures") > threshold)
        .select(
            "chain",
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "failures",
            "first_block",
            "last_block",
        )
    )
    writer = alerts.writeStream.format("parquet").outputMode("append").option("path", output_path)
    return _start(writer, checkpoint_path, trigger, "failure_window_alerts")


def read_failure_window_alerts(spark: SparkSession, output_path: str) -> DataFrame:
    """Alerts of the windows closed so far."""
    if not exists(spark, output_path):
        return spark.createDataFrame(
            [],
            "chain string, window_start timestamp, window_end timestamp, failures long, first_block long, last_block long",
        )
    return spark.read.parquet(output_path)
