"""Task logs: tails, searches, rates, bursts and message templates.

Logs are the largest operational table, and one allocation may write a tenth of all lines.
Tails use ``row_number() <= n``, which Spark plans as a partial top-n before the shuffle, so a
hot allocation ships at most ``n`` rows per input task.  Ordered scans over one allocation's
log (bursts) use the bucketed helpers of :mod:`ledgerwatch.functions.sequence`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.sequence import previous_smaller, running_max, running_sum
from ..functions.text import log_template, require_pattern
from ..functions.time import utc_hour
from .placement import running_allocations

TAIL_LINES = 50
QUIET_MS = 300_000  # five minutes without a line ends a burst
STREAM_KEY = ["alloc_id", "task", "stream"]
ANSI_ESCAPE = "\\x1b\\[[0-9;]*[A-Za-z]"
BLANKS = " \t"


def _host_of(nodes: DataFrame) -> DataFrame:
    return nodes.select("node_id", "host")


def tail_logs(
    task_logs: DataFrame, allocs: DataFrame, nodes: DataFrame, job: str, n: int = TAIL_LINES, stream: str = "stdout"
) -> DataFrame:
    """Last ``n`` lines of one stream of every running allocation of ``job``, with its host.

    Lines are returned byte for byte; allocations without lines give no rows; the host is NULL
    when the node is missing or unknown.  Rows are presented by alloc_id, then line_no.
    Output: alloc_id, task, host, line_no, line.
    """
    running = running_allocations(allocs, job).select("alloc_id", "task", "node_id")
    lines = task_logs.where(F.col("stream") == F.lit(stream)).select("alloc_id", "task", "line_no", "line")
    newest_first = Window.partitionBy("alloc_id", "task").orderBy(F.col("line_no").desc())
    tail = (
        lines.join(running.select("alloc_id", "task"), ["alloc_id", "task"], "left_semi")
        .withColumn("_rank", F.row_number().over(newest_first))
        .where(F.col("_rank") <= n)
    )
    return (
        tail.join(running, ["alloc_id", "task"])
        .join(_host_of(nodes), "node_id", "left")
        .select("alloc_id", "task", "host", "line_no", "line")
        .orderBy("alloc_id", "line_no")
    )


def tail_job_logs(task_logs: DataFrame, allocs: DataFrame, nodes: DataFrame, job: str, n: int = TAIL_LINES) -> DataFrame:
    """Last ``n`` stdout lines of every running allocation of ``job``."""
    return tail_logs(task_logs, allocs, nodes, job, n, "stdout")


def tail_job_error_logs(task_logs: DataFrame, allocs: DataFrame, nodes: DataFrame, job: str, n: int = TAIL_LINES) -> DataFrame:
    """Last ``n`` stderr lines of every running allocation of ``job``."""
    return tail_logs(task_logs, allocs, nodes, job, n, "stderr")


def log_search(task_logs: DataFrame, allocs: DataFrame, nodes: DataFrame, job: str, pattern: str) -> DataFrame:
    """Lines of any allocation of ``job`` (any status, either stream) matching ``pattern``.

    Output: alloc_id, task, stream, line_no, host, line.
    """
    require_pattern(job, "job")
    require_pattern(pattern, "pattern")
    owned = allocs.where(F.col("job") == F.lit(job)).select("alloc_id", "node_id")
    hits = task_logs.where(F.col("line").rlike(pattern)).join(owned, "alloc_id")
    return hits.join(_host_of(nodes), "node_id", "left").select("alloc_id", "task", "stream", "line_no", "host", "line")


def log_line_rate_hourly(task_logs: DataFrame, allocs: DataFrame) -> DataFrame:
    """Lines per job and UTC hour, with the stderr share; unknown allocations under a NULL job.

    Output: job, hour, lines, stderr_lines.
    """
    timed = task_logs.where(F.col("ts_ms").isNotNull()).select("alloc_id", "stream", utc_hour(F.col("ts_ms")).alias("hour"))
    # Count per allocation first: the join then sees one row per (allocation, hour, stream).
    per_alloc = timed.groupBy("alloc_id", "hour", "stream").agg(F.count(F.lit(1)).alias("_n"))
    with_job = per_alloc.join(allocs.select("alloc_id", "job"), "alloc_id", "left")
    return with_job.groupBy("job", "hour").agg(
        F.sum("_n").cast("long").alias("lines"),
        F.coalesce(F.sum(F.when(F.col("stream") == "stderr", F.col("_n"))), F.lit(0)).cast("long").alias("stderr_lines"),
    )


def log_error_templates_topk(task_logs: DataFrame, allocs: DataFrame, k: int = 20) -> DataFrame:
    """Per job, the ``k`` most frequent stderr message templates (ties by template text).

    Output: job, rank, template, lines.
    """
    stderr = task_logs.where(F.col("stream") == "stderr").select("alloc_id", log_template(F.col("line")).alias("template"))
    per_alloc = stderr.where(F.col("template") != "").groupBy("alloc_id", "template").agg(F.count(F.lit(1)).alias("_n"))
    per_job = (
        per_alloc.join(allocs.select("alloc_id", "job"), "alloc_id")
        .groupBy("job", "template")
        .agg(F.sum("_n").cast("long").alias("lines"))
    )
    w = Window.partitionBy("job").orderBy(F.col("lines").desc(), F.col("template"))
    return per_job.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select("job", "rank", "template", "lines")


def log_burst_sessions(task_logs: DataFrame, quiet_ms: int = QUIET_MS) -> DataFrame:
    """Split each (alloc_id, task, stream) log into bursts separated by more than ``quiet_ms``.

    Lines without a time are left out; a line starts a burst when it is the first or comes more
    than ``quiet_ms`` after the previous timed line.
    Output: alloc_id, task, stream, session_no, first_line_no, last_line_no, lines, start_ms, end_ms.
    """
    timed = task_logs.where(F.col("ts_ms").isNotNull()).select(*STREAM_KEY, "line_no", "ts_ms")
    with_prev = previous_smaller(timed, timed, STREAM_KEY, "line_no", ["ts_ms"])
    starts = with_prev.withColumn(
        "_start",
        F.when(F.col("prev_line_no").isNull() | (F.col("ts_ms") - F.col("prev_ts_ms") > quiet_ms), 1).otherwise(0),
    )
    numbered = running_sum(starts, STREAM_KEY, "line_no", "_start", "session_no")
    return numbered.groupBy(*STREAM_KEY, "session_no").agg(
        F.min("line_no").alias("first_line_no"),
        F.max("line_no").alias("last_line_no"),
        F.count(F.lit(1)).alias("lines"),
        F.min("ts_ms").alias("start_ms"),
        F.max("ts_ms").alias("end_ms"),
    ).withColumn("session_no", F.col("session_no").cast("int"))


# Variable parts of a log line, masked before lines are grouped into clusters.
_UUID = "[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}"
_HEX = "0x[0-9a-fA-F]+|\\b[0-9a-fA-F]{16,}\\b"
_QUOTED = "\"[^\"]*\"|'[^']*'"


def _variable_words(signatures: DataFrame, min_values: int) -> DataFrame:
    """(signature, places): the words that differ among ``min_values`` or more otherwise equal signatures."""
    words = F.transform(F.split("signature", " "), lambda word, place: F.xxhash64(place, word))
    whole = F.aggregate(words, F.lit(0).cast("long"), lambda a, b: a.bitwiseXOR(b))
    each = signatures.select("signature", whole.alias("whole"), F.posexplode(words).alias("place", "word"))
    each = each.select("signature", "place", F.col("whole").bitwiseXOR(F.col("word")).alias("rest"))
    variable = each.groupBy("place", "rest").count().where(F.col("count") >= min_values)
    return each.join(variable, ["place", "rest"], "left_semi").groupBy("signature").agg(F.collect_set("place").alias("places"))


def log_template_clusters(task_logs: DataFrame, allocs: DataFrame, min_values: int = 5) -> DataFrame:
    """Group log lines of all jobs into message clusters for triage.

    A line's signature is the line without colour codes and with identifiers, hex values, quoted
    strings and digits masked.  Which other words vary is learned from the lines: a word that takes
    ``min_values`` or more values while the rest of the signature stays the same becomes ``<*>``, as
    long as over half of the words stay.  Lines with one signature form a cluster.
    Output: cluster_id, signature, lines, stderr_lines, jobs, allocations, example.
    """
    sig = F.regexp_replace("line", _UUID, "<id>")
    sig = F.regexp_replace(sig, _HEX, "<hex>")
    sig = F.regexp_replace(log_template(sig), _QUOTED, "<str>")
    sig = F.regexp_replace(sig, "(<n>[.:,/-]?)+<n>", "<n>")
    lines = task_logs.select("alloc_id", "stream", "line", sig.alias("signature")).where(F.col("signature") != "")
    per_alloc = lines.groupBy("signature", "alloc_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count(F.when(F.col("stream") == "stderr", 1)).alias("_e"),
        F.min("line").alias("_example"),
    )
    words = F.split("signature", " ")
    learned = F.array_join(F.transform(words, lambda word, place: F.when(F.array_contains("places", place), "<*>").otherwise(word)), " ")
    per_alloc = (
        per_alloc.join(_variable_words(per_alloc.select("signature").distinct(), min_values), "signature", "left")
        .withColumn("signature", F.when(2 * F.size("places") < F.size(words), learned).otherwise(F.col("signature")))
        .groupBy("signature", "alloc_id")
        .agg(F.sum("_n").alias("_n"), F.sum("_e").alias("_e"), F.min("_example").alias("_example"))
        .join(allocs.select("alloc_id", "job"), "alloc_id", "left")
    )
    clusters = per_alloc.groupBy("signature").agg(
        F.sum("_n").cast("long").alias("lines"),
        F.sum("_e").cast("long").alias("stderr_lines"),
        F.countDistinct("job").alias("jobs"),
        F.count(F.lit(1)).alias("allocations"),
        F.min("_example").alias("example"),
    )
    return clusters.select(
        F.xxhash64("signature").alias("cluster_id"), "signature", "lines", "stderr_lines", "jobs", "allocations", "example"
    )


def task_log_events(task_logs: DataFrame) -> DataFrame:
    """Raw lines joined into events: a line that starts with a space or tab continues the event before it.

    Terminal colour codes are removed first.  Blank lines are dropped and end no event.  Continuation
    lines before a stream's first ordinary line form an event of their own.  An event starts at the last
    ordinary line up to each of its lines, which is looked up by ranges of line numbers, so a task sees one
    range of a log, or the lines of one event, but never a whole log.
    Output: alloc_id, task, stream, first_line_no, last_line_no, lines, ts_ms (of the first line), text.
    """
    cleaned = task_logs.withColumn("line", F.regexp_replace("line", ANSI_ESCAPE, "")).where(F.ltrim("line", F.lit(BLANKS)) != "")
    opens = F.when(~F.left("line", F.lit(1)).isin(*BLANKS), F.col("line_no"))
    placed = running_max(cleaned.withColumn("_opens", opens), STREAM_KEY, "line_no", "_opens", "_event")
    events = placed.groupBy(*STREAM_KEY, "_event").agg(
        F.min(F.struct("line_no", "ts_ms")).alias("_first"),
        F.max("line_no").alias("last_line_no"),
        F.count(F.lit(1)).alias("lines"),
        F.sort_array(F.collect_list(F.struct("line_no", "line"))).alias("_lines"),
    )
    return events.select(
        *STREAM_KEY, F.col("_first.line_no").alias("first_line_no"), "last_line_no", "lines", F.col("_first.ts_ms").alias("ts_ms"),
        F.array_join("_lines.line", "\n").alias("text"),
    )
