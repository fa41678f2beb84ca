"""Gap detection and repair planning over a per-chain ledger of stored blocks.

A ledger row says "block ``block_number`` of ``chain`` was stored at ``ts_ms``".  It should be a
dense sequence per chain; these operators find where it is not.  The recent window is anchored
on each chain's own newest row (not the wall clock), so a chain that stopped ingesting is still
checked against its last week of data.

Scale notes.  Everything is keyed by (chain, block_number), which spreads evenly over the
cluster even when one chain holds most rows; per-chain figures are algebraic aggregates
(max/min) that Spark combines map-side before shuffling.  Per-chain tables (cutoffs, lowest
candidates, one planned gap per chain) are written to the shared work folder before they are joined
to the ledger, so Spark knows how small they are and leaves the ledger's rows where they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.sequence import DEFAULT_BUCKET_BITS, next_greater, rows_in_ranges
from ..session import spread, stored

LOOKBACK_MS = 604_800_000  # seven days
TOLERANCE = 1000  # a gap further than this many blocks below the tip is an error
OPEN_GAP_COLUMNS = ("chain", "gap_block", "before_ms", "next_block", "tip", "newest_ms")


def chain_tips(scan_state: DataFrame) -> DataFrame:
    """Per ledger chain: highest block stored and newest storage time, taken independently.

    Output: chain, tip, newest_ts_ms.  Either may be NULL when all its values are NULL.
    """
    return scan_state.groupBy("chain").agg(
        F.max("block_number").alias("tip"), F.max("ts_ms").alias("newest_ts_ms")
    )


def newest_times(scan_state: DataFrame) -> DataFrame:
    """(chain, _newest): each ledger chain's newest storage time, as a stored table."""
    timed = scan_state.where(F.col("chain").isNotNull() & F.col("ts_ms").isNotNull())
    return stored(timed.groupBy("chain").agg(F.max("ts_ms").alias("_newest")), "newest-times")


def _with_cutoff(scan_state: DataFrame, lookback_ms: int) -> DataFrame:
    newest = newest_times(scan_state)
    return scan_state.join(newest, "chain").where(F.col("ts_ms") > F.col("_newest") - F.lit(lookback_ms))


def recent_blocks(scan_state: DataFrame, lookback_ms: int = LOOKBACK_MS) -> DataFrame:
    """Ledger rows newer than the chain's newest row minus ``lookback_ms`` (strict); all columns kept.

    Rows with NULL ts_ms are never recent.  Repeated rows stay repeated.
    """
    return _with_cutoff(scan_state, lookback_ms).select(*scan_state.columns)


def _stored_rows(scan_state: DataFrame) -> DataFrame:
    """(chain, block_number) of every ledger row with a block number, repeats kept."""
    stored = scan_state.where(F.col("chain").isNotNull() & F.col("block_number").isNotNull())
    return stored.select("chain", "block_number")


def _present_keys(scan_state: DataFrame) -> DataFrame:
    """Each stored block and each block right after one, once, with whether it is ``stored`` and ``follows`` a stored one.

    Both are told in one grouping, which combines repeats and neighbours before the shuffle.
    """
    steps = _stored_rows(scan_state).withColumn("_step", F.explode(F.array(F.lit(0), F.lit(1))))
    keys = steps.groupBy("chain", (F.col("block_number") + F.col("_step")).alias("block_number"))
    return keys.agg((F.min("_step") == 0).alias("stored"), (F.max("_step") == 1).alias("follows"))


def run_ends(scan_state: DataFrame) -> DataFrame:
    """The absent block right after each run of consecutive stored blocks.  Output: chain, block_number."""
    return _present_keys(scan_state).where(F.col("follows") & ~F.col("stored")).select("chain", "block_number")


def gap_starts(scan_state: DataFrame, lookback_ms: int | None = LOOKBACK_MS) -> DataFrame:
    """Every absent block ``b + 1`` that directly follows a recent stored block ``b``, per chain.

    Includes each chain's tip + 1 when the tip row is recent.  The successor is looked up in the
    whole ledger, so an old row still counts as present.  ``lookback_ms=None`` uses all rows.
    Output: chain, gap_block (distinct).
    """
    # The window is anchored on every row of the chain, NULL block numbers included.
    recent = _stored_rows(scan_state if lookback_ms is None else _with_cutoff(scan_state, lookback_ms))
    candidates = recent.select("chain", (F.col("block_number") + 1).alias("gap_block")).distinct()
    # Only stored blocks above the lowest candidate can hide one, so prune the lookup side
    # before anything is shuffled: at scale the ledger's history is far larger than its last
    # week.  The rows are filtered first and never deduplicated (an anti-join needs no unique
    # keys), so the history is read but only the pruned range crosses the network.
    floor = stored(recent.groupBy("chain").agg((F.min("block_number") + 1).alias("_floor")), "lowest-candidates")
    lookup = (
        _stored_rows(scan_state)
        .join(floor, "chain")
        .where(F.col("block_number") >= F.col("_floor"))
        .select("chain", F.col("block_number").alias("gap_block"))
    )
    return candidates.join(lookup, ["chain", "gap_block"], "left_anti")


def first_gaps(scan_state: DataFrame, lookback_ms: int | None = LOOKBACK_MS) -> DataFrame:
    """Lowest gap start per ledger chain; NULL gap_block when the chain has none.  Output: chain, gap_block."""
    lowest = gap_starts(scan_state, lookback_ms).groupBy("chain").agg(F.min("gap_block").alias("gap_block"))
    return scan_state.select("chain").distinct().join(lowest, "chain", "left")


def gap_level(gap_block, tip, tolerance: int):
    """ERROR when the first gap lies more than ``tolerance`` blocks below the tip; NO_DATA without blocks."""
    return (
        F.when(tip.isNull(), F.lit("NO_DATA"))
        .when(gap_block.isNotNull() & ((tip - gap_block) > F.lit(tolerance)), F.lit("ERROR"))
        .otherwise(F.lit("INFO"))
    )


def gaps_check(
    chains: DataFrame,
    scan_state: DataFrame,
    lookback_ms: int = LOOKBACK_MS,
    tolerance: int = TOLERANCE,
) -> DataFrame:
    """The flagship audit: for every listed chain, its first recent gap, its tip and a level.

    gap_block is the smallest absent ``b + 1`` over recent stored blocks ``b`` (a gap-free chain
    gets tip + 1); level is ERROR when ``tip - gap_block > tolerance``, NO_DATA when the chain has
    no stored block, INFO otherwise.  Ledger rows with NULL block_number are ignored, and ledger
    chains missing from ``chains`` are not reported.  Output: chain, gap_block, tip, level.
    """
    numbered = scan_state.where(F.col("block_number").isNotNull())
    tips = numbered.groupBy("chain").agg(F.max("block_number").alias("tip"))
    firsts = gap_starts(numbered, lookback_ms).groupBy("chain").agg(F.min("gap_block").alias("gap_block"))
    listed = chains.select("chain").distinct()
    out = listed.join(tips, "chain", "left").join(firsts, "chain", "left")
    return out.select("chain", "gap_block", "tip", gap_level(F.col("gap_block"), F.col("tip"), tolerance).alias("level"))


def _smallest_stored_above(probes: DataFrame, scan_state: DataFrame, start_col: str, out_col: str) -> DataFrame:
    """For a handful of probes per chain: the smallest stored block above ``start_col``.

    The probes are stored and joined to the ledger, which is reduced by a partial ``min`` before
    any shuffle, so the full ledger is scanned once and never sorted.
    """
    probes = stored(probes, "probes")
    above = (
        scan_state.where(F.col("block_number").isNotNull())
        .select("chain", "block_number")
        .join(probes.select("chain", start_col), "chain")
        .where(F.col("block_number") > F.col(start_col))
        .groupBy("chain", start_col)
        .agg(F.min("block_number").alias(out_col))
    )
    return probes.join(above, ["chain", start_col], "left")


def next_present_block(scan_state: DataFrame, lookback_ms: int = LOOKBACK_MS) -> DataFrame:
    """For each chain's first gap, the smallest stored block above it (NULL when the gap is tip + 1).

    Output: chain, gap_block, next_block.
    """
    firsts = first_gaps(scan_state, lookback_ms).where(F.col("gap_block").isNotNull())
    return _smallest_stored_above(firsts, scan_state, "gap_block", "next_block").select(
        "chain", "gap_block", "next_block"
    )


def backfill_plan(
    chains: DataFrame,
    scan_state: DataFrame,
    lookback_ms: int = LOOKBACK_MS,
    tolerance: int = TOLERANCE,
) -> DataFrame:
    """For each chain whose gap check is ERROR: fill ``[backfill_from, backfill_to)``.

    backfill_from is the first gap (absent), backfill_to the next stored block (present).
    Only the first gap per chain is planned.  Output: chain, backfill_from, backfill_to.
    """
    errors = (
        gaps_check(chains, scan_state, lookback_ms, tolerance)
        .where(F.col("level") == "ERROR")
        .select("chain", F.col("gap_block").alias("backfill_from"))
    )
    return _smallest_stored_above(errors, scan_state, "backfill_from", "backfill_to").select(
        "chain", "backfill_from", "backfill_to"
    )


def backfill_plan_all(scan_state: DataFrame, lookback_ms: int = LOOKBACK_MS) -> DataFrame:
    """A backfill request for every recent gap that has a stored block above it (no tolerance).

    Output: chain, backfill_from, backfill_to.
    """
    starts = stored(gap_starts(scan_state, lookback_ms), "gap-starts")
    floor = stored(starts.groupBy("chain").agg(F.min("gap_block").alias("_floor")), "lowest-gaps")
    # The next stored block above an absent block always starts a run, and only blocks above
    # the lowest gap can be an answer: prune the lookup side to that range first.
    targets = (
        _stored_rows(scan_state)
        .join(floor, "chain")
        .where(F.col("block_number") > F.col("_floor"))
        .select("chain", "block_number")
        .distinct()
    )
    probes = starts.select("chain", F.col("gap_block").alias("block_number"))
    found = next_greater(probes, targets, ["chain"], "block_number", out_key="backfill_to")
    return found.where(F.col("backfill_to").isNotNull()).select(
        "chain", F.col("block_number").alias("backfill_from"), "backfill_to"
    )


def open_gaps(scan_state: DataFrame, lookback_ms: int = LOOKBACK_MS) -> DataFrame:
    """Every recent gap with all that later repair rounds need to know of the ledger.

    Blocks from the chain's lowest recent one on are shuffled once, in buckets of consecutive blocks.
    Output: chain, gap_block, before_ms (newest time of the block before the gap), next_block (the
    stored block that ends it, NULL above the tip), tip, newest_ms.
    """
    numbered = scan_state.where(F.col("chain").isNotNull() & F.col("block_number").isNotNull())
    tips = stored(chain_tips(numbered).withColumnRenamed("newest_ts_ms", "newest_ms"), "tips")
    after = F.col("newest_ms") - F.lit(lookback_ms)
    recent = numbered.join(tips, "chain").where(F.col("ts_ms") > after)
    floor = stored(recent.groupBy("chain").agg(F.min("block_number").alias("_floor")), "lowest-recent")
    rows = numbered.join(floor, "chain").where(F.col("block_number") >= F.col("_floor"))
    rows = rows.select("chain", F.shiftright("block_number", DEFAULT_BUCKET_BITS).alias("_bucket"), "block_number", "ts_ms")
    blocks = spread(rows, "chain", "_bucket").groupBy("chain", "_bucket", "block_number").agg(F.max("ts_ms").alias("before_ms"))
    # What is kept are the blocks before a gap, and each bucket's first and last block.
    bucket = Window.partitionBy("chain", "_bucket").orderBy("block_number")
    near = blocks.withColumn("_next", F.lead("block_number").over(bucket)).withColumn("_first", F.lag("block_number").over(bucket).isNull())
    edges = near.where(F.col("_first") | F.col("_next").isNull() | (F.col("_next") > F.col("block_number") + 1))
    later = F.lead("block_number").over(Window.partitionBy("chain").orderBy("block_number"))
    found = stored(edges, "run-ends").withColumn("next_block", F.coalesce("_next", later)).withColumn("gap_block", F.col("block_number") + 1)
    absent = F.col("next_block").isNull() | (F.col("next_block") > F.col("gap_block"))
    return found.join(tips, "chain").where(absent & (F.col("before_ms") > after)).select(*OPEN_GAP_COLUMNS)


def plan_open_gaps(gaps: DataFrame, lookback_ms: int = LOOKBACK_MS, tolerance: int = TOLERANCE) -> DataFrame:
    """:func:`backfill_plan` from the open gaps alone.  Output: chain, backfill_from, backfill_to."""
    recent = gaps.where(F.col("before_ms") > F.col("newest_ms") - F.lit(lookback_ms))
    first = recent.groupBy("chain").agg(F.min(F.struct("gap_block", "next_block", "tip")).alias("_first")).select("chain", "_first.*")
    return first.where(gap_level(F.col("gap_block"), F.col("tip"), tolerance) == "ERROR").select(
        "chain", F.col("gap_block").alias("backfill_from"), F.col("next_block").alias("backfill_to")
    )


def remaining_gaps(gaps: DataFrame, plan: DataFrame, added: DataFrame) -> DataFrame:
    """The open gaps of the chains that gained rows, after ``added`` filled their planned gaps in whole or in part.

    Only the added rows are read, not the ledger: what a planned gap still lacks lies between them.
    """
    gained = stored(
        added.groupBy("chain").agg(F.count(F.lit(1)).alias("_n"), F.max("ts_ms").alias("_newest")), "gained"
    )
    current = gaps.join(gained, "chain").withColumn("newest_ms", F.greatest("newest_ms", "_newest"))
    planned = plan.select("chain", F.col("backfill_from").alias("gap_block"))
    untouched = current.join(planned, ["chain", "gap_block"], "left_anti")
    partly = stored(
        current.join(planned, ["chain", "gap_block"], "left_semi").where(F.col("_n") < F.col("next_block") - F.col("gap_block")),
        "partly-filled",
    )
    if partly.isEmpty():
        return untouched.select(*OPEN_GAP_COLUMNS)
    rows = added.join(partly.select("chain"), "chain", "left_semi").select("chain", F.col("block_number").alias("gap_block"), "ts_ms")
    after = rows.select("chain", (F.col("gap_block") + 1).alias("gap_block"), F.col("ts_ms").alias("before_ms"))
    starts = after.unionByName(partly.select("chain", "gap_block", "before_ms"))
    ends = partly.select("chain", F.col("next_block").alias("gap_block"))
    filled = rows.select("chain", "gap_block").unionByName(ends)
    left = next_greater(starts.join(filled, ["chain", "gap_block"], "left_anti"), filled, ["chain"], "gap_block", out_key="next_block")
    split = left.join(partly.select("chain", "tip", "newest_ms"), "chain")
    return untouched.select(*OPEN_GAP_COLUMNS).unionByName(split.select(*OPEN_GAP_COLUMNS))


def planned_rows(upstream: DataFrame, plan: DataFrame) -> DataFrame:
    """The upstream rows inside a plan's ranges, one per block (its earliest time).

    Output: chain, block_number, ts_ms.
    """
    ranges = plan.select("chain", "backfill_from", "backfill_to")
    return (
        rows_in_ranges(upstream.select("chain", "block_number", "ts_ms"), ranges, ["chain"], "block_number", "backfill_from", "backfill_to")
        .groupBy("chain", "block_number")
        .agg(F.min("ts_ms").alias("ts_ms"))
    )


def backfill_additions(scan_state: DataFrame, upstream: DataFrame, plan: DataFrame) -> DataFrame:
    """The upstream rows a plan adds: one per planned block the ledger lacks (its earliest time).

    ``upstream`` is any source of ledger rows (chain, block_number, ts_ms), such as a node export
    or another ingester's table; only its rows inside ``[backfill_from, backfill_to)`` of a plan
    row of the same chain are used.  Both the upstream and the ledger are cut down to the planned
    ranges with a bucketed range join before anything is shuffled by block.
    Output: chain, block_number, ts_ms.
    """
    ranges = plan.select("chain", "backfill_from", "backfill_to")
    present = rows_in_ranges(_stored_rows(scan_state), ranges, ["chain"], "block_number", "backfill_from", "backfill_to")
    return planned_rows(upstream, plan).join(present.select("chain", "block_number"), ["chain", "block_number"], "left_anti")


def apply_backfill(scan_state: DataFrame, upstream: DataFrame, plan: DataFrame) -> DataFrame:
    """The ledger with each planned range filled from ``upstream``; only absent blocks are added.

    Every ledger row is kept unchanged (repeats and NULLs included), so applying the result
    again with the same plan adds nothing.  Output: chain, block_number, ts_ms.
    """
    added = backfill_additions(scan_state, upstream, plan)
    return scan_state.select("chain", "block_number", "ts_ms").unionByName(added)


def backfill_run(
    chains: DataFrame,
    scan_state: DataFrame,
    upstream: DataFrame,
    lookback_ms: int = LOOKBACK_MS,
    tolerance: int = TOLERANCE,
) -> DataFrame:
    """One repair pass: plan every ERROR chain's first gap and fill it from ``upstream``.

    Output: chain, block_number, ts_ms.
    """
    plan = stored(backfill_plan(chains, scan_state, lookback_ms, tolerance), "backfill-plan")
    return apply_backfill(scan_state, upstream, plan)


def gap_ranges(scan_state: DataFrame) -> DataFrame:
    """Every maximal run of absent blocks strictly between each chain's lowest and highest stored block.

    Output: chain, gap_from, gap_to (inclusive), missing_blocks.
    """
    keys = _present_keys(scan_state)
    # A run of stored blocks starts where none comes before; a gap (or the end of the chain) where one does.
    edges = stored(keys.where(F.col("stored") != F.col("follows")), "run-edges")
    gap_open = edges.where("follows").select("chain", "block_number")
    run_start = edges.where("stored").select("chain", "block_number")
    found = next_greater(gap_open, run_start, ["chain"], "block_number", out_key="_next")
    return found.where(F.col("_next").isNotNull()).select(
        "chain",
        F.col("block_number").alias("gap_from"),
        (F.col("_next") - 1).alias("gap_to"),
        (F.col("_next") - F.col("block_number")).alias("missing_blocks"),
    )
