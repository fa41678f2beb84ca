"""Ordered lookups inside very large groups.

A chain's ledger or one allocation's log can hold a third of all rows.  A window partitioned
by the group alone would sort that whole group in one task, so these helpers split each group
into *buckets* of consecutive keys (``key >> bucket_bits``):

1. a window per (group, bucket) answers every row whose answer lies in its own bucket; each
   such task sees at most ``2 ** bucket_bits`` distinct keys;
2. a second, much smaller window runs over one summary row per non-empty bucket and answers
   the rest (the rows whose answer lies in a later or earlier bucket).

Both levels are plain DataFrame windows and joins, so the work shuffles by (group, bucket) and
stays balanced however skewed the groups are.  The level-2 window holds one row per non-empty
bucket of a group, which is bounded by the group's key range divided by the bucket width.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_BITS = 16

_UNBOUNDED = Window.unboundedPreceding
_CURRENT = Window.currentRow


def _bucket(key: str, bits: int) -> Column:
    return F.shiftright(F.col(key), bits)


def next_greater(
    probes: DataFrame,
    targets: DataFrame,
    by: Sequence[str],
    key: str,
    carry: Sequence[str] = (),
    *,
    out_key: str | None = None,
    out_carry: Sequence[str] | None = None,
    bucket_bits: int = DEFAULT_BUCKET_BITS,
) -> DataFrame:
    """Forward as-of lookup: for every probe row, the target with the smallest key strictly above it.

    ``probes`` keeps all its rows and columns and gains ``out_key`` (default ``next_<key>``) and one
    column per ``carry`` column of the chosen target (default ``next_<column>``); all are NULL when
    no target key of the same ``by`` group is greater.  Targets should be unique on ``by`` + ``key``;
    rows with a NULL key never match.
    """
    by = list(by)
    carry = list(carry)
    out_key = out_key or f"next_{key}"
    out_carry = list(out_carry) if out_carry is not None else [f"next_{c}" for c in carry]
    answers = _smallest_above(_distinct_keys(probes, by, key), targets, by, key, carry, out_key, out_carry, bucket_bits)
    return probes.join(answers, by + [key], "left")


def _distinct_keys(rows: DataFrame, by: list[str], key: str) -> DataFrame:
    return rows.where(F.col(key).isNotNull()).select(*by, key).distinct()


def _smallest_above(
    keys: DataFrame, targets: DataFrame, by: list[str], key: str, carry: list[str], out_key: str, out_carry: list[str], bucket_bits: int
) -> DataFrame:
    """:func:`next_greater` for distinct keys.  Output: ``by``, ``key``, ``out_key`` and ``out_carry``."""
    fields = [F.col(key).alias("k")] + [F.col(c).alias(f"c{i}") for i, c in enumerate(carry)]
    tgt = (
        targets.where(F.col(key).isNotNull())
        .select(*by, key, F.struct(*fields).alias("_v"))
        .withColumn("_b", _bucket(key, bucket_bits))
        .withColumn("_t", F.lit(1))
    )
    null_v = F.lit(None).cast(tgt.schema["_v"].dataType)
    prb = keys.withColumn("_v", null_v).withColumn("_b", _bucket(key, bucket_bits)).withColumn("_t", F.lit(0))

    # Level 1: within a bucket, scanning keys downwards, the running minimum of the targets seen
    # so far is the smallest target above the current key.  Probes sort before targets of an
    # equal key, so the match is strict.
    w1 = Window.partitionBy(*by, "_b").orderBy(F.col(key).desc(), F.col("_t")).rowsBetween(_UNBOUNDED, _CURRENT)
    level1 = (
        prb.unionByName(tgt)
        .withColumn("_n", F.min("_v").over(w1))
        .where(F.col("_t") == 0)
        .select(*by, key, "_b", "_n")
    )

    # Level 2: probes left unanswered take the smallest target of the nearest later bucket.
    waiting = level1.where(F.col("_n").isNull()).select(*by, "_b").distinct()
    waiting = waiting.withColumn("_v", null_v).withColumn("_t", F.lit(0))
    firsts = tgt.groupBy(*by, "_b").agg(F.min("_v").alias("_v")).withColumn("_t", F.lit(1))
    w2 = Window.partitionBy(*by).orderBy(F.col("_b").desc(), F.col("_t")).rowsBetween(_UNBOUNDED, _CURRENT)
    level2 = (
        waiting.unionByName(firsts)
        .withColumn("_n2", F.min("_v").over(w2))
        .where(F.col("_t") == 0)
        .select(*by, "_b", "_n2")
    )
    answers = level1.join(level2, by + ["_b"], "left").select(
        *by, key, F.coalesce("_n", "_n2").alias("_n")
    )
    picked = [F.col("_n.k").alias(out_key)] + [
        F.col(f"_n.c{i}").alias(name) for i, name in enumerate(out_carry)
    ]
    return answers.select(*by, key, *picked)


def previous_smaller(
    probes: DataFrame,
    targets: DataFrame,
    by: Sequence[str],
    key: str,
    carry: Sequence[str] = (),
    *,
    out_key: str | None = None,
    out_carry: Sequence[str] | None = None,
    bucket_bits: int = DEFAULT_BUCKET_BITS,
) -> DataFrame:
    """Backward as-of lookup: the target with the greatest key strictly below each probe's key.

    It looks up negated keys, but the answers are joined to ``probes`` by the keys themselves: rows that
    are already grouped by them are not shuffled again.
    """
    by = list(by)
    carry = list(carry)
    out_key = out_key or f"prev_{key}"
    out_carry = list(out_carry) if out_carry is not None else [f"prev_{c}" for c in carry]
    neg = "_neg_key"
    keys = _distinct_keys(probes, by, key).select(*by, (-F.col(key)).alias(neg))
    t = targets.select(*by, (-F.col(key)).alias(neg), *carry)
    answers = _smallest_above(keys, t, by, neg, carry, "_neg_out", out_carry, bucket_bits)
    answers = answers.select(*by, (-F.col(neg)).alias(key), *out_carry, (-F.col("_neg_out")).alias(out_key))
    return probes.join(answers, by + [key], "left")


def min_above(
    df: DataFrame,
    by: Sequence[str],
    key: str,
    value: str,
    out: str,
    *,
    bucket_bits: int = DEFAULT_BUCKET_BITS,
) -> DataFrame:
    """Suffix minimum: for each row, the smallest ``value`` among rows of its group with a greater key.

    Keys must be unique within a group.  ``out`` is NULL when no greater key has a value.
    """
    by = list(by)
    d = df.withColumn("_b", _bucket(key, bucket_bits))
    w1 = Window.partitionBy(*by, "_b").orderBy(F.col(key).desc()).rowsBetween(_UNBOUNDED, -1)
    d = d.withColumn("_m1", F.min(value).over(w1))
    per_bucket = d.groupBy(*by, "_b").agg(F.min(value).alias("_bm"))
    w2 = Window.partitionBy(*by).orderBy(F.col("_b").desc()).rowsBetween(_UNBOUNDED, -1)
    later = per_bucket.select(*by, "_b", F.min("_bm").over(w2).alias("_m2"))
    return d.join(later, by + ["_b"], "left").withColumn(out, F.least("_m1", "_m2")).drop("_b", "_m1", "_m2")


def running_sum(
    df: DataFrame,
    by: Sequence[str],
    key: str,
    value: str,
    out: str,
    *,
    bucket_bits: int = DEFAULT_BUCKET_BITS,
) -> DataFrame:
    """Prefix sum: for each row, the sum of ``value`` over rows of its group with key at most its own.

    Keys must be unique within a group.
    """
    by = list(by)
    d = df.withColumn("_b", _bucket(key, bucket_bits))
    w1 = Window.partitionBy(*by, "_b").orderBy(F.col(key)).rowsBetween(_UNBOUNDED, _CURRENT)
    d = d.withColumn("_s1", F.sum(value).over(w1))
    per_bucket = d.groupBy(*by, "_b").agg(F.sum(value).alias("_bs"))
    w2 = Window.partitionBy(*by).orderBy(F.col("_b")).rowsBetween(_UNBOUNDED, -1)
    before = per_bucket.select(*by, "_b", F.coalesce(F.sum("_bs").over(w2), F.lit(0)).alias("_s2"))
    return d.join(before, by + ["_b"], "left").withColumn(out, F.col("_s1") + F.col("_s2")).drop("_b", "_s1", "_s2")


def running_max(
    df: DataFrame,
    by: Sequence[str],
    key: str,
    value: str,
    out: str,
    *,
    bucket_bits: int = DEFAULT_BUCKET_BITS,
) -> DataFrame:
    """Prefix maximum: for each row, the greatest ``value`` among rows of its group with key at most its own.

    ``out`` is NULL when none of them has a value.
    """
    by = list(by)
    d = df.withColumn("_b", _bucket(key, bucket_bits))
    w1 = Window.partitionBy(*by, "_b").orderBy(F.col(key)).rangeBetween(_UNBOUNDED, _CURRENT)
    d = d.withColumn("_m1", F.max(value).over(w1))
    per_bucket = d.groupBy(*by, "_b").agg(F.max(value).alias("_bm"))
    w2 = Window.partitionBy(*by).orderBy(F.col("_b")).rowsBetween(_UNBOUNDED, -1)
    before = per_bucket.select(*by, "_b", F.max("_bm").over(w2).alias("_m2"))
    return d.join(before, by + ["_b"], "left").withColumn(out, F.greatest("_m1", "_m2")).drop("_b", "_m1", "_m2")


def containing_range(
    points: DataFrame,
    ranges: DataFrame,
    by: Sequence[str],
    key: str,
    start: str,
    end: str,
) -> DataFrame:
    """The points that lie in one of the ``ranges``, which are disjoint in each group, with its ``start`` and ``end``.

    Both ends belong to a range.  The range is looked up from its start, so its length plays no part.
    """
    starts = ranges.select(*by, (F.col(start) - 1).alias(key), F.col(start), F.col(end))
    found = previous_smaller(points, starts, by, key, [start, end], out_key="_before", out_carry=[start, end])
    return found.where(F.col(key) <= F.col(end)).drop("_before")


def overlapping_intervals(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    left_ends: tuple[str, str],
    right_ends: tuple[str, str],
    width: int,
) -> DataFrame:
    """Interval join: each pair of a left and a right row of one group whose intervals share a point.

    Both kinds of intervals include their ends and are cut into cells of ``width``; a pair meets in the first
    cell that both cover, and only there.  So a group's rows meet only those near them, and a large group
    spreads over many tasks.  Rows with a NULL end meet none.
    """

    def cells(rows: DataFrame, ends: tuple[str, str]) -> DataFrame:
        first, last = (F.floor(F.col(end) / width) for end in ends)
        return rows.where(F.col(ends[0]) <= F.col(ends[1])).withColumn("_cell", F.explode(F.sequence(first, last)))

    met = F.greatest(F.col(left_ends[0]), F.col(right_ends[0]))
    pairs = cells(left, left_ends).join(cells(right, right_ends), [*by, "_cell"])
    return pairs.where((met <= F.least(left_ends[1], right_ends[1])) & (F.floor(met / width) == F.col("_cell"))).drop("_cell")


def rows_in_ranges(
    rows: DataFrame,
    ranges: DataFrame,
    by: Sequence[str],
    key: str,
    start: str,
    end: str,
    *,
    bucket_bits: int = DEFAULT_BUCKET_BITS,
) -> DataFrame:
    """Range join: every row whose ``key`` lies in ``[start, end)`` of a range of the same ``by`` group.

    Each range is cut into the key buckets it covers (``key >> bucket_bits``) and the rows are
    equi-joined on (group, bucket), so a group with many ranges never pairs each of its rows
    with each of its ranges, and a group with most of the rows still spreads over many tasks.
    Output: the row's columns plus the matched range's ``start`` and ``end``.
    """
    by = list(by)
    spans = ranges.where(F.col(end) > F.col(start)).select(
        *by,
        F.col(start),
        F.col(end),
        F.explode(F.sequence(_bucket(start, bucket_bits), F.shiftright(F.col(end) - 1, bucket_bits))).alias("_b"),
    )
    keyed = rows.where(F.col(key).isNotNull()).withColumn("_b", _bucket(key, bucket_bits))
    return (
        keyed.join(spans, [*by, "_b"])
        .where((F.col(key) >= F.col(start)) & (F.col(key) < F.col(end)))
        .drop("_b")
    )
