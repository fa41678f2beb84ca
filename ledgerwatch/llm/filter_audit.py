"""What each document filter removes, depending on where it stands among the others.

Five filters judge whole texts.  A document's fate under any order of the filters depends only on the set
of filters that it fails, so documents are first counted by part and by that set, at most 32 cells a part.
Each cell is then folded over all 120 orders with ``transform`` and ``aggregate``, and the structs that
this gives are summed place by place over the cells of a part.

Words are runs of characters other than ``\\x20`` and ``\\x09-\\x0D``.  A document fails

* A with fewer than 100 words,
* B with fewer than 80 distinct words in 100,
* C with more than 10 capitals (A-Z) in 100 code points,
* D with any of ``#$%&*|``,
* E if a smaller id has the same text, removed or not.

A null text is an empty text, so all but the one with the smallest id fail E.  Copies that share the
smallest id, which repeated rows do, all pass E; a null id is greater than every other.  A null part
is the part ''.  An empty table gives no rows.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FILTERS = "ABCDE"
ORDERS = ["".join(order) for order in permutations(FILTERS)]
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def _text_failures(texts: DataFrame) -> DataFrame:
    """``texts`` with ``fails``, the letters of the filters A to D that each text fails, as one string."""
    words = F.filter(F.split("text", "[ \\t-\\r]+"), lambda word: word != "")
    capitals = F.char_length(F.regexp_replace("text", "[^A-Z]+", "")).cast("long")
    split = texts.withColumn("words", words)
    sized = split.withColumns({"n_words": F.size("words"), "n_distinct": F.size(F.array_distinct("words")), "capitals": capitals})
    failing = {
        "A": F.col("n_words") < 100,
        "B": 100 * F.col("n_distinct") < 80 * F.col("n_words"),
        "C": 100 * F.col("capitals") > 10 * F.char_length("text"),
        "D": F.col("text").rlike("[#$%&*|]"),
    }
    return sized.withColumn("fails", F.concat(*(F.when(failed, letter).otherwise("") for letter, failed in failing.items())))


def failure_cells(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang") -> DataFrame:
    """Documents counted by part and set of failed filters.  Output: part, fails, n, good, toxic.

    ``labels`` holds the id, ``quality`` and ``toxic``; a document is good or toxic if any of its labels
    says 1.  Only digests and letters leave the scan, never texts.
    """
    texts = docs.select(
        F.col(id_col).alias("id"),
        F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"),
    )
    judged = _text_failures(texts).select("id", "part", F.unhex(F.sha2("text", 256)).alias("digest"), "fails")
    marks = labels.groupBy(F.col(id_col).alias("id")).agg(
        F.max((F.col("quality") == 1).cast("long")).alias("good"), F.max((F.col("toxic") == 1).cast("long")).alias("toxic")
    )
    known = judged.join(marks, "id", "left").na.fill(0, ["good", "toxic"])
    # Equal rows meet first, then the copies of a text: what is left of a text is a few rows, however often it was copied.
    rows = known.groupBy("id", "digest", "part", "fails", "good", "toxic").agg(F.count("*").alias("n"))
    first = F.struct(F.col("id").isNull().alias("last"), F.col("id"), F.col("n"))
    groups = rows.groupBy("digest", "part", "fails", "good", "toxic").agg(F.sum("n").alias("n"), F.min(first).alias("first"))
    least = F.min(F.struct("first.last", "first.id")).over(Window.partitionBy("digest"))
    new = F.when(F.struct("first.last", "first.id").eqNullSafe(least), F.col("first.n")).otherwise(0)
    split = F.array(F.struct("fails", F.col("new").alias("n")), F.struct(F.concat("fails", F.lit("E")).alias("fails"), (F.col("n") - F.col("new")).alias("n")))
    cells = groups.withColumn("new", new).select("part", "good", "toxic", F.inline(split)).where("n > 0")
    return cells.groupBy("part", "fails").agg(F.sum("n").alias("n"), F.sum(F.col("good") * F.col("n")).alias("good"), F.sum(F.col("toxic") * F.col("n")).alias("toxic"))


def _steps(order: Column) -> Column:
    """The figures of one cell at each step of an order.

    A document with k failures is removed by each of those filters in 120 / k of all orders: the first of
    them takes it, and each is as often the first.
    """
    n, fails, none = F.col("n"), F.col("fails"), F.lit(0).cast("long")
    share = F.when(fails == "", 0).otherwise(len(ORDERS) / F.char_length(fails)).cast("long")

    def step(done: Column, letter: Column) -> Column:
        failing = F.contains(fails, letter)
        removed = failing & ~done["gone"]
        figures = F.struct(
            F.when(done["gone"] | failing, none).otherwise(n).alias("kept"),
            F.when(removed, n).otherwise(none).alias("removed"),
            F.when(failing & done["gone"], n).otherwise(none).alias("redundant"),
            F.when(fails == letter, n).otherwise(none).alias("unique_fails"),
            F.when(removed, F.col("good")).otherwise(none).alias("good_lost"),
            F.when(removed, F.col("toxic")).otherwise(none).alias("toxic_lost"),
            F.when(failing, n * share).otherwise(none).alias("shapley"),
        )
        return F.struct((done["gone"] | failing).alias("gone"), F.concat(done["steps"], F.array(figures)).alias("steps"))

    kind = f"array<struct<{','.join(f'{name}:bigint' for name in COUNTS)}>>"
    start = F.struct(F.lit(False).alias("gone"), F.array().cast(kind).alias("steps"))
    return F.aggregate(F.split(order, ""), start, step, lambda done: done["steps"])


def filter_interactions(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang") -> DataFrame:
    """What each filter removes at each step of each order, for every part of ``docs``.

    Output: part, filter_order, step (from 1), and document counts: kept after the step, removed by it,
    redundant (failing its filter, but removed before), unique_fails (failing no other filter), good_lost and
    toxic_lost among those removed, and shapley (removed by the step's filter, summed over all orders).
    """
    cells = failure_cells(docs, labels, id_col, text_col, part_col)
    orders = F.array(*map(F.lit, ORDERS))
    folded = cells.select("part", F.posexplode(F.flatten(F.transform(orders, _steps))).alias("place", "figures"))
    sums = folded.groupBy("part", "place").agg(*(F.sum(f"figures.{name}").alias(name) for name in COUNTS))
    order = F.element_at(orders, (F.col("place") / len(FILTERS)).cast("int") + 1)
    return sums.select("part", order.alias("filter_order"), (F.col("place") % len(FILTERS) + 1).cast("int").alias("step"), *COUNTS)
