"""Token counts: an exact histogram of encoded lengths answers every question about context limits.

Each text is encoded once and only its length is kept.  The histogram has one row for each length
that occurs.  Sums over all longer lengths then give, for each length taken as a context limit, how many texts
fit, how many ids remain after cutting, and at which quantile the limit lies.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.llm.storage import stored
from ledgerwatch.llm.token_files import encoded_texts
from ledgerwatch.llm.tokens import ID_BYTES

SPAN = 1 << 12


def encoded_lengths(docs: DataFrame, tokenizer_path: str, end_id: int, text_col: str = "text") -> DataFrame:
    """(n_tokens) for each row, with the end id; null texts hold only that."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([len(ids) // ID_BYTES for _, ids in encoded_texts(batch, "text", tokenizer_path, end_id)], pa.int64())], ["n_tokens"])

    return docs.select(F.col(text_col).cast("string").alias("text")).mapInArrow(run, "n_tokens long")


def length_histogram(lengths: DataFrame, limits: Sequence[int] = ()) -> DataFrame:
    """One row for each length in column ``n_tokens`` and each of ``limits``, in ascending order, seen as a context limit.

    ``n_docs`` texts have this length; ``n_longer`` are longer; ``total_tokens`` are all ids of the corpus;
    ``truncated_tokens`` are left if every text is cut to this length; ``quantile`` is the share of
    texts that are no longer than this.  An empty table gives no rows.
    """
    counted = lengths.groupBy("n_tokens").agg(F.count("*").alias("n_docs"))
    asked = lengths.sparkSession.createDataFrame([(limit, 0) for limit in limits], "n_tokens long, n_docs long")
    counts = stored(counted.unionByName(asked).groupBy("n_tokens").agg(F.sum("n_docs").alias("n_docs")), "length-counts")  # read twice below
    counts = counts.withColumn("span", F.floor(F.col("n_tokens") / SPAN))
    # The running sums go over spans of lengths first, so that no task needs the whole histogram.
    spans = counts.groupBy("span").agg(F.sum("n_docs").alias("docs"), F.sum(F.col("n_docs") * F.col("n_tokens")).alias("tokens"))
    above, all_spans = Window.orderBy(F.desc("span")), Window.partitionBy()
    spans = spans.select(
        "span",
        (F.sum("docs").over(above) - F.col("docs")).alias("docs_above"),
        (F.sum("tokens").over(above) - F.col("tokens")).alias("tokens_above"),
        F.sum("docs").over(all_spans).alias("all_docs"),
        F.sum("tokens").over(all_spans).alias("total_tokens"),
    )
    longer = Window.partitionBy("span").orderBy(F.desc("n_tokens"))
    suffix = counts.join(spans, "span").select(
        "n_tokens",
        "n_docs",
        (F.col("docs_above") + F.sum("n_docs").over(longer) - F.col("n_docs")).alias("n_longer"),
        (F.col("tokens_above") + F.sum(F.col("n_docs") * F.col("n_tokens")).over(longer) - F.col("n_docs") * F.col("n_tokens")).alias("longer_tokens"),
        "all_docs",
        "total_tokens",
    )
    return suffix.where("all_docs > 0").select(
        "n_tokens",
        "n_docs",
        "n_longer",
        "total_tokens",
        (F.col("total_tokens") - F.col("longer_tokens") + F.col("n_longer") * F.col("n_tokens")).alias("truncated_tokens"),
        (1 - F.col("n_longer") / F.col("all_docs")).alias("quantile"),
    )
