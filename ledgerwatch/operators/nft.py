"""Progress of NFT metadata processing: work items per chain, contract and state.

Token rows that agree on (chain, contract, token_id) are copies of one export; operators that
count tokens deduplicate on that key first, which shuffles by the full key and so stays
balanced even when one contract holds most tokens.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import uri_scheme
from ..functions.time import MS_PER_DAY

PROCESSED_STATES = (1, 2, 3, 4)
PENDING_STATES = (0,)
TOKEN_KEY = ["chain", "contract", "token_id"]


def distinct_tokens(nft_tokens: DataFrame) -> DataFrame:
    """One row per token: the copy with the greatest updated_ms (copies are identical)."""
    latest = F.max(F.struct("updated_ms", "state", "block_number", "metadata_uri"))
    return nft_tokens.groupBy(*TOKEN_KEY).agg(latest.alias("_r")).select(
        *TOKEN_KEY, "_r.block_number", "_r.state", "_r.metadata_uri", "_r.updated_ms"
    )


def nft_state_counts(nft_tokens: DataFrame) -> DataFrame:
    """Histogram of items per chain and state, counting non-NULL block numbers.  Output: chain, state, n_items."""
    return nft_tokens.groupBy("chain", "state").agg(F.count("block_number").alias("n_items"))


def nft_progress_check(
    chains: DataFrame,
    nft_tokens: DataFrame,
    processed: Iterable[int] = PROCESSED_STATES,
    pending: Iterable[int] = PENDING_STATES,
) -> DataFrame:
    """Processed and remaining items per listed chain (rows with a block number; 0 when none).

    States outside both sets are in neither total.  Output: chain, processed, remaining.
    """
    counted = F.col("block_number").isNotNull()
    totals = nft_tokens.groupBy("chain").agg(
        F.count(F.when(counted & F.col("state").isin(*list(processed)), F.lit(1))).alias("processed"),
        F.count(F.when(counted & F.col("state").isin(*list(pending)), F.lit(1))).alias("remaining"),
    )
    return (
        chains.select("chain").distinct()
        .join(totals, "chain", "left")
        .select("chain", F.coalesce("processed", F.lit(0)).alias("processed"), F.coalesce("remaining", F.lit(0)).alias("remaining"))
    )


def nft_contract_backlog_topk(nft_tokens: DataFrame, k: int = 10) -> DataFrame:
    """Per chain, the ``k`` contracts with the most pending tokens (ties by contract name).

    Output: chain, rank, contract, pending, processed.
    """
    tokens = nft_tokens.select(*TOKEN_KEY, "state").dropDuplicates(TOKEN_KEY + ["state"])
    per_contract = tokens.groupBy("chain", "contract").agg(
        F.countDistinct(F.when(F.col("state") == 0, F.col("token_id"))).alias("pending"),
        F.countDistinct(F.when(F.col("state").isin(*PROCESSED_STATES), F.col("token_id"))).alias("processed"),
    )
    w = Window.partitionBy("chain").orderBy(F.col("pending").desc(), F.col("contract"))
    return (
        per_contract.where(F.col("pending") > 0)
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("chain", "rank", "contract", "pending", "processed")
    )


def nft_pending_age(nft_tokens: DataFrame) -> DataFrame:
    """Pending tokens per chain by age against the table's newest update: '<1d', '1-7d', '>7d'.

    Output: chain, bucket, tokens.
    """
    as_of = nft_tokens.select(F.max("updated_ms")).scalar()
    age = as_of - F.col("updated_ms")
    bucket = F.when(age < MS_PER_DAY, "<1d").when(age < 7 * MS_PER_DAY, "1-7d").otherwise(">7d")
    pending = nft_tokens.where(F.col("state") == 0).select(*TOKEN_KEY, "updated_ms").distinct()
    return (
        pending.withColumn("bucket", bucket)
        .groupBy("chain", "bucket")
        .agg(F.countDistinct("contract", "token_id").alias("tokens"))
    )


def nft_uri_scheme_mix(nft_tokens: DataFrame) -> DataFrame:
    """Tokens per chain, state and metadata URI scheme.  Output: chain, state, scheme, tokens."""
    rows = nft_tokens.select(*TOKEN_KEY, "state", uri_scheme(F.col("metadata_uri")).alias("scheme")).distinct()
    return rows.groupBy("chain", "state", "scheme").agg(F.countDistinct("contract", "token_id").alias("tokens"))


def nft_dedup_latest(nft_tokens: DataFrame) -> DataFrame:
    """One row per token with its latest values.  Output: the token table's columns."""
    return distinct_tokens(nft_tokens).select(
        "chain", "contract", "token_id", "block_number", "state", "metadata_uri", "updated_ms"
    )


def merge_tokens(target: DataFrame, export: DataFrame) -> DataFrame:
    """Upsert an export into a one-row-per-token table by key, the newest update winning."""
    cols = ["chain", "contract", "token_id", "block_number", "state", "metadata_uri", "updated_ms"]
    return nft_dedup_latest(target.select(*cols).unionByName(export.select(*cols)))
