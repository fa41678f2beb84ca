"""Snapshot catalogs: raw snapshot-listing pages parsed into one row per listed snapshot.

A page is valid when its document is one JSON object, with no key repeated, whose ``snapshots`` member is an array.
Invalid pages (for example a listing cut off mid-transfer) are returned separately so a job can
write them to quarantine instead of silently dropping them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_FIELDS = {"snapshot": "string", "indices": "array<string>", "state": "string", "start_time_in_millis": "bigint"}


def split_snapshot_pages(snapshot_pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return (valid pages with their parsed ``listed`` snapshots, invalid pages with a reason)."""
    # Parsers stop after the first JSON value, so a page is put in brackets, where nothing may follow it.
    wrapped = F.try_parse_json(F.concat(F.lit("["), "doc", F.lit("]")))
    alone = F.size(F.try_variant_get(wrapped, "$", "array<variant>")) == 1
    checked = snapshot_pages.withColumn("listed", F.when(alone, F.try_variant_get(wrapped, "$[0].snapshots", "array<variant>")))
    valid = checked.where(F.col("listed").isNotNull()).select("page_id", "listed")
    invalid = checked.where(F.col("listed").isNull()).select(
        "page_id", "repository", "fetched_ms", "doc", F.lit("not a JSON object with a snapshots array").alias("reason")
    )
    return valid, invalid


def load_snapshot_catalog(snapshot_pages: DataFrame) -> DataFrame:
    """One row per snapshot listed on a valid page, names kept exactly.

    A snapshot listed on two pages gives two rows.  A field of another type than expected counts as missing.
    Output: page_id, snapshot, indices (listed order, ``[]`` when empty or missing), state, start_ms.
    """
    valid, _ = split_snapshot_pages(snapshot_pages)
    listed = valid.select("page_id", F.explode("listed").alias("s"))
    fields = listed.select("page_id", *(F.try_variant_get("s", f"$.{name}", kind).alias(name) for name, kind in _FIELDS.items()))
    indices = F.coalesce("indices", F.array().cast("array<string>")).alias("indices")
    return fields.select("page_id", "snapshot", indices, "state", F.col("start_time_in_millis").alias("start_ms"))


def quarantined_pages(snapshot_pages: DataFrame) -> DataFrame:
    """Pages that are not valid snapshot listings, with the reason."""
    return split_snapshot_pages(snapshot_pages)[1]
