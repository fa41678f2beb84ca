"""Near-duplicate groups by SimHash fingerprints and covering locality-sensitive hashing.

A fingerprint bit is 1 if it is set in over half the hashes of a text's word shingles.  Fingerprints
within ``radius`` differing bits are linked, and linked documents form a group.

Every bit position gets a nonzero vector of radius + 1 bits, and each nonzero vector v makes a table
whose mask keeps the positions with an odd inner product with v.  The positions in which two
fingerprints within the radius differ give at most ``radius`` equations, so some v solves all of them
and its mask leaves out all those positions: the pair meets in that table, always.

Copies are grouped first, so a table holds each fingerprint once.  A bucket of more than
``BUCKET_ROWS`` fingerprints is cut into parts, and every two parts are compared in a task of their
own.  A comparison returns links that span what it found, never all pairs.

Null and empty texts have fingerprint zero and are linked like any other.  Repeated rows are copies.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.components import connected_components
from ledgerwatch.llm.storage import stored

BITS = 64
HASH_SEED = 42
BUCKET_ROWS = 4096


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The 64-bit fingerprint of a whole text; zero if it has no words."""
    words = (text or "").encode().lower().split()  # bytes.lower() changes A-Z alone
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words])
    starts = (ends - [len(word) + 1 for word in words])[: max(1, len(words) - shingle_words + 1)].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a:b], HASH_SEED) for a, b in zip(starts, (ends[min(shingle_words, len(words)) - 1 :] - 1).tolist())]
    bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1)
    return int.from_bytes(np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """(id, print) for each row; the print is a signed long with the fingerprint's bits."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(text.as_py(), shingle_words) for text in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(prints.view(np.int64))], ["id", "print"])

    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, print long")


def covering_masks(radius: int) -> list[int]:
    """Masks such that any two fingerprints within the radius agree on all bits of at least one."""
    vectors = 2 ** (radius + 1) - 1
    return [sum(1 << bit for bit in range(BITS) if ((bit % vectors + 1) & v).bit_count() % 2) for v in range(1, vectors + 1)]


def spanning_links(bucket: np.ndarray, prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join what lies within the radius in each bucket; equal buckets are adjacent."""
    n = len(prints)
    root = np.arange(n)

    def find(k: int) -> int:
        while root[k] != k:
            root[k] = root[root[k]]
            k = int(root[k])
        return k

    shift, left = 1, np.arange(n)
    while True:
        left = left[left + shift < n]
        left = left[bucket[left] == bucket[left + shift]]
        if not len(left):
            break
        close = left[(np.bitwise_count(prints[left] ^ prints[left + shift]) <= radius) & (root[left] != root[left + shift])]
        for k in close.tolist():
            a, b = find(k), find(k + shift)
            root[max(a, b)] = min(a, b)
        if len(close):
            while not np.array_equal(root, root[root]):
                root = root[root]
        shift += 1
    members = np.flatnonzero(root != np.arange(n))
    return prints[members], prints[root[members]]


def close_links(prints: DataFrame, radius: int, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints in column ``print`` within the radius."""
    tables = F.explode(F.array(*(F.struct(F.lit(k).alias("table"), F.col("print").bitwiseAND(F.lit(mask - (mask >> 63 << 64))).alias("key")) for k, mask in enumerate(covering_masks(radius)))))
    keyed = prints.select("print", tables.alias("t")).select("print", "t.table", "t.key")
    full = keyed.groupBy("table", "key").count().where("count > 1").withColumn("parts", F.ceil(F.col("count") / bucket_rows).cast("int"))
    shared = keyed.join(full.drop("count"), ["table", "key"]).withColumn("own", F.pmod(F.xxhash64("print"), F.col("parts")).cast("int"))
    paired = shared.select("table", "key", "print", "own", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
    paired = paired.select(F.xxhash64("table", "key", F.least("own", "other"), F.greatest("own", "other")).alias("bucket"), "print")
    dealt = paired.repartition("bucket").sortWithinPartitions("bucket", "print")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.empty(0, np.int64)] * 2
        for last, batch in _with_last(batches):
            if batch is not None:
                held = [np.concatenate([old, new.to_numpy(zero_copy_only=False)]) for old, new in zip(held, batch.columns)]
            end = len(held[0]) if last else int(np.searchsorted(held[0], held[0][-1])) if len(held[0]) else 0  # the last bucket may go on
            a, b = spanning_links(held[0][:end], held[1][:end].view(np.uint64), radius)
            held = [x[end:] for x in held]
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    return dealt.mapInArrow(run, "a long, b long")


def _with_last(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[bool, pa.RecordBatch | None]]:
    for batch in batches:
        yield False, batch
    yield True, None


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """(id, print, group) for each row, where the group is the smallest id among all linked documents."""
    prints = stored(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    distinct = stored(prints.groupBy("print").agg(F.min("id").alias("first")), "distinct-fingerprints")
    linked = connected_components(close_links(distinct.select("print"), radius)).withColumnRenamed("node", "print")
    labelled = distinct.join(linked, "print", "left").select("print", "first", F.coalesce("component", "print").alias("component"))
    groups = labelled.groupBy("component").agg(F.min("first").alias("group"))
    return prints.join(labelled.join(groups, "component").select("print", "group"), "print").select("id", "print", "group")


def one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """``docs`` with only the document of smallest id of each near-duplicate group, all columns as they are.

    Rows without an id stay, and so do repeated rows of the document that is kept.
    """
    groups = near_duplicate_groups(docs, id_col, text_col, shingle_words, radius)
    copies = groups.where(F.col("id") != F.col("group")).select(F.col("id").alias(id_col)).distinct()
    return docs.join(copies, id_col, "left_anti").select(*docs.columns)
