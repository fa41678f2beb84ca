"""Removing passages that an earlier document holds, found by difference-cover anchors.

A passage is a window of ``width`` consecutive words.  The positions with a remainder of 0, 1 or 3 modulo
7 form a difference cover: for any two positions there is a shift below 7 that moves both onto it.  So
two equal windows always share an equal anchor, a run of ``width`` - 6 words that begins on the cover in
both documents.  Only anchors, three for every seven words, are compared over the whole corpus.
Around those found in two documents or more, the full windows are then compared in the same way.

To compare, each task keeps the smallest document id for each hash that it has seen, and sends it to the
hash's bucket as packed arrays; a passage that a third of all documents hold so reaches its bucket once
for each batch of texts.  Buckets answer with the hashes that matter, packed again by document bucket.

Words are runs of characters other than ASCII white space.  Hashes have 64 bits.  Ids must be whole
numbers.  Null texts have no words.  Rows that share an id are one document, and rows without an id
lose nothing and cause no removal.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.words import covered, window_hashes, word_hashes

WIDTH = 13
PERIOD = 7
BUCKET_BYTES = 64 << 20  # text whose hashes share a bucket; they take about as much room
COVER = np.isin(np.arange(PERIOD), [0, 1, 3])
_PARCEL = "bucket int, answered boolean, ids binary, hashes binary"


def _anchors(hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the anchors of a text with at least one window."""
    if len(hashes) < width:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    windows = window_hashes(hashes, width - PERIOD + 1)
    places = np.flatnonzero(np.resize(COVER, len(windows)))
    return places, windows[places]


def _judge(ids: np.ndarray, hashes: np.ndarray, whole_group: bool) -> tuple[np.ndarray, ...]:
    """Sorted ids and hashes, which of them come first for their hash, and which are answered.

    Answered are hashes of a document if a smaller id also has them, or, for a ``whole_group``, if any
    other id has them.
    """
    order = np.lexsort((ids, hashes))
    ids, hashes = ids[order], hashes[order]
    first = np.ones(len(ids), bool)
    first[1:] = hashes[1:] != hashes[:-1]
    group = np.cumsum(first) - 1
    answered = ids != ids[first][group]
    if whole_group and len(ids):
        answered = (np.bincount(group, answered) > 0)[group]
    return ids, hashes, first, answered


def _parcels(*parts: tuple[np.ndarray, bool, np.ndarray, np.ndarray]) -> pa.RecordBatch:
    """One row for each bucket of each part (buckets, answered, ids, hashes), with its ids and hashes packed."""
    rows = []
    for bucket, answered, ids, hashes in parts:
        order = np.lexsort((ids, bucket))  # neighbouring ids compress well
        bucket, ids, hashes = bucket[order], ids[order], hashes[order]
        edges = np.flatnonzero(np.diff(bucket, prepend=-1, append=-1)).tolist() if len(bucket) else []
        rows += [(int(bucket[a]), answered, ids[a:b].tobytes(), hashes[a:b].tobytes()) for a, b in zip(edges, edges[1:])]
    types = {"bucket": pa.int32(), "answered": pa.bool_(), "ids": pa.binary(), "hashes": pa.binary()}
    columns = zip(*rows) if rows else [[]] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types.values())], list(types))


def _unpacked(parcels: pa.Table, answered: bool) -> tuple[np.ndarray, np.ndarray]:
    chosen = parcels.filter(parcels.column("answered") if answered else pc.invert(parcels.column("answered")))
    return tuple(np.frombuffer(b"".join(chosen.column(name).to_pylist()), kind) for name, kind in (("ids", np.int64), ("hashes", np.uint64)))


def _bucket_count(rows: DataFrame, bucket_bytes: int) -> int:
    """One bucket for each shuffle partition, or more if that would give a bucket over ``bucket_bytes`` of text."""
    size = rows.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    return max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // bucket_bytes))


def _shared_hashes(rows: DataFrame, find: Callable[[dict], np.ndarray], whole_group: bool, buckets: int) -> DataFrame:
    """(id, hashes) for the documents that share hashes, among those that ``find`` gives for each row.

    A task holds one of the ``buckets`` at a time.
    """

    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """To each hash's bucket its first holder, and to each document's what this batch can answer."""
        for batch in batches:
            found = [find(row) for row in _rows(batch)]
            ids = np.repeat(batch.column("id").to_numpy(), [len(x) for x in found])
            ids, hashes, first, answered = _judge(ids, np.concatenate([np.empty(0, np.uint64), *found]), whole_group)
            by_hash = (hashes[first] >> np.uint64(20)).astype(np.int64) % buckets
            yield _parcels((by_hash, False, ids[first], hashes[first]), (ids[answered] % buckets, True, ids[answered], hashes[answered]))

    def answer(parcels: pa.Table) -> pa.Table:
        ids, hashes, _, answered = _judge(*_unpacked(parcels, False), whole_group)
        known_ids, known_hashes = _unpacked(parcels, True)
        ids, hashes = np.concatenate([ids[answered], known_ids]), np.concatenate([hashes[answered], known_hashes])
        return pa.Table.from_batches([_parcels((ids % buckets, True, ids, hashes))])

    def deliver(parcels: pa.Table) -> pa.Table:
        ids, hashes = _unpacked(parcels, True)
        order = np.argsort(ids, kind="stable")
        ids, hashes = ids[order], hashes[order]
        starts = np.flatnonzero(np.diff(ids, prepend=ids[0] - 1))
        offsets = pa.array(np.append(starts, len(ids)), pa.int32())
        return pa.table({"id": pa.array(ids[starts]), "hashes": pa.ListArray.from_arrays(offsets, pa.array(hashes.view(np.int64)))})

    answers = rows.mapInArrow(send, _PARCEL).groupBy("bucket").applyInArrow(answer, _PARCEL)
    return answers.groupBy("bucket").applyInArrow(deliver, "id long, hashes array<long>")


def _rows(batch: pa.RecordBatch) -> Iterator[dict]:
    hashes = batch.column("hashes") if "hashes" in batch.schema.names else None
    for k, text in enumerate(batch.column("text")):
        known = hashes[k].values if hashes is not None else None
        yield {"data": (text.as_py() or "").encode(), "hashes": np.empty(0, np.uint64) if known is None else known.to_numpy().view(np.uint64)}


def without_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = WIDTH, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """(id, text, n_words, n_removed) for each row: its words joined by single spaces, without each word
    that lies in a window of ``width`` words that also begins in a document with a smaller id.

    Windows are judged on the texts as given, not on what is left of them.
    """
    if width < PERIOD:
        raise ValueError(f"a window needs at least {PERIOD} words")
    every = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    rows = every.where("id is not null")
    buckets = _bucket_count(rows, bucket_bytes)

    def anchors(row: dict) -> np.ndarray:
        return _anchors(word_hashes(row["data"]), width)[1]

    def windows(row: dict) -> np.ndarray:
        """The hashes of all windows that contain a shared anchor."""
        hashes = word_hashes(row["data"])
        places, found = _anchors(hashes, width)
        places = places[np.isin(found, row["hashes"])]
        near = np.zeros(len(hashes) - width + 1, bool)
        for shift in range(PERIOD):
            starts = places - shift
            near[starts[(starts >= 0) & (starts < len(near))]] = True
        return window_hashes(hashes, width)[near]

    def clean(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, n_words, n_removed = [], [], []
            for row in _rows(batch):
                words, removed = row["data"].split(), 0
                n_words.append(len(words))
                if len(row["hashes"]):
                    starts = np.flatnonzero(np.isin(window_hashes(word_hashes(row["data"]), width), row["hashes"]))
                    marked = covered(len(words), starts, width)
                    removed = int(marked.sum())
                    words = compress(words, (~marked).tolist())
                n_removed.append(removed)
                texts.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(texts, pa.string()), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())], ["id", "text", "n_words", "n_removed"])

    # Both joins deal the texts out by id in the same way, so that they are shuffled once.
    near = rows.join(_shared_hashes(rows, anchors, True, buckets), "id")
    repeated = _shared_hashes(near, windows, False, buckets)
    result = "id long, text string, n_words long, n_removed long"
    cleaned = rows.join(repeated, "id", "left").mapInArrow(clean, result)
    return cleaned.unionByName(every.where("id is null").withColumn("hashes", F.lit(None).cast("array<long>")).mapInArrow(clean, result))
