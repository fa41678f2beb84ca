"""Packing documents into training sequences by the sum-of-squares rule.

Texts longer than a sequence are cut into whole sequences, with the shorter rest first.  Each piece
then goes where the sum, over all gap lengths, of the squared number of open sequences with that gap
becomes smallest.  Pieces come longest first.  Sequences that stay open are then emptied and packed
again in the same way, as long as that saves any, and a last time into the tightest gaps.

Pieces are dealt to groups of about ``group_pieces``; each group is packed alone, in one task, and
leaves a few open sequences at most.  Only the lengths and the columns given travel to the groups.

Null and empty texts are pieces that hold only the end id.  Repeated rows are packed each.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.storage import stored
from ledgerwatch.llm.token_files import encoded_texts
from ledgerwatch.llm.tokens import ID_BYTES

SEQUENCE_IDS = 1024
GROUP_PIECES = 200_000
_GROUP_SEQUENCES = 1 << 32


def cut_texts(docs: DataFrame, tokenizer_path: str, end_id: int, id_col: str = "doc_id", text_col: str = "text", capacity: int = SEQUENCE_IDS, with_ids: bool = False) -> DataFrame:
    """One row (id, piece, start, length, checksum) for each piece, and its ``ids`` if asked for.

    The checksum is the CRC-32 of the piece's ids as little-endian unsigned 32-bit numbers.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    names = ["id", "piece", "start", "length", "checksum"] + ["ids"] * with_ids
    types = [pa.int32(), pa.int64(), pa.int64(), pa.int64()] + [pa.binary()] * with_ids

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, rows_of = [], []
            for row, ids in encoded_texts(batch, "text", tokenizer_path, end_id):
                n = len(ids) // ID_BYTES
                edges = [0, *range((n - 1) % capacity + 1, n + 1, capacity)]
                for piece, (a, b) in enumerate(zip(edges, edges[1:])):
                    part = ids[a * ID_BYTES : b * ID_BYTES]
                    found.append((piece, a, b - a, zlib.crc32(part), part)[: len(types)])
                    rows_of.append(row)
            columns = zip(*found) if found else [[]] * len(types)
            yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(rows_of, pa.int64())), *(pa.array(c, t) for c, t in zip(columns, types))], names)

    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, piece int, start long, length long, checksum long" + ", ids binary" * with_ids)


def _place(lengths: np.ndarray, capacity: int, tightest: bool = False) -> np.ndarray:
    """A sequence number for each piece; the lengths are packed in the order given.

    By the sum of squares, or into the ``tightest`` gap that is long enough.
    """
    count = np.zeros(capacity + 1, np.int64)  # open sequences by gap
    at_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    where, sequences = np.empty(len(lengths), np.int64), 0
    for k, length in enumerate(lengths.tolist()):
        if length == capacity:
            where[k], sequences = sequences, sequences + 1
            continue
        before = count[length:capacity]  # by the gap that would be left
        change = 2 * (count[: capacity - length] - before) + 2
        change[before == 0] = np.iinfo(np.int64).max
        if before[0]:
            change[0] = 1 - 2 * before[0]  # a full sequence no longer counts
        gap = int((before > 0 if tightest else -change).argmax())
        if before[gap] and (tightest or change[gap] < 2 * count[capacity - length] + 1):
            count[length + gap] -= 1
            where[k] = at_gap[length + gap].pop()
        else:
            gap = capacity - length
            where[k], sequences = sequences, sequences + 1
        if gap:
            count[gap] += 1
            at_gap[gap].append(int(where[k]))
    return where


def pack_lengths(lengths: np.ndarray, capacity: int = SEQUENCE_IDS) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset for each length, all between 1 and ``capacity``."""
    order = np.argsort(-lengths, kind="stable")
    where = np.empty(len(lengths), np.int64)
    where[order] = _place(lengths[order], capacity)
    tightest = False
    while len(where):
        full = np.bincount(where, lengths) == capacity
        left = order[~full[where[order]]]
        again = _place(lengths[left], capacity, tightest)
        if len(left) == 0 or again.max() + 1 >= np.count_nonzero(~full):
            if tightest:
                break
            tightest = True
            continue
        number = np.cumsum(full) - 1
        where = np.where(full[where], number[where], 0)
        where[left] = again + np.count_nonzero(full)
    by_sequence = np.lexsort((-lengths, where))
    ends = np.cumsum(lengths[by_sequence])
    starts = ends - lengths[by_sequence]
    first = np.searchsorted(where[by_sequence], where[by_sequence])
    offsets = np.empty(len(lengths), np.int64)
    offsets[by_sequence] = starts - starts[first]
    return where, offsets


def pack(pieces: DataFrame, capacity: int = SEQUENCE_IDS, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """``pieces`` with a ``sequence_id`` and the ``offset`` of each piece in its sequence.

    A group travels to its task with all columns of ``pieces``; with ids among them, give a smaller
    ``group_pieces``.
    """
    pieces = stored(pieces, "pieces")  # encoded once, and counted from the files' own figures
    groups = max(1, round(pieces.count() / group_pieces))
    dealt = pieces.withColumn("sequence_id", F.pmod(F.xxhash64("id", "piece"), F.lit(groups))).withColumn("offset", F.lit(0).cast("long"))

    def run(group: pa.Table) -> pa.Table:
        group = group.sort_by([("id", "ascending"), ("piece", "ascending")])
        where, offsets = pack_lengths(group.column("length").to_numpy(), capacity)
        numbers = pa.array(group.column("sequence_id").to_numpy() * _GROUP_SEQUENCES + where)
        return group.set_column(group.num_columns - 2, "sequence_id", numbers).set_column(group.num_columns - 1, "offset", pa.array(offsets))

    return dealt.groupBy("sequence_id").applyInArrow(run, dealt.schema)


def pack_texts(docs: DataFrame, tokenizer_path: str, end_id: int, id_col: str = "doc_id", text_col: str = "text", capacity: int = SEQUENCE_IDS) -> DataFrame:
    """Where each piece of each text stands: (id, piece, start, length, checksum, sequence_id, offset)."""
    return pack(cut_texts(docs, tokenizer_path, end_id, id_col, text_col, capacity), capacity)


def packed_sequences(docs: DataFrame, tokenizer_path: str, end_id: int, id_col: str = "doc_id", text_col: str = "text", capacity: int = SEQUENCE_IDS) -> DataFrame:
    """The training sequences themselves: (sequence_id, ids), the ids as little-endian 32-bit numbers."""
    placed = pack(cut_texts(docs, tokenizer_path, end_id, id_col, text_col, capacity, with_ids=True), capacity, GROUP_PIECES // 10)
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda whole, part: F.concat(whole, part["ids"]))
    return placed.groupBy("sequence_id").agg(joined.alias("ids"))
