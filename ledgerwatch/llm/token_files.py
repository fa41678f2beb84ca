"""Token files: whole documents as range-coded blocks of ids, in ascending order of document id.

A token file is a Parquet file whose rows are blocks.  Block rows hold the number of the file's
range of document ids (``part``), the ids that stand before the block in that range (``start``), the
documents (``docs``) with their numbers of ids (``lengths``), and the coded ids (``payload``, see
``range_coder``).  A document never spans two blocks, so any block can be read alone and in any order.

Null and empty texts are documents that hold only the end id.  Rows that share a document id follow
each other, and rows without an id come first.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerwatch.llm.range_coder import decode_block, encode_block
from ledgerwatch.llm.tokens import ID_BYTES, encoder

BLOCK_IDS = 1 << 20
ENCODE_BYTES = 4 << 20


def encoded_texts(batch: pa.RecordBatch, column: str, tokenizer_path: str, end_id: int) -> Iterator[tuple[int, bytes]]:
    """(row, ids with the end id) for each text; some megabytes of texts are encoded at a time."""
    end = np.array([end_id], "<u4").tobytes()
    texts = pc.fill_null(batch.column(column), "")
    groups = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64) // ENCODE_BYTES
    firsts = [0, *(np.flatnonzero(np.diff(groups)) + 1).tolist(), len(texts)]
    for first, after in zip(firsts, firsts[1:]):
        for k, ids in enumerate(encoder(tokenizer_path).encode(texts.slice(first, after - first)), first):
            yield k, ids + end


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int, id_col: str = "doc_id", text_col: str = "text", block_ids: int = BLOCK_IDS) -> None:
    """Encode every text, append ``end_id``, and write the ids to a new folder ``path``."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id").withColumn("part", F.spark_partition_id())
    schema = f"part int, start long, docs array<{kind}>, lengths array<long>, payload binary"

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start, size, docs, held = 0, 0, 0, [], []

        def block() -> pa.RecordBatch:
            payload = encode_block(np.frombuffer(b"".join(held), "<u4"))
            values = [part], [start], [docs], [[len(ids) // ID_BYTES for ids in held]], [payload]
            types = pa.int32(), pa.int64(), pa.list_(id_type), pa.list_(pa.int64()), pa.binary()
            return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, types)], ["part", "start", "docs", "lengths", "payload"])

        for batch in batches:
            id_type = batch.column("id").type
            names = batch.column("id").to_pylist()
            part = batch.column("part")[0].as_py() if batch.num_rows else part
            for k, ids in encoded_texts(batch, "text", tokenizer_path, end_id):
                if held and size + len(ids) > block_ids * ID_BYTES:
                    yield block()
                    start, size, docs, held = start + size // ID_BYTES, 0, [], []
                docs.append(names[k])
                held.append(ids)
                size += len(ids)
        if held:
            yield block()

    ordered.mapInArrow(run, schema).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row (id, start, ids) per document: its ids as little-endian 32-bit numbers, and those before it."""
    blocks = spark.read.parquet(path)
    kind = blocks.schema["docs"].dataType.elementType.simpleString()
    # One row for each file, not for each document, meets in the running total.
    sizes = blocks.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
    before = sizes.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = {name: batch.column(name)[k] for name in batch.schema.names}
                lengths = np.array(row["lengths"].as_py(), np.int64)
                data = decode_block(row["payload"].as_py()).astype("<u4").tobytes()
                ends = np.cumsum(lengths)
                pieces = [data[(end - n) * ID_BYTES : end * ID_BYTES] for end, n in zip(ends.tolist(), lengths.tolist())]
                starts = ends - lengths + row["start"].as_py() + row["before"].as_py()
                yield pa.RecordBatch.from_arrays([row["docs"].values, pa.array(starts), pa.array(pieces, pa.binary())], ["id", "start", "ids"])

    return blocks.join(before, "part").mapInArrow(run, f"id {kind}, start long, ids binary")
