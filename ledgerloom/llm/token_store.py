"""A compact store of token ids: frequency ranks of one to four bytes, with the byte counts kept apart.

A store is a Parquet dataset with one row per block of whole documents, so
Spark's own commit, listing and splitting apply to it on any file system. A
block lists its ids by falling frequency (``ranks``). Each id is written as its
place in that list in as few bytes as hold it (``data``); ``control`` has two
bits per id for the byte count. A reader looks the counts up in a table for
four ids at a time, so decoding is array work without a loop over ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.llm.byte_bpe import byte_bpe

BLOCK_IDS = 1 << 20
BLOCKS = "shard int, block int, doc_ids array<bigint>, lengths array<bigint>, ranks binary, control binary, data binary"
DOCUMENTS = "shard int, block int, doc_id bigint, offset bigint, n_tokens bigint, ids binary"

# Of each control byte: the byte counts of its four ids.
COUNTS = ((np.arange(256)[:, None] >> np.array([0, 2, 4, 6])) & 3) + 1
MASKS = np.array([0, 0xFF, 0xFFFF, 0xFFFFFF, 0xFFFFFFFF], dtype=np.uint32)


def pack_ids(ids: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """(ranks, control, data) of the ids of one block."""
    found, code, times = np.unique(ids, return_inverse=True, return_counts=True)
    order = np.argsort(-times, kind="stable")
    place = np.empty(len(found), dtype="<u4")
    place[order] = np.arange(len(found))
    value = place[code]
    extra = (value >= 1 << 8).astype(np.uint8) + (value >= 1 << 16) + (value >= 1 << 24)
    padded = np.zeros(-(-len(value) // 4) * 4, dtype=np.uint8)
    padded[: len(value)] = extra
    control = (padded.reshape(-1, 4) << np.array([0, 2, 4, 6], dtype=np.uint8)).sum(axis=1, dtype=np.uint8)
    data = value.view(np.uint8).reshape(-1, 4)[np.arange(4) <= extra[:, None]]
    return found[order].astype("<u4").tobytes(), control.tobytes(), data.tobytes()


def unpack_ids(ranks: bytes, control: bytes, data: bytes, n: int) -> np.ndarray:
    counts = COUNTS[np.frombuffer(control, dtype=np.uint8)].reshape(-1)[:n]
    padded = np.frombuffer(data + bytes(4), dtype=np.uint8)
    read = np.ndarray(shape=(len(padded) - 3,), dtype="<u4", buffer=padded, strides=(1,))
    return np.frombuffer(ranks, dtype="<u4")[read[np.cumsum(counts) - counts] & MASKS[counts]]


def write_store(docs: DataFrame, path: str, vocabulary: str, end_id: int) -> None:
    """Writes the ids of every text to ``path`` in ascending doc_id order, ``end_id`` after each document.

    A null text counts as empty, so it holds the end id alone. Documents are
    dealt by ranges of doc_id, which keeps the order across shards.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, block = TaskContext.get().partitionId(), 0
        for batch in batches:
            at = 0
            for ids, bounds in byte_bpe(vocabulary).encode(batch.column(1), end_id):
                first = 0
                while first < len(bounds) - 1:
                    end = min(max(first + 1, int(np.searchsorted(bounds, bounds[first] + BLOCK_IDS, side="right")) - 1), len(bounds) - 1)
                    ranks, control, data = pack_ids(ids[bounds[first] : bounds[end]])
                    row = [shard, block, batch.column(0).slice(at + first, end - first).to_pylist(), np.diff(bounds[first : end + 1]).tolist(), ranks, control, data]
                    yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, types)], names=names)
                    first, block = end, block + 1
                at += len(bounds) - 1

    names = [x.split()[0] for x in BLOCKS.split(", ")]
    types = [pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.binary(), pa.binary()]
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(blocks, BLOCKS).write.parquet(path)


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a store: doc_id, start (ids of all documents before it), n_tokens and ids (little-endian, 32 bits each)."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                lengths = np.array(row["lengths"], dtype=np.int64)
                ends = np.cumsum(lengths)
                ids = unpack_ids(row["ranks"], row["control"], row["data"], int(ends[-1]))
                own = pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer((np.append(0, ends) * 4).astype(np.int32)), pa.py_buffer(ids)])
                same = [pa.array(np.full(len(ends), row[k], dtype=np.int32)) for k in ("shard", "block")]
                yield pa.RecordBatch.from_arrays([*same, pa.array(row["doc_ids"], pa.int64()), pa.array(ends - lengths), pa.array(lengths), own], names=names)

    names = [x.split()[0] for x in DOCUMENTS.split(", ")]
    blocks = spark.read.schema(BLOCKS).parquet(path)
    size = F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)
    sizes = blocks.select("shard", "block", size.alias("size"))
    # A running sum within each shard, and one over the shards, which are few.
    shards = sizes.groupBy("shard").agg(F.sum("size").alias("size"))
    base = F.coalesce(F.sum("size").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    within = F.coalesce(F.sum("size").over(Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    before = sizes.select("shard", "block", within.alias("within")).join(shards.select("shard", base.alias("base")), "shard")
    found = blocks.mapInArrow(documents, DOCUMENTS).join(before, ["shard", "block"])
    return found.select("doc_id", (F.col("base") + F.col("within") + F.col("offset")).alias("start"), "n_tokens", "ids")
