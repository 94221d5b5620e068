"""Packing token sequences into as few fixed-size sequences as possible.

Only the lengths decide where a piece goes, and there are at most ``capacity``
of them. The plan is therefore made on counts per length: pieces longer than a
third of the capacity fit at most twice into a sequence, so the longest takes
the longest partner that fits; shorter ones go where they leave the smallest
gap. The plan's size depends on the capacity alone. Every piece then finds its
place by its number among the pieces of its length, which Spark counts in
parallel.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.byte_bpe import byte_bpe
from ledgerloom.llm.chunks import ragged

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


def token_pieces(docs: DataFrame, vocabulary: str, end_id: int, capacity: int) -> DataFrame:
    """The ids of every document with ``end_id`` at the end, cut into pieces of ``capacity`` if there are more.

    A cut document's first piece holds what the others leave over. A null text
    counts as empty and gives one piece with the end id.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for ids, bounds in byte_bpe(vocabulary).encode(batch.column(1), end_id, limit=1 << 20):
                n = np.diff(bounds)
                parts = -(-n // capacity)
                first = n - (parts - 1) * capacity
                piece = ragged(np.zeros(len(n), dtype=np.int64), parts)
                length = np.where(piece == 0, np.repeat(first, parts), capacity)
                start = np.where(piece == 0, 0, np.repeat(first, parts) + (piece - 1) * capacity)
                ends = np.append(0, np.cumsum(length) * 4).astype(np.int32)
                own = pa.Array.from_buffers(pa.binary(), len(length), [None, pa.py_buffer(ends), pa.py_buffer(ids)])
                doc = batch.column(0).slice(at, len(n)).take(pa.array(np.repeat(np.arange(len(n)), parts)))
                yield pa.RecordBatch.from_arrays([doc, pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length), own], names=names)
                at += len(n)

    names = [x.split()[0] for x in PIECES.split(", ")]
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pieces, PIECES)


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int]]:
    """(length, first number, first sequence, offset), ordered: from its first number on, the pieces of that length go to
    that and the following sequences."""
    left = dict(counts)
    plan: list[tuple[int, int, int, int]] = []
    taken: dict[int, int] = dict.fromkeys(counts, 0)
    gaps: dict[int, list[tuple[int, int]]] = {}  # by gap: runs of sequences, as first sequence and how many
    open_gaps: list[int] = []
    sequences = 0

    def leave(gap: int, first: int, many: int) -> None:
        if gap and many:
            if gap not in gaps:
                insort(open_gaps, gap)
            gaps.setdefault(gap, []).append((first, many))

    def put(length: int, many: int, first: int, offset: int) -> None:
        plan.append((length, taken[length], first, offset))
        taken[length] += many
        left[length] -= many

    large = sorted(x for x in counts if 3 * x > capacity)
    while large:
        a = large[-1]
        if not left[a]:
            large.pop()
            continue
        fits = bisect_left(large, capacity - a + 1) - 1
        while fits >= 0 and (not left[large[fits]] or (large[fits] == a and left[a] < 2)):
            fits -= 1
        b = large[fits] if fits >= 0 else 0
        many = left[a] if not b else left[a] // 2 if a == b else min(left[a], left[b])
        put(a, many, sequences, 0)
        if b:
            put(b, many, sequences, a)
        leave(capacity - a - b, sequences, many)
        sequences += many

    for size in sorted((x for x in counts if 3 * x <= capacity), reverse=True):
        while left[size]:
            i = bisect_left(open_gaps, size)
            if i == len(open_gaps):
                each = capacity // size
                need = -(-left[size] // each)
                leave(capacity, sequences, need)
                sequences += need
                continue
            gap = open_gaps[i]
            first, many = gaps[gap].pop()
            if not gaps[gap]:
                del gaps[gap], open_gaps[i]
            each = min(gap // size, left[size])
            used = min(many, left[size] // each)
            for k in range(each):
                put(size, used, first, capacity - gap + k * size)
            leave(gap - each * size, first, used)
            leave(gap, first + used, many - used)
    return sorted(plan)


def pack(pieces: DataFrame, capacity: int, length: str = "length", order: tuple[str, ...] = ("doc_id", "piece")) -> DataFrame:
    """``pieces`` with the columns sequence_id and offset, in place of columns of these names.

    ``order`` names columns that tell the pieces apart. Lengths go from 1 to
    ``capacity``; a piece of another length raises an error. The pieces are
    checkpointed, as they are read for the counts and again for the places.
    """
    spark = pieces.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Pieces of one length may be most of the table: they are numbered in parts.
    pieces = pieces.withColumn("__part", F.pmod(F.xxhash64(*order), F.lit(parts))).checkpoint()
    sizes = pieces.groupBy(length, "__part").agg(F.count(F.lit(1)).alias("__n"))
    counts = {r[0]: r[1] for r in sizes.groupBy(length).agg(F.sum("__n")).collect()}
    if any(not x or not 1 <= x <= capacity for x in counts):
        raise ValueError(f"a piece is not 1 to {capacity} long")
    plan = np.array(plan_sequences(counts, capacity), dtype=np.int64).reshape(-1, 4)
    keys = (plan[:, 0] << 48) + plan[:, 1]

    @F.arrow_udf("struct<sequence_id: bigint, offset: bigint>")
    def place(size: pa.Array, number: pa.Array) -> pa.Array:
        size, number = size.to_numpy(), number.to_numpy()
        row = np.searchsorted(keys, (size << 48) + number, side="right") - 1
        return pa.StructArray.from_arrays([pa.array(plan[row, 2] + number - plan[row, 1]), pa.array(plan[row, 3])], names=["sequence_id", "offset"])

    before = F.sum("__n").over(Window.partitionBy(length).orderBy("__part")) - F.col("__n")
    number = F.row_number().over(Window.partitionBy(length, "__part").orderBy(*order)) - 1
    numbered = pieces.withColumn("__number", number).join(sizes.select(length, "__part", before.alias("__before")), [length, "__part"])
    placed = numbered.withColumn("__place", place(F.col(length).cast("long"), F.col("__number") + F.col("__before")))
    own = [F.col(c) for c in pieces.columns if c not in ("__part", "sequence_id", "offset")]
    return placed.select(*own, "__place.sequence_id", "__place.offset")
