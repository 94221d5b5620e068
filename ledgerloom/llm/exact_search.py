"""Exact nearest vectors by inner product, found through score histograms.

All vectors are scored against a block of queries, more than once, but scores
are never kept. Each pass counts, per query, how many scores fall into which
slice of the range that must hold the k-th best one; the next pass looks into
that slice alone. Once it is a single value, one more pass returns the vectors
at or above it, and ties go to the smaller number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SLICES = 1024
QUERY_BLOCK = 4096
ROWS = 1024  # Vectors scored at once.


def whole_vectors(vectors: DataFrame, scale: int, key: str = "vec_id", value: str = "embedding") -> DataFrame:
    """(vec_id, v): components as floor(scale * x). Vectors that are null or hold a null or non-finite component are left out."""
    kept = vectors.select(F.col(key).cast("long").alias("vec_id"), F.col(value).cast("array<double>").alias("x"))
    sound = F.col("x").isNotNull() & (F.size("x") > 0) & F.forall("x", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return kept.where(sound).select("vec_id", F.transform("x", lambda x: F.floor(x * scale)).alias("v"))


def as_matrix(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The vectors of the given width, and which rows of the column they are."""
    sizes = np.diff(column.offsets.to_numpy())
    fit = np.flatnonzero(sizes == width)
    if len(fit) < len(column):
        column = column.take(pa.array(fit))
    return column.flatten().to_numpy().reshape(-1, width), fit


def dealt(queries: DataFrame, many: int) -> DataFrame:
    """``queries`` with the number of their block, from 1. By a hash, as even cuts would need all of them in order in one task."""
    return queries.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(-(-many // QUERY_BLOCK))) + 1)


def best_matches(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query its ``k`` vectors of highest inner product, without itself.

    Both tables have vec_id and v, arrays of whole numbers; vectors of another
    length than a query aren't compared with it. Queries are taken in blocks of about
    the same size, so what is sent to the executors stays small.
    """
    spark = vectors.sparkSession
    vectors, queries = vectors.select("vec_id", "v").checkpoint(), queries.select("vec_id", "v", F.size("v").alias("width")).checkpoint()
    parts = []
    for width, many in sorted(tuple(r) for r in queries.groupBy("width").count().collect()):
        own = dealt(queries.where(F.col("width") == width), many)
        for block in range(1, -(-many // QUERY_BLOCK) + 1):
            rows = own.where(F.col("block") == block).select("vec_id", "v").toArrow()
            if not len(rows):
                continue
            ids = rows.column("vec_id").to_numpy()
            parts.append(_block_matches(vectors, ids, as_matrix(rows.column("v").combine_chunks(), width)[0], k))
    if not parts:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")
    found = parts[0]
    for part in parts[1:]:
        found = found.union(part)
    return found


def _block_matches(vectors: DataFrame, ids: np.ndarray, queries: np.ndarray, k: int) -> DataFrame:
    width = queries.shape[1]
    small = float(np.abs(queries).max(initial=0)) * width

    def scores(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(numbers, scores per query, which of them don't count) of some vectors at a time."""
        values, fit = as_matrix(batch.column(1), width)
        numbers = batch.column(0).to_numpy()[fit]
        for at in range(0, len(values), ROWS):
            v, n = values[at : at + ROWS], numbers[at : at + ROWS]
            # Products of floats are exact as long as no sum reaches 2 to the 53rd, and much faster.
            exact = small * float(np.abs(v).max(initial=0)) < 2**53
            found = (queries.astype(float) @ v.T.astype(float)).astype(np.int64) if exact else queries @ v.T
            yield n, found, ids[:, None] == n[None, :]

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        low, high = np.full(len(ids), 2**63 - 1), np.full(len(ids), -(2**63))
        for batch in batches:
            for _, found, own in scores(batch):
                low = np.minimum(low, np.where(own, 2**63 - 1, found).min(axis=1))
                high = np.maximum(high, np.where(own, -(2**63), found).max(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(ids))), pa.array(low), pa.array(high)], names=["q", "low", "high"])

    ranges = vectors.mapInArrow(ends, "q bigint, low bigint, high bigint").groupBy("q").agg(F.min("low").alias("low"), F.max("high").alias("high")).orderBy("q").toArrow()
    low, high, above = ranges.column("low").to_numpy().copy(), ranges.column("high").to_numpy().copy(), np.zeros(len(ids), dtype=np.int64)
    low, high = np.minimum(low, high), np.maximum(low, high)
    while (high > low).any():
        # The k-th best score of each query is from low to high, and ``above`` scores are higher still.
        step = (high - low) // SLICES + 1
        bottom, top = low.copy(), high.copy()

        def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts = np.zeros((len(ids), SLICES), dtype=np.int64)
            for batch in batches:
                for _, found, own in scores(batch):
                    q, at = np.nonzero((found >= bottom[:, None]) & (found <= top[:, None]) & ~own)
                    counts += np.bincount(q * SLICES + (found[q, at] - bottom[q]) // step[q], minlength=counts.size).reshape(counts.shape)
            # Slices below a task's own k-th best score can't hold the overall one.
            higher = counts[:, ::-1].cumsum(axis=1)[:, ::-1] - counts
            q, part = np.nonzero((counts > 0) & (higher < k))
            yield pa.RecordBatch.from_arrays([pa.array(q), pa.array(part), pa.array(counts[q, part])], names=["q", "part", "n"])

        rows = vectors.mapInArrow(slices, "q bigint, part bigint, n bigint").groupBy("q", "part").agg(F.sum("n").alias("n"))
        rows = rows.orderBy("q", F.desc("part")).toArrow()
        q, part, n = (rows.column(c).to_numpy() for c in ("q", "part", "n"))
        first = np.searchsorted(q, np.arange(len(ids)))
        total = np.append(0, np.cumsum(n))
        up = total[1:] - total[first[q]] + above[q]
        # The slice that reaches k, or the lowest one if there are fewer vectors.
        hit = ((up >= k) & (up - n < k)) | ((up < k) & (np.append(q[1:], -1) != q))
        q, part = q[hit], part[hit]
        low[q] = bottom[q] + part * step[q]
        high[q] = np.minimum(top[q], low[q] + step[q] - 1)
        above[q] = (up - n)[hit]

    def winners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [np.zeros(0, dtype=np.int64)] * 3
        for batch in batches:
            for n, found, own in scores(batch):
                q, at = np.nonzero((found >= low[:, None]) & ~own)
                q, v, s = (np.concatenate(x) for x in zip(best, (q, n[at], found[q, at])))
                # A task passes on no more than k vectors for a query.
                order = np.lexsort((v, -s, q))
                q, v, s = q[order], v[order], s[order]
                keep = np.arange(len(q)) - np.searchsorted(q, q) < k
                best = [q[keep], v[keep], s[keep]]
        yield pa.RecordBatch.from_arrays([pa.array(ids[best[0]]), pa.array(best[1]), pa.array(best[2])], names=["query_id", "vec_id", "score"])

    found = vectors.mapInArrow(winners, "query_id bigint, vec_id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
