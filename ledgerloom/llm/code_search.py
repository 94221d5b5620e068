"""Approximate nearest vectors by Euclidean distance over indexed binary codes.

A bounded sample gives the main directions of the vectors and a few rotations
of them whose signs lose little (iterative quantization); the signs are a
vector's code. Codes are cut into pieces of 16 bits, and each piece is indexed.
If two codes differ in at most r bits, one of their m pieces differs in at most
r / m, so looking up the near values of every piece finds every code within r.
Those are ranked by the true distance of the vectors. The radius of a query
starts where a few hundred vectors are expected within it. How much wider it has
to be depends on the table: some queries are compared with every vector, and the
radius grows until it holds nearly all of their true neighbours. It is widened
further for queries that find too few.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.exact_search import QUERY_BLOCK, as_matrix, dealt

SAMPLE = 20_000
ROTATIONS = 4
EXPECTED = 500  # Vectors that should lie within a query's radius at least.
TRIED = 256  # Queries that are compared with every vector.
HELD = 0.97  # Share of their true neighbours that the radius must hold.
PIECE = 16
ROWS = 4096


@dataclass
class Codes:
    centre: np.ndarray
    turns: np.ndarray

    def of(self, vectors: np.ndarray) -> np.ndarray:
        """Codes as rows of 16-bit pieces."""
        bits = (vectors - self.centre) @ self.turns > 0
        return np.packbits(bits, axis=1, bitorder="little").view("<u2")


def learn_codes(sample: np.ndarray, rounds: int = 20, seed: int = 7) -> Codes:
    width = sample.shape[1]
    centre = sample.mean(axis=0)
    moved = (sample - centre) / max(1e-300, float(np.abs(sample - centre).max(initial=0)))
    _, main = np.linalg.eigh(moved.T @ moved)
    placed = moved @ main
    random = np.random.default_rng(seed)
    turns = []
    for _ in range(ROTATIONS):
        turn = np.linalg.qr(random.normal(size=(width, width)))[0]
        for _ in range(rounds):
            u, _, v = np.linalg.svd(np.sign(placed @ turn).T @ placed)
            turn = (u @ v).T
        turns.append(main @ turn)
    found = np.hstack(turns)
    # Whole pieces: a missing bit is the same for every vector.
    return Codes(centre, np.hstack([found, np.zeros((width, -found.shape[1] % PIECE))]))


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Differing bits of every code in ``a`` and every code in ``b``."""
    total = np.zeros((len(a), len(b)), dtype=np.int16)
    for i in range(a.shape[1]):
        total += np.bitwise_count(a[:, i, None] ^ b[None, :, i])
    return total


def within(queries: np.ndarray, codes: np.ndarray, radius: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(query, code): all codes within each query's radius, found through the index of their pieces."""
    pieces = codes.shape[1]
    found = np.zeros((len(queries), len(codes)), dtype=bool)
    for i in range(pieces):
        # Were every piece further off than this, their sum would be over the radius.
        reach = np.floor_divide(radius - i, pieces)
        values, bucket = np.unique(codes[:, i], return_inverse=True)
        near = np.bitwise_count(queries[:, i, None] ^ values[None, :]) <= reach[:, None]
        found |= near[:, bucket]
    q, at = np.nonzero(found)
    far = np.zeros(len(q), dtype=np.int16)
    for i in range(pieces):
        far += np.bitwise_count(queries[q, i] ^ codes[at, i])
    keep = far <= radius[q]
    return q[keep], at[keep]


def nearest(vectors: DataFrame, queries: DataFrame, k: int, key: str = "vec_id", value: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): for each query the ``k`` nearest vectors found, without itself, by distance and vec_id.

    Vectors that are null or zero or hold a null or non-finite component take no
    part. Vectors of another length than a query aren't compared with it.
    """

    def sound(df: DataFrame) -> DataFrame:
        kept = df.select(F.col(key).cast("long").alias("vec_id"), F.col(value).cast("array<double>").alias("v"))
        finite = F.forall("v", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
        return kept.where(F.col("v").isNotNull() & finite & F.exists("v", lambda x: x != 0)).checkpoint()

    vectors, queries = sound(vectors), sound(queries)
    parts = []
    for width, rows in sorted(tuple(r) for r in queries.groupBy(F.size("v")).count().collect()):
        table = vectors.where(F.size("v") == width)
        total = table.count()
        sample = as_matrix(table.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).toArrow().column("v").combine_chunks(), width)[0]
        codes = learn_codes(sample)
        own = queries.where(F.size("v") == width)
        wider = _missing_radius(table, total, codes, codes.of(sample), own, k)
        blocks = -(-rows // QUERY_BLOCK)
        if blocks > 1:
            own = dealt(own, rows).checkpoint()
        for block in range(1, blocks + 1):
            chosen = (own.where(F.col("block") == block) if blocks > 1 else own).toArrow()
            if not len(chosen):
                continue
            ids, values = chosen.column("vec_id").to_numpy(), as_matrix(chosen.column("v").combine_chunks(), width)[0]
            parts.append(_search(table, total, codes, codes.of(sample), wider, ids, values, k))
    if not parts:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    found = parts[0]
    for part in parts[1:]:
        found = found.union(part)
    return found


def first_radius(own: np.ndarray, sample: np.ndarray, total: int) -> np.ndarray:
    """Per query code the radius within which ``EXPECTED`` of all vectors should lie, going by the sample's codes."""
    place = min(len(sample) - 1, max(5, EXPECTED * len(sample) // total))
    return np.concatenate([np.partition(distances(own[i : i + 64], sample), place, axis=1)[:, place] for i in range(0, len(own), 64)]).astype(np.int64)


def _missing_radius(table: DataFrame, total: int, codes: Codes, sample: np.ndarray, queries: DataFrame, k: int) -> int:
    """By how many bits the first radius must grow to hold the share ``HELD`` of the true neighbours of some queries."""
    width = codes.turns.shape[0]
    # Equal queries count once, as copies find each other at any radius.
    tried = queries.groupBy("v").agg(F.min("vec_id").alias("vec_id")).orderBy(F.xxhash64("vec_id")).limit(TRIED).toArrow()
    ids, values = tried.column("vec_id").to_numpy(), as_matrix(tried.column("v").combine_chunks(), width)[0]
    own = codes.of(values)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The nearest vectors of a task, with their codes' distance."""
        far, bits = np.full((len(ids), k), np.inf), np.zeros((len(ids), k), dtype=np.int16)
        for batch in batches:
            vectors, fit = as_matrix(batch.column(1), width)
            numbers = batch.column(0).to_numpy()[fit]
            for at in range(0, len(vectors), ROWS):
                v = vectors[at : at + ROWS]
                found = (values**2).sum(axis=1)[:, None] - 2 * values @ v.T + (v**2).sum(axis=1)
                found[ids[:, None] == numbers[None, at : at + ROWS]] = np.inf
                far, bits = np.hstack([far, found]), np.hstack([bits, distances(own, codes.of(v))])
                best = np.argpartition(far, k - 1, axis=1)[:, :k]
                far, bits = np.take_along_axis(far, best, axis=1), np.take_along_axis(bits, best, axis=1)
        q, at = np.nonzero(np.isfinite(far))
        yield pa.RecordBatch.from_arrays([pa.array(q), pa.array(far[q, at]), pa.array(bits[q, at].astype(np.int64))], names=["q", "far", "bits"])

    found = table.mapInArrow(compare, "q bigint, far double, bits bigint")
    rank = F.row_number().over(Window.partitionBy("q").orderBy("far", "bits"))
    rows = found.withColumn("rank", rank).where(F.col("rank") <= k).select("q", "bits").toArrow()
    if not len(rows):
        return 0
    missing = rows.column("bits").to_numpy() - first_radius(own, sample, total)[rows.column("q").to_numpy()]
    return max(0, int(np.quantile(missing, HELD, method="higher")))


def _search(table: DataFrame, total: int, codes: Codes, sample: np.ndarray, wider: int, ids: np.ndarray, queries: np.ndarray, k: int) -> DataFrame:
    own, bits = codes.of(queries), codes.turns.shape[1]
    radius = np.minimum(bits, first_radius(own, sample, total) + wider)
    done = []
    left = np.arange(len(ids))
    while len(left):
        found = _within_radius(table, codes, ids[left], queries[left], radius[left], k).checkpoint()
        counts = np.zeros(len(ids), dtype=np.int64)
        rows = found.groupBy("query_id").count().toArrow()
        order = np.argsort(ids)
        counts[order[np.searchsorted(ids, rows.column("query_id").to_numpy(), sorter=order)]] = rows.column("count").to_numpy()
        few = left[(counts[left] < min(k, total - 1)) & (radius[left] < bits)]
        done.append(found.where(F.col("query_id").isin(ids[few].tolist()) == F.lit(False)) if len(few) else found)
        radius[few] = np.minimum(bits, radius[few] + bits // 8)
        left = few
    found = done[0]
    for part in done[1:]:
        found = found.union(part)
    return found


def _within_radius(table: DataFrame, codes: Codes, ids: np.ndarray, queries: np.ndarray, radius: np.ndarray, k: int) -> DataFrame:
    own, width = codes.of(queries), queries.shape[1]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(0)]
        for batch in batches:
            values, fit = as_matrix(batch.column(1), width)
            numbers = batch.column(0).to_numpy()[fit]
            for at in range(0, len(values), ROWS):
                v, n = values[at : at + ROWS], numbers[at : at + ROWS]
                code = codes.of(v)
                for first in range(0, len(own), 256):
                    q, hit = within(own[first : first + 256], code, radius[first : first + 256])
                    q += first
                    other = ids[q] != n[hit]
                    q, hit = q[other], hit[other]
                    far = np.concatenate([np.sqrt(((queries[q[i : i + 65536]] - v[hit[i : i + 65536]]) ** 2).sum(axis=1)) for i in range(0, max(1, len(q)), 65536)])
                    q, m, s = (np.concatenate(x) for x in zip(best, (q, n[hit], far)))
                    # A task passes on no more than k vectors for a query.
                    order = np.lexsort((m, s, q))
                    q, m, s = q[order], m[order], s[order]
                    keep = np.arange(len(q)) - np.searchsorted(q, q) < k
                    best = [q[keep], m[keep], s[keep]]
        yield pa.RecordBatch.from_arrays([pa.array(ids[best[0]]), pa.array(best[1]), pa.array(best[2])], names=["query_id", "vec_id", "score"])

    found = table.mapInArrow(search, "query_id bigint, vec_id bigint, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
