"""Ranked lexical search: the best documents for each query by term weights, exact to the last unit.

Every document is a vector of impacts, one per term that any query has. Within each
partition the vectors come longest first and are cut into buckets. A bucket can hold no
better document for a query if its longest vector times the query's length stays below
the query's k-th best score so far (Cauchy-Schwarz); then no later bucket can either. In
other buckets the query's few heaviest terms are multiplied out, and the rest is bounded by
the lengths that are left over. Documents that pass are scored in whole numbers.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.chunks import ChunkTable, chunk_bounds, text_slices
from ledgerloom.llm.stored import stored

QUERY_BLOCK = 1024
BUCKET = 1024
CELLS = 1 << 22  # Impacts of one bucket held at once.
FOCUS = 8  # Heaviest terms of a query that are looked at first.
UNIT = 1_000_000_000

# Terms are runs of ASCII letters and digits and of all characters beyond ASCII.
TERM = re.compile(rb"[0-9A-Za-z\x80-\xFF]+")
_TERM = np.array([bool(TERM.match(bytes([b]))) for b in range(256)])
CUT = _TERM[:, None] != _TERM[None, :]

COUNTS = "doc_id bigint, n bigint, terms array<int>, counts array<int>"
IMPACTS = "doc_id bigint, length double, terms array<int>, impacts array<int>"
FOUND = "item_id bigint, doc_id bigint, score bigint"


def lists(ends: np.ndarray, values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), pa.array(values.astype(np.int32)))


def term_counts(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Per document with any term: their number with repeats, and how often it holds each term of the vocabulary."""

    def numbers(chunks: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        own = np.fromiter((_TERM[c[0]] for c in chunks), dtype=np.int64, count=len(chunks))
        return np.array([vocabulary.get(c.lower(), -1) for c, term in zip(chunks, own) if term], dtype=np.int64), own

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = ChunkTable(numbers, np.int64)
        for batch in batches:
            at = 0
            for data, offsets in text_slices(batch.column(1)):
                ids = batch.column(0)[at : at + len(offsets) - 1]
                at += len(ids)
                starts, before = chunk_bounds(data, offsets, CUT)
                term, own = table.look_up(data, starts, np.append(starts[1:], offsets[-1]))
                n = np.diff(np.append(0, np.cumsum(own))[before])
                doc = np.repeat(np.arange(len(n)), n)
                pair, times = np.unique((doc * len(vocabulary) + term)[term >= 0], return_counts=True)
                ends = np.searchsorted(pair, np.arange(1, len(n) + 1) * len(vocabulary))
                rows = pa.RecordBatch.from_arrays([ids, pa.array(n), lists(ends, pair % max(1, len(vocabulary))), lists(ends, times)], names=["doc_id", "n", "terms", "counts"])
                yield rows.filter(pa.array(n > 0))

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, COUNTS)


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The values of all lists, one after the other, and the length of each."""
    return column.flatten().to_numpy(), np.diff(column.offsets.to_numpy())


def impact_vectors(counted: DataFrame, documents: int, terms: int, norm: int, spread: int) -> DataFrame:
    """Per document its impacts and their Euclidean length.

    A term's impact rises with its count towards a million, more slowly in long documents: ``norm``
    percent of that slowdown follow the document's share of the mean length.
    """
    mean = F.expr(f"{100 - norm} + (cast(n as decimal(19, 0)) * cast({norm * documents} as decimal(19, 0)) div {terms})").alias("mean")

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            times, size = flat(batch.column(3))
            slow = np.repeat(batch.column(1).to_numpy(), size)
            impact = UNIT * times.astype(np.int64) // (1000 * times.astype(np.int64) + spread * slow)
            total = np.append(0, np.cumsum(impact.astype(float) ** 2))
            ends = np.cumsum(size)
            length = np.sqrt(np.maximum(0, total[ends] - total[ends - size]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(length), batch.column(2), lists(ends, impact)], names=["doc_id", "length", "terms", "impacts"])

    return counted.where(F.size("terms") > 0).select("doc_id", mean, "terms", "counts").mapInArrow(weigh, IMPACTS)


class Best:
    """The k best documents of one query so far, best first."""

    def __init__(self, k: int):
        self.k, self.ids, self.scores = k, np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)

    @property
    def least(self) -> int:
        """The score that a further document needs at least."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        good = scores >= self.least
        ids, scores = np.append(self.ids, ids[good]), np.append(self.scores, scores[good])
        order = np.lexsort((ids, -scores))[: self.k]
        self.ids, self.scores = ids[order], scores[order]


def search(vectors: DataFrame, items: np.ndarray, queries: list[np.ndarray], weights: np.ndarray, k: int) -> DataFrame:
    """(item_id, doc_id, score): per partition of ``vectors`` the k best documents of each query."""
    heaviest = [q[np.argsort(-weights[q], kind="stable")] for q in queries]
    size = max(64, min(BUCKET, CELLS // max(1, len(weights))))

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w = weights.astype(float)
        lengths = np.array([math.sqrt((w[q] ** 2).sum()) for q in heaviest])
        rest = np.array([math.sqrt((w[q[FOCUS:]] ** 2).sum()) for q in heaviest])
        best = [Best(k) for _ in heaviest]
        open_queries = np.arange(len(heaviest))
        for batch in batches:
            for at in range(0, len(batch), size):
                part = batch.slice(at, size)
                ids, length = part.column(0).to_numpy(), part.column(1).to_numpy()
                # A little more than the exact bounds, as these are rounded.
                needed = np.array([best[q].least for q in open_queries]) * (1 - 1e-9) - 1
                open_queries = open_queries[lengths[open_queries] * length[0] >= needed]
                if not len(open_queries):
                    break
                term, many = flat(part.column(2))
                bucket = np.zeros((len(weights), len(part)), dtype=np.int32)
                bucket[term, np.repeat(np.arange(len(part)), many)] = flat(part.column(3))[0]
                for q in open_queries.tolist():
                    focus = heaviest[q][:FOCUS]
                    x = bucket[focus].astype(float)
                    left = np.sqrt(np.maximum(0, length**2 * (1 + 1e-9) - (x**2).sum(axis=0)))
                    passed = np.flatnonzero(w[focus] @ x + rest[q] * left >= best[q].least * (1 - 1e-9) - 1)
                    if len(passed):
                        own = heaviest[q]
                        best[q].add(ids[passed], weights[own] @ bucket[own[:, None], passed].astype(np.int64))
        many = [len(b.ids) for b in best]
        found = [np.concatenate([np.zeros(0, dtype=np.int64), *x]) for x in ([b.ids for b in best], [b.scores for b in best])]
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(items, many)), *map(pa.array, found)], names=["item_id", "doc_id", "score"])

    return vectors.sortWithinPartitions(F.desc("length")).mapInArrow(walk, FOUND)


def best_documents(docs: DataFrame, items: DataFrame, k: int = 10, norm: int = 90, spread: int = 8) -> DataFrame:
    """(item_id, rank, doc_id, score): for each item the ``k`` documents that score highest, ties to the smaller doc_id.

    ``docs`` has doc_id and text, ``items`` item_id and text. Case counts for letters
    beyond ASCII only. An item's terms count once each; a rare term weighs more. Documents
    that share no term with an item aren't returned for it, nor are null or empty texts.
    Each row of either table stands for itself, also if its number is repeated.

    Items are taken in blocks, and all documents are read anew for each, so that what is
    sent to the executors stays small.
    """
    spark = docs.sparkSession
    many = items.count()
    dealt = items.select(F.col("item_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).withColumn("block", F.pmod(F.xxhash64("item_id"), F.lit(-(-many // QUERY_BLOCK) or 1)))
    out = None
    for block in range(-(-many // QUERY_BLOCK)):
        rows = dealt.where(F.col("block") == block).orderBy("item_id").collect()
        terms = [set(TERM.findall(r["text"].encode("utf-8").lower())) for r in rows]
        vocabulary = {t: i for i, t in enumerate(sorted(set().union(*terms)))}
        if not vocabulary:
            continue
        counted = stored(term_counts(docs, vocabulary), "term-counts")
        documents, total = counted.agg(F.count(F.lit(1)), F.sum("n")).first()
        if not documents:
            break
        held = np.zeros(len(vocabulary), dtype=np.int64)
        for r in counted.select(F.explode("terms").alias("t")).groupBy("t").count().collect():
            held[r["t"]] = r["count"]
        weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for df in held.tolist()])
        queries = [np.array(sorted(vocabulary[t] for t in own), dtype=np.int64) for own in terms]
        found = search(impact_vectors(counted, documents, total, norm, spread), np.array([r["item_id"] for r in rows]), queries, weights, k)
        out = found if out is None else out.union(found)
    if out is None:
        out = spark.createDataFrame([], FOUND)
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return out.withColumn("rank", rank).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
