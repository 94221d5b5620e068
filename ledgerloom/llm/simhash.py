"""Near-duplicate documents by SimHash fingerprints and one-wildcard variants of their halves.

Two 64-bit fingerprints that differ in at most three bits have a half that
differs in at most one. Each half is therefore filed 32 times, each time with
another bit blanked out: fingerprints that share a filed variant are the only
candidates, and their full distance is checked. Equal fingerprints are filed
once, so exact copies cost nothing here.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.components import connected_components

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PAIRWISE = 2048


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """(doc_id, fingerprint as long). A bit is set if it is set in over half of the shingles' hashes.

    Shingles are ``shingle`` words in a row, A to Z lower-cased and joined by a
    space; a text with fewer words is one shingle, and one without words (or
    null) has fingerprint zero.
    """
    words = F.array_remove(F.split(F.translate("text", UPPER, LOWER), r"[\x20\x09-\x0D]+"), "")
    counted = docs.select("doc_id", F.coalesce(words, F.array().cast("array<string>")).alias("w"))
    many = F.greatest(F.size("w") - (shingle - 1), F.lit(1))
    rows = F.arrays_zip(*[F.slice("w", i + 1, many).alias(f"w{i}") for i in range(shingle)])
    shingles = counted.select("doc_id", F.inline_outer(rows).alias(*[f"w{i}" for i in range(shingle)]))
    hashed = shingles.select("doc_id", F.when(F.col("w0").isNotNull(), F.xxhash64(F.concat_ws(" ", *[f"w{i}" for i in range(shingle)]))).alias("h"))
    # One sum counts two bits: bit i in its lower half and bit i + 32 in its upper half.
    two = F.lit(1 | 1 << 32)
    sums = [F.sum(F.shiftrightunsigned("h", i).bitwiseAND(two)).alias(f"s{i}") for i in range(32)]
    counts = hashed.groupBy("doc_id").agg(F.count("h").alias("n"), *sums)

    def bit(count: Column, i: int) -> Column:
        return F.when(count * 2 > F.col("n"), F.shiftleft(F.lit(1).cast("long"), i)).otherwise(F.lit(0).cast("long"))

    value = F.lit(0).cast("long")
    for i in range(32):
        value = value.bitwiseOR(bit(F.col(f"s{i}").bitwiseAND(F.lit(0xFFFFFFFF)), i))
        value = value.bitwiseOR(bit(F.shiftrightunsigned(f"s{i}", 32), i + 32))
    return counts.select("doc_id", value.alias("fingerprint"))


def close_groups(prints: np.ndarray, distance: int) -> np.ndarray:
    """For each of a few thousand fingerprints the first one of those that it is tied to by links."""
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= distance
    label = np.arange(len(prints))
    while True:
        least = np.where(near, label[None, :], len(prints)).min(axis=1)
        least = least[least]
        if (least == label).all():
            return label
        label = least


def group_links(prints: np.ndarray, docs: np.ndarray, distance: int, low: int = 0, high: int = 64) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that tie together all fingerprints of one group that are within ``distance``, by their documents.

    A group too large to compare pair by pair is parted again by the variants of
    ever shorter halves. Once these are single bits, rows of blocks are compared.
    """
    if len(prints) <= PAIRWISE:
        label = close_groups(prints, distance)
        tied = label != np.arange(len(label))
        yield docs[tied], docs[label[tied]]
        return
    middle = (low + high) // 2
    if high - low <= 4:
        for i in range(0, len(prints), PAIRWISE):
            near = np.bitwise_count(prints[i : i + PAIRWISE, None] ^ prints[None, :]) <= distance
            yield docs[i : i + PAIRWISE], docs[near.argmax(axis=1)]
            row, column = np.nonzero(near)
            yield docs[i + row], docs[column]
        return
    for a, b in ((low, middle), (middle, high)):
        for wild in range(a, b):
            mask = np.uint64(((1 << b) - (1 << a)) & ~(1 << wild))
            order = np.argsort(prints & mask, kind="stable")
            key = (prints & mask)[order]
            for part in np.split(order, np.flatnonzero(key[1:] != key[:-1]) + 1):
                if len(part) > 1:
                    rest = (middle, high) if a == low else (low, middle)
                    yield from group_links(prints[part], docs[part], distance, *rest)


def near_links(prints: DataFrame, distance: int = 3) -> DataFrame:
    """(a, b): documents that tie together all fingerprints within ``distance`` (3 at most) of each other.

    ``prints`` has distinct fingerprints with one document each.
    """
    if not 0 <= distance <= 3:
        raise ValueError("the distance is 0 to 3 bits")
    halves = [F.col("fingerprint").bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned("fingerprint", 32)]
    variants = [half.bitwiseAND(F.lit(0xFFFFFFFF & ~(1 << i))).bitwiseOR(F.lit((s * 32 + i) << 32)) for s, half in enumerate(halves) for i in range(32)]
    filed = prints.select(F.explode(F.array(*variants)).alias("key"), "fingerprint", "doc_id")

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = [np.zeros(0, dtype=np.int64)] * 3
        for batch in _with_end(batches):
            new = [c.to_numpy(zero_copy_only=False) for c in batch.columns] if batch is not None else [np.zeros(0, dtype=np.int64)] * 3
            key, value, doc = (np.concatenate(x) for x in zip(kept, new))
            # The last group may go on in the next batch.
            whole = len(key) if batch is None or not len(key) else int(np.searchsorted(key, key[-1]))
            kept = [x[whole:] for x in (key, value, doc)]
            key, value, doc = key[:whole], value[:whole].view(np.uint64), doc[:whole]
            first = np.flatnonzero(np.append(True, key[1:] != key[:-1])) if whole else np.zeros(0, dtype=np.int64)
            size = np.diff(np.append(first, whole))
            found = []
            two = first[size == 2]
            near = two[np.bitwise_count(value[two] ^ value[two + 1]) <= distance]
            found.append((doc[near], doc[near + 1]))
            for at, n in zip(first[size > 2].tolist(), size[size > 2].tolist()):
                found += group_links(value[at : at + n], doc[at : at + n], distance)
            a, b = (np.concatenate(x) for x in zip(*found))
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    by_key = filed.repartition("key").sortWithinPartitions("key")
    return by_key.mapInArrow(links, "a bigint, b bigint")


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """(doc_id, fingerprint as long, component_id): the smallest doc_id reachable over fingerprints within ``distance``."""
    prints = fingerprints(docs.select(F.col("doc_id").cast("long"), "text"), shingle).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    groups = connected_components(near_links(distinct, distance))
    named = distinct.withColumnRenamed("doc_id", "node").join(groups, "node", "left")
    return prints.join(named.select("fingerprint", F.coalesce("component", "node").alias("component_id")), "fingerprint").select("doc_id", "fingerprint", "component_id")
