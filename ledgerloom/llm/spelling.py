"""Spelling variants of words, grouped under their common form, with a bit-sliced index of letters.

Two words are near if one inserted, deleted or replaced letter turns one into the
other. Words are filed by all their letters but those of one short region, once per
region, so that near words share the group of the region that holds their first
difference, and no other. A region has two letters, which bounds a group by the size
of the alphabet, however many words there are; only words of over 128 letters have
longer regions.

Within a group only the regions differ. For each position and letter a bitset tells
which words have that letter there. One pass over a word's letters then follows all
words of the group at once: those that agree so far, and those that differ once, with
positions shifted by one after an inserted or deleted letter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.simhash import LOWER, UPPER

REGION = 2
MOST_REGIONS = 64
BLOCK = 2048  # Words whose bitsets are followed together.
CELLS = 1 << 17  # 64-bit words of one set of bitsets.
FOUND = "word string, n_near bigint, form string, form_n bigint"
_ALL = np.uint64(0xFFFFFFFFFFFFFFFF)
_LOWEST = np.array([(1 << i) - 1 for i in range(65)], dtype=np.uint64)


def runs(docs: DataFrame) -> DataFrame:
    """(doc_id, word): every run of letters (A to Z with or without accents) of every text, A to Z lower-cased."""
    return docs.select("doc_id", F.explode(F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit("[a-zÀ-ÿ]+"), F.lit(0))).alias("word"))


def filed(words: DataFrame) -> DataFrame:
    """``words`` (word, n) once per region and role: as the shorter or equal word of a pair, and as the longer one."""
    own = words.select("word", "n", F.explode(F.array(F.lit(0), F.lit(1))).alias("longer")).withColumn("m", F.length("word") - F.col("longer")).where("m > 0")
    parts = own.withColumn("parts", F.expr(f"least(ceil(m / {REGION}), {MOST_REGIONS})"))
    cut = parts.select("*", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("i"))
    cut = cut.withColumn("low", F.expr("int(i * m div parts)")).withColumn("high", F.expr("int((i + 1) * m div parts)"))
    return cut.select(
        F.expr("concat(m, ':', low, ':', substring(word, 1, low), substring(word, high + 1 + longer))").alias("key"),
        F.expr("substring(word, low + 1, high - low + longer)").alias("region"),
        F.expr("longer = 1").alias("longer"),
        F.expr("high = m").alias("last"),
        "word",
        "n",
    )


def bitsets(marks: np.ndarray) -> np.ndarray:
    """Rows of booleans as rows of 64-bit words, the first boolean in the lowest bit."""
    wide = np.zeros((marks.shape[0], -(-marks.shape[1] // 64) * 8), dtype=np.uint8)
    packed = np.packbits(marks, axis=1, bitorder="little")
    wide[:, : packed.shape[1]] = packed
    return wide.view(np.uint64)


def near_words(regions: list[str], longer: np.ndarray, last: np.ndarray, first: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per word of some whole groups the number of near words in its group, and the place of the first of them.

    ``first`` and ``end`` bound each word's group. A pair of two longer words
    belongs to another group, and so does one whose regions differ by a letter
    at their end only, unless they end the words.
    """
    many, size = len(regions), max(map(len, regions)) + 1
    text = np.array(regions, dtype=f"<U{size + 1}").view(np.uint32).reshape(many, size + 1)
    known, letter = np.unique(text, return_inverse=True)
    letter = letter.reshape(text.shape)  # Number 0 stands behind the end of each region.
    has = [bitsets(letter[:, p] == np.arange(len(known))[:, None]) for p in range(size + 1)]
    short = bitsets(~longer[None, :])[0]
    count, best = np.zeros(many, dtype=np.int64), np.zeros(many, dtype=np.int64)
    width = len(short)
    base = np.arange(width) * 64
    step = max(1, CELLS // width)
    for at in range(0, many, step):
        q = slice(at, at + step)
        rows = letter[q]
        same = np.full((len(rows), width), _ALL)
        replaced, inserted, deleted, ended = (np.zeros_like(same) for _ in range(4))
        for p in range(size):
            x = rows[:, p]
            here, there = has[p][x], has[p + 1][x]
            differ = same & ~here
            ended |= np.where((x == 0)[:, None], differ, differ & has[p][0])
            replaced = (replaced & here) | differ
            inserted = (inserted | same) & there
            deleted = (deleted & has[p - 1][x] | same) if p else same.copy()
            same &= here
        near = (replaced | inserted | deleted) & ~same
        near &= np.where(last[q, None], _ALL, ~ended)
        near &= np.where(longer[q, None], short, _ALL)
        near &= _LOWEST[np.clip(end[q, None] - base, 0, 64)] ^ _LOWEST[np.clip(first[q, None] - base, 0, 64)]
        count[q] = np.bitwise_count(near).sum(axis=1)
        place = (near != 0).argmax(axis=1)
        bits = near[np.arange(len(near)), place]
        best[q] = place * 64 + np.bitwise_count((bits & (~bits + np.uint64(1))) - np.uint64(1))
    return count, best


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of sorted batches with the key first, cut between keys only."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        waiting.append(batch)
        key = batch.column(0)
        if key[0] != key[-1]:
            start = pc.index(key, key[-1]).as_py()
            yield pa.Table.from_batches([*waiting[:-1], batch.slice(0, start)])
            waiting = [batch.slice(start)]
        elif len(waiting) > 1 and waiting[-2].column(0)[-1] != key[0]:
            yield pa.Table.from_batches(waiting[:-1])
            waiting = [batch]
    if waiting:
        yield pa.Table.from_batches(waiting)


def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per filed word its near words in one group. Within a group words come by falling n, then by text."""
    for table in whole_groups(batches):
        key = table.column("key").combine_chunks()
        new = np.append(True, pc.not_equal(key[1:], key[:-1]).to_numpy(zero_copy_only=False))
        start = np.flatnonzero(new)
        size = np.diff(np.append(start, len(key)))
        # A word alone in its group has no near ones there.
        kept = table.filter(pa.array(np.repeat(size > 1, size)))
        size = size[size > 1]
        ends = np.cumsum(size)
        at = 0
        while at < len(size):
            before = int(ends[at] - size[at])
            to = max(at + 1, int(np.searchsorted(ends, before + BLOCK, side="right")))
            part = kept.slice(before, int(ends[to - 1]) - before)
            first, end = (np.repeat(x - before, size[at:to]) for x in ((ends - size)[at:to], ends[at:to]))
            longer, last = (part.column(c).to_numpy() for c in ("longer", "last"))
            count, best = near_words(part.column("region").to_pylist(), longer, last, first, end)
            hit = np.flatnonzero(count)
            form = part.select(["word", "n"]).take(pa.array(best[hit]))
            columns = [part.column("word").take(pa.array(hit)), pa.array(count[hit]), form.column("word"), form.column("n")]
            yield from pa.table(columns, names=["word", "n_near", "form", "form_n"]).to_batches()
            at = to


def roots(forms: DataFrame) -> DataFrame:
    """(word, root): from each word of (word, form) along the forms to the last one.

    A form is at least twice as frequent as its word, so chains are short; each
    pass doubles the distance that is followed.
    """
    found = forms.select("word", F.col("form").alias("root"), F.lit(True).alias("open")).checkpoint()
    while not found.where("open").isEmpty():
        ahead = found.select(F.col("word").alias("root"), F.col("root").alias("next"), F.lit(True).alias("more"))
        found = found.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.coalesce("more", F.lit(False)).alias("open")).checkpoint()
    return found.select("word", "root")


def spelling_forms(words: DataFrame, shortest: int = 5, least: int = 3) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for each distinct word of at least ``shortest`` letters that ``words`` holds ``least`` times.

    ``words`` has one row per occurrence in its column ``word``; null words and
    other columns are ignored. A word's form is its most frequent near word (the
    first in code-point order of equals), if that is at least twice as frequent
    as the word itself, else null. Its root is the last form that can be reached.
    """
    counted = words.where(F.length("word") >= shortest).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least).checkpoint()
    sorted_groups = filed(counted).repartition("key").sortWithinPartitions("key", F.desc("n"), "word")
    near = sorted_groups.mapInArrow(search, FOUND)
    none = [F.lit(None).cast(kind).alias(name) for name, kind in (("n_near", "bigint"), ("form", "string"), ("form_n", "bigint"))]
    both = counted.select("word", "n", *none).unionByName(near, allowMissingColumns=True)
    best = both.groupBy("word").agg(
        F.max("n").alias("n"),
        F.coalesce(F.sum("n_near"), F.lit(0)).alias("n_near"),
        F.min_by(F.struct("form", "form_n"), F.when(F.col("form").isNotNull(), F.struct(-F.col("form_n"), F.col("form")))).alias("f"),
    )
    clear = F.col("f.form_n") >= 2 * F.col("n")
    formed = best.select("word", "n", "n_near", F.when(clear, F.col("f.form")).alias("form"), F.when(clear, F.col("f.form_n")).alias("form_n")).checkpoint()
    out = formed.join(roots(formed.where("form is not null")), "word", "left")
    return out.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
