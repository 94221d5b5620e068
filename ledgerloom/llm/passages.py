"""Removing passages that an earlier document already has, to the byte.

A prefix-free parsing cuts every text into phrases. A trigger is a position
whose hash of the next 16 bytes is the smallest among those in a string of
``length`` bytes; all such strings with the same trigger form one phrase, so
each string lies within exactly one phrase, and equal strings lie in phrases
with equal triggers at equal places. Phrases of highly repetitive text are
mostly the same few, so the work is done on a dictionary of distinct ones.

Documents are dealt to blocks by their ids, and triggers to buckets by their hashes:

1. Each block asks for its distinct triggers whether another block has them. Those of
   one document only are dropped, and with them most of the text.
2. A block keeps each remaining phrase once, for its first document; later documents of
   the block lose theirs at once. So a passage in very many documents leaves a block once.
   The buckets merge the dictionaries of all blocks and order them by suffix arrays. Strings that
   agree in ``length`` bytes are neighbours there, and the parse tells the first document of each.
3. Every block is told which strings its documents lose.

Texts are shuffled once, for all three steps. Blocks and buckets grow in number with the
text, not in size. Equal phrases meet by a 64-bit hash and are then compared byte by byte. A string
ends before its phrase does, so what follows a phrase in the parse never decides the order.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from ledgerloom.llm.chunks import chunk_keys, ragged, text_slices

SLICE = 2 << 20
BLOCK_BYTES = 16 << 20
GRAM = 16
_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def _fields(**types: str) -> T.StructType:
    fields = T.StructType()
    for name, type_ in types.items():
        fields.add(name, type_)
    return fields


ASKS = _fields(bucket="integer", block="integer", triggers="binary")
ANSWERS = _fields(block="integer", bucket="integer", shared="binary")
PHRASES = _fields(bucket="integer", block="integer", docs="binary", starts="binary", strings="binary", bytes="binary", spans="binary")
SPANS = _fields(block="integer", docs="binary", spans="binary")
CUT = _fields(n_bytes="long", n_removed="long", n_spans="long", kept="binary")


@dataclass
class Phrases:
    """Per phrase its text's number, the start of its first string, how many strings it has, and its trigger's hash."""

    text: np.ndarray
    start: np.ndarray
    strings: np.ndarray
    key: np.ndarray


def parse(data: np.ndarray, offsets: np.ndarray, length: int) -> Phrases:
    """``data`` ends in eight spare bytes; starts are places in it."""
    sizes = np.diff(offsets)
    count = np.maximum(sizes - length + 1, 0)
    n = int(offsets[-1])
    if not count.any():
        none = np.zeros(0, dtype=np.int64)
        return Phrases(none, none, none, none.astype(np.uint64))
    eight = np.ndarray(shape=(n + 1,), dtype="<u8", buffer=data, strides=(1,))
    h = eight[: n - GRAM + 1] * _A
    h ^= h >> np.uint64(31)
    h += eight[GRAM - 8 : n - 7]
    h *= _B
    h ^= h >> np.uint64(29)
    h *= _A
    # The place in the lower half lets the leftmost of equal hashes win.
    least = (h & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(h), dtype=np.uint64)
    span, have = length - GRAM + 1, 1
    while have < span:
        step = min(have, span - have)
        least = np.minimum(least[:-step], least[step:])
        have += step
    at = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    # Strings that reach into the next text don't count.
    owned = np.zeros(len(at) + 1, dtype=np.int8)
    full = count > 0
    np.add.at(owned, offsets[:-1][full], 1)
    np.add.at(owned, offsets[:-1][full] + count[full], -1)
    owned = np.cumsum(owned[:-1]).astype(bool)
    new = np.ones(len(at), dtype=bool)
    new[1:] = (at[1:] != at[:-1]) | ~owned[:-1]
    new[offsets[:-1][full]] = True
    start = np.flatnonzero(new & owned)
    end = np.flatnonzero(owned & np.append(new[1:] | ~owned[1:], True)) + 1
    return Phrases(np.searchsorted(offsets, start, side="right") - 1, start, end - start, h[at[start]])


def _join(column: pa.ChunkedArray, dtype) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=dtype)


def equal_runs(data: np.ndarray, a: np.ndarray, b: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Whether the ``size`` bytes from each place in ``a`` are those from the place in ``b``. Runs have eight bytes or more."""
    words = np.ndarray(shape=(len(data) - 7,), dtype="<u8", buffer=data, strides=(1,))
    # The last eight bytes first, then eight at a time from the start.
    same = words[a + size - 8] == words[b + size - 8]
    rows, at = np.flatnonzero(same & (a != b)), 0
    while len(rows):
        equal = words[a[rows] + at] == words[b[rows] + at]
        same[rows[~equal]] = False
        at += 8
        rows = rows[equal & (size[rows] > at + 8)]
    return same


def distinct_runs(data: np.ndarray, at: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first of each distinct run of bytes, and for every run which of them it equals."""
    keys = chunk_keys(data, at, at + size)
    _, first, group = np.unique(keys, return_index=True, return_inverse=True)

    def differing(rows: np.ndarray) -> np.ndarray:
        other = first[group[rows]]
        fit = size[rows] == size[other]
        fit[fit] = equal_runs(data, at[rows[fit]], at[other[fit]], size[rows[fit]])
        return rows[~fit]

    wrong = differing(np.arange(len(at)))
    while len(wrong):
        # Different runs with one hash: all but those like the first get a number of their own.
        _, own, number = np.unique(keys[wrong], return_index=True, return_inverse=True)
        group[wrong] = len(first) + number
        first = np.append(first, wrong[own])
        wrong = differing(wrong)
    return first, group


def suffix_array(data: np.ndarray, places: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The places in order of the ``depth`` bytes from each, and which of them differ from the one before.

    Sorts by eight bytes at a time; only places that are still equal go on to the next eight. ``depth`` is 8 or more.
    """
    words = np.ndarray(shape=(len(data) - 7,), dtype=">u8", buffer=data, strides=(1,))
    word = words[places].astype(np.uint64)
    order = np.argsort(word)
    word = word[order]
    new = np.append(True, word[1:] != word[:-1])[: len(order)]
    for at in [*range(8, depth - 8, 8), depth - 8]:
        tied = np.flatnonzero(~new | ~np.append(new[1:], True)[: len(new)])
        if not len(tied):
            break
        group, rows = np.cumsum(new[tied]), order[tied]
        word = words[places[rows] + at].astype(np.uint64)
        again = np.lexsort((word, group))
        word, order[tied] = word[again], rows[again]
        new[tied[1:]] |= word[1:] != word[:-1]
    return order, new


class Block:
    """The texts of one block, parsed, with its distinct triggers in order of bucket."""

    def __init__(self, texts: pa.Table, length: int, buckets: int):
        # A null id counts as the largest.
        self.ids = texts.column("doc_id").cast(pa.int64()).fill_null(np.iinfo(np.int64).max).to_numpy()
        column = texts.column("text").cast(pa.large_binary()).combine_chunks()
        self.data, self.offsets = next(text_slices(column, 1 << 62))
        parts, at = [], 0
        while at < len(self.ids):
            end = max(at + 1, int(np.searchsorted(self.offsets, self.offsets[at] + SLICE, side="right")) - 1)
            base = self.offsets[at]
            found = parse(self.data[base : self.offsets[end] + 8], self.offsets[at : end + 1] - base, length)
            parts.append((found.text + at, found.start + base, found.strings, found.key))
            at = end
        self.phrases = Phrases(*map(np.concatenate, zip(*parts)))
        keys, trigger = np.unique(self.phrases.key, return_inverse=True)
        bucket = (keys % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        self.triggers, self.bucket = (keys[order] >> np.uint64(32)).astype(np.uint32), bucket[order]
        place = np.empty(len(order), dtype=np.int64)
        place[order] = np.arange(len(order))
        self.trigger = place[trigger]


def _runs(values: np.ndarray) -> np.ndarray:
    """Where runs of equal values start, and the end of the last."""
    return np.append(np.flatnonzero(np.append(True, values[1:] != values[:-1])), len(values)) if len(values) else np.zeros(1, dtype=np.int64)


def _table(schema: T.StructType, **columns) -> pa.Table:
    """A table of the given schema; columns not given are null."""
    fields = to_arrow_schema(schema)
    rows = len(next(iter(columns.values())))
    return pa.table([pa.array(columns.get(f.name, [None] * rows), f.type) for f in fields], names=fields.names)


def shared_triggers(dealt: DataFrame, length: int, buckets: int) -> DataFrame:
    """(block, bucket, shared): one bit for each distinct trigger of a block, set if another block has it too."""

    def ask(key: tuple, texts: pa.Table) -> pa.Table:
        block = Block(texts, length, buckets)
        cuts = _runs(block.bucket)
        return _table(ASKS, bucket=block.bucket[cuts[:-1]], block=[key[0].as_py()] * (len(cuts) - 1), triggers=[block.triggers[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])])

    def answer(asked: pa.Table) -> pa.Table:
        triggers = [np.frombuffer(t, dtype=np.uint32) for t in asked.column("triggers").to_pylist()]
        code, _ = pd.factorize(np.concatenate(triggers))
        several = (np.bincount(code) > 1)[code]
        ends = np.cumsum([0, *map(len, triggers)])
        return _table(ANSWERS, block=asked.column("block").to_pylist(), bucket=asked.column("bucket").to_pylist(), shared=[np.packbits(several[a:b]).tobytes() for a, b in zip(ends[:-1], ends[1:])])

    return dealt.groupBy("__block").applyInArrow(ask, ASKS).groupBy("bucket").applyInArrow(answer, ANSWERS)


def repeated_spans(dealt: DataFrame, shared: DataFrame, length: int, buckets: int) -> DataFrame:
    """(block, docs, spans): documents, and for each the 64-bit start and end of bytes that a smaller doc_id has too."""

    def send(key: tuple, texts: pa.Table, answers: pa.Table) -> pa.Table:
        if not texts.num_rows or not answers.num_rows:
            return _table(PHRASES, bucket=[])
        block = Block(texts, length, buckets)
        several = np.zeros(len(block.triggers), dtype=bool)
        for bucket, bits in zip(answers.column("bucket").to_pylist(), answers.column("shared").to_pylist()):
            a, b = np.searchsorted(block.bucket, [bucket, bucket + 1])
            several[a:b] = np.unpackbits(np.frombuffer(bits, dtype=np.uint8), count=b - a)
        found, docs = block.phrases, block.ids[block.phrases.text]
        least, most = np.full(len(several), np.iinfo(np.int64).max), np.full(len(several), np.iinfo(np.int64).min)
        np.minimum.at(least, block.trigger, docs)
        np.maximum.at(most, block.trigger, docs)
        kept = np.flatnonzero((several | (least < most))[block.trigger])
        kept = kept[np.argsort(docs[kept], kind="stable")]
        doc, at, size, bucket = docs[kept], found.start[kept], found.strings[kept] + length - 1, block.bucket[block.trigger[kept]]
        start = at - block.offsets[found.text[kept]]
        # In order of document, the first of equal phrases is that of the first document.
        first, phrase = distinct_runs(block.data, at, size)
        later = doc > doc[first[phrase]]
        spans = np.stack([start, start + size], axis=1)[later]
        own = _table(PHRASES, bucket=[key[0].as_py()], block=[key[0].as_py()], docs=[doc[later].tobytes()], spans=[spans.tobytes()])
        rows = np.flatnonzero(~later)
        rows = rows[np.argsort(bucket[rows], kind="stable")]
        cuts = _runs(bucket[rows])
        parts = [rows[a:b] for a, b in zip(cuts[:-1], cuts[1:])]
        return pa.concat_tables([own, _table(
            PHRASES, bucket=[bucket[r[0]] for r in parts], block=[key[0].as_py()] * len(parts), docs=[doc[r].tobytes() for r in parts],
            starts=[start[r].astype(np.uint32).tobytes() for r in parts], strings=[(size[r] - length + 1).astype(np.uint16).tobytes() for r in parts],
            bytes=[pa.compress(block.data[ragged(at[r], size[r])].tobytes(), "zstd", asbytes=True) for r in parts],
        )])

    def order_strings(table: pa.Table) -> pa.Table:
        known = table.filter(table.column("spans").is_valid()).select(["block", "docs", "spans"])
        table = table.filter(table.column("spans").is_null())
        if not table.num_rows:
            return known
        doc, start = _join(table.column("docs"), np.int64), _join(table.column("starts"), np.uint32).astype(np.int64)
        counts = [np.frombuffer(s, dtype=np.uint16) for s in table.column("strings").to_pylist()]
        block = np.repeat(np.arange(len(counts)), list(map(len, counts)))
        room = [int(c.sum(dtype=np.int64)) + len(c) * (length - 1) for c in counts]
        strings = np.concatenate(counts).astype(np.int64)
        data = b"".join([*(pa.decompress(b, n, "zstd", asbytes=True) for b, n in zip(table.column("bytes").to_pylist(), room)), bytes(8)])
        data = np.frombuffer(data, dtype=np.uint8)
        size = strings + length - 1
        at = np.cumsum(size) - size
        # The dictionary: each distinct phrase once, with the first document that has it.
        first, phrase = distinct_runs(data, at, size)
        owner = np.full(len(first), np.iinfo(np.int64).max)
        np.minimum.at(owner, phrase, doc)
        # The dictionary's suffix array has equal strings side by side.
        order, new = suffix_array(data, ragged(at[first], strings[first]), length)
        least = np.minimum.reduceat(np.repeat(owner, strings[first])[order], np.flatnonzero(new))
        earliest = np.empty(len(order), dtype=np.int64)
        earliest[order] = np.repeat(least, np.diff(_runs(np.cumsum(new))))
        # Back to the blocks' phrases: a string goes if its first document is an earlier one.
        begin = np.cumsum(strings[first]) - strings[first]
        each = ragged(begin[phrase], strings)
        row = np.repeat(np.arange(len(doc)), strings)
        gone = earliest[each] < doc[row]
        new = np.append(True, row[1:] != row[:-1])
        from_ = np.flatnonzero(gone & (new | ~np.append(False, gone[:-1])))
        to = np.flatnonzero(gone & (np.append(new[1:], True) | ~np.append(gone[1:], False)))
        base = start - (np.cumsum(strings) - strings)
        spans = np.stack([base[row[from_]] + from_, base[row[to]] + to + length], axis=1)
        docs, cuts = doc[row[from_]], np.searchsorted(block[row[from_]], np.arange(len(counts) + 1))
        ends = list(zip(cuts[:-1], cuts[1:]))
        return pa.concat_tables([known, _table(SPANS, block=table.column("block").to_pylist(), docs=[docs[a:b].tobytes() for a, b in ends], spans=[spans[a:b].tobytes() for a, b in ends])])

    asked = dealt.groupBy("__block").cogroup(shared.groupBy("block")).applyInArrow(send, PHRASES)
    return asked.groupBy("bucket").applyInArrow(order_strings, SPANS)


def character_bounds(body: pa.Buffer, spans: np.ndarray) -> np.ndarray:
    """Spans of UTF-8 bytes, widened to whole characters."""
    # The end of the text counts as the start of a character.
    within = np.append((np.frombuffer(body, dtype=np.uint8) & 0xC0) == 0x80, False)
    start, end = spans.T.copy()
    for _ in range(3):
        start -= within[start] & (start > 0)
        end += within[end]
    return np.stack([start, end], axis=1)


def without(body: pa.Buffer, spans: np.ndarray) -> tuple[int, int, bytes]:
    """How many bytes the spans cover, in how many runs, and the bytes that remain."""
    if not len(spans):
        return 0, 0, body.to_pybytes()
    spans = spans[np.argsort(spans[:, 0])]
    reach = np.maximum.accumulate(spans[:, 1])
    apart = np.append(True, spans[1:, 0] > reach[:-1])
    start, end = spans[apart, 0], reach[np.append(apart[1:], True)]
    view = memoryview(body)
    return int((end - start).sum()), len(start), b"".join([view[a:b] for a, b in zip([0, *end.tolist()], [*start.tolist(), len(body)])])


def remove_repeated_passages(docs: DataFrame, length: int = 50, into: str = "cut", whole_characters: bool = False, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with the struct (n_bytes, n_removed, n_spans, kept) as the column ``into``, in place of a column of that name.

    ``kept`` is the text without the bytes covered by strings of ``length`` bytes
    that also start in a document with a smaller doc_id.

    It is binary, as a passage may end within a character. With
    ``whole_characters``, what remains of such a character is removed too. Null texts count
    as empty, and a null doc_id as the largest. Repeats within one document stay, and so do rows
    repeated with their doc_id. ``length`` is 24 to 10,000. A task holds about ``block_bytes`` of text at a time.
    """
    if not 24 <= length <= 10_000:
        raise ValueError("passages have 24 to 10,000 bytes")
    spark = docs.sparkSession
    volume = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(2 * int(spark.conf.get("spark.sql.shuffle.partitions")), -(-volume // block_bytes))
    dealt = docs.withColumn("__block", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int"))
    spans = repeated_spans(dealt, shared_triggers(dealt, length, blocks), length, blocks)
    names = [c for c in docs.columns if c != into]
    schema = T.StructType([*(docs.schema[c] for c in names), T.StructField(into, CUT)])

    def cut(texts: pa.Table, found: pa.Table) -> pa.Table:
        ids = texts.column("doc_id").cast(pa.int64()).fill_null(np.iinfo(np.int64).max).to_numpy()
        doc, spans = _join(found.column("docs"), np.int64), _join(found.column("spans"), np.int64).reshape(-1, 2)
        order = np.argsort(doc, kind="stable")
        doc, spans = doc[order], spans[order]
        rows = []
        for body, a, b in zip(texts.column("text").cast(pa.large_binary()).fill_null(b""), np.searchsorted(doc, ids), np.searchsorted(doc, ids, side="right")):
            body = body.as_buffer()
            rows.append((len(body), *without(body, character_bounds(body, spans[a:b]) if whole_characters and a < b else spans[a:b])))
        fields = to_arrow_schema(schema)
        parts = [pa.array(values, f.type) for values, f in zip(zip(*rows) if rows else [[]] * 4, fields.field(into).type)]
        result = pa.StructArray.from_arrays(parts, fields=list(fields.field(into).type))
        return pa.table([*(texts.column(c).cast(fields.field(c).type) for c in names), result], names=fields.names)

    return dealt.groupBy("__block").cogroup(spans.groupBy("block")).applyInArrow(cut, schema)
