"""Looking up text chunk by chunk with arrays instead of Python strings.

Texts repeat their words, and both tokenizers and word scores depend on a word
alone. A batch of texts is therefore cut into chunks between bytes that a user of
this module knows to be independent, equal chunks are found by a 64-bit key, and
only chunks not met before are worked out. ``ChunkTable`` keeps their results as flat arrays, so a few million of
them take little memory; when it is full it starts afresh, which costs time
and changes no result.
"""

from __future__ import annotations

import weakref
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

SLICE_BYTES = 8 << 20
_M1, _M2 = np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53)
_S = np.uint64(32)


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(bytes, offsets) of consecutive runs of texts with about ``limit`` bytes each; a null text is an empty one.

    Eight zero bytes follow the last text, so that eight bytes can be read at every position.
    """
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)
    at = 0
    while at < len(column):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1)
        piece = np.zeros(offsets[end] - offsets[at] + 8, dtype=np.uint8)
        piece[:-8] = data[offsets[at] : offsets[end]]
        yield piece, offsets[at : end + 1] - offsets[at]
        at = end


def chunk_bounds(data: np.ndarray, offsets: np.ndarray, cut: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts of the chunks of all texts, and the number of chunks before each text and after the last.

    ``cut[a, b]`` says whether a new chunk starts between two neighbouring bytes ``a`` and ``b``.
    """
    n = int(offsets[-1])
    pairs = np.ndarray(shape=(n,), dtype=">u2", buffer=data, strides=(1,))
    mark = np.zeros(n + 1, dtype=bool)
    mark[1:] = cut.reshape(-1)[pairs]
    mark[offsets[:-1]] = True
    mark[n] = False
    starts = np.flatnonzero(mark)
    return starts, np.searchsorted(starts, offsets)


def chunk_keys(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit key of the bytes and the length of every chunk."""
    words = np.ndarray(shape=(len(data) - 7,), dtype="<u8", buffer=data, strides=(1,))
    left = ends - starts
    key = left.astype(np.uint64) * _M2
    rows, at = np.arange(len(starts)), starts
    while len(rows):
        size = np.minimum(left, 8)
        lane = words[at] & (np.uint64(0xFFFFFFFFFFFFFFFF) >> ((8 - size).astype(np.uint64) * np.uint64(8)))
        x = (key[rows] ^ lane) * _M1
        x ^= x >> _S
        x *= _M2
        key[rows] = x ^ (x >> np.uint64(29))
        more = left > 8
        rows, at, left = rows[more], at[more] + 8, left[more] - 8
    return key


def ragged(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Positions of runs of ``counts`` values from ``starts``, one run after the other."""
    ends = np.cumsum(counts)
    return np.repeat(starts - (ends - counts), counts) + np.arange(int(ends[-1]) if len(ends) else 0)


class ChunkTable:
    """Values of chunks, worked out once per distinct chunk.

    ``work_out`` takes a list of chunks as bytes and returns the values of all of
    them, one after the other, and how many belong to each.

    A Python worker serves one job after another. When another table is used, the one
    used before is emptied, so that the tables of past jobs take no memory.
    """

    _in_use: weakref.ref | None = None

    def __init__(self, work_out: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]], dtype, limit: int = 1_500_000):
        self.work_out, self.dtype, self.limit = work_out, dtype, limit
        self.clear()

    def clear(self) -> None:
        self.index = pd.Index(np.zeros(0, dtype=np.uint64))
        self.values = np.zeros(0, dtype=self.dtype)
        self.starts = np.zeros(0, dtype=np.int64)
        self.counts = np.zeros(0, dtype=np.int64)

    def look_up(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The values of the given chunks, one after the other, and how many each has."""
        if not len(starts):
            return np.zeros(0, dtype=self.dtype), np.zeros(0, dtype=np.int64)
        before = ChunkTable._in_use and ChunkTable._in_use()
        if before is not self:
            if before is not None:
                before.clear()
            ChunkTable._in_use = weakref.ref(self)
        code, keys = pd.factorize(chunk_keys(data, starts, ends))
        if len(self.index) > self.limit:
            self.clear()
        row = self.index.get_indexer(keys)
        new = np.flatnonzero(row < 0)
        if len(new):
            first = np.empty(len(keys), dtype=np.int64)
            first[code[::-1]] = np.arange(len(code) - 1, -1, -1)
            raw = data.tobytes()
            values, counts = self.work_out([raw[a:b] for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist())])
            row[new] = len(self.index) + np.arange(len(new))
            self.starts = np.concatenate([self.starts, len(self.values) + np.cumsum(counts) - counts])
            self.counts = np.concatenate([self.counts, counts])
            self.values = np.concatenate([self.values, values])
            self.index = self.index.append(pd.Index(keys[new]))
        row = row[code]
        counts = self.counts[row]
        return self.values[ragged(self.starts[row], counts)], counts
