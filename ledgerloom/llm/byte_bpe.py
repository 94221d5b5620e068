"""Byte-level BPE ids of whole texts, for a vocabulary file of the tokenizers library."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from ledgerloom.llm.chunks import SLICE_BYTES, ChunkTable, chunk_bounds, ragged, text_slices

VOCABULARY = "byte_bpe_50k.json"


def vocabulary_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def _cuts() -> np.ndarray:
    """Where this kind of vocabulary always parts a text: before white space that follows none, and between ASCII
    letters, digits and marks. An apostrophe may belong to the letters after it, and some bytes may end white space."""
    kind = np.zeros(256, dtype=np.int8)
    for b in range(0x21, 0x7F):
        kind[b] = 1 if chr(b).isalpha() else 2 if chr(b).isdigit() else 3
    kind[ord("'")] = 0
    cut = (kind[:, None] != kind[None, :]) & (kind[:, None] > 0) & (kind[None, :] > 0)
    seen = (kind > 0) | (np.arange(256) >= 0xB0) | (np.arange(256) == ord("'"))
    cut[seen, ord(" ")] = cut[seen, ord("\n")] = True
    return cut


CUT = _cuts()


class ByteBpe:
    """Encodes like ``Tokenizer.encode(text, add_special_tokens=False)``.

    This kind of vocabulary never merges across the start of a run of white
    space, so a text's ids are those of its chunks in a row. Distinct chunks are
    encoded by the library. The string of an added token, such as
    ``<|endoftext|>``, is a chunk of its own and has that token's id.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.added = {token.content.encode(): i for i, token in self.tokenizer.get_added_tokens_decoder().items()}
        # The longest of the tokens that start at a place counts.
        self.find_added = re.compile(b"|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) or b"(?!)")
        # In this alphabet a token's string has one character for each of its bytes.
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.sizes = np.zeros(max(vocabulary.values()) + 1, dtype=np.int64)
        for token, i in vocabulary.items():
            self.sizes[i] = len(token)
        self.table = ChunkTable(self._encode, np.uint32)

    def _encode(self, chunks: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Most chunks go to the library joined in one text, as one long call costs less than many short ones."""
        plain = np.fromiter((0x20 < c[-1] < 0x7F and (0x20 < c[0] < 0x7F or c[0] in b" \n") for c in chunks), dtype=bool, count=len(chunks))
        joined, alone = [c for c, p in zip(chunks, plain) if p], [c for c, p in zip(chunks, plain) if not p]
        try:
            ids, counts = self._encode_joined(joined)
        except UnicodeDecodeError:
            plain[:], alone, ids, counts = False, chunks, np.zeros(0, dtype=np.uint32), np.zeros(0, dtype=np.int64)
        if alone:
            found = [x.ids for x in self.tokenizer.encode_batch_fast([c.decode("utf-8", "replace") for c in alone], add_special_tokens=False)]
            ids = np.concatenate([ids, np.fromiter(chain.from_iterable(found), dtype=np.uint32)])
            counts = np.concatenate([counts, np.fromiter(map(len, found), dtype=np.int64, count=len(found))])
            back = np.argsort(np.concatenate([np.flatnonzero(plain), np.flatnonzero(~plain)]))
            ids, counts = ids[ragged((np.cumsum(counts) - counts)[back], counts[back])], counts[back]
        return ids, counts

    def _encode_joined(self, chunks: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """A line feed before a chunk without white space of its own keeps it apart; its id is taken out again."""
        if not chunks:
            return np.zeros(0, dtype=np.uint32), np.zeros(0, dtype=np.int64)
        text = b"".join([c if c[0] <= 0x20 else b"\n" + c for c in chunks]).decode("utf-8")
        ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype=np.uint32)
        bare = np.fromiter((c[0] > 0x20 for c in chunks), dtype=np.int64, count=len(chunks))
        ends = np.cumsum(np.fromiter(map(len, chunks), dtype=np.int64, count=len(chunks)) + bare)
        last = np.searchsorted(np.cumsum(self.sizes[ids]), ends) + 1
        counts = np.diff(last, prepend=0)
        return np.delete(ids, (last - counts)[bare == 1]), counts - bare

    def _part_added(self, data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The chunks' starts and their numbers before each text, with every added token's string as one chunk."""
        raw = data.tobytes()
        if not self.find_added.search(raw):
            return starts, before
        spans = np.array([m.span() for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()) for m in self.find_added.finditer(raw, a, b)], dtype=np.int64).reshape(-1, 2)
        mark = np.zeros(len(data), dtype=bool)
        mark[starts] = True
        mark[ragged(spans[:, 0], spans[:, 1] - spans[:, 0])] = False
        mark[spans] = True
        mark[offsets[-1] :] = False
        starts = np.flatnonzero(mark)
        return starts, np.searchsorted(starts, offsets)

    def encode(self, column: pa.Array, end_id: int, limit: int = SLICE_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids of consecutive runs of texts, ``end_id`` after each text, and where each text's ids start and the last ones end.

        A run has about ``limit`` bytes of text and takes some 40 times as much memory meanwhile.
        """
        for data, offsets in text_slices(column, limit):
            starts, before = self._part_added(data, offsets, *chunk_bounds(data, offsets, CUT))
            ids, counts = self.table.look_up(data, starts, np.append(starts[1:], offsets[-1]))
            total = np.concatenate([[0], np.cumsum(counts)])[before]
            yield np.insert(ids, total[1:], np.uint32(end_id)).astype("<u4", copy=False), total + np.arange(len(total))


@lru_cache(maxsize=2)
def byte_bpe(path: str) -> ByteBpe:
    return ByteBpe(path)
