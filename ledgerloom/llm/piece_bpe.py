"""SentencePiece BPE encoding by backtracking, and decoding.

The result of merging pairs by rank has a property that needs no merging to
check: a row of tokens is that result exactly if every two neighbours would
come out as they are when their joined text is merged anew. The encoder
therefore takes the longest token at each position (an Aho-Corasick automaton
finds it), keeps it if it suits its left neighbour, tries the next shorter one
if not, and steps back when none is left. Positions from which no way leads on
are marked in a bitfield and never entered twice, so the work stays linear.
"""

from __future__ import annotations

import os
from functools import lru_cache
from math import inf

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from ledgerloom.llm.chunks import ChunkTable, chunk_bounds, text_slices

MODEL = "piece_bpe_32k.model"
SPACE = "▁"
SLICE_IDS = 200_000  # Ids decoded at once.
PAIRS = 250_000  # Pairs of tokens remembered.


def model_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL)


class PieceBpe:
    """Encodes like ``SentencePieceProcessor.encode`` without sampling, begin and end ids.

    It takes BPE models with byte fallback that leave the text as it is but for
    a leading space.
    """

    def __init__(self, path: str):
        self.library = SentencePieceProcessor(model_file=path)
        with open(path, "rb") as f:
            model = ModelProto.FromString(f.read())
        plain = model.normalizer_spec
        normal = {p.piece: (i, -p.score) for i, p in enumerate(model.pieces) if p.type == p.NORMAL}
        special = any(p.type in (p.USER_DEFINED, p.UNUSED) for p in model.pieces)
        if model.trainer_spec.model_type != 2 or plain.precompiled_charsmap or plain.remove_extra_whitespaces or not plain.add_dummy_prefix or not model.trainer_spec.byte_fallback or special:
            raise ValueError(f"{path} is not a plain BPE model with byte fallback")
        self.ids = {p: i for p, (i, _) in normal.items()}
        self.rank = {p: r for p, (_, r) in normal.items()}
        self.bytes = [self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.known = {p for p in normal if len(p) == 1}
        # Of each piece: the two pieces that are merged last to make it.
        self.halves: dict[str, tuple[str, str]] = {}
        automaton = ahocorasick.Automaton()
        for p in normal:
            if self.merge(p) == [p]:
                automaton.add_word(p, len(p))
        automaton.make_automaton()
        self.automaton = automaton
        self.less: dict[str, str | None] = {}
        self.suits: dict[tuple[str, str], bool] = {}
        # Tokens never reach across two bytes that no piece holds side by side.
        self.cut = np.ones((256, 256), dtype=bool)
        self.cut[:, 0x80:0xC0] = False
        for p in normal:
            raw = np.frombuffer(p.replace(SPACE, " ").encode("utf-8"), dtype=np.uint8)
            self.cut[raw[:-1], raw[1:]] = False
        written = SPACE.encode("utf-8")
        self.cut[written[-1], :] = self.cut[:, written[0]] = False
        self.table = ChunkTable(self._encode, np.int32)

    def merge(self, text: str) -> list[str]:
        """Merges the pair of best rank, the leftmost of equals, until none is left."""
        row = list(text)
        while len(row) > 1:
            best, at = min((self.rank.get(a + b, inf), i) for i, (a, b) in enumerate(zip(row, row[1:])))
            if best == inf:
                break
            joined = row[at] + row[at + 1]
            self.halves.setdefault(joined, (row[at], row[at + 1]))
            row[at : at + 2] = [joined]
        return row

    def compatible(self, left: str, right: str) -> bool:
        """Whether merging ``left + right`` gives these two again.

        The merges that made both tokens are undone from the last to the first.
        At each moment one piece of either token touches the border; had the two
        been merged before the next merge on their own side, the border would be gone.
        """
        known = self.suits.get((left, right))
        if known is not None:
            return known
        a, b, a_ends, b_ends, good = left, right, inf, inf, True
        while True:
            both = self.rank.get(a + b, inf)
            if both < a_ends and both <= b_ends and both < inf:
                good = False
                break
            made_a = self.rank[a] if len(a) > 1 else -inf
            made_b = self.rank[b] if len(b) > 1 else -inf
            if made_a == made_b == -inf:
                break
            # Of equal merges the left one came first, so the right one is undone first.
            if made_a > made_b:
                a, a_ends = self.halves[a][1], made_a
            else:
                b, b_ends = self.halves[b][0], made_b
        if len(self.suits) > PAIRS:
            self.suits.clear()
        self.suits[left, right] = good
        return good

    def longest(self, text: str, at: int) -> str:
        size = next(self.automaton.iter_long(text, at))[1]
        return text[at : at + size]

    def shorter(self, token: str) -> str | None:
        """The next shorter token that ``token`` starts with."""
        if token not in self.less:
            self.less[token] = next((token[:n] for n in range(len(token) - 1, 0, -1) if token[:n] in self.automaton), None)
        return self.less[token]

    def backtrack(self, text: str) -> list[str]:
        # Most texts need no step back: the longest tokens in a row suit each other.
        tokens = [text[end - size + 1 : end + 1] for end, size in self.automaton.iter_long(text)]
        if all([self.suits.get(pair) for pair in zip(tokens, tokens[1:])]):
            return tokens
        tokens = []
        at, failed, token = 0, 0, self.longest(text, 0)
        suits, n = self.suits, len(text)
        while True:
            end = at + len(token)
            if not failed >> end & 1:
                good = not tokens or suits.get((tokens[-1], token))
                if good or (good is None and self.compatible(tokens[-1], token)):
                    tokens.append(token)
                    if end == n:
                        return tokens
                    at, token = end, self.longest(text, end)
                    continue
            less = self.shorter(token)
            while less is None:
                failed |= 1 << at
                token = tokens.pop()
                at -= len(token)
                less = self.shorter(token)
            token = less

    def encode_chunk(self, chunk: str) -> list[int]:
        """Ids of one chunk. Characters outside the vocabulary become their bytes and part what lies around them."""
        chunk = chunk.replace(" ", SPACE)
        if self.known.issuperset(chunk):
            return [self.ids[t] for t in self.backtrack(chunk)]
        out, start = [], 0
        for i, c in enumerate(chunk):
            if c not in self.known:
                if i > start:
                    out += [self.ids[t] for t in self.backtrack(chunk[start:i])]
                out += [self.bytes[b] for b in c.encode("utf-8")]
                start = i + 1
        if start < len(chunk):
            out += [self.ids[t] for t in self.backtrack(chunk[start:])]
        return out

    def _encode(self, chunks: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        found = [self.encode_chunk(c.decode("utf-8", "replace")) for c in chunks]
        counts = np.fromiter(map(len, found), dtype=np.int64, count=len(found))
        return np.fromiter((i for x in found for i in x), dtype=np.int32, count=int(counts.sum())), counts

    def encode(self, column: pa.Array) -> pa.Array:
        """Per text the list of its ids; a null or empty text has none."""
        none, space = (pa.scalar(x, pa.large_string()) for x in ("", " "))
        column = column.cast(pa.large_string()).fill_null("")
        spaced = pc.if_else(pc.equal(column, none), none, pc.binary_join_element_wise(none, column, space))
        out = []
        for data, offsets in text_slices(spaced):
            starts, before = chunk_bounds(data, offsets, self.cut)
            ids, counts = self.table.look_up(data, starts, np.append(starts[1:], offsets[-1]))
            total = np.concatenate([[0], np.cumsum(counts)])[before]
            out.append(pa.ListArray.from_arrays(pa.array(total.astype(np.int32)), pa.array(ids)))
        return pa.concat_arrays(out) if out else pa.array([], pa.list_(pa.int32()))

    def decode(self, ids: pa.Array) -> pa.Array:
        """The text of each list of ids; a null list gives an empty text.

        The library takes Python numbers, so only a slice of all ids is turned into these at a time.
        """
        ids = ids.fill_null([]) if ids.null_count else ids
        flat, ends = ids.flatten().to_numpy(), np.append(0, np.cumsum(pc.list_value_length(ids).to_numpy()))
        out, at = [], 0
        while at < len(ids):
            to = max(at + 1, int(np.searchsorted(ends, ends[at] + SLICE_IDS, side="right")) - 1)
            rows = [flat[a:b].tolist() for a, b in zip(ends[at:to], ends[at + 1 : to + 1])]
            out.append(pa.array(self.library.decode(rows, num_threads=1), pa.string()))
            at = to
        return pa.concat_arrays(out) if out else pa.array([], pa.string())


@lru_cache(maxsize=2)
def piece_bpe(path: str) -> PieceBpe:
    return PieceBpe(path)


def encode_documents(docs: DataFrame, path: str, text: str = "text", into: str = "ids") -> DataFrame:
    """``docs`` with the column ``into`` (array of int), in place of a column of that name. Null texts count as empty."""

    @F.arrow_udf("array<int>")
    def ids(column: pa.Array) -> pa.Array:
        return piece_bpe(path).encode(column)

    return docs.withColumn(into, ids(F.col(text)))


def decode_documents(docs: DataFrame, path: str, ids: str = "ids", into: str = "decoded") -> DataFrame:
    """``docs`` with the text of the ids as the column ``into``, in place of a column of that name."""

    @F.arrow_udf("string")
    def text(column: pa.Array) -> pa.Array:
        return piece_bpe(path).decode(column)

    return docs.withColumn(into, text(F.col(ids)))


def encode_and_decode(docs: DataFrame, path: str) -> DataFrame:
    """Per document the number of ids, and digests of its ids and of the text they decode to."""
    both = decode_documents(encode_documents(docs.select("doc_id", "text"), path), path)
    return both.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
