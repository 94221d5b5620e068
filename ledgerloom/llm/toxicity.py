"""Toxic spans and document scores from a linear-chain conditional random field.

Documents are labelled as a whole, so labelled words come first: in toxic
training documents a word counts as toxic if it, or its beginning, turns up in
toxic documents far more often than chance allows among so many words. A chain
with two states then learns from these labels how much each word and each
beginning of a word speaks for a toxic word, and how toxic words follow each
other. Forward-backward marginals give the chance that each word is toxic;
together they give the document's score, and the likely ones its spans.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from zlib import crc32

from ledgerloom.llm.chunks import ChunkTable, chunk_bounds, text_slices
from ledgerloom.llm.stored import stored

BEGINNINGS = (3, 4, 5, 6)
FEATURES = len(BEGINNINGS) + 1
SEEN = 0.1  # Less likely words don't count for a document: thousands of them would add up.
SLICE = 1 << 20  # Bytes of text scored at once; each takes some 40 bytes of memory meanwhile.
LEAST = 3  # Separate toxic training documents that must hold a toxic word or beginning.
SPANS = "struct<score: double, spans: array<struct<start: int, end: int>>>"

_LETTER = np.array([b >= 0x80 or chr(b).isalpha() for b in range(256)])
CUT = _LETTER[:, None] != _LETTER[None, :]


def word_features(words: list[bytes]) -> np.ndarray:
    """Per word the numbers of its features: the word itself and its beginnings, whatever their case."""
    out = np.empty((len(words), FEATURES), dtype=np.int64)
    for i, word in enumerate(words):
        text = word.decode("utf-8", "replace").lower()
        out[i] = [crc32(text.encode()), *(crc32(text[:n].encode(), n) for n in BEGINNINGS)]
    return out


def scan(m: np.ndarray) -> np.ndarray:
    """Row vectors v[t] = v[t-1] @ m[t], scaled to sum to one, from an even start. m has the shape (2, 2, n).

    The chain is cut into rows of equal length. All rows are multiplied through at
    once, then each gets the vector it starts from, and all advance at once again.
    """
    n = m.shape[2]
    steps = max(1, int(n**0.5))
    rows = -(-n // steps)
    full = np.zeros((2, 2, rows * steps))
    full[0, 0] = full[1, 1] = 1
    full[:, :, :n] = m
    step = np.ascontiguousarray(full.reshape(2, 2, rows, steps).transpose(3, 0, 1, 2))
    whole = np.zeros((2, 2, rows))
    whole[0, 0] = whole[1, 1] = 1
    for s in step:
        whole = whole[:, 0, None] * s[None, 0] + whole[:, 1, None] * s[None, 1]
        whole /= whole.sum(axis=(0, 1))
    start = np.empty((2, rows))
    a, b = 0.5, 0.5
    for r, (w00, w01, w10, w11) in enumerate(whole.reshape(4, rows).T.tolist()):
        start[0, r], start[1, r] = a, b
        a, b = a * w00 + b * w10, a * w01 + b * w11
        a, b = a / (a + b), b / (a + b)
    out = np.empty((steps, 2, rows))
    v = start
    for k, s in enumerate(step):
        v = v[0] * s[0] + v[1] * s[1]
        v /= v.sum(axis=0)
        out[k] = v
    return out.transpose(1, 2, 0).reshape(2, -1)[:, :n]


@dataclass
class Chain:
    """Features in order and their weights for the toxic state; log weights of the first state and of the steps between states."""

    features: np.ndarray
    weights: np.ndarray
    first: np.ndarray
    step: np.ndarray

    def matrices(self, emission: np.ndarray, starts: np.ndarray) -> np.ndarray:
        m = np.repeat(np.exp(self.step)[:, :, None], len(emission), axis=2)
        # A text's first word forgets what came before it, so all texts form one chain.
        m[:, :, starts] = np.exp(self.first)[None, :, None]
        m[:, 1] *= np.exp(np.clip(emission, -30, 30))
        return m

    def passes(self, m: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        forward = scan(m)
        back = scan(m.transpose(1, 0, 2)[:, :, ::-1])[:, ::-1]
        return forward, np.concatenate([back[:, 1:], np.full((2, 1), 0.5)], axis=1)

    def marginals(self, emission: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The chance of each word to be toxic. ``starts``: places of the first words of texts."""
        if not len(emission):
            return emission
        forward, back = self.passes(self.matrices(emission, starts))
        both = forward * back
        return both[1] / both.sum(axis=0)


def labelled_words(word: np.ndarray, doc: np.ndarray, toxic: np.ndarray, apart: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Whether each distinct word counts as toxic within toxic documents. ``apart`` marks the documents given."""
    if not toxic.any() or toxic.all():
        return np.zeros(len(features), dtype=bool)
    # Repeats of a word in a document go first, as each word has several features.
    held = np.unique(doc * np.int64(len(features)) + word)
    n = int(features.max()) + 1
    a, b = np.zeros(n, dtype=np.int64), np.zeros(n, dtype=np.int64)
    for own in features.T:
        # One kind of feature at a time, as all pairs of documents and features take much memory.
        pairs = np.unique(held // len(features) * n + own[held % len(features)])
        feature, bad = pairs % n, toxic[pairs // n]
        a += np.bincount(feature[bad], minlength=n)
        b += np.bincount(feature[~bad], minlength=n)
    share, n = max(toxic[apart].mean(), 1e-3), np.maximum(a + b, 1)
    gain = a * np.log(np.maximum(a / n, 1e-9) / share) + b * np.log(np.maximum(b / n, 1e-9) / (1 - share))
    # A fixed number, as words of a less common language stand in a small share of the toxic documents.
    known = (gain > 0.8 * np.log(max(2, np.count_nonzero(a + b)))) & (a / n > max(0.8, (1 + share) / 2)) & (a >= LEAST)
    return known[features].any(axis=1)


def first_copies(word: np.ndarray, size: np.ndarray, hashes: int = 4) -> np.ndarray:
    """Marks the texts that share no smallest shingle hash with an earlier one: copies of a text are no separate evidence."""
    first = np.ones(len(size), dtype=bool)
    ends = np.cumsum(size, dtype=np.int64)
    least = np.zeros((hashes, len(size)), dtype=np.uint64)
    at = 0
    while at < len(size):
        # Some texts at a time keep the arrays small.
        begin = ends[at] - size[at]
        to = max(at + 1, int(np.searchsorted(ends, begin + (1 << 18), side="right")))
        full = at + np.flatnonzero(size[at:to])
        if len(full):
            mixed = word[begin : ends[to - 1]].astype(np.uint64) + np.uint64(1)
            for i in range(hashes):
                h = mixed * np.uint64(0x9E3779B97F4A7C15 + 2 * i)
                h = (h ^ np.roll(h, -1) << np.uint64(21) ^ np.roll(h, -2) >> np.uint64(13)) * np.uint64(0xC4CEB9FE1A85EC53)
                least[i, full] = np.minimum.reduceat(h ^ h >> np.uint64(29), (ends - size)[full] - begin)
        at = to
    full = np.flatnonzero(size)
    for own in least[:, full]:
        again = np.ones(len(full), dtype=bool)
        again[np.unique(own, return_index=True)[1]] = False
        first[full[again]] = False
    return first


def fit(texts: pa.Array, toxic: np.ndarray, clean_per_toxic: int = 1, rounds: int = 20) -> Chain:
    """Learns the chain from whole texts and whether each is toxic. Without toxic texts every score is near zero."""
    words: list[bytes] = []

    def number(chunks: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        own = np.fromiter((_LETTER[c[0]] for c in chunks), dtype=np.int64, count=len(chunks))
        at = len(words)
        words.extend(c for c, is_word in zip(chunks, own) if is_word)
        return np.arange(at, len(words)), own

    table, word, size = ChunkTable(number, np.int64, limit=1 << 62), [], []
    for data, offsets in text_slices(texts):
        starts, before = chunk_bounds(data, offsets, CUT)
        found, counts = table.look_up(data, starts, np.append(starts[1:], offsets[-1]))
        word.append(found.astype(np.int32))
        size.append(np.diff(np.append(0, np.cumsum(counts))[before]))
    word, size = np.concatenate(word), np.concatenate(size)
    del table
    known, features = np.unique(word_features(words), return_inverse=True)
    features = features.reshape(-1, FEATURES)
    doc = np.repeat(np.arange(len(size), dtype=np.int32), size)
    apart = first_copies(word, size)
    label = labelled_words(word[apart[doc]], doc[apart[doc]], toxic, apart, features)[word] & toxic[doc]
    # All toxic texts and some clean ones are enough for the weights.
    chosen = toxic.copy()
    chosen[np.flatnonzero(~toxic)[: max(100, clean_per_toxic * int(toxic.sum()))]] = True
    keep = chosen[doc]
    word, label, size = word[keep], label[keep].astype(float), size[chosen]
    starts = (np.cumsum(size) - size)[size > 0]
    used, word = np.unique(word, return_inverse=True)
    flat = features[used].reshape(-1)
    chain = Chain(known, np.zeros(len(known)), np.array([0.0, -4.0]), np.array([[0.0, -4.0], [0.0, -4.0]]))
    if not len(word):
        return chain
    inner = np.ones(len(word), dtype=bool)
    inner[starts] = False
    state = np.stack([1 - label, label])
    pairs = (state[:, None, :-1] * state[None, :, 1:])[:, :, inner[1:]].sum(axis=2)
    slope = np.zeros(len(known))
    for _ in range(rounds):
        emission = chain.weights[flat].reshape(-1, FEATURES).sum(axis=1)[word]
        m = chain.matrices(emission, starts)
        forward, back = chain.passes(m)
        both = forward * back
        p = both[1] / both.sum(axis=0)
        change = np.repeat(np.bincount(word, label - p, minlength=len(used)), FEATURES)
        gradient = np.bincount(flat, change, minlength=len(known)) - 0.05 * chain.weights
        # Each weight has its own pace, as common features have far larger gradients than rare ones.
        slope += gradient**2
        chain.weights += 0.5 * gradient / np.sqrt(slope + 1e-8)
        joint = forward[:, None, :-1] * m[:, :, 1:] * back[None, :, 1:]
        joint = (joint / joint.sum(axis=(0, 1)))[:, :, inner[1:]].sum(axis=2)
        chain.step += 0.5 * (pairs - joint) / (pairs.sum(axis=1, keepdims=True) + 10)
        chain.first += 0.5 * (np.array([(1 - label)[starts].sum(), label[starts].sum()]) - [(1 - p)[starts].sum(), p[starts].sum()]) / (len(starts) + 10)
    # Weights that change next to nothing aren't shipped.
    kept = np.abs(chain.weights) > 0.01
    chain.features, chain.weights = known[kept], chain.weights[kept]
    return chain


class Scorer:
    """Scores texts with a chain; each distinct word's evidence is added up once."""

    def __init__(self, chain: Chain):
        self.chain = chain
        self.table = ChunkTable(self._evidence, np.float64, limit=500_000)

    def _evidence(self, chunks: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        own = np.fromiter((_LETTER[c[0]] for c in chunks), dtype=np.int64, count=len(chunks))
        words = [c for c, is_word in zip(chunks, own) if is_word]
        features = word_features(words)
        at = np.minimum(np.searchsorted(self.chain.features, features), max(0, len(self.chain.features) - 1))
        if not len(self.chain.features):
            return np.zeros(len(words)), own
        return np.where(self.chain.features[at] == features, self.chain.weights[at], 0).sum(axis=1), own

    def score(self, column: pa.Array) -> pa.Array:
        out = []
        for data, offsets in text_slices(column, SLICE):
            starts, before = chunk_bounds(data, offsets, CUT)
            ends = np.append(starts[1:], offsets[-1])
            emission, counts = self.table.look_up(data, starts, ends)
            place = np.append(0, np.cumsum(counts))[before]
            p = self.chain.marginals(emission, place[:-1][np.diff(place) > 0])
            seen = np.append(0.0, np.cumsum(np.where(p >= SEEN, -np.log1p(-np.minimum(p, 1 - 1e-12)), 0)))
            score = -np.expm1(-np.maximum(0, np.diff(seen[place])))
            # Neighbouring toxic words are one span.
            hit = np.flatnonzero(p >= 0.5)
            at = np.flatnonzero(counts)[hit]
            text = np.searchsorted(place, hit, side="right") - 1
            new = np.ones(len(hit), dtype=bool)
            new[1:] = (hit[1:] != hit[:-1] + 1) | (text[1:] != text[:-1])
            last = np.append(new[1:], True)[: len(hit)]
            spans = pa.StructArray.from_arrays([pa.array((x - offsets[text[w]]).astype(np.int32)) for x, w in ((starts[at[new]], new), (ends[at[last]], last))], names=["start", "end"])
            lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(text[new], np.arange(len(offsets))).astype(np.int32)), spans)
            out.append(pa.StructArray.from_arrays([pa.array(score), lists], names=["score", "spans"]))
        kind = pa.struct([("score", pa.float64()), ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))])
        return pa.concat_arrays(out) if out else pa.array([], kind)


def sampled_labels(labels: DataFrame, sample: int) -> DataFrame:
    """At most ``sample`` rows of ``labels``, picked by a hash of doc_id."""
    many = labels.count()
    hashed = labels.withColumn("h", F.xxhash64("doc_id"))
    if many > sample:
        # A few more than needed pass, so that no task has to order them all.
        share = (sample + 6 * sample**0.5 + 10) / many
        hashed = hashed.where(F.shiftrightunsigned("h", 11) < F.lit(2.0**53 * share))
    return hashed.orderBy("h").limit(sample).drop("h")


def train(docs: DataFrame, labels: DataFrame, sample: int = 8000) -> Chain:
    """Fits the chain on the whole texts of at most ``sample`` labelled documents (labels: doc_id, toxic).

    The labels are picked before any text is read. One task fits the chain, so that
    only the weights come to the driver.
    """
    picked = stored(sampled_labels(labels.where(F.col("toxic").isNotNull()).select("doc_id", F.col("toxic").cast("int").alias("toxic")), sample), "toxicity-sample")

    def fit_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches, pa.schema([("text", pa.string()), ("toxic", pa.int32())]))
        if len(rows):
            chain = fit(rows.column("text").cast(pa.large_string()).combine_chunks(), rows.column("toxic").to_numpy() == 1)
            parts = {"features": chain.features, "weights": chain.weights, "first": chain.first, "step": chain.step}
            yield pa.RecordBatch.from_pydict({name: [part.tobytes()] for name, part in parts.items()})

    known = docs.select("doc_id", "text").join(picked, "doc_id").where("text is not null")
    texts = stored(known.withColumn("h", F.xxhash64("doc_id")), "toxicity-texts")
    in_order = texts.repartition(1).sortWithinPartitions("h", "doc_id", "text").select("text", "toxic")
    found = in_order.mapInArrow(fit_all, "features binary, weights binary, first binary, step binary").collect()
    if not found:
        return fit(pa.array([""]), np.array([False]))
    features, weights, first, step = found[0]
    return Chain(np.frombuffer(features, np.int64), np.frombuffer(weights), np.frombuffer(first), np.frombuffer(step).reshape(2, 2))


def toxicity(chain: Chain, text: str = "text") -> Column:
    """A column with the score of a text from 0 to 1 and its toxic spans as byte offsets. A null or empty text scores 0."""
    shared = chain
    scorers: list[Scorer] = []

    @F.arrow_udf(SPANS)
    def spans(column: pa.Array) -> pa.Array:
        if not scorers:
            scorers.append(Scorer(shared))
        return scorers[0].score(column)

    return spans(F.col(text))


def held_out(doc_id: str = "doc_id") -> Column:
    """The fixed quarter of documents whose labels are never learned from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def train_on_labels(docs: DataFrame, labels: DataFrame) -> Chain:
    """Fits the chain on labelled documents that are not held out."""
    return train(docs, labels.where(~held_out()))
