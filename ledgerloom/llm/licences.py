"""Licences that texts name, state in a notice or declare with an identifier tag.

One automaton looks for all phrases at once, in texts reduced to their words, so that
marks, case and line breaks between words don't matter. What follows a tag such as
``SPDX-License-Identifier:`` or a notice such as ``licensed under`` is read as an expression of
licences joined by *and*, *or* and *with*. It is put in order by precedence (shunting-yard)
and tells whether the text may be used: one usable side of an *or* is enough, an *and* needs both,
and an exception after *with* changes nothing.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ledgerloom.llm.chunks import text_slices

# Licence families, and whether they let anyone use the text for any purpose without passing on the same terms.
FAMILIES = {
    "mit": True, "apache": True, "bsd": True, "isc": True, "zlib": True, "unlicense": True, "cc0": True, "cc-by": True,
    "gpl": False, "lgpl": False, "agpl": False, "mpl": False, "epl": False,
    "cc-by-sa": False, "cc-by-nd": False, "cc-by-nc": False, "cc-by-nc-sa": False, "cc-by-nc-nd": False,
}
# How running text names them.
NAMES = {
    "mit license": "mit", "apache license": "apache", "bsd license": "bsd", "isc license": "isc", "zlib license": "zlib",
    "general public license": "gpl", "lesser general public license": "lgpl", "affero general public license": "agpl",
    "mozilla public license": "mpl", "eclipse public license": "epl", "cc0": "cc0", "cc by": "cc-by", "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd", "cc by nc": "cc-by-nc", "cc by nc sa": "cc-by-nc-sa", "cc by nc nd": "cc-by-nc-nd",
}
TAG = "spdx license identifier"
NOTICES = ("licensed under", "released under", "available under", "distributed under")
# Words of a notice that stand between names and operators and say nothing about the terms.
FILLERS = {"the", "a", "terms", "of", "either", "both", "gnu", "version", "license", "licence", "licenses", "international", "unported"}

PRECEDENCE = {"or": 1, "and": 2, "with": 3}
EXPRESSION_TOKEN = re.compile(rb"[ \t]*([()]|[0-9A-Za-z][0-9A-Za-z.+-]*)")
FOUND = "doc_id bigint, n_words bigint, places array<struct<label: string, word: bigint>>, labels array<string>, usable boolean, score double"

# Letters as they are or lower-cased, digits and bytes beyond ASCII belong to words; the rest becomes spaces.
_PLAIN = np.array([ord(chr(b).lower()) if b < 0x80 and chr(b).isalnum() else b if b >= 0x80 else 0x20 for b in range(256)], dtype=np.uint8)


@dataclass
class Terms:
    """What an expression asks for: its licence families, and whether it lets the text be used."""

    labels: set[str]
    usable: bool


def family(identifier: str) -> str | None:
    """The family of a licence identifier, whatever its version: ``gpl`` for ``GPL-2.0-only``."""
    name = identifier.lower()
    if name.startswith("licenseref"):
        return "other"
    found = name if name in FAMILIES else re.sub(r"-?v?\d.*$", "", name)
    return found if found in FAMILIES else None


def evaluate(tokens: list[str]) -> Terms | None:
    """The terms of an expression: families, ``and``, ``or``, ``with`` and parentheses.

    The expression ends where no valid one goes on; an operator without a right side
    is left out, and open parentheses count as closed. None if there is no licence at all.
    """
    values: list[Terms] = []
    waiting: list[str] = []

    def join() -> None:
        operator, right, left = waiting.pop(), values.pop(), values.pop()
        if operator == "with":
            values.append(left)
        else:
            usable = left.usable or right.usable if operator == "or" else left.usable and right.usable
            values.append(Terms(left.labels | right.labels, usable))

    operand_next = True
    for token in tokens:
        if operand_next and token == "(":
            waiting.append(token)
        elif operand_next and (waiting[-1:] == ["with"] or token in FAMILIES or token == "other"):
            values.append(Terms({token}, FAMILIES.get(token, False)))
            operand_next = False
        elif not operand_next and token in PRECEDENCE:
            while waiting and PRECEDENCE.get(waiting[-1], 0) >= PRECEDENCE[token]:
                join()
            waiting.append(token)
            operand_next = True
        elif not operand_next and token == ")" and "(" in waiting:
            while waiting[-1] != "(":
                join()
            waiting.pop()
        else:
            break
    while operand_next and waiting:
        waiting.pop()
        operand_next = bool(waiting) and waiting[-1] == "("
    while waiting:
        if waiting[-1] == "(":
            waiting.pop()
        else:
            join()
    return values[0] if values else None


def declared(raw: bytes, at: int, end: int) -> Terms | None:
    """The terms of the expression that stands from ``at`` to the end of its line."""
    tokens: list[str] = []
    while found := EXPRESSION_TOKEN.match(raw, at, end):
        token = found[1].decode("ascii").lower()
        exception = tokens[-1:] == ["with"]
        if token not in PRECEDENCE and token not in "()" and not exception:
            token = family(token) or ""
        if not token:
            break
        tokens.append(token)
        at = found.end()
    return evaluate(tokens)


@dataclass
class Findings:
    """What one text holds."""

    places: list[dict] = field(default_factory=list)
    labels: set[str] = field(default_factory=set)
    terms: list[Terms] = field(default_factory=list)

    def row(self, doc_id: int, words: int) -> dict:
        labels = self.labels.union(*(t.labels for t in self.terms))
        usable = all(t.usable for t in self.terms) if self.terms else None
        # A name alone may be talk about a licence; a tag or notice rarely is.
        score = 1 - 0.5 ** len(labels) * (0.1 if self.terms else 1)
        return {"doc_id": doc_id, "n_words": words, "places": self.places, "labels": sorted(labels), "usable": usable, "score": score}


class Scanner:
    """Finds licences in texts. ``phrases``: phrases of lower-case words with the label of each; all their places are given."""

    def __init__(self, phrases: Mapping[str, str]):
        self.automaton = ahocorasick.Automaton()
        self.phrases = phrases
        for phrase in {*phrases, *NAMES, *NOTICES, TAG}:
            self.automaton.add_word(f" {phrase} ", phrase)
        self.automaton.make_automaton()

    def scan(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """One row for each row (doc_id, text) of the batch."""
        none, space = (pa.scalar(x, pa.large_string()) for x in ("", " "))
        texts = pc.binary_join_element_wise(none, batch.column(1).cast(pa.large_string()).fill_null(""), none, space)
        done = 0
        for data, offsets in text_slices(texts):
            ids = batch.column(0)[done : done + len(offsets) - 1]
            done += len(ids)
            yield self._rows(ids, data, offsets)

    def _rows(self, ids: pa.Array, data: np.ndarray, offsets: np.ndarray) -> pa.RecordBatch:
        # Each text starts and ends with a space. One space is kept before each word and one after the last.
        plain = _PLAIN[data[: offsets[-1]]]
        word = plain != 0x20
        keep = word.copy()
        keep[:-1] |= word[1:]
        keep[offsets[1:] - 1] = True
        kept = np.flatnonzero(keep)
        text = plain[kept]
        starts = np.flatnonzero(text[:-1] == 0x20) + 1
        starts = starts[text[starts] != 0x20]
        first = np.searchsorted(kept[starts], offsets)
        reduced = text.tobytes().decode("latin-1")
        hits = [(end - len(phrase), phrase) for end, phrase in self.automaton.iter(reduced)]
        found: dict[int, Findings] = defaultdict(Findings)
        if hits:
            at = np.searchsorted(starts, np.array([start for start, _ in hits]))
            docs = np.searchsorted(first, at, side="right") - 1
            self._collect(found, hits, at.tolist(), docs.tolist(), first, starts, reduced, kept, data, offsets)
        many = np.diff(first).tolist()
        nothing = Findings()
        rows = [found.get(i, nothing).row(doc, n) for i, (doc, n) in enumerate(zip(ids.to_pylist(), many))]
        return pa.RecordBatch.from_pylist(rows, SCHEMA)

    def _collect(self, found, hits, at, docs, first, starts, reduced, kept, data, offsets) -> None:
        names: dict[int, tuple[int, str]] = {}
        for (_, phrase), word, doc in zip(hits, at, docs):
            if phrase in self.phrases:
                found[doc].places.append({"label": self.phrases[phrase], "word": word - int(first[doc])})
                found[doc].labels.add(self.phrases[phrase])
            if phrase in NAMES:
                # Hits come by their ends, so of several names at a place the longest stays.
                names[word] = (phrase.count(" ") + 1, NAMES[phrase])
        for word, doc in zip(at, docs):
            if word in names:
                found[doc].labels.add(names[word][1])
        raw = None
        for (start, phrase), word, doc in zip(hits, at, docs):
            terms = None
            if phrase == TAG:
                raw = raw or data.tobytes()
                colon = int(kept[start + len(phrase) - 1]) + 1
                if raw[colon : colon + 1] == b":":
                    terms = declared(raw, colon + 1, int(offsets[doc + 1]))
            elif phrase in NOTICES:
                terms = self._stated(word + 2, int(first[doc + 1]), names, starts, reduced)
            if terms:
                found[doc].terms.append(terms)

    def _stated(self, word: int, end: int, names: dict[int, tuple[int, str]], starts: np.ndarray, reduced: str) -> Terms | None:
        """The terms that a notice states from the given word on."""
        tokens: list[str] = []
        while word < end:
            if word in names:
                size, label = names[word]
                tokens.append(label)
                word += size
                continue
            own = reduced[starts[word] : reduced.index(" ", starts[word])]
            if own in PRECEDENCE:
                tokens.append(own)
            elif own not in FILLERS and not own.isdigit():
                break
            word += 1
        return evaluate(tokens)


SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()), ("n_words", pa.int64()), ("places", pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64())]))),
        ("labels", pa.list_(pa.string())), ("usable", pa.bool_()), ("score", pa.float64()),
    ]
)


def find_licences(docs: DataFrame, phrases: Mapping[str, str]) -> DataFrame:
    """(doc_id, n_words, places, labels, usable, score) for each row of ``docs`` (doc_id, text).

    ``places`` are those where a phrase of ``phrases`` stands, with its label and
    the number of its first word from 0. ``labels`` has these labels and all licence families
    found. ``usable`` tells whether every expression lets the text be used, null
    without one; ``score`` how likely the text stands under a licence. A null text is empty;
    equal rows each give their own one.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(phrases)
        for batch in batches:
            yield from scanner.scan(batch)

    return docs.selectExpr("cast(doc_id as bigint) as doc_id", "text").mapInArrow(scan, FOUND)
