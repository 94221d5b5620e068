"""Licence phrases against a plain search, and expressions by hand."""

import random
import re

import pytest

from ledgerloom.llm import licences

PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl", "a a": "twice"}
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOW = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_places(text):
    words = WORD.findall((text or "").translate(LOW))
    found = []
    for phrase, label in PHRASES.items():
        own = phrase.split()
        found += [(i, label) for i in range(len(words)) if words[i : i + len(own)] == own]
    return len(words), sorted(found)


def test_places_equal_a_plain_search(spark):
    pick = random.Random(2)
    parts = ["MIT", "mit", "License", "license", "Apache", "general", "Public", "a", "A", "é", "-", ".\n", " ", "  ", "/*", "7", "\x00", "😀", "İ"]
    texts = [None, "", " ", "license", "mit", "MIT-License", *["".join(pick.choices(parts, k=pick.randrange(200))) for _ in range(800)], "mit license " * 20_000]
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id bigint, text string, labels string").repartition(3)
    rows = {r["doc_id"]: r for r in licences.find_licences(docs, PHRASES).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        assert (rows[i]["n_words"], sorted((p["word"], p["label"]) for p in rows[i]["places"])) == plain_places(text)
        assert {p["label"] for p in rows[i]["places"]} <= set(rows[i]["labels"]) and 0 <= rows[i]["score"] <= 1
    assert licences.find_licences(docs.where("doc_id < 0"), PHRASES).count() == 0


@pytest.mark.parametrize(
    "text, labels, usable",
    [
        ("// SPDX-License-Identifier: MIT OR GPL-2.0-only\nand so on", ["gpl", "mit"], True),
        ("SPDX-License-Identifier: (MIT AND GPL-2.0+) OR CC-BY-NC-4.0 */", ["cc-by-nc", "gpl", "mit"], False),
        ("SPDX-License-Identifier: GPL-2.0 AND MIT OR BSD-3-Clause", ["bsd", "gpl", "mit"], True),
        ("SPDX-License-Identifier: GPL-2.0 AND (MIT OR BSD-3-Clause", ["bsd", "gpl", "mit"], False),
        ("SPDX-License-Identifier: Apache-2.0 WITH LLVM-exception AND then more", ["apache"], True),
        ("SPDX-License-Identifier: LicenseRef-own", ["other"], False),
        ("SPDX-License-Identifier: see below", [], None),
        ("Licensed under the Apache License, Version 2.0 or the MIT License.", ["apache", "mit"], True),
        ("Licensed under CC BY-NC 4.0. Or not.", ["cc-by-nc"], False),
        ("This work is licensed under the GNU Lesser General Public License, version 3.", ["gpl", "lgpl"], False),
        ("They talked about the MIT License.", ["mit"], None),
        ("He came along with a license to sing.", [], None),
    ],
)
def test_expressions_of_tags_and_notices(text, labels, usable):
    import pyarrow as pa

    scanner = licences.Scanner({"mit license": "mit", "general public license": "gpl"})
    batch = pa.RecordBatch.from_pydict({"doc_id": [1, 2], "text": ["MIT", text]})
    first, row = [r for part in scanner.scan(batch) for r in part.to_pylist()]
    assert (row["labels"], row["usable"]) == (labels, usable)
    assert first["labels"] == [] and first["score"] == 0
