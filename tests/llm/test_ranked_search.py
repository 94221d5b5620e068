"""Ranked search against scores of all documents for all items."""

import math
import random
import re
from collections import Counter

import pytest

from ledgerloom.llm import ranked_search

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOW = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def by_all_scores(docs, items, k):
    terms = [(i, Counter(WORD.findall((t or "").translate(LOW)))) for i, t in docs]
    terms = [(i, c) for i, c in terms if c]
    many, total = len(terms), sum(sum(c.values()) for _, c in terms)
    held = Counter(t for _, c in terms for t in c)
    out = []
    for item, text in items:
        scores = []
        for i, c in terms:
            m = 100 - 90 + 90 * sum(c.values()) * many // total
            score = 0
            for t in set(WORD.findall((text or "").translate(LOW))):
                w = math.floor(1000 * math.log((2 * many + 2) / (2 * held[t] + 1)))
                score += w * (1000000000 * c[t] // (1000 * c[t] + 8 * m))
            if score > 0:
                scores.append((-score, i))
        out += [(item, rank + 1, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k])]
    return sorted(out)


def texts(many, longest, seed):
    pick = random.Random(seed)
    words = ["".join(pick.choices("abcdé1", k=pick.randrange(1, 5))) for _ in range(200)] + ["A", "É", "x_y", "[z]"]
    weights = [1 / (i + 1) for i in range(len(words))]
    return [" ".join(pick.choices(words, weights, k=int(longest ** pick.random()))) for _ in range(many)]


@pytest.mark.parametrize("bucket, block", [(1024, 1024), (64, 7)])
def test_best_documents_equal_all_scores(spark, monkeypatch, bucket, block):
    monkeypatch.setattr(ranked_search, "BUCKET", bucket)
    monkeypatch.setattr(ranked_search, "QUERY_BLOCK", block)
    docs = texts(3000, 300, 1)
    docs = [*enumerate([None, "", " .", "b" * 9, *docs, *docs[:40]])]
    items = [(i * 2, t) for i, t in enumerate([None, "", "?", "unheard of", *texts(25, 40, 2)])]
    table = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id bigint, text string, score int").repartition(5)
    asked = spark.createDataFrame([(i, t, 1) for i, t in items], "item_id bigint, text string, rank int")
    found = ranked_search.best_documents(table, asked, 10)
    assert sorted(map(tuple, found.collect())) == by_all_scores(docs, items, 10)


def test_no_documents_or_no_items(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    one = spark.createDataFrame([(1, "a word")], "doc_id bigint, text string")
    items = one.withColumnRenamed("doc_id", "item_id")
    assert ranked_search.best_documents(none, items).count() == 0
    assert ranked_search.best_documents(one, items.where("item_id > 1")).count() == 0
    assert [tuple(r)[:3] for r in ranked_search.best_documents(one, items).collect()] == [(1, 1, 1)]
