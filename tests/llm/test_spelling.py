"""Spelling groups against a comparison of all pairs of words."""

import random
from collections import Counter

import pytest

from ledgerloom.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def by_all_pairs(words: list[str], shortest: int, least: int) -> dict:
    n = {w: c for w, c in Counter(words).items() if len(w) >= shortest and c >= least}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= 2 * n[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {w: (form[w], root(w), n[w], len(near[w]), n[form[w]] if form[w] else None) for w in n}


def found(df) -> dict:
    rows = df.collect()
    assert len({r["word"] for r in rows}) == len(rows)
    return {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in rows}


def random_words(letters: str, shortest: int, longest: int, many: int, seed: int) -> list[str]:
    pick = random.Random(seed)
    own = ["".join(pick.choices(letters, k=pick.randrange(shortest, longest))) for _ in range(many)]
    return [w for w in own for _ in range(int(pick.paretovariate(0.7)) % 500)]


@pytest.mark.parametrize("letters, shortest, longest, many", [("ab", 1, 9, 500), ("abcé", 4, 8, 1500), ("xy", 8, 12, 1200)])
def test_forms_equal_a_comparison_of_all_pairs(spark, letters, shortest, longest, many):
    words = random_words(letters, shortest, longest, many, 3)
    df = spark.createDataFrame([(w, "own") for w in words], "word string, n string").repartition(5)
    assert found(spelling.spelling_forms(df, 3, 2)) == by_all_pairs(words, 3, 2)


def test_long_words_and_groups_beyond_a_block(spark, monkeypatch):
    monkeypatch.setattr(spelling, "BLOCK", 16)
    pick = random.Random(1)
    stem = "".join(pick.choices("abcdefgh", k=700))
    words = [stem[:i] + c + stem[i + d :] for i in (0, 1, 350, 351, 699, 700) for c in ("", "a", "h") for d in (0, 1)]
    words += [a + b + "ding" for a in "abcdefghijkl" for b in "abcdefghijkl"]
    df = spark.createDataFrame([(w,) for w in words], "word string")
    assert found(spelling.spelling_forms(df, 3, 1)) == by_all_pairs(words, 3, 1)


def test_runs_of_odd_texts_and_no_words(spark):
    texts = [None, "", "123 _", "Über-Café naïve×x ÀB aBİz", "a" * 50_000]
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id bigint, text string, word string")
    got = [(r["doc_id"], r["word"]) for r in spelling.runs(docs).collect()]
    assert sorted(got) == [(3, "ab"), (3, "café"), (3, "naïve×x"), (3, "z"), (3, "Àb"), (3, "Über"), (4, "a" * 50_000)]
    assert spelling.spelling_forms(spelling.runs(docs.where("doc_id < 3"))).count() == 0
    nulls = spark.createDataFrame([(None,), ("seven",), ("seven",), ("seven",)], "word string")
    assert found(spelling.spelling_forms(nulls)) == {"seven": (None, "seven", 3, 0, None)}
