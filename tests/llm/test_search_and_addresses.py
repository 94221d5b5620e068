"""Vector search against brute force, and verdicts on web addresses, over rows that the tests build."""

import numpy as np
import pytest

from ledgerloom.llm import code_search, components, exact_search, url_filter

VECTORS = "vec_id bigint, embedding array<float>, score string"


@pytest.fixture(scope="module")
def vectors(spark):
    values = np.random.default_rng(4).normal(size=(400, 16)).astype(np.float32)
    values[50:90] = values[50]  # Ties.
    rows = [(i, v.tolist(), "own") for i, v in enumerate(values)]
    odd = [(900, None, ""), (901, [None] * 16, ""), (902, [float("nan")] * 16, ""), (903, [float("inf")] + [0.0] * 15, ""), (904, [1.0, 2.0], "")]
    return spark.createDataFrame(rows + odd, VECTORS).repartition(4).cache(), values.astype(float)


def test_exact_search_equals_brute_force(spark, vectors):
    table, values = vectors
    whole = exact_search.whole_vectors(table, 1024)
    found = exact_search.best_matches(whole, whole.where("vec_id % 50 = 0"), 10).orderBy("query_id", "rank").collect()
    v = np.floor(1024 * values).astype(np.int64)
    expected = []
    for q in range(0, 400, 50):
        order = [i for i in np.lexsort((np.arange(400), -(v @ v[q]))) if i != q][:10]
        expected += [(q, n + 1, i, int(v[i] @ v[q])) for n, i in enumerate(order)]
    assert [tuple(r) for r in found] == expected
    few = whole.where("vec_id < 4")
    assert exact_search.best_matches(few, few.where("vec_id = 0"), 10).count() == 3
    none = whole.where("vec_id < 0")
    assert exact_search.best_matches(none, none, 10).count() == 0


def test_code_search_finds_nearly_all_neighbours(vectors):
    table, values = vectors
    rows = code_search.nearest(table, table.where("vec_id % 10 = 0 and vec_id < 400"), 10).collect()
    hits = 0
    for q in range(0, 400, 10):
        far = np.sqrt(((values - values[q]) ** 2).sum(axis=1))
        best = {i for i in np.lexsort((np.arange(400), far)) if i != q}
        own = sorted((r["rank"], r["vec_id"], r["score"]) for r in rows if r["query_id"] == q)
        assert [r[0] for r in own] == list(range(1, 11)) and np.allclose([r[2] for r in own], far[[r[1] for r in own]])
        hits += len({i for i in np.lexsort((np.arange(400), far)) if i != q and (far < np.partition(far, 11)[11] + 1e-12)[i]} & {r[1] for r in own})
        assert best
    assert hits >= 0.9 * 400
    few = table.where("vec_id < 4")
    assert code_search.nearest(few, few.where("vec_id = 0"), 10).count() == 3
    assert code_search.nearest(table.where("vec_id < 0"), table.where("vec_id < 0"), 10).count() == 0


def test_radius_grows_until_it_holds_the_neighbours(spark, monkeypatch):
    # A first radius for 20 of 4,000 vectors is as tight as one for 500 of 100,000.
    monkeypatch.setattr(code_search, "EXPECTED", 20)
    values = np.random.default_rng(8).normal(size=(4000, 64))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(values)], "vec_id bigint, embedding array<double>").repartition(4)
    found = {(r["query_id"], r["vec_id"]) for r in code_search.nearest(table, table.where("vec_id % 40 = 0"), 10).collect()}
    best = {(q, int(i)) for q in range(0, 4000, 40) for i in np.argsort(((values - values[q]) ** 2).sum(axis=1))[1:11]}
    assert len(found & best) >= 0.93 * len(best)


def test_queries_are_dealt_to_blocks_without_a_global_order(vectors, monkeypatch):
    monkeypatch.setattr(exact_search, "QUERY_BLOCK", 3)
    monkeypatch.setattr(code_search, "QUERY_BLOCK", 3)
    table, _ = vectors
    plan = exact_search.dealt(table, 400)._jdf.queryExecution().toString()
    assert "Window" not in plan and "SinglePartition" not in plan
    whole = exact_search.whole_vectors(table, 1024)
    for found in (exact_search.best_matches(whole, whole.where("vec_id % 50 = 0"), 2), code_search.nearest(table, table.where("vec_id % 50 = 0 and vec_id < 400"), 2)):
        assert sorted((r["query_id"], r["rank"]) for r in found.collect()) == [(q, n) for q in range(0, 400, 50) for n in (1, 2)]


def test_components_of_long_paths(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 102), (7, 7), (None, 3)]
    rows = components.connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    assert {r["node"]: r["component"] for r in rows} == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100, 102: 100}


def test_longest_rule_decides_and_trees_judge_the_rest(spark):
    rules = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("net", "/bad/", "block")]
    cases = {
        "https://A.Example.ORG/es/1?x=1": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "https://example.org/en/": ("example.org", "/en/", "org/", "allow"),
        "https://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "https://example.org?q=/es/": ("example.org", "", None, None),
        "x.net/bad/": ("", "", None, None),
        None: ("", "", None, None),
    }
    pages = [(i, url, "own") for i, url in enumerate(cases)]
    pages += [(100 + i, f"https://h{i}.net/bad/{i}{'9' * 30}" if i % 2 else f"https://h{i}.org/a", "own") for i in range(60)] + [(500, "https://new.com/7" + "9" * 32, "own")]
    found = {r["page_id"]: r for r in url_filter.judge(spark.createDataFrame(pages, "page_id bigint, url string, verdict string"), rules).collect()}
    for i, expected in enumerate(cases.values()):
        row = found[i]
        assert (row["host"], row["path"], row["rule"]) == expected[:3]
        assert row["verdict"] == expected[3] or (expected[3] is None and row["verdict"] in ("allow", "block"))
    assert found[500]["verdict"] == "block"
    none = spark.createDataFrame([], "page_id bigint, url string")
    assert url_filter.judge(none, rules).count() == 0
