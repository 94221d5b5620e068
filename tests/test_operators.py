"""Operators against their plain forms, on small rows built here (made up for the tests)."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerloom.operators.keys import first_per_key, rows_with_new_keys
from ledgerloom.operators.sequence import with_previous
from ledgerloom.operators.topk import top_k


def rows(n=400, seed=7):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        key = 1 if rnd.random() < 0.4 else rnd.randint(2, 6)  # key 1 is a hot key
        t = dt.datetime(2024, 1, 1) + dt.timedelta(hours=rnd.randint(0, 24 * 20))
        out.append((key, t, i, rnd.choice([None, rnd.randint(-5, 50)])))
    out.append((None, dt.datetime(2024, 1, 3), 9999, 1))
    return out


SCHEMA = "k BIGINT, t TIMESTAMP_NTZ, id BIGINT, v INT"


def test_with_previous_equals_a_plain_lag(spark):
    df = spark.createDataFrame([r for r in rows() if r[0] is not None], SCHEMA)
    w = Window.partitionBy("k").orderBy("t", "id")
    plain = df.select("k", "id", F.lag("id").over(w).alias("prev_id"), F.lag("v").over(w).alias("prev_v"))
    ours = with_previous(df, ["k"], ["t", "id"], F.to_date("t"), ["id", "v"]).select("k", "id", "prev_id", "prev_v")
    assert sorted(map(tuple, plain.collect())) == sorted(map(tuple, ours.collect()))


def test_first_per_key_keeps_the_earliest_row(spark):
    data = rows()
    df = spark.createDataFrame(data, SCHEMA)
    got = {r["k"]: r["id"] for r in first_per_key(df, ["k"], ["t", "id"]).collect()}
    want = {}
    for k, t, i, _ in sorted((r for r in data if r[0] is not None), key=lambda r: (r[1], r[2])):
        want.setdefault(k, i)
    assert got == want


def test_rows_with_new_keys_and_top_k(spark):
    batch = spark.createDataFrame([(1, "a"), (2, "b"), (None, "c"), (4, "d")], "k BIGINT, s STRING")
    target = spark.createDataFrame([(1,), (1,), (3,)], "k BIGINT")
    assert sorted(r["k"] for r in rows_with_new_keys(batch, target, ["k"]).collect()) == [2, 4]
    df = spark.createDataFrame(rows(), SCHEMA).where("k is not null")
    ranked = top_k(df, ["k"], [F.col("t").desc(), F.col("id").asc()], 3).collect()
    by_key = {}
    for r in sorted((r for r in rows() if r[0] is not None), key=lambda r: (-r[1].timestamp(), r[2])):
        by_key.setdefault(r[0], []).append(r[2])
    assert sorted((r["k"], r["rank"], r["id"]) for r in ranked) == sorted(
        (k, i + 1, v) for k, ids in by_key.items() for i, v in enumerate(ids[:3])
    )


def test_keys_are_shuffled_and_not_sent_through_the_driver(spark):
    batch = spark.sql("SELECT * FROM VALUES (1, 'a'), (NULL, 'a'), (2, 'b') AS t(owner, k)")
    stored = spark.sql("SELECT * FROM VALUES (NULL, 'a'), (2, 'a') AS t(owner, k)")
    new = rows_with_new_keys(batch, stored, ["k"], ["owner"])
    plan = new._jdf.queryExecution().executedPlan().toString()
    assert plan.count("SortMergeJoin") == 2 and "Broadcast" not in plan
    assert sorted(map(tuple, new.collect())) == [(1, "a"), (2, "b")]
