"""Spending forecasts and song suggestions, against hand-made rows and plain counts."""

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators.sequence import numbered
from ledgerloom.plans import listening, song_suggestions

TOTALS = "account_id long, category string, year int, month int, amount_sum decimal(28,2)"


def totals(spark, rows):
    return spark.createDataFrame(rows, TOTALS)


def money(x):
    return Decimal(x)


def test_rows_are_numbered_within_their_key(spark):
    rows = [(None if i % 3 else i % 5, i * 7 % 101) for i in range(101)]
    found = numbered(spark.createDataFrame(rows, "k int, v int").repartition(4), ["k"], [F.col("v").desc()], "n").collect()
    expected = {(k, v, 1 + sum(k2 == k and v2 > v for k2, v2 in rows)) for k, v in rows}
    assert {tuple(r) for r in found} == expected
    assert sorted(r["n"] for r in numbered(spark.createDataFrame(rows, "k int, v int"), [], [F.col("v")], "n").collect()) == list(range(1, 102))


def test_suggestions_equal_a_search_over_all_songs(spark, sf0001):
    plays = listening.listening_star(spark, sf0001).fact.select("listener_id", "song_id", "artist_id").checkpoint()
    rows = [r for r in plays.collect() if r["song_id"]]
    artist = {}
    for r in rows:
        artist[r["song_id"]] = min(filter(None, (artist.get(r["song_id"]), r["artist_id"])), default=None)
    count, per_artist = Counter(r["song_id"] for r in rows), Counter(artist[r["song_id"]] for r in rows)
    expected = {}
    for who in {r["listener_id"] for r in rows}:
        own = Counter(r["song_id"] for r in rows if r["listener_id"] == who)
        liked = Counter()
        for song, n in own.items():
            liked[artist[song]] += n / own.total()
        score = {s: n * (0.4 * (liked[artist[s]] / per_artist[artist[s]] if artist[s] else 0) + 0.6 / len(rows)) for s, n in count.items() if s not in own}
        expected[who] = sorted(score.values(), reverse=True)[:10], score
    found = {}
    for r in song_suggestions.suggest(plays, 10, taste=0.4).orderBy("listener_id", "rank").collect():
        found.setdefault(r["listener_id"], []).append(r["song_id"])
    for who, (best, score) in expected.items():
        songs = found.get(who, [])
        assert len(set(songs)) == len(songs) and [score[s] for s in songs] == pytest.approx(best)


def test_taste_is_learned_from_plays(spark):
    # Made up for the test: each listener keeps to one of ten artists.
    loyal = [(i, f"s{i % 10}-{(i * 7 + j) % 12}", f"a{i % 10}") for i in range(100) for j in range(6)]
    found = song_suggestions.suggest(spark.createDataFrame(loyal, "listener_id long, song_id string, artist_id string"), 3).collect()
    assert len(found) == 300 and all(r["song_id"].startswith(f"s{r['listener_id'] % 10}-") for r in found)
