"""Songs that a listener has not played yet, suggested from everyone's plays.

A song's score mixes two chances: that any play is of this song, and that a play of
this listener is by the song's artist and then of this song. How much the second counts is
learned from how well it foretells each song that a listener knows from the others. Within an artist, as among all songs, the order
is that of plays, so a listener who has heard h songs finds the best n new ones
among the first h + n. Candidates are therefore looked up by rank; no listener meets
all songs, and none is missed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.sequence import numbered
from ledgerloom.operators.topk import top_k
from ledgerloom.plans import listening

TASTES = [i / 20 for i in range(20)]


def learned_taste(known: DataFrame, total: int) -> float:
    """The share of the listener's own artists that makes the songs they know likeliest, each foretold from all other plays.

    ``known`` has a row per listener and song: own, all_own, artist_own, plays and artist_plays.
    """
    own = F.col("own")
    others = F.col("plays") - own
    by_taste = F.coalesce((F.col("artist_own") - own) / F.nullif(F.col("all_own") - own, F.lit(0)) * others / F.nullif(F.col("artist_plays") - own, F.lit(0)), F.lit(0.0))
    overall = others / (F.lit(total) - own)
    sums = known.where(others > 0).agg(*[F.sum(F.log(F.lit(t) * by_taste + F.lit(1 - t) * overall)).alias(str(i)) for i, t in enumerate(TASTES)]).first()
    return max(zip((x or 0.0 for x in sums), (-t for t in TASTES)))[1] * -1


def suggest(plays: DataFrame, n: int = 10, taste: float | None = None) -> DataFrame:
    """(listener_id, rank, song_id): the ``n`` best songs for each listener of ``plays`` (listener_id, song_id, artist_id).

    Fewer only if others have played fewer songs that the listener has not. ``taste`` is the share of a listener's own artists in the score, learned if not given.
    """
    heard = plays.where(F.col("song_id").isNotNull()).groupBy("listener_id", "song_id").agg(F.count(F.lit(1)).alias("own"), F.min("artist_id").alias("artist_id")).checkpoint()
    songs = heard.groupBy("song_id").agg(F.sum("own").alias("plays"), F.min("artist_id").alias("artist_id"))
    order = [F.col("plays").desc(), F.col("song_id").asc()]
    songs = numbered(numbered(songs, [], order, "place"), ["artist_id"], order, "artist_place").checkpoint()
    total = songs.agg(F.sum("plays")).first()[0] or 1
    artists = songs.groupBy("artist_id").agg(F.sum("plays").alias("artist_plays"))

    listeners = heard.groupBy("listener_id").agg(F.count(F.lit(1)).alias("known"), F.sum("own").alias("all_own"))
    # A song goes by one artist, whatever single plays say.
    known = heard.drop("artist_id").join(songs.select("song_id", "artist_id", "plays"), "song_id").where(F.col("artist_id").isNotNull())
    by_artist = known.groupBy("listener_id", "artist_id").agg(F.count(F.lit(1)).alias("known"), F.sum("own").alias("artist_own"))
    by_artist = by_artist.join(listeners.select("listener_id", "all_own"), "listener_id").join(artists, "artist_id").checkpoint()
    liked = F.col("artist_own") / F.col("all_own") / F.col("artist_plays")
    if taste is None:
        taste = learned_taste(known.join(by_artist.drop("known"), ["listener_id", "artist_id"]), total)

    def first_places(df: DataFrame, place: str) -> DataFrame:
        return df.withColumn(place, F.explode(F.sequence(F.lit(1).cast("long"), F.col("known") + n)))

    own = first_places(by_artist.select("listener_id", "artist_id", "known", liked.alias("liked")), "artist_place").join(songs, ["artist_id", "artist_place"])
    popular = first_places(listeners, "place").join(songs, "place").withColumn("liked", F.lit(0.0))
    columns = ["listener_id", "song_id", "plays", "liked"]
    found = own.select(columns).union(popular.select(columns)).groupBy("listener_id", "song_id").agg(F.max("plays").alias("plays"), F.max("liked").alias("liked"))
    score = F.col("plays") * (F.lit(taste) * F.col("liked") + F.lit((1 - taste) / total))
    new = found.join(heard.select("listener_id", "song_id"), ["listener_id", "song_id"], "left_anti").withColumn("score", score)
    return top_k(new, ["listener_id"], [F.col("score").desc(), F.col("song_id").asc()], n).select("listener_id", F.col("rank").cast("int").alias("rank"), "song_id")


def suggest_songs(spark: SparkSession, tables_dir: str, n: int = 10, cutoff: str = "2024-01-01 00:00:00", taste: float | None = None) -> DataFrame:
    """Suggestions learned from plays before ``cutoff``, and whether the listener played the song from then on."""
    fact = listening.listening_star(spark, tables_dir).fact.select("listener_id", "song_id", "artist_id", "date_time_played").checkpoint()
    border = F.lit(cutoff).cast("timestamp_ntz")
    later = fact.where(F.col("date_time_played") >= border).select("listener_id", "song_id", F.lit(True).alias("later")).distinct()
    found = suggest(fact.where(F.col("date_time_played") < border), n, taste)
    return found.join(later, ["listener_id", "song_id"], "left").select("listener_id", "rank", "song_id", F.coalesce("later", F.lit(False)).alias("played_later"))
