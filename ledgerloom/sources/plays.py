"""Landed recently-played responses: explicit-schema parsing into one row per played item.

A payload body is JSON ``{"items": [...], ...}``; items are newest first. The
schema below lists only the fields the jobs read; unknown fields are ignored
and missing ones read as NULL. Nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LINK = "STRUCT<web: STRING>"
ARTIST = f"STRUCT<id: STRING, name: STRING, external_urls: {LINK}>"
ALBUM = (
    f"STRUCT<id: STRING, name: STRING, release_date: STRING, total_tracks: INT, external_urls: {LINK}, "
    "artists: ARRAY<STRUCT<id: STRING>>>"
)
TRACK = (
    f"STRUCT<id: STRING, name: STRING, duration_ms: INT, popularity: INT, external_urls: {LINK}, "
    f"artists: ARRAY<{ARTIST}>, album: {ALBUM}>"
)
PAYLOAD_SCHEMA = f"STRUCT<items: ARRAY<STRUCT<played_at: STRING, track: {TRACK}>>>"
# Only checks that the body is an object holding an array called items.
SHAPE_SCHEMA = "STRUCT<items: ARRAY<STRING>>"


def with_items(payloads: DataFrame) -> DataFrame:
    """Adds ``items`` (NULL when the body is not a JSON object holding an ``items`` array)."""
    return payloads.withColumn("items", F.from_json("body", PAYLOAD_SCHEMA)["items"])


def payload_items(payloads: DataFrame) -> DataFrame:
    """One row per element of ``items`` with its 0-based ``position`` and the nested ``item`` struct."""
    staged = with_items(payloads)
    return staged.select(
        "payload_id", "listener_id", "fetched_at", F.posexplode("items").alias("position", "item")
    ).withColumn("position", F.col("position").cast("int"))


def item_rows(items: DataFrame) -> DataFrame:
    """Flat columns of each played item (track, album and artist ids as read)."""
    t = F.col("item.track")
    return items.select(
        "payload_id",
        "listener_id",
        "fetched_at",
        "position",
        F.col("item.played_at").alias("played_at"),
        t["id"].alias("song_id"),
        t["name"].alias("song_name"),
        t["duration_ms"].alias("duration_ms"),
        t["popularity"].alias("popularity"),
        t["external_urls"]["web"].alias("url"),
        t["album"]["id"].alias("album_id"),
        F.transform(t["artists"], lambda a: a["id"]).alias("artist_ids"),
        F.coalesce(F.transform(t["album"]["artists"], lambda a: a["id"]), F.array().cast("array<string>")).alias(
            "album_artist_ids"
        ),
        t["album"].alias("album"),
        t["artists"].alias("artists"),
    )
