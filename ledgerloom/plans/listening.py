"""Listening history: payloads to a play fact with album and artist dimensions, and reports on it.

Payload order is ``fetched_at``, then ``payload_id``; items keep their
position (0 is newest) and artists their position in the track. The play key
is the song id, a hyphen and the whole seconds from 1970 to the local wall
clock of the play (US Eastern by default, read as if it were UTC), so two
plays an hour apart in the repeated autumn hour share a key; ``zone="UTC"``
gives true epoch keys.

Each dimension and the fact keep the first row per key in payload order,
chosen with a map-side ``min_by``, so a listener holding a tenth of all plays
never lands whole in one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T_

from ledgerloom.functions import expressions as X
from ledgerloom.operators.keys import first_per_key, rows_with_new_keys
from ledgerloom.operators.sequence import with_previous
from ledgerloom.operators.topk import top_k
from ledgerloom.session import new_run_folder
from ledgerloom.sources import plays as PL
from ledgerloom.sources import tables as T
from ledgerloom.sources.store import TableStore

DEFAULT_ZONE = "America/New_York"
POLL_LIMIT = 50
OWNER = ["listener_id"]

FACT_COLS = [
    "listener_id", "unique_identifier", "song_id", "song_name", "duration_ms", "url", "popularity",
    "date_time_played", "album_id", "artist_id",
]
ALBUM_COLS = ["album_id", "name", "release_date", "total_tracks", "url"]
ARTIST_COLS = ["artist_id", "name", "url"]
ITEM_ORDER = ["fetched_at", "payload_id", "position"]


def parse_play_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per played item of every readable payload, fields read by name."""
    rows = PL.item_rows(PL.payload_items(T.play_payloads(spark, tables_dir)))
    return rows.select(
        "payload_id", "listener_id", X.ntz_to_instant("fetched_at").alias("fetched_at"), "position", "played_at",
        "song_id", "song_name", "duration_ms", "popularity", "url", "album_id", "artist_ids", "album_artist_ids",
    )


def validate_payloads(payloads: DataFrame) -> DataFrame:
    """Status (null_body, malformed, empty, ok), item count, first and last play, and the earlier payload a body repeats."""
    shape = F.from_json("body", PL.SHAPE_SCHEMA)["items"]
    times = F.transform("shape", lambda item: X.parse_iso_utc(F.get_json_object(item, "$.played_at")))
    staged = payloads.select(
        "payload_id", "listener_id", "fetched_at", shape.alias("shape"),
        F.when(F.col("body").isNotNull(), F.sha2("body", 256)).alias("digest"),
        F.length("body").alias("body_length"),
    ).select("*", F.array_min(times).alias("earliest"), F.array_max(times).alias("latest"))
    status = (
        F.when(F.col("digest").isNull(), F.lit("null_body"))
        .when(F.col("shape").isNull(), F.lit("malformed"))
        .when(F.size("shape") == 0, F.lit("empty"))
        .otherwise(F.lit("ok"))
    )
    first = (
        staged.where(F.col("digest").isNotNull())
        .groupBy("digest", "body_length")
        .agg(F.min_by("payload_id", F.struct("fetched_at", "payload_id")).alias("first_id"), F.count(F.lit(1)).alias("copies"))
        .where("copies > 1")
    )
    out = staged.join(first, ["digest", "body_length"], "left")
    return out.select(
        "payload_id",
        "listener_id",
        status.alias("status"),
        F.when(status.isin("ok", "empty"), F.size("shape")).cast("int").alias("items"),
        F.when(F.col("first_id") != F.col("payload_id"), F.col("first_id")).alias("duplicate_of"),
        "fetched_at",
        "earliest",
        "latest",
    )


def payload_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landed payload: readable, empty or broken, and whether it repeats an earlier response."""
    return validate_payloads(T.play_payloads(spark, tables_dir)).drop("fetched_at", "earliest", "latest")


def play_rows(rows: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Item rows with local wall-clock time, the play key, the album's first artist and the UTC instant."""
    utc = X.parse_iso_utc("played_at")
    local = X.to_local_time(utc, zone)
    return rows.select(
        "payload_id", "position", "listener_id", "fetched_at",
        X.play_key("song_id", local).alias("unique_identifier"),
        "song_id", "song_name", "duration_ms", "url", "popularity",
        local.alias("date_time_played"), "album_id",
        F.get("album_artist_ids", 0).alias("artist_id"),
        utc.alias("played_at_utc"),
    )


def album_rows(rows: DataFrame) -> DataFrame:
    a = F.col("album")
    return rows.select(
        "payload_id", "position", "fetched_at",
        a["id"].alias("album_id"), a["name"].alias("name"), a["release_date"].alias("release_date"),
        a["total_tracks"].alias("total_tracks"), a["external_urls"]["web"].alias("url"),
    )


def artist_rows(rows: DataFrame) -> DataFrame:
    exploded = rows.select("payload_id", "position", "fetched_at", F.posexplode("artists").alias("artist_position", "a"))
    return exploded.select(
        "payload_id", "position", "fetched_at", F.col("artist_position").cast("int").alias("artist_position"),
        F.col("a.id").alias("artist_id"), F.col("a.name").alias("name"), F.col("a.external_urls.web").alias("url"),
    )


def items_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PL.item_rows(PL.payload_items(T.play_payloads(spark, tables_dir)))


def flatten_plays(spark: SparkSession, tables_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Every played item as a play row with local time and the song-plus-epoch key (no deduplication)."""
    return play_rows(items_of(spark, tables_dir), zone).select(
        "payload_id", "position", "listener_id", "unique_identifier", "song_id", "song_name", "duration_ms",
        "url", "popularity", "date_time_played", "album_id", "artist_id",
    )


def flatten_albums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every played item's album attributes; release dates stay text."""
    return album_rows(items_of(spark, tables_dir)).drop("fetched_at")


def explode_artists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every played item's track artists, one row per artist."""
    return artist_rows(items_of(spark, tables_dir)).drop("fetched_at")


@dataclass
class Star:
    """The play fact (with the UTC instant and provenance) and its two dimensions."""

    fact: DataFrame
    albums: DataFrame
    artists: DataFrame


def star_frames(rows: DataFrame, zone: str = DEFAULT_ZONE) -> Star:
    """First row per key, in payload order, for fact, albums and track artists."""
    plays = play_rows(rows, zone)
    fact = first_per_key(plays, ["unique_identifier"], ITEM_ORDER, OWNER)
    albums = first_per_key(album_rows(rows), ["album_id"], ITEM_ORDER)
    artists = first_per_key(artist_rows(rows), ["artist_id"], ITEM_ORDER + ["artist_position"])
    return Star(fact, albums, artists)


def listening_star(spark: SparkSession, tables_dir: str, zone: str = DEFAULT_ZONE) -> Star:
    return star_frames(items_of(spark, tables_dir), zone)


FACT_SCHEMA = T_.StructType(
    [
        T_.StructField("listener_id", T_.LongType()),
        T_.StructField("unique_identifier", T_.StringType()),
        T_.StructField("song_id", T_.StringType()),
        T_.StructField("song_name", T_.StringType()),
        T_.StructField("duration_ms", T_.IntegerType()),
        T_.StructField("url", T_.StringType()),
        T_.StructField("popularity", T_.IntegerType()),
        T_.StructField("date_time_played", T_.TimestampNTZType()),
        T_.StructField("album_id", T_.StringType()),
        T_.StructField("artist_id", T_.StringType()),
        T_.StructField("played_at_utc", T_.TimestampNTZType()),
        T_.StructField("payload_id", T_.LongType()),
    ]
)
ALBUM_SCHEMA = T_.StructType(
    [
        T_.StructField("album_id", T_.StringType()),
        T_.StructField("name", T_.StringType()),
        T_.StructField("release_date", T_.StringType()),
        T_.StructField("total_tracks", T_.IntegerType()),
        T_.StructField("url", T_.StringType()),
    ]
)
ARTIST_SCHEMA = T_.StructType(
    [
        T_.StructField("artist_id", T_.StringType()),
        T_.StructField("name", T_.StringType()),
        T_.StructField("url", T_.StringType()),
    ]
)
QUARANTINE_SCHEMA = T_.StructType(
    [
        T_.StructField("payload_id", T_.LongType()),
        T_.StructField("listener_id", T_.LongType()),
        T_.StructField("status", T_.StringType()),
    ]
)
PLAY_REJECT_SCHEMA = T_.StructType(
    [
        T_.StructField("payload_id", T_.LongType()),
        T_.StructField("position", T_.IntegerType()),
        T_.StructField("reason", T_.StringType()),
    ]
)


class StarTables:
    """The stored play fact, album and artist dimensions, and the payload quarantine."""

    def __init__(self, store: TableStore):
        self.store = store

    @classmethod
    def create(cls, spark: SparkSession, root: str | None = None) -> "StarTables":
        t = cls(TableStore(spark, root or new_run_folder(spark, "listening")))
        t.ensure()
        return t

    def ensure(self) -> None:
        self.store.ensure("play_fact", FACT_SCHEMA)
        self.store.ensure("album_dim", ALBUM_SCHEMA)
        self.store.ensure("artist_dim", ARTIST_SCHEMA)
        self.store.ensure("payload_quarantine", QUARANTINE_SCHEMA)
        self.store.ensure("play_rejects", PLAY_REJECT_SCHEMA)

    def fact(self) -> DataFrame:
        return self.store.read("play_fact", FACT_SCHEMA)

    def albums(self) -> DataFrame:
        return self.store.read("album_dim", ALBUM_SCHEMA)

    def artists(self) -> DataFrame:
        return self.store.read("artist_dim", ARTIST_SCHEMA)


def play_rejects(plays: DataFrame) -> DataFrame:
    """Plays without a key, which cannot enter the fact, and why."""
    reason = F.when(F.col("song_id").isNull(), "missing_song").otherwise("bad_time")
    return plays.where(F.col("unique_identifier").isNull()).select("payload_id", "position", reason.alias("reason"))


def new_star_rows(tables: StarTables, star: Star) -> Star:
    """Batch rows whose key each stored table lacks (stored rows never change)."""
    fact = rows_with_new_keys(star.fact, tables.fact(), ["unique_identifier"], OWNER)
    albums = rows_with_new_keys(star.albums, tables.albums(), ["album_id"])
    artists = rows_with_new_keys(star.artists, tables.artists(), ["artist_id"])
    return Star(fact, albums, artists)


def insert_star(tables: StarTables, payloads: DataFrame, zone: str = DEFAULT_ZONE) -> Star:
    """Load one batch of payloads: quarantine broken ones and plays without a key, append dimensions, then the fact.

    Returns the rows appended (each checkpointed before its write, so it does
    not depend on the table it was appended to).
    """
    tables.ensure()
    checks = validate_payloads(payloads)
    broken = checks.where(F.col("status").isin("null_body", "malformed")).select("payload_id", "listener_id", "status")
    tables.store.append_new("payload_quarantine", broken, QUARANTINE_SCHEMA, ["payload_id"])
    rows = PL.item_rows(PL.payload_items(payloads)).checkpoint(eager=True)
    tables.store.append_new("play_rejects", play_rejects(play_rows(rows, zone)), PLAY_REJECT_SCHEMA, ["payload_id", "position"])
    new = new_star_rows(tables, star_frames(rows, zone))
    albums = new.albums.select(*ALBUM_COLS).checkpoint(eager=True)
    tables.store.append("album_dim", albums)
    artists = new.artists.select(*ARTIST_COLS).checkpoint(eager=True)
    tables.store.append("artist_dim", artists)
    fact = new.fact.select(*[f.name for f in FACT_SCHEMA.fields]).checkpoint(eager=True)
    tables.store.append("play_fact", fact)
    return Star(fact, albums, artists)


def load_listening_star(spark: SparkSession, tables_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """The listening-history job: all landed payloads into the fact and both dimensions; returns the fact."""
    tables = StarTables.create(spark)
    insert_star(tables, T.play_payloads(spark, tables_dir), zone)
    return tables.fact().select(*FACT_COLS)


def latest_plays(spark: SparkSession, tables_dir: str, n: int = POLL_LIMIT) -> DataFrame:
    """Each listener's ``n`` most recent distinct plays, newest first."""
    fact = listening_star(spark, tables_dir).fact
    ranked = top_k(fact, ["listener_id"], [F.col("played_at_utc").desc(), F.col("unique_identifier").asc()], n)
    return ranked.select(
        "listener_id", F.col("rank").cast("int").alias("rank"), "unique_identifier", "song_id",
        X.ntz_to_instant("played_at_utc").alias("played_at"),
    )


def play_key_collisions(spark: SparkSession, tables_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Keys holding two or more distinct plays (same listener and song, different instants)."""
    plays = play_rows(items_of(spark, tables_dir), zone).where(F.col("unique_identifier").isNotNull())
    distinct = plays.select("listener_id", "unique_identifier", "played_at_utc").distinct()
    grouped = distinct.groupBy("listener_id", "unique_identifier").agg(
        F.count(F.lit(1)).alias("plays"),
        F.min("played_at_utc").alias("first"),
        F.max("played_at_utc").alias("last"),
    )
    return grouped.where(F.col("plays") >= 2).select(
        "listener_id", "unique_identifier", "plays",
        X.ntz_to_instant("first").alias("first_played_at"), X.ntz_to_instant("last").alias("last_played_at"),
    )


def orphan_fact_artists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Artist ids the fact points to that the artist dimension lacks."""
    star = listening_star(spark, tables_dir)
    orphans = star.fact.where(F.col("artist_id").isNotNull()).join(star.artists.select("artist_id"), "artist_id", "left_anti")
    return orphans.groupBy("artist_id").agg(F.count(F.lit(1)).alias("plays"), F.count_distinct("album_id").alias("albums"))


def missed_play_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spans where a full poll did not reach back to the previous poll of the same listener.

    Each poll's predecessor comes from ``with_previous`` bucketed by poll day,
    so a listener with a large share of all polls is not ordered in one task.
    """
    checks = validate_payloads(T.play_payloads(spark, tables_dir))
    polls = checks.where((F.col("status") == "ok") & F.col("duplicate_of").isNull() & F.col("earliest").isNotNull())
    seq = with_previous(polls, ["listener_id"], ["fetched_at", "payload_id"], F.to_date("fetched_at"), ["payload_id", "latest"])
    gaps = seq.where(
        F.col("prev_payload_id").isNotNull() & (F.col("items") == POLL_LIMIT) & (F.col("earliest") > F.col("prev_latest"))
    )
    return gaps.select(
        "listener_id", "prev_payload_id", "payload_id",
        X.ntz_to_instant("prev_latest").alias("gap_start"), X.ntz_to_instant("earliest").alias("gap_end"),
    )


def top_tracks_per_listener(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Each listener's ``k`` most played songs over the whole history."""
    fact = listening_star(spark, tables_dir).fact.where(F.col("song_id").isNotNull())
    counts = fact.groupBy("listener_id", "song_id").agg(F.count(F.lit(1)).alias("plays"), F.min("song_name").alias("song_name"))
    ranked = top_k(counts, ["listener_id"], [F.col("plays").desc(), F.col("song_id").asc()], k)
    return ranked.select("listener_id", F.col("rank").cast("int").alias("rank"), "song_id", "song_name", "plays")


def monthly_listening_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listener and local calendar month: plays, minutes listened and distinct songs."""
    fact = listening_star(spark, tables_dir).fact.where(F.col("date_time_played").isNotNull())
    return (
        fact.select(
            "listener_id", X.period_year("date_time_played").alias("year"), X.period_month("date_time_played").alias("month"),
            "duration_ms", "song_id",
        )
        .groupBy("listener_id", "year", "month")
        .agg(
            F.count(F.lit(1)).alias("plays"),
            (F.coalesce(F.sum("duration_ms"), F.lit(0)).cast("double") / F.lit(60000.0)).alias("minutes"),
            F.count_distinct("song_id").alias("songs"),
        )
    )


def approx_track_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per song: exact play count and a HyperLogLog estimate, near exact for few listeners, of distinct listeners."""
    fact = listening_star(spark, tables_dir).fact.where(F.col("song_id").isNotNull())
    return fact.groupBy("song_id").agg(
        F.count(F.lit(1)).alias("plays"), F.hll_sketch_estimate(F.hll_sketch_agg("listener_id", F.lit(14))).cast("double").alias("listeners")
    )


def replay_play_polls(spark: SparkSession, tables_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """The star as if payloads were loaded one at a time in poll order, with the poll that first brought each play.

    Loading insert-only in payload order means a key is inserted by the first
    payload holding it, with that payload's first copy; so the whole replay is
    one ``min_by`` per key, exact and without a per-payload loop. The result is
    written once, with the inserting payload as a column.
    """
    star = listening_star(spark, tables_dir, zone)
    fact = star.fact.select(
        "listener_id", "unique_identifier", "song_id", "popularity", "date_time_played", "album_id", "artist_id",
        F.col("payload_id").alias("first_payload_id"),
    )
    store = TableStore(spark, new_run_folder(spark, "replay_play_polls"))
    store.append("play_fact", fact)
    store.append("album_dim", star.albums.select("payload_id", *ALBUM_COLS))
    store.append("artist_dim", star.artists.select("payload_id", *ARTIST_COLS))
    return spark.read.parquet(store.path("play_fact")).select(
        "listener_id", "unique_identifier", "song_id", "popularity", "date_time_played", "album_id", "artist_id",
        F.col("first_payload_id").cast("bigint").alias("first_payload_id"),
    )


def listening_sessions(spark: SparkSession, tables_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Listening sessions per listener: plays less than ``gap_minutes`` apart belong to one session.

    A play starts a session when its predecessor (found with
    ``with_previous`` per listener and day) is missing or at least the gap
    earlier. Session numbers are running counts of those starts: counted
    within each (listener, day) and offset by the starts of earlier days,
    which are summed over one row per day. No task orders a whole listener.
    """
    fact = listening_star(spark, tables_dir).fact.where(F.col("played_at_utc").isNotNull())
    day = F.to_date("played_at_utc")
    order = ["played_at_utc", "unique_identifier"]
    seq = with_previous(fact, ["listener_id"], order, day, ["played_at_utc"])
    gap = F.lit(gap_minutes * 60 * 1_000_000)
    starts = F.when(
        F.col("prev_played_at_utc").isNull()
        | (F.timestamp_diff("MICROSECOND", F.col("prev_played_at_utc"), F.col("played_at_utc")) >= gap),
        F.lit(1),
    ).otherwise(F.lit(0))
    flagged = seq.withColumn("day", day).withColumn("starts", starts)
    running = Window.partitionBy("listener_id", "day").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = flagged.withColumn("local_no", F.sum("starts").over(running))
    per_day = flagged.groupBy("listener_id", "day").agg(F.sum("starts").alias("day_starts"))
    before = Window.partitionBy("listener_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_day.select("listener_id", "day", F.coalesce(F.sum("day_starts").over(before), F.lit(0)).alias("offset"))
    numbered = local.join(offsets, ["listener_id", "day"]).withColumn("session", F.col("local_no") + F.col("offset"))
    sessions = numbered.groupBy("listener_id", "session").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct("song_id").alias("songs"),
        (F.coalesce(F.sum("duration_ms"), F.lit(0)).cast("double") / F.lit(60000.0)).alias("minutes"),
        F.min("played_at_utc").alias("first"),
        F.max("played_at_utc").alias("last"),
    )
    return sessions.select(
        "listener_id",
        X.ntz_to_instant("first").alias("first_played_at"),
        X.ntz_to_instant("last").alias("last_played_at"),
        "plays",
        "songs",
        "minutes",
    )
