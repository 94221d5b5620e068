"""Load recently-played payloads as they land, with Structured Streaming.

``stream_plays`` runs the insert-only star load on every micro-batch through
``foreachBatch``: overlapping polls give each play once because each batch is
anti-joined with the stored fact, late payloads are never dropped, and a
replayed micro-batch appends nothing.

``stream_plays_bounded_state`` is the opt-in alternative for very long
streams: it deduplicates plays with ``dropDuplicatesWithinWatermark`` on the
play instant, so the stream keeps state only for the allowed delay. Plays
arriving later than that delay behind the newest play seen are discarded,
which the unbounded form never does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions import expressions as X
from ledgerloom.plans import listening as L
from ledgerloom.session import new_run_folder
from ledgerloom.sources import plays as PL
from ledgerloom.sources import tables as T


def payload_stream(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landed payloads as a stream (schema taken from the stored table, never inferred)."""
    schema = T.read_table(spark, tables_dir, "play_payloads").schema
    raw = T.table_stream(spark, tables_dir, "play_payloads", max_files_per_trigger)
    fetched = X.as_utc_ntz(F.col("fetched_at"), schema["fetched_at"].dataType)
    return raw.select("payload_id", "listener_id", fetched.alias("fetched_at"), "body")


def star_batch_job(tables: L.StarTables, zone: str = L.DEFAULT_ZONE):
    def run(micro: DataFrame, epoch_id: int) -> None:
        if not micro.isEmpty():
            L.insert_star(tables, micro, zone)

    return run


def stream_plays(spark: SparkSession, tables_dir: str, zone: str = L.DEFAULT_ZONE) -> DataFrame:
    """Stream every landed payload into the star; returns the final fact."""
    root = new_run_folder(spark, "stream_plays")
    tables = L.StarTables.create(spark, root + "/tables")
    q = (
        payload_stream(spark, tables_dir)
        .writeStream.foreachBatch(star_batch_job(tables, zone))
        .option("checkpointLocation", root + "/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return tables.fact().select(*L.FACT_COLS)


def bounded_plays(stream: DataFrame, delay: str, zone: str = L.DEFAULT_ZONE) -> DataFrame:
    """Play rows of a payload stream, deduplicated per key within ``delay`` of event time."""
    rows = L.play_rows(PL.item_rows(PL.payload_items(stream)), zone).where(F.col("unique_identifier").isNotNull())
    timed = rows.withColumn("played_at", X.ntz_to_instant("played_at_utc")).where(F.col("played_at").isNotNull())
    return timed.withWatermark("played_at", delay).dropDuplicatesWithinWatermark(["listener_id", "unique_identifier"])


def stream_plays_bounded_state(
    spark: SparkSession, tables_dir: str, delay: str = "30 days", zone: str = L.DEFAULT_ZONE
) -> DataFrame:
    """Opt-in play load with deduplication state bounded by an event-time delay; returns the fact it wrote.

    Each micro-batch is still anti-joined with the stored fact before it is
    appended, so a replayed micro-batch appends nothing.
    """
    root = new_run_folder(spark, "stream_plays_bounded_state")
    tables = L.StarTables.create(spark, root + "/tables")
    def run(micro: DataFrame, epoch_id: int) -> None:
        fresh = L.rows_with_new_keys(micro, tables.fact(), ["unique_identifier"], L.OWNER)
        tables.store.append("play_fact", fresh.select(*[f.name for f in L.FACT_SCHEMA.fields]))

    q = (
        bounded_plays(payload_stream(spark, tables_dir), delay, zone)
        .writeStream.foreachBatch(run)
        .option("checkpointLocation", root + "/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return tables.fact().select(*L.FACT_COLS)
