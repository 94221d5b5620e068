"""Load statement files as they land, with Structured Streaming.

The landed-files table is read as a file stream; every micro-batch runs the
incremental ledger job through ``foreachBatch``. No event-time watermark is
used: a transaction dated years back is still loaded when its key is new,
because deduplication keys on what the stored tables already hold, not on
state kept by the stream. Stream progress is checkpointed, so a restart
resumes where it stopped and a replayed micro-batch appends nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators import rules as R
from ledgerloom.plans import ledger_load as L
from ledgerloom.session import new_run_folder
from ledgerloom.sources import tables as T


def statement_stream(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landed statement files as a stream (schema taken from the stored table, never inferred)."""
    return T.table_stream(spark, tables_dir, "statement_files", max_files_per_trigger)


def run_statement_stream(
    spark: SparkSession, stream: DataFrame, tables: L.LedgerTables, rules: list[R.Rule], checkpoint: str
) -> None:
    """Drive the stream until every landed file is loaded (``availableNow``), then stop."""
    q = (
        stream.writeStream.foreachBatch(L.batch_job(tables, rules))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def stream_statements(spark: SparkSession, tables_dir: str, pack: str = "incremental") -> DataFrame:
    """Stream every landed statement file through the incremental job; returns the raw rows appended."""
    root = new_run_folder(spark, "stream_statements")
    tables = L.LedgerTables.over(spark, tables_dir, root + "/tables")
    rules = R.load_pack(T.category_rules(spark, tables_dir), pack)
    run_statement_stream(spark, statement_stream(spark, tables_dir), tables, rules, root + "/checkpoint")
    return L.appended_raw_rows(tables)
