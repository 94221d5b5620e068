"""Reading the stored input tables of a tables folder.

A tables folder holds one Parquet dataset per table, named ``<table>.parquet``.
Readers select only the columns a job needs, so column pruning and filter
pushdown reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions import expressions as X


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def table_stream(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stored table as a stream of its files, whether it is one file or a folder of part files.

    The schema comes from the stored table; it is never inferred by the stream.
    A stream takes a single file only by a pattern, so the name is given as one that fits nothing else.
    """
    reader = spark.readStream.schema(read_table(spark, tables_dir, name).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(table_path(tables_dir, name).removesuffix(".parquet") + "[.]parquet")


def raw_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored raw ledger with its load stamp as UTC wall clock (TIMESTAMP_NTZ)."""
    df = read_table(spark, tables_dir, "raw_postings")
    stamp = X.as_utc_ntz(F.col("dwh_insert_date"), df.schema["dwh_insert_date"].dataType)
    return df.select(stamp.alias("dwh_insert_date"), "date", "description", "amount", "account_id")


def ledger_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored curated ledger, every column as stored (stamp and amount as text)."""
    return read_table(spark, tables_dir, "ledger_entries").select(
        "dwh_insert_date", "date", "description", "category", "amount", "account_id"
    )


def category_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "category_rules")


def rule_pack_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every rule pack, ``valid_from`` as UTC wall clock."""
    df = read_table(spark, tables_dir, "rule_pack_versions")
    return df.withColumn("valid_from", X.as_utc_ntz(F.col("valid_from"), df.schema["valid_from"].dataType))


def category_rollups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "category_rollups")


def statement_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = read_table(spark, tables_dir, "statement_files")
    landed = X.as_utc_ntz(F.col("landed_at"), df.schema["landed_at"].dataType)
    return df.select("file_id", "account_id", "file_name", landed.alias("landed_at"), "body")


def play_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = read_table(spark, tables_dir, "play_payloads")
    fetched = X.as_utc_ntz(F.col("fetched_at"), df.schema["fetched_at"].dataType)
    return df.select("payload_id", "listener_id", fetched.alias("fetched_at"), "body")
