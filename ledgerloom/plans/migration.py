"""The two text-typed ledgers moved into one typed table that holds each transaction once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions import expressions as X
from ledgerloom.session import new_run_folder
from ledgerloom.sources import tables as T
from ledgerloom.sources.store import TableStore

LEDGER, REJECTS = "ledger", "ledger_rejects"
TYPED = "account_id bigint, date date, description string, amount decimal(18,2), category string, first_loaded timestamp_ntz, raw_rows bigint, curated_rows bigint"


def read_rows(raw: DataFrame, curated: DataFrame) -> DataFrame:
    """Rows of both ledgers with their text, the typed values beside it, and ``reason`` where one can't be read."""
    one = raw.select(F.lit("raw").alias("source"), "account_id", "date", "description", "amount", F.lit(None).cast("string").alias("category"), F.col("dwh_insert_date").alias("stamp"))
    two = curated.select(F.lit("curated").alias("source"), "account_id", "date", "description", "amount", "category", X.parse_stamp_text("dwh_insert_date").alias("stamp"))
    typed = one.unionByName(two).withColumns({"day": X.parse_us_date("date"), "value": X.parse_amount("amount")})
    reason = (
        F.when(X.is_blank("description"), "missing_description")
        .when(F.col("day").isNull(), "bad_date")
        .when(F.col("value").isNull(), "bad_amount")
        .when(F.col("stamp").isNull(), "bad_stamp")
    )
    return typed.withColumn("reason", reason)


def one_per_transaction(rows: DataFrame) -> DataFrame:
    """Each account, day, upper-cased description and amount once.

    The description is the one first loaded, the category the one first given (each the smallest of several at once).
    """
    curated = F.col("source") == "curated"
    merged = rows.groupBy("account_id", "day", F.upper("description"), "value").agg(
        F.min(F.struct("stamp", "description")).alias("first"),
        F.min(F.when(curated & F.col("category").isNotNull(), F.struct("stamp", "category"))).alias("given"),
        F.count_if(~curated).alias("raw_rows"),
        F.count_if(curated).alias("curated_rows"),
    )
    return merged.select(
        "account_id", F.col("day").alias("date"), "first.description", F.col("value").alias("amount"), "given.category",
        F.col("first.stamp").alias("first_loaded"), "raw_rows", "curated_rows",
    )


def migrate(store: TableStore, raw: DataFrame, curated: DataFrame) -> None:
    """Writes the typed ledger and the rows that can't be read. Readers see both tables change at once, when they are whole."""
    rows = read_rows(raw, curated)
    rejects = rows.where("reason is not null").select("source", "stamp", "account_id", "date", "description", "amount", "category", "reason")
    store.publish({LEDGER: one_per_transaction(rows.where("reason is null")), REJECTS: rejects})


def migrate_stored_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moves both stored ledgers into one typed table in a folder of its own, and returns it."""
    store = TableStore(spark, new_run_folder(spark, "typed-ledger"))
    migrate(store, T.raw_postings(spark, tables_dir), T.ledger_entries(spark, tables_dir))
    return store.read(LEDGER, TYPED).withColumn("first_loaded", X.ntz_to_instant("first_loaded"))
