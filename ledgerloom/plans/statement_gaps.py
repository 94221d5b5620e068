"""Periods of each account that no downloaded statement covers, and whether the stored ledger fills them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions import expressions as X
from ledgerloom.plans.statements import picked_files
from ledgerloom.sources import statements as S
from ledgerloom.sources import tables as T

OWNER = ["account_id"]


def covered_spans(lines: DataFrame) -> DataFrame:
    """(account_id, start, end): one span per account and first day, from the earliest to the latest date of a file.

    An account has at most one row per calendar day, however many files it has.
    """
    dated = S.complete_rows(lines).select("file_id", *OWNER, X.parse_us_date("date").alias("day")).where("day is not null")
    files = dated.groupBy("file_id", *OWNER).agg(F.min("day").alias("start"), F.max("day").alias("end"))
    return files.groupBy(*OWNER, "start").agg(F.max("end").alias("end"))


def gaps_between(spans: DataFrame) -> DataFrame:
    """(account_id, gap_start, gap_end): the runs of days between an account's spans that none of them covers."""
    before = Window.partitionBy(*OWNER).orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    reached = spans.withColumn("reached", F.max("end").over(before))
    open_days = reached.where(F.col("start") > F.date_add("reached", 1))
    return open_days.select(*OWNER, F.date_add("reached", 1).alias("gap_start"), F.date_sub("start", 1).alias("gap_end"))


def rows_within(gaps: DataFrame, rows: DataFrame) -> DataFrame:
    """``gaps`` with ``stored_rows``, the number of (account_id, day) rows dated within each.

    Rows are counted per day first; each day then takes the last gap that starts by it.
    """
    days = rows.groupBy(*OWNER, "day").agg(F.count(F.lit(1)).alias("n")).withColumn("gap", F.lit(None).cast("struct<gap_start: date, gap_end: date>"))
    starts = gaps.select(*OWNER, F.col("gap_start").alias("day"), F.lit(0).cast("bigint").alias("n"), F.struct("gap_start", "gap_end").alias("gap"))
    # A gap's own row comes before the rows of its first day.
    so_far = Window.partitionBy(*OWNER).orderBy("day", F.col("gap").isNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = days.unionByName(starts).withColumn("gap", F.last("gap", ignorenulls=True).over(so_far)).where(F.col("day") <= F.col("gap.gap_end"))
    return placed.groupBy(*OWNER, "gap").agg(F.sum("n").alias("stored_rows")).select(*OWNER, "gap.*", "stored_rows")


def statement_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each account's uncovered periods, with their length and the stored transactions dated within them."""
    gaps = gaps_between(covered_spans(S.data_lines(picked_files(spark, tables_dir)))).checkpoint()
    stored = T.raw_postings(spark, tables_dir).select(*OWNER, X.parse_us_date("date").alias("day")).where("day is not null")
    days = (F.date_diff("gap_end", "gap_start") + 1).cast("int").alias("days")
    return rows_within(gaps, stored).select(*OWNER, "gap_start", "gap_end", days, "stored_rows")
