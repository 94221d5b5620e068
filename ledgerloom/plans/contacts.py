"""Contact tables: the people list and greetings built from scraped name blocks.

These jobs only produce tables; nothing is submitted or sent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions import expressions as X
from ledgerloom.sources import tables as T

CONTACT_FIELDS = ["first_name", "last_name", "email", "phone1", "zip"]
GREETING_TEMPLATE = "Happy Birthday {name}!"


def contact_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five contact fields of every person, copied unchanged as text."""
    people = T.read_table(spark, tables_dir, "roster_people")
    return people.select(*[F.col(c).cast("string").alias(c) for c in CONTACT_FIELDS])


def roster_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: the number of people and how many fill each contact field (not NULL, not blank)."""
    people = contact_roster(spark, tables_dir)
    filled = [F.count_if(~X.is_blank(c)).alias(f"{c}_filled") for c in CONTACT_FIELDS]
    agg = people.agg(F.count(F.lit(1)).alias("rows"), *filled)
    complete = None
    for c in CONTACT_FIELDS:
        eq = F.col(f"{c}_filled") == F.col("rows")
        complete = eq if complete is None else complete & eq
    return agg.withColumn("complete", complete)


def first_name_of(text: str) -> F.Column:
    """The part before the first space of the first line of a name block."""
    first_line = F.substring_index(F.col(text), "\n", 1)
    return F.substring_index(first_line, " ", 1)


def greeting_first_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first name of every scraped name block."""
    blocks = T.read_table(spark, tables_dir, "greeting_blocks")
    return blocks.select("page_id", "position", first_name_of("text").alias("first_name"))


def greeting_table(
    spark: SparkSession,
    tables_dir: str,
    names: Sequence[str] | None = None,
    template: str = GREETING_TEMPLATE,
) -> DataFrame:
    """One templated greeting per chosen first name on each page, from the last block carrying it."""
    firsts = greeting_first_names(spark, tables_dir).where(F.col("first_name").isNotNull() & (F.col("first_name") != ""))
    if names is not None:
        firsts = firsts.where(F.col("first_name").isin(list(names)))
    last = firsts.groupBy("page_id", "first_name").agg(F.max("position").alias("position"))
    message = F.replace(F.lit(template), F.lit("{name}"), F.col("first_name"))
    return last.select("page_id", "first_name", "position", message.alias("message"))
