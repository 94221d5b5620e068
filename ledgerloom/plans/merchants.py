"""Merchants behind transaction descriptions, whatever store number, place or spelling comes with them.

A description usually reads *name, reference, place*: ``CORNER CAFE #12345 SPRINGFIELD`` or
``CORNER CAFE SPRINGFIELD IL``. What stands before the first reference is the name. The words after
store numbers tell which words are places, and these are then cut from the ends of descriptions
without a reference. Names that differ by a letter or two are joined to the more
frequent one. They are found by an equality join on the name with each of its
letters left out in turn, never by comparing all names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions import expressions as X
from ledgerloom.sources import tables as T

# The first word that starts with a number sign or three dots, or holds three digits.
REFERENCE = r" (#|\.\.\.|[^\s\d]*\d[^\s\d]*\d[^\s\d]*\d)\S*( |$)"
# Words that announce a reference and aren't part of a name.
ANNOUNCING = r"( (ID|REF|NO|NUMBER|TRANSACTION|CONF|WEB|PPD)[:#.]*)+$"
STATE = r" [A-Z]{2}$"
PLACE_WORDS = 3
MERCHANTS_PER_PLACE = 3
LEAST_LETTERS = 6


def split_at_reference(descriptions: DataFrame) -> DataFrame:
    """Adds ``head`` and ``tail``, the text before and after the first reference; without one ``tail`` is null."""
    staged = descriptions.withColumn("found", F.regexp_extract("description", REFERENCE, 0)).withColumn("at", F.expr("instr(description, found)"))
    has = F.col("found") != ""
    head = F.when(has, F.expr("substring(description, 1, at - 1)")).otherwise(F.col("description"))
    tail = F.when(has, F.expr("substring(description, at + length(found))"))
    return staged.withColumn("head", F.when(has, F.regexp_replace(head, ANNOUNCING, "")).otherwise(head)).withColumn("tail", tail).drop("found", "at")


def known_places(split: DataFrame, merchants: int = MERCHANTS_PER_PLACE) -> DataFrame:
    """(place): what follows the references of at least ``merchants`` different names, without the state."""
    tails = split.where((F.col("tail") != "") & ~F.col("tail").rlike(r"\d")).select("head", F.regexp_replace("tail", STATE, "").alias("place"))
    return tails.groupBy("place").agg(F.count_distinct("head").alias("many")).where(F.col("many") >= merchants).select("place")


def without_places(split: DataFrame, places: DataFrame) -> DataFrame:
    """(description, rows, name): the head, and where nothing follows it but a reference, the head without the longest known place at its end."""
    words = F.split("head", " ")
    whole = split.where("coalesce(tail, '') = ''").select("description", words.alias("w"), F.explode(F.sequence(F.lit(1), F.lit(PLACE_WORDS + 1))).alias("k"))
    ends = whole.where(F.size("w") > F.col("k")).select(
        "description",
        F.expr("array_join(slice(w, 1, size(w) - k), ' ')").alias("short"),
        F.regexp_replace(F.expr("array_join(slice(w, size(w) - k + 1, k), ' ')"), STATE, "").alias("place"),
    )
    cut = ends.join(places, "place").groupBy("description").agg(F.min_by("short", F.length("short")).alias("short"))
    return split.join(cut, "description", "left").select("description", "rows", F.coalesce("short", "head").alias("name"))


def respelled(names: DataFrame, edits: int = 2, times: int = 10) -> DataFrame:
    """(name, better): for each of (name, rows) the most frequent name that it seems to misspell, if there is one.

    Both agree but for one letter of each, which may be missing, another or out of
    order, and the better name has at least ``times`` as many rows. Short names are left alone.
    """
    own = names.where(F.length("name") >= LEAST_LETTERS)
    less = F.expr("transform(sequence(1, length(name)), i -> xxhash64(concat(substring(name, 1, i - 1), substring(name, i + 1))))")
    filed = own.select("name", "rows", F.explode(F.array_distinct(F.concat(less, F.array(F.xxhash64("name"))))).alias("key"))
    best = F.first(F.struct("rows", "name")).over(Window.partitionBy("key").orderBy(F.desc("rows"), "name"))
    near = filed.withColumn("b", best).where((F.col("b.rows") >= times * F.col("rows")) & (F.levenshtein("name", F.col("b.name"), edits) >= 0))
    return near.groupBy("name").agg(F.min_by("b.name", F.struct(-F.col("b.rows"), F.col("b.name"))).alias("better"))


def last_names(better: DataFrame) -> DataFrame:
    """(name, merchant): from each name along the better ones to the last. Each pass doubles the distance followed."""
    found = better.select("name", F.col("better").alias("merchant")).checkpoint()
    while True:
        ahead = found.select(F.col("name").alias("merchant"), F.col("merchant").alias("next"))
        if found.join(ahead, "merchant", "left_semi").isEmpty():
            return found
        found = found.join(ahead, "merchant", "left").select("name", F.coalesce("next", "merchant").alias("merchant")).checkpoint()


def merchants_of(descriptions: DataFrame) -> DataFrame:
    """(description, merchant, rows) for each of (description, rows), descriptions being upper-cased with single spaces."""
    split = split_at_reference(descriptions).checkpoint()
    named = without_places(split, known_places(split)).checkpoint()
    names = named.groupBy("name").agg(F.sum("rows").alias("rows"))
    joined = named.join(last_names(respelled(names)), "name", "left")
    return joined.select("description", F.coalesce("merchant", "name").alias("merchant"), "rows")


def resolve_merchants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each description of the raw ledger with its merchant, its rows and its signed total."""
    rows = T.raw_postings(spark, tables_dir).select(X.norm_text("description").alias("description"), X.parse_amount("amount").alias("amount"))
    sums = rows.where("description <> ''").groupBy("description").agg(F.count(F.lit(1)).alias("rows"), F.sum("amount").cast(X.MONEY_SUM).alias("amount_sum")).checkpoint()
    found = merchants_of(sums.select("description", "rows")).drop("rows")
    return sums.join(found, "description").select("description", "merchant", "rows", "amount_sum")
