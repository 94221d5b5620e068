"""Files landed in a folder, read whole: one row per file, in the shape of the stored tables.

Folders on a file's path may carry its fields, such as ``account_id=12``, and so may the
beginning of its name, as in ``account_id=12,file_id=3,stmt.csv``; stamps are
given as microseconds since 1970. Without them a file's id is a hash of its path, its
time that of its last change (1970 for files without a byte), and its account or listener is not known.

Landed files are small and many. They are opened once and stored together, so that the
steps after that take as many tasks as there is text, however many files it came in.

A folder can also be followed as a stream, which takes each file once, when it first
appears; so files have to be moved into the folder whole. Streams skip files without a single byte.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions import expressions as X
from ledgerloom.session import new_run_folder
from ledgerloom.sources.statements import CARD_OR_CHECKING_WORDS, PREAMBLE_WORDS


def path_number(name: str) -> Column:
    """The whole number that the path carries as ``name``, or NULL."""
    return F.regexp_extract("path", rf"[/,]{name}=(-?\d+)[/,]", 1).try_cast("bigint")


def own_name() -> Column:
    """The file's name without the fields that it begins with."""
    return F.regexp_replace(F.substring_index("path", "/", -1), r"^((account_id|file_id|landed_at)=-?\d+,)+", "")


def path_stamp(name: str) -> Column:
    """The stamp that the path carries as ``name``, else when the file last changed (UTC wall clock)."""
    carried = F.timestamp_add("MICROSECOND", path_number(name), X.epoch_ntz())
    return F.coalesce(carried, X.instant_to_utc_ntz("modificationTime"))


FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
DOWNLOADS = f"*{{{','.join(CARD_OR_CHECKING_WORDS + PREAMBLE_WORDS)}}}*"
RESPONSES = "*.json"

# One task lists or opens hundreds of small files, wherever they lie.
SMALL_FILES = {
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.sources.ignoreDataLocality": "true",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "256",
}


@contextmanager
def small_files(spark: SparkSession) -> Iterator[None]:
    """Suits the session to reading small files for a while; what the user has set stays."""
    free = [key for key in SMALL_FILES if spark.conf.get(key, None) is None]
    for key in free:
        spark.conf.set(key, SMALL_FILES[key])
    try:
        yield
    finally:
        for key in free:
            spark.conf.unset(key)


def together(files: DataFrame) -> DataFrame:
    """The same rows, stored in a few large files."""
    spark = files.sparkSession
    path = new_run_folder(spark, "landed")
    files.hint("rebalance").write.parquet(path)
    return spark.read.schema(files.schema).parquet(path)


def whole_files(spark: SparkSession, folder: str, names: str) -> DataFrame:
    """Files below ``folder`` whose names match the glob; others are never opened."""
    files = spark.read.format("binaryFile").options(recursiveFileLookup=True, pathGlobFilter=names).load(folder)
    # Spark lists files without a byte, but reads no row for them. The paths read are not sent through the driver again.
    listed = [(re.sub("^file:/+", "file:/", unquote(path)),) for path in files.inputFiles()]
    empty = spark.createDataFrame(listed, "path string").join(files.select("path").hint("merge"), "path", "left_anti")
    nothing = {"modificationTime": F.timestamp_seconds(F.lit(0)), "length": F.lit(0).cast("bigint"), "content": F.lit("").cast("binary")}
    return files.unionByName(empty.withColumns(nothing))


def file_stream(spark: SparkSession, folder: str, names: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The same files as a stream. However old a file is, it counts as new when it first appears."""
    reader = spark.readStream.format("binaryFile").schema(FILE_SCHEMA).options(recursiveFileLookup=True, pathGlobFilter=names, maxFileAge="36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder)


def as_statements(files: DataFrame) -> DataFrame:
    """Files with the columns of the statement file table."""
    return files.select(
        F.coalesce(path_number("file_id"), F.xxhash64("path")).alias("file_id"),
        path_number("account_id").alias("account_id"),
        own_name().alias("file_name"),
        path_stamp("landed_at").alias("landed_at"),
        F.col("content").cast("string").alias("body"),
    )


def as_payloads(files: DataFrame) -> DataFrame:
    """Files with the columns of the payload table."""
    return files.select(
        F.coalesce(path_number("payload_id"), F.xxhash64("path")).alias("payload_id"),
        path_number("listener_id").alias("listener_id"),
        path_stamp("fetched_at").alias("fetched_at"),
        F.col("content").cast("string").alias("body"),
    )


def read_folder(spark: SparkSession, folder: str, names: str, shape: Callable[[DataFrame], DataFrame]) -> DataFrame:
    with small_files(spark):
        return together(shape(whole_files(spark, folder, names)))


def statement_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Bank downloads of a folder, as it is now."""
    return read_folder(spark, folder, DOWNLOADS, as_statements)


def payload_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recently-played responses of a folder, as it is now."""
    return read_folder(spark, folder, RESPONSES, as_payloads)
