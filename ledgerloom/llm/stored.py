"""Results that are read more than once, kept in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerloom.session import new_run_folder


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written as Parquet and read back: it is worked out once, survives lost executors, and Spark knows its size for later joins."""
    path = new_run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
