"""Writable tables kept as Parquet folders under one root.

Tables are insert-only: a load appends new files to a table's folder, and
readers always pass the table's schema, so a table that exists but holds no
rows reads as empty. Creating a table is an append of zero rows, which makes
"create if missing" safe to repeat. One writer per table is assumed; there
are no transactions, so every job is written to be rerun after a stop.

A table can also be replaced as a whole. Its new version is written to a folder of its
own, and one row in the store's version log, written last, makes it current. A stop before
that row leaves readers the old version; old versions are never deleted here. A store reads
the log when it is made, so readers see a new version from their next store on.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerloom.operators.keys import rows_without_match

VERSIONS = "table_versions"
VERSION_SCHEMA = "seq bigint, name string, folder string, note string"


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._known: set[str] = set()
        self._current = self._latest_versions()

    def _latest_versions(self) -> dict[str, tuple[int, str, str | None]]:
        """Per replaced table its latest (seq, folder, note)."""
        try:
            log = self.spark.read.schema(VERSION_SCHEMA).parquet(f"{self.root}/{VERSIONS}")
        except AnalysisException:
            return {}
        latest = log.groupBy("name").agg(F.max(F.struct("seq", "folder", "note")).alias("v")).select("name", "v.*")
        return {r["name"]: (r["seq"], r["folder"], r["note"]) for r in latest.collect()}

    def path(self, name: str) -> str:
        """The folder of the table's current version."""
        return f"{self.root}/{self._current[name][1] if name in self._current else name}"

    def note(self, name: str) -> str | None:
        """What the writer of the current version noted with it."""
        return self._current[name][2] if name in self._current else None

    def publish(self, tables: Mapping[str, DataFrame], note: str | None = None, partition_by: Sequence[str] = ()) -> None:
        """Replaces whole tables, all at once for their readers. ``note`` is kept with the new versions."""
        seq = max([v[0] for v in self._current.values()], default=0) + 1
        new = {name: (seq, f"{name}-{seq}-{uuid.uuid4().hex[:12]}", note) for name in tables}
        for name, df in tables.items():
            parts = [c for c in partition_by if c in df.columns]
            df.write.partitionBy(*parts).parquet(f"{self.root}/{new[name][1]}")
        rows = [(v[0], name, v[1], v[2]) for name, v in new.items()]
        self.spark.createDataFrame(rows, VERSION_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.root}/{VERSIONS}")
        self._current.update(new)
        self._known.update(tables)

    def create_afresh(self, schemas: Mapping[str, StructType], partition_by: Sequence[str] = ()) -> None:
        """Drops the tables, if there are any, and creates them empty."""
        self.publish({name: self.spark.createDataFrame([], schema) for name, schema in schemas.items()}, partition_by=partition_by)

    def exists(self, name: str, schema: StructType) -> bool:
        """True when the table's folder exists (a schema-only read lists it and reads no data)."""
        if name in self._known:
            return True
        try:
            self.spark.read.schema(schema).parquet(self.path(name))
        except AnalysisException:
            return False
        self._known.add(name)
        return True

    def ensure(self, name: str, schema: StructType, partition_by: Sequence[str] = ()) -> None:
        """Create the table if it is missing (appending nothing leaves an existing one unchanged)."""
        if self.exists(name, schema):
            return
        empty = self.spark.createDataFrame([], schema)
        self.append(name, empty, partition_by)
        self._known.add(name)

    def read(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(name))

    def append_new(self, name: str, df: DataFrame, schema: StructType, keys: Sequence[str]) -> None:
        """Append the rows whose keys (nulls equal nulls) the table lacks, so a repeated batch adds nothing."""
        rows = df.checkpoint()
        if not rows.isEmpty():
            self.append(name, rows_without_match(rows, self.read(name, schema), (), keys).checkpoint())

    def append(self, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        w = df.write.mode("append")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(self.path(name))
        self._known.add(name)


def export_csv(df: DataFrame, path: str) -> None:
    """Spreadsheet-ready export: header plus rows, replacing the previous export.

    Part files are written in parallel (each with the header line), so an
    export never funnels the whole result through one task.
    """
    df.write.mode("overwrite").option("header", True).option("escape", '"').options(ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path)
