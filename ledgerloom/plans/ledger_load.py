"""The incremental ledger job: raw appends, the curated high-water mark, and curation.

Two insert-only tables hold the ledger:

* raw (``dwh_insert_date`` load stamp, ``date``, ``description``, ``amount`` as
  text, ``account_id``), and
* curated (the same with ``category``, stamp and amount kept as text).

A run builds the statement batch, appends the batch rows whose key
(date, upper-cased description, parsed amount) the raw table does not hold for the
same account, reads the curated high-water mark, and curates every raw row loaded
after it. Rows stamped at the mark that the curated table lacks are curated
too, which repairs a curated write that stopped half way.

A small mark log makes that repair exact for this job's own writes: before
its curated append a run records the mark it started from, and after it the
new mark. The next run starts from the latest recorded mark (or, with no
record yet, the latest curated stamp) and curates the raw rows at or after it
minus, as a multiset, the curated rows at or after it, so rows a stopped run
did write are never curated twice and rows it did not write are not lost.
Every step is safe to rerun: a second run with the same batch appends
nothing.

A load of a few files needs few of the stored keys. With a key index (``LedgerTables.indexed``)
it reads only the buckets that its own keys fall into, not the raw ledger.

Each table is read as its stored base (the tables folder) plus everything a
:class:`LedgerTables` store has appended; appends go to the store only.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T_

from ledgerloom.functions import expressions as X
from ledgerloom.operators import keys as K
from ledgerloom.operators import rules as R
from ledgerloom.plans import statements as P
from ledgerloom.session import export_folder, new_run_folder
from ledgerloom.sources import statements as S
from ledgerloom.sources import tables as T
from ledgerloom.sources.store import TableStore, export_csv

EPOCH = dt.datetime(1970, 1, 1)
RAW_KEY = ["date", "description_upper", "amount"]
OWNER = ["account_id"]
CURATED_MATCH = ["dwh_insert_date", "account_id", "date", "description", "amount"]
MARK_SCHEMA = T_.StructType(
    [
        T_.StructField("seq", T_.LongType()),
        T_.StructField("mark", T_.TimestampNTZType()),
        T_.StructField("phase", T_.StringType()),
    ]
)

KEY_BUCKETS = 512
INDEX_SCHEMA = "account_id bigint, date string, description_upper string, amount decimal(18,2), bucket int"
INDEX_MARK_SCHEMA = "seq bigint, mark timestamp_ntz, latest timestamp_ntz"

RAW_SCHEMA = T_.StructType(
    [
        T_.StructField("dwh_insert_date", T_.TimestampNTZType()),
        T_.StructField("date", T_.StringType()),
        T_.StructField("description", T_.StringType()),
        T_.StructField("amount", T_.StringType()),
        T_.StructField("account_id", T_.LongType()),
        T_.StructField("load_date", T_.DateType()),
    ]
)
CURATED_SCHEMA = T_.StructType(
    [
        T_.StructField("dwh_insert_date", T_.StringType()),
        T_.StructField("date", T_.StringType()),
        T_.StructField("description", T_.StringType()),
        T_.StructField("category", T_.StringType()),
        T_.StructField("amount", T_.StringType()),
        T_.StructField("account_id", T_.LongType()),
        T_.StructField("load_date", T_.DateType()),
    ]
)
RAW_COLS = ["dwh_insert_date", "date", "description", "amount", "account_id"]
CURATED_COLS = ["dwh_insert_date", "date", "description", "category", "amount", "account_id"]


class LedgerTables:
    """The raw and curated ledgers: optional stored bases plus the rows this store appends."""

    def __init__(
        self,
        store: TableStore,
        raw_base: DataFrame | None = None,
        curated_base: DataFrame | None = None,
        extra: Sequence[T_.StructField] = (),
    ):
        """``extra``: columns that the caller's transformation adds to the curated rows."""
        self.store = store
        self.raw_base = raw_base
        self.curated_base = curated_base
        self.extra = [f.name for f in extra]
        self.index: KeyIndex | None = None
        self.curated_schema = T_.StructType([*CURATED_SCHEMA.fields, *extra])

    @classmethod
    def over(cls, spark: SparkSession, tables_dir: str, root: str | None = None) -> "LedgerTables":
        """Tables whose bases are the stored ledgers of ``tables_dir``, appending under ``root``."""
        store = TableStore(spark, root or new_run_folder(spark, "ledger"))
        tables = cls(store, T.raw_postings(spark, tables_dir), T.ledger_entries(spark, tables_dir))
        tables.ensure()
        return tables

    def indexed(self) -> "LedgerTables":
        """These tables with a key index, which pays off when many small loads follow each other."""
        self.index = KeyIndex(self)
        return self

    def latest_stamp(self) -> dt.datetime | None:
        """The latest load stamp of the raw ledger."""
        if self.index:
            return self.index.catch_up()
        return self.raw().agg(F.max("dwh_insert_date")).first()[0]

    def ensure(self) -> None:
        self.store.ensure("raw_postings", RAW_SCHEMA, ["load_date"])
        self.store.ensure("ledger_entries", self.curated_schema, ["load_date"])
        self.store.ensure("statement_rejects", P.REJECT_SCHEMA)
        self.store.ensure("curation_marks", MARK_SCHEMA)

    def start_afresh(self) -> None:
        """Drops what this store has appended, and creates both ledgers and the mark log empty. Rejects stay."""
        if self.index:
            self.index.start_afresh()
        self.store.create_afresh({"raw_postings": RAW_SCHEMA, "ledger_entries": self.curated_schema, "curation_marks": MARK_SCHEMA}, ["load_date"])

    def recorded_mark(self) -> dt.datetime | None:
        """The mark of the latest curation record, if any run has recorded one."""
        rows = self.store.read("curation_marks", MARK_SCHEMA).orderBy(F.col("seq").desc()).limit(1).collect()
        return rows[0]["mark"] if rows else None

    def record_mark(self, mark: dt.datetime, phase: str) -> None:
        marks = self.store.read("curation_marks", MARK_SCHEMA)
        seq = (marks.agg(F.max("seq")).collect()[0][0] or 0) + 1
        row = self.store.spark.createDataFrame([(seq, mark, phase)], MARK_SCHEMA)
        self.store.append("curation_marks", row)

    def raw_appended(self) -> DataFrame:
        return self.store.read("raw_postings", RAW_SCHEMA)

    def curated_appended(self) -> DataFrame:
        return self.store.read("ledger_entries", self.curated_schema)

    def raw(self) -> DataFrame:
        own = self.raw_appended().select(*RAW_COLS)
        return own if self.raw_base is None else self.raw_base.select(*RAW_COLS).unionByName(own)

    def curated(self) -> DataFrame:
        own = self.curated_appended().select(*CURATED_COLS)
        return own if self.curated_base is None else self.curated_base.select(*CURATED_COLS).unionByName(own)

    def raw_since(self, mark: dt.datetime, inclusive: bool) -> DataFrame:
        """Raw rows stamped after (or at, when ``inclusive``) the mark; the stamp filter reaches the scans."""
        lit = X.ntz_literal(mark)
        cond = F.col("dwh_insert_date") >= lit if inclusive else F.col("dwh_insert_date") > lit
        own = self.raw_appended().where(F.col("load_date") >= F.lit(mark.date())).where(cond).select(*RAW_COLS)
        if self.raw_base is None:
            return own
        return self.raw_base.select(*RAW_COLS).where(cond).unionByName(own)

    def append_raw(self, rows: DataFrame) -> None:
        """Append typed rows (amount DECIMAL) to the raw table, amount stored as text."""
        out = rows.select(
            "dwh_insert_date",
            "date",
            "description",
            F.col("amount").cast("string").alias("amount"),
            "account_id",
            F.to_date("dwh_insert_date").alias("load_date"),
        )
        self.store.append("raw_postings", out, ["load_date"])

    def append_curated(self, rows: DataFrame) -> None:
        """Append classified raw rows (stamp TIMESTAMP_NTZ, amount text) to the curated table."""
        out = rows.select(
            X.stamp_text("dwh_insert_date").alias("dwh_insert_date"),
            "date",
            "description",
            "category",
            "amount",
            "account_id",
            F.to_date("dwh_insert_date").alias("load_date"),
            *self.extra,
        )
        self.store.append("ledger_entries", out, ["load_date"])


class KeyIndex:
    """The keys of the raw ledger, in folders by hash, so that a load reads only those that its own keys fall into.

    A mark tells up to which load stamp all raw rows are in the index. Before each load the rows
    after it are added. Adding a key again changes nothing, so a stop at any moment is harmless.
    """

    NAME, MARKS = "raw_key_index", "raw_key_index_marks"

    def __init__(self, tables: LedgerTables):
        self.tables, self.store = tables, tables.store
        self.store.ensure(self.MARKS, T_.StructType.fromDDL(INDEX_MARK_SCHEMA))

    def _record(self, seq: int, mark: dt.datetime, latest: dt.datetime) -> None:
        self.store.append(self.MARKS, self.store.spark.createDataFrame([(seq, mark, latest)], INDEX_MARK_SCHEMA).coalesce(1))

    def _last(self):
        return self.store.read(self.MARKS, INDEX_MARK_SCHEMA).agg(F.max(F.struct("seq", "mark", "latest"))).first()[0]

    def start_afresh(self) -> None:
        """Forgets all keys."""
        schemas = {self.NAME: INDEX_SCHEMA, self.MARKS: INDEX_MARK_SCHEMA}
        self.store.create_afresh({name: T_.StructType.fromDDL(schema) for name, schema in schemas.items()}, ["bucket"])

    def catch_up(self) -> dt.datetime | None:
        """Adds the keys of raw rows after the mark; returns the latest stamp of the raw ledger."""
        last = self._last()
        rows = self.tables.raw() if last is None else self.tables.raw_since(last["mark"], inclusive=False)
        latest = rows.agg(F.max("dwh_insert_date")).first()[0]
        if latest is None:
            return last and last["latest"]
        keys = with_bucket(raw_keys(rows).distinct())
        # One file per bucket and load.
        self.store.append(self.NAME, keys.repartition("bucket"), ["bucket"])
        latest = max(latest, last["latest"]) if last else latest
        self._record(last["seq"] + 1 if last else 1, latest, latest)
        return latest

    def expect(self, stamp: dt.datetime) -> None:
        """Takes the mark back if rows are about to be stored with a stamp that it covers."""
        last = self._last()
        if last and stamp <= last["mark"]:
            self._record(last["seq"] + 1, stamp - dt.timedelta(microseconds=1), last["latest"])

    def keys_near(self, batch: DataFrame) -> DataFrame:
        """All stored keys in the buckets of the batch's keys."""
        if self.catch_up() is None:
            return batch.select(*OWNER, *RAW_KEY).limit(0)
        buckets = [r["bucket"] for r in with_bucket(batch).select("bucket").distinct().collect()]
        return self.store.read(self.NAME, INDEX_SCHEMA).where(F.col("bucket").isin(buckets))


def with_bucket(keys: DataFrame) -> DataFrame:
    return keys.withColumn("bucket", F.pmod(F.xxhash64(*RAW_KEY), F.lit(KEY_BUCKETS)).cast("int"))


Rules = list[R.Rule] | Callable[[DataFrame], DataFrame]


def raw_keys(raw: DataFrame) -> DataFrame:
    """Match keys of stored raw rows; stored amounts that do not parse match nothing."""
    return raw.select(
        "account_id", "date", F.upper("description").alias("description_upper"), X.parse_amount("amount").alias("amount")
    ).where(F.col("amount").isNotNull())


def new_transactions(batch: DataFrame, stored_keys: DataFrame | Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Batch rows to append to the raw ledger: one per account and key it lacks, the smallest description of a key kept.

    Rows that name no account are those of one unknown account.

    Columns: dwh_insert_date (TIMESTAMP_NTZ), account_id, date, description,
    amount (DECIMAL), description_upper.
    """
    keyed = batch.select(
        "dwh_insert_date", "account_id", "date", "description", "amount", F.upper("description").alias("description_upper")
    )
    one = keyed.groupBy(*OWNER, *RAW_KEY).agg(F.min("description").alias("description"), F.max("dwh_insert_date").alias("dwh_insert_date"))
    return K.rows_with_new_keys(one, stored_keys, RAW_KEY, OWNER).select(
        "dwh_insert_date", "account_id", "date", "description", "amount", "description_upper"
    )


def high_water_mark(curated: DataFrame) -> dt.datetime:
    """The latest curated load stamp that parses; 1970-01-01 when none does."""
    row = curated.agg(F.max(X.parse_stamp_text("dwh_insert_date")).alias("m")).collect()[0]
    return row["m"] or EPOCH


def current_mark(tables: LedgerTables) -> dt.datetime:
    """Where curation continues: the latest recorded mark, else the latest curated stamp."""
    recorded = tables.recorded_mark()
    return recorded if recorded is not None else high_water_mark(tables.curated())


def rows_to_curate(tables: LedgerTables, mark: dt.datetime) -> DataFrame:
    """Raw rows at or after the mark that the curated table lacks, as a multiset.

    Normally the curated table holds nothing after the mark, so this is every
    raw row after it plus the rows at it not yet curated; after a stopped run
    it also leaves out exactly the rows that run managed to write.
    """
    mark_lit = X.ntz_literal(mark)
    mark_text = mark.strftime("%Y-%m-%d %H:%M:%S")
    raw = tables.raw_since(mark, inclusive=True).select(*CURATED_MATCH)
    cur_stamp = X.parse_stamp_text("dwh_insert_date")
    cur = (
        tables.curated()
        .where(F.col("dwh_insert_date") >= F.lit(mark_text))
        .select(cur_stamp.alias("dwh_insert_date"), "account_id", "date", "description", "amount")
        .where(F.col("dwh_insert_date") >= mark_lit)
    )
    return raw.exceptAll(cur).select(*RAW_COLS)


def curate(rows: DataFrame, rules: Rules) -> DataFrame:
    """Classify raw rows: by a pack those with date, description and a readable amount, or as the caller's function does."""
    parsed = rows.withColumn("parsed_amount", X.parse_amount("amount"))
    if callable(rules):
        return rules(parsed)
    return R.classify(parsed.dropna(subset=["date", "description", "parsed_amount"]), rules, amount="parsed_amount")


def typed_curated(rows: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Curated rows as the job returns them: stamp as TIMESTAMP, amount parsed."""
    return rows.select(
        X.ntz_to_instant("dwh_insert_date").alias("dwh_insert_date"),
        "account_id",
        "date",
        "description",
        "category",
        F.col("parsed_amount").alias("amount"),
        *extra,
    )


def append_new_raw(tables: LedgerTables, files: DataFrame, batch_ts: dt.datetime) -> DataFrame:
    """Step 1: build and stamp the batch, quarantine rejects, append new rows to raw; returns the appended rows."""
    tables.ensure()
    picked = S.discover(files)
    lines = S.data_lines(picked).persist()
    tables.store.append_new("statement_rejects", P.rejects(picked, lines), P.REJECT_SCHEMA, ["file_id", "line_no", "reason"])
    batch = P.ledger_batch(lines, batch_ts)
    appended = new_transactions(batch, tables.index.keys_near if tables.index else raw_keys(tables.raw())).checkpoint(eager=True)
    lines.unpersist()
    if tables.index:
        tables.index.expect(batch_ts)
    if batch_ts < (mark := current_mark(tables)):
        # Should this run stop before it has curated these rows, the next one goes back to them.
        tables.record_mark(min(mark, batch_ts), "started")
    tables.append_raw(appended)
    return appended


def curate_since_mark(tables: LedgerTables, rules: Rules, appended: DataFrame | None = None, mark: dt.datetime | None = None) -> DataFrame:
    """Step 2: classify every raw row not yet curated and append it; returns the appended curated rows.

    ``appended``: raw rows that this run added. They are curated even if their
    stamp is before the mark, which is then given as it was before they were added.
    """
    tables.ensure()
    mark = mark or current_mark(tables)
    rows = rows_to_curate(tables, mark)
    if appended is not None:
        early = appended.where(F.col("dwh_insert_date") < X.ntz_literal(mark)).withColumn("amount", F.col("amount").cast("string"))
        rows = rows.unionByName(early.select(*RAW_COLS))
    classified = curate(rows, rules).checkpoint(eager=True)
    tables.record_mark(mark, "started")
    tables.append_curated(classified)
    latest = classified.agg(F.max("dwh_insert_date")).collect()[0][0]
    tables.record_mark(max(mark, latest) if latest is not None else mark, "done")
    return classified


def run_incremental_load(
    tables: LedgerTables, files: DataFrame, rules: Rules, batch_ts: dt.datetime
) -> DataFrame:
    """Both steps; returns the curated rows appended by this run (typed).

    ``rules`` is a rule pack, or a function that takes the raw rows with their
    ``parsed_amount`` and returns those to curate with a ``category``.
    """
    if not callable(rules):
        R.check_pack(rules)
    tables.ensure()
    mark = current_mark(tables)
    appended = append_new_raw(tables, files, batch_ts)
    return typed_curated(curate_since_mark(tables, rules, appended, mark), tables.extra)


def load_batch_ts(tables: LedgerTables, files: DataFrame) -> dt.datetime:
    """Default load time: the latest landing time, moved past every stored stamp if needed."""
    landed = P.default_batch_ts(files)
    latest = tables.latest_stamp()
    if latest is not None and landed <= latest:
        return latest + dt.timedelta(seconds=1)
    return landed


def insert_new_transactions(spark: SparkSession, tables_dir: str, batch_ts: dt.datetime | None = None) -> DataFrame:
    """Append to the raw ledger only the statement transactions it does not hold; returns the appended rows."""
    tables = LedgerTables.over(spark, tables_dir)
    files = T.statement_files(spark, tables_dir)
    ts = batch_ts or load_batch_ts(tables, S.discover(files))
    appended = append_new_raw(tables, files, ts)
    return appended.select(
        X.ntz_to_instant("dwh_insert_date").alias("dwh_insert_date"), "account_id", "date", "description", "amount"
    )


def ledger_high_water_mark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest load stamp already curated, as one row."""
    mark = high_water_mark(T.ledger_entries(spark, tables_dir))
    return spark.range(1).select(X.ntz_to_instant(X.ntz_literal(mark)).alias("mark"))


def rows_since_mark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored raw rows loaded strictly after the curated high-water mark, unchanged."""
    mark = high_water_mark(T.ledger_entries(spark, tables_dir))
    raw = T.raw_postings(spark, tables_dir).where(F.col("dwh_insert_date") > X.ntz_literal(mark))
    return raw.select(X.ntz_to_instant("dwh_insert_date").alias("dwh_insert_date"), "date", "description", "amount", "account_id")


def incremental_ledger_load(
    spark: SparkSession, tables_dir: str, batch_ts: dt.datetime | None = None, pack: str = "incremental"
) -> DataFrame:
    """The incremental ledger job over the stored ledgers; returns the rows it curated."""
    tables = LedgerTables.over(spark, tables_dir)
    files = T.statement_files(spark, tables_dir)
    rules = R.load_pack(T.category_rules(spark, tables_dir), pack)
    ts = batch_ts or load_batch_ts(tables, S.discover(files))
    return run_incremental_load(tables, files, rules, ts)


def curated_table(tables: LedgerTables) -> DataFrame:
    """The whole curated table as typed rows, leaving out rows without a stamp, date, description or amount."""
    cur = tables.curated().select(
        X.parse_stamp_text("dwh_insert_date").alias("dwh_insert_date"),
        "account_id",
        "date",
        "description",
        "category",
        X.parse_amount("amount").alias("parsed_amount"),
    )
    cur = cur.where(
        F.col("dwh_insert_date").isNotNull()
        & F.col("date").isNotNull()
        & F.col("description").isNotNull()
        & F.col("parsed_amount").isNotNull()
    )
    return typed_curated(cur)


def load_and_publish(tables: LedgerTables, files: DataFrame, rules: Rules, export_path: str) -> DataFrame:
    """Loads new transactions of ``files`` and returns the whole curated ledger, equal rows once.

    The same rows are exported as a spreadsheet-ready CSV (stamp as text), replacing the previous export.
    """
    run_incremental_load(tables, files, rules, load_batch_ts(tables, S.discover(files)))
    out = curated_table(tables).dropna(subset=["category"]).distinct().checkpoint()
    export_csv(out.withColumn("dwh_insert_date", X.stamp_text(X.instant_to_utc_ntz("dwh_insert_date"))), export_path)
    return out


def ledger_from_downloads(
    spark: SparkSession, tables_dir: str, files: DataFrame, pack: str = "incremental", export_path: str | None = None
) -> DataFrame:
    """Loads new transactions of ``files`` into the stored ledgers and publishes the whole curated ledger."""
    rules = R.load_pack(T.category_rules(spark, tables_dir), pack)
    return load_and_publish(LedgerTables.over(spark, tables_dir), files, rules, export_path or export_folder(spark, "ledger_from_downloads"))


def reconcile_curated_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per load stamp: raw rows that the curated ledger lacks, and curated rows without a raw one.

    Copies are counted, so of three raw and two curated copies one is missing.
    Missing rows after the curated mark are ``waiting``, those at it come from an
    ``interrupted`` load, and those before it are ``lost``. Rows without a
    description or readable amount are left out of both tables.
    """
    curated = T.ledger_entries(spark, tables_dir)
    mark = X.ntz_literal(high_water_mark(curated))
    curated = curated.withColumn("dwh_insert_date", X.parse_stamp_text("dwh_insert_date"))

    def side(rows: DataFrame, raw: int) -> DataFrame:
        amount = X.parse_amount("amount").alias("amount")
        kept = rows.select("dwh_insert_date", "account_id", "date", "description", amount, F.lit(raw).alias("raw"))
        return kept.dropna(subset=["description", "amount"])

    copies = (
        side(T.raw_postings(spark, tables_dir), 1)
        .unionByName(side(curated, 0))
        .groupBy(*CURATED_MATCH)
        .agg(F.count_if(F.col("raw") == 1).alias("r"), F.count_if(F.col("raw") == 0).alias("c"))
    )
    none = F.lit(0).cast("bigint")
    loads = copies.groupBy("dwh_insert_date").agg(
        F.sum("r").alias("raw_rows"),
        F.sum("c").alias("curated_rows"),
        F.sum(F.greatest(F.col("r") - F.col("c"), none)).alias("missing"),
        F.sum(F.greatest(F.col("c") - F.col("r"), none)).alias("surplus"),
    )
    status = (
        F.when(F.col("missing") == 0, "complete")
        .when(F.col("dwh_insert_date") > mark, "waiting")
        .when(F.col("dwh_insert_date") == mark, "interrupted")
        .otherwise("lost")
    )
    return loads.withColumn("status", status).withColumn("dwh_insert_date", X.ntz_to_instant("dwh_insert_date"))


def replay_days(tables: LedgerTables, files: DataFrame, rules: list[R.Rule]) -> None:
    """One incremental run per calendar day of ``landed_at``, oldest first, stamped with that day's latest landing."""
    dated = files.withColumn("landed_day", F.to_date("landed_at"))
    days = dated.groupBy("landed_day").agg(F.max("landed_at").alias("ts")).orderBy("landed_day").collect()
    for d in days:
        run_incremental_load(tables, dated.where(F.col("landed_day") == F.lit(d["landed_day"])).drop("landed_day"), rules, d["ts"])


def replay_days_at_once(tables: LedgerTables, files: DataFrame, rules: list[R.Rule]) -> None:
    """The same tables as :func:`replay_days`, computed in one pass instead of one run per day.

    Running the insert-only job day by day appends each new key on the
    earliest landing day whose batch holds it (with that day's smallest
    description and batch time), and each run curates what it appended. The
    first run also curates the stored rows at or after the mark. So all rows are
    classified and appended in one job per table, partitioned by load day.
    """
    R.check_pack(rules)
    tables.ensure()
    picked = S.discover(files).withColumn("landed_day", F.to_date("landed_at"))
    days = picked.groupBy("landed_day").agg(F.max("landed_at").alias("ts")).orderBy("landed_day").collect()
    if not days:
        return
    spark = tables.store.spark
    day_ts = spark.createDataFrame([(d["landed_day"], d["ts"]) for d in days], "landed_day DATE, ts TIMESTAMP_NTZ")
    lines = S.data_lines(picked.drop("landed_day")).withColumn("landed_day", F.to_date("landed_at")).persist()
    tables.store.append_new("statement_rejects", P.rejects(picked.drop("landed_day"), lines), P.REJECT_SCHEMA, ["file_id", "line_no", "reason"])
    per_day = (
        S.complete_rows(lines)
        .groupBy("landed_day", "account_id", "date", F.upper("description").alias("description_upper"), "amount")
        .agg(F.min("description").alias("description"))
    )
    fresh = K.rows_with_new_keys(per_day, raw_keys(tables.raw()), RAW_KEY, OWNER)
    first = fresh.groupBy(*OWNER, *RAW_KEY).agg(F.min_by(F.struct("landed_day", "description"), F.col("landed_day")).alias("f"))
    appended = (
        first.select(*OWNER, *RAW_KEY, F.col("f.landed_day").alias("landed_day"), F.col("f.description").alias("description"))
        .join(day_ts, "landed_day")
        .select(F.col("ts").alias("dwh_insert_date"), "account_id", "date", "description", "amount", "landed_day")
        .checkpoint(eager=True)
    )
    lines.unpersist()
    mark = current_mark(tables)
    stored = curate(rows_to_curate(tables, mark), rules).checkpoint(eager=True)
    latest = max([mark, *[r[0] for df in (stored, appended) for r in df.agg(F.max("dwh_insert_date")).collect() if r[0]]])
    first_ts = min(d["ts"] for d in days)
    tables.record_mark(min(mark, first_ts), "started")
    tables.append_raw(appended.drop("landed_day"))
    fresh_curated = curate(appended.drop("landed_day").withColumn("amount", F.col("amount").cast("string")), rules)
    tables.append_curated(stored.unionByName(fresh_curated))
    tables.record_mark(latest, "done")


def replay_ledger_batches(spark: SparkSession, tables_dir: str, pack: str = "incremental") -> DataFrame:
    """The incremental job as if run once per landing day of the statement files, oldest day first.

    Each day's batch time is the latest landing time of that day. The result
    is computed in one pass that equals the day-by-day runs (see
    :func:`replay_days_at_once`). Returns every curated row appended.
    """
    tables = LedgerTables.over(spark, tables_dir)
    rules = R.load_pack(T.category_rules(spark, tables_dir), pack)
    replay_days_at_once(tables, T.statement_files(spark, tables_dir), rules)
    own = tables.curated_appended()
    return own.select(
        X.ntz_to_instant(X.parse_stamp_text("dwh_insert_date")).alias("dwh_insert_date"),
        "account_id",
        "date",
        "description",
        "category",
        X.parse_amount("amount").alias("amount"),
    )


def read_curated_ledger(spark: SparkSession, tables_dir: str, export_path: str | None = None) -> DataFrame:
    """The curated ledger without repeated or incomplete rows, also exported as a spreadsheet-ready CSV."""
    cur = T.ledger_entries(spark, tables_dir)
    required = ["dwh_insert_date", "date", "description", "category", "amount"]
    out = cur.na.drop(how="any", subset=required).distinct().checkpoint(eager=True)
    path = export_path or export_folder(spark, "read_curated_ledger")
    export_csv(out, path)
    return out


def statement_load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per picked statement file: lines read, rejected, collapsed, already stored and newly added."""
    files = P.picked_files(spark, tables_dir)
    lines = S.data_lines(files).checkpoint()
    complete = S.complete_rows(lines).select(
        "file_id", "landed_at", "line_no", "account_id", "date", F.upper("description").alias("description_upper"), "amount"
    )
    stored_keys = K.keys_present(complete, raw_keys(T.raw_postings(spark, tables_dir)), RAW_KEY, OWNER).checkpoint()
    fresh = K.rows_without_match(complete, stored_keys, RAW_KEY, OWNER)
    known = K.rows_with_match(complete, stored_keys, RAW_KEY, OWNER)
    flagged = known.withColumn("stored", F.lit(True)).unionByName(fresh.withColumn("stored", F.lit(None).cast("boolean")))
    first = fresh.groupBy(*OWNER, *RAW_KEY).agg(F.min_by("file_id", F.struct("landed_at", "file_id", "line_no")).alias("file_id"))
    new_per_file = first.groupBy("file_id").agg(F.count(F.lit(1)).alias("new"))
    per_file = flagged.groupBy("file_id").agg(F.count(F.lit(1)).alias("complete"), F.count_if(F.col("stored").isNotNull()).alias("stored"))
    read = lines.groupBy("file_id").agg(F.count(F.lit(1)).alias("lines"))
    rej = P.rejects(files, lines).where(F.col("line_no").isNotNull()).groupBy("file_id").agg(F.count(F.lit(1)).alias("rejected"))
    out = (
        files.select("file_id", "file_name")
        .join(read, "file_id", "left")
        .join(rej, "file_id", "left")
        .join(per_file, "file_id", "left")
        .join(new_per_file, "file_id", "left")
    )
    z = F.lit(0).cast("bigint")
    lines_c, rej_c = F.coalesce("lines", z), F.coalesce("rejected", z)
    stored_c, new_c, comp_c = F.coalesce("stored", z), F.coalesce("new", z), F.coalesce("complete", z)
    return out.select(
        "file_id",
        "file_name",
        lines_c.cast("bigint").alias("lines"),
        rej_c.cast("bigint").alias("rejected"),
        (comp_c - stored_c - new_c).cast("bigint").alias("collapsed"),
        stored_c.cast("bigint").alias("stored"),
        new_c.cast("bigint").alias("new"),
    )


def appended_raw_rows(tables: LedgerTables) -> DataFrame:
    """Every raw row this store appended, with its upper-cased description."""
    return tables.raw_appended().select(
        X.ntz_to_instant("dwh_insert_date").alias("dwh_insert_date"),
        "account_id",
        "date",
        "description",
        F.upper("description").alias("description_upper"),
        X.parse_amount("amount").alias("amount"),
    )


def batch_job(tables: LedgerTables, rules: list[R.Rule]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function running the incremental job on each micro-batch of statement files.

    Each micro-batch gets its own load time, later than every stamp stored
    so far; a replayed micro-batch appends nothing because every step keys
    on what the tables already hold.
    """

    def run(micro: DataFrame, epoch_id: int) -> None:
        if micro.isEmpty():
            return
        ts = load_batch_ts(tables, S.discover(micro))
        run_incremental_load(tables, micro, rules, ts)

    return run
