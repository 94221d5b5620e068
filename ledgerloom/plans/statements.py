"""Statement-file jobs: parsing reports, rejects, the ledger batch and per-file checks.

The ledger batch is the union of the card, checking and preamble rows of the
picked files, without incomplete rows, collapsed to one row per
(account_id, date, description, bank_category, amount) and stamped with one
load time. Statements are parsed once per job: the parsed lines feed every
later step of that job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T_

from ledgerloom.functions import expressions as X
from ledgerloom.operators import rules as R
from ledgerloom.session import export_folder, new_run_folder
from ledgerloom.sources import statements as S
from ledgerloom.sources import tables as T
from ledgerloom.sources.store import TableStore, export_csv

LEDGER_KEY = ["account_id", "date", "description", "bank_category", "amount"]

REJECT_SCHEMA = T_.StructType(
    [
        T_.StructField("file_id", T_.LongType()),
        T_.StructField("file_name", T_.StringType()),
        T_.StructField("line_no", T_.IntegerType()),
        T_.StructField("reason", T_.StringType()),
    ]
)


def picked_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.discover(T.statement_files(spark, tables_dir))


def discover_statement_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files a ledger load reads, chosen by the file-name rule, with their bank family."""
    return picked_files(spark, tables_dir).select("file_id", "account_id", "file_name", X.ntz_to_instant("landed_at").alias("landed_at"), "family")


def detect_statement_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed file's layout and number of data lines."""
    return S.detect_layout(T.statement_files(spark, tables_dir))


def _parse(spark: SparkSession, tables_dir: str, layout: str) -> DataFrame:
    return S.parsed_rows(S.data_lines(picked_files(spark, tables_dir)), layout)


def parse_card_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Card-layout lines as typed rows with the bank's own category."""
    return _parse(spark, tables_dir, "card")


def parse_checking_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checking-layout lines as typed rows; the posting date is the transaction date."""
    return _parse(spark, tables_dir, "checking")


def parse_preamble_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Preamble-layout lines after the six summary lines and the header, as typed rows."""
    return _parse(spark, tables_dir, "preamble")


def rejects(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Unusable picked files (unknown or empty layout) and data lines that cannot enter the ledger."""
    bad_files = (
        S.detect_layout(files)
        .where(F.col("layout").isin("unknown", "empty"))
        .select(
            "file_id",
            "file_name",
            F.lit(None).cast("int").alias("line_no"),
            F.when(F.col("layout") == "unknown", F.lit("unknown_layout")).otherwise(F.lit("empty_file")).alias("reason"),
        )
    )
    bad_lines = lines.select("file_id", "file_name", "line_no", S.reject_reason(lines).alias("reason")).where(
        F.col("reason").isNotNull()
    )
    return bad_files.unionByName(bad_lines)


def reject_counts(rej: DataFrame) -> DataFrame:
    return rej.groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))


def quarantine(store: TableStore, rej: DataFrame) -> None:
    """Append rejected files and lines to the quarantine table, and their counts per reason."""
    store.ensure("statement_rejects", REJECT_SCHEMA)
    store.append("statement_rejects", rej)
    store.append("statement_reject_counts", reject_counts(store.read("statement_rejects", REJECT_SCHEMA)).withColumn("at", F.current_timestamp()))


def statement_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a ledger load cannot use, written to a quarantine table and returned."""
    files = picked_files(spark, tables_dir)
    rej = rejects(files, S.data_lines(files))
    store = TableStore(spark, new_run_folder(spark, "statement_rejects"))
    quarantine(store, rej)
    return store.read("statement_rejects", REJECT_SCHEMA)


def default_batch_ts(files: DataFrame) -> dt.datetime:
    """The load time of a batch when none is given: the latest landing time among its files."""
    row = files.agg(F.max("landed_at").alias("m")).collect()[0]
    return row["m"] or dt.datetime(1970, 1, 1)


def ledger_batch(lines: DataFrame, batch_ts: dt.datetime) -> DataFrame:
    """Complete rows collapsed to one per ledger key, stamped with ``batch_ts`` (UTC wall clock)."""
    return (
        S.complete_rows(lines)
        .select(*LEDGER_KEY)
        .distinct()
        .select(X.ntz_literal(batch_ts).alias("dwh_insert_date"), *LEDGER_KEY)
    )


def build_ledger(spark: SparkSession, tables_dir: str, batch_ts: dt.datetime | None = None) -> DataFrame:
    """All picked statement files as one clean, deduplicated, stamped ledger batch.

    Rejected lines and files are quarantined as part of the build.
    """
    files = picked_files(spark, tables_dir)
    lines = S.data_lines(files).persist()
    ts = batch_ts or default_batch_ts(files)
    store = TableStore(spark, new_run_folder(spark, "build_ledger"))
    quarantine(store, rejects(files, lines))
    batch = ledger_batch(lines, ts).checkpoint(eager=True)
    lines.unpersist()
    return batch.select(X.ntz_to_instant("dwh_insert_date").alias("dwh_insert_date"), *LEDGER_KEY)


def collapsed_duplicate_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger keys that occur more than once among complete statement rows, with how often and in how many files."""
    rows = S.complete_rows(S.data_lines(picked_files(spark, tables_dir)))
    return (
        rows.groupBy(*LEDGER_KEY)
        .agg(F.count(F.lit(1)).alias("occurrences"), F.count_distinct("file_id").alias("files"))
        .where(F.col("occurrences") > 1)
    )


def preamble_totals_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each preamble statement's stated credit and debit totals against the sums of its own lines."""
    files = S.with_layout(picked_files(spark, tables_dir)).where(F.col("layout") == "preamble")
    summary = files.select(
        "file_id",
        "file_name",
        X.parse_amount(F.from_csv(F.get("lines", 2), S.FIELDS, S.CSV_OPTIONS)["c2"]).alias("credits_stated"),
        X.parse_amount(F.from_csv(F.get("lines", 3), S.FIELDS, S.CSV_OPTIONS)["c2"]).alias("debits_stated"),
    )
    lines = S.data_lines(files.drop("lines", "layout", "header_line"))
    sums = lines.groupBy("file_id").agg(
        F.sum(F.when(F.col("amount") > 0, F.col("amount"))).alias("cr"),
        F.sum(F.when(F.col("amount") < 0, F.col("amount"))).alias("db"),
    )
    zero = F.lit(0).cast(X.MONEY_SUM)
    out = summary.join(sums, "file_id", "left").select(
        "file_id",
        "file_name",
        "credits_stated",
        F.coalesce(F.col("cr").cast(X.MONEY_SUM), zero).alias("credits_rows"),
        "debits_stated",
        F.coalesce(F.col("db").cast(X.MONEY_SUM), zero).alias("debits_rows"),
    )
    ok = F.coalesce(
        (F.col("credits_stated") == F.col("credits_rows")) & (F.col("debits_stated") == F.col("debits_rows")), F.lit(False)
    )
    return out.withColumn("ok", ok)


def checking_balance_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each checking statement's running balance against previous balance plus amount, line by line.

    Lines are ordered within their own file only, so the window's groups are
    bounded by the size of one statement.
    """
    files = S.with_layout(picked_files(spark, tables_dir)).where(F.col("layout") == "checking")
    lines = S.data_lines(files.drop("lines", "layout", "header_line")).select(
        "file_id", "line_no", "amount", X.parse_amount("balance_text").alias("balance")
    )
    w = Window.partitionBy("file_id").orderBy("line_no")
    prev = F.lag("balance").over(w)
    first = F.row_number().over(w) == 1
    flagged = lines.withColumn("prev_balance", prev).withColumn("first", first)
    brk = ~F.col("first") & (
        F.col("balance").isNull()
        | F.col("amount").isNull()
        | F.col("prev_balance").isNull()
        | (F.col("balance") != F.col("prev_balance") + F.col("amount"))
    )
    per_file = flagged.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(brk).alias("breaks"),
        F.min(F.when(brk, F.col("line_no"))).alias("first_break"),
    )
    out = files.select("file_id", "file_name").join(per_file, "file_id", "left")
    return out.select(
        "file_id",
        "file_name",
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce("breaks", F.lit(0)).cast("bigint").alias("breaks"),
        F.col("first_break").cast("int").alias("first_break"),
        (F.coalesce("breaks", F.lit(0)) == 0).alias("ok"),
    )


def categorize_batch(batch: DataFrame, rules: list[R.Rule], general: dict[str, str], needs: dict[str, str]) -> DataFrame:
    """Ledger rows with precise category (bank-category and income guards included) and both rollups."""
    out = R.classify(batch, rules, amount="amount", bank_category="bank_category")
    return out.withColumn("general_categories", R.rollup_column(F.col("category"), general)).withColumn(
        "needs_vs_wants", R.rollup_column(F.col("category"), needs)
    )


def categorized_report(
    spark: SparkSession,
    tables_dir: str,
    batch_ts: dt.datetime | None = None,
    pack: str = "stateless",
    export_path: str | None = None,
) -> DataFrame:
    """Stateless report: statement files to a ledger with category, broad group and needs-versus-wants.

    The result is also exported as a spreadsheet-ready CSV (stamp as text),
    replacing the previous export.
    """
    files = picked_files(spark, tables_dir)
    lines = S.data_lines(files)
    ts = batch_ts or default_batch_ts(files)
    rules = R.load_pack(T.category_rules(spark, tables_dir), pack)
    rollups = T.category_rollups(spark, tables_dir)
    general = R.load_rollup(rollups, "general_categories")
    needs = R.load_rollup(rollups, "needs_vs_wants")
    report = categorize_batch(ledger_batch(lines, ts), rules, general, needs).checkpoint(eager=True)
    cols = ["account_id", "date", "description", "bank_category", "amount", "category", "general_categories", "needs_vs_wants"]
    path = export_path or export_folder(spark, "categorized_report")
    export_csv(report.select(X.stamp_text("dwh_insert_date").alias("dwh_insert_date"), *cols), path)
    return report.select(X.ntz_to_instant("dwh_insert_date").alias("dwh_insert_date"), *cols)


def bank_category_crosstab(
    spark: SparkSession, tables_dir: str, batch_ts: dt.datetime | None = None, pack: str = "stateless"
) -> DataFrame:
    """Bank categories against rule labels on the statement batch: rows and amounts per pair."""
    files = picked_files(spark, tables_dir)
    lines = S.data_lines(files)
    ts = batch_ts or default_batch_ts(files)
    rules = R.load_pack(T.category_rules(spark, tables_dir), pack)
    labelled = R.classify(ledger_batch(lines, ts), rules, amount="amount", bank_category="bank_category")
    return labelled.groupBy("bank_category", "category").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("amount").cast(X.MONEY_SUM).alias("amount_sum")
    )
