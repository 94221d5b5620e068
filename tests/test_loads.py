"""Streams over tables stored as folders, loads with early batch times, and exports."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from ledgerloom.operators import rules as R
from ledgerloom.plans import ledger_load, suggest
from ledgerloom.session import new_run_folder
from ledgerloom.sources import tables as T
from ledgerloom.sources.store import export_csv

TABLES = ("statement_files", "raw_postings", "ledger_entries", "category_rules", "play_payloads")


def as_folders(spark, tables_dir):
    root = new_run_folder(spark, "folder-tables")
    for name in TABLES:
        table = T.read_table(spark, tables_dir, name).repartition(3)
        table.write.parquet(T.table_path(root, name))
        table.write.parquet(T.table_path(root, name) + ".old")
    return root


def curated(df):
    return Counter(tuple(r) for r in df.select("account_id", "date", F.upper("description"), "amount", "category").collect())


def test_replay_curates_what_one_load_curates(spark, sf0001):
    once = curated(ledger_load.incremental_ledger_load(spark, sf0001))
    assert curated(ledger_load.replay_ledger_batches(spark, sf0001)) == once


def test_a_load_with_an_early_batch_time_is_curated_even_after_a_stop(spark, sf0001):
    files = T.statement_files(spark, sf0001)
    rules = R.load_pack(T.category_rules(spark, sf0001), "incremental")
    early = dt.datetime(2021, 1, 2)
    whole = ledger_load.LedgerTables.over(spark, sf0001)
    expected = curated(ledger_load.run_incremental_load(whole, files, rules, early))
    assert expected == curated(ledger_load.incremental_ledger_load(spark, sf0001))
    stopped = ledger_load.LedgerTables.over(spark, sf0001)
    ledger_load.append_new_raw(stopped, files, early)
    assert curated(ledger_load.run_incremental_load(stopped, files, rules, early)) == expected
    rejects = stopped.store.read("statement_rejects", ledger_load.P.REJECT_SCHEMA)
    assert rejects.count() == rejects.distinct().count() > 0


def test_a_load_takes_the_callers_own_transformation(spark, sf0001):
    tables, files = ledger_load.LedgerTables.over(spark, sf0001), T.statement_files(spark, sf0001)
    got = ledger_load.run_incremental_load(tables, files, lambda rows: rows.withColumn("category", F.lit("Own")), dt.datetime(2030, 1, 1))
    assert {r["category"] for r in got.collect()} == {"Own"}


def test_an_export_keeps_edge_spaces_and_replaces_the_last_one(spark):
    path = new_run_folder(spark, "export-test")
    for text in (" A shop ", "B "):
        export_csv(spark.createDataFrame([(text,)], "description string"), path)
        assert [r[0] for r in spark.read.option("header", True).csv(path).collect()] == [text]


def test_suggestions_are_measured_on_later_loads(spark, sf001):
    rows = suggest.suggest_categories_eval(spark, sf001).collect()
    assert "UNCLASSIFIED" not in {r["category"] for r in rows}
    assert sum(r["suggested"] for r in rows) <= sum(r["held_out"] for r in rows)
    assert all(r["correct"] <= min(r["held_out"], r["suggested"]) for r in rows)
    assert sum(r["correct"] for r in rows) > 0.5 * sum(r["held_out"] for r in rows)
