"""Versions of rule packs, and the check of the curated ledger against the raw one, on rows worked out by hand."""

import datetime as dt

from pyspark.sql import functions as F

from ledgerloom.operators.rules import Rule
from ledgerloom.plans import ledger_load, rule_versions
from ledgerloom.sources import tables as T

RAW = "dwh_insert_date timestamp_ntz, date string, description string, amount string, account_id bigint"
CURATED = "dwh_insert_date string, date string, description string, category string, amount string, account_id bigint"


def rule(rule_id, label, pattern, priority=None, sign=None):
    return Rule(rule_id, "p", priority or rule_id, label, pattern, sign)


def test_changed_rules_come_with_the_rows_whose_label_changes(spark):
    old = [rule(1, "CAR", "%FUEL%"), rule(2, "FOOD", "%SHOP%"), rule(3, "OLD", "%GONE%"), rule(5, "SAME", "%SAME%")]
    new = [rule(1, "CAR", "%FUEL%", sign=-1), rule(2, "MEALS", "%SHOP%"), rule(4, "NEW", "%NEVER%"), rule(5, "SAME", "%SAME%")]
    at = dt.datetime(2024, 1, 1)
    texts = [("a shop", "-1"), ("a shop", "-1"), ("Fuel", "-2"), ("fuel", "2"), ("fuel shop", "3"), ("same", "4"), (None, "5")]
    raw = spark.createDataFrame([(at, "d", text, amount, 1) for text, amount in texts], RAW)
    got = rule_versions.diff_versions(raw, old, new)
    cols = ["change", "rule_id", "old_label", "new_label", "description", "label_before", "label_after"]
    assert sorted(map(str, map(tuple, got.select(cols).collect()))) == sorted(
        map(
            str,
            [
                ("relabelled", 2, "FOOD", "MEALS", "a shop", "FOOD", "MEALS"),
                ("relabelled", 2, "FOOD", "MEALS", "a shop", "FOOD", "MEALS"),
                ("edited", 1, "CAR", "CAR", "fuel", "CAR", "UNCLASSIFIED"),
                ("edited", 1, "CAR", "CAR", "fuel shop", "CAR", "MEALS"),
                ("relabelled", 2, "FOOD", "MEALS", "fuel shop", "CAR", "MEALS"),
                ("removed", 3, "OLD", None, None, None, None),
                ("added", 4, None, "NEW", None, None, None),
            ],
        )
    )
    assert rule_versions.diff_versions(raw, [], []).count() == 0


def test_rows_get_the_rules_of_their_load_day(spark):
    versions = {dt.datetime(2022, 1, 1): [rule(1, "FIRST", "%A%")], dt.datetime(2023, 1, 1): [rule(1, "SECOND", "%A%")]}
    stamps = [dt.datetime(2021, 12, 31), dt.datetime(2022, 1, 1), dt.datetime(2022, 12, 31), dt.datetime(2023, 1, 1)]
    rows = spark.createDataFrame([(s, None, "a", "1", 1) for s in stamps] + [(stamps[0], "d", None, "1", 1)], RAW)
    got = ledger_load.curate(rows, rule_versions.rules_of_the_day(versions)).orderBy("dwh_insert_date").collect()
    assert [r["category"] for r in got] == ["UNCLASSIFIED", "FIRST", "FIRST", "SECOND"]
    assert [r["rules_from"] and r["rules_from"].year for r in got] == [None, 2022, 2022, 2023]


def test_a_rebuilt_ledger_holds_every_usable_raw_row(spark, sf0001):
    got = rule_versions.rebuild_curated_ledger(spark, sf0001)
    stored = T.raw_postings(spark, sf0001).where(F.col("description").isNotNull() & F.col("amount").isNotNull())
    new = ledger_load.insert_new_transactions(spark, sf0001).count()
    assert got.count() == stored.count() + new


def test_lost_waiting_and_doubled_rows_are_told_apart(spark, tmp_path):
    day = [dt.datetime(2024, 1, n) for n in range(1, 5)]
    raw = [(day[0], "d", "x", "1.0", 1)] * 3 + [(day[1], None, "y", "2", None), (day[2], "d", "z", "3", 1), (day[2], "d", "Z", "3", 1)]
    raw += [(day[3], "d", "w", "4", 1), (day[3], "d", None, "4", 1)]
    cur = [("2024-01-01 00:00:00", "d", "x", "c", "1.00", 1)] * 2 + [("2024-01-02 00:00:00", None, "y", "c", "2", None)] * 2
    cur += [("2024-01-03 00:00:00", "d", "z", None, "3", 1), ("soon", "d", "v", "c", "5", 1)]
    spark.createDataFrame(raw, RAW).write.parquet(T.table_path(str(tmp_path), "raw_postings"))
    spark.createDataFrame(cur, CURATED).write.parquet(T.table_path(str(tmp_path), "ledger_entries"))
    got = ledger_load.reconcile_curated_ledger(spark, str(tmp_path)).collect()
    assert {(r[0] and r[0].day, *r[1:]) for r in got} == {
        (None, 0, 1, 0, 1, "complete"),
        (1, 3, 2, 1, 0, "lost"),
        (2, 1, 2, 0, 1, "complete"),
        (3, 2, 1, 1, 0, "interrupted"),
        (4, 1, 0, 1, 0, "waiting"),
    }
