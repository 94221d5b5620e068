"""Plain folders of downloads and responses: loads, reruns, streams with restarts, and kept reports."""

import datetime as dt
import json
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators import rules as R
from ledgerloom.plans import ledger_load as L
from ledgerloom.plans import listening, spending
from ledgerloom.sources import landed
from ledgerloom.sources.store import TableStore

CARD = "Transaction Date,Post Date,Description,Category,Type,Amount,Memo"
RULES = [R.Rule(1, "own", 1, "FOOD", "%SHOP%"), R.Rule(2, "own", 2, spending.EXTERNAL_TRANSFER, "%OUT%")]


def statement(*rows):
    """A made-up card statement of (date, description, amount)."""
    return "\n".join([CARD, *[f"{d},{d},{t},Food,Sale,{a}," for d, t, a in rows]])


def response(*plays):
    """A made-up response of (minute, song)."""
    items = [{"played_at": f"2024-01-01T10:{m:02d}:00Z", "track": {"id": s, "name": s, "album": {"id": "a"}, "artists": []}} for m, s in plays]
    return json.dumps({"items": items})


def land(root, name, body):
    path = root / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(body)


def ledger(spark, root):
    tables = L.LedgerTables(TableStore(spark, str(root)))
    tables.ensure()
    return tables


def test_a_plain_folder_loads_in_full_and_only_once(spark, tmp_path):
    land(tmp_path / "in", "chase.csv", statement(("01/02/2024", "Corner shop", "-5.00"), ("01/02/2024", "CORNER SHOP", "-5.00"), ("", "No date", "-1.00")))
    land(tmp_path / "in", "chase (1).csv", "")
    tables, export = ledger(spark, tmp_path / "tables"), str(tmp_path / "export")

    def run():
        return L.load_and_publish(tables, landed.statement_folder(spark, str(tmp_path / "in")), RULES, export)

    first = run().collect()
    assert [(r["account_id"], r["date"], r["description"], r["category"], r["amount"]) for r in first] == [(None, "01/02/2024", "CORNER SHOP", "FOOD", Decimal("-5.00"))]
    assert run().collect() == first and tables.raw().count() == 1
    land(tmp_path / "in", "stmt/chase2.csv", statement(("01/02/2024", "corner shop", "-5.0"), ("01/03/2024", "Way out", "-7.00")))
    assert {r["description"] for r in run().collect()} == {"CORNER SHOP", "Way out"}
    rejects = tables.store.read("statement_rejects", L.P.REJECT_SCHEMA).collect()
    assert sorted((r["file_name"], r["line_no"], r["reason"]) for r in rejects) == [("chase (1).csv", None, "empty_file"), ("chase.csv", 4, "missing_field")]
    assert spark.read.option("header", True).csv(export).count() == 2


def test_a_load_without_accounts_broadcasts_no_stored_keys(spark, tmp_path):
    land(tmp_path / "in", "chase.csv", statement(("01/02/2024", "Corner shop", "-5.00")))
    tables = ledger(spark, tmp_path / "tables")
    L.append_new_raw(tables, landed.statement_folder(spark, str(tmp_path / "in")), dt.datetime(2024, 1, 2))
    land(tmp_path / "in", "stmt/chase.csv", statement(("01/02/2024", "CORNER SHOP", "-5.00"), ("01/03/2024", "Way out", "-7.00")))
    batch = L.P.ledger_batch(L.S.data_lines(landed.statement_folder(spark, str(tmp_path / "in"))), dt.datetime(2024, 1, 3))
    new = L.new_transactions(batch, L.raw_keys(tables.raw()))
    assert "Broadcast" not in new._jdf.queryExecution().executedPlan().toString()
    assert [r["description"] for r in new.collect()] == ["Way out"]


def test_a_known_and_an_unknown_account_stay_apart(spark, tmp_path):
    row = ("01/02/2024", "Corner shop", "-5.00")
    land(tmp_path / "in", "chase.csv", statement(row))
    land(tmp_path / "in", "account_id=7/chase.csv", statement(row))
    tables = ledger(spark, tmp_path / "tables")
    files = landed.statement_folder(spark, str(tmp_path / "in"))
    found = L.load_and_publish(tables, files, RULES, str(tmp_path / "export"))
    assert {r["account_id"] for r in found.collect()} == {None, 7} and found.count() == 2


def test_plain_responses_load_once_and_plays_without_a_key_are_set_aside(spark, tmp_path):
    land(tmp_path / "in", "one.json", response((3, "x"), (2, None), (1, "y")))
    land(tmp_path / "in", "two.json", response((3, "x")))
    land(tmp_path / "in", "three.json", "{")
    tables = listening.StarTables.create(spark, str(tmp_path / "tables"))
    for _ in range(2):
        listening.insert_star(tables, landed.payload_folder(spark, str(tmp_path / "in")))
        assert sorted((r["listener_id"], r["song_id"]) for r in tables.fact().collect()) == [(None, "x"), (None, "y")]
        assert [(r["position"], r["reason"]) for r in tables.store.read("play_rejects", listening.PLAY_REJECT_SCHEMA).collect()] == [(1, "missing_song")]
        assert tables.store.read("payload_quarantine", listening.QUARANTINE_SCHEMA).count() == 1


def totals_of(df):
    return {tuple(r) for r in df.collect()}


def test_readers_keep_the_old_version_until_the_new_one_is_whole(spark, tmp_path, monkeypatch):
    schema = "n bigint"
    store = TableStore(spark, str(tmp_path))
    store.append("t", spark.range(1).toDF("n"))
    store.publish({"t": spark.range(2).toDF("n"), "u": spark.range(5).toDF("n")}, note="second")
    store.append("t", spark.range(2, 3).toDF("n"))
    failing = spark.range(9).selectExpr("if(id = 8, raise_error('stopped'), id) as n")
    with pytest.raises(Exception, match="stopped"):
        store.publish({"u": spark.range(1).toDF("n"), "t": failing})
    for reader in (store, TableStore(spark, str(tmp_path))):
        assert Counter(r["n"] for r in reader.read("t", schema).collect()) == Counter([0, 1, 2])
        assert reader.read("u", schema).count() == 5 and reader.note("t") == "second"
    store.create_afresh({"t": spark.range(0).toDF("n").schema})
    assert TableStore(spark, str(tmp_path)).read("t", schema).count() == 0


def test_an_indexed_load_reads_its_own_buckets_only(spark, tmp_path):
    tables = ledger(spark, tmp_path / "tables").indexed()
    stamps = [dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 3), dt.datetime(2024, 1, 1)]
    for i, stamp in enumerate(stamps * 2):
        # The third load is stamped before the others, and each is run twice.
        land(tmp_path / str(i % 3), "chase.csv", statement(*[("01/02/2024", f"Shop {n}", "-5.00") for n in range(i % 3, i % 3 + 40)]))
        added = L.append_new_raw(tables, landed.statement_folder(spark, str(tmp_path / str(i % 3))), stamp)
        assert added.count() == ([40, 1, 1, 0, 0, 0][i])
    one = tables.raw().limit(1).select("account_id", "date", F.upper("description").alias("description_upper"), F.col("amount").cast("decimal(18,2)").alias("amount"))
    near = tables.index.keys_near(one)
    plan = near._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(bucket" in plan or "PartitionFilters: [bucket" in plan
    assert "raw_postings" not in plan and 1 <= near.count() < 5
    tables.start_afresh()
    assert tables.raw().count() == 0 and tables.latest_stamp() is None
