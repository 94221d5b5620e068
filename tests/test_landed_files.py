"""Folders of landed files: the columns they give, and the jobs that load them."""

import datetime as dt
import json
from decimal import Decimal

from ledgerloom.plans import ledger_load
from ledgerloom.sources import landed
from ledgerloom.sources import tables as T


def land(root, path, body):
    target = root / path
    target.parent.mkdir(parents=True, exist_ok=True)
    target.write_bytes(body)


def test_downloads_give_the_columns_of_the_table(spark, tmp_path, sf0001):
    land(tmp_path, "account_id=7/file_id=3/landed_at=1700000000000001/Chase 1.csv", b"one\r\ntwo \xc3\xa9")
    land(tmp_path, "stmt.csv", b"x")
    land(tmp_path, "stmt (2).csv", b"")
    land(tmp_path, "holiday.jpg", b"\xff\xd8")
    files = landed.statement_folder(spark, str(tmp_path))
    assert files.schema.simpleString() == T.statement_files(spark, sf0001).schema.simpleString()
    known, empty, plain = sorted(files.collect(), key=lambda r: r["file_name"])
    assert (empty["file_name"], empty["body"]) == ("stmt (2).csv", "")
    assert tuple(known) == (3, 7, "Chase 1.csv", dt.datetime(2023, 11, 14, 22, 13, 20, 1), "one\r\ntwo é")
    assert plain["file_name"] == "stmt.csv" and plain["account_id"] is None and plain["file_id"] is not None
    assert plain["landed_at"] is not None


def test_downloads_are_loaded_and_published_once(spark, tmp_path, sf0001):
    (tmp_path / "none").mkdir()
    before = ledger_load.ledger_from_downloads(spark, sf0001, landed.statement_folder(spark, str(tmp_path / "none")))
    # A made-up statement with one line twice and one unreadable amount.
    lines = ["Transaction Date,Post Date,Description,Category,Type,Amount,Memo"]
    lines += ["01/02/2031,01/03/2031, A new shop ,Food,Sale,-5.00,"] * 2 + ["01/02/2031,01/03/2031,Odd,Food,Sale,five,"]
    land(tmp_path, "account_id=7/some/chase.csv", "\n".join(lines).encode())
    export = str(tmp_path / "export")
    after = ledger_load.ledger_from_downloads(spark, sf0001, landed.statement_folder(spark, str(tmp_path)), export_path=export)
    new = [r for r in after.collect() if r["date"] == "01/02/2031"]
    assert [(r["account_id"], r["description"], r["amount"]) for r in new] == [(7, " A new shop ", Decimal("-5.00"))]
    assert new[0]["dwh_insert_date"] == after.agg({"dwh_insert_date": "max"}).collect()[0][0]
    assert after.count() == before.count() + 1 == spark.read.option("header", True).csv(export).count()


def played(day, song, artist, album):
    track = {"id": song, "name": song, "artists": [{"id": artist, "name": f"name {artist}"}]}
    track["album"] = {"id": album, "name": f"name {album}", "artists": [{"id": artist}]}
    return {"played_at": f"{day}T12:00:00.000Z", "track": track}


def test_many_small_downloads_are_stored_together(spark, tmp_path):
    for number in range(40):
        land(tmp_path, f"account_id=7/file_id={number}/stmt.csv", b"x")
    files = landed.statement_folder(spark, str(tmp_path))
    assert len(files.inputFiles()) < 10
    assert sorted(r["file_id"] for r in files.collect()) == list(range(40))
    assert all(spark.conf.get(key, None) is None for key in landed.SMALL_FILES)


def test_names_of_responses_carry_their_fields(spark, tmp_path):
    land(tmp_path, "listener_id=5,payload_id=3,fetched_at=1700000000000001,plays.json", b"{}")
    assert [tuple(r) for r in landed.payload_folder(spark, str(tmp_path)).collect()] == [(3, 5, dt.datetime(2023, 11, 14, 22, 13, 20, 1), "{}")]


def test_paths_of_landed_files_are_not_broadcast(spark, tmp_path):
    land(tmp_path, "account_id=7/chase.csv", b"x")
    land(tmp_path, "account_id=8/chase.csv", b"")
    files = landed.whole_files(spark, str(tmp_path), landed.DOWNLOADS)
    assert "Broadcast" not in files._jdf.queryExecution().executedPlan().toString()
    assert sorted(bytes(r["content"]) for r in files.collect()) == [b"", b"x"]
