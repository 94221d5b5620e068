"""Hand-written cases with known answers, run end to end through a tables folder.

All inputs here are invented for the tests: three small statement files (one
per layout), a ten-rule pack, one play payload and a few contacts.
"""

from __future__ import annotations

import datetime as dt
import json
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators import rules as R
from ledgerloom.plans import contacts, ledger_load, listening, spending, statements
from ledgerloom.sources.store import TableStore

CARD = (
    "Transaction Date,Post Date,Description,Category,Type,Amount,Memo\n"
    "01/03/2022,01/04/2022,Corner Coffee,Food & Drink,Sale,-4.50,\n"
    "01/03/2022,01/04/2022,Corner Coffee,Food & Drink,Sale,-4.50,\n"
    '01/08/2022,01/09/2022,"HILL COFFEE, ""BEANS""",Groceries,Sale,-20.00,\n'
    "01/15/2022,01/16/2022,CARD PAYMENT,,Payment,300.00,\n"
    "02/02/2022,02/03/2022,GIFT CARD SHOP,Shopping,Return,15.00,\n"
)
CHECKING = (
    "Details,Posting Date,Description,Amount,Type,Balance,Check or Slip #\n"
    "DEBIT,01/05/2022,BROKER BUY,-200.00,ACH_DEBIT,800.00,\n"
    "CREDIT,1/20/2022,BROKER SELL,50.00,ACH_CREDIT,850.00,,\n"
)
PREAMBLE = (
    "Description,,Summary Amt.\n"
    'Beginning balance,,"1,000.00"\n'
    'Total credits,,"2,500.00"\n'
    'Total debits,,"-1,209.00"\n'
    'Ending balance,,"2,291.00"\n'
    "\n"
    "Date,Description,Amount,Running Bal.\n"
    '01/01/2022,Beginning balance,,"1,000.00"\n'
    '01/14/2022,EMPLOYER PAYROLL,"2,500.00","3,500.00"\n'
    '01/21/2022,online transfer to savings,"-1,200.00","2,300.00"\n'
    '02/07/2022,WWW.SCHOOL.EDU,-5.00,"2,295.00"\n'
    '02/30/2022,SCHOOL.EDU STORE,-4.00,"2,291.00"\n'
)

# (priority, pattern, sign, excludes, bank_category, label); the plain pack is priority >= 10.
RULES = [
    (1, None, 1, ["%PAYMENT%", "%TRANSFER%"], None, "INCOME"),
    (2, None, None, None, "Groceries", "GROCERIES AND BABY"),
    (10, "%COFFEE%", None, None, None, "RESTAURANT/COFFEE"),
    (20, "%PAYMENT%", None, None, None, "BILL PAYMENT"),
    (30, "%Transfer%", None, None, None, "TRANSFER"),
    (40, "%BROKER%", -1, None, None, "TRANSFER"),
    (50, "%CAR%", None, None, None, "CAR"),
    (60, "%.EDU", None, None, None, "CHARITY"),
    (70, "%COFFEE%", None, None, None, "WANTS"),
    (80, "%PAYROLL%", None, None, None, "INCOME"),
]

LEDGER = [
    ("01/03/2022", "Corner Coffee", "-4.50", "RESTAURANT/COFFEE", "RESTAURANT/COFFEE"),
    ("01/08/2022", 'HILL COFFEE, "BEANS"', "-20.00", "RESTAURANT/COFFEE", "GROCERIES AND BABY"),
    ("01/15/2022", "CARD PAYMENT", "300.00", "BILL PAYMENT", "BILL PAYMENT"),
    ("02/02/2022", "GIFT CARD SHOP", "15.00", "CAR", "INCOME"),
    ("01/05/2022", "BROKER BUY", "-200.00", "TRANSFER", "TRANSFER"),
    ("1/20/2022", "BROKER SELL", "50.00", "UNCLASSIFIED", "INCOME"),
    ("01/14/2022", "EMPLOYER PAYROLL", "2500.00", "INCOME", "INCOME"),
    ("01/21/2022", "online transfer to savings", "-1200.00", "TRANSFER", "TRANSFER"),
    ("02/07/2022", "WWW.SCHOOL.EDU", "-5.00", "CHARITY", "CHARITY"),
    ("02/30/2022", "SCHOOL.EDU STORE", "-4.00", "UNCLASSIFIED", "UNCLASSIFIED"),
]

STAMP = dt.datetime(2022, 3, 1, 12, 0, 0)


def rules_rows():
    rows = []
    for i, (prio, pat, sign, ex, bank, label) in enumerate(RULES):
        rows.append((100 + i, "full", prio, pat, sign, ex, bank, label))
        if prio >= 10:
            rows.append((200 + i, "plain", prio, pat, sign, ex, bank, label))
    return rows


RULE_SCHEMA = "rule_id BIGINT, pack STRING, priority INT, pattern STRING, sign INT, excludes ARRAY<STRING>, bank_category STRING, label STRING"
FILE_SCHEMA = "file_id BIGINT, account_id BIGINT, file_name STRING, landed_at TIMESTAMP_NTZ, body STRING"


@pytest.fixture(scope="module")
def folder(spark):
    root = tempfile.mkdtemp(prefix="ledgerloom-golden-")
    files = [
        (1, 7, "Chase_card.csv", dt.datetime(2022, 2, 27, 9, 0), CARD),
        (2, 7, "chase_checking.csv", dt.datetime(2022, 2, 27, 9, 5), CHECKING),
        (3, 7, "stmt.csv", dt.datetime(2022, 2, 28, 10, 0), PREAMBLE),
        (4, 7, "purchase.pdf", dt.datetime(2022, 2, 28, 10, 1), "not a statement"),
        (5, 7, "CHASE_upper.csv", dt.datetime(2022, 2, 28, 10, 2), CARD),
    ]
    spark.createDataFrame(files, FILE_SCHEMA).write.parquet(f"{root}/statement_files.parquet")
    spark.createDataFrame(rules_rows(), RULE_SCHEMA).write.parquet(f"{root}/category_rules.parquet")
    raw = [(STAMP, d, desc, amt, 7) for d, desc, amt, _, _ in LEDGER]
    spark.createDataFrame(raw, "dwh_insert_date TIMESTAMP_NTZ, date STRING, description STRING, amount STRING, account_id BIGINT").write.parquet(
        f"{root}/raw_postings.parquet"
    )
    rollups = [("general_categories", 1, "CAR", "NEEDS"), ("needs_vs_wants", 1, "CAR", "NEEDS"), ("needs_vs_wants", 2, "CAR", "WANTS")]
    spark.createDataFrame(rollups, "rollup STRING, position INT, category STRING, target STRING").write.parquet(
        f"{root}/category_rollups.parquet"
    )
    return root


def test_layouts_and_picking(spark, folder):
    got = {r["file_id"]: r["layout"] for r in statements.detect_statement_layout(spark, folder).collect()}
    assert got == {1: "card", 2: "checking", 3: "preamble", 4: "unknown", 5: "card"}
    picked = {r["file_id"]: r["family"] for r in statements.discover_statement_files(spark, folder).collect()}
    assert picked == {1: "card_or_checking", 2: "card_or_checking", 3: "preamble", 4: "card_or_checking"}


def test_ledger_and_both_packs(spark, folder):
    batch = statements.build_ledger(spark, folder, batch_ts=STAMP)
    rows = {(r["date"], r["description"], str(r["amount"])) for r in batch.collect()}
    assert rows == {(d, desc, amt) for d, desc, amt, _, _ in LEDGER}
    assert batch.count() == 10
    for pack, idx in (("plain", 3), ("full", 4)):
        rules = R.load_pack(spark.read.parquet(f"{folder}/category_rules.parquet"), pack)
        labelled = R.classify(batch, rules, amount="amount", bank_category="bank_category")
        got = {(r["description"], r["category"]) for r in labelled.collect()}
        assert got == {(row[1], row[idx]) for row in LEDGER}, pack


def test_rejects_and_checks(spark, folder):
    rej = {(r["file_id"], r["line_no"], r["reason"]) for r in statements.statement_rejects(spark, folder).collect()}
    assert rej == {(3, 8, "missing_amount"), (4, None, "unknown_layout")}
    pre = statements.preamble_totals_check(spark, folder).collect()[0]
    assert pre["credits_stated"] == Decimal("2500.00") and pre["credits_rows"] == Decimal("2500.00")
    assert pre["debits_rows"] == Decimal("-1209.00") and pre["ok"] is True
    chk = statements.checking_balance_check(spark, folder).collect()[0]
    assert (chk["lines"], chk["breaks"], chk["ok"]) == (2, 0, True)
    dup = statements.collapsed_duplicate_transactions(spark, folder).collect()
    assert [(r["description"], r["occurrences"], r["files"]) for r in dup] == [("Corner Coffee", 2, 1)]


def test_monthly_report(spark, folder):
    got = [tuple(r) for r in spending.monthly_spend_report(spark, folder, pack="plain", exclude=("TRANSFER",)).collect()]
    assert got[0] == (None, None, "UNCLASSIFIED", Decimal("-4.00"))
    assert set(got) == {
        (None, None, "UNCLASSIFIED", Decimal("-4.00")),
        (2022, 1, "BILL PAYMENT", Decimal("300.00")),
        (2022, 1, "INCOME", Decimal("2500.00")),
        (2022, 1, "RESTAURANT/COFFEE", Decimal("-24.50")),
        (2022, 1, "UNCLASSIFIED", Decimal("50.00")),
        (2022, 2, "CAR", Decimal("15.00")),
        (2022, 2, "CHARITY", Decimal("-5.00")),
    }
    total = sum(r[3] for r in got)
    transfers = Decimal("-200.00") + Decimal("-1200.00")
    assert total + transfers == sum(Decimal(a) for _, _, a, _, _ in LEDGER)


def test_incremental_sequence(spark, folder):
    """Card file adds 4; all files add 6 more; again adds none; a case/format variant adds none."""
    files = spark.read.parquet(f"{folder}/statement_files.parquet")
    rules = R.load_pack(spark.read.parquet(f"{folder}/category_rules.parquet"), "plain")
    tables = ledger_load.LedgerTables(TableStore(spark, tempfile.mkdtemp(prefix="ledgerloom-inc-")))
    tables.ensure()
    t1, t2, t3, t4 = (dt.datetime(2022, 3, d) for d in (1, 2, 3, 4))
    first = ledger_load.run_incremental_load(tables, files.where("file_id = 1"), rules, t1)
    assert first.count() == 4
    second = ledger_load.run_incremental_load(tables, files.where("file_id in (1, 2, 3)"), rules, t2)
    assert second.count() == 6
    assert tables.raw().where(F.col("dwh_insert_date") == F.lit(t1.isoformat(" ")).cast("timestamp_ntz")).count() == 4
    assert ledger_load.run_incremental_load(tables, files.where("file_id in (1, 2, 3)"), rules, t3).count() == 0
    variant = CARD.replace("Corner Coffee,Food & Drink,Sale,-4.50", "CORNER COFFEE,Food & Drink,Sale,-4.5")
    extra = spark.createDataFrame([(9, 7, "chase_again.csv", t4, variant)], FILE_SCHEMA)
    assert ledger_load.run_incremental_load(tables, extra, rules, t4).count() == 0
    assert tables.raw().count() == 10 and tables.curated().count() == 10


def test_resume_after_half_written_curated(spark, folder):
    files = spark.read.parquet(f"{folder}/statement_files.parquet")
    rules = R.load_pack(spark.read.parquet(f"{folder}/category_rules.parquet"), "plain")
    straight = ledger_load.LedgerTables(TableStore(spark, tempfile.mkdtemp(prefix="ledgerloom-a-")))
    straight.ensure()
    ledger_load.run_incremental_load(straight, files, rules, dt.datetime(2022, 3, 5))
    stopped = ledger_load.LedgerTables(TableStore(spark, tempfile.mkdtemp(prefix="ledgerloom-b-")))
    stopped.ensure()
    ledger_load.append_new_raw(stopped, files, dt.datetime(2022, 3, 5))
    mark = ledger_load.high_water_mark(stopped.curated())
    classified = ledger_load.curate(ledger_load.rows_to_curate(stopped, mark), rules)
    stopped.append_curated(classified.where(F.col("description").startswith("B")))
    ledger_load.run_incremental_load(stopped, files, rules, dt.datetime(2022, 3, 5))

    def rows(t):
        return sorted(tuple(r) for r in ledger_load.curated_table(t).collect())

    assert rows(stopped) == rows(straight)
    assert len(rows(straight)) == 10


def payload(items):
    return json.dumps({"items": items, "limit": 50, "next": None})


def item(played_at, song, album, album_artists, track_artists):
    return {
        "played_at": played_at,
        "track": {
            "id": song,
            "name": song.upper(),
            "duration_ms": 1000,
            "popularity": 5,
            "external_urls": {"web": f"https://example.test/{song}"},
            "artists": [{"id": a, "name": n, "external_urls": {"web": f"https://example.test/{a}"}} for a, n in track_artists],
            "album": {
                "id": album,
                "name": album.upper(),
                "release_date": "1999",
                "total_tracks": 3,
                "external_urls": {"web": f"https://example.test/{album}"},
                "artists": [{"id": a} for a in album_artists],
            },
        },
    }


@pytest.fixture(scope="module")
def plays_folder(spark):
    root = tempfile.mkdtemp(prefix="ledgerloom-plays-")
    items = [
        item("2022-11-06T06:30:00.123Z", "s1", "al1", ["ar1"], [("ar1", "One"), ("ar2", "Two")]),
        item("2022-11-06T05:30:00.956Z", "s1", "al1", ["ar1"], [("ar1", "One"), ("ar2", "Two")]),
        item("2022-07-19T14:03:07Z", "s2", "al2", ["various"], [("ar2", "Renamed")]),
    ]
    rows = [
        (1, 42, dt.datetime(2022, 11, 6, 7, 0), payload(items)),
        (2, 42, dt.datetime(2022, 11, 6, 8, 0), payload([])),
        (3, 42, dt.datetime(2022, 11, 6, 9, 0), '{"items": [{"played_at": "2022-'),
        (4, 42, dt.datetime(2022, 11, 6, 10, 0), None),
        (5, 42, dt.datetime(2022, 11, 6, 11, 0), payload(items)),
    ]
    spark.createDataFrame(rows, "payload_id BIGINT, listener_id BIGINT, fetched_at TIMESTAMP_NTZ, body STRING").write.parquet(
        f"{root}/play_payloads.parquet"
    )
    return root


def test_play_keys_and_star(spark, plays_folder):
    plays = listening.flatten_plays(spark, plays_folder).where("payload_id = 1").orderBy("position").collect()
    assert [p["unique_identifier"] for p in plays] == ["s1-1667698200", "s1-1667698200", "s2-1658224987"]
    assert plays[0]["date_time_played"] == dt.datetime(2022, 11, 6, 1, 30, 0, 123000)
    assert plays[2]["date_time_played"] == dt.datetime(2022, 7, 19, 10, 3, 7)
    fact = listening.load_listening_star(spark, plays_folder).collect()
    assert len(fact) == 2
    kept = [r for r in fact if r["song_id"] == "s1"][0]
    assert kept["date_time_played"] == dt.datetime(2022, 11, 6, 1, 30, 0, 123000)
    star = listening.listening_star(spark, plays_folder)
    assert star.albums.count() == 2
    artists = {r["artist_id"]: r["name"] for r in star.artists.collect()}
    assert artists == {"ar1": "One", "ar2": "Two"}
    orphans = [tuple(r) for r in listening.orphan_fact_artists(spark, plays_folder).collect()]
    assert orphans == [("various", 1, 1)]
    assert len(listening.listening_star(spark, plays_folder, zone="UTC").fact.collect()) == 3
    collisions = listening.play_key_collisions(spark, plays_folder).collect()
    assert [(r["unique_identifier"], r["plays"]) for r in collisions] == [("s1-1667698200", 2)]


def test_payload_validation(spark, plays_folder):
    got = {r["payload_id"]: (r["status"], r["items"], r["duplicate_of"]) for r in listening.payload_validation(spark, plays_folder).collect()}
    assert got == {1: ("ok", 3, None), 2: ("empty", 0, None), 3: ("malformed", None, None), 4: ("null_body", None, None), 5: ("ok", 3, 1)}


def test_contacts(spark):
    root = tempfile.mkdtemp(prefix="ledgerloom-contacts-")
    people = [("Ann", "Lee", "x", "y", "z", "c", "s", "01234", "555", "556", "ann@example.test", "w"),
              ("Bo", "Roy", "x", "y", "z", "c", "s", "12345-6789", "557", "558", "  ", "w")]
    cols = "first_name STRING, last_name STRING, company_name STRING, address STRING, city STRING, county STRING, state STRING, zip STRING, phone1 STRING, phone2 STRING, email STRING, web STRING"
    spark.createDataFrame(people, cols).write.parquet(f"{root}/roster_people.parquet")
    blocks = [(1, 0, "Ann Lee\nJuly 1"), (1, 1, "Ann Roy\nJuly 1"), (1, 2, " leading space"), (1, 3, None), (1, 4, "Solo")]
    spark.createDataFrame(blocks, "page_id BIGINT, position INT, text STRING").write.parquet(f"{root}/greeting_blocks.parquet")
    roster = contacts.contact_roster(spark, root).collect()
    assert roster[0]["zip"] == "01234" and roster[1]["zip"] == "12345-6789"
    comp = contacts.roster_completeness(spark, root).collect()[0]
    assert (comp["rows"], comp["email_filled"], comp["zip_filled"], comp["complete"]) == (2, 1, 2, False)
    firsts = {r["position"]: r["first_name"] for r in contacts.greeting_first_names(spark, root).collect()}
    assert firsts == {0: "Ann", 1: "Ann", 2: "", 3: None, 4: "Solo"}
    table = contacts.greeting_table(spark, root, names=["Ann"]).collect()
    assert [(r["first_name"], r["position"], r["message"]) for r in table] == [("Ann", 1, "Happy Birthday Ann!")]
