"""Laws the jobs must keep, checked on the stored tables against plain-Python versions."""

from __future__ import annotations

import datetime as dt
import json
import os
import re
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerloom.functions import expressions as X
from ledgerloom.operators import rules as R
from ledgerloom.plans import ledger_load, listening, spending, suggest
from ledgerloom.sources import tables as T
from ledgerloom.streaming import plays as stream_plays
from ledgerloom.streaming import statements as stream_statements

NUMBER = re.compile(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$")


def amount(text):
    if text is None:
        return None
    t = re.sub(r"[,\s]", "", text)
    if not NUMBER.match(t):
        return None
    return Decimal(t).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def like(text, pattern):
    if text is None:
        return False
    rx = "^" + ".*".join(re.escape(p) for p in pattern.upper().split("%")) + "$"
    return re.match(rx, text.upper(), re.S) is not None


def first_match(rules, description, amt, bank=None):
    for r in rules:
        ok = True
        if r.pattern is not None and not like(description, r.pattern):
            ok = False
        if ok and r.sign is not None:
            ok = amt is not None and ((r.sign == 1 and amt > 0) or (r.sign == -1 and amt < 0))
        if ok and r.excludes:
            ok = description is not None and not any(like(description, e) for e in r.excludes if e is not None)
        if ok and r.bank_category is not None:
            ok = bank == r.bank_category
        if ok:
            return r.label
    return "UNCLASSIFIED"


@pytest.mark.parametrize("pack", ["incremental", "monthly", "stateless"])
def test_classifier_agrees_with_a_plain_loop(spark, sf001, pack):
    rules = R.load_pack(T.category_rules(spark, sf001), pack)
    raw = pq.read_table(os.path.join(sf001, "raw_postings.parquet")).to_pylist()
    want = Counter((r["description"], r["amount"], first_match(rules, r["description"], amount(r["amount"]))) for r in raw)
    df = R.classify(T.raw_postings(spark, sf001).withColumn("amt", X.parse_amount("amount")), rules, amount="amt")
    got = Counter((r["description"], r["amount"], r["category"]) for r in df.collect())
    assert got == want


def test_results_do_not_depend_on_partitioning(spark, sf001):
    a = sorted((tuple(r) for r in spending.monthly_spend_report(spark, sf001).collect()), key=repr)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = sorted((tuple(r) for r in spending.monthly_spend_report(spark, sf001).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b


def test_monthly_totals_plus_exclusions_equal_the_ledger(spark, sf001):
    rules = R.load_pack(T.category_rules(spark, sf001), "monthly")
    classified = spending.classify_rows(spending.parsed_raw(T.raw_postings(spark, sf001)), rules)
    total = classified.agg(F.sum("amount")).collect()[0][0]
    excluded = classified.where(F.col("category") == spending.EXTERNAL_TRANSFER).agg(F.sum("amount")).collect()[0][0] or 0
    report = spending.monthly_spend_report(spark, sf001).agg(F.sum("amount_sum")).collect()[0][0]
    assert report + excluded == total
    by_account = spending.monthly_spend_by_account(spark, sf001).agg(F.sum("amount_sum")).collect()[0][0]
    assert by_account == report


def test_insert_new_transactions_laws(spark, sf0001):
    ts = dt.datetime(2031, 1, 1)
    appended = ledger_load.insert_new_transactions(spark, sf0001, batch_ts=ts).collect()
    keys = [(r["account_id"], r["date"], r["description"].upper(), r["amount"]) for r in appended]
    assert len(keys) == len(set(keys))
    raw = pq.read_table(os.path.join(sf0001, "raw_postings.parquet")).to_pylist()
    stored = {(r["account_id"], r["date"], (r["description"] or "").upper(), amount(r["amount"])) for r in raw if r["description"]}
    assert not set(keys) & stored
    streamed = stream_statements.stream_statements(spark, sf0001).collect()
    assert {(r["account_id"], r["date"], r["description_upper"], r["amount"]) for r in streamed} == set(keys)


def test_rerun_appends_nothing(spark, sf0001):
    tables = ledger_load.LedgerTables.over(spark, sf0001)
    files = T.statement_files(spark, sf0001)
    rules = R.load_pack(T.category_rules(spark, sf0001), "incremental")
    ts = dt.datetime(2031, 2, 1, 0, 0, 0, 123456)
    first = ledger_load.run_incremental_load(tables, files, rules, ts).count()
    assert first > 0
    assert ledger_load.run_incremental_load(tables, files, rules, ts).count() == 0


def test_replay_appends_the_same_keys_as_one_load(spark, sf0001):
    files = T.statement_files(spark, sf0001)
    rules = R.load_pack(T.category_rules(spark, sf0001), "incremental")
    daily = ledger_load.LedgerTables.over(spark, sf0001)
    ledger_load.replay_days(daily, files, rules)
    one = ledger_load.LedgerTables.over(spark, sf0001)
    ledger_load.run_incremental_load(one, files, rules, ledger_load.load_batch_ts(one, files))

    def appended(t):
        rows = t.raw_appended().select("account_id", "date", F.upper("description"), "amount").collect()
        return Counter(tuple(r) for r in rows)

    assert appended(daily) == appended(one)
    assert sum(appended(one).values()) > 0


def python_star(tables_dir):
    rows = sorted(pq.read_table(os.path.join(tables_dir, "play_payloads.parquet")).to_pylist(), key=lambda r: (r["fetched_at"], r["payload_id"]))
    keys = {}
    for p in rows:
        try:
            body = json.loads(p["body"]) if p["body"] else None
        except ValueError:
            body = None
        if not isinstance(body, dict) or not isinstance(body.get("items"), list):
            continue
        for it in body["items"]:
            track = (it or {}).get("track") or {}
            sid, played = track.get("id"), (it or {}).get("played_at")
            if sid is None or played is None:
                continue
            m = re.match(r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2})(\.\d+)?Z$", played)
            if not m:
                continue
            utc = dt.datetime.fromisoformat(m.group(1) + (m.group(2) or "")).replace(tzinfo=dt.timezone.utc)
            from zoneinfo import ZoneInfo

            local = utc.astimezone(ZoneInfo("America/New_York")).replace(tzinfo=None)
            epoch = int((local - dt.datetime(1970, 1, 1)).total_seconds() // 1)
            keys.setdefault((p["listener_id"], f"{sid}-{epoch}"), (track.get("popularity"), local))
    return keys


def test_star_fact_matches_a_plain_reading(spark, sf001):
    want = python_star(sf001)
    fact = listening.listening_star(spark, sf001).fact.collect()
    got = {(r["listener_id"], r["unique_identifier"]): (r["popularity"], r["date_time_played"]) for r in fact}
    assert got == want


def test_stream_plays_gives_each_key_once(spark, sf0001):
    batch = {(r[0], r[1]) for r in listening.load_listening_star(spark, sf0001).select("listener_id", "unique_identifier").collect()}
    streamed = stream_plays.stream_plays(spark, sf0001).select("listener_id", "unique_identifier").collect()
    assert len(streamed) == len(batch)
    assert {(r[0], r[1]) for r in streamed} == batch


def test_replay_polls_equal_the_star(spark, sf001):
    fact = {(r[0], r[1]) for r in listening.load_listening_star(spark, sf001).select("listener_id", "unique_identifier").collect()}
    replay = listening.replay_play_polls(spark, sf001).collect()
    assert {(r["listener_id"], r["unique_identifier"]) for r in replay} == fact
    assert all(r["first_payload_id"] is not None for r in replay)


def test_suggestions_hold_up_on_held_out_labels(spark, sf001):
    cur = T.ledger_entries(spark, sf001).where(F.col("description").isNotNull() & F.col("category").isNotNull())
    cur = cur.withColumn("fold", F.abs(F.xxhash64("description")) % 5)
    model = suggest.train(cur.where("fold <> 0"))
    held = cur.where("fold = 0").select(F.upper(F.trim(F.regexp_replace("description", r"\s+", " "))).alias("norm_description"), "category")
    truth = held.groupBy("norm_description").agg(F.mode("category").alias("truth"))
    scored = truth.join(suggest.suggest(model, truth), "norm_description", "left")
    acc = scored.agg(F.avg((F.col("suggested_category") == F.col("truth")).cast("double"))).collect()[0][0]
    assert acc > 0.6


def test_approximations_within_bounds(spark, sf001):
    reach = listening.approx_track_reach(spark, sf001)
    exact = listening.listening_star(spark, sf001).fact.groupBy("song_id").agg(F.count_distinct("listener_id").alias("x"))
    worst = reach.join(exact, "song_id").agg(F.max(F.abs(F.col("listeners") - F.col("x")) / F.col("x"))).collect()[0][0]
    assert worst <= 0.05
    q = spending.approx_spend_quantiles(spark, sf001).collect()
    rules = R.load_pack(T.category_rules(spark, sf001), "incremental")
    vals = {}
    for r in spending.classify_rows(spending.parsed_raw(T.raw_postings(spark, sf001)), rules).where("amount < 0").collect():
        vals.setdefault(r["category"], []).append(float(-r["amount"]))
    for row in q:
        v = sorted(vals[row["category"]])
        for p, est in ((0.5, row["p50"]), (0.9, row["p90"]), (0.99, row["p99"])):
            import math

            exact_q = v[max(0, math.ceil(p * len(v)) - 1)]
            assert abs(est - exact_q) <= 0.02 * abs(exact_q) + 1e-9, (row["category"], p)


def test_sessions_match_a_plain_sessionizer(spark, sf001):
    fact = listening.listening_star(spark, sf001).fact.select("listener_id", "played_at_utc").collect()
    by_listener = {}
    for r in fact:
        by_listener.setdefault(r["listener_id"], []).append(r["played_at_utc"])
    want = Counter()
    gap = dt.timedelta(minutes=30)
    for lid, times in by_listener.items():
        times.sort()
        start, last, n = times[0], times[0], 1
        for t in times[1:]:
            if t - last >= gap:
                want[(lid, start, last, n)] += 1
                start, n = t, 0
            last, n = t, n + 1
        want[(lid, start, last, n)] += 1
    got = Counter(
        (r["listener_id"], r["first_played_at"], r["last_played_at"], r["plays"]) for r in listening.listening_sessions(spark, sf001).collect()
    )
    assert got == want


def test_one_pass_replay_equals_day_by_day_runs(spark, sf0001):
    files = T.statement_files(spark, sf0001)
    rules = R.load_pack(T.category_rules(spark, sf0001), "incremental")
    looped = ledger_load.LedgerTables.over(spark, sf0001)
    ledger_load.replay_days(looped, files, rules)
    once = ledger_load.LedgerTables.over(spark, sf0001)
    ledger_load.replay_days_at_once(once, files, rules)

    def raw(t):
        return Counter(tuple(r) for r in t.raw_appended().select("dwh_insert_date", "account_id", "date", "description", "amount").collect())

    def cur(t):
        return Counter(tuple(r) for r in t.curated_appended().select(*ledger_load.CURATED_COLS).collect())

    assert raw(once) == raw(looped)
    assert cur(once) == cur(looped)
    assert sum(cur(once).values()) > 0
    assert once.recorded_mark() == looped.recorded_mark()
