"""Statement parsing against a plain-Python reading of the same files (csv module)."""

from __future__ import annotations

import csv
import datetime as dt
import os
import re
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest

from ledgerloom.plans import statements as P

from sqlcompare import assert_same_rows, rows_of_spark

CARD = "Transaction Date,Post Date,Description,Category,Type,Amount,Memo"
CHECKING = "Details,Posting Date,Description,Amount,Type,Balance,Check or Slip #"
NUMBER = re.compile(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$")


def amount(text):
    if text is None:
        return None
    t = re.sub(r"[,\s]", "", text)
    if not NUMBER.match(t):
        return None
    return Decimal(t).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def blank(t):
    return t is None or t.strip() == ""


def split_lines(body):
    if body is None:
        return []
    ls = [x[:-1] if x.endswith("\r") else x for x in body.split("\n")]
    if ls and ls[0].startswith("\ufeff"):
        ls[0] = ls[0][1:]
    return ls


def layout(ls):
    l1 = ls[0] if ls else None
    l7 = ls[6] if len(ls) > 6 else None
    if l1 == CARD:
        return "card", 1
    if l1 == CHECKING:
        return "checking", 1
    if l1 == "Description,,Summary Amt." and l7 == "Date,Description,Amount,Running Bal.":
        return "preamble", 7
    if all(blank(x) for x in ls):
        return "empty", None
    return "unknown", None


def picked(name):
    return "chase" in name or "Chase" in name or "stmt" in name


def plain_reading(tables_dir):
    files = pq.read_table(os.path.join(tables_dir, "statement_files.parquet")).to_pylist()
    out = {"files": [], "lines": []}
    for f in files:
        ls = split_lines(f["body"])
        lay, header = layout(ls)
        n = sum(1 for i, x in enumerate(ls) if header and i + 1 > header and not blank(x))
        out["files"].append((f, lay, n))
        if not picked(f["file_name"]) or header is None:
            continue
        for i, x in enumerate(ls):
            if i + 1 <= header or blank(x):
                continue
            v = (next(csv.reader([x])) + [None] * 7)[:7]
            v = [None if s == "" else s for s in v]
            if lay == "card":
                d, desc, bank, amt = v[0], v[2], (None if blank(v[3]) else v[3]), v[5]
            elif lay == "checking":
                d, desc, bank, amt = v[1], v[2], "None", v[3]
            else:
                d, desc, bank, amt = v[0], v[1], "None", v[2]
            out["lines"].append(dict(file=f, layout=lay, line_no=i + 1, date=d, description=desc, bank=bank, amount_text=amt))
    return out


@pytest.fixture(scope="module")
def ref(sf001):
    return plain_reading(sf001)


def norm(rows):
    from sqlcompare import _norm

    return [tuple(_norm(x) for x in r) for r in rows]


def test_detect_layout(spark, sf001, ref):
    want = norm((f["file_id"], f["file_name"], lay, n) for f, lay, n in ref["files"])
    assert_same_rows(rows_of_spark(P.detect_statement_layout(spark, sf001)), want)


@pytest.mark.parametrize("lay", ["card", "checking", "preamble"])
def test_parse_layouts(spark, sf001, ref, lay):
    fn = {"card": P.parse_card_statements, "checking": P.parse_checking_statements, "preamble": P.parse_preamble_statements}[lay]
    want = norm(
        (x["file"]["file_id"], x["file"]["account_id"], x["line_no"], x["date"], x["description"], x["bank"], amount(x["amount_text"]))
        for x in ref["lines"]
        if x["layout"] == lay
    )
    assert_same_rows(rows_of_spark(fn(spark, sf001)), want)


def reason(x):
    if blank(x["date"]) or blank(x["description"]):
        return "missing_field"
    if blank(x["amount_text"]):
        return "missing_amount"
    if amount(x["amount_text"]) is None:
        return "bad_amount"
    return None


def test_rejects(spark, sf001, ref):
    want = [
        (f["file_id"], f["file_name"], None, "unknown_layout" if lay == "unknown" else "empty_file")
        for f, lay, _ in ref["files"]
        if picked(f["file_name"]) and lay in ("unknown", "empty")
    ]
    want += [(x["file"]["file_id"], x["file"]["file_name"], x["line_no"], reason(x)) for x in ref["lines"] if reason(x)]
    assert_same_rows(rows_of_spark(P.statement_rejects(spark, sf001)), norm(want))


def complete(ref):
    return [x for x in ref["lines"] if reason(x) is None]


def key(x):
    return (x["file"]["account_id"], x["date"], x["description"], x["bank"], amount(x["amount_text"]))


def test_build_ledger_and_collapsed(spark, sf001, ref):
    ts = dt.datetime(2030, 1, 2, 3, 4, 5)
    keys = Counter(key(x) for x in complete(ref))
    want = norm((ts,) + k for k in keys)
    assert_same_rows(rows_of_spark(P.build_ledger(spark, sf001, batch_ts=ts)), want)
    files = {}
    for x in complete(ref):
        files.setdefault(key(x), set()).add(x["file"]["file_id"])
    want_dup = norm(k + (c, len(files[k])) for k, c in keys.items() if c > 1)
    assert_same_rows(rows_of_spark(P.collapsed_duplicate_transactions(spark, sf001)), want_dup)


def test_checking_balance(spark, sf001, ref):
    by_file = {}
    for x in ref["lines"]:
        if x["layout"] == "checking":
            by_file.setdefault(x["file"]["file_id"], []).append(x)
    text = {}
    for f, lay, _ in ref["files"]:
        if lay == "checking" and picked(f["file_name"]):
            ls = split_lines(f["body"])
            text[f["file_id"]] = (f, ls)
    want = []
    for fid, (f, ls) in text.items():
        rows = sorted(by_file.get(fid, []), key=lambda r: r["line_no"])
        breaks, first = 0, None
        prev = None
        for i, r in enumerate(rows):
            v = (next(csv.reader([ls[r["line_no"] - 1]])) + [None] * 7)[:7]
            bal, amt = amount(v[5] or None), amount(r["amount_text"])
            if i > 0 and (bal is None or amt is None or prev is None or bal != prev + amt):
                breaks += 1
                first = first or r["line_no"]
            prev = bal
        want.append((fid, f["file_name"], len(rows), breaks, first, breaks == 0))
    assert_same_rows(rows_of_spark(P.checking_balance_check(spark, sf001)), norm(want))
