"""Bank statement downloads: picking files, telling layouts apart, parsing lines.

Each landed file is one row whose ``body`` holds the whole file text. A file
is a natural unit of work (a statement is small), so the layout is detected
on the row itself from its header lines, and the body is then exploded into
numbered lines. Every line is parsed once with the CSV parser (``from_csv``,
doubled quotes as escapes) into seven text fields; the layout says which field
is which. Nothing is inferred and no file's header is applied to another file.

Layouts, told apart by the header:

* ``card``: ``Transaction Date,Post Date,Description,Category,Type,Amount,Memo``
* ``checking``: ``Details,Posting Date,Description,Amount,Type,Balance,Check or Slip #``
* ``preamble``: six summary lines starting ``Description,,Summary Amt.``, then
  ``Date,Description,Amount,Running Bal.`` on line 7.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import expressions as X

# Header lines of the three statement layouts, exactly as the banks write them.
CARD_HEADER = "Transaction Date,Post Date,Description,Category,Type,Amount,Memo"
CHECKING_HEADER = "Details,Posting Date,Description,Amount,Type,Balance,Check or Slip #"
PREAMBLE_FIRST = "Description,,Summary Amt."
PREAMBLE_HEADER = "Date,Description,Amount,Running Bal."
# Bank category given to rows of layouts that have no category column.
NO_BANK_CATEGORY = "None"

# File-name rule: card or checking downloads contain one of these words...
CARD_OR_CHECKING_WORDS = ("chase", "Chase")
# ...and preamble downloads contain this one. Matching is case-sensitive.
PREAMBLE_WORDS = ("stmt",)

FIELDS = "c0 STRING, c1 STRING, c2 STRING, c3 STRING, c4 STRING, c5 STRING, c6 STRING"
CSV_OPTIONS = {"escape": '"', "quote": '"'}

# A byte-order mark at the very start of a body.
BOM_AT_START = "^\ufeff"



def family_of(file_name: Column) -> Column:
    """``card_or_checking``, ``preamble`` or NULL from the file name alone."""
    cc = None
    for w in CARD_OR_CHECKING_WORDS:
        c = file_name.contains(w)
        cc = c if cc is None else cc | c
    pre = None
    for w in PREAMBLE_WORDS:
        c = file_name.contains(w)
        pre = c if pre is None else pre | c
    return F.when(cc, F.lit("card_or_checking")).when(pre, F.lit("preamble"))


def discover(files: DataFrame) -> DataFrame:
    """Files a ledger load reads, by the file-name rule, with their bank family."""
    return files.withColumn("family", family_of(F.col("file_name"))).where(F.col("family").isNotNull())


def _clean_line(c: Column) -> Column:
    return F.regexp_replace(c, "\r$", "")


def _blank(c: Column) -> Column:
    return F.trim(F.regexp_replace(c, r"\s", " ")) == ""


def with_layout(files: DataFrame) -> DataFrame:
    """Adds ``lines`` (the body split on LF, CR and byte-order mark removed), ``layout`` and ``header_line``.

    Splitting on ``CR? LF`` and trimming the body's leading byte-order mark
    are plain string functions, so the whole step stays in generated code.
    """
    text = F.regexp_replace(F.col("body"), BOM_AT_START, "")
    staged = files.withColumn(
        "lines", F.when(F.col("body").isNotNull(), F.split(text, r"\r?\n")).otherwise(F.array().cast("array<string>"))
    )
    l1 = _clean_line(F.get(F.col("lines"), 0))
    l7 = _clean_line(F.get(F.col("lines"), 6))
    any_text = F.regexp_replace(text, r"\s", "") != ""
    layout = (
        F.when(l1 == F.lit(CARD_HEADER), F.lit("card"))
        .when(l1 == F.lit(CHECKING_HEADER), F.lit("checking"))
        .when((l1 == F.lit(PREAMBLE_FIRST)) & (l7 == F.lit(PREAMBLE_HEADER)), F.lit("preamble"))
        .when(~F.coalesce(any_text, F.lit(False)), F.lit("empty"))
        .otherwise(F.lit("unknown"))
    )
    header = F.when(layout == "preamble", F.lit(7)).when(layout.isin("card", "checking"), F.lit(1))
    return staged.withColumn("layout", layout).withColumn("header_line", header)


def detect_layout(files: DataFrame) -> DataFrame:
    """Per file: its layout and the number of non-blank data lines after the header."""
    staged = with_layout(files)
    data_lines = F.size(
        F.filter(F.col("lines"), lambda l, i: ((i + 1) > F.col("header_line")) & ~_blank(l))
    )
    return staged.select(
        "file_id",
        "file_name",
        "layout",
        F.when(F.col("header_line").isNotNull(), data_lines).otherwise(F.lit(0)).cast("bigint").alias("data_lines"),
    )


def data_lines(files: DataFrame) -> DataFrame:
    """One row per non-blank data line of every card, checking or preamble file, parsed into fields.

    Columns: file_id, account_id, file_name, landed_at, layout, line_no and
    the text fields ``date``, ``description``, ``bank_category``,
    ``amount_text`` and ``balance_text`` (checking and preamble running
    balance), plus ``amount`` parsed.
    """
    staged = with_layout(files).where(F.col("header_line").isNotNull())
    exploded = staged.select(
        "file_id",
        "account_id",
        "file_name",
        "landed_at",
        "layout",
        "header_line",
        F.posexplode("lines").alias("pos", "raw_line"),
    ).withColumn("line", _clean_line(F.col("raw_line"))).where(((F.col("pos") + 1) > F.col("header_line")) & ~_blank(F.col("line")))
    parsed = exploded.select(
        "file_id",
        "account_id",
        "file_name",
        "landed_at",
        "layout",
        (F.col("pos") + 1).cast("int").alias("line_no"),
        F.from_csv(F.col("line"), FIELDS, CSV_OPTIONS).alias("f"),
    )
    lay = F.col("layout")

    def pick(card: str | None, checking: str | None, preamble: str | None) -> Column:
        def field(name: str | None) -> Column:
            return F.col(f"f.{name}") if name else F.lit(None).cast("string")

        return F.when(lay == "card", field(card)).when(lay == "checking", field(checking)).otherwise(field(preamble))

    bank = F.when(lay == "card", F.when(~_blank(F.col("f.c3")), F.col("f.c3"))).otherwise(F.lit(NO_BANK_CATEGORY))
    out = parsed.select(
        "file_id",
        "account_id",
        "file_name",
        "landed_at",
        "layout",
        "line_no",
        pick("c0", "c1", "c0").alias("date"),
        pick("c2", "c2", "c1").alias("description"),
        bank.alias("bank_category"),
        pick("c5", "c3", "c2").alias("amount_text"),
        pick(None, "c5", "c3").alias("balance_text"),
    )
    return out.withColumn("amount", X.parse_amount("amount_text"))


def parsed_rows(lines: DataFrame, layout: str) -> DataFrame:
    """Typed transaction rows of one layout, as the parse reports return them."""
    return lines.where(F.col("layout") == F.lit(layout)).select(
        "file_id", "account_id", "line_no", "date", "description", "bank_category", "amount"
    )


def reject_reason(lines: DataFrame) -> Column:
    """Why a data line cannot enter the ledger: missing_field, missing_amount, bad_amount, or NULL."""
    return (
        F.when(X.is_blank("date") | X.is_blank("description"), F.lit("missing_field"))
        .when(X.is_blank("amount_text"), F.lit("missing_amount"))
        .when(F.col("amount").isNull(), F.lit("bad_amount"))
    )


def complete_rows(lines: DataFrame) -> DataFrame:
    """Data lines with date, description and a readable amount present."""
    return lines.where(reject_reason(lines).isNull())
