"""Scalar column expressions shared by the ledger and listening jobs.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation. Parsers return NULL instead of failing, which keeps jobs
running under ANSI mode when the input is dirty.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
MONEY_SUM = "decimal(28,2)"

# Transaction dates are month/day/four-digit year, leading zeros optional.
US_DATE_SHAPE = r"^\d{1,2}/\d{1,2}/\d{4}$"
US_DATE_FORMAT = "M/d/yyyy"
# Curated load stamps are stored as text: date, time, optional fraction.
STAMP_TEXT_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?$"
STAMP_TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss"
# Play times are ISO-8601 UTC text, with or without a fraction.
ISO_UTC_SHAPE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z$"


def epoch_ntz() -> Column:
    """1970-01-01 00:00:00 as TIMESTAMP_NTZ."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def amount_text_clean(c: str | Column) -> Column:
    """Amount text with thousands commas and white space removed."""
    return F.regexp_replace(col(c), r"[,\s]", "")


def parse_amount(c: str | Column) -> Column:
    """Signed amount text such as ``-4.5`` or ``1,250.00`` to DECIMAL(18,2); NULL if unreadable."""
    return amount_text_clean(c).try_cast(MONEY)


def is_blank(c: str | Column) -> Column:
    """True for NULL, empty or white-space-only text."""
    c = col(c)
    return c.isNull() | (F.trim(F.regexp_replace(c, r"\s", " ")) == "")


def parse_us_date(c: str | Column) -> Column:
    """``M/d/yyyy`` text to a DATE; impossible dates and two-digit years give NULL."""
    c = col(c)
    return F.when(c.rlike(US_DATE_SHAPE), F.try_to_date(c, US_DATE_FORMAT))


def norm_text(c: str | Column) -> Column:
    """Upper-cased text with white-space runs made one space and the ends trimmed."""
    return F.upper(F.trim(F.regexp_replace(col(c), r"\s+", " ")))


def amount_sign(amount: str | Column) -> Column:
    """1, -1 or 0 for a parsed amount; NULL when the amount is NULL."""
    return F.sign(col(amount)).cast("int")


def ntz_to_instant(c: str | Column) -> Column:
    """A UTC wall-clock TIMESTAMP_NTZ as an instant (TIMESTAMP), independent of the session zone."""
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", epoch_ntz(), col(c)))


def instant_to_utc_ntz(c: str | Column) -> Column:
    """An instant as UTC wall clock (TIMESTAMP_NTZ), independent of the session zone."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(col(c)), epoch_ntz())


def as_utc_ntz(c: Column, data_type) -> Column:
    """Normalise a stored stamp column to UTC wall clock whatever its timestamp flavour."""
    if data_type.typeName() == "timestamp":
        return instant_to_utc_ntz(c)
    return c


def parse_stamp_text(c: str | Column) -> Column:
    """Load stamp text ``yyyy-MM-dd HH:mm:ss[.fraction]`` to UTC wall clock; NULL if malformed."""
    c = col(c)
    return F.when(c.rlike(STAMP_TEXT_SHAPE), c.try_cast("timestamp_ntz"))


def stamp_text(c: str | Column) -> Column:
    """UTC wall clock as stored stamp text ``yyyy-MM-dd HH:mm:ss``, with ``.ffffff`` only when the stamp has a fraction."""
    c = col(c)
    return F.when(F.date_format(c, "SSSSSS") == "000000", F.date_format(c, STAMP_TEXT_FORMAT)).otherwise(
        F.date_format(c, STAMP_TEXT_FORMAT + ".SSSSSS")
    )


def parse_iso_utc(c: str | Column) -> Column:
    """ISO-8601 UTC text such as ``2022-11-06T06:30:00.123Z`` to UTC wall clock (TIMESTAMP_NTZ)."""
    c = col(c)
    return F.when(c.rlike(ISO_UTC_SHAPE), F.regexp_replace(c, "Z$", "").try_cast("timestamp_ntz"))


def to_local_time(utc_ntz: str | Column, zone: str) -> Column:
    """UTC wall clock to the wall clock of ``zone``, fraction kept, no zone attached."""
    if zone.upper() == "UTC":
        return col(utc_ntz)
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), col(utc_ntz))


def wall_clock_epoch(local_ntz: str | Column) -> Column:
    """Whole seconds from 1970-01-01 00:00:00 to a wall clock read as if it were UTC, rounded down."""
    micros = F.timestamp_diff("MICROSECOND", epoch_ntz(), col(local_ntz))
    return F.floor(micros / F.lit(1_000_000)).cast("bigint")


def play_key(song_id: str | Column, local_ntz: str | Column) -> Column:
    """Song id, a hyphen, then the wall-clock epoch; NULL when either part is NULL."""
    return F.concat(col(song_id), F.lit("-"), wall_clock_epoch(local_ntz).cast("string"))


def period_year(d: str | Column) -> Column:
    return F.year(col(d)).cast("int")


def period_month(d: str | Column) -> Column:
    return F.month(col(d)).cast("int")


def ntz_literal(value) -> Column:
    """A Python datetime taken as UTC wall clock, as a TIMESTAMP_NTZ literal (no zone conversion)."""
    if value.tzinfo is not None:
        import datetime as _dt

        value = value.astimezone(_dt.timezone.utc).replace(tzinfo=None)
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
