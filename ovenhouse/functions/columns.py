"""Scalar column functions shared by the layer jobs.

Timestamps are instants.  Calendar parts are taken in UTC from the epoch
microseconds, so a session configured with another time zone gets the same
partitions, date keys and lookback bounds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ovenhouse.schemas import LINE_MONEY, MONEY

MICROS_PER_DAY = 86_400_000_000

# An optional minus sign and digits, nothing else (\A and \z refuse a trailing newline).
INTEGER_TEXT = r"\A-?[0-9]+\z"
# A time of day written exactly as HH:MM:SS, hour 00-23, minute and second 00-59.
TIME_OF_DAY_TEXT = r"\A([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def normalize_text(col: Column | str) -> Column:
    """Upper-case with full Unicode mapping (ß becomes SS), then strip outer U+0020 spaces.

    Tabs and inner spaces survive; NULL stays NULL and '' stays ''.
    """
    return F.trim(F.upper(_c(col)))


def parse_int_text(col: Column | str) -> Column:
    """Integer from text after removing outer spaces; NULL unless it is ``-?digits`` fitting 32 bits."""
    text = F.trim(_c(col))
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("int"))


def hms_is_valid(col: Column | str) -> Column:
    """True when the text is exactly HH:MM:SS with a valid hour, minute and second; NULL text is not valid."""
    return F.coalesce(_c(col).rlike(TIME_OF_DAY_TEXT), F.lit(False))


def combine_date_time(date_col: Column | str, time_col: Column | str) -> Column:
    """The date at the given HH:MM:SS time of day as a UTC instant; NULL when either part is missing or invalid."""
    t = _c(time_col)
    seconds = (
        F.substring(t, 1, 2).cast("long") * 3600
        + F.substring(t, 4, 2).cast("long") * 60
        + F.substring(t, 7, 2).cast("long")
    )
    micros = F.unix_date(_c(date_col)).cast("long") * MICROS_PER_DAY + seconds * 1_000_000
    return F.when(hms_is_valid(t) & _c(date_col).isNotNull(), F.timestamp_micros(micros))


def _utc_days(ts: Column) -> Column:
    micros = F.unix_micros(ts)
    return ((micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("int")


def utc_date(col: Column | str) -> Column:
    """Calendar date of an instant in UTC."""
    return F.date_from_unix_date(_utc_days(_c(col)))


def utc_year(col: Column | str) -> Column:
    return F.year(utc_date(col))


def utc_month(col: Column | str) -> Column:
    return F.month(utc_date(col))


def utc_midnight_days_before(col: Column | str, days: int) -> Column:
    """00:00 UTC of the day ``days`` before the instant's UTC date (the reload lookback bound)."""
    return F.timestamp_micros((_utc_days(_c(col)) - F.lit(days)).cast("long") * MICROS_PER_DAY)


def date_key(col: Column | str) -> Column:
    """yyyymmdd integer of a date (or of a timestamp's UTC date)."""
    d = _c(col)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def date_key_to_date(col: Column | str) -> Column:
    """Inverse of :func:`date_key`."""
    k = _c(col)
    return F.make_date((k / 10000).cast("int"), ((k / 100).cast("int") % 100), k % 100)


def price_to_money(col: Column | str) -> Column:
    """A double price as exact money, rounded half up to cents."""
    return F.round(_c(col).try_cast("decimal(20,6)"), 2).try_cast(MONEY)


def line_value(quantity: Column | str, price: Column | str) -> Column:
    """Quantity times unit price, exact; NULL when either is NULL."""
    return (_c(quantity).cast("decimal(10,0)") * _c(price)).cast(LINE_MONEY)
