"""Column expressions: text cleaning, strict parsing and UTC calendar parts.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them depends on the session time zone.
"""

from ovenhouse.functions.columns import (
    combine_date_time,
    date_key,
    date_key_to_date,
    hms_is_valid,
    line_value,
    normalize_text,
    parse_int_text,
    price_to_money,
    utc_date,
    utc_midnight_days_before,
    utc_month,
    utc_year,
)

__all__ = [
    "combine_date_time",
    "date_key",
    "date_key_to_date",
    "hms_is_valid",
    "line_value",
    "normalize_text",
    "parse_int_text",
    "price_to_money",
    "utc_date",
    "utc_midnight_days_before",
    "utc_month",
    "utc_year",
]
