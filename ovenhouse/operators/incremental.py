"""Incremental scans driven by a target table's own high-water mark.

Marks are UTC epoch microseconds, so they travel between jobs as plain
integers and turn back into typed timestamp literals that Parquet scans can
push down.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ovenhouse.functions import utc_midnight_days_before


def high_water_mark(df: DataFrame | None, ts_col: str = "TT_INGESTION") -> int | None:
    """Largest stamp of ``df`` in epoch microseconds; None for a missing or empty table."""
    if df is None:
        return None
    return df.agg(F.max(F.unix_micros(F.col(ts_col)))).first()[0]


def mark_literal(micros: int) -> Column:
    return F.timestamp_micros(F.lit(micros))


def scan_incremental(df: DataFrame, ts_col: str, mark: int | None) -> DataFrame:
    """Rows stamped strictly after the mark (every row when there is no mark)."""
    return df if mark is None else df.where(F.col(ts_col) > mark_literal(mark))


def scan_lookback(df: DataFrame, ts_col: str, mark: int | None, days: int = 1) -> DataFrame:
    """Rows stamped strictly after 00:00 UTC of the day ``days`` before the mark's date."""
    if mark is None:
        return df
    return df.where(F.col(ts_col) > utc_midnight_days_before(mark_literal(mark), days))
