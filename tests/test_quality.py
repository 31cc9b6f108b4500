"""Data-quality checks on small invented dimensions and silver rows."""

import datetime as dt

import pytest

from ovenhouse.plans import quality

UTC = dt.timezone.utc
END = dt.datetime(9999, 1, 1, tzinfo=UTC)
T1, T2, T3 = (dt.datetime(2024, 1, d, tzinfo=UTC) for d in (1, 2, 3))
DIM = ("CD_PIZZA long, CD_DURABLE_PIZZA long, CD_SOURCE_PIZZA_CODE string, DT_EFFECTIVE_DATE timestamp, "
       "EXPIRATION_DATE timestamp, CURRENT_INDICATOR short")


def test_price_range_counts_nulls_apart(spark):
    from decimal import Decimal
    rows = [(Decimal(p) if p is not None else None,) for p in ["-1", "0", "0.01", "100", "100.01", None]]
    df = spark.createDataFrame(rows, "FT_PRICE decimal(12,2)")
    r = quality.check_price_range(df).first()
    assert (r.violations, r.null_values) == (3, 1)


def test_quantity_range_counts_nulls_apart(spark):
    df = spark.createDataFrame([(q,) for q in [0, 1, 10, 11, None]], "NR_QUANTITY int")
    r = quality.check_quantity_range(df).first()
    assert (r.check_name, r.lo, r.hi, r.violations, r.null_values) == ("quantity_range", 0, 10, 2, 1)


def test_single_current_counts_tied_active_versions(spark):
    dim = spark.createDataFrame([
        (1, 1, "a", T1, END, 1), (2, 1, "a", T1, END, 1),
        (3, 3, "b", T1, T2, 0), (4, 3, "b", T2, END, 1),
        (5, 5, "c", T1, T2, 0),
    ], DIM)
    r = quality.check_single_current(dim).first()
    assert (r.violations, r.no_current) == (1, 1)


def test_version_intervals_find_gaps_overlaps_and_open_ends(spark):
    dim = spark.createDataFrame([
        (1, 1, "good", T1, T2, 0), (2, 1, "good", T2, END, 1),
        (3, 3, "gap", T1, T2, 0), (4, 3, "gap", T3, END, 1),
        (5, 5, "tie", T1, T1, 0), (6, 5, "tie", T1, END, 1),
        (7, 7, "closed", T1, T2, 0),
    ], DIM)
    r = quality.check_version_intervals(dim).first()
    assert (r.products, r.versions, r.bad_products) == (4, 7, 3)


def test_gate_names_every_failed_check():
    report = [
        {"check_name": "price_range", "violations": 2, "null_values": 0, "passed": False},
        {"check_name": "quantity_range", "violations": 5, "null_values": 1, "passed": False},
        {"check_name": "single_current", "violations": 0, "null_values": None, "passed": True},
    ]
    with pytest.raises(quality.QualityGateError) as err:
        quality.enforce_gate(report, {"price_range": (0, 100), "quantity_range": (0, 10)})
    assert "price_range: 2 violations outside (0, 100]" in str(err.value)
    assert "quantity_range: 5 violations outside (0, 10]" in str(err.value)
    quality.enforce_gate(report[2:], {})
