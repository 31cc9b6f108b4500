"""Incremental scans at their bounds, and keys that do not depend on partitioning."""

import datetime as dt

from ovenhouse.operators.incremental import high_water_mark, scan_incremental, scan_lookback
from ovenhouse.plans.model import SalesWarehouse

UTC = dt.timezone.utc


def _micros(t):
    return int(t.timestamp() * 1_000_000)


def test_incremental_scan_is_strictly_after_the_mark(spark):
    mark = dt.datetime(2024, 1, 31, 10, 0, tzinfo=UTC)
    later = mark + dt.timedelta(microseconds=1)
    df = spark.createDataFrame([(1, mark), (2, later)], "k int, TT_INGESTION timestamp")
    assert high_water_mark(df) == _micros(later)
    assert [r.k for r in scan_incremental(df, "TT_INGESTION", _micros(mark)).collect()] == [2]
    assert scan_incremental(df, "TT_INGESTION", None).count() == 2
    assert high_water_mark(None) is None


def test_lookback_starts_after_midnight_of_the_previous_day(spark):
    mark = dt.datetime(2024, 2, 1, 10, 0, tzinfo=UTC)
    rows = [(1, dt.datetime(2024, 1, 31, 0, 0, 0, tzinfo=UTC)), (2, dt.datetime(2024, 1, 31, 0, 0, 1, tzinfo=UTC))]
    df = spark.createDataFrame(rows, "k int, TT_INGESTION timestamp")
    assert [r.k for r in scan_lookback(df, "TT_INGESTION", _micros(mark), 1).collect()] == [2]


def test_product_keys_do_not_depend_on_shuffle_partitions(spark, sf_small):
    def keys(partitions):
        spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
        try:
            dim = SalesWarehouse(spark, sf_small).dim_product
            return sorted((r.CD_SOURCE_PIZZA_CODE, r.DT_EFFECTIVE_DATE, r.CD_PIZZA, r.CD_DURABLE_PIZZA) for r in dim.collect())
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")

    assert keys(1) == keys(7)
