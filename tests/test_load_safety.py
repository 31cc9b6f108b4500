"""Loads that stop halfway, drifted files, and exact averages, on small invented rows."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ovenhouse import jobs
from ovenhouse.plans.reports import average_order_value_by_month
from ovenhouse.plans.warehouse import WarehouseLoader, bronze_table
from ovenhouse.sources.store import TableStore

LANDED_AT = dt.datetime(2019, 1, 2, 2)


@pytest.fixture
def lines(spark):
    rows = [(1, 1, "a_m", "2", LANDED_AT), (2, 1, "a_m", "x", LANDED_AT), (3, 2, None, "1", LANDED_AT)]
    return spark.createDataFrame(rows, "order_details_id long, order_id long, pizza_id string, quantity string, landed_at timestamp")


class Stopped(Exception):
    pass


@pytest.mark.parametrize("stop_after", ["quarantine", "bronze"])
def test_quarantine_survives_a_stop(spark, scratch, lines, stop_after):
    def stop(table):
        if table.startswith(stop_after) or stop_after in table:
            raise Stopped

    store = TableStore(spark, f"{scratch}/warehouse")
    with pytest.raises(Stopped):
        WarehouseLoader(spark, store, after_write=stop).load_bronze("order_details", lines)
    loader = WarehouseLoader(spark, store)
    for _ in range(2):
        loader.load_bronze("order_details", lines)
    assert loader.read(bronze_table("order_details")).count() == 3
    kept = [t for t in ("quarantine_order_details", "quarantine_order_lines") if loader.exists(t)]
    assert len(kept) == 1 and loader.read(kept[0]).count() == 2


def test_an_unexpected_column_stops_the_load(spark, scratch, sf_small):
    for table in ("pizza_types", "pizzas", "pizza_orders", "order_details"):
        df = spark.read.parquet(f"{sf_small}/{table}.parquet").limit(5)
        df = df.withColumn("surprise", F.lit(1)) if table == "pizzas" else df
        df.write.parquet(f"{scratch}/{table}.parquet")
    loader = WarehouseLoader(spark, TableStore(spark, f"{scratch}/warehouse"))
    with pytest.raises(ValueError, match="surprise"):
        loader.load_warehouse(jobs.landed_tables(spark, scratch))
    assert not loader.exists(bronze_table("pizzas"))


def test_average_order_value_is_rounded_once(spark):
    def month(value, orders, day):
        rows = spark.range(orders).select(F.col("id").alias("CD_ORDER"), F.lit(day).alias("DK_CREATE_ORDER"), F.lit(1).alias("NR_QUANTITY"))
        return rows.withColumn("TT_VALUE", F.when(F.col("CD_ORDER") == 0, F.lit(Decimal(value))).otherwise(F.lit(Decimal("0.00"))).cast("decimal(12,2)"))

    fact = month("100.00", 20_001, 20190105).union(month("0.05", 2, 20190205)).union(month("-0.05", 2, 20190305))
    found = {r.NR_MONTH: r.avg_order_value for r in average_order_value_by_month(fact).collect()}
    assert found == {1: Decimal("0.00"), 2: Decimal("0.03"), 3: Decimal("-0.03")}
