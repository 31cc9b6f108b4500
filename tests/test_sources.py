"""Landed CSV files: declared schemas, exact values, and refusal of drifted headers."""

import os

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from ovenhouse.sources.landed import read_landed_csv
from ovenhouse.sources.store import TableStore


def _write(path, text):
    os.makedirs(path, exist_ok=True)
    with open(os.path.join(path, "part-0.csv"), "w", encoding="utf-8") as f:
        f.write(text)


def test_csv_keeps_values_exactly(spark, scratch):
    folder = os.path.join(scratch, "pizza_types")
    # Made-up recipe rows: outer spaces, a tab, an empty list and a NULL list.
    _write(folder, 'pizza_type_id,name,category,ingredients,landed_at\n'
                   'r1, Crème ,"veggie\t","",2015-01-02T02:00:00.000001Z\n'
                   'r2,Ñam,,"a, b,",2015-01-02T02:00:00.000000Z\n')
    rows = sorted(read_landed_csv(spark, folder, "pizza_types").collect())
    assert rows[0].name == " Crème " and rows[0].category == "veggie\t" and rows[0].ingredients == ""
    assert rows[0].landed_at.microsecond == 1
    assert rows[1].category is None and rows[1].ingredients == "a, b,"


@pytest.mark.parametrize("header", ["pizza_type_id,name,category,landed_at", "pizza_type_id,name,category,ingredients,landed_at,extra"])
def test_csv_with_missing_or_extra_column_fails(spark, scratch, header):
    folder = os.path.join(scratch, "bad")
    n = len(header.split(","))
    _write(folder, header + "\n" + ",".join(["x"] * n) + "\n")
    with pytest.raises((PySparkException, Py4JJavaError)):
        read_landed_csv(spark, folder, "pizza_types").collect()


def test_model_is_reused_until_the_landing_changes(spark, scratch):
    from ovenhouse.plans.model import warehouse_for
    from tests.landing import small_history, write_landing
    landing = write_landing(spark, os.path.join(scratch, "landing"), small_history())
    first = warehouse_for(spark, landing)
    assert warehouse_for(spark, landing) is first
    write_landing(spark, landing, small_history())
    assert warehouse_for(spark, landing) is not first


def test_months_are_written_side_by_side_without_a_sort(spark, scratch):
    store = TableStore(spark, os.path.join(scratch, "store"))
    rows = spark.range(300).selectExpr("id", "cast(id % 150 as int) as month").coalesce(1)
    store.append("t", rows, ["month"])
    assert sorted(map(tuple, store.read("t").collect())) == [(i, i % 150) for i in range(300)]
    assert int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")) >= 6 * 12 + 1  # six years of landings
