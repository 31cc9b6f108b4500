"""Ingredient costs, margins, baskets and the recovery of missed lines on small invented tables."""

import datetime as dt
import os
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from ovenhouse.plans.warehouse import WarehouseLoader
from ovenhouse.schemas import LANDED
from ovenhouse.sources.landed import read_landed
from ovenhouse.sources.store import TableStore
from tests.landing import small_history, stamp, write_landing

FACT = "CD_ORDER long, CD_PIZZA long, DK_CREATE_ORDER int, NR_QUANTITY int, TT_VALUE decimal(18,2)"


@pytest.fixture
def costs(spark):
    day = lambda d: dt.date(2020, 1, d)
    return spark.createDataFrame([
        (1, " basil", 0.105, day(2)), (2, "BASIL", 0.5, day(4)), (3, "Basil ", 0.2, day(4)),
        (4, "tomato", 1.0, day(1)), (5, "tomato", None, day(2)), (6, None, 9.0, day(1)),
    ], "cost_id long, ingredient string, unit_cost double, valid_from date")


class Stopped(Exception):
    pass


def test_missed_lines_are_recovered_once_even_after_a_stop(spark, scratch):
    rows = small_history()
    rows["order_details"] += [(8, 9, "r1_m", "2", stamp(2)), (9, 1, "r1_m", "1", stamp(9))]
    rows["pizza_orders"].append((9, dt.date(2015, 1, 1), "12:00:00", stamp(20)))
    folder = write_landing(spark, os.path.join(scratch, "landing"), rows)
    store = TableStore(spark, os.path.join(scratch, "store"))
    loader = WarehouseLoader(spark, store)
    loader.load_warehouse({t: read_landed(spark, folder, t) for t in LANDED}, gate=False)
    before = loader.read("ft_orders").count()
    assert loader.read("ft_orphan_lines").where("reason = 'missed_lookback'").count() == 1

    def stop(table):
        raise Stopped

    with pytest.raises(Stopped):
        WarehouseLoader(spark, store, after_write=stop).recover_missed_lines()
    for _ in range(2):
        assert loader.recover_missed_lines().count() == 0
        assert loader.read("ft_orders").count() == before + 1
        assert loader.read("ft_orphan_lines").where("reason = 'missed_lookback'").isEmpty()
    line = loader.read("ft_orders").where(F.col("CD_ORDER_DETAILS") == 8).first()
    assert (line.DK_CREATE_ORDER, line.NR_QUANTITY, line.FT_PRICE, line.TT_VALUE) == (20150101, 2, Decimal(13), Decimal(26))
