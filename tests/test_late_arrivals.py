"""Rows that arrive late, in parts or under another recipe keep the stored tables whole (all rows are invented)."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ovenhouse.plans.warehouse import WarehouseLoader
from ovenhouse.schemas import LANDED
from ovenhouse.sources.landed import read_landed
from ovenhouse.sources.store import TableStore
from ovenhouse.streaming import landing
from tests.landing import small_history, stamp, write_landing
from tests.simulate import simulate_dim_product


def _lines(loader):
    return {r.CD_ORDER_DETAILS: r for r in loader.read("ft_orders").collect()}


@pytest.fixture
def store(spark, scratch):
    return TableStore(spark, os.path.join(scratch, "store"))


def test_a_header_one_run_late_brings_in_its_lines(spark, scratch, store):
    rows = small_history()
    folder = write_landing(spark, os.path.join(scratch, "landing"), rows)
    raw = {t: read_landed(spark, folder, t) for t in LANDED}
    late = F.col("landed_at") == F.lit(stamp(4))
    loader = WarehouseLoader(spark, store)
    loader.load_warehouse({**raw, "pizza_orders": raw["pizza_orders"].where(~late)}, gate=False)
    assert set(_lines(loader)) == {1, 2, 3, 6, 7}
    for _ in range(2):
        loader.load_warehouse(raw, gate=False)
        found = _lines(loader)
        assert set(found) == {1, 2, 3, 4, 6, 7} and found[4].DK_CREATE_ORDER == 20150102
        assert loader.read("ft_orders").count() == 6


def test_a_landing_batch_split_over_micro_batches_loads_fully(spark, scratch, store):
    folder = os.path.join(scratch, "landing")
    lines = [(i, 1, "r1_m", "1", stamp(2)) for i in range(1, 8)]
    write_landing(spark, folder, {**small_history(), "order_details": lines[:4]})
    checkpoint = os.path.join(scratch, "checkpoint")
    landing.stream_fact_orders(spark, folder, store, checkpoint)
    loader = WarehouseLoader(spark, store)
    assert set(_lines(loader)) == {1, 2, 3, 4}
    spark.createDataFrame(lines[4:], LANDED["order_details"]).coalesce(1).write.mode("append").parquet(f"{folder}/order_details.parquet")
    for _ in range(2):
        landing.stream_fact_orders(spark, folder, store, checkpoint)
        for table in ("bronze_order_details", "silver_order_details", "ft_orders"):
            assert loader.read(table).count() == 7, table
    assert set(_lines(loader)) == set(range(1, 8))


def test_a_product_under_another_recipe_keeps_its_versions(spark, scratch, store):
    rows = small_history()
    rows["pizzas"].append(("r1_m", "r2", "M", 13.5, stamp(5)))
    rows["pizza_types"].append(("r2", "Marg", "New", "Tomato", stamp(6)))
    rows["pizza_types"].append(("r1", "Funghi", "C", "Tomato", stamp(6)))
    rows["order_details"].append((8, 1, "r1_m", "1", stamp(6)))
    folder = write_landing(spark, os.path.join(scratch, "landing"), rows)
    raw = {t: read_landed(spark, folder, t) for t in LANDED}
    loader, keys = WarehouseLoader(spark, store), {}
    for day in (4, 5, 6):
        loader.load_warehouse({t: df.where(F.col("landed_at") <= F.lit(stamp(day))) for t, df in raw.items()}, gate=False)
        versions = {(r.CD_SOURCE_PIZZA_CODE, r.DT_EFFECTIVE_DATE): r.CD_PIZZA for r in loader.read("dm_pizza").collect()}
        assert keys.items() <= versions.items()
        keys = versions
    mine = loader.read("dm_pizza").where("CD_SOURCE_PIZZA_CODE = 'r1_m'").orderBy("DT_EFFECTIVE_DATE").collect()
    assert [r.CT_PIZZA_CATEGORY for r in mine] == ["A", "B", "A", "CLASSIC", "NEW"]
    assert [r.EXPIRATION_DATE for r in mine[:-1]] == [r.DT_EFFECTIVE_DATE for r in mine[1:]]
    assert loader.read("ft_orders").join(loader.read("dm_pizza"), "CD_PIZZA", "left_anti").count() == 0
    assert _lines(loader)[8].CD_PIZZA == mine[-1].CD_PIZZA

    utc = lambda r: {k: v.replace(tzinfo=dt.timezone.utc) if isinstance(v, dt.datetime) else v for k, v in r.asDict().items()}
    silver = loader.silver()
    expected = simulate_dim_product(*([utc(r) for r in silver[t].collect()] for t in ("pizzas", "pizza_types")))
    assert {(v["CD_SOURCE_PIZZA_CODE"], v["DT_EFFECTIVE_DATE"].replace(tzinfo=None)): v["CD_PIZZA"] for v in expected} == keys
