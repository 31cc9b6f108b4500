"""The stored loader: idempotent replays, restarts, SCD2 history and the quality gate."""

import os

import pytest
from pyspark.sql import functions as F

from ovenhouse.plans.model import SalesWarehouse
from ovenhouse.plans.quality import QualityGateError
from ovenhouse.plans.warehouse import GOLD_TABLES, WarehouseLoader
from ovenhouse.schemas import LANDED
from ovenhouse.sources.landed import read_landed
from ovenhouse.sources.store import TableStore
from tests.landing import small_history, stamp, write_landing


@pytest.fixture
def landing(spark, scratch):
    return write_landing(spark, os.path.join(scratch, "landing"), small_history())


def _raw(spark, landing):
    return {t: read_landed(spark, landing, t) for t in LANDED}


def _counts(loader, tables):
    return {t: (0 if loader.read(t) is None else loader.read(t).count()) for t in tables}


def _load(loader, raw):
    try:
        loader.load_warehouse(raw)
    except QualityGateError:
        pass


def test_product_versions_follow_category_changes(spark, landing):
    dim = SalesWarehouse(spark, landing).dim_product
    rows = sorted((r.CD_SOURCE_PIZZA_CODE, r.DT_EFFECTIVE_DATE, r.CT_PIZZA_CATEGORY, r.CURRENT_INDICATOR, r.CD_PIZZA, r.CD_DURABLE_PIZZA)
                  for r in dim.collect())
    r1_m = [r for r in rows if r[0] == "r1_m"]
    assert [r[2] for r in r1_m] == ["A", "B", "A"]
    assert [r[3] for r in r1_m] == [0, 0, 1]
    assert len({r[5] for r in r1_m}) == 1
    r2_m = [r for r in rows if r[0] == "r2_m"]
    assert [r[2] for r in r2_m] == [None, "CLASSIC"]
    # Keys: batch 1 opens r1_l, r1_m (recipe r1) then r2_m; batch 2 and 3 follow.
    first_batch = {r[0]: r[4] for r in rows if r[1] <= stamp(2).replace(tzinfo=None)}
    assert first_batch == {"r1_l": 1, "r1_m": 2, "r2_m": 3}
    assert sorted(r[4] for r in rows) == list(range(1, len(rows) + 1))


def test_replay_and_restart_change_nothing(spark, landing, scratch):
    raw = _raw(spark, landing)
    tables = [f"bronze_{n}" for n in ("orders", "order_details", "pizzas", "pizza_types")] + GOLD_TABLES
    loader = WarehouseLoader(spark, TableStore(spark, os.path.join(scratch, "store")))
    _load(loader, raw)
    before = _counts(loader, tables)
    facts_before = sorted(tuple(r) for r in loader.read("ft_orders").collect())
    newest = {t: df.where(F.col("landed_at") == F.lit(stamp(4))) for t, df in raw.items()}
    _load(loader, newest)
    _load(loader, raw)
    assert _counts(loader, tables) == before
    assert sorted(tuple(r) for r in loader.read("ft_orders").collect()) == facts_before
    # The scheduled one-day snapshot stores nothing for a day already stored.
    assert loader.snapshot_inventory(days=[20150101]).count() == 0
    assert _counts(loader, ["ft_inventory"]) == {"ft_inventory": before["ft_inventory"]}

    # A load stopped after its fourth committed write, then restarted, ends equal.
    class Stop(Exception):
        pass

    seen = {"n": 0}

    def stop(_):
        seen["n"] += 1
        if seen["n"] == 4:
            raise Stop()

    store = TableStore(spark, os.path.join(scratch, "store2"))
    with pytest.raises(Stop):
        WarehouseLoader(spark, store, after_write=stop).load_warehouse(raw)
    again = WarehouseLoader(spark, store)
    _load(again, raw)
    assert _counts(again, tables) == before
    assert sorted(tuple(r) for r in again.read("ft_orders").collect()) == facts_before


def test_batch_by_batch_equals_catch_up(spark, landing, scratch):
    raw = _raw(spark, landing)
    stepwise = WarehouseLoader(spark, TableStore(spark, os.path.join(scratch, "step")))
    for day in (2, 3, 4):
        _load(stepwise, {t: df.where(F.col("landed_at") <= F.lit(stamp(day))) for t, df in raw.items()})
    catch_up = WarehouseLoader(spark, TableStore(spark, os.path.join(scratch, "once")))
    _load(catch_up, raw)
    for t in ["dm_pizza", "dm_ingredient", "bd_bridge_ingredients_pizzas", "ft_orders"]:
        a = sorted(tuple(r) for r in stepwise.read(t).collect())
        b = sorted(tuple(r) for r in catch_up.read(t).collect())
        assert a == b, t
    # The snapshot is insert-only: a (day, ingredient) count stored by an
    # earlier load is never corrected, so only the pairs are compared.
    pairs = lambda ld: sorted((r[0], r[1]) for r in ld.read("ft_inventory").collect())
    assert set(pairs(stepwise)) == set(pairs(catch_up))


def test_gate_reports_every_check_then_fails(spark, landing, scratch):
    loader = WarehouseLoader(spark, TableStore(spark, os.path.join(scratch, "store")))
    with pytest.raises(QualityGateError) as err:
        loader.load_warehouse(_raw(spark, landing))
    report = {r["check_name"]: r for r in err.value.report}
    assert report["quantity_range"]["violations"] == 1 and report["quantity_range"]["null_values"] == 1
    assert not report["quantity_range"]["passed"] and report["price_range"]["passed"]
    assert "quantity_range: 1 violations outside (0, 10]" in str(err.value)
    assert report["single_current"]["passed"]
    assert loader.read("quality_report").count() == 3
    assert loader.read("ft_orders").count() > 0


def test_strict_quantities_fail(spark, landing):
    from pyspark.errors import PySparkException
    w = SalesWarehouse(spark, landing, strict_quantities=True)
    with pytest.raises(PySparkException):
        w.silver["order_details"].collect()


def test_fact_uses_price_and_version_at_load_time(spark, landing):
    w = SalesWarehouse(spark, landing)
    fact = {r.CD_ORDER_DETAILS: r for r in w.fact_orders.collect()}
    orphans = {r.CD_ORDER_DETAILS: r.reason for r in w.orphans.collect()}
    assert orphans == {5: "no_product"}
    assert str(fact[1].FT_PRICE) == "12.50" and str(fact[1].TT_VALUE) == "25.00"
    assert fact[3].NR_QUANTITY is None and fact[3].TT_VALUE is None
    # Line 4's header lands a batch later; it is loaded then, within the lookback.
    assert fact[4].DK_CREATE_ORDER == 20150102 and str(fact[4].FT_PRICE) == "13.00"
    # Line 6 was loaded from its first row; the later correction is ignored.
    assert fact[6].NR_QUANTITY == 1
    reload = {r.CD_ORDER_DETAILS: r for r in w.fact_orders_full_reload.collect()}
    assert reload[6].NR_QUANTITY == 2
    # Order 2's time is not HH:MM:SS, so its lines have no date key.
    assert fact[6].DK_CREATE_ORDER is None
