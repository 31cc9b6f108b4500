"""The one-pass loads must equal one load per landing batch, checked against literal simulations."""

import datetime as dt

import pytest

from ovenhouse.plans.model import SalesWarehouse
from tests.simulate import simulate_dim_product, simulate_fact


def _utc(ts):
    return ts if ts is None or ts.tzinfo else ts.replace(tzinfo=dt.timezone.utc)


def _rows(df):
    return [{k: _utc(v) if isinstance(v, dt.datetime) else v for k, v in r.asDict().items()} for r in df.collect()]


@pytest.fixture(scope="module")
def warehouse(spark, sf_small):
    return SalesWarehouse(spark, sf_small)


@pytest.fixture(scope="module")
def simulated_versions(warehouse):
    return simulate_dim_product(_rows(warehouse.silver["pizzas"]), _rows(warehouse.silver["pizza_types"]))


def test_product_dimension_matches_batch_by_batch_load(warehouse, simulated_versions):
    cols = ["CD_PIZZA", "CD_DURABLE_PIZZA", "CD_SOURCE_PIZZA_CODE", "CT_SIZE", "NM_PIZZA_NAME",
            "CT_PIZZA_CATEGORY", "DT_EFFECTIVE_DATE", "EXPIRATION_DATE", "CURRENT_INDICATOR"]
    got = sorted(tuple(r[c] for c in cols) for r in _rows(warehouse.dim_product))
    want = sorted(tuple(v[c] for c in cols) for v in simulated_versions)
    assert got == want


def test_fact_matches_batch_by_batch_load(warehouse, simulated_versions):
    s = warehouse.silver
    want = simulate_fact(_rows(s["order_details"]), _rows(s["pizza_orders"]), _rows(s["pizzas"]), simulated_versions)
    got = {r["CD_ORDER_DETAILS"]: r for r in _rows(warehouse.fact_orders)}
    assert set(got) == set(want)
    for lid, w in want.items():
        g = got[lid]
        for c in ["CD_ORDER", "CD_PIZZA", "DK_CREATE_ORDER", "TT_INGESTION", "NR_QUANTITY", "FT_PRICE", "TT_VALUE"]:
            assert g[c] == w[c], (lid, c, g[c], w[c])


def test_fact_and_orphans_account_for_every_line(warehouse):
    lines = warehouse.silver["order_details"].select("CD_ORDER_DETAILS").distinct().count()
    assert warehouse.fact_orders.count() + warehouse.orphans.count() == lines
    assert warehouse.fact_orders.select("CD_ORDER_DETAILS").distinct().count() == warehouse.fact_orders.count()


def test_ingredient_dimension_matches_batch_by_batch_load(warehouse):
    from tests.simulate import simulate_dim_ingredient
    want = simulate_dim_ingredient(_rows(warehouse.silver["pizza_types"]))
    got = {r["NM_INGREDIENT"]: (r["CD_INGREDIENT"], r["TT_INGESTION"]) for r in _rows(warehouse.dim_ingredient)}
    assert got == want


def test_bridge_follows_recipes_by_id(warehouse, simulated_versions):
    from tests.simulate import simulate_bridge
    s = warehouse.silver
    want = simulate_bridge(_rows(s["pizzas"]), _rows(s["pizza_types"]))
    rows = _rows(warehouse.bridge)
    assert {(r["NM_INGREDIENT"], r["CD_SOURCE_PIZZA_CODE"]) for r in rows} == want
    durable = {v["CD_SOURCE_PIZZA_CODE"]: v["CD_DURABLE_PIZZA"] for v in simulated_versions}
    assert all(r["CD_DURABLE_PIZZA"] == durable[r["CD_SOURCE_PIZZA_CODE"]] for r in rows)
    assert len(rows) == len(want)
