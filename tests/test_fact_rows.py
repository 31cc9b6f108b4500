"""The sales fact takes each line with the version, price and order date of its load (all rows are invented)."""

import datetime as dt
import os
import re
from decimal import Decimal

import pytest

from ovenhouse import jobs
from ovenhouse.operators import relational
from ovenhouse.operators.checkpoints import reliable_checkpoint
from ovenhouse.plans import approx, facts, layers, quality, reports
from ovenhouse.plans.model import SalesWarehouse
from ovenhouse.plans.warehouse import WarehouseLoader
from ovenhouse.sources.store import TableStore
from tests.landing import small_history, stamp, write_landing


@pytest.mark.parametrize("most_broadcast", [0, facts.MOST_BROADCAST])
def test_long_and_short_product_lists_give_the_same_fact(spark, scratch, monkeypatch, most_broadcast):
    monkeypatch.setattr(facts, "MOST_BROADCAST", most_broadcast)
    rows = small_history()
    rows["order_details"] += [(8, 4, "r1_m", "1", stamp(3)), (9, 1, "r1_m", "1", stamp(4)), (9, 1, "r1_m", "1", stamp(4)), (10, 1, "none", "1", stamp(4))]
    rows["pizza_orders"] += [(4, dt.date(2015, 1, 2), "12:00:00", stamp(4)), (1, dt.date(2015, 1, 3), "12:00:00", stamp(4))]
    fact = SalesWarehouse(spark, write_landing(spark, os.path.join(scratch, "landing"), rows)).fact_orders
    found = {r.CD_ORDER_DETAILS: (r.DK_CREATE_ORDER, r.NR_QUANTITY, r.FT_PRICE) for r in fact.collect()}
    assert fact.count() == len(found)
    old, new = Decimal("12.50"), Decimal(13)
    assert found == {
        1: (20150101, 2, old), 2: (20150101, 1, Decimal("10.25")), 3: (None, None, Decimal(16)), 4: (20150102, 3, new),
        6: (None, 1, Decimal(16)), 7: (20150101, 11, Decimal("10.25")), 8: (20150102, 1, new), 9: (20150103, 1, new),
    }


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _shuffled_by(df):
    """The keys by which a plan shuffles, without expression ids."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.findall(r"hashpartitioning\((\w+)#", plan)


def test_full_reload_shuffles_lines_by_order_and_by_line_only(spark, scratch, monkeypatch):
    folder = write_landing(spark, os.path.join(scratch, "landing"), small_history())
    short = SalesWarehouse(spark, folder).fact_orders_full_reload
    assert sorted(set(_shuffled_by(short))) == ["CD_ORDER", "CD_ORDER_DETAILS"]
    monkeypatch.setattr(facts, "MOST_BROADCAST", 0)
    assert _rows(SalesWarehouse(spark, folder).fact_orders_full_reload) == _rows(short) != []


def test_ingredients_are_counted_before_a_shuffle(spark, scratch, monkeypatch):
    folder = write_landing(spark, os.path.join(scratch, "landing"), small_history())

    def tables():
        w = SalesWarehouse(spark, folder)
        daily = facts.daily_run_use(w.fact_orders, w.versions, pairs(w), w.loads)
        return [w.fact_inventory, facts.ingredient_use(w.fact_orders, w.versions, w.bridge, w.dim_ingredient, by_quantity=True), daily, w.orphans]

    def pairs(w):
        return w.bridge.select("CD_DURABLE_PIZZA", "CD_INGREDIENT", "LINKED_AT")

    short = tables()
    for use in short[:3]:
        assert not {"CD_PIZZA", "CD_DURABLE_PIZZA"} & set(_shuffled_by(use))
    monkeypatch.setattr(facts, "MOST_BROADCAST", 0)
    for got, want in zip(tables(), short):
        assert _rows(got) == _rows(want) != []


def test_rows_without_defects_leave_before_reasons_are_listed(spark):
    rows = [(1, "2", "p"), (2, "x", None), (3, "11", "p"), (4, None, "p"), (5, " 10 ", "p"), (6, "0", "p")]  # invented defects
    raw = spark.createDataFrame(rows, "order_details_id long, quantity string, pizza_id string").withColumn("landed_at", layers.F.lit(stamp(1)))
    found = layers.quarantine_order_details(raw)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    where = next(line for line in plan.splitlines() if "Filter" in line)
    assert "RLIKE" in where.split("size(")[0]
    assert _rows(found.drop("landed_at")) == [(2, "bad_quantity"), (2, "no_product_code"), (3, "quantity_out_of_range"), (4, "bad_quantity"), (6, "quantity_out_of_range")]


def test_kept_rows_are_stored_compactly(spark):
    assert all(name.endswith(".zstd.parquet") for name in reliable_checkpoint(spark.range(5)).inputFiles())


def test_labels_go_to_the_lines_before_sales_are_counted(spark, scratch, monkeypatch):
    w = SalesWarehouse(spark, write_landing(spark, os.path.join(scratch, "landing"), small_history()))

    def tables():
        return [f(w.fact_orders, w.dim_product) for f in (reports.sales_by_category_month, reports.sales_restated_current_category, reports.sales_by_size_quarter)]

    short = tables()
    for sales in short:
        assert "CD_PIZZA" not in _shuffled_by(sales)
    monkeypatch.setattr(facts, "MOST_BROADCAST", 0)
    for got, want in zip(tables(), short):
        assert _rows(got) == _rows(want) != []


def test_reconciliation_shuffles_line_ids_alone(spark):
    fact = spark.createDataFrame([(1, 2, Decimal("3.50")), (1, 2, Decimal("3.50")), (2, None, None)], "CD_ORDER_DETAILS long, NR_QUANTITY int, TT_VALUE decimal(22,2)")
    lines, orphans = spark.createDataFrame([(1,), (2,), (2,), (3,)], "CD_ORDER_DETAILS long"), spark.createDataFrame([(3,)], "CD_ORDER_DETAILS long")
    found = quality.check_fact_reconciliation(lines, fact, orphans)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert set(re.findall(r"keys=\[CD_ORDER_DETAILS#\d+L?\], functions=\[(.*?)\]", plan)) == {""}
    assert _rows(found) == [(3, 3, 1, 1, -1, 4, Decimal("7.00"))]


def test_sketches_are_shuffled_once(spark, scratch, monkeypatch):
    w = SalesWarehouse(spark, write_landing(spark, os.path.join(scratch, "landing"), small_history()))
    short = approx.approx_distinct_orders_by_product_month(w.fact_orders, w.dim_product)
    assert "CD_SOURCE_PIZZA_CODE" not in _shuffled_by(short)
    monkeypatch.setattr(facts, "MOST_BROADCAST", 0)
    assert _rows(approx.approx_distinct_orders_by_product_month(w.fact_orders, w.dim_product)) == _rows(short) != []


def _dealt(df):
    """Key and number of tasks of each shuffle in a plan."""
    return set(re.findall(r"hashpartitioning\((\w+)#\d+L?, (\d+)\)", df._jdf.queryExecution().executedPlan().toString()))


def _more_lines(spark, scratch):
    rows = small_history()
    rows["order_details"] += [(n, 1, "r1_m", "1", stamp(3)) for n in range(20, 32)]
    return write_landing(spark, os.path.join(scratch, "landing"), rows), len(rows["order_details"])


def test_more_lines_are_sorted_by_more_tasks(spark, scratch, monkeypatch):
    folder, n = _more_lines(spark, scratch)
    few = SalesWarehouse(spark, folder)
    want = _rows(few.fact_orders)
    monkeypatch.setattr(relational, "SORTED_ROWS", 1)
    w = SalesWarehouse(spark, folder)
    s = w.silver
    assert {("CD_ORDER", str(n)), ("CD_ORDER_DETAILS", str(n))} <= _dealt(facts._insertable_rows(s["order_details"], s["pizza_orders"], s["pizzas"], w.versions, None, None, None))
    assert _rows(w.fact_orders) == want != []


def test_full_reload_sorts_more_lines_by_more_tasks(spark, scratch, monkeypatch):
    folder, n = _more_lines(spark, scratch)
    want = _rows(SalesWarehouse(spark, folder).fact_orders_full_reload)
    monkeypatch.setattr(relational, "SORTED_ROWS", 1)
    reload = SalesWarehouse(spark, folder).fact_orders_full_reload
    assert {("CD_ORDER", str(n)), ("CD_ORDER_DETAILS", str(n))} <= _dealt(reload)
    assert _rows(reload) == want != []


def test_orphans_of_more_lines_are_found_by_more_tasks(spark, scratch, monkeypatch):
    folder, n = _more_lines(spark, scratch)
    want = _rows(SalesWarehouse(spark, folder).orphans)
    monkeypatch.setattr(relational, "SORTED_ROWS", 1)
    orphans = SalesWarehouse(spark, folder).orphans
    assert ("CD_ORDER_DETAILS", str(n)) in _dealt(orphans)
    assert _rows(orphans) == want != []


def test_first_load_leaves_its_orphans_without_another_pass_over_the_lines(spark, scratch, monkeypatch):
    rows = small_history()
    # Invented: lines whose header or product never lands, one of them re-sent, and one whose header lands too late.
    rows["order_details"] += [(8, 9, "r1_m", "1", stamp(2)), (8, 9, "r1_l", "1", stamp(3)), (9, 1, "none", "1", stamp(2)), (10, 4, "r1_m", "1", stamp(2)), (11, 1, "r1_m", "1", stamp(8))]
    rows["pizza_orders"] += [(4, dt.date(2015, 1, 2), "12:00:00", stamp(9)), (1, dt.date(2015, 1, 1), "12:00:00", stamp(4))]
    raw = jobs.landed_tables(spark, write_landing(spark, os.path.join(scratch, "landing"), rows))
    loader = WarehouseLoader(spark, TableStore(spark, os.path.join(scratch, "store")))
    loader.raw_to_silver(raw)
    s = loader.silver()
    with monkeypatch.context() as only:
        only.setattr(facts, "orphan_lines", None)
        loader.load_gold()
    stored = _rows(loader.read("ft_orphan_lines"))
    assert stored == [(10, 4, "r1_m", "missed_lookback"), (5, 2, "R1_M ", "no_product"), (8, 9, "r1_l", "no_order"), (9, 1, "none", "no_product")]
    assert stored == _rows(facts.orphan_lines(s["order_details"], loader.read("ft_orders"), s["pizza_orders"], s["pizzas"]))


def test_lines_are_shuffled_once_unless_they_change_their_order(spark, scratch):
    rows = small_history()
    rows["order_details"] += [(n, 1, "r1_m", "1", stamp(d)) for n, d in ((8, 2), (8, 2), (8, 3), (200, 3))]
    folder = write_landing(spark, os.path.join(scratch, "landing"), rows)
    w = SalesWarehouse(spark, folder)
    s = w.silver
    tables = s["order_details"], s["pizza_orders"], s["pizzas"], w.versions
    assert "CD_ORDER_DETAILS" not in _shuffled_by(facts._insertable_rows(*tables, None, None, None, one_order=True))
    assert _rows(facts._first_load_rows(*tables)) == _rows(facts._insertable_rows(*tables, None, None, None)) != []
    # Invented: line 8 moves to an order whose header lands later, and line 1 to one that never lands.
    rows["order_details"] += [(8, 3, "r1_l", "4", stamp(3, 2)), (1, 99, "r1_m", "1", stamp(3))]
    w = SalesWarehouse(spark, write_landing(spark, os.path.join(scratch, "moved"), rows))
    s = w.silver
    tables = s["order_details"], s["pizza_orders"], s["pizzas"], w.versions
    assert _rows(facts._first_load_rows(*tables)) == _rows(facts._insertable_rows(*tables, None, None, None)) != []
    assert sorted(r.CD_ORDER_DETAILS for r in w.fact_orders.collect()) == [1, 2, 3, 4, 6, 7, 8, 200]


def test_ids_are_counted_once(spark):
    ids = [0, 1, 1, 63, 64, -1, -64, 2**62, -(2**63), 2**63 - 1]
    assert relational.count_ids(spark.createDataFrame([(i,) for i in ids], "id long"), "id") == 9
    assert relational.count_ids(spark.range(0), "id") == 0
