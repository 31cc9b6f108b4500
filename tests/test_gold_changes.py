"""Gold tables loaded from changes alone: the load log, daily snapshot runs, compaction and streams into loaded tables."""

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ovenhouse.plans.quality import QualityGateError, check_price_range, check_quantity_range
from ovenhouse.plans.warehouse import GOLD_TABLES, WarehouseLoader
from ovenhouse.schemas import LANDED
from ovenhouse.sources.landed import read_landed
from ovenhouse.sources.store import TableStore
from ovenhouse.streaming.landing import stream_orders_to_silver
from tests.landing import small_history, stamp, write_landing


@pytest.fixture
def raw(spark, scratch):
    folder = write_landing(spark, os.path.join(scratch, "landing"), small_history())
    return {t: read_landed(spark, folder, t) for t in LANDED}


def load(loader, raw, until=None):
    try:
        loader.load_warehouse({t: df if until is None else df.where(F.col("landed_at") <= F.lit(until)) for t, df in raw.items()})
    except QualityGateError:
        pass
    return loader


def rows(df):
    return Counter(map(tuple, df.collect()))


def test_three_loads_equal_one_and_write_changed_rows_alone(spark, raw, scratch):
    once = load(WarehouseLoader(spark, TableStore(spark, f"{scratch}/once")), raw)
    store = TableStore(spark, f"{scratch}/daily")
    for day in (2, 3, 4):
        daily = load(WarehouseLoader(spark, store), raw, stamp(day))
    for table in ("dm_pizza", "dm_ingredient", "bd_bridge_ingredients_pizzas", "ft_orders", "gold_load_log"):
        assert rows(daily.read(table)) == rows(once.read(table)), table
    # Recipe r1 changes its category with the second and third batch; r2 lands with the second.
    written = [spark.read.parquet(f"{scratch}/daily/dm_pizza/load_id={i}") for i in (1, 2, 3)]
    assert [sorted((r.CD_SOURCE_PIZZA_CODE, r.CURRENT_INDICATOR) for r in w.collect()) for w in written] == [
        [("r1_l", 1), ("r1_m", 1), ("r2_m", 1)],
        [("r1_l", 0), ("r1_l", 1), ("r1_m", 0), ("r1_m", 1), ("r2_m", 0), ("r2_m", 1)],
        [("r1_l", 0), ("r1_l", 1), ("r1_m", 0), ("r1_m", 1)],
    ]


def test_log_names_what_each_batch_changed(spark, raw, scratch):
    loader = load(WarehouseLoader(spark, TableStore(spark, f"{scratch}/store")), raw)
    log = {(r.TT_INGESTION.day, r.table_name): (r.rows_inserted, r.rows_updated) for r in loader.read("gold_load_log").collect()}
    assert log == {
        (2, "dm_pizza"): (3, 0), (3, "dm_pizza"): (3, 3), (4, "dm_pizza"): (2, 2),
        (2, "dm_ingredient"): (2, 0), (3, "dm_ingredient"): (1, 2), (4, "dm_ingredient"): (1, 2),
        (2, "bd_bridge_ingredients_pizzas"): (4, 0), (3, "bd_bridge_ingredients_pizzas"): (2, 0), (4, "bd_bridge_ingredients_pizzas"): (2, 0),
        (2, "ft_orders"): (3, 0), (3, "ft_orders"): (2, 0), (4, "ft_orders"): (1, 0),
    }
    for table in ("dm_pizza", "dm_ingredient", "bd_bridge_ingredients_pizzas", "ft_orders"):
        assert sum(n for (_, t), (n, _) in log.items() if t == table) == loader.read(table).count()
    before = {t: loader.store.committed_loads(t) for t in (*GOLD_TABLES, "gold_load_log")}
    load(loader, raw)
    assert {t: loader.store.committed_loads(t) for t in before} == before


def test_daily_runs_count_the_day_before_each_batch(spark, raw, scratch):
    loader = load(WarehouseLoader(spark, TableStore(spark, f"{scratch}/store")), raw)
    names = {r.CD_INGREDIENT: r.NM_INGREDIENT for r in loader.read("dm_ingredient").collect()}
    fact, bridge = loader._with_loads("ft_orders").collect(), loader._with_loads("bd_bridge_ingredients_pizzas").collect()
    durable = {r.CD_PIZZA: r.CD_DURABLE_PIZZA for r in loader.read("dm_pizza").collect()}
    stored = {}
    for at in sorted(r.TT_INGESTION for r in loader.read("gold_load_log").where("table_name = 'ft_orders'").collect()):
        day = int((at.date() - dt.timedelta(1)).strftime("%Y%m%d"))
        counts = Counter(
            names[p.CD_INGREDIENT] for f in fact if f.LOAD_AT <= at and f.DK_CREATE_ORDER == day
            for p in bridge if p.LINKED_AT <= at and p.CD_DURABLE_PIZZA == durable[f.CD_PIZZA]
        )
        for name, count in counts.items():
            stored.setdefault((day, name), count)
    assert stored
    for _ in range(2):  # a repeated run changes nothing
        found = loader.snapshot_daily_runs().collect()
        assert {(r.DK_INVENTORY_SNAPSHOT, names[r.CD_INGREDIENT]): r.NR_QUANTITY for r in found} == stored and len(found) == len(stored)


def test_compaction_keeps_rows_and_later_loads(spark, raw, scratch):
    store = TableStore(spark, f"{scratch}/store")
    for day in (2, 3):
        loader = load(WarehouseLoader(spark, store), raw, stamp(day))
    tables = [f"{layer}_{t}" for layer in ("bronze", "silver") for t in ("orders", "order_details", "pizzas", "pizza_types")] + GOLD_TABLES
    before = {t: rows(loader.read(t)) for t in tables}

    class Stop(Exception):
        pass

    def stop(_):
        raise Stop

    with pytest.raises(Stop):
        WarehouseLoader(spark, store, after_write=stop).compact()
    assert {t: rows(loader.read(t)) for t in tables} == before
    found = loader.compact().collect()
    assert {t: rows(loader.read(t)) for t in tables} == before
    assert all(r.files_after <= min(1, r.files_before) for r in found)  # all rows landed in one month
    assert [r.rows for r in found] == [sum(before[t].values()) for t in [f"{r.layer}_{r.table_name}" if r.layer != "gold" else r.table_name for r in found]]
    load(loader, raw)
    whole = load(WarehouseLoader(spark, TableStore(spark, f"{scratch}/whole")), raw)
    for table in (*tables[:8], "dm_pizza", "dm_ingredient", "bd_bridge_ingredients_pizzas", "ft_orders"):
        assert rows(loader.read(table)) == rows(whole.read(table)), table


def test_a_run_without_new_batches_reads_no_bronze_or_silver(spark, raw, scratch):
    """Marks and counts come from what was measured when each load was new."""

    class Watched(TableStore):
        opened = []

        def _rows(self, table, loads):
            self.opened.append((table, tuple(loads)))
            return super()._rows(table, loads)

    store = Watched(spark, f"{scratch}/store")
    load(WarehouseLoader(spark, store), raw, stamp(3))
    report = WarehouseLoader(spark, store).quality_report().collect()
    store.opened.clear()
    again = WarehouseLoader(spark, store)
    load(again, raw, stamp(3))
    assert not [t for t, _ in store.opened if t.startswith(("bronze", "silver"))]
    assert again.quality_report().collect() == report
    # The next batch is measured alone, and the counts equal those over the whole tables.
    load(again, raw)
    s = again.silver()
    whole = [check_price_range(s["pizzas"]).first(), check_quantity_range(s["order_details"]).first()]
    found = {r.check_name: (r.violations, r.null_values) for r in again.quality_report().collect()}
    assert [found[r.check_name] for r in whole] == [(r.violations, r.null_values) for r in whole] and found["quantity_range"] == (1, 1)


def test_measures_survive_compaction_and_a_cut_off_state(spark, scratch):
    store = TableStore(spark, f"{scratch}/store")
    assert store.measure("t", "sums", total=F.sum("n")) == []
    for part in ([1, 2], [], [4]):
        store.append("t", spark.createDataFrame([(n,) for n in part], "n int"))
    assert store.measure("t", "sums", total=F.sum("n")) == [{"total": 3}, {"total": 4}]
    store._write_text(f"{scratch}/store/_state/t-sums.json", '{"1": {"tot')  # stopped while writing
    assert store.measure("t", "sums", total=F.sum("n")) == [{"total": 3}, {"total": 4}]
    store.compact("t")
    assert store.measure("t", "sums", total=F.sum("n")) == [{"total": 7}]


def test_unfinished_compaction_hides_nothing(spark, scratch):
    store = TableStore(spark, f"{scratch}/store")
    for i in range(2):
        store.append("t", spark.createDataFrame([(i,)], "n int"))
    store._write_text(f"{scratch}/store/t/_supersedes/3", "[1, 2]")  # stopped before its data were complete
    store.append("t", spark.createDataFrame([(2,)], "n int"))
    assert sorted(r.n for r in store.read("t").collect()) == [0, 1, 2]


def test_streams_leave_earlier_loads_alone(spark, scratch):
    """A stream continues a table that a batch job filled, and a new one starts over without its checkpoint."""
    landing = write_landing(spark, f"{scratch}/landing", small_history())
    store = TableStore(spark, f"{scratch}/store")
    loader = WarehouseLoader(spark, store)
    loader.load_bronze("pizza_orders", read_landed(spark, landing, "pizza_orders").where("order_id = 1"))
    for n, checkpoint in enumerate(("first", "first", "second")):
        stream_orders_to_silver(spark, f"{landing}/pizza_orders.parque[t]", store, f"{scratch}/{checkpoint}")
        assert loader.read("bronze_orders").count() == 1 + 3 * (1 if n < 2 else 2)


def test_a_failed_replacement_leaves_the_old_table(spark, scratch):
    store = TableStore(spark, f"{scratch}/store")
    store.append("t", spark.createDataFrame([(1,), (2,)], "n int"))
    with pytest.raises(Exception, match="broken on purpose"):
        store.replace("t", spark.range(3).select(F.when(F.col("id") == 2, F.raise_error(F.lit("broken on purpose"))).otherwise(1).cast("int").alias("n")))
    assert sorted(r.n for r in store.read("t").collect()) == [1, 2]
    store.replace("t", spark.createDataFrame([(7,)], "n int"))
    assert [r.n for r in store.read("t").collect()] == [7]


def test_rebuilt_products_and_reloaded_fact_replace_the_stored_ones(spark, raw, scratch):
    loader = load(WarehouseLoader(spark, TableStore(spark, f"{scratch}/store")), raw)
    before = {tuple(r)[2:] for r in loader.read("dm_pizza").collect()}
    products = loader.rebuild_products().collect()
    assert {tuple(r)[2:] for r in products} == before and sorted(r.CD_PIZZA for r in products) == list(range(1, len(products) + 1))
    current = {r.CD_SOURCE_PIZZA_CODE: r.CD_PIZZA for r in products if r.CURRENT_INDICATOR}
    fact = {r.CD_ORDER_DETAILS: (r.CD_PIZZA, r.NR_QUANTITY) for r in loader.reload_fact().collect()}
    assert fact == {
        1: (current["r1_m"], 2), 2: (current["r2_m"], 1), 3: (current["r1_l"], None), 4: (current["r1_m"], 3), 6: (current["r1_l"], 2), 7: (current["r2_m"], 11),
    }
