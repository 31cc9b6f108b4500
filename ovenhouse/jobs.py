"""Runnable jobs: each takes a Spark session and the folder of landed sources.

Every function returns a DataFrame without collecting it.  Jobs that describe
a stored layer run the loader into a fresh table store under the session's
shared checkpoint folder and return what was stored; the others compute the
warehouse as it stands after every landed batch has been loaded in order.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ovenhouse.operators.checkpoints import checkpoint_root
from ovenhouse.operators.relational import latest_per_key
from ovenhouse.plans import approx, audits, costing, dimensions, facts, forecast, layers, quality, reports
from ovenhouse.plans.model import warehouse_for
from ovenhouse.plans.quality import QualityGateError
from ovenhouse.plans.warehouse import GOLD_TABLES, WarehouseLoader, bronze_table, silver_table
from ovenhouse.schemas import LANDED, LAYER_NAME
from ovenhouse.sources.landed import landed_path, read_landed
from ovenhouse.sources.store import TableStore
from ovenhouse.streaming import landing

SNAPSHOT_DAY = dt.date(2019, 3, 15)
AS_OF = dt.datetime(2018, 6, 30, tzinfo=dt.timezone.utc)


def new_store(spark: SparkSession, name: str = "warehouse") -> TableStore:
    """A fresh, empty table store inside the session's shared checkpoint folder."""
    root = checkpoint_root(spark).rstrip("/")
    return TableStore(spark, f"{root}/ovenhouse-{name}-{uuid.uuid4().hex}")


def landed_tables(spark: SparkSession, landing_dir: str) -> dict[str, DataFrame]:
    """The landed sources with every column of their files, so that validation sees unexpected ones."""
    return {t: spark.read.parquet(landed_path(landing_dir, t)) for t in LANDED}


def _loaded(spark: SparkSession, landing_dir: str, gold: bool = False) -> WarehouseLoader:
    loader = WarehouseLoader(spark, new_store(spark))
    raw = landed_tables(spark, landing_dir)
    loader.validate(raw)
    loader.raw_to_silver(raw)
    if gold:
        loader.load_gold()
    return loader


# ---------------------------------------------------------------- raw to silver
def _stored_bronze(spark: SparkSession, landing_dir: str, source: str) -> DataFrame:
    """The bronze table of one source; no other source is read."""
    return _load_source(spark, landing_dir, source).read(bronze_table(source))


def _stored_silver(spark: SparkSession, landing_dir: str, source: str) -> DataFrame:
    """The silver table of one source; no other source is read."""
    loader = _load_source(spark, landing_dir, source)
    loader.load_silver(source)
    return loader.read(silver_table(source))


def _load_source(spark: SparkSession, landing_dir: str, source: str, store: TableStore | None = None) -> WarehouseLoader:
    loader = WarehouseLoader(spark, store or new_store(spark))
    raw = spark.read.parquet(landed_path(landing_dir, source))
    loader.validate({source: raw}, [source])
    loader.load_bronze(source, raw)
    return loader


def bronze_orders(spark, landing_dir):
    """Order headers copied to bronze, batch by batch, partitioned by ingestion month."""
    return _stored_bronze(spark, landing_dir, "pizza_orders")


def bronze_order_details(spark, landing_dir):
    """Order lines copied to bronze, batch by batch, partitioned by ingestion month."""
    return _stored_bronze(spark, landing_dir, "order_details")


def bronze_pizzas(spark, landing_dir):
    """Products copied to bronze, batch by batch."""
    return _stored_bronze(spark, landing_dir, "pizzas")


def bronze_pizza_types(spark, landing_dir):
    """Recipes copied to bronze, batch by batch."""
    return _stored_bronze(spark, landing_dir, "pizza_types")


def silver_orders(spark, landing_dir):
    """Order headers in silver with the fused UTC order timestamp."""
    return _stored_silver(spark, landing_dir, "pizza_orders")


def silver_order_details(spark, landing_dir):
    """Order lines in silver with integer quantities (NULL when unparsable)."""
    return _stored_silver(spark, landing_dir, "order_details")


def silver_pizzas(spark, landing_dir):
    """Products in silver with normalized size and exact money price."""
    return _stored_silver(spark, landing_dir, "pizzas")


def silver_pizza_types(spark, landing_dir):
    """Recipes in silver with normalized name, category and ingredient list."""
    return _stored_silver(spark, landing_dir, "pizza_types")


def raw_to_silver(spark, landing_dir):
    """Load every batch of the four sources through bronze into silver; rows per table and batch."""
    loader = _loaded(spark, landing_dir)
    return audits.rows_per_batch({LAYER_NAME[s]: loader.read(silver_table(s)) for s in LANDED})


def ingestion_high_water_marks(spark, landing_dir):
    """High-water mark and row count of each silver table after loading every batch."""
    loader = _loaded(spark, landing_dir)
    return audits.ingestion_high_water_marks({LAYER_NAME[s]: loader.read(silver_table(s)) for s in LANDED})


def validate_raw_schema(spark, landing_dir):
    """Expected against found column types of every landed source."""
    raw = {t: spark.read.parquet(f"{landing_dir.rstrip('/')}/{t}.parquet") for t in LANDED}
    return audits.validate_raw_schema(spark, {t: df.schema for t, df in raw.items()})


def quarantine_order_details(spark, landing_dir):
    """Order lines set aside with the reason they cannot load cleanly."""
    return _load_source(spark, landing_dir, "order_details").read("quarantine_order_details")


def quarantine_pizza_orders(spark, landing_dir):
    """Order headers set aside because their order time cannot be built."""
    return _load_source(spark, landing_dir, "pizza_orders").read("quarantine_orders")


def quarantine_pizzas(spark, landing_dir):
    """Product rows set aside for an unknown size or an impossible price."""
    return _load_source(spark, landing_dir, "pizzas").read("quarantine_pizzas")


def batch_duplicate_keys(spark, landing_dir):
    """Copies inside each landing batch and keys re-sent from earlier batches."""
    return audits.batch_duplicate_keys(landed_tables(spark, landing_dir))


def orders_without_lines(spark, landing_dir):
    """Order ids that have a header but no lines, or lines but no header."""
    raw = landed_tables(spark, landing_dir)
    return audits.orders_without_lines(raw["pizza_orders"], raw["order_details"])


# ---------------------------------------------------------------- whole loads
def load_gold(spark, landing_dir):
    """Load silver and then the six gold tables; their row counts."""
    return _loaded(spark, landing_dir, gold=True).gold_counts()


def load_warehouse(spark, landing_dir):
    """The scheduled job; gold row counts.  The gate's expected failure is kept in the stored report."""
    loader = WarehouseLoader(spark, new_store(spark))
    try:
        loader.load_warehouse(landed_tables(spark, landing_dir))
    except QualityGateError:
        pass
    return loader.gold_counts()


def _table_counts(loader: WarehouseLoader, tables: list[str]) -> dict[str, int]:
    out = {}
    for t in tables:
        df = loader.read(t)
        out[t] = 0 if df is None else df.count()
    return out


def replay_loaded_batch(spark, landing_dir):
    """Rows added by replaying the newest order-line batch after a full load (all zero)."""
    loader = WarehouseLoader(spark, new_store(spark))
    raw = landed_tables(spark, landing_dir)
    try:
        loader.load_warehouse(raw)
    except QualityGateError:
        pass
    tables = [bronze_table(s) for s in LANDED] + [silver_table(s) for s in LANDED] + GOLD_TABLES
    before = _table_counts(loader, tables)
    newest = raw["order_details"].agg(F.max("landed_at")).first()[0]
    replay = {t: df.where(F.col("landed_at") == F.lit(newest)) for t, df in raw.items()}
    try:
        loader.load_warehouse(replay)
    except QualityGateError:
        pass
    after = _table_counts(loader, tables)
    return spark.createDataFrame([(t, after[t] - before[t]) for t in tables], "table_name string, rows_added bigint")


class _Stop(Exception):
    pass


def resume_after_interrupted_load(spark, landing_dir, stop_after_writes: int = 13):
    """Gold row counts after a load stopped after some committed write and was restarted."""
    store = new_store(spark)
    writes = {"n": 0}

    def stop(_table: str) -> None:
        writes["n"] += 1
        if writes["n"] >= stop_after_writes:  # what runs beside it stops too
            raise _Stop()

    raw = landed_tables(spark, landing_dir)
    try:
        WarehouseLoader(spark, store, after_write=stop).load_warehouse(raw)
    except (_Stop, QualityGateError):
        pass
    restarted = WarehouseLoader(spark, store)
    try:
        restarted.load_warehouse(raw)
    except QualityGateError:
        pass
    return restarted.gold_counts()


def gold_load_log(spark, landing_dir):
    """What each landing batch inserted and updated in the gold tables."""
    return _loaded(spark, landing_dir, gold=True).read("gold_load_log")


def fact_inventory_daily_runs(spark, landing_dir):
    """The ingredient snapshot that one run after each load leaves, each counting the day before."""
    loader = _loaded(spark, landing_dir, gold=True)
    names = loader.read("dm_ingredient").select("CD_INGREDIENT", "NM_INGREDIENT")
    return loader.snapshot_daily_runs().join(names, "CD_INGREDIENT").select("DK_INVENTORY_SNAPSHOT", "CD_INGREDIENT", "NM_INGREDIENT", "NR_QUANTITY")


def compact_warehouse(spark, landing_dir, first_load_until: dt.datetime = AS_OF):
    """Rows and data files of every stored table after two loads and a compaction."""
    loader = WarehouseLoader(spark, new_store(spark))
    raw = landed_tables(spark, landing_dir)
    for part in ({t: df.where(F.col("landed_at") <= F.lit(first_load_until)) for t, df in raw.items()}, raw):
        try:
            loader.load_warehouse(part)
        except QualityGateError:
            pass
    return loader.compact()


def recover_missed_lines(spark, landing_dir):
    """Lines whose header or product landed too late for the lookback, inserted into the stored fact."""
    return _loaded(spark, landing_dir, gold=True).recover_missed_lines()


def inventory_snapshot_for_day(spark, landing_dir, day: dt.date = SNAPSHOT_DAY):
    """The scheduled snapshot of one day: ingredient use inserted once per (day, ingredient)."""
    loader = _loaded(spark, landing_dir, gold=True)
    key = day.year * 10000 + day.month * 100 + day.day
    loader.snapshot_inventory([key])
    names = loader.read("dm_ingredient").select("CD_INGREDIENT", "NM_INGREDIENT")
    stored = loader.read("ft_inventory").where(F.col("DK_INVENTORY_SNAPSHOT") == key)
    return stored.join(names, "CD_INGREDIENT").select("DK_INVENTORY_SNAPSHOT", "CD_INGREDIENT", "NM_INGREDIENT", "NR_QUANTITY")


# ---------------------------------------------------------------- dimensions
def recipe_ingredients(spark, landing_dir):
    """One row per recipe landing and listed ingredient."""
    return warehouse_for(spark, landing_dir).recipe_ingredients


def dim_product_scd2(spark, landing_dir):
    """The type-2 product dimension after one load per landing batch."""
    return warehouse_for(spark, landing_dir).dim_product


def dim_product_full_rebuild(spark, landing_dir):
    """The type-2 product dimension rebuilt in one load, keys 1..n."""
    store = new_store(spark)
    for source in ("pizzas", "pizza_types"):
        loader = _load_source(spark, landing_dir, source, store)
        loader.load_silver(source)
    return loader.rebuild_products()


def dim_ingredient(spark, landing_dir):
    """The ingredient dimension: stable key and last listing stamp per name."""
    return warehouse_for(spark, landing_dir).dim_ingredient


def dim_date(spark, landing_dir):
    """The calendar dimension, 2015-01-01 to 2020-12-31."""
    return warehouse_for(spark, landing_dir).calendar


def bridge_ingredients(spark, landing_dir):
    """Ingredient to durable product pairs, following recipes by id."""
    return warehouse_for(spark, landing_dir).bridge.drop("LINKED_AT")


def current_menu(spark, landing_dir):
    """Each product as it stands now, with its recipe and ingredient count."""
    w = warehouse_for(spark, landing_dir)
    return audits.current_menu(w.silver["pizzas"], w.silver["pizza_types"], w.recipe_ingredients)


def category_change_log(spark, landing_dir):
    """Every change of a recipe's category."""
    return audits.category_change_log(warehouse_for(spark, landing_dir).silver["pizza_types"])


def product_price_history(spark, landing_dir):
    """Price periods of every product."""
    return audits.product_price_history(warehouse_for(spark, landing_dir).silver["pizzas"])


def recipe_namesakes(spark, landing_dir):
    """Display names shared by several recipes."""
    return audits.recipe_namesakes(warehouse_for(spark, landing_dir).silver["pizza_types"])


def product_versions_as_of(spark, landing_dir, at: dt.datetime = AS_OF):
    """The product versions valid at one instant."""
    return audits.product_versions_as_of(warehouse_for(spark, landing_dir).dim_product, at)


def order_lines_current(spark, landing_dir):
    """The latest state of every order line and its order time."""
    w = warehouse_for(spark, landing_dir)
    return audits.order_lines_current(w.silver["order_details"], w.silver["pizza_orders"])


# ---------------------------------------------------------------- facts
def fact_orders(spark, landing_dir):
    """The sales fact after one incremental load per landing batch."""
    return warehouse_for(spark, landing_dir).fact_orders.select(*facts.FACT_COLUMNS)


def fact_orders_full_reload(spark, landing_dir):
    """The sales fact rebuilt from all silver history in one load."""
    return _loaded(spark, landing_dir, gold=True).reload_fact()


def fact_orphan_lines(spark, landing_dir):
    """Silver order lines the incremental fact never took, with the reason."""
    return warehouse_for(spark, landing_dir).orphans


def fact_inventory(spark, landing_dir):
    """Daily ingredient snapshot: order lines per day and ingredient."""
    return warehouse_for(spark, landing_dir).fact_inventory


def fact_inventory_by_quantity(spark, landing_dir):
    """Daily ingredient use weighted by pizzas sold."""
    w = warehouse_for(spark, landing_dir)
    return facts.ingredient_use(w.fact_orders, w.versions, w.bridge, w.dim_ingredient, by_quantity=True)


def order_lines_explode_to_ingredients(spark, landing_dir):
    """Every sold line expanded to its product's ingredients."""
    w = warehouse_for(spark, landing_dir)
    return facts.ingredient_lines(w.fact_orders, w.versions, w.bridge)


def late_line_recovery(spark, landing_dir):
    """Lines that landed before their header, by lag: recovered by the lookback or lost."""
    w = warehouse_for(spark, landing_dir)
    return audits.late_line_recovery(w.raw["order_details"], w.raw["pizza_orders"], w.fact_orders, w.orphans)


def fact_correction_drift(spark, landing_dir):
    """Where the incremental fact and a full reload disagree."""
    w = warehouse_for(spark, landing_dir)
    return audits.fact_correction_drift(w.fact_orders, w.fact_orders_full_reload)


# ---------------------------------------------------------------- checks
def check_price_range(spark, landing_dir):
    """Silver prices outside (0, 100], NULLs apart."""
    return quality.check_price_range(warehouse_for(spark, landing_dir).silver["pizzas"])


def check_quantity_range(spark, landing_dir):
    """Silver quantities outside (0, 10], NULLs apart."""
    return quality.check_quantity_range(warehouse_for(spark, landing_dir).silver["order_details"])


def check_single_current(spark, landing_dir):
    """Surplus and missing active versions in the product dimension."""
    return quality.check_single_current(warehouse_for(spark, landing_dir).dim_product)


def check_version_intervals(spark, landing_dir):
    """Products whose versions do not tile time."""
    return quality.check_version_intervals(warehouse_for(spark, landing_dir).dim_product)


def check_fact_reconciliation(spark, landing_dir):
    """Silver lines against fact rows and orphans."""
    w = warehouse_for(spark, landing_dir)
    return quality.check_fact_reconciliation(w.silver["order_details"], w.fact_orders, w.orphans)


def check_bridge_coverage(spark, landing_dir):
    """Current products without ingredients in the bridge."""
    w = warehouse_for(spark, landing_dir)
    return quality.check_bridge_coverage(w.versions, w.bridge, w.silver["pizzas"], w.silver["pizza_types"])


def quality_gate(spark, landing_dir):
    """The report of every check; ``enforce_gate`` fails a scheduled run on it."""
    w = warehouse_for(spark, landing_dir)
    return quality.gate_report(
        quality.check_price_range(w.silver["pizzas"]),
        quality.check_quantity_range(w.silver["order_details"]),
        quality.check_single_current(w.dim_product),
    )


# ---------------------------------------------------------------- reports
def sales_year_over_year(spark, landing_dir):
    """Monthly sales beside the same month a year earlier."""
    return reports.sales_year_over_year(warehouse_for(spark, landing_dir).fact_orders)


def sales_by_version(spark, landing_dir):
    """Sales per product version."""
    w = warehouse_for(spark, landing_dir)
    return reports.sales_by_version(w.fact_orders, w.dim_product)


def sales_by_category_month(spark, landing_dir):
    """Monthly sales per category as loaded."""
    w = warehouse_for(spark, landing_dir)
    return reports.sales_by_category_month(w.fact_orders, w.dim_product)


def sales_restated_current_category(spark, landing_dir):
    """Monthly sales per current category."""
    w = warehouse_for(spark, landing_dir)
    return reports.sales_restated_current_category(w.fact_orders, w.dim_product)


def sales_by_size_quarter(spark, landing_dir):
    """Quarterly sales per size."""
    w = warehouse_for(spark, landing_dir)
    return reports.sales_by_size_quarter(w.fact_orders, w.dim_product)


def top_products_by_month(spark, landing_dir):
    """Top five products of each month by pizzas sold, ties kept."""
    w = warehouse_for(spark, landing_dir)
    return reports.top_products_by_month(w.fact_orders, w.dim_product)


def sales_by_hour_and_weekday(spark, landing_dir):
    """Sales by weekday and hour of the order time."""
    w = warehouse_for(spark, landing_dir)
    times = latest_per_key(
        w.silver["pizza_orders"].select("CD_ORDER", "TT_CREATE_ORDER", "TT_INGESTION"), ["CD_ORDER"], "TT_INGESTION"
    ).select("CD_ORDER", "TT_CREATE_ORDER")
    return reports.sales_by_hour_and_weekday(w.fact_orders, times)


def average_order_value_by_month(spark, landing_dir):
    """Monthly basket figures."""
    return reports.average_order_value_by_month(warehouse_for(spark, landing_dir).fact_orders)


def cumulative_sales_year_to_date(spark, landing_dir):
    """Daily value with the running year-to-date total."""
    return reports.cumulative_sales_year_to_date(warehouse_for(spark, landing_dir).daily_values)


def rolling_7_day_sales(spark, landing_dir):
    """Seven-day moving average of daily value."""
    return reports.rolling_7_day_sales(warehouse_for(spark, landing_dir).daily_values)


def days_without_sales(spark, landing_dir):
    """Calendar days without sales, with raw orders of that day."""
    w = warehouse_for(spark, landing_dir)
    return reports.days_without_sales(w.daily_values, w.raw["pizza_orders"])


def sales_anomaly_days(spark, landing_dir):
    """Days far from the previous four weeks' level."""
    return reports.sales_anomaly_days(warehouse_for(spark, landing_dir).daily_values)


def ingredient_usage_year_over_year(spark, landing_dir):
    """Monthly ingredient use beside the same month a year earlier."""
    w = warehouse_for(spark, landing_dir)
    return reports.ingredient_usage_year_over_year(w.fact_inventory)


def _ingredient_costs(spark, landing_dir):
    return spark.read.parquet(landed_path(landing_dir, "ingredient_costs"))


def ingredient_cost_by_month(spark, landing_dir):
    """Monthly ingredient use priced at each ingredient's unit cost."""
    return costing.ingredient_cost_by_month(fact_inventory_by_quantity(spark, landing_dir), _ingredient_costs(spark, landing_dir))


def product_margin_by_month(spark, landing_dir):
    """Monthly sales value, ingredient cost and margin per product."""
    w = warehouse_for(spark, landing_dir)
    return costing.product_margin_by_month(w.fact_orders, w.versions, w.bridge, _ingredient_costs(spark, landing_dir))


def products_bought_together(spark, landing_dir):
    """Pairs of products ordered together at least 20 times, with their lift."""
    w = warehouse_for(spark, landing_dir)
    return costing.products_bought_together(w.fact_orders, w.versions)


def landing_delay_report(spark, landing_dir):
    """How many days after the order day headers first land."""
    return reports.landing_delay_report(read_landed(spark, landing_dir, "pizza_orders"))


def first_sale_after_launch(spark, landing_dir):
    """Per product: first landing, first sale and lines sold."""
    w = warehouse_for(spark, landing_dir)
    return reports.first_sale_after_launch(w.silver["pizzas"], w.fact_orders, w.dim_product)


# ---------------------------------------------------------------- streams
def _stream_scratch(spark: SparkSession, name: str) -> str:
    return f"{checkpoint_root(spark).rstrip('/')}/ovenhouse-{name}-{uuid.uuid4().hex}"


def _landing_file(landing_dir: str, table: str) -> str:
    # A pattern, so that the file stream source accepts a single landed file as well as a folder of them.
    return f"{landing_dir.rstrip('/')}/{table}.parque[t]"


def stream_bronze_order_details(spark, landing_dir):
    """Order lines copied to bronze by a checkpointed stream."""
    root = _stream_scratch(spark, "stream-bronze")
    landing.stream_bronze_order_details(spark, _landing_file(landing_dir, "order_details"), f"{root}/bronze", f"{root}/checkpoint")
    cols = ["CD_ORDER_DETAILS", "CD_ORDER", "CD_PIZZA", "NR_QUANTITY", "TT_INGESTION", "NR_YEAR", "NR_MONTH"]
    return spark.read.parquet(f"{root}/bronze").select(*cols)


def stream_silver_order_details(spark, landing_dir):
    """Order lines carried from a bronze stream into silver by a second checkpointed stream."""
    root = _stream_scratch(spark, "stream-silver")
    landing.stream_bronze_order_details(spark, _landing_file(landing_dir, "order_details"), f"{root}/bronze", f"{root}/checkpoint-bronze")
    landing.stream_silver_order_details(spark, f"{root}/bronze", f"{root}/silver", f"{root}/checkpoint-silver")
    cols = ["CD_ORDER_DETAILS", "CD_ORDER", "CD_PIZZA", "NR_QUANTITY", "TT_INGESTION", "NR_YEAR", "NR_MONTH"]
    return spark.read.parquet(f"{root}/silver").select(*cols)


def stream_silver_orders(spark, landing_dir):
    """Order headers streamed through bronze into silver in one checkpointed stream."""
    root = _stream_scratch(spark, "stream-orders")
    store = TableStore(spark, f"{root}/store")
    landing.stream_orders_to_silver(spark, _landing_file(landing_dir, "pizza_orders"), store, f"{root}/checkpoint")
    return store.read("silver_orders")


def stream_landing_batch_totals(spark, landing_dir):
    """Per-batch tally of streamed order lines and their parse failures."""
    root = _stream_scratch(spark, "stream-tally")
    store = TableStore(spark, f"{root}/store")
    landing.stream_landing_batch_totals(spark, _landing_file(landing_dir, "order_details"), store, f"{root}/checkpoint")
    return store.read("landing_batch_totals", latest_only=True)


def stream_fact_orders(spark, landing_dir):
    """The sales fact fed by a checkpointed stream of order lines."""
    root = _stream_scratch(spark, "stream-fact")
    store = TableStore(spark, f"{root}/store")
    landing.stream_fact_orders(spark, landing_dir, store, f"{root}/checkpoint")
    return store.read("ft_orders").select(*facts.FACT_COLUMNS)


def stream_daily_sales_by_order_date(spark, landing_dir):
    """Daily sales by order date maintained from streamed lines and headers with a watermark."""
    root = _stream_scratch(spark, "stream-daily")
    store = TableStore(spark, f"{root}/store")
    landing.stream_daily_sales_by_order_date(spark, landing_dir, store, f"{root}/checkpoint")
    return landing.daily_sales_totals(store)


# ---------------------------------------------------------------- sketches and forecasts
def approx_distinct_orders_by_product_month(spark, landing_dir):
    """Estimated distinct orders per product and month."""
    w = warehouse_for(spark, landing_dir)
    return approx.approx_distinct_orders_by_product_month(w.fact_orders, w.dim_product)


def approx_line_value_quantiles(spark, landing_dir):
    """Approximate line value percentiles per month."""
    return approx.approx_line_value_quantiles(warehouse_for(spark, landing_dir).fact_orders)


def approx_hot_products_by_year(spark, landing_dir):
    """Products with at least one percent of a year's lines."""
    w = warehouse_for(spark, landing_dir)
    return approx.hot_products_by_year(w.fact_orders, w.dim_product)


def daily_sales_forecast(spark, landing_dir):
    """Forecast of daily sales value for 2020 from the history up to 2019; model stored beside it."""
    w = warehouse_for(spark, landing_dir)
    pred, model = forecast.daily_sales_forecast(w.daily_values, w.calendar)
    store = new_store(spark, "forecast")
    store.replace("daily_sales_model", model)
    store.replace("daily_sales_forecast", pred)
    return store.read("daily_sales_forecast", latest_only=True)


def ingredient_demand_forecast(spark, landing_dir):
    """Forecast of daily ingredient use for 2020 from the snapshot up to 2019; model stored beside it."""
    w = warehouse_for(spark, landing_dir)
    pred, model = forecast.ingredient_demand_forecast(w.daily_values, w.fact_inventory, w.calendar)
    store = new_store(spark, "forecast")
    store.replace("ingredient_demand_model", model)
    store.replace("ingredient_demand_forecast", pred)
    return store.read("ingredient_demand_forecast", latest_only=True)
