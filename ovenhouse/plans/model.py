"""The warehouse as lazily built DataFrames over a folder of landed sources.

``SalesWarehouse`` computes every layer as it stands after all landed batches
have been loaded in order.  Tables whose keys or insert decisions must not be
recomputed differently (product and ingredient keys, the sales fact) are
checkpointed in the session's shared checkpoint folder once built.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ovenhouse.plans import dimensions, facts, layers, reports
from ovenhouse.sources.landed import landed_path, read_landed
from ovenhouse.schemas import LANDED

CALENDAR_START = "2015-01-01"
CALENDAR_END = "2020-12-31"


class SalesWarehouse:
    """All layers of the sales warehouse derived from the landed sources in ``landing_dir``."""

    def __init__(self, spark: SparkSession, landing_dir: str, strict_quantities: bool = False):
        self.spark = spark
        self.landing_dir = landing_dir
        self.strict_quantities = strict_quantities

    # -- landed, bronze, silver -------------------------------------------------
    @cached_property
    def raw(self) -> dict[str, DataFrame]:
        return {t: read_landed(self.spark, self.landing_dir, t) for t in LANDED}

    @cached_property
    def bronze(self) -> dict[str, DataFrame]:
        return {t: layers.to_bronze(df, t) for t, df in self.raw.items()}

    @cached_property
    def silver(self) -> dict[str, DataFrame]:
        out = {t: layers.SILVER[t](df) for t, df in self.bronze.items() if t != "order_details"}
        out["order_details"] = layers.silver_order_details(self.bronze["order_details"], strict=self.strict_quantities)
        return out

    # -- gold ----------------------------------------------------------------------
    @cached_property
    def calendar(self) -> DataFrame:
        return dimensions.dim_date(self.spark, CALENDAR_START, CALENDAR_END)

    @cached_property
    def versions(self) -> DataFrame:
        return dimensions.product_versions(self.silver["pizzas"], self.silver["pizza_types"])

    @cached_property
    def dim_product(self) -> DataFrame:
        return dimensions.dim_product(self.versions)

    @cached_property
    def recipe_ingredients(self) -> DataFrame:
        return dimensions.recipe_ingredients(self.silver["pizza_types"])

    @cached_property
    def dim_ingredient(self) -> DataFrame:
        return dimensions.dim_ingredient(self.recipe_ingredients)

    @cached_property
    def bridge(self) -> DataFrame:
        pairs = dimensions.bridge_pairs(self.silver["pizzas"], self.silver["pizza_types"], self.recipe_ingredients)
        return dimensions.bridge_ingredients(pairs, self.dim_ingredient, self.versions)

    @cached_property
    def loads(self) -> DataFrame:
        return facts.load_stamps(*self.silver.values())

    @cached_property
    def fact_orders(self) -> DataFrame:
        s = self.silver
        return facts.incremental_fact_rows(
            s["order_details"], s["pizza_orders"], s["pizzas"], self.versions, self.loads
        )[0]

    @cached_property
    def fact_orders_full_reload(self) -> DataFrame:
        s = self.silver
        return facts.full_reload_fact_rows(s["order_details"], s["pizza_orders"], s["pizzas"], self.versions)

    @cached_property
    def orphans(self) -> DataFrame:
        s = self.silver
        return facts.orphan_lines(s["order_details"], self.fact_orders, s["pizza_orders"], s["pizzas"])

    @cached_property
    def fact_inventory(self) -> DataFrame:
        return facts.ingredient_use(self.fact_orders, self.versions, self.bridge, self.dim_ingredient)

    @cached_property
    def daily_values(self) -> DataFrame:
        return reports.daily_values(self.fact_orders, self.calendar)


def landing_fingerprint(spark: SparkSession, landing_dir: str) -> tuple:
    """Path, length and modification time of every landed file (metadata only)."""
    jvm = spark._jvm
    conf = spark._jsc.hadoopConfiguration()
    files = []
    for table in LANDED:
        path = jvm.org.apache.hadoop.fs.Path(landed_path(landing_dir, table))
        fs = path.getFileSystem(conf)
        if not fs.exists(path):
            files.append((table, None))
            continue
        listing = fs.listFiles(path, True)
        while listing.hasNext():
            status = listing.next()
            files.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
    return tuple(sorted(files, key=repr))


_BUILT: dict[tuple, SalesWarehouse] = {}


def warehouse_for(spark: SparkSession, landing_dir: str, strict_quantities: bool = False) -> SalesWarehouse:
    """The warehouse model of a landing folder, shared by the jobs of one Spark application.

    Its keyed tables and sales fact are materialized in the shared checkpoint
    folder when first used; later jobs over the same, unchanged landed files
    reuse them.  Any change to the landed files gives a fresh model.
    """
    key = (spark.sparkContext.applicationId, landing_dir, strict_quantities, landing_fingerprint(spark, landing_dir))
    model = _BUILT.get(key)
    if model is None:
        model = SalesWarehouse(spark, landing_dir, strict_quantities)
        _BUILT[key] = model
    return model
