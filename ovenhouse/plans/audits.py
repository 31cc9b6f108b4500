"""Audits and history views over the landed sources and the silver layer."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ovenhouse.operators.relational import changes_only, latest_per_key, with_next
from ovenhouse.schemas import LANDED, NATURAL_KEY


def validate_raw_schema(spark: SparkSession, found: dict[str, T.StructType], sources: Iterable[str] = tuple(LANDED)) -> DataFrame:
    """One row per expected and per unexpected column of each of ``sources``, with both types."""
    rows = []
    for table in sources:
        expected = LANDED[table]
        have = {f.name: f.dataType.simpleString() for f in found[table].fields}
        want = {f.name: f.dataType.simpleString() for f in expected.fields}
        for name in [*want, *[n for n in have if n not in want]]:
            e, f = want.get(name), have.get(name)
            rows.append((table, name, e, f, e is not None and f is not None and e == f))
    schema = "table_name string, column_name string, expected_type string, found_type string, ok boolean"
    return spark.createDataFrame(rows, schema)


def schema_drift(report: DataFrame) -> list[str]:
    """Descriptions of every column that is not ok (empty when the sources conform)."""
    bad = report.where(~F.col("ok")).collect()
    return [f"{r.table_name}.{r.column_name}: expected {r.expected_type}, found {r.found_type}" for r in bad]


def batch_duplicate_keys(raw: dict[str, DataFrame]) -> DataFrame:
    """Per table and landing batch: rows, distinct keys, copies, and keys re-sent from earlier batches."""
    out = None
    for table, key in NATURAL_KEY.items():
        df = raw[table].select(F.col(key).alias("k"), "landed_at")
        per_key_batch = df.groupBy("k", "landed_at").agg(F.count(F.lit(1)).alias("n"))
        first = per_key_batch.groupBy("k").agg(F.min("landed_at").alias("first_at"))
        flagged = per_key_batch.join(first, "k")
        per_batch = flagged.groupBy("landed_at").agg(
            F.sum("n").cast("long").alias("rows"),
            F.count(F.lit(1)).alias("distinct_keys"),
            F.count_if(F.col("first_at") < F.col("landed_at")).alias("resent_keys"),
        ).select(
            F.lit(table).alias("table_name"), "landed_at", "rows", "distinct_keys",
            (F.col("rows") - F.col("distinct_keys")).alias("repeated_rows"), "resent_keys",
        )
        out = per_batch if out is None else out.unionByName(per_batch)
    return out


def orders_without_lines(raw_orders: DataFrame, raw_lines: DataFrame) -> DataFrame:
    """Order ids present on only one side: headers without lines, lines without a header."""
    h = raw_orders.groupBy("order_id").agg(F.min("landed_at").alias("h_first"), F.count(F.lit(1)).alias("h_rows"))
    ln = raw_lines.groupBy("order_id").agg(F.min("landed_at").alias("l_first"), F.count(F.lit(1)).alias("l_rows"))
    both = h.join(ln, "order_id", "full")
    one_side = both.where(F.col("h_rows").isNull() | F.col("l_rows").isNull())
    return one_side.select(
        "order_id",
        F.when(F.col("l_rows").isNull(), "header_only").otherwise("lines_only").alias("side"),
        F.coalesce("h_first", "l_first").alias("first_landed"),
        F.coalesce("h_rows", "l_rows").cast("long").alias("rows"),
    )


def category_change_log(silver_recipes: DataFrame) -> DataFrame:
    """Every recipe landing whose category differs from the previous landing of that recipe."""
    rows = silver_recipes.select("CD_PIZZA_TYPE", "CT_PIZZA_CATEGORY", "TT_INGESTION").dropDuplicates(
        ["CD_PIZZA_TYPE", "TT_INGESTION"]
    )
    from pyspark.sql import Window
    w = Window.partitionBy("CD_PIZZA_TYPE").orderBy("TT_INGESTION")
    prev = rows.select(
        "CD_PIZZA_TYPE", "TT_INGESTION", "CT_PIZZA_CATEGORY",
        F.lag("CT_PIZZA_CATEGORY").over(w).alias("from_category"),
        F.lag("TT_INGESTION").over(w).alias("_prev_at"),
    )
    return prev.where(F.col("_prev_at").isNotNull() & ~F.col("from_category").eqNullSafe(F.col("CT_PIZZA_CATEGORY"))).select(
        "CD_PIZZA_TYPE", F.col("TT_INGESTION").alias("changed_at"), "from_category", F.col("CT_PIZZA_CATEGORY").alias("to_category")
    )


def product_price_history(silver_pizzas: DataFrame) -> DataFrame:
    """Price periods per product: a new period whenever the price changes (null-safely)."""
    rows = silver_pizzas.select("CD_PIZZA", "FT_PRICE", "TT_INGESTION").dropDuplicates(["CD_PIZZA", "TT_INGESTION"])
    periods = with_next(changes_only(rows, ["CD_PIZZA"], "TT_INGESTION", ["FT_PRICE"]), ["CD_PIZZA"], "TT_INGESTION", "valid_to")
    return periods.select("CD_PIZZA", F.col("TT_INGESTION").alias("valid_from"), "valid_to", "FT_PRICE")


def current_menu(silver_pizzas: DataFrame, silver_recipes: DataFrame, ingredients: DataFrame) -> DataFrame:
    """Each product with its latest size and price and its recipe's latest name, category and ingredient count."""
    product = latest_per_key(
        silver_pizzas.select("CD_PIZZA", "CD_PIZZA_TYPE", "CT_SIZE", "FT_PRICE", "TT_INGESTION"), ["CD_PIZZA"], "TT_INGESTION"
    )
    recipe = latest_per_key(
        silver_recipes.select("CD_PIZZA_TYPE", "NM_PIZZA_NAME", "CT_PIZZA_CATEGORY", "TT_INGESTION"), ["CD_PIZZA_TYPE"], "TT_INGESTION"
    ).withColumnRenamed("TT_INGESTION", "R_AT")
    counts = ingredients.groupBy("CD_PIZZA_TYPE", F.col("TT_INGESTION").alias("R_AT")).agg(F.count(F.lit(1)).alias("n"))
    recipe = recipe.join(counts, ["CD_PIZZA_TYPE", "R_AT"], "left")
    return product.join(recipe, "CD_PIZZA_TYPE", "left").select(
        "CD_PIZZA", "CD_PIZZA_TYPE", "CT_SIZE", "FT_PRICE", "NM_PIZZA_NAME", "CT_PIZZA_CATEGORY",
        F.coalesce("n", F.lit(0)).cast("int").alias("n_ingredients"),
        F.greatest("TT_INGESTION", "R_AT").alias("last_changed"),
    )


def recipe_namesakes(silver_recipes: DataFrame) -> DataFrame:
    """Display names held by several recipe ids (latest landing of each recipe)."""
    latest = latest_per_key(
        silver_recipes.select("CD_PIZZA_TYPE", "NM_PIZZA_NAME", "CT_PIZZA_CATEGORY", "TT_INGESTION"), ["CD_PIZZA_TYPE"], "TT_INGESTION"
    )
    return latest.where(F.col("NM_PIZZA_NAME").isNotNull()).groupBy("NM_PIZZA_NAME").agg(
        F.count(F.lit(1)).alias("recipes"), F.countDistinct("CT_PIZZA_CATEGORY").alias("categories")
    ).where(F.col("recipes") >= 2)


def order_lines_current(silver_lines: DataFrame, silver_orders: DataFrame) -> DataFrame:
    """The latest re-send of every order line with its number of versions and its order's latest time."""
    cols = ["CD_ORDER_DETAILS", "CD_ORDER", "CD_PIZZA", "NR_QUANTITY", "TT_INGESTION"]
    packed = F.max(F.struct("TT_INGESTION", "CD_ORDER", "CD_PIZZA", "NR_QUANTITY")).alias("r")
    lines = silver_lines.groupBy("CD_ORDER_DETAILS").agg(packed, F.countDistinct("TT_INGESTION").alias("versions"))
    lines = lines.select("CD_ORDER_DETAILS", "r.CD_ORDER", "r.CD_PIZZA", "r.NR_QUANTITY", "r.TT_INGESTION", "versions")
    header = latest_per_key(silver_orders.select("CD_ORDER", "TT_CREATE_ORDER", "TT_INGESTION"), ["CD_ORDER"], "TT_INGESTION")
    return lines.join(header.select("CD_ORDER", "TT_CREATE_ORDER"), "CD_ORDER", "left").select(*cols, "versions", "TT_CREATE_ORDER")


def ingestion_high_water_marks(silver: dict[str, DataFrame | None]) -> DataFrame:
    """Largest TT_INGESTION and row count of each silver table (NULL and 0 when missing)."""
    out = None
    for name, df in silver.items():
        if df is None:
            spark = SparkSession.getActiveSession()
            part = spark.createDataFrame([(name, None, 0)], "table_name string, high_water_mark timestamp, rows bigint")
        else:
            part = df.agg(F.max("TT_INGESTION").alias("high_water_mark"), F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("table_name"), "high_water_mark", "rows"
            )
        out = part if out is None else out.unionByName(part)
    return out


def rows_per_batch(silver: dict[str, DataFrame]) -> DataFrame:
    """Silver rows per table and ingestion batch."""
    out = None
    for name, df in silver.items():
        part = df.groupBy("TT_INGESTION").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "TT_INGESTION", "rows"
        )
        out = part if out is None else out.unionByName(part)
    return out


def product_versions_as_of(dim: DataFrame, at: dt.datetime) -> DataFrame:
    """The version of every product valid at instant ``at``."""
    t = F.timestamp_micros(F.lit(int(at.timestamp() * 1_000_000)))
    return dim.where((F.col("DT_EFFECTIVE_DATE") <= t) & (t < F.col("EXPIRATION_DATE"))).select(
        "CD_SOURCE_PIZZA_CODE", "CD_PIZZA", "CD_DURABLE_PIZZA", "CT_SIZE", "NM_PIZZA_NAME", "CT_PIZZA_CATEGORY", "DT_EFFECTIVE_DATE"
    )


def late_line_recovery(raw_lines: DataFrame, raw_orders: DataFrame, fact: DataFrame, orphans: DataFrame) -> DataFrame:
    """Lines that landed before their header, by landing lag, split into loaded and lost."""
    line_first = raw_lines.groupBy("order_details_id").agg(
        F.min(F.struct("landed_at", "order_id")).alias("f")
    ).select("order_details_id", F.col("f.landed_at").alias("line_at"), F.col("f.order_id").alias("order_id"))
    header_first = raw_orders.groupBy("order_id").agg(F.min("landed_at").alias("header_at"))
    early = line_first.join(header_first, "order_id", "left").where(
        F.col("header_at").isNull() | (F.col("line_at") < F.col("header_at"))
    )
    lag_days = F.floor((F.unix_micros("header_at") - F.unix_micros("line_at")) / F.lit(86_400_000_000)).cast("int")
    loaded = fact.select(F.col("CD_ORDER_DETAILS").alias("order_details_id")).withColumn("_loaded", F.lit(1))
    lost = orphans.select(F.col("CD_ORDER_DETAILS").alias("order_details_id")).withColumn("_lost", F.lit(1))
    return early.join(loaded, "order_details_id", "left").join(lost, "order_details_id", "left").groupBy(
        lag_days.alias("lag_days")
    ).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("_loaded").alias("loaded"),
        F.count("_lost").alias("lost"),
    )


def fact_correction_drift(incremental: DataFrame, reload: DataFrame) -> DataFrame:
    """Line ids whose quantity, price or date key differ between the incremental fact and a full reload."""
    i = incremental.select(
        "CD_ORDER_DETAILS", F.col("NR_QUANTITY").alias("inc_quantity"), F.col("FT_PRICE").alias("inc_price"),
        F.col("DK_CREATE_ORDER").alias("inc_date_key"), F.col("TT_VALUE").alias("inc_value"), F.lit(True).alias("_i"),
    )
    r = reload.select(
        "CD_ORDER_DETAILS", F.col("NR_QUANTITY").alias("reload_quantity"), F.col("FT_PRICE").alias("reload_price"),
        F.col("DK_CREATE_ORDER").alias("reload_date_key"), F.col("TT_VALUE").alias("reload_value"), F.lit(True).alias("_r"),
    )
    j = i.join(r, "CD_ORDER_DETAILS", "full")
    side = F.when(F.col("_i").isNull(), "reload_only").when(F.col("_r").isNull(), "incremental_only").otherwise("both")
    differs = (
        ~F.col("inc_quantity").eqNullSafe(F.col("reload_quantity"))
        | ~F.col("inc_price").eqNullSafe(F.col("reload_price"))
        | ~F.col("inc_date_key").eqNullSafe(F.col("reload_date_key"))
    )
    return j.where(F.col("_i").isNull() | F.col("_r").isNull() | differs).select(
        "CD_ORDER_DETAILS", side.alias("side"), "inc_quantity", "reload_quantity", "inc_price", "reload_price",
        "inc_date_key", "reload_date_key", "inc_value", "reload_value",
    )


# Reference SQL (DuckDB, landed tables as views).  arg_max over a one-element
# list keeps a NULL value of the latest row (DuckDB's arg_max skips NULL values).
BATCH_DUPLICATE_KEYS_SQL = """
WITH keyed AS (
    SELECT 'pizza_types' AS table_name, pizza_type_id AS k, landed_at FROM pizza_types
    UNION ALL SELECT 'pizzas', pizza_id, landed_at FROM pizzas
    UNION ALL SELECT 'pizza_orders', CAST(order_id AS VARCHAR), landed_at FROM pizza_orders
    UNION ALL SELECT 'order_details', CAST(order_details_id AS VARCHAR), landed_at FROM order_details
), per_key AS (
    SELECT table_name, k, landed_at, count(*) AS n,
           min(landed_at) OVER (PARTITION BY table_name, k) AS first_at
    FROM keyed GROUP BY table_name, k, landed_at
)
SELECT table_name, landed_at, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_keys,
       CAST(sum(n) - count(*) AS BIGINT) AS repeated_rows,
       count(*) FILTER (WHERE first_at < landed_at) AS resent_keys
FROM per_key GROUP BY table_name, landed_at
"""

ORDERS_WITHOUT_LINES_SQL = """
WITH h AS (SELECT order_id, min(landed_at) AS f, count(*) AS n FROM pizza_orders GROUP BY order_id),
     l AS (SELECT order_id, min(landed_at) AS f, count(*) AS n FROM order_details GROUP BY order_id)
SELECT order_id, 'header_only' AS side, f AS first_landed, n AS rows
FROM h WHERE order_id NOT IN (SELECT order_id FROM l)
UNION ALL
SELECT order_id, 'lines_only', f, n FROM l WHERE order_id NOT IN (SELECT order_id FROM h)
"""

ORDER_LINES_CURRENT_SQL = """
WITH lines AS (
    SELECT order_details_id AS CD_ORDER_DETAILS,
           arg_max([order_id], landed_at)[1] AS CD_ORDER,
           arg_max([pizza_id], landed_at)[1] AS CD_PIZZA,
           arg_max([CASE WHEN regexp_full_match(trim(quantity, ' '), '-?[0-9]+')
                         THEN TRY_CAST(trim(quantity, ' ') AS INTEGER) END], landed_at)[1] AS NR_QUANTITY,
           max(landed_at) AS TT_INGESTION,
           count(DISTINCT landed_at) AS versions
    FROM order_details GROUP BY order_details_id
), headers AS (
    SELECT order_id,
           arg_max([CASE WHEN order_date IS NOT NULL
                          AND regexp_full_match(order_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
                         THEN to_timestamp(epoch(order_date)
                              + CAST(substr(order_time, 1, 2) AS INTEGER) * 3600
                              + CAST(substr(order_time, 4, 2) AS INTEGER) * 60
                              + CAST(substr(order_time, 7, 2) AS INTEGER)) END], landed_at)[1] AS TT_CREATE_ORDER
    FROM pizza_orders GROUP BY order_id
)
SELECT l.*, h.TT_CREATE_ORDER FROM lines l LEFT JOIN headers h ON l.CD_ORDER = h.order_id
"""

CATEGORY_CHANGE_LOG_SQL = """
WITH rows AS (
    SELECT DISTINCT pizza_type_id AS CD_PIZZA_TYPE, landed_at AS TT_INGESTION,
           trim(upper(replace(category, 'ß', 'SS')), ' ') AS cat
    FROM pizza_types
), ordered AS (
    SELECT *, lag(cat) OVER w AS prev_cat, lag(TT_INGESTION) OVER w AS prev_at
    FROM rows WINDOW w AS (PARTITION BY CD_PIZZA_TYPE ORDER BY TT_INGESTION)
)
SELECT CD_PIZZA_TYPE, TT_INGESTION AS changed_at, prev_cat AS from_category, cat AS to_category
FROM ordered WHERE prev_at IS NOT NULL AND prev_cat IS DISTINCT FROM cat
"""


def gold_load_log(batches: DataFrame, history: DataFrame, listed: DataFrame, ingredient_dim: DataFrame, pairs: DataFrame, fact: DataFrame) -> DataFrame:
    """What each landing batch inserted and updated in the gold tables, zeros included.

    ``history`` holds the versions of the products that the ``batches`` touched,
    ``listed`` the ingredients that their recipes list, ``pairs`` the bridge pairs of
    those products; each row knows the batch that brought it in.
    """

    def changes(rows: DataFrame, table: str, at: str, updated: bool = False) -> DataFrame:
        return rows.select(F.col(at).alias("TT_INGESTION"), F.lit(table).alias("table_name"), F.lit(int(not updated)).alias("i"), F.lit(int(updated)).alias("u"))

    names = listed.select("NM_INGREDIENT", "TT_INGESTION").distinct().join(ingredient_dim.select("NM_INGREDIENT", "FIRST_LISTED"), "NM_INGREDIENT")
    is_new = F.col("TT_INGESTION") == F.col("FIRST_LISTED")
    bridge = "bd_bridge_ingredients_pizzas"
    every = [
        changes(history, "dm_pizza", "OPENED_AT"), changes(history.where("EXPIRED_AT is not null"), "dm_pizza", "EXPIRED_AT", updated=True),
        changes(names.where(is_new), "dm_ingredient", "TT_INGESTION"), changes(names.where(~is_new), "dm_ingredient", "TT_INGESTION", updated=True),
        changes(pairs, bridge, "LINKED_AT"), changes(fact, "ft_orders", "LOAD_AT"),
    ]
    counts = reduce(DataFrame.union, every).groupBy("TT_INGESTION", "table_name").agg(F.sum("i").alias("i"), F.sum("u").alias("u"))
    tables = F.array(*map(F.lit, ("dm_pizza", "dm_ingredient", bridge, "ft_orders")))
    lines = batches.select(F.col("LOAD_AT").alias("TT_INGESTION"), F.explode(tables).alias("table_name"))
    return lines.join(counts, ["TT_INGESTION", "table_name"], "left").select(
        "TT_INGESTION", "table_name", F.coalesce("i", F.lit(0)).cast("long").alias("rows_inserted"), F.coalesce("u", F.lit(0)).cast("long").alias("rows_updated")
    )
