"""Bronze and silver projections and the quarantine of rows that cannot load cleanly.

Bronze is a renamed, stamped copy of every landing; silver is typed and
cleaned but still keeps the full history (one row per bronze row).  Both are
stateless per row, so a load of many batches equals loading them one by one.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ovenhouse.functions import (
    combine_date_time,
    hms_is_valid,
    normalize_text,
    parse_int_text,
    price_to_money,
    utc_month,
    utc_year,
)
from ovenhouse.schemas import BRONZE_RENAMES, PARTITIONED

VALID_SIZES = ["S", "M", "L", "XL", "XXL"]


def to_bronze(raw: DataFrame, table: str) -> DataFrame:
    """Rename to the house convention; orders and lines also get ingestion year and month (UTC)."""
    renames = BRONZE_RENAMES[table]
    out = raw.select(*[F.col(src).alias(dst) for src, dst in renames.items()])
    if table in PARTITIONED:
        out = out.withColumns({
            "NR_YEAR": utc_year("TT_INGESTION").cast("int"),
            "NR_MONTH": utc_month("TT_INGESTION").cast("int"),
        })
    return out


def unseen_batches(raw: DataFrame, loaded: Collection[int]) -> DataFrame:
    """Landed rows whose batch stamp is not among the loaded ones (replays and restarts add nothing).

    ``loaded`` holds UTC epoch microseconds, about one a day, so they go to the rows by broadcast.
    """
    if not loaded:
        return raw
    stamps = raw.sparkSession.createDataFrame([(b,) for b in loaded], "b long").select(F.timestamp_micros("b").alias("landed_at"))
    return raw.join(F.broadcast(stamps), "landed_at", "left_anti").select(*raw.columns)


def silver_orders(bronze: DataFrame) -> DataFrame:
    """Fuse order date and HH:MM:SS time into one UTC order timestamp (NULL when invalid)."""
    return bronze.select(
        "CD_ORDER",
        combine_date_time("DT_CREATION_DATE", "TM_CREATION_TIME").alias("TT_CREATE_ORDER"),
        "TT_INGESTION",
        "NR_YEAR",
        "NR_MONTH",
    )


def silver_order_details(bronze: DataFrame, strict: bool = False) -> DataFrame:
    """Cast the quantity text to an integer; unparsable text becomes NULL, or fails in strict mode."""
    qty = parse_int_text("NR_QUANTITY")
    if strict:
        qty = F.when(
            qty.isNull(),
            F.raise_error(F.concat(F.lit("unparsable quantity: "), F.coalesce(F.col("NR_QUANTITY"), F.lit("NULL")))),
        ).otherwise(qty)
    return bronze.select(
        "CD_ORDER_DETAILS",
        "CD_ORDER",
        "CD_PIZZA",
        qty.alias("NR_QUANTITY"),
        "TT_INGESTION",
        "NR_YEAR",
        "NR_MONTH",
    )


def silver_pizzas(bronze: DataFrame) -> DataFrame:
    """Normalize the size text and turn the price into exact money; keys stay as landed."""
    return bronze.select(
        "CD_PIZZA",
        "CD_PIZZA_TYPE",
        normalize_text("CT_SIZE").alias("CT_SIZE"),
        price_to_money("FT_PRICE").alias("FT_PRICE"),
        "TT_INGESTION",
    )


def silver_pizza_types(bronze: DataFrame) -> DataFrame:
    """Upper-case and trim name, category and ingredient list; the list is split later."""
    return bronze.select(
        "CD_PIZZA_TYPE",
        normalize_text("NM_PIZZA_NAME").alias("NM_PIZZA_NAME"),
        normalize_text("CT_PIZZA_CATEGORY").alias("CT_PIZZA_CATEGORY"),
        normalize_text("DS_INGREDIENTS").alias("DS_INGREDIENTS"),
        "TT_INGESTION",
    )


SILVER = {
    "pizza_orders": silver_orders,
    "order_details": silver_order_details,
    "pizzas": silver_pizzas,
    "pizza_types": silver_pizza_types,
}


def _defects(df: DataFrame, key: str, checks: list[tuple[str, Column]]) -> DataFrame:
    """One row per input row and failed check: (key, landed_at, reason).

    Rows without a defect, nearly all, leave before the list of reasons is built.
    """
    failed = reduce(lambda a, b: a | b, (F.coalesce(cond, F.lit(False)) for _, cond in checks))
    reasons = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks])
    return (
        df.where(failed).select(key, "landed_at", F.explode(F.filter(reasons, lambda r: r.isNotNull())).alias("reason"))
    )


def quarantine_order_details(raw: DataFrame) -> DataFrame:
    """Order lines that do not load cleanly: bad or out-of-range quantity, missing product code."""
    qty = parse_int_text("quantity")
    return _defects(raw, "order_details_id", [
        ("bad_quantity", qty.isNull()),
        ("quantity_out_of_range", ~qty.between(1, 10)),
        ("no_product_code", F.col("pizza_id").isNull()),
    ])


def quarantine_pizza_orders(raw: DataFrame) -> DataFrame:
    """Order headers whose order time cannot be built: missing date or malformed time."""
    return _defects(raw, "order_id", [
        ("no_date", F.col("order_date").isNull()),
        ("bad_time", ~hms_is_valid("order_time")),
    ])


def quarantine_pizzas(raw: DataFrame) -> DataFrame:
    """Product rows with an unknown size, a missing price or a price outside (0, 100]."""
    size = normalize_text("size")
    price = F.col("price")
    return _defects(raw, "pizza_id", [
        ("bad_size", size.isNull() | ~size.isin(VALID_SIZES)),
        ("null_price", F.col("price").isNull()),
        ("price_out_of_range", price.isNotNull() & ((price <= 0) | (price > 100))),
    ])


QUARANTINE = {
    "order_details": quarantine_order_details,
    "pizza_orders": quarantine_pizza_orders,
    "pizzas": quarantine_pizzas,
}


# Reference SQL (DuckDB, landed tables as views) for the stateless layer jobs.
# Timestamps are rebuilt from epoch microseconds so they are read in UTC.
BRONZE_ORDERS_SQL = """
SELECT order_id AS CD_ORDER, order_date AS DT_CREATION_DATE, order_time AS TM_CREATION_TIME,
       landed_at AS TT_INGESTION,
       CAST(year(make_timestamp(epoch_us(landed_at))) AS INTEGER) AS NR_YEAR,
       CAST(month(make_timestamp(epoch_us(landed_at))) AS INTEGER) AS NR_MONTH
FROM pizza_orders
"""

BRONZE_ORDER_DETAILS_SQL = """
SELECT order_details_id AS CD_ORDER_DETAILS, order_id AS CD_ORDER, pizza_id AS CD_PIZZA,
       quantity AS NR_QUANTITY, landed_at AS TT_INGESTION,
       CAST(year(make_timestamp(epoch_us(landed_at))) AS INTEGER) AS NR_YEAR,
       CAST(month(make_timestamp(epoch_us(landed_at))) AS INTEGER) AS NR_MONTH
FROM order_details
"""

BRONZE_PIZZAS_SQL = """
SELECT pizza_id AS CD_PIZZA, pizza_type_id AS CD_PIZZA_TYPE, size AS CT_SIZE, price AS FT_PRICE,
       landed_at AS TT_INGESTION
FROM pizzas
"""

BRONZE_PIZZA_TYPES_SQL = """
SELECT pizza_type_id AS CD_PIZZA_TYPE, name AS NM_PIZZA_NAME, category AS CT_PIZZA_CATEGORY,
       ingredients AS DS_INGREDIENTS, landed_at AS TT_INGESTION
FROM pizza_types
"""

SILVER_ORDERS_SQL = """
SELECT order_id AS CD_ORDER,
       CASE WHEN order_date IS NOT NULL
             AND regexp_full_match(order_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
            THEN to_timestamp(epoch(order_date)
                 + CAST(substr(order_time, 1, 2) AS INTEGER) * 3600
                 + CAST(substr(order_time, 4, 2) AS INTEGER) * 60
                 + CAST(substr(order_time, 7, 2) AS INTEGER)) END AS TT_CREATE_ORDER,
       landed_at AS TT_INGESTION,
       CAST(year(make_timestamp(epoch_us(landed_at))) AS INTEGER) AS NR_YEAR,
       CAST(month(make_timestamp(epoch_us(landed_at))) AS INTEGER) AS NR_MONTH
FROM pizza_orders
"""

SILVER_ORDER_DETAILS_SQL = """
SELECT order_details_id AS CD_ORDER_DETAILS, order_id AS CD_ORDER, pizza_id AS CD_PIZZA,
       CASE WHEN regexp_full_match(trim(quantity, ' '), '-?[0-9]+')
            THEN TRY_CAST(trim(quantity, ' ') AS INTEGER) END AS NR_QUANTITY,
       landed_at AS TT_INGESTION,
       CAST(year(make_timestamp(epoch_us(landed_at))) AS INTEGER) AS NR_YEAR,
       CAST(month(make_timestamp(epoch_us(landed_at))) AS INTEGER) AS NR_MONTH
FROM order_details
"""

SILVER_PIZZAS_SQL = """
SELECT pizza_id AS CD_PIZZA, pizza_type_id AS CD_PIZZA_TYPE, trim(upper(size), ' ') AS CT_SIZE,
       CAST(round(CAST(price AS DECIMAL(20, 6)), 2) AS DECIMAL(12, 2)) AS FT_PRICE,
       landed_at AS TT_INGESTION
FROM pizzas
"""

QUARANTINE_PIZZA_ORDERS_SQL = """
SELECT order_id, landed_at, 'no_date' AS reason FROM pizza_orders WHERE order_date IS NULL
UNION ALL
SELECT order_id, landed_at, 'bad_time' AS reason FROM pizza_orders
WHERE order_time IS NULL
   OR NOT regexp_full_match(order_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
"""
