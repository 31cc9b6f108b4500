"""Declared schemas of the landed sources and the stored layers.

Nothing here is inferred: every table the loader reads or writes has an explicit
StructType, so a drifted source fails loudly instead of loading wrong types.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)
LINE_MONEY = T.DecimalType(18, 2)
TOTAL_MONEY = T.DecimalType(38, 2)

# Landed (raw) sources, one row per landing of a source row.
LANDED = {
    "pizza_types": T.StructType([
        T.StructField("pizza_type_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("ingredients", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
    ]),
    "pizzas": T.StructType([
        T.StructField("pizza_id", T.StringType()),
        T.StructField("pizza_type_id", T.StringType()),
        T.StructField("size", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("landed_at", T.TimestampType()),
    ]),
    "pizza_orders": T.StructType([
        T.StructField("order_id", T.LongType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("order_time", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
    ]),
    "order_details": T.StructType([
        T.StructField("order_details_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("pizza_id", T.StringType()),
        T.StructField("quantity", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
    ]),
}

# Natural key of each landed source.
NATURAL_KEY = {
    "pizza_types": "pizza_type_id",
    "pizzas": "pizza_id",
    "pizza_orders": "order_id",
    "order_details": "order_details_id",
}

# Raw column -> house-convention column, applied when copying into bronze.
BRONZE_RENAMES = {
    "pizza_orders": {
        "order_id": "CD_ORDER",
        "order_date": "DT_CREATION_DATE",
        "order_time": "TM_CREATION_TIME",
        "landed_at": "TT_INGESTION",
    },
    "order_details": {
        "order_details_id": "CD_ORDER_DETAILS",
        "order_id": "CD_ORDER",
        "pizza_id": "CD_PIZZA",
        "quantity": "NR_QUANTITY",
        "landed_at": "TT_INGESTION",
    },
    "pizzas": {
        "pizza_id": "CD_PIZZA",
        "pizza_type_id": "CD_PIZZA_TYPE",
        "size": "CT_SIZE",
        "price": "FT_PRICE",
        "landed_at": "TT_INGESTION",
    },
    "pizza_types": {
        "pizza_type_id": "CD_PIZZA_TYPE",
        "name": "NM_PIZZA_NAME",
        "category": "CT_PIZZA_CATEGORY",
        "ingredients": "DS_INGREDIENTS",
        "landed_at": "TT_INGESTION",
    },
}

# Short table names used for the bronze and silver layers.
LAYER_NAME = {
    "pizza_orders": "orders",
    "order_details": "order_details",
    "pizzas": "pizzas",
    "pizza_types": "pizza_types",
}

# Bronze and silver orders and order lines are partitioned by ingestion month.
PARTITIONED = {"pizza_orders", "order_details"}
PARTITION_COLUMNS = ["NR_YEAR", "NR_MONTH"]

# Expiry of an open type-2 version.
OPEN_END = "9999-01-01 00:00:00"
