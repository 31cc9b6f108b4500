"""Approximate aggregates for large scales: distinct orders, value quantiles, heavy hitters.

All of them are single aggregations with mergeable sketches (DataSketches
HyperLogLog for distinct counts, a quantile summary for percentiles), so they
combine partially before the shuffle and never gather a group in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ovenhouse.functions import date_key_to_date
from ovenhouse.plans.facts import broadcast_if_short, numbered_products
from ovenhouse.schemas import LINE_MONEY


def _by_version(fact: DataFrame, versions: DataFrame, value: Column, *parts: str) -> DataFrame:
    """``value`` per product version and date part, with the product code joined to the few sums."""
    d = date_key_to_date("DK_CREATE_ORDER")
    dated = fact.where(F.col("DK_CREATE_ORDER").isNotNull()).withColumns({"NR_YEAR": F.year(d), "NR_MONTH": F.month(d)})
    codes = versions.select("CD_PIZZA", "CD_SOURCE_PIZZA_CODE")
    return dated.groupBy("CD_PIZZA", *parts).agg(value.alias("part")).join(codes, "CD_PIZZA")


def approx_distinct_orders_by_product_month(fact: DataFrame, versions: DataFrame, lg_k: int = 16) -> DataFrame:
    """Estimated distinct orders per product code and month.

    The HLL sketch keeps exact coupon lists while a group is small and turns
    into 2**lg_k registers (about 0.4 % relative error at 16) when it grows,
    so small groups are not distorted by register collisions.  Product codes go to the
    lines, so that each group's sketches are shuffled once; a very long product list
    meets the sketches of each version instead.
    """
    sketch, (codes, short) = F.hll_sketch_agg(F.col("CD_ORDER"), lg_k), broadcast_if_short(numbered_products(versions))
    if short:
        named = codes.select(F.col("PRODUCT").alias("CD_PIZZA"), "CD_SOURCE_PIZZA_CODE").distinct()
        products = fact.join(codes.select("CD_PIZZA", "PRODUCT"), "CD_PIZZA").drop("CD_PIZZA").withColumnRenamed("PRODUCT", "CD_PIZZA")
        found = _by_version(products, named, F.hll_sketch_estimate(sketch), "NR_YEAR", "NR_MONTH")
        return found.select("CD_SOURCE_PIZZA_CODE", F.col("NR_YEAR").cast("int"), F.col("NR_MONTH").cast("int"), F.col("part").alias("approx_orders"))
    sketches = _by_version(fact, versions, sketch, "NR_YEAR", "NR_MONTH")
    return sketches.groupBy("CD_SOURCE_PIZZA_CODE", "NR_YEAR", "NR_MONTH").agg(
        F.hll_sketch_estimate(F.hll_union_agg("part")).alias("approx_orders")
    ).select("CD_SOURCE_PIZZA_CODE", F.col("NR_YEAR").cast("int"), F.col("NR_MONTH").cast("int"), "approx_orders")


def approx_line_value_quantiles(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per month: exact line count and approximate 50th, 90th and 99th percentile of line value."""
    d = date_key_to_date("DK_CREATE_ORDER")
    valued = fact.where(F.col("DK_CREATE_ORDER").isNotNull() & F.col("TT_VALUE").isNotNull())
    q = F.percentile_approx("TT_VALUE", [0.5, 0.9, 0.99], accuracy)
    out = valued.groupBy(F.year(d).alias("NR_YEAR"), F.month(d).alias("NR_MONTH")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("q")
    )
    return out.select(
        F.col("NR_YEAR").cast("int"), F.col("NR_MONTH").cast("int"), "n",
        F.col("q")[0].cast(LINE_MONEY).alias("p50"), F.col("q")[1].cast(LINE_MONEY).alias("p90"),
        F.col("q")[2].cast(LINE_MONEY).alias("p99"),
    )


def hot_products_by_year(fact: DataFrame, versions: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Products holding at least ``min_share`` of a year's lines, with their line counts.

    One grouped count per (year, product) with map-side combine; the per-year
    totals come from that small result.
    """
    counts = _by_version(fact, versions, F.count(F.lit(1)), "NR_YEAR").groupBy("NR_YEAR", "CD_SOURCE_PIZZA_CODE").agg(F.sum("part").alias("approx_lines"))
    total = F.sum("approx_lines").over(Window.partitionBy("NR_YEAR"))
    return counts.withColumn("_total", total).where(F.col("approx_lines") >= F.lit(min_share) * F.col("_total")).select(
        F.col("NR_YEAR").cast("int"), "CD_SOURCE_PIZZA_CODE", "approx_lines"
    )
