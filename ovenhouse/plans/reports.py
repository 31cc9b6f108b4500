"""Business reports over the sales fact, the dimensions and the snapshot.

Every report aggregates before it joins wherever the join only labels groups,
and compares a month with the same month a year earlier by an equi-join on
(year - 1, month), never by ``lag``, so a closed month leaves a gap instead of
borrowing an earlier month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ovenhouse.functions import date_key_to_date, utc_date
from ovenhouse.plans.facts import broadcast_if_short
from ovenhouse.schemas import TOTAL_MONEY


def _dated(fact: DataFrame) -> DataFrame:
    d = date_key_to_date("DK_CREATE_ORDER")
    return fact.where(F.col("DK_CREATE_ORDER").isNotNull()).withColumns({
        "NR_YEAR": F.year(d), "NR_MONTH": F.month(d), "NR_QUARTER": F.quarter(d),
    })


def _sales_measures() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("lines"),
        F.sum("NR_QUANTITY").cast("long").alias("NR_QUANTITY"),
        F.sum("TT_VALUE").cast(TOTAL_MONEY).alias("TT_VALUE"),
    ]


def sales_year_over_year(fact: DataFrame) -> DataFrame:
    """Monthly lines, pizzas and value beside the same month one year earlier."""
    monthly = _dated(fact).groupBy("NR_YEAR", "NR_MONTH").agg(*_sales_measures())
    prev = monthly.select(
        (F.col("NR_YEAR") + 1).alias("NR_YEAR"), "NR_MONTH",
        F.col("lines").alias("PREV_LINES"), F.col("NR_QUANTITY").alias("PREV_QUANTITY"), F.col("TT_VALUE").alias("PREV_VALUE"),
    )
    return monthly.join(prev, ["NR_YEAR", "NR_MONTH"], "left").select(
        F.col("NR_YEAR").cast("int"), F.col("NR_MONTH").cast("int"), "lines", "NR_QUANTITY", "TT_VALUE",
        "PREV_LINES", "PREV_QUANTITY", "PREV_VALUE",
    )


def sales_by_version(fact: DataFrame, versions: DataFrame) -> DataFrame:
    """Lines, pizzas and value per product version (the version current when the line was loaded)."""
    per_version = fact.groupBy("CD_PIZZA").agg(*_sales_measures())
    return per_version.join(versions, "CD_PIZZA").select(
        "CD_PIZZA", "CD_DURABLE_PIZZA", "CD_SOURCE_PIZZA_CODE", "CT_PIZZA_CATEGORY", "DT_EFFECTIVE_DATE",
        "CURRENT_INDICATOR", "lines", "NR_QUANTITY", "TT_VALUE",
    )


def _sales_by_label(fact: DataFrame, labels: DataFrame, part: str) -> DataFrame:
    """Sales per year, ``part`` of the year and label of the product version.

    ``labels`` holds ``CD_PIZZA`` and the label.  Labels are few, so they go to the lines, which
    are then counted before any shuffle.  A very long list meets the lines counted per version.
    """
    parts, label = ["NR_YEAR", part], next(c for c in labels.columns if c != "CD_PIZZA")
    labels, short = broadcast_if_short(labels)
    dated = _dated(fact)
    if short:
        counted = dated.select(*parts, "CD_PIZZA", F.lit(1).alias("lines"), F.col("NR_QUANTITY").alias("q"), F.col("TT_VALUE").alias("v"))
    else:
        counted = dated.groupBy(*parts, "CD_PIZZA").agg(F.count(F.lit(1)).alias("lines"), F.sum("NR_QUANTITY").alias("q"), F.sum("TT_VALUE").alias("v"))
    out = counted.join(labels, "CD_PIZZA").groupBy(*parts, label).agg(
        F.sum("lines").cast("long").alias("lines"),
        F.sum("q").cast("long").alias("NR_QUANTITY"),
        F.sum("v").cast(TOTAL_MONEY).alias("TT_VALUE"),
    )
    return out.select(F.col("NR_YEAR").cast("int"), F.col(part).cast("int"), label, "lines", "NR_QUANTITY", "TT_VALUE")


def sales_by_category_month(fact: DataFrame, versions: DataFrame) -> DataFrame:
    """Monthly sales per category as it was when each line was loaded."""
    return _sales_by_label(fact, versions.select("CD_PIZZA", "CT_PIZZA_CATEGORY"), "NR_MONTH")


def sales_restated_current_category(fact: DataFrame, versions: DataFrame) -> DataFrame:
    """Monthly sales per category, every line restated to its product's current category."""
    current = versions.where(F.col("CURRENT_INDICATOR") == 1).select("CD_DURABLE_PIZZA", "CT_PIZZA_CATEGORY")
    restated = versions.select("CD_PIZZA", "CD_DURABLE_PIZZA").join(current, "CD_DURABLE_PIZZA")
    return _sales_by_label(fact, restated.select("CD_PIZZA", "CT_PIZZA_CATEGORY"), "NR_MONTH")


def sales_by_size_quarter(fact: DataFrame, versions: DataFrame) -> DataFrame:
    """Quarterly sales per size text of the line's version."""
    return _sales_by_label(fact, versions.select("CD_PIZZA", "CT_SIZE"), "NR_QUARTER")


def _per_product_month(fact: DataFrame, versions: DataFrame) -> DataFrame:
    codes = versions.select("CD_PIZZA", "CD_SOURCE_PIZZA_CODE")
    per_version = _dated(fact).groupBy("NR_YEAR", "NR_MONTH", "CD_PIZZA").agg(F.sum("NR_QUANTITY").alias("q"))
    return per_version.join(codes, "CD_PIZZA").groupBy("NR_YEAR", "NR_MONTH", "CD_SOURCE_PIZZA_CODE").agg(
        F.sum("q").cast("long").alias("NR_QUANTITY")
    )


def top_products_by_month(fact: DataFrame, versions: DataFrame, top: int = 5) -> DataFrame:
    """Per month, products whose pizzas sold rank in the top ``top`` (ties all kept)."""
    totals = _per_product_month(fact, versions).where(F.col("NR_QUANTITY").isNotNull())
    w = Window.partitionBy("NR_YEAR", "NR_MONTH").orderBy(F.desc("NR_QUANTITY"))
    ranked = totals.withColumn("rank", F.rank().over(w)).where(F.col("rank") <= top)
    return ranked.select(
        F.col("NR_YEAR").cast("int"), F.col("NR_MONTH").cast("int"), F.col("rank").cast("int"), "CD_SOURCE_PIZZA_CODE", "NR_QUANTITY"
    )


def sales_by_hour_and_weekday(fact: DataFrame, order_times: DataFrame) -> DataFrame:
    """Sales by weekday (Monday 0) and hour of the order time.

    ``order_times`` holds the latest TT_CREATE_ORDER per CD_ORDER.
    """
    timed = fact.join(order_times.where(F.col("TT_CREATE_ORDER").isNotNull()), "CD_ORDER")
    ts = F.col("TT_CREATE_ORDER")
    day = utc_date(ts)
    hour = (F.pmod(F.unix_micros(ts), F.lit(86_400_000_000)) / F.lit(3_600_000_000)).cast("int")
    per_order = timed.groupBy(
        F.weekday(day).alias("NR_DAY_OF_WEEK"), F.date_format(day, "EEEE").alias("NM_DAY"), hour.alias("hour"), "CD_ORDER"
    ).agg(F.count(F.lit(1)).alias("lines"), F.sum("NR_QUANTITY").alias("q"), F.sum("TT_VALUE").alias("v"))
    out = per_order.groupBy("NR_DAY_OF_WEEK", "NM_DAY", "hour").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("lines").cast("long").alias("lines"),
        F.sum("q").cast("long").alias("NR_QUANTITY"),
        F.sum("v").cast(TOTAL_MONEY).alias("TT_VALUE"),
    )
    return out.select(F.col("NR_DAY_OF_WEEK").cast("int"), "NM_DAY", F.col("hour").cast("int"), "orders", "lines", "NR_QUANTITY", "TT_VALUE")


def average_order_value_by_month(fact: DataFrame) -> DataFrame:
    """Monthly orders, lines, pizzas, value and per-order averages."""
    per_order = _dated(fact).groupBy("NR_YEAR", "NR_MONTH", "CD_ORDER").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("NR_QUANTITY").alias("q"), F.sum("TT_VALUE").alias("v")
    )
    m = per_order.groupBy("NR_YEAR", "NR_MONTH").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("lines").cast("long").alias("lines"),
        F.sum("q").cast("long").alias("pizzas"),
        F.sum("v").cast(TOTAL_MONEY).alias("TT_VALUE"),
    )
    # Half up in whole cents: a rounded quotient would be rounded twice.
    cents = (F.col("TT_VALUE") * 100).cast("decimal(38,0)")
    average = F.signum("TT_VALUE").cast("decimal(1,0)") * F.call_function("div", F.abs(cents) * 2 + F.col("orders"), F.col("orders") * 2) / 100
    return m.select(
        F.col("NR_YEAR").cast("int"), F.col("NR_MONTH").cast("int"), "orders", "lines", "pizzas", "TT_VALUE",
        average.cast(TOTAL_MONEY).alias("avg_order_value"),
        (F.col("pizzas").cast("double") / F.col("orders")).alias("avg_pizzas_per_order"),
    )


def daily_values(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Sales value of every calendar day (0 when nothing sold), with its date parts."""
    per_day = fact.where(F.col("DK_CREATE_ORDER").isNotNull()).groupBy("DK_CREATE_ORDER").agg(
        F.sum("TT_VALUE").alias("v"), F.count(F.lit(1)).alias("n")
    )
    return calendar.join(per_day, calendar["CD_DATE"] == per_day["DK_CREATE_ORDER"], "left").select(
        "CD_DATE", "DT_DATE", "NR_YEAR", "NM_DAY",
        F.coalesce(F.col("v"), F.lit(0)).cast(TOTAL_MONEY).alias("day_value"),
        F.coalesce(F.col("n"), F.lit(0)).alias("fact_lines"),
    )


def cumulative_sales_year_to_date(days: DataFrame) -> DataFrame:
    """Day value with the running total from 1 January of its year."""
    w = Window.partitionBy("NR_YEAR").orderBy("CD_DATE").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.select("CD_DATE", "day_value", F.sum("day_value").over(w).cast(TOTAL_MONEY).alias("ytd_value"))


def rolling_7_day_sales(days: DataFrame) -> DataFrame:
    """Seven-calendar-day moving average of day value (fewer days at the start of the calendar).

    The frame spans seven rows of a gap-free calendar; it is computed per year
    with the last six days of the previous year appended, so no single task
    holds the whole calendar.
    """
    base = days.select("CD_DATE", "DT_DATE", "NR_YEAR", "day_value")
    tail = base.where((F.month("DT_DATE") == 12) & (F.dayofmonth("DT_DATE") >= 26)).withColumn("NR_YEAR", F.col("NR_YEAR") + 1)
    spans = base.withColumn("_own", F.lit(True)).unionByName(tail.withColumn("_own", F.lit(False)))
    w = Window.partitionBy("NR_YEAR").orderBy("CD_DATE").rowsBetween(-6, 0)
    out = spans.select(
        "CD_DATE", "day_value", "_own", "DT_DATE",
        F.avg(F.col("day_value").cast("double")).over(w).alias("avg_7d_value"),
        F.count(F.lit(1)).over(w).cast("int").alias("days_in_window"),
    )
    return out.where("_own").select("CD_DATE", "day_value", "avg_7d_value", "days_in_window")


def days_without_sales(days: DataFrame, raw_orders: DataFrame) -> DataFrame:
    """Calendar days with no fact line, with the number of raw orders dated that day."""
    idle = days.where(F.col("fact_lines") == 0)
    raw = raw_orders.where(F.col("order_date").isNotNull()).groupBy("order_date").agg(
        F.countDistinct("order_id").alias("raw_orders")
    )
    return idle.join(raw, idle["DT_DATE"] == raw["order_date"], "left").select(
        "CD_DATE", "DT_DATE", "NM_DAY", F.coalesce("raw_orders", F.lit(0)).cast("long").alias("raw_orders")
    )


def sales_anomaly_days(days: DataFrame, window_days: int = 28, threshold: float = 3.0) -> DataFrame:
    """Days whose value is more than ``threshold`` standard deviations from the previous four weeks.

    The window runs over the calendar (one row per day), whose size is fixed by
    its date range rather than by the data.
    """
    w = Window.orderBy("CD_DATE").rowsBetween(-window_days, -1)
    v = F.col("day_value").cast("double")
    stats = days.select(
        "CD_DATE", "day_value",
        F.avg(v).over(w).alias("baseline_mean"),
        F.stddev_pop(v).over(w).alias("baseline_std"),
        F.count(F.lit(1)).over(w).alias("_n"),
    )
    flagged = stats.where(
        (F.col("_n") == window_days) & (F.col("baseline_std") > 0)
        & (F.abs(v - F.col("baseline_mean")) > threshold * F.col("baseline_std"))
    )
    return flagged.select(
        "CD_DATE", "day_value", "baseline_mean", "baseline_std",
        ((v - F.col("baseline_mean")) / F.col("baseline_std")).alias("z"),
    )


def ingredient_usage_year_over_year(snapshot: DataFrame) -> DataFrame:
    """Monthly ingredient use and snapshot days, beside the same month a year earlier."""
    d = date_key_to_date("DK_INVENTORY_SNAPSHOT")
    monthly = snapshot.groupBy(F.year(d).alias("NR_YEAR"), F.month(d).alias("NR_MONTH"), "NM_INGREDIENT").agg(
        F.sum("NR_QUANTITY").cast("long").alias("uses"), F.countDistinct("DK_INVENTORY_SNAPSHOT").alias("days")
    )
    prev = monthly.select((F.col("NR_YEAR") + 1).alias("NR_YEAR"), "NR_MONTH", "NM_INGREDIENT", F.col("uses").alias("PREV_USES"))
    return monthly.join(prev, ["NR_YEAR", "NR_MONTH", "NM_INGREDIENT"], "left").select(
        F.col("NR_YEAR").cast("int"), F.col("NR_MONTH").cast("int"), "NM_INGREDIENT", "uses", "days", "PREV_USES"
    )


def first_sale_after_launch(pizzas: DataFrame, fact: DataFrame, versions: DataFrame) -> DataFrame:
    """Per product: first landing, first sale date, lines sold and days between them."""
    landed = pizzas.groupBy(F.col("CD_PIZZA").alias("CD_SOURCE_PIZZA_CODE")).agg(F.min("TT_INGESTION").alias("first_landed"))
    per_version = fact.groupBy("CD_PIZZA").agg(F.min("DK_CREATE_ORDER").alias("dk"), F.count(F.lit(1)).alias("n"))
    per_code = per_version.join(versions.select("CD_PIZZA", "CD_SOURCE_PIZZA_CODE"), "CD_PIZZA").groupBy(
        "CD_SOURCE_PIZZA_CODE"
    ).agg(F.min("dk").alias("dk"), F.sum("n").alias("n"))
    out = landed.join(per_code, "CD_SOURCE_PIZZA_CODE", "left")
    first_sale = date_key_to_date("dk")
    return out.select(
        "CD_SOURCE_PIZZA_CODE", "first_landed", first_sale.alias("first_sale_date"),
        F.coalesce("n", F.lit(0)).cast("long").alias("lines"),
        F.datediff(first_sale, utc_date("first_landed")).cast("int").alias("days_to_first_sale"),
    )


def landing_delay_report(raw_orders: DataFrame) -> DataFrame:
    """Distribution of days from order date to the header's first landing (UTC)."""
    first = raw_orders.groupBy("order_id").agg(F.min(F.struct("landed_at", "order_date")).alias("f"))
    dated = first.where(F.col("f.order_date").isNotNull()).select(
        F.datediff(utc_date("f.landed_at"), F.col("f.order_date")).cast("int").alias("delay_days")
    )
    counts = dated.groupBy("delay_days").agg(F.count(F.lit(1)).alias("orders"))
    total = Window.partitionBy(F.lit(1))
    return counts.select("delay_days", "orders", (F.col("orders") / F.sum("orders").over(total)).alias("share"))


# Reference SQL (DuckDB, landed tables as views) for the landing delay distribution.
LANDING_DELAY_REPORT_SQL = """
WITH first AS (
    SELECT order_id, arg_min([order_date], landed_at)[1] AS order_date, min(landed_at) AS landed_at
    FROM pizza_orders GROUP BY order_id
), d AS (
    SELECT CAST(date_diff('day', order_date, CAST(make_timestamp(epoch_us(landed_at)) AS DATE)) AS INTEGER) AS delay_days
    FROM first WHERE order_date IS NOT NULL
)
SELECT delay_days, count(*) AS orders, count(*) / sum(count(*)) OVER () AS share
FROM d GROUP BY delay_days
"""
