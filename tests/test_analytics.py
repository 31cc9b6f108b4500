"""Sketch tolerances against exact answers, held-out forecast accuracy, report laws."""

import math

import pytest
from pyspark.sql import functions as F

from ovenhouse.functions import date_key_to_date
from ovenhouse.plans import approx, forecast, reports
from ovenhouse.plans.model import SalesWarehouse


@pytest.fixture(scope="module")
def w(spark, data_root):
    import os
    return SalesWarehouse(spark, os.path.join(data_root, "sf0.01"))


def test_distinct_order_estimates_within_five_percent(w):
    est = approx.approx_distinct_orders_by_product_month(w.fact_orders, w.dim_product)
    d = date_key_to_date("DK_CREATE_ORDER")
    exact = (
        w.fact_orders.where(F.col("DK_CREATE_ORDER").isNotNull())
        .join(w.dim_product.select("CD_PIZZA", "CD_SOURCE_PIZZA_CODE"), "CD_PIZZA")
        .groupBy("CD_SOURCE_PIZZA_CODE", F.year(d).alias("NR_YEAR"), F.month(d).alias("NR_MONTH"))
        .agg(F.countDistinct("CD_ORDER").alias("exact"))
    )
    joined = exact.join(est, ["CD_SOURCE_PIZZA_CODE", "NR_YEAR", "NR_MONTH"], "full").collect()
    assert all(r.exact is not None and r.approx_orders is not None for r in joined)
    assert all(abs(r.approx_orders - r.exact) <= 0.05 * r.exact for r in joined)


def test_quantiles_are_values_of_the_month_within_rank_tolerance(w):
    q = {(r.NR_YEAR, r.NR_MONTH): r for r in approx.approx_line_value_quantiles(w.fact_orders).collect()}
    d = date_key_to_date("DK_CREATE_ORDER")
    values = (
        w.fact_orders.where(F.col("DK_CREATE_ORDER").isNotNull() & F.col("TT_VALUE").isNotNull())
        .groupBy(F.year(d).alias("y"), F.month(d).alias("m")).agg(F.sort_array(F.collect_list("TT_VALUE")).alias("v"))
        .collect()
    )
    for r in values:
        got = q[(r.y, r.m)]
        n = len(r.v)
        assert got.n == n
        for p, est in [(0.5, got.p50), (0.9, got.p90), (0.99, got.p99)]:
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(r.v) if v == est]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_hot_products_keep_every_heavy_hitter(w):
    hot = {(r.NR_YEAR, r.CD_SOURCE_PIZZA_CODE): r.approx_lines for r in approx.hot_products_by_year(w.fact_orders, w.dim_product).collect()}
    d = date_key_to_date("DK_CREATE_ORDER")
    counts = (
        w.fact_orders.where(F.col("DK_CREATE_ORDER").isNotNull())
        .join(w.dim_product.select("CD_PIZZA", "CD_SOURCE_PIZZA_CODE"), "CD_PIZZA")
        .groupBy(F.year(d).alias("y"), "CD_SOURCE_PIZZA_CODE").count().collect()
    )
    totals = {}
    for r in counts:
        totals[r.y] = totals.get(r.y, 0) + r["count"]
    for r in counts:
        share = r["count"] / totals[r.y]
        if share >= 0.01:
            assert abs(hot[(r.y, r.CD_SOURCE_PIZZA_CODE)] - r["count"]) <= 0.005 * totals[r.y]
        if share < 0.005:
            assert (r.y, r.CD_SOURCE_PIZZA_CODE) not in hot


def _mae(pred, actual, key_cols, pcol, acol):
    j = pred.join(actual, key_cols, "left").select(F.abs(F.col(pcol) - F.coalesce(F.col(acol).cast("double"), F.lit(0.0))).alias("e"))
    return j.agg(F.avg("e")).first()[0]


def test_daily_sales_forecast_beats_same_weekday_last_year(w):
    days = w.daily_values
    pred, model = forecast.daily_sales_forecast(days, w.calendar)
    assert model.count() > 0
    rows = pred.collect()
    assert len(rows) == 366 and all(r.predicted_value >= 0 for r in rows)
    actual = days.where(F.col("CD_DATE") >= 20200101).select("CD_DATE", F.col("day_value").cast("double").alias("a"))
    lagged = days.select(F.date_add("DT_DATE", 364).alias("DT_DATE"), F.col("day_value").cast("double").alias("naive"))
    baseline = days.where(F.col("CD_DATE") >= 20200101).join(lagged, "DT_DATE").select("CD_DATE", "naive")
    model_mae = _mae(pred, actual, ["CD_DATE"], "predicted_value", "a")
    naive_mae = _mae(baseline, actual, ["CD_DATE"], "naive", "a")
    assert model_mae < naive_mae


def test_ingredient_forecast_beats_same_weekday_last_year(w):
    pred, _ = forecast.ingredient_demand_forecast(w.daily_values, w.fact_inventory, w.calendar)
    snap = w.fact_inventory.select(F.col("DK_INVENTORY_SNAPSHOT").alias("CD_DATE"), "NM_INGREDIENT", "NR_QUANTITY")
    assert pred.where(F.col("predicted_uses") < 0).count() == 0
    model_mae = _mae(pred, snap.withColumnRenamed("NR_QUANTITY", "a"), ["CD_DATE", "NM_INGREDIENT"], "predicted_uses", "a")
    cal = w.calendar.select("CD_DATE", "DT_DATE")
    prior = snap.join(cal, "CD_DATE").select(
        F.date_add("DT_DATE", 364).alias("DT_DATE"), "NM_INGREDIENT", F.col("NR_QUANTITY").alias("naive")
    ).join(cal, "DT_DATE").select("CD_DATE", "NM_INGREDIENT", "naive")
    keys = pred.select("CD_DATE", "NM_INGREDIENT")
    naive = keys.join(prior, ["CD_DATE", "NM_INGREDIENT"], "left").select(
        "CD_DATE", "NM_INGREDIENT", F.coalesce(F.col("naive").cast("double"), F.lit(0.0)).alias("naive")
    )
    naive_mae = _mae(naive, snap.withColumnRenamed("NR_QUANTITY", "a"), ["CD_DATE", "NM_INGREDIENT"], "naive", "a")
    assert model_mae < naive_mae


def test_category_views_add_up_to_monthly_totals(w):
    yoy = {(r.NR_YEAR, r.NR_MONTH): r.lines for r in reports.sales_year_over_year(w.fact_orders).collect()}
    for view in (reports.sales_by_category_month, reports.sales_restated_current_category):
        sums = {}
        for r in view(w.fact_orders, w.dim_product).collect():
            sums[(r.NR_YEAR, r.NR_MONTH)] = sums.get((r.NR_YEAR, r.NR_MONTH), 0) + r.lines
        assert sums == yoy


def test_year_to_date_ends_at_yearly_total(w):
    ytd = {r.CD_DATE: r.ytd_value for r in reports.cumulative_sales_year_to_date(w.daily_values).collect()}
    yoy = reports.sales_year_over_year(w.fact_orders).collect()
    for year in range(2015, 2021):
        total = sum((r.TT_VALUE or 0) for r in yoy if r.NR_YEAR == year)
        assert ytd[year * 10000 + 1231] == total


def test_rolling_average_window_sizes(w):
    rows = sorted(reports.rolling_7_day_sales(w.daily_values).collect(), key=lambda r: r.CD_DATE)
    assert [r.days_in_window for r in rows[:8]] == [1, 2, 3, 4, 5, 6, 7, 7]
    assert all(r.days_in_window == 7 for r in rows[6:])
    vals = [float(r.day_value) for r in rows]
    assert abs(rows[400].avg_7d_value - sum(vals[394:401]) / 7) < 1e-6


def test_line_fan_out_counts_give_the_snapshot(w):
    from ovenhouse.plans import facts
    fan = facts.ingredient_lines(w.fact_orders, w.versions, w.bridge).where(F.col("DK_CREATE_ORDER").isNotNull())
    counted = {(r.DK_CREATE_ORDER, r.NM_INGREDIENT): r["count"] for r in fan.groupBy("DK_CREATE_ORDER", "NM_INGREDIENT").count().collect()}
    snapshot = {(r.DK_INVENTORY_SNAPSHOT, r.NM_INGREDIENT): r.NR_QUANTITY for r in w.fact_inventory.collect()}
    assert counted == snapshot


def test_full_rebuild_has_the_same_versions_with_gap_free_keys(w):
    from ovenhouse.plans import dimensions
    rebuilt = dimensions.dim_product(dimensions.product_versions(w.silver["pizzas"], w.silver["pizza_types"], by_batch=False))
    cols = ["CD_SOURCE_PIZZA_CODE", "CT_SIZE", "NM_PIZZA_NAME", "CT_PIZZA_CATEGORY", "DT_EFFECTIVE_DATE", "EXPIRATION_DATE", "CURRENT_INDICATOR"]
    rows = lambda df: sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)
    assert rows(rebuilt) == rows(w.dim_product)
    keys = sorted(r.CD_PIZZA for r in rebuilt.collect())
    assert keys == list(range(1, len(keys) + 1))
    first = {r.CD_SOURCE_PIZZA_CODE: r.CD_PIZZA for r in rebuilt.orderBy("DT_EFFECTIVE_DATE").collect()[::-1]}
    assert all(r.CD_DURABLE_PIZZA == first[r.CD_SOURCE_PIZZA_CODE] for r in rebuilt.collect())


def test_ingredient_forecast_reads_the_snapshot_once(spark):
    # Invented: two ingredients over the last training days, one of them not used lately.
    uses = [(20190105, "OLD", 4), (20191230, "NEW", 3), (20191231, "NEW", 1), (20200101, "LATE", 9)]
    read = spark.sparkContext.accumulator(0)

    def counted(n):
        read.add(1)
        return n

    snapshot = spark.createDataFrame(uses, "DK_INVENTORY_SNAPSHOT int, NM_INGREDIENT string, n long")
    snapshot = snapshot.withColumn("NR_QUANTITY", F.udf(counted, "long")("n")).drop("n")
    calendar = spark.sql("select explode(sequence(date'2019-01-01', date'2020-12-31')) as DT_DATE").select(F.date_format("DT_DATE", "yyyyMMdd").cast("int").alias("CD_DATE"), "DT_DATE")
    days = calendar.withColumn("fact_lines", F.lit(2).cast("long"))
    pred, model = forecast.ingredient_demand_forecast(days, snapshot, calendar)
    assert {r.NM_INGREDIENT for r in pred.collect()} == {"OLD", "NEW"}
    assert {r.key: r.value for r in model.where("part = 'ingredient_share'").collect()} == {"OLD": 0.0, "NEW": 4 / 182}
    assert read.value <= len(uses)
