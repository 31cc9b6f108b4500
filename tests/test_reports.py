"""Business reports and two checks over a small invented sales fact, with the expected rows written out."""

import datetime as dt
from decimal import Decimal as D

import pytest

from ovenhouse.plans import quality, reports

FACT = "CD_ORDER_DETAILS long, CD_ORDER long, CD_PIZZA long, DK_CREATE_ORDER int, NR_QUANTITY int, TT_VALUE decimal(18,2)"
VERSIONS = (
    "CD_PIZZA long, CD_DURABLE_PIZZA long, CD_SOURCE_PIZZA_CODE string, CT_PIZZA_CATEGORY string, CT_SIZE string, DT_EFFECTIVE_DATE date, CURRENT_INDICATOR int"
)
UTC = dt.timezone.utc


@pytest.fixture(scope="module")
def fact(spark):
    """January and March 2015, then January and February 2016; one line without a date and one without a quantity."""
    return spark.createDataFrame([
        (1, 1, 1, 20150105, 2, D("20.00")), (2, 1, 3, 20150105, 1, D("9.50")), (3, 2, 1, 20150331, None, None),
        (4, 3, 2, 20160104, 4, D("44.00")), (5, 3, 3, 20160104, 4, D("38.00")), (6, 4, 4, 20160131, 1, D("7.00")),
        (7, 5, 3, 20160229, 3, D("28.50")), (8, 6, 1, None, 9, D("90.00")),
    ], FACT)


@pytest.fixture(scope="module")
def versions(spark):
    """Product ``a`` changes its category once; ``c`` has no size."""
    first, later = dt.date(2015, 1, 1), dt.date(2016, 1, 1)
    return spark.createDataFrame([
        (1, 10, "a", "CLASSIC", "M", first, 0), (2, 10, "a", "VEGGIE", "M", later, 1), (3, 11, "b", "CLASSIC", "L", first, 1), (4, 12, "c", None, None, first, 1),
    ], VERSIONS)


def found(df):
    return {tuple(r) for r in df.collect()}


def test_a_month_without_sales_leaves_a_gap_a_year_later(fact):
    assert found(reports.sales_year_over_year(fact)) == {
        (2015, 1, 2, 3, D("29.50"), None, None, None), (2015, 3, 1, None, None, None, None, None),
        (2016, 1, 3, 9, D("89.00"), 2, 3, D("29.50")), (2016, 2, 1, 3, D("28.50"), None, None, None),
    }


def test_sales_by_version_count_undated_lines(fact, versions):
    rows = {r.CD_PIZZA: (r.CT_PIZZA_CATEGORY, r.lines, r.NR_QUANTITY, r.TT_VALUE) for r in reports.sales_by_version(fact, versions).collect()}
    assert rows == {1: ("CLASSIC", 3, 11, D("110.00")), 2: ("VEGGIE", 1, 4, D("44.00")), 3: ("CLASSIC", 3, 8, D("76.00")), 4: (None, 1, 1, D("7.00"))}


def test_unknown_sizes_are_a_group_of_their_own(fact, versions):
    assert found(reports.sales_by_size_quarter(fact, versions)) == {
        (2015, 1, "M", 2, 2, D("20.00")), (2015, 1, "L", 1, 1, D("9.50")),
        (2016, 1, "M", 1, 4, D("44.00")), (2016, 1, "L", 2, 7, D("66.50")), (2016, 1, None, 1, 1, D("7.00")),
    }


def test_top_products_keep_ties_and_skip_unknown_quantities(fact, versions):
    assert found(reports.top_products_by_month(fact, versions, top=1)) == {(2015, 1, 1, "a", 2), (2016, 1, 1, "a", 4), (2016, 1, 1, "b", 4), (2016, 2, 1, "b", 3)}


def test_hours_and_weekdays_are_utc(spark, fact):
    times = spark.createDataFrame([(1, dt.datetime(2015, 1, 5, 11, 59, tzinfo=UTC)), (3, dt.datetime(2016, 1, 4, 11, 0, tzinfo=UTC)), (4, None)], "CD_ORDER long, TT_CREATE_ORDER timestamp")
    assert found(reports.sales_by_hour_and_weekday(fact, times)) == {(0, "Monday", 11, 2, 4, 11, D("111.50"))}


def test_days_without_sales_show_orders_that_lost_their_lines(spark, fact):
    calendar = spark.createDataFrame([(20150104 + i, dt.date(2015, 1, 4 + i), 2015, n) for i, n in enumerate(["Sunday", "Monday", "Tuesday"])], "CD_DATE int, DT_DATE date, NR_YEAR int, NM_DAY string")
    orders = spark.createDataFrame([(8, dt.date(2015, 1, 6)), (8, dt.date(2015, 1, 6)), (9, None)], "order_id long, order_date date")
    idle = reports.days_without_sales(reports.daily_values(fact, calendar), orders)
    assert found(idle) == {(20150104, dt.date(2015, 1, 4), "Sunday", 0), (20150106, dt.date(2015, 1, 6), "Tuesday", 1)}


def test_anomalies_lie_beyond_the_bound_of_a_full_window(spark):
    # Values 8 and 12 in turn: mean 10, deviation 2, so 16 lies on the bound of three deviations and 17 beyond it.
    def flagged(last):
        values = [8, 12, 8, 12, last]
        days = spark.createDataFrame([(20150101 + i, D(v)) for i, v in enumerate(values)], "CD_DATE int, day_value decimal(18,2)")
        return found(reports.sales_anomaly_days(days, window_days=4))

    assert flagged(16) == set() and flagged(17) == {(20150105, D("17.00"), 10.0, 2.0, 3.5)}


def test_ingredient_use_beside_the_year_before(spark):
    rows = [(20150105, "TOMATO", 3), (20150106, "TOMATO", 2), (20160104, "TOMATO", 7), (20160104, "BASIL", 1)]
    snapshot = spark.createDataFrame(rows, "DK_INVENTORY_SNAPSHOT int, NM_INGREDIENT string, NR_QUANTITY long")
    assert found(reports.ingredient_usage_year_over_year(snapshot)) == {(2015, 1, "TOMATO", 5, 2, None), (2016, 1, "TOMATO", 7, 1, 5), (2016, 1, "BASIL", 1, 1, None)}


def test_first_sale_counts_from_the_first_landing(spark, fact, versions):
    landed = [("a", dt.datetime(2015, 1, 2, 2, tzinfo=UTC)), ("a", dt.datetime(2016, 1, 1, 2, tzinfo=UTC)), ("d", dt.datetime(2015, 1, 2, 2, tzinfo=UTC))]
    rows = reports.first_sale_after_launch(spark.createDataFrame(landed, "CD_PIZZA string, TT_INGESTION timestamp"), fact, versions).collect()
    assert {(r[0], *r[2:]) for r in rows} == {("a", dt.date(2015, 1, 5), 4, 3), ("d", None, 0, None)}


def test_reconciliation_finds_lost_and_repeated_lines(spark, fact):
    silver = spark.createDataFrame([(i,) for i in (*range(1, 12), 1)], "CD_ORDER_DETAILS long")
    orphans = spark.createDataFrame([(9,), (10,)], "CD_ORDER_DETAILS long")
    assert tuple(quality.check_fact_reconciliation(silver, fact, orphans).first()) == (11, 8, 2, 0, 1, 24, D("237.00"))
    assert quality.check_fact_reconciliation(silver, fact.union(fact.limit(1)), orphans).first().duplicate_fact_keys == 1


def test_uncovered_products_say_why(spark, versions):
    bridge = spark.createDataFrame([(1, 10)], "CD_INGREDIENT long, CD_DURABLE_PIZZA long")
    t1, t2 = dt.datetime(2015, 1, 2, tzinfo=UTC), dt.datetime(2015, 1, 3, tzinfo=UTC)
    pizzas = spark.createDataFrame([("a", "ra", t1), ("b", "rx", t1), ("b", "rb", t2), ("c", "rc", t1)], "CD_PIZZA string, CD_PIZZA_TYPE string, TT_INGESTION timestamp")
    recipes = spark.createDataFrame([("ra",), ("rb",)], "CD_PIZZA_TYPE string")
    assert found(quality.check_bridge_coverage(versions, bridge, pizzas, recipes)) == {("b", "rb", "no_ingredients"), ("c", "rc", "no_recipe")}
