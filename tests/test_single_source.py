"""Jobs that return one stored layer read only the source behind it."""

import pytest
from pyspark.sql import functions as F

from ovenhouse import jobs
from ovenhouse.schemas import LANDED
from tests.landing import small_history

JOBS = {
    "pizza_orders": (jobs.bronze_orders, jobs.silver_orders),
    "order_details": (jobs.bronze_order_details, jobs.silver_order_details),
    "pizzas": (jobs.bronze_pizzas, jobs.silver_pizzas),
    "pizza_types": (jobs.bronze_pizza_types, jobs.silver_pizza_types),
}


@pytest.mark.parametrize("source", JOBS)
def test_a_folder_with_one_source_is_enough(spark, scratch, source):
    rows = small_history()[source]
    spark.createDataFrame(rows, LANDED[source]).coalesce(1).write.parquet(f"{scratch}/{source}.parquet")
    for job in JOBS[source]:
        assert job(spark, scratch).count() == len(rows)


def test_silver_recipes_are_cleaned(spark, scratch):
    rows = small_history()["pizza_types"]
    spark.createDataFrame(rows, LANDED["pizza_types"]).coalesce(1).write.parquet(f"{scratch}/pizza_types.parquet")
    found = jobs.silver_pizza_types(spark, scratch)
    assert {(r.CD_PIZZA_TYPE, r.NM_PIZZA_NAME, r.CT_PIZZA_CATEGORY) for r in found.collect()} == {
        ("r1", "FUNGHI", "A"), ("r1", "FUNGHI", "B"), ("r2", "MARG", "CLASSIC"),
    }


def test_an_unexpected_column_stops_the_job(spark, scratch):
    landed = spark.createDataFrame(small_history()["pizzas"], LANDED["pizzas"])
    landed.withColumn("discount", F.lit(1)).write.parquet(f"{scratch}/pizzas.parquet")
    with pytest.raises(ValueError, match="discount"):
        jobs.bronze_pizzas(spark, scratch)
