"""Streams over landing files: restart from the checkpoint loses and repeats nothing."""

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from ovenhouse.plans import layers
from ovenhouse.schemas import LANDED
from ovenhouse.sources.landed import read_landed
from ovenhouse.sources.store import TableStore
from ovenhouse.streaming import landing
from tests.landing import small_history, stamp, write_landing


def _split_landing(spark, src, dst):
    """Landing files one per batch, as they would arrive."""
    raw = read_landed(spark, src, "order_details")
    stamps = sorted(r[0] for r in raw.select("landed_at").distinct().collect())
    for i, s in enumerate(stamps):
        raw.where(F.col("landed_at") == F.lit(s)).coalesce(1).write.parquet(os.path.join(dst, f"batch={i:05d}"))
    return raw, len(stamps)


def test_bronze_and_silver_streams_resume_without_loss_or_repeats(spark, scratch):
    src = write_landing(spark, os.path.join(scratch, "landing"), small_history())
    files = os.path.join(scratch, "files")
    raw, n = _split_landing(spark, src, files)
    pattern = os.path.join(files, "batch=*")
    bronze, ck = os.path.join(scratch, "bronze"), os.path.join(scratch, "ck")
    # First run sees one file per trigger and is stopped after the first batches.
    q = landing.stream_bronze_order_details(spark, pattern, bronze, ck, once=False)
    q.processAllAvailable()
    q.stop()
    landing.stream_bronze_order_details(spark, pattern, bronze, ck)
    landing.stream_bronze_order_details(spark, pattern, bronze, ck)
    got = spark.read.parquet(bronze).select(*layers.to_bronze(raw, "order_details").columns)
    want = layers.to_bronze(raw, "order_details")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    silver, ck2 = os.path.join(scratch, "silver"), os.path.join(scratch, "ck2")
    landing.stream_silver_order_details(spark, bronze, silver, ck2)
    landing.stream_silver_order_details(spark, bronze, silver, ck2)
    got_silver = spark.read.parquet(silver).select(*layers.silver_order_details(want).columns)
    assert got_silver.exceptAll(layers.silver_order_details(want)).count() == 0
    assert got_silver.count() == raw.count()


def test_batch_tally_matches_a_batch_aggregate(spark, scratch):
    src = write_landing(spark, os.path.join(scratch, "landing"), small_history())
    files = os.path.join(scratch, "files")
    raw, _ = _split_landing(spark, src, files)
    store = TableStore(spark, os.path.join(scratch, "store"))
    ck = os.path.join(scratch, "ck")
    landing.stream_landing_batch_totals(spark, os.path.join(files, "batch=*"), store, ck)
    landing.stream_landing_batch_totals(spark, os.path.join(files, "batch=*"), store, ck)
    got = sorted(tuple(r) for r in store.read("landing_batch_totals", latest_only=True).collect())
    want = sorted(tuple(r) for r in landing.batch_tally(raw).collect())
    assert got == want


def test_daily_sales_keep_their_state_in_tables_and_count_each_line_once(spark, scratch):
    """All rows are invented."""
    first, second = dt.date(2015, 1, 1), dt.date(2015, 1, 2)
    src = write_landing(spark, os.path.join(scratch, "landing"), {
        "pizzas": [("a", "r", "M", 10.0, stamp(2))],
        "pizza_orders": [(1, first, "12:00:00", stamp(2))],
        "order_details": [(1, 1, "a", "2", stamp(2)), (1, 1, "a", "5", stamp(3)), (2, 1, "b", "1", stamp(2)), (3, 2, "a", "1", stamp(3))],
    })
    store, checkpoint = TableStore(spark, os.path.join(scratch, "store")), os.path.join(scratch, "ck")

    def totals():
        landing.stream_daily_sales_by_order_date(spark, src, store, checkpoint)
        return {r.order_date: (r.lines, r.pizzas, r.value) for r in landing.daily_sales_totals(store).collect()}

    def land(table, *rows):
        spark.createDataFrame(rows, LANDED[table]).coalesce(1).write.mode("append").parquet(os.path.join(src, f"{table}.parquet"))

    day_one = {first: (2, 3, Decimal(20))}
    assert totals() == day_one
    land("pizza_orders", (2, second, "12:00:00", stamp(4)), (1, second, "12:00:00", stamp(4)))  # the second one re-sent
    land("order_details", (1, 1, "a", "9", stamp(4)), (4, 1, "a", "1", stamp(4, year=2014)))  # re-sent, and a year late
    assert totals() == totals() == {**day_one, second: (1, 1, Decimal(10))}
    assert not os.path.exists(os.path.join(checkpoint, "state"))
