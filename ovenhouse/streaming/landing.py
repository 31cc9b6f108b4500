"""Streams over landing files: bronze and silver copies, batch tallies, fact feed, daily totals.

Sinks are exactly-once: the Parquet file sink commits through its own
metadata log, and ``foreachBatch`` sinks write each micro-batch as one load of its
stream, so a replayed epoch overwrites its own output and nothing else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ovenhouse.functions import parse_int_text
from ovenhouse.functions.columns import MICROS_PER_DAY
from ovenhouse.operators.incremental import high_water_mark, mark_literal
from ovenhouse.operators.relational import latest_per_key, merge_insert
from ovenhouse.plans import layers
from ovenhouse.plans.facts import broadcast_if_short
from ovenhouse.plans.warehouse import WarehouseLoader
from ovenhouse.schemas import LANDED, PARTITION_COLUMNS
from ovenhouse.sources.store import TableStore


def landing_stream(spark: SparkSession, path: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of landed rows from the Parquet files under ``path`` (a folder or a file pattern)."""
    reader = spark.readStream.schema(LANDED[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_bronze_order_details(spark: SparkSession, landing_path: str, bronze_path: str, checkpoint: str,
                                once: bool = True) -> StreamingQuery:
    """Copy streamed order lines into a bronze Parquet table partitioned by ingestion month."""
    bronze = layers.to_bronze(landing_stream(spark, landing_path, "order_details"), "order_details")
    writer = (
        bronze.writeStream.format("parquet").partitionBy(*PARTITION_COLUMNS)
        .option("checkpointLocation", checkpoint).option("path", bronze_path)
    )
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if once:
        _run(query)
    return query


def stream_silver_order_details(spark: SparkSession, bronze_path: str, silver_path: str, checkpoint: str,
                                once: bool = True) -> StreamingQuery:
    """Cast streamed bronze order lines into a silver Parquet table (unparsable quantities become NULL)."""
    schema = spark.read.parquet(bronze_path).schema
    bronze = spark.readStream.schema(schema).parquet(bronze_path)
    silver = layers.silver_order_details(bronze)
    writer = (
        silver.writeStream.format("parquet").partitionBy(*PARTITION_COLUMNS)
        .option("checkpointLocation", checkpoint).option("path", silver_path)
    )
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if once:
        _run(query)
    return query


def stream_orders_to_silver(spark: SparkSession, landing_path: str, store: TableStore, checkpoint: str,
                            once: bool = True) -> StreamingQuery:
    """One stream that writes order headers to both bronze and silver, one load per epoch."""

    def write(batch: DataFrame, epoch: int) -> None:
        bronze = layers.to_bronze(batch, "pizza_orders")
        store.write_micro_batch("bronze_orders", bronze, epoch, PARTITION_COLUMNS)
        store.write_micro_batch("silver_orders", layers.silver_orders(bronze), epoch, PARTITION_COLUMNS)

    writer = landing_stream(spark, landing_path, "pizza_orders").writeStream.foreachBatch(write).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if once:
        _run(query)
    return query


def batch_tally(lines: DataFrame) -> DataFrame:
    """Per landing batch: rows, parsed quantity sum, unparsed quantities, lines without a product code."""
    qty = parse_int_text("quantity")
    return lines.groupBy("landed_at").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(qty).cast("long").alias("quantity_sum"),
        F.count_if(qty.isNull()).alias("unparsed"),
        F.count_if(F.col("pizza_id").isNull()).alias("unmatched_product"),
    )


def stream_landing_batch_totals(spark: SparkSession, landing_path: str, store: TableStore, checkpoint: str,
                                once: bool = True) -> StreamingQuery:
    """A live, checkpointed tally per landing batch; the table holds the latest complete result."""

    def write(batch: DataFrame, epoch: int) -> None:
        store.write_micro_batch("landing_batch_totals", batch, epoch)

    tally = batch_tally(landing_stream(spark, landing_path, "order_details"))
    writer = tally.writeStream.outputMode("complete").foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if once:
        _run(query)
    return query


def stream_fact_orders(spark: SparkSession, landing_dir: str, store: TableStore, checkpoint: str,
                       once: bool = True) -> StreamingQuery:
    """Feed the warehouse, and so the sales fact, from streamed order lines.

    Each micro-batch is stored under its epoch id, so a landing batch may arrive in
    several files and a repeated epoch adds nothing.  The headers, products and
    recipes landed by then are listed anew and go through the regular loader, as do
    the gold tables; the fact takes every line once, also when its header comes later.
    """
    loader = WarehouseLoader(spark, store)

    def load(batch: DataFrame, epoch: int) -> None:
        raw = {t: spark.read.parquet(f"{landing_dir.rstrip('/')}/{t}.parquet") for t in LANDED if t != "order_details"}
        loader.validate({**raw, "order_details": batch})
        for table, rows in raw.items():
            loader.load_bronze(table, rows)
            loader.load_silver(table)
        loader.load_micro_batch("order_details", batch, epoch)
        loader.load_gold()

    path = f"{landing_dir.rstrip('/')}/order_details.parque[t]"
    writer = landing_stream(spark, path, "order_details").writeStream.foreachBatch(load).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="5 minutes")
    query = writer.start()
    if once:
        _run(query)
    return query


def stream_daily_sales_by_order_date(spark: SparkSession, landing_dir: str, store: TableStore, checkpoint: str,
                                     late_days: int = 100, once: bool = True) -> StreamingQuery:
    """Daily pizzas and value by order date from streamed lines and headers.

    The first landing of every line and header is stored, and each micro-batch joins
    its own with those stored within ``late_days`` of them; so a job's state lies in
    tables, not in the memory of executors.  Once a line and a header have landed, rows
    that landed over ``late_days`` before the newest of both are late and dropped.
    A line or header re-sent meanwhile counts once.  Line value uses the product's
    latest landed price.  The joined lines of a micro-batch are aggregated per order
    date and added to the stored totals.
    """
    base = landing_dir.rstrip("/")
    lines = landing_stream(spark, f"{base}/order_details.parque[t]", "order_details").select(
        "order_id", "order_details_id", "pizza_id", "quantity", F.lit(None).cast("date").alias("order_date"), "landed_at"
    )
    headers = landing_stream(spark, f"{base}/pizza_orders.parque[t]", "pizza_orders").where(
        F.col("order_date").isNotNull()
    ).select("order_id", "order_date", "landed_at")
    landed = lines.unionByName(headers, allowMissingColumns=True)
    late = late_days * MICROS_PER_DAY

    def add(batch: DataFrame, epoch: int) -> None:
        is_line = F.col("order_details_id").isNotNull()
        arrived = {
            "daily_sales_lines": ("order_details_id", batch.where(is_line).select(
                "order_details_id", "order_id", "pizza_id", parse_int_text("quantity").alias("qty"), "landed_at")),
            "daily_sales_headers": ("order_id", batch.where(~is_line).select("order_id", "order_date", "landed_at")),
        }
        stored = {t: store.read(t) for t in arrived}
        earlier = {t: df.where(F.col("epoch") < epoch) for t, df in stored.items() if df is not None}
        marks = [high_water_mark(earlier.get(t), "landed_at") for t in arrived]
        watermark = None if None in marks else min(marks) - late

        def in_reach(df: DataFrame) -> DataFrame:
            return df if watermark is None else df.where(F.col("landed_at") >= mark_literal(watermark - late))

        for table, (key, rows) in arrived.items():
            if watermark is not None:
                rows = rows.where(F.col("landed_at") >= mark_literal(watermark))
            before = F.lag("landed_at").over(Window.partitionBy(key).orderBy("landed_at"))
            first = rows.withColumn("before", before).where("before is null").drop("before")
            if table in earlier:
                first = merge_insert(in_reach(earlier[table]), first, [key])
            store.write_micro_batch(table, first.withColumn("epoch", F.lit(epoch).cast("long")), epoch)

        prices = latest_per_key(
            layers.silver_pizzas(layers.to_bronze(spark.read.schema(LANDED["pizzas"]).parquet(f"{base}/pizzas.parquet"), "pizzas"))
            .select("CD_PIZZA", "FT_PRICE", "TT_INGESTION"),
            ["CD_PIZZA"], "TT_INGESTION",
        ).select(F.col("CD_PIZZA").alias("pizza_id"), "FT_PRICE")
        known = {t: in_reach(store.read(t).where(F.col("epoch") <= epoch)) for t in arrived}
        sold = known["daily_sales_lines"].join(broadcast_if_short(prices)[0], "pizza_id", "left").select(
            "order_id", "qty", "FT_PRICE", F.col("landed_at").alias("l_at"), F.col("epoch").alias("l_epoch")
        )
        apart = F.abs(F.unix_micros("l_at") - F.unix_micros("landed_at"))
        joined = sold.join(known["daily_sales_headers"], "order_id").where((F.greatest("l_epoch", "epoch") == epoch) & (apart <= late))
        day = joined.groupBy("order_date").agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("qty").cast("long").alias("pizzas"),
            F.sum(F.col("qty").cast("decimal(10,0)") * F.col("FT_PRICE")).cast("decimal(38,2)").alias("value"),
        )
        store.write_micro_batch("daily_sales_increments", day, epoch)

    writer = landed.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="5 minutes")
    query = writer.start()
    if once:
        _run(query)
    return query


def daily_sales_totals(store: TableStore) -> DataFrame | None:
    """The daily totals: the committed per-epoch increments summed per order date."""
    inc = store.read("daily_sales_increments")
    if inc is None:
        return None
    return inc.groupBy("order_date").agg(
        F.sum("lines").cast("long").alias("lines"),
        F.sum("pizzas").cast("long").alias("pizzas"),
        F.sum("value").cast("decimal(38,2)").alias("value"),
    )
