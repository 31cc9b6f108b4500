"""Daily forecasts of sales value and ingredient use for the next year.

The model is multiplicative: a yearly level that grows at the average yearly
rate of the training years, a day-of-week factor and a month factor, all
estimated with grouped averages over open days.  Calendar days that were
closed (zero) in every training year where they occur are predicted as 0.
Ingredient use is the forecast number of sold lines times each ingredient's
recent share of lines.  Everything is a handful of aggregations over a
calendar-sized table, so it runs as ordinary Spark jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ovenhouse.functions import date_key_to_date
from ovenhouse.operators.checkpoints import reliable_checkpoint


def _with_parts(df: DataFrame, key: str = "CD_DATE") -> DataFrame:
    d = date_key_to_date(key)
    return df.withColumns({
        "year": F.year(d), "month": F.month(d), "dow": F.weekday(d),
        "md": F.month(d) * 100 + F.dayofmonth(d),
    })


def fit_daily_model(history: DataFrame, value: str, last_training_key: int) -> dict[str, DataFrame]:
    """Fit level, growth, weekday and month factors on ``history`` (CD_DATE, value) up to a key."""
    train = _with_parts(history.where(F.col("CD_DATE") <= last_training_key).select("CD_DATE", F.col(value).cast("double").alias("v")))
    closed = train.groupBy("md").agg(F.max("v").alias("mx")).where(F.col("mx") <= 0).select("md", F.lit(True).alias("closed"))
    open_days = train.where(F.col("v") > 0)
    levels = open_days.groupBy("year").agg(F.avg("v").alias("level"))
    span = levels.agg(
        F.min("year").alias("y0"), F.max("year").alias("y1"),
        F.min_by("level", "year").alias("l0"), F.max_by("level", "year").alias("l1"),
    )
    growth = span.select(
        "y1", "l1",
        F.when(F.col("y1") > F.col("y0"), F.pow(F.col("l1") / F.col("l0"), 1.0 / (F.col("y1") - F.col("y0")))).otherwise(1.0).alias("growth"),
    )
    scaled = open_days.join(levels, "year").withColumn("r", F.col("v") / F.col("level"))
    weekday = scaled.groupBy("dow").agg(F.avg("r").alias("w"))
    month = scaled.join(weekday, "dow").groupBy("month").agg(F.avg(F.col("r") / F.col("w")).alias("m"))
    return {"closed": closed, "growth": growth, "weekday": weekday, "month": month}


def predict_daily(model: dict[str, DataFrame], days: DataFrame) -> DataFrame:
    """Predicted value for each CD_DATE of ``days``."""
    d = _with_parts(days.select("CD_DATE"))
    g = model["growth"]
    pred = (
        d.crossJoin(F.broadcast(g))
        .join(F.broadcast(model["weekday"]), "dow", "left")
        .join(F.broadcast(model["month"]), "month", "left")
        .join(F.broadcast(model["closed"]), "md", "left")
    )
    level = F.col("l1") * F.pow(F.col("growth"), F.col("year") - F.col("y1"))
    value = level * F.coalesce("w", F.lit(1.0)) * F.coalesce("m", F.lit(1.0))
    return pred.select("CD_DATE", F.when(F.col("closed"), 0.0).otherwise(F.greatest(value, F.lit(0.0))).alias("predicted"))


def model_table(model: dict[str, DataFrame]) -> DataFrame:
    """The fitted factors as one long table (part, key, value), for storing beside the forecast."""
    g = model["growth"]
    return (
        g.select(F.lit("level").alias("part"), F.col("y1").cast("string").alias("key"), F.col("l1").alias("value"))
        .unionByName(g.select(F.lit("growth").alias("part"), F.lit("yearly").alias("key"), F.col("growth").alias("value")))
        .unionByName(model["weekday"].select(F.lit("weekday").alias("part"), F.col("dow").cast("string").alias("key"), F.col("w").alias("value")))
        .unionByName(model["month"].select(F.lit("month").alias("part"), F.col("month").cast("string").alias("key"), F.col("m").alias("value")))
        .unionByName(model["closed"].select(F.lit("closed_day").alias("part"), F.col("md").cast("string").alias("key"), F.lit(0.0).alias("value")))
    )


def daily_sales_forecast(days: DataFrame, calendar: DataFrame, last_training_key: int = 20191231,
                         first_key: int = 20200101, last_key: int = 20201231) -> tuple[DataFrame, DataFrame]:
    """(forecast of day_value per CD_DATE, fitted model) from the daily value series."""
    model = fit_daily_model(days, "day_value", last_training_key)
    horizon = calendar.where((F.col("CD_DATE") >= first_key) & (F.col("CD_DATE") <= last_key))
    pred = predict_daily(model, horizon).select("CD_DATE", F.col("predicted").alias("predicted_value"))
    return pred, model_table(model)


def ingredient_demand_forecast(days: DataFrame, snapshot: DataFrame, calendar: DataFrame,
                               last_training_key: int = 20191231, first_key: int = 20200101,
                               last_key: int = 20201231, share_days: int = 91) -> tuple[DataFrame, DataFrame]:
    """(forecast uses per CD_DATE and ingredient, fitted model) from the snapshot history.

    Lines per day are forecast like sales value; an ingredient's share is its
    uses divided by all sold lines over the last ``share_days`` training days.
    """
    days = reliable_checkpoint(days.select("CD_DATE", "DT_DATE", "fact_lines"))  # one row per calendar day
    model = fit_daily_model(days, "fact_lines", last_training_key)
    horizon = calendar.where((F.col("CD_DATE") >= first_key) & (F.col("CD_DATE") <= last_key))
    lines = predict_daily(model, horizon)
    train_days = days.where(F.col("CD_DATE") <= last_training_key).select("CD_DATE", "DT_DATE", "fact_lines")
    recent_from = train_days.agg(F.date_sub(F.max("DT_DATE"), share_days - 1).alias("d0"))
    recent = train_days.crossJoin(recent_from).where(F.col("DT_DATE") >= F.col("d0"))
    total = recent.agg(F.sum("fact_lines").alias("total"))
    recent_keys = recent.select(F.col("CD_DATE").alias("DK_INVENTORY_SNAPSHOT"), F.lit(True).alias("recent"))
    day = F.col("DK_INVENTORY_SNAPSHOT")
    listed = (day > last_training_key // 10000 * 10000) & (day <= last_training_key)
    # One pass over the snapshot, kept because both the forecast and the stored model need it.
    uses = snapshot.where(day <= last_training_key).join(F.broadcast(recent_keys), "DK_INVENTORY_SNAPSHOT", "left").groupBy("NM_INGREDIENT").agg(
        F.sum(F.when(F.col("recent"), F.col("NR_QUANTITY"))).alias("u"), F.max(listed).alias("listed")
    )
    shares = reliable_checkpoint(uses.where("listed").crossJoin(total).select(
        "NM_INGREDIENT", (F.coalesce("u", F.lit(0)) / F.col("total")).alias("share")
    ))
    pred = lines.crossJoin(shares).select("CD_DATE", "NM_INGREDIENT", (F.col("predicted") * F.col("share")).alias("predicted_uses"))
    stored_model = model_table(model).unionByName(
        shares.select(F.lit("ingredient_share").alias("part"), F.col("NM_INGREDIENT").alias("key"), F.col("share").alias("value"))
    )
    return pred, stored_model
