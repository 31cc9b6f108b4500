"""Gold dimensions: calendar, type-2 products, ingredients and the ingredient bridge.

The product dimension opens a version at a product's first landing and at
every later landing of its recipe, or move to another recipe, whose category
differs from the open version's.
All change points of all pending batches are handled in one pass (``lag`` to
detect a change, ``lead`` to close the interval), and keys follow one total
order - opening batch, recipe, product code, start - so a catch-up load
gives exactly the keys that one load per batch would have given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ovenhouse.functions import date_key
from ovenhouse.operators.checkpoints import reliable_checkpoint
from ovenhouse.operators.keys import assign_consecutive_keys
from ovenhouse.operators.relational import changes_only, merge_insert, with_next
from ovenhouse.schemas import OPEN_END

DIM_PRODUCT_COLUMNS = [
    "CD_PIZZA",
    "CD_DURABLE_PIZZA",
    "CD_SOURCE_PIZZA_CODE",
    "CT_SIZE",
    "NM_PIZZA_NAME",
    "CT_PIZZA_CATEGORY",
    "DT_EFFECTIVE_DATE",
    "EXPIRATION_DATE",
    "CURRENT_INDICATOR",
]


def open_end():
    """Expiry of the open version, 9999-01-01 00:00:00 UTC, independent of the session time zone."""
    return F.to_timestamp(F.lit(OPEN_END + "Z"), "yyyy-MM-dd HH:mm:ssX")


# ---------------------------------------------------------------- calendar
def dim_date(spark: SparkSession, start: str = "2015-01-01", end: str = "2020-12-31") -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive, keyed by a yyyymmdd integer.

    Week is the ISO week (so 2016-01-01 is week 53 of calendar year 2016) and
    the day of week counts Monday as 0.
    """
    days = spark.range(1).select(
        F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)))).alias("DT_DATE")
    )
    d = F.col("DT_DATE")
    return days.select(
        d,
        F.year(d).alias("NR_YEAR"),
        F.month(d).alias("NR_MONTH"),
        F.dayofmonth(d).alias("NR_DAY"),
        F.weekofyear(d).alias("NR_WEEK"),
        F.quarter(d).alias("NR_QUARTER"),
        F.date_format(d, "EEEE").alias("NM_DAY"),
        F.weekday(d).alias("NR_DAY_OF_WEEK"),
        F.date_format(d, "MMMM").alias("NM_MONTH"),
        date_key(d).alias("CD_DATE"),
    )


# ---------------------------------------------------------------- products
def recipe_periods(pizzas: DataFrame) -> DataFrame:
    """Which recipe type each product followed, from ``FROM_AT`` until ``UNTIL_AT`` (NULL while it lasts).

    A product that is re-sent under another recipe follows the new one from that
    batch on; what it was before stays as it is.
    """
    rows = pizzas.groupBy("CD_PIZZA", F.col("TT_INGESTION").alias("FROM_AT")).agg(F.max("CD_PIZZA_TYPE").alias("CD_PIZZA_TYPE"))
    starts = changes_only(rows, ["CD_PIZZA"], "FROM_AT", ["CD_PIZZA_TYPE"])
    return with_next(starts, ["CD_PIZZA"], "FROM_AT", "UNTIL_AT")


def forward_fill(events: DataFrame, points: DataFrame, key: str, at: str) -> DataFrame:
    """Attach to every point the latest event of its key stamped at or before it.

    ``events`` holds ``key``, ``_at`` and a struct ``_row``; ``points`` any
    columns including ``key`` and ``at``.  Both are sorted together per key
    and the last event struct is carried forward (an event sorts before a
    point with the same stamp).  Points without an earlier event get NULLs.
    """
    point_cols = points.columns
    ev = events.select(
        key, F.col("_at").alias("_t"), F.lit(0).alias("_kind"), "_row",
        *[F.lit(None).cast(points.schema[c].dataType).alias(c) for c in point_cols if c != key],
    )
    pt = points.select(
        key, F.col(at).alias("_t"), F.lit(1).alias("_kind"), F.lit(None).cast(events.schema["_row"].dataType).alias("_row"),
        *[c for c in point_cols if c != key],
    )
    w = Window.partitionBy(key).orderBy("_t", "_kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = ev.unionByName(pt).withColumn("_row", F.last("_row", ignorenulls=True).over(w))
    return filled.where(F.col("_kind") == 1).select(*point_cols, "_row")


def _stamped(df: DataFrame, key: str) -> DataFrame:
    """One row per (key, stamp): copies within a batch are identical."""
    return df.dropDuplicates([key, "TT_INGESTION"])


def version_history(pizzas: DataFrame, recipes: DataFrame) -> DataFrame:
    """Every version of every product, without keys.

    ``OPENED_AT`` and ``EXPIRED_AT`` are the loads that opened and expired a version.
    """
    periods = recipe_periods(pizzas)
    product_rows = _stamped(pizzas, "CD_PIZZA").select("CD_PIZZA", "CT_SIZE", "TT_INGESTION")
    recipe_rows = _stamped(recipes, "CD_PIZZA_TYPE").select(
        "CD_PIZZA_TYPE", "NM_PIZZA_NAME", "CT_PIZZA_CATEGORY", F.col("TT_INGESTION").alias("R_AT")
    )

    # Change points: the start of each recipe period, then every later landing of that recipe in it.
    starts = periods.select("CD_PIZZA", "CD_PIZZA_TYPE", F.col("FROM_AT").alias("CHANGE_AT"))
    later = (
        periods.join(recipe_rows.select("CD_PIZZA_TYPE", "R_AT"), "CD_PIZZA_TYPE")
        .where((F.col("R_AT") > F.col("FROM_AT")) & (F.col("UNTIL_AT").isNull() | (F.col("R_AT") < F.col("UNTIL_AT"))))
        .select("CD_PIZZA", "CD_PIZZA_TYPE", F.col("R_AT").alias("CHANGE_AT"))
    )
    points = starts.unionByName(later)

    # Rows in force at each change point: one sort per key of rows and points,
    # carrying the latest row forward (linear, however often a key is re-sent).
    with_recipe = forward_fill(
        events=recipe_rows.select("CD_PIZZA_TYPE", F.col("R_AT").alias("_at"),
                                  F.struct("R_AT", "NM_PIZZA_NAME", "CT_PIZZA_CATEGORY").alias("_row")),
        points=points, key="CD_PIZZA_TYPE", at="CHANGE_AT",
    ).select("CD_PIZZA", "CD_PIZZA_TYPE", "CHANGE_AT", "_row.*")
    in_force = forward_fill(
        events=product_rows.select("CD_PIZZA", F.col("TT_INGESTION").alias("_at"), F.struct("CT_SIZE").alias("_row")),
        points=with_recipe, key="CD_PIZZA", at="CHANGE_AT",
    ).select("CD_PIZZA", "CD_PIZZA_TYPE", "CHANGE_AT", "R_AT", "NM_PIZZA_NAME", "CT_PIZZA_CATEGORY", "_row.*")

    opened = changes_only(in_force, ["CD_PIZZA"], "CHANGE_AT", ["CT_PIZZA_CATEGORY"])
    versions = opened.select(
        F.col("CD_PIZZA").alias("CD_SOURCE_PIZZA_CODE"),
        "CD_PIZZA_TYPE",
        "CT_SIZE",
        "NM_PIZZA_NAME",
        "CT_PIZZA_CATEGORY",
        "R_AT",
        F.col("CHANGE_AT").alias("OPENED_AT"),
    )
    by_code = Window.partitionBy("CD_SOURCE_PIZZA_CODE").orderBy("OPENED_AT")
    # A product's first version is as old as the recipe it found; later ones start when they open.
    is_first = F.lag("OPENED_AT").over(by_code).isNull()
    versions = versions.withColumn("DT_EFFECTIVE_DATE", F.when(is_first, F.coalesce("R_AT", "OPENED_AT")).otherwise(F.col("OPENED_AT")))
    return versions.withColumns({
        "EXPIRED_AT": F.lead("OPENED_AT").over(by_code),
        "EXPIRATION_DATE": F.coalesce(F.lead("DT_EFFECTIVE_DATE").over(by_code), open_end()),
        "CURRENT_INDICATOR": F.when(F.lead("OPENED_AT").over(by_code).isNull(), 1).otherwise(0).cast("smallint"),
    })


VERSION_ORDER = ["CD_PIZZA_TYPE", "CD_SOURCE_PIZZA_CODE", "DT_EFFECTIVE_DATE"]


def product_versions(pizzas: DataFrame, recipes: DataFrame, by_batch: bool = True) -> DataFrame:
    """Every version of every product, keyed.

    Returns the dimension columns plus ``OPENED_AT`` (the load that opened the
    version) and ``CD_PIZZA_TYPE`` for lookups.  ``by_batch=False`` numbers
    versions as one single load would (a full rebuild).
    """
    order = ["OPENED_AT", *VERSION_ORDER] if by_batch else VERSION_ORDER
    keyed = assign_consecutive_keys(version_history(pizzas, recipes), order, "CD_PIZZA")
    durable = keyed.groupBy("CD_SOURCE_PIZZA_CODE").agg(
        F.min(F.struct("OPENED_AT", "CD_PIZZA"))["CD_PIZZA"].alias("CD_DURABLE_PIZZA")
    )
    return keyed.join(durable, "CD_SOURCE_PIZZA_CODE").select(*DIM_PRODUCT_COLUMNS, "OPENED_AT", "CD_PIZZA_TYPE")


def touched_products(pizzas: DataFrame, landed_pizzas: DataFrame, landed_recipes: DataFrame) -> DataFrame:
    """Codes of the products among ``landed_pizzas``, and of those that ever followed one of ``landed_recipes``."""
    by_recipe = pizzas.join(landed_recipes, "CD_PIZZA_TYPE", "left_semi")
    return landed_pizzas.select("CD_PIZZA").union(by_recipe.select("CD_PIZZA")).distinct()


def changed_versions(stored: DataFrame | None, history: DataFrame) -> DataFrame:
    """The dimension rows to write so that ``stored`` follows the ``history`` of some products.

    These are new versions, with the next free keys, and known ones that have expired
    since, under their own.  Versions without a change are not among them.
    """
    columns = [*DIM_PRODUCT_COLUMNS, "OPENED_AT"]
    if stored is None:
        stored = history.sparkSession.createDataFrame([], history.select(
            F.lit(0).cast("long").alias("CD_PIZZA"), F.lit(0).cast("long").alias("CD_DURABLE_PIZZA"), "CD_SOURCE_PIZZA_CODE", "OPENED_AT", "EXPIRATION_DATE",
        ).schema)
    known = stored.select("CD_SOURCE_PIZZA_CODE", "OPENED_AT", "CD_PIZZA", "CD_DURABLE_PIZZA", F.col("EXPIRATION_DATE").alias("_expiry"))
    matched = reliable_checkpoint(history.join(known, ["CD_SOURCE_PIZZA_CODE", "OPENED_AT"], "left"))
    expired = matched.where(F.col("CD_PIZZA").isNotNull() & (F.col("_expiry") != F.col("EXPIRATION_DATE"))).select(*columns)
    largest = stored.agg(F.max("CD_PIZZA")).first()[0] or 0
    new = matched.where(F.col("CD_PIZZA").isNull()).drop("CD_PIZZA", "CD_DURABLE_PIZZA")
    new = assign_consecutive_keys(new, ["OPENED_AT", *VERSION_ORDER], "CD_PIZZA", offset=largest)
    first = matched.select("CD_SOURCE_PIZZA_CODE", "CD_DURABLE_PIZZA", "CD_PIZZA").union(new.select("CD_SOURCE_PIZZA_CODE", F.lit(None).cast("long"), "CD_PIZZA"))
    durable = first.groupBy("CD_SOURCE_PIZZA_CODE").agg(F.coalesce(F.min("CD_DURABLE_PIZZA"), F.min("CD_PIZZA")).alias("CD_DURABLE_PIZZA"))
    return new.join(durable, "CD_SOURCE_PIZZA_CODE").select(*columns).union(expired)


def dim_product(versions: DataFrame) -> DataFrame:
    """The stored shape of the type-2 product dimension."""
    return versions.select(*DIM_PRODUCT_COLUMNS)


# ---------------------------------------------------------------- ingredients
def recipe_ingredients(recipes: DataFrame) -> DataFrame:
    """One row per recipe landing and listed ingredient (empty and repeated tokens dropped)."""
    rows = _stamped(recipes, "CD_PIZZA_TYPE")
    tokens = F.filter(
        F.transform(F.split(F.col("DS_INGREDIENTS"), ",", -1), lambda t: F.trim(t)),
        lambda t: t != F.lit(""),
    )
    return (
        rows.select("CD_PIZZA_TYPE", "NM_PIZZA_NAME", F.explode(F.array_distinct(tokens)).alias("NM_INGREDIENT"), "TT_INGESTION")
    )


def dim_ingredient(ingredients: DataFrame) -> DataFrame:
    """One row per ingredient name: key in order of first listing batch then name, newest stamp."""
    names = ingredients.groupBy("NM_INGREDIENT").agg(
        F.min("TT_INGESTION").alias("FIRST_LISTED"), F.max("TT_INGESTION").alias("TT_INGESTION")
    )
    keyed = assign_consecutive_keys(names, ["FIRST_LISTED", "NM_INGREDIENT"], "CD_INGREDIENT")
    return keyed.select("CD_INGREDIENT", "NM_INGREDIENT", "TT_INGESTION")


def changed_ingredients(stored: DataFrame | None, listed: DataFrame) -> DataFrame:
    """The dimension rows to write for newly ``listed`` ingredients: new names with the next free keys, known ones with their newest stamp."""
    names = listed.groupBy("NM_INGREDIENT").agg(F.min("TT_INGESTION").alias("FIRST_LISTED"), F.max("TT_INGESTION").alias("TT_INGESTION"))
    columns, largest = ["CD_INGREDIENT", "NM_INGREDIENT", "TT_INGESTION", "FIRST_LISTED"], 0
    if stored is not None:
        largest = stored.agg(F.max("CD_INGREDIENT")).first()[0] or 0
        again = names.drop("FIRST_LISTED").withColumnRenamed("TT_INGESTION", "_last").join(stored, "NM_INGREDIENT").where(F.col("_last") > F.col("TT_INGESTION"))
        again = again.select("CD_INGREDIENT", "NM_INGREDIENT", F.col("_last").alias("TT_INGESTION"), "FIRST_LISTED")
        names = merge_insert(stored, names, ["NM_INGREDIENT"])
    new = assign_consecutive_keys(names, ["FIRST_LISTED", "NM_INGREDIENT"], "CD_INGREDIENT", offset=largest).select(*columns)
    return new if stored is None else new.union(again)


def bridge_pairs(pizzas: DataFrame, recipes: DataFrame, ingredients: DataFrame) -> DataFrame:
    """(ingredient name, product code) pairs, following each product's recipe by id, with the load that linked them.

    A product takes the ingredients of the recipe landing in force when it came to
    that recipe (every landing of the type when none was) and of every later
    landing while it follows the recipe; pairs are never removed.
    """
    stamps = _stamped(recipes, "CD_PIZZA_TYPE").select("CD_PIZZA_TYPE", F.col("TT_INGESTION").alias("R_AT"))
    candidates = recipe_periods(pizzas).join(stamps, "CD_PIZZA_TYPE").where(F.col("UNTIL_AT").isNull() | (F.col("R_AT") < F.col("UNTIL_AT")))
    anchor = F.max(F.when(F.col("R_AT") <= F.col("FROM_AT"), F.col("R_AT"))).over(Window.partitionBy("CD_PIZZA", "FROM_AT"))
    used = (
        candidates.withColumn("ANCHOR", anchor)
        .where(F.col("ANCHOR").isNull() | (F.col("R_AT") >= F.col("ANCHOR")))
        .select("CD_PIZZA", "CD_PIZZA_TYPE", F.col("R_AT").alias("TT_INGESTION"), F.greatest("FROM_AT", "R_AT").alias("LINKED_AT"))
    )
    return (
        used.join(ingredients.select("CD_PIZZA_TYPE", "TT_INGESTION", "NM_INGREDIENT"), ["CD_PIZZA_TYPE", "TT_INGESTION"])
        .groupBy("NM_INGREDIENT", F.col("CD_PIZZA").alias("CD_SOURCE_PIZZA_CODE"))
        .agg(F.min("LINKED_AT").alias("LINKED_AT"))
    )


def bridge_ingredients(pairs: DataFrame, ingredient_dim: DataFrame, versions: DataFrame) -> DataFrame:
    """Bridge rows with their ingredient key and durable product key."""
    durable = versions.select("CD_SOURCE_PIZZA_CODE", "CD_DURABLE_PIZZA").distinct()
    return (
        pairs.join(ingredient_dim.select("NM_INGREDIENT", "CD_INGREDIENT"), "NM_INGREDIENT")
        .join(durable, "CD_SOURCE_PIZZA_CODE")
        .select("CD_INGREDIENT", "CD_DURABLE_PIZZA", "NM_INGREDIENT", "CD_SOURCE_PIZZA_CODE", "LINKED_AT")
    )
