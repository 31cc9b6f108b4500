"""Sales fact, orphan lines and the daily ingredient snapshot.

The incremental sales load runs once per landing batch: it re-reads silver
lines stamped after 00:00 of the day before the fact's own high-water mark,
and inserts each unseen line once its order header and product are known.
Running thousands of daily loads one after another would cost thousands of
Spark jobs, so :func:`incremental_fact_rows` evaluates any number of pending
loads in one set-based pass:

* a line row ``r`` can only be inserted at load ``X(r)`` = the latest of its
  own stamp and the first stamps of its header and product, and only while it
  is still the line's latest row and inside that load's lookback window;
* the lookback of each load depends on the fact's mark after the previous
  loads.  The marks are a small per-batch table solved as a fixed point:
  guess them, derive the insertions, recompute the marks the insertions imply,
  and repeat until they agree.  Each pass fixes at least one more load; the
  first guess assumes no lookback window drops a row, and on regular daily
  data it already agrees.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ovenhouse.functions import date_key, line_value, utc_date, utc_midnight_days_before
from ovenhouse.operators.checkpoints import reliable_checkpoint
from ovenhouse.operators.incremental import high_water_mark, mark_literal, scan_lookback
from ovenhouse.operators.relational import changes_only, count_ids, dealt_by, latest_per_key, with_next

LINE = "CD_ORDER_DETAILS"
FACT_COLUMNS = [
    "CD_ORDER",
    "CD_ORDER_DETAILS",
    "CD_PIZZA",
    "DK_CREATE_ORDER",
    "TT_INGESTION",
    "NR_QUANTITY",
    "FT_PRICE",
    "TT_VALUE",
]
#: Kept beside the fact's columns in storage: the load that inserted the row.
LOAD = "LOAD_AT"
LOOKBACK_DAYS = 1
#: Up to so many product states (about 150 bytes each) are broadcast; more are joined by a shuffle.
MOST_BROADCAST = 1_000_000


def load_stamps(*tables: DataFrame) -> DataFrame:
    """The landing batches (one load each): distinct stamps over the given silver tables."""
    stamps = None
    for t in tables:
        s = t.select(F.col("TT_INGESTION").alias("LOAD_AT"))
        stamps = s if stamps is None else stamps.unionByName(s)
    return stamps.distinct()


def broadcast_if_short(products: DataFrame) -> tuple[DataFrame, bool]:
    """A list with one entry per product or product state, kept and marked for broadcast, and whether it is short enough for that."""
    products = reliable_checkpoint(products)
    short = products.count() <= MOST_BROADCAST
    return (F.broadcast(products) if short else products), short


def numbered_products(versions: DataFrame) -> DataFrame:
    """Each version's product code and the number that stands for it in shuffles, ``PRODUCT``, the code's first version key."""
    by_code = Window.partitionBy("CD_SOURCE_PIZZA_CODE")
    return versions.select("CD_PIZZA", "CD_SOURCE_PIZZA_CODE", F.min("CD_PIZZA").over(by_code).alias("PRODUCT"))


def _lookback(mark: Column) -> Column:
    return utc_midnight_days_before(mark, LOOKBACK_DAYS)


def _header_states(orders: DataFrame, size: int) -> DataFrame:
    """Each landing of an order's header, in force from ``H_AT`` until ``H_NEXT``, with the first landing's stamp.

    ``size`` is the number of rows that the orders are dealt out for, as in the join that follows.
    """
    landed = orders.select("CD_ORDER", F.col("TT_INGESTION").alias("H_AT"), date_key(utc_date("TT_CREATE_ORDER")).alias("DK_CREATE_ORDER"))
    by_order = Window.partitionBy("CD_ORDER")
    states = with_next(dealt_by(landed, "CD_ORDER", size), ["CD_ORDER"], "H_AT", "H_NEXT").withColumn("HDR_FIRST", F.min("H_AT").over(by_order))
    return states.where(F.col("H_NEXT").isNull() | (F.col("H_NEXT") > F.col("H_AT")))  # one of equal copies


def _product_states(pizzas: DataFrame, versions: DataFrame) -> DataFrame:
    """Version key and price of each product code, in force from ``P_FROM`` until ``P_UNTIL``, with its first landing's stamp.

    ``PRODUCT`` is the code's number, its first version key.
    A product has one row for each change of its version or price, however often it is re-sent.
    """
    opened = with_next(
        versions.select(F.col("CD_SOURCE_PIZZA_CODE").alias("CD_PIZZA"), F.col("CD_PIZZA").alias("V_KEY"), "OPENED_AT"),
        ["CD_PIZZA"], "OPENED_AT", "V_NEXT",
    )
    landed = pizzas.select("CD_PIZZA", "FT_PRICE", F.col("TT_INGESTION").alias("P_AT")).dropDuplicates(["CD_PIZZA", "P_AT"])
    prices = with_next(changes_only(landed, ["CD_PIZZA"], "P_AT", ["FT_PRICE"]), ["CD_PIZZA"], "P_AT", "P_NEXT")
    prices = prices.withColumn("PROD_FIRST", F.min("P_AT").over(Window.partitionBy("CD_PIZZA")))
    opened = opened.withColumn("PRODUCT", F.min("V_KEY").over(Window.partitionBy("CD_PIZZA")))
    both = prices.join(opened, "CD_PIZZA").select(
        "CD_PIZZA", "PRODUCT", "V_KEY", "FT_PRICE", "PROD_FIRST", F.greatest("P_AT", "OPENED_AT").alias("P_FROM"), F.least("P_NEXT", "V_NEXT").alias("P_UNTIL")
    )
    return both.where(F.col("P_UNTIL").isNull() | (F.col("P_FROM") < F.col("P_UNTIL")))


def _insertable_rows(lines: DataFrame, orders: DataFrame, pizzas: DataFrame, versions: DataFrame,
                     existing: DataFrame | None, mark: int | None, next_load: int | None, one_order: bool = False) -> DataFrame:
    """Line rows as the fact takes them, with the only load ``LOAD_AT`` at which each could be inserted, NULL if there is none.

    A line in the lookback window that earlier loads did not take, because part of
    its batch or its header arrived afterwards, belongs to ``next_load``.  Rows carry
    version key, order date key and price as they stand at their load, so that lines
    are shuffled once by line and once by order, and by product only for a very long
    product list.  A number stands for the product code on the way.
    Every line has a row, and ``SEVERAL`` marks those that may have more than one, because
    they or their header landed again.  ``UNKNOWN`` is the code of a product that never
    landed, ``KNOWN_ORDER`` tells whether the header did.

    With ``one_order``, lines are shuffled by order alone.  That is right for lines that
    were never re-sent under another order.
    """
    rows = lines.select(LINE, "CD_ORDER", "CD_PIZZA", "NR_QUANTITY", "TT_INGESTION")
    if mark is not None:
        rows = scan_lookback(rows, "TT_INGESTION", mark, LOOKBACK_DAYS)
    size = max(rows.count(), orders.count())
    if existing is not None:
        rows = rows.join(existing.select(LINE), LINE, "left_anti")
    products, code = reliable_checkpoint(_product_states(pizzas, versions)), "CD_PIZZA"
    if products.count() <= MOST_BROADCAST:
        rows = rows.join(F.broadcast(products.select("CD_PIZZA", "PRODUCT").distinct()), "CD_PIZZA", "left")
        rows = rows.withColumn("UNKNOWN", F.when(F.col("PRODUCT").isNull(), F.col("CD_PIZZA"))).drop("CD_PIZZA")
        products, code = F.broadcast(products.drop("CD_PIZZA")), "PRODUCT"
    else:
        rows = rows.withColumn("UNKNOWN", F.col("CD_PIZZA"))
    line = ["CD_ORDER", LINE] if one_order else [LINE]
    at, by_line = F.col("TT_INGESTION"), Window.partitionBy(*line).orderBy("TT_INGESTION")
    rows = dealt_by(rows, line[0], size).withColumns({"S_NEXT": F.lead(at).over(by_line), "RESENT": F.lag(at).over(by_line).isNotNull()})
    rows = rows.withColumn("RESENT", F.col("RESENT") | F.col("S_NEXT").isNotNull())
    rows = rows.where(F.col("S_NEXT").isNull() | (F.col("S_NEXT") > at))  # one of equal copies
    # Of the headers, only the few that could be in force at the load are joined; of the product states, the one that is.
    known = F.greatest("TT_INGESTION", "HDR_FIRST")
    rows, headers = rows if one_order else dealt_by(rows, "CD_ORDER", size), _header_states(orders, size)
    rows = rows.join(headers, (rows["CD_ORDER"] == headers["CD_ORDER"]) & (F.col("H_NEXT").isNull() | (known < F.col("H_NEXT"))), "left").drop(headers["CD_ORDER"])
    load_at = F.greatest(known, "PROD_FIRST", *([mark_literal(next_load)] if next_load is not None else []))

    def in_force(start: str, end: str) -> Column:
        return (F.col(start) <= load_at) & (F.col(end).isNull() | (load_at < F.col(end)))

    rows = rows.join(products, (rows[code] == products[code]) & in_force("P_FROM", "P_UNTIL"), "left")
    known_order, sold = F.col("H_AT").isNotNull(), F.col("V_KEY").isNotNull()
    taken = known_order & sold & in_force("H_AT", "H_NEXT") & in_force("TT_INGESTION", "S_NEXT")
    return rows.select(
        rows["CD_ORDER"], LINE, F.col("V_KEY").alias("CD_PIZZA"), "DK_CREATE_ORDER", "TT_INGESTION", "NR_QUANTITY", "FT_PRICE", F.when(taken, load_at).alias(LOAD),
        (F.col("RESENT") | (known_order & (F.col("H_NEXT").isNotNull() | (F.col("H_AT") > F.col("HDR_FIRST"))))).alias("SEVERAL"),
        F.when(~sold, F.col("UNKNOWN")).alias("UNKNOWN"), known_order.alias("KNOWN_ORDER"),
    )


def _first_load_rows(lines: DataFrame, orders: DataFrame, pizzas: DataFrame, versions: DataFrame) -> DataFrame:
    """:func:`_insertable_rows` of all lines for a fact that is not stored yet, with one shuffle of lines instead of two.

    Lines are first taken to stay with their order.  If there are more pairs of line and
    order than lines, those re-sent under another order are looked at again.
    """
    rows = reliable_checkpoint(_insertable_rows(lines, orders, pizzas, versions, None, None, None, one_order=True))
    pair = [LINE, "CD_ORDER"]
    pairs = rows.where("not SEVERAL").select(*pair).unionByName(rows.where("SEVERAL").select(*pair).distinct())
    if pairs.count() == count_ids(lines, LINE):
        return rows
    moved = reliable_checkpoint(pairs.groupBy(LINE).count().where("count > 1").select(LINE))
    again = reliable_checkpoint(_insertable_rows(lines.join(moved, LINE, "left_semi"), orders, pizzas, versions, None, None, None))
    return again.unionByName(rows.join(moved, LINE, "left_anti"))


def _in_lookback() -> Column:
    """Whether a row passes the lookback window of its load, given the fact's ``MARK`` before it."""
    return F.col("MARK").isNull() | (F.col("TT_INGESTION") > _lookback(F.col("MARK")))


def _choose(rows: DataFrame, marks: DataFrame) -> DataFrame:
    """Per line, the first row that passes its load's lookback window."""
    # The marks table has one row per landing batch (a day), a size bounded by
    # the calendar, not by the data, so it is broadcast.
    passed = rows.join(F.broadcast(marks), "LOAD_AT").where(_in_lookback())
    columns = [*(c for c in FACT_COLUMNS if c not in (LINE, "TT_VALUE")), LOAD]
    first = F.min(F.struct("TT_INGESTION", *(c for c in columns if c != "TT_INGESTION"))).alias("r")
    several = passed.where("SEVERAL").groupBy(LINE).agg(first).select(LINE, *(f"r.{c}" for c in columns))
    return passed.where("not SEVERAL").select(LINE, *columns).unionByName(several)


def _untaken(rows: DataFrame, marks: DataFrame, versions: DataFrame) -> DataFrame:
    """The lines of which no row is inserted, as :func:`orphan_lines` gives them.

    Only lines with several rows are shuffled, as one of the others may have been inserted.
    """
    passed = F.coalesce(F.col("_load") & _in_lookback(), F.lit(False))
    judged = rows.join(F.broadcast(marks.withColumn("_load", F.lit(True))), LOAD, "left").withColumn("_taken", passed)
    columns = ["TT_INGESTION", "CD_ORDER", "CD_PIZZA", "UNKNOWN", "KNOWN_ORDER"]
    latest = judged.where("SEVERAL").groupBy(LINE).agg(F.max("_taken").alias("_taken"), F.max(F.struct(*columns)).alias("r"))
    left = judged.where("not SEVERAL").select(LINE, "_taken", *columns).unionByName(latest.select(LINE, "_taken", "r.*")).where("not _taken")
    codes = versions.select("CD_PIZZA", "CD_SOURCE_PIZZA_CODE")
    reason = F.when(~F.col("KNOWN_ORDER"), "no_order").when(F.col("CD_PIZZA").isNull(), "no_product").otherwise("missed_lookback")
    return left.join(codes, "CD_PIZZA", "left").select(LINE, "CD_ORDER", F.coalesce("CD_SOURCE_PIZZA_CODE", "UNKNOWN").alias("CD_PIZZA"), reason.alias("reason"))


def _implied_marks(chosen: DataFrame, loads: DataFrame, mark: Column | None) -> DataFrame:
    per_load = chosen.groupBy("LOAD_AT").agg(F.max("TT_INGESTION").alias("TOP"))
    before = Window.orderBy("LOAD_AT").rowsBetween(Window.unboundedPreceding, -1)
    implied = loads.join(per_load, "LOAD_AT", "left").withColumn("MARK", F.max("TOP").over(before))
    if mark is not None:
        implied = implied.withColumn("MARK", F.greatest(F.col("MARK"), mark))
    return implied.select("LOAD_AT", "MARK")


def incremental_fact_rows(
    lines: DataFrame,
    orders: DataFrame,
    pizzas: DataFrame,
    versions: DataFrame,
    loads: DataFrame,
    existing: DataFrame | None = None,
    mark: int | None = None,
    max_rounds: int = 10_000,
) -> tuple[DataFrame, DataFrame]:
    """Fact rows that the pending loads insert, as if each batch were loaded in turn, with ``LOAD_AT``, and the lines that they leave.

    ``existing`` is the stored fact (or None) and ``mark`` its largest
    TT_INGESTION in UTC epoch microseconds.  ``loads`` holds one ``LOAD_AT`` per landing batch.
    The lines left are those of the lookback window, so all orphan lines when no fact is stored.
    Both results read rows kept in the checkpoint folder, so using them again is cheap.
    """
    mark_col = mark_literal(mark) if mark is not None else None
    pending, next_load = reliable_checkpoint(loads.select("LOAD_AT")), None
    if mark is not None:
        pending = pending.where(F.col("LOAD_AT") > mark_col)
        next_load = high_water_mark(pending.select(F.min("LOAD_AT").alias("LOAD_AT")), "LOAD_AT")
        if next_load is None:  # nothing newer than the fact: only late rows can be left
            next_load, pending = mark, lines.sparkSession.range(1).select(mark_col.alias("LOAD_AT"))
    if existing is None and mark is None:
        rows = _first_load_rows(lines, orders, pizzas, versions)
    else:
        rows = reliable_checkpoint(_insertable_rows(lines, orders, pizzas, versions, existing, mark, next_load))
    # First guess: every insertable row is inserted at its load, so a load's
    # mark is the newest such row of the loads before it.  It only differs
    # from the truth where a lookback window drops rows.
    marks = reliable_checkpoint(_implied_marks(rows.where(F.col(LOAD).isNotNull()), pending, mark_col))
    for _ in range(max_rounds):
        chosen = _choose(rows, marks)
        implied = reliable_checkpoint(_implied_marks(chosen, pending, mark_col))
        disagree = implied.alias("i").join(marks.alias("m"), "LOAD_AT").where(
            ~F.col("i.MARK").eqNullSafe(F.col("m.MARK"))
        )
        if disagree.isEmpty():
            break
        marks = implied
    else:
        raise RuntimeError("fact load marks did not settle")
    taken = chosen.withColumn("TT_VALUE", line_value("NR_QUANTITY", "FT_PRICE")).select(*FACT_COLUMNS, LOAD)
    return taken, _untaken(rows, marks, versions)


def full_reload_fact_rows(lines: DataFrame, orders: DataFrame, pizzas: DataFrame, versions: DataFrame) -> DataFrame:
    """The fact rebuilt from all silver history in one load: latest line rows, current versions.

    Every line row looks up its header and product before the latest row of each line is
    taken, so that lines are shuffled once by order and once by line, and come out by line.
    """
    size = max(lines.count(), orders.count())
    dated = orders.select("CD_ORDER", date_key(utc_date("TT_CREATE_ORDER")).alias("DK_CREATE_ORDER"), "TT_INGESTION")
    header = latest_per_key(dealt_by(dated, "CD_ORDER", size), ["CD_ORDER"], "TT_INGESTION").select("CD_ORDER", "DK_CREATE_ORDER", F.lit(True).alias("_order"))
    price = latest_per_key(pizzas.select("CD_PIZZA", "FT_PRICE", "TT_INGESTION"), ["CD_PIZZA"], "TT_INGESTION")
    current = versions.where(F.col("CURRENT_INDICATOR") == 1).select(
        F.col("CD_SOURCE_PIZZA_CODE").alias("CD_PIZZA"), F.col("CD_PIZZA").alias("V_KEY")
    )
    products = broadcast_if_short(current.join(price.select("CD_PIZZA", "FT_PRICE"), "CD_PIZZA"))[0]
    rows = lines.select(LINE, "CD_ORDER", "CD_PIZZA", "NR_QUANTITY", "TT_INGESTION").join(products, "CD_PIZZA", "left").drop("CD_PIZZA")
    rows = dealt_by(rows, "CD_ORDER", size).join(header, "CD_ORDER", "left").withColumn("_known", F.col("_order").isNotNull() & F.col("V_KEY").isNotNull())
    last = F.lead("TT_INGESTION").over(Window.partitionBy(LINE).orderBy("TT_INGESTION")).isNull()
    return dealt_by(rows, LINE, size).withColumn("_last", last).where("_last and _known").select(
        "CD_ORDER",
        LINE,
        F.col("V_KEY").alias("CD_PIZZA"),
        "DK_CREATE_ORDER",
        "TT_INGESTION",
        "NR_QUANTITY",
        "FT_PRICE",
        line_value("NR_QUANTITY", "FT_PRICE").alias("TT_VALUE"),
    )


def orphan_lines(lines: DataFrame, fact: DataFrame, orders: DataFrame, pizzas: DataFrame) -> DataFrame:
    """Silver lines the fact never took, with the reason, from each line's latest row.

    Known product codes travel as numbers, which are much shorter in the shuffle by line.
    """
    products, _ = broadcast_if_short(
        pizzas.select("CD_PIZZA").distinct().select("CD_PIZZA", F.monotonically_increasing_id().alias("PRODUCT"))
    )
    rows = lines.select(LINE, "CD_ORDER", "CD_PIZZA", "TT_INGESTION").join(products, "CD_PIZZA", "left")
    rows = rows.withColumn("UNKNOWN", F.when(F.col("PRODUCT").isNull(), F.col("CD_PIZZA"))).drop("CD_PIZZA")
    size = lines.count()
    untaken = dealt_by(rows, LINE, size).join(dealt_by(fact.select(LINE), LINE, size), LINE, "left_anti")
    missing = latest_per_key(untaken, [LINE], "TT_INGESTION")
    known_orders = orders.select("CD_ORDER").distinct().withColumn("_has_order", F.lit(True))
    flagged = missing.join(known_orders, "CD_ORDER", "left").join(products, "PRODUCT", "left")
    reason = (
        F.when(F.col("_has_order").isNull(), "no_order")
        .when(F.col("PRODUCT").isNull(), "no_product")
        .otherwise("missed_lookback")
    )
    return flagged.select(LINE, "CD_ORDER", F.coalesce("CD_PIZZA", "UNKNOWN").alias("CD_PIZZA"), reason.alias("reason"))


def _version_ingredients(versions: DataFrame, pairs: DataFrame) -> tuple[DataFrame, bool]:
    """The bridge rows of each product version as one list, ``USED``, and whether they are few enough to be broadcast."""
    listed = F.collect_list(F.struct(*(c for c in pairs.columns if c != "CD_DURABLE_PIZZA"))).alias("USED")
    durable = versions.select("CD_PIZZA", "CD_DURABLE_PIZZA")
    return broadcast_if_short(durable.join(pairs.groupBy("CD_DURABLE_PIZZA").agg(listed), "CD_DURABLE_PIZZA").select("CD_PIZZA", "USED"))


def ingredient_use(fact: DataFrame, versions: DataFrame, bridge: DataFrame, ingredient_dim: DataFrame,
                   by_quantity: bool = False) -> DataFrame:
    """Per day and ingredient: order lines (or pizzas) that used it.

    The ingredients of each product version go to the lines, which are then counted per day
    and ingredient before any shuffle.  A very long product list meets the lines already
    counted per day and version.
    """
    dated = fact.where(F.col("DK_CREATE_ORDER").isNotNull())
    recipes, short = _version_ingredients(versions, bridge.select("CD_DURABLE_PIZZA", "CD_INGREDIENT").distinct())
    if short:
        counted = dated.select("DK_CREATE_ORDER", "CD_PIZZA", (F.col("NR_QUANTITY") if by_quantity else F.lit(1)).cast("long").alias("N"))
    else:
        measure = F.sum("NR_QUANTITY") if by_quantity else F.count(F.lit(1))
        counted = dated.groupBy("DK_CREATE_ORDER", "CD_PIZZA").agg(measure.alias("N"))
    use = (
        counted.join(recipes, "CD_PIZZA")
        .select("DK_CREATE_ORDER", "N", F.inline("USED"))
        .groupBy("DK_CREATE_ORDER", "CD_INGREDIENT")
        .agg(F.sum("N").alias("NR_QUANTITY"))
    )
    return use.join(ingredient_dim.select("CD_INGREDIENT", "NM_INGREDIENT"), "CD_INGREDIENT").select(
        F.col("DK_CREATE_ORDER").alias("DK_INVENTORY_SNAPSHOT"),
        "CD_INGREDIENT",
        "NM_INGREDIENT",
        F.col("NR_QUANTITY").cast("long").alias("NR_QUANTITY"),
    )


def daily_run_use(fact: DataFrame, versions: DataFrame, pairs: DataFrame, loads: DataFrame) -> DataFrame:
    """The snapshot rows that one run after each load stores, all runs in one pass.

    The run after a load counts the day before the load's UTC date, over the fact rows
    (``LOAD_AT``) and bridge pairs (``LINKED_AT``) that were there by then, and stores
    the ingredients that the day does not have yet.  Later runs of the same day,
    after another load on one date, therefore only add ingredients.  Returns
    ``DK_INVENTORY_SNAPSHOT``, ``CD_INGREDIENT``, ``NR_QUANTITY`` and ``LOAD_AT`` of the run.
    """
    runs = loads.select(F.col(LOAD).alias("RUN_AT"), date_key(F.date_sub(utc_date(LOAD), 1)).alias("DAY"))  # one row per batch
    recipes, short = _version_ingredients(versions, pairs.select("CD_DURABLE_PIZZA", "CD_INGREDIENT", "LINKED_AT"))
    there = fact.join(F.broadcast(runs), (F.col("DK_CREATE_ORDER") == F.col("DAY")) & (F.col(LOAD) <= F.col("RUN_AT")))
    if short:
        counted = there.select("DAY", "RUN_AT", "CD_PIZZA", F.lit(1).alias("N"))
    else:
        counted = there.groupBy("DAY", "RUN_AT", "CD_PIZZA").agg(F.count(F.lit(1)).alias("N"))
    used = counted.join(recipes, "CD_PIZZA").select("DAY", "RUN_AT", "N", F.inline("USED")).where(F.col("LINKED_AT") <= F.col("RUN_AT"))
    per_run = used.groupBy("DAY", "CD_INGREDIENT", "RUN_AT").agg(F.sum("N").alias("N"))
    first = per_run.groupBy("DAY", "CD_INGREDIENT").agg(F.min(F.struct("RUN_AT", "N")).alias("r"))
    return first.select(F.col("DAY").alias("DK_INVENTORY_SNAPSHOT"), "CD_INGREDIENT", F.col("r.N").cast("long").alias("NR_QUANTITY"), F.col("r.RUN_AT").alias(LOAD))


def ingredient_lines(fact: DataFrame, versions: DataFrame, bridge: DataFrame) -> DataFrame:
    """Every fact line expanded to the ingredients of its durable product."""
    durable = versions.select("CD_PIZZA", "CD_DURABLE_PIZZA")
    pairs = bridge.select("CD_DURABLE_PIZZA", "NM_INGREDIENT").distinct()
    return fact.join(durable, "CD_PIZZA").join(pairs, "CD_DURABLE_PIZZA").select(
        LINE, "DK_CREATE_ORDER", "NM_INGREDIENT", "NR_QUANTITY"
    )
