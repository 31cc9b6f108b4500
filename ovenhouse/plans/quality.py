"""Data-quality checks and the gate that fails a load after reporting every count.

NULL values never count as violations of a range; they are reported on their
own.  The gate runs all checks before it raises, so one failure does not hide
the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ovenhouse.schemas import MONEY, OPEN_END


class QualityGateError(RuntimeError):
    """Raised after the report is produced when any check found violations."""

    def __init__(self, message: str, report: list):
        super().__init__(message)
        self.report = report


#: The silver source, column and type of bounds of each range check.
RANGE_CHECKS = {"price_range": ("pizzas", "FT_PRICE", MONEY), "quantity_range": ("order_details", "NR_QUANTITY", T.IntegerType())}


def range_counts(name: str, lo, hi) -> dict[str, Column]:
    """The aggregates of a range check: values outside (lo, hi], and NULL values."""
    _, column, bound_type = RANGE_CHECKS[name]
    c = F.col(column)
    inside = (c > F.lit(lo).cast(bound_type)) & (c <= F.lit(hi).cast(bound_type))
    return {"violations": F.count_if(c.isNotNull() & ~inside), "null_values": F.count_if(c.isNull())}


def _range_check(df: DataFrame, name: str, lo, hi) -> DataFrame:
    bound_type = RANGE_CHECKS[name][2]
    return df.agg(*(c.alias(a) for a, c in range_counts(name, lo, hi).items())).select(
        F.lit(name).alias("check_name"), F.lit(lo).cast(bound_type).alias("lo"), F.lit(hi).cast(bound_type).alias("hi"), "violations", "null_values"
    )


def check_price_range(silver_pizzas: DataFrame, lo=0, hi=100) -> DataFrame:
    """Silver product rows priced outside (lo, hi]; NULL prices counted apart."""
    return _range_check(silver_pizzas, "price_range", lo, hi)


def check_quantity_range(silver_lines: DataFrame, lo=0, hi=10) -> DataFrame:
    """Silver order-line rows with a quantity outside (lo, hi]; NULL quantities counted apart."""
    return _range_check(silver_lines, "quantity_range", lo, hi)


def check_single_current(dim: DataFrame) -> DataFrame:
    """Surplus active versions per durable key, and durable keys without any active version."""
    per_key = dim.groupBy("CD_DURABLE_PIZZA").agg(F.sum((F.col("CURRENT_INDICATOR") == 1).cast("long")).alias("a"))
    return per_key.agg(
        F.coalesce(F.sum(F.when(F.col("a") > 1, F.col("a") - 1)), F.lit(0)).cast("long").alias("violations"),
        F.count_if(F.col("a") == 0).alias("no_current"),
    ).select(F.lit("single_current").alias("check_name"), "violations", "no_current")


def check_version_intervals(dim: DataFrame) -> DataFrame:
    """Durable keys whose versions do not tile time into one open current version."""
    w = Window.partitionBy("CD_DURABLE_PIZZA").orderBy("DT_EFFECTIVE_DATE")
    end = F.to_timestamp(F.lit(OPEN_END + "Z"), "yyyy-MM-dd HH:mm:ssX")
    nxt = F.lead("DT_EFFECTIVE_DATE").over(w)
    rows = dim.select(
        "CD_DURABLE_PIZZA",
        F.when(
            nxt.isNull(),
            (F.col("EXPIRATION_DATE") == end) & (F.col("CURRENT_INDICATOR") == 1),
        ).otherwise(
            (F.col("EXPIRATION_DATE") == nxt) & (F.col("CURRENT_INDICATOR") == 0) & (nxt != F.col("DT_EFFECTIVE_DATE"))
        ).alias("ok"),
    )
    per_key = rows.groupBy("CD_DURABLE_PIZZA").agg(F.count(F.lit(1)).alias("n"), F.bool_and(F.coalesce("ok", F.lit(False))).alias("ok"))
    return per_key.agg(
        F.count(F.lit(1)).alias("products"),
        F.sum("n").cast("long").alias("versions"),
        F.count_if(~F.col("ok")).alias("bad_products"),
    )


def check_fact_reconciliation(silver_lines: DataFrame, fact: DataFrame, orphans: DataFrame) -> DataFrame:
    """Every silver line id is either in the fact exactly once or an orphan."""
    silver = silver_lines.agg(F.countDistinct("CD_ORDER_DETAILS").alias("silver_lines"))
    f = fact.agg(
        F.count(F.lit(1)).alias("fact_lines"),
        F.sum("NR_QUANTITY").cast("long").alias("fact_quantity"),
        F.sum("TT_VALUE").cast("decimal(38,2)").alias("fact_value"),
    )
    keys = fact.select("CD_ORDER_DETAILS").distinct().agg(F.count(F.lit(1)).alias("fact_keys"))  # only ids are shuffled
    o = orphans.agg(F.count(F.lit(1)).alias("orphan_lines"))
    row = silver.crossJoin(f).crossJoin(keys).crossJoin(o)
    return row.select(
        "silver_lines",
        "fact_lines",
        "orphan_lines",
        (F.col("fact_lines") - F.col("fact_keys")).alias("duplicate_fact_keys"),
        (F.col("silver_lines") - F.col("fact_lines") - F.col("orphan_lines")).alias("unaccounted"),
        "fact_quantity",
        "fact_value",
    )


def check_bridge_coverage(versions: DataFrame, bridge: DataFrame, silver_pizzas: DataFrame, silver_recipes: DataFrame) -> DataFrame:
    """Current products without any bridge pair, with why."""
    current = versions.where(F.col("CURRENT_INDICATOR") == 1).select("CD_SOURCE_PIZZA_CODE", "CD_DURABLE_PIZZA")
    uncovered = current.join(bridge.select("CD_DURABLE_PIZZA").distinct(), "CD_DURABLE_PIZZA", "left_anti")
    latest_type = silver_pizzas.groupBy(F.col("CD_PIZZA").alias("CD_SOURCE_PIZZA_CODE")).agg(
        F.max(F.struct("TT_INGESTION", "CD_PIZZA_TYPE"))["CD_PIZZA_TYPE"].alias("CD_PIZZA_TYPE")
    )
    known = silver_recipes.select("CD_PIZZA_TYPE").distinct().withColumn("_known", F.lit(True))
    return uncovered.join(latest_type, "CD_SOURCE_PIZZA_CODE").join(known, "CD_PIZZA_TYPE", "left").select(
        "CD_SOURCE_PIZZA_CODE", "CD_PIZZA_TYPE",
        F.when(F.col("_known").isNull(), "no_recipe").otherwise("no_ingredients").alias("reason"),
    )


def gate_report(price: DataFrame, quantity: DataFrame, single: DataFrame) -> DataFrame:
    """One row per check: violations, NULL count (NULL for the dimension check), passed."""
    rows = (
        price.select("check_name", "violations", "null_values")
        .unionByName(quantity.select("check_name", "violations", "null_values"))
        .unionByName(single.select("check_name", "violations", F.lit(None).cast("long").alias("null_values")))
    )
    return rows.withColumn("passed", F.col("violations") == 0)


def enforce_gate(report_rows: list, bounds: dict[str, tuple]) -> None:
    """Raise :class:`QualityGateError` naming every failed check, its count and bounds."""
    failed = [r for r in report_rows if not r["passed"]]
    if not failed:
        return
    parts = []
    for r in failed:
        lo_hi = bounds.get(r["check_name"])
        where = f" outside ({lo_hi[0]}, {lo_hi[1]}]" if lo_hi else ""
        parts.append(f"{r['check_name']}: {r['violations']} violations{where}")
    raise QualityGateError("quality gate failed: " + "; ".join(parts), report_rows)


# Reference SQL (DuckDB, landed tables as views) for the two range checks.
CHECK_PRICE_RANGE_SQL = """
WITH s AS (SELECT CAST(round(CAST(price AS DECIMAL(20, 6)), 2) AS DECIMAL(12, 2)) AS p FROM pizzas)
SELECT 'price_range' AS check_name, CAST(0 AS DECIMAL(12, 2)) AS lo, CAST(100 AS DECIMAL(12, 2)) AS hi,
       count(*) FILTER (WHERE p IS NOT NULL AND NOT (p > 0 AND p <= 100)) AS violations,
       count(*) FILTER (WHERE p IS NULL) AS null_values
FROM s
"""

CHECK_QUANTITY_RANGE_SQL = """
WITH s AS (SELECT CASE WHEN regexp_full_match(trim(quantity, ' '), '-?[0-9]+')
                       THEN TRY_CAST(trim(quantity, ' ') AS INTEGER) END AS q FROM order_details)
SELECT 'quantity_range' AS check_name, 0 AS lo, 10 AS hi,
       count(*) FILTER (WHERE q IS NOT NULL AND NOT (q > 0 AND q <= 10)) AS violations,
       count(*) FILTER (WHERE q IS NULL) AS null_values
FROM s
"""
