"""Jobs against their DuckDB reference SQL on the smallest landed tables and the odd copy."""

import datetime as dt
import decimal
import os

import duckdb
import pytest

from ovenhouse import jobs
from ovenhouse.plans import audits, layers, quality, reports

CASES = {
    "bronze_orders": (jobs.bronze_orders, layers.BRONZE_ORDERS_SQL),
    "bronze_order_details": (jobs.bronze_order_details, layers.BRONZE_ORDER_DETAILS_SQL),
    "bronze_pizzas": (jobs.bronze_pizzas, layers.BRONZE_PIZZAS_SQL),
    "bronze_pizza_types": (jobs.bronze_pizza_types, layers.BRONZE_PIZZA_TYPES_SQL),
    "silver_orders": (jobs.silver_orders, layers.SILVER_ORDERS_SQL),
    "silver_order_details": (jobs.silver_order_details, layers.SILVER_ORDER_DETAILS_SQL),
    "silver_pizzas": (jobs.silver_pizzas, layers.SILVER_PIZZAS_SQL),
    "quarantine_pizza_orders": (jobs.quarantine_pizza_orders, layers.QUARANTINE_PIZZA_ORDERS_SQL),
    "batch_duplicate_keys": (jobs.batch_duplicate_keys, audits.BATCH_DUPLICATE_KEYS_SQL),
    "orders_without_lines": (jobs.orders_without_lines, audits.ORDERS_WITHOUT_LINES_SQL),
    "order_lines_current": (jobs.order_lines_current, audits.ORDER_LINES_CURRENT_SQL),
    "category_change_log": (jobs.category_change_log, audits.CATEGORY_CHANGE_LOG_SQL),
    "check_price_range": (jobs.check_price_range, quality.CHECK_PRICE_RANGE_SQL),
    "check_quantity_range": (jobs.check_quantity_range, quality.CHECK_QUANTITY_RANGE_SQL),
    "landing_delay_report": (jobs.landing_delay_report, reports.LANDING_DELAY_REPORT_SQL),
}


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def landing(request, data_root):
    folder = os.path.join(data_root, request.param)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ["pizza_orders", "order_details", "pizzas", "pizza_types"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return folder, con


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, landing, name):
    folder, con = landing
    job, sql = CASES[name]
    assert _rows(job(spark, folder).collect()) == _rows(con.execute(sql).fetchall())
