"""Builds small landed tables for tests (all rows are invented)."""

from __future__ import annotations

import datetime as dt
import os

from ovenhouse.schemas import LANDED

UTC = dt.timezone.utc


def stamp(day: int, month: int = 1, year: int = 2015) -> dt.datetime:
    """A landing batch stamp: 02:00 UTC on the given day."""
    return dt.datetime(year, month, day, 2, 0, tzinfo=UTC)


def write_landing(spark, folder: str, rows: dict[str, list[tuple]]) -> str:
    os.makedirs(folder, exist_ok=True)
    for table, schema in LANDED.items():
        spark.createDataFrame(rows.get(table, []), schema).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{table}.parquet")
        )
    return folder


def small_history() -> dict[str, list[tuple]]:
    """Three landing batches of a two-recipe menu (made-up test data).

    Recipe ``r1`` changes category A -> B -> A; product ``r2_m`` lands before its
    recipe; order 3's header lands a batch after its lines; line 5 is re-sent
    with a corrected quantity; one line has an unknown product code and one
    a quantity above the valid range.
    """
    t1, t2, t3 = stamp(2), stamp(3), stamp(4)
    return {
        "pizza_types": [
            ("r1", "Funghi", "a", "Tomato, Mushroom", t1),
            ("r1", "Funghi", "a", "Tomato, Mushroom", t1),
            ("r1", "Funghi", "B ", "Tomato,Mushroom,,", t2),
            ("r1", " funghi", "A", "tomato, mushroom, basil", t3),
            ("r2", "Marg", "Classic", "Tomato, Mozzarella", t2),
        ],
        "pizzas": [
            ("r1_m", "r1", " m", 12.5, t1),
            ("r1_l", "r1", "L", 16.0, t1),
            ("r2_m", "r2", "M", 10.25, t1),
            ("r1_m", "r1", "M", 13.0, t3),
        ],
        "pizza_orders": [
            (1, dt.date(2015, 1, 1), "11:30:00", t1),
            (2, dt.date(2015, 1, 2), "7 PM", t2),
            (3, dt.date(2015, 1, 2), "20:00:00", t3),
        ],
        "order_details": [
            (1, 1, "r1_m", "2", t1),
            (2, 1, "r2_m", " 1 ", t1),
            (3, 2, "r1_l", "x", t2),
            (4, 3, "r1_m", "3", t2),
            (5, 2, "R1_M ", "1", t2),
            (6, 2, "r1_l", "1", t2),
            (6, 2, "r1_l", "2", t3),
            (7, 1, "r2_m", "11", t1),
        ],
    }
