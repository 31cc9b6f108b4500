"""Relational building blocks: latest row per key, change detection, merges.

Per-key reductions use grouped aggregation with map-side combine where the
semantics allow, so a key holding a large share of the rows does not land
whole in one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A task sorts so many rows of some 100 bytes in a small part of its memory ...
SORTED_ROWS = 1_000_000
#: ... and at most so many, once there are more tasks than a shuffle writes to without sorting.
MOST_SORTED_ROWS = 5_000_000
UNSORTED_TASKS = 200


def dealt_by(df: DataFrame, key: str, rows: int) -> DataFrame:
    """``df`` dealt out by ``key`` for a sort of about ``rows`` rows, over enough tasks to sort them in memory.

    The number of tasks follows the rows, not the session's setting, so that larger tables are
    not spilled to disk.  Few rows are left to Spark.  Sides of a join get equal tasks from equal ``rows``.
    """
    tasks = max(min(UNSORTED_TASKS, math.ceil(rows / SORTED_ROWS)), math.ceil(rows / MOST_SORTED_ROWS))
    return df.repartition(tasks, key) if tasks > 1 else df


def count_ids(df: DataFrame, key: str) -> int:
    """How many different ids, whole numbers, ``df`` has.

    Ids are collected as bits, 64 neighbours in a number.  As sources number their rows
    one after another, little is left to shuffle; scattered ids only take more room.
    """
    near = df.groupBy(F.shiftright(key, 6)).agg(F.expr(f"bit_or(shiftleft(1L, int({key} & 63)))").alias("ids"))
    return near.agg(F.sum(F.bit_count("ids"))).first()[0] or 0


def latest_per_key(df: DataFrame, keys: Sequence[str], ts: str) -> DataFrame:
    """One row per key: the row with the largest ``ts``.

    Rows sharing a key and stamp must be copies (as landed sources guarantee), so the
    pick is deterministic.  Implemented as ``max(struct(ts, ...))`` per key,
    which aggregates partially before the shuffle.
    """
    others = [c for c in df.columns if c not in keys and c != ts]
    packed = F.max(F.struct(F.col(ts).alias(ts), *[F.col(c) for c in others])).alias("_latest")
    return df.groupBy(*keys).agg(packed).select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in [ts, *others]]).select(*df.columns)


def earliest_per_key(df: DataFrame, keys: Sequence[str], ts: str) -> DataFrame:
    """One row per key: the row with the smallest ``ts`` (copies assumed on ties)."""
    others = [c for c in df.columns if c not in keys and c != ts]
    packed = F.min(F.struct(F.col(ts).alias(ts), *[F.col(c) for c in others])).alias("_first")
    return df.groupBy(*keys).agg(packed).select(*keys, *[F.col(f"_first.{c}").alias(c) for c in [ts, *others]]).select(*df.columns)


def rank_filter(df: DataFrame, keys: Sequence[str], order: Sequence[Column], keep: str) -> DataFrame:
    """Keep rank 1 (``keep='first'``) or ranks above 1 (``keep='rest'``) per key, ties included."""
    r = F.rank().over(Window.partitionBy(*keys).orderBy(*order))
    ranked = df.withColumn("_rank", r)
    cond = F.col("_rank") == 1 if keep == "first" else F.col("_rank") > 1
    return ranked.where(cond).drop("_rank")


def changes_only(df: DataFrame, keys: Sequence[str], ts: str, tracked: Sequence[str]) -> DataFrame:
    """Rows whose tracked columns differ, null-safely, from the previous row of the key.

    The first row of each key is always kept.  ``df`` must hold one row per
    (key, stamp).
    """
    w = Window.partitionBy(*keys).orderBy(ts)
    same = F.lit(True)
    for c in tracked:
        same = same & F.lag(F.col(c)).over(w).eqNullSafe(F.col(c))
    first = F.lag(F.col(ts)).over(w).isNull()
    return df.withColumn("_keep", first | ~same).where("_keep").drop("_keep")


def with_next(df: DataFrame, keys: Sequence[str], ts: str, next_col: str) -> DataFrame:
    """Add the next row's stamp within the key (NULL on the last row)."""
    return df.withColumn(next_col, F.lead(F.col(ts)).over(Window.partitionBy(*keys).orderBy(ts)))


def merge_insert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Source rows whose key is absent from the target (a NULL key never matches).

    The source is not deduplicated: two new rows with one key are both returned.
    """
    return source.join(target.select(*keys), list(keys), "left_anti")


def merge_update(target: DataFrame, source: DataFrame, keys: Sequence[str], set_cols: Sequence[str]) -> DataFrame:
    """The target with ``set_cols`` of matched rows replaced by the source's values.

    Unmatched source rows are ignored.  A NULL in the source is written as NULL
    (a match marker decides, not ``coalesce``).  Several source rows matching
    one target row raise an error when the result is evaluated, as a SQL
    ``MERGE`` does.
    """
    counts = source.groupBy(*keys).agg(F.count(F.lit(1)).alias("_matches"))
    src = source.join(counts, list(keys)).select(
        *keys, "_matches", *[F.col(c).alias(f"_new_{c}") for c in set_cols]
    )
    joined = target.join(src, list(keys), "left")
    error = F.raise_error(F.lit("merge: several source rows match one target row"))

    def updated(c: str) -> Column:
        return (
            F.when(F.col("_matches").isNull(), F.col(c))
            .when(F.col("_matches") > 1, error)
            .otherwise(F.col(f"_new_{c}"))
        )

    return joined.select(*[(updated(c) if c in set_cols else F.col(c)).alias(c) for c in target.columns])


def merge_upsert(target: DataFrame, source: DataFrame, keys: Sequence[str], set_cols: Sequence[str]) -> DataFrame:
    """``merge_update`` plus the insertion of unmatched source rows."""
    updated = merge_update(target, source, keys, set_cols)
    inserted = merge_insert(target, source, keys).select(*target.columns)
    return updated.unionByName(inserted)
