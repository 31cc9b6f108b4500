"""Consecutive surrogate keys computed without funnelling rows through one task.

A global ``row_number()`` over an unpartitioned window sorts every row in a
single task.  Instead the rows are range-partitioned on a total order, each
partition numbers its own rows, and a tiny table of per-partition counts turns
those local numbers into global ones.  The keys depend only on the order, not
on the partition count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ovenhouse.operators.checkpoints import reliable_checkpoint

_PARTITION_SHIFT = 1 << 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def assign_consecutive_keys(
    df: DataFrame,
    order: Sequence[Column | str],
    key_col: str,
    offset: int | Column = 0,
    num_partitions: int | None = None,
) -> DataFrame:
    """Number the rows ``offset + 1 .. offset + n`` in ``order``.

    ``order`` must be a total order over the rows (ties would make keys depend
    on the run).  ``offset`` may be a literal or a column, for example the
    largest key already stored, joined onto every row.  Without ``num_partitions``
    adaptive execution sizes the partitions by the rows there are.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ranged = (
        df.repartitionByRange(*([num_partitions] if num_partitions else []), *order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id() - F.col("_part").cast("long") * _PARTITION_SHIFT)
    )
    # Freeze partition ids and positions: a recomputation after a lost executor
    # must not renumber rows.
    ranged = reliable_checkpoint(ranged)
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    base = offset if isinstance(offset, Column) else F.lit(offset)
    return (
        ranged.join(F.broadcast(starts), "_part")
        .withColumn(key_col, (base + F.col("_start") + F.col("_pos") + 1).cast("long"))
        .drop("_part", "_pos", "_start")
    )
