"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ovenhouse.operators.checkpoints import reliable_checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node, as (``node``, ``component``).

    ``edges`` has the columns ``a`` and ``b``.  Alternates the large-star and
    small-star steps of Kiveris et al. (2014): every step links neighbours to the
    smallest node known near them, until all nodes of a component hang on its
    smallest one.  Each step groups minima before its shuffle, so a node with very
    many edges is no hot group, and writes its edges to the checkpoint folder.
    """
    ends = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    ends = reliable_checkpoint(ends)
    before = None
    while True:
        both = ends.union(ends.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(
            F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("e")
        )
        ends = reliable_checkpoint(small.select("e.*").where("a != b").distinct())
        after = ends.agg(F.count("*"), F.sum(F.col("b").cast("decimal(20,0)")), F.sum(F.xxhash64("a", "b") % 1_000_003)).first()
        if after == before:
            break
        before = after
    return ends.select(F.col("a").alias("node"), F.col("b").alias("component")).union(ends.select("b", "b").distinct())


def component_of(rows: DataFrame, found: DataFrame, node_col: str) -> DataFrame:
    """``rows`` with the ``component`` of the node in ``node_col``; a node without edges is its own."""
    components = found.select(F.col("node").alias(node_col), "component")
    return rows.join(components, node_col, "left").withColumn("component", F.coalesce("component", node_col))
