"""Integer centroid clustering with an exact nearest-centroid search by the threshold algorithm.

For every dimension the centroids are kept in the order of their values.  The
search walks each of these lists outward from the vector's own value, nearest
first, and takes the exact distance of every centroid that it meets.  A centroid
not yet met is at least as far in each dimension as that list's last step, so the
search stops once the sum of those steps strictly exceeds the best distance.
All vectors of a batch walk together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ovenhouse.operators.checkpoints import reliable_checkpoint

#: Components up to this size keep every squared distance of up to 128 dimensions inside 64 bits.
LARGEST_COMPONENT = 1 << 27
_BATCH_ROWS = 4096
_BEYOND = np.int64(1 << 28)  # the gap to a list's end: above that of any two components' difference


def nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each integer vector and its squared distance; ties take the smaller number."""
    count, dimensions = centroids.shape
    order = np.argsort(centroids, axis=0, kind="stable")
    values = np.take_along_axis(centroids, order, axis=0)
    # A guard value at either end stands for an exhausted list.
    guard = np.full((1, dimensions), 2 * _BEYOND)
    lists = np.concatenate([-guard, values, guard])
    best = np.full(len(vectors), np.iinfo(np.int64).max)
    cluster = np.zeros(len(vectors), dtype=np.int64)
    met = np.zeros((len(vectors), count), dtype=bool)
    right = np.empty(vectors.shape, dtype=np.int64)
    for d in range(dimensions):
        right[:, d] = np.searchsorted(values[:, d], vectors[:, d]) + 1
    left = right - 1
    walking, across = np.arange(len(vectors)), np.arange(dimensions)
    for _ in range(count):
        if not len(walking):
            break
        x, low, high = vectors[walking], left[walking], right[walking]
        below, above = x - lists[low, across], lists[high, across] - x
        up = above < below
        step = np.where(up, above, below)
        now = met[walking]
        now[np.arange(len(walking))[:, None], order[np.where(up, high, low) - 1, across]] = True
        fresh = now & ~met[walking]
        met[walking] = now
        left[walking], right[walking] = low - ~up, high + up
        for c in np.flatnonzero(fresh.any(axis=0)):
            rows = walking[fresh[:, c]]
            distance = ((vectors[rows] - centroids[c]) ** 2).sum(axis=1)
            closer = (distance < best[rows]) | ((distance == best[rows]) & (c < cluster[rows]))
            best[rows[closer]], cluster[rows[closer]] = distance[closer], c
        walking = walking[((step**2).sum(axis=1) <= best[walking]) & ~now.all(axis=1)]
    return cluster, best


def _integers(column: pa.Array, dimensions: int, scale: int) -> np.ndarray:
    scaled = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    if len(scaled) and np.abs(scaled).max() > LARGEST_COMPONENT:
        raise ValueError(f"a component times {scale} exceeds {LARGEST_COMPONENT}: squared distances would not fit 64 bits")
    return scaled.astype(np.int64).reshape(-1, dimensions)


def cluster_vectors(
    vectors: DataFrame, clusters: int = 40, rounds: int = 5, dimensions: int = 64, scale: int = 256, seed: str = "2",
    id_col: str = "vec_id", vector_col: str = "embedding",
) -> DataFrame:
    """The cluster of each vector after ``rounds`` rounds of moving centroids to their vectors' mean.

    Vectors with another number of components than ``dimensions``, or with one that is
    null or not finite, are left out.  A component x counts as floor(``scale`` * x);
    means are exact and rounded down, so the result is the same however rows are
    spread over tasks.  The first centroids are the vectors whose ``seed:id`` has the
    smallest SHA-256 (null ids last; rows that repeat an id in the order of their
    components).  With fewer vectors than clusters each starts its own; a centroid without vectors stays.

    Returns one row per vector: its id, ``cluster``, ``distance`` (squared),
    ``cluster_inertia`` and ``inertia`` (distances summed over its cluster and over
    all) and ``centroid`` (array of integers).  An empty table gives no rows.  The
    driver holds the centroids alone; ``vectors`` is read once a round.
    """
    whole = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).where((F.size("vector") == dimensions) & whole)
    first = kept.orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256).asc_nulls_last(), "vector").limit(clusters)
    starts = pa.array([row.vector for row in first.select("vector").collect()], pa.list_(pa.float64()))
    centroids = _integers(starts, dimensions, scale)

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
        for batch in batches:
            for at in range(0, batch.num_rows, _BATCH_ROWS):
                part = batch.slice(at, _BATCH_ROWS)
                numbers = _integers(part.column(1), dimensions, scale)
                yield part.column(0), numbers, *nearest_centroids(numbers, centroids)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, size = np.zeros_like(centroids), np.zeros(len(centroids), dtype=np.int64)
        for _, numbers, cluster, _ in assigned(batches):
            np.add.at(total, cluster, numbers)
            size += np.bincount(cluster, minlength=len(size))
        some = np.flatnonzero(size)
        yield pa.RecordBatch.from_arrays(
            [pa.array(some, pa.int32()), pa.array(size[some]), pa.array(total[some].tolist(), pa.list_(pa.int64()))], names=["cluster", "size", "total"]
        )

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, cluster, distance in assigned(batches):
            yield pa.RecordBatch.from_arrays([ids, pa.array(cluster, pa.int32()), pa.array(distance)], names=["id", "cluster", "distance"])

    for _ in range(rounds if len(centroids) else 0):
        parts = kept.mapInArrow(sums, "cluster int, size long, total array<long>")
        exact = [F.sum(F.col("total")[d].cast("decimal(20,0)")).alias(f"total_{d}") for d in range(dimensions)]
        for row in parts.groupBy("cluster").agg(F.sum("size").alias("size"), *exact).collect():
            centroids[row.cluster] = [int(row[f"total_{d}"]) // row.size for d in range(dimensions)]

    schema = T.StructType([
        T.StructField("id", vectors.schema[id_col].dataType), T.StructField("cluster", T.IntegerType()), T.StructField("distance", T.LongType()),
    ])
    found = reliable_checkpoint(kept.mapInArrow(placed, schema))
    inertia = {r.cluster: int(r.inertia) for r in found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(20,0)")).alias("inertia")).collect()}
    facts = [(c, inertia.get(c, 0), sum(inertia.values()), centroids[c].tolist()) for c in range(len(centroids))]
    per_cluster = found.sparkSession.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return found.join(F.broadcast(per_cluster), "cluster").select(
        F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid"
    )
