import hashlib
import math
import random

import numpy as np
import pytest

from ovenhouse.llm.centroids import cluster_vectors, nearest_centroids

SCHEMA = "vec_id long, embedding array<float>, id string, cluster int"


def clusters(rows, count, rounds, dimensions):
    """The clustering in plain Python: (id, cluster, distance, centroid) per kept row."""
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v in rows if v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)]
    centroids = [v for _, v in sorted(kept, key=lambda r: hashlib.sha256(f"2:{r[0]}".encode()).hexdigest())[:count]]
    for step in range(rounds + 1):
        placed = [min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), k) for k, c in enumerate(centroids)) for _, v in kept]
        if step < rounds:
            for k in range(len(centroids)):
                own = [v for (_, v), (_, c) in zip(kept, placed, strict=True) if c == k]
                if own:
                    centroids[k] = [sum(column) // len(own) for column in zip(*own, strict=True)]
    return [(i, c, d, centroids[c]) for (i, _), (d, c) in zip(kept, placed, strict=True)]


def test_clusters_equal_plain_python_and_skip_unfit_vectors(spark):
    r = random.Random(2)
    rows = [(i, [float(np.float32(r.gauss(i % 3, 0.3))) for _ in range(4)]) for i in range(90)]
    rows += [(90, rows[0][1]), (91, None), (92, []), (93, [1.0, None, 0.0, 0.0]), (94, [float("nan")] * 4), (95, [float("-inf"), 0.0, 0.0, 0.0]), (96, [0.5] * 5)]
    vectors = spark.createDataFrame([(i, v, "x", 7) for i, v in rows], SCHEMA).repartition(3)
    expected = clusters(rows, 7, 3, 4)
    inertia = {k: sum(d for _, c, d, _ in expected if c == k) for k in range(7)}
    found = cluster_vectors(vectors, clusters=7, rounds=3, dimensions=4).collect()
    assert sorted(map(tuple, found)) == sorted((i, c, d, inertia[c], sum(inertia.values()), centroid) for i, c, d, centroid in expected)


def test_search_takes_the_smaller_number_on_ties():
    r = np.random.default_rng(1)
    vectors, centroids = r.integers(-3, 4, (3000, 3)), r.integers(-3, 4, (40, 3))
    distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    cluster, distance = nearest_centroids(vectors, centroids)
    assert (cluster == distances.argmin(axis=1)).all() and (distance == distances.min(axis=1)).all()


def test_few_or_no_vectors_and_repeated_ids(spark):
    few = spark.createDataFrame([(1, [0.5, 0.5], "x", 1), (1, [0.25, 0.5], "x", 1), (None, [9.0, 9.0], "x", 1)], SCHEMA)
    found = cluster_vectors(few, dimensions=2).collect()
    assert sorted((r.cluster, r.distance) for r in found) == [(0, 0), (1, 0), (2, 0)]
    assert cluster_vectors(few.limit(0), dimensions=2).count() == 0


def test_components_beyond_exact_distances_are_refused(spark):
    with pytest.raises(Exception, match="would not fit 64 bits"):
        cluster_vectors(spark.createDataFrame([(1, [1e30, 0.0], "x", 1)], SCHEMA), dimensions=2).count()
