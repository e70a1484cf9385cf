"""Clustering against a plain version that compares every vector with every centroid."""

import random

import pytest
from pyspark.sql import functions as F

from linetally.llm.centroids import cluster


def plain(vectors, starts, rounds):
    """(cluster, distance) of each vector, and the centroids, by whole-number arithmetic."""
    centers = list(starts)

    def assign():
        apart = [[sum((a - b) ** 2 for a, b in zip(v, c)) for c in centers] for v in vectors]
        return [(min(range(len(centers)), key=row.__getitem__), min(row)) for row in apart]

    for _ in range(rounds):
        found = assign()
        for number in range(len(centers)):
            mine = [v for v, (n, _) in zip(vectors, found) if n == number]
            if mine:
                centers[number] = tuple(sum(x) // len(mine) for x in zip(*mine))
    return assign(), centers


@pytest.mark.parametrize("spread", [1, 40])
def test_clusters_equal_the_plain_version(spark, spread):
    draw = random.Random(spread)
    # A narrow spread brings ties and repeated vectors; a common vector makes up a third of the rows.
    vectors = [tuple(draw.randint(-spread, spread) for _ in range(6)) for _ in range(300)] + [(spread,) * 6] * 150
    table = spark.createDataFrame([(i, [x / 256 for x in v], i) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>, v long")
    found = cluster(table.repartition(5), count=12, rounds=4, start_order=F.col("vec_id"), width=6, leading=2)
    expected, centers = plain(vectors, vectors[:12], 4)
    assert [(r.cluster, r.distance) for r in found.members.orderBy("vec_id").collect()] == expected
    known = found.centroids.orderBy("cluster").collect()
    assert [tuple(r.center) for r in known] == centers
    for r in known:
        mine = [d for c, d in expected if c == r.cluster]
        assert (r.members, r.inertia) == (len(mine), sum(mine))


def test_odd_vectors_take_no_part(spark):
    rows = [(1, [0.5, 0.25]), (2, None), (3, [0.5]), (4, [None, 0.5]), (5, [float("nan"), 0.5]), (6, [float("inf"), 0.5]),
            (7, [0.5, 0.25]), (7, [0.5, 0.25]), (None, [0.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = cluster(table, count=9, rounds=2, start_order=F.col("vec_id"), width=2)
    assert sorted(((r.vec_id or 0), r.cluster, r.distance) for r in found.members.collect()) == [(0, 3, 0), (1, 0, 0), (7, 0, 0), (7, 0, 0)]
    assert found.centroids.count() == 4


def test_empty_table_and_components_beyond_the_bound(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert cluster(empty, 3, 2, F.col("vec_id"), width=2).members.count() == 0
    large = spark.createDataFrame([(1, [1e30, 0.0])], "vec_id long, embedding array<float>")
    with pytest.raises(Exception, match="too large"):
        cluster(large, 3, 2, F.col("vec_id"), width=2)
