"""Exact clustering against a direct computation on vectors made up for the test."""

import hashlib
import random

from geoevents.llm import clusters
from geoevents.llm.clusters import cluster_vectors

SCHEMA = "vec_id long, embedding array<float>, cluster int"


def brute_force(rows, k, rounds, d):
    points = [(i, [int(64 * x // 1) for x in v]) for i, v in rows]
    key = lambda p: (p[0] is None, hashlib.sha256(f"1:{p[0]}".encode()).hexdigest(), p[1])
    at = [p[1] for p in sorted(points, key=key)[:k]]
    far = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
    nearest = lambda v: min(range(len(at)), key=lambda j: far(v, at[j]))
    for _ in range(rounds):
        groups = [[] for _ in at]
        for _, v in points:
            groups[nearest(v)].append(v)
        at = [[sum(v[j] for v in g) // len(g) for j in range(d)] if g else c for g, c in zip(groups, at)]
    return [(i, nearest(v), far(v, at[nearest(v)]), hashlib.sha256(",".join(map(str, at[nearest(v)])).encode()).hexdigest()) for i, v in points]


def test_clusters_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(clusters, "CHUNK", 50)
    rng = random.Random(2)
    corners = [[rng.uniform(-1, 1) for _ in range(6)] for _ in range(5)]
    rows = [(i, [x + rng.choice((0, 0.25, -0.125)) * (j % 3 == 0) for j, x in enumerate(rng.choice(corners))]) for i in range(400)]
    # Vectors are 32-bit numbers; one vector is very common, one id repeats, one row has no id.
    rows = spark.createDataFrame([(i, v, 0) for i, v in [*rows, *((1000 + i, rows[0][1]) for i in range(300)), (7, rows[3][1]), (None, rows[5][1])]], SCHEMA)
    stored = [(r.vec_id, r.embedding) for r in rows.collect()]
    odd = [(2000, None, 0), (2001, [], 0), (2002, [0.0] * 5, 0), (2003, [0.0] * 5 + [None], 0), (2004, [0.0] * 5 + [float("nan")], 0), (2005, [0.0] * 5 + [float("inf")], 0), (2006, [1e30] * 6, 0)]
    got = cluster_vectors(rows.union(spark.createDataFrame(odd, SCHEMA)), centroids=7, dimensions=6).collect()
    expected = brute_force(stored, 7, 3, 6)
    assert sorted(((r.vec_id, r.cluster, r.distance, r.centroid_sha256) for r in got), key=str) == sorted(expected, key=str)
    assert {r.inertia for r in got} == {sum(e[2] for e in expected)}
    assert all(r.cluster_inertia == sum(e[2] for e in expected if e[1] == r.cluster) for r in got)


def test_few_or_no_vectors(spark):
    two = spark.createDataFrame([(1, [0.5, 1.0], 0), (2, [-0.5, 0.0], 0)], SCHEMA)
    assert sorted((r.vec_id, r.distance) for r in cluster_vectors(two, dimensions=2).collect()) == [(1, 0), (2, 0)]
    assert cluster_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
