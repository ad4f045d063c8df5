"""Point-in-polygon join against a brute-force ring test, on hand-made shapes."""

import math
import random

from pyspark.sql import functions as F

from geoevents.functions.geometry import POLYGON_DDL
from geoevents.operators.spatial import build_polygon_index, cached_polygon_index, spatial_join


def ring(*pts):
    pts = list(pts)
    return [{"x": float(x), "y": float(y)} for x, y in pts + [pts[0]]]


def poly(*rings):
    xs = [p["x"] for r in rings for p in r]
    ys = [p["y"] for r in rings for p in r]
    return {"xmin": min(xs), "ymin": min(ys), "xmax": max(xs), "ymax": max(ys), "rings": list(rings)}


# Made-up layer: two squares sharing an edge, a square with a square hole,
# the square filling that hole, a two-part area, a concave L, a NULL shape.
LAYER = [
    ("A", poly(ring((0, 0), (2, 0), (2, 2), (0, 2)))),
    ("B", poly(ring((2, 0), (4, 0), (4, 2), (2, 2)))),
    ("H", poly(ring((10, 10), (16, 10), (16, 16), (10, 16)), ring((12, 12), (14, 12), (14, 14), (12, 14)))),
    ("F", poly(ring((12, 12), (14, 12), (14, 14), (12, 14)))),
    ("M", poly(ring((20, 0), (21, 0), (21, 1), (20, 1)), ring((30, 0), (31, 0), (31, 1), (30, 1)))),
    ("L", poly(ring((40, 0), (44, 0), (44, 1), (41, 1), (41, 4), (40, 4)))),
    ("N", None),
]


def _inside(px, py, geometry):
    if geometry is None:
        return False
    crossings = 0
    for r in geometry["rings"]:
        for a, b in zip(r, r[1:]):
            ax, ay, bx, by = a["x"], a["y"], b["x"], b["y"]
            cross = (bx - ax) * (py - ay) - (by - ay) * (px - ax)
            if cross == 0 and min(ax, bx) <= px <= max(ax, bx) and min(ay, by) <= py <= max(ay, by):
                return True
            if (ay > py) != (by > py):
                if (cross > 0) if by > ay else (cross < 0):
                    crossings += 1
    return crossings % 2 == 1


def _layer(spark):
    return spark.createDataFrame(LAYER, f"code string, geometry {POLYGON_DDL}")


def _join(spark, points):
    idx = build_polygon_index(_layer(spark), ["code"])
    df = spark.createDataFrame(points, "pid int, x string, y string")
    return sorted((r["pid"], r["code"]) for r in spatial_join(df, idx, "x", "y").collect())


def test_edge_cases(spark):
    points = [
        (1, "2", "1"),  # on the shared edge of A and B
        (2, "2", "2"),  # on a shared vertex
        (3, "13", "13"),  # inside the hole of H, inside F
        (4, "12", "13"),  # on the hole's edge: in H and in F
        (5, "11", "11"),  # inside H's outer ring only
        (6, "30.5", "0.5"),  # second part of M
        (7, "42", "2"),  # in the notch of the concave L
        (8, "40.5", "1"),  # level with a vertex while inside L
        (9, "NaN", "1"),
        (10, None, "1"),
        (11, "", "1"),
        (12, "38.2N", "1"),
        (13, "-5", "-5"),  # outside everything
        (14, " 1.0", "1.0"),  # decimal text with a leading space
        (15, "Infinity", "1"),
    ]
    got = _join(spark, points)
    assert got == [(1, "A"), (1, "B"), (2, "A"), (2, "B"), (3, "F"), (4, "F"), (4, "H"),
                   (5, "H"), (6, "M"), (8, "L"), (14, "A")]


def test_random_points_match_brute_force(spark):
    # Made-up points: random, on a fine lattice so many hit edges and vertices.
    rng = random.Random(7)
    points = []
    for i in range(4000):
        x = rng.randint(-8, 360) / 8.0
        y = rng.randint(-8, 136) / 8.0
        points.append((i, repr(x), repr(y)))
    got = _join(spark, points)
    want = sorted(
        (pid, code)
        for pid, x, y in points
        for code, geometry in LAYER
        if _inside(float(x), float(y), geometry)
    )
    assert got == want


def test_join_is_an_equi_join_not_a_nested_loop(spark):
    idx = build_polygon_index(_layer(spark), ["code"])
    df = spark.createDataFrame([(1, "1", "1")], "pid int, x string, y string")
    plan = spatial_join(df, idx, "x", "y")._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoopJoin" not in plan
    assert "HashJoin" in plan or "SortMergeJoin" in plan


def test_large_index_falls_back_to_a_shuffle_join(spark):
    idx = build_polygon_index(_layer(spark), ["code"])
    df = spark.createDataFrame([(1, "1", "1")], "pid int, x string, y string")
    joined = spatial_join(df, idx, "x", "y", broadcast_bytes=0)
    assert sorted(r["code"] for r in joined.collect()) == ["A"]


def _star(n):
    """A ring of ``n`` points whose distance from the centre goes up and down."""
    return ring(*((r * math.cos(a), r * math.sin(a)) for i in range(n) for a in [2 * math.pi * i / n] for r in [9 + math.sin(7 * a) + 0.05 * (i % 2)]))


def test_detailed_polygons_need_few_edge_tests(spark):
    rng = random.Random(3)
    points = [(i, rng.uniform(-10.5, 10.5), rng.uniform(-10.5, 10.5)) for i in range(3000)]
    tested = {}
    for n in (100, 4000):
        shape = poly(_star(n), ring((-1, -1), (1, -1), (1, 1), (-1, 1)))
        index = build_polygon_index(spark.createDataFrame([("S", shape)], f"code string, geometry {POLYGON_DDL}"), ["code"])
        located = spark.createDataFrame(points, "pid int, x double, y double")
        got = {r["pid"] for r in spatial_join(located, index, "x", "y").collect()}
        assert got == {i for i, x, y in points if _inside(x, y, shape)}
        cells = {(r["_ge_lv"], r["_ge_cx"], r["_ge_cy"]): len(r["_ge_edges"]) for r in index.cells.collect()}
        level = index.levels[0]
        tested[n] = sum(cells.get((level, x // 2**level, y // 2**level), 0) for _, x, y in points) / len(points)
    assert tested[4000] < 2 * tested[100] < 8


def test_polygons_without_extent(spark):
    layer = [("P", poly(ring((1, 1), (1, 1), (1, 1)))), ("O", poly(ring((0, 0), (0, 0)))), ("S", poly(ring((0, 0), (2, 0), (2, 2), (0, 2))))]
    index = build_polygon_index(spark.createDataFrame(layer, f"code string, geometry {POLYGON_DDL}"), ["code"])
    points = spark.createDataFrame([(1, "1", "1"), (2, "1.5", "1"), (3, "0", "0")], "pid int, x string, y string")
    assert sorted((r.pid, r.code) for r in spatial_join(points, index, "x", "y").collect()) == [(1, "P"), (1, "S"), (2, "S"), (3, "O"), (3, "S")]


def test_a_replaced_layer_gets_a_new_index(spark, scratch):
    points = spark.createDataFrame([(1, "1", "1"), (2, "11", "11")], "pid int, x string, y string")
    for left, inside in ((0, 1), (10, 2), (0, 1)):
        square = poly(ring((left, left), (left + 2, left), (left + 2, left + 2), (left, left + 2)))
        spark.createDataFrame([("Q", square)], f"code string, geometry {POLYGON_DDL}").coalesce(1).write.mode("overwrite").parquet(f"{scratch}/layer one")
        for _ in range(2):
            index = cached_polygon_index(spark.read.parquet(f"{scratch}/layer one"), ["code"])
            assert [r.pid for r in spatial_join(points, index, "x", "y").collect()] == [inside]


def test_coordinate_texts_are_read_once(spark):
    points = spark.createDataFrame([(1, "1", "1")], "pid int, x string, y string")
    plan = spatial_join(points, build_polygon_index(_layer(spark), ["code"]), "x", "y")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RLIKE") == 2
