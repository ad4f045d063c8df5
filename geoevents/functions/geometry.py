"""Geometry expressions over plain Spark structs.

A polygon is ``struct<xmin, ymin, xmax, ymax: double,
rings: array<array<struct<x, y: double>>>>``: a bounding box and closed
rings, where holes and extra parts are further rings.  A point is inside a
polygon when it lies on one of its rings (edges and vertices included) or an
odd number of its rings surround it.

The tests below avoid division so that horizontal edges cannot raise under
ANSI mode, and use a half-open rule in y so that a ray through a vertex
counts that vertex once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

POLYGON_DDL = (
    "struct<xmin:double,ymin:double,xmax:double,ymax:double,"
    "rings:array<array<struct<x:double,y:double>>>>"
)
EDGE_DDL = "struct<ax:double,ay:double,bx:double,by:double>"


def closed_ring(ring: Column) -> Column:
    """The ring with its first point appended when it is not already closed."""
    first = F.try_element_at(ring, F.lit(1))
    last = F.try_element_at(ring, F.lit(-1))
    return F.when((F.size(ring) > 1) & (first != last), F.concat(ring, F.array(first))).otherwise(ring)


def ring_edges(ring: Column) -> Column:
    """Consecutive point pairs of a ring as ``struct<ax, ay, bx, by>`` edges."""
    r = closed_ring(ring)
    n = F.greatest(F.size(r) - 1, F.lit(0))
    return F.zip_with(
        F.slice(r, 1, n),
        F.slice(r, 2, n),
        lambda a, b: F.struct(
            a["x"].alias("ax"), a["y"].alias("ay"), b["x"].alias("bx"), b["y"].alias("by")
        ),
    )


def polygon_edges(geometry: Column) -> Column:
    """All edges of all rings of a polygon, as one array."""
    return F.flatten(F.transform(geometry["rings"], ring_edges))


def ring_count(geometry: Column) -> Column:
    return F.size(geometry["rings"]).cast("int")


def point_count(geometry: Column) -> Column:
    """Number of ring points, each ring's closing point included."""
    return F.aggregate(geometry["rings"], F.lit(0), lambda acc, r: acc + F.size(r)).cast("int")


def _cross(e: Column, px: Column, py: Column) -> Column:
    """Signed area of (a, b, p): zero when p is on the line through the edge."""
    return (e["bx"] - e["ax"]) * (py - e["ay"]) - (e["by"] - e["ay"]) * (px - e["ax"])


def on_edge(e: Column, px: Column, py: Column) -> Column:
    """True when the point lies on the closed segment."""
    return (
        (_cross(e, px, py) == 0)
        & (px >= F.least(e["ax"], e["bx"]))
        & (px <= F.greatest(e["ax"], e["bx"]))
        & (py >= F.least(e["ay"], e["by"]))
        & (py <= F.greatest(e["ay"], e["by"]))
    )


def ray_crosses(e: Column, px: Column, py: Column) -> Column:
    """True when a ray from the point towards +x crosses the edge (half-open in y)."""
    spans = (e["ay"] > py) != (e["by"] > py)
    t = _cross(e, px, py)
    right = F.when(e["by"] > e["ay"], t > 0).otherwise(t < 0)
    return spans & right


# Added to the crossing tally when the point lies on an edge; larger than any edge count.
_ON_EDGE = 1 << 40


def inside_edges(edges: Column, px: Column, py: Column) -> Column:
    """Point-in-polygon over an edge list: on an edge, or an odd crossing count.

    One pass over the edges tallies ray crossings and flags on-edge hits.
    """
    tally = F.aggregate(
        edges,
        F.lit(0).cast("long"),
        lambda acc, e: acc
        + F.when(on_edge(e, px, py), F.lit(_ON_EDGE))
        .when(ray_crosses(e, px, py), F.lit(1).cast("long"))
        .otherwise(F.lit(0).cast("long")),
    )
    return (tally >= _ON_EDGE) | (tally % 2 == 1)


def segment_hits_box(e: Column, x0: Column, y0: Column, x1: Column, y1: Column) -> Column:
    """True when the closed segment meets the closed box (conservative near the border)."""
    overlap = (
        (F.least(e["ax"], e["bx"]) <= x1)
        & (F.greatest(e["ax"], e["bx"]) >= x0)
        & (F.least(e["ay"], e["by"]) <= y1)
        & (F.greatest(e["ay"], e["by"]) >= y0)
    )
    corners = [(x0, y0), (x1, y0), (x0, y1), (x1, y1)]
    sides = [_cross(e, cx, cy) for cx, cy in corners]
    all_pos = sides[0] > 0
    all_neg = sides[0] < 0
    for s in sides[1:]:
        all_pos = all_pos & (s > 0)
        all_neg = all_neg & (s < 0)
    return overlap & ~(all_pos | all_neg)


def ring_points_x(geometry: Column) -> Column:
    return F.transform(F.flatten(geometry["rings"]), lambda p: p["x"])


def ring_points_y(geometry: Column) -> Column:
    return F.transform(F.flatten(geometry["rings"]), lambda p: p["y"])
