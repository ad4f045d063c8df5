"""Point-in-polygon join as a grid equi-join with exact refinement.

Spark has no spatial join, and a bare range condition plans as a nested
loop.  Following partition-based spatial-merge joins, both sides are mapped
to cells of one uniform grid and joined on the cell id:

* every point gets exactly one cell, ``(floor(x / s), floor(y / s))``, so a
  pair can never be produced twice;
* every polygon is expanded to the cells its bounding box covers.  Each cell
  keeps the polygon edges that touch it.  A ray towards +x from a point in the
  cell can also meet edges further right; a few upright edges that it crosses
  equally often stand in for them.  A cell that no edge touches is wholly
  inside the polygon (kept with no edges, so its points need no test) or
  wholly outside (dropped).  Polygons with more points get more cells, so the
  edges to test per point stay about the same.

After the equi-join, points in boundary cells get the exact on-edge and
crossing-parity test; points in interior cells pass straight through.

The cell index is small next to the point side.  It is broadcast when its
measured size is under a limit; otherwise the join shuffles on the cell id
and adaptive execution splits hot cells (a few city blocks can hold a large
share of all points).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoevents.functions.columns import to_double
from geoevents.functions.geometry import (
    inside_edges,
    point_count,
    polygon_edges,
    ray_crosses,
    ring_points_x,
    ring_points_y,
    segment_hits_box,
)
from geoevents.sources.storage import files_state

# Broadcast the cell index only below this many bytes (estimated from its rows).
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
# Least number of grid cells along the longer side of each polygon's bounding box.
DEFAULT_CELLS_PER_SIDE = 8
# Bytes assumed per index row and per stored edge when sizing the broadcast.
_ROW_BYTES = 96
_EDGE_BYTES = 40

_LV, _CX, _CY, _PX, _PY = "_ge_lv", "_ge_cx", "_ge_cy", "_ge_px", "_ge_py"
_FULL, _EDGES = "_ge_full", "_ge_edges"
_EDGE_TYPE = "struct<ax:double,ay:double,bx:double,by:double>"


def _stand_ins(edges: Column, x: Column, y0: Column, y1: Column) -> Column:
    """Upright edges at ``x`` that a ray between ``y0`` and ``y1`` crosses an odd number of times whenever it does so for ``edges``.

    A ray at height y crosses an edge when exactly one of its ends lies above y.  Ends that two
    edges share thus cancel out, and only the heights that remain matter, two by two.
    """
    within = lambda y: F.greatest(F.least(y, y1), y0)
    heights = F.sort_array(F.flatten(F.transform(edges, lambda e: F.array(within(e["ay"]), within(e["by"])))))
    odd = F.aggregate(
        heights,
        F.array().cast("array<double>"),
        lambda kept, y: F.when(F.get(kept, F.size(kept) - 1) == y, F.slice(kept, 1, F.size(kept) - 1)).otherwise(
            F.concat(kept, F.array(y))
        ),
    )
    upright = F.transform(
        odd, lambda y, i: F.struct(x.alias("ax"), y.alias("ay"), x.alias("bx"), F.get(odd, i + 1).alias("by"))
    )
    return F.filter(upright, lambda e, i: i % 2 == 0)


@dataclass
class PolygonIndex:
    """Grid cells of a polygon layer with the edges each cell needs.

    Each polygon is gridded at its own level: cells of side ``2**level``,
    where the level makes the polygon span about ``cells_per_side`` cells, or
    the square root of its number of points if that is more.
    Small polygons thus get small cells and large ones large cells, and a
    point probes one cell per level present in the layer.
    """

    cells: DataFrame
    keys: list[str]
    levels: list[int]
    extent: tuple[float, float, float, float]
    rows: int
    edges: int

    @property
    def estimated_bytes(self) -> int:
        return self.rows * (_ROW_BYTES + 16 * len(self.keys)) + self.edges * _EDGE_BYTES

    def unpersist(self) -> None:
        self.cells.unpersist()


def build_polygon_index(
    polygons: DataFrame,
    keys: list[str],
    geometry: str = "geometry",
    cells_per_side: int = DEFAULT_CELLS_PER_SIDE,
) -> PolygonIndex:
    """Expand a polygon layer into grid cells carrying the edges each cell needs.

    ``keys`` are the polygon attributes to carry to matched points.  Polygons
    with a NULL geometry contain nothing and are left out.
    """
    g = F.col("_ge_g")
    sides = [F.col("_ge_xmax") - F.col("_ge_xmin"), F.col("_ge_ymax") - F.col("_ge_ymin")]
    # A polygon without extent still gets cells that a long can number.
    size = F.greatest(*sides, *(F.abs(F.col(f"_ge_{end}")) * 1e-9 for end in ("xmin", "xmax", "ymin", "ymax")), F.lit(1e-9))
    polys = (
        polygons.where(F.col(geometry).isNotNull())
        .select(*[F.col(k) for k in keys], F.col(geometry).alias("_ge_g"))
        .where(F.size(g["rings"]) > 0)
        .withColumn("_ge_pid", F.xxhash64(*[F.col(k) for k in keys], g))
        .withColumn("_ge_xmin", F.array_min(ring_points_x(g)))
        .withColumn("_ge_xmax", F.array_max(ring_points_x(g)))
        .withColumn("_ge_ymin", F.array_min(ring_points_y(g)))
        .withColumn("_ge_ymax", F.array_max(ring_points_y(g)))
        .where(F.col("_ge_xmin").isNotNull())
        .withColumn(_LV, F.ceil(F.log2(size / F.greatest(F.lit(float(cells_per_side)), F.sqrt(point_count(g))))).cast("int"))
        .withColumn("_ge_s", F.pow(F.lit(2.0), F.col(_LV)))
    )
    polys = polys.persist(StorageLevel.MEMORY_AND_DISK)
    S = F.col("_ge_s")
    # Cells are powers of two, so x / s is exact and floor() needs no margin;
    # the box tests still use a tiny margin so rounding can only widen them.
    M = S * F.lit(1e-9)

    # Edges, each listed in every grid row its y-range overlaps.
    e = F.col("e")
    # Equal polygon rows share an id, so their common edges are listed once.
    bands = (
        polys.dropDuplicates(["_ge_pid"]).select("_ge_pid", "_ge_s", F.explode(polygon_edges(g)).alias("e"))
        .select(
            "_ge_pid",
            "e",
            F.explode(
                F.sequence(
                    F.floor((F.least(e["ay"], e["by"]) - M) / S),
                    F.floor((F.greatest(e["ay"], e["by"]) + M) / S),
                )
            ).alias(_CY),
        )
        .groupBy("_ge_pid", _CY)
        .agg(F.collect_list("e").alias("_ge_band"))
    )

    cells = polys.select(
        "_ge_pid",
        _LV,
        "_ge_s",
        *keys,
        F.explode(F.sequence(F.floor(F.col("_ge_xmin") / S), F.floor(F.col("_ge_xmax") / S))).alias(_CX),
        F.explode(F.sequence(F.floor(F.col("_ge_ymin") / S), F.floor(F.col("_ge_ymax") / S))).alias(_CY),
    ).join(bands, ["_ge_pid", _CY], "left")

    x0 = F.col(_CX).cast("double") * S - M
    x1 = (F.col(_CX) + 1).cast("double") * S + M
    y0 = F.col(_CY).cast("double") * S - M
    y1 = (F.col(_CY) + 1).cast("double") * S + M
    band = F.coalesce(F.col("_ge_band"), F.array().cast(f"array<{_EDGE_TYPE}>"))
    local = F.filter(band, lambda ed: F.greatest(ed["ax"], ed["bx"]) >= x0)
    kept = F.col("_ge_local")
    cx_mid = (F.col(_CX).cast("double") + 0.5) * S
    cy_mid = (F.col(_CY).cast("double") + 0.5) * S
    own = F.filter(kept, lambda ed: segment_hits_box(ed, x0, y0, x1, y1))

    def lies_right(ed: Column) -> Column:
        low, high = F.greatest(F.least(ed["ay"], ed["by"]), y0), F.least(F.greatest(ed["ay"], ed["by"]), y1)
        return ~segment_hits_box(ed, x0, y0, x1, y1) & ray_crosses(ed, cx_mid, (low + high) / 2)

    centre_in = (
        F.aggregate(kept, F.lit(0), lambda acc, ed: acc + F.when(ray_crosses(ed, cx_mid, cy_mid), 1).otherwise(0))
        % 2
        == 1
    )
    index = (
        cells.select(_LV, "_ge_s", _CX, _CY, *keys, local.alias("_ge_local"))
        .withColumn("_ge_own", own)
        .withColumn("_ge_touched", F.size("_ge_own") > 0)
        .where(F.col("_ge_touched") | centre_in)
        .withColumn("_ge_right", F.when(F.col("_ge_touched"), F.filter(kept, lies_right)))
        .select(
            _LV,
            _CX,
            _CY,
            *keys,
            (~F.col("_ge_touched")).alias(_FULL),
            F.when(F.col("_ge_touched"), F.concat("_ge_own", _stand_ins(F.col("_ge_right"), x1 + S, y0, y1)))
            .otherwise(F.col("_ge_own"))
            .alias(_EDGES),
        )
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    stats = index.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.size(_EDGES)).alias("edges"),
        F.sort_array(F.collect_set(_LV)).alias("levels"),
    ).first()
    ext = polys.agg(F.min("_ge_xmin"), F.min("_ge_ymin"), F.max("_ge_xmax"), F.max("_ge_ymax")).first()
    polys.unpersist()
    extent = (float(ext[0] or 0.0), float(ext[1] or 0.0), float(ext[2] or 0.0), float(ext[3] or 0.0))
    return PolygonIndex(
        cells=index,
        keys=list(keys),
        levels=[int(v) for v in (stats["levels"] or [])],
        extent=extent,
        rows=int(stats["rows"] or 0),
        edges=int(stats["edges"] or 0),
    )


def spatial_join(
    points: DataFrame,
    index: PolygonIndex,
    x: str | Column,
    y: str | Column,
    broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> DataFrame:
    """Inner join of points to every indexed polygon containing them.

    Returns the point rows (all their columns) with the index's key columns
    appended, one row per (point row, containing polygon).  Points whose
    coordinates are NULL, NaN, infinite or unreadable text match nothing.
    Points on a shared edge or vertex match every polygon that has it.
    """
    clash = set(points.columns) & set(index.keys)
    if clash:
        raise ValueError(f"point columns {sorted(clash)} collide with polygon keys")
    xmin, ymin, xmax, ymax = index.extent
    px = to_double(x) if isinstance(x, str) else x
    py = to_double(y) if isinstance(y, str) else y
    probes = F.array(
        *[
            F.struct(
                F.lit(lv).alias(_LV),
                F.floor(F.col(_PX) / F.lit(2.0**lv)).alias(_CX),
                F.floor(F.col(_PY) / F.lit(2.0**lv)).alias(_CY),
            )
            for lv in index.levels or [0]  # a layer without polygons has no level
        ]
    )
    # A generator, unlike a projection, is never copied into the filter, so the texts are read once per row.
    once = F.inline(F.array(F.struct(px.cast("double").alias(_PX), py.cast("double").alias(_PY))))
    located = (
        points.select("*", once)
        .where(F.col(_PX).between(F.lit(xmin), F.lit(xmax)) & F.col(_PY).between(F.lit(ymin), F.lit(ymax)))
        .withColumn("_ge_probe", F.explode(probes))
        .select("*", "_ge_probe.*")
        .drop("_ge_probe")
    )
    cells = index.cells
    if index.estimated_bytes <= broadcast_bytes:
        cells = F.broadcast(cells)
    joined = located.join(cells, [_LV, _CX, _CY], "inner").where(
        F.col(_FULL) | inside_edges(F.col(_EDGES), F.col(_PX), F.col(_PY))
    )
    return joined.select(*[F.col(c) for c in points.columns], *index.keys)


def tag_with_region(
    points: DataFrame,
    index: PolygonIndex,
    x: str | Column,
    y: str | Column,
    key: str,
    alias: str,
    broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> DataFrame:
    """Append one attribute of each containing polygon to the point rows under a new name."""
    joined = spatial_join(points, index, x, y, broadcast_bytes)
    return joined.select(*[F.col(c) for c in points.columns], F.col(key).alias(alias))


# The index of each layer, with the state of the layer's files when it was built.
_INDEX_CACHE: dict[tuple, tuple[tuple, PolygonIndex]] = {}


def cached_polygon_index(
    polygons: DataFrame,
    keys: list[str],
    geometry: str = "geometry",
    cells_per_side: int = DEFAULT_CELLS_PER_SIDE,
) -> PolygonIndex:
    """Build a layer's index once per session and reuse it across jobs until the layer's files change."""
    spark = polygons.sparkSession
    token = (
        spark.sparkContext.applicationId,
        polygons.semanticHash(),
        tuple(keys),
        geometry,
        cells_per_side,
    )
    state = files_state(polygons.inputFiles())
    known, idx = _INDEX_CACHE.get(token, (None, None))
    if known != state:
        if idx is not None:
            # Its cached rows would otherwise be taken for those of the new files.
            idx.unpersist()
        idx = build_polygon_index(polygons, keys, geometry, cells_per_side)
        _INDEX_CACHE[token] = state, idx
    return idx
