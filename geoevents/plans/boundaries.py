"""Keep tagged reports current when a new edition of the ZIP areas replaces the old one.

Most areas stay as they are between editions.  Only reports in areas whose polygons changed are tagged anew, and
only the buckets of the stored table that hold such areas are written again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoevents.operators.components import saved
from geoevents.operators.spatial import build_polygon_index
from geoevents.plans.common import ZIP_TAG, tag_incidents, tagged_incidents
from geoevents.plans.sql_fragments import WITH_TAGGED_INCIDENTS, point_in_polygon_pairs
from geoevents.session import work_path
from geoevents.sources import tables as T
from geoevents.streaming.versioned import VersionedTable

# Buckets of the stored table, by ZIP area.
ZIP_BUCKETS = 64


def store_tagged(tagged: DataFrame, root: str, buckets: int = ZIP_BUCKETS) -> VersionedTable:
    """The tagged reports as a table that new editions can be applied to; ``root`` must be new."""
    table = VersionedTable(tagged.sparkSession, root, tagged.schema, ZIP_TAG, buckets)
    table.merge(0, lambda _: tagged)
    return table


def update_boundaries(table: VersionedTable, edition: int, reports: DataFrame, old: DataFrame, new: DataFrame) -> DataFrame:
    """Bring the table from the areas ``old`` to the areas ``new``; returns which incidents changed areas.

    The result has ``id``, ``ZIPCode`` and ``change``: removed or added.  ``reports`` are those that the table was
    tagged from, and ``edition`` is a number above all applied before.  Readers see the old table until the new one is complete.
    """
    before, after = (areas.select(F.col(T.ZIP_KEY).alias(ZIP_TAG), "geometry") for areas in (old, new))
    changed = saved(before.exceptAll(after).union(after.exceptAll(before)).select(ZIP_TAG).distinct(), "changed-areas")
    redrawn = new.join(changed, F.col(T.ZIP_KEY) == F.col(ZIP_TAG), "left_semi")
    index = build_polygon_index(redrawn, [T.ZIP_KEY])
    tagged = saved(tag_incidents(reports, index), "tagged-anew")
    index.unpersist()
    pairs = lambda rows, side: rows.select("id", ZIP_TAG).distinct().withColumn("side", F.lit(side))
    left = table.read().join(changed, ZIP_TAG, "left_semi")
    sides = pairs(left, -1).union(pairs(tagged, 1)).groupBy("id", ZIP_TAG).agg(F.sum("side").alias("side")).where("side <> 0")
    changes = saved(sides.select("id", ZIP_TAG, F.when(F.col("side") < 0, "removed").otherwise("added").alias("change")), "changed-incidents")
    table.merge(edition, lambda current: current.join(changed, ZIP_TAG, "left_anti").unionByName(tagged), changed)
    return changes


def update_zip_boundaries(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the next edition of the ZIP areas to the stored tagged reports and list the incidents that changed areas."""
    table = store_tagged(tagged_incidents(spark, folder), work_path(spark, "tagged_by_zip"))
    return update_boundaries(table, 1, T.crime_reports(spark, folder), T.zip_areas(spark, folder), T.zip_areas_next(spark, folder))


# ---------------------------------------------------------------- reference SQL (DuckDB)

UPDATE_ZIP_BOUNDARIES_SQL = WITH_TAGGED_INCIDENTS + f""",
next_pairs AS {point_in_polygon_pairs("nr", "x", "y", "zip_areas_next", "ZCTA5CE10")},
now AS (SELECT DISTINCT id, ZIPCode FROM tagged),
later AS (SELECT DISTINCT nr.id, next_pairs.ZCTA5CE10 AS ZIPCode FROM nr JOIN next_pairs USING (_rid))
SELECT *, 'removed' AS change FROM (FROM now EXCEPT FROM later) UNION ALL SELECT *, 'added' FROM (FROM later EXCEPT FROM now)
"""
