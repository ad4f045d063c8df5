"""Shared steps of the incident and post jobs: tagging points with regions."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoevents.functions.columns import normalize_column_names, split_keywords
from geoevents.operators.spatial import PolygonIndex, cached_polygon_index, spatial_join, tag_with_region
from geoevents.sources import tables as T

# Name of the region tag appended to incident rows and post rows.
ZIP_TAG = "ZIPCode"
COUNTY_TAG = "CountyID"


def zip_index(spark: SparkSession, folder: str) -> PolygonIndex:
    """The ZIP area layer of a table folder, indexed for point lookups by code."""
    return cached_polygon_index(T.zip_areas(spark, folder), [T.ZIP_KEY])


def county_index(spark: SparkSession, folder: str) -> PolygonIndex:
    """The county layer of a table folder, indexed by code with the county name."""
    return cached_polygon_index(T.counties(spark, folder), [T.COUNTY_KEY, T.COUNTY_NAME])


def tag_incidents(reports: DataFrame, zips: PolygonIndex, x: str = "x", y: str = "y") -> DataFrame:
    """Clean report headers and add ``ZIPCode``, once per ZIP area holding the point.

    Repeated and revised reports stay; a point on a shared edge gets one row
    per area; reports without a readable point or outside every area drop out.
    """
    clean = normalize_column_names(reports)
    return tag_with_region(clean, zips, x, y, T.ZIP_KEY, ZIP_TAG)


def tag_posts(posts: DataFrame, counties: PolygonIndex) -> DataFrame:
    """Posts joined to every county holding their point (all post columns + GEOID, NAME)."""
    return spatial_join(posts, counties, "Longitude", "Latitude")


def prepared_posts(posts: DataFrame, counties: PolygonIndex) -> DataFrame:
    """``CountyID, keywords, Timestamp`` rows: one per (post row, containing county)."""
    tagged = tag_posts(posts, counties)
    return tagged.select(
        F.col(T.COUNTY_KEY).alias(COUNTY_TAG),
        split_keywords("text").alias("keywords"),
        F.col("Timestamp"),
    )


def tagged_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """The tagged incident rows of a table folder, as a lazy plan."""
    return tag_incidents(T.crime_reports(spark, folder), zip_index(spark, folder))


def prepared_posts_of(spark: SparkSession, folder: str) -> DataFrame:
    """The keyword rows of a table folder's posts, as a lazy plan."""
    return prepared_posts(T.posts(spark, folder), county_index(spark, folder))


def split_readable(staged: DataFrame, reason: str) -> tuple[DataFrame, DataFrame]:
    """Rows without a ``_ge_reason``, and a quarantine of the others as ``id`` and ``reason``."""
    good = staged.where(F.col("_ge_reason").isNull()).drop("_ge_reason")
    return good, staged.where(F.col("_ge_reason").isNotNull()).select("id", F.col("_ge_reason").alias(reason))


def write_typed(staged: DataFrame, output: str, quarantine: str, reason: str) -> DataFrame:
    """Write readable rows and the quarantine as two tables; the staged rows are computed once for both."""
    kept = staged.persist(StorageLevel.DISK_ONLY)
    good, bad = split_readable(kept, reason)
    good.write.mode("overwrite").parquet(output)
    bad.write.mode("overwrite").parquet(quarantine)
    kept.unpersist()
    return staged.sparkSession.read.parquet(output)
