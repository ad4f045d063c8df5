"""Map layer jobs: region counts joined to their polygons and written as shapefiles.

A choropleth layer holds one record per region with at least one event:
the region's polygon, unchanged, and its count.  Regions without events are
left off.  The count side is one row per region, so the join to the polygon
layer is small whichever side Spark broadcasts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoevents.functions.geometry import point_count, ring_count
from geoevents.operators.aggregates import count_by_key
from geoevents.operators.components import saved
from geoevents.plans.common import COUNTY_TAG, ZIP_TAG, prepared_posts_of, tagged_incidents
from geoevents.plans.posts import DEFAULT_KEYWORD, DEFAULT_KEYWORDS, keyword_count_by_county_of, keyword_counts_by_county_multi_of
from geoevents.session import work_path
from geoevents.sources import tables as T
from geoevents.sources.shapefile import read_shapefile, write_shapefile, write_shapefile_layers


def incident_choropleth_frame(tagged: DataFrame, zip_areas: DataFrame) -> DataFrame:
    """``ZIPCode, geometry, count`` for every ZIP area holding tagged rows."""
    counts = count_by_key(tagged, ZIP_TAG)
    areas = zip_areas.select(F.col(T.ZIP_KEY).alias(ZIP_TAG), "geometry")
    return areas.join(counts, ZIP_TAG, "inner").select(ZIP_TAG, "geometry", "count")


def incident_choropleth_job(tagged: DataFrame, zip_areas: DataFrame, output: str, files: int = 1) -> DataFrame:
    """Write the ZIP count layer as a shapefile (failing if ``output`` exists).

    Errors propagate.  The layer is computed once and saved for the returned
    frame, which shows the polygons exactly as the input holds them.
    """
    layer = saved(incident_choropleth_frame(tagged, zip_areas), "zip-counts")
    write_shapefile(layer, output, mode="errorifexists", files=files)
    return layer


def incident_choropleth(spark: SparkSession, folder: str) -> DataFrame:
    """Crime report counts per ZIP area with the area polygons, exported as a shapefile."""
    out = work_path(spark, "incident_choropleth")
    return incident_choropleth_job(tagged_incidents(spark, folder), T.zip_areas(spark, folder), out)


def choropleth_shapefile_read(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ZIP count layer, then read the written file set back into rows."""
    out = work_path(spark, "incident_choropleth")
    incident_choropleth_job(tagged_incidents(spark, folder), T.zip_areas(spark, folder), out)
    back = read_shapefile(spark, out)
    g = F.col("geometry")
    return back.select(
        F.col(ZIP_TAG).cast("string").alias(ZIP_TAG),
        F.col("count").cast("long").alias("count"),
        ring_count(g).alias("ring_count"),
        point_count(g).alias("point_count"),
    )


def keyword_choropleth_frame(prepared: DataFrame, counties: DataFrame, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """``CountyID, NAME, geometry, count`` for counties with posts holding the keyword."""
    counts = keyword_count_by_county_of(prepared, keyword)
    regions = counties.select(F.col(T.COUNTY_KEY).alias(COUNTY_TAG), T.COUNTY_NAME, "geometry")
    return regions.join(counts, COUNTY_TAG, "inner").select(COUNTY_TAG, T.COUNTY_NAME, "geometry", "count")


def keyword_choropleth_job(
    prepared: DataFrame, counties: DataFrame, output: str, keyword: str = DEFAULT_KEYWORD, files: int = 1
) -> DataFrame:
    """Write the keyword count layer as a shapefile with attributes CountyID, NAME, count."""
    layer = saved(keyword_choropleth_frame(prepared, counties, keyword), "keyword-counts")
    write_shapefile(layer, output, mode="errorifexists", files=files)
    return layer


def keyword_choropleth(spark: SparkSession, folder: str, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """Per-county counts of posts holding a keyword, exported with county polygons."""
    out = work_path(spark, "keyword_choropleth")
    return keyword_choropleth_job(prepared_posts_of(spark, folder), T.counties(spark, folder), out, keyword)


def county_choropleth_multi_job(prepared: DataFrame, counties: DataFrame, output: str, keywords=DEFAULT_KEYWORDS) -> DataFrame:
    """Write one count layer per keyword with attributes CountyID, NAME, count, in one pass over the posts.

    Keywords that no post holds get an empty layer.  Returns the rows of all layers with their ``keyword``.
    """
    counts = keyword_counts_by_county_multi_of(prepared, keywords)
    regions = counties.select(F.col(T.COUNTY_KEY).alias(COUNTY_TAG), T.COUNTY_NAME, "geometry")
    rows = regions.join(counts, COUNTY_TAG).select("keyword", COUNTY_TAG, T.COUNTY_NAME, "geometry", "count")
    layers = saved(rows, "keyword-layers")
    write_shapefile_layers(layers, output, "keyword", list(keywords))
    return layers


def county_choropleth_multi(spark: SparkSession, folder: str, keywords=DEFAULT_KEYWORDS) -> DataFrame:
    """Per-county post counts for a list of keywords, exported as one map layer each."""
    out = work_path(spark, "keyword_layers")
    return county_choropleth_multi_job(prepared_posts_of(spark, folder), T.counties(spark, folder), out, keywords)


def zip_areas_shapefile_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Write every ZIP area polygon as a shapefile and read the records back."""
    out = work_path(spark, "zip_areas_shapefile")
    areas = T.zip_areas(spark, folder).select(T.ZIP_KEY, "geometry")
    write_shapefile(areas, out, mode="errorifexists")
    back = read_shapefile(spark, out)
    g = F.col("geometry")
    present = g.isNotNull()
    return back.select(
        F.col(T.ZIP_KEY).cast("string").alias(T.ZIP_KEY),
        F.when(present, ring_count(g)).alias("ring_count"),
        F.when(present, point_count(g)).alias("point_count"),
        g["xmin"].alias("xmin"),
        g["ymin"].alias("ymin"),
        g["xmax"].alias("xmax"),
        g["ymax"].alias("ymax"),
    )
