"""Publish the tagged reports, their map layer and their statistics together, as one edition.

An edition is a folder of its own.  A marker with its name, written last, makes it the current one, so readers see
the old edition or the new one, never a mixture, and a failed run changes nothing for them.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoevents.operators.spatial import cached_polygon_index
from geoevents.plans.incidents import by_zip_and_type, prepare_incidents_job, untagged_of
from geoevents.plans.maps import incident_choropleth_job
from geoevents.plans.temporal import temporal_analysis_job
from geoevents.session import work_path
from geoevents.sources import tables as T
from geoevents.sources.shapefile import read_shapefile
from geoevents.sources.storage import filesystem

MANIFEST = "manifest"
MAP_LAYER = "incident_choropleth"
# Each product of an edition with the reports that one of its rows stands for.
PRODUCTS = {
    "prepare_incidents": "1",
    "untagged_incidents": "rows",
    MAP_LAYER: "count",
    "temporal_analysis_year": "CrimeCount",
    "temporal_analysis_month": "CrimeCount",
    "incidents_by_zip_and_type": "count",
}


def _read(spark: SparkSession, edition: str, product: str) -> DataFrame:
    path = f"{edition}/{product}"
    return read_shapefile(spark, path) if product == MAP_LAYER else spark.read.parquet(path)


def _editions(root: str) -> list[str]:
    """The names of all published editions, the oldest first."""
    from pyarrow import fs as pafs

    fs, p = filesystem(f"{root}/published")
    return sorted(i.base_name for i in fs.get_file_info(pafs.FileSelector(p, allow_not_found=True)))


def publish_atlas(reports: DataFrame, zip_areas: DataFrame, root: str) -> DataFrame:
    """Write all products as a new edition below ``root``, make it the current one and return its manifest.

    The manifest has one row per ``product``: its ``rows``, read back, and the ``reports`` they account for.
    Every product but the untagged reports derives from the edition's own table of tagged reports.
    """
    spark = reports.sparkSession
    published = _editions(root)
    name = f"{int(published[-1].split('-')[0]) + 1 if published else 1:09d}-{uuid.uuid4().hex[:8]}"
    edition = f"{root}/editions/{name}"
    tagged = prepare_incidents_job(reports, cached_polygon_index(zip_areas, [T.ZIP_KEY]), f"{edition}/prepare_incidents")
    untagged_of(reports, tagged).write.parquet(f"{edition}/untagged_incidents")
    incident_choropleth_job(tagged, zip_areas, f"{edition}/{MAP_LAYER}")
    for unit in ("year", "month"):
        temporal_analysis_job(tagged, unit, f"{edition}/temporal_analysis_{unit}", preview_rows=0)
    by_zip_and_type(tagged).write.parquet(f"{edition}/incidents_by_zip_and_type")
    lines = [
        _read(spark, edition, product).agg(
            F.lit(product).alias("product"), F.count("*").alias("rows"), F.coalesce(F.sum(F.expr(of)), F.lit(0)).cast("long").alias("reports")
        )
        for product, of in PRODUCTS.items()
    ]
    reduce(DataFrame.union, lines).write.parquet(f"{edition}/{MANIFEST}")
    fs, p = filesystem(f"{root}/published")
    fs.create_dir(p, recursive=True)
    with fs.open_output_stream(f"{p}/{name}"):
        pass
    return spark.read.parquet(f"{edition}/{MANIFEST}")


def read_atlas(spark: SparkSession, root: str, product: str = MANIFEST) -> DataFrame:
    """One product, or the manifest, of the current edition."""
    published = _editions(root)
    if not published:
        raise FileNotFoundError(f"no edition is published below {root}")
    return _read(spark, f"{root}/editions/{published[-1]}", product)


def publish_crime_atlas(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the tagged reports, their map layer and their statistics in one edition; returns its manifest."""
    return publish_atlas(T.crime_reports(spark, folder), T.zip_areas(spark, folder), work_path(spark, "atlas"))
