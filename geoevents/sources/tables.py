"""Readers for the four input tables of the incident and post jobs.

Each reader takes the folder holding the Parquet tables.  Values come back
as stored: the crime report and post tables are raw text as delivered
(coordinates and dates are strings), the polygon layers carry a ``geometry``
struct of bounding box and closed rings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geoevents.session import table_path

CRIME_REPORTS = "crime_reports"
POSTS = "posts"
ZIP_AREAS = "zip_areas"
COUNTIES = "counties"
# The edition of the ZIP areas that replaces the one in use.
ZIP_AREAS_NEXT = "zip_areas_next"

# Key column of each polygon layer.
ZIP_KEY = "ZCTA5CE10"
COUNTY_KEY = "GEOID"
COUNTY_NAME = "NAME"

# Columns of the raw crime report table, in stored order.
CRIME_COLUMNS = [
    "id", "case_number", "date", "block", "iucr", "primary_type", "description",
    "location_description", "arrest", "domestic", "beat", "district", "ward",
    "community_area", "fbi_code", "year", "updated_on", "x", "y",
]
CRIME_DDL = (
    "id bigint, case_number string, date string, block string, iucr string, "
    "primary_type string, description string, location_description string, "
    "arrest string, domestic string, beat int, district int, ward int, "
    "community_area int, fbi_code string, year int, updated_on string, x string, y string"
)
POST_COLUMNS = ["id", "Timestamp", "text", "Longitude", "Latitude", "lang"]
POST_DDL = "id bigint, Timestamp string, text string, Longitude string, Latitude string, lang string"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def crime_reports(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, CRIME_REPORTS)


def posts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, POSTS)


def zip_areas(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, ZIP_AREAS)


def zip_areas_next(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, ZIP_AREAS_NEXT)


def counties(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, COUNTIES)
