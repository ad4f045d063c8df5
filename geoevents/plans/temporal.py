"""Time jobs: counts of crime reports per year, month, day, hour and weekday.

Dates are read strictly as ``MM/dd/yyyy hh:mm:ss a`` wall-clock times;
anything else (unpadded parts, hours above 12, impossible days, ISO text,
blanks, junk) is unreadable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoevents.functions.columns import check_period_unit, parse_event_time, weekday_iso
from geoevents.operators.aggregates import count_by_period
from geoevents.plans.common import tagged_incidents
from geoevents.plans.sql_fragments import WITH_TAGGED_INCIDENTS, strict_event_time
from geoevents.session import work_path
from geoevents.sources import tables as T

# Rows shown after the period counts are written.
PREVIEW_ROWS = 50


def temporal_analysis_job(
    tagged: DataFrame, unit: str, output: str, preview_rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Count tagged rows per period, write them as Parquet and show the first rows.

    The unit is case-insensitive; units other than year, month and day are
    rejected before any work starts.  The counts are computed once, written,
    and the preview and the returned frame read the written table.
    """
    u = check_period_unit(unit)
    counts = count_by_period(tagged.select("date"), parse_event_time("date"), u)
    counts.write.mode("overwrite").parquet(output)
    spark = tagged.sparkSession
    result = spark.read.parquet(output).orderBy(F.col("TimePeriod").asc_nulls_first())
    if preview_rows:
        result.show(preview_rows, truncate=False)
    return result


def temporal_analysis(spark: SparkSession, folder: str, unit: str, preview_rows: int = PREVIEW_ROWS) -> DataFrame:
    return temporal_analysis_job(
        tagged_incidents(spark, folder), unit, work_path(spark, f"temporal_{unit.lower()}"), preview_rows
    )


def temporal_analysis_year(spark: SparkSession, folder: str) -> DataFrame:
    """Tagged crime report rows per calendar year, NULL year first."""
    return temporal_analysis(spark, folder, "year")


def temporal_analysis_month(spark: SparkSession, folder: str) -> DataFrame:
    """Tagged crime report rows per unpadded ``year-month`` period."""
    return temporal_analysis(spark, folder, "month")


def temporal_analysis_day(spark: SparkSession, folder: str) -> DataFrame:
    """Tagged crime report rows per unpadded ``year-month-day`` period."""
    return temporal_analysis(spark, folder, "day")


def hourly_profile(spark: SparkSession, folder: str) -> DataFrame:
    """All crime report rows per hour of the day (12 AM is hour 0)."""
    t = parse_event_time("date")
    r = T.crime_reports(spark, folder).select(t.alias("t")).where(F.col("t").isNotNull())
    return r.groupBy(F.hour("t").cast("int").alias("hour")).agg(F.count(F.lit(1)).alias("count"))


def weekday_profile(spark: SparkSession, folder: str) -> DataFrame:
    """All crime report rows per weekday, 1 for Monday through 7 for Sunday."""
    t = parse_event_time("date")
    r = T.crime_reports(spark, folder).select(t.alias("t")).where(F.col("t").isNotNull())
    return r.groupBy(weekday_iso("t").alias("weekday")).agg(F.count(F.lit(1)).alias("count"))


def incident_times(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct (id, date) with the parsed time and its calendar parts."""
    r = T.crime_reports(spark, folder).select("id", "date").distinct()
    t = parse_event_time("date")
    return r.select(
        "id",
        "date",
        t.cast("timestamp").alias("event_time"),
        F.year(t).alias("year"),
        F.month(t).alias("month"),
        F.dayofmonth(t).alias("day"),
    )


def incidents_by_type_and_year(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct incident ids per offence type and year over every report row."""
    r = T.crime_reports(spark, folder).select(
        "id", "primary_type", F.year(parse_event_time("date")).alias("year")
    )
    return (
        r.distinct()
        .groupBy("primary_type", "year")
        .agg(F.count(F.lit(1)).alias("incidents"))
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

_T = strict_event_time("date")

TEMPORAL_ANALYSIS_YEAR_SQL = WITH_TAGGED_INCIDENTS + f"""
SELECT CAST(year({_T}) AS INTEGER) AS TimePeriod, count(*) AS CrimeCount FROM tagged GROUP BY 1
"""

TEMPORAL_ANALYSIS_MONTH_SQL = WITH_TAGGED_INCIDENTS + f"""
SELECT CAST(year({_T}) AS VARCHAR) || '-' || CAST(month({_T}) AS VARCHAR) AS TimePeriod, count(*) AS CrimeCount
FROM tagged GROUP BY 1
"""

TEMPORAL_ANALYSIS_DAY_SQL = WITH_TAGGED_INCIDENTS + f"""
SELECT CAST(year({_T}) AS VARCHAR) || '-' || CAST(month({_T}) AS VARCHAR) || '-' || CAST(day({_T}) AS VARCHAR)
       AS TimePeriod, count(*) AS CrimeCount
FROM tagged GROUP BY 1
"""

HOURLY_PROFILE_SQL = f"""
SELECT CAST(hour({_T}) AS INTEGER) AS hour, count(*) AS count FROM crime_reports WHERE {_T} IS NOT NULL GROUP BY 1
"""

WEEKDAY_PROFILE_SQL = f"""
SELECT CAST(isodow({_T}) AS INTEGER) AS weekday, count(*) AS count FROM crime_reports WHERE {_T} IS NOT NULL GROUP BY 1
"""

INCIDENT_TIMES_SQL = f"""
SELECT DISTINCT id, date, {_T} AS event_time, CAST(year({_T}) AS INTEGER) AS year,
       CAST(month({_T}) AS INTEGER) AS month, CAST(day({_T}) AS INTEGER) AS day
FROM crime_reports
"""

INCIDENTS_BY_TYPE_AND_YEAR_SQL = f"""
SELECT primary_type, CAST(year({_T}) AS INTEGER) AS year, count(DISTINCT id) AS incidents FROM crime_reports GROUP BY 1, 2
"""
