"""Data quality and version jobs over the raw crime report feed.

Reports arrive raw: some are delivered twice (exact repeats), some incidents
get revised versions with a later ``updated_on``, and dates, coordinates and
labels can be unreadable.  These jobs profile, validate, deduplicate and
version the feed with grouping and joins only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geoevents.functions.columns import (
    VALID_LABELS,
    clean_column_name,
    finite_double,
    is_valid_label,
    normalize_column_names,
    parse_event_time,
)
from geoevents.operators.aggregates import latest_per_key
from geoevents.plans.common import write_typed
from geoevents.plans.sql_fragments import finite_double as finite_double_sql
from geoevents.plans.sql_fragments import strict_event_time
from geoevents.session import work_path
from geoevents.sources import tables as T

# Delay, in seconds, after which a report counts as late (thirty days).
LATE_AFTER_SECONDS = 30 * 24 * 3600


def normalized_column_names(spark: SparkSession, folder: str) -> DataFrame:
    """Raw and cleaned header names of the crime report table, in table order.

    Fails when two cleaned names are equal ignoring case.
    """
    reports = T.crime_reports(spark, folder)
    normalize_column_names(reports)
    rows = [(i + 1, c, clean_column_name(c)) for i, c in enumerate(reports.columns)]
    return spark.createDataFrame(rows, "position int, raw_name string, clean_name string")


def version_order(col: str = "updated_on"):
    """Sort key of a report version: readable times above unreadable, then by time."""
    t = parse_event_time(col)
    return F.struct(t.isNotNull().alias("readable"), t.alias("t"))


def incident_validation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows failing each input check, counted over the whole raw table in one scan.

    Checks run once per distinct row and count it as often as it was delivered.
    """
    r = T.crime_reports(spark, folder)
    failing = {
        "date_unreadable": parse_event_time("date").isNull(),
        "x_unreadable": finite_double("x").isNull(),
        "y_unreadable": finite_double("y").isNull(),
        "arrest_invalid": ~is_valid_label("arrest"),
        "case_number_null": F.col("case_number").isNull(),
    }
    totals = (
        r.groupBy(*r.columns)
        .agg(F.count(F.lit(1)).alias("_ge_n"))
        .groupBy("id")
        .agg(
            *(F.sum(F.when(bad, F.col("_ge_n")).otherwise(0)).alias(check) for check, bad in failing.items()),
            F.sum(F.col("_ge_n") - 1).alias("exact_repeat"),
            (F.count(F.lit(1)) >= 2).cast("long").alias("revised_id"),
        )
    )
    checks = [*failing, "exact_repeat", "revised_id"]
    counts = totals.agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in checks))
    return counts.unpivot([], checks, "check", "failing")


def arrest_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per arrest text as stored, marking the values a classifier may train on."""
    r = T.crime_reports(spark, folder)
    return r.groupBy("arrest").agg(F.count(F.lit(1)).alias("rows")).select(
        "arrest", "rows", F.coalesce(F.col("arrest").isin(*VALID_LABELS), F.lit(False)).alias("usable")
    )


def arrest_share_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Share of ``true`` arrests per offence type among rows with a usable label."""
    r = T.crime_reports(spark, folder).where(is_valid_label("arrest"))
    return (
        r.groupBy("primary_type")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum((F.col("arrest") == "true").cast("long")).alias("arrests"),
        )
        .select("primary_type", "rows", "arrests", (F.col("arrests") / F.col("rows")).cast("double").alias("share"))
    )


def repeated_incident_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Ids delivered two or more times: total rows and distinct versions."""
    r = T.crime_reports(spark, folder)
    versions = r.groupBy(*r.columns).agg(F.count(F.lit(1)).alias("n"))
    return (
        versions.groupBy("id")
        .agg(F.sum("n").cast("long").alias("rows"), F.count(F.lit(1)).alias("versions"))
        .where(F.col("rows") >= 2)
    )


def latest_incident_versions_of(reports: DataFrame) -> DataFrame:
    """Each incident's row with the latest readable ``updated_on`` (ties: any one)."""
    return latest_per_key(reports, "id", version_order("updated_on"))


def latest_incident_versions_job(reports: DataFrame, output: str) -> DataFrame:
    """Write one row per incident id, each file sorted by id, replacing earlier output."""
    latest = latest_incident_versions_of(reports)
    latest.sortWithinPartitions("id").write.mode("overwrite").parquet(output)
    return reports.sparkSession.read.parquet(output)


def latest_incident_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Only the latest published version of every crime incident."""
    return latest_incident_versions_job(T.crime_reports(spark, folder), work_path(spark, "latest_incidents"))


def incident_version_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct rows that differ between each incident's first and latest versions.

    A row has one time, so it is in both versions only where they are the same.
    """
    r = T.crime_reports(spark, folder)
    t, versions = F.col("_ge_t"), Window.partitionBy("id")
    stamped = r.distinct().withColumn("_ge_t", parse_event_time("updated_on")).where(t.isNotNull())
    bounds = stamped.withColumn("_ge_lo", F.min(t).over(versions)).withColumn("_ge_hi", F.max(t).over(versions))
    side = F.when(t == F.col("_ge_lo"), "first").when(t == F.col("_ge_hi"), "latest")
    return bounds.where("_ge_lo < _ge_hi").select(side.alias("side"), *r.columns).where("side is not null")


def late_incident_reports(spark: SparkSession, folder: str, late_after: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Distinct reports published more than ``late_after`` seconds after the incident."""
    r = T.crime_reports(spark, folder).select("id", "date", "updated_on").distinct()
    delay = F.unix_timestamp(parse_event_time("updated_on")) - F.unix_timestamp(parse_event_time("date"))
    return r.withColumn("_ge_delay", delay).where(F.col("_ge_delay") > late_after).select(
        "id", "date", "updated_on", F.floor(F.col("_ge_delay") / 86400).cast("int").alias("delay_days")
    )


def approx_report_delay_quantiles(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of publication delay, in hours."""
    r = T.crime_reports(spark, folder).select("id", "date", "updated_on").distinct()
    delay = (
        F.unix_timestamp(parse_event_time("updated_on")) - F.unix_timestamp(parse_event_time("date"))
    ) / F.lit(3600.0)
    q = F.percentile_approx(F.col("d"), [0.5, 0.9, 0.99], accuracy)
    return (
        r.select(delay.alias("d"))
        .where(F.col("d").isNotNull())
        .agg(q.alias("q"))
        .select(
            F.col("q")[0].cast("double").alias("p50_hours"),
            F.col("q")[1].cast("double").alias("p90_hours"),
            F.col("q")[2].cast("double").alias("p99_hours"),
        )
    )


def staged_incidents(reports: DataFrame) -> DataFrame:
    """Distinct reports in typed columns, with the reason why a row could not be read."""
    d = normalize_column_names(reports).distinct()
    t = parse_event_time("date")
    u = parse_event_time("updated_on")
    x = finite_double("x")
    y = finite_double("y")
    reason = (
        F.when(t.isNull(), F.lit("date_unreadable"))
        .when(u.isNull(), F.lit("updated_on_unreadable"))
        .when(x.isNull(), F.lit("x_unreadable"))
        .when(y.isNull(), F.lit("y_unreadable"))
    )
    return d.select(
        "id",
        "case_number",
        t.cast("timestamp").alias("event_time"),
        u.cast("timestamp").alias("updated_on"),
        "primary_type",
        "description",
        F.when(F.col("arrest") == "true", F.lit(True))
        .when(F.col("arrest") == "false", F.lit(False))
        .alias("arrest"),
        x.alias("x"),
        y.alias("y"),
        reason.alias("_ge_reason"),
    )


def typed_incidents_job(reports: DataFrame, output: str, quarantine: str) -> DataFrame:
    return write_typed(staged_incidents(reports), output, quarantine, "reason")


def typed_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct crime reports in typed columns; unreadable rows are quarantined."""
    base = work_path(spark, "typed_incidents")
    return typed_incidents_job(T.crime_reports(spark, folder), f"{base}/incidents", f"{base}/quarantine")


# ---------------------------------------------------------------- reference SQL (DuckDB)

ARREST_VALUE_COUNTS_SQL = """
SELECT arrest, count(*) AS rows, coalesce(arrest IN ('true', 'false'), false) AS usable FROM crime_reports GROUP BY arrest
"""

ARREST_SHARE_BY_TYPE_SQL = """
SELECT primary_type, count(*) AS rows, CAST(sum(CASE WHEN arrest = 'true' THEN 1 ELSE 0 END) AS BIGINT) AS arrests,
       CAST(sum(CASE WHEN arrest = 'true' THEN 1 ELSE 0 END) AS DOUBLE) / count(*) AS share
FROM crime_reports WHERE arrest IN ('true', 'false') GROUP BY primary_type
"""

INCIDENT_VALIDATION_REPORT_SQL = f"""
WITH ids AS (SELECT id, count(*) AS versions FROM (SELECT DISTINCT * FROM crime_reports) GROUP BY id)
SELECT 'date_unreadable' AS "check", count(*) AS failing FROM crime_reports WHERE {strict_event_time("date")} IS NULL
UNION ALL SELECT 'x_unreadable', count(*) FROM crime_reports WHERE {finite_double_sql("x")} IS NULL
UNION ALL SELECT 'y_unreadable', count(*) FROM crime_reports WHERE {finite_double_sql("y")} IS NULL
UNION ALL SELECT 'arrest_invalid', count(*) FROM crime_reports WHERE coalesce(arrest NOT IN ('true', 'false'), true)
UNION ALL SELECT 'case_number_null', count(*) FROM crime_reports WHERE case_number IS NULL
UNION ALL SELECT 'exact_repeat', (SELECT count(*) FROM crime_reports) - (SELECT CAST(coalesce(sum(versions), 0) AS BIGINT) FROM ids)
UNION ALL SELECT 'revised_id', count(*) FROM ids WHERE versions >= 2
"""

INCIDENT_VERSION_DIFF_SQL = f"""
WITH t AS (SELECT DISTINCT *, {strict_event_time("updated_on")} AS _t FROM crime_reports),
ends AS (SELECT id, min(_t) AS lo, max(_t) AS hi FROM t GROUP BY id),
first AS (SELECT t.* EXCLUDE (_t) FROM t JOIN ends ON t.id = ends.id AND _t = lo),
latest AS (SELECT t.* EXCLUDE (_t) FROM t JOIN ends ON t.id = ends.id AND _t = hi)
SELECT 'first' AS side, * FROM (FROM first EXCEPT FROM latest)
UNION ALL SELECT 'latest', * FROM (FROM latest EXCEPT FROM first)
"""

TYPED_INCIDENTS_SQL = f"""
SELECT id, case_number, {strict_event_time("date")} AS event_time, {strict_event_time("updated_on")} AS updated_on,
       primary_type, description, CASE arrest WHEN 'true' THEN true WHEN 'false' THEN false END AS arrest,
       {finite_double_sql("x")} AS x, {finite_double_sql("y")} AS y
FROM (SELECT DISTINCT * FROM crime_reports)
WHERE {strict_event_time("date")} IS NOT NULL AND {strict_event_time("updated_on")} IS NOT NULL
  AND {finite_double_sql("x")} IS NOT NULL AND {finite_double_sql("y")} IS NOT NULL
"""

REPEATED_INCIDENT_IDS_SQL = """
WITH v AS (SELECT *, count(*) AS n FROM crime_reports GROUP BY ALL)
SELECT id, CAST(sum(n) AS BIGINT) AS rows, count(*) AS versions FROM v GROUP BY id HAVING sum(n) >= 2
"""

LATE_INCIDENT_REPORTS_SQL = f"""
WITH d AS (SELECT DISTINCT id, date, updated_on,
                  epoch({strict_event_time("updated_on")}) - epoch({strict_event_time("date")}) AS s
           FROM crime_reports)
SELECT id, date, updated_on, CAST(floor(s / 86400) AS INTEGER) AS delay_days FROM d WHERE s > 2592000
"""
