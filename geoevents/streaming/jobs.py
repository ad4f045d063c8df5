"""Structured Streaming versions of the incident and post jobs.

Reports and posts arrive as files; polygon layers are fixed.  Every job
keeps its progress (and, for running counts, its aggregation state) in a
checkpoint folder, so a stopped job resumes where it left off:

* appending jobs write to a Parquet file sink, whose commit log makes each
  micro-batch land exactly once;
* running counts are streaming aggregations in update mode, merged into a
  :class:`VersionedTable` that ignores a batch it has already applied;
* the latest-version tables merge each batch by key into a
  :class:`VersionedTable`, so a late older version never replaces a newer one.

Each ``*_job`` function takes explicit paths and a trigger; the functions
taking ``(spark, folder)`` run the job over a table folder's files until
they are exhausted (``availableNow``) and return the resulting table.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoevents.functions.columns import has_keyword, parse_event_time, parse_post_time, split_keywords
from geoevents.operators.aggregates import latest_per_key
from geoevents.operators.spatial import spatial_join
from geoevents.plans.common import (
    COUNTY_TAG,
    ZIP_TAG,
    county_index,
    prepared_posts,
    tag_incidents,
    tag_posts,
    zip_index,
)
from geoevents.plans.posts import DEFAULT_KEYWORD
from geoevents.plans.quality import version_order
from geoevents.plans.range_report import DEFAULT_RANGE, RangeQuery, range_rows
from geoevents.session import stream_glob, work_path
from geoevents.sources import tables as T
from geoevents.streaming.versioned import VersionedTable

# Buckets of the tables keyed by incident id; a batch rewrites those that it touches.
ID_BUCKETS = 32
# Lateness allowed to hourly keyword windows before they are final.
DEFAULT_LATENESS = "2 hours"


def report_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Crime report files as a stream with the raw report schema."""
    reader = spark.readStream.schema(T.CRIME_DDL)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def post_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Post files as a stream with the raw post schema."""
    reader = spark.readStream.schema(T.POST_DDL)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def _run(writer, available_now: bool = True):
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
    return query


def _paths(spark: SparkSession, name: str) -> tuple[str, str]:
    base = work_path(spark, name)
    return f"{base}/table", f"{base}/checkpoint"


# ------------------------------------------------------------------ appends


def append_job(stream: DataFrame, output: str, checkpoint: str, available_now: bool = True):
    """Append a stream's rows to a Parquet table, exactly once per micro-batch."""
    writer = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint).option(
        "path", output
    ).outputMode("append")
    return _run(writer, available_now)


def stream_prepare_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Tag arriving crime reports with their ZIP areas and append them to a table."""
    out, ckpt = _paths(spark, "stream_prepared_incidents")
    tagged = tag_incidents(report_stream(spark, stream_glob(folder, T.CRIME_REPORTS)), zip_index(spark, folder))
    append_job(tagged, out, ckpt)
    return spark.read.parquet(out)


def stream_prepare_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Tag arriving posts with their county and keywords and append them to a table."""
    out, ckpt = _paths(spark, "stream_prepared_posts")
    prepared = prepared_posts(post_stream(spark, stream_glob(folder, T.POSTS)), county_index(spark, folder))
    append_job(prepared, out, ckpt)
    return spark.read.parquet(out)


def range_alerts(reports: DataFrame, q: RangeQuery = DEFAULT_RANGE) -> DataFrame:
    """Reports inside the watched date range and box, as alert rows."""
    return range_rows(reports, q, keep=("id",)).select("id", "x", "y", "case_number", "date")


def stream_range_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Emit arriving crime reports inside the watched range and area."""
    out, ckpt = _paths(spark, "stream_range_alerts")
    append_job(range_alerts(report_stream(spark, stream_glob(folder, T.CRIME_REPORTS))), out, ckpt)
    return spark.read.parquet(out)


# ------------------------------------------------------------------ running counts


def running_counts_job(
    counts: DataFrame, keys: list[str], table: VersionedTable, checkpoint: str, available_now: bool = True
):
    """Merge an update-mode streaming count into a versioned table after every batch.

    Each batch carries the new totals of the keys it changed; the merge
    replaces those keys and keeps the rest.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        changed = batch.persist()
        new_keys = changed.select(*(F.col(k).alias(f"new_{k}") for k in keys))

        def replace(current: DataFrame) -> DataFrame:
            # A NULL key is a group of its own, so it has to equal itself here.
            same = reduce(and_, (current[k].eqNullSafe(new_keys[f"new_{k}"]) for k in keys))
            return current.join(new_keys, same, "left_anti").unionByName(changed)

        table.merge(batch_id, replace)
        changed.unpersist()

    writer = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(merge)
    )
    return _run(writer, available_now)


def _count_query(spark: SparkSession, name: str, counts: DataFrame, keys: list[str], schema: str) -> DataFrame:
    base = work_path(spark, name)
    table = VersionedTable(spark, f"{base}/table", schema)
    running_counts_job(counts, keys, table, f"{base}/checkpoint")
    return table.read()


def stream_incidents_per_zip(spark: SparkSession, folder: str) -> DataFrame:
    """Running count of arriving crime reports per ZIP area."""
    reports = report_stream(spark, stream_glob(folder, T.CRIME_REPORTS)).select("x", "y")
    tagged = spatial_join(reports, zip_index(spark, folder), "x", "y")
    counts = tagged.groupBy(F.col(T.ZIP_KEY).alias(ZIP_TAG)).agg(F.count(F.lit(1)).alias("count"))
    return _count_query(spark, "stream_incidents_per_zip", counts, [ZIP_TAG], "ZIPCode string, count bigint")


def stream_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Crime reports per incident day, late reports included, updated per batch."""
    reports = report_stream(spark, stream_glob(folder, T.CRIME_REPORTS)).select("date")
    t = parse_event_time("date")
    counts = (
        reports.where(t.isNotNull())
        .groupBy(F.to_date(t).alias("day"))
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return _count_query(spark, "stream_daily_counts", counts, ["day"], "day date, count bigint")


def stream_keyword_count_by_county(spark: SparkSession, folder: str, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """Running per-county count of arriving posts holding a keyword."""
    posts = post_stream(spark, stream_glob(folder, T.POSTS)).select("text", "Longitude", "Latitude")
    matching = posts.where(has_keyword(split_keywords("text"), keyword))
    tagged = tag_posts(matching, county_index(spark, folder))
    counts = tagged.groupBy(F.col(T.COUNTY_KEY).alias(COUNTY_TAG)).agg(F.count(F.lit(1)).alias("count"))
    return _count_query(
        spark, "stream_keyword_count_by_county", counts, [COUNTY_TAG], "CountyID string, count bigint"
    )


def stream_posts_per_county_name(spark: SparkSession, folder: str) -> DataFrame:
    """Running count of arriving posts per county name."""
    posts = post_stream(spark, stream_glob(folder, T.POSTS)).select("Longitude", "Latitude")
    tagged = tag_posts(posts, county_index(spark, folder))
    counts = tagged.groupBy(F.col(T.COUNTY_NAME).alias("County")).agg(F.count(F.lit(1)).alias("Count"))
    return _count_query(spark, "stream_posts_per_county_name", counts, ["County"], "County string, Count bigint")


def keyword_hourly_windows(
    posts: DataFrame, counties_index, keyword: str = DEFAULT_KEYWORD, lateness: str = DEFAULT_LATENESS
) -> DataFrame:
    """Hourly per-county counts of keyword posts, final once the watermark passes.

    Posts later than ``lateness`` behind the latest event time seen are
    dropped by the watermark; each window is emitted once, when final.
    """
    matching = posts.where(has_keyword(split_keywords("text"), keyword)).withColumn(
        "event_time", parse_post_time("Timestamp")
    ).where(F.col("event_time").isNotNull())
    tagged = tag_posts(matching.select("event_time", "Longitude", "Latitude"), counties_index)
    return (
        tagged.withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", "1 hour").alias("w"), F.col(T.COUNTY_KEY).alias(COUNTY_TAG))
        .agg(F.count(F.lit(1)).alias("count"))
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            COUNTY_TAG,
            "count",
        )
    )


def stream_keyword_hourly_windows(spark: SparkSession, folder: str, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """Final hourly per-county counts of posts holding a keyword, appended as windows close."""
    out, ckpt = _paths(spark, "stream_keyword_hourly_windows")
    windows = keyword_hourly_windows(post_stream(spark, stream_glob(folder, T.POSTS)), county_index(spark, folder), keyword)
    append_job(windows, out, ckpt)
    return spark.read.parquet(out)


# ------------------------------------------------------------------ upserts


LATEST_COLUMNS = ["id", "updated_on", "arrest", "primary_type", "x", "y"]
_LATEST_DDL = (
    "id bigint, updated_on string, arrest string, primary_type string, x string, y string, "
    "_ge_order struct<readable:boolean,t:timestamp>"
)


def latest_versions_job(reports: DataFrame, table: VersionedTable, checkpoint: str, available_now: bool = True):
    """Merge each batch into a table keyed by id, keeping each id's latest version.

    A stored row is replaced only by a row with a later ``updated_on``;
    unreadable times rank below readable ones.
    """
    slim = reports.select(*LATEST_COLUMNS).withColumn("_ge_order", version_order("updated_on"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        newest = latest_per_key(batch, "id", F.col("_ge_order")).persist()
        table.merge(
            batch_id,
            lambda current: latest_per_key(current.unionByName(newest), "id", F.col("_ge_order")),
            changed=newest,
        )
        newest.unpersist()

    writer = slim.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge)
    return _run(writer, available_now)


def stream_latest_incident_versions(spark: SparkSession, folder: str) -> DataFrame:
    """The latest version of every crime incident, maintained by upserting on id."""
    base = work_path(spark, "stream_latest_incidents")
    table = VersionedTable(spark, f"{base}/table", _LATEST_DDL, "id", ID_BUCKETS)
    latest_versions_job(report_stream(spark, stream_glob(folder, T.CRIME_REPORTS)), table, f"{base}/checkpoint")
    return table.read().select(*LATEST_COLUMNS)


_TAGGED_DDL = (
    "id bigint, updated_on string, arrest string, primary_type string, ZIPCode string, "
    "_ge_order struct<readable:boolean,t:timestamp>, _ge_version bigint"
)


def upsert_tagged_job(
    reports: DataFrame, zips_index, table: VersionedTable, checkpoint: str, available_now: bool = True
):
    """Merge report batches into the tagged table keyed by (id, ZIPCode).

    Per id, the version with the latest ``updated_on`` wins (ties broken by a
    hash of the row so one whole version is kept).  The winner's rows replace
    all rows of that id, including a marker row with a NULL ZIPCode when the
    point lies in no area, so an older tagged version cannot come back.
    """
    keyed = reports.withColumn("_ge_order", version_order("updated_on")).withColumn(
        "_ge_version", F.xxhash64(*[F.col(c) for c in T.CRIME_COLUMNS])
    )
    cols = ["id", "updated_on", "arrest", "primary_type", "_ge_order", "_ge_version"]
    rank = F.struct(F.col("_ge_order"), F.col("_ge_version"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        newest = latest_per_key(batch, "id", rank).persist()
        tagged = spatial_join(newest.select(*cols, "x", "y"), zips_index, "x", "y").select(
            *cols, F.col(T.ZIP_KEY).alias(ZIP_TAG)
        )
        untagged = newest.join(tagged.select("id").distinct(), "id", "left_anti").select(
            *cols, F.lit(None).cast("string").alias(ZIP_TAG)
        )
        incoming = tagged.unionByName(untagged)

        def apply(current: DataFrame) -> DataFrame:
            both = current.unionByName(incoming)
            winners = both.groupBy("id").agg(F.max(rank).alias("_ge_win"))
            return (
                both.join(winners, "id")
                .where(rank == F.col("_ge_win"))
                .drop("_ge_win")
                .dropDuplicates(["id", ZIP_TAG])
                .select("id", "updated_on", "arrest", "primary_type", ZIP_TAG, "_ge_order", "_ge_version")
            )

        table.merge(batch_id, apply, changed=newest)
        newest.unpersist()

    writer = keyed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge)
    return _run(writer, available_now)


def upsert_prepared_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """The tagged incident table after merging every report batch, newer versions winning."""
    base = work_path(spark, "upsert_prepared_incidents")
    table = VersionedTable(spark, f"{base}/table", _TAGGED_DDL, "id", ID_BUCKETS)
    upsert_tagged_job(
        report_stream(spark, stream_glob(folder, T.CRIME_REPORTS)), zip_index(spark, folder), table, f"{base}/checkpoint"
    )
    return table.read().where(F.col(ZIP_TAG).isNotNull()).select(
        "id", "updated_on", "arrest", "primary_type", ZIP_TAG
    )
