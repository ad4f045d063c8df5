"""Streaming jobs: a stop and restart neither loses nor repeats rows."""

import os
from collections import Counter

from pyspark.sql import functions as F

from geoevents.plans.common import tag_incidents, zip_index
from geoevents.sources import tables as T
from geoevents.streaming import jobs as S
from geoevents.streaming.versioned import VersionedTable


def _split_into_files(spark, folder, target, parts):
    """Write the report table as ``parts`` files; return the file names in order."""
    df = T.crime_reports(spark, folder).withColumn("_part", F.abs(F.xxhash64("id", "updated_on", "x")) % parts)
    df.write.partitionBy("_part").parquet(os.path.join(target, "staged"))
    return [os.path.join(target, "staged", f"_part={i}") for i in range(parts)]


def _link(files, source):
    os.makedirs(source, exist_ok=True)
    for d in files:
        part = os.path.basename(d).split("=")[1]
        for name in os.listdir(d):
            if name.endswith(".parquet"):
                os.link(os.path.join(d, name), os.path.join(source, f"{int(part):03d}-{name}"))


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_append_resumes_without_loss_or_repeats(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    files = _split_into_files(spark, folder, scratch, 4)
    source, out, ckpt = (os.path.join(scratch, n) for n in ("source", "out", "ckpt"))
    _link(files[:2], source)
    idx = zip_index(spark, folder)
    S.append_job(tag_incidents(S.report_stream(spark, source, files_per_batch=1), idx), out, ckpt)
    _link(files[2:], source)
    S.append_job(tag_incidents(S.report_stream(spark, source, files_per_batch=1), idx), out, ckpt)
    got = spark.read.parquet(out)
    want = tag_incidents(T.crime_reports(spark, folder), idx)
    assert _rows(got.select(*want.columns)) == _rows(want)


def test_running_counts_resume_and_replays_change_nothing(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    files = _split_into_files(spark, folder, scratch, 3)
    source, ckpt = os.path.join(scratch, "source"), os.path.join(scratch, "ckpt")
    table = VersionedTable(spark, os.path.join(scratch, "table"), "day date, count bigint")

    def counts():
        t = S.report_stream(spark, source, files_per_batch=1).select(
            F.try_to_timestamp("date", F.lit("MM/dd/yyyy hh:mm:ss a")).alias("t")
        )
        return t.where("t IS NOT NULL").groupBy(F.to_date("t").alias("day")).agg(F.count(F.lit(1)).alias("count"))

    _link(files[:1], source)
    S.running_counts_job(counts(), ["day"], table, ckpt)
    _link(files[1:], source)
    S.running_counts_job(counts(), ["day"], table, ckpt)
    before = _rows(table.read())
    # Re-applying an already committed batch is ignored.
    table.merge(0, lambda current: current.limit(0))
    assert _rows(table.read()) == before
    t = T.crime_reports(spark, folder).select(F.try_to_timestamp("date", F.lit("MM/dd/yyyy hh:mm:ss a")).alias("t"))
    want = t.where("t IS NOT NULL").groupBy(F.to_date("t").alias("day")).count()
    assert before == _rows(want.select("day", "count"))


def test_latest_versions_upsert_keeps_newest(spark, scratch):
    # Made-up reports: id 1 revised, the older version arriving last.
    cols = T.CRIME_COLUMNS
    base = {c: None for c in cols}
    def report(i, updated, arrest):
        row = dict(base, id=i, updated_on=updated, arrest=arrest, x="1", y="1")
        return tuple(row[c] for c in cols)
    batches = [
        [report(1, "02/01/2020 10:00:00 AM", "true"), report(2, "01/01/2020 10:00:00 AM", "false")],
        [report(1, "01/01/2020 10:00:00 AM", "false"), report(2, "junk", "true")],
    ]
    source, ckpt = os.path.join(scratch, "source"), os.path.join(scratch, "ckpt")
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, T.CRIME_DDL).coalesce(1).write.parquet(os.path.join(source, f"b{i}"))
    table = VersionedTable(spark, os.path.join(scratch, "table"), S._LATEST_DDL, "id", 4)
    stream = spark.readStream.schema(T.CRIME_DDL).option("maxFilesPerTrigger", 1).parquet(os.path.join(source, "*"))
    S.latest_versions_job(stream, table, ckpt)
    got = {r["id"]: (r["updated_on"], r["arrest"]) for r in table.read().collect()}
    assert got == {1: ("02/01/2020 10:00:00 AM", "true"), 2: ("01/01/2020 10:00:00 AM", "false")}


def test_merge_rewrites_only_the_buckets_of_its_keys(spark, scratch):
    table = VersionedTable(spark, os.path.join(scratch, "table"), "id long, n int", "id", 8)

    def upsert(batch_id, rows):
        new = spark.createDataFrame(rows, "id long, n int")
        table.merge(batch_id, lambda current: current.join(new, "id", "left_anti").unionByName(new), changed=new)
        return table.bucket_paths()

    first = upsert(0, [(i, 0) for i in range(100)])
    second = upsert(1, [(7, 1)])
    assert len(first) == 8 and [first[b] == second[b] for b in first].count(False) == 1
    assert upsert(1, [(8, 5)]) == second
    third = upsert(2, [(7, 2)])
    replaced = {first[b] for b in first} - set(second.values())
    assert not any(map(os.path.exists, replaced)) and all(map(os.path.exists, [*second.values(), *third.values()]))
    again = VersionedTable(spark, os.path.join(scratch, "table"), "id long, n int", "id", 8)
    assert _rows(again.read()) == Counter([(i, 2 if i == 7 else 0) for i in range(100)])
