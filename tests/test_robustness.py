"""Repeated polygons, empty layers, frequent words among many, strict text reading and NULL groups."""

import random
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from geoevents.functions.columns import finite_double, parse_event_time, parse_post_time
from geoevents.operators.sketches import heavy_hitters
from geoevents.operators.spatial import build_polygon_index
from geoevents.plans.arrest import usable_rows
from geoevents.session import checkpoint_root
from geoevents.streaming.jobs import running_counts_job
from geoevents.streaming.versioned import VersionedTable

GEOMETRY = "struct<xmin:double,ymin:double,xmax:double,ymax:double,rings:array<array<struct<x:double,y:double>>>>"


def square(x, y, side):
    return (x, y, x + side, y + side, [[(x, y), (x + side, y), (x + side, y + side), (x, y + side), (x, y)]])


def test_repeated_polygon_rows_keep_their_edges(spark):
    def edges(rows):
        index = build_polygon_index(spark.createDataFrame(rows, f"name string, geometry {GEOMETRY}"), ["name"])
        return sorted(str(r) for r in index.cells.collect())

    once = edges([("a", square(0.1, 0.1, 3.0))])
    assert edges([("a", square(0.1, 0.1, 3.0))] * 2) == sorted(once * 2)


def test_frequent_word_among_evenly_spread_ones(spark):
    rng, n = random.Random(4), 20_000
    rows = [([*{f"w{rng.randrange(4000)}" for _ in range(20)}, *(["often"] if i % 77 == 0 else [])],) for i in range(n)]
    got = heavy_hitters(spark.createDataFrame(rows, "words array<string>"), "words", 0.01, 0.001).collect()
    assert [r[0] for r in got] == ["often"]
    assert abs(got[0][1] - sum(i % 77 == 0 for i in range(n))) <= 0.001 * n


def test_text_is_read_strictly(spark):
    rows = spark.createDataFrame([("38.2d", "01/02/2020 01:00:00 am"), ("0x1p3", "01/02/2020 01:00:00 pM"), (" -1.5e1 ", "01/02/2020 01:00:00 PM")], "x string, t string")
    got = rows.select(finite_double("x"), F.date_format(parse_event_time("t"), "HH")).collect()
    assert [tuple(r) for r in got] == [(None, None), (None, None), (-15.0, "13")]


def test_cluster_needs_a_shared_folder():
    context = SimpleNamespace(master="spark://host:7077", getCheckpointDir=lambda: None)
    session = SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda *_: None))
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(session)


def test_null_group_is_replaced_in_later_batches(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/table", "k string, n long")
    for batch in range(2):
        spark.createDataFrame([(None,), ("a",)], "k string").write.mode("append").parquet(f"{scratch}/in")
        counts = spark.readStream.schema("k string").parquet(f"{scratch}/in").groupBy("k").agg(F.count("*").alias("n"))
        running_counts_job(counts, ["k"], table, f"{scratch}/checkpoint")
    got = {r.k: r.n for r in table.read().collect()}
    assert table.read().count() == 2 and got[None] == got["a"] == 2


def test_delays_do_not_depend_on_the_time_zone(spark):
    # Times around both clock changes of the year in Chicago, one of which does not exist there.
    times = ["03/08/2020 01:30:00 AM", "03/08/2020 02:30:00 AM", "03/08/2020 03:30:00 AM", "11/01/2020 01:30:00 AM", "11/01/2020 12:30:00 PM"]
    rows = spark.createDataFrame(list(zip(times, times[1:])), "a string, b string")
    delay = F.unix_timestamp(parse_event_time("b")) - F.unix_timestamp(parse_event_time("a"))
    spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
    try:
        got = [tuple(r) for r in rows.select(delay, F.hour(parse_event_time("b"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [(3600, 2), (3600, 3), (238 * 86400 - 7200, 1), (39600, 12)]


def test_post_times_are_utc_in_any_session(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
        rows = spark.createDataFrame([("2024-03-10 02:30:00",), ("2024-03-10 02:30:00 +05:00",), ("2024-3-10 02:30:00",), (None,)], "t string")
        got = [r.s for r in rows.select(F.unix_seconds(parse_post_time("t")).alias("s")).collect()]
        assert got == [1710037800, None, None, None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
