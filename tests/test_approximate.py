"""Approximate queries against exact answers on the real tables."""

from collections import Counter

from pyspark.sql import functions as F

from geoevents.functions.columns import split_keywords
from geoevents.plans import posts
from geoevents.sources import tables as T


def test_heavy_hitters_on_posts(spark, sf001):
    got = {r["keyword"]: r["approx_posts"] for r in posts.approx_keyword_heavy_hitters(spark, sf001).collect()}
    rows = T.posts(spark, sf001).select(F.array_distinct(split_keywords("text")).alias("kw")).collect()
    n = len(rows)
    exact = Counter(k for r in rows for k in (r["kw"] or []) if k != "")
    for k, f in exact.items():
        if f >= 0.01 * n:
            assert k in got
    for k, est in got.items():
        assert exact[k] >= 0.005 * n
        assert abs(est - exact[k]) <= 0.001 * n


def test_typed_posts_quarantine_order(spark):
    # Made-up posts: each fails a different check; the first failing column is reported.
    rows = [
        (1, "2024-01-01 10:00:00", "a,b", "-100.5", "38.5", "en"),
        (2, "Tue Mar 05 14:02:11 +0000 2024", "a", "x", "y", "en"),
        (3, "2024-01-01 10:00:00", "a", "NaN", "38.5", "en"),
        (4, "2024-01-01 10:00:00", "a", "-100.5", "38.2N", "en"),
        (5, "2024-01-01 10:00:00", None, "-100.5", "38.5", "en"),
        (1, "2024-01-01 10:00:00", "a,b", "-100.5", "38.5", "en"),
    ]
    df = spark.createDataFrame(rows, T.POST_DDL)
    good, bad = posts.typed_posts_frames(df)
    assert [r["id"] for r in good.collect()] == [1]
    assert sorted(tuple(r) for r in bad.collect()) == [(2, "Timestamp"), (3, "Longitude"), (4, "Latitude"), (5, "text")]
