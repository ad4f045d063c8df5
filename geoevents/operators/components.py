"""Connected components of a link table, and tables kept between steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoevents.session import work_path


def saved(df: DataFrame, name: str) -> DataFrame:
    """The table written to the session's shared work folder and read again, so that later steps don't repeat it."""
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b): the smallest node that links lead to.

    Alternates two steps until nothing changes: each node passes the smallest node it knows to its larger
    neighbours, then to its smaller ones.  The link count never grows, and a node with very many links is
    only ever reduced by a minimum and joined, so no task gathers its neighbours.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    edges, before = saved(edges, "links"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
        before = state
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("via"), F.least("a", "low").alias("low"))
        larger = edges.join(least, edges.b == least.via).select("a", F.col("low").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("via"), "low")
        smaller = larger.join(least, larger.a == least.via)
        edges = saved(
            smaller.select("a", F.col("low").alias("b")).union(smaller.select(F.col("b").alias("a"), "low")).where("a > b").distinct(), "links"
        )
