"""Bounded-memory frequency sketches.

``heavy_hitters`` finds the elements held by at least a given share of rows
in one pass.  Each task counts the elements of its partition.  After every
batch of rows it takes as much from all counters as the allowed error lets it,
a fixed share of the rows seen so far, and drops those that reach zero (lossy
counting).  Few counters remain, whatever the number of elements per row.
Summaries are mergeable, so Spark sums them per element in an ordinary
aggregation, and the total error stays below ``error * N``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoevents.operators.components import saved

_SUMMARY_DDL = "element string, weight long, is_total boolean"


def _partition_summary(column: str, error: float, ignore: frozenset[str]):
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, taken = 0, 0
        counts: pd.Series | None = None
        for pdf in batches:
            rows += len(pdf)
            values = pdf[column].dropna().explode().dropna()
            if ignore:
                values = values[~values.isin(ignore)]
            vc = values.value_counts()
            counts = vc if counts is None else counts.add(vc, fill_value=0)
            allowed = int(error * rows) - taken
            if allowed:
                counts, taken = counts[counts > allowed] - allowed, taken + allowed
        out = []
        if counts is not None and len(counts):
            out.append(
                pd.DataFrame(
                    {"element": counts.index.astype(str), "weight": counts.values.astype("int64"), "is_total": False}
                )
            )
        out.append(pd.DataFrame({"element": [None], "weight": [rows], "is_total": [True]}))
        yield pd.concat(out, ignore_index=True)

    return summarise


def heavy_hitters(
    df: DataFrame,
    column: str,
    support: float,
    error: float,
    ignore: Iterable[str] = (),
    name: str = "keyword",
    count_name: str = "approx_posts",
) -> DataFrame:
    """Elements held by at least ``support`` of all rows, with estimated row counts.

    ``column`` is an array of distinct elements per row.  Every element held
    by ``support * N`` rows or more is reported; none held by fewer than
    ``(support - error) * N`` is; each estimate is within ``error * N / 2``.
    """
    summaries = df.select(column).mapInPandas(
        _partition_summary(column, error, frozenset(ignore)), _SUMMARY_DDL
    )
    merged = saved(summaries.groupBy("is_total", "element").agg(F.sum("weight").alias("weight")), "counters")
    total_row = merged.where(F.col("is_total")).agg(F.sum("weight")).first()
    n = int(total_row[0] or 0) if total_row else 0
    shift = error * n / 2.0
    threshold = support * n - shift
    return merged.where(~F.col("is_total") & (F.col("weight") + F.lit(shift) >= F.lit(threshold))).select(
        F.col("element").alias(name),
        F.round(F.col("weight") + F.lit(shift)).cast("long").alias(count_name),
    )
