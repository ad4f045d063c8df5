"""Grouping operators: counts per key and period, trends, density, extent, top-k.

Each is a plain ``groupBy``/``agg`` so Spark combines partial counts on the
map side before the shuffle; nothing collects a group into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geoevents.functions.columns import month_label, period_label


def count_by_key(df: DataFrame, key: str | Column, name: str = "count", alias: str | None = None) -> DataFrame:
    """Rows per key value; NULL keys form their own group."""
    k = F.col(key) if isinstance(key, str) else key
    if alias:
        k = k.alias(alias)
    return df.groupBy(k).agg(F.count(F.lit(1)).alias(name))


def count_by_period(df: DataFrame, ts: str | Column, unit: str) -> DataFrame:
    """``TimePeriod, CrimeCount`` per year, month or day, ordered by period, NULL first.

    Years are integers; months and days are unpadded text, so ``2014-10``
    sorts before ``2014-2``.  Unreadable dates form one NULL period.
    """
    period = period_label(ts, unit).alias("TimePeriod")
    return (
        df.groupBy(period)
        .agg(F.count(F.lit(1)).alias("CrimeCount"))
        .orderBy(F.col("TimePeriod").asc_nulls_first())
    )


def monthly_trend(df: DataFrame, ts: str | Column, name: str = "count") -> DataFrame:
    """Rows per zero-padded ``yyyy-MM`` month in calendar order; empty months absent."""
    return (
        df.groupBy(month_label(ts).alias("month"))
        .agg(F.count(F.lit(1)).alias(name))
        .orderBy(F.col("month").asc_nulls_first())
    )


def point_density(df: DataFrame, x: str | Column, y: str | Column, cell: float) -> DataFrame:
    """Rows per square grid cell ``(floor(x / cell), floor(y / cell))``."""
    xc = F.col(x) if isinstance(x, str) else x
    yc = F.col(y) if isinstance(y, str) else y
    return df.groupBy(
        F.floor(xc / F.lit(cell)).cast("long").alias("cell_x"),
        F.floor(yc / F.lit(cell)).cast("long").alias("cell_y"),
    ).agg(F.count(F.lit(1)).alias("count"))


def extent(df: DataFrame, x: str | Column, y: str | Column, ts: str | Column) -> DataFrame:
    """One row with the least and greatest x, y and time."""
    xc = F.col(x) if isinstance(x, str) else x
    yc = F.col(y) if isinstance(y, str) else y
    tc = F.col(ts) if isinstance(ts, str) else ts
    return df.agg(
        F.min(xc).alias("minX"), F.max(xc).alias("maxX"),
        F.min(yc).alias("minY"), F.max(yc).alias("maxY"),
        F.min(tc).alias("minDate"), F.max(tc).alias("maxDate"),
    )


def top_k_per_group(
    counts: DataFrame, group: str, value: str, score: str, k: int, rank_name: str = "rank"
) -> DataFrame:
    """The ``k`` best rows of each group by score descending, then value ascending.

    The input is already aggregated (one row per group and value), so each
    window partition holds one group's distinct values, not its raw rows.
    """
    w = Window.partitionBy(group).orderBy(F.col(score).desc(), F.col(value).asc())
    return (
        counts.withColumn(rank_name, F.row_number().over(w).cast("int"))
        .where(F.col(rank_name) <= k)
        .select(group, rank_name, value, score)
    )


def table_diff(a: DataFrame, b: DataFrame, side_col: str = "side", names: tuple[str, str] = ("a", "b")) -> DataFrame:
    """Distinct rows found in only one of two tables, tagged with their side.

    Both tables are equal as sets exactly when the result is empty.  NULLs
    compare equal, as in ``EXCEPT``.
    """
    only_a = a.subtract(b).withColumn(side_col, F.lit(names[0]))
    only_b = b.subtract(a).withColumn(side_col, F.lit(names[1]))
    out = only_a.unionByName(only_b)
    return out.select(side_col, *a.columns)


def latest_per_key(df: DataFrame, key: str, order: Column) -> DataFrame:
    """One row per key: the row with the greatest ``order`` (ties: any one).

    A single ``max_by`` aggregate, so partial results combine before the
    shuffle even when one key holds a large share of the rows.
    """
    cols = df.columns
    packed = F.struct(*[F.col(c) for c in cols])
    return (
        df.groupBy(key)
        .agg(F.max_by(packed, order).alias("_ge_row"))
        .select(*[F.col("_ge_row")[c].alias(c) for c in cols])
    )
