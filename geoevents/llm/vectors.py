"""Near-duplicate vectors by spherical-cap filters.

Filters are directions; a vector belongs to every filter whose direction it
comes closer to than a threshold.  Close vectors share filters, so only vectors
of the same filter are compared, exactly.  The directions are a product code:
each joins one word from a codebook for the first half of the dimensions with
one from a codebook for the second half.  That lets a vector find all of its
filters from the two sorted lists of half scores, without looking at the rest.

Some directions lie in few caps of one code, so several codes with rotations of
their own share the work.  In tests 99 % of the pairs at the threshold are found,
and closer pairs are missed even less.  No pair below the threshold is linked.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, LongType

from geoevents.llm.components import components, saved

COSINE = 0.95
# Product codes, filters that a vector belongs to in all of them together, and vectors that a filter
# holds, on average for directions spread evenly.
CODES, FILTERS, HELD = 8, 32, 64
# Larger filters are compared in chunks of so many vectors, in separate groups.
CHUNK = 512


@lru_cache(maxsize=32)
def _code(size: int, words: int, number: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A rotation, and the words for both halves of the turned dimensions."""
    rng = np.random.default_rng([size, words, number])
    rotation = np.linalg.qr(rng.normal(size=(size, size)))[0]
    halves = [rng.normal(size=(words, n)) for n in (size // 2, size - size // 2)]
    return rotation, *(h / np.linalg.norm(h, axis=1, keepdims=True) / np.sqrt(2) for h in halves)


@lru_cache(maxsize=32)
def _threshold(size: int, words: int) -> float:
    """The cosine that a random direction exceeds for ``FILTERS / CODES`` of a code's filters on average."""
    cosines = np.linspace(-1, 1, 200_001)
    density = np.maximum(1 - cosines**2, 0) ** ((size - 3) / 2)
    beyond = np.cumsum(density[::-1])[::-1] / density.sum()
    return float(cosines[np.searchsorted(-beyond, -min(0.5, FILTERS / CODES / words**2))])


def filters_of(vector: np.ndarray, words: int) -> np.ndarray:
    """Numbers of all filters whose direction scores the threshold or more with a unit vector, in order."""
    size, found = len(vector), []
    if size < 4:
        return np.array([size])
    least = _threshold(size, words)
    for number in range(CODES):
        rotation, first, second = _code(size, words, number)
        turned = rotation @ vector
        a, b = first @ turned[: size // 2], second @ turned[size // 2 :]
        order = np.argsort(-b)
        count = np.searchsorted(-b[order], a - least, "right")
        heads = np.flatnonzero(count)
        count = count[heads]
        tails = order[np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)]
        found.append((np.repeat(heads, count) * words + tails) * CODES + number)
    # Vectors of different lengths never share a filter.
    return np.sort(np.concatenate(found)) * 65536 + size % 65536


def _units(lists: pa.Array) -> list[np.ndarray]:
    """Unit vectors in double precision."""
    out = []
    for x in lists:
        v = x.values.to_numpy(zero_copy_only=False).astype(np.float64)
        v = v / np.abs(v).max()
        out.append(v / np.linalg.norm(v))
    return out


def _compare(table: pa.Table, cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of the vectors in one cell of a filter: id, vectors linked here first, and smallest id linked through others."""
    ids, times = table["id"].to_numpy(), table["times"].to_numpy()
    chunk, number = table["chunk"].to_numpy(), table["filter"][0].as_py()
    low, high = table["low"][0].as_py(), table["high"][0].as_py()
    units = np.stack(_units(table["vector"].combine_chunks()))
    linked = units @ units.T >= cosine
    np.fill_diagonal(linked, False)
    if low != high:
        linked &= chunk[:, None] != chunk[None, :]
    if not linked.any():
        return ids[:0], ids[:0], ids[:0]
    # A pair counts in the first of the filters that it shares.
    lists = table["filters"].combine_chunks()
    flat, owner = lists.flatten().to_numpy(), np.repeat(np.arange(len(ids)), lists.value_lengths().to_numpy())
    earlier = flat < number
    seen, place = np.unique(flat[earlier], return_inverse=True)
    member = np.zeros((len(ids), len(seen)), np.float32)
    member[owner[earlier], place] = 1
    fresh = linked & ~(member @ member.T > 0) if len(seen) else linked
    label = ids.copy()
    while True:
        least = np.minimum(label, np.where(linked, label[None, :], np.iinfo(np.int64).max).min(1))
        if (least == label).all():
            return ids, fresh @ times, label
        label = least


def near_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", cosine: float = COSINE) -> DataFrame:
    """(key, n_links, component_id, kept) for every row: links to other rows, and the smallest id that links lead to.

    Vectors that are null, empty or zero, or that hold null, infinite or undefined components, link with nothing;
    neither do vectors of different lengths.  Equal vectors are compared once.  Rows that repeat an id count as
    separate vectors.  Ids must be whole numbers; a row with a null id takes part and is never kept.
    """
    size = F.aggregate(vector, F.lit(0.0), lambda s, x: s + F.abs(x.cast("double")))
    usable = F.coalesce((size > 0) & (size < float("inf")), F.lit(False))
    rows = vectors.select(F.col(key).alias("id"), F.when(usable, F.col(vector)).alias("vector"))
    classes = saved(rows.where("vector is not null").groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("times")), "vector-classes")
    words = max(8, int(np.ceil(np.sqrt(FILTERS / CODES * classes.count() / HELD))))

    @arrow_udf(ArrayType(LongType()))
    def filters(lists: pa.Array) -> pa.Array:
        return pa.array([filters_of(v, words) for v in _units(lists)], pa.list_(pa.int64()))

    listed = saved(classes.where("id is not null").withColumn("filters", filters("vector")), "vector-filters")
    members = listed.withColumn("filter", F.explode("filters"))
    sizes = members.groupBy("filter").agg(F.count("*").alias("held")).where("held > 1")
    members = members.join(sizes, "filter").withColumn("chunks", F.ceil(F.col("held") / CHUNK).cast("int"))
    members = members.withColumn("chunk", F.pmod(F.xxhash64("id"), "chunks").cast("int"))
    cells = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))).select(
        "filter", F.least("chunk", "other").alias("low"), F.greatest("chunk", "other").alias("high"), "chunk", "id", "times", "vector", "filters")
    parts = max(int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")), CODES * words * words * HELD // 50_000)
    cells = cells.withColumn("part", F.pmod(F.xxhash64("filter", "low", "high"), F.lit(4 * parts)))

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("filter", "ascending"), ("low", "ascending"), ("high", "ascending")])
        marks = np.stack([table[c].to_numpy() for c in ("filter", "low", "high")])
        cuts = np.concatenate([[0], np.flatnonzero((marks[:, 1:] != marks[:, :-1]).any(0)) + 1, [table.num_rows]])
        found = [_compare(table.slice(a, b - a), cosine) for a, b in zip(cuts, cuts[1:]) if b - a > 1]
        columns = [np.concatenate([f[i] for f in found]) if found else np.zeros(0, np.int64) for i in range(3)]
        return pa.table(dict(zip(("id", "links", "label"), columns)))

    found = saved(cells.groupBy("part").applyInArrow(compare, "id long, links long, label long"), "vector-links")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = components(found.select(F.col("id").alias("a"), F.col("label").alias("b"))).withColumnRenamed("node", "id")
    named = classes.join(links, "id", "left").join(groups, "id", "left").select(
        "vector", (F.coalesce("links", F.lit(0)) + F.col("times") - 1).alias("n_links"), F.coalesce("component", "id").alias("component"))
    done = rows.join(named, "vector", "left")
    component = F.coalesce("component", "id")
    return done.select(F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(False)).alias("kept"))
