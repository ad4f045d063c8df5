"""Exact k-means over whole-number vectors, by dictionaries of subvectors.

Components are scaled and rounded down to whole numbers, so that sums and
distances are exact in any order.  Vectors are cut into pairs of components.
A chunk of vectors stores each pair of positions as a dictionary of its
distinct subvectors and one code per vector, which loses nothing.  A round
then measures each distinct subvector's distance to the centroids once, and a
vector's distances are sums looked up by its codes.  New centroids follow from
how often each cluster uses each subvector.

Only the centroids and their sums pass through the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoevents.llm.components import saved

CENTROIDS, ROUNDS, DIMENSIONS, STEPS = 16, 3, 64, 64
# Components of a subvector, and vectors that share one set of dictionaries.
WIDTH, CHUNK = 2, 1 << 16
# Larger whole numbers could overflow the 64-bit distances.
LARGEST = 1 << 26

_CHUNKS = "codes binary, sizes binary, entries binary"


def _encode(values: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """Codes by pair of positions and vector, the size of each dictionary, and all dictionaries' subvectors."""
    codes, sizes, entries = [], [], []
    for at in range(0, values.shape[1], WIDTH):
        keys = (values[:, at] << 32) + values[:, at + 1]
        distinct, code = np.unique(keys, return_inverse=True)
        second = distinct << 32 >> 32
        codes.append(code.astype(np.uint16))
        sizes.append(len(distinct))
        entries.append(np.stack([(distinct - second) >> 32, second], axis=1).astype(np.int32))
    return np.stack(codes).tobytes(), np.array(sizes, np.int32).tobytes(), np.concatenate(entries).tobytes()


def _dictionaries(codes: bytes, sizes: bytes, entries: bytes) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(codes of all vectors, distinct subvectors) for each pair of positions."""
    sizes = np.frombuffer(sizes, np.int32)
    codes = np.frombuffer(codes, np.uint16).reshape(len(sizes), -1)
    entries = np.frombuffer(entries, np.int32).reshape(-1, WIDTH).astype(np.int64)
    return zip(codes, np.split(entries, np.cumsum(sizes)[:-1]))


def nearest(chunk: tuple[bytes, bytes, bytes], centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centroid (of several the first) and its squared distance."""
    total = 0
    for i, (code, entries) in enumerate(_dictionaries(*chunk)):
        part = ((entries[:, None] - centroids[:, WIDTH * i : WIDTH * (i + 1)]) ** 2).sum(2)
        total = total + part[code]
    cluster = total.argmin(1)
    return cluster, total[np.arange(len(cluster)), cluster]


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, tuple[bytes, bytes, bytes]]]:
    for batch in batches:
        for i, chunk in enumerate(zip(*(c.to_pylist() for c in batch.columns[1:]))):
            yield batch.column(0)[i].values, chunk


def whole_vectors(vectors: DataFrame, key: str, vector: str, dimensions: int = DIMENSIONS, steps: int = STEPS) -> DataFrame:
    """(key, values): the usable vectors with each component x as the whole number floor(steps * x)."""
    values = F.transform(F.col(vector), lambda x: F.floor(x.cast("double") * steps))
    usable = (F.size(vector) == dimensions) & F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double") * steps) < LARGEST, F.lit(False)))
    return vectors.where(usable).select(key, values.alias("values"))


def encoded(whole: DataFrame, key: str) -> DataFrame:
    """The vectors in chunks: their keys, codes and dictionaries."""
    kind = whole.schema[key].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def chunk() -> pa.RecordBatch:
            table = pa.Table.from_batches(held).combine_chunks()
            keys, values = table.column(0).combine_chunks(), table.column(1).combine_chunks()
            keys, values = (c.chunk(0) if isinstance(c, pa.ChunkedArray) else c for c in (keys, values))
            columns = _encode(values.flatten().to_numpy().reshape(len(values), -1))
            ids = pa.ListArray.from_arrays(np.array([0, len(keys)], np.int32), keys)
            return pa.record_batch([ids, *(pa.array([c], pa.binary()) for c in columns)], names=["keys", "codes", "sizes", "entries"])

        held, size = [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, CHUNK):
                part = batch.slice(at, CHUNK)
                if size + part.num_rows > CHUNK:
                    yield chunk()
                    held, size = [], 0
                held.append(part)
                size += part.num_rows
        if size:
            yield chunk()

    return whole.mapInArrow(encode, f"keys array<{kind}>, {_CHUNKS}")


def _moved(chunks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: the mean of each one's vectors, rounded down; those without vectors stay."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(centroids)
        total, members = np.zeros(centroids.shape, np.int64), np.zeros(k, np.int64)
        for _, chunk in _chunks(batches):
            cluster, _ = nearest(chunk, centroids)
            members += np.bincount(cluster, minlength=k)
            for i, (code, entries) in enumerate(_dictionaries(*chunk)):
                uses = np.bincount(code.astype(np.int64) * k + cluster, minlength=len(entries) * k).reshape(-1, k)
                total[:, WIDTH * i : WIDTH * (i + 1)] += uses.T @ entries
        place = np.arange(total.size)
        yield pa.record_batch({"place": place, "total": total.ravel(), "members": members[place // centroids.shape[1]]})

    found = chunks.mapInArrow(sums, "place long, total long, members long").groupBy("place").agg(F.sum("total"), F.sum("members")).collect()
    moved = centroids.ravel().copy()
    for place, total, members in found:
        if members:
            moved[place] = total // members
    return moved.reshape(centroids.shape)


def cluster_vectors(
    vectors: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    centroids: int = CENTROIDS,
    rounds: int = ROUNDS,
    dimensions: int = DIMENSIONS,
    steps: int = STEPS,
    seed: int = 1,
) -> DataFrame:
    """(key, cluster, distance, cluster_inertia, inertia, centroid_sha256) for every usable vector.

    Left out are vectors that are null, have another number of components than ``dimensions`` (an even number), or
    hold a component that is null, not finite or 2**26 or more after scaling.  The first centroids are the vectors whose
    SHA-256 of ``seed:key`` is smallest; rows that repeat a key count each on its own, and rows without a key come last.
    With fewer vectors than ``centroids`` there are as many clusters as vectors, and an empty table gives an empty result.
    Distances are squared; a vector equally near to several centroids belongs to the first.
    """
    spark, whole = vectors.sparkSession, whole_vectors(vectors, key, vector, dimensions, steps)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")), 256)
    first = whole.orderBy(order.asc_nulls_last(), "values").limit(centroids).select("values").collect()
    at = np.array([r["values"] for r in first], np.int64).reshape(-1, dimensions)
    chunks = saved(encoded(whole, key), "vector-chunks")
    for _ in range(rounds if len(at) else 0):
        at = _moved(chunks, at)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, chunk in _chunks(batches):
            cluster, distance = nearest(chunk, at)
            yield pa.record_batch([keys, pa.array(cluster.astype(np.int32)), pa.array(distance)], names=["key", "cluster", "distance"])

    kind = whole.schema[key].dataType.simpleString()
    assigned = saved(chunks.mapInArrow(assign, f"key {kind}, cluster int, distance long"), "clusters")
    sums = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in at.tolist()]
    about = [(c, s, sum(sums.values()), digests[c]) for c, s in sums.items()]
    about = spark.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    # One row per centroid.
    joined = assigned.join(F.broadcast(about), "cluster")
    return joined.select(F.col("key").alias(key), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
