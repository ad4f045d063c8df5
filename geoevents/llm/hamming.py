"""Exact nearest neighbours of binary codes by multi-index hashing.

A vector's code holds the signs of its components.  Codes are cut into segments,
each with a table from segment value to rows.  A search looks up all segment
values within a radius of the query's and verifies what it finds by the whole
distance; the radius grows, one segment at a time, until the k-th best distance
is so small that no row outside of what was looked up can beat or equal it.

The stated queries meet all rows in blocks: each task holds one share of the
rows and one block of the queries, and the best of all shares are merged.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows and queries that one task holds.
SHARE_ROWS, BLOCK_QUERIES = 50_000, 500
NEIGHBOURS = 10


def sign_bits(vector: str) -> Column:
    """Array of booleans, true for positive components; null for unusable vectors (null, empty, or with undefined parts)."""
    clean = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x))
    return F.when((F.size(vector) > 0) & clean, F.transform(vector, lambda x: x > 0))


def search_share(codes: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, k: int) -> list[tuple[int, int, int]]:
    """(query, neighbour, distance) of the k nearest other rows for each query; equal distances go to smaller ids.

    Codes are rows of bits.  All rows within the k-th distance are looked at, so ties are settled exactly.
    """
    bits, out = codes.shape[1], []
    order = np.argsort(ids, kind="stable")
    codes, ids = codes[order], ids[order]
    width = int(np.clip(np.log2(max(2, len(ids))), 4, 16))
    cuts = np.linspace(0, bits, max(1, round(bits / width)) + 1).astype(int)
    segments = list(zip(cuts, cuts[1:]))
    packed, packed_queries = np.packbits(codes, axis=1), np.packbits(queries, axis=1)
    tables, masks = [], []
    for a, b in segments:
        value = codes[:, a:b] @ (1 << np.arange(b - a))
        rows = np.argsort(value, kind="stable")
        tables.append((rows, np.concatenate([[0], np.cumsum(np.bincount(value, minlength=1 << (b - a)))])))
        masks.append([])
    values = [queries[:, a:b] @ (1 << np.arange(b - a)) for a, b in segments]
    for q, own in enumerate(query_ids.tolist()):
        seen = ids == own
        distance, found = np.zeros(0, np.int64), np.zeros(0, np.int64)
        steps = ((radius, s) for radius in range(max(b - a for a, b in segments) + 1) for s in range(len(segments)))
        for radius, s in steps:
            a, b = segments[s]
            if radius <= b - a:
                if len(masks[s]) == radius:
                    masks[s].append(np.array([sum(1 << i for i in flips) for flips in combinations(range(b - a), radius)]))
                rows, starts = tables[s]
                near = values[s][q] ^ masks[s][radius]
                begin, count = starts[near], starts[near + 1] - starts[near]
                hit = rows[np.arange(count.sum()) + np.repeat(begin - np.cumsum(count) + count, count)]
                hit = hit[~seen[hit]]
                seen[hit] = True
                distance = np.concatenate([distance, np.bitwise_count(packed[hit] ^ packed_queries[q]).sum(1, dtype=np.int64)])
                found = np.concatenate([found, hit])
            # Whatever was not looked up differs by more than this.
            covered = len(segments) * radius + s
            if (distance <= covered).sum() >= k:
                break
        best = np.lexsort((found, distance))[:k]
        out += zip([own] * len(best), ids[found[best]].tolist(), distance[best].tolist())
    return out


def nearest_codes(vectors: DataFrame, is_query: Column, key: str = "vec_id", vector: str = "embedding", k: int = NEIGHBOURS) -> DataFrame:
    """(query_id, rank, neighbour_id, distance): the k nearest other rows of every row that ``is_query`` picks.

    Unusable vectors are neither found nor searched for, and only codes of equal length are compared.  Rows with
    the query's own id don't count as neighbours.  Equal distances are ranked by id.  Rows with null ids are left out.
    """
    rows = vectors.select(F.col(key).alias("id"), sign_bits(vector).alias("bits"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    rows = rows.where("id is not null and bits is not null").withColumn("length", F.size("bits"))
    total, asked = rows.agg(F.count("*"), F.count_if("asks")).first()
    shares, blocks = -(-total // SHARE_ROWS) or 1, -(-asked // BLOCK_QUERIES) or 1
    deal = lambda n, seed: F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(n)).cast("int")
    stored = rows.withColumn("share", deal(shares, 1)).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).withColumn("asks", F.lit(False))
    asking = rows.where("asks").withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1)))).withColumn("block", deal(blocks, 2))

    def search(table: pa.Table) -> pa.Table:
        asks = table["asks"].to_numpy()
        bits = table["bits"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(table.num_rows, -1).astype(np.int64)
        ids = table["id"].to_numpy()
        ask, first = np.unique(ids[asks], return_index=True)
        found = search_share(bits[~asks], ids[~asks], bits[asks][first], ask, k) if len(ask) and not asks.all() else []
        return pa.table(dict(zip(("query_id", "neighbour_id", "distance"), np.array(found, np.int64).reshape(-1, 3).T)))

    cells = stored.unionByName(asking).groupBy("length", "share", "block")
    found = cells.applyInArrow(search, "query_id long, neighbour_id long, distance long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("distance", "neighbour_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "neighbour_id", "distance")
