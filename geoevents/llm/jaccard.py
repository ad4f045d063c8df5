"""Near-duplicate documents by the exact Jaccard similarity of their word shingles.

1. All blocks of documents ask how often each of their shingles occurs.  A set
   can only have a partner if enough of its shingles occur elsewhere, which
   leaves few sets.  Equal sets form one class and are searched once.
2. Inverted lists hold, for the rarest shingles of each set, the set's size and
   the shingle's position in rarity order.  Positions and sizes that leave too
   few common shingles are skipped before any set is read.
3. Each list first compares its sets with its first and its last one only.  What
   links to such a set takes over its answers, its class of connected sets, so
   later only pairs from different classes are compared, until none is left.
4. The classes are exact, and no link leaves its class.  To count the links, each
   class compares all its sets with each other.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import LongType

from geoevents.llm.blocks import answers_of, ask, in_blocks, pack, text_runs, unpack
from geoevents.llm.components import components, saved
from geoevents.llm.words import distinct, mix, split_words, window_hashes

SHINGLE = 5
# Sets link when 100 * common >= PERCENT * all of both.
PERCENT = 75
# Links are counted between chunks of a group, of so many sets and shingles at most on average, over so many
# shingles at a time.
CHUNK, CHUNK_SHINGLES, SPAN = 512, 1 << 19, 4096


def _sets(table: pa.Table, text: str, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of a block's texts, sorted within each text, and how many each text has."""
    parts, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for a, b, offsets, data in text_runs(table, text):
        words = split_words(offsets, data, lower=True)
        h, first = window_hashes(words, size, short=True)
        owner = words.text[first]
        ends = np.cumsum(np.bincount(owner, minlength=b - a))
        for s, e in zip((ends - np.diff(ends, prepend=0)).tolist(), ends.tolist()):
            h[s:e].sort()
        keep = np.ones(len(h), bool)
        keep[1:] = (h[1:] != h[:-1]) | (owner[1:] != owner[:-1])
        parts.append(h[keep])
        counts.append(np.bincount(owner[keep], minlength=b - a))
    return np.concatenate(parts), np.concatenate(counts)


def _frequency(values: np.ndarray, run: np.ndarray) -> np.ndarray:
    """0 for a hash of one document, else a class that grows with the number of documents."""
    total = np.bincount(run, weights=values.astype(np.float64))
    return np.where(total > 1, np.minimum(255, 1 + 4 * np.log2(np.maximum(total, 1))), 0).astype(np.uint8)[run]


def shingle_sets(docs: DataFrame, key: str, text: str, size: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """Per document: (key, n, d1, d2, shared, prefix).

    ``n`` is the size of its set and (d1, d2) a digest of it.  ``shared`` packs the hashes that other documents
    have too, and ``prefix`` lists those that every partner must share one of, rarest first; both are null for
    sets without possible partners and for repeats within a block.
    """
    blocks, block, count = in_blocks(docs.select(key, text), key, text)

    def question(table: pa.Table):
        hashes = np.sort(_sets(table, text, size)[0])
        first = np.flatnonzero(np.diff(hashes, prepend=hashes[:1] ^ np.uint64(1)))
        return hashes[first], np.diff(np.append(first, len(hashes)))

    def describe(table: pa.Table, answers: pa.Table) -> pa.Table:
        hashes, counts = _sets(table, text, size)
        common = answers_of(answers)
        rarity = common[np.searchsorted(distinct(hashes), hashes)] if len(hashes) else common
        ends = np.cumsum(counts)
        sums = [np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes ^ np.uint64(seed)), dtype=np.uint64)]) for seed in (1, 2)]
        digests = [(s[ends] - s[ends - counts]).view(np.int64) for s in sums]
        shared, prefix, seen = [], [], set()
        for end, n, d in zip(ends.tolist(), counts.tolist(), zip(*(x.tolist() for x in digests))):
            mine, rare = hashes[end - n : end], rarity[end - n : end]
            found = rare > 0
            alone, need = n - int(found.sum()), -(-percent * n // 100)
            if not n or n - alone < need or d in seen:
                shared.append(None)
                prefix.append(None)
                continue
            seen.add(d)
            mine, rare = mine[found], rare[found]
            shared.append(pack(mine, True))
            prefix.append(mine[np.argsort(rare, kind="stable")][: n - need + 1 - alone].view(np.int64))
        return pa.table([table[key], pa.array(counts, pa.int64()), *map(pa.array, digests), pa.array(shared, pa.binary()), pa.array(prefix, pa.list_(pa.int64()))], names=[key, "n", "d1", "d2", "shared", "prefix"])

    answers = ask(blocks, block, count, question, _frequency)
    schema = f"`{key}` {docs.schema[key].dataType.simpleString()}, n long, d1 long, d2 long, shared binary, prefix array<long>"
    return blocks.groupBy(block).cogroup(answers.groupBy("owner")).applyInArrow(describe, schema)


@pandas_udf(LongType())
def _common(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([len(np.intersect1d(unpack(x, True), unpack(y, True), assume_unique=True)) for x, y in zip(a, b)], dtype="int64")


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs (a, b) of set numbers that link."""
    left = sets.select(F.col("id").alias("a"), F.col("n").alias("n_a"), F.col("shared").alias("shared_a"))
    right = sets.select(F.col("id").alias("b"), F.col("n").alias("n_b"), F.col("shared").alias("shared_b"))
    both = pairs.join(left, "a").join(right, "b").withColumn("common", _common("shared_a", "shared_b"))
    return both.where(F.col("common") * 100 >= percent * (F.col("n_a") + F.col("n_b") - F.col("common"))).select("a", "b")


def _possible(x: str, y: str, percent: int) -> F.Column:
    """Whether list entries (n, position) of two sets leave room for enough common shingles."""
    n_x, n_y = F.col(f"{x}.n"), F.col(f"{y}.n")
    room = F.least(n_x - F.col(f"{x}.position"), n_y - F.col(f"{y}.position"))
    return room * 100 >= percent * (n_x + n_y - room)


def _links_in(cell: pa.Table, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Of the sets in one cell of a group: id, and how many documents with another set link here."""
    ids, n, copies, chunk = (cell[c].to_numpy() for c in ("id", "n", "copies", "chunk"))
    x, y = (np.flatnonzero(chunk == cell[c][0].as_py()) for c in ("low", "high"))
    sets = [unpack(s, True) for s in cell["shared"].to_pylist()]
    _, place, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner, several = np.repeat(np.arange(len(ids)), [len(s) for s in sets]), held > 1
    found = np.flatnonzero(several[place])
    found = found[np.argsort(place[found], kind="stable")]
    owner, place = owner[found], (np.cumsum(several) - 1)[place[found]]
    common = np.zeros((len(x), len(y)))
    for start in range(0, int(several.sum()), SPAN):
        a, b = np.searchsorted(place, (start, start + SPAN))
        member = np.zeros((len(ids), place[b - 1] - start + 1), np.float32)
        member[owner[a:b], place[a:b] - start] = 1
        common += member[x] @ member[y].T
    linked = common * (100 + percent) >= percent * (n[x][:, None] + n[y])
    links = np.zeros(len(ids), np.int64)
    if cell["low"][0] == cell["high"][0]:
        np.fill_diagonal(linked, False)
    else:
        links[y] = copies[x] @ linked
    links[x] = linked @ copies[y]
    return ids, links


def _link_counts(groups: DataFrame, searched: DataFrame, percent: int) -> DataFrame:
    """(id, links) for every set of the groups: how many documents with another set it links with.

    Links never leave a group, so each group compares all its sets.  Large groups are dealt into chunks, and
    each two chunks meet in a cell of their own.  Pairs are counted where they are found and never become rows.
    """
    members = groups.withColumnRenamed("node", "id").join(searched.select("id", "n", "copies"), "id")
    sizes = members.groupBy("component").agg(F.ceil(F.greatest(F.count("*") / CHUNK, F.sum("n") / CHUNK_SHINGLES)).cast("int").alias("chunks"))
    members = saved(members.join(sizes, "component"), "group-members")
    shingles = members.agg(F.sum(F.col("n") * F.col("chunks"))).first()[0] or 0
    parts = max(4 * int(groups.sparkSession.conf.get("spark.sql.shuffle.partitions")), shingles // CHUNK_SHINGLES)
    cells = members.join(searched.select("id", "shared"), "id").withColumn("chunk", F.pmod(F.xxhash64("id"), "chunks").cast("int"))
    cells = cells.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))).select(
        "component", F.least("chunk", "other").alias("low"), F.greatest("chunk", "other").alias("high"), "chunk", "id", "n", "copies", "shared")
    cells = cells.withColumn("part", F.pmod(F.xxhash64("component", "low", "high"), F.lit(parts)))

    def count(table: pa.Table) -> pa.Table:
        table = table.sort_by([("component", "ascending"), ("low", "ascending"), ("high", "ascending")]).combine_chunks()
        marks = np.stack([table[c].to_numpy() for c in ("component", "low", "high")])
        cuts = np.concatenate([[0], np.flatnonzero((marks[:, 1:] != marks[:, :-1]).any(0)) + 1, [table.num_rows]])
        found = [_links_in(table.slice(a, b - a), percent) for a, b in zip(cuts, cuts[1:])]
        return pa.table({name: np.concatenate([f[i] for f in found]) for i, name in enumerate(("id", "links"))})

    return cells.groupBy("part").applyInArrow(count, "id long, links long").groupBy("id").agg(F.sum("links").alias("links"))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = SHINGLE, percent: int = PERCENT, links: bool = False) -> DataFrame:
    """(key, n_shingles, component_id) for every row: the smallest id that links lead to, its own included.

    With ``links`` there is a further column ``n_links``: how many other rows the row links with, equal texts included.

    Words are folded from A-Z to a-z.  A text with fewer than ``size`` words is one shingle; null, empty and
    blank texts have none and link with nothing.  Rows that repeat an id are compared each with its own text.  A row with a
    null id takes part, and has a null component if only such rows are linked.
    """
    sets = shingle_sets(docs, key, text, size, percent).withColumnRenamed(key, "least")
    sets = saved(sets.withColumn("id", F.monotonically_increasing_id()), "shingle-sets")
    known = ["d1", "d2", "n"]
    # A class goes by the number of one of its rows, so that it is searched whatever ids its rows have.
    classes = sets.where("n > 0").groupBy(*known).agg(
        F.min("least").alias("least"), F.min(F.when(F.col("shared").isNotNull(), F.col("id"))).alias("id"), F.count("*").alias("copies"))
    classes = saved(classes, "shingle-classes")
    searched = sets.select("id", "n", "shared", "prefix", F.size("prefix").alias("listed")).join(classes.where("id is not null").select("id", "least", "copies"), "id")
    searched = saved(searched, "searched-sets")
    # Position in rarity order; hashes of one document only come first.
    lists = searched.select("id", "least", "n", F.posexplode("prefix").alias("place", "hash"), "listed").select(
        "hash", "id", "least", F.struct("n", (F.col("n") - F.ceil(F.col("n") * percent / 100) + 1 - F.col("listed") + F.col("place")).alias("position")).alias("at"))
    # The smallest document id comes first: originals mostly precede their copies, and link with more of them.
    entry = F.struct("least", "id", "at")
    ends = lists.groupBy("hash").agg(F.min(entry).alias("low"), F.max(entry).alias("high")).where("low.id != high.id")
    met = lists.join(ends, "hash")
    near = [met.where((F.col("id") != F.col(f"{end}.id")) & _possible("at", f"{end}.at", percent)).select(F.col("id").alias("a"), F.col(f"{end}.id").alias("b")) for end in ("low", "high")]
    near = saved(_verified(near[0].union(near[1]).distinct(), searched, percent), "near-links")
    groups = components(near)
    # Classes of the sets so far; a list is looked through again only if it still holds several.
    named = lists.join(groups.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    mixed = named.groupBy("hash").agg(F.min("component").alias("c1"), F.max("component").alias("c2"), F.count("*").alias("m")).where("c1 < c2 and m > 2").select("hash")
    named = named.join(mixed, "hash")
    x, y = named.alias("x"), named.alias("y")
    cross = x.join(y, (F.col("x.hash") == F.col("y.hash")) & (F.col("x.component") < F.col("y.component")) & _possible("x.at", "y.at", percent))
    more = _verified(cross.select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct(), searched, percent)
    groups = components(near.union(more))
    linked = groups.withColumnRenamed("node", "id").join(classes.where("id is not null").select("id", "least"), "id")
    least = linked.groupBy("component").agg(F.min("least").alias("smallest"))
    named = classes.join(linked.select("id", "component").join(least, "component"), "id", "left")
    columns = [F.when(F.col("component").isNull(), F.col("least")).otherwise(F.col("smallest")).alias("component_id")]
    if links:
        named = named.join(_link_counts(groups, searched, percent), "id", "left")
        columns.append((F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    found = sets.select(F.col("least").alias("own"), *known).join(named.select(*known, *columns), known, "left")
    component = F.when(F.col("n") == 0, F.col("own")).otherwise(F.col("component_id")).alias("component_id")
    counts = [F.coalesce("n_links", F.lit(0)).alias("n_links")] if links else []
    return found.select(F.col("own").alias(key), F.col("n").alias("n_shingles"), component, *counts)
