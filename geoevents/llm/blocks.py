"""Questions about every hash of a corpus, answered without moving the hashes as rows.

Documents are dealt into blocks of bounded size.  Each block sends its distinct
hashes, sorted and packed, to buckets of the hash range; a bucket compares what
all blocks sent and answers each of them with one byte per hash, in the order
sent.  A hash that occurs in a third of all documents therefore costs one entry
per block, never one per document, and no task holds more than a block or a
bucket.  Blocks and answers depend on the rows alone, so a lost task can be
repeated anywhere.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Text bytes in a block: its arrays then take about 100 MB in a Python worker.
BLOCK_BYTES = 4 << 20


def fresh_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until the table has no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def partitions_for(df: DataFrame, column: str, size: int = BLOCK_BYTES) -> int:
    """How many partitions hold at most about ``size`` bytes of a text column each."""
    total = df.agg(F.sum(F.octet_length(column))).first()[0] or 0
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-total // size))


def in_blocks(docs: DataFrame, key: str, text: str) -> tuple[DataFrame, str, int]:
    """The table dealt into blocks by the content of its rows, the block column's name, and the number of blocks."""
    count, block = partitions_for(docs, text), fresh_name(docs, "block")
    dealt = docs.withColumn(block, F.pmod(F.xxhash64(key, text), F.lit(count)).cast("int"))
    return dealt.repartition(count, block), block, count


def pack(values: np.ndarray, ordered: bool = False) -> bytes:
    """64-bit values as eight byte planes, which Spark's compression shrinks; ``ordered`` stores differences."""
    values = np.ascontiguousarray(values).view(np.uint64)
    if ordered and len(values):
        values = np.concatenate([values[:1], np.diff(values)])
    return values.view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(data: bytes, ordered: bool = False) -> np.ndarray:
    values = np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view(np.uint64).ravel()
    return np.cumsum(values, dtype=np.uint64) if ordered else values


def ask(
    blocks: DataFrame,
    block: str,
    count: int,
    question: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]],
    answer: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> DataFrame:
    """Ask all blocks' hashes at once; returns rows of (owner, bucket, answers) for ``answers_of``.

    ``question`` gives a block's distinct sorted hashes and a 64-bit value for each.  ``answer`` gets all
    values sent for a run of equal hashes (values, and the index of each one's run) and returns one byte each.
    """

    def send(table: pa.Table) -> pa.Table:
        keys, values = question(table)
        bucket = ((keys >> np.uint64(32)) * np.uint64(count)) >> np.uint64(32)
        cuts = np.flatnonzero(np.diff(bucket, prepend=np.uint64(count + 1))) if len(keys) else np.zeros(0, np.int64)
        ends = np.append(cuts[1:], len(keys))
        return pa.table({
            "bucket": pa.array(bucket[cuts].astype(np.int32)),
            "owner": pa.array(np.full(len(cuts), table[block][0].as_py() if len(table) else 0, np.int32)),
            "hashes": pa.array([pack(keys[a:b], True) for a, b in zip(cuts, ends)], pa.binary()),
            "carried": pa.array([pack(values[a:b]) for a, b in zip(cuts, ends)], pa.binary()),
        })

    def judge(table: pa.Table) -> pa.Table:
        keys = [unpack(x, True) for x in table["hashes"].to_pylist()]
        sizes = np.array([len(k) for k in keys])
        keys = np.concatenate(keys)
        values = np.concatenate([unpack(x) for x in table["carried"].to_pylist()])
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        run = np.cumsum(np.diff(keys, prepend=keys[:1]) != 0)
        said = np.empty(len(keys), np.uint8)
        said[order] = answer(values[order], run)
        ends = np.cumsum(sizes)
        return pa.table({
            "owner": table["owner"],
            "bucket": table["bucket"],
            "answers": pa.array([said[e - n : e].tobytes() for e, n in zip(ends, sizes)], pa.binary()),
        })

    sent = blocks.groupBy(block).applyInArrow(send, "bucket int, owner int, hashes binary, carried binary")
    return sent.groupBy("bucket").applyInArrow(judge, "owner int, bucket int, answers binary")


def answers_of(table: pa.Table) -> np.ndarray:
    """A block's answers, in the order of the hashes that it asked about."""
    parts = table.select(["bucket", "answers"]).sort_by("bucket")["answers"].to_pylist()
    return np.frombuffer(b"".join(parts), np.uint8)


def text_runs(table: pa.Table, text: str) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of a block's texts as (first row, row after the last, offsets, bytes)."""
    from geoevents.llm.words import runs, text_buffers

    offsets, data = text_buffers(table[text])
    for a, b in runs(offsets):
        yield a, b, offsets[a : b + 1], data
