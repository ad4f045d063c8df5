"""A table kept current by micro-batches, with exactly-once merges.

Rows are dealt into buckets by a hash of the table's key.  A merge rewrites the
buckets that its batch touches into a folder of its own, then publishes them
with a small commit marker named after the batch id, which lists where each
bucket of the table lies.  A batch whose marker exists was already applied, so a
batch replayed after a restart changes nothing; files that no marker lists are
never read.  Readers take the marker of the highest batch.

One bucket suits tables whose size is bounded by their key space (counts per
region or per day).  Tables that grow with the data take more, so many that one
task can write a bucket.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from geoevents.sources.storage import exists as _exists
from geoevents.sources.storage import filesystem as _fs

_COMMITS = "_commits"
_DATA = "data"
_BUCKET = "ge_bucket"


class VersionedTable:
    """A folder of bucket versions, published by commit markers.

    ``key`` names the column that deals rows into ``buckets``; a table keeps the number it was made with.
    Replaced versions that this object wrote are removed one merge later, so a reader has until then.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str | StructType, key: str | None = None, buckets: int = 1):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.key = key
        self.buckets = buckets if key else 1
        self._written: set[str] = set()
        self._replaced: list[str] = []

    def _marker_path(self, batch_id: int) -> str:
        return f"{self.root}/{_COMMITS}/{batch_id:015d}"

    def committed(self, batch_id: int) -> bool:
        fs, p = _fs(self._marker_path(batch_id))
        return _exists(fs, p)

    def bucket_paths(self) -> dict[int, str]:
        """Where each bucket that holds rows lies, after the highest committed batch."""
        from pyarrow import fs as pafs

        fs, p = _fs(f"{self.root}/{_COMMITS}")
        markers = [i for i in fs.get_file_info(pafs.FileSelector(p, allow_not_found=True)) if i.base_name.isdigit()]
        if not markers:
            return {}
        with fs.open_input_stream(max(markers, key=lambda i: i.base_name).path) as f:
            state = json.loads(f.read())
        if state["buckets"] != self.buckets:
            raise ValueError(f"{self.root} has {state['buckets']} buckets, not {self.buckets}")
        return {int(bucket): path for bucket, path in state["paths"].items()}

    def _load(self, paths: list[str]) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def read(self) -> DataFrame:
        """The latest committed version (empty before the first commit)."""
        return self._load(list(self.bucket_paths().values()))

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int") if self.key else F.lit(0)

    def merge(self, batch_id: int, merge: Callable[[DataFrame], DataFrame], changed: DataFrame | None = None) -> None:
        """Apply ``merge(current) -> next`` once for this batch id.

        ``changed`` holds the keys that the merge can alter.  With it, ``merge`` gets and returns only
        the buckets of those keys, and the others stay as they are.
        """
        if self.committed(batch_id):
            return
        current = self.bucket_paths()
        touched = range(self.buckets)
        if changed is not None and self.key:
            touched = [r[0] for r in changed.select(self._bucket()).distinct().collect()]
        old = [current.pop(b) for b in touched if b in current]
        target = f"{self.root}/{_DATA}/{batch_id:015d}-{uuid.uuid4().hex[:8]}"
        merged = merge(self._load(old)).withColumn(_BUCKET, self._bucket())
        if self.buckets > 1:
            # Gathers each bucket, but splits one that holds far more rows than others.
            merged = merged.hint("rebalance", F.col(_BUCKET))
        merged.write.partitionBy(_BUCKET).mode("errorifexists").parquet(target)
        for bucket in touched:
            path = f"{target}/{_BUCKET}={bucket}"
            if _exists(*_fs(path)):
                current[bucket] = path
                self._written.add(path)
        self._publish(batch_id, current)
        for path in self._replaced:
            fs, p = _fs(path)
            fs.delete_dir(p)
        self._replaced = [path for path in old if path in self._written]

    def _publish(self, batch_id: int, paths: dict[int, str]) -> None:
        fs, p = _fs(self._marker_path(batch_id))
        fs.create_dir(p.rsplit("/", 1)[0], recursive=True)
        tmp = f"{p}.{uuid.uuid4().hex[:8]}.tmp"
        with fs.open_output_stream(tmp) as out:
            out.write(json.dumps({"buckets": self.buckets, "paths": paths}).encode())
        fs.move(tmp, p)
