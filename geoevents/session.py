"""Session helpers: shared work folders and table paths.

Jobs that write intermediate or final results put them under the shared
folder the cluster names in ``spark.checkpoint.dir``.  That folder is read
from the running session; only when it is unset (a local test session) does
the library pick a scratch folder of its own and register it.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder, registering one if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not re.fullmatch(r"local(\[[^\]]*\])?", sc.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        configured = tempfile.mkdtemp(prefix="geoevents-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused path under the shared checkpoint folder for one job run."""
    return f"{checkpoint_root(spark)}/geoevents/{name}-{uuid.uuid4().hex[:12]}"


def table_path(folder: str, name: str) -> str:
    """Path of a named Parquet table inside a folder of tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def stream_glob(folder: str, name: str) -> str:
    """A glob that names exactly one table's files, usable as a file-stream source."""
    base = f"{name}.parquet"
    # A one-character class keeps the pattern a glob while matching only this name.
    return f"{folder.rstrip('/')}/{base[:-1]}[{base[-1]}]"
