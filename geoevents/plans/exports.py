"""Export jobs: tagged incidents as CSV and posts as tab-separated text.

Each job writes its rows once and reads the written files back, the way a
downstream consumer would, so the returned frame is what the files hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoevents.plans.common import ZIP_TAG, tagged_incidents
from geoevents.session import work_path
from geoevents.sources import tables as T
from geoevents.sources.delimited import read_csv, read_tsv, write_csv, write_tsv

# Declared schema of the tagged incident table.
TAGGED_INCIDENT_DDL = T.CRIME_DDL + f", {ZIP_TAG} string"


def incident_csv_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the tagged incidents as CSV with a header and read them back typed."""
    out = work_path(spark, "incidents_csv")
    write_csv(tagged_incidents(spark, folder), out)
    return read_csv(spark, out, TAGGED_INCIDENT_DDL)


def posts_tsv_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Write every post row as tab-separated text and read it back as text columns."""
    out = work_path(spark, "posts_tsv")
    write_tsv(T.posts(spark, folder), out)
    back = read_tsv(spark, out)
    return back.select(*[F.col(c) for c in T.POST_COLUMNS])
