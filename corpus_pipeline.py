"""From raw documents to packed training sequences, one stage after the other.

Each stage takes ``(spark, docs, folder)``, where ``docs`` is what the stage before
it kept, and returns a DataFrame.  ``run`` writes every stage's result to the
session's work folder and reads it again for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geoevents.llm.blocks import fresh_name
from geoevents.llm.bpe import vocabulary_path
from geoevents.llm.components import saved
from geoevents.llm.jaccard import near_duplicates
from geoevents.llm.packing import pack_documents
from geoevents.llm.quality import ACCEPTED, fit_quality, quality_score
from geoevents.llm.repeats import remove_repeats
from geoevents.llm.secret_scan import redact_secrets
from geoevents.sources.tables import read_table


def _recounted(docs: DataFrame) -> DataFrame:
    """The documents with ``n_chars`` set to the length of their present text."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = fit_quality(docs, read_table(spark, folder, "labels"))
    return docs.where(quality_score(model) >= ACCEPTED)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates; rows without an id all stay.

    Different texts that share an id count as documents of their own.
    """
    own, copies, number = (fresh_name(docs, name) for name in ("own", "copies", "number"))
    pair = F.struct("doc_id", F.xxhash64("text")).cast(f"struct<id:{docs.schema['doc_id'].dataType.simpleString()},text:bigint>")
    named = docs.withColumn(own, F.when(F.col("doc_id").isNotNull(), pair))
    first = near_duplicates(named, own).where(F.col(own) == F.col("component_id")).groupBy(own).agg(F.count("*").alias(copies))
    found = named.join(first, own, "left").where(F.col(copies).isNotNull() | F.col("doc_id").isNull())
    repeated = F.coalesce(F.col(copies) > 1, F.lit(False))
    once = found.where(repeated).withColumn(number, F.row_number().over(Window.partitionBy(own).orderBy("text"))).where(F.col(number) == 1)
    return found.where(~repeated).select(docs.columns).union(once.select(docs.columns))


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that an earlier one holds."""
    return _recounted(remove_repeats(docs))


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with their credentials blanked out."""
    return _recounted(redact_secrets(docs)).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where the tokens of each document lie in the training sequences."""
    return pack_documents(docs, vocabulary_path("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_of_each),
    ("substring deduplication", cut_repeats),
    ("secret scan", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed documents of the folder's ``documents`` table."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
