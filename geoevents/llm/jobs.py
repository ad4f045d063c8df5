"""Corpus jobs over a folder of tables: each applies one operator to its whole table.

Every function takes ``(spark, tables_folder)`` and returns one row per document,
page, vector or piece.  Digest columns sum up what the operator returns in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoevents.llm.bpe import token_bytes, token_ids, vocabulary_path
from geoevents.llm.clusters import cluster_vectors
from geoevents.llm.hamming import nearest_codes
from geoevents.llm.jaccard import near_duplicates
from geoevents.llm.packing import pack_documents
from geoevents.llm.quality import ACCEPTED, fit_quality, quality_score
from geoevents.llm.repeats import remove_repeats
from geoevents.llm.secret_scan import RULES, find_secrets, listed
from geoevents.llm.toxicity import TOXIC, fit_toxicity, toxicity_score
from geoevents.llm.vectors import near_vectors
from geoevents.llm.warc import archive_round_trip
from geoevents.sources.tables import read_table


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document repeat an earlier document, and a digest of the kept words."""
    found = remove_repeats(read_table(spark, folder, "documents"), details=True)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"), "removed")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to, and how many documents it links with."""
    return near_duplicates(read_table(spark, folder, "documents"), links=True)


def _scored(docs: DataFrame, held_out: Column, score: Column, least: float) -> DataFrame:
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= least).cast("int"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a fifth of the labels is held out of the fit."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_quality(docs, labels.where(~held_out))
    return _scored(docs, held_out, quality_score(model), ACCEPTED)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; a quarter of the labels is held out of the fit."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_toxicity(docs, labels.where(~held_out))
    return _scored(docs, held_out, toxicity_score(model), TOXIC)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-level token count of every document, with digests of its ids and of what they decode to."""
    path = vocabulary_path("byte_bpe_multi_50k.tiktoken")
    encoded = read_table(spark, folder, "documents").select("doc_id", token_ids("text", path).alias("ids"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(token_bytes("ids", path), 256).alias("decoded_sha256"),
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each tokenised document lies in sequences of 4096 tokens."""
    return pack_documents(read_table(spark, folder, "documents"), vocabulary_path("word_bpe_49k.json"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts by kind, their places, and a digest of these."""
    found, spans = find_secrets(read_table(spark, folder, "documents").select("doc_id", "text"))
    numbers = F.transform(spans, lambda s: s["number"])
    counts = [(F.size(numbers) - F.size(F.array_remove(numbers, i))).cast("long").alias(f"n_{r.kind}") for i, r in enumerate(RULES)]
    found = found.select("doc_id", *counts, listed(F.col(spans)).alias("spans"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("spans", 256).alias("base_sha256"), "spans")


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links between embeddings with a cosine of 0.95 or more, and the groups that they form."""
    return near_vectors(read_table(spark, folder, "embeddings"))


def clustered_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest of 16 centroids for every embedding, after three exact rounds."""
    return cluster_vectors(read_table(spark, folder, "embeddings"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings, by the signs of their components, of every twentieth one."""
    return nearest_codes(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to a web archive and read back, with the page that stores its payload."""
    records = archive_round_trip(read_table(spark, folder, "pages"))
    page = lambda column: F.expr(f"try_cast(substring_index({column}, ':', -1) as bigint)")
    return records.select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", F.col("type").alias("record_type"), page("refers_to").alias("refers_to"))
