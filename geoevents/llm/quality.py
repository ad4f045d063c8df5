"""Text quality: a factorisation machine over hashed words, structure statistics and metadata."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from geoevents.llm import factorization

# Texts that score lower are rejected.
ACCEPTED = 0.3


def fit_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality", metadata: tuple[str, ...] = ("n_chars",), rows: int = factorization.FIT_ROWS) -> factorization.FactorizationMachine:
    """Learn from labelled texts (1 good, 0 bad); ``metadata`` names numeric columns of the documents."""
    return factorization.fit_on(docs, labels, key, text, label, metadata, rows)


def quality_score(model: factorization.FactorizationMachine, text: str = "text", metadata: tuple[str, ...] = ("n_chars",)) -> Column:
    """0 to 1, higher for better texts.  Null and empty texts are scored like any other; null metadata counts as -1."""
    return factorization.score(model, text, metadata)
