"""Text toxicity: a factorisation machine over hashed terms.

Besides single words it learns which pairs of terms are toxic together, such as
an insult with the mention of a group, which additive weights can't tell apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from geoevents.llm import factorization

# Texts that score at least this much count as toxic.
TOXIC = 0.3


def fit_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic", rows: int = factorization.FIT_ROWS) -> factorization.FactorizationMachine:
    """Learn from labelled texts (1 toxic, 0 not)."""
    return factorization.fit_on(docs, labels, key, text, label, (), rows)


def toxicity_score(model: factorization.FactorizationMachine, text: str = "text") -> Column:
    """0 to 1, higher for more toxic texts.  Null and empty texts are scored like any other."""
    return factorization.score(model, text)
