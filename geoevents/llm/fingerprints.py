"""Document fingerprints that can be merged and compared between texts of very unequal length.

A text's shingles are its windows of ``SHINGLE`` words, A to Z folded.  Its
fingerprint keeps the hash of every shingle below a fixed fraction of the hash
range, so it grows with the text, and the kept share of any set of shingles is
known without the text.  What two fingerprints have in common, over the size
of the smaller, thus estimates how much of the smaller text the larger holds.

A fingerprint is text: 12 hexadecimal digits for each kept hash, in order,
joined by commas.  A text with shingles but none below the limit keeps its
smallest hash, so that short texts can still be found equal.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StringType

from geoevents.llm.words import runs, split_words, text_buffers, window_hashes

SHINGLE = 5
# One shingle hash in so many is kept.
SCALE = 8
# Hashes are kept to 48 bits; those below the limit are retained.
LIMIT = (1 << 48) // SCALE


def _sketch(offsets: np.ndarray, data: np.ndarray) -> list[str]:
    """The fingerprints of the texts that ``offsets`` cuts out of ``data``."""
    words = split_words(offsets, data, lower=True)
    hashes, first = window_hashes(words, SHINGLE, short=True)
    hashes, owner = hashes >> np.uint64(16), words.text[first]
    low = hashes < LIMIT
    # Shingles come in text order, so each text's are one run.
    starts = np.flatnonzero(np.diff(owner, prepend=-1))
    if len(starts):
        bare = np.add.reduceat(low, starts, dtype=np.int64) == 0
        least, few = np.minimum.reduceat(hashes, starts)[bare], owner[starts][bare]
        hashes, owner = np.concatenate([hashes[low], least]), np.concatenate([owner[low], few])
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    hashes, owner = hashes[new], owner[new]
    ends = 6 * np.cumsum(np.bincount(owner, minlength=len(offsets) - 1))
    raw = hashes.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()
    return [raw[a:b].hex(",", 6) if b > a else "" for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]


@arrow_udf(StringType())
def fingerprint(texts: pa.Array) -> pa.Array:
    """The fingerprint of a text column; equal texts have equal ones.  Null texts and texts without words have an empty one."""
    offsets, data = text_buffers(texts)
    found: list[str] = []
    for a, b in runs(offsets):
        found += _sketch(offsets[a : b + 1], data)
    return pa.array(found, pa.string())


def _hashes(fingerprints: str | Column) -> Column:
    return F.split(fingerprints, ",")


def containment(part: str | Column, whole: str | Column) -> Column:
    """The estimated share (0 to 1) of one text's shingles that the other holds, from their fingerprints.

    Equal fingerprints, empty ones too, give 1, and an empty one with any other 0.
    """
    part, whole = (F.col(c) if isinstance(c, str) else c for c in (part, whole))
    return F.when(part == whole, 1.0).otherwise(F.size(F.array_intersect(_hashes(part), _hashes(whole))) / F.size(_hashes(part)))


def likeness(one: str | Column, other: str | Column) -> Column:
    """How much of the text with fewer shingles the other text holds: the larger ``containment`` of the two directions."""
    return F.greatest(containment(one, other), containment(other, one))


def merged(one: str | Column, other: str | Column) -> Column:
    """The fingerprint of two texts' shingles together, from their fingerprints alone."""
    both = F.array_sort(F.array_remove(F.array_union(_hashes(one), _hashes(other)), ""))
    low = F.filter(both, lambda h: h < f"{LIMIT:012x}")
    return F.array_join(F.when(F.size(low) > 0, low).otherwise(F.slice(both, 1, 1)), ",")
