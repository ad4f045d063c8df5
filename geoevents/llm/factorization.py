"""A factorisation machine over hashed terms and structure statistics of texts.

The score of a text is the logistic of a bias, one weight per feature and a
low-rank weight for every pair of features.  Pairs cost no more than single
features: for factors v and values x, their sum is half of
(sum of v*x)**2 - sum of (v*x)**2, per factor.

Features are whole words, word stems (the first bytes of a word), and
statistics of the text's structure, each cut into ranges that hold equally
many training texts.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField, StructType

from geoevents.llm.words import WORD_BASE, distinct, runs, span_hashes, split_words, text_buffers, window_hashes

# Bins of the hashed words and stems (as bits), bytes of a stem, factors, and ranges of a statistic.
TERM_BITS, STEM, RANK, RANGES = 20, 5, 8, 12
# A term is telling if its shares among the two labels differ by so many standard errors; any other term counts for
# so much of a telling one, which is enough to learn pairs of terms that tell nothing alone.
TELLING, FAINT = 4.0, 0.1
# Labelled texts that a model is fitted on at most; one task holds them, as features of a few kB each.
FIT_ROWS = 20_000

# Value of a statistic's range, and length of the vector of all terms of a text.
FACT_VALUE, TERMS_VALUE = 1.0, 3.0

# Bytes that part terms: all of ASCII but letters and digits.
_PARTS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_KINDS = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:?!'\"", b"|#$%&*@<>{}[]=_\\/^~`+", b"\n", b" \t")
# For each byte value the kind of character that it is, the last number for all others.
_KIND = np.full(256, len(_KINDS), np.int64)
for _number, _bytes in enumerate(_KINDS):
    _KIND[list(_bytes)] = _number
STATISTICS = 5 + len(_KINDS)


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How many distinct terms each text has, their bins in text order, and each text's statistics."""
    offsets, data = text_buffers(texts)
    counts, terms, facts = [np.zeros(0, np.int64)], [np.zeros(0, np.int32)], [np.zeros((0, STATISTICS))]
    for a, b in runs(offsets):
        raw = data[offsets[a] : offsets[b]]
        words = split_words(offsets[a : b + 1], data, lower=True, blank=_PARTS)
        bins = []
        if len(words.hashes):
            stems = span_hashes(words.data, words.start, np.minimum(words.end, words.start + STEM))
            bins = [h >> np.uint64(64 - TERM_BITS) for h in (words.hashes, stems * np.uint64(WORD_BASE))]
        keys = distinct(np.concatenate([(words.text.astype(np.uint64) << np.uint64(TERM_BITS)) | x for x in bins])) if bins else np.zeros(0, np.uint64)
        owner = (keys >> np.uint64(TERM_BITS)).astype(np.int64)
        counts.append(np.bincount(owner, minlength=b - a))
        terms.append((keys & np.uint64((1 << TERM_BITS) - 1)).astype(np.int32))
        size = np.diff(offsets[a : b + 1])
        width = len(_KINDS) + 1
        kinds = np.bincount(np.repeat(np.arange(b - a) * width, size) + _KIND[raw], minlength=(b - a) * width).reshape(-1, width)[:, :-1]
        # Distinct pairs of words tell repeated lines and phrases from prose.
        pairs, first = window_hashes(words, 2)
        owner = words.text[first]
        own = distinct((pairs >> np.uint64(24)) | (owner.astype(np.uint64) << np.uint64(40))) >> np.uint64(40)
        few = np.maximum(words.counts, 1)
        facts.append(np.stack([
            np.log1p(size), np.log1p(words.counts), np.bincount(words.text, words.end - words.start, minlength=b - a) / few,
            np.bincount(own.astype(np.int64), minlength=b - a) / few, counts[-1] / (2 * few), *(kinds / np.maximum(size, 1)[:, None]).T,
        ], axis=1))
    return np.concatenate(counts), np.concatenate(terms), np.concatenate(facts)


def _shares(counts: np.ndarray, terms: np.ndarray, most: int = 200_000) -> Iterator[tuple[slice, np.ndarray]]:
    """Runs of texts with about ``most`` terms together, and their terms; keeps scratch arrays small."""
    ends, first = np.concatenate([[0], np.cumsum(counts)]), 0
    while first < len(counts):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + most, "right")) - 1)
        yield slice(first, last), terms[ends[first] : ends[last]]
        first = last


@dataclass
class FactorizationMachine:
    """Weights by feature: the terms of the labelled texts, how much each counts, then the ranges of each statistic."""

    edges: np.ndarray
    vocabulary: np.ndarray
    strength: np.ndarray
    bias: float = 0.0
    linear: np.ndarray = field(default_factory=lambda: np.zeros(0, np.float32))
    factors: np.ndarray = field(default_factory=lambda: np.zeros((0, RANK), np.float32))

    def known(self, counts: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Only the terms in use, by their place in the vocabulary, and how many each text has."""
        number = np.full(1 << TERM_BITS, -1, np.int32)
        number[self.vocabulary] = np.arange(len(self.vocabulary))
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int32))]
        for some, own in _shares(counts, terms):
            own = number[own]
            used = np.concatenate([[0], np.cumsum(own >= 0)])
            found.append((np.diff(used[np.concatenate([[0], np.cumsum(counts[some])])]), own[own >= 0]))
        return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])

    def _rows(self, counts: np.ndarray, terms: np.ndarray, facts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Features of all texts in one list, their values, and where each text begins."""
        ranges = np.stack([np.searchsorted(e, facts[:, i], "right") + len(self.vocabulary) + i * RANGES for i, e in enumerate(self.edges)], axis=1)
        width, texts = len(self.edges), len(counts)
        begin = np.concatenate([[0], np.cumsum(counts + width)])
        index = np.empty(begin[-1], np.int64)
        value = np.empty(begin[-1], np.float32)
        spots = (begin[:-1, None] + np.arange(width)).ravel()
        is_term = np.ones(begin[-1], bool)
        is_term[spots] = False
        index[spots], index[is_term] = ranges.ravel(), terms
        value[spots] = FACT_VALUE
        strength = self.strength[terms]
        size = np.sqrt(np.bincount(np.repeat(np.arange(texts), counts), strength**2, minlength=texts))
        value[is_term] = TERMS_VALUE * strength / np.repeat(size, counts)
        return index, value, begin[:texts]

    def _sums(self, index, value, begin):
        vx = self.factors[index] * value[:, None]
        total = np.add.reduceat(vx, begin)
        pairs = 0.5 * (total**2 - np.add.reduceat(vx**2, begin)).sum(1)
        return self.bias + np.add.reduceat(self.linear[index] * value, begin) + pairs, total, vx

    def scores(self, counts: np.ndarray, terms: np.ndarray, facts: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each text."""
        counts, terms = self.known(counts, terms)
        out = np.zeros(len(counts))
        for some, own in _shares(counts, terms):
            out[some] = self._sums(*self._rows(counts[some], own, facts[some]))[0]
        return 1 / (1 + np.exp(-np.clip(out, -30, 30)))


def term_strengths(counts: np.ndarray, terms: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bins of all terms of the texts, in order, and how much each counts."""
    ones, rows = labels.sum(), max(1, len(labels))
    with_one, with_any = np.zeros(1 << TERM_BITS), np.zeros(1 << TERM_BITS)
    for some, own in _shares(counts, terms):
        with_one += np.bincount(own, np.repeat(labels[some], counts[some]), minlength=1 << TERM_BITS)
        with_any += np.bincount(own, minlength=1 << TERM_BITS)
    used = np.flatnonzero(with_any).astype(np.int32)
    with_one, with_any = with_one[used], with_any[used]
    expected = with_any * ones / rows
    spread = np.sqrt(np.maximum(expected * (1 - with_any / rows) * (1 - ones / rows), 0.25))
    return used, np.where(np.abs(with_one - expected) >= TELLING * spread, 1, FAINT).astype(np.float32)


def fit(counts: np.ndarray, terms: np.ndarray, facts: np.ndarray, labels: np.ndarray, ids: np.ndarray | None = None, epochs: int = 8, batch: int = 128, rate: float = 0.3, sparse: float = 1e-4) -> FactorizationMachine:
    """Fit by adaptive gradient steps on the logistic loss; the same rows give the same model, in any order if they have ``ids``."""
    edges = np.quantile(facts, np.linspace(0, 1, RANGES + 1)[1:-1], axis=0).T if len(facts) else np.zeros((STATISTICS, RANGES - 1))
    used, strength = term_strengths(counts, terms, labels)
    model, rng = FactorizationMachine(edges, used, strength), np.random.default_rng(7)
    width = len(used) + len(edges) * RANGES
    model.linear, model.factors = np.zeros(width, np.float32), rng.normal(0, 0.02, (width, RANK)).astype(np.float32)
    if not len(labels):
        return model
    share = np.clip(labels.mean(), 0.01, 0.99)
    model.bias = float(np.log(share / (1 - share)))
    seen, seen_factors = np.full(width, 1e-6, np.float32), np.full((width, RANK), 1e-6, np.float32)
    # Numbers the features of a batch; all zero between batches.
    ends, number = np.concatenate([[0], np.cumsum(counts)]), np.zeros(width, np.int64)
    # Terms are renamed batch by batch, so that they are held once only.
    known = np.zeros(1 << TERM_BITS, np.int32)
    known[used] = np.arange(len(used))
    ranked = np.arange(len(labels)) if ids is None else np.argsort(ids, kind="stable")
    for _ in range(epochs):
        order = ranked[rng.permutation(len(labels))]
        for at in range(0, len(order), batch):
            some = order[at : at + batch]
            index, value, begin = model._rows(counts[some], known[np.concatenate([terms[ends[i] : ends[i + 1]] for i in some])], facts[some])
            z, total, vx = model._sums(index, value, begin)
            error = ((1 / (1 + np.exp(-np.clip(z, -30, 30))) - labels[some]) / len(some)).astype(np.float32)
            size = np.diff(np.append(begin, len(index)))
            pull = np.repeat(error, size) * value
            number[index] = 1
            used = np.flatnonzero(number)
            number[used] = np.arange(len(used))
            place = number[index]
            number[used] = 0
            step = np.bincount(place, pull, minlength=len(used)).astype(np.float32)
            seen[used] += step**2
            pace = rate / np.sqrt(seen[used])
            moved = model.linear[used] - pace * step
            model.linear[used] = np.sign(moved) * np.maximum(np.abs(moved) - pace * sparse, 0)
            steps = pull[:, None] * (np.repeat(total, size, axis=0) - vx)
            steps = np.stack([np.bincount(place, steps[:, k], minlength=len(used)) for k in range(RANK)], axis=1).astype(np.float32)
            seen_factors[used] += steps**2
            model.factors[used] -= 0.3 * rate * steps / np.sqrt(seen_factors[used])
            model.bias -= rate * float(error.sum())
    return model


def _with_metadata(facts: np.ndarray, metadata: tuple[pa.Array, ...]) -> np.ndarray:
    more = [np.nan_to_num(m.cast(pa.float64()).fill_null(-1).to_numpy(zero_copy_only=False), nan=-1)[:, None] for m in metadata]
    return np.hstack([facts, *more])


def fit_on(docs: DataFrame, labels: DataFrame, key: str, text: str, label: str, metadata: tuple[str, ...] = (), rows: int = FIT_ROWS) -> FactorizationMachine:
    """Fit on at most ``rows`` labelled texts, those whose ids have the smallest hashes.

    Labels and ids that are null are left out.  Features are computed and the model is fitted on the executors.
    """
    chosen = labels.where(F.col(label).isNotNull() & F.col(key).isNotNull()).select(key, F.col(label).cast("double").alias("y"))
    chosen = chosen.orderBy(F.xxhash64(key), key, "y").limit(rows)
    kind = StructType([StructField("terms", ArrayType(IntegerType())), StructField("facts", ArrayType(DoubleType()))])

    @arrow_udf(kind)
    def features(texts: pa.Array, *more: pa.Array) -> pa.Array:
        counts, terms, facts = text_features(texts)
        facts = _with_metadata(facts, more)
        lists = [pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(n)]).astype(np.int32), v) for n, v in (
            (counts, pa.array(terms)), (np.full(len(facts), facts.shape[1]), pa.array(facts.ravel())))]
        return pa.StructArray.from_arrays(lists, ["terms", "facts"])

    def learn(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        got = [part for part in parts if part.num_rows]
        if not got:
            return
        got = pa.Table.from_batches(got).combine_chunks()
        x = got["x"].chunk(0)
        counts = x.field("terms").value_lengths().to_numpy().astype(np.int64)
        facts = x.field("facts").flatten().to_numpy().reshape(len(counts), -1)
        model = fit(counts, x.field("terms").flatten().to_numpy(), facts, got["y"].to_numpy(), got[key].to_numpy())
        yield pa.record_batch([pa.array([pickle.dumps(model, protocol=5)], pa.binary())], names=["model"])

    # The chosen ids are few whatever the input, so every executor can hold them.
    found = docs.select(key, text, *metadata).join(F.broadcast(chosen), key)
    # One task gets the features, so that the driver only ever holds the model.
    got = found.select(key, "y", features(text, *metadata).alias("x")).limit(rows).coalesce(1).mapInArrow(learn, "model binary").toArrow()
    if not got.num_rows:
        return fit(np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros((0, STATISTICS + len(metadata))), np.zeros(0))
    return pickle.loads(got["model"][0].as_buffer())


def score(model: FactorizationMachine, text: str | Column, metadata: tuple[str, ...] = ()) -> Column:
    """The model's probability of label 1 for a text column; null and empty texts are scored by their statistics."""

    @arrow_udf(DoubleType())
    def scored(texts: pa.Array, *more: pa.Array) -> pa.Array:
        counts, terms, facts = text_features(texts)
        return pa.array(model.scores(counts, terms, _with_metadata(facts, more)))

    return scored(text, *metadata)
