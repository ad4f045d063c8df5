"""Held-out quality of the text classifiers, on texts made up for the test."""

import math
import random
import tracemalloc
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from geoevents.llm.factorization import RANGES, fit, text_features
from geoevents.llm.quality import fit_quality, quality_score
from geoevents.llm.toxicity import fit_toxicity, toxicity_score


def test_quality_and_toxicity_on_held_out_texts(spark):
    rng = random.Random(5)
    words = [f"word{c}{d}" for c in "abcdefgh" for d in "klmnopqr"]
    docs, labels = [], []
    for i in range(600):
        text = [rng.choice(words) for _ in range(rng.randrange(20, 90))]
        bad, toxic = i % 4 == 0, i % 5 == 0
        if toxic:
            text[3], text[9] = rng.choice(("nastyterm", "meanterm")), "grumbler"
        docs.append((i, (" ### " if bad else " ").join(text), len(text)))
        labels.append((i, int(not bad), int(toxic)))
    odd = [(1000, None, None), (1001, "", 0), (1002, "z" * 200_000, 3)]
    docs = spark.createDataFrame(docs + odd, "doc_id long, text string, n_chars long")
    labels = spark.createDataFrame(labels + [(None, 1, 1), (2000, None, None)], "doc_id long, quality int, toxic int")
    known = labels.where("doc_id % 3 != 0 or doc_id is null")
    quality = quality_score(fit_quality(docs, known))
    toxic = toxicity_score(fit_toxicity(docs, known))
    got = docs.select("doc_id", quality.alias("q"), toxic.alias("t")).join(labels, "doc_id", "left").collect()
    assert len(got) == 603 and all(0 <= r.q <= 1 and 0 <= r.t <= 1 for r in got)
    held_out = [r for r in got if r.doc_id < 1000 and r.doc_id % 3 == 0]
    assert sum((r.q >= 0.3) == r.quality for r in held_out) >= 0.97 * len(held_out)
    assert sum((r.t >= 0.3) == r.toxic for r in held_out) >= 0.97 * len(held_out)


def test_pairs_of_words_that_tell_nothing_alone(spark):
    # Each of the four words is as common in toxic texts as in clean ones; only how they meet decides.
    rng, words = random.Random(8), [f"word{c}{d}" for c in "abcdefghkl" for d in "klmnopqrst"]
    docs, labels = [], []
    for i in range(3000):
        text = [rng.choice(words) for _ in range(30)]
        text[4], text[20] = ("grumbler", "praise")[i % 2], ("people", "weather")[i // 2 % 2]
        docs.append((i, " ".join(text)))
        labels.append((i, int(i % 2 == i // 2 % 2)))
    docs, labels = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int")
    score = toxicity_score(fit_toxicity(docs, labels.where("doc_id % 5 != 0")))
    held_out = docs.where("doc_id % 5 = 0").join(labels, "doc_id").select("toxic", score.alias("s")).collect()
    assert sum((r.s >= 0.3) == r.toxic for r in held_out) >= 0.97 * len(held_out)


def test_score_equals_the_sum_over_all_pairs():
    texts = pa.array(["one two three two", "four", "", None, "One! two, unseen words", "three four five six"])
    counts, terms, facts = text_features(texts)
    model = fit(counts, terms, facts, np.array([1, 0, 1, 0, 1, 0]))
    counts, terms, facts = text_features(texts)
    ends = np.cumsum(counts)
    got = model.scores(counts, terms, facts)
    place = {int(b): i for i, b in enumerate(model.vocabulary)}
    for i, (end, n) in enumerate(zip(ends, counts)):
        own = [place[b] for b in terms[end - n : end].tolist() if b in place]
        size = sum(float(model.strength[p]) ** 2 for p in own) ** 0.5
        x = [(p, 3.0 * float(model.strength[p]) / size) for p in own]
        x += [(len(place) + k * RANGES + int(sum(e <= facts[i, k] for e in edges)), 1.0) for k, edges in enumerate(model.edges)]
        z = model.bias + sum(float(model.linear[p]) * v for p, v in x)
        z += sum(float(model.factors[p] @ model.factors[q]) * v * w for (p, v), (q, w) in combinations(x, 2))
        assert abs(got[i] - 1 / (1 + math.exp(-z))) < 1e-4


def test_fit_without_labels(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    model = fit_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert docs.select(toxicity_score(model).alias("s")).where(F.col("s").between(0, 1)).count() == 1


def test_fit_leaves_the_driver_only_the_model(spark):
    # Texts of 400 of the same 500 words: their features together are many times the size of the model.
    rng, words = random.Random(3), [f"w{i:03d}x" for i in range(500)]
    docs = spark.createDataFrame([(i, " ".join(rng.sample(words, 400))) for i in range(1500)], "doc_id long, text string")
    labels = spark.range(1500).selectExpr("id as doc_id", "cast(id % 2 as int) as toxic")
    tracemalloc.start()
    try:
        model = fit_toxicity(docs, labels)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(model.vocabulary) >= 500 and peak < 4_000_000
