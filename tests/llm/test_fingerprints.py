"""Fingerprints of small texts made up for the test, against the shingle sets themselves."""

import random

from pyspark.sql import functions as F

from geoevents.llm.fingerprints import SCALE, containment, fingerprint, likeness, merged

RNG = random.Random(11)
WORDS = [f"w{i}" for i in range(5000)]


def shingles(text):
    w = (text or "").lower().split()
    return {tuple(w[i : i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} - {()})


def test_shares_of_unequal_texts_are_estimated(spark):
    long = RNG.choices(WORDS, k=20_000)
    texts = {"part": long[3000:5000], "half": long[:600] + RNG.choices(WORDS, k=600), "other": RNG.choices(WORDS, k=900)}
    long = " ".join(long)
    rows = [(name, " ".join(t), long) for name, t in texts.items()]
    got = spark.createDataFrame(rows, "name string, text string, whole string").withColumn("f", fingerprint("text")).withColumn("g", fingerprint("whole"))
    for r in got.select("name", "text", "f", "g", containment("f", "g").alias("c"), likeness("g", "f").alias("l")).collect():
        true = shingles(r.text)
        share = len(true & shingles(long)) / len(true)
        assert abs(r.c - share) < 0.15 and r.l == r.c, r.name
        assert 0.6 < len(r.f.split(",")) * SCALE / len(true) < 1.5


def test_odd_texts_and_merging(spark):
    texts = [None, "", " \n", "one", "One", "a b c d e", "é ü", "x " * 100_000, " ".join(WORDS[:300]), " ".join(WORDS[200:500])]
    df = spark.createDataFrame(list(enumerate(texts)), "fingerprint long, text string").select("fingerprint", fingerprint("text").alias("f"))
    got = {r["fingerprint"]: r.f for r in df.collect()}
    assert got[0] == got[1] == got[2] == "" and got[3] == got[4] and len(got[3]) == 12
    assert len({*got.values()}) == 7
    # Merging equals the fingerprint of both shingle sets together, also with an empty one.
    pairs = [(got[8], got[9]), (got[8], ""), ("", ""), (got[3], got[5]), (got[3], got[8])]
    both = spark.createDataFrame(pairs, "a string, b string").select("a", "b", merged("a", "b").alias("m"), likeness("a", "b").alias("l")).collect()
    assert both[0].m == ",".join(sorted({*got[8].split(","), *got[9].split(",")}))
    assert (both[1].m, both[1].l) == (got[8], 0) and (both[2].m, both[2].l) == ("", 1)
    assert both[3].m == min(got[3], got[5]) or len({got[3], got[5]} & {*both[3].m.split(",")}) >= 1
    assert {*got[8].split(",")} <= {*both[4].m.split(",")}


def test_empty_table(spark):
    assert spark.createDataFrame([], "text string").select(fingerprint("text").alias("f")).where(F.col("f") == "").count() == 0
