"""Spelling variants against all pairs of words, on words made up for the test."""

import random
from collections import Counter

import pytest

from geoevents.llm.spelling import letter_runs, spelling_variants


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(words, least_length=7, least_count=2, factor=10):
    n = {w: c for w, c in Counter(words).items() if len(w) >= least_length and c >= least_count}
    close = {w: [x for x in n if near(w, x)] for w in n}
    best = {w: min(close[w], key=lambda x: (-n[x], x)) for w in n if close[w]}
    form = {w: b for w, b in best.items() if n[b] >= factor * n[w]}
    found = {}
    for w in n:
        root = w
        while root in form:
            root = form[root]
        found[w] = (form.get(w), root, n[w], len(close[w]), n.get(form.get(w)))
    return found


def test_variants_equal_all_pairs(spark):
    rng = random.Random(4)
    base = ["".join(rng.choices("abcé𝒳", k=rng.randrange(7, 10))) for _ in range(30)]
    words = [w for w in base for _ in range(rng.choice((2, 25, 300)))]
    for _ in range(1500):
        w, i = rng.choice(base), rng.randrange(7)
        words += [rng.choice((w[:i] + w[i + 1 :], w[:i] + rng.choice("abé") + w[i:], w[:i] + "b" + w[i + 1 :]))] * rng.choice((1, 2, 3))
    # A chain of forms, letters that repeat, short and single words.
    words += ["chained"] * 2 + ["chainedd"] * 20 + ["chaineddd"] * 200 + ["chaineddde"] * 2000 + ["aaaaaaa"] * 3 + ["aaaaaaaa"] * 40 + ["short"] * 9 + ["singleton"]
    words += ["z" * 30_000] * 2 + ["z" * 30_001] * 20
    rng.shuffle(words)
    rows = spark.createDataFrame([(w, 1) for w in [*words, None]], "word string, number int")
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling_variants(rows).collect()}
    want = expected([w for w in words if len(w) < 30_000])
    want |= {"z" * 30_000: ("z" * 30_001, "z" * 30_001, 2, 1, 20), "z" * 30_001: (None, "z" * 30_001, 20, 1, None)}
    assert got == want
    assert got["chained"][:2] == ("chainedd", "chaineddde")


def test_runs_of_letters(spark):
    texts = [(1, "Überraschend ABCDEFG, abcdef! x²Straßenbahn_Strassen"), (2, None), (3, ""), (4, "É" * 7)]
    got = letter_runs(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert sorted(got) == [(1, "abcdefg"), (1, "strassen"), (1, "straßenbahn"), (1, "Überraschend"), (4, "É" * 7)]


def test_empty_table_and_small_factor(spark):
    none = spark.createDataFrame([], "word string")
    assert spelling_variants(none).collect() == []
    with pytest.raises(ValueError):
        spelling_variants(none, factor=1)
