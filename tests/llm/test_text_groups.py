"""Near duplicates and repeated passages against brute force on small texts made up for the test."""

import random

import pytest

from geoevents.llm import jaccard
from geoevents.llm.jaccard import near_duplicates
from geoevents.llm.repeats import remove_repeats

SCHEMA = "doc_id long, text string, block string, n long"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    base = [[rng.choice(words) for _ in range(rng.choice((3, 12, 40, 120)))] for _ in range(25)]
    rows = []
    for i in range(120):
        w = list(rng.choice(base))
        for _ in range(rng.randrange(4)):
            w[rng.randrange(len(w))] = rng.choice(words)
        if i % 7 == 0:
            w += rng.choice(base)
        rows.append(" ".join(w) if i % 3 else "\n\t".join(w).upper())
    # Odd rows: null, empty, blank, one word, a very long text, and non-breaking blanks, which part no words.
    return dict(enumerate([*rows, None, "", " \n ", "é", "x " * 30_000, "a b c d e f", "a b c d e f"]))


def frame(spark, texts):
    return spark.createDataFrame([(k, v, "x", 1) for k, v in texts.items()], SCHEMA)


def test_groups_equal_brute_force(spark, texts):
    sets = {}
    for k, t in texts.items():
        w = (t or "").encode().lower().split()
        sets[k] = {tuple(w[i : i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set())
    root = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= 75 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
        if all(root[root[k]] == root[k] for k in root):
            break
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(frame(spark, texts)).collect()}
    assert got == {k: (len(sets[k]), root[k]) for k in sets}
    assert len(set(root.values())) < len(root) - 20


def test_every_link_inside_a_group_counts(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "CHUNK", 16)
    rng, base = random.Random(5), [f"w{i}" for i in range(60)]
    rows = [" ".join(f"x{rng.randrange(999)}" if rng.random() < 0.03 else w for w in base) for _ in range(90)]
    rows += [rows[0]] * 3 + ["", None, "alone here"]
    sets = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} or {tuple(w)} - {()} for w in ((t or "").split() for t in rows)]
    links = [sum(100 * len(a & b) >= 75 * len(a | b) > 0 for b in sets) - bool(a) for a in sets]
    got = {r.doc_id: r.n_links for r in near_duplicates(frame(spark, dict(enumerate(rows))), links=True).collect()}
    assert got == dict(enumerate(links))
    # Some sets of the largest group don't link with each other.
    assert 10 < max(links) < 80


def test_a_text_without_id_links_its_near_copies(spark):
    base = [f"w{i}" for i in range(60)]
    one, other = [*base], [*base]
    one[10], other[40] = "x", "y"
    rows = [(None, " ".join(base), "x", 1), (7, " ".join(one), "x", 1), (9, " ".join(other), "x", 1)]
    got = {r.doc_id: (r.component_id, r.n_links) for r in near_duplicates(spark.createDataFrame(rows, SCHEMA), links=True).collect()}
    assert got == {None: (7, 2), 7: (7, 1), 9: (7, 1)}


def test_repeats_equal_brute_force(spark, texts):
    first, words = {}, {k: (t or "").encode().split() for k, t in texts.items()}
    for k, w in words.items():
        for i in range(len(w) - 12):
            first.setdefault(tuple(w[i : i + 13]), k)
    got = {r.doc_id: r for r in remove_repeats(frame(spark, texts), details=True).collect()}
    changed = {r.doc_id: r for r in remove_repeats(frame(spark, texts)).collect()}
    assert len(got) == len(texts) and changed[0].asDict().keys() == {"doc_id", "text", "block", "n"}
    for k, w in words.items():
        gone = [False] * len(w)
        for i in range(len(w) - 12):
            if first[tuple(w[i : i + 13])] < k:
                gone[i : i + 13] = [True] * 13
        kept = b" ".join(x for x, g in zip(w, gone) if not g).decode()
        assert (got[k].n_words, got[k].n_removed, got[k].kept) == (len(w), sum(gone), kept)
        assert sum(r.words for r in got[k].removed) == sum(gone)
        assert changed[k].text == (kept if any(gone) else texts[k])


def test_negative_ids_come_first(spark):
    text = " ".join(f"w{i}" for i in range(20))
    rows = spark.createDataFrame([(i, text, "x", 1) for i in range(-3, 12)], SCHEMA)
    assert {r.doc_id for r in remove_repeats(rows, details=True).collect() if r.n_removed == 0} == {-3}


def test_empty_table_and_null_or_repeated_ids(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert near_duplicates(empty).collect() == [] and remove_repeats(empty).collect() == []
    text = " ".join(f"w{i}" for i in range(30))
    rows = spark.createDataFrame([(None, text, "x", 1), (4, text, "x", 1), (4, text, "x", 1), (None, "alone here", "x", 1)], SCHEMA)
    assert sorted(near_duplicates(rows).collect(), key=str) == sorted([(4, 26, 4), (4, 26, 4), (None, 26, 4), (None, 1, None)], key=str)
    lost = sorted((r.doc_id or 0, r.n_removed) for r in remove_repeats(rows, details=True).collect())
    assert lost == [(0, 0), (0, 30), (4, 0), (4, 0)]
