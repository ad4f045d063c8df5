"""Heavy hitters against exact counts on skewed made-up keywords."""

import random
from collections import Counter


from geoevents.operators.sketches import heavy_hitters


def test_heavy_hitters_bounds(spark):
    rng = random.Random(3)
    vocab = [f"w{i}" for i in range(3000)]
    weights = [1.0 / (i + 1) ** 1.1 for i in range(len(vocab))]
    rows = []
    for _ in range(20000):
        k = rng.randint(0, 6)
        rows.append((list(set(rng.choices(vocab, weights, k=k))) + [""],))
    df = spark.createDataFrame(rows, "kw array<string>").repartition(7)
    support, error = 0.01, 0.0005
    got = {r["keyword"]: r["approx_posts"] for r in heavy_hitters(df, "kw", support, error, ignore=("",)).collect()}
    exact = Counter(w for (kw,) in rows for w in set(kw) if w != "")
    n = len(rows)
    for w, f in exact.items():
        if f >= support * n:
            assert w in got
    for w, est in got.items():
        assert exact[w] >= 0.005 * n
        assert abs(est - exact[w]) <= 0.001 * n
    assert "" not in got
