"""Vector operators against brute force."""

import numpy as np

from geoevents.llm.hamming import nearest_codes
from geoevents.llm.vectors import near_vectors

SCHEMA = "vec_id long, embedding array<float>, vector int"


def vectors():
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(60, 64))
    rows = np.repeat(centres, 8, axis=0) + rng.normal(size=(480, 64)) * rng.choice([0.05, 0.2, 0.3], (480, 1))
    rows[100:140] = rows[100]
    return rows.astype(np.float32)


def test_links_and_groups(spark):
    rows = vectors()
    odd = [(900, None, 0), (901, [0.0] * 64, 0), (902, [float("nan")] * 64, 0), (903, [None] * 64, 0), (904, [], 0), (905, [1.0, 2.0], 0)]
    frame = spark.createDataFrame([(i, r.tolist(), 0) for i, r in enumerate(rows)] + odd, SCHEMA)
    got = {r.vec_id: r for r in near_vectors(frame).collect()}
    unit = rows.astype(float) / np.linalg.norm(rows.astype(float), axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    true = linked.sum(1) - 1
    found = np.array([got[i].n_links for i in range(len(rows))])
    assert (found <= true).all() and found.sum() >= 0.97 * true.sum() > 0
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i, *_ in odd)
    assert {got[i].component_id for i in range(100, 140)} == {got[100].component_id}
    assert near_vectors(frame.limit(0)).collect() == []


def test_nearest_codes_are_exact(spark):
    rows = vectors()
    frame = spark.createDataFrame([(i, r.tolist(), 0) for i, r in enumerate(rows)] + [(500, None, 0), (None, [1.0] * 64, 0)], SCHEMA)
    bits = rows > 0
    for r in nearest_codes(frame, frame.vec_id % 20 == 0, k=5).groupBy("query_id").agg({"neighbour_id": "collect_list", "distance": "collect_list"}).collect():
        distance = (bits != bits[r.query_id]).sum(1)
        best = [i for i in np.lexsort((np.arange(len(rows)), distance)) if i != r.query_id][:5]
        assert sorted(r["collect_list(neighbour_id)"]) == sorted(best)
        assert sorted(r["collect_list(distance)"]) == sorted(distance[best])
    assert nearest_codes(frame.limit(0), frame.vec_id % 20 == 0).collect() == []
