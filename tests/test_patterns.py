"""Near repeats and hot spots against brute force, on events made up for the test."""

import random

from pyspark.sql import functions as F

from geoevents.operators.proximity import followers
from geoevents.plans.patterns import hotspots


def test_followers_equal_all_pairs(spark):
    rng = random.Random(6)
    # Half of the events lie in one crowded place; some ids have several events, and some rows repeat.
    rows = []
    for i in range(900):
        crowded = i % 2
        x, y = (0.5, -0.5) if crowded else (rng.randrange(-40, 40) / 8, rng.randrange(-40, 40) / 8)
        rows.append((rng.randrange(700), rng.choice("ab"), rng.randrange(-300, 600), x + rng.randrange(3) / 8, y))
    rows += rows[:50]
    want = {}
    for a in rows:
        for b in rows:
            if a[0] != b[0] and a[1] == b[1] and 0 < b[2] - a[2] <= 40 and ((a[3] - b[3]) ** 2 + (a[4] - b[4]) ** 2) ** 0.5 <= 0.25:
                want.setdefault(a[0], set()).add(b[0])
    got = followers(spark.createDataFrame(rows, "id long, kind string, second long, x double, y double"), 0.25, 40)
    assert {r.id: r.followers for r in got.collect()} == {i: len(others) for i, others in want.items()}
    assert max(map(len, want.values())) > 20


def test_a_winding_chain_of_cells_is_one_spot(spark):
    # A path that runs right, up two cells, left, up two cells, and so on; and a lone busy cell.
    path = [(x if y % 4 == 0 else 11 - x, y) for y in range(0, 16, 2) for x in range(12)]
    path += [(11 if y % 4 == 1 else 0, y) for y in range(1, 14, 2)]
    cells = [(x, y, 50) for x, y in path] + [(-30, -7, 50)] + [(x, -20, 1) for x in range(400)]
    points = spark.createDataFrame(cells, "cx int, cy int, n int").withColumn("i", F.explode(F.sequence(F.lit(1), "n")))
    got = hotspots(points.select((F.col("cx") + 0.5).alias("x"), (F.col("cy") + 0.5).alias("y")), cell=1.0)
    assert sorted(map(tuple, got.collect())) == [(-30, -7, 1, 50), (0, 0, len(path), 50 * len(path))]
    assert hotspots(points.select(F.lit(1.0).alias("x"), F.lit(1.0).alias("y")).limit(0)).collect() == []
