"""Join of a table of events with itself: which events follow others soon and close by.

Events are dealt into cells of space and time.  An event is looked up in the
few cells that its surroundings touch, so the join is an equi-join on the cell
and a crowded place is spread over as many cells as it has periods.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoevents.operators.components import saved

# Cells are so many times as wide as the distance and as long as the period: wider ones need fewer copies of an event,
# but hold more events that are too far away.
CELL_WIDTH = 2


def followers(events: DataFrame, distance: float, seconds: int) -> DataFrame:
    """(id, followers): how many other ids have an event within ``distance`` and up to ``seconds`` later.

    ``events`` has the columns ``id``, ``kind``, ``second`` (a whole number), ``x`` and ``y``, none of them null.  Only events
    of the same kind follow each other.  An id may have several events; it follows another id once at most, and never
    itself.  Events of the same second don't follow each other.
    """
    side, period = distance * CELL_WIDTH, seconds * CELL_WIDTH
    cell = lambda value, size: F.floor(value / size)
    # A little more than the distance, so that rounding can't lose a cell.
    reach = distance * (1 + 1e-6)
    around = lambda name: F.explode(F.sequence(cell(F.col(name) - reach, side), cell(F.col(name) + reach, side)))
    events = events.select("id", "kind", "second", "x", "y").distinct()
    several = events.groupBy("id").agg((F.count("*") > 1).alias("several"))
    events = saved(events.join(several, "id"), "events")

    placed = events.select("*", cell(F.col("x"), side).alias("cx"), cell(F.col("y"), side).alias("cy"), cell(F.col("second"), period).alias("ct"))
    looked = events.select("*", around("x").alias("cx")).select("*", around("y").alias("cy"))
    looked = looked.select("*", F.explode(F.sequence(cell(F.col("second"), period), cell(F.col("second") + seconds, period))).alias("ct"))
    a, b = looked.alias("a"), placed.alias("b")
    dx, dy = F.col("a.x") - F.col("b.x"), F.col("a.y") - F.col("b.y")
    lag = F.col("b.second") - F.col("a.second")
    same = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in ("kind", "cx", "cy", "ct")]
    near: Column = (lag > 0) & (lag <= seconds) & (F.sqrt(dx * dx + dy * dy) <= distance) & (F.col("a.id") != F.col("b.id"))
    pairs = lambda x, y: x.join(y, [*same, near]).select(F.col("a.id").alias("id"), F.col("b.id").alias("other"))
    # Ids with a single event meet once, so their pairs are counted where they are found and never shuffled.
    once = pairs(a.where("not several"), b.where("not several")).groupBy("id").agg(F.count("*").alias("n"))
    again = pairs(a.where("several"), b).union(pairs(a.where("not several"), b.where("several"))).distinct().groupBy("id").agg(F.count("*").alias("n"))
    return once.union(again).groupBy("id").agg(F.sum("n").alias("followers"))
