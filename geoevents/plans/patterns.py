"""Where and when crime concentrates: incidents that repeat nearby, connected hot spots, and weeks of surges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geoevents.functions.columns import finite_double, parse_event_time
from geoevents.operators.components import components, saved
from geoevents.operators.proximity import followers
from geoevents.plans.common import ZIP_TAG, tagged_incidents
from geoevents.plans.sql_fragments import WITH_TAGGED_INCIDENTS, strict_event_time
from geoevents.plans.sql_fragments import finite_double as finite_double_sql
from geoevents.sources import tables as T

# An incident repeats another of its type within so many days and degrees.
REPEAT_DAYS, REPEAT_DISTANCE = 14, 0.002
# Side of a hot spot's cells in degrees, and how many times the mean a busy cell must exceed.
SPOT_CELL, BUSY = 0.01, 3
# A surge is a week with at least so many incidents and over so many times the mean of the weeks before it.
SURGE_LEAST, SURGE_TIMES, SURGE_WEEKS = 3, 3, 52


def near_repeats(reports: DataFrame, days: int = REPEAT_DAYS, distance: float = REPEAT_DISTANCE) -> DataFrame:
    """(id, repeats): incidents that others of the same type followed closely, and how many did.

    Reports without a type, a readable time or a readable point take no part.  Repeated and revised reports of an
    incident don't add to the number.
    """
    timed = reports.withColumn("at", parse_event_time("date"))
    # Counted from the parts of the time, which no time zone shifts.
    second = F.unix_date(F.to_date("at")).cast("long") * 86_400 + F.hour("at") * 3600 + F.minute("at") * 60 + F.second("at")
    events = timed.select("id", F.col("primary_type").alias("kind"), second.alias("second"), finite_double("x").alias("x"), finite_double("y").alias("y"))
    return followers(events.dropna(), distance, days * 86_400).withColumnRenamed("followers", "repeats")


def near_repeat_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Incidents that others of the same type followed within two weeks and about 200 metres."""
    return near_repeats(T.crime_reports(spark, folder))


def hotspots(points: DataFrame, cell: float = SPOT_CELL, busy: float = BUSY) -> DataFrame:
    """(cell_x, cell_y, cells, reports): connected patches of cells with over ``busy`` times the mean of occupied ones.

    ``points`` has ``x`` and ``y`` as numbers.  Cells that share an edge or a corner belong together, and a patch goes by
    its leftmost cell, of several the lowest.
    """
    counted = points.groupBy(*(F.floor(F.col(c) / cell).alias(f"cell_{c}") for c in ("x", "y"))).agg(F.count("*").alias("reports"))
    counted = saved(counted, "cells")
    # The mean of all cells is a single row.
    mean = counted.agg(F.avg("reports").alias("mean"))
    place = F.struct("cell_x", "cell_y")
    cells = saved(counted.join(F.broadcast(mean), F.col("reports") > busy * F.col("mean")).select(place.alias("cell"), "reports"), "busy-cells")
    steps = F.array(*(F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i, j in ((0, 1), (1, -1), (1, 0), (1, 1))))
    beside = cells.select("cell", F.explode(steps).alias("s")).select(
        F.col("cell").alias("a"), F.struct((F.col("cell.cell_x") + F.col("s.i")).alias("cell_x"), (F.col("cell.cell_y") + F.col("s.j")).alias("cell_y")).alias("b"))
    links = beside.join(cells.select(F.col("cell").alias("b")), "b").select("a", "b")
    found = cells.join(components(links).withColumnRenamed("node", "cell"), "cell", "left")
    spot = found.groupBy(F.coalesce("component", "cell").alias("spot")).agg(F.count("*").alias("cells"), F.sum("reports").alias("reports"))
    return spot.select("spot.*", "cells", "reports")


def incident_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """Connected patches of the city's map cells with unusually many tagged crime reports."""
    return hotspots(tagged_incidents(spark, folder).select(finite_double("x").alias("x"), finite_double("y").alias("y")))


def weekly_surges(tagged: DataFrame, least: int = SURGE_LEAST, times: float = SURGE_TIMES, weeks: int = SURGE_WEEKS) -> DataFrame:
    """(ZIPCode, week, incidents, usual): an area's weeks with far more incidents than the mean of the ``weeks`` before.

    Weeks go by their Monday.  Repeated and revised reports of an incident count once a week, weeks without reports count
    as 0, and weeks with less history than that, counted from the first report anywhere, are not judged.
    """
    day = F.to_date(parse_event_time("date"))
    dated = tagged.select(ZIP_TAG, "id", F.date_sub(day, F.weekday(day)).alias("week")).where("week IS NOT NULL")
    counts = saved(dated.distinct().groupBy(ZIP_TAG, "week").agg(F.count("*").alias("incidents")), "weekly-counts")
    # A window holds one row per week of an area, however many reports there are.
    before = Window.partitionBy(ZIP_TAG).orderBy(F.unix_date("week")).rangeBetween(-7 * weeks, -1)
    judged = counts.withColumn("before", F.coalesce(F.sum("incidents").over(before), F.lit(0)))
    first = counts.agg(F.min("week").alias("first"))  # a single row
    surge = (F.col("incidents") >= least) & (F.col("incidents") * weeks > F.col("before") * times)
    found = judged.where(surge).join(F.broadcast(first), F.date_add("first", 7 * weeks) <= F.col("week"))
    return found.select(ZIP_TAG, "week", "incidents", (F.col("before") / weeks).alias("usual"))


def zip_weekly_surges(spark: SparkSession, folder: str) -> DataFrame:
    """Weeks in which a ZIP area had over three times its usual number of incidents."""
    return weekly_surges(tagged_incidents(spark, folder))


# ---------------------------------------------------------------- reference SQL (DuckDB)

NEAR_REPEAT_INCIDENTS_SQL = f"""
WITH e AS (SELECT DISTINCT id, primary_type AS kind, epoch({strict_event_time("date")}) AS t, {finite_double_sql("x")} AS x, {finite_double_sql("y")} AS y
           FROM crime_reports),
u AS (SELECT * FROM e WHERE kind IS NOT NULL AND t IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL)
SELECT a.id, count(DISTINCT b.id) AS repeats
FROM u a JOIN u b ON a.kind = b.kind AND a.id <> b.id AND b.t > a.t AND b.t <= a.t + 1209600
  AND sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) <= 0.002
GROUP BY a.id
"""

INCIDENT_HOTSPOTS_SQL = WITH_TAGGED_INCIDENTS.replace("WITH nr", "WITH RECURSIVE nr", 1) + """,
cells AS (SELECT CAST(floor(CAST(x AS DOUBLE) / 0.01) AS BIGINT) AS cx, CAST(floor(CAST(y AS DOUBLE) / 0.01) AS BIGINT) AS cy, count(*) AS n
          FROM tagged GROUP BY 1, 2),
busy AS (SELECT * FROM cells WHERE n > 3 * (SELECT avg(n) FROM cells)),
reach AS (SELECT cx, cy, cx AS rx, cy AS ry FROM busy
          UNION SELECT r.cx, r.cy, b.cx, b.cy FROM reach r JOIN busy b ON abs(b.cx - r.rx) <= 1 AND abs(b.cy - r.ry) <= 1),
named AS (SELECT cx, cy, min((rx, ry)) AS spot FROM reach GROUP BY 1, 2)
SELECT spot[1] AS cell_x, spot[2] AS cell_y, count(*) AS cells, CAST(sum(n) AS BIGINT) AS reports
FROM named JOIN busy USING (cx, cy) GROUP BY 1, 2
"""

ZIP_WEEKLY_SURGES_SQL = WITH_TAGGED_INCIDENTS + f""",
w AS (SELECT ZIPCode, CAST(date_trunc('week', {strict_event_time("date")}) AS DATE) AS week, count(DISTINCT id) AS incidents
      FROM tagged WHERE {strict_event_time("date")} IS NOT NULL GROUP BY 1, 2),
u AS (SELECT a.ZIPCode, a.week, any_value(a.incidents) AS incidents, coalesce(sum(b.incidents), 0) / 52 AS usual
      FROM w a LEFT JOIN w b ON a.ZIPCode = b.ZIPCode AND b.week < a.week AND b.week >= a.week - 364 GROUP BY 1, 2)
SELECT ZIPCode, week, incidents, usual FROM u
WHERE incidents >= 3 AND incidents > 3 * usual AND week - 364 >= (SELECT min(week) FROM w)
"""
