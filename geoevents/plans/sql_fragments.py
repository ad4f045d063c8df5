"""DuckDB SQL pieces shared by the reference SQL of several jobs.

The reference SQL restates a job's result by brute force over the same
Parquet tables, registered as views under their table names, so tests can
compare the Spark plan with an independent computation.
"""

# A strictly formatted 12-hour date-time text parsed to a timestamp, else NULL.
STRICT_EVENT_TIME = (
    "CASE WHEN regexp_full_match({col}, "
    "'(0[1-9]|1[0-2])/(0[1-9]|[12][0-9]|3[01])/[0-9]{{4}} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)') "
    "THEN try_strptime({col}, '%m/%d/%Y %I:%M:%S %p') END"
)


def strict_event_time(col: str) -> str:
    return STRICT_EVENT_TIME.format(col=col)


# Finite double read from decimal text, else NULL.
FINITE_DOUBLE = (
    "CASE WHEN isfinite(TRY_CAST({col} AS DOUBLE)) THEN TRY_CAST({col} AS DOUBLE) END"
)


def finite_double(col: str) -> str:
    return FINITE_DOUBLE.format(col=col)


def point_in_polygon_pairs(points: str, x: str, y: str, layer: str, keys: str) -> str:
    """Brute-force (point row, polygon) pairs: on an edge or an odd crossing count.

    ``points`` must expose a unique ``_rid`` column.  Yields ``_rid`` and the
    layer's ``keys``.
    """
    return f"""
    (SELECT p._rid, {", ".join("e." + k.strip() for k in keys.split(","))}
     FROM (SELECT *, {finite_double(x)} AS _px, {finite_double(y)} AS _py FROM {points}) p
     JOIN (
       SELECT {keys}, r[i].x AS qax, r[i].y AS qay, r[i + 1].x AS qbx, r[i + 1].y AS qby,
              g.xmin AS gx0, g.xmax AS gx1, g.ymin AS gy0, g.ymax AS gy1
       FROM (SELECT {keys}, geometry AS g, unnest(geometry.rings) AS r FROM {layer} WHERE geometry IS NOT NULL) t,
            range(1, len(r)) AS rr(i)
     ) e ON p._px BETWEEN e.gx0 AND e.gx1 AND p._py BETWEEN e.gy0 AND e.gy1
     GROUP BY p._rid, {", ".join("e." + k.strip() for k in keys.split(","))}
     HAVING bool_or(((qbx - qax) * (_py - qay) - (qby - qay) * (_px - qax)) = 0
                    AND _px BETWEEN least(qax, qbx) AND greatest(qax, qbx)
                    AND _py BETWEEN least(qay, qby) AND greatest(qay, qby))
         OR sum(CASE WHEN ((qay > _py) <> (qby > _py))
                      AND (CASE WHEN qby > qay THEN ((qbx - qax) * (_py - qay) - (qby - qay) * (_px - qax)) > 0
                                ELSE ((qbx - qax) * (_py - qay) - (qby - qay) * (_px - qax)) < 0 END)
                     THEN 1 ELSE 0 END) % 2 = 1)
    """


# Common table expressions naming the tagged rows; a query appends its SELECT.
# Row numbers are materialised once so both uses see the same numbering.
WITH_TAGGED_INCIDENTS = f"""
WITH nr AS MATERIALIZED (SELECT row_number() OVER () AS _rid, * FROM crime_reports),
zip_pairs AS {point_in_polygon_pairs("nr", "x", "y", "zip_areas", "ZCTA5CE10")},
tagged AS (SELECT nr.* EXCLUDE (_rid), zip_pairs.ZCTA5CE10 AS ZIPCode FROM nr JOIN zip_pairs USING (_rid))
"""

WITH_TAGGED_POSTS = f"""
WITH np AS MATERIALIZED (SELECT row_number() OVER () AS _rid, * FROM posts),
county_pairs AS {point_in_polygon_pairs("np", "Longitude", "Latitude", "counties", "GEOID, NAME")},
tagged_posts AS (SELECT np.* EXCLUDE (_rid), county_pairs.GEOID, county_pairs.NAME
                 FROM np JOIN county_pairs USING (_rid))
"""
