"""New editions of areas and of published products, and map layers by keyword."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F
from geoevents.operators.spatial import build_polygon_index
from geoevents.plans import atlas, posts
from geoevents.plans.boundaries import store_tagged, update_boundaries
from geoevents.plans.common import tag_incidents, tagged_incidents
from geoevents.sources import tables as T


def _rows(df):
    return Counter(map(str, df.select(sorted(df.columns)).collect()))


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_a_new_edition_leaves_the_table_as_if_tagged_anew(spark, data_root, scratch, name):
    folder = os.path.join(data_root, name)
    reports, old, new = T.crime_reports(spark, folder), T.zip_areas(spark, folder), T.zip_areas_next(spark, folder)
    table = store_tagged(tagged_incidents(spark, folder), f"{scratch}/table", buckets=8)
    assert update_boundaries(table, 1, reports, old, old).count() == 0
    assert _rows(table.read()) == _rows(tagged_incidents(spark, folder))
    assert update_boundaries(table, 2, reports, old, new).count() > 0
    assert _rows(table.read()) == _rows(tag_incidents(reports, build_polygon_index(new, [T.ZIP_KEY])))


def test_a_failed_run_leaves_the_earlier_edition(spark, sf001, scratch):
    reports, areas = T.crime_reports(spark, sf001).limit(200), T.zip_areas(spark, sf001)
    before = _rows(atlas.publish_atlas(reports, areas, scratch))
    broken = reports.withColumn("primary_type", F.raise_error(F.lit("made to fail for the test")).cast("string"))
    with pytest.raises(Exception, match="made to fail"):
        atlas.publish_atlas(broken, areas, scratch)
    assert _rows(atlas.read_atlas(spark, scratch)) == before
    empty = atlas.publish_atlas(reports.limit(0), areas, scratch)
    assert [(r.rows, r.reports) for r in empty.collect()] == [(0, 0)] * 6
    assert _rows(atlas.read_atlas(spark, scratch)) == _rows(empty)
