"""A saved and reloaded arrest model, on reports made up for the test."""

import pytest
from pyspark.ml import PipelineModel

from geoevents.plans.arrest import build_pipeline, save_model, score_reports, usable_rows, without_outcome

SCHEMA = "id long, primary_type string, description string, arrest string"


@pytest.mark.parametrize("more", ["true", "false"])
def test_missing_outcomes_whichever_label_is_more_frequent(spark, scratch, more):
    known = [(i, "NARCOTICS", "POSSESS DRUGS", "true") for i in range(60 if more == "true" else 20)]
    known += [(i, "THEFT", "FROM BUILDING", "false") for i in range(20 if more == "true" else 60)]
    missing = [(100, "Narcotics", "possess drugs", None), (101, "NARCOTICS", "POSSESS DRUGS", "TRUE"), (102, "THEFT", "FROM BUILDING", ""),
               (103, None, "FROM BUILDING", None), (104, "THEFT", None, " true"), (105, "THEFT", "FROM BUILDING", " true")]
    reports = spark.createDataFrame(known + missing, SCHEMA)
    save_model(build_pipeline().pipeline.fit(usable_rows(reports)), f"{scratch}/model")
    got = {r.id: r for r in score_reports(without_outcome(reports), PipelineModel.load(f"{scratch}/model")).collect()}
    assert {i: r.predicted for i, r in got.items()} == {100: "true", 101: "true", 102: "false", 105: "false"}
    assert got[100].probability == got[101].probability > 0.5 > got[102].probability == got[105].probability
    assert [got[i].arrest for i in (100, 101, 102, 105)] == [None, "TRUE", "", " true"]
