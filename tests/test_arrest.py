"""Arrest classifier: metric arithmetic, label order, features and accuracy floor."""

import os

import pytest

from geoevents.plans import arrest


def test_weighted_metrics_from_a_confusion_matrix(spark):
    # 4 true negatives, 1 false positive, 2 false negatives, 1 true positive.
    cm = spark.createDataFrame([(0.0, 0.0, 4), (0.0, 1.0, 1), (1.0, 0.0, 2), (1.0, 1.0, 1)], "label double, prediction double, rows bigint")
    m = arrest.weighted_metrics(cm).first()
    assert m["accuracy"] == pytest.approx(0.625)
    assert m["weighted_precision"] == pytest.approx(0.604167, abs=1e-6)
    assert m["weighted_recall"] == pytest.approx(0.625)


def test_label_index_orders_by_frequency_then_text(spark):
    rows = spark.createDataFrame([("true",), ("true",), ("false",)], "arrest string")
    got = {r["arrest"]: r["label"] for r in arrest.label_index(rows).collect()}
    assert got == {"true": 0.0, "false": 1.0}
    tie = spark.createDataFrame([("true",), ("false",)], "arrest string")
    got = {r["arrest"]: r["label"] for r in arrest.label_index(tie).collect()}
    assert got == {"false": 0.0, "true": 1.0}


def test_term_features(spark):
    df = spark.createDataFrame([("theft",), ("battery",), ("A b, C ",)], "value string")
    got = {r["value"]: (r["buckets"], r["counts"]) for r in arrest.term_features(df, "value").collect()}
    assert got["theft"] == ([182], [1.0])
    assert got["battery"] == ([635], [1.0])
    assert sum(got["A b, C "][1]) == 3.0


def test_single_fit_accuracy_floor(spark, data_root):
    m = arrest.arrest_model_single_fit(spark, os.path.join(data_root, "sf0.01")).first()
    assert m["accuracy"] >= 0.80
    assert m["weighted_recall"] == pytest.approx(m["accuracy"])


def test_weighted_cases_give_the_model_of_all_rows(spark, data_root):
    reports = spark.read.parquet(os.path.join(data_root, "sf0.01", "crime_reports.parquet"))
    rows = arrest.usable_rows(reports)
    # Enough iterations to converge, since the two start with steps of different length.
    single = arrest.build_pipeline(max_iter=200).pipeline.fit(rows).stages[-1]
    weighted = arrest.fit_cases(arrest.weighted_cases(rows), max_iter=200).stages[-1]
    assert weighted.intercept == pytest.approx(single.intercept, abs=1e-3)
    assert weighted.coefficients.toArray() == pytest.approx(single.coefficients.toArray(), abs=1e-3)


def test_tuned_model(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    run = arrest.tuned_run(spark, folder)
    assert len(run.settings) == 16 and all(0.75 <= auc <= 1 for auc in run.validation_auc)
    confusion = arrest.arrest_confusion_matrix(spark, folder)
    got = arrest.arrest_prediction(spark, folder).first()
    assert got["accuracy"] >= 0.80 and got == arrest.weighted_metrics(confusion).first()
    assert arrest.arrest_test_auc(spark, folder).first()["auc"] >= 0.75
    zips = arrest.arrest_prediction_by_zip(spark, folder).agg({"correct": "sum", "test_rows": "sum"}).first()
    assert zips["sum(correct)"] / zips["sum(test_rows)"] == pytest.approx(got["accuracy"])
