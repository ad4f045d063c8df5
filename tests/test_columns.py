"""Column functions: strict date parsing, periods, keywords, names, labels."""

import datetime as dt

import pytest

from geoevents.functions import columns as C
from geoevents.operators.aggregates import count_by_period


def _one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("r")).first()["r"]


@pytest.mark.parametrize(
    "text,expected",
    [
        ("01/05/2020 12:00:00 AM", dt.datetime(2020, 1, 5, 0, 0)),
        ("01/05/2020 12:00:00 PM", dt.datetime(2020, 1, 5, 12, 0)),
        ("1/5/2020 01:00:00 PM", None),
        ("02/30/2020 01:00:00 PM", None),
        ("01/05/2020 13:00:00 PM", None),
        ("2014-05-07T13:00:00", None),
        ("unknown", None),
        ("", None),
        (None, None),
    ],
)
def test_parse_event_time(spark, text, expected):
    assert _one(spark, C.parse_event_time("v"), text) == expected


def test_split_keywords_keeps_spaces_and_empty_pieces(spark):
    assert _one(spark, C.split_keywords("v"), "A, b,,a,") == ["a", " b", "", "a", ""]
    assert _one(spark, C.split_keywords("v"), None) is None


def test_has_keyword_is_exact(spark):
    assert _one(spark, C.has_keyword(C.split_keywords("v"), "click"), "Click,x") is True
    assert _one(spark, C.has_keyword(C.split_keywords("v"), "click"), "a, click") is False
    assert _one(spark, C.has_keyword(C.split_keywords("v"), "click"), None) is False


def test_month_periods_sort_as_text_with_null_first(spark):
    rows = [("10/01/2020 01:00:00 AM",), ("02/01/2020 01:00:00 AM",), ("01/01/2020 01:00:00 AM",), (None,)]
    df = spark.createDataFrame(rows, "d string")
    out = [r["TimePeriod"] for r in count_by_period(df, C.parse_event_time("d"), "month").collect()]
    assert out == [None, "2020-1", "2020-10", "2020-2"]


def test_period_unit_is_checked():
    assert C.check_period_unit("YEAR") == "year"
    with pytest.raises(ValueError):
        C.check_period_unit("week")


def test_normalize_column_names(spark):
    df = spark.createDataFrame([(1, 2)], "`Case Number` int, `Primary Type` int")
    assert C.normalize_column_names(df).columns == ["CaseNumber", "PrimaryType"]
    clash = spark.createDataFrame([(1, 2)], "`a b` int, `AB` int")
    with pytest.raises(ValueError):
        C.normalize_column_names(clash)


def test_valid_labels(spark):
    df = spark.createDataFrame([("true",), ("TRUE",), ("false",), (None,), (" true",)], "a string")
    kept = [r["a"] for r in df.where(C.is_valid_label("a")).collect()]
    assert kept == ["true", "false"]


def test_date_bound_rejects_bad_text():
    with pytest.raises(ValueError):
        C.parse_date_bound("1/5/2020")
    with pytest.raises(ValueError):
        C.parse_date_bound("02/30/2020")


def test_weekday_is_iso(spark):
    # 2024-01-01 was a Monday and 2024-01-07 a Sunday.
    mon = _one(spark, C.weekday_iso(C.parse_event_time("v")), "01/01/2024 10:00:00 AM")
    sun = _one(spark, C.weekday_iso(C.parse_event_time("v")), "01/07/2024 10:00:00 AM")
    assert (mon, sun) == (1, 7)


def test_finite_double(spark):
    for text, want in [(" 1.5", 1.5), ("NaN", None), ("Infinity", None), ("38.2N", None), ("", None)]:
        assert _one(spark, C.finite_double("v"), text) == want
