"""Tests for column expressions, validated against plain Python equivalents."""

import json
import math
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparing import to_sorted_pandas
from wardcast.functions import dates, metrics
from wardcast.functions import json_values as js
from wardcast.functions.draws import uniform_random, uniform_noise
from wardcast.functions.text import clean_label, zero_padded


def apply_column_function(spark, column_fn, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [result for (result,) in df.select(column_fn(F.col("value"))).collect()]


def test_parses_every_hour_with_and_without_zero_padding(spark):
    timestamps = [datetime(2016, 3, 13, hour, 12, 5) for hour in range(24)]
    padded = [f"{ts:%m/%d/%Y %I:%M:%S %p}" for ts in timestamps]
    unpadded = [
        f"3/13/2016 {ts.hour % 12 or 12}:12:5 {ts:%p}".lower() for ts in timestamps
    ]
    assert (
        apply_column_function(spark, dates.parse_time, padded + unpadded)
        == timestamps * 2
    )


def test_invalid_timestamps_parse_to_null(spark):
    values = [
        None,
        "",
        "junk",
        "05/05/2002",
        "02/29/2015 01:00:00 AM",
        "05/05/2002 13:02:03 PM",
        "5/5/2002 0:2:3 AM",
    ]
    assert set(
        apply_column_function(spark, dates.parse_time, values)
        + apply_column_function(spark, dates.parse_date, values)
    ) == {None}


def test_weeks_start_on_sunday_and_use_year_of_week_start(spark):
    days = [date(1999, 12, 1) + timedelta(offset) for offset in range(11_000)]
    sundays = [day - timedelta(day.isoweekday() % 7) for day in days]
    assert apply_column_function(spark, dates.week_start, days, "date") == sundays
    assert apply_column_function(spark, dates.yearweek, days, "date") == [
        int(f"{sunday:%Y%U}") for sunday in sundays
    ]
    assert apply_column_function(spark, dates.week_text, days, "date") == list(
        map(dates.week_text_of, days)
    )


def test_yearweek_matches_known_values(spark):
    yearweek_by_date = {
        date(2003, 11, 2): 200344,
        date(2016, 1, 1): 201552,
        date(2017, 12, 31): 201753,
    }
    assert apply_column_function(
        spark, dates.yearweek, yearweek_by_date, "date"
    ) == list(yearweek_by_date.values())


def test_zero_padding_does_not_truncate(spark):
    assert apply_column_function(spark, zero_padded, [1, 28, 12345, None], "int") == [
        "01",
        "28",
        "12345",
        None,
    ]


def test_clean_label_only_uppercases_and_trims_spaces(spark):
    assert apply_column_function(
        spark, clean_label, [" vol  aggravé ", "a\t", " "]
    ) == ["VOL  AGGRAVÉ", "A\t", ""]


def test_random_values_are_uniform_and_independent_across_salts_and_seeds(spark):
    columns = [
        uniform_random(17, "split", "id"),
        uniform_random(18, "split", "id"),
        uniform_noise(0.5, 17, "id") + 0.5,
    ]
    samples = to_sorted_pandas(
        spark.range(50_000).select(*columns).toDF("a", "b", "c")
    ).to_numpy()
    assert 0 <= samples.min() and samples.max() < 1
    assert (
        np.abs(
            np.sort(samples, axis=0) - np.linspace(0, 1, len(samples))[:, None]
        ).max()
        < 0.01
    )
    assert np.abs(np.corrcoef(samples.T) - np.eye(3)).max() < 0.02


# These JSON documents are synthetic, and most are intentionally invalid.
@pytest.mark.parametrize(
    ("text", "number", "string"),
    [
        (' {\n "a" : -1.5e1 } ', -15.0, None),
        ('{"a": "0.5"}', None, "0.5"),
        ('{"a": true}', None, None),
        ('{"A": 1}', None, None),
        ('{"a": 1, "b": ', None, None),
        ('{"a": 1}]', None, None),
        ('{"a": 1}, {"a": 2}', None, None),
    ],
)
def test_json_extraction_requires_matching_type_and_well_formed_document(
    spark, text, number, string
):
    parsed_df = js.with_parsed_json(spark.range(1), "document", F.lit(text))
    assert parsed_df.select(
        js.json_number("document", "$.a"), js.json_string("document", "$.a")
    ).first() == (
        number,
        string,
    )


@pytest.mark.parametrize("pretty", [False, True])
def test_json_objects_round_trip(spark, pretty):
    values = ['a "b" \\ \n é', None]
    serialized = apply_column_function(
        spark,
        lambda value: js.build_json_object({"Z": value, "A": F.lit(-5)}, pretty),
        values,
    )
    assert [list(json.loads(text).items()) for text in serialized] == [
        [("Z", value), ("A", -5)] for value in values
    ]
    assert ("\n" in serialized[0]) == pretty


def test_metrics_match_hand_computed_values(spark):
    df = spark.createDataFrame(
        [(0, 0.0), (2, 1.0), (4, 7.0)], "actual bigint, predicted double"
    )
    metrics_df = df.agg(
        *[
            metric_fn(df.actual, df.predicted).alias(name)
            for name, metric_fn in metrics.METRICS.items()
        ]
    )
    assert metrics_df.first().asDict() == pytest.approx(
        {
            "neg_mean_squared_error": -10 / 3,
            "neg_mean_absolute_error": -4 / 3,
            "neg_sym_mean_abs_percent_error": -(2 / 3 + 6 / 11) / 3,
            "r2": 1 - 10 / 8,
        }
    )


def test_is_finite_rejects_nan_infinity_and_null(spark):
    values = [-1e308, math.nan, math.inf, -math.inf, None]
    assert apply_column_function(spark, metrics.is_finite, values, "double") == [
        True,
        False,
        False,
        False,
        False,
    ]
