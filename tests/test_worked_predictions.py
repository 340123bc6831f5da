"""Tests for the sample, model and prediction jobs, using synthetic data and hand-computed expected rows."""

import json
import math
from datetime import date

import pytest

from tests.building import append_input_file
from wardcast.plans import diagnostics, model_catalog, preparation, serving
from wardcast.sources.warehouse import Warehouse

# All rows are thefts in the week of 14 October 2018, with a current count of 1.
PREDICTIONS = [
    {"n_next": 0, "prediction": 1.0},
    {"n_next": 2, "prediction": 5.0},
    {"n_next": 12, "prediction": -0.5, "ward_text": "01"},
    {"n_next": 7, "prediction": math.nan},
    {"n_next": 3, "prediction": 5.0, "sample_name": "train"},
]
# Both rows are for 22 October, with 4 thefts, 2 narcotics and 0 weapons reports. The second is deliberately truncated.
FORECASTS = [
    {
        "ml_results": json.dumps(
            {"predictions": {"THEFT": 13, "NARCOTICS": "2", "WEAPONS_VIOLATION": 0}}
        )
    },
    {"ml_results": '{"predictions": {"THEFT": 4'},
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    data_dir = append_input_file(
        tmp_path_factory.mktemp("predictions"), "weekly_predictions", PREDICTIONS
    )
    return append_input_file(data_dir, "forecast_outputs", FORECASTS)


def assert_rows(df, *expected):
    approx_rows = [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in expected
    ]
    assert sorted(df.collect()) == approx_rows


def test_overfit_check(spark, folder):
    test_rmse = math.sqrt((1 + 9 + 12.5**2) / 3)
    assert_rows(
        diagnostics.overfit_check(spark, folder),
        (1, 1, 3, 2.0, 5.5, 2.0, test_rmse, test_rmse / 2),
    )


def test_errors_by_series(spark, folder):
    assert_rows(
        diagnostics.error_by_series(spark, folder),
        (1, "01", "THEFT", 1, 12.0, -12.5, 12.5, 1.0, 11.0),
        (1, "28", "THEFT", 2, 1.0, 2.0, 2.0, 1.6, 1.0),
    )


def test_weekly_totals(spark, folder):
    totals = diagnostics.weekly_totals_vs_actuals(spark, folder)
    assert_rows(totals, (1, date(2018, 10, 21), "THEFT", 2, 14, 5.5, 8.5 / 14.5))


def test_calibration_report_and_auxiliary_tables(spark, folder, tmp_path):
    bins = diagnostics.prediction_calibration_report(spark, folder, str(tmp_path))
    assert_rows(
        bins, (1, 0.0, 2, 1.0, 1.0, 3.0, 2.0), (1, 10.0, 1, 12.0, None, -0.5, None)
    )
    warehouse = Warehouse(spark, tmp_path)
    for residuals in (
        warehouse.read("binned_residuals"),
        diagnostics.binned_residuals(spark, folder),
    ):
        assert_rows(residuals, (1, 0.0, 2, 2.0, math.sqrt(5)))
    for points in (
        warehouse.read("scatter_points"),
        diagnostics.scatter_points(spark, folder),
    ):
        assert_rows(
            points,
            (1, 1, 0.5, 1.5, True),
            (1, 2, 2.5, 5.5, True),
            (1, 3, 12.5, 0.0, False),
        )
    for medians in (
        warehouse.read("median_errors"),
        diagnostics.median_fractional_error(spark, folder),
    ):
        assert_rows(medians, (1, 3, 1.2, 1.2))


def test_forecast_scores(spark, folder):
    assert_rows(
        diagnostics.forecast_error_scores(spark, folder),
        (1, "NARCOTICS", 0, 2, None, None, None),
        (1, "THEFT", 1, 1, 2.0, -18 / 17, -81.0),
        (1, "WEAPONS_VIOLATION", 1, 1, 0.0, 0.0, 0.0),
    )


def test_regression_vs_forecast(spark, folder):
    assert_rows(
        diagnostics.regression_vs_forecast(spark, folder),
        (date(2018, 10, 21), "THEFT", 3, 1.4, 1, 2.0),
    )


def test_prediction_intervals_require_enough_test_rows_for_coverage_level(
    spark, tmp_path
):
    test_rows = [{"prediction": 0.0, "n_next": n} for n in (1, 2, 3, 4)]
    valid_rows = [
        {"sample_name": "valid", "prediction": 15.0, "n_next": n} for n in (27, 28)
    ]
    data_dir = append_input_file(
        tmp_path,
        "weekly_predictions",
        [*test_rows, *valid_rows, valid_rows[0] | {"model_id": 2}],
    )
    assert_rows(
        diagnostics.prediction_intervals(spark, data_dir, data_dir, level=0.6),
        (1, 5, 27, 15.0, 4, 3.0, 27.0),
        (1, 6, 28, 15.0, 4, 3.0, 27.0),
        (2, 7, 27, 15.0, 0, None, None),
    )
    assert_rows(
        Warehouse(spark, data_dir).read("interval_coverage"), (1, 2, 0.5), (2, 0, None)
    )
    assert (
        diagnostics.prediction_intervals(spark, data_dir)
        .filter("upper_bound IS NOT NULL")
        .count()
        == 0
    )


def test_split_audit(spark, tmp_path):
    early = date(2018, 10, 14)
    late = date(2023, 1, 22)
    samples = [
        {"n_next_noisy": 1.25},
        {"week_date": late, "n_next": 3, "n_next_noisy": 3.0},
        {"sample_name": "valid"},
    ]
    assert_rows(
        preparation.split_audit(
            spark, append_input_file(tmp_path, "weekly_samples", samples)
        ),
        ("test", 2, 2 / 3, early, late, 1, 1, 2.0, 0.25),
        ("valid", 1, 1 / 3, early, early, 1, 1, 1.0, 0.0),
    )


def test_feature_importance_ranks_null_scores_last(spark, tmp_path):
    scores = {"Year": 0.5, "Ward": 0.5, "Week": "0.9", "N_change": -1}
    models = [{"model_explanation": json.dumps({"permutation_importance": scores})}, {}]
    ranked = model_catalog.importance_long(
        spark, append_input_file(tmp_path, "model_catalog", models)
    ).orderBy("feature_rank")
    assert [(row.feature, row.score) for row in ranked.collect()] == [
        *[("Ward", 0.5), ("Year", 0.5), ("N_change", -1)],
        *[("N_current", None), ("Primary_Type", None), ("Week", None)],
    ]


def test_recursive_forecast_crosses_year_boundary(spark, tmp_path):
    weights = [
        {"feature": "N_current", "weight": 1.0},
        {"feature": "N_change", "weight": 1.0},
        {"feature": "Year", "category": "2019", "weight": -4.0},
    ]
    append_input_file(tmp_path, "model_catalog", [{"weights": weights}])
    latest_sample = {"week_date": date(2018, 12, 23), "n_current": 3, "n_change": 1}
    data_dir = append_input_file(tmp_path, "weekly_samples", [{}, latest_sample])
    steps = (
        serving.recursive_weekly_forecast(spark, data_dir).orderBy("step_no").collect()
    )
    assert [step.forecast for step in steps] == [4, 5, 2, 0, 0, 0, 0, 0]
    assert (steps[0].target_week, steps[-1].target_week) == (
        date(2018, 12, 30),
        date(2019, 2, 17),
    )
