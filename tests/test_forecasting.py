"""Tests for forecasters, covering synthetic series with known patterns and accuracy on held-out dates."""

from dataclasses import replace
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from tests.building import append_input_file, format_export_timestamp
from tests.comparing import assert_same_rows, run_reference_sql, to_sorted_pandas
from wardcast.models.daily_forecasters import (
    FORECASTERS,
    SeriesColumns,
    select_best_forecaster,
    fit_forecasters,
)
from wardcast.plans import forecasting
from wardcast.sources.warehouse import Warehouse

SERIES = ["theft", "narcotics", "weapons_violation"]
FORECASTS = [f"{name}_predict" for name in SERIES]
CELL_KEYS = ["week_date", "ward", "primary_type"]
VALID_FROM = date(2023, 1, 20)


def make_calendar(n_days: int) -> pd.DataFrame:
    return pd.DataFrame(
        {
            "event_date": [
                date(2014, 1, 1) + timedelta(offset) for offset in range(n_days)
            ]
        }
    )


def test_recovers_weekday_seasonal_and_exogenous_effects_with_missing_dates(spark):
    rng = np.random.default_rng(0)
    days = (
        make_calendar(1500)
        .assign(holiday=rng.random(1500) < 0.2)
        .rename(columns={"event_date": "day"})
    )
    is_friday = days.day.map(date.weekday) == 4
    days["level"] = (
        100
        + 30 * is_friday
        + 20 * np.sin(days.index * 2 * np.pi / 365.25)
        - 40 * days.holiday
    )
    days["n"] = rng.poisson(days.level)
    train_df = spark.createDataFrame(days[:1200].sample(frac=0.8, random_state=0))
    model, trials = select_best_forecaster(
        train_df, SeriesColumns(["n"], "day", ["holiday"]), FORECASTERS
    )
    assert [trial["algorithm"] for trial in trials[2:]] == ["weekday_mean", "mean"]
    forecasts = to_sorted_pandas(
        model.predict(spark.createDataFrame(days[1200:].drop(columns="n")))
    )
    assert (forecasts.n_predict - forecasts.level).abs().mean() < 2.5


def test_lagged_forecaster_learns_cross_series_lag(spark):
    leading_series = np.append(np.random.default_rng(0).poisson(100, 1000), 130)
    days = make_calendar(1000).assign(
        leader=leading_series[1:], follower=leading_series[:-1]
    )
    *_, lagged_model = fit_forecasters(
        spark.createDataFrame(days), SeriesColumns(["leader", "follower"])
    )
    forecasts = to_sorted_pandas(
        lagged_model.predict(spark.createDataFrame(make_calendar(1500)[1000:])),
        "event_date",
    ).follower_predict
    assert forecasts[0] == pytest.approx(130, abs=3)
    assert list(forecasts[5:]) == pytest.approx([100] * 495, abs=5)


def test_single_training_day_yields_constant_forecast(spark):
    model, trials = select_best_forecaster(
        spark.createDataFrame(make_calendar(1).assign(n=4)),
        SeriesColumns(["n"]),
        ["lagged"],
    )
    assert trials == []
    assert set(
        to_sorted_pandas(
            model.predict(spark.createDataFrame(make_calendar(30)))
        ).n_predict
    ) == {4}


def test_daily_forecasts_cover_test_dates_within_tolerance_of_mean_baseline(
    spark, any_data
):
    days = run_reference_sql("build_forecast_sets", any_data).sort_values("event_date")
    train, test = (days[days.sample_name == name] for name in ("train", "test"))
    result = to_sorted_pandas(
        forecasting.forecast_daily_counts(spark, any_data), "event_date"
    )
    assert list(result.event_date) == ([] if train.empty else list(test.event_date))
    if len(result):
        assert (result[SERIES].to_numpy() == test[SERIES].to_numpy()).all()
        total_mse = ((result[FORECASTS].to_numpy() - result[SERIES]) ** 2).mean().sum()
        assert (
            total_mse
            <= 1 + 1.25 * ((test[SERIES] - train[SERIES].mean()) ** 2).mean().sum()
        )


def test_daily_forecasts_capture_weekday_peak_without_leakage(spark, tmp_path):
    days = [date(2018, 7, 1) + timedelta(offset) for offset in range(130)]
    types_by_day = {
        day: ["THEFT"] * (60 if day.weekday() == 4 else 30)
        + ["NARCOTICS", "WEAPONS VIOLATION"]
        for day in days
    }
    reports = [
        {"date_text": format_export_timestamp(day), "primary_type": name}
        for day in days
        for name in types_by_day[day]
    ]
    data_dir = append_input_file(tmp_path, "crimes", reports)
    result = to_sorted_pandas(
        forecasting.forecast_daily_counts(spark, data_dir, data_dir), "event_date"
    )
    assert list(result.theft_predict) == pytest.approx(list(result.theft))
    assert Warehouse(spark, data_dir).tables() == [
        "daily_forecasts",
        "forecast_training_report",
        "model_catalog",
    ]

    append_input_file(
        tmp_path,
        "crimes",
        [{"date_text": format_export_timestamp(date(2018, 10, 16))}] * 500,
    )
    rerun_result = to_sorted_pandas(
        forecasting.forecast_daily_counts(spark, data_dir), "event_date"
    )
    np.testing.assert_allclose(rerun_result[FORECASTS], result[FORECASTS])


def test_forecaster_comparison_scores_on_last_training_year(spark, medium_data):
    days = run_reference_sql("build_forecast_sets", medium_data).query(
        "sample_name == 'train'"
    )
    is_train = days.event_date <= date(2017, 10, 15)
    train, holdout = days[is_train], days[~is_train]
    weekday_means = (
        train.groupby("weekday_text")[SERIES]
        .mean()
        .loc[holdout.weekday_text]
        .to_numpy()
    )
    scores = to_sorted_pandas(
        forecasting.compare_daily_forecasters(spark, medium_data), "candidate"
    ).set_index("candidate")
    assert scores.n_days.to_dict() == dict.fromkeys(FORECASTERS, len(holdout))
    assert scores.neg_mse["mean"] == pytest.approx(
        -((holdout[SERIES] - train[SERIES].mean()) ** 2).mean(axis=None)
    )
    assert scores.neg_mse["weekday_mean"] == pytest.approx(
        -((holdout[SERIES] - weekday_means) ** 2).mean(axis=None)
    )
    assert list(scores.index[scores.is_chosen]) == [scores.neg_mse.idxmax()]


def test_next_week_predictions_beat_naive_baseline(spark, any_data):
    cells = run_reference_sql("weekly_cells", any_data)
    result = to_sorted_pandas(
        forecasting.predict_weekly_crimes(spark, any_data), *CELL_KEYS
    )
    expected = cells[cells.week_date >= VALID_FROM].sort_values(
        CELL_KEYS, ignore_index=True
    )
    pd.testing.assert_frame_equal(result.iloc[:, :-1], expected[result.columns[:-1]])
    assert np.isfinite(result.n_next_predict).all()
    squared_errors = (
        result[["n_next_predict", "n_current"]].sub(result.n_next, axis=0) ** 2
    )
    model_error, baseline_error = squared_errors.div(1 + result.n_current, axis=0).sum()
    assert model_error < baseline_error


def test_ward_forecast_error_is_within_tolerance_of_series_mean_baseline(
    spark, any_data
):
    cells = run_reference_sql("weekly_cells", any_data)
    is_train = cells.week_date < VALID_FROM
    means = cells[is_train].groupby(CELL_KEYS[1:]).n_current.mean().rename("usual")
    result = to_sorted_pandas(
        forecasting.forecast_ward_series(spark, any_data), *CELL_KEYS
    ).join(means, on=CELL_KEYS[1:])
    assert list(result.n_current) == list(
        cells[~is_train].sort_values(CELL_KEYS).n_current
    )
    assert np.isfinite(result.forecast).all() and result.forecast.min() >= 0
    squared_errors = result[["forecast", "usual"]].sub(result.n_current, axis=0) ** 2
    model_error, baseline_error = squared_errors.div(1 + result.usual, axis=0).sum()
    assert model_error <= 1.1 * baseline_error


@pytest.mark.parametrize(
    "job", [forecasting.forecast_ward_series, forecasting.predict_weekly_crimes]
)
def test_every_validation_cell_has_finite_forecast_on_dirty_data(
    spark, hostile_data, job
):
    cells = run_reference_sql("weekly_cells", hostile_data)
    expected = cells[cells.week_date >= VALID_FROM].sort_values(
        CELL_KEYS, ignore_index=True
    )
    result = to_sorted_pandas(job(spark, hostile_data), *CELL_KEYS)
    pd.testing.assert_frame_equal(
        result[[*CELL_KEYS, "n_current"]], expected[[*CELL_KEYS, "n_current"]]
    )
    assert len(result) > 0 and np.isfinite(result.iloc[:, -1]).all()


def make_declining_series() -> list[dict]:
    weeks = [date(2023, 7, 9) - timedelta(weeks=weeks_ago) for weeks_ago in range(300)]
    return [
        {"date_text": format_export_timestamp(week)}
        for week in weeks
        for _ in range(5 if week.year > 2020 else 20)
    ]


def test_ward_forecast_adapts_to_level_shift(spark, tmp_path):
    result = to_sorted_pandas(
        forecasting.forecast_ward_series(
            spark, append_input_file(tmp_path, "crimes", make_declining_series())
        )
    )
    assert list(result.forecast) == pytest.approx([5] * 25, abs=1)


@pytest.mark.parametrize(
    "job", [forecasting.forecast_ward_series, forecasting.predict_weekly_crimes]
)
def test_weekly_forecasts_do_not_leak_future_counts(spark, tmp_path, job):
    def get_forecasts_before_cutoff():
        df = job(spark, str(tmp_path)).where("week_date < '2023-03-05'")
        return df.select("week_date", df.columns[-1])

    append_input_file(tmp_path, "crimes", make_declining_series())
    expected_df = get_forecasts_before_cutoff()
    append_input_file(
        tmp_path,
        "crimes",
        [{"date_text": format_export_timestamp(date(2023, 3, 5))}] * 500,
    )
    assert_same_rows(get_forecasts_before_cutoff(), expected_df)


def test_ward_forecasts_beat_mean_baseline_when_mean_count_is_at_least_one(
    spark, tmp_path
):
    rng = np.random.default_rng(2)
    reports = [
        {
            "date_text": format_export_timestamp(
                date(2023, 7, 9) - timedelta(weeks=weeks_ago)
            ),
            "ward": ward,
        }
        for ward in range(1, 9)
        for weeks_ago in range(300)
        for _ in range(rng.poisson(ward * (1 + weeks_ago / 400)))
    ]
    data_dir = append_input_file(tmp_path, "crimes", reports)
    cells = run_reference_sql("weekly_cells", data_dir)
    means = (
        cells[cells.week_date < VALID_FROM]
        .groupby("ward")
        .n_current.mean()
        .rename("usual")
    )
    result = to_sorted_pandas(forecasting.forecast_ward_series(spark, data_dir)).join(
        means, on="ward"
    )
    model_error, baseline_error = (
        (result[["forecast", "usual"]].sub(result.n_current, axis=0) ** 2)
        .div(1 + result.usual, axis=0)
        .sum()
    )
    assert means.min() >= 1 and model_error < baseline_error


def test_lag_term_covers_full_forecast_horizon(spark):
    days_df = spark.createDataFrame(make_calendar(443).assign(n=0))
    constant_model = next(
        fit_forecasters(
            days_df.where("event_date = '2014-01-01'"), SeriesColumns(["n"])
        )
    )
    lagged_model = replace(
        constant_model,
        algorithm="lagged",
        lag_effects=[[0.999]],
        last_residuals=[100.0],
    )
    assert to_sorted_pandas(lagged_model.predict(days_df), "event_date").n_predict[
        442
    ] == pytest.approx(100 * 0.999**442)
