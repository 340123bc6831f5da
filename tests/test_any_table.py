"""Test the accuracy of the generic training and forecasting jobs on held-out data."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tests.building import append_input_file, read_input_table
from tests.comparing import to_sorted_pandas
from wardcast import Warehouse, cli
from wardcast.plans.any_table import forecast_any_table, train_on_any_table

TARGETS = ["theft", "narcotics", "weapons_violation"]


def linear_baseline_mse(
    pdf: pd.DataFrame,
    features: list[str],
    target: str,
    is_train: pd.Series,
    is_test: pd.Series,
) -> float:
    design_matrix = pd.get_dummies(pdf[features].assign(constant=1)).to_numpy(float)
    weights = np.linalg.lstsq(
        design_matrix[is_train], pdf[target][is_train], rcond=1e-10
    )[0]
    return ((design_matrix[is_test] @ weights - pdf[target][is_test]) ** 2).mean()


def test_best_regressor_per_table_is_competitive_with_linear_baseline(
    spark, medium_data, tmp_path
):
    predictions = to_sorted_pandas(
        train_on_any_table(spark, medium_data, str(tmp_path))
    )
    mse_by_table = (
        ((predictions.prediction - predictions.actual) ** 2)
        .groupby(predictions.table_name)
        .mean()
    )
    weekly, daily = (
        read_input_table(medium_data, name).to_pandas()
        for name in ("weekly_samples", "forecast_outputs")
    )
    is_train = weekly.sample_name == "train"
    is_test = weekly.sample_name == "test"
    is_odd_day = daily.forecast_date.map(lambda day: day.day % 2 == 1)
    weekly_features = ["year_text", "week_text", "ward_text", "primary_type"]
    daily_features = ["year_text", "week_text", "weekday_text", *TARGETS[1:]]
    assert (
        len(predictions) == is_test.sum() + (~is_odd_day).sum()
        and np.isfinite(predictions.prediction).all()
    )
    assert mse_by_table["weekly_samples"] <= 0.55 * linear_baseline_mse(
        weekly, weekly_features, "n_current", is_train, is_test
    )
    assert mse_by_table["forecast_outputs"] <= 1.5 * linear_baseline_mse(
        daily, daily_features, "theft", is_odd_day, ~is_odd_day
    )
    assert (
        Warehouse(spark, tmp_path)
        .read("weekly_samples_training_report")
        .where("score IS NOT NULL")
        .count()
        == 5
    )


def load_daily_counts(data_dir) -> pd.DataFrame:
    daily_counts = (
        read_input_table(data_dir, "forecast_outputs")
        .to_pandas()
        .drop(columns="ml_results")
    )
    daily_counts = daily_counts.groupby(
        ["model_id", "forecast_date"], as_index=False
    ).max()
    return daily_counts.assign(
        is_held_out=daily_counts.groupby("model_id").cumcount(ascending=False) < 14
    )


def test_area_forecasts_are_competitive_with_historical_mean_baseline(spark, any_data):
    daily_counts = load_daily_counts(any_data)
    history = (
        daily_counts[~daily_counts.is_held_out]
        .melt("model_id", TARGETS, "target_name")
        .groupby(["model_id", "target_name"])
    )
    forecasts = to_sorted_pandas(forecast_any_table(spark, any_data))
    forecasts = forecasts.join(
        history.value.agg(usual="mean", n_dates="size"), on=["model_id", "target_name"]
    )
    assert (
        len(forecasts) == 14 * history.ngroups and np.isfinite(forecasts.forecast).all()
    )
    long_series = forecasts[forecasts.n_dates >= 28]
    model_error, baseline_error = (
        (long_series[["forecast", "usual"]].sub(long_series.actual, axis=0) ** 2)
        .div(1 + long_series.usual, axis=0)
        .sum()
    )
    n_areas = long_series.model_id.nunique()
    assert (
        model_error
        <= (0.9 if n_areas >= 30 else 1.1 if n_areas >= 4 else 1.5) * baseline_error
    )


def test_held_out_counts_do_not_leak_into_forecasts(spark, small_data, tmp_path):
    daily_counts = load_daily_counts(small_data)
    daily_counts.loc[daily_counts.is_held_out, TARGETS] += 1000
    perturbed_dir = append_input_file(
        tmp_path, "forecast_outputs", pa.Table.from_pandas(daily_counts)
    )
    sort_keys = "model_id", "forecast_date", "target_name"
    forecasts = [
        to_sorted_pandas(forecast_any_table(spark, data_dir), *sort_keys).forecast
        for data_dir in (small_data, perturbed_dir)
    ]
    np.testing.assert_allclose(*forecasts, atol=1e-9)


def test_cli_trains_and_forecasts_on_custom_table(spark, tmp_path):
    days = [date(2020, 1, 1) + timedelta(n) for n in range(300)]
    rows = [
        {"opened": day, "kind": str(day.weekday()), "visits": 500 + 100 * day.weekday()}
        for day in days
    ]
    data_dir = append_input_file(tmp_path, "desk", pa.Table.from_pylist(rows))
    common_args = [data_dir, "--output-dir", data_dir, "--table", "desk", "--show", "0"]
    train_args = ["--target", "visits", "--exclude", "opened", "--algorithms", "linear"]
    cli.main(
        [
            "train_table_regressor",
            *common_args,
            *train_args,
            "--learn-where",
            "true",
            "--predict-where",
            "kind = '2'",
        ]
    )
    forecast_args = [
        "--date-column",
        "opened",
        "--targets",
        "visits",
        "--known-ahead",
        "kind",
        "--horizon",
        "7",
    ]
    cli.main(["forecast_any_table", *common_args, *forecast_args, "--series-key"])
    warehouse = Warehouse(spark, data_dir)
    assert warehouse.read("desk_predict").first().prediction == pytest.approx(700)
    forecasts = to_sorted_pandas(warehouse.read("desk_forecast"), "opened")
    assert list(forecasts.opened) == days[-7:]
    np.testing.assert_allclose(forecasts.forecast, forecasts.actual, rtol=0.01)
