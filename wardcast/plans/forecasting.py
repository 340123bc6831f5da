"""Forecasting jobs that run directly on the loaded reports: daily across all wards, and weekly per ward."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardcast import settings
from wardcast.functions.literals import create_literal_df
from wardcast.models import daily_forecasters, linear, smoothing
from wardcast.models.backfitting import least_squares
from wardcast.models.features import WEEKLY_FEATURES
from wardcast.models.registry import ModelRegistry
from wardcast.models.workbench import Workbench
from wardcast.operators import daily, forecast_results, panel, reports
from wardcast.operators.joins import union_all
from wardcast.operators.splits import assign_daily_splits, sample
from wardcast.sources.tables import read_table
from wardcast.sources.warehouse import Warehouse

DAILY_COLUMNS = daily_forecasters.SeriesColumns(tuple(settings.DAILY_SERIES))


def _load_daily_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    mapped_reports = reports.mapped_reports(
        reports.kept_reports(read_table(spark, data_dir, "crimes"))
    )
    return assign_daily_splits(daily.build_daily_series(mapped_reports))


def _forecast_test_days(
    workbench: Workbench, days: DataFrame, handle: str | None
) -> DataFrame:
    """Return the test split with forecasts and ``model_id`` added, or an empty DataFrame if ``handle`` is None."""
    if handle is None:
        forecast_exprs = [
            f"double(NULL) AS {name}_predict" for name in DAILY_COLUMNS.series
        ]
        return days.limit(0).selectExpr(
            "*",
            *forecast_exprs,
            "string(NULL) AS ml_results",
            "bigint(NULL) AS model_id",
        )
    model_id = workbench.registry.metadata(handle)["model_id"]
    return workbench.predict(sample(days, "test"), handle).withColumn(
        "model_id", F.lit(model_id).cast("bigint")
    )


def seasonal_baseline_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the daily series from their weekday means, as a baseline for trained forecasters."""
    return daily.forecast_weekday_baseline(_load_daily_splits(spark, data_dir))


def compare_daily_forecasters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily forecasting algorithms by MSE, holding out the last year of the training set."""
    train_df = sample(_load_daily_splits(spark, data_dir), "train")
    fit_end = settings.FORECAST_TRAIN_END - timedelta(
        days=settings.FORECAST_HOLDOUT_DAYS
    )
    trials = daily_forecasters.evaluate_forecasters(
        train_df, DAILY_COLUMNS, fit_end, daily_forecasters.FORECASTERS
    )
    trials_df = create_literal_df(
        spark, trials, "algorithm string, n_days bigint, score double, is_best boolean"
    )
    return trials_df.toDF("candidate", "n_days", "neg_mse", "is_chosen")


def forecast_daily_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select and register a daily forecaster, write its test set forecasts and report its error metrics."""
    days = _load_daily_splits(spark, data_dir)
    workbench = Workbench(Warehouse(spark, output_dir))
    handle = workbench.train_forecaster(sample(days, "train"), DAILY_COLUMNS)
    tables = {
        "daily_forecasts": forecast_results.select_actuals_and_forecasts(
            _forecast_test_days(workbench, days, handle), ["event_date"]
        ),
        "forecast_training_report": workbench.training_report(handle),
    }
    written_df = workbench.warehouse.replace_all(tables)["daily_forecasts"]
    metrics = forecast_results.compute_error_metrics(written_df, []).collect()
    workbench.warehouse.report(
        "daily_forecast_errors", **{row.target_name: row.asDict() for row in metrics}
    )
    return written_df


def store_forecast_outputs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    handles: Sequence[str] = (),
) -> DataFrame:
    """Write each forecaster's JSON output for the test set to ``forecast_outputs``, for the diagnostics jobs.

    If ``handles`` is empty, a forecaster is trained first.
    """
    days = _load_daily_splits(spark, data_dir)
    workbench = Workbench(Warehouse(spark, output_dir))
    handles = handles or [
        workbench.train_forecaster(sample(days, "train"), DAILY_COLUMNS)
    ]
    outputs = union_all(
        _forecast_test_days(workbench, days, handle) for handle in handles
    )
    outputs = outputs.withColumnRenamed("event_date", "forecast_date")
    return workbench.warehouse.replace(
        "forecast_outputs",
        outputs.select(
            *forecast_results.OUTPUT_KEYS, *DAILY_COLUMNS.series, "ml_results"
        ),
    )


def smooth_weekly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit exponential smoothing to the weekly series of each ward and offence type, and forecast one week ahead."""
    return smoothing.smooth_series(
        panel.build_panel(read_table(spark, data_dir, "crimes"))
    )


def forecast_ward_series(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a seasonal forecaster per ward and offence type, and write its forecasts for the validation weeks."""
    weekly_panel = panel.build_panel(read_table(spark, data_dir, "crimes"))
    forecasts = smoothing.compute_seasonal_forecasts(weekly_panel, settings.VALID_FROM)
    return Warehouse(spark, output_dir).replace("ward_forecasts", forecasts)


def predict_weekly_crimes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a linear model and write next-week predictions per ward and offence type for the validation weeks.

    The model is fitted on the week-over-week change, so with no training data it predicts the current count.
    Rows get approximate inverse-variance weights so that a high-volume ward doesn't dominate the fit.
    """
    weekly_panel = panel.build_panel(read_table(spark, data_dir, "crimes"))
    cells = weekly_panel.cells().fillna({"n_change": 0})
    is_train = F.col("week_date") < settings.VALID_FROM
    equations = least_squares(
        cells.filter(is_train & F.isnotnull("n_next")),
        WEEKLY_FEATURES,
        target=F.col("n_next") - F.col("n_current"),
        weight=1 / (1 + F.col("n_current")),
    )
    change_model = linear.fit_linear(equations, WEEKLY_FEATURES)
    coefficients = change_model.encoding.scales | {
        "n_current": change_model.encoding.scales["n_current"] + 1
    }
    model = replace(
        change_model, encoding=replace(change_model.encoding, scales=coefficients)
    )
    registry = ModelRegistry(Warehouse(spark, output_dir))
    handle = registry.register(model, "weekly_panel", "n_next")
    predictions = (
        registry.load(handle)
        .predict(cells.filter(~is_train))
        .selectExpr(
            "week_date",
            *panel.SERIES_KEY,
            "n_current",
            "n_next",
            "greatest(prediction, 0) AS n_next_predict",
        )
    )
    return registry.warehouse.replace("next_week_predictions", predictions)
