"""Jobs that evaluate stored predictions and forecasts and build tables for diagnostic charts."""

from pyspark.sql import DataFrame, SparkSession

from wardcast.operators import forecast_results, intervals, scoring
from wardcast.runtime import (
    materialize,
    releasing_scratch,
    run_concurrently,
    ensure_min_parallelism,
)
from wardcast.sources.tables import read_table
from wardcast.sources.warehouse import Warehouse


def _read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weekly_predictions")


def _read_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast_results.with_forecasts(
        ensure_min_parallelism(read_table(spark, data_dir, "forecast_outputs"))
    )


def regression_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute R-squared and the absolute, squared and symmetric percentage errors per model and split."""
    return scoring.scores(
        _read_predictions(spark, data_dir), ["model_id", "sample_name"]
    ).drop("n_next_variance")


def overfit_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's train and test errors to detect overfitting."""
    return scoring.compare_train_test_errors(_read_predictions(spark, data_dir))


def median_fractional_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact median fractional error on the test set."""
    return scoring.median_errors(_read_predictions(spark, data_dir))


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of each model's fractional error in a single pass."""
    return scoring.estimate_error_quantiles(_read_predictions(spark, data_dir))


def binned_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's residuals, binned by actual count, with error bars."""
    return scoring.residuals(
        scoring.compute_calibration_bins(_read_predictions(spark, data_dir))
    )


def error_by_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's holdout error by ward and offence type to show where it performs poorly."""
    return scoring.compute_series_errors(_read_predictions(spark, data_dir))


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the scored models by test error and compare each with the naive baseline (this week's count)."""
    return scoring.build_leaderboard(
        _read_predictions(spark, data_dir), read_table(spark, data_dir, "model_catalog")
    )


def scatter_points(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the test set's predicted and actual counts as points for a log-log scatter plot."""
    return Warehouse(spark, output_dir).replace(
        "scatter_points", scoring.build_chart_points(_read_predictions(spark, data_dir))
    )


def weekly_totals_vs_actuals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each model's predicted and actual weekly totals per offence type for time series charts."""
    return Warehouse(spark, output_dir).replace(
        "weekly_totals",
        scoring.compute_weekly_totals(_read_predictions(spark, data_dir)),
    )


def prediction_calibration_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all chart tables that compare test predictions with actual counts, and return the calibration bins."""
    predictions = _read_predictions(spark, data_dir)
    bins, median_errors = run_concurrently(
        spark,
        [
            lambda: materialize(scoring.compute_calibration_bins(predictions)),
            lambda: scoring.median_errors(predictions),
        ],
    )
    tables = {
        "calibration_bins": bins,
        "binned_residuals": scoring.residuals(bins),
        "scatter_points": scoring.build_chart_points(predictions),
        "median_errors": median_errors,
    }
    return Warehouse(spark, output_dir).replace_all(tables)["calibration_bins"]


def parse_forecast_results(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten the forecasters' JSON output into numeric columns and write them with the actual counts."""
    flat_forecasts = forecast_results.select_actuals_and_forecasts(
        _read_forecasts(spark, data_dir), forecast_results.OUTPUT_KEYS, "float"
    )
    return Warehouse(spark, output_dir).replace("flat_forecasts", flat_forecasts)


def forecast_error_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fractional, symmetric percentage and squared errors of stored forecasts per model and series."""
    return forecast_results.compute_error_metrics(
        _read_forecasts(spark, data_dir), ["model_id"]
    )


def regression_vs_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the fractional errors of regressors and forecasters on the same weeks and offence types."""
    return forecast_results.compare_with_regression(
        _read_forecasts(spark, data_dir), _read_predictions(spark, data_dir)
    )


@releasing_scratch()
def prediction_intervals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    level: float = 0.9,
) -> DataFrame:
    """Write conformal intervals for the validation set, calibrated on each model's test errors, and their coverage."""
    warehouse = Warehouse(spark, output_dir)
    conformal_intervals = intervals.compute_conformal_intervals(
        read_table(spark, data_dir, "weekly_predictions"), level
    )
    written_df = warehouse.replace("prediction_intervals", conformal_intervals)
    warehouse.replace("interval_coverage", intervals.compute_coverage(written_df))
    return written_df
