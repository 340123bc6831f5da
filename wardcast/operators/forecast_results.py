"""Parse the JSON output of daily forecasters into columns and compute error metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardcast import settings
from wardcast.functions import dates, metrics
from wardcast.functions.json_values import (
    json_number,
    build_json_object,
    with_parsed_json,
)
from wardcast.operators import scoring

OUTPUT_KEYS = ["model_id", "forecast_date", "year_text", "week_text", "weekday_text"]


def to_results_json(predictions: dict[str, Column]) -> Column:
    """Serialize predictions as an ``ml_results`` JSON document."""
    return build_json_object(
        {
            "predictions": F.struct(
                *[value.alias(key) for key, value in predictions.items()]
            )
        }
    )


def with_forecasts(outputs: DataFrame) -> DataFrame:
    """Add ``<series>_predict`` for each series; null if the value in ``ml_results`` is missing or non-numeric."""
    forecast_cols = {
        f"{series}_predict": json_number("results", f"$.predictions.{series.upper()}")
        for series in settings.DAILY_SERIES
    }
    return (
        with_parsed_json(outputs, "results", "ml_results")
        .withColumns(forecast_cols)
        .drop("results")
    )


def select_actuals_and_forecasts(
    forecasts: DataFrame, keys: list[str], data_type: str = "double"
) -> DataFrame:
    """Select the key columns, followed by the actual count and forecast for each series."""
    column_pairs = [
        (series, F.col(f"{series}_predict").cast(data_type))
        for series in settings.DAILY_SERIES
    ]
    return forecasts.select(
        *keys, *[column for pair in column_pairs for column in pair]
    )


def _unpivot_series(forecasts: DataFrame, keys: list[str]) -> DataFrame:
    series_structs = [
        F.struct(
            F.lit(series.upper()).alias("target_name"),
            F.lit(primary_type).alias("primary_type"),
            F.col(series).alias("actual"),
            F.col(f"{series}_predict").alias("forecast"),
        )
        for series, primary_type in settings.DAILY_SERIES.items()
    ]
    return forecasts.select(*keys, F.inline(F.array(*series_structs)))


def compute_error_metrics(forecasts: DataFrame, keys: list[str]) -> DataFrame:
    """Compute mean fractional error, negative SMAPE and negative MSE per group and series."""
    metric_inputs = F.col("actual"), F.col("forecast")
    return (
        _unpivot_series(forecasts, keys)
        .groupBy(*keys, "target_name")
        .agg(
            F.count("forecast").alias("n_scored"),
            F.count_if(F.isnull("forecast")).alias("n_missing"),
            F.avg(metrics.fractional_error(*metric_inputs)).alias(
                "mean_fractional_error"
            ),
            metrics.neg_smape(*metric_inputs).alias("neg_smape"),
            (-metrics.mse(*metric_inputs)).alias("neg_mse"),
        )
    )


def compare_with_regression(forecasts: DataFrame, predictions: DataFrame) -> DataFrame:
    """Compare the mean fractional error of weekly regressors and daily forecasters for each shared week and type."""

    def compute_weekly_error(
        df: DataFrame, model_type: str, day: Column, actual: str, predicted: str
    ) -> DataFrame:
        return df.groupBy(
            dates.week_start(day).alias("week_start"), "primary_type"
        ).agg(
            F.count(predicted).alias(f"n_{model_type}"),
            F.avg(metrics.fractional_error(F.col(actual), F.col(predicted))).alias(
                f"{model_type}_error"
            ),
        )

    weekly = scoring.filter_usable_predictions(
        predictions, *scoring.HOLDOUT_SPLITS
    ).filter(F.col("primary_type").isin(*settings.DAILY_SERIES.values()))
    daily = _unpivot_series(forecasts, ["forecast_date"])
    regression_errors = compute_weekly_error(
        weekly, "regression", F.date_add("week_date", 7), "n_next", "prediction"
    )
    forecast_errors = compute_weekly_error(
        daily, "forecast", F.col("forecast_date"), "actual", "forecast"
    )
    return regression_errors.join(
        forecast_errors.filter("n_forecast > 0"), ["week_start", "primary_type"]
    )
