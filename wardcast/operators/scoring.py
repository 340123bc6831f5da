"""Evaluation of stored weekly predictions: metrics, calibration and chart data.

Null, NaN and infinite predictions are always excluded. Rows are not deduplicated
unless a function says otherwise.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardcast.functions import metrics
from wardcast.operators.medians import compute_exact_medians
from wardcast.operators.numbering import number_rows
from wardcast.operators.splits import sample

HOLDOUT_SPLITS = ("test", "valid")
BIN_WIDTH = 10

# The range of both axes of the log-log chart.
CHART_RANGE = (0.4, 700.0)

# The rank error of the approximate quantiles is at most 1 / 4000 of a model's rows.
QUANTILE_ACCURACY = 4000
ERROR_QUANTILES = {"error_p50": 0.5, "error_p90": 0.9, "error_p99": 0.99}


def filter_usable_predictions(predictions: DataFrame, *splits: str) -> DataFrame:
    """Return the rows with a finite prediction, restricted to ``splits`` if any are given."""
    return (sample(predictions, *splits) if splits else predictions).filter(
        metrics.is_finite("prediction")
    )


def _pair() -> tuple[Column, Column]:
    return F.col("n_next"), F.col("prediction")


def scores(predictions: DataFrame, group_keys: list[str]) -> DataFrame:
    """Compute the row count, label variance and regression metrics of each group."""
    metric_inputs = _pair()
    return (
        filter_usable_predictions(predictions)
        .groupBy(group_keys)
        .agg(
            F.count("*").alias("n_records"),
            F.var_pop("n_next").alias("n_next_variance"),
            metrics.r2(*metric_inputs).alias("r2"),
            (-metrics.mae(*metric_inputs)).alias("neg_mae"),
            (-metrics.mse(*metric_inputs)).alias("neg_mse"),
            metrics.rmse(*metric_inputs).alias("rmse"),
            metrics.neg_smape(*metric_inputs).alias("neg_smape"),
        )
    )


def compare_train_test_errors(predictions: DataFrame) -> DataFrame:
    """Compare each model's train and test errors. An RMSE ratio well over 1 indicates overfitting."""
    actual, predicted = _pair()
    predicted_by_split = {
        name: F.when(F.col("sample_name") == name, predicted)
        for name in ("train", "test")
    }
    return (
        filter_usable_predictions(predictions, *predicted_by_split)
        .groupBy("model_id")
        .agg(
            *[
                F.count(value).alias(f"n_{name}")
                for name, value in predicted_by_split.items()
            ],
            *[
                metrics.mae(actual, value).alias(f"{name}_mae")
                for name, value in predicted_by_split.items()
            ],
            *[
                metrics.rmse(actual, value).alias(f"{name}_rmse")
                for name, value in predicted_by_split.items()
            ],
        )
        .withColumn("rmse_ratio", F.try_divide("test_rmse", "train_rmse"))
    )


def median_errors(predictions: DataFrame) -> DataFrame:
    """Compute the exact lower and interpolated medians of each model's fractional error on test rows."""
    error = metrics.absolute_fractional_error(*_pair())
    return compute_exact_medians(
        filter_usable_predictions(predictions, "test"), ["model_id"], error
    ).selectExpr(
        "model_id",
        "n_records",
        "lower AS lower_median",
        "median AS interpolated_median",
    )


def estimate_error_quantiles(predictions: DataFrame) -> DataFrame:
    """Estimate the median and tail quantiles of each model's fractional error on test rows in a single pass."""
    error = metrics.absolute_fractional_error(*_pair())
    quantiles = F.percentile_approx(
        error, list(ERROR_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        filter_usable_predictions(predictions, "test")
        .groupBy("model_id")
        .agg(
            F.count("*").alias("n_records"),
            *[quantiles[i].alias(name) for i, name in enumerate(ERROR_QUANTILES)],
        )
    )


def compute_calibration_bins(predictions: DataFrame) -> DataFrame:
    """Compute mean actual and predicted counts with their standard errors, per model and bin of test rows."""
    bin_start = F.expr(f"double(n_next div {BIN_WIDTH} * {BIN_WIDTH})")
    return (
        filter_usable_predictions(predictions, "test")
        .groupBy("model_id", bin_start.alias("n_next_bin"))
        .agg(
            F.count("*").alias("n_records"),
            F.avg("n_next").alias("n_next_mean"),
            metrics.standard_error("n_next").alias("n_next_sigma"),
            F.avg("prediction").alias("prediction_mean"),
            metrics.standard_error("prediction").alias("prediction_sigma"),
        )
    )


def residuals(bins: DataFrame) -> DataFrame:
    """Compute the predicted minus actual mean of each calibration bin with enough rows for a standard error."""
    return bins.filter("n_records > 1").selectExpr(
        "model_id",
        "n_next_bin",
        "n_records",
        "prediction_mean - n_next_mean AS residual",
        "hypot(prediction_sigma, n_next_sigma) AS residual_sigma",
    )


def build_chart_points(predictions: DataFrame) -> DataFrame:
    """Build predicted-versus-actual points for test rows, offset so that zeros show on log axes."""
    x, y = (value + metrics.COUNT_OFFSET for value in _pair())
    return filter_usable_predictions(predictions, "test").select(
        "model_id",
        "cell_id",
        x.alias("x_actual"),
        y.alias("y_predicted"),
        (x.between(*CHART_RANGE) & y.between(*CHART_RANGE)).alias("is_in_view"),
    )


def compute_series_errors(predictions: DataFrame) -> DataFrame:
    """Compute holdout errors per model, ward and type, with the MAE of the persistence baseline (``n_current``)."""
    actual, predicted = _pair()
    return (
        filter_usable_predictions(predictions, *HOLDOUT_SPLITS)
        .groupBy("model_id", "ward_text", "primary_type")
        .agg(
            F.count("*").alias("n_records"),
            F.avg(actual).alias("mean_actual"),
            metrics.bias(actual, predicted).alias("bias"),
            metrics.mae(actual, predicted).alias("mae"),
            F.avg(metrics.absolute_fractional_error(actual, predicted)).alias(
                "mean_fractional_error"
            ),
            metrics.mae(actual, F.col("n_current")).alias("persistence_mae"),
        )
    )


def build_leaderboard(predictions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rank models by test MSE. Positive ``skill`` means a model beats the persistence baseline (``n_current``)."""
    actual, predicted = _pair()
    models = (
        filter_usable_predictions(predictions, "test")
        .groupBy("model_id")
        .agg(
            F.count("*").alias("n_records"),
            metrics.mse(actual, predicted).alias("mse"),
            metrics.mse(actual, F.col("n_current")).alias("persistence_mse"),
        )
        .join(catalog.select("model_id", "model_handle"), "model_id", "left")
        .select("model_id", "model_handle", "n_records", "mse", "persistence_mse")
        .withColumn("skill", 1 - F.try_divide("mse", "persistence_mse"))
    )
    ranked = number_rows(models, "model_rank", ["mse", "model_id"])
    return ranked.withColumn("model_rank", F.col("model_rank").cast("int"))


def compute_weekly_totals(predictions: DataFrame) -> DataFrame:
    """Sum holdout predictions and actual counts across wards, per model, target week and type.

    Identical rows are deduplicated first, as they would inflate the totals.
    """
    error = metrics.absolute_fractional_error(
        F.col("actual_total"), F.col("predicted_total")
    )
    return (
        filter_usable_predictions(predictions, *HOLDOUT_SPLITS)
        .distinct()
        .groupBy(
            "model_id", F.date_add("week_date", 7).alias("target_week"), "primary_type"
        )
        .agg(
            F.count_distinct("ward_text").alias("n_wards"),
            F.sum("n_next").alias("actual_total"),
            F.sum("prediction").alias("predicted_total"),
        )
        .withColumn("fractional_error", error)
    )
