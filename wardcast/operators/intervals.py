"""Split conformal prediction intervals, calibrated on each model's test split and applied to its validation split."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardcast.operators.joins import lookup_join
from wardcast.operators.medians import compute_order_statistics
from wardcast.operators.scoring import filter_usable_predictions
from wardcast.runtime import materialize


def compute_conformal_intervals(predictions: DataFrame, level: float) -> DataFrame:
    """Compute a prediction interval with coverage probability ``level`` for each usable validation row.

    Residuals are scaled by an approximate Poisson standard deviation, so larger predictions get wider intervals.
    The bounds are null for a model with too few test rows to calibrate at that level.
    """
    if not 0 < level < 1:
        raise ValueError("the level must lie between 0 and 1")
    numerator, denominator = Fraction(str(level)).as_integer_ratio()
    rank_sql = f"({numerator}BD * (total + 1) + {denominator - 1}) div {denominator}"
    scale = F.sqrt(1 + F.abs("prediction"))
    score = F.abs(F.col("n_next") - F.col("prediction")) / scale
    quantiles = materialize(
        compute_order_statistics(
            filter_usable_predictions(predictions, "test"),
            ["model_id"],
            score,
            (rank_sql, rank_sql),
        )
    )
    bounds = (F.col("prediction") + sign * F.col("upper") * scale for sign in (-1, 1))
    lower, upper = (F.when(bound < 0, 0.0).otherwise(bound) for bound in bounds)
    return lookup_join(
        filter_usable_predictions(predictions, "valid"), quantiles, ["model_id"]
    ).select(
        "model_id",
        "cell_id",
        "n_next",
        "prediction",
        F.zeroifnull("n_records").alias("n_calibration"),
        lower.alias("lower_bound"),
        upper.alias("upper_bound"),
    )


def compute_coverage(intervals: DataFrame) -> DataFrame:
    """Count each model's non-null intervals and compute the fraction that contain the actual value."""
    is_covered = (
        F.col("n_next").between(F.col("lower_bound"), F.col("upper_bound")).cast("int")
    )
    return intervals.groupBy("model_id").agg(
        F.count(is_covered).alias("n_ranges"), F.avg(is_covered).alias("share_inside")
    )
