"""Recursive multi-step forecasting with a one-week-ahead model."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardcast.functions import dates
from wardcast.models.linear import LinearModel


def forecast_recursively(
    model: LinearModel, samples_df: DataFrame, n_steps: int
) -> DataFrame:
    """Forecast ``n_steps`` weeks from the latest row of each series, using each forecast as input to the next.

    Categorical features are known in advance for all steps, so they are encoded together. This leaves only a
    short recurrence over the count and its weekly change.
    """
    series_keys = ["ward_text", "primary_type"]
    origin_cols = ["week_date", "n_change", "n_current"]
    latest_row = F.max_by(
        F.struct(*origin_cols, "year_text", "week_text"),
        F.struct("week_date", "row_id"),
    )
    step_week = F.expr("date_add(week_date, 7 * step)")
    is_first_step = F.col("step") == 0
    steps_df = (
        samples_df.groupBy(series_keys)
        .agg(latest_row.alias("latest"))
        .select(
            *series_keys,
            "latest.*",
            F.explode(F.sequence(F.lit(0), F.lit(n_steps - 1))).alias("step")
        )
        .withColumns(
            {
                "year_text": F.when(is_first_step, F.col("year_text")).otherwise(
                    dates.year_text(step_week)
                ),
                "week_text": F.when(is_first_step, F.col("week_text")).otherwise(
                    dates.week_text(step_week)
                ),
            }
        )
    )
    categorical_model = replace(
        model, encoding=model.encoding.only(model.encoding.categories)
    )
    slopes = model.encoding.scales

    def append_forecast(counts: Column, step: Column) -> Column:
        current = F.element_at(counts, -1)
        previous = F.element_at(counts, -2)
        lag_terms = current * slopes.get("n_current", 0.0) + (
            current - previous
        ) * slopes.get("n_change", 0.0)
        return F.array_append(
            counts, F.greatest(step.prediction + lag_terms, F.lit(0.0))
        )

    initial_counts = F.expr("array(double(n_current) - n_change, double(n_current))")
    forecasts = F.slice(F.reduce("steps", initial_counts, append_forecast), 3, n_steps)
    return (
        categorical_model.predict(steps_df)
        .groupBy(*series_keys, *origin_cols)
        .agg(
            F.sort_array(F.collect_list(F.struct("step", "prediction"))).alias("steps")
        )
        .select("*", F.posexplode(forecasts).alias("i", "forecast"))
        .selectExpr(
            *series_keys,
            "i + 1 AS step_no",
            "date_add(week_date, 7 * (i + 1)) AS target_week",
            "forecast"
        )
    )
