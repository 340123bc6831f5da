"""Daily report counts across all wards, in long and wide format."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardcast import settings
from wardcast.functions import dates, metrics
from wardcast.runtime import materialize


def _calendar_categories() -> list[Column]:
    return [
        dates.year_text("event_date").alias("year_text"),
        dates.week_text("event_date").alias("week_text"),
        dates.weekday_text("event_date").alias("weekday_text"),
    ]


def count_daily_reports(reports: DataFrame) -> DataFrame:
    """Count reports by date and type. Combinations with no reports are omitted."""
    return (
        reports.groupBy("event_date", "primary_type")
        .agg(F.count("*").alias("n_records"))
        .select("event_date", "primary_type", *_calendar_categories(), "n_records")
    )


def build_daily_series(reports: DataFrame) -> DataFrame:
    """Pivot daily counts to one column per forecast type, keeping only dates on which every type has reports.

    The result is small and always read several times, so it is materialized eagerly.
    """
    count_cols = [
        F.count_if(F.col("primary_type") == primary_type).alias(column)
        for column, primary_type in settings.DAILY_SERIES.items()
    ]
    daily_counts = materialize(
        filter_complete_days(reports.groupBy("event_date").agg(*count_cols))
    )
    return daily_counts.select(
        "event_date", *_calendar_categories(), *settings.DAILY_SERIES
    )


def filter_complete_days(daily_counts: DataFrame) -> DataFrame:
    """Keep the days on which every series has a non-zero count."""
    return daily_counts.filter(F.least(*settings.DAILY_SERIES) > 0)


def forecast_weekday_baseline(samples: DataFrame) -> DataFrame:
    """Forecast each test day's counts as the training mean for the same weekday, in long format.

    Unseen weekdays fall back to the overall training mean. Each window partition has one row per calendar day.
    """
    train_mean = F.avg(F.when(F.col("sample_name") == "train", F.col("n_actual")))
    forecast = F.coalesce(
        train_mean.over(Window.partitionBy("primary_type", "weekday_text")),
        train_mean.over(Window.partitionBy("primary_type")),
    )
    count_cols = [
        F.col(column).alias(primary_type)
        for column, primary_type in settings.DAILY_SERIES.items()
    ]
    return (
        samples.unpivot(
            ["event_date", "weekday_text", "sample_name"],
            count_cols,
            "primary_type",
            "n_actual",
        )
        .withColumn("forecast", forecast)
        .filter("sample_name = 'test'")
        .select("event_date", "primary_type", "n_actual", "forecast")
        .withColumn(
            "fractional_error",
            metrics.fractional_error(F.col("n_actual"), F.col("forecast")),
        )
    )
