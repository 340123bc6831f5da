"""Streaming counts that stay correct when the feed revises a report.

Each report is counted once, in the cell (grouping key) of its latest delivery. Streaming aggregations don't support
retractions, so each job also stores the current cell of every report. A batch looks up only its own reports
in that state, then applies -1 to their previous cells and +1 to their new cells.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardcast import settings
from wardcast.operators import daily, reports
from wardcast.operators.revisions import WEEKLY_CELL_KEY, with_weekly_cell
from wardcast.sources.ledger import Ledger, latest, build_sum_expressions
from wardcast.sources.tables import stream_table
from wardcast.sources.warehouse import Warehouse
from wardcast.streaming.batches import process_pending_batches

_WEEKLY_CELL_SCHEMA = "week_start date, ward int, primary_type string"
_DAILY_CELL_SCHEMA = "event_date date, primary_type string"

Transform = Callable[[DataFrame], DataFrame]


def _update_counts(
    counts_ledger: Ledger,
    feed_df: DataFrame,
    cell_schema: str,
    with_cell: Transform,
    to_counts: Transform,
) -> DataFrame:
    """Apply pending feed deliveries to ``counts_ledger`` and return the updated counts.

    ``with_cell`` adds each delivery's ``cell``, which is null if the delivery isn't counted. ``to_counts`` converts
    delta rows (the cell's fields and a ``step`` of +1 or -1) into updates to ``counts_ledger``.
    """
    state_ledger = Ledger(
        counts_ledger.warehouse,
        f"{counts_ledger.name}_positions",
        f"crime_id bigint, delivery_id bigint, cell struct<{cell_schema}>, left_cell struct<{cell_schema}>",
        ["crime_id"],
        latest("delivery_id", "cell", "left_cell"),
    )

    def apply_count_deltas(batch_df: DataFrame, batch_no: int) -> None:
        previous_state_df = state_ledger.earlier_rows(batch_no, batch_df).selectExpr(
            "crime_id", "delivery_id AS known_delivery_id", "cell AS left_cell"
        )
        updates_df = (
            with_cell(batch_df)
            .groupBy("crime_id")
            .agg(
                F.max("delivery_id").alias("delivery_id"),
                F.max_by("cell", "delivery_id").alias("cell"),
            )
            .join(previous_state_df, "crime_id", "left")
            .filter("known_delivery_id IS NULL OR delivery_id > known_delivery_id")
        )
        steps = (
            state_ledger.add(batch_no, updates_df)
            .selectExpr("stack(2, cell, 1, left_cell, -1) AS (booked, step)")
            .filter("booked IS NOT NULL")
            .select("booked.*", "step")
        )
        counts_ledger.add(batch_no, to_counts(steps))

    process_pending_batches(
        counts_ledger.warehouse, counts_ledger.name, feed_df, apply_count_deltas
    )
    return counts_ledger.read()


def stream_weekly_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update report counts per week, ward and type as new and revised reports arrive."""
    counts_ledger = Ledger(
        Warehouse(spark, output_dir),
        "live_weekly_counts",
        f"{_WEEKLY_CELL_SCHEMA}, n_current bigint",
        WEEKLY_CELL_KEY,
        build_sum_expressions("n_current"),
    )
    feed = stream_table(spark, data_dir, "crime_feed", files_per_batch)
    return _update_counts(
        counts_ledger,
        feed,
        _WEEKLY_CELL_SCHEMA,
        with_weekly_cell,
        lambda steps: steps.withColumnRenamed("step", "n_current"),
    ).filter("n_current > 0")


def _with_adjacent_weeks(steps: DataFrame) -> DataFrame:
    """Propagate each count delta to the previous week's label and the next week's lag feature."""
    return steps.selectExpr("*", "explode(array(-7, 0, 7)) AS days").selectExpr(
        "date_add(week_start, days) AS week_start",
        "ward",
        "primary_type",
        "if(days > 0, step, 0) AS n_previous",
        "if(days = 0, step, 0) AS n_current",
        "if(days < 0, step, 0) AS n_next",
    )


def stream_weekly_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update the weekly features and labels. A late report also corrects the adjacent weeks."""
    features_ledger = Ledger(
        Warehouse(spark, output_dir),
        "live_weekly_features",
        f"{_WEEKLY_CELL_SCHEMA}, n_previous bigint, n_current bigint, n_next bigint",
        WEEKLY_CELL_KEY,
        build_sum_expressions("n_previous", "n_current", "n_next"),
    )
    feed = stream_table(spark, data_dir, "crime_feed", files_per_batch)
    return (
        _update_counts(
            features_ledger,
            feed,
            _WEEKLY_CELL_SCHEMA,
            with_weekly_cell,
            _with_adjacent_weeks,
        )
        .filter("n_previous + n_current + n_next > 0")
        .selectExpr(
            *WEEKLY_CELL_KEY,
            "n_current - n_previous AS n_change",
            "n_current",
            "n_next",
        )
    )


def _with_daily_cell(feed: DataFrame) -> DataFrame:
    is_counted = (
        F.isnotnull("event_date")
        & reports.has_ward()
        & reports.is_northwest_of(settings.LOCATED_CORNER)
        & F.col("primary_type").isin(*settings.DAILY_SERIES.values())
    )
    cell = F.when(is_counted, F.struct("event_date", "primary_type"))
    return reports.with_event_date(reports.with_clean_type(feed)).withColumn(
        "cell", cell
    )


def _pivot_by_series(steps: DataFrame) -> DataFrame:
    return steps.withColumns(
        {
            column: F.when(
                F.col("primary_type") == primary_type, F.col("step")
            ).otherwise(0)
            for column, primary_type in settings.DAILY_SERIES.items()
        }
    )


def stream_daily_pivot(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update the forecaster's daily theft, narcotics and weapons series from the feed."""
    series_ledger = Ledger(
        Warehouse(spark, output_dir),
        "live_daily_series",
        ", ".join(
            ["event_date date", *[f"{name} bigint" for name in settings.DAILY_SERIES]]
        ),
        ["event_date"],
        build_sum_expressions(*settings.DAILY_SERIES),
    )
    feed = stream_table(spark, data_dir, "crime_feed", files_per_batch)
    return daily.filter_complete_days(
        _update_counts(
            series_ledger, feed, _DAILY_CELL_SCHEMA, _with_daily_cell, _pivot_by_series
        )
    )
