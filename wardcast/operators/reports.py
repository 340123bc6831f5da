"""Report filters for the study, and derived calendar fields.

*Study* reports fall in the date range of complete weeks and have a valid ward and one of the most frequent
offence types. *Mapped* reports are the study reports of the mapped years and types that have coordinates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardcast import settings
from wardcast.functions import dates
from wardcast.functions.text import clean_label
from wardcast.runtime import evaluate_once


def has_ward() -> Column:
    """Check whether a report has a valid ward."""
    return F.col("ward") != settings.UNKNOWN_WARD


def in_span() -> Column:
    """Check whether ``event_date`` falls in the date range of complete weeks."""
    return F.col("event_date").between(settings.FIRST_DATE, settings.LAST_DATE)


def in_map_scope() -> Column:
    """Check whether a study report has a mapped year and type."""
    is_mapped_type = F.col("primary_type").isin(*settings.DAILY_SERIES.values())
    return is_mapped_type & F.year("event_date").between(*settings.MAP_YEARS)


def is_northwest_of(corner: tuple[int, int]) -> Column:
    """Check whether a report is north and west of ``corner``; null if the result depends on a null coordinate."""
    latitude, longitude = corner
    return (F.col("latitude") > latitude) & (F.col("longitude") < longitude)


def with_event_date(reports: DataFrame) -> DataFrame:
    """Add ``event_date``, which is null where ``date_text`` cannot be parsed."""
    return evaluate_once(reports, "event_date", dates.parse_date(F.col("date_text")))


def with_clean_type(reports: DataFrame) -> DataFrame:
    """Normalize ``primary_type`` to its canonical spelling."""
    return reports.withColumn("primary_type", clean_label("primary_type"))


def with_time_parts(reports: DataFrame) -> DataFrame:
    """Add the event timestamp and its calendar fields; all null where ``date_text`` cannot be parsed."""
    return (
        evaluate_once(reports, "event_time", dates.parse_time(F.col("date_text")))
        .withColumn("event_date", F.col("event_time").cast("date"))
        .withColumns(
            {
                "event_year": F.year("event_date"),
                "event_month": F.month("event_date"),
                "week_text": dates.week_text("event_date"),
                "yearweek": dates.yearweek("event_date"),
                "day_of_week": F.dayofweek("event_date"),
                "event_hour": F.hour("event_time"),
            }
        )
    )


def get_top_types(crimes: DataFrame, n_types: int = settings.N_TOP_TYPES) -> DataFrame:
    """Return the most frequent offence types, with ``n_records``. Ties are broken alphabetically."""
    return (
        with_clean_type(crimes)
        .groupBy("primary_type")
        .agg(F.count("*").alias("n_records"))
        .orderBy(F.desc("n_records"), "primary_type")
        .limit(n_types)
    )


def collect_study_types(crimes: DataFrame) -> list[str]:
    """Collect the names of the most frequent offence types, sorted alphabetically."""
    return sorted(row.primary_type for row in get_top_types(crimes).collect())


def _apply_study_filters(reports: DataFrame, types: Sequence[str]) -> DataFrame:
    # The grid is the Cartesian product of its dates, wards and types, so these three predicates
    # fully determine membership. No join is needed.
    return with_clean_type(reports).filter(
        has_ward() & F.col("primary_type").isin(list(types)) & in_span()
    )


def kept_reports(crimes: DataFrame, types: Sequence[str] | None = None) -> DataFrame:
    """Return the study reports, with ``event_date`` and a normalized type. Pass ``types`` to avoid recomputing them."""
    return _apply_study_filters(
        with_event_date(crimes), collect_study_types(crimes) if types is None else types
    )


def build_fact_table(
    crimes: DataFrame, types: Sequence[str] | None = None
) -> DataFrame:
    """Select the key, timestamp, calendar fields, type and location of the study reports."""
    return _apply_study_filters(
        with_time_parts(crimes), collect_study_types(crimes) if types is None else types
    ).select(
        "id_key",
        "event_time",
        "event_date",
        "event_year",
        "event_month",
        "week_text",
        "yearweek",
        "event_hour",
        "ward",
        "primary_type",
        "latitude",
        "longitude",
    )


def mapped_reports(study_reports: DataFrame) -> DataFrame:
    """Filter study reports or fact table rows to the mapped reports."""
    return study_reports.filter(
        is_northwest_of(settings.LOCATED_CORNER) & in_map_scope()
    )
