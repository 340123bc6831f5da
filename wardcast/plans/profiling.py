"""Data profiling and data quality audits of the reports. None of these jobs writes a table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardcast import settings
from wardcast.functions.text import clean_label
from wardcast.operators import profiles, quality, reports, sketches
from wardcast.operators.sampling import sample_rows
from wardcast.sources.tables import read_all_tables, read_table


def describe_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns of every table in ``data_dir``, with their types, row counts and null counts."""
    return profiles.profile_columns(spark, read_all_tables(spark, data_dir))


def profile_crimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the loaded reports overall and per year, ward and offence type."""
    return profiles.count_by_section(read_table(spark, data_dir, "crimes"))


def event_time_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each report's timestamp string into date and time parts, which are null if parsing fails."""
    return reports.with_time_parts(read_table(spark, data_dir, "crimes")).select(
        "id_key",
        "event_time",
        "event_date",
        "event_year",
        "event_month",
        "yearweek",
        "day_of_week",
        "event_hour",
        "ward",
        "primary_type",
        F.lit(1).alias("n_events"),
        "latitude",
        "longitude",
    )


def seeded_crime_sample(
    spark: SparkSession,
    data_dir: str,
    size: int = settings.SPOT_CHECK_SAMPLE_SIZE,
    seed: int = settings.SEED,
) -> DataFrame:
    """Return a random sample of reports for spot checks. The sample is deterministic for a given seed."""
    crimes = read_table(spark, data_dir, "crimes").select(
        "id_key", "crime_id", "date_text", "ward", "primary_type"
    )
    return sample_rows(crimes, size, "id_key", seed)


def suspect_ward_years(
    spark: SparkSession, data_dir: str, ward: int = settings.SPOT_CHECK_WARD
) -> DataFrame:
    """Compare yearly counts for the unknown ward and a high-volume ward to identify unreliable years."""
    return profiles.count_by_ward_and_year(
        read_table(spark, data_dir, "crimes"), [settings.UNKNOWN_WARD, ward]
    )


def edge_week_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile weekly volumes at the start and end of the date range to find incomplete weeks to exclude."""
    return profiles.profile_edge_weeks(
        reports.with_event_date(
            read_table(spark, data_dir, "crimes").filter("ward > 0")
        )
    )


def kept_edge_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the first and last weeks of the study reports to verify that incomplete weeks were removed."""
    return profiles.profile_edge_weeks(
        reports.kept_reports(read_table(spark, data_dir, "crimes")), whole_weeks=True
    )


def filter_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reports remaining after each filter between the loaded table and the map subset."""
    return profiles.compute_filter_funnel(read_table(spark, data_dir, "crimes"))


def hour_weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reports by day of week and hour for each of the top offence types."""
    return profiles.count_by_hour_of_week(read_table(spark, data_dir, "crimes"))


def column_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the feed's reports against the declared required columns and string length limits."""
    return quality.audit_columns(read_table(spark, data_dir, "crime_feed"))


def repeated_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate source IDs, distinguishing exact duplicates from conflicting versions."""
    return quality.find_duplicate_ids(read_table(spark, data_dir, "crimes"))


def coordinate_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the study reports: counts of missing or implausible coordinates, and date and ward ranges."""
    return quality.audit_coordinates(
        reports.kept_reports(read_table(spark, data_dir, "crimes"))
    )


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of reports, cases and blocks, per year and overall."""
    return sketches.estimate_distinct_per_year(read_table(spark, data_dir, "crimes"))


def approx_busiest_blocks(
    spark: SparkSession, data_dir: str, share: float = 0.001
) -> DataFrame:
    """Find frequent street blocks, using ``share`` as the minimum support, without counting every block."""
    crimes = read_table(spark, data_dir, "crimes")
    return sketches.find_frequent_values(
        crimes, clean_label("block_name"), "block_name", share
    )
