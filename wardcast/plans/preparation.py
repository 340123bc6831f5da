"""Jobs that build the fact table, weekly panel and training datasets from the loaded reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardcast import settings
from wardcast.functions import dates
from wardcast.functions.text import clean_label
from wardcast.operators import daily, dimensions, panel, reports, splits
from wardcast.operators.checks import require_equal, require_unique
from wardcast.operators.joins import union_all
from wardcast.operators.panel import SERIES_KEY, WeeklyPanel
from wardcast.runtime import releasing_scratch, run_concurrently
from wardcast.sources.schemas import WEEKLY_TABLES
from wardcast.sources.tables import read_table
from wardcast.sources.warehouse import Warehouse

FORECAST_TABLES = ("forecast_train", "forecast_test")


def write_facts(warehouse: Warehouse, crimes: DataFrame) -> DataFrame:
    """Overwrite the ward, type and date dimensions and, if its key is unique, the ``kept_reports`` fact table.

    Scans ``crimes`` twice. The fact table is partitioned by year so that downstream stages can prune partitions.
    """
    study_dims = dimensions.StudyDimensions(crimes)

    def validate_output(written_df: DataFrame) -> None:
        warehouse.report(
            "kept_reports",
            n_before=study_dims.n_reports,
            n_after=require_unique(written_df, "id_key"),
        )

    facts, _ = run_concurrently(
        warehouse.spark,
        [
            lambda: warehouse.replace(
                "kept_reports",
                reports.build_fact_table(crimes, study_dims.types),
                validate_output,
                ["event_year"],
            ),
            lambda: warehouse.replace_all(study_dims.tables()),
        ],
    )
    return facts


def write_map_subset(warehouse: Warehouse, facts: DataFrame) -> DataFrame:
    """Overwrite ``mapped_reports``. If ``facts`` is the stored table, only the ``MAP_YEARS`` partitions are read."""
    map_year_facts = facts.filter(F.col("event_year").between(*settings.MAP_YEARS))
    written_df = warehouse.replace(
        "mapped_reports", reports.mapped_reports(map_year_facts)
    )
    warehouse.report("mapped_reports", n_rows=written_df.count())
    return written_df


def write_training_sets(
    warehouse: Warehouse, weekly: WeeklyPanel, seed: int
) -> dict[str, DataFrame]:
    """Overwrite ``train``, ``test`` and ``valid`` if the report counts reconcile and ``row_id`` is unique."""

    def validate_output(written_tables: dict[str, DataFrame]) -> None:
        combined_df = union_all(written_tables.values())
        table_summaries, (n_written,), n_expected, _ = run_concurrently(
            warehouse.spark,
            [
                lambda: splits.summarize_tables(written_tables, "week_date"),
                combined_df.agg(F.zeroifnull(F.sum("n_current"))).first,
                weekly.n_inner_reports,
                lambda: require_unique(combined_df, "row_id"),
            ],
        )
        require_equal("sum of the weekly counts", n_written, n_expected)
        warehouse.report("training_sets", **table_summaries)

    samples = splits.weekly_samples(weekly, seed)
    columns = dict.fromkeys(WEEKLY_TABLES, samples.columns)
    return warehouse.replace_split(
        samples, F.col("sample_name"), columns, validate_output
    )


def write_forecast_sets(
    warehouse: Warehouse, mapped_reports: DataFrame
) -> dict[str, DataFrame]:
    """Overwrite ``forecast_train`` and ``forecast_test``."""
    daily_splits = splits.assign_daily_splits(daily.build_daily_series(mapped_reports))
    target_table = F.concat(F.lit("forecast_"), "sample_name")
    written_tables = warehouse.replace_split(
        daily_splits, target_table, dict.fromkeys(FORECAST_TABLES, daily_splits.columns)
    )
    warehouse.report(
        "forecast_sets", **splits.summarize_tables(written_tables, "event_date")
    )
    return written_tables


@releasing_scratch()
def ward_dimension(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the dimension table of valid wards, ranked by descending report count."""
    return Warehouse(spark, output_dir).replace(
        "wards", dimensions.build_ward_dimension(read_table(spark, data_dir, "crimes"))
    )


def top_crime_types(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the dimension table of the most frequent offence types, which define the study's scope."""
    return Warehouse(spark, output_dir).replace(
        "types", dimensions.build_type_dimension(read_table(spark, data_dir, "crimes"))
    )


def observed_calendar(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the dimension table of dates with at least one report, including the gaps between them."""
    return Warehouse(spark, output_dir).replace(
        "dates", dimensions.build_date_dimension(read_table(spark, data_dir, "crimes"))
    )


@releasing_scratch()
def daily_grid(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the cross join of observed dates, valid wards and top offence types, with an ID for each cell."""
    return Warehouse(spark, output_dir).replace(
        "daily_grid",
        dimensions.build_dimension_grid(read_table(spark, data_dir, "crimes")),
    )


@releasing_scratch()
def weekly_grid(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the daily grid rolled up to weeks. Each weekly cell takes the date and ID of its first daily cell."""
    cells = dimensions.build_dimension_grid(
        read_table(spark, data_dir, "crimes"), weekly=True
    ).select(
        "grid_id",
        F.col("event_date").alias("week_date"),
        F.year("event_date").alias("week_year"),
        dates.week_number("event_date").alias("week_number"),
        dates.yearweek("event_date").alias("yearweek"),
        *SERIES_KEY,
    )
    return Warehouse(spark, output_dir).replace(
        "weekly_grid", cells, lambda df: require_unique(df, "grid_id")
    )


@releasing_scratch()
def filter_crimes_to_grid(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the ward, type and date dimensions, and the fact table of reports that match them."""
    return write_facts(
        Warehouse(spark, output_dir), read_table(spark, data_dir, "crimes")
    )


def build_map_subset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the geolocated theft, narcotics and weapons reports used by maps and daily forecasts."""
    return write_map_subset(
        Warehouse(spark, output_dir),
        reports.build_fact_table(read_table(spark, data_dir, "crimes")),
    )


def weekly_report_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reports per non-empty weekly cell, keeping one report key per cell for traceability."""
    return panel.aggregate_nonempty_cells(
        reports.kept_reports(read_table(spark, data_dir, "crimes"))
    )


@releasing_scratch()
def weekly_panel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write zero-filled report counts for every week, ward and offence type."""
    cells = (
        panel.build_panel(read_table(spark, data_dir, "crimes"))
        .cells()
        .select(
            dates.yearweek("week_date").alias("yearweek"),
            "ward_text",
            "primary_type",
            "week_date",
            "year_text",
            "week_text",
            "n_current",
        )
    )
    return Warehouse(spark, output_dir).replace(
        "weekly_panel",
        cells,
        lambda df: require_unique(df, "yearweek", ["ward_text", "primary_type"]),
    )


def panel_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the weekly panel is dense and that its counts reconcile with the source reports."""
    crimes = read_table(spark, data_dir, "crimes")
    return panel.reconcile_panel(
        panel.build_panel(crimes), dimensions.get_valid_wards(crimes)
    )


def weekly_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each weekly cell with its week-over-week change and the next week's count as the label."""
    cells = panel.build_panel(read_table(spark, data_dir, "crimes")).inner_cells()
    return cells.select(
        "week_date", *SERIES_KEY, "n_previous", "n_current", "n_next", "n_change"
    )


def full_calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build lag, lead and seasonal features on a continuous calendar, zero-filling weeks with no reports."""
    weekly = panel.build_panel(
        read_table(spark, data_dir, "crimes"), full_calendar=True
    )
    return panel.with_seasonal_features(weekly.cells()).selectExpr(
        "week_date AS week_start",
        *SERIES_KEY,
        "n_current",
        "n_next",
        "n_change",
        "n_year_ago",
        "mean_4_weeks",
    )


def block_weekly_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build weekly features per street block, for non-empty cells only."""
    study_reports = reports.kept_reports(read_table(spark, data_dir, "crimes"))
    return panel.build_sparse_weekly_features(
        study_reports.withColumn("block_name", clean_label("block_name")),
        ["ward", "block_name", "primary_type"],
    )


def ward_series_lookup(
    spark: SparkSession,
    data_dir: str,
    ward: int = settings.SPOT_CHECK_WARD,
    primary_type: str = settings.SPOT_CHECK_TYPE,
) -> DataFrame:
    """Return the weekly series for one ward and offence type without building the full panel."""
    return panel.build_single_series(
        read_table(spark, data_dir, "crimes"), ward, primary_type
    )


@releasing_scratch()
def build_training_sets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = settings.SEED,
) -> DataFrame:
    """Build and write the zero-filled weekly train, test and validation tables from the loaded reports."""
    weekly = panel.build_panel(read_table(spark, data_dir, "crimes"))
    return union_all(
        write_training_sets(Warehouse(spark, output_dir), weekly, seed).values()
    ).drop("row_id")


def split_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the weekly splits: row counts, date ranges, leakage across the cut-off date, and label noise."""
    return splits.audit_splits(read_table(spark, data_dir, "weekly_samples"))


def daily_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the mapped reports per day and offence type across all wards."""
    return daily.count_daily_reports(
        reports.mapped_reports(
            reports.kept_reports(read_table(spark, data_dir, "crimes"))
        )
    )


@releasing_scratch()
def build_forecast_sets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the daily theft, narcotics and weapons counts in wide format, split by date for forecasting."""
    mapped_reports = reports.mapped_reports(
        reports.kept_reports(read_table(spark, data_dir, "crimes"))
    )
    return union_all(
        write_forecast_sets(Warehouse(spark, output_dir), mapped_reports).values()
    )
