"""Ward, offence type and date dimensions, and the grid formed by their Cartesian product.

Type and date cardinality is bounded by the study settings. The ward dimension grows with the data and
always stays distributed.
"""

from datetime import date

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from wardcast import settings
from wardcast.functions import dates
from wardcast.functions.literals import array_literal, create_literal_df
from wardcast.operators import reports
from wardcast.operators.numbering import number_rows
from wardcast.runtime import materialize, run_concurrently, repartition_by_keys


def get_valid_wards(crimes: DataFrame) -> DataFrame:
    """Return the distinct valid wards, regardless of report date or type."""
    return crimes.filter(reports.has_ward()).select("ward").distinct()


def build_ward_dimension(crimes: DataFrame) -> DataFrame:
    """Return the valid wards with their report counts, ranked by descending count."""
    return _rank_wards(crimes.groupBy("ward").agg(F.count("*").alias("n_records")))


def _rank_wards(counts: DataFrame) -> DataFrame:
    valid_wards = counts.filter(reports.has_ward()).select("ward", "n_records")
    return number_rows(valid_wards, "ward_rank", [F.desc("n_records"), "ward"])


def build_type_dimension(crimes: DataFrame) -> DataFrame:
    """Return the most frequent offence types with their rank and share of all reports."""
    top_types, n_reports = run_concurrently(
        crimes.sparkSession, [reports.get_top_types(crimes).collect, crimes.count]
    )
    return _rank_types(crimes.sparkSession, top_types, n_reports)


def _rank_types(spark: SparkSession, top_types: list[Row], n_reports: int) -> DataFrame:
    ranked = [
        row.asDict() | {"type_rank": rank, "share_of_rows": row.n_records / n_reports}
        for rank, row in enumerate(top_types, 1)
    ]
    return create_literal_df(
        spark,
        ranked,
        "primary_type string, n_records bigint, type_rank int, share_of_rows double",
    )


def _select_event_dates(crimes: DataFrame) -> DataFrame:
    return (
        reports.with_event_date(crimes).filter(reports.in_span()).select("event_date")
    )


def build_date_dimension(crimes: DataFrame) -> DataFrame:
    """Return the observed dates in the study period, each with a sequential ID and the preceding gap in days."""
    return _number_dates(_select_event_dates(crimes).distinct())


def _number_dates(event_dates: DataFrame) -> DataFrame:
    # An unpartitioned window is safe here: there is at most one row per day of the study period.
    date_window = Window.orderBy("event_date")
    return event_dates.select(
        "event_date",
        F.row_number().over(date_window).cast("bigint").alias("date_id"),
        dates.yearweek("event_date").alias("yearweek"),
        (F.datediff("event_date", F.lag("event_date").over(date_window)) - 1).alias(
            "n_missing_before"
        ),
    )


class StudyDimensions:
    """Compute the study ``types``, the report count and all three dimensions in a single pass over the reports."""

    def __init__(self, crimes: DataFrame):
        keys = ["ward", "primary_type", "event_date"]
        cleaned_crimes = reports.with_clean_type(reports.with_event_date(crimes))
        self._counts = materialize(
            cleaned_crimes.groupingSets([[key] for key in keys], *keys).agg(
                F.count("*").alias("n_records"),
                (F.grouping("primary_type") == 0).alias("is_type"),
            )
        )
        type_counts = self._counts.filter("is_type").select("primary_type", "n_records")
        self._top, (self.n_reports,) = run_concurrently(
            crimes.sparkSession,
            [
                type_counts.orderBy(F.desc("n_records"), "primary_type")
                .limit(settings.N_TOP_TYPES)
                .collect,
                type_counts.agg(F.zeroifnull(F.sum("n_records"))).first,
            ],
        )
        self.types = [row.primary_type for row in self._top]

    def tables(self) -> dict[str, DataFrame]:
        """Return the same dimensions as the ``build_*_dimension`` functions, keyed by table name."""
        return {
            "wards": _rank_wards(self._counts),
            "types": _rank_types(self._counts.sparkSession, self._top, self.n_reports),
            "dates": _number_dates(self._counts.filter(reports.in_span())),
        }


def collect_observed_dates(crimes: DataFrame) -> list[date]:
    """Collect a sorted list of the dates in the study period that have at least one report."""
    return sorted(
        row.event_date for row in _select_event_dates(crimes).distinct().collect()
    )


def build_dimension_grid(crimes: DataFrame, weekly: bool = False) -> DataFrame:
    """Build the Cartesian product of observed dates, valid wards and study types, numbered in that order.

    Each ward is exploded over the bounded type and date arrays. ``grid_id`` is derived from the three indexes,
    so the grid itself is neither shuffled nor sorted. With ``weekly``, only the subset of rows on each
    week's first observed date is generated.
    """
    observed_dates, types, wards = run_concurrently(
        crimes.sparkSession,
        [
            lambda: collect_observed_dates(crimes),
            lambda: reports.collect_study_types(crimes),
            lambda: number_rows(get_valid_wards(crimes), "ward_no", ["ward"]),
        ],
    )
    week_numbers = [(day - settings.FIRST_DATE).days // 7 for day in observed_dates]
    indexed_dates = [
        {"day_no": day_no, "event_date": day}
        for day_no, day in enumerate(observed_dates)
        if not (weekly and day_no and week_numbers[day_no] == week_numbers[day_no - 1])
    ]
    cells_per_day = wards.count() * len(types)
    ward_types = wards.select(
        "*",
        F.posexplode(array_literal(types, "string")).alias("type_no", "primary_type"),
    )
    return (
        repartition_by_keys(ward_types, "ward", "type_no")
        .select(
            "*",
            F.inline(
                array_literal(indexed_dates, "struct<day_no int, event_date date>")
            ),
        )
        .selectExpr(
            "event_date",
            "ward",
            "primary_type",
            f"day_no * {cells_per_day}L + (ward_no - 1) * {len(types)} + type_no + 1 AS grid_id",
        )
    )
