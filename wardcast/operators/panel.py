"""Weekly report counts per ward and offence type, with zeros filled in.

The panel is stored as one row per series with an array of its weekly counts. The array length is fixed
by the calendar, regardless of a ward's report count. Timestamps are parsed once, only non-empty cells are
shuffled, and lag and lead values are looked up by array index instead of by sorting the dense panel.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardcast import settings
from wardcast.functions import dates
from wardcast.functions.draws import uniform_random
from wardcast.functions.literals import array_literal
from wardcast.functions.text import clean_label, zero_padded
from wardcast.operators import reports
from wardcast.runtime import evaluate_once, materialize, repartition_by_keys

SERIES_KEY = ("ward", "primary_type")

N_WEEKS = (settings.LAST_DATE - settings.FIRST_DATE).days // 7 + 1

# Hot series threshold: shuffling its weekly counts twice moves fewer rows than shuffling its reports once.
HOT_SERIES_REPORTS = 2 * N_WEEKS
SAMPLES_PER_HOT_SERIES = 10
MAX_BUSY_SERIES = 10_000


@dataclass(frozen=True)
class WeeklyPanel:
    """A dense panel of weekly report counts.

    ``series`` has ``ward``, ``primary_type``, ``type_no`` (the index into ``types``) and ``counts``, with one
    count for each of ``weeks``. ``kept`` holds the study reports that were counted. ``filled`` holds the
    non-empty cells, each with its report count ``n`` and earliest ``day``, an offset from ``FIRST_DATE``.
    """

    series: DataFrame
    weeks: Sequence[date]
    types: Sequence[str]
    kept: DataFrame
    filled: DataFrame

    def cells(self) -> DataFrame:
        """Return one row per series and week, with a ``cell_id``, calendar fields and lag and lead counts.

        ``week_no`` is zero-based. Year, week and ward are also given as padded strings, so models treat them as
        categorical. ``n_previous`` and ``n_change`` are null in the first week, and ``n_next`` in the last.
        """
        calendar = [
            {
                "week_no": week_no,
                "week_date": day,
                "year_text": str(day.year),
                "week_text": dates.week_text_of(day),
            }
            for week_no, day in enumerate(self.weeks)
        ]
        weeks = array_literal(
            calendar,
            "struct<week_no int, week_date date, year_text string, week_text string>",
        )
        cells = self.series.withColumn("ward_text", zero_padded(F.col("ward"))).select(
            "*", F.inline(weeks)
        )
        return cells.withColumns(
            {
                "cell_id": F.expr(
                    f"(ward * {len(self.types)}L + type_no) * {len(self.weeks)} + week_no"
                ),
                "n_previous": count_at(-1),
                "n_current": count_at(0),
                "n_next": count_at(1),
                "n_change": count_at(0) - count_at(-1),
            }
        )

    def inner_cells(self) -> DataFrame:
        """Return the cells that have both a previous and a next week."""
        return self.cells().filter(F.col("week_no").between(1, len(self.weeks) - 2))

    def n_inner_reports(self) -> int:
        """Return the number of study reports that the inner cells must sum to."""
        boundary_weeks = [
            (day - settings.FIRST_DATE).days // 7
            for day in (*self.weeks[:1], *self.weeks[-1:])
        ]
        return (
            self.filled.filter(~F.expr("day div 7").isin(boundary_weeks))
            .agg(F.zeroifnull(F.sum("n")))
            .first()[0]
        )


def count_at(offset: int) -> Column:
    """Return the series' count ``offset`` panel weeks after a row of ``cells``, or null if out of bounds."""
    return F.expr(f"get(counts, week_no + {offset})")


def build_panel(crimes: DataFrame, full_calendar: bool = False) -> WeeklyPanel:
    """Build the panel of every valid ward and study type, over the weeks with at least one report.

    Each week is dated by its first report. With ``full_calendar``, every week is included and dated by its Sunday.
    """
    types = reports.collect_study_types(crimes)
    wards = materialize(_aggregate_nonempty_slots(crimes, types))
    first_days = (
        range(0, 7 * N_WEEKS, 7) if full_calendar else _collect_first_report_days(wards)
    )
    series = _densify_series(
        wards.filter(reports.has_ward()), types, [day // 7 for day in first_days]
    )
    weeks = [settings.FIRST_DATE + timedelta(days=day) for day in first_days]
    nonempty = (
        wards.filter(reports.has_ward())
        .select(F.inline("entries"))
        .filter(F.col("slot") < len(types) * N_WEEKS)
    )
    return WeeklyPanel(
        series, weeks, types, reports.kept_reports(crimes, types), nonempty
    )


def _aggregate_nonempty_slots(crimes: DataFrame, types: Sequence[str]) -> DataFrame:
    """Aggregate the non-empty slots of each ward, valid or not, into a sorted ``entries`` array.

    A slot indexes one (type, week) pair. All non-study types share the last block of slots, which bounds
    the array size. Each entry has its ``slot``, count ``n`` and earliest ``day``, an offset from ``FIRST_DATE``.
    """
    day_offset = F.when(
        reports.in_span(), F.datediff("event_date", F.lit(settings.FIRST_DATE))
    )
    type_position = F.array_position(
        array_literal(types, "string"), clean_label("primary_type")
    )
    slot = (F.pmod(type_position - 1, len(types) + 1) * N_WEEKS + day_offset / 7).cast(
        "int"
    )
    counts = (
        reports.with_event_date(crimes)
        .groupBy("ward", slot.alias("slot"))
        .agg(F.count("*").alias("n"), F.min(day_offset).alias("day"))
    )
    entry = F.when(F.isnotnull("slot"), F.struct("slot", "n", "day"))
    return (
        repartition_by_keys(counts, "ward")
        .groupBy("ward")
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    )


def _collect_first_report_days(wards: DataFrame) -> list[int]:
    """Collect the day offset of each non-empty week's first report, in ascending order."""
    weeks = (
        wards.select(F.inline("entries")).groupBy(F.expr("day div 7")).agg(F.min("day"))
    )
    return sorted(day for _, day in weeks.collect())


def _densify_series(
    wards: DataFrame, types: Sequence[str], weeks: Sequence[int]
) -> DataFrame:
    """Zero-fill the gaps between each ward's entries and extract the given weeks for every type."""
    zeros_before = (
        "array_repeat(0L, entry.slot - coalesce(get(entries, i - 1).slot, -1) - 1)"
    )
    dense_prefix = f"flatten(transform(entries, (entry, i) -> concat({zeros_before}, array(entry.n))))"
    zeros_after = f"array_repeat(0L, {len(types) * N_WEEKS} - coalesce(try_element_at(entries, -1).slot, 0))"
    series = wards.selectExpr(
        "ward", f"concat({dense_prefix}, {zeros_after}) AS slots"
    ).select(
        "*",
        F.posexplode(array_literal(types, "string")).alias("type_no", "primary_type"),
    )
    series = evaluate_once(
        series, "counts", F.slice("slots", F.col("type_no") * N_WEEKS + 1, N_WEEKS)
    )
    if len(weeks) < N_WEEKS:
        observed_counts = F.transform(
            array_literal(weeks, "int"), lambda week: F.col("counts")[week]
        )
        series = evaluate_once(series, "counts", observed_counts)
    return series.drop("slots")


def build_single_series(crimes: DataFrame, ward: int, primary_type: str) -> DataFrame:
    """Build the inner cells of one series, numbered by date. The type need not be a study type."""
    in_series = (F.col("ward") == ward) & (
        clean_label("primary_type") == clean_label(F.lit(primary_type))
    )
    # An unpartitioned window is safe here: there is at most one row per week in the date range.
    date_window = Window.orderBy("week_date")
    return (
        reports.with_event_date(crimes)
        .filter(reports.in_span())
        .groupBy(dates.week_start("event_date"))
        .agg(
            F.min("event_date").alias("week_date"),
            F.count_if(in_series).alias("n_current"),
        )
        .select(
            "week_date",
            (F.row_number().over(date_window) - 1).alias("row_no"),
            (F.col("n_current") - F.lag("n_current").over(date_window)).alias(
                "n_change"
            ),
            "n_current",
            F.lead("n_current").over(date_window).alias("n_next"),
        )
        .dropna()
    )


def build_single_week_features(crimes: DataFrame, week_start: date) -> DataFrame:
    """Build one week's model features for every valid ward and study type, ignoring null types.

    ``week_start`` is the week's Sunday.
    """
    types = reports.collect_study_types(crimes.filter("primary_type IS NOT NULL"))
    days = F.datediff("event_date", F.lit(week_start))
    counts = materialize(
        reports.with_event_date(crimes.filter(reports.has_ward()))
        .groupBy("ward", clean_label("primary_type").alias("primary_type"))
        .agg(
            F.count_if(days.between(0, 6)).alias("n_current"),
            F.count_if(days.between(-7, -1)).alias("n_previous"),
        )
    )
    series = (
        counts.select("ward")
        .distinct()
        .withColumn("primary_type", F.explode(array_literal(types, "string")))
    )
    return (
        series.join(counts, list(SERIES_KEY), "left")
        .fillna(0)
        .withColumns(
            {
                "n_change": F.col("n_current") - F.col("n_previous"),
                "year_text": F.lit(str(week_start.year)),
                "week_text": F.lit(dates.week_text_of(week_start)),
                "ward_text": zero_padded(F.col("ward")),
            }
        )
    )


def with_seasonal_features(cells: DataFrame) -> DataFrame:
    """Add the 52-week lag and the four-week rolling mean. Requires a gap-free calendar."""
    rolling_sum = count_at(0) + count_at(-1) + count_at(-2) + count_at(-3)
    return cells.withColumns(
        {"n_year_ago": count_at(-52), "mean_4_weeks": rolling_sum / 4}
    )


def reconcile_panel(panel: WeeklyPanel, wards: DataFrame) -> DataFrame:
    """Return one row reconciling the panel's cell count and totals with its dimensions and source reports."""
    is_inner = F.col("week_no").between(1, len(panel.weeks) - 2)
    totals = panel.cells().agg(
        F.count("*").alias("n_cells"),
        F.count_if(F.col("n_current") == 0).alias("n_zero_cells"),
        F.zeroifnull(F.sum("n_current")).alias("panel_total"),
        F.count_if(is_inner).alias("n_inner_cells"),
        F.zeroifnull(F.sum(F.when(is_inner, F.col("n_current")))).alias("inner_total"),
    )
    return totals.select(
        F.lit(len(panel.weeks)).cast("bigint").alias("n_weeks"),
        wards.agg(F.count("*")).scalar().alias("n_wards"),
        F.lit(len(panel.types)).cast("bigint").alias("n_types"),
        "n_cells",
        "n_zero_cells",
        "panel_total",
        panel.kept.agg(F.count("*")).scalar().alias("n_kept"),
        "n_inner_cells",
        "inner_total",
    ).selectExpr(
        "*",
        "n_cells = n_weeks * n_wards * n_types AND panel_total = n_kept AS is_balanced",
    )


def aggregate_nonempty_cells(study_reports: DataFrame) -> DataFrame:
    """Return the report count, earliest date and minimum report key of each non-empty weekly cell."""
    return study_reports.groupBy(
        dates.yearweek("event_date").alias("yearweek"), *SERIES_KEY
    ).agg(
        F.count("*").alias("n_records"),
        F.min("event_date").alias("first_date"),
        F.min("id_key").alias("first_id_key"),
    )


def _find_hot_series(study_reports: DataFrame, series_hash: Column) -> list[int]:
    """Detect hot series by sampling the reports, and return at most ``MAX_BUSY_SERIES + 1`` of their hashes."""
    is_sampled = (
        uniform_random(settings.SEED, "probe", "id_key")
        < SAMPLES_PER_HOT_SERIES / HOT_SERIES_REPORTS
    )
    hot = (
        study_reports.filter(is_sampled)
        .groupBy(series_hash)
        .count()
        .filter(F.col("count") >= SAMPLES_PER_HOT_SERIES)
    )
    return [hash_value for hash_value, _ in hot.take(MAX_BUSY_SERIES + 1)]


def _compute_partial_counts(
    study_reports: DataFrame, series_key: Sequence[str]
) -> DataFrame:
    """Return partial counts ``n`` per series and week. ``sunday`` is the week start in days since the epoch.

    In a sparse series nearly every report falls in a different week, so pre-aggregating would add a shuffle without
    reducing rows. Only hot series need it, which limits every series to a few thousand rows. Sampling affects only
    the stage at which a report is aggregated; no report is dropped.
    """
    df = study_reports.select(
        F.unix_date(dates.week_start("event_date")).alias("sunday"),
        *series_key,
        F.lit(1).alias("n"),
    )

    def pre_aggregate(input_df: DataFrame) -> DataFrame:
        return input_df.groupBy("sunday", *series_key).agg(F.count("*").alias("n"))

    series_hash = F.xxhash64(*series_key)
    hot_hashes = _find_hot_series(study_reports, series_hash)
    if not hot_hashes:
        return df
    if len(hot_hashes) > MAX_BUSY_SERIES:
        return pre_aggregate(df)
    is_hot = series_hash.isin(hot_hashes)
    return df.filter(~is_hot).unionByName(pre_aggregate(df.filter(is_hot)))


def build_sparse_weekly_features(
    study_reports: DataFrame, series_key: Sequence[str]
) -> DataFrame:
    """Build current, lag and lead counts for non-empty weekly cells only.

    Intended for series so fine-grained that a dense panel would be almost all zeros. An adjacent week
    without a row counts as 0, or null if it is outside the date range.
    """
    week_window = Window.partitionBy(*series_key).orderBy("sunday")
    week_start = F.date_from_unix_date("sunday")

    def count_after(days: int) -> Column:
        return F.zeroifnull(F.sum("n").over(week_window.rangeBetween(days, days)))

    def adjacent_count(days: int) -> Column:
        return F.when(
            F.date_add(week_start, days).between(
                settings.FIRST_DATE, settings.LAST_DATE
            ),
            count_after(days),
        )

    counts = {
        "n_previous": adjacent_count(-7),
        "n_current": count_after(0),
        "n_next": adjacent_count(7),
    }
    return (
        _compute_partial_counts(study_reports, series_key)
        .withColumns(
            counts
            | {
                "repeats_week": F.lag("sunday")
                .over(week_window)
                .eqNullSafe(F.col("sunday"))
            }
        )
        .filter("NOT repeats_week")
        .select(week_start.alias("week_start"), *series_key, *counts)
        .selectExpr("*", "n_current - n_previous AS n_change")
    )
