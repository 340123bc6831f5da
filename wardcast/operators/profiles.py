"""Data profiling counts that describe the content and quality of the reports."""

from itertools import accumulate
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardcast import settings
from wardcast.functions import dates
from wardcast.functions.literals import (
    array_literal,
    create_literal_df,
    create_empty_df,
)
from wardcast.functions.text import quoted
from wardcast.operators import reports
from wardcast.operators.joins import union_all
from wardcast.operators.numbering import number_rows


def count_by_section(crimes: DataFrame) -> DataFrame:
    """Count reports overall and, in one scan, per year, ward and type. Rows are numbered within each dimension."""
    counts = (
        reports.with_clean_type(crimes)
        .selectExpr(
            "stack(3, 'year', crime_year, NULL, 'ward', ward, NULL, 'type', NULL, primary_type)"
            " AS (dimension, number, label)"
        )
        .groupBy("dimension", "number", "label")
        .agg(F.count("*").alias("n_records"))
        .unionByName(
            crimes.selectExpr("'all' AS dimension", "count(*) AS n_records"),
            allowMissingColumns=True,
        )
    )
    return number_rows(
        counts, "row_no", ["number", F.desc("n_records"), "label"], "dimension"
    ).selectExpr(
        "dimension",
        "int(row_no) AS row_no",
        "coalesce(label, string(number)) AS dimension_value",
        "n_records",
    )


def count_by_ward_and_year(crimes: DataFrame, wards: list[int]) -> DataFrame:
    """Count the given wards' reports per year, and those whose ``crime_year`` differs from the parsed year."""
    return (
        reports.with_event_date(crimes.filter(F.col("ward").isin(wards)))
        .withColumn("event_year", F.year("event_date"))
        .groupBy("ward", "event_year")
        .agg(
            F.count("*").alias("n_records"),
            F.count_if(F.col("crime_year") != F.col("event_year")).alias(
                "n_year_mismatch"
            ),
        )
    )


def profile_edge_weeks(
    dated_reports: DataFrame, whole_weeks: bool = False
) -> DataFrame:
    """Return the report count and day coverage of the weeks at the start and end of the data.

    Both cut-off dates fall mid-week. With ``whole_weeks``, a week that overlaps either period is included in full.
    """
    day = F.col("event_date")
    first, last = (
        (dates.week_start(day), F.date_add(dates.week_start(day), 6))
        if whole_weeks
        else (day, day)
    )
    edge = F.when(first < settings.EARLY_EDGE_END, "start").when(
        last > settings.LATE_EDGE_START, "end"
    )
    return (
        dated_reports.withColumn("edge", edge)
        .filter("edge IS NOT NULL")
        .groupBy(dates.yearweek(day).alias("yearweek"), "edge")
        .agg(
            F.min(day).alias("first_date"),
            F.max(day).alias("last_date"),
            # Count distinct days with a weekday bitmask to avoid a second shuffle.
            F.expr("bit_count(bit_or(shiftleft(1, weekday(event_date))))").alias(
                "n_days"
            ),
            F.count("*").alias("n_records"),
        )
        .selectExpr("*", "n_days = 7 AS is_complete")
    )


def compute_filter_funnel(crimes: DataFrame) -> DataFrame:
    """Count the reports remaining after each successive preparation filter."""
    filters = {
        "loaded": F.lit(True),
        "readable": F.isnotnull("event_date"),
        "in_span": reports.in_span(),
        "has_ward": reports.has_ward(),
        "top_type": F.col("primary_type").isin(reports.collect_study_types(crimes)),
        "map_scope": reports.in_map_scope(),
        "located": reports.is_northwest_of(settings.LOCATED_CORNER),
    }
    stage_counts = F.array(
        *[F.count_if(predicate) for predicate in accumulate(filters.values(), and_)]
    )
    return (
        reports.with_event_date(reports.with_clean_type(crimes))
        .agg(stage_counts.alias("survivors"))
        .select(
            "survivors", F.posexplode(F.lit(list(filters))).alias("i", "stage_name")
        )
        .selectExpr(
            "i + 1 AS stage_no",
            "stage_name",
            "survivors[i] AS n_records",
            "coalesce(get(survivors, i - 1) - survivors[i], 0) AS n_dropped",
            "try_divide(survivors[i], survivors[0]) AS share_of_loaded",
        )
    )


def count_by_hour_of_week(crimes: DataFrame) -> DataFrame:
    """Count study reports per type for each of the 168 hours of the week."""
    types = reports.collect_study_types(crimes)
    group_keys = ["primary_type", "day_of_week", "event_hour"]
    zero_counts = create_literal_df(
        crimes.sparkSession,
        [{"primary_type": name} for name in types],
        "primary_type string",
    )
    zero_counts = zero_counts.selectExpr(
        "*", "explode(sequence(1, 7)) AS day_of_week"
    ).selectExpr("*", "explode(sequence(0, 23)) AS event_hour", "0 AS n")
    events = reports.build_fact_table(crimes, types).selectExpr(
        "primary_type", "dayofweek(event_date) AS day_of_week", "event_hour", "1 AS n"
    )
    type_total = F.sum("n_records").over(Window.partitionBy("primary_type"))
    return (
        events.unionByName(zero_counts)
        .groupBy(group_keys)
        .agg(F.sum("n").alias("n_records"))
        .withColumn("share_of_type", F.try_divide("n_records", type_total))
    )


def count_table_rows(tables: dict[str, DataFrame], name_column: str) -> DataFrame:
    """Return one row per table, with its name and ``n_rows``."""
    return union_all(
        df.agg(F.lit(name).alias(name_column), F.count("*").alias("n_rows"))
        for name, df in tables.items()
    )


def profile_columns(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Return the data type, row count and null count of every column. Each table is scanned once."""
    metadata_schema = (
        "table_name string, column_no int, column_name string, data_type string"
    )

    def profile_table(name: str, df: DataFrame) -> DataFrame:
        columns = [
            {
                "table_name": name,
                "column_no": position,
                "column_name": column,
                "data_type": data_type,
            }
            for position, (column, data_type) in enumerate(df.dtypes, 1)
        ]
        null_counts = F.array(
            *[F.count_if(F.isnull(quoted(column))) for column in df.columns]
        )
        return (
            df.agg(F.count("*").alias("n_rows"), null_counts.alias("n_null"))
            .select(F.inline(array_literal(columns, f"struct<{metadata_schema}>")), "*")
            .withColumn("n_null", F.expr("element_at(n_null, column_no)"))
        )

    empty_profile = create_empty_df(
        spark, f"{metadata_schema}, n_rows bigint, n_null bigint"
    )
    return union_all(
        [empty_profile, *[profile_table(name, df) for name, df in tables.items()]]
    )
