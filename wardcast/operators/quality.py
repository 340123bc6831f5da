"""Data quality checks for columns, keys and coordinates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardcast import settings
from wardcast.operators.joins import lookup_join, find_duplicate_keys
from wardcast.operators.reports import is_northwest_of
from wardcast.sources.schemas import EXPORT_FIELDS, REPORT_COLUMNS, ExportField


def _column_audit_sql(field: ExportField) -> str:
    """Build the SQL aggregate expression that audits one column."""
    name = field.name
    n_blank = "bigint(NULL)"
    n_too_long = "bigint(NULL)"
    max_length = "int(NULL)"
    if field.width:
        n_blank = f"count_if(trim({name}) = '')"
        n_too_long = f"count_if(length({name}) > {field.width})"
        max_length = f"max(length({name}))"
    return f"""struct(
        '{name}' AS column_name, {field.required} AS is_required, count(*) - count({name}) AS n_null,
        {n_blank} AS n_blank, {n_too_long} AS n_too_long, {max_length} AS max_length)"""


def audit_columns(reports: DataFrame) -> DataFrame:
    """Count the null, blank and overlong values of each export column in a single scan."""
    audit_exprs = ", ".join(map(_column_audit_sql, EXPORT_FIELDS))
    return (
        reports.selectExpr(f"array({audit_exprs}) AS findings")
        .select(F.inline("findings"))
        .selectExpr(
            "*",
            "NOT (is_required AND n_null > 0) AND coalesce(n_too_long, 0) = 0 AS passes",
        )
    )


def find_duplicate_ids(crimes: DataFrame) -> DataFrame:
    """Find duplicate source ids and flag those whose rows conflict.

    Duplicates are detected from the id column alone, so full rows are compared only for those ids.
    """
    duplicate_ids, n_duplicates = find_duplicate_keys(crimes, "crime_id")
    return (
        lookup_join(crimes, duplicate_ids, ["crime_id"], "left_semi", n_duplicates)
        .groupBy(*REPORT_COLUMNS)
        .agg(
            F.count("*").alias("n_copies"),
            F.min("id_key").alias("low"),
            F.max("id_key").alias("high"),
        )
        .groupBy("crime_id")
        .agg(
            F.sum("n_copies").alias("n_rows"),
            F.count("*").alias("n_versions"),
            F.min("low").alias("first_id_key"),
            F.max("high").alias("last_id_key"),
        )
        .selectExpr("*", "n_versions > 1 AS is_conflict")
    )


def audit_coordinates(study_reports: DataFrame) -> DataFrame:
    """Return one row counting plausible, implausible and unknown locations, with date and ward ranges.

    One out-of-range coordinate makes a location implausible even if the other is null.
    """
    is_plausible = is_northwest_of(settings.PLAUSIBLE_CORNER)
    return study_reports.agg(
        F.count("*").alias("n_records"),
        F.count_if(is_plausible).alias("n_plausible"),
        F.count_if(~is_plausible).alias("n_implausible"),
        F.count_if(is_plausible.isNull()).alias("n_unknown"),
        F.min("event_date").alias("first_date"),
        F.max("event_date").alias("last_date"),
        F.min("ward").alias("min_ward"),
        F.max("ward").alias("max_ward"),
    )
