"""Schema definitions for the CSV export and the input tables."""

from typing import NamedTuple


class ExportField(NamedTuple):
    """One column of the CSV export. ``width`` is the declared length of a string column."""

    name: str
    data_type: str
    required: bool = False
    width: int | None = None


# The 22 columns of a crime report, in export order.
EXPORT_FIELDS = (
    ExportField("crime_id", "bigint", required=True),
    ExportField("case_number", "string", width=9),
    ExportField("date_text", "string", required=True, width=22),
    ExportField("block_name", "string", required=True, width=38),
    ExportField("iucr", "string", required=True, width=4),
    ExportField("primary_type", "string", required=True, width=33),
    ExportField("offence_description", "string", required=True, width=60),
    ExportField("location_description", "string", width=53),
    ExportField("arrest", "string", required=True, width=5),
    ExportField("domestic", "string", required=True, width=5),
    ExportField("beat", "int", required=True),
    ExportField("district", "int"),
    ExportField("ward", "int"),
    ExportField("community_area", "int"),
    ExportField("fbi_code", "string", required=True, width=3),
    ExportField("x_coordinate", "bigint"),
    ExportField("y_coordinate", "bigint"),
    ExportField("crime_year", "int", required=True),
    ExportField("updated_on", "string", required=True, width=22),
    ExportField("latitude", "decimal(11,9)"),
    ExportField("longitude", "decimal(11,9)"),
    ExportField("location_text", "string", width=29),
)
REPORT_COLUMNS = tuple(field.name for field in EXPORT_FIELDS)
REPORT_SCHEMA = ", ".join(f"{field.name} {field.data_type}" for field in EXPORT_FIELDS)

_WEEKLY_CELL_SCHEMA = (
    "week_date date, year_text string, week_text string, ward_text string, primary_type string, "
    "n_change bigint, n_current bigint, n_next bigint"
)
WEEKLY_CELL_COLUMNS = tuple(
    field.split()[0] for field in _WEEKLY_CELL_SCHEMA.split(",")
)

# The weekly samples are stored in one table per dataset split, named after the split.
WEEKLY_TABLES = ("train", "test", "valid")

TABLE_SCHEMAS = {
    "crimes": f"id_key bigint, {REPORT_SCHEMA}",
    "crime_lines": "line_id bigint, file_name string, line_no bigint, line_text string",
    "crime_feed": f"delivery_id bigint, published_at timestamp_ntz, {REPORT_SCHEMA}",
    "weekly_samples": f"row_id bigint, {_WEEKLY_CELL_SCHEMA}, n_next_noisy double, sample_name string",
    "weekly_predictions": (
        f"cell_id bigint, model_id bigint, sample_name string, {_WEEKLY_CELL_SCHEMA}, prediction double"
    ),
    "model_catalog": (
        "model_id bigint, model_handle string, train_table_name string, task_name string, "
        "built_at timestamp_ntz, model_metadata string, model_explanation string, "
        "weights array<struct<feature string, category string, weight double>>"
    ),
    "forecast_outputs": (
        "model_id bigint, forecast_date date, year_text string, week_text string, "
        "weekday_text string, theft bigint, narcotics bigint, weapons_violation bigint, "
        "ml_results string"
    ),
    "prediction_requests": (
        "request_id bigint, received_at timestamp_ntz, model_handle string, row_input string"
    ),
}

# Maps the six model feature columns to their keys in JSON documents and in the catalog's weights.
FEATURE_KEYS = {
    "year_text": "Year",
    "week_text": "Week",
    "ward_text": "Ward",
    "primary_type": "Primary_Type",
    "n_change": "N_change",
    "n_current": "N_current",
}


def feature_key(column: str) -> str:
    """Return the JSON key for a weekly feature column, or the unchanged name for any other column."""
    return FEATURE_KEYS.get(column, column)
