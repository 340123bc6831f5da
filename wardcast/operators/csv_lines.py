"""Permissive parsing and validation of CSV export lines, with a reason for each rejected line."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from wardcast.runtime import evaluate_once
from wardcast.sources.schemas import EXPORT_FIELDS, REPORT_COLUMNS, ExportField

OUTCOMES = ("loaded", "rejected", "skipped")
LOADED_COLUMNS = ("id_key", *REPORT_COLUMNS)
QUARANTINE_COLUMNS = ("line_id", "file_name", "line_no", "reason", "line_text")

_HEADER_FIRST_FIELD = "ID"

# A field ends at the next unquoted comma. Unlike Spark's CSV reader, this pattern splits lines of any length
# and content. It never backtracks.
_FIELD_AND_COMMA = r'\G((?:[^",]++|"[^"]*+")*+),'

# Numeric formats accepted by the load.
_PLAIN_DIGITS = r"\A\d+\z"
_DECIMAL_NUMBER = r"\A[+-]?(\d++\.?\d*+|\.\d++)\z"
# Numeric formats used for schema inference in the dry run.
_LOOKS_INTEGER = r"\A-?\d{1,18}\z"
_LOOKS_DECIMAL = r"\A-?\d{1,18}\.\d+\z"


def is_skipped() -> Column:
    """Return a predicate that matches header lines and empty lines."""
    return (F.col("line_no") == 1) | F.col("line_text").isin("", "\r")


def _without_carriage_return(line: Column) -> Column:
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def _fields(line: Column) -> Column:
    """Split a line into unquoted string fields. Empty fields become null."""

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        is_quoted = field.startswith('"') & field.endswith('"')
        return (
            F.when(field.isin("", '""'), None)
            .when(is_quoted, unescaped)
            .otherwise(field)
        )

    terminated_line = F.concat(_without_carriage_return(line), F.lit(","))
    return F.transform(
        F.regexp_extract_all(terminated_line, F.lit(_FIELD_AND_COMMA), 1), unquote
    )


def _parse_lines(lines: DataFrame) -> DataFrame:
    """Add the parsed ``fields`` and a ``flaw`` column that flags unbalanced quotes or a wrong field count."""
    n_quotes = F.octet_length("line_text") - F.octet_length(
        F.replace("line_text", F.lit('"'))
    )
    has_wrong_field_count = ~F.array_size("fields").eqNullSafe(len(EXPORT_FIELDS))
    parse_error = F.when(n_quotes % 2 == 1, "quotes").when(
        has_wrong_field_count, "field_count"
    )
    return evaluate_once(lines, "fields", _fields(F.col("line_text"))).withColumn(
        "flaw", parse_error
    )


def _field_text_sql(field: ExportField) -> str:
    return f"get(fields, {EXPORT_FIELDS.index(field)})"


def _field_cast_sql(field: ExportField) -> str:
    """Return SQL that casts a field to its declared type. Empty, malformed or out-of-range values become null."""
    text_sql = _field_text_sql(field)
    if field.data_type == "string":
        return text_sql
    pattern = (
        _DECIMAL_NUMBER if field.data_type.startswith("decimal") else _PLAIN_DIGITS
    )
    return f"if({text_sql} RLIKE r'{pattern}', try_cast({text_sql} AS {field.data_type}), NULL)"


def _with_outcome(lines: DataFrame) -> DataFrame:
    required = [field for field in EXPORT_FIELDS if field.required]
    is_empty = " OR ".join(f"{_field_text_sql(field)} IS NULL" for field in required)
    cast_failed = " OR ".join(
        f"{_field_cast_sql(field)} IS NULL"
        for field in required
        if field.data_type != "string"
    )
    reason = F.when(F.expr(is_empty), "required_empty").when(
        F.expr(cast_failed), "required_number"
    )
    outcome = (
        F.when(is_skipped(), "skipped")
        .when(F.isnull("reason"), "loaded")
        .otherwise("rejected")
    )
    return evaluate_once(
        _parse_lines(lines), "reason", F.coalesce("flaw", reason)
    ).withColumn("outcome", outcome)


def parse_and_validate_lines(lines: DataFrame, first_key: int = 1) -> DataFrame:
    """Parse each line once into its ``outcome``, the ``LOADED_COLUMNS`` and the ``QUARANTINE_COLUMNS``.

    Assigns each line a surrogate ``id_key`` starting from ``first_key``, without a shuffle. Only rejected lines
    retain their raw text, with the first failed check as ``reason``. Malformed input never raises an error.
    """
    return _with_outcome(lines).selectExpr(
        "outcome",
        f"monotonically_increasing_id() + {first_key} AS id_key",
        *[f"{_field_cast_sql(field)} AS {field.name}" for field in EXPORT_FIELDS],
        *QUARANTINE_COLUMNS[:-1],
        "if(outcome = 'rejected', line_text, NULL) AS line_text",
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the raw lines that a load would reject, each with its first failed check."""
    return (
        _with_outcome(lines).filter("outcome = 'rejected'").select(*QUARANTINE_COLUMNS)
    )


def infer_schema(lines: DataFrame) -> DataFrame:
    """Infer the name, type, maximum length and nullability of each CSV column from all well-formed lines."""
    value = F.col("value")
    value_type = (
        F.when(value.isNull(), "empty")
        .when(value.rlike(_LOOKS_INTEGER), "integer")
        .when(value.rlike(_LOOKS_DECIMAL), "decimal")
        .otherwise("other")
    )
    type_names = ("empty", "integer", "decimal", "other")
    column_stats = (
        _parse_lines(lines.filter(~is_skipped()))
        .filter("flaw IS NULL")
        .filter(~F.get("fields", 0).eqNullSafe(_HEADER_FIRST_FIELD))
        .select(F.posexplode("fields").alias("position", "value"))
        .select("position", value_type.alias("kind"), F.length(value).alias("length"))
        .groupBy("position")
        .agg(
            *[
                F.count_if(F.col("kind") == name).alias(f"n_{name}")
                for name in type_names
            ],
            F.max("length").alias("max_length"),
        )
    )
    header_fields = (
        lines.filter("line_no = 1")
        .agg(F.min_by("line_text", "line_id").alias("header"))
        .select(_fields(F.col("header")).alias("fields"))
        .select(
            F.expr(f"array({', '.join(map(_field_text_sql, EXPORT_FIELDS))}) AS fields")
        )
        .select(F.posexplode("fields").alias("position", "title"))
    )
    return (
        header_fields.join(column_stats, "position", "left")
        .fillna(0)
        .selectExpr(
            "position + 1 AS field_no",
            "replace(title, ' ', '_') AS column_name",
            *[f"n_{name}" for name in type_names],
            "max_length",
            """CASE WHEN n_other > 0 OR n_integer + n_decimal = 0 THEN 'string'
                    WHEN n_decimal > 0 THEN 'decimal' ELSE 'bigint' END AS proposed_type""",
            "n_empty > 0 AS is_nullable",
        )
    )


def build_create_table_sql(table_name: str, inferred_schema: Sequence[Row]) -> str:
    """Build a CREATE TABLE statement from the output of ``infer_schema``, as a draft for manual editing."""
    column_defs = []
    for column in sorted(inferred_schema, key=lambda row: row.field_no):
        name = (column.column_name or f"field_{column.field_no}").replace("`", "``")
        data_type = {
            "string": f"VARCHAR({max(column.max_length, 1)})",
            "decimal": "DECIMAL(38, 18)",
            "bigint": "BIGINT",
        }[column.proposed_type]
        column_defs.append(
            f"  `{name}` {data_type}{'' if column.is_nullable else ' NOT NULL'}"
        )
    return (
        f"CREATE TABLE {table_name} (\n" + ",\n".join(column_defs) + "\n) USING parquet"
    )
