"""Helpers for building small input tables. All values are synthetic test data."""

import csv
import io
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardcast.sources.schemas import REPORT_COLUMNS, TABLE_SCHEMAS

HEADER = ",".join(
    ["ID", *[name.replace("_", " ").title() for name in REPORT_COLUMNS[1:]]]
)

_REPORT = {
    "crime_id": 1,
    "case_number": "AB000001",
    "date_text": "03/09/2016 01:30:00 PM",
    "block_name": "001XX N ELM ST",
    "iucr": "0820",
    "primary_type": "THEFT",
    "offence_description": "SIMPLE",
    "location_description": "STREET",
    "arrest": "false",
    "domestic": "false",
    "beat": 111,
    "district": 1,
    "ward": 28,
    "community_area": 5,
    "fbi_code": "06",
    "x_coordinate": 1000,
    "y_coordinate": 2000,
    "crime_year": 2016,
    "updated_on": "03/10/2016 09:00:00 AM",
    "latitude": Decimal("36.25"),
    "longitude": Decimal("-98.5"),
    "location_text": "(36.25, -98.5)",
}
_WEEKLY_CELL = {
    "sample_name": "test",
    "week_date": date(2018, 10, 14),
    "year_text": "2018",
    "week_text": "41",
    "ward_text": "28",
    "primary_type": "THEFT",
    "n_change": 0,
    "n_current": 1,
    "n_next": 1,
}
_DEFAULTS = {
    "crimes": _REPORT,
    "crime_lines": {"file_name": "export.csv"},
    "crime_feed": _REPORT | {"published_at": datetime(2023, 8, 1, 6)},
    "weekly_samples": _WEEKLY_CELL | {"n_next_noisy": 1.0},
    "weekly_predictions": _WEEKLY_CELL | {"model_id": 1, "prediction": 1.0},
    "model_catalog": {
        "train_table_name": "train",
        "task_name": "regression",
        "built_at": datetime(2023, 8, 1),
    },
    "forecast_outputs": {
        "model_id": 1,
        "forecast_date": date(2018, 10, 22),
        "year_text": "2018",
        "week_text": "42",
        "weekday_text": "0",
        "theft": 4,
        "narcotics": 2,
        "weapons_violation": 0,
    },
    "prediction_requests": {
        "received_at": datetime(2023, 8, 1, 6),
        "model_handle": "model_1",
    },
}


def table(name: str, rows: list[dict]) -> pa.Table:
    """Build an input table in Arrow format, with defaults for omitted columns and sequential IDs starting at 1."""
    schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[name]))
    records = [
        {
            schema.names[0]: row_number,
            "line_no": row_number,
            "model_handle": f"model_{row_number}",
        }
        | _DEFAULTS[name]
        | {"crime_id": row_number}
        | row
        for row_number, row in enumerate(rows, 1)
    ]
    return pa.Table.from_pylist(records, schema)


def make_dataframe(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Build an input table as a Spark DataFrame, with the same defaults as ``table``."""
    return spark.createDataFrame(table(name, rows), TABLE_SCHEMAS[name])


def append_input_file(data_dir, name: str, rows: list[dict] | pa.Table) -> str:
    """Append a Parquet part file to an input table and return the data directory."""
    table_dir = Path(data_dir, f"{name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = rows if isinstance(rows, pa.Table) else table(name, rows)
    pq.write_table(
        arrow_table, table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    )
    return str(data_dir)


def read_input_table(data_dir, name: str) -> pa.Table:
    """Read an input table from ``data_dir``."""
    return pq.read_table(f"{data_dir}/{name}.parquet")


def format_export_timestamp(day: date) -> str:
    """Return noon on ``day`` in the CSV export's timestamp format."""
    return f"{day:%m/%d/%Y} 12:00:00 PM"


def make_csv_line(quoting: int = csv.QUOTE_MINIMAL, **fields: object) -> str:
    """Serialize a crime report as a CSV export line, with ``fields`` overriding the defaults."""
    buffer = io.StringIO()
    values = [
        f"{value:f}" if isinstance(value, Decimal) else value
        for value in (_REPORT | fields).values()
    ]
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(values)
    return buffer.getvalue()


def append_shuffled_files(
    data_dir, name: str, arrow_table: pa.Table, n_files: int = 3
) -> str:
    """Append rows to an input table in random order, split across ``n_files`` part files."""
    shuffled_indices = np.random.default_rng(0).permutation(arrow_table.num_rows)
    for part_indices in np.array_split(shuffled_indices, n_files):
        append_input_file(data_dir, name, arrow_table.take(part_indices))
    return str(data_dir)
