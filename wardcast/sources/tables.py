"""Locate and read the input tables in a data directory.

A table is stored as ``<name>.parquet``, either a file or a directory. A table published to the data directory
takes precedence, so one job's output directory can be the next job's data directory. If ``crime_lines`` is
missing, reads fall back to the directory's CSV files; in that case ``data_dir`` may also be a single CSV file.
If ``crimes`` is missing, reads fall back to the reports ingested into the directory by a streaming job.
"""

import fnmatch
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wardcast.operators.joins import union_all
from wardcast.runtime import run_concurrently
from wardcast.sources import csv_export, files
from wardcast.sources.ledger import Ledger
from wardcast.sources.schemas import TABLE_SCHEMAS, WEEKLY_TABLES
from wardcast.sources.warehouse import Warehouse

INGESTED_REPORTS = "ingested_reports"

_MULTIPART_TABLES = {"weekly_samples": WEEKLY_TABLES}

_CSV_EXTENSIONS = (".csv", ".csv.gz", ".csv.bz2")
_CSV_GLOB = f"*{{{','.join(_CSV_EXTENSIONS)}}}"


def _is_csv(path: str) -> bool:
    return str(path).endswith((*_CSV_EXTENSIONS, _CSV_GLOB))


def get_table_paths(spark: SparkSession, data_dir: str, name: str) -> list[str]:
    """Return the storage paths of the table ``name``."""
    if name == "crime_lines" and _is_csv(data_dir):
        return [str(data_dir)]
    warehouse = Warehouse(spark, data_dir)
    published_versions = [
        warehouse.current(part) for part in _MULTIPART_TABLES.get(name, [name])
    ]
    if all(published_versions):
        return [version.path for version in published_versions]
    path = f"{data_dir}/{name}.parquet"
    if name == "crime_lines" and not files.exists(spark, path):
        return [f"{data_dir}/{_CSV_GLOB}"]
    if name == "crimes" and not files.exists(spark, path):
        reports_ledger = Ledger.all_in(warehouse).get(INGESTED_REPORTS)
        return reports_ledger and reports_ledger.paths() or [path]
    return [path]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, falling back to the stored schema if none is declared."""
    if name not in TABLE_SCHEMAS:
        return _get_table_readers(spark, data_dir).get(
            name, partial(spark.read.parquet, f"{data_dir}/{name}.parquet")
        )()
    paths = get_table_paths(spark, data_dir, name)
    if _is_csv(paths[0]):
        return csv_export.number_lines(csv_export.read_text(spark.read, paths[0]))
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(*paths)


def _get_table_readers(
    spark: SparkSession, data_dir: str
) -> dict[str, Callable[[], DataFrame]]:
    warehouse = Warehouse(spark, data_dir)
    parquet_names = fnmatch.filter(
        files.list_names(spark, str(data_dir)), "[!._]*.parquet"
    )
    return (
        {
            name.removesuffix(".parquet"): partial(
                spark.read.parquet, f"{data_dir}/{name}"
            )
            for name in parquet_names
        }
        | {name: partial(warehouse.read, name) for name in warehouse.tables()}
        | {name: ledger.read for name, ledger in Ledger.all_in(warehouse).items()}
    )


def read_all_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read all Parquet, warehouse and ledger tables in ``data_dir`` with their stored schemas, keyed by name."""
    readers = _get_table_readers(spark, data_dir)
    return dict(zip(readers, run_concurrently(spark, readers.values())))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a streaming file source.

    CSV lines have no line numbers; use ``csv_export.number_lines`` to add them to each micro-batch.
    """
    reader = (
        spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else spark.readStream
    )
    paths = get_table_paths(spark, data_dir, name)
    source_path = str(data_dir) if _is_csv(paths[0]) else paths[0]
    if not files.exists(spark, source_path):
        raise FileNotFoundError(source_path)
    if _is_csv(paths[0]):
        return csv_export.read_text(reader, paths[0])
    # The file source rejects a literal path to a single file, but accepts a glob that matches it.
    return union_all(
        reader.schema(TABLE_SCHEMAS[name]).parquet(f"{path[:-1]}{{{path[-1]}}}")
        for path in paths
    )
