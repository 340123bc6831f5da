"""Comparing what a job returns with what SQL says it should."""

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from wardcast.definitions import render_sql


def query(data_dir, sql: str, **tables: pa.Table) -> pa.Table:
    """Run SQL in DuckDB over the tables of a data folder, and over any further ones."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(path.stem)
        for name, table in tables.items():
            connection.register(name, table)
        return connection.sql(sql).to_arrow_table()


def run_reference_sql(name: str, data_dir) -> pd.DataFrame:
    """The rows of the SQL definition ``name``."""
    return query(data_dir, render_sql(name)).to_pandas()


def to_sorted_pandas(rows: DataFrame, *order: str) -> pd.DataFrame:
    """A result in memory, sorted by some columns."""
    return rows.toArrow().to_pandas().sort_values(list(order), ignore_index=True)


def assert_same_rows(
    found: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """The same columns, types and rows, in any order. Floating-point numbers may differ by rounding."""
    found = _sort_rows(found)
    expected = _sort_rows(expected)
    assert found.column_names == expected.column_names
    assert found.num_rows == expected.num_rows
    for name, left, right in zip(found.column_names, found.columns, expected.columns):
        assert pa.types.is_nested(left.type) or left.type == right.type, name
        if pa.types.is_floating(left.type):
            assert left.is_null().equals(right.is_null()), name
            np.testing.assert_allclose(
                left.to_numpy(), right.to_numpy(), rtol=1e-9, atol=1e-9, err_msg=name
            )
        elif not left.equals(right):
            differing = [
                pair
                for pair in zip(left.to_pylist(), right.to_pylist())
                if pair[0] != pair[1]
            ]
            assert not differing[:3], name


def assert_matches_reference_sql(found: DataFrame, name: str, data_dir) -> None:
    """The rows are those of the SQL definition ``name``."""
    assert_same_rows(found, query(data_dir, render_sql(name)))


def _sort_rows(rows: DataFrame | pa.Table) -> pa.Table:
    table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    plain = [field for field in table.schema if not pa.types.is_nested(field.type)]
    exact_first = sorted(plain, key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in exact_first])
