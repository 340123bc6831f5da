"""Data quality checks that fail a job before it publishes invalid data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class DataQualityError(RuntimeError):
    """Raised when a table violates a constraint that downstream jobs rely on."""


def require_equal(description: str, actual: object, expected: object) -> None:
    """Raise ``DataQualityError`` unless ``actual`` equals ``expected``."""
    if actual != expected:
        raise DataQualityError(f"{description}: found {actual}, expected {expected}")


def require_unique(df: DataFrame, key: str, group_cols: Sequence[str] = ()) -> int:
    """Raise ``DataQualityError`` unless the integer column ``key`` is unique within ``group_cols``.

    Returns the row count. Each block of 64 consecutive keys is packed into one bitmask, which greatly
    reduces shuffle volume when keys are sequential.
    """
    n_rows, n_distinct_keys = (
        df.groupBy(*group_cols, F.shiftright(F.col(key).cast("bigint"), 6))
        .agg(
            F.count("*").alias("n"),
            F.expr(f"bit_or(shiftleft(1L, int(`{key}` & 63)))").alias("mask"),
        )
        .selectExpr("coalesce(sum(n), 0)", "coalesce(sum(bit_count(mask)), 0)")
        .first()
    )
    require_equal(
        f"distinct values of {', '.join((*group_cols, key))}", n_distinct_keys, n_rows
    )
    return n_rows
