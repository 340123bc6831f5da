"""Helpers for converting small Python values to Spark literals."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build an array literal from a single JSON string to avoid one JVM call per element."""
    return F.from_json(
        F.lit(json.dumps(list(values), default=str)), f"array<{element_type}>"
    )


def create_literal_df(
    spark: SparkSession, rows: Sequence[dict], schema: str
) -> DataFrame:
    """Create a small DataFrame from literals so it can be evaluated without a Python worker."""
    return spark.range(1, numPartitions=1).select(
        F.inline(array_literal(rows, f"struct<{schema}>"))
    )


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer prunes from unions and joins."""
    return create_literal_df(spark, [], schema).limit(0)
