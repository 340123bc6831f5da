"""Consecutive row numbering for tables of any size."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardcast.functions.literals import array_literal
from wardcast.runtime import materialize


def number_rows(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[Column | str],
    group_col: str | None = None,
) -> DataFrame:
    """Add ``output_col`` with consecutive row numbers starting at 1, ordered by ``order_by``.

    An unpartitioned window would sort everything in one task. Instead, each task numbers one range partition and
    offsets it by the sizes of the preceding ones; only per-partition statistics are collected. Numbering restarts
    for each value of the string column ``group_col``, which must have a small, fixed set of values.
    """
    sorted_df = materialize(
        df.withColumn("_section", F.col(group_col) if group_col else F.lit(""))
        .orderBy("_section", *order_by)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                "_position": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = sorted(
        sorted_df.groupBy("_range", "_section")
        .agg(F.count("*"), F.max("_position"))
        .collect()
    )
    offsets = [
        {} for _ in range(partition_stats[-1]["_range"] + 1 if partition_stats else 0)
    ]
    running_counts = Counter()
    for partition_id, group, n_rows, last_position in partition_stats:
        running_counts[group] += n_rows
        offsets[partition_id][group] = running_counts[group] - last_position
    offset = array_literal(offsets, "map<string,bigint>")[F.col("_range")][
        F.col("_section")
    ]
    return sorted_df.select(
        *df.columns, (F.col("_position") + offset).alias(output_col)
    )
