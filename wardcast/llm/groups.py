"""Skew-resistant group aggregates, for tables where one key may account for most rows.

A window function would send each group to a single task, so the keys are salted instead. Aggregates are computed
map-side before the shuffle, along with a bitmask of the salts in use, and are then replicated to each of those salts.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardcast.runtime import materialize

N_SALTS = 64


def with_group_aggregates(
    df: DataFrame,
    key: str,
    salt_by: str,
    aggregates: Sequence[Column] = (),
    refine: Callable[[DataFrame], DataFrame] = lambda groups_df: groups_df,
    how: str = "inner",
) -> DataFrame:
    """Add the per-``key`` ``aggregates`` to each row. The ``salt_by`` column should vary within a group.

    ``refine`` receives the aggregated DataFrame and may filter it or add and drop columns; it must preserve any columns
    it doesn't recognize. Both sides of the join are plain shuffles, so adaptive execution can split a salt further.
    """
    salted_df = df.withColumn(
        "_salt", F.pmod(F.xxhash64(salt_by), F.lit(N_SALTS)).cast("int")
    )
    groups_df = refine(
        salted_df.groupBy(key).agg(
            F.expr("bit_or(shiftleft(1L, _salt))").alias("_salts"), *aggregates
        )
    )
    used_salts = F.filter(
        F.lit(list(range(N_SALTS))), lambda salt: F.getbit("_salts", salt) == 1
    )
    replicated_df = groups_df.withColumn("_salt", F.explode(used_salts)).drop("_salts")
    return salted_df.join(replicated_df, [key, "_salt"], how).drop("_salt")


def salted_join(
    df: DataFrame, lookup_df: DataFrame, key: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Join ``df``, which may be heavily skewed on ``key``, to a lookup table of any size."""
    return with_group_aggregates(
        df,
        key,
        salt_by,
        refine=lambda groups_df: groups_df.join(lookup_df, key),
        how=how,
    )


def with_prefix_sums(
    df: DataFrame, key: str, order_by: Sequence[Column], amount: Column
) -> DataFrame:
    """Add ``amount`` and, per group, its exclusive prefix sum ``before``, its ``total`` and the row index ``place``.

    ``place`` is zero-based. Rows are range-partitioned, so a large group spans many tasks. Each task computes prefix
    sums for its own segment, which are then offset by the totals of the preceding segments. Null keys form one group.
    """
    segment_key = F.struct(
        F.col(key).alias("group"), F.spark_partition_id().alias("range")
    )
    sorted_df = materialize(
        df.withColumn("_row", F.monotonically_increasing_id())
        .orderBy(key, *order_by, "_row")
        .withColumns(
            {
                "_stretch": segment_key,
                "_row": F.monotonically_increasing_id(),
                "amount": amount,
            }
        )
    )
    group_window = Window.partitionBy("_stretch.group")
    cumulative_window = group_window.orderBy("_stretch.range")
    offsets_df = (
        sorted_df.groupBy("_stretch")
        .agg(F.sum("amount").alias("sum"), F.count("*").alias("size"))
        .select(
            "_stretch",
            (F.sum("sum").over(cumulative_window) - F.col("sum")).alias("_shift"),
            (F.sum("size").over(cumulative_window) - F.col("size")).alias("_first"),
            F.sum("sum").over(group_window).alias("total"),
        )
    )
    # This window is partitioned by the join key, so the join and the window share one shuffle.
    segment_window = Window.partitionBy("_stretch").orderBy("_row")
    return sorted_df.join(offsets_df, "_stretch").select(
        *df.columns,
        "amount",
        (
            F.col("_shift") + F.sum("amount").over(segment_window) - F.col("amount")
        ).alias("before"),
        "total",
        (F.col("_first") + F.row_number().over(segment_window) - 1).alias("place"),
    )
