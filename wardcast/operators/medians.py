"""Exact medians of groups that are too large for one task.

Spark's ``median`` gathers all of a group's values in one task. This module first uses a histogram to find
a narrow range containing each group's median. Clamping values to that range preserves the median and
leaves few enough distinct values to count and sort. Every pass pre-aggregates before the shuffle, so
the work for a skewed group is distributed across the cluster.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardcast.operators.joins import lookup_join
from wardcast.runtime import materialize

N_BUCKETS = 16_384
MAX_ORDERED_VALUES = 100_000


def compute_exact_medians(
    df: DataFrame, keys: list[str], value: Column, log_step: float = 1e-3
) -> DataFrame:
    """Compute ``n_records``, the two middle values ``lower`` and ``upper``, and the ``median`` for each group.

    Null values count towards ``n_records`` but not the median. Keys must not be null and values must not be NaN.
    The initial histogram uses a log scale, so the value range need not be known. A smaller bucket width
    ``log_step`` saves passes when values are tightly clustered; it never changes the result.
    """
    middle_values = compute_order_statistics(
        df, keys, value, ("(total + 1) div 2", "total div 2 + 1"), log_step
    )
    return middle_values.withColumn("median", F.expr("lower / 2 + upper / 2"))


def compute_order_statistics(
    df: DataFrame,
    keys: list[str],
    value: Column,
    ranks: tuple[str, str],
    log_step: float = 1e-3,
) -> DataFrame:
    """Compute ``n_records`` and the values ``lower`` and ``upper`` at two equal or adjacent ranks for each group.

    Ranks are 1-based and ascending, given as SQL over the group's non-null count ``total``. Higher ranks yield null.
    """
    values = df.select(*keys, value.cast("double").alias("value"))
    log_bucket = F.floor(F.signum("value") * F.log(F.abs("value") + 1) / log_step)
    ranges = materialize(_find_enclosing_ranges(values, keys, log_bucket, ranks))
    while True:
        n_groups, n_unordered = ranges.agg(F.count("*"), F.max("n_unordered")).first()
        clamped = lookup_join(values, ranges, keys, size=n_groups).withColumn(
            "value",
            F.expr(
                "CASE WHEN value < lower THEN lower WHEN value > upper THEN upper ELSE value END"
            ),
        )
        if (n_unordered or 0) <= MAX_ORDERED_VALUES:
            break
        linear_bucket = F.expr(
            f"if(value = lower, 0, width_bucket(value, lower, upper, {N_BUCKETS}))"
        )
        ranges = materialize(
            _find_enclosing_ranges(clamped, keys, linear_bucket, ranks)
        )
    return _find_enclosing_ranges(clamped, keys, F.col("value"), ranks).select(
        *keys, "n_records", "lower", "upper"
    )


def _find_enclosing_ranges(
    values: DataFrame, keys: list[str], bucket: Column, ranks: tuple[str, str]
) -> DataFrame:
    """Use a histogram to find the tightest bounds on the values at each group's two target ranks.

    ``bucket`` must be non-decreasing in the value. ``n_unordered`` counts the values in the range whose
    order is still unknown; when it is 0, the bounds are the target values themselves.
    """
    window = Window.partitionBy(keys)
    return (
        values.groupBy(*keys, bucket.alias("bucket"))
        .agg(
            F.count("*").alias("n_records"),
            F.count("value").alias("n"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
        .withColumns(
            {
                "through": F.sum("n").over(window.orderBy("bucket")),
                "total": F.sum("n").over(window),
            }
        )
        .selectExpr(
            "*",
            f"{ranks[0]} BETWEEN through - n + 1 AND through AS has_lower",
            f"{ranks[1]} BETWEEN through - n + 1 AND through AS has_upper",
        )
        .groupBy(keys)
        .agg(
            F.sum("n_records").alias("n_records"),
            F.expr("max(if(has_upper, low, high)) FILTER (WHERE has_lower)").alias(
                "lower"
            ),
            F.expr("max(if(has_lower, high, low)) FILTER (WHERE has_upper)").alias(
                "upper"
            ),
            F.expr("max(if(has_lower AND has_upper AND low < high, n, 0))").alias(
                "n_unordered"
            ),
        )
    )
