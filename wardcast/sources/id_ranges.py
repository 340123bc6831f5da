"""Range partitioning for 64-bit IDs. Ranges are contiguous, and each is identified by its lower bound."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardcast.functions.literals import array_literal

FIRST_RANGE = -(2**63)


def assign_range(key_column: str, lower_bounds: Collection[int]) -> Column:
    """Find the lower bound of the range containing ``key_column`` by binary search. Nulls map to the first range."""
    if len(lower_bounds) == 1:
        return F.lit(FIRST_RANGE)
    sorted_bounds = array_literal(sorted(lower_bounds), "bigint")
    steps = F.lit([1 << bit for bit in reversed(range(len(lower_bounds).bit_length()))])

    def advance_index(index: Column, step: Column) -> Column:
        return F.when(
            F.get(sorted_bounds, index + step) <= F.col(key_column), index + step
        ).otherwise(index)

    return sorted_bounds[F.reduce(steps, F.lit(0), advance_index)]


def compute_range_boundaries(
    df: DataFrame, key_column: str, n_ranges: int
) -> list[int]:
    """Return approximate quantiles that split ``df`` into ranges with similar row counts, even for sparse IDs."""
    probabilities = [i / n_ranges for i in range(1, n_ranges)]
    return (
        df.agg(
            F.percentile_approx(
                key_column, array_literal(probabilities, "double"), 100 * n_ranges
            )
        ).first()[0]
        or []
    )
