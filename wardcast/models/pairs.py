"""Pairwise interactions between categorical features, such as ward and offence type."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardcast.models.features import code_column
from wardcast.operators.joins import lookup_join
from wardcast.runtime import materialize

# Minimum relative error reduction that an interaction must achieve over its two main effects.
MIN_GAIN = 0.1


@dataclass(frozen=True)
class CategoryPair:
    """Target encoding of a feature pair. ``means`` holds the mean target for each of ``n_cells`` code combinations."""

    names: Sequence[str]
    n_cells: int
    means: DataFrame

    def apply(self, encoded_df: DataFrame, global_mean: float) -> DataFrame:
        """Add ``_pair_mean``. Unseen combinations fall back to ``global_mean`` plus their two codes."""
        code_cols = list(map(code_column, self.names))
        joined_df = lookup_join(
            encoded_df,
            self.means.toDF(*code_cols, "_pair_mean"),
            code_cols,
            size=self.n_cells,
        )
        return joined_df.withColumn(
            "_pair_mean",
            F.coalesce("_pair_mean", sum(map(F.col, code_cols)) + global_mean),
        )

    def save(self, folder: str) -> dict:
        """Write ``means`` under ``folder`` and return the other fields as a JSON-serializable dict."""
        self.means.hint("rebalance").write.parquet(f"{folder}/pair")
        return {"names": self.names, "n_cells": self.n_cells}

    @classmethod
    def load(cls, spark: SparkSession, folder: str, saved: dict) -> "CategoryPair":
        """Load a category pair written by ``save``."""
        return cls(
            means=spark.read.schema("one double, other double, mean double").parquet(
                f"{folder}/pair"
            ),
            **saved,
        )


def find_best_category_pair(
    encoded_df: DataFrame, categories: Sequence[str], global_mean: float
) -> CategoryPair | None:
    """Return the pair with the lowest leave-one-out error on ``_label`` among those exceeding ``MIN_GAIN``, or None.

    The codes must be deviations from ``global_mean``. Each combination's mean is smoothed toward the additive
    prediction with a prior weight of one row.
    """
    pairs = list(combinations(categories, 2))
    if not pairs:
        return None
    pair_codes = F.array(*[F.array(*map(code_column, pair)) for pair in pairs])
    residual = F.col("_label") - global_mean - F.col("one") - F.col("other")
    cells_df = materialize(
        encoded_df.select("_label", F.posexplode(pair_codes).alias("pair_no", "codes"))
        .selectExpr("_label", "pair_no", "codes[0] AS one", "codes[1] AS other")
        .groupBy("pair_no", "one", "other")
        .agg(
            F.count("*").alias("n"),
            F.sum("_label").alias("total"),
            F.sum(residual).alias("s"),
            F.sum(residual**2).alias("q"),
        )
    )
    leave_one_out_error = F.expr("sum(pow(1 + 1 / n, 2) * q - (1 + 2 / n) * s * s / n)")
    errors = (
        cells_df.groupBy("pair_no")
        .agg(leave_one_out_error, F.sum("q"), F.count("*"))
        .collect()
    )
    candidates = [
        (error, idx, size)
        for idx, error, base_error, size in errors
        if error < (1 - MIN_GAIN) * base_error
    ]
    if not candidates:
        return None
    _, best_idx, n_cells = min(candidates)
    pair_mean = (F.col("total") + global_mean + F.col("one") + F.col("other")) / (
        F.col("n") + 1
    )
    means_df = cells_df.filter(F.col("pair_no") == best_idx).select(
        "one", "other", pair_mean.alias("mean")
    )
    return CategoryPair(pairs[best_idx], n_cells, means_df)
