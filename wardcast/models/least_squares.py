"""Exact least squares over numeric and categorical features, one of which may have unbounded cardinality.

A solver that holds one coefficient per ward in memory does not scale with the number of wards. By the
Frisch-Waugh-Lovell theorem, the high-cardinality (wide) feature can be partialled out first: the other
coefficients follow from the *within-group* cross products, and each group's coefficient is its mean residual.
Spark therefore aggregates the data into one small Gram matrix and a table with one row per group. Only the
matrix is collected to the driver.
"""

from collections import Counter
from collections.abc import Collection, Sequence
from itertools import combinations, combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardcast.functions.literals import array_literal, create_literal_df
from wardcast.models.features import (
    CODES_SCHEMA,
    Encoding,
    Features,
    category_of,
    number_of,
)
from wardcast.operators.joins import sum_text_bytes
from wardcast.runtime import evaluate_once, materialize, run_concurrently

# Eigenvalues of the normalized matrix at or below this threshold are treated as zero (collinear directions).
RANK_TOLERANCE = 1e-11

# Gram matrix layout: constant, target, numeric features, then the levels of the low-cardinality (narrow) features.
_CONSTANT, _TARGET, _FIRST_NUMBER = 0, 1, 2


def compute_gram_matrix(df: DataFrame, vector: Column, size: int) -> np.ndarray:
    """Sum the outer product of ``vector``, an array of length ``size``, with itself over all rows."""
    sums_df = (
        evaluate_once(df, "vector", vector)
        .selectExpr("vector", "posexplode(vector) AS (i, x)")
        .filter("x != 0")
        .selectExpr("i", "x", "posexplode(slice(vector, 1, i + 1)) AS (j, y)")
        .filter("y != 0")
        .groupBy("i", "j")
        .agg(F.expr("sum(x * y)"))
    )
    gram = np.zeros((size, size))
    for i, j, total in sums_df.collect():
        gram[i, j] = gram[j, i] = total
    return gram


def solve_semidefinite(
    matrix: np.ndarray, rhs: np.ndarray, sums_of_squares: np.ndarray
) -> np.ndarray:
    """Solve possibly singular normal equations, using the uncentered ``sums_of_squares`` for scaling."""
    scale = np.sqrt(np.where(sums_of_squares > 0, sums_of_squares, 1.0))
    eigenvalues, eigenvectors = np.linalg.eigh(matrix / np.outer(scale, scale))
    is_nonzero = eigenvalues > RANK_TOLERANCE
    basis = eigenvectors[:, is_nonzero] / scale[:, None]
    return (basis / eigenvalues[is_nonzero]) @ (basis.T @ rhs)


class NormalEquations:
    """Sufficient statistics for a weighted linear fit on ``features`` or any subset of them.

    All categorical features except the wide one go into the Gram matrix; ``backfitting.least_squares`` ensures
    that they have low cardinality. ``extra_cols`` are additional columns to aggregate into ``extra_sums``. When
    they are given, all sums are computed in a single pass over the data.
    """

    def __init__(
        self,
        df: DataFrame,
        features: Features,
        target: Column,
        weight: Column | None = None,
        extra_cols: Sequence[Column] = (),
    ):
        self.spark = df.sparkSession
        self.features = features
        self._narrow = [name for name in features.categories if name != features.wide]
        self._n_values = _FIRST_NUMBER + len(features.numbers)
        values = [F.lit(1), target, *map(number_of, features.numbers)]
        design_df = df.select(
            (F.lit(1.0) if weight is None else weight).alias("w"),
            *[value.cast("double").alias(f"x{i}") for i, value in enumerate(values)],
            *[category_of(name).alias(f"c{i}") for i, name in enumerate(self._narrow)],
            (category_of(features.wide) if features.wide else F.lit("")).alias(
                "category"
            ),
            *[col.alias(f"e{i}") for i, col in enumerate(extra_cols)],
        )
        extra_names = [f"e{i}" for i in range(len(extra_cols))]
        cells_df, groups_df = self._sum_rows(design_df, extra_names)
        (self._levels, self._gram, self.extra_sums), self._groups = run_concurrently(
            self.spark,
            [
                lambda: self._sum_cells(cells_df, extra_names),
                lambda: self._map_groups(groups_df) if features.wide else None,
            ],
        )
        self.total_weight = float(self._gram[_CONSTANT, _CONSTANT])
        self._means = self._gram[_CONSTANT] / (self.total_weight or 1.0)
        self._of_the_mean = np.outer(self._gram[_CONSTANT], self._means)
        self._n_groups, self._group_bytes, self._of_group_means = (
            0,
            0,
            self._of_the_mean,
        )
        if features.wide and self.total_weight:
            actions = [
                self._groups.agg(F.count("*"), sum_text_bytes("category")).first,
                self._between,
            ]
            (self._n_groups, self._group_bytes), self._of_group_means = (
                run_concurrently(self.spark, actions)
            )

    def _sum_rows(
        self, df: DataFrame, extra_names: list[str]
    ) -> tuple[DataFrame, DataFrame]:
        """Sum cross products per combination of narrow levels, and per wide group (overall and by narrow level)."""
        narrow_cols = [f"c{i}" for i in range(len(self._narrow))]
        pairs = combinations_with_replacement(range(self._n_values), 2)
        sums = [F.expr(f"sum(w * x{i} * x{j}) AS s{i}_{j}") for i, j in pairs]
        sums += [F.sum(name).alias(name) for name in extra_names]
        wide_sets = [["category"], *[["category", name] for name in narrow_cols]]
        if extra_names and self.features.wide:
            sums_df = materialize(
                df.groupingSets(
                    [narrow_cols, *wide_sets], "category", *narrow_cols
                ).agg(*sums)
            )
            return sums_df.filter("category IS NULL"), sums_df.filter(
                "category IS NOT NULL"
            )
        return df.groupBy(narrow_cols).agg(*sums), df.groupingSets(
            wide_sets, "category", *narrow_cols
        ).agg(*sums)

    def _sum_cells(
        self, cells_df: DataFrame, extra_names: list[str]
    ) -> tuple[list[tuple[int, str]], np.ndarray, list[float]]:
        """Return the narrow levels, the weighted Gram matrix of values and one-hot levels, and the extra sums."""
        narrow_cols = [f"c{i}" for i in range(len(self._narrow))]
        product_cols = [
            f"s{i}_{j}"
            for i, j in combinations_with_replacement(range(self._n_values), 2)
        ]
        sums = F.expr(
            "array("
            + ", ".join(
                f"coalesce(sum({name}), 0)" for name in product_cols + extra_names
            )
            + ")"
        )
        grouping_sets = [
            cols for size in range(3) for cols in combinations(narrow_cols, size)
        ]
        grouped = (
            cells_df.groupingSets(grouping_sets, *narrow_cols)
            if narrow_cols
            else cells_df
        )
        marginals = [
            (
                [(i, value) for i, value in enumerate(row[:-1]) if value is not None],
                row[-1],
            )
            for row in grouped.agg(sums).collect()
        ]
        levels = sorted({level for margin, _ in marginals for level in margin})

        level_index = {level: self._n_values + i for i, level in enumerate(levels)}
        upper = np.zeros((self._n_values + len(levels),) * 2)
        extra_sums = [0.0] * len(extra_names)
        for margin, margin_sums in marginals:
            if margin:
                upper[level_index[margin[0]], level_index[margin[-1]]] = margin_sums[0]
            else:
                upper[np.triu_indices(self._n_values)] = margin_sums[
                    : len(product_cols)
                ]
                extra_sums = margin_sums[len(product_cols) :]
            if len(margin) == 1:
                upper[: self._n_values, level_index[margin[0]]] = margin_sums[
                    : self._n_values
                ]
        return levels, upper + np.triu(upper, 1).T, extra_sums

    def _map_groups(self, groups_df: DataFrame) -> DataFrame:
        """Build a map of weighted sums per wide group, keyed by narrow level, with the group totals under ''."""
        narrow_cols = [f"c{i}" for i in range(len(self._narrow))]
        sums_sql = ", ".join(f"s0_{i}" for i in range(self._n_values))
        level_sql = (
            "coalesce("
            + "".join(f"'{i}:' || c{i}, " for i in range(len(narrow_cols)))
            + "'')"
        )
        sums_by_level = F.expr(
            f"map_from_entries(collect_list(struct({level_sql}, array({sums_sql})))) AS sums"
        )
        return materialize(groups_df.groupBy("category").agg(sums_by_level))

    def _group_vectors(self) -> DataFrame:
        """Return each wide group's weighted sums as a ``vector`` in Gram matrix order."""
        levels = array_literal([f"{i}:{value}" for i, value in self._levels], "string")
        vector = F.expr(
            "concat(sums[''], transform(levels, level -> coalesce(sums[level][0], 0)))"
        )
        return evaluate_once(
            self._groups.withColumn("levels", levels), "vector", vector
        ).select("category", "vector")

    def _between(self) -> np.ndarray:
        scaled_vector = F.expr(f"transform(vector, x -> x / sqrt(vector[{_CONSTANT}]))")
        return compute_gram_matrix(
            self._group_vectors(), scaled_vector, len(self._gram)
        )

    def _residual_form(
        self, names: Collection[str], ridge: float
    ) -> tuple[np.ndarray, float]:
        """Return the coefficients that map a row to its residual (before group demeaning), and the weighted SSE."""
        within_gram = self._gram - (
            self._of_group_means if self.features.wide in names else self._of_the_mean
        )
        term_features = [
            *self.features.numbers,
            *[self._narrow[i] for i, _ in self._levels],
        ]
        active = np.array(
            [
                idx
                for idx, name in enumerate(term_features, _FIRST_NUMBER)
                if name in names
            ],
            dtype=int,
        )
        penalty = ridge * (active >= self._n_values)
        residual_coefs = np.zeros(len(within_gram))
        residual_coefs[_TARGET] = 1.0
        residual_coefs[active] = -solve_semidefinite(
            within_gram[np.ix_(active, active)] + np.diag(penalty),
            within_gram[active, _TARGET],
            self._gram[active, active],
        )
        return residual_coefs, max(
            float(residual_coefs @ within_gram @ residual_coefs), 0.0
        )

    def least_error(self, names: Collection[str], ridge: float = 0.0) -> float:
        """Return the weighted sum of squared errors (SSE) of the fit on the given features."""
        return self._residual_form(names, ridge)[1]

    def solve(
        self, names: Collection[str], ridge: float = 0.0
    ) -> tuple[float, Encoding]:
        """Fit the given features and return the intercept and an encoding whose codes are the fitted terms.

        Each categorical feature's coefficients are centered over the rows, so an unseen value gets the average effect.
        ``ridge`` is an L2 penalty on the narrow features' coefficients, in units of row weight.
        """
        features = self.features.only(names)
        residual_coefs, _ = self._residual_form(names, ridge)
        slopes = dict(
            zip(
                self.features.numbers,
                (-residual_coefs[_FIRST_NUMBER : self._n_values]).tolist(),
            )
        )
        feature_indices = np.array([i for i, _ in self._levels], dtype=int)
        level_coefs = -residual_coefs[self._n_values :]
        level_coefs -= np.bincount(
            feature_indices, level_coefs * self._means[self._n_values :]
        )[feature_indices]
        narrow_codes = [
            {"feature": self._narrow[i], "category": value, "code": code}
            for (i, value), code in zip(self._levels, level_coefs.tolist())
        ]
        codes_df = create_literal_df(self.spark, narrow_codes, CODES_SCHEMA)
        if features.wide:
            mean_residual = F.expr(
                f"reduce(zip_with(vector, form, (x, c) -> x * c), 0D, (a, b) -> a + b) / vector[{_CONSTANT}]"
            )
            wide_codes_df = (
                self._group_vectors()
                .withColumn("form", array_literal(residual_coefs.tolist(), "double"))
                .select(
                    F.lit(features.wide),
                    "category",
                    mean_residual - float(residual_coefs @ self._means),
                )
            )
            codes_df = codes_df.union(wide_codes_df)
        intercept = float(
            residual_coefs[: self._n_values] @ self._means[: self._n_values]
        )
        n_levels = Counter(code["feature"] for code in narrow_codes)
        n_codes = {
            name: self._n_groups if name == features.wide else n_levels[name]
            for name in features.categories
        }
        text_bytes = self._group_bytes + sum(
            len(value.encode()) for _, value in self._levels
        )
        return intercept, Encoding(slopes, n_codes, codes_df, text_bytes).only(names)
