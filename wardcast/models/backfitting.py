"""Least squares with multiple high-cardinality (wide) categorical features, solved by backfitting.

``NormalEquations`` supports one wide feature by storing its coefficients in a table rather than the dense matrix.
With several, each in turn is fitted exactly to the partial residuals of the others, together with the numeric and
low-cardinality features. Every step reduces the error, and iteration stops once the estimated remaining improvement
is negligible.
"""

import math
from collections.abc import Collection, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardcast.models.features import Encoding, Features, category_of, code_column
from wardcast.models.least_squares import NormalEquations
from wardcast.operators.joins import union_all
from wardcast.runtime import materialize

# Approximate limit on the total number of categorical levels in the dense matrix.
MAX_DENSE_LEVELS = 1000

# Relative tolerance: the error may exceed its minimum by this fraction.
TOLERANCE = 1e-5
MAX_ITERATIONS = 200


class ConvergenceError(ArithmeticError):
    """Raised when a fit does not converge within the iteration limit."""


def select_wide_categories(df: DataFrame, features: Features) -> list[str]:
    """Return the declared wide feature, plus enough of the highest-cardinality ones to keep the dense matrix small."""
    candidates = [name for name in features.categories if name != features.wide]
    cardinalities = (
        df.agg(
            *[F.approx_count_distinct(category_of(name), 0.1) for name in candidates]
        ).first()
        if candidates
        else ()
    )
    by_cardinality = sorted(zip(cardinalities, candidates))
    wide = [features.wide] if features.wide else []
    while sum(n_levels for n_levels, _ in by_cardinality) > MAX_DENSE_LEVELS:
        wide.append(by_cardinality.pop()[1])
    return wide


class Backfitting:
    """A solver with the same interface as ``NormalEquations`` that supports any number of ``wide`` features."""

    def __init__(
        self,
        df: DataFrame,
        features: Features,
        target: Column,
        weight: Column,
        wide: list[str],
        extras: Sequence[Column] = (),
    ):
        self.features, self._wide = features, wide
        extra_cols = [extra.alias(f"_extra{i}") for i, extra in enumerate(extras)]
        self._rows = materialize(
            df.select(
                *features.names,
                target.alias("_target"),
                weight.alias("_weight"),
                *extra_cols,
            )
        )
        summands = (
            "_weight",
            "_weight * _target * _target",
            *[f"_extra{i}" for i in range(len(extras))],
        )
        self.total_weight, self._total_squares, *self.extra_sums = (
            self._rows.selectExpr(
                *[f"coalesce(sum({expr}), 0)" for expr in summands]
            ).first()
        )
        self._fits: dict[tuple, tuple[float, Encoding, float]] = {}

    def least_error(self, feature_names: Collection[str], ridge: float = 0.0) -> float:
        """Return the weighted sum of squared errors of the fit on the given features."""
        return self._fit(feature_names, ridge)[2]

    def solve(
        self, feature_names: Collection[str], ridge: float = 0.0
    ) -> tuple[float, Encoding]:
        """Return the intercept and an encoding that maps the given features to their fitted terms."""
        return self._fit(feature_names, ridge)[:2]

    def _fit(
        self, feature_names: Collection[str], ridge: float
    ) -> tuple[float, Encoding, float]:
        features = self.features.only(feature_names)
        if (features, ridge) not in self._fits:
            self._fits[features, ridge] = self._alternate(features, ridge)
        return self._fits[features, ridge]

    def _alternate(
        self, features: Features, ridge: float
    ) -> tuple[float, Encoding, float]:
        wide = [name for name in self._wide if name in features.categories]
        encodings: dict[str, Encoding] = {}
        error, improvement = math.inf, math.inf
        for _ in range(MAX_ITERATIONS):
            for name in wide or [None]:
                encodings.pop(name, None)
                active_features = replace(
                    features.without(*set(wide) - {name}), wide=name
                )
                equations = self._left_over_by(encodings, active_features)
                intercept, encoding = equations.solve(active_features.names, ridge)
                encoding = replace(encoding, codes=materialize(encoding.codes))
                other_encodings, encodings[name] = list(
                    encodings.values()
                ), encoding.only([name])
            prev_improvement, improvement = improvement, error - (
                error := equations.least_error(active_features.names, ridge)
            )
            if len(wide) < 2 or self._is_settled(error, improvement, prev_improvement):
                return intercept, _merge_encodings([encoding, *other_encodings]), error
        raise ConvergenceError(
            f"the weights of {', '.join(wide)} were still moving after {MAX_ITERATIONS} rounds"
        )

    def _left_over_by(
        self, encodings: dict[str, Encoding], features: Features
    ) -> NormalEquations:
        df, target = self._rows, F.col("_target")
        for name, encoding in encodings.items():
            df = encoding.apply(df)
            target = target - F.col(code_column(name))
        return NormalEquations(df, features, target, F.col("_weight"))

    def _is_settled(
        self, error: float, improvement: float, prev_improvement: float
    ) -> bool:
        """Check for convergence. Improvements decay geometrically, so the last two estimate how much remains."""
        if improvement <= 1e-13 * self._total_squares:
            return True
        return (
            improvement < prev_improvement < math.inf
            and improvement / (1 - improvement / prev_improvement) <= TOLERANCE * error
        )


def _merge_encodings(encodings: list[Encoding]) -> Encoding:
    return Encoding(
        encodings[0].scales,
        {
            name: size
            for encoding in encodings
            for name, size in encoding.n_codes.items()
        },
        union_all(
            encoding.codes.filter(F.col("feature").isin(list(encoding.categories)))
            for encoding in encodings
        ),
        sum(encoding.text_bytes for encoding in encodings),
    )


LeastSquares = NormalEquations | Backfitting


def least_squares(
    df: DataFrame,
    features: Features,
    target: Column,
    weight: Column | None = None,
    wide: list[str] | None = None,
    extras: Sequence[Column] = (),
) -> LeastSquares:
    """Build a weighted least squares solver for categorical features of any cardinality.

    Pass ``wide`` to reuse an earlier result of ``select_wide_categories``.
    """
    wide = select_wide_categories(df, features) if wide is None else wide
    if len(wide) > 1:
        return Backfitting(
            df, features, target, F.lit(1.0) if weight is None else weight, wide, extras
        )
    return NormalEquations(
        df, replace(features, wide=wide[0] if wide else None), target, weight, extras
    )
