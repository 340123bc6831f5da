"""Linear and Poisson regression."""

import math
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardcast.models.backfitting import (
    LeastSquares,
    ConvergenceError,
    least_squares,
    select_wide_categories,
)
from wardcast.models.features import Encoding, Features, code_column, number_of
from wardcast.models.regressor import Regressor

# Log expected counts are clipped to this bound to keep the weights finite.
MAX_LOG_COUNT = 50.0
LOG_OF_ZERO = -1000.0

# The Poisson fit has converged once an iteration improves it by less than this fraction of the deviance.
POISSON_TOLERANCE = 1e-3
MAX_POISSON_STEPS = 30

# Feature sets are tied if their errors differ by less than this fraction of the target's variance.
TIE_TOLERANCE = 1e-10


@dataclass(frozen=True)
class LinearModel(Regressor):
    """Predicts the intercept plus the sum of the encoded features, with a log link for the 'poisson' algorithm."""

    intercept: float

    @property
    def is_additive(self) -> bool:
        return self.algorithm == "linear"

    def total(self) -> Column:
        """Return the linear predictor: the intercept plus the sum of the encoded features."""
        return sum(
            (F.col(code_column(name)) for name in self.feature_names),
            F.lit(self.intercept),
        )

    def score(self, encoded_df: DataFrame) -> DataFrame:
        linear_predictor = self.total()
        return encoded_df.withColumn(
            "prediction",
            (
                linear_predictor
                if self.is_additive
                else F.exp(F.least(linear_predictor, F.lit(MAX_LOG_COUNT)))
            ),
        )

    def save(self, folder: str) -> dict:
        return {"intercept": self.intercept, "encoding": self.encoding.save(folder)}

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, algorithm: str, saved: dict
    ) -> "LinearModel":
        return cls(
            algorithm,
            Encoding.load(spark, folder, saved["encoding"]),
            saved["intercept"],
        )


def fit_linear(
    equations: LeastSquares, features: Features, ridge: float = 0.0
) -> LinearModel:
    """Fit a least-squares model on some or all of the features in ``equations``."""
    intercept, encoding = equations.solve(features.names, ridge)
    return LinearModel("linear", encoding, intercept)


class PoissonTrainer:
    """Fits log-linear models to non-negative counts by iteratively reweighted least squares (IRLS).

    Numeric features are log-transformed, so predictions grow as a power of them rather than exponentially.
    Each iteration scans the data once. The first iteration's sums don't depend on ``ridge``, so all fits reuse them.
    """

    def __init__(self, df: DataFrame, features: Features, target: Column):
        self.features = features
        self._rows = df.select(*features.names, target.cast("double").alias("_y"))
        self._wide = select_wide_categories(self._rows, features)
        self._first_sums = self._sums(self._rows, F.expr("ln(_y + 0.5)"))

    def fit(self, ridge: float = 0.0) -> LinearModel:
        """Run Newton iterations until convergence. Raise ``ConvergenceError`` if the iteration limit is reached."""
        equations, pearson_chi2, deviance, total_count = self._first_sums
        for iteration in range(MAX_POISSON_STEPS):
            intercept, encoding = equations.solve(self.features.names, ridge)
            model = LinearModel(
                "poisson", replace(encoding, logarithmic=True), intercept
            )
            if not total_count:
                return replace(model, intercept=LOG_OF_ZERO)
            # The improvement also bounds the difference between the fitted and actual total counts.
            improvement = abs(
                pearson_chi2 - equations.least_error(self.features.names, ridge)
            )
            if iteration and improvement <= POISSON_TOLERANCE * min(
                max(deviance, POISSON_TOLERANCE), total_count
            ):
                return model
            log_mean = F.greatest(
                F.least(model.total(), F.lit(MAX_LOG_COUNT)), F.lit(-MAX_LOG_COUNT)
            )
            equations, pearson_chi2, deviance, total_count = self._sums(
                model.encoding.apply(self._rows), log_mean
            )
        raise ConvergenceError(
            f"the Poisson fit was still improving after {MAX_POISSON_STEPS} steps"
        )

    def _sums(
        self, df: DataFrame, log_mean: Column
    ) -> tuple[LeastSquares, float, float, float]:
        """Return the IRLS equations, Pearson chi-squared and deviance at ``log_mean``, and the total count."""
        log_features = {
            name: number_of(name, logarithmic=True) for name in self.features.numbers
        }
        fitted_df = df.withColumn("_log_mean", log_mean).withColumns(
            log_features | {"_mean": F.exp("_log_mean")}
        )
        target = F.expr("_log_mean + _y / _mean - 1")
        stat_exprs = (
            "pow(_y - _mean, 2) / _mean",
            "2 * (if(_y > 0, _y * ln(_y / _mean), 0) - _y + _mean)",
            "_y",
        )
        equations = least_squares(
            fitted_df,
            self.features,
            target,
            F.col("_mean"),
            self._wide,
            list(map(F.expr, stat_exprs)),
        )
        return equations, *equations.extra_sums


def fit_poisson(
    df: DataFrame, features: Features, target: Column, ridge: float = 0.0
) -> LinearModel:
    """Fit a single Poisson regression model with ``PoissonTrainer``."""
    return PoissonTrainer(df, features, target).fit(ridge)


def forward_selection(equations: LeastSquares) -> list[tuple[str, float]]:
    """Greedily add the feature that reduces the error most, and return (feature, MSE) pairs in selection order.

    Every subset is solved from the same sums, so the data is not rescanned. Ties are broken alphabetically.
    """
    if not equations.total_weight:
        return []
    tolerance = TIE_TOLERANCE * equations.least_error([])
    selected: dict[str, float] = {}
    error = math.inf
    while candidates := sorted(set(equations.features.names) - set(selected)):
        errors = {name: equations.least_error([*selected, name]) for name in candidates}
        min_error = min(errors.values())
        error = min(error, min_error)
        selected[
            next(name for name in candidates if errors[name] <= min_error + tolerance)
        ] = (error / equations.total_weight)
    return list(selected.items())
