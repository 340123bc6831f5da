"""Forecasters for a small set of daily time series in wide format, with one row per date.

Each model predicts the daily deviation from each series' mean and extends the previous one:

* 'mean' predicts zero deviation;
* 'weekday_mean' adds a day-of-week effect;
* 'calendar' adds a linear trend, smooth week-of-year seasonality, and any exogenous columns;
* 'lagged' adds a vector autoregression on the calendar model's residuals across all series.

Spark aggregates the normal equations for all series at once. Prediction never reads the series columns.
"""

import math
import time
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import date, timedelta
from typing import ClassVar

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardcast.functions import dates
from wardcast.functions.literals import array_literal
from wardcast.functions.metrics import DEFAULT_METRIC, get_metric
from wardcast.models.least_squares import compute_gram_matrix, solve_semidefinite
from wardcast.runtime import materialize, run_concurrently
from wardcast.settings import FORECAST_HOLDOUT_DAYS

FORECASTERS = ("mean", "weekday_mean", "calendar", "lagged")

# The mean model is a baseline for comparison, not a candidate for production forecasts.
LEARNED_FORECASTERS = FORECASTERS[1:]

DAYS_PER_YEAR = 365.25
N_WEEKDAYS = 7
N_HARMONICS = 2
N_LAGS = 7

# Ridge penalty: shrinks coefficients toward 0, equivalent to observing this many extra days with no effect.
PRIOR_DAYS = 5.0

# Autoregressive residuals that have decayed to this magnitude no longer affect the forecast.
MIN_AUTOCORRELATION = 1e-18


@dataclass(frozen=True)
class SeriesColumns:
    """Column names for the target counts, the date, and exogenous regressors known in advance, such as a holiday flag.

    Year, week and weekday are derived from the date and don't need to be listed.
    """

    series: Sequence[str]
    day: str = "event_date"
    exogenous: Sequence[str] = ()


@dataclass(frozen=True)
class DailyForecaster:
    """A fitted forecaster. Every list of coefficients has one inner list per series."""

    task: ClassVar[str] = "forecasting"

    algorithm: str
    columns: SeriesColumns
    first_date: date
    last_date: date
    means: dict[str, float]
    effects: list[list[float]]
    lag_effects: list[list[float]] = field(default_factory=list)
    last_residuals: list[float] = field(default_factory=list)

    @property
    def feature_names(self) -> list[str]:
        features_by_algorithm = {"mean": [], "weekday_mean": ["Weekday"]}
        all_features = ["Year", "Week", "Weekday", *self.columns.exogenous]
        return [
            *map(str.upper, self.columns.series),
            *features_by_algorithm.get(self.algorithm, all_features),
        ]

    def inputs(self) -> list[Column]:
        """Build the features known in advance, weekday indicators first. The trend is constant after training ends."""
        date_col = self.columns.day
        weekdays = [
            F.expr(f"double(weekday(`{date_col}`) = {weekday})")
            for weekday in range(N_WEEKDAYS)
        ]
        midpoint = self.first_date + (self.last_date - self.first_date) // 2
        trend = (
            F.datediff(F.least(date_col, F.lit(self.last_date)), F.lit(midpoint))
            / DAYS_PER_YEAR
        )
        angle = dates.week_number(date_col) * (2 * math.pi * N_WEEKDAYS / DAYS_PER_YEAR)
        fourier_terms = [
            trig_fn(angle * k)
            for k in range(1, N_HARMONICS + 1)
            for trig_fn in (F.sin, F.cos)
        ]
        exogenous = [
            F.zeroifnull(F.col(name).cast("double") - self.means[name])
            for name in self.columns.exogenous
        ]
        return [*weekdays, trend, *fourier_terms, *exogenous]

    def _echoes(self, end_date: date) -> list[list[float]]:
        """Recursively forecast each series' residuals from the end of training through ``end_date``."""
        n_series = len(self.columns.series)
        horizon = (end_date - self.last_date).days
        lags = np.array(self.last_residuals)
        predicted_residuals = []
        while (
            len(predicted_residuals) < horizon
            and np.abs(lags).max(initial=0) > MIN_AUTOCORRELATION
        ):
            predicted_residuals.append(np.dot(self.lag_effects, lags))
            lags = np.concatenate([predicted_residuals[-1], lags[:-n_series]])
        return np.reshape(predicted_residuals, (-1, n_series)).T.tolist()

    def with_inputs(self, df: DataFrame) -> DataFrame:
        """Add the ``_inputs`` feature array required by ``forecasts``."""
        return df.withColumn("_inputs", F.array(*self.inputs()))

    def forecasts(self, end_date: date) -> dict[str, Column]:
        """Return a forecast expression per series, valid through ``end_date``. Predicted counts are clipped at 0."""
        days_ahead = F.datediff(self.columns.day, F.lit(self.last_date)) - 1
        forecasts = {}
        for name, coefs, residuals in zip(
            self.columns.series, self.effects, self._echoes(end_date)
        ):
            terms = [
                f"{self.means[name]!r}D",
                *[f"{coef!r}D * _inputs[{i}]" for i, coef in enumerate(coefs)],
            ]
            lag_term = F.zeroifnull(
                F.get(array_literal(residuals, "double"), days_ahead)
            )
            forecasts[name] = F.greatest(
                F.expr(" + ".join(terms)) + lag_term, F.lit(0.0)
            )
        return forecasts

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``<series>_predict`` column for every series."""
        max_date = (
            df.agg(F.max(self.columns.day)).first()[0] if self.lag_effects else None
        )
        end_date = max_date or self.last_date
        forecasts = [
            forecast.alias(f"{name}_predict")
            for name, forecast in self.forecasts(end_date).items()
        ]
        return self.with_inputs(df).select(*df.columns, *forecasts)

    def save(self, path: str) -> dict:
        """Return the forecaster as a dict for JSON serialization. No tables are written to ``path``."""
        return asdict(self)

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, algorithm: str, state: dict
    ) -> "DailyForecaster":
        """Restore a forecaster from the serialized output of ``save``."""
        date_range = {
            key: date.fromisoformat(state[key]) for key in ("first_date", "last_date")
        }
        return cls(
            **state | date_range | {"columns": SeriesColumns(**state["columns"])}
        )


def fit_forecasters(df: DataFrame, columns: SeriesColumns) -> Iterator[DailyForecaster]:
    """Lazily fit and yield the ``FORECASTERS`` in order. Dates may have gaps, but ``df`` must not be empty."""
    numeric_cols = [*columns.series, *columns.exogenous]
    mean_exprs = [F.avg(F.col(name).cast("double")) for name in numeric_cols]
    first_date, last_date, *means = df.agg(
        F.min(columns.day), F.max(columns.day), *mean_exprs
    ).first()
    model = DailyForecaster(
        "mean",
        columns,
        first_date,
        last_date,
        dict(zip(numeric_cols, means)),
        [[]] * len(columns.series),
    )
    yield model

    features = model.inputs()
    deviations = [F.col(name) - model.means[name] for name in columns.series]
    gram = compute_gram_matrix(
        df, F.array(*features, *deviations), len(features) + len(deviations)
    )
    yield replace(
        model,
        algorithm="weekday_mean",
        effects=_solve_ridge_regression(gram, N_WEEKDAYS, len(deviations), 0.0),
    )

    model = replace(
        model,
        algorithm="calendar",
        effects=_solve_ridge_regression(
            gram, len(features), len(deviations), PRIOR_DAYS
        ),
    )
    yield model
    yield _add_autoregression(model, df)


def _solve_ridge_regression(
    gram: np.ndarray, n_features: int, n_targets: int, ridge: float
) -> list[list[float]]:
    """Regress each of the last ``n_targets`` columns on the first ``n_features`` and return the coefficients."""
    regularized_gram = gram[:n_features, :n_features] + ridge * np.eye(n_features)
    return solve_semidefinite(
        regularized_gram, gram[:n_features, -n_targets:], regularized_gram.diagonal()
    ).T.tolist()


def _add_autoregression(model: DailyForecaster, df: DataFrame) -> DailyForecaster:
    """Extend the model with a vector autoregression fitted on its residuals.

    Lags are built by exploding each day's residuals onto the following dates, with missing days filled with 0. This
    gives the Yule-Walker equations, whose solution is stable, so recursive forecasts decay rather than diverge.
    """
    series = model.columns.series
    lag_exprs = [
        f"coalesce(sum(`{name}` - `{name}_predict`) FILTER (WHERE lag = {lag}), 0)"
        for lag in (*range(1, N_LAGS + 1), 0)
        for name in series
    ]
    lagged_residuals = materialize(
        model.predict(df)
        .withColumn("lag", F.explode(F.sequence(F.lit(0), F.lit(N_LAGS))))
        .groupBy(F.date_add(model.columns.day, F.col("lag")).alias("day"))
        .agg(F.expr(f"array({', '.join(lag_exprs)})").alias("residuals"))
    )
    gram, next_day_row = run_concurrently(
        df.sparkSession,
        [
            lambda: compute_gram_matrix(
                lagged_residuals, F.col("residuals"), len(lag_exprs)
            ),
            lagged_residuals.filter(
                F.col("day") == model.last_date + timedelta(days=1)
            ).first,
        ],
    )
    n_features = N_LAGS * len(series)
    lag_effects = _solve_ridge_regression(gram, n_features, len(series), PRIOR_DAYS)
    return replace(
        model,
        algorithm="lagged",
        lag_effects=lag_effects,
        last_residuals=next_day_row.residuals[:n_features],
    )


def evaluate_forecasters(
    df: DataFrame,
    columns: SeriesColumns,
    train_end: date,
    algorithms: Sequence[str],
    metric: str = DEFAULT_METRIC,
) -> list[dict]:
    """Fit each algorithm on dates through ``train_end`` and score it on the later dates, in one pass.

    The score is the mean of ``metric`` across series. Trials are sorted best first, with ties broken by name.
    Returns an empty list if the training or holdout set is empty.
    """
    if not algorithms or not set(algorithms) <= set(FORECASTERS):
        raise ValueError(f"choose forecasters from {', '.join(FORECASTERS)}")
    is_train = F.col(columns.day) <= train_end
    n_train, n_holdout, last_date = df.agg(
        F.count_if(is_train), F.count_if(~is_train), F.max(columns.day)
    ).first()
    if not (n_train and n_holdout):
        return []
    start_time = time.perf_counter()
    trials, score_exprs = [], []
    for model in fit_forecasters(df.filter(is_train), columns):
        if model.algorithm in algorithms:
            trials.append(
                {
                    "algorithm": model.algorithm,
                    "seconds": time.perf_counter() - start_time,
                    "n_days": n_holdout,
                }
            )
            series_scores = [
                get_metric(metric)(F.col(name), forecast)
                for name, forecast in model.forecasts(last_date).items()
            ]
            score_exprs.append(
                sum(map(F.zeroifnull, series_scores)) / len(series_scores)
            )
    for trial, score in zip(
        trials, model.with_inputs(df.filter(~is_train)).agg(*score_exprs).first()
    ):
        trial["score"] = score
    trials.sort(key=lambda trial: (-trial["score"], trial["algorithm"]))
    return [
        trial | {"stage": "algorithm", "is_best": trial is trials[0]}
        for trial in trials
    ]


def select_best_forecaster(
    df: DataFrame,
    columns: SeriesColumns,
    algorithms: Sequence[str],
    metric: str = DEFAULT_METRIC,
) -> tuple[DailyForecaster | None, list[dict]]:
    """Select the best algorithm with the last year held out, refit it on all data, and return it with the trials.

    A history shorter than two years is split at its midpoint. Returns ``(None, [])`` if there are no dates.
    """
    first_date, last_date = df.agg(F.min(columns.day), F.max(columns.day)).first()
    if first_date is None:
        return None, []
    train_end = last_date - min(
        timedelta(days=FORECAST_HOLDOUT_DAYS), (last_date - first_date) // 2
    )
    trials = evaluate_forecasters(df, columns, train_end, algorithms, metric)
    best_algorithm = trials[0]["algorithm"] if trials else algorithms[0]
    return (
        next(
            model
            for model in fit_forecasters(df, columns)
            if model.algorithm == best_algorithm
        ),
        trials,
    )
