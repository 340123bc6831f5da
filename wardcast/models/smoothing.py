"""Exponential smoothing, fitted independently for each weekly series.

Each series is one row whose length is bounded by the number of weeks, so all series are fitted in parallel without
a shuffle. Smoothing is a recurrence, which Spark could only evaluate element by element in interpreted mode. Pandas
UDFs instead stack each batch of series into a matrix and iterate over the weeks, vectorized across the batch.
"""

import sys
from bisect import bisect_left
from collections.abc import Sequence
from datetime import date

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardcast.functions.literals import array_literal
from wardcast.operators.panel import SERIES_KEY, WeeklyPanel

# Pickle this module's helpers by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SMOOTHING_RATES = (0.02, 0.05, 0.1, 0.2, 0.3)

# Lower rates for forecast horizons of several months. At 0 the level stays at the series mean.
LONG_RANGE_RATES = (0.0, 0.005, 0.01, 0.02, 0.05, 0.1)

# Shrinkage prior: a series with this many reports keeps half of its estimated seasonal amplitude.
SEASON_PRIOR_REPORTS = 300
MIN_SEASONAL_FACTOR = 0.2


def _fit_smoothing_rate(
    values: np.ndarray, initial_level: np.ndarray, rates: Sequence[float]
) -> pd.DataFrame:
    """For each row of ``values``, return the ``alpha`` that minimizes one-step-ahead ``sse`` and its final ``level``.

    Ties go to the lowest rate.
    """
    rates = np.sort(rates)
    level = np.repeat(initial_level[:, None].astype(float), len(rates), axis=1)
    sse = np.zeros_like(level)
    for week_values in values.T:
        error = week_values[:, None] - level
        sse += error * error
        level += rates * error
    best_idx = np.arange(len(values)), sse.argmin(axis=1)
    return pd.DataFrame(
        {"alpha": rates[best_idx[1]], "sse": sse[best_idx], "level": level[best_idx]}
    )


def smooth_series(
    panel: WeeklyPanel, rates: Sequence[float] = SMOOTHING_RATES
) -> DataFrame:
    """Fit simple exponential smoothing to each series and return its ``alpha``, ``sse`` and ``forecast``.

    The level is initialized to the first week's count.
    """

    @F.pandas_udf("alpha double, sse double, level double")
    def fit(series: pd.Series) -> pd.DataFrame:
        counts = np.stack(series)
        return _fit_smoothing_rate(counts, counts[:, 0], rates)

    return (
        panel.series.where(F.lit(bool(panel.weeks)))
        .withColumn("fit", fit("counts"))
        .selectExpr(*SERIES_KEY, "fit.alpha", "fit.sse", "fit.level AS forecast")
    )


def compute_seasonal_forecasts(panel: WeeklyPanel, start_date: date) -> DataFrame:
    """Return one row per series and week from ``start_date`` on, with a ``forecast`` from that series' earlier weeks.

    The forecast is a smoothed level times an annual seasonal factor. The result is empty if there are no earlier weeks.
    """
    n_past = bisect_left(panel.weeks, start_date)
    angles = (
        2
        * np.pi
        * np.array([week.timetuple().tm_yday for week in panel.weeks])
        / 365.25
    )
    fourier_terms = np.array([np.cos(angles), np.sin(angles)])

    @F.pandas_udf("array<double>")
    def forecast(series: pd.Series) -> pd.Series:
        history = np.stack(series)
        mean = history.mean(axis=1, keepdims=True)
        coefficients = (
            2
            * (history - mean)
            @ fourier_terms[:, :n_past].T
            / (mean * n_past + SEASON_PRIOR_REPORTS)
        )
        seasonality = np.maximum(1 + coefficients @ fourier_terms, MIN_SEASONAL_FACTOR)
        level = _fit_smoothing_rate(
            history / seasonality[:, :n_past], mean[:, 0], LONG_RANGE_RATES
        ).level.to_numpy()
        return pd.Series(list(level[:, None] * seasonality[:, n_past:]))

    return (
        panel.series.where(F.lit(n_past > 0))
        .withColumn("forecasts", forecast(F.slice("counts", 1, n_past)))
        .select(
            "*",
            F.posexplode(array_literal(panel.weeks[n_past:], "date")).alias(
                "i", "week_date"
            ),
        )
        .selectExpr(
            "week_date",
            *SERIES_KEY,
            f"counts[{n_past} + i] AS n_current",
            "forecasts[i] AS forecast",
        )
    )
