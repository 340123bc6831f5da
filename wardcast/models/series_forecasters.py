"""Forecasters for any number of keyed time series with known-ahead covariates.

Each series has a level, which is its exponentially weighted mean. Covariate effects shift the forecast from that level
by a fraction of the series' scale. These relative effects are fitted per target and pooled across all series, so short
series benefit from the others. Levels and effects stay in DataFrames, so nothing large is collected to the driver.
"""

import math
import time
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardcast.functions.metrics import is_finite
from wardcast.functions.text import quoted
from wardcast.models.backfitting import least_squares
from wardcast.models.features import Features, category_of
from wardcast.models.linear import LinearModel, fit_linear
from wardcast.runtime import materialize

# Maps each algorithm to (half-life in observed dates, whether it uses the known-ahead covariates).
SERIES_FORECASTERS = {
    "seasonal_mean": (math.inf, True),
    "seasonal_slow_level": (56, True),
    "seasonal_fast_level": (14, True),
    "plain_mean": (math.inf, False),
    "plain_level": (14, False),
}

# Ridge penalty that shrinks each relative effect toward 0, equivalent to this many extra events with no effect.
PRIOR_EVENTS = 100.0

_SERIES_KEY = ["series", "target_name"]


@dataclass(frozen=True)
class SeriesLayout:
    """Column roles in a time series table: date, targets, known-ahead categorical covariates and series keys."""

    day: str
    targets: Sequence[str]
    known_ahead: Sequence[str] = ()
    keys: Sequence[str] = ()

    @property
    def features(self) -> Features:
        return Features((), tuple(f"known_{i}" for i in range(len(self.known_ahead))))

    def observations(self, df: DataFrame) -> DataFrame:
        """Unpivot to one row per series, day and ``target_name``, with ``actual`` and ``age`` (count of later dates).

        Rows are deduplicated on series and date by taking each column's maximum. Rows with a null date are dropped.
        """
        max_aggs = [
            F.max(quoted(name)).alias(name)
            for name in (*self.targets, *self.known_ahead)
        ]
        series_key = F.struct(*map(quoted, self.keys)) if self.keys else F.lit(0)
        daily_df = df.groupBy(
            series_key.alias("series"), F.col(quoted(self.day)).alias("day")
        ).agg(*max_aggs)
        # Each window partition has only one row per date.
        age = (
            F.row_number().over(Window.partitionBy("series").orderBy(F.desc("day"))) - 1
        )
        daily_df = daily_df.filter("day IS NOT NULL").withColumn("age", age)
        id_cols = ["series", "day", "age", *map(quoted, self.known_ahead)]
        long_df = daily_df.unpivot(
            id_cols, list(map(quoted, self.targets)), "target_name", "actual"
        )
        per_target_features = [
            F.concat_ws(":", "target_name", category_of(name)).alias(feature)
            for name, feature in zip(self.known_ahead, self.features.categories)
        ]
        return long_df.select(
            *_SERIES_KEY, "day", "age", "actual", *per_target_features
        )


@dataclass(frozen=True)
class SeriesForecaster:
    """A fitted multi-series forecaster.

    ``levels`` holds each series' scale (``size``) and its level for every algorithm. ``shares`` predicts the covariate
    effect as a fraction of that scale.
    """

    task: ClassVar[str] = "forecasting"

    algorithm: str
    layout: SeriesLayout
    levels: DataFrame
    shares: LinearModel

    @property
    def feature_names(self) -> list[str]:
        return [
            *self.layout.targets,
            *(self.layout.known_ahead if SERIES_FORECASTERS[self.algorithm][1] else ()),
        ]

    def with_levels(self, observations: DataFrame) -> DataFrame:
        """Add the levels and relative effects that ``_forecast`` needs. Series unseen in training are dropped."""
        return self.shares.predict(observations).join(self.levels, _SERIES_KEY)

    def predict(self, observations: DataFrame) -> DataFrame:
        """Add ``forecast`` to the output of ``SeriesLayout.observations``. Series unseen in training are dropped."""
        return self.with_levels(observations).select(
            *observations.columns, _forecast(self.algorithm).alias("forecast")
        )

    def save(self, folder: str) -> dict:
        """Write the model's tables under ``folder`` and return its remaining state as JSON-serializable metadata."""
        self.levels.write.parquet(f"{folder}/levels")
        return {"layout": asdict(self.layout), "shares": self.shares.save(folder)}

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, algorithm: str, metadata: dict
    ) -> "SeriesForecaster":
        """Load a forecaster written by ``save``."""
        effects = LinearModel.load(spark, folder, "linear", metadata["shares"])
        return cls(
            algorithm,
            SeriesLayout(**metadata["layout"]),
            spark.read.parquet(f"{folder}/levels"),
            effects,
        )


def _deviation(algorithm: str) -> Column:
    return (
        F.col("size") * F.col("prediction")
        if SERIES_FORECASTERS[algorithm][1]
        else F.lit(0.0)
    )


def _forecast(algorithm: str) -> Column:
    return F.greatest(F.col(algorithm) + _deviation(algorithm), F.col("floor"))


def _fit(
    observations: DataFrame, layout: SeriesLayout, algorithm: str = "seasonal_mean"
) -> SeriesForecaster:
    value = F.when(is_finite("actual"), F.col("actual").cast("double"))
    mean = F.zeroifnull(F.avg(value).over(Window.partitionBy(_SERIES_KEY)))
    df = materialize(
        observations.withColumns(
            {"value": value, "mean": mean, "size": 1 + F.abs(mean)}
        )
    )
    # A count's variance grows with its mean, so relative deviations of large series are less noisy and get more weight.
    relative_deviation = F.expr("(value - mean) / size")
    equations = least_squares(
        df.dropna(subset="value"),
        layout.features,
        relative_deviation,
        weight=F.col("size"),
    )
    effects = fit_linear(equations, layout.features, PRIOR_EVENTS)

    def estimate_level(name: str) -> Column:
        weight = F.when(
            F.isnotnull("value"), F.pow(0.5, F.col("age") / SERIES_FORECASTERS[name][0])
        )
        weighted_mean = F.try_divide(
            F.sum(weight * (F.col("value") - _deviation(name))), F.sum(weight)
        )
        return F.coalesce(weighted_mean, F.max("mean")).alias(name)

    floor = F.when(F.min("value") >= 0, 0.0).alias("floor")
    by_series = effects.predict(df).groupBy(_SERIES_KEY)
    levels_df = by_series.agg(
        F.max("size").alias("size"), floor, *map(estimate_level, SERIES_FORECASTERS)
    )
    return SeriesForecaster(algorithm, layout, levels_df, effects)


def select_best_series_forecaster(
    history: DataFrame, layout: SeriesLayout, horizon: int
) -> tuple[SeriesForecaster, list[dict]]:
    """Backtest on each series' last ``horizon`` dates and return the best forecaster and the trial summaries.

    The best algorithm is refitted on the full history. The score is the negative mean squared error, with each squared
    error divided by its series' scale. If there are no dates to score, the first algorithm is selected.
    """
    start_time = time.perf_counter()
    is_holdout = F.col("age") < horizon
    holdout_df = _fit(history.filter(~is_holdout), layout).with_levels(
        history.filter(is_holdout)
    )
    score_aggs = [
        -F.avg(F.pow(F.col("actual") - _forecast(name), 2) / F.col("size"))
        for name in SERIES_FORECASTERS
    ]
    scores = dict(
        zip(
            SERIES_FORECASTERS,
            holdout_df.filter(is_finite("actual")).agg(*score_aggs).first(),
        )
    )
    best = max(scores, key=lambda name: round(scores[name] or 0.0, 9))
    common = {"stage": "algorithm", "seconds": time.perf_counter() - start_time}
    trials = [
        common | {"algorithm": name, "score": score, "is_best": name == best}
        for name, score in scores.items()
    ]
    return _fit(history, layout, best), trials
