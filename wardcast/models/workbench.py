"""Training, evaluation, prediction and explanation on any table, with models referenced by handle."""

import json
import time
from collections.abc import Collection, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardcast.functions.json_values import build_json_object
from wardcast.functions.literals import create_literal_df
from wardcast.functions.metrics import DEFAULT_METRIC, is_finite, get_metric
from wardcast.models import explain, requests, search
from wardcast.models.daily_forecasters import (
    LEARNED_FORECASTERS,
    DailyForecaster,
    SeriesColumns,
    select_best_forecaster,
)
from wardcast.models.features import Features
from wardcast.models.registry import ModelRegistry
from wardcast.operators.forecast_results import to_results_json
from wardcast.runtime import releasing_scratch, run_concurrently
from wardcast.settings import SEED
from wardcast.sources.schemas import feature_key
from wardcast.sources.warehouse import Warehouse

_TRIAL_SCHEMA = (
    "stage string, algorithm string, settings string, features array<string>, "
    "score double, seconds double, is_best boolean"
)
_IMPORTANCE_SCHEMA = "feature string, base_r2 double, shuffled_r2 double, importance double, feature_rank int"


class Workbench:
    """High-level API for the models registered in a warehouse."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.registry = ModelRegistry(warehouse)

    @releasing_scratch()
    def train_regressor(
        self,
        df: DataFrame,
        target: str,
        features: Features,
        algorithms: Sequence[str] = tuple(search.ALGORITHMS),
        *,
        exclude_algorithms: Collection[str] = (),
        metric: str = DEFAULT_METRIC,
        tune: bool = False,
        key: str = "row_id",
        seed: int = SEED,
        table_name: str = "train",
    ) -> str:
        """Select the best algorithm on a holdout set, refit it on all rows, register it and return its handle.

        With ``tune``, hyperparameters and feature subsets are searched too. The holdout split is skipped if there is
        nothing to select. ``key`` must uniquely identify each row. Rows without a finite target are dropped.
        """
        algorithms = [name for name in algorithms if name not in exclude_algorithms]
        if not algorithms:
            raise ValueError("no algorithm is left to try")
        df = df.filter(is_finite(target))
        trainer = search.Trainer(df, features, F.col(target), seed, key)
        first_candidate = search.Candidate.default(algorithms[0], features)
        if tune or len(algorithms) > 1 or "validationTol" in first_candidate.settings:
            model_search = search.ModelSearch(
                df, features, F.col(target), metric, seed, key
            )
            tasks = (
                model_search.tune if tune else model_search.compare_algorithms
            ), trainer.prepare
            trials, _ = run_concurrently(
                df.sparkSession, [partial(task, algorithms) for task in tasks]
            )
            best_trial = search.get_best_trial(trials)
            model = trainer.fit(best_trial.settled())
        else:
            start_time = time.perf_counter()
            model = trainer.fit(first_candidate)
            best_trial = search.Trial(
                "algorithm",
                first_candidate,
                model,
                None,
                time.perf_counter() - start_time,
            )
            trials = [best_trial]
        summaries = [
            trial.summary() | {"is_best": trial is best_trial} for trial in trials
        ]
        return self.registry.register(model, table_name, target, summaries, metric)

    @releasing_scratch()
    def train_forecaster(
        self,
        daily_df: DataFrame,
        columns: SeriesColumns,
        algorithms: Sequence[str] = LEARNED_FORECASTERS,
        *,
        metric: str = DEFAULT_METRIC,
        table_name: str = "forecast_train",
    ) -> str | None:
        """Register the forecaster that scores best on the last year and return its handle, or None for empty input."""
        model, trials = select_best_forecaster(daily_df, columns, algorithms, metric)
        return model and self.registry.register(
            model, table_name, columns.series[0], trials, metric
        )

    def training_report(self, handle: str) -> DataFrame:
        """Return every trial from a model's training run, with its score and duration."""
        trials = F.from_json(
            "model_metadata", f"trials array<struct<{_TRIAL_SCHEMA}>>"
        ).trials
        return (
            self.registry.entry(handle)
            .select(F.posexplode(trials).alias("i", "trial"))
            .selectExpr("i + 1 AS trial_no", "trial.*")
        )

    def predict(self, df: DataFrame, handle: str) -> DataFrame:
        """Add ``prediction`` (regressors) or ``<series>_predict`` (forecasters), plus a JSON copy in ``ml_results``."""
        model = self.registry.load(handle)
        if isinstance(model, DailyForecaster):
            result_cols = {
                name.upper(): F.col(f"{name}_predict") for name in model.columns.series
            }
        else:
            result_cols = {
                self.registry.metadata(handle)["target"]: F.col("prediction")
            }
        return model.predict(df).withColumn("ml_results", to_results_json(result_cols))

    def score(
        self, df: DataFrame, handle: str, label: str, metric: str = DEFAULT_METRIC
    ) -> float | None:
        """Evaluate a model's predictions against the ``label`` column. A higher score is better for every metric."""
        model = self.registry.load(handle)
        prediction_col = (
            f"{label}_predict" if isinstance(model, DailyForecaster) else "prediction"
        )
        return (
            model.predict(df)
            .agg(get_metric(metric)(F.col(label), F.col(prediction_col)))
            .first()[0]
        )

    def importance(
        self,
        df: DataFrame,
        handle: str,
        label: str,
        key: str = "row_id",
        seed: int = SEED,
        n_shuffles: int = explain.N_SHUFFLES,
    ) -> DataFrame:
        """Return a regressor's permutation feature importance (drop in R-squared) and store it in the catalog."""
        scores = explain.compute_permutation_importance(
            self.registry.load(handle), df, label, key, seed, n_shuffles
        )
        self.registry.store_importance(
            handle, {score["feature"]: score["importance"] for score in scores}
        )
        return create_literal_df(self.warehouse.spark, scores, _IMPORTANCE_SCHEMA)

    def explain(
        self,
        df: DataFrame,
        handle: str,
        background: DataFrame,
        method: explain.Method = explain.replacement_effects,
        keys: Sequence[str] = ("row_id",),
    ) -> DataFrame:
        """Return feature attributions, with one row per input row and feature."""
        model = self.registry.load(handle)
        return explain.explode_attributions(
            model, method(model, df, list(keys), background)
        )

    def answer(
        self,
        requests_df: DataFrame,
        handle: str,
        background: DataFrame | None = None,
        pretty: bool = False,
    ) -> DataFrame:
        """Score requests (``request_id`` and JSON ``row_input``) with any regressor, deduplicating retries.

        Each request gets a ``prediction`` and a JSON ``answer``, both null if a numeric feature is missing. If
        ``background`` is provided, the answer also includes feature attributions.
        """
        model = self.registry.load(handle)
        parsed_df = requests.with_features(
            requests_df.select("request_id", "row_input").distinct(), model.features
        )
        parsed_df = parsed_df.withColumn(
            "is_complete", requests.has_numbers(model.features)
        )
        fields = {
            "predictions": F.struct(
                F.col("prediction").alias(self.registry.metadata(handle)["target"])
            )
        }
        if background is None:
            scored_df = model.predict(parsed_df)
        else:
            scored_df = explain.replacement_effects(
                model, parsed_df, ["request_id", "is_complete"], background
            )
            json_keys = F.lit([feature_key(name) for name in model.feature_names])
            fields["attributions"] = F.map_from_arrays(json_keys, "attributions")
        return scored_df.select(
            "request_id",
            F.when(F.col("is_complete"), F.col("prediction")).alias("prediction"),
            F.when(F.col("is_complete"), build_json_object(fields, pretty)).alias(
                "answer"
            ),
        )

    def answer_one(
        self, payload: dict, handle: str, background: DataFrame | None = None
    ) -> str | None:
        """Return the pretty-printed JSON response for a single request payload."""
        request = {"request_id": 1, "row_input": json.dumps(payload, default=str)}
        requests_df = create_literal_df(
            self.warehouse.spark, [request], "request_id bigint, row_input string"
        )
        return self.answer(requests_df, handle, background, pretty=True).first().answer
