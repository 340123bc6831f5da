"""Regressor training by algorithm name, and model selection on a holdout set."""

import logging
import math
import time
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial
from threading import Lock

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardcast.functions.draws import uniform_random
from wardcast.functions.metrics import DEFAULT_METRIC, get_metric
from wardcast.models.backfitting import LeastSquares, ConvergenceError, least_squares
from wardcast.models.features import Features
from wardcast.models.linear import PoissonTrainer, fit_linear, fit_poisson
from wardcast.models.regressor import Regressor
from wardcast.models.trees import TREE_CLASSES, TreeModel, TreeTrainer
from wardcast.runtime import materialize, run_concurrently
from wardcast.settings import SEED

log = logging.getLogger(__name__)

HOLDOUT_FRACTION = 0.15

# Maps each algorithm to its default hyperparameters, followed by the overrides to try during tuning.
ALGORITHMS = {
    "linear": ({"ridge": 0.0}, {"ridge": 30.0}, {"ridge": 300.0}),
    "poisson": ({"ridge": 0.0}, {"ridge": 30.0}, {"ridge": 300.0}),
    "decision_tree": (
        {"maxDepth": 7, "maxBins": 128, "minInstancesPerNode": 10},
        {"maxDepth": 5},
        {"maxDepth": 9, "minInstancesPerNode": 40},
    ),
    "random_forest": (
        {
            "numTrees": 10,
            "maxDepth": 7,
            "maxBins": 128,
            "minInstancesPerNode": 5,
            "featureSubsetStrategy": "0.5",
        },
        {"maxDepth": 5},
        {"maxDepth": 9, "minInstancesPerNode": 20},
    ),
    "boosted_trees": (
        {
            "maxIter": 200,
            "validationTol": 0.002,
            "maxDepth": 4,
            "stepSize": 0.4,
            "maxBins": 128,
            "minInstancesPerNode": 10,
        },
        {"maxDepth": 3},
        {"maxDepth": 5, "stepSize": 0.2},
    ),
}


@dataclass(frozen=True)
class Candidate:
    """A regressor configuration: algorithm, feature set and hyperparameters."""

    algorithm: str
    features: Features
    settings: dict

    @classmethod
    def default(cls, algorithm: str, features: Features) -> "Candidate":
        """Create a candidate with the algorithm's default hyperparameters."""
        if algorithm not in ALGORITHMS:
            raise ValueError(
                f"unknown algorithm {algorithm!r}; choose from {', '.join(ALGORITHMS)}"
            )
        return cls(algorithm, features, ALGORITHMS[algorithm][0])


@dataclass(frozen=True)
class Trial:
    """A candidate's result in one search stage. ``score`` is None if it didn't converge or had no rows to score."""

    stage: str
    candidate: Candidate
    model: Regressor | None
    score: float | None
    seconds: float

    def settled(self) -> Candidate:
        """Return the candidate to refit on all rows, replacing early stopping with this trial's iteration count."""
        params = dict(self.candidate.settings)
        if params.pop("validationTol", None) is not None:
            params["maxIter"] = (
                self.model.trees.getNumTrees if isinstance(self.model, TreeModel) else 1
            )
        return replace(self.candidate, settings=params)

    def summary(self) -> dict:
        """Return the trial summary that is stored in the catalog."""
        return {
            "stage": self.stage,
            "algorithm": self.candidate.algorithm,
            "settings": self.candidate.settings,
            "features": list(self.candidate.features.names),
            "score": self.score,
            "seconds": self.seconds,
        }


def get_best_trial(trials: Sequence[Trial]) -> Trial:
    """Return the trial with the highest score. Ties go to the earliest trial."""
    return max(
        trials, key=lambda trial: -math.inf if trial.score is None else trial.score
    )


class Trainer:
    """Fits candidates on one DataFrame, sharing common preprocessing passes between them."""

    def __init__(
        self,
        df: DataFrame,
        features: Features,
        target: Column,
        seed: int = SEED,
        key: str = "row_id",
    ):
        self.rows = df
        self.features = features
        self.target = target
        self.seed = seed
        self.key = key
        self._count = F.greatest(F.rint(target), F.lit(0))
        self._equations_lock = Lock()
        self._poisson_lock = Lock()
        self._trees_lock = Lock()

    @cached_property
    def _equations(self) -> LeastSquares:
        return least_squares(self.rows, self.features, self.target)

    @cached_property
    def _poisson(self) -> PoissonTrainer:
        return PoissonTrainer(self.rows, self.features, self._count)

    @cached_property
    def _trees(self) -> TreeTrainer:
        return TreeTrainer(self.rows, self.features, self.target, self.key)

    def prepare(self, algorithms: Sequence[str]) -> None:
        """Run tree preprocessing up front if all algorithms are tree-based, since any later fit will need it."""
        if set(algorithms) <= set(TREE_CLASSES):
            self._tree_trainer()

    def _tree_trainer(self) -> TreeTrainer:
        with self._trees_lock:
            return self._trees

    def fit(self, candidate: Candidate) -> Regressor:
        """Fit one candidate. An empty training set yields a model that predicts 0."""
        if candidate.algorithm == "poisson":
            if candidate.features != self.features:
                return fit_poisson(
                    self.rows, candidate.features, self._count, **candidate.settings
                )
            with self._poisson_lock:
                poisson_trainer = self._poisson
            return poisson_trainer.fit(**candidate.settings)
        if candidate.algorithm in TREE_CLASSES:
            tree_trainer = self._tree_trainer()
            if tree_trainer.n_rows:
                return tree_trainer.fit(
                    candidate.algorithm,
                    candidate.features,
                    self.seed,
                    **candidate.settings,
                )
            candidate = Candidate.default("linear", candidate.features)
        with self._equations_lock:
            equations = self._equations
        return fit_linear(equations, candidate.features, **candidate.settings)


class ModelSearch:
    """Fits and evaluates candidates on a shared train/holdout split."""

    def __init__(
        self,
        df: DataFrame,
        features: Features,
        target: Column,
        metric: str = DEFAULT_METRIC,
        seed: int = SEED,
        key: str = "row_id",
    ):
        is_holdout = uniform_random(seed, "holdout", key) < HOLDOUT_FRACTION
        self._score = get_metric(metric)(F.col("_label"), F.col("prediction"))
        self._holdout = materialize(
            df.filter(is_holdout).select(*features.names, target.alias("_label"))
        )
        self._trainer = Trainer(df.filter(~is_holdout), features, target, seed, key)

    def _try(self, stage: str, candidate: Candidate) -> Trial:
        start_time = time.perf_counter()
        try:
            model = self._trainer.fit(candidate)
        except ConvergenceError as exc:
            log.warning("%s is out of the search: %s", candidate.algorithm, exc)
            return Trial(stage, candidate, None, None, time.perf_counter() - start_time)
        score = model.predict(self._holdout).agg(self._score).first()[0]
        return Trial(stage, candidate, model, score, time.perf_counter() - start_time)

    def run(self, stage: str, candidates: Sequence[Candidate]) -> list[Trial]:
        """Evaluate the candidates concurrently."""
        return run_concurrently(
            self._holdout.sparkSession,
            [partial(self._try, stage, c) for c in candidates],
        )

    def compare_algorithms(self, algorithms: Sequence[str]) -> list[Trial]:
        """Evaluate each algorithm with its default hyperparameters."""
        return self.run(
            "algorithm",
            [Candidate.default(name, self._trainer.features) for name in algorithms],
        )

    def tune(self, algorithms: Sequence[str]) -> list[Trial]:
        """Evaluate each algorithm's hyperparameter sets, then run leave-one-feature-out ablation on the best."""
        defaults = [
            Candidate.default(name, self._trainer.features) for name in algorithms
        ]
        tasks = [partial(self._try, "algorithm", default) for default in defaults] + [
            partial(
                self._try,
                "settings",
                replace(default, settings=default.settings | overrides),
            )
            for default in defaults
            for overrides in ALGORITHMS[default.algorithm][1:]
        ]
        trials = run_concurrently(self._holdout.sparkSession, tasks)
        best = get_best_trial(trials).candidate
        subsets = [best.features.without(name) for name in best.features.names]
        return trials + self.run(
            "features",
            [replace(best, features=subset) for subset in subsets if subset.names],
        )
