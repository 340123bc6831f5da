"""Decision trees, random forests and gradient-boosted trees from ``pyspark.ml``.

Categorical features are target-encoded, so trees work with any number of wards. The product of the category
means is an extra feature: it estimates a category combination's typical level, which would take many splits to learn.

Trees can't extrapolate beyond the training range. If one numeric feature explains most of the target's
variance, they are therefore fitted to the residuals of a linear baseline on that feature. Otherwise the
baseline is the group means of the categorical feature pair with the strongest interaction, if there is one.
"""

import math
from collections import Counter
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, replace
from threading import Lock, Semaphore

from pyspark.ml import Model, regression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardcast.functions.draws import uniform_random
from wardcast.models.features import (
    Encoding,
    Features,
    category_of,
    code_column,
    number_of,
)
from wardcast.models.pairs import CategoryPair, find_best_category_pair
from wardcast.models.regressor import Regressor
from wardcast.operators.joins import sum_text_bytes
from wardcast.runtime import cached, materialize, run_concurrently
from wardcast.settings import SEED

# Maps each algorithm to (estimator class, fitted model class).
TREE_CLASSES = {
    "decision_tree": (
        regression.DecisionTreeRegressor,
        regression.DecisionTreeRegressionModel,
    ),
    "random_forest": (
        regression.RandomForestRegressor,
        regression.RandomForestRegressionModel,
    ),
    "boosted_trees": (regression.GBTRegressor, regression.GBTRegressionModel),
}

# Target-encoding smoothing: each category mean is shrunk toward the global mean with this many pseudo-observations.
PRIOR_ROWS = 20

# Minimum R-squared for a numeric feature to be used as the linear baseline.
MIN_LINEAR_R2 = 0.5

# Fraction of rows used for early stopping. Boosting stops once the improvement on them falls below ``validationTol``.
VALIDATION_FRACTION = 0.15

# Multiples of this step sum exactly in floating point, so task completion order can't change a split.
LABEL_STEP = 2.0**-10

# Small tables get up to MIN_TASKS partitions, large ones as many as ROWS_PER_TASK requires.
MIN_ROWS_PER_TASK = 10_000
MIN_TASKS = 8
ROWS_PER_TASK = 1_000_000

# A running fit caches all its rows on the executors, so concurrency is limited for large tables. Two fits are always
# allowed, because a single fit leaves cores idle between passes.
HELD_ROWS_PER_CORE = 2_000_000
MIN_CONCURRENT_FITS = 2


@dataclass(frozen=True)
class TreeModel(Regressor):
    """Trees fitted on encoded features, added to a linear baseline (``slopes``) or the group means of a ``pair``.

    ``mean`` is the global target mean. Category encodings are offsets from it.
    """

    mean: float
    slopes: dict[str, float]
    pair: CategoryPair | None
    trees: Model | None

    def with_inputs(self, encoded_df: DataFrame) -> DataFrame:
        """Add the feature vector as ``_inputs`` and the baseline prediction as ``_start``."""
        level = math.prod(
            (F.col(code_column(name)) + self.mean for name in self.encoding.categories),
            start=F.lit(1.0),
        )
        baseline = sum(
            (F.col(code_column(name)) * slope for name, slope in self.slopes.items()),
            F.lit(0.0),
        )
        feature_cols = [level, *map(code_column, self.encoding.names)]
        if self.pair:
            encoded_df = self.pair.apply(encoded_df, self.mean)
            baseline = F.col("_pair_mean")
            feature_cols.append(baseline)
        return encoded_df.withColumns(
            {"_inputs": array_to_vector(F.array(*feature_cols)), "_start": baseline}
        )

    def score(self, encoded_df: DataFrame) -> DataFrame:
        scored_df = self.trees.transform(self.with_inputs(encoded_df))
        return scored_df.select(
            *encoded_df.columns,
            (F.col("prediction") + F.col("_start")).alias("prediction"),
        )

    def save(self, folder: str) -> dict:
        write_tasks = [
            lambda: self.encoding.save(folder),
            lambda: self.trees.save(f"{folder}/trees"),
        ]
        encoding_metadata, _ = run_concurrently(
            self.encoding.codes.sparkSession, write_tasks
        )
        pair_metadata = self.pair and self.pair.save(folder)
        return {
            "mean": self.mean,
            "slopes": self.slopes,
            "pair": pair_metadata,
            "encoding": encoding_metadata,
        }

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, algorithm: str, saved: dict
    ) -> "TreeModel":
        trees = TREE_CLASSES[algorithm][1].load(f"{folder}/trees")
        encoding = Encoding.load(spark, folder, saved["encoding"])
        pair = saved.get("pair") and CategoryPair.load(spark, folder, saved["pair"])
        return cls(algorithm, encoding, saved["mean"], saved["slopes"], pair, trees)


def _quantize(value: Column) -> Column:
    return F.rint(value / LABEL_STEP) * LABEL_STEP


class TreeTrainer:
    """Encodes the training data once and reuses it across fits.

    Spark's trees generate random numbers per partition. Rows are therefore partitioned and sorted by their unique
    ``key``, with the partition count derived from the row count alone, so a fit depends only on the data and the seed.
    """

    def __init__(self, df: DataFrame, features: Features, target: Column, key: str):
        df = df.select(key, *features.names, _quantize(target).alias("_label"))
        linear_fits = [
            F.array(
                F.regr_r2("_label", number_of(name)),
                F.regr_slope("_label", number_of(name)),
            )
            for name in features.numbers
        ]
        self.n_rows, self.mean, *linear_fits = df.agg(
            F.count("*"), F.zeroifnull(F.avg("_label")), *linear_fits
        ).first()
        # Round for reproducibility, since the last digits of these aggregates depend on task order.
        self._lines = [
            (round(r2, 3), name, float(f"{slope:.2g}"))
            for name, (r2, slope) in zip(features.numbers, linear_fits)
            if r2 is not None and r2 >= MIN_LINEAR_R2
        ]
        category_map = F.map_from_arrays(
            F.lit(list(features.categories)).cast("array<string>"),
            F.array(*map(category_of, features.categories)).cast("array<string>"),
        )
        smoothed_offset = (F.sum("_label") - F.count("*") * self.mean) / (
            F.count("*") + PRIOR_ROWS
        )
        codes_df = materialize(
            df.select(F.explode(category_map).alias("feature", "category"), "_label")
            .groupBy("feature", "category")
            .agg(smoothed_offset.alias("code"))
        )
        sizes = (
            codes_df.groupBy("feature")
            .agg(F.count("*"), sum_text_bytes("category"))
            .collect()
        )
        n_codes = dict.fromkeys(features.categories, 0) | {
            feature: n_rows for feature, n_rows, _ in sizes
        }
        self.encoding = Encoding(
            dict.fromkeys(features.numbers, 1.0),
            n_codes,
            codes_df,
            sum(row[2] for row in sizes),
        )
        n_partitions = max(
            min(self.n_rows // MIN_ROWS_PER_TASK + 1, MIN_TASKS),
            self.n_rows // ROWS_PER_TASK,
        )
        self._encoded = materialize(
            self.encoding.apply(df)
            .repartition(n_partitions, key)
            .sortWithinPartitions(key)
            .withColumn(
                "_is_watched",
                uniform_random(SEED, "boosting", key) < VALIDATION_FRACTION,
            )
            .select("_label", "_is_watched", *map(code_column, features.names))
        )
        self._pair = (
            None
            if self._lines
            else find_best_category_pair(self._encoded, features.categories, self.mean)
        )
        max_cached_rows = (
            HELD_ROWS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
        )
        self._turns = Semaphore(
            max(max_cached_rows // max(self.n_rows, 1), MIN_CONCURRENT_FITS)
        )
        self._held: dict[tuple[str, ...], tuple[DataFrame, ExitStack]] = {}
        self._n_readers = Counter()
        self._held_lock = Lock()

    @contextmanager
    def _examples(self, model: TreeModel) -> Iterator[DataFrame]:
        """Yield cached training data with feature vectors in ``_inputs`` and baseline residuals in ``label``.

        Spark scans this data at least three times per fit, and vectors are expensive to build. The cache is therefore
        shared by concurrent fits on the same features and released when the last one finishes.
        """
        cache_key = model.feature_names
        with self._held_lock:
            if cache_key not in self._held:
                residual = F.col("_label") - _quantize(F.col("_start"))
                train_df = model.with_inputs(self._encoded).select(
                    "_inputs", residual.alias("label"), "_is_watched"
                )
                exit_stack = ExitStack()
                self._held[cache_key] = (
                    exit_stack.enter_context(cached(train_df)),
                    exit_stack,
                )
            train_df, exit_stack = self._held[cache_key]
            self._n_readers[cache_key] += 1
        try:
            yield train_df
        finally:
            with self._held_lock:
                self._n_readers[cache_key] -= 1
                if not self._n_readers[cache_key]:
                    del self._held[cache_key]
                    exit_stack.close()

    def fit(
        self, algorithm: str, features: Features, seed: int, **settings: object
    ) -> TreeModel:
        """Fit a model on all features or a subset. ``settings`` are passed to the Spark estimator."""
        encoding = self.encoding.only(features.names)
        linear_fits = sorted(
            linear_fit
            for linear_fit in self._lines
            if linear_fit[1] in features.numbers
        )
        slopes = {name: slope for _, name, slope in linear_fits[-1:]}
        pair = (
            self._pair
            if self._pair and set(self._pair.names) <= set(features.categories)
            else None
        )
        model = TreeModel(algorithm, encoding, self.mean, slopes, pair, trees=None)
        estimator = TREE_CLASSES[algorithm][0](
            featuresCol="_inputs", seed=seed, **settings
        )
        with self._turns, self._examples(model) as train_df:
            if (
                "validationTol" in settings
                and train_df.select("_is_watched").distinct().count() == 2
            ):
                estimator.setValidationIndicatorCol("_is_watched")
            return replace(model, trees=estimator.fit(train_df))
