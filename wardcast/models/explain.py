"""Why a regressor predicts what it does: for the model as a whole, and for every single row.

Explanations of rows compare a row with a *background*, a set of typical training rows. For an additive
model, they have a closed form. For any other model, they are weighted sums of the predictions for a
fixed list of *mixtures*, in which some features are the row's and the rest a background row's. Each row
is expanded, scored and summed inside one task, so mixtures are never shuffled.
"""

import math
import random
from collections import defaultdict
from collections.abc import Callable, Collection, Iterator, Sequence
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardcast.functions import metrics
from wardcast.functions.draws import uniform_random
from wardcast.functions.literals import array_literal
from wardcast.models.features import code_column
from wardcast.models.regressor import Regressor
from wardcast.runtime import repartition_by_keys

# Takes a model, rows, the columns that identify a row, and a background. Returns those columns with
# ``prediction``, the background's mean prediction ``base_value``, and one of ``attributions`` per feature.
Method = Callable[[Regressor, DataFrame, list[str], DataFrame], DataFrame]

N_SHUFFLES = 5
ROWS_PER_RING = 5_000

MAX_BACKGROUND_ROWS = 1000
MAX_EXACT_FEATURES = 10

# Sums that cancel leave this share of the prediction, or less, as floating-point residue.
ROUNDING_TOLERANCE = 1e-12


def compute_permutation_importance(
    model: Regressor,
    rows: DataFrame,
    label: str,
    key: str,
    seed: int,
    n_shuffles: int = N_SHUFFLES,
) -> list[dict]:
    """Per feature, the model's R² before and after that feature is shuffled, most important first.

    Rows are dealt at random into rings of bounded size, and each takes the value of its successor.
    That is a random permutation of the whole table, for the price of one even shuffle. The scores are
    averaged over ``n_shuffles`` of them.
    """
    if n_shuffles < 1:
        raise ValueError("n_shuffles must be at least 1")
    names = model.feature_names
    codes = F.array(*map(code_column, names))
    ring = Window.partitionBy("shuffle_no", "ring").orderBy("draw", key)
    one_shuffled = {
        code_column(name): F.expr(f"if(shuffled = {i}, other, own)[{i}]")
        for i, name in enumerate(names)
    }
    n_rows = rows.count()
    variants = (
        model.encoding.apply(rows)
        .select(
            key,
            label,
            codes.alias("own"),
            F.expr(f"explode(sequence(1, {n_shuffles})) AS shuffle_no"),
        )
        .withColumn("draw", uniform_random(seed, "permutation", "shuffle_no", key))
        .withColumn("ring", F.floor(F.col("draw") * (n_rows // ROWS_PER_RING + 1)))
        .withColumn(
            "other", F.coalesce(F.lead("own").over(ring), F.first("own").over(ring))
        )
        .withColumn("shuffled", F.explode(F.sequence(F.lit(-1), F.lit(len(names) - 1))))
        .withColumns(one_shuffled)
    )
    r2 = dict(
        model.score(variants)
        .groupBy("shuffled")
        .agg(metrics.r2(F.col(label), F.col("prediction")))
        .collect()
    )
    base = r2.get(-1)
    scores = [
        {
            "feature": name,
            "base_r2": base,
            "shuffled_r2": r2.get(i),
            "importance": None if base is None else base - r2[i],
        }
        for i, name in enumerate(names)
    ]
    scores.sort(key=lambda score: (-(score["importance"] or 0), score["feature"]))
    return [score | {"feature_rank": rank} for rank, score in enumerate(scores, 1)]


class _Coalitions:
    """Mixtures of a row with background rows, and how much each counts toward each feature."""

    def __init__(self, n_features: int):
        self._weights = defaultdict(lambda: np.zeros(n_features))

    def add_step(
        self,
        background: Sequence[float],
        own: Collection[int],
        feature: int,
        weight: float,
    ) -> None:
        """Credit ``feature`` with the change in prediction when it joins the row's ``own`` features."""
        for kept, sign in (({*own, feature}, 1), (own, -1)):
            mixture = tuple(
                None if i in kept else code for i, code in enumerate(background)
            )
            self._weights[mixture][feature] += sign * weight

    def exploded(self) -> Column:
        """One row per distinct mixture: its ``codes``, null where the row's own apply, and ``weights``."""
        mixtures = [
            {
                "codes": codes,
                "weights": weights.tolist(),
                "is_own": set(codes) == {None},
            }
            for codes, weights in self._weights.items()
        ]
        return F.inline(
            array_literal(
                mixtures,
                "struct<codes array<double>, weights array<double>, is_own boolean>",
            )
        )


def _collect_background_codes(
    model: Regressor, background: DataFrame
) -> tuple[list[tuple], float]:
    """The codes of the background rows in a fixed order, and their mean prediction."""
    scored = model.score(model.encoding.apply(background))
    found = scored.select(*map(code_column, model.feature_names), "prediction").take(
        MAX_BACKGROUND_ROWS + 1
    )
    if not 0 < len(found) <= MAX_BACKGROUND_ROWS:
        raise ValueError(
            f"a {model.algorithm} model needs a background of 1 to {MAX_BACKGROUND_ROWS} rows"
        )
    return sorted(tuple(row[:-1]) for row in found), math.fsum(
        row.prediction for row in found
    ) / len(found)


def _aggregate_coalitions(
    model: Regressor,
    rows: DataFrame,
    keys: list[str],
    mixtures: _Coalitions,
    base: float,
) -> DataFrame:
    names = list(map(code_column, model.feature_names))
    mixed = (
        repartition_by_keys(model.encoding.apply(rows).select(*keys, *names), *keys)
        .select("*", mixtures.exploded())
        .withColumns(
            {
                name: F.expr(f"coalesce(codes[{i}], `{name}`)")
                for i, name in enumerate(names)
            }
        )
    )
    sums = [f"sum(prediction * weights[{i}])" for i in range(len(names))]
    cleaned = [
        f"if(abs({total}) > {ROUNDING_TOLERANCE} * max(abs(prediction)), {total}, 0)"
        for total in sums
    ]
    return (
        model.score(mixed)
        .groupBy(keys)
        .agg(
            F.expr("max(prediction) FILTER (WHERE is_own)").alias("prediction"),
            F.lit(base).alias("base_value"),
            F.expr(f"array({', '.join(cleaned)})").alias("attributions"),
        )
    )


def _explain_additive_model(
    model: Regressor, rows: DataFrame, keys: list[str], background: DataFrame
) -> DataFrame:
    names = list(map(code_column, model.feature_names))
    # Averaging equal values can change their last digit, and a constant feature must get exactly 0.
    averages = [
        F.when(F.min(name) == F.max(name), F.min(name)).otherwise(F.avg(name))
        for name in names
    ]
    base, *means = (
        model.score(model.encoding.apply(background))
        .agg(F.avg("prediction"), *averages)
        .first()
    )
    return model.score(model.encoding.apply(rows)).select(
        *keys,
        "prediction",
        F.lit(base).cast("double").alias("base_value"),
        F.array(*[F.col(name) - mean for name, mean in zip(names, means)]).alias(
            "attributions"
        ),
    )


def explode_attributions(model: Regressor, explained: DataFrame) -> DataFrame:
    """Unfold the ``attributions`` of a ``Method`` into one row for each ``feature`` and ``attribution``."""
    by_name = F.map_from_arrays(F.lit(list(model.feature_names)), "attributions")
    return explained.select(
        "*", F.explode(by_name).alias("feature", "attribution")
    ).drop("attributions")


def replacement_effects(
    model: Regressor, rows: DataFrame, keys: list[str], background: DataFrame
) -> DataFrame:
    """The ``Method`` that takes the prediction minus its mean when one feature alone is the background's."""
    if model.is_additive:
        return _explain_additive_model(model, rows, keys, background)
    features = set(range(len(model.feature_names)))
    others, base = _collect_background_codes(model, background)
    mixtures = _Coalitions(len(features))
    for other in others:
        for feature in features:
            mixtures.add_step(other, features - {feature}, feature, 1 / len(others))
    return _aggregate_coalitions(model, rows, keys, mixtures, base)


def shapley_values(
    model: Regressor,
    rows: DataFrame,
    keys: list[str],
    background: DataFrame,
    n_orders: int = 0,
    seed: int = 0,
) -> DataFrame:
    """The ``Method`` that gives each feature its Shapley value.

    The values are exact unless ``n_orders`` is given. Then they are estimated from that many random
    feature orders per background row, each walked in both directions. Either way, a row's values add
    up to its prediction minus ``base_value``.
    """
    if model.is_additive:
        return _explain_additive_model(model, rows, keys, background)
    n_features = len(model.feature_names)
    if not n_orders and n_features > MAX_EXACT_FEATURES:
        raise ValueError(
            f"exact values take 2^{n_features} predictions per background row; pass n_orders"
        )
    others, base = _collect_background_codes(model, background)
    shuffler = random.Random(seed)
    mixtures = _Coalitions(n_features)
    for other in others:
        steps = (
            _sample_shapley_steps(n_features, n_orders, shuffler)
            if n_orders
            else _enumerate_shapley_steps(n_features)
        )
        for own, feature, share in steps:
            mixtures.add_step(other, own, feature, share / len(others))
    return _aggregate_coalitions(model, rows, keys, mixtures, base)


def _enumerate_shapley_steps(
    n_features: int,
) -> Iterator[tuple[Sequence[int], int, float]]:
    """Every set that a feature can join, with the share of all feature orders in which it does."""
    for feature in range(n_features):
        for size in range(n_features):
            for own in combinations(set(range(n_features)) - {feature}, size):
                yield own, feature, 1 / (n_features * math.comb(n_features - 1, size))


def _sample_shapley_steps(
    n_features: int, n_orders: int, shuffler: random.Random
) -> Iterator[tuple[Sequence[int], int, float]]:
    """The same for some random orders and their reverses."""
    for _ in range(n_orders):
        drawn = shuffler.sample(range(n_features), n_features)
        for order in (drawn, drawn[::-1]):
            for place, feature in enumerate(order):
                yield order[:place], feature, 1 / (2 * n_orders)
