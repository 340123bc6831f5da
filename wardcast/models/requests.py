"""Batch prediction and feature attribution for single-row JSON requests, routed to catalog models by handle.

Each request to a linear model is unpivoted into seven input rows and joined to the model terms. This keeps the cost
per request independent of the number of weights and avoids data skew on popular models. Saved non-linear models are
loaded, and each one scores the requests that reference it.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardcast.functions import json_values as js
from wardcast.models.features import WEEKLY_FEATURES, Features
from wardcast.models.registry import ModelRegistry, weekly_algorithm
from wardcast.models.stored import (
    INTERCEPT,
    NON_CATEGORICAL_KEYS,
    extract_model_terms,
    linear_model_to_terms,
)
from wardcast.operators.joins import (
    fits_in_broadcast,
    lookup_join,
    sum_text_bytes,
    union_all,
)
from wardcast.runtime import evaluate_once, materialize, run_concurrently
from wardcast.sources.schemas import FEATURE_KEYS, feature_key

_TERM_KEY = ["model_id", "feature", "category"]


def row_input(pretty: bool = False) -> Column:
    """Serialize a weekly sample row as a JSON request payload."""
    json_keys = {
        "row_id": "ID",
        "week_date": "Date",
        **FEATURE_KEYS,
        "n_next": "N_next",
    }
    return js.build_json_object(
        {key: F.col(name) for name, key in json_keys.items()}, pretty
    )


def with_features(
    requests: DataFrame, features: Features = WEEKLY_FEATURES
) -> DataFrame:
    """Replace ``row_input`` with parsed feature columns. Missing or wrongly typed values become null."""
    parsers = dict.fromkeys(features.numbers, js.json_number) | dict.fromkeys(
        features.categories, js.json_string
    )
    feature_cols = {
        name: parse("document", f"$['{feature_key(name)}']")
        for name, parse in parsers.items()
    }
    return (
        js.with_parsed_json(requests, "document", "row_input")
        .withColumns(feature_cols)
        .drop("document", "row_input")
    )


def has_numbers(features: Features = WEEKLY_FEATURES) -> Column:
    """Return whether all numeric features are non-null, which is required to score a request."""
    return reduce(and_, map(F.isnotnull, features.numbers), F.lit(True))


def _explode_inputs() -> Column:
    """Unpivot a row into ``feature``, ``category`` and ``amount``, the value to multiply by the term's weight."""
    stack_args = [
        f"'{INTERCEPT}', '', 1D",
        *[
            f"'{FEATURE_KEYS[name]}', '', double({name})"
            for name in WEEKLY_FEATURES.numbers
        ],
        *[f"'{FEATURE_KEYS[name]}', {name}, 1D" for name in WEEKLY_FEATURES.categories],
    ]
    return F.expr(f"stack({len(stack_args)}, {', '.join(stack_args)})").alias(
        "feature", "category", "amount"
    )


class RequestBatch:
    """A batch of requests, deduplicated on ``keys``, and the models they reference."""

    def __init__(
        self,
        requests: DataFrame,
        registry: ModelRegistry,
        keys: Sequence[str] = ("request_id",),
    ):
        self._requests, self._keys = requests, list(keys)
        catalog_df = registry.catalog()
        # Shuffle only narrow columns to resolve the models, then look up their weights by ID.
        model_info = F.struct(
            "model_id",
            F.array_size("weights").alias("n_weights"),
            F.octet_length(
                F.concat_ws("", "weights.feature", "weights.category")
            ).alias("text_bytes"),
            weekly_algorithm().isNotNull().alias("is_saved"),
        )
        self._models = materialize(
            catalog_df.groupBy("model_handle")
            .agg(F.max(model_info).alias("facts"))
            .join(requests.select("model_handle").distinct(), "model_handle")
            .select("model_handle", "facts.*")
        )
        (
            self._n_models,
            self._handle_bytes,
            n_weights,
            self._term_bytes,
            saved_models,
        ) = self._models.agg(
            F.count("*"),
            sum_text_bytes("model_handle"),
            F.zeroifnull(F.sum("n_weights")),
            F.zeroifnull(F.sum("text_bytes")),
            F.expr(
                "collect_list(struct(model_id, model_handle)) FILTER (WHERE is_saved)"
            ),
        ).first()
        self._n_terms = self._n_models + n_weights
        models_df = lookup_join(
            catalog_df,
            self._models.select("model_id"),
            ["model_id"],
            "left_semi",
            self._n_models,
        )
        self._terms = extract_model_terms(models_df)
        self._non_linear = {}
        for model_id, handle in saved_models:
            model = registry.load(handle)
            if model.is_additive:
                self._terms = self._terms.union(linear_model_to_terms(model_id, model))
                self._n_terms += len(NON_CATEGORICAL_KEYS) + sum(
                    model.encoding.n_codes.values()
                )
                self._term_bytes += model.encoding.text_bytes
            else:
                self._non_linear[model_id] = model

    def _parsed(self, models_df: DataFrame) -> DataFrame:
        """Return one row per request with its model, parsed features and ``status``."""
        status = (
            F.when(F.isnull("model_id"), "unknown_model")
            .when(F.isnull("n_weights") & ~F.col("is_saved"), "no_weights")
            .when(~has_numbers(), "bad_input")
            .otherwise("ok")
        )
        deduped_df = self._requests.dropDuplicates(self._keys)
        joined_df = lookup_join(
            deduped_df,
            models_df,
            ["model_handle"],
            "left",
            self._n_models,
            self._handle_bytes,
        )
        parsed_df = evaluate_once(with_features(joined_df), "status", status)
        # Materialize to avoid re-parsing the JSON for non-linear models or for the join's skewed-key detection.
        is_read_once = not self._non_linear and fits_in_broadcast(
            self._n_terms, self._term_bytes
        )
        return parsed_df if is_read_once else materialize(parsed_df)

    def _contributions(self, parsed_df: DataFrame) -> DataFrame:
        """Return one row per request input with its contribution in ``added``, excluding non-linear models."""
        is_linear_or_unknown = F.isnull("model_id") | ~F.col("model_id").isin(
            list(self._non_linear)
        )
        inputs_df = parsed_df.filter(is_linear_or_unknown).select(
            "*", _explode_inputs()
        )
        weighted_df = lookup_join(
            inputs_df, self._terms, _TERM_KEY, "left", self._n_terms, self._term_bytes
        )
        return weighted_df.withColumn(
            "added", F.zeroifnull(F.col("weight") * F.col("amount"))
        )

    def answers(self) -> DataFrame:
        """Return each request's ``received_at``, ``model_id``, ``status`` and ``prediction`` (null unless 'ok')."""
        parsed_df = self._parsed(self._models)
        group_cols = [*self._keys, "received_at", "model_id", "status"]
        linear_df = (
            self._contributions(parsed_df)
            .groupBy(group_cols)
            .agg(F.sum("added").alias("prediction"))
        )
        other_dfs = [
            model.predict(parsed_df.filter(F.col("model_id") == model_id)).select(
                linear_df.columns
            )
            for model_id, model in self._non_linear.items()
        ]
        return union_all([linear_df, *other_dfs]).withColumn(
            "prediction", F.expr("if(status = 'ok', prediction, NULL)")
        )

    def attributions(self, background: DataFrame) -> DataFrame:
        """Return one attribution per feature for each valid request to a linear model.

        An attribution is the feature's contribution minus its mean contribution over ``background``. Because the
        models are linear, only the background mean of each input is needed.
        """
        totals = (
            background.select(_explode_inputs())
            .groupBy("feature", "category")
            .agg(F.sum("amount").alias("amount"))
        )
        amounts, n_rows = run_concurrently(
            background.sparkSession, [lambda: materialize(totals), background.count]
        )
        map_entries = [
            f"'{key}', sum(if(feature = '{key}', weight * amount, 0))"
            for key in FEATURE_KEYS.values()
        ]
        baseline_df = (
            lookup_join(self._terms, amounts, ["feature", "category"], "inner")
            .groupBy("model_id")
            .agg(F.expr(f"map({', '.join(map_entries)}) AS background_totals"))
        )
        attribution = f"added - try_divide(coalesce(background_totals[feature], 0), {n_rows}) AS attribution"
        return (
            self._contributions(
                self._parsed(self._models.join(baseline_df, "model_id", "left"))
            )
            .filter((F.col("status") == "ok") & (F.col("feature") != INTERCEPT))
            .selectExpr("request_id", "feature", "model_id", attribution)
        )
