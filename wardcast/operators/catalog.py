"""Flatten the JSON documents in a model catalog into tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardcast.functions import json_values as js

# Features shown in the importance charts, in the column order of the wide table.
IMPORTANCE_KEYS = ("Ward", "Week", "Year", "N_change", "N_current", "Primary_Type")
_IMPORTANCE = "$.permutation_importance"


def _with_metadata(catalog: DataFrame) -> DataFrame:
    return js.with_parsed_json(catalog, "metadata", "model_metadata")


def _with_explanation(catalog: DataFrame) -> DataFrame:
    return js.with_parsed_json(catalog, "explanation", "model_explanation")


def _importance(key: str) -> Column:
    return js.json_number("explanation", f"{_IMPORTANCE}.{key}")


def list_models(catalog: DataFrame) -> DataFrame:
    """List all models with their metric and features, flagging the latest model for each training table."""
    # Join on the unique model ID to avoid skew when one training table has many models.
    latest_models = catalog.groupBy("train_table_name").agg(
        F.max("model_id").alias("model_id")
    )
    return (
        _with_metadata(catalog)
        .select(
            "model_id",
            "model_handle",
            "train_table_name",
            "task_name",
            js.json_string("metadata", "$.optimization_metric").alias(
                "optimization_metric"
            ),
            js.get_json_string_array("metadata", "$.selected_column_names").alias(
                "selected_features"
            ),
        )
        .withColumn("n_selected", F.array_size("selected_features"))
        .join(
            latest_models.selectExpr("model_id", "true AS is_latest"),
            "model_id",
            "left",
        )
        .fillna({"is_latest": False})
    )


def get_latest_trials(catalog: DataFrame) -> DataFrame:
    """Return the trials of each training table's latest model, flagging the first top-scoring trial as best."""
    latest_models = catalog.groupBy("train_table_name").agg(
        F.max("model_id").alias("model_id"),
        F.max_by("model_metadata", "model_id").alias("model_metadata"),
    )
    return (
        _with_metadata(latest_models)
        .withColumn("trials", js.get_json_array("metadata", "$.trials"))
        .withColumn(
            "scores",
            F.transform("trials", lambda trial: js.json_number(trial, "$.score")),
        )
        .withColumn("best_no", F.array_position("scores", F.array_max("scores")))
        .select(
            "model_id",
            "train_table_name",
            "best_no",
            F.posexplode("trials").alias("i", "trial"),
        )
        .select(
            "model_id",
            (F.col("i") + 1).alias("trial_no"),
            "train_table_name",
            js.json_string("trial", "$.algorithm").alias("algorithm"),
            js.json_number("trial", "$.score").alias("score"),
            js.json_number("trial", "$.seconds").alias("seconds"),
            F.col("best_no").eqNullSafe(F.col("i") + 1).alias("is_best"),
        )
    )


def extract_importance_columns(catalog: DataFrame) -> DataFrame:
    """Return one row per model with an importance score column for each feature."""
    score_cols = [
        _importance(key).alias(f"{key.lower()}_score") for key in IMPORTANCE_KEYS
    ]
    return _with_explanation(catalog).select("model_id", "model_handle", *score_cols)


def rank_feature_importance(catalog: DataFrame) -> DataFrame:
    """Return one row per explained model and feature, ranked by score with an array sort to avoid a shuffle."""
    scores = F.array(*[_importance(key).cast("float") for key in IMPORTANCE_KEYS])
    entries = F.zip_with(
        F.lit(list(IMPORTANCE_KEYS)),
        scores,
        lambda feature, score: F.struct(
            score.isNull().alias("is_missing"),
            (-score).alias("descending"),
            feature.alias("feature"),
            score.alias("score"),
        ),
    )
    return (
        _with_explanation(catalog)
        .filter(js.is_json_object("explanation", _IMPORTANCE))
        .select("model_id", F.posexplode(F.sort_array(entries)).alias("i", "entry"))
        .selectExpr("model_id", "entry.feature", "entry.score", "i + 1 AS feature_rank")
    )
