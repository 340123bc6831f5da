"""Inference and explainability jobs for models in the catalog.

Each request specifies its own model. Table-level jobs use the model given by ``handle``, or the latest linear model.
A model is loaded from the weights in its catalog row, or from its saved artifacts if this project trained it.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardcast import settings
from wardcast.functions.literals import create_literal_df
from wardcast.models import explain
from wardcast.models.recursive import forecast_recursively
from wardcast.models.registry import CATALOG, ModelRegistry, weekly_algorithm
from wardcast.models.regressor import Regressor
from wardcast.models.requests import RequestBatch, row_input
from wardcast.models.stored import linear_model_from_terms, extract_model_terms
from wardcast.models.workbench import Workbench
from wardcast.operators import panel
from wardcast.operators.forecast_results import to_results_json
from wardcast.operators.splits import sample
from wardcast.plans.training import (
    TARGET,
    train_next_week_model,
    write_prediction_tables,
)
from wardcast.plans.updating import merge_revised_reports
from wardcast.runtime import releasing_scratch
from wardcast.sources.schemas import FEATURE_KEYS, WEEKLY_CELL_COLUMNS
from wardcast.sources.tables import read_table
from wardcast.sources.warehouse import Warehouse


def _load_stored_model(
    registry: ModelRegistry, handle: str | None, any_kind: bool = False
) -> tuple[int | None, Regressor]:
    """Return ``(model_id, model)`` for a model trained on the weekly features.

    Without ``handle``, load the latest linear model; the ID is None if there isn't one.
    With ``any_kind``, ``handle`` may also refer to a non-linear model.
    """
    is_saved = (
        weekly_algorithm().isNotNull()
        if handle and any_kind
        else weekly_algorithm() == "linear"
    )
    models = (registry.entry(handle) if handle else registry.catalog()).filter(
        F.isnotnull("weights") | is_saved
    )
    (latest,) = models.agg(
        F.max(
            F.struct("model_id", "model_handle", F.isnull("weights").alias("is_saved"))
        )
    ).first()
    if latest is None and handle:
        raise LookupError(
            f"the catalog has no {'usable' if any_kind else 'linear'} model {handle!r}"
        )
    if latest and latest.is_saved:
        return latest.model_id, registry.load(latest.model_handle)
    model_id = latest and latest.model_id
    return model_id, linear_model_from_terms(
        extract_model_terms(models.filter(F.col("model_id") == model_id))
    )


def _with_model_id(df: DataFrame, model_id: int | None) -> DataFrame:
    """Add a ``model_id`` column. The result is empty if ``model_id`` is None."""
    return df.withColumn("model_id", F.lit(model_id).cast("bigint")).filter(
        "model_id IS NOT NULL"
    )


def _load_request_batch(spark: SparkSession, data_dir: str) -> RequestBatch:
    requests = read_table(spark, data_dir, "prediction_requests")
    return RequestBatch(requests, ModelRegistry.of_folder(spark, data_dir))


def build_row_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each validation row as a prediction request's JSON payload, both compact and pretty-printed."""
    return sample(read_table(spark, data_dir, "weekly_samples"), "valid").select(
        "row_id",
        row_input().alias("row_input"),
        row_input(pretty=True).alias("row_input_pretty"),
    )


def predict_json_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each JSON request with the model given by its handle, or report why it can't be scored."""
    return _load_request_batch(spark, data_dir).answers().drop("received_at")


def explain_json_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature attributions for each request's prediction, using the train split as the background."""
    return _load_request_batch(spark, data_dir).attributions(
        sample(read_table(spark, data_dir, "weekly_samples"), "train")
    )


def predict_table_stored_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    handle: str | None = None,
) -> DataFrame:
    """Generate predictions for the test and validation splits with a model from the catalog.

    The output tables also store each prediction as JSON in ``ml_results``.
    """
    model_id, model = _load_stored_model(
        ModelRegistry.of_folder(spark, data_dir), handle, any_kind=True
    )
    predictions = _with_model_id(
        model.predict(read_table(spark, data_dir, "weekly_samples")), model_id
    ).select(
        "row_id",
        "model_id",
        "sample_name",
        *WEEKLY_CELL_COLUMNS,
        F.col("prediction").alias("n_next_predict"),
        to_results_json({TARGET: F.col("prediction")}).alias("ml_results"),
    )
    return write_prediction_tables(Warehouse(spark, output_dir), predictions).drop(
        "ml_results"
    )


def shapley_stored_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    handle: str | None = None,
) -> DataFrame:
    """Write a stored linear model's exact Shapley values for each test row, and return the means per feature.

    The full train split is used as the background dataset.
    """
    samples = read_table(spark, data_dir, "weekly_samples")
    train = sample(samples, "train")
    model_id, model = _load_stored_model(
        ModelRegistry.of_folder(spark, data_dir), handle
    )
    attributions = (
        explain.explode_attributions(
            model,
            explain.shapley_values(model, sample(samples, "test"), ["row_id"], train),
        )
        .replace(FEATURE_KEYS, subset="feature")
        .withColumnRenamed("attribution", "shapley_value")
    )
    written = Warehouse(spark, output_dir).replace(
        "stored_model_shapley_values", _with_model_id(attributions, model_id)
    )
    feature_means = written.groupBy("feature").agg(
        F.avg("shapley_value").alias("mean_shapley"),
        F.avg(F.abs("shapley_value")).alias("mean_abs_shapley"),
    )
    features = create_literal_df(
        spark, [{"feature": key} for key in FEATURE_KEYS.values()], "feature string"
    )
    return (
        _with_model_id(features, model_id)
        .withColumn(
            "base_value", model.predict(train).agg(F.avg("prediction")).scalar()
        )
        .join(feature_means, "feature", "left")
    )


def recursive_weekly_forecast(
    spark: SparkSession, data_dir: str, handle: str | None = None, n_weeks: int = 8
) -> DataFrame:
    """Recursively forecast ``n_weeks`` ahead for every ward and offence type with a stored linear model."""
    model_id, model = _load_stored_model(
        ModelRegistry.of_folder(spark, data_dir), handle
    )
    return forecast_recursively(
        model,
        _with_model_id(read_table(spark, data_dir, "weekly_samples"), model_id),
        n_weeks,
    )


@releasing_scratch()
def serve_requests_by_handle(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    linear_handle: str | None = None,
    trees_handle: str | None = None,
) -> DataFrame:
    """Score one combined batch: all prediction requests, plus every test row routed to a linear and a tree model.

    Both models are trained and registered alongside the existing ones. A later run with the same output
    directory reuses them without retraining, or uses the saved models whose handles are passed in.
    """
    samples = read_table(spark, data_dir, "weekly_samples")
    workbench = Workbench(Warehouse(spark, output_dir))
    workbench.registry.adopt(read_table(spark, data_dir, CATALOG))
    requests = read_table(spark, data_dir, "prediction_requests").withColumn(
        "addressed_to", F.lit("catalog")
    )
    test_requests = sample(samples, "test").select(
        F.col("row_id").alias("request_id"), row_input().alias("row_input")
    )
    for name, algorithm, handle in (
        ("linear", "linear", linear_handle),
        ("trees", "random_forest", trees_handle),
    ):
        table_name = f"train_served_{name}"
        handle = handle or workbench.registry.latest_handle(table_name)
        handle = handle or train_next_week_model(
            workbench, samples, [algorithm], table_name=table_name
        )
        routed_requests = test_requests.withColumns(
            {"addressed_to": F.lit(name), "model_handle": F.lit(handle)}
        )
        requests = requests.unionByName(routed_requests, allowMissingColumns=True)
    responses = RequestBatch(
        requests, workbench.registry, ["addressed_to", "request_id"]
    ).answers()
    return workbench.warehouse.replace("served_answers", responses.drop("received_at"))


@releasing_scratch()
def predict_coming_week(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    week: str = settings.LAST_FEED_WEEK.isoformat(),
    handle: str | None = None,
) -> DataFrame:
    """Merge the feed, then predict the week after ``week`` (a Sunday) per ward and offence type with a stored model.

    Each target week is written to its own table, so a rerun overwrites only that week.
    """
    week_start = date.fromisoformat(week)
    if week_start.isoweekday() != 7:
        raise ValueError(f"a week starts on a Sunday, and {week} isn't one")
    warehouse = Warehouse(spark, output_dir)
    target_week = week_start + timedelta(weeks=1)
    registry = ModelRegistry(warehouse)
    if not handle or registry.entry(handle).isEmpty():
        registry = ModelRegistry.of_folder(spark, data_dir)
    model_id, model = _load_stored_model(registry, handle, any_kind=True)
    features = panel.build_single_week_features(
        merge_revised_reports(spark, data_dir, warehouse.root), week_start
    )
    predictions = _with_model_id(model.predict(features), model_id).select(
        *panel.SERIES_KEY,
        F.lit(target_week).alias("target_week"),
        "model_id",
        "n_change",
        "n_current",
        F.col("prediction").alias("n_next_predict"),
    )
    return warehouse.replace(f"predictions_{target_week:%Y_%m_%d}", predictions)
