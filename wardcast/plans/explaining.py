"""Explainability jobs. Each uses the regressor registered under ``handle``, or trains one if no handle is given."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardcast.models import explain
from wardcast.models.workbench import Workbench
from wardcast.operators.sampling import sample_rows
from wardcast.operators.splits import sample
from wardcast.plans.training import train_next_week_model
from wardcast.runtime import run_concurrently
from wardcast.settings import SEED
from wardcast.sources.tables import read_table
from wardcast.sources.warehouse import Warehouse


def _prepare_model_and_background(
    workbench: Workbench,
    samples: DataFrame,
    handle: str | None,
    algorithm: str,
    n_background: int,
    seed: int,
) -> tuple[str, DataFrame]:
    handle, background = run_concurrently(
        samples.sparkSession,
        [
            lambda: handle
            or train_next_week_model(workbench, samples, [algorithm], seed=seed),
            lambda: sample_rows(sample(samples, "train"), n_background, "row_id", seed),
        ],
    )
    return handle, background


def explain_model_importance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    handle: str | None = None,
    algorithm: str = "linear",
    seed: int = SEED,
    n_shuffles: int = explain.N_SHUFFLES,
) -> DataFrame:
    """Compute and write each feature's permutation importance, measured as the drop in R-squared on the test set."""
    samples = read_table(spark, data_dir, "weekly_samples")
    workbench = Workbench(Warehouse(spark, output_dir))
    handle = handle or train_next_week_model(workbench, samples, [algorithm], seed=seed)
    scores = workbench.importance(
        sample(samples, "test"), handle, "n_next", seed=seed, n_shuffles=n_shuffles
    )
    return workbench.warehouse.replace("permutation_importance", scores)


def explain_test_rows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    handle: str | None = None,
    algorithm: str = "linear",
    n_background: int = 50,
    seed: int = SEED,
) -> DataFrame:
    """Write attributions for each test prediction, replacing one feature at a time with background training values."""
    samples = read_table(spark, data_dir, "weekly_samples")
    workbench = Workbench(Warehouse(spark, output_dir))
    handle, background = _prepare_model_and_background(
        workbench, samples, handle, algorithm, n_background, seed
    )
    features = workbench.registry.load(handle).feature_names
    attributions = workbench.explain(
        sample(samples, "test"), handle, background, keys=["row_id", *features]
    )
    feature_value = F.coalesce(
        *[
            F.when(F.col("feature") == name, F.col(name).cast("string"))
            for name in features
        ]
    )
    return workbench.warehouse.replace(
        "test_explanations",
        attributions.select(
            "row_id",
            "feature",
            feature_value.alias("feature_value"),
            "prediction",
            "attribution",
        ),
    )


def shapley_test_rows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    handle: str | None = None,
    algorithm: str = "decision_tree",
    n_background: int = 10,
    n_orders: int = 1,
    seed: int = SEED,
) -> DataFrame:
    """Write per-feature Shapley values for each test prediction of a non-linear model.

    Values are estimated from ``n_orders`` feature permutations per background row, or computed exactly
    if ``n_orders`` is 0.
    """
    samples = read_table(spark, data_dir, "weekly_samples")
    workbench = Workbench(Warehouse(spark, output_dir))
    handle, background = _prepare_model_and_background(
        workbench, samples, handle, algorithm, n_background, seed
    )
    explainer = partial(explain.shapley_values, n_orders=n_orders, seed=seed)
    attributions = workbench.explain(
        sample(samples, "test"), handle, background, explainer
    )
    return workbench.warehouse.replace(
        "test_shapley_values",
        attributions.selectExpr(
            "row_id",
            "feature",
            "prediction",
            "base_value",
            "attribution AS shapley_value",
        ),
    )


def answer_json_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    handle: str | None = None,
    algorithm: str = "decision_tree",
    n_background: int = 20,
    seed: int = SEED,
) -> DataFrame:
    """Write a JSON response with a prediction and explanation for each JSON request.

    A single regressor of any type scores all requests. The model handles in the requests are ignored,
    so past requests can be replayed against a new model.
    """
    samples = read_table(spark, data_dir, "weekly_samples")
    workbench = Workbench(Warehouse(spark, output_dir))
    handle, background = _prepare_model_and_background(
        workbench, samples, handle, algorithm, n_background, seed
    )
    responses = workbench.answer(
        read_table(spark, data_dir, "prediction_requests"), handle, background
    )
    return workbench.warehouse.replace("explained_answers", responses)
