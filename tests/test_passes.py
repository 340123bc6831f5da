"""Tests for how many times each job scans, parses and shuffles its input across all of its queries."""

import re
import time
from functools import partial
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from wardcast.jobs import JOBS
from wardcast.models import linear, trees
from wardcast.models.backfitting import least_squares
from wardcast.models.features import Features
from wardcast.models.search import Candidate, Trainer
from wardcast.plans import preparation
from wardcast.runtime import run_concurrently, get_shared_folder
from wardcast.sources.warehouse import Warehouse

FEATURES = Features(("size",), ("kind", "area"), "area")


def capture_query_plans(spark, run_job) -> list[str]:
    """Return the physical plan of every query ``run_job`` triggers, including checkpoints and data quality checks."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()
    spark.range(1).collect()
    listener_bus.waitUntilEmpty()
    first_execution_id = status_store.executionsList().last().executionId() + 1
    run_job().write.format("noop").mode("overwrite").save()
    listener_bus.waitUntilEmpty()
    executions = map(
        status_store.execution,
        range(
            first_execution_id, status_store.executionsList().last().executionId() + 1
        ),
    )
    return [
        execution.get().physicalPlanDescription()
        for execution in executions
        if execution.isDefined()
    ]


@pytest.fixture(autouse=True)
def plain_plans(spark_setting):
    """Disable AQE, which lists each operator twice: once in the initial plan and once in the final plan."""
    spark_setting("spark.sql.adaptive.enabled", False)


def count_plan_matches(pattern: str, plans: list[str]) -> int:
    return len(re.findall(pattern, "\n".join(plans), re.MULTILINE))


@pytest.mark.parametrize(
    ("job", "table", "n_scans", "most_shuffles"),
    [
        ("load_crimes_csv", "crime_lines", 1, 1),
        ("filter_crimes_to_grid", "crimes", 2, 2),
        ("build_training_sets", "crimes", 2, 3),
        ("build_forecast_sets", "crimes", 2, 2),
        ("weekly_features", "crimes", 2, 3),
        ("centred_coordinates", "crimes", 3, 1),
    ],
)
def test_jobs_avoid_redundant_scans_and_shuffles(
    spark, tiny_data, job, table, n_scans, most_shuffles
):
    scan_pattern = rf"^Location: .*/{table}\.parquet"
    plans = [
        plan
        for plan in capture_query_plans(spark, lambda: JOBS[job](spark, tiny_data))
        if count_plan_matches(scan_pattern, [plan])
    ]
    assert count_plan_matches(scan_pattern, plans) == n_scans
    assert count_plan_matches(r"^\(\d+\) Exchange", plans) <= most_shuffles


@pytest.mark.parametrize(
    ("job", "step"),
    [
        ("load_crimes_csv", r"regexp_extract_all\("),
        ("stream_csv_ingest", r"regexp_extract_all\("),
        ("build_training_sets", r"RLIKE\(date_text"),
        ("build_training_sets", r"^Arguments: inline\(.*week_no"),
    ],
)
def test_expensive_step_runs_once_per_job(spark, tiny_data, job, step):
    assert (
        count_plan_matches(
            step, capture_query_plans(spark, lambda: JOBS[job](spark, tiny_data))
        )
        == 1
    )


def test_map_subset_prunes_fact_partitions_by_year(spark, tiny_data, tmp_path):
    facts_df = preparation.filter_crimes_to_grid(spark, tiny_data, str(tmp_path))
    plans = capture_query_plans(
        spark,
        lambda: preparation.write_map_subset(Warehouse(spark, tmp_path), facts_df),
    )
    assert (
        count_plan_matches(
            r"^PartitionFilters: .*event_year#\d+ >= 2014.*event_year#\d+ <= 2019",
            plans,
        )
        == 1
    )


@pytest.mark.parametrize(
    "job", ["build_training_sets", "build_forecast_sets", "train_linear_regressor"]
)
def test_jobs_clean_up_checkpoints_after_writing_output(
    spark, tiny_data, tmp_path, job
):
    get_shared_folder(spark)
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    existing_paths = set(checkpoint_dir.iterdir())
    result_df = JOBS[job](spark, tiny_data, str(tmp_path))
    assert set(checkpoint_dir.iterdir()) <= existing_paths
    result_df.count()


@pytest.fixture
def visits(spark):
    return spark.range(600, numPartitions=2).selectExpr(
        "id",
        "id % 11 AS size",
        "string(id % 3) AS kind",
        "string(id % 7) AS area",
        "id % 11 + id % 3 + id % 2 AS n",
    )


def make_counting_udf(spark, data_type: str):
    """Return an identity UDF and an accumulator that counts its invocations."""
    n_calls = spark.sparkContext.accumulator(0)
    return F.udf(lambda value: n_calls.add(1) or value, data_type), n_calls


@pytest.mark.parametrize("algorithm", trees.TREE_CLASSES)
def test_tree_fit_builds_each_feature_vector_once(
    spark, monkeypatch, visits, algorithm
):
    counting_udf, n_vectors = make_counting_udf(spark, "array<double>")
    monkeypatch.setattr(
        trees, "array_to_vector", lambda values: array_to_vector(counting_udf(values))
    )
    Trainer(visits, FEATURES, F.col("n"), key="id").fit(
        Candidate.default(algorithm, FEATURES)
    )
    assert n_vectors.value == visits.count()


def test_tree_fits_on_large_table_limit_concurrency_share_cache_and_unpersist(
    spark, monkeypatch, visits
):
    active_dfs, snapshots = [], []

    def slow_fit(_, train_df):
        active_dfs.append(train_df)
        snapshots.append(list(active_dfs))
        time.sleep(2)
        active_dfs.remove(train_df)

    monkeypatch.setattr(trees, "HELD_ROWS_PER_CORE", 1)
    monkeypatch.setattr(DecisionTreeRegressor, "fit", slow_fit)
    trainer = Trainer(visits, FEATURES, F.col("n"), key="id")
    run_concurrently(
        spark, [partial(trainer.fit, Candidate.default("decision_tree", FEATURES))] * 4
    )
    assert len(snapshots) == 4 and max(map(len, snapshots)) == trees.MIN_CONCURRENT_FITS
    assert all(
        snapshot[0] is snapshot[-1] and not snapshot[0].storageLevel.useMemory
        for snapshot in snapshots
    )


def test_poisson_fits_scan_once_per_iteration_and_share_first_iteration(
    spark, monkeypatch, visits
):
    solver_calls, ridge_penalties = [], (0.0, 300.0)
    monkeypatch.setattr(
        linear,
        "least_squares",
        lambda *args: solver_calls.append(args) or least_squares(*args),
    )
    standalone_models = [
        linear.fit_poisson(visits, FEATURES, F.col("n"), ridge)
        for ridge in ridge_penalties
    ]
    n_standalone_iterations = len(solver_calls)
    counting_udf, n_labels = make_counting_udf(spark, "bigint")
    trainer = Trainer(visits, FEATURES, counting_udf("n"), key="id")
    trainer_models = [
        trainer.fit(Candidate("poisson", FEATURES, {"ridge": ridge}))
        for ridge in ridge_penalties
    ]
    assert n_labels.value == (n_standalone_iterations - 1) * visits.count()
    for standalone_model, trainer_model in zip(standalone_models, trainer_models):
        assert_same_rows(
            standalone_model.predict(visits), trainer_model.predict(visits)
        )
