"""Tests for model explanations, validated against brute-force predictions over all feature coalitions."""

import json
from itertools import permutations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.building import read_input_table
from tests.comparing import assert_same_rows, run_reference_sql, to_sorted_pandas
from wardcast.models import explain
from wardcast.models.features import WEEKLY_FEATURES, Features
from wardcast.models.registry import ModelRegistry
from wardcast.models.search import Candidate, Trainer
from wardcast.plans import explaining
from wardcast.plans.model_catalog import importance_wide
from wardcast.sources.warehouse import Warehouse

FEATURES = Features(("x", "y", "constant"), ("kind",))
N_FEATURES = len(FEATURES.names)


@pytest.fixture(scope="module")
def table(spark):
    df = spark.range(400).selectExpr(
        "id", "id % 7 AS x", "id % 5 AS y", "1 AS constant", "string(id % 3) AS kind"
    )
    return df.selectExpr("*", "x * (y + 3) + int(kind) * 2 AS label")


@pytest.fixture(scope="module", params=["linear", "poisson", "decision_tree"])
def model(request, table):
    return Trainer(table, FEATURES, F.col("label"), key="id").fit(
        Candidate.default(request.param, FEATURES)
    )


@pytest.fixture(scope="module")
def cases(table):
    """Return the rows to explain, including unseen and null categories, and the background rows."""
    return table.where("id < 6").replace(
        {"0": "unseen", "1": None}, subset="kind"
    ), table.where("id BETWEEN 10 AND 14")


@pytest.fixture(scope="module")
def worth(spark, model, cases):
    """Return each row's mean prediction over the background, keyed by a bitmask of the features taken from the row."""
    rows, background = (df.collect() for df in cases)
    coalition_rows = [
        (
            row.id,
            mask,
            *[
                (row if mask >> i & 1 else background_row)[name]
                for i, name in enumerate(FEATURES.names)
            ],
        )
        for row in rows
        for background_row in background
        for mask in range(2**N_FEATURES)
    ]
    predictions = to_sorted_pandas(
        model.predict(
            spark.createDataFrame(coalition_rows, ["id", "mask", *FEATURES.names])
        )
    )
    return predictions.pivot_table("prediction", "id", "mask")


def attributions(explained_df) -> np.ndarray:
    return np.stack(to_sorted_pandas(explained_df, "id").attributions)


def test_replacement_effects_match_brute_force(model, cases, worth):
    full_mask = 2**N_FEATURES - 1
    expected = np.transpose(
        [worth[full_mask] - worth[full_mask - 2**i] for i in range(N_FEATURES)]
    )
    actual = attributions(
        explain.replacement_effects(model, cases[0], ["id"], cases[1])
    )
    np.testing.assert_allclose(actual, expected, atol=1e-9)


def test_shapley_values_match_mean_over_all_feature_permutations(model, cases, worth):
    orders = list(permutations(range(N_FEATURES)))
    expected = np.zeros((len(worth), N_FEATURES))
    for order in orders:
        for position, feature in enumerate(order):
            preceding_mask = sum(2**i for i in order[:position])
            expected[:, feature] += (
                worth[preceding_mask + 2**feature] - worth[preceding_mask]
            ) / len(orders)
    exact = attributions(explain.shapley_values(model, cases[0], ["id"], cases[1]))
    estimated = attributions(
        explain.shapley_values(model, cases[0], ["id"], cases[1], n_orders=1)
    )
    np.testing.assert_allclose(exact, expected, atol=1e-9)
    np.testing.assert_allclose(estimated, expected, atol=0.05 * np.abs(expected).max())
    np.testing.assert_allclose(estimated.sum(axis=1), expected.sum(axis=1))
    assert not estimated[:, FEATURES.names.index("constant")].any()


def test_permutation_importance_approximates_mean_over_many_permutations(
    spark, monkeypatch, model, table
):
    monkeypatch.setattr(explain, "ROWS_PER_RING", 100)
    rows = pd.concat([to_sorted_pandas(table)] * 10)
    rng = np.random.default_rng(0)
    scores = {
        score["feature"]: score
        for score in explain.compute_permutation_importance(
            model, table, "label", "id", 17
        )
    }
    for name in FEATURES.names:
        permuted = rows.assign(**{name: rng.permutation(rows[name])})
        permuted = to_sorted_pandas(model.predict(spark.createDataFrame(permuted)))
        r2 = 1 - ((permuted.prediction - permuted.label) ** 2).mean() / rows.label.var(
            ddof=0
        )
        assert scores[name]["importance"] == pytest.approx(
            scores[name]["base_r2"] - r2, rel=0.2, abs=1e-9
        )
    assert (scores["x"]["feature_rank"], scores["constant"]["importance"]) == (1, 0)


def test_current_count_ranks_first_and_its_importance_is_saved_to_catalog(
    spark, any_data, tmp_path
):
    scores = to_sorted_pandas(
        explaining.explain_model_importance(spark, any_data, str(tmp_path)),
        "feature_rank",
    )
    assert (
        sorted(scores.feature) == sorted(WEEKLY_FEATURES.names)
        and scores.feature[0] == "n_current"
    )
    assert scores.importance.is_monotonic_decreasing and scores.base_r2.nunique() == 1
    assert (
        importance_wide(spark, str(tmp_path)).first().n_current_score
        == scores.importance[0]
    )


def test_explanations_include_feature_values_for_every_test_row(
    spark, small_or_hostile_data
):
    data_dir = small_or_hostile_data
    test = (
        read_input_table(data_dir, "weekly_samples")
        .to_pandas()
        .query("sample_name == 'test'")
    )
    expected = test.melt("row_id", WEEKLY_FEATURES.names, "feature").sort_values(
        ["row_id", "feature"]
    )
    actual = to_sorted_pandas(
        explaining.explain_test_rows(spark, data_dir), "row_id", "feature"
    )
    assert list(actual.feature_value) == list(expected.value.astype(str))
    assert np.isfinite(actual.attribution).all()
    assert actual.groupby(["feature", "feature_value"]).attribution.nunique().max() == 1


def test_shapley_values_sum_to_accurate_predictions_on_test_set(spark, any_data):
    samples = (
        read_input_table(any_data, "weekly_samples")
        .to_pandas()
        .set_index("row_id")
        .sort_index()
    )
    y_train, y_test = (
        samples.n_next[samples.sample_name == name] for name in ("train", "test")
    )
    result = to_sorted_pandas(explaining.shapley_test_rows(spark, any_data))
    by_row = result.groupby("row_id")
    assert (
        by_row.size().to_dict() == dict.fromkeys(y_test.index, 6)
        and result.base_value.nunique() == 1
    )
    predictions = by_row.prediction.first()
    np.testing.assert_allclose(
        by_row.shapley_value.sum(), predictions - result.base_value[0], atol=1e-6
    )
    max_mse_ratio = 0.8 if len(y_train) < 1000 else 0.4
    assert ((predictions - y_test) ** 2).mean() <= max_mse_ratio * (
        (y_train.mean() - y_test) ** 2
    ).mean()


def test_shapley_values_are_deterministic_for_same_seed(spark, tiny_data):
    assert_same_rows(
        *[explaining.shapley_test_rows(spark, tiny_data) for _ in range(2)]
    )


def test_json_responses_match_batch_predictions(spark, small_or_hostile_data, tmp_path):
    data_dir = small_or_hostile_data
    responses = to_sorted_pandas(
        explaining.answer_json_requests(spark, data_dir, str(tmp_path)), "request_id"
    )
    requests = run_reference_sql("request_contributions", data_dir)[
        ["request_id", *WEEKLY_FEATURES.names]
    ].drop_duplicates()
    registry = ModelRegistry(Warehouse(spark, tmp_path))
    complete_requests_df = spark.createDataFrame(
        requests.dropna(subset=WEEKLY_FEATURES.numbers)
    )
    expected = to_sorted_pandas(
        registry.load(registry.latest_handle("train")).predict(complete_requests_df),
        "request_id",
    )
    assert list(responses.request_id) == sorted(requests.request_id)
    assert list(responses.prediction.dropna()) == list(expected.prediction)
    documents = list(map(json.loads, responses.answer.dropna()))
    assert [document["predictions"]["n_next_noisy"] for document in documents] == list(
        expected.prediction
    )
    assert set(documents[0]["attributions"]) == {
        "N_change",
        "N_current",
        "Year",
        "Week",
        "Ward",
        "Primary_Type",
    }
