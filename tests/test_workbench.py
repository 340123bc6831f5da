"""Test the handle-based Workbench API on a generic dataset unrelated to crime reports."""

import json

import pytest

from tests.comparing import assert_same_rows
from wardcast import Features, SeriesColumns, Warehouse, Workbench
from wardcast.models.search import ALGORITHMS


@pytest.fixture
def workbench(spark, tmp_path):
    return Workbench(Warehouse(spark, tmp_path))


@pytest.fixture(scope="module")
def visits(spark):
    return spark.range(600).selectExpr(
        "id",
        "date_add(DATE '2020-01-01', int(id)) AS day",
        "nullif(id % 10, 0) AS staff",
        "nullif(string(id % 7), '3') AS desk",
        "if(id = 5, NULL, pow(id % 10 - 4, 2) + id % 7) AS n_visits",
    )


def train(workbench, visits, *algorithms, **options):
    features = Features.of(visits, exclude=["id", "day", "n_visits"])
    return workbench.train_regressor(
        visits, "n_visits", features, algorithms, key="id", **options
    )


@pytest.mark.parametrize("algorithm", ALGORITHMS)
def test_saved_model_gives_same_predictions_in_new_workbench(
    spark, workbench, visits, algorithm
):
    handle = train(workbench, visits, algorithm)
    predictions_df = Workbench(Warehouse(spark, workbench.warehouse.root)).predict(
        visits, handle
    )
    assert_same_rows(predictions_df, workbench.predict(visits, handle))
    assert predictions_df.columns == [*visits.columns, "prediction", "ml_results"]
    for row in predictions_df.collect():
        assert row.prediction is not None
        assert json.loads(row.ml_results) == {
            "predictions": {"n_visits": row.prediction}
        }


def test_selects_best_allowed_algorithm_by_given_metric(workbench, visits):
    algorithms = "linear", "decision_tree", "poisson"
    handle = train(
        workbench, visits, *algorithms, exclude_algorithms=["poisson"], metric="r2"
    )
    report = workbench.training_report(handle).collect()
    assert [(trial.algorithm, trial.is_best) for trial in report] == [
        ("linear", False),
        ("decision_tree", True),
    ]
    assert workbench.score(visits, handle, "n_visits", "r2") > 0.95
    assert workbench.registry.metadata(handle)["selected_column_names"] == [
        "desk",
        "staff",
    ]


def test_single_row_prediction_and_attributions_match_batch_results(workbench, visits):
    handle = train(workbench, visits, "decision_tree")
    row_df = visits.filter("id = 9")
    background_df = visits.filter("id < 30")
    explanations = workbench.explain(
        row_df, handle, background_df, keys=["id"]
    ).collect()
    assert json.loads(
        workbench.answer_one(row_df.first().asDict(), handle, background_df)
    ) == {
        "predictions": {"n_visits": explanations[0].prediction},
        "attributions": {entry.feature: entry.attribution for entry in explanations},
    }
    assert list(json.loads(workbench.answer_one({"staff": 9}, handle))) == [
        "predictions"
    ]
    assert workbench.answer_one({"staff": "9"}, handle) is None


def test_permutation_importance_is_averaged_over_n_shuffles(workbench, visits):
    handle = train(workbench, visits, "linear")
    df = visits.dropna()
    single, averaged = (
        workbench.importance(df, handle, "n_visits", "id", n_shuffles=n).first()
        for n in (1, 9)
    )
    assert single.base_r2 == pytest.approx(averaged.base_r2)
    assert (
        single.importance
        != averaged.importance
        == pytest.approx(single.importance, abs=0.1)
    )


def test_forecaster_scores_and_predicts_by_handle(workbench, visits):
    handle = workbench.train_forecaster(
        visits.filter("id < 500"), SeriesColumns(["n_visits"], "day", ["staff"])
    )
    test_df = visits.filter("id >= 500")
    assert workbench.score(test_df, handle, "n_visits", "r2") > 0.1
    assert (
        -2
        < workbench.score(test_df, handle, "n_visits", "neg_sym_mean_abs_percent_error")
        < 0
    )
    row = workbench.predict(test_df.drop("n_visits"), handle).first()
    assert json.loads(row.ml_results) == {
        "predictions": {"N_VISITS": row.n_visits_predict}
    }


def test_deleted_model_is_unavailable_and_its_id_is_not_reused(workbench, visits):
    first_handle, second_handle = (train(workbench, visits, "linear") for _ in range(2))
    workbench.registry.load(second_handle)
    for model_id in (2, 2, 99):
        assert workbench.registry.delete(model_id).select("model_handle").collect() == [
            (first_handle,)
        ]
    with pytest.raises(LookupError):
        workbench.predict(visits, second_handle)
    assert (
        workbench.registry.metadata(train(workbench, visits, "linear"))["model_id"] == 3
    )


@pytest.mark.parametrize(
    ("algorithms", "options"),
    [
        (["magic"], {}),
        (["linear"], {"exclude_algorithms": ["linear"]}),
        (["linear", "poisson"], {"metric": "luck"}),
    ],
)
def test_invalid_options_raise_value_error(workbench, visits, algorithms, options):
    with pytest.raises(ValueError):
        train(workbench, visits, *algorithms, **options)
