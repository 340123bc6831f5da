"""Test regressors against dense NumPy reference fits and for accuracy on held-out data."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.building import append_input_file, append_shuffled_files, read_input_table
from tests.comparing import assert_same_rows, to_sorted_pandas
from wardcast.models import linear
from wardcast.models.backfitting import Backfitting, ConvergenceError
from wardcast.models.features import WEEKLY_FEATURES, Features
from wardcast.models.least_squares import NormalEquations
from wardcast.models.linear import fit_linear, fit_poisson
from wardcast.models.search import ALGORITHMS, Candidate, Trainer
from wardcast.models.trees import TREE_CLASSES
from wardcast.models.workbench import Workbench
from wardcast.plans import training
from wardcast.plans.model_catalog import catalog_listing, latest_training_report
from wardcast.plans.serving import predict_table_stored_model
from wardcast.sources.warehouse import Warehouse


def load_weekly_samples(data_dir) -> pd.DataFrame:
    return (
        read_input_table(data_dir, "weekly_samples")
        .to_pandas()
        .sort_values("row_id", ignore_index=True)
    )


def build_design_matrix(pdf: pd.DataFrame, feature_names) -> np.ndarray:
    return pd.get_dummies(pdf[list(feature_names)].assign(constant=1)).to_numpy(float)


def least_squares(design_matrix: np.ndarray, target, weights=1.0) -> np.ndarray:
    sqrt_weights = np.sqrt(np.broadcast_to(weights, len(design_matrix)))
    return (
        design_matrix
        @ np.linalg.lstsq(
            design_matrix * sqrt_weights[:, None],
            np.asarray(target) * sqrt_weights,
            rcond=1e-10,
        )[0]
    )


def mse(predicted, actual) -> float:
    return float(np.mean((np.asarray(predicted) - np.asarray(actual)) ** 2))


def poisson_deviance(predicted, counts) -> float:
    ratios = np.where(counts > 0, counts / np.maximum(predicted, 1e-300), 1)
    return 2 * np.sum(counts * np.log(ratios) - counts + predicted)


def min_poisson_deviance(design_matrix: np.ndarray, counts: np.ndarray) -> float:
    log_means = np.log(counts + 0.5)
    for _ in range(15):
        log_means = least_squares(
            design_matrix, log_means + counts / np.exp(log_means) - 1, np.exp(log_means)
        )
    return poisson_deviance(np.exp(log_means), counts)


def write_corrupted_labels(pdf: pd.DataFrame, mask: pd.Series, data_dir) -> str:
    corrupted_pdf = pdf.assign(
        n_next=pdf.n_next + 500 * mask, n_next_noisy=pdf.n_next_noisy + 500 * mask
    )
    return append_shuffled_files(
        data_dir, "weekly_samples", pa.Table.from_pandas(corrupted_pdf)
    )


@pytest.fixture(scope="module")
def awkward():
    """Return data with collinear and constant columns, a dominant group, single-row groups and an all-zero group."""
    rng = np.random.default_rng(0)
    area = np.where(rng.random(900) < 1 / 3, 0, rng.integers(1, 300, 900))
    size = rng.normal(5, 2, 900)
    return pd.DataFrame(
        {
            "size": size,
            "twice": 2 * size,
            "same": 7.0,
            "area": area.astype(str),
            "zone": (area % 4).astype(str),
            "kind": rng.choice(["", "a", "a:b", "'"], 900),
            "weight": rng.uniform(0.1, 5, 900),
            "n": rng.poisson(np.exp(size / 4) * (area % 4)),
        }
    )


@pytest.mark.parametrize("wide", ["area", None])
def test_weighted_fit_matches_dense_least_squares(spark, awkward, wide):
    features = Features(("size", "twice", "same"), ("zone", "area", "kind"), wide)
    df = spark.createDataFrame(awkward)
    model = fit_linear(
        NormalEquations(df, features, F.col("n"), F.col("weight")), features
    )
    result = to_sorted_pandas(model.predict(df))
    expected = least_squares(
        build_design_matrix(result, features.names), result.n, result.weight
    )
    np.testing.assert_allclose(result.prediction, expected, atol=1e-7)


@pytest.mark.parametrize("wide", [[], ["area"], ["area", "zone"]])
def test_extra_columns_are_summed_once_without_weights(spark, awkward, wide):
    features = Features(("size",), ("zone", "area", "kind"), *wide[:1])
    args = spark.createDataFrame(awkward), features, F.col("n"), F.col("weight")
    extra_cols = [F.col("n"), F.col("twice")]
    equations = (
        Backfitting(*args, wide, extra_cols)
        if len(wide) > 1
        else NormalEquations(*args, extra_cols)
    )
    assert equations.extra_sums == pytest.approx([awkward.n.sum(), awkward.twice.sum()])
    assert equations.total_weight == pytest.approx(awkward.weight.sum())


def test_poisson_model_handles_all_zero_groups(spark, awkward):
    features = Features(("size", "twice"), ("zone", "area", "kind"), "area")
    df = spark.createDataFrame(awkward)
    result = to_sorted_pandas(fit_poisson(df, features, F.col("n")).predict(df))
    counts = result.n.to_numpy()
    log_scaled = result.assign(
        **{
            name: np.sign(result[name]) * np.log1p(result[name].abs())
            for name in features.numbers
        }
    )
    assert poisson_deviance(result.prediction, counts) <= 1.005 * min_poisson_deviance(
        build_design_matrix(log_scaled, features.names), counts
    )


def test_linear_model_minimizes_squared_error(spark, any_or_hostile_data):
    data_dir = any_or_hostile_data
    train = load_weekly_samples(data_dir).query("sample_name == 'train'")
    result = to_sorted_pandas(
        training.train_linear_regressor(spark, data_dir), "row_id"
    )
    assert (
        result.row_id.equals(load_weekly_samples(data_dir).row_id)
        and np.isfinite(result.prediction).all()
    )
    expected = least_squares(
        build_design_matrix(train, WEEKLY_FEATURES.names), train.n_next_noisy
    )
    np.testing.assert_allclose(result.prediction[train.index], expected, atol=1e-6)


def test_trained_linear_model_can_be_served_from_catalog(spark, tiny_data, tmp_path):
    data_dir = append_shuffled_files(
        tmp_path, "weekly_samples", read_input_table(tiny_data, "weekly_samples")
    )
    expected_df = training.train_linear_regressor(spark, data_dir, data_dir).where(
        "sample_name != 'train'"
    )
    served_df = predict_table_stored_model(spark, data_dir).selectExpr(
        "row_id", "n_next_predict AS prediction"
    )
    assert_same_rows(served_df, expected_df.select(served_df.columns))


def test_linear_model_minimizes_error_with_high_cardinality_crime_types(
    spark, tmp_path
):
    rng = np.random.default_rng(1)
    types = rng.integers(0, 2100, 30_000)
    counts = rng.poisson(5, 30_000)
    wards = (types // 100 + rng.integers(0, 12, 30_000)) % 30
    pdf = pd.DataFrame(
        {
            "primary_type": types.astype(str),
            "ward_text": wards.astype(str),
            "n_current": counts,
        }
    )
    pdf["n_next_noisy"] = types % 7 + wards + counts + rng.normal(size=30_000)
    data_dir = append_input_file(
        tmp_path, "weekly_samples", pdf.assign(sample_name="train").to_dict("records")
    )
    result = to_sorted_pandas(
        training.train_linear_regressor(spark, data_dir), "row_id"
    )
    encoded = pd.get_dummies(pdf.drop(columns="primary_type"), dtype=float)
    demeaned = encoded - encoded.groupby(types).transform("mean")
    target = demeaned.pop("n_next_noisy")
    assert mse(result.prediction, pdf.n_next_noisy) <= 1.0001 * mse(
        least_squares(demeaned.to_numpy(), target), target
    )


def test_poisson_fit_raises_when_not_converged_within_max_steps(
    spark, awkward, monkeypatch
):
    monkeypatch.setattr(linear, "MAX_POISSON_STEPS", 2)
    with pytest.raises(ConvergenceError):
        fit_poisson(
            spark.createDataFrame(awkward), Features(("size",), ("zone",)), F.col("n")
        )


def test_best_model_from_search_is_fitted_on_all_rows(spark, tmp_path):
    df = spark.range(400).selectExpr("id", "string(id) AS name", "double(id % 9) AS n")
    workbench = Workbench(Warehouse(spark, tmp_path))
    handle = workbench.train_regressor(
        df, "n", Features((), ("name",)), ["linear", "decision_tree"], key="id"
    )
    assert workbench.registry.load(handle).encoding.n_codes == {"name": 400}


def test_boosting_stops_early_and_outperforms_linear_on_feature_interaction(
    spark, tmp_path
):
    df = spark.range(8000).selectExpr(
        "id", "pmod(hash(id), 20) AS a", "pmod(hash(id, 1), 20) AS b"
    )
    df = df.withColumn(
        "n", F.expr("10 * sin(a / 3) * cos(b / 4) + pmod(hash(id, 2), 7) - 3")
    )
    workbench = Workbench(Warehouse(spark, tmp_path))
    handle = workbench.train_regressor(
        df, "n", Features(("a", "b"), ()), ["linear", "boosted_trees"], key="id"
    )
    scores = dict(
        workbench.training_report(handle).select("algorithm", "score").collect()
    )
    assert scores["boosted_trees"] > scores["linear"] / 3
    assert (
        6
        < workbench.registry.load(handle).trees.getNumTrees
        < ALGORITHMS["boosted_trees"][0]["maxIter"]
    )


def test_poisson_model_minimizes_deviance(spark, any_or_hostile_data):
    data_dir = any_or_hostile_data
    train = load_weekly_samples(data_dir).query(
        "sample_name == 'train' and n_next >= 0"
    )
    design_matrix = build_design_matrix(
        train.assign(log=np.log1p(train.n_current)),
        ["log", *WEEKLY_FEATURES.categories],
    )
    predicted = to_sorted_pandas(
        training.poisson_count_regressor(spark, data_dir), "row_id"
    ).expected_count
    counts = train.n_next.to_numpy()
    assert np.isfinite(predicted).all() and predicted.min() >= 0
    assert poisson_deviance(
        predicted[train.index], counts
    ) <= 1.005 * min_poisson_deviance(design_matrix, counts)
    assert predicted[train.index].sum() == pytest.approx(counts.sum(), rel=0.005)


def test_forward_feature_selection_matches_brute_force(spark, small_or_hostile_data):
    data_dir = small_or_hostile_data
    train = load_weekly_samples(data_dir).query("sample_name == 'train'")
    steps = sorted(training.select_features(spark, data_dir).collect())
    assert len(steps) == 6
    for index, step in enumerate(steps):
        selected = [previous_step.feature for previous_step in steps[:index]]
        error, name = min(
            (
                mse(
                    least_squares(
                        build_design_matrix(train, [*selected, name]),
                        train.n_next_noisy,
                    ),
                    train.n_next_noisy,
                ),
                name,
            )
            for name in set(WEEKLY_FEATURES.names) - set(selected)
        )
        assert step == (index + 1, name, pytest.approx(error))


@pytest.mark.parametrize("algorithm", TREE_CLASSES)
def test_tree_models_extrapolate_strong_linear_trend(spark, algorithm):
    df = spark.range(1000).selectExpr(
        "id", "id AS size", "string(id % 2) AS kind", "2 * id + id % 2 * 30 AS n"
    )
    features = Features(("size",), ("kind",))
    trainer = Trainer(df.where("id < 500"), features, F.col("n"), key="id")
    result = to_sorted_pandas(
        trainer.fit(Candidate.default(algorithm, features)).predict(
            df.where("id >= 500")
        )
    )
    np.testing.assert_allclose(result.prediction, result.n, atol=5)


def test_best_regressor_is_accurate_and_registered(spark, any_data, tmp_path):
    samples = load_weekly_samples(any_data)
    train = samples.query("sample_name == 'train'")
    result = to_sorted_pandas(
        training.train_best_regressor(spark, any_data, str(tmp_path)), "row_id"
    )
    test = result.query("sample_name == 'test'")
    assert result.iloc[:, :-2].equals(
        samples.drop(train.index)[result.columns[:-2]].reset_index(drop=True)
    )
    assert np.isfinite(result.n_next_predict).all()
    test_mse = mse(test.n_next_predict, test.n_next)
    assert test_mse <= (0.8 if len(train) < 1000 else 0.4) * mse(
        train.n_next.mean(), test.n_next
    )
    assert len(train) < 10_000 or test_mse < mse(test.n_current, test.n_next)

    trials = latest_training_report(spark, str(tmp_path)).collect()
    assert {trial.algorithm for trial in trials} == set(TREE_CLASSES)
    assert {trial.algorithm for trial in trials if trial.is_best} == set(
        result.algorithm
    )
    assert catalog_listing(spark, str(tmp_path)).first().n_selected == 6
    assert Warehouse(spark, tmp_path).tables() == [
        "model_catalog",
        "test_predict",
        "training_report",
        "valid_predict",
    ]


@pytest.mark.parametrize(
    "job",
    [
        training.train_linear_regressor,
        training.train_best_regressor,
        training.poisson_count_regressor,
    ],
)
def test_predictions_are_independent_of_held_out_labels_and_row_order(
    spark, small_data, tmp_path, job
):
    samples = load_weekly_samples(small_data)
    corrupted_dir = write_corrupted_labels(
        samples, samples.sample_name != "train", tmp_path
    )
    assert_same_rows(
        job(spark, corrupted_dir).drop("n_next"), job(spark, small_data).drop("n_next")
    )


def test_validation_scores_each_split_against_true_labels(spark, any_data):
    predictions = to_sorted_pandas(
        training.train_linear_regressor(spark, any_data)
    ).groupby("sample_name")
    scores = {
        row.sample_name: row
        for row in training.validate_regressor(spark, any_data).collect()
    }
    assert set(scores) == set(predictions.groups)
    for split_name, split_pdf in predictions:
        split_mse = mse(split_pdf.prediction, split_pdf.n_next)
        variance = split_pdf.n_next.var(ddof=0)
        split_mae = (split_pdf.prediction - split_pdf.n_next).abs().mean()
        expected = (
            len(split_pdf),
            variance,
            1 - split_mse / variance,
            -split_mae,
            -split_mse,
            split_mse**0.5,
        )
        assert scores[split_name][1:] == pytest.approx(expected)
    assert scores["test"].r2 > 0.6


def test_tuning_runs_all_stages_and_saves_accurate_best_model(
    spark, tiny_data, tmp_path
):
    trials = to_sorted_pandas(
        training.tune_regressor_settings(spark, tiny_data, str(tmp_path)), "trial_no"
    )
    handle = catalog_listing(spark, str(tmp_path)).first().model_handle
    scores_df = training.validate_regressor(spark, tiny_data, str(tmp_path), handle)
    assert scores_df.where("sample_name = 'test'").first().r2 > 0.6
    assert (
        list(trials.stage)
        == ["algorithm"] * len(ALGORITHMS)
        + ["settings"] * 2 * len(ALGORITHMS)
        + ["features"] * 6
    )
    assert set(trials.algorithm[trials.stage == "settings"]) == set(ALGORITHMS)
    assert not trials.duplicated(["algorithm", "settings", "features"]).any()
    assert list(trials.index[trials.is_best]) == [trials.neg_mse.idxmax()]


def test_backtest_is_competitive_with_persistence_baseline(spark, any_data):
    samples = load_weekly_samples(any_data)
    years = samples.week_date.map(lambda day: day.year)
    result = to_sorted_pandas(training.backtest_regressor(spark, any_data), "test_year")
    assert list(result.test_year) == [2019, 2020, 2021, 2022, 2023]
    for row in result.itertuples():
        test = samples[years == row.test_year]
        assert (row.n_train, row.n_test) == ((years < row.test_year).sum(), len(test))
        assert row.persistence_mse == pytest.approx(mse(test.n_current, test.n_next))
    max_mse_ratio = 1 if result.n_test.sum() >= 10_000 else 2
    assert result.n_test @ result.model_mse < max_mse_ratio * (
        result.n_test @ result.persistence_mse
    )


def test_backtest_does_not_leak_future_labels(spark, tiny_data, tmp_path):
    samples = load_weekly_samples(tiny_data)
    corrupted_dir = write_corrupted_labels(
        samples, samples.year_text > "2019", tmp_path
    )
    assert_same_rows(
        *[
            training.backtest_regressor(spark, data_dir, [2019])
            for data_dir in (corrupted_dir, tiny_data)
        ]
    )
