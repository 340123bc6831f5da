"""End-to-end tests for pipeline restarts, job chaining and the CLI."""

import csv
import json

import pytest

from tests.building import HEADER, append_input_file, make_csv_line, read_input_table
from tests.comparing import (
    assert_matches_reference_sql,
    assert_same_rows,
    to_sorted_pandas,
)
from wardcast import cli, settings
from wardcast.jobs import JOBS
from wardcast.plans import diagnostics, forecasting, serving, training
from wardcast.plans.workflow import run_all_stages
from wardcast.sources.warehouse import Warehouse


def current_versions(warehouse):
    return {name: warehouse.current(name) for name in warehouse.tables()}


@pytest.mark.parametrize("last_written", ["rejected_lines", "test", "valid_predict"])
def test_interrupted_run_resumes_after_completed_stages(
    spark, tiny_data, monkeypatch, tmp_path, last_written
):
    warehouse = Warehouse(spark, tmp_path)
    original_publish = Warehouse.publish

    def publish_or_fail(self, version, note):
        if version.table == last_written:
            raise RuntimeError("stopped")
        original_publish(self, version, note)

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(Warehouse, "publish", publish_or_fail)
        run_all_stages(spark, tiny_data, warehouse.root)
    assert_matches_reference_sql(
        run_all_stages(spark, tiny_data, warehouse.root), "run_all_stages", tiny_data
    )
    assert not [name for name in warehouse.tables() if warehouse.superseded(name)]

    versions_before_rerun = current_versions(warehouse)
    assert_matches_reference_sql(
        run_all_stages(spark, tiny_data, warehouse.root), "run_all_stages", tiny_data
    )
    assert current_versions(warehouse) == versions_before_rerun


def test_cli_processes_csv_and_reprocesses_on_change(spark, tmp_path):
    csv_path = tmp_path / "export.csv"
    warehouse = Warehouse(spark, tmp_path / "output")
    for n_reports in (1, 2):
        csv_path.write_text("\n".join([HEADER, *[make_csv_line()] * n_reports]))
        cli.main(
            [
                "run_all_stages",
                str(csv_path),
                "--output-dir",
                warehouse.root,
                "--seed",
                "3",
            ]
        )
        assert warehouse.read("mapped_reports").count() == n_reports


def test_settings_change_reruns_all_stages_except_load(spark, monkeypatch, tmp_path):
    data_dir = append_input_file(
        tmp_path, "crime_lines", [{"line_text": HEADER}, {"line_text": make_csv_line()}]
    )
    assert dict(run_all_stages(spark, data_dir, data_dir).collect())["map_subset"] == 1
    monkeypatch.setattr(settings, "MAP_YEARS", (2018, 2019))
    assert dict(run_all_stages(spark, data_dir, data_dir).collect())["map_subset"] == 0
    assert Warehouse(spark, data_dir).superseded("crimes") == []


def test_selects_stored_model_by_handle(spark, tmp_path):
    append_input_file(
        tmp_path,
        "model_catalog",
        [{"weights": [{"feature": "intercept", "weight": n}]} for n in (3.0, 4.0)],
    )
    data_dir = append_input_file(tmp_path, "weekly_samples", [{}])
    predictions = [
        serving.predict_table_stored_model(spark, data_dir, handle=handle)
        for handle in ("model_1", None)
    ]
    assert [df.first().n_next_predict for df in predictions] == [3, 4]
    with pytest.raises(LookupError):
        serving.predict_table_stored_model(spark, data_dir, handle="model_3")


def test_stored_prediction_scores_match_direct_validation_per_model(
    spark, small_data, tmp_path
):
    data_dir = append_input_file(
        tmp_path, "weekly_samples", read_input_table(small_data, "weekly_samples")
    )
    training.store_weekly_predictions(spark, data_dir, data_dir)
    leaderboard = diagnostics.model_leaderboard(spark, data_dir).collect()
    assert len(leaderboard) == 2
    for model in leaderboard:
        actual = diagnostics.regression_scores(spark, data_dir).where(
            f"model_id = {model.model_id}"
        )
        expected = training.validate_regressor(
            spark, data_dir, data_dir, model.model_handle
        ).drop("n_next_variance")
        assert_same_rows(actual.select(expected.columns), expected)


def test_stored_forecast_outputs_round_trip(spark, medium_data, tmp_path):
    forecasting.store_forecast_outputs(spark, medium_data, str(tmp_path))
    expected = to_sorted_pandas(
        forecasting.forecast_daily_counts(spark, medium_data), "event_date"
    ).drop(columns="event_date")
    parsed = to_sorted_pandas(
        diagnostics.parse_forecast_results(spark, str(tmp_path)), "forecast_date"
    )
    assert len(expected) > 0
    assert parsed[expected.columns].to_numpy() == pytest.approx(expected.to_numpy())


def test_pretty_printed_row_inputs_match_compact_json(spark, small_or_hostile_data):
    data_dir = small_or_hostile_data
    for row in JOBS["build_row_inputs"](spark, data_dir).collect():
        assert "\n" in row.row_input_pretty
        assert list(json.loads(row.row_input_pretty).items()) == list(
            json.loads(row.row_input).items()
        )


def test_cli_option_types_match_job_parameter_types():
    options = cli.build_parser().parse_args(
        ["backtest_regressor", "data", "--years", "2020", "2021"]
    )
    assert (options.job, options.years, options.algorithm) == (
        training.backtest_regressor,
        [2020, 2021],
        "linear",
    )


@pytest.mark.parametrize("job", JOBS)
def test_every_job_prints_help(capsys, job):
    with pytest.raises(SystemExit):
        cli.main([job, "--help"])
    assert "data_dir" in capsys.readouterr().out


def test_sql_command_binds_parameters_and_exports_result(spark, tmp_path):
    data_dir = append_input_file(
        tmp_path, "crimes", [{"ward": 1, "block_name": ' A "B", C '}, {"ward": 2}]
    )
    statement = (
        "SELECT ward, block_name, array(beat) AS beats FROM crimes WHERE ward = :ward"
    )
    cli.main(
        [
            "sql",
            data_dir,
            statement,
            "--values",
            "ward=1",
            "--export",
            str(tmp_path / "result"),
        ]
    )
    (csv_path,) = tmp_path.glob("result/*.csv")
    assert list(csv.reader(csv_path.read_text().splitlines())) == [
        ["ward", "block_name", "beats"],
        ["1", ' A "B", C ', "[111]"],
    ]
