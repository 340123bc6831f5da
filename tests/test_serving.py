"""Test that models of any type and size can be served by handle alongside existing catalog models."""

import json
from datetime import date

import numpy as np
import pytest

from tests.building import append_input_file, read_input_table, format_export_timestamp
from tests.comparing import (
    assert_matches_reference_sql,
    assert_same_rows,
    to_sorted_pandas,
)
from wardcast import Warehouse, Workbench, read_table
from wardcast.plans import serving, training
from wardcast.plans.model_catalog import catalog_listing


def copy_tables(source_dir, target_dir, *table_names) -> str:
    for name in table_names:
        append_input_file(target_dir, name, read_input_table(source_dir, name))
    return str(target_dir)


def test_serves_model_with_over_100k_wards(spark, tmp_path):
    spark.range(132_000).selectExpr(
        "id AS row_id",
        "DATE '2018-10-14' AS week_date",
        "'2018' AS year_text",
        "'41' AS week_text",
        "string(id % 110000) AS ward_text",
        "'THEFT' AS primary_type",
        "0L AS n_change",
        "id % 3 AS n_current",
        "id % 11 AS n_next",
        "double(id % 11) AS n_next_noisy",
        "if(id < 131000, 'train', 'test') AS sample_name",
    ).write.parquet(f"{tmp_path}/weekly_samples.parquet")
    data_dir = append_input_file(tmp_path, "model_catalog", [{"weights": []}])
    expected_df = training.train_linear_regressor(spark, data_dir, data_dir).where(
        "sample_name = 'test'"
    )
    served_df = serving.predict_table_stored_model(spark, data_dir).selectExpr(
        "row_id", "n_next_predict AS prediction"
    )
    assert_same_rows(served_df, expected_df.select(served_df.columns))
    assert (
        serving.recursive_weekly_forecast(spark, data_dir, n_weeks=1).count() == 110_000
    )

    handle = catalog_listing(spark, data_dir).where("model_id = 2").first().model_handle
    row_input = json.dumps({"N_change": 0, "N_current": 1, "Ward": "109999"})
    append_input_file(
        data_dir,
        "prediction_requests",
        [{"model_handle": handle, "row_input": row_input}],
    )
    assert serving.predict_json_rows(spark, data_dir).collect() == [
        (1, 2, "ok", pytest.approx(10))
    ]


def test_training_in_data_dir_preserves_existing_models(spark, small_data, tmp_path):
    data_dir = copy_tables(
        small_data, tmp_path, "weekly_samples", "model_catalog", "prediction_requests"
    )
    training.train_linear_regressor(spark, data_dir, data_dir)
    assert catalog_listing(spark, data_dir).select("model_id").distinct().count() == 101
    assert_matches_reference_sql(
        serving.predict_json_rows(spark, data_dir), "predict_json_rows", small_data
    )


def test_json_input_allows_duplicate_keys_and_rejects_trailing_text(spark, tmp_path):
    prefix = '{"N_change":1,"N_current":2'
    suffixes = [
        ',"note":"a","note":{"b":1,"b":2}}',
        '},"end of document"',
        '},"end of document"]',
        "} {}",
    ]
    append_input_file(tmp_path, "model_catalog", [{"weights": []}])
    data_dir = append_input_file(
        tmp_path,
        "prediction_requests",
        [{"row_input": prefix + suffix} for suffix in suffixes],
    )
    responses = (
        serving.predict_json_rows(spark, data_dir).orderBy("request_id").collect()
    )
    assert [response.status for response in responses] == [
        "ok",
        "bad_input",
        "bad_input",
        "bad_input",
    ]


def test_mixed_batch_is_routed_by_handle_and_rerun_does_not_retrain(
    spark, small_data, tmp_path
):
    responses_df = serving.serve_requests_by_handle(spark, small_data, str(tmp_path))
    assert_matches_reference_sql(
        responses_df.where("addressed_to = 'catalog'").drop("addressed_to"),
        "predict_json_rows",
        small_data,
    )
    workbench = Workbench(Warehouse(spark, tmp_path))
    test_df = read_table(spark, small_data, "weekly_samples").where(
        "sample_name = 'test'"
    )
    for name, is_additive in (("linear", True), ("trees", False)):
        served = to_sorted_pandas(
            responses_df.where(responses_df.addressed_to == name), "request_id"
        )
        handle = (
            workbench.registry.catalog()
            .where(f"model_id = {served.model_id[0]}")
            .first()
            .model_handle
        )
        expected = to_sorted_pandas(workbench.predict(test_df, handle), "row_id")
        assert (
            set(served.status) == {"ok"}
            and workbench.registry.load(handle).is_additive == is_additive
        )
        np.testing.assert_allclose(served.prediction, expected.prediction, atol=1e-9)
        assert (
            (served.prediction - expected.n_next) ** 2
        ).mean() < 0.4 * expected.n_next.var()
    assert_same_rows(
        serving.serve_requests_by_handle(spark, small_data, str(tmp_path)), responses_df
    )
    assert workbench.registry.catalog().select("model_id").distinct().count() == 102


def test_weekly_job_applies_revisions_preserves_other_weeks_and_supports_tree_models(
    spark, tmp_path
):
    days = [date(2024, 1, 6), date(2024, 1, 7), date(2024, 1, 13)]
    append_input_file(
        tmp_path,
        "crimes",
        [{"date_text": format_export_timestamp(day), "ward": 1} for day in days],
    )
    append_input_file(
        tmp_path,
        "crime_feed",
        [{"crime_id": 1, "date_text": format_export_timestamp(days[0]), "ward": 2}],
    )
    append_input_file(
        tmp_path, "weekly_samples", [{"sample_name": "train", "n_next_noisy": 7.0}] * 20
    )
    weights = [
        {"feature": "N_change", "weight": 10.0},
        {"feature": "Ward", "category": "02", "weight": 0.5},
    ]
    data_dir = append_input_file(tmp_path, "model_catalog", [{"weights": weights}])
    assert sorted(serving.predict_coming_week(spark, data_dir, data_dir).collect()) == [
        (1, "THEFT", date(2024, 1, 14), 1, 2, 2, 20),
        (2, "THEFT", date(2024, 1, 14), 1, -1, 0, -9.5),
    ]
    workbench = Workbench(Warehouse(spark, data_dir))
    handle = training.train_next_week_model(
        workbench, read_table(spark, data_dir, "weekly_samples"), ["decision_tree"]
    )
    for _ in range(2):
        serving.predict_coming_week(spark, data_dir, data_dir, "2024-01-14", handle)
    stored_dfs = [
        workbench.warehouse.read(f"predictions_2024_01_{day}").select("n_next_predict")
        for day in (14, 21)
    ]
    assert [sorted(df.collect()) for df in stored_dfs] == [
        [(-9.5,), (20,)],
        [(7,), (7,)],
    ]
    with pytest.raises(ValueError, match="Sunday"):
        serving.predict_coming_week(spark, data_dir, data_dir, "2024-01-15")
