"""Tests for the weekly panel on small hand-checked inputs, and for the training sets' random split and label noise."""

import math
from dataclasses import replace
from datetime import date

import numpy as np
import pytest

from tests.building import (
    append_input_file,
    append_shuffled_files,
    make_dataframe,
    read_input_table,
    format_export_timestamp,
)
from tests.comparing import assert_same_rows, to_sorted_pandas, query
from wardcast.definitions import render_sql
from wardcast.operators import panel, reports
from wardcast.operators.checks import DataQualityError
from wardcast.plans import preparation
from wardcast.sources.warehouse import Warehouse

# Four observed weeks. The week of 17 January has no reports, and the last week's only report has an unknown ward.
REPORTS = [
    {"date_text": format_export_timestamp(date(2016, 1, 3)), "ward": 1},
    {"date_text": format_export_timestamp(date(2016, 1, 12)), "ward": 1},
    {
        "date_text": format_export_timestamp(date(2016, 1, 16)),
        "ward": 1,
        "primary_type": " theft",
    },
    {"date_text": format_export_timestamp(date(2016, 1, 24)), "ward": 2},
    {"date_text": format_export_timestamp(date(2016, 2, 2)), "ward": 0},
    {"date_text": format_export_timestamp(date(2001, 1, 1)), "ward": 1},
    {"date_text": "unknown", "ward": 3},
]


def test_zero_fills_empty_cells_and_skips_unobserved_weeks(spark, tmp_path):
    features_df = preparation.weekly_features(
        spark, append_input_file(tmp_path, "crimes", REPORTS)
    )
    assert sorted(
        features_df.select(
            "ward", "week_date", "n_previous", "n_current", "n_next"
        ).collect()
    ) == [
        (1, date(2016, 1, 12), 1, 2, 0),
        (1, date(2016, 1, 24), 2, 0, 0),
        (2, date(2016, 1, 12), 0, 0, 1),
        (2, date(2016, 1, 24), 0, 1, 0),
        (3, date(2016, 1, 12), 0, 0, 0),
        (3, date(2016, 1, 24), 0, 0, 0),
    ]


def test_series_lookup_filters_by_ward_and_type(spark, tmp_path):
    series_df = preparation.ward_series_lookup(
        spark,
        append_input_file(tmp_path, "crimes", REPORTS),
        ward=2,
        primary_type="theft",
    )
    assert sorted(series_df.collect()) == [
        (date(2016, 1, 12), 1, 0, 0, 1),
        (date(2016, 1, 24), 2, 1, 1, 0),
    ]


def test_top_types_breaks_ties_alphabetically(spark):
    crimes_df = make_dataframe(
        spark, "crimes", [{"primary_type": name} for name in "ZZCBA"]
    )
    assert reports.get_top_types(crimes_df, 2).collect() == [("Z", 2), ("A", 1)]


@pytest.fixture(scope="module")
def training_sets(spark, tiny_data):
    return preparation.build_training_sets(spark, tiny_data)


def test_training_sets_split_all_labelled_cells_into_three_tables(
    spark, small_or_hostile_data, tmp_path
):
    warehouse = Warehouse(spark, tmp_path)
    samples_df = preparation.build_training_sets(
        spark, small_or_hostile_data, warehouse.root
    )
    expected_sql = f"""
        SELECT week_date, year_text, week_text, ward_text, primary_type, n_change, n_current, n_next
        FROM (SELECT *, ward_text::INT AS ward FROM ({render_sql("weekly_panel")}))
        NATURAL JOIN ({render_sql("weekly_features")})"""
    assert_same_rows(
        samples_df.drop("n_next_noisy", "sample_name"),
        query(small_or_hostile_data, expected_sql),
    )
    assert warehouse.tables() == ["test", "train", "valid"]
    for name in warehouse.tables():
        assert warehouse.read(name).select("sample_name").distinct().collect() == [
            (name,)
        ]


def test_split_and_noise_follow_expected_distributions(training_sets):
    samples = to_sorted_pandas(training_sets)
    is_validation = samples.sample_name == "valid"
    is_train = samples.sample_name == "train"
    noise = samples.n_next_noisy - samples.n_next
    assert (is_validation == (samples.week_date >= date(2023, 1, 20))).all()
    assert is_train[~is_validation].mean() == pytest.approx(
        0.667, abs=4 * math.sqrt(0.667 * 0.333 / (~is_validation).sum())
    )
    assert noise.abs().max() <= 0.25
    assert np.abs(np.sort(noise) - np.linspace(-0.25, 0.25, len(noise))).max() < 0.002
    assert abs(np.corrcoef(noise, is_train)[0, 1]) < 0.01


def test_split_and_noise_depend_on_seed_not_input_order(
    spark, training_sets, tiny_data, tmp_path
):
    shuffled_dir = append_shuffled_files(
        tmp_path, "crimes", read_input_table(tiny_data, "crimes")
    )
    assert_same_rows(
        preparation.build_training_sets(spark, shuffled_dir), training_sets
    )
    with pytest.raises(AssertionError):
        assert_same_rows(
            preparation.build_training_sets(spark, shuffled_dir, seed=18), training_sets
        )


def test_panel_with_missing_reports_raises_and_writes_no_tables(spark, tmp_path):
    weekly_panel = panel.build_panel(make_dataframe(spark, "crimes", REPORTS))
    warehouse = Warehouse(spark, tmp_path)
    with pytest.raises(DataQualityError):
        preparation.write_training_sets(
            warehouse,
            replace(weekly_panel, series=weekly_panel.series.where("ward != 2")),
            17,
        )
    assert warehouse.tables() == []
