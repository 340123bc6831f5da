"""Test random samples and sketch-based estimates against exact results."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.building import append_shuffled_files, read_input_table
from tests.comparing import assert_same_rows, run_reference_sql, to_sorted_pandas, query
from wardcast.operators.sampling import sample_rows
from wardcast.operators.sketches import find_frequent_values
from wardcast.plans import diagnostics, maps, profiling
from wardcast.sources.warehouse import Warehouse


def assert_near_quantile(estimate, values, quantile, rank_tolerance):
    sorted_values = np.sort(np.asarray(values, dtype=float))
    rank_bounds = (
        math.floor((quantile - rank_tolerance) * len(sorted_values)),
        math.ceil((quantile + rank_tolerance) * len(sorted_values)) + 1,
    )
    low, high = sorted_values[np.clip(rank_bounds, 1, len(sorted_values)) - 1]
    assert low <= estimate <= high


def test_seeded_sample_is_deterministic_across_file_layouts(
    spark, any_or_hostile_data, tmp_path
):
    data_dir = any_or_hostile_data
    crimes = read_input_table(data_dir, "crimes")
    sample_df = profiling.seeded_crime_sample(spark, data_dir)
    keys = to_sorted_pandas(sample_df).id_key
    assert keys.nunique() == 20
    assert 2 <= (keys > np.median(crimes["id_key"])).sum() <= 18
    assert_same_rows(
        sample_df,
        crimes.select(sample_df.columns).filter(np.isin(crimes["id_key"], keys)),
    )
    assert_same_rows(
        profiling.seeded_crime_sample(
            spark, append_shuffled_files(tmp_path, "crimes", crimes)
        ),
        sample_df,
    )
    assert set(
        to_sorted_pandas(profiling.seeded_crime_sample(spark, data_dir, seed=18)).id_key
    ) != set(keys)


def test_sample_is_independent_of_population_estimate(spark):
    df = spark.range(5000)
    assert_same_rows(
        sample_rows(df, 50, "id", 1, population=10**9),
        sample_rows(df, 50, "id", 1, population=1),
    )
    assert_same_rows(sample_rows(df, 6000, "id", 1, population=10**9), df)


def test_map_points_are_representative_and_centred_on_sample_median(
    spark, any_or_hostile_data, tmp_path
):
    data_dir = any_or_hostile_data
    study_reports = run_reference_sql("kept_reports", data_dir)
    points = to_sorted_pandas(maps.crime_map_points(spark, data_dir, str(tmp_path)))
    assert len(points) == points.id_key.nunique() == min(len(study_reports), 20_000)
    assert len(
        points.merge(study_reports, on=["id_key", "ward", "latitude", "longitude"])
    ) == len(points)
    ward_distributions = [
        pdf.ward.value_counts(normalize=True) for pdf in (study_reports, points)
    ]
    assert (
        ward_distributions[0].sub(ward_distributions[1], fill_value=0).abs().max()
        < 0.02
    )
    for axis in ("latitude", "longitude"):
        coordinates = points[axis].astype(float)
        np.testing.assert_allclose(
            points[f"delta_{axis}"], coordinates - coordinates.median(), atol=1e-12
        )
    labels = to_sorted_pandas(
        Warehouse(spark, tmp_path).read("map_ward_labels"), "ward"
    )
    centres = points.groupby("ward")[["delta_longitude", "delta_latitude"]].median() * [
        0.5,
        1,
    ]
    np.testing.assert_allclose(labels[["label_x", "label_y"]], centres, atol=1e-12)


def test_approx_error_quantiles_are_within_rank_tolerance(spark, any_or_hostile_data):
    data_dir = any_or_hostile_data
    errors = (
        run_reference_sql("usable_predictions", data_dir)
        .query("sample_name == 'test'")
        .groupby("model_id")
        .fractional_error
    )
    estimates = diagnostics.approx_error_quantiles(spark, data_dir).collect()
    assert {row.model_id: row.n_records for row in estimates} == errors.size().to_dict()
    for row in estimates:
        for percentile in (50, 90, 99):
            assert_near_quantile(
                row[f"error_p{percentile}"],
                errors.get_group(row.model_id),
                percentile / 100,
                0.001,
            )


def test_ward_centres_approximate_median_coordinates(spark, any_or_hostile_data):
    data_dir = any_or_hostile_data
    geocoded_reports = query(
        data_dir, "FROM crimes WHERE ward <> 0 AND latitude > 30 AND longitude < -80"
    )
    reports_by_ward = geocoded_reports.to_pandas().groupby("ward")
    centres = maps.approx_ward_centres(spark, data_dir).collect()
    assert {
        row.ward: row.n_records for row in centres
    } == reports_by_ward.size().to_dict()
    for row in centres:
        for axis in ("latitude", "longitude"):
            assert_near_quantile(
                row[f"centre_{axis}"],
                reports_by_ward.get_group(row.ward)[axis],
                0.5,
                0.005,
            )


def test_distinct_counts_are_within_five_percent(spark, any_or_hostile_data):
    data_dir = any_or_hostile_data
    exact_counts_sql = """
        SELECT crime_year, count(*), count(DISTINCT crime_id),
               count(DISTINCT upper(trim(case_number))), count(DISTINCT upper(trim(block_name)))
        FROM crimes GROUP BY ROLLUP (crime_year) ORDER BY crime_year NULLS LAST"""
    expected = query(data_dir, exact_counts_sql).to_pandas().to_numpy()
    actual = to_sorted_pandas(
        profiling.approx_distinct_profile(spark, data_dir), "crime_year"
    ).to_numpy()
    np.testing.assert_array_equal(actual[:, :2], expected[:, :2])
    assert actual[:, 2:] == pytest.approx(expected[:, 2:], rel=0.05, abs=2)


def assert_frequent_items(frequent_items, counts, min_support):
    total = counts.sum()
    names = {name for name, _, _ in frequent_items}
    assert (
        set(counts.index[counts >= min_support * total])
        <= names
        <= set(counts.index[counts >= min_support / 2 * total])
    )
    for name, estimate, n_total in frequent_items:
        assert (
            abs(estimate - counts[name]) <= math.ceil(min_support / 2 * total)
            and n_total == total
        )


def test_finds_all_frequent_blocks(spark, any_or_hostile_data):
    data_dir = any_or_hostile_data
    counts = (
        read_input_table(data_dir, "crimes")["block_name"]
        .to_pandas()
        .str.strip(" ")
        .str.upper()
        .value_counts()
    )
    assert_frequent_items(
        profiling.approx_busiest_blocks(spark, data_dir).collect(), counts, 0.001
    )


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    df = spark.range(600_000).selectExpr(
        "string(CASE WHEN id % 1000 = 1 THEN 1 WHEN id % 2100 = 2 THEN 2 WHEN id % 3 = 0 THEN 0 ELSE id END) AS name"
    )
    frequent_items = find_frequent_values(df, F.col("name"), "name", 0.001).collect()
    assert_frequent_items(
        frequent_items, to_sorted_pandas(df).name.value_counts(), 0.001
    )
