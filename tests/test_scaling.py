"""Test the operators that keep large and skewed tables distributed, and the physical plans of jobs."""

import random
import re
import statistics

import pytest
from pyspark.sql import functions as F

from tests.building import append_input_file
from tests.comparing import assert_matches_reference_sql, assert_same_rows
from tests.hostile import generate_edge_case_tables
from wardcast.jobs import JOBS
from wardcast.operators import joins, medians
from wardcast.operators.checks import DataQualityError, require_unique
from wardcast.operators.numbering import number_rows


@pytest.fixture
def nothing_fits_in_a_broadcast(monkeypatch, spark_setting):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", -1)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 200)
    spark_setting("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows have key 0 and some keys are null."""
    return spark.range(9000, numPartitions=16).selectExpr(
        "id", "nullif(if(id % 3 = 0, 0, id % 500), 7) AS key"
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(
    spark, nothing_fits_in_a_broadcast, skewed, how
):
    lookup_df = spark.range(0, 600, 2).selectExpr("id AS key", "id * 10 AS value")
    assert_same_rows(
        joins.lookup_join(skewed, lookup_df, ["key"], how),
        skewed.join(lookup_df, "key", how),
    )


def test_salted_join_spreads_hot_key_across_partitions(
    spark, nothing_fits_in_a_broadcast, spark_setting, skewed
):
    spark_setting("spark.sql.adaptive.enabled", False)
    joined_df = joins.lookup_join(
        skewed, spark.range(500).selectExpr("id AS key", "id AS value"), ["key"]
    )
    partition_ids = {
        pid
        for value, pid in joined_df.select("value", F.spark_partition_id()).collect()
        if value == 0
    }
    assert len(partition_ids) > 4


@pytest.mark.parametrize(
    "job",
    [
        "merge_revised_reports",
        "repeated_key_audit",
        "explain_json_rows",
        "ward_label_points",
        "shapley_stored_model",
    ],
)
def test_jobs_match_reference_without_broadcast_joins(
    spark, nothing_fits_in_a_broadcast, tmp_path, job
):
    for name, rows in generate_edge_case_tables(seed=1).items():
        append_input_file(tmp_path, name, rows)
    assert_matches_reference_sql(JOBS[job](spark, str(tmp_path)), job, tmp_path)


@pytest.mark.parametrize("max_ordered", [2, medians.MAX_ORDERED_VALUES])
def test_medians_are_exact_for_any_number_of_refinement_passes(
    spark, monkeypatch, max_ordered
):
    monkeypatch.setattr(medians, "MAX_ORDERED_VALUES", max_ordered)
    monkeypatch.setattr(medians, "N_BUCKETS", 8)
    rng = random.Random(0)
    groups = {
        "even": [1.0, 2.0, 3.0, 10.0],
        "single": [-4.0],
        "tied": [5.0] * 300 + [1.0, 9.0],
        "close": [36 + rng.random() * 1e-7 for _ in range(1000)],
        "adjacent": [1.0, 1.0 + 2**-52] * 20 + [1.0],
        "wide": [rng.choice([-1, 1]) * 10 ** rng.uniform(-9, 200) for _ in range(501)],
    }
    rows = [
        (name, value) for name, group in groups.items() for value in [*group, None]
    ] + [("null", None)]
    result_df = medians.compute_exact_medians(
        spark.createDataFrame(rows, "name string, x double"), ["name"], F.col("x")
    )
    median_funcs = statistics.median_low, statistics.median_high, statistics.median
    expected = [
        (name, len(group) + 1, *[func(group) for func in median_funcs])
        for name, group in groups.items()
    ]
    assert sorted(result_df.collect()) == sorted(
        [*expected, ("null", 1, None, None, None)]
    )


def test_row_numbers_are_consecutive_across_partitions(spark, spark_setting):
    spark_setting("spark.sql.adaptive.enabled", False)
    df = spark.range(3000).selectExpr("id", "string(id % 3) AS section").repartition(5)
    numbered_df = number_rows(df, "number", [F.desc("id")], "section")
    assert_same_rows(numbered_df, df.selectExpr("*", "1000 - id div 3 AS number"))


def test_ward_ranking_matches_reference_with_more_partitions_than_wards(
    spark, spark_setting, tiny_data
):
    spark_setting("spark.sql.adaptive.enabled", False)
    spark_setting("spark.sql.shuffle.partitions", 200)
    assert_matches_reference_sql(
        JOBS["ward_dimension"](spark, tiny_data), "ward_dimension", tiny_data
    )


def test_require_unique_accepts_unique_keys_and_rejects_duplicates_and_nulls(spark):
    keys = [-(2**63), -65, -64, -1, 0, 63, 64, 2**63 - 1]

    def check_unique(values):
        return require_unique(
            spark.createDataFrame([(value,) for value in values], "key bigint"), "key"
        )

    assert check_unique(keys) == len(keys)
    for invalid_key in (-1, None):
        with pytest.raises(DataQualityError):
            check_unique([*keys, invalid_key])


def get_explain_output(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_lookup_exceeding_text_size_limit_is_not_broadcast(
    spark, monkeypatch, spark_setting, capsys, skewed
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_TEXT_BYTES", 1000)
    spark_setting("spark.sql.autoBroadcastJoinThreshold", -1)
    for length, expect_shuffle in ((100, False), (101, True)):
        lookup_df = spark.range(10).selectExpr(
            "id AS key", f"repeat('x', {length}) AS name"
        )
        assert (
            "SortMergeJoin"
            in get_explain_output(
                joins.lookup_join(skewed, lookup_df, ["key"], size=10), capsys
            )
        ) == expect_shuffle


@pytest.mark.parametrize(
    ("job", "most_shuffles"),
    [
        ("event_time_parts", 0),
        ("importance_wide", 0),
        ("centred_coordinates", 0),
        ("regression_scores", 1),
        ("edge_week_completeness", 1),
        ("daily_type_counts", 1),
        ("block_weekly_features", 1),
        ("weekly_features", 0),
        ("predict_json_rows", 2),
    ],
)
def test_plans_avoid_python_udfs_and_excess_shuffles(
    spark, tiny_data, capsys, job, most_shuffles
):
    plan = get_explain_output(JOBS[job](spark, tiny_data), capsys)
    assert not re.search("Cartesian|NestedLoop|Python|Pandas|SinglePartition", plan)
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) <= most_shuffles


def test_series_smoothing_uses_one_vectorized_udf_and_no_shuffle(
    spark, tiny_data, capsys
):
    plan = get_explain_output(JOBS["smooth_weekly_series"](spark, tiny_data), capsys)
    assert re.findall(r"^\(\d+\) (\w*(?:Python|Exchange))", plan, re.MULTILINE) == [
        "ArrowEvalPython"
    ]
    assert plan.count("fit(counts") == 1


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, tiny_data, capsys):
    plan = get_explain_output(JOBS["suspect_ward_years"](spark, tiny_data), capsys)
    assert re.search(r"PushedFilters: .*In\(ward, \[0,28\]\)", plan)
    assert re.findall("ReadSchema: (.*)", plan) == [
        "struct<date_text:string,ward:int,crime_year:int>"
    ]


def test_timestamp_string_is_parsed_once_per_row(spark, tiny_data, capsys):
    assert (
        get_explain_output(JOBS["daily_type_counts"](spark, tiny_data), capsys).count(
            "RLIKE"
        )
        == 1
    )
