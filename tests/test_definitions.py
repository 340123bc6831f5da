"""Test that every job with a reference SQL query matches its output on typical and edge-case input."""

import pytest

from tests.building import append_input_file
from tests.comparing import assert_matches_reference_sql
from wardcast.definitions import SQL_FILES
from wardcast.jobs import JOBS
from wardcast.sources.schemas import TABLE_SCHEMAS

DEFINED_JOBS = [name for name in JOBS if name in SQL_FILES]


@pytest.fixture(scope="module")
def empty_data(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("empty")
    for table_name in TABLE_SCHEMAS:
        append_input_file(input_dir, table_name, [])
    return str(input_dir)


@pytest.fixture(params=["small_data", "hostile_data", "empty_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("job", DEFINED_JOBS)
def test_job_matches_reference_sql(spark, data_dir, job):
    assert_matches_reference_sql(JOBS[job](spark, data_dir), job, data_dir)


def test_loaded_reports_match_reference_sql_excluding_id_key(spark, data_dir):
    assert_matches_reference_sql(
        JOBS["load_crimes_csv"](spark, data_dir).drop("id_key"),
        "loaded_reports",
        data_dir,
    )


def test_row_inputs_match_reference_sql_excluding_pretty_printed_column(
    spark, data_dir
):
    compact_df = JOBS["build_row_inputs"](spark, data_dir).drop("row_input_pretty")
    assert_matches_reference_sql(compact_df, "compact_row_inputs", data_dir)


@pytest.mark.parametrize("job", [name for name in JOBS if name not in SQL_FILES])
def test_jobs_without_reference_sql_run_on_empty_tables(spark, empty_data, job):
    JOBS[job](spark, empty_data).collect()


def test_reference_comparison_detects_mismatch(spark, small_data):
    scores_df = JOBS["regression_scores"](spark, small_data)
    with pytest.raises(AssertionError):
        assert_matches_reference_sql(
            scores_df.withColumn("rmse", scores_df.rmse * 1.000001),
            "regression_scores",
            small_data,
        )
