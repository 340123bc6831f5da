"""Test that warehouse tables are replaced atomically."""

import json
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from wardcast.operators.checks import DataQualityError, require_equal
from wardcast.plans.publishing import publish_dashboard_tables
from wardcast.runtime import get_shared_folder
from wardcast.sources import files
from wardcast.sources.warehouse import Warehouse


@pytest.fixture
def warehouse(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    warehouse.replace("numbers", spark.range(3))
    return warehouse


def numbers(warehouse):
    return sorted(row.id for row in warehouse.read("numbers").collect())


def test_table_can_be_replaced_by_query_that_reads_it(warehouse):
    previous_path = warehouse.current("numbers").path
    warehouse.replace("numbers", warehouse.read("numbers").filter("id > 0"))
    assert numbers(warehouse) == [1, 2]
    assert warehouse.superseded("numbers") == [previous_path]


def test_failed_write_preserves_previous_version(spark, warehouse):
    failing_df = spark.range(100).select(
        F.when(F.col("id") < 99, F.col("id")).otherwise(F.raise_error("disk full"))
    )
    with pytest.raises(Exception, match="disk full"):
        warehouse.replace("numbers", failing_df.toDF("id"))
    assert numbers(warehouse) == [0, 1, 2]


def test_failed_quality_check_publishes_no_tables(spark, warehouse):
    with pytest.raises(DataQualityError):
        warehouse.replace_all(
            {"numbers": spark.range(5), "others": spark.range(1)},
            lambda staged_tables: require_equal(
                "rows", staged_tables["others"].count(), 2
            ),
        )
    assert numbers(warehouse) == [0, 1, 2]
    assert warehouse.tables() == ["numbers"]


@pytest.mark.parametrize("n_files_written", range(4))
def test_interrupted_multi_table_write_preserves_all_previous_versions(
    spark, monkeypatch, tmp_path, n_files_written
):
    warehouse = Warehouse(spark, tmp_path)
    table_names = ("a", "b", "c")
    original_write_file = files.write_file
    remaining_writes = iter(range(n_files_written))

    def write_tables(start_id):
        table_name_col = F.lit(list(table_names))[F.col("id") % 3]
        warehouse.replace_split(
            spark.range(start_id, start_id + 3),
            table_name_col,
            dict.fromkeys(table_names, ["id"]),
        )

    def write_or_fail(*args):
        if next(remaining_writes, None) is None:
            raise RuntimeError("stopped")
        original_write_file(*args)

    write_tables(0)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(files, "write_file", write_or_fail)
        write_tables(3)
    assert [warehouse.read(name).first().id for name in table_names] == [0, 1, 2]
    write_tables(6)
    assert [warehouse.read(name).first().id for name in table_names] == [6, 7, 8]


def test_concurrent_write_conflict_fails_later_commit(spark, warehouse):
    with pytest.raises(RuntimeError, match="another job"):
        warehouse.replace(
            "numbers",
            spark.range(5),
            check=lambda _: warehouse.replace("numbers", spark.range(1)),
        )
    assert numbers(warehouse) == [0]


def test_catalog_points_to_latest_published_dashboard_tables(
    spark, tiny_data, small_data, tmp_path
):
    for data_dir in (tiny_data, small_data):
        row_counts = dict(
            publish_dashboard_tables(
                spark, data_dir, str(tmp_path), "dashboards"
            ).collect()
        )
        assert {
            name: spark.table(f"dashboards.{name}").count() for name in row_counts
        } == row_counts


def test_dropped_table_is_unavailable_until_recreated(spark, warehouse):
    warehouse.drop("numbers")
    warehouse.drop("never_written")
    assert warehouse.tables() == []
    with pytest.raises(LookupError):
        warehouse.read("numbers")
    warehouse.replace("numbers", spark.range(0))
    assert numbers(warehouse) == []


def test_reports_are_written_as_json(warehouse, tmp_path):
    warehouse.report("load", n_loaded=3)
    assert [
        json.loads(path.read_text()) for path in tmp_path.glob("_reports/load-*.json")
    ] == [{"n_loaded": 3}]


def test_default_root_is_unique_path_in_shared_folder(spark):
    first, second = Warehouse(spark), Warehouse(spark)
    assert first.root != second.root
    assert first.root.startswith(get_shared_folder(spark))


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
