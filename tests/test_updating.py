"""Test that incremental updates are idempotent and independent of how the feed is batched."""

import pytest

from tests.building import append_input_file, table
from tests.comparing import assert_matches_reference_sql, assert_same_rows
from tests.hostile import generate_edge_case_tables
from wardcast.plans.model_catalog import delete_model
from wardcast.plans.updating import merge_revised_reports, refresh_weekly_counts
from wardcast.sources import ledger
from wardcast.sources.tables import read_table
from wardcast.sources.warehouse import Warehouse


@pytest.mark.parametrize(
    ("job", "stored"),
    [
        (merge_revised_reports, "current_reports"),
        (refresh_weekly_counts, "weekly_counts"),
    ],
)
def test_incremental_updates_match_full_rebuild(spark, tmp_path, job, stored):
    tables = generate_edge_case_tables()
    data_dir = append_input_file(tmp_path / "data", "crimes", tables["crimes"])
    incremental = Warehouse(spark, tmp_path / "updated")
    rebuilt = Warehouse(spark, tmp_path / "rebuilt")
    for batch in (tables["crime_feed"][:400], tables["crime_feed"][400:], []):
        append_input_file(data_dir, "crime_feed", batch)
        assert_matches_reference_sql(
            job(spark, data_dir, incremental.root), job.__name__, data_dir
        )
    job(spark, data_dir, rebuilt.root)
    assert_same_rows(
        read_table(spark, incremental.root, stored),
        read_table(spark, rebuilt.root, stored),
    )


def test_merge_replaces_report_only_if_revision_is_at_least_as_recent(spark, tmp_path):
    timestamps = {
        1: "03/10/2016 08:59:59 AM",
        2: "3/10/2016 9:0:0 am",
        3: "03/10/2016 01:00:00 PM",
        4: None,
        5: None,
    }
    append_input_file(
        tmp_path, "crimes", [{"updated_on": "03/10/2016 09:00:00 AM"}] * 4
    )
    append_input_file(
        tmp_path,
        "crime_feed",
        [{"crime_id": key, "updated_on": ts} for key, ts in timestamps.items()],
    )
    merged_df = merge_revised_reports(spark, str(tmp_path)).select(
        "crime_id", "origin", "is_new"
    )
    assert sorted(merged_df.collect()) == [
        (1, "crimes", False),
        (2, "crime_feed", False),
        (3, "crime_feed", False),
        (4, "crimes", False),
        (5, "crime_feed", True),
    ]


def test_upsert_rewrites_only_affected_key_ranges(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(ledger, "BYTES_PER_RANGE", 40_000)
    append_input_file(tmp_path, "crimes", [{}] * 20_000)
    data_dir = append_input_file(
        tmp_path, "crime_feed", [{"crime_id": key} for key in range(1, 20_000, 1000)]
    )
    files_before = set(merge_revised_reports(spark, data_dir, data_dir).inputFiles())
    monkeypatch.undo()
    append_input_file(
        tmp_path,
        "crime_feed",
        [{"delivery_id": 100 + key, "crime_id": key} for key in (5, 90_000)],
    )
    merged_df = merge_revised_reports(spark, data_dir, data_dir)
    files_after = set(merged_df.inputFiles())
    assert (
        len(files_before) > 4
        and len(files_before - files_after) == len(files_after - files_before) == 2
    )
    assert_matches_reference_sql(merged_df, "merge_revised_reports", data_dir)
    assert (
        set(merge_revised_reports(spark, data_dir, data_dir).inputFiles())
        == files_after
    )


def test_large_key_range_from_single_partition_is_written_by_multiple_tasks(
    spark, spark_setting, tmp_path
):
    spark_setting("spark.sql.shuffle.partitions", 64)
    spark_setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    spark_setting("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    df = spark.range(40_000, numPartitions=1).selectExpr(
        "id", "md5(string(id)) AS text"
    )
    texts_ledger = ledger.Ledger(
        Warehouse(spark, tmp_path), "texts", "id bigint, text string", ["id"]
    )
    texts_ledger.start_over(0, df, df, 2 * ledger.BYTES_PER_RANGE, {})
    stored_df = spark.read.parquet(*texts_ledger.paths())
    rows_per_file = [
        n_rows
        for _, n_rows in stored_df.groupBy("_metadata.file_path").count().collect()
    ]
    assert len(texts_ledger.paths()) == 2 and max(rows_per_file) < 5000
    assert len(rows_per_file) <= 2 * ledger.SLICES_PER_RANGE
    assert_same_rows(stored_df, df)


def test_new_base_load_rebuilds_stored_table(spark, tmp_path):
    data_dir = append_input_file(tmp_path, "crime_feed", [{"crime_id": 1}])
    for key in (7, 1):
        append_input_file(tmp_path, "crimes", [{"id_key": key, "crime_id": key}])
        assert_matches_reference_sql(
            merge_revised_reports(spark, data_dir, data_dir),
            "merge_revised_reports",
            data_dir,
        )


def test_delete_model_is_idempotent_and_preserves_other_models(spark, tmp_path):
    models = generate_edge_case_tables()["model_catalog"]
    data_dir = append_input_file(tmp_path / "data", "model_catalog", models)
    warehouse = Warehouse(spark, tmp_path / "output")
    for model_id in (7, 7, 12345):
        delete_model(spark, data_dir, warehouse.root, model_id)
    input_catalog = table("model_catalog", models)
    assert_same_rows(
        warehouse.read("model_catalog"),
        input_catalog.filter(input_catalog["model_id"].to_numpy() != 7),
    )
