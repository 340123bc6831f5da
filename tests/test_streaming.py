"""Test that streaming results match batch results regardless of arrival order, batch size and restarts."""

import pytest
from pyspark.errors import StreamingQueryException

from tests.building import (
    HEADER,
    append_input_file,
    append_shuffled_files,
    make_csv_line,
    make_dataframe,
    table,
)
from tests.comparing import assert_matches_reference_sql, assert_same_rows
from tests.hostile import generate_edge_case_tables
from wardcast.jobs import JOBS
from wardcast.sources import ledger
from wardcast.sources.tables import read_all_tables, read_table
from wardcast.sources.warehouse import Warehouse
from wardcast.streaming.arrivals import stream_csv_ingest
from wardcast.streaming.counts import stream_weekly_counts
from wardcast.streaming.predictions import stream_error_monitor

STREAMED_TABLES = {
    "stream_csv_ingest": "crime_lines",
    "stream_latest_reports": "crime_feed",
    "stream_report_delays": "crime_feed",
    "stream_weekly_counts": "crime_feed",
    "stream_weekly_features": "crime_feed",
    "stream_daily_pivot": "crime_feed",
    "stream_score_requests": "prediction_requests",
    "stream_error_monitor": "weekly_predictions",
}


@pytest.mark.parametrize(("job", "streamed"), STREAMED_TABLES.items())
def test_stream_recovers_from_mid_batch_failure_without_loss_or_duplicates(
    spark, monkeypatch, tmp_path, job, streamed
):
    monkeypatch.setattr(ledger, "PARTS_PER_SNAPSHOT", 2)
    monkeypatch.setattr(ledger, "BYTES_PER_RANGE", 3000)
    tables = generate_edge_case_tables()
    rows = table(streamed, tables[streamed])
    data_dir = append_input_file(
        tmp_path / "data", "model_catalog", tables["model_catalog"]
    )
    original_publish = Warehouse.publish

    def run_stream():
        return JOBS[job](spark, data_dir, str(tmp_path / "output"), files_per_batch=1)

    def publish_then_fail(warehouse, version, note):
        original_publish(warehouse, version, note)
        if note["batch_no"] == 1:
            raise RuntimeError("stopped")

    append_shuffled_files(data_dir, streamed, rows[100:])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(Warehouse, "publish", publish_then_fail)
        run_stream()
    assert_matches_reference_sql(run_stream(), job, data_dir)
    append_input_file(data_dir, streamed, rows[:100])
    assert_matches_reference_sql(run_stream(), job, data_dir)
    assert_matches_reference_sql(run_stream(), job, data_dir)


def test_newer_revision_updates_ward_and_stale_revision_is_ignored(spark, tmp_path):
    ward_counts = []
    for delivery_id, ward in ((2, 5), (4, 6), (3, 7), (4, 6), (5, 0)):
        data_dir = append_input_file(
            tmp_path, "crime_feed", [{"delivery_id": delivery_id, "ward": ward}]
        )
        ward_counts.append(
            stream_weekly_counts(spark, data_dir, data_dir)
            .select("ward", "n_current")
            .collect()
        )
    assert ward_counts == [[(5, 1)], [(6, 1)], [(6, 1)], [(6, 1)], []]


def test_stream_with_reset_checkpoint_cannot_write_to_existing_table(spark, tmp_path):
    def open_ledger():
        return ledger.Ledger(Warehouse(spark, tmp_path), "numbers", "id bigint")

    for batch_id in (0, 1, 1):
        open_ledger().add(batch_id, spark.range(3))
    with pytest.raises(RuntimeError, match="checkpoint"):
        open_ledger().add(0, spark.range(3))
    assert open_ledger().read().count() == 6


@pytest.mark.parametrize("job", [stream_csv_ingest, stream_weekly_counts])
def test_missing_input_raises_file_not_found(spark, tmp_path, job):
    with pytest.raises(FileNotFoundError):
        job(spark, str(tmp_path / "mistyped"))


def test_csv_files_are_ingested_exactly_once(spark, tmp_path):
    for file_name in ("monday.csv", "tuesday.csv"):
        (tmp_path / file_name).write_text(
            "\n".join([HEADER, make_csv_line(), "made-up junk", make_csv_line()])
        )
        ingest_counts_df = stream_csv_ingest(spark, str(tmp_path), str(tmp_path))
    assert ingest_counts_df.drop("file_name").collect() == [(2, 1, 1), (2, 1, 1)]
    tables = read_all_tables(spark, str(tmp_path))
    assert (tables["ingested_reports"].count(), tables["ingest_rejects"].count()) == (
        4,
        2,
    )
    assert_same_rows(tables["ingest_tally"], ingest_counts_df)
    assert tables["ingest_rejects"].select("line_id").distinct().count() == 2
    assert (
        read_table(spark, str(tmp_path), "crimes").select("id_key").distinct().count()
        == 4
    )
    assert JOBS["filter_crimes_to_grid"](spark, str(tmp_path)).count() == 4


def test_stream_reads_published_table_and_resets_when_it_is_replaced(spark, tmp_path):
    data_dir = append_input_file(tmp_path, "weekly_predictions", [{"model_id": 9}])
    for n_rows in (2, 3):
        Warehouse(spark, data_dir).replace(
            "weekly_predictions",
            make_dataframe(spark, "weekly_predictions", [{}] * n_rows),
        )
        assert stream_error_monitor(spark, data_dir, data_dir).select(
            "model_id", "n_scored"
        ).collect() == [(1, n_rows)]


def test_batch_upsert_reads_and_rewrites_only_affected_key_ranges(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(ledger, "PARTS_PER_SNAPSHOT", 1)
    monkeypatch.setattr(ledger, "BYTES_PER_RANGE", 20_000)
    sums_ledger = ledger.Ledger(
        Warehouse(spark, tmp_path),
        "sums",
        "id bigint, n bigint",
        ["id"],
        ledger.build_sum_expressions("n"),
    )
    sums_ledger.add(0, spark.range(30_000).selectExpr("id * id AS id", "1L AS n"))
    paths_before = set(sums_ledger.paths())
    batch_df = spark.createDataFrame([(4, 1), (2**62, 1)], "id bigint, n bigint")
    affected_ranges = sums_ledger.touched_ranges(1, batch_df)
    assert len(paths_before) > 6 and len(affected_ranges) == 2
    assert sums_ledger.read(ranges=affected_ranges).count() < 10_000
    assert sums_ledger.earlier_rows(1, batch_df).collect() == [(4, 1)]
    sums_ledger.add(1, batch_df)
    assert (
        len(paths_before - set(sums_ledger.paths()))
        == len(set(sums_ledger.paths()) - paths_before)
        == 2
    )
    assert dict(sums_ledger.read().groupBy("n").count().collect()) == {1: 30_000, 2: 1}
