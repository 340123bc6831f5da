"""Test that weekly block features shuffle reports once and pre-aggregate hot keys. All reports are synthetic."""

from datetime import date, timedelta

import pytest

from tests.building import append_input_file, format_export_timestamp
from tests.comparing import assert_matches_reference_sql
from tests.shuffles import counting_shuffles
from wardcast import settings
from wardcast.operators import panel
from wardcast.plans.preparation import block_weekly_features

SUNDAY = date(2016, 3, 6)
N_BUSY = 3 * panel.HOT_SERIES_REPORTS


def report(block_name: str | None, report_date: date, **overrides: object) -> dict:
    return {
        "block_name": block_name,
        "date_text": format_export_timestamp(report_date),
    } | overrides


@pytest.mark.parametrize(
    ("busy_block", "n_busy"), [("BUSY ST", 0), ("BUSY ST", N_BUSY), (None, N_BUSY)]
)
def test_shuffles_sparse_blocks_once_and_preaggregates_hot_keys(
    spark, tmp_path, busy_block, n_busy
):
    sparse_reports = [
        report(f"{n % 250} ELM ST", SUNDAY + timedelta(days=n // 30))
        for n in range(1000)
    ]
    hot_key_reports = [
        report(busy_block, SUNDAY + timedelta(days=n % 30)) for n in range(n_busy)
    ]
    data_dir = append_input_file(tmp_path, "crimes", sparse_reports + hot_key_reports)
    with counting_shuffles(spark) as shuffle_metrics:
        features_df = block_weekly_features(spark, data_dir)
        assert (
            sum(row.n_current for row in features_df.collect())
            == len(sparse_reports) + n_busy
        )
    assert len(sparse_reports) <= shuffle_metrics.n_rows < 1.1 * len(sparse_reports)
    if busy_block:
        assert_matches_reference_sql(features_df, "block_weekly_features", data_dir)


@pytest.mark.parametrize(("n", "max_busy_series"), [(3, 1), (N_BUSY, 1), (N_BUSY, 0)])
def test_counts_edge_case_rows_consistently_regardless_of_skew(
    spark, tmp_path, monkeypatch, n, max_busy_series
):
    monkeypatch.setattr(panel, "MAX_BUSY_SERIES", max_busy_series)
    reports = [
        *[report(None, SUNDAY)] * n,
        report(None, SUNDAY + timedelta(days=13)),
        report(None, SUNDAY + timedelta(days=21)),
        *[report(" elm st", settings.FIRST_DATE, id_key=1)] * 2,
        report("ELM ST", settings.LAST_DATE, id_key=None),
        report("ELM ST", SUNDAY, date_text=None),
        report("ELM ST", SUNDAY, ward=None),
    ]
    features_df = block_weekly_features(
        spark, append_input_file(tmp_path, "crimes", reports)
    )
    assert sorted(features_df.collect()) == [
        (date(2002, 5, 5), 28, "ELM ST", "THEFT", None, 2, 0, None),
        (date(2016, 3, 6), 28, None, "THEFT", 0, n, 1, n),
        (date(2016, 3, 13), 28, None, "THEFT", n, 1, 0, 1 - n),
        (date(2016, 3, 27), 28, None, "THEFT", 0, 1, 0, 1),
        (date(2023, 7, 9), 28, "ELM ST", "THEFT", 0, 1, None, 1),
    ]


def test_empty_input_produces_no_features(spark, tmp_path):
    assert (
        block_weekly_features(
            spark, append_input_file(tmp_path, "crimes", [])
        ).collect()
        == []
    )
