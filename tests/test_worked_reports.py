"""Tests for the crime report jobs, using six synthetic reports and hand-computed expected rows."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tests.building import append_input_file, format_export_timestamp
from wardcast.plans import forecasting, maps, preparation, profiling
from wardcast.sources.tables import read_table
from wardcast.sources.warehouse import Warehouse

# 1 January 2016 is a Friday, the 3rd a Sunday and the 19th a Tuesday.
FRIDAY = date(2016, 1, 1)
SUNDAY = date(2016, 1, 3)
TUESDAY = date(2016, 1, 19)
REPORTS = [
    {"date_text": "1/1/2016 12:05:00 AM", "ward": 1, "longitude": Decimal("-98.615")},
    {
        "date_text": format_export_timestamp(SUNDAY),
        "ward": 1,
        "primary_type": " theft ",
        "latitude": None,
    },
    {
        "date_text": format_export_timestamp(SUNDAY),
        "ward": 2,
        "primary_type": "ARSON",
        "latitude": Decimal(0),
    },
    {"date_text": format_export_timestamp(TUESDAY), "ward": 0},
    {
        "date_text": format_export_timestamp(date(2001, 6, 1)),
        "ward": None,
        "crime_year": 2001,
    },
    {"date_text": "unknown", "ward": 1},
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return append_input_file(tmp_path_factory.mktemp("reports"), "crimes", REPORTS)


def collect_row_set(df) -> set[tuple]:
    rows = df.collect()
    assert len(rows) == len(set(rows))
    return set(rows)


def test_profile_crimes(spark, folder):
    assert collect_row_set(profiling.profile_crimes(spark, folder)) == {
        ("all", 1, None, 6),
        *[("year", 1, "2001", 1), ("year", 2, "2016", 5)],
        *[
            ("ward", 1, None, 1),
            ("ward", 2, "0", 1),
            ("ward", 3, "1", 3),
            ("ward", 4, "2", 1),
        ],
        *[("type", 1, "THEFT", 5), ("type", 2, "ARSON", 1)],
    }


def test_filter_funnel(spark, folder):
    assert sorted(profiling.filter_funnel(spark, folder).collect()) == [
        (1, "loaded", 6, 0, 1),
        (2, "readable", 5, 1, 5 / 6),
        (3, "in_span", 4, 1, 4 / 6),
        (4, "has_ward", 3, 1, 3 / 6),
        (5, "top_type", 3, 0, 3 / 6),
        (6, "map_scope", 2, 1, 2 / 6),
        (7, "located", 1, 1, 1 / 6),
    ]


def test_hour_weekday_profile(spark, folder):
    profile = profiling.hour_weekday_profile(spark, folder)
    assert profile.count() == 2 * 168
    nonzero_rows = collect_row_set(profile.filter("n_records > 0"))
    assert nonzero_rows == {
        ("THEFT", 6, 0, 1, 0.5),
        ("THEFT", 1, 12, 1, 0.5),
        ("ARSON", 1, 12, 1, 1),
    }


def test_coordinate_quality(spark, folder):
    assert profiling.coordinate_quality(spark, folder).collect() == [
        (3, 1, 1, 1, FRIDAY, SUNDAY, 1, 2)
    ]


def test_column_quality_audit(spark, tmp_path):
    data_dir = append_input_file(
        tmp_path,
        "crime_feed",
        [{"iucr": "ÉÉÉÉ", "fbi_code": "    ", "ward": None}, {"beat": None}],
    )
    audit = {
        row[0]: row[1:]
        for row in profiling.column_quality_audit(spark, data_dir).collect()
    }
    assert len(audit) == 22
    assert (audit["iucr"], audit["fbi_code"]) == (
        (True, 0, 0, 0, 4, True),
        (True, 0, 1, 1, 4, False),
    )
    assert (audit["ward"], audit["beat"]) == (
        (False, 1, None, None, None, True),
        (True, 1, None, None, None, False),
    )


def test_kept_edge_weeks_are_complete_when_every_day_has_a_report(spark, tmp_path):
    start_dates = (
        date(2002, 4, 28),
        date(2002, 9, 29),
        date(2022, 10, 23),
        date(2023, 7, 9),
    )
    reports = [
        {"date_text": format_export_timestamp(start + timedelta(days))}
        for start in start_dates
        for days in range(14)
    ]
    weeks = profiling.kept_edge_weeks(
        spark, append_input_file(tmp_path, "crimes", reports)
    )
    assert sorted(
        weeks.select("yearweek", "edge", "n_records", "is_complete").collect()
    ) == [
        (200218, "start", 7, True),
        (200239, "start", 7, True),
        (202244, "end", 7, True),
        (202328, "end", 7, True),
    ]


def test_fact_and_dimension_tables(spark, folder, tmp_path):
    facts = (
        preparation.filter_crimes_to_grid(spark, folder, str(tmp_path))
        .orderBy("id_key")
        .collect()
    )
    assert [fact.id_key for fact in facts] == [1, 2, 3]
    assert facts[0][1:10] == (
        datetime(2016, 1, 1, 0, 5),
        FRIDAY,
        2016,
        1,
        "52",
        201552,
        0,
        1,
        "THEFT",
    )
    assert preparation.build_map_subset(spark, folder).collect() == facts[:1]

    warehouse = Warehouse(spark, tmp_path)
    types = {("THEFT", 5, 1, 5 / 6), ("ARSON", 1, 2, 1 / 6)}
    dates = {
        (FRIDAY, 1, 201552, None),
        (SUNDAY, 2, 201601, 1),
        (TUESDAY, 3, 201603, 15),
    }
    assert collect_row_set(warehouse.read("wards")) == {(1, 3, 1), (2, 1, 2)}
    assert (
        collect_row_set(warehouse.read("types"))
        == collect_row_set(preparation.top_crime_types(spark, folder))
        == types
    )
    assert (
        collect_row_set(warehouse.read("dates"))
        == collect_row_set(preparation.observed_calendar(spark, folder))
        == dates
    )


def test_daily_and_weekly_grids(spark, folder):
    cells = [
        (day, ward, crime_type)
        for day in (FRIDAY, SUNDAY, TUESDAY)
        for ward in (1, 2)
        for crime_type in ("ARSON", "THEFT")
    ]
    expected = {(*cell, grid_id) for grid_id, cell in enumerate(cells, 1)}
    assert collect_row_set(preparation.daily_grid(spark, folder)) == expected
    weekly = preparation.weekly_grid(spark, folder)
    assert (
        collect_row_set(weekly.select("week_date", "ward", "primary_type", "grid_id"))
        == expected
    )
    assert weekly.filter("grid_id = 1").first()[2:5] == (2016, 52, 201552)


def test_weekly_counts_and_panel_reconciliation(spark, folder):
    nonzero_cells = preparation.weekly_report_counts(spark, folder).select(
        "yearweek", "ward", "primary_type"
    )
    assert collect_row_set(nonzero_cells) == {
        (201552, 1, "THEFT"),
        (201601, 1, "THEFT"),
        (201601, 2, "ARSON"),
    }
    assert preparation.panel_reconciliation(spark, folder).collect() == [
        (3, 2, 2, 12, 9, 3, 3, 4, 2, True)
    ]


def test_full_calendar_features(spark, folder):
    features = preparation.full_calendar_features(spark, folder)
    by_week = {
        row.week_start: row[3:]
        for row in features.filter("ward = 1 AND primary_type = 'THEFT'").collect()
    }
    assert (len(by_week), features.count()) == (1106, 4 * 1106)
    assert by_week[date(2002, 5, 5)] == (0, 0, None, None, None)
    assert by_week[date(2015, 12, 27)] == (1, 1, 1, 0, 0.25)
    assert by_week[date(2016, 1, 10)] == (0, 0, -1, 0, 0.5)
    assert by_week[date(2017, 1, 1)] == (0, 0, 0, 1, 0)
    assert by_week[date(2023, 7, 9)] == (0, None, 0, 0, 0)


def test_map_density_cells(spark, folder):
    assert maps.map_density_cells(spark, folder).collect() == [
        (2016, "THEFT", 3625, -9862, 1, 1)
    ]


def test_seasonal_baseline_uses_weekday_mean_with_overall_mean_fallback(
    spark, tmp_path
):
    theft_counts = {
        date(2018, 10, day): n for day, n in {8: 1, 14: 8, 15: 3, 16: 2, 22: 1}.items()
    }
    reports = [
        {"date_text": format_export_timestamp(day), "primary_type": crime_type}
        for day, n in theft_counts.items()
        for crime_type in ["NARCOTICS", "WEAPONS VIOLATION", *["THEFT"] * n]
    ]
    forecasts = forecasting.seasonal_baseline_forecast(
        spark, append_input_file(tmp_path, "crimes", reports)
    )
    assert collect_row_set(
        forecasts.filter("primary_type = 'THEFT'").drop("primary_type")
    ) == {
        (date(2018, 10, 16), 2, 4, 2 / 2.5),
        (date(2018, 10, 22), 1, 2, 1 / 1.5),
    }


def test_imputes_missing_ward_from_nearest_geolocated_report(spark, tmp_path):
    def make_report(latitude, longitude, ward):
        return {
            "latitude": Decimal(latitude),
            "longitude": Decimal(longitude),
            "ward": ward,
        }

    donors = [
        make_report("40.3", "-90", 1),
        make_report("40", "-90.4", 2),
        make_report("40", "-89.6", 3),
        make_report("40.3", "-90", 4),
    ]
    missing_ward = [
        make_report("40", "-90", 0),
        make_report("40", "-89.999999999", None),
        make_report("99.3", "-90", 0),
        make_report("0", "0", 0),
    ]
    data_dir = append_input_file(tmp_path, "crimes", donors + missing_ward)
    assert sorted(maps.recover_missing_wards(spark, data_dir, data_dir).collect()) == [
        (5, 2, 2, pytest.approx(0.2)),
        (6, 3, 3, pytest.approx(0.2)),
        (7, 1, 1, pytest.approx(59)),
        (8, None, None, None),
    ]
    assert [
        row.ward for row in sorted(read_table(spark, data_dir, "crimes").collect())
    ] == [1, 2, 3, 4, 2, 3, 1, 0]
