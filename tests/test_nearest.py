"""Tests for the exactness and shuffle volume of the nearest-neighbour ward search. All coordinates are synthetic."""

import math
import random
from decimal import Decimal

import pytest

from tests.building import make_dataframe
from tests.shuffles import counting_shuffles
from wardcast.operators import joins
from wardcast.operators.nearest import find_nearest_wards


def make_report_at_offset(
    north: int, west: int, ward: int | None, **overrides: object
) -> dict:
    """Build a report offset north and west of a fixed origin, in units of 0.0001 degrees."""
    return {
        "latitude": 40 + Decimal(north) / 10_000,
        "longitude": -90 - Decimal(west) / 10_000,
        "ward": ward,
    } | overrides


@pytest.mark.parametrize("max_broadcast_rows", [joins.MAX_BROADCAST_ROWS, 100])
def test_search_matches_brute_force_with_bounded_shuffle(
    spark, monkeypatch, max_broadcast_rows
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    rng = random.Random(0)
    points = [(10 * rng.randrange(200), 20 * rng.randrange(200)) for _ in range(3000)]
    donors = list(enumerate(points[:1500], 1))
    recipients = list(enumerate(points[1500:], 1501))
    rows = [make_report_at_offset(*point, ward=id_key) for id_key, point in donors] + [
        make_report_at_offset(*point, ward=0) for _, point in recipients
    ]

    def find_nearest_brute_force(id_key, north, west):
        squared_distance, donor_id = min(
            ((north - y) ** 2 + ((west - x) / 2) ** 2, donor_id)
            for donor_id, (y, x) in donors
        )
        return (
            id_key,
            donor_id,
            donor_id,
            pytest.approx(math.sqrt(squared_distance) / 10_000),
        )

    with counting_shuffles(spark) as shuffle_metrics:
        actual = find_nearest_wards(make_dataframe(spark, "crimes", rows)).collect()
    assert sorted(actual) == [
        find_nearest_brute_force(id_key, *point) for id_key, point in recipients
    ]
    assert 0 < shuffle_metrics.n_bytes < 500 * len(rows)


def test_exact_coordinate_matches_shuffle_once_and_skip_search(spark):
    rows = [make_report_at_offset(n, n, ward) for n in range(200) for ward in (0, 7, 8)]
    with counting_shuffles(spark) as shuffle_metrics:
        actual = find_nearest_wards(make_dataframe(spark, "crimes", rows)).collect()
    assert sorted(actual) == [
        (id_key, id_key + 1, 7, 0.0) for id_key in range(1, len(rows), 3)
    ]
    assert 0 < shuffle_metrics.n_rows < len(rows)


def test_preserves_rows_with_duplicate_ids_null_ids_or_partial_coordinates(spark):
    donors = [make_report_at_offset(0, 0, 5, id_key=9)] * 2 + [
        make_report_at_offset(9000, 0, 6, id_key=None),
        make_report_at_offset(1000, 0, 7, id_key=8, longitude=None),
    ]
    recipients = [
        *[make_report_at_offset(0, 0, None, id_key=1)] * 2,
        make_report_at_offset(1000, 0, 0, id_key=1),
        make_report_at_offset(0, 0, 0, id_key=None),
        make_report_at_offset(9000, 0, 0, id_key=2),
        make_report_at_offset(0, 0, 0, id_key=3, latitude=None),
    ]
    actual = (
        find_nearest_wards(make_dataframe(spark, "crimes", donors + recipients))
        .orderBy("id_key", "distance")
        .collect()
    )
    assert actual == [
        (None, 9, 5, 0.0),
        (1, 9, 5, 0.0),
        (1, 9, 5, 0.0),
        (1, 9, 5, pytest.approx(0.1)),
        (2, None, None, 0.0),
        (3, None, None, None),
    ]


@pytest.mark.parametrize(
    ("wards", "expected"), [([], []), ([4], []), ([0], [(1, None, None, None)])]
)
def test_imputation_requires_both_a_donor_and_a_missing_ward(spark, wards, expected):
    assert (
        find_nearest_wards(
            make_dataframe(
                spark, "crimes", [make_report_at_offset(0, 0, ward) for ward in wards]
            )
        ).collect()
        == expected
    )
