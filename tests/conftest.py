"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from tests.building import append_input_file
from tests.hostile import generate_edge_case_tables
from wardcast.runtime import build_session


def get_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    config = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("spark-warehouse")),
        # Use a time zone with daylight saving time to expose unintended time zone dependencies.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", config)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tiny_data():
    """Return the path to a sparse dataset in which some days and weeks have no reports."""
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def small_data():
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def medium_data():
    return get_data_dir("sf0.1")


@pytest.fixture(scope="session", params=["tiny_data", "small_data", "medium_data"])
def any_data(request):
    """Parametrize over all scale factors, for invariants that must hold regardless of training data size."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def hostile_data(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("hostile")
    for name, rows in generate_edge_case_tables().items():
        append_input_file(data_dir, name, rows)
    return str(data_dir)


@pytest.fixture(params=["tiny_data", "small_data", "medium_data", "hostile_data"])
def any_or_hostile_data(request):
    """Parametrize over all scale factors and the edge-case data, for invariants that need no learnable signal."""
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["small_data", "hostile_data"])
def small_or_hostile_data(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def spark_setting(spark):
    """Yield a function that overrides Spark config values, and restore the originals on teardown."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
