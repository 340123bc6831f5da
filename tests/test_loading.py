"""Tests for loading the CSV export. All lines are synthetic, and some are intentionally malformed."""

import csv
import gzip
import logging
import random
from decimal import Decimal
from pathlib import Path

import pytest

from tests.building import HEADER, append_input_file, make_csv_line, read_input_table
from tests.comparing import assert_same_rows
from wardcast import cli
from wardcast.plans.loading import (
    csv_reject_report,
    load_crimes_csv,
    propose_csv_schema,
)
from wardcast.plans.profiling import describe_tables
from wardcast.sources.schemas import EXPORT_FIELDS
from wardcast.sources.tables import read_table
from wardcast.sources.warehouse import Warehouse


def write_csv_export(data_dir, *lines):
    return append_input_file(
        data_dir, "crime_lines", [{"line_text": text} for text in (HEADER, *lines)]
    )


def test_reports_round_trip_through_csv_files(spark, tiny_data, tmp_path):
    reports = read_input_table(tiny_data, "crimes").drop_columns("id_key")
    rows = reports.to_pylist()
    plain_lines = [HEADER, *[make_csv_line(**row) for row in rows[::2]]]
    quoted_lines = [
        HEADER,
        *[make_csv_line(csv.QUOTE_ALL, **row) for row in rows[1::2]],
        "",
    ]
    (tmp_path / "plain.csv").write_bytes("\n".join(plain_lines).encode())
    (tmp_path / "quoted.csv.gz").write_bytes(
        gzip.compress("\r\n".join(quoted_lines).encode())
    )
    # An empty string in a required column becomes an empty CSV field, so the line must be rejected.
    is_complete = [
        all(row[field.name] != "" for field in EXPORT_FIELDS if field.required)
        for row in rows
    ]
    assert_same_rows(
        load_crimes_csv(spark, str(tmp_path)).drop("id_key"),
        reports.filter(is_complete),
    )
    reasons = [
        line.reason for line in csv_reject_report(spark, str(tmp_path)).collect()
    ]
    assert reasons == ["required_empty"] * is_complete.count(False)


def test_special_characters_round_trip_through_csv_quoting(spark, tmp_path):
    random_choice = random.Random(0).choice
    texts = [
        "".join(random_choice("a ,\"'\\#\r\t\0é\uffff") for _ in range(length))
        for length in [1, 2, 3, 4] * 500
    ]
    lines = [
        make_csv_line(
            random_choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
            iucr=text,
            location_text=text,
        )
        for text in texts
    ]
    loaded_df = load_crimes_csv(spark, write_csv_export(tmp_path, *lines)).select(
        "iucr", "location_text"
    )
    assert sorted(loaded_df.collect()) == sorted(zip(texts, texts))


def test_line_numbers_are_preserved_across_file_splits(spark, spark_setting, tmp_path):
    spark_setting("spark.sql.files.maxPartitionBytes", 1000)
    path = tmp_path / "export.csv"
    path.write_text("".join(f"{line_no}\n" for line_no in range(1, 3001)))
    lines = read_table(spark, str(path), "crime_lines").collect()
    assert sorted((line.line_no, line.line_text) for line in lines) == [
        (n, str(n)) for n in range(1, 3001)
    ]
    assert len({line.line_id for line in lines}) == 3000


@pytest.mark.parametrize(
    "job", [load_crimes_csv, csv_reject_report, propose_csv_schema]
)
def test_csv_jobs_leave_session_config_unchanged(spark, tmp_path, job):
    (tmp_path / "export.csv").write_text(f"{HEADER}\n{make_csv_line()}\njunk\n")
    spark.conf.unset("spark.sql.files.minPartitionNum")
    original_conf = spark.conf.getAll
    assert job(spark, str(tmp_path)).count() > 0
    assert spark.conf.getAll == original_conf


def test_line_numbering_raises_if_file_splits_change_between_passes(
    spark, spark_setting, tmp_path
):
    (tmp_path / "export.csv").write_text("line\n" * 3000)
    lines_df = read_table(spark, str(tmp_path), "crime_lines")
    spark_setting("spark.sql.files.maxPartitionBytes", 1000)
    with pytest.raises(Exception, match="changed while they were read"):
        lines_df.collect()


@pytest.mark.parametrize(
    ("line", "reason"),
    [
        (make_csv_line()[:-1], "quotes"),
        (make_csv_line() + ",", "field_count"),
        ("," * 30_000, "field_count"),
        (make_csv_line(iucr="", beat="x"), "required_empty"),
        (make_csv_line(beat=2**31), "required_number"),
        (HEADER, "required_number"),
    ],
    ids=lambda value: value[:15],
)
def test_reject_reason_is_first_failed_validation(spark, tmp_path, line, reason):
    rejected_df = csv_reject_report(
        spark, write_csv_export(tmp_path, make_csv_line(), "", line)
    )
    assert rejected_df.select("line_no", "reason", "line_text").collect() == [
        (4, reason, line)
    ]


def test_invalid_optional_field_becomes_null_and_text_is_not_truncated(spark, tmp_path):
    long_text = ' x,"' * 20_000
    line = make_csv_line(
        ward="-3", latitude="36.1234567895", longitude="-100.5", block_name=long_text
    )
    loaded_df = load_crimes_csv(spark, write_csv_export(tmp_path, line)).select(
        "ward", "latitude", "longitude", "block_name"
    )
    assert loaded_df.collect() == [(None, Decimal("36.123456790"), None, long_text)]


def test_parsing_is_independent_of_line_length(spark, tmp_path):
    lines = [
        make_csv_line(block_name="x" * n).replace("SIMPLE", '"SIMPLE, SMALL" ')
        for n in (1, 21_000, 2_000_000)
    ]
    loaded_df = load_crimes_csv(spark, write_csv_export(tmp_path, *lines))
    assert [row.offence_description for row in loaded_df.collect()] == [
        '"SIMPLE, SMALL" '
    ] * 3


def test_missing_numbers_can_be_loaded_as_zero(spark, tmp_path):
    data_dir = write_csv_export(
        tmp_path, make_csv_line(ward=None, latitude="?", case_number=None)
    )
    cli.main(
        ["load_crimes_csv", data_dir, "--output-dir", data_dir, "--zero-for-missing"]
    )
    assert read_table(spark, data_dir, "crimes").select(
        "ward", "latitude", "case_number"
    ).collect() == [(0, 0, None)]


def test_duplicate_lines_get_unique_keys_and_reload_overwrites(spark, tmp_path):
    data_dir = write_csv_export(tmp_path, *[make_csv_line()] * 200, "junk")
    for _ in range(2):
        load_crimes_csv(spark, data_dir, data_dir)
    warehouse = Warehouse(spark, data_dir)
    keys = [row.id_key for row in warehouse.read("crimes").collect()]
    assert len(keys) == len(set(keys)) == 200 and min(keys) > 0
    assert warehouse.read("rejected_lines").count() == 1


def test_dry_run_logs_valid_spark_ddl(spark, tmp_path, caplog):
    caplog.set_level(logging.INFO, "wardcast")
    propose_csv_schema(
        spark, write_csv_export(tmp_path, make_csv_line(), make_csv_line(ward=None))
    )
    ddl = caplog.messages[-1].split("\n", 1)[1]
    assert "`ID` BIGINT NOT NULL" in ddl and "`Ward` BIGINT," in ddl
    assert "CreateDataSourceTable" in spark.sql(f"EXPLAIN {ddl}").first()[0]
    assert [path.name for path in tmp_path.iterdir()] == ["crime_lines.parquet"]


def test_describe_tables_profiles_every_column(spark, small_or_hostile_data):
    data_dir = small_or_hostile_data
    profiles = describe_tables(spark, data_dir).collect()
    tables = {
        name: read_input_table(data_dir, name)
        for name in {row.table_name for row in profiles}
    }
    assert set(tables) == {path.stem for path in Path(data_dir).glob("*.parquet")}
    assert sorted(
        (row.table_name, row.column_no, row.column_name, row.n_rows, row.n_null)
        for row in profiles
    ) == [
        (name, column_no, column, table.num_rows, table[column].null_count)
        for name, table in sorted(tables.items())
        for column_no, column in enumerate(table.column_names, 1)
    ]
