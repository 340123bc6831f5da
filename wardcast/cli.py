"""CLI with one subcommand per job, generated from the job's signature, plus one for ad hoc SQL."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardcast.jobs import JOBS
from wardcast.runtime import build_session
from wardcast.sources.tables import read_all_tables


def sql(
    spark: SparkSession, data_dir: str, statement: str, values: Sequence[str] = ()
) -> DataFrame:
    """Run a Spark SQL statement against the tables in a data directory.

    Each entry in ``values`` has the form name=text and binds the named parameter :name.
    """
    for table_name, df in read_all_tables(spark, data_dir).items():
        df.createOrReplaceTempView(table_name)
    return spark.sql(statement, args=dict(value.split("=", 1) for value in values))


def _add_command(subparsers, name: str, job: Callable[..., DataFrame]) -> None:
    description = inspect.getdoc(job).replace("``", "")
    subparser = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    subparser.set_defaults(job=job)
    for parameter in list(inspect.signature(job).parameters.values())[1:]:
        # For ``int | None`` or ``Sequence[int]``, the first type argument is the scalar type.
        value_type = (typing.get_args(parameter.annotation) or [parameter.annotation])[
            0
        ]
        option = f"--{parameter.name.replace('_', '-')}"
        if parameter.default is parameter.empty:
            subparser.add_argument(parameter.name, type=value_type)
        elif value_type is bool:
            subparser.add_argument(option, action="store_true")
        else:
            subparser.add_argument(
                option,
                type=value_type,
                nargs=(
                    "*" if typing.get_origin(parameter.annotation) is Sequence else None
                ),
                default=parameter.default,
                help="default: %(default)s" if parameter.default else None,
            )
    result_group = subparser.add_argument_group("result")
    result_group.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="N",
        help="print this many rows (default: 20)",
    )
    result_group.add_argument(
        "--export", metavar="PATH", help="also write all rows to this new folder"
    )
    result_group.add_argument(
        "--format",
        choices=("csv", "json", "parquet"),
        default="csv",
        help="of the export",
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="wardcast", description="From raw crime reports to forecasts, on Spark."
    )
    subparsers = parser.add_subparsers(
        title="commands", metavar="COMMAND", required=True
    )
    for name, job in (JOBS | {"sql": sql}).items():
        _add_command(subparsers, name, job)
    return parser


def _export_result(df: DataFrame, path: str, file_format: str) -> None:
    """Export a job result. CSV output preserves surrounding whitespace and serializes nested columns as JSON."""
    if file_format != "csv":
        df.write.format(file_format).save(path)
        return
    nested_cols = [
        name
        for name, data_type in df.dtypes
        if data_type.startswith(("array", "map", "struct"))
    ]
    df.withColumns({name: F.to_json(name) for name in nested_cols}).write.csv(
        path,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = vars(build_parser().parse_args(argv))
    job, show_limit, export_path, export_format = map(
        options.pop, ("job", "show", "export", "format")
    )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("wardcast").setLevel(logging.INFO)
    result_df = job(build_session(), **options)
    if export_path:
        _export_result(result_df, export_path, export_format)
    if show_limit:
        result_df.show(show_limit, truncate=80)
