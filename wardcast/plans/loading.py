"""Jobs that ingest the CSV export into the typed ``crimes`` table."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardcast.operators import csv_lines
from wardcast.operators.checks import require_equal, require_unique
from wardcast.runtime import (
    materialize,
    releasing_scratch,
    run_concurrently,
    ensure_min_parallelism,
)
from wardcast.sources.schemas import TABLE_SCHEMAS
from wardcast.sources.tables import read_table
from wardcast.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def write_loaded_tables(
    warehouse: Warehouse, lines: DataFrame, zero_for_missing: bool = False
) -> dict[str, DataFrame]:
    """Overwrite ``crimes`` and ``rejected_lines`` if the key uniqueness, schema and row count checks pass.

    The lines are read, parsed, counted and written to both tables in a single pass.
    """
    observation = Observation()

    def validate_output(written_tables: dict[str, DataFrame]) -> None:
        crimes = written_tables["crimes"]
        expected_schema = StructType.fromDDL(TABLE_SCHEMAS["crimes"])
        n_loaded, n_rejected, actual_schema = run_concurrently(
            warehouse.spark,
            [
                lambda: require_unique(crimes, "id_key"),
                written_tables["rejected_lines"].count,
                lambda: warehouse.spark.read.parquet(crimes.inputFiles()[0])
                .select(expected_schema.names)
                .schema,
            ],
        )
        n_skipped = observation.get["n_skipped"]
        require_equal(
            "schema of crimes",
            actual_schema.simpleString(),
            expected_schema.simpleString(),
        )
        require_equal(
            "loaded, rejected and skipped lines",
            n_loaded + n_rejected + n_skipped,
            observation.get["n_lines"],
        )
        warehouse.report(
            "load", n_loaded=n_loaded, n_rejected=n_rejected, n_skipped=n_skipped
        )

    count_exprs = F.count("*").alias("n_lines"), F.count_if(
        csv_lines.is_skipped()
    ).alias("n_skipped")
    parsed_lines = csv_lines.parse_and_validate_lines(
        ensure_min_parallelism(lines).observe(observation, *count_exprs)
    )
    target_table = F.expr(
        "CASE outcome WHEN 'loaded' THEN 'crimes' WHEN 'rejected' THEN 'rejected_lines' END"
    )
    columns = {
        "crimes": csv_lines.LOADED_COLUMNS,
        "rejected_lines": csv_lines.QUARANTINE_COLUMNS,
    }
    return warehouse.replace_split(
        parsed_lines.fillna(0) if zero_for_missing else parsed_lines,
        target_table,
        columns,
        validate_output,
    )


@releasing_scratch()
def load_crimes_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    zero_for_missing: bool = False,
) -> DataFrame:
    """Load the CSV export into a typed, keyed table, quarantining invalid lines without failing the job.

    Blank or unparseable optional numeric fields become null, or 0 if ``zero_for_missing`` is set.
    """
    lines = read_table(spark, data_dir, "crime_lines")
    return write_loaded_tables(Warehouse(spark, output_dir), lines, zero_for_missing)[
        "crimes"
    ]


@releasing_scratch()
def csv_reject_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine every line that a load would reject, with its rejection reason, so that it can be fixed."""
    rejected_lines = csv_lines.rejected_lines(
        ensure_min_parallelism(read_table(spark, data_dir, "crime_lines"))
    )
    return Warehouse(spark, output_dir).replace("rejected_lines", rejected_lines)


@releasing_scratch()
def propose_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV column's name, type, width and nullability without loading the data into a table.

    The inferred schema is also logged as a CREATE TABLE statement.
    """
    lines = ensure_min_parallelism(read_table(spark, data_dir, "crime_lines"))
    schema_df = materialize(csv_lines.infer_schema(lines), keep=True)
    log.info(
        "proposed table:\n%s",
        csv_lines.build_create_table_sql("crimes", schema_df.collect()),
    )
    return schema_df
