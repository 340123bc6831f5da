"""Job that publishes flat tables for dashboards."""

from pyspark.sql import DataFrame, SparkSession

from wardcast.operators import catalog, reports, scoring
from wardcast.operators.profiles import count_table_rows
from wardcast.sources.tables import read_table
from wardcast.sources.warehouse import Warehouse


def publish_dashboard_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Publish predictions, feature importance and map points as flat tables, and return their row counts.

    If ``database`` is given, the tables are also registered in the Spark catalog so dashboards can query them by name.
    """
    predictions = read_table(spark, data_dir, "weekly_predictions")
    tables = {
        "test_predict": scoring.filter_usable_predictions(predictions, "test"),
        "valid_predict": scoring.filter_usable_predictions(predictions, "valid"),
        "feature_importance": catalog.rank_feature_importance(
            read_table(spark, data_dir, "model_catalog")
        ),
        "crime_map": reports.mapped_reports(
            reports.build_fact_table(read_table(spark, data_dir, "crimes"))
        ),
    }
    warehouse = Warehouse(spark, output_dir)
    written_tables = warehouse.replace_all(tables)
    if database:
        warehouse.expose(database, tables)
    return count_table_rows(written_tables, "dataset_name")
