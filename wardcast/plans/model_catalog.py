"""Jobs that query and maintain the model catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardcast.models.registry import CATALOG, ModelRegistry
from wardcast.operators import catalog
from wardcast.sources.tables import read_table
from wardcast.sources.warehouse import Warehouse


def catalog_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all models with their metric and features, flagging the latest model for each training table."""
    return catalog.list_models(read_table(spark, data_dir, CATALOG))


def latest_training_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trials from each table's latest training run, flagging the selected candidate."""
    return catalog.get_latest_trials(read_table(spark, data_dir, CATALOG))


def importance_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's stored feature importance scores in wide format."""
    return catalog.extract_importance_columns(read_table(spark, data_dir, CATALOG))


def importance_long(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank each model's stored feature importance scores and write them in long format for charts."""
    ranking = catalog.rank_feature_importance(read_table(spark, data_dir, CATALOG))
    return Warehouse(spark, output_dir).replace("feature_importance", ranking)


def delete_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_id: int | None = None,
) -> DataFrame:
    """Delete a model from the warehouse's catalog and return the remaining models.

    If the warehouse has no catalog, it is initialized from the input catalog, which is never modified.
    ``model_id`` defaults to the oldest model in the input catalog.
    """
    input_catalog = read_table(spark, data_dir, CATALOG)
    registry = ModelRegistry(Warehouse(spark, output_dir))
    registry.adopt(input_catalog)
    if model_id is None:
        model_id = input_catalog.agg(F.min("model_id")).first()[0]
    return registry.delete(model_id).select(
        "model_id", "model_handle", "train_table_name"
    )
