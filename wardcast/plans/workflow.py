"""Restartable end-to-end pipeline from CSV lines to predictions.

The load stage is tagged with a fingerprint of its input files. Downstream stages are tagged with a hash of the
upstream load, the seed and the study settings. A stage is skipped if its tables already have the expected tag.
Tables are published only once complete and validated, so a restart never reads partial output, and a change
reruns only the stages that depend on it.
"""

import logging
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardcast import settings
from wardcast.functions.metrics import is_finite
from wardcast.models.workbench import Workbench
from wardcast.operators import panel
from wardcast.operators.checks import require_equal, require_unique
from wardcast.operators.profiles import count_table_rows
from wardcast.plans import loading, preparation
from wardcast.plans.training import train_next_week_model
from wardcast.runtime import releasing_scratch, run_concurrently
from wardcast.sources import files
from wardcast.sources.schemas import WEEKLY_TABLES
from wardcast.sources.tables import read_table, get_table_paths
from wardcast.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@releasing_scratch()
def run_all_stages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = settings.SEED,
) -> DataFrame:
    """Run the load, prepare, train and predict stages on the CSV export, and return row counts per stage."""
    load_warehouse = Warehouse(
        spark,
        output_dir,
        files.compute_fingerprint(
            spark, get_table_paths(spark, data_dir, "crime_lines")
        ),
    )
    crimes, rejected = _run_stage(
        load_warehouse,
        ["crimes", "rejected_lines"],
        lambda: loading.write_loaded_tables(
            load_warehouse, read_table(spark, data_dir, "crime_lines")
        ),
    )
    study_settings = {
        name: value for name, value in vars(settings).items() if name.isupper()
    }
    warehouse = Warehouse(
        spark,
        load_warehouse.root,
        files.digest(load_warehouse.current("crimes").folder, seed, study_settings),
    )
    daily_tables, weekly_tables = run_concurrently(
        spark,
        [
            lambda: _run_daily_stages(warehouse, crimes),
            lambda: _run_weekly_stages(warehouse, crimes, seed),
        ],
    )
    return count_table_rows(
        {"loaded": crimes, "rejected": rejected} | daily_tables | weekly_tables,
        "stage_name",
    )


def _run_stage(
    warehouse: Warehouse, table_names: Collection[str], write_fn: Callable[[], object]
) -> list[DataFrame]:
    """Return a stage's output tables, calling ``write_fn`` first unless they are already up to date."""
    if warehouse.has_finished(*table_names):
        log.info("already finished: %s", ", ".join(table_names))
    else:
        write_fn()
    return [warehouse.read(name) for name in table_names]


def _run_daily_stages(warehouse: Warehouse, crimes: DataFrame) -> dict[str, DataFrame]:
    (facts,) = _run_stage(
        warehouse, ["kept_reports"], lambda: preparation.write_facts(warehouse, crimes)
    )
    (map_subset,) = _run_stage(
        warehouse,
        ["mapped_reports"],
        lambda: preparation.write_map_subset(warehouse, facts),
    )
    train, test = _run_stage(
        warehouse,
        preparation.FORECAST_TABLES,
        lambda: preparation.write_forecast_sets(warehouse, map_subset),
    )
    return {
        "filtered": facts,
        "map_subset": map_subset,
        "forecast_train": train,
        "forecast_test": test,
    }


def _run_weekly_stages(
    warehouse: Warehouse, crimes: DataFrame, seed: int
) -> dict[str, DataFrame]:
    train, test, valid = _run_stage(
        warehouse,
        WEEKLY_TABLES,
        lambda: preparation.write_training_sets(
            warehouse, panel.build_panel(crimes), seed
        ),
    )
    (predictions,) = _run_stage(
        warehouse, ["valid_predict"], lambda: _predict_valid(warehouse, train, valid)
    )
    return {
        "train_and_test": train.unionByName(test),
        "valid": valid,
        "valid_predict": predictions,
    }


def _predict_valid(warehouse: Warehouse, train: DataFrame, valid: DataFrame) -> None:
    """Overwrite ``valid_predict`` using this run's model, or with an empty table if there is no training data."""
    if train.isEmpty():
        warehouse.replace(
            "valid_predict",
            valid.limit(0).withColumn("n_next_predict", F.lit(None).cast("double")),
        )
        return
    workbench = Workbench(warehouse)
    table_name = f"train_{warehouse.tag}"
    handle = workbench.registry.latest_handle(table_name)
    handle = handle or train_next_week_model(
        workbench, train, ["linear"], table_name=table_name
    )

    def validate_predictions(written: DataFrame) -> None:
        finite_predictions = written.filter(is_finite("n_next_predict"))
        counts = run_concurrently(
            warehouse.spark,
            [lambda: require_unique(finite_predictions, "row_id"), valid.count],
        )
        require_equal("finite predictions of the valid rows", *counts)

    predictions = (
        workbench.registry.load(handle)
        .predict(valid)
        .withColumnRenamed("prediction", "n_next_predict")
    )
    warehouse.replace("valid_predict", predictions, validate_predictions)
