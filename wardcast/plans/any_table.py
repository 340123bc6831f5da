"""Generic jobs that train regressors and forecasters on a user-specified table and columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardcast import settings
from wardcast.functions.metrics import DEFAULT_METRIC
from wardcast.functions.text import quoted
from wardcast.models.features import Features
from wardcast.models.search import ALGORITHMS
from wardcast.models.series_forecasters import (
    SeriesLayout,
    select_best_series_forecaster,
)
from wardcast.models.workbench import Workbench
from wardcast.runtime import materialize, releasing_scratch
from wardcast.sources.tables import read_table
from wardcast.sources.warehouse import Warehouse


@releasing_scratch()
def train_table_regressor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str = "weekly_samples",
    target: str = "n_current",
    exclude: Sequence[str] = (
        "row_id",
        "week_date",
        "n_change",
        "n_next",
        "n_next_noisy",
        "sample_name",
    ),
    learn_where: str = "sample_name = 'train'",
    predict_where: str = "sample_name = 'test'",
    algorithms: Sequence[str] = tuple(ALGORITHMS),
    exclude_algorithms: Sequence[str] = (),
    metric: str = DEFAULT_METRIC,
    tune: bool = False,
    seed: int = settings.SEED,
) -> DataFrame:
    """Select and register the best regressor for a table's ``target`` column, and write its predictions.

    All other columns not in ``exclude`` are features; non-numeric ones are treated as categorical.
    ``learn_where`` and ``predict_where`` are SQL predicates that select the training and prediction rows.
    If the training set is empty, an empty predictions table is written.
    """
    df = read_table(spark, data_dir, table)
    workbench = Workbench(Warehouse(spark, output_dir))
    train_df = df.filter(learn_where)
    if train_df.isEmpty():
        return workbench.warehouse.replace(
            f"{table}_predict", df.limit(0).withColumn("prediction", F.lit(0.0))
        )
    handle = workbench.train_regressor(
        # The table may have no key, so hash each row. Duplicate rows share a hash and land in the same split.
        train_df.withColumn(
            "_row_key", F.xxhash64(F.to_json(F.struct(*map(quoted, df.columns))))
        ),
        target,
        Features.of(df, [target, *exclude]),
        algorithms,
        exclude_algorithms=exclude_algorithms,
        metric=metric,
        tune=tune,
        key="_row_key",
        seed=seed,
        table_name=table,
    )
    tables = {
        f"{table}_predict": workbench.registry.load(handle).predict(
            df.filter(predict_where)
        ),
        f"{table}_training_report": workbench.training_report(handle),
    }
    return workbench.warehouse.replace_all(tables)[f"{table}_predict"]


def train_on_any_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the generic training job on weekly counts per cell and daily thefts per area, and union the predictions."""
    warehouse_root = Warehouse(spark, output_dir).root
    weekly_predictions = train_table_regressor(spark, data_dir, warehouse_root)
    daily_predictions = train_table_regressor(
        spark,
        data_dir,
        warehouse_root,
        table="forecast_outputs",
        target="theft",
        exclude=("model_id", "forecast_date", "ml_results"),
        learn_where="day(forecast_date) % 2 = 1",
        predict_where="day(forecast_date) % 2 = 0",
    )
    return (
        weekly_predictions.selectExpr(
            "'weekly_samples'", "row_id", "week_date", "n_current", "prediction"
        )
        .union(
            daily_predictions.selectExpr(
                "'forecast_outputs'", "model_id", "forecast_date", "theft", "prediction"
            )
        )
        .toDF("table_name", "source_id", "row_date", "actual", "prediction")
    )


@releasing_scratch()
def forecast_any_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str = "forecast_outputs",
    date_column: str = "forecast_date",
    targets: Sequence[str] = tuple(settings.DAILY_SERIES),
    known_ahead: Sequence[str] = ("year_text", "week_text", "weekday_text"),
    series_key: Sequence[str] = ("model_id",),
    horizon: int = 14,
) -> DataFrame:
    """Hold out each series' last ``horizon`` dates, register a forecaster fitted on the rest, and write its forecasts.

    If ``series_key`` is empty, the table is treated as a single series. Missing dates are treated as unknown,
    not zero-filled. A series with no history before the holdout gets no forecast.
    """
    layout = SeriesLayout(date_column, targets, known_ahead, series_key)
    observations = materialize(layout.observations(read_table(spark, data_dir, table)))
    history = observations.withColumn("age", F.col("age") - horizon).filter("age >= 0")
    model, trials = select_best_series_forecaster(history, layout, horizon)
    workbench = Workbench(Warehouse(spark, output_dir))
    handle = workbench.registry.register(model, table, targets[0], trials)
    forecasts = workbench.registry.load(handle).predict(
        observations.filter(F.col("age") < horizon)
    )
    key_columns = [
        *[F.col("series")[name].alias(name) for name in series_key],
        F.col("day").alias(date_column),
    ]
    tables = {
        f"{table}_forecast": forecasts.select(
            *key_columns, "target_name", "actual", "forecast"
        ),
        f"{table}_forecast_report": workbench.training_report(handle),
    }
    return workbench.warehouse.replace_all(tables)[f"{table}_forecast"]
