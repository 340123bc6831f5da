"""Training, model selection and evaluation for regressors that predict next week's count."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardcast import settings
from wardcast.functions import metrics
from wardcast.functions.literals import create_literal_df
from wardcast.models import linear, search
from wardcast.models.backfitting import least_squares
from wardcast.models.features import WEEKLY_FEATURES
from wardcast.models.trees import TREE_CLASSES
from wardcast.models.workbench import Workbench
from wardcast.operators import scoring
from wardcast.operators.joins import union_all
from wardcast.operators.splits import sample
from wardcast.runtime import run_concurrently
from wardcast.sources.schemas import WEEKLY_CELL_COLUMNS
from wardcast.sources.tables import read_table
from wardcast.sources.warehouse import Warehouse

TARGET = "n_next_noisy"


def train_next_week_model(
    workbench: Workbench, samples: DataFrame, algorithms: Sequence[str], **options
) -> str:
    """Train a regressor for next week's count on the train split, and return its handle."""
    return workbench.train_regressor(
        sample(samples, "train"), TARGET, WEEKLY_FEATURES, algorithms, **options
    )


def write_prediction_tables(warehouse: Warehouse, predictions: DataFrame) -> DataFrame:
    """Overwrite ``test_predict`` and ``valid_predict`` in a single pass, and return their union."""
    columns_by_table = {
        f"{split}_predict": predictions.columns for split in scoring.HOLDOUT_SPLITS
    }
    holdout = sample(predictions, *scoring.HOLDOUT_SPLITS)
    return union_all(
        warehouse.replace_split(
            holdout, F.concat("sample_name", F.lit("_predict")), columns_by_table
        ).values()
    )


def train_linear_regressor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and register a least-squares model of next week's count, and return predictions for all rows."""
    samples = read_table(spark, data_dir, "weekly_samples")
    workbench = Workbench(Warehouse(spark, output_dir))
    handle = train_next_week_model(workbench, samples, ["linear"])
    return workbench.predict(samples, handle).select(
        "row_id", "sample_name", "n_next", "prediction"
    )


def train_best_regressor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    algorithms: Sequence[str] = tuple(TREE_CLASSES),
    metric: str = metrics.DEFAULT_METRIC,
    seed: int = settings.SEED,
) -> DataFrame:
    """Select and register the best tree model, and return its predictions for the test and validation splits.

    Algorithms are compared on a holdout from the train split.
    """
    samples = read_table(spark, data_dir, "weekly_samples")
    workbench = Workbench(Warehouse(spark, output_dir))
    handle = train_next_week_model(
        workbench, samples, algorithms, metric=metric, seed=seed
    )
    predictions = workbench.predict(samples, handle).select(
        "row_id",
        "sample_name",
        *WEEKLY_CELL_COLUMNS,
        F.col("prediction").alias("n_next_predict"),
        F.lit(workbench.registry.load(handle).algorithm).alias("algorithm"),
    )
    workbench.warehouse.replace("training_report", workbench.training_report(handle))
    return write_prediction_tables(workbench.warehouse, predictions)


def tune_regressor_settings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    algorithms: Sequence[str] = tuple(search.ALGORITHMS),
    seed: int = settings.SEED,
) -> DataFrame:
    """Search over algorithms, hyperparameters and feature subsets; register the best model and return all trials.

    The stored ``training_report`` also includes each trial's duration.
    """
    samples = read_table(spark, data_dir, "weekly_samples")
    workbench = Workbench(Warehouse(spark, output_dir))
    handle = train_next_week_model(workbench, samples, algorithms, tune=True, seed=seed)
    report = workbench.warehouse.replace(
        "training_report", workbench.training_report(handle)
    ).drop("seconds")
    return report.withColumn(
        "features", F.array_join("features", ", ")
    ).withColumnRenamed("score", "neg_mse")


def validate_regressor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    handle: str | None = None,
    algorithm: str = "linear",
) -> DataFrame:
    """Evaluate a regressor against the true label on every split to detect overfitting.

    If ``handle`` is omitted, a model is trained first.
    """
    samples = read_table(spark, data_dir, "weekly_samples")
    workbench = Workbench(Warehouse(spark, output_dir))
    handle = handle or train_next_week_model(workbench, samples, [algorithm])
    return scoring.scores(workbench.predict(samples, handle), ["sample_name"]).drop(
        "neg_smape"
    )


def store_weekly_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    handles: Sequence[str] = (),
    algorithms: Sequence[str] = ("linear", "decision_tree"),
) -> DataFrame:
    """Write each model's predictions for all splits to ``weekly_predictions``, for the diagnostics jobs to compare.

    If ``handles`` is empty, one model is trained for each of ``algorithms`` first.
    """
    samples = read_table(spark, data_dir, "weekly_samples")
    workbench = Workbench(Warehouse(spark, output_dir))
    predictions = union_all(
        workbench.predict(samples, handle).selectExpr(
            "row_id AS cell_id",
            f"{workbench.registry.metadata(handle)['model_id']}L AS model_id",
            "sample_name",
            *WEEKLY_CELL_COLUMNS,
            "prediction",
        )
        for handle in handles
        or [
            train_next_week_model(workbench, samples, [algorithm])
            for algorithm in algorithms
        ]
    )
    return workbench.warehouse.replace("weekly_predictions", predictions)


def poisson_count_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Poisson regression, which guarantees non-negative counts, and return predictions for all rows."""
    samples = read_table(spark, data_dir, "weekly_samples").withColumn(
        "n_current", F.greatest("n_current", F.lit(0))
    )
    features = WEEKLY_FEATURES.without("n_change")
    model = linear.fit_poisson(
        sample(samples, "train").filter("n_next >= 0"), features, F.col("n_next")
    )
    return model.predict(samples).selectExpr(
        "row_id", "sample_name", "n_next", "prediction AS expected_count"
    )


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by forward selection on a linear model to identify which could be dropped."""
    train = sample(read_table(spark, data_dir, "weekly_samples"), "train")
    steps = linear.forward_selection(
        least_squares(train, WEEKLY_FEATURES, F.col(TARGET))
    )
    rows = [
        {"step_no": step_no, "feature": name, "train_mse": mse}
        for step_no, (name, mse) in enumerate(steps, 1)
    ]
    return create_literal_df(
        spark, rows, "step_no int, feature string, train_mse double"
    )


def backtest_regressor(
    spark: SparkSession,
    data_dir: str,
    years: Sequence[int] = settings.BACKTEST_YEARS,
    algorithm: str = "linear",
) -> DataFrame:
    """Backtest each of ``years``: train on all earlier years and compare the MSE with a persistence baseline."""
    samples = read_table(spark, data_dir, "weekly_samples")
    # Exclude the year feature, since the test year never appears in the training data.
    candidate = search.Candidate.default(
        algorithm, WEEKLY_FEATURES.without("year_text")
    )
    train_counts = samples.agg(
        *[F.count_if(F.year("week_date") < year) for year in years]
    ).first()

    def predict_year(year: int, n_train: int) -> DataFrame:
        train = samples.filter(F.col("week_date") < date(year, 1, 1))
        model = search.Trainer(train, candidate.features, F.col(TARGET)).fit(candidate)
        test = samples.filter(
            F.col("week_date").between(date(year, 1, 1), date(year, 12, 31))
        )
        return model.predict(test).selectExpr(
            "*", f"{year} AS test_year", f"{n_train}L AS n_train"
        )

    return (
        union_all(
            run_concurrently(
                spark,
                [partial(predict_year, *args) for args in zip(years, train_counts)],
            )
        )
        .filter("n_train > 0")
        .groupBy("test_year", "n_train")
        .agg(
            F.count("*").alias("n_test"),
            metrics.mse(F.col("n_next"), F.col("prediction")).alias("model_mse"),
            metrics.mse(F.col("n_next"), F.col("n_current")).alias("persistence_mse"),
        )
    )
