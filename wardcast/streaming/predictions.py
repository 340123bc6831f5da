"""Streaming jobs that score prediction requests and monitor prediction errors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardcast.functions import metrics
from wardcast.models.registry import ModelRegistry
from wardcast.models.requests import RequestBatch
from wardcast.operators.scoring import HOLDOUT_SPLITS
from wardcast.operators.splits import sample
from wardcast.sources.ledger import Ledger, latest, build_sum_expressions
from wardcast.sources.tables import stream_table
from wardcast.sources.warehouse import Warehouse
from wardcast.streaming.batches import process_pending_batches


def stream_score_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Store one response per incoming JSON request, deduplicating retries, and return daily request statistics."""
    warehouse = Warehouse(spark, output_dir)
    responses_ledger = Ledger(
        warehouse,
        "request_answers",
        "request_id bigint, received_at timestamp_ntz, model_id bigint, status string, prediction double",
        ["request_id"],
    )
    stats_ledger = Ledger(
        warehouse,
        "request_tally",
        "request_date date, n_requests bigint, n_scored bigint, prediction_total double",
        ["request_date"],
        build_sum_expressions("n_requests", "n_scored", "prediction_total"),
    )

    def score_batch(requests_df: DataFrame, batch_no: int) -> None:
        new_requests_df = responses_ledger.unseen(batch_no, requests_df)
        responses_df = responses_ledger.add(
            batch_no,
            RequestBatch(
                new_requests_df, ModelRegistry.of_folder(spark, data_dir)
            ).answers(),
        )
        stats_ledger.add(
            batch_no,
            responses_df.selectExpr(
                "date(received_at) AS request_date",
                "1 AS n_requests",
                "int(status = 'ok') AS n_scored",
                "prediction AS prediction_total",
            ),
        )

    process_pending_batches(
        warehouse,
        responses_ledger.name,
        stream_table(spark, data_dir, "prediction_requests", files_per_batch),
        score_batch,
    )
    return stats_ledger.read().selectExpr(
        "request_date",
        "n_requests",
        "n_scored",
        "try_divide(prediction_total, n_scored) AS mean_prediction",
    )


def stream_error_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update each model's quarterly holdout error metrics as scored rows arrive.

    No retractions are needed, so a native streaming aggregation maintains the running metrics. Published tables
    are overwritten rather than appended to, so each version is monitored from scratch.
    """
    warehouse = Warehouse(spark, output_dir)
    published_version = Warehouse(spark, data_dir).current("weekly_predictions")
    errors_ledger = Ledger(
        warehouse,
        (
            f"quarterly_errors_{published_version.write_id}"
            if published_version
            else "quarterly_errors"
        ),
        "model_id bigint, quarter_start date, batch_no bigint, n_scored bigint, n_unusable bigint, "
        "bias double, mae double, rmse double",
        ["model_id", "quarter_start"],
        latest("batch_no", "n_scored", "n_unusable", "bias", "mae", "rmse"),
    )
    actual = F.col("n_next")
    predicted = F.when(metrics.is_finite("prediction"), F.col("prediction"))
    quarterly_errors_df = (
        sample(
            stream_table(spark, data_dir, "weekly_predictions", files_per_batch),
            *HOLDOUT_SPLITS,
        )
        .groupBy("model_id", F.trunc("week_date", "quarter").alias("quarter_start"))
        .agg(
            F.count(predicted).alias("n_scored"),
            F.count_if(predicted.isNull()).alias("n_unusable"),
            metrics.bias(actual, predicted).alias("bias"),
            metrics.mae(actual, predicted).alias("mae"),
            metrics.rmse(actual, predicted).alias("rmse"),
        )
    )

    def upsert_metrics(updates_df: DataFrame, batch_no: int) -> None:
        errors_ledger.add(
            batch_no, updates_df.withColumn("batch_no", F.lit(batch_no).cast("bigint"))
        )

    process_pending_batches(
        warehouse, errors_ledger.name, quarterly_errors_df, upsert_metrics
    )
    return errors_ledger.read().drop("batch_no")
