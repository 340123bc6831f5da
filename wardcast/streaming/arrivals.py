"""Streaming ingestion of CSV export lines and feed deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardcast.functions import dates
from wardcast.operators import csv_lines, reports, revisions
from wardcast.runtime import materialize, ensure_min_parallelism
from wardcast.sources.csv_export import number_lines
from wardcast.sources.ledger import Ledger, latest, build_sum_expressions
from wardcast.sources.schemas import TABLE_SCHEMAS
from wardcast.sources.tables import INGESTED_REPORTS, stream_table
from wardcast.sources.warehouse import Warehouse
from wardcast.streaming.batches import write_batch_changes, process_pending_batches


def stream_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append new CSV lines to the typed or quarantine table exactly once, and return outcome counts per file.

    Surrogate keys continue across batches. If ``output_dir`` has no ``crimes`` table, the typed table is read instead.
    """
    warehouse = Warehouse(spark, output_dir)
    reports_ledger = Ledger(
        warehouse,
        INGESTED_REPORTS,
        f"{TABLE_SCHEMAS['crimes']}, file_name string, line_no bigint",
    )
    quarantine_ledger = Ledger(
        warehouse,
        "ingest_rejects",
        "line_id bigint, file_name string, line_no bigint, reason string, line_text string",
    )
    counts_ledger = Ledger(
        warehouse,
        "ingest_tally",
        "file_name string, n_loaded bigint, n_rejected bigint, n_skipped bigint",
        ["file_name"],
        build_sum_expressions("n_loaded", "n_rejected", "n_skipped"),
    )
    keys_ledger = Ledger(
        warehouse,
        "ingest_keys",
        "outcome string, id_key bigint",
        ["outcome"],
        ["max(id_key) AS id_key"],
    )

    def ingest_batch(batch_df: DataFrame, batch_no: int) -> None:
        has_line_numbers = "line_no" in batch_df.columns
        (last_key,) = (
            keys_ledger.read(before=batch_no).agg(F.zeroifnull(F.max("id_key"))).first()
        )
        lines_df = ensure_min_parallelism(
            batch_df if has_line_numbers else number_lines(batch_df)
        )
        parsed_df = materialize(
            csv_lines.parse_and_validate_lines(lines_df, first_key=last_key + 1)
        )
        parsed_df = (
            parsed_df
            if has_line_numbers
            else parsed_df.withColumn("line_id", F.col("id_key"))
        )
        outcome_flags = [
            (F.col("outcome") == outcome).cast("int").alias(f"n_{outcome}")
            for outcome in csv_lines.OUTCOMES
        ]
        changes = {
            reports_ledger: parsed_df.filter("outcome = 'loaded'").select(
                *csv_lines.LOADED_COLUMNS, "file_name", "line_no"
            ),
            quarantine_ledger: parsed_df.filter("outcome = 'rejected'").select(
                *csv_lines.QUARANTINE_COLUMNS
            ),
            counts_ledger: parsed_df.select("file_name", *outcome_flags),
            keys_ledger: parsed_df,
        }
        write_batch_changes(batch_no, changes)

    process_pending_batches(
        warehouse,
        counts_ledger.name,
        stream_table(spark, data_dir, "crime_lines", files_per_batch),
        ingest_batch,
    )
    return counts_ledger.read()


def stream_latest_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert the latest version of each report from the feed, with its delivery count and first publication time."""
    warehouse = Warehouse(spark, output_dir)
    deliveries_ledger = Ledger(
        warehouse, "latest_reports_deliveries", "delivery_id bigint", ["delivery_id"]
    )
    reports_ledger = Ledger(
        warehouse,
        "latest_reports",
        "crime_id bigint, recency struct<updated_at timestamp_ntz, tie_breaker bigint>, delivery_id bigint, "
        "date_text string, primary_type string, ward int, arrest string, updated_on string, n_deliveries bigint, "
        "first_published_at timestamp_ntz",
        ["crime_id"],
        [
            *latest(
                "recency",
                "delivery_id",
                "date_text",
                "primary_type",
                "ward",
                "arrest",
                "updated_on",
            ),
            *build_sum_expressions("n_deliveries"),
            "min(first_published_at) AS first_published_at",
        ],
    )

    def upsert_reports(batch_df: DataFrame, batch_no: int) -> None:
        new_deliveries_df = deliveries_ledger.unseen(batch_no, batch_df)
        versions_df = new_deliveries_df.withColumns(
            {
                "recency": revisions.recency_key(F.col("delivery_id")),
                "n_deliveries": F.lit(1),
                "first_published_at": F.col("published_at"),
            }
        )
        write_batch_changes(
            batch_no,
            {
                deliveries_ledger: new_deliveries_df.select("delivery_id"),
                reports_ledger: versions_df,
            },
        )

    process_pending_batches(
        warehouse,
        reports_ledger.name,
        stream_table(spark, data_dir, "crime_feed", files_per_batch),
        upsert_reports,
    )
    return reports_ledger.read().drop("recency")


def stream_report_delays(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Track publication delays per week, to help determine when a weekly count is reliable."""
    warehouse = Warehouse(spark, output_dir)
    deliveries_ledger = Ledger(
        warehouse, "report_delays_deliveries", "delivery_id bigint", ["delivery_id"]
    )
    delays_ledger = Ledger(
        warehouse,
        "report_delays",
        "publish_week date, n_deliveries bigint, n_unreadable bigint, n_same_week bigint, "
        "n_previous_week bigint, n_older bigint, max_delay_days int",
        ["publish_week"],
        [
            *build_sum_expressions(
                "n_deliveries",
                "n_unreadable",
                "n_same_week",
                "n_previous_week",
                "n_older",
            ),
            "max(max_delay_days) AS max_delay_days",
        ],
    )

    def update_delay_metrics(batch_df: DataFrame, batch_no: int) -> None:
        new_deliveries_df = deliveries_ledger.unseen(batch_no, batch_df)
        publish_date = F.col("published_at").cast("date")
        days_before_publish_week = F.datediff(
            dates.week_start(publish_date), "event_date"
        )
        delays_df = (
            reports.with_event_date(new_deliveries_df)
            .groupBy(dates.week_start(publish_date).alias("publish_week"))
            .agg(
                F.count("*").alias("n_deliveries"),
                F.count_if(F.isnull("event_date")).alias("n_unreadable"),
                F.count_if(days_before_publish_week <= 0).alias("n_same_week"),
                F.count_if(days_before_publish_week.between(1, 7)).alias(
                    "n_previous_week"
                ),
                F.count_if(days_before_publish_week > 7).alias("n_older"),
                F.max(F.datediff(publish_date, "event_date")).alias("max_delay_days"),
            )
        )
        write_batch_changes(
            batch_no,
            {
                deliveries_ledger: new_deliveries_df.select("delivery_id"),
                delays_ledger: delays_df,
            },
        )

    process_pending_batches(
        warehouse,
        delays_ledger.name,
        stream_table(spark, data_dir, "crime_feed", files_per_batch),
        update_delay_metrics,
    )
    return delays_ledger.read()
