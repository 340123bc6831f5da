"""Helpers for processing streaming micro-batches."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from wardcast.runtime import releasing_scratch, run_concurrently
from wardcast.sources.ledger import Ledger
from wardcast.sources.warehouse import Warehouse


def process_pending_batches(
    warehouse: Warehouse,
    stream_name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
) -> None:
    """Call ``process_batch`` on every pending micro-batch, resuming from the checkpoint for ``stream_name``."""
    (
        stream_df.writeStream.foreachBatch(releasing_scratch()(process_batch))
        .outputMode("update")
        .option("checkpointLocation", warehouse.path("_streams", stream_name))
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )


def write_batch_changes(
    batch_no: int, changes: dict[Ledger, DataFrame]
) -> list[DataFrame]:
    """Write a batch's changes to several ledgers concurrently and return the changes as written."""
    spark = next(iter(changes)).warehouse.spark
    return run_concurrently(
        spark, [partial(ledger.add, batch_no, df) for ledger, df in changes.items()]
    )
