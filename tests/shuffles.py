"""Measure shuffle writes for a block of code using Spark's stage metrics."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class ShuffleMetrics:
    n_rows: int = 0
    n_bytes: int = 0


@contextmanager
def counting_shuffles(spark: SparkSession) -> Iterator[ShuffleMetrics]:
    """Yield shuffle write metrics for jobs started inside the context. The metrics are populated on exit."""
    sc = spark.sparkContext
    job_tag = uuid.uuid4().hex
    metrics = ShuffleMetrics()
    sc.addJobTag(job_tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(job_tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(job_tag)
    )
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        # Stage info may be missing: in a long session, Spark evicts skipped stages from the status store first.
        if sc.statusTracker().getStageInfo(stage_id):
            stage = jvm_sc.statusStore().lastStageAttempt(stage_id)
            metrics.n_rows += stage.shuffleWriteRecords()
            metrics.n_bytes += stage.shuffleWriteBytes()
