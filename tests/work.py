"""Measure shuffle writes for a block of code using the Spark session's task metrics."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class ShuffleMetrics:
    rows: int = 0
    size: int = 0


@contextmanager
def shuffled(spark: SparkSession) -> Iterator[ShuffleMetrics]:
    """Measure shuffle rows and bytes written in the block. Metrics are populated on exit."""
    sc = spark._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    metrics = ShuffleMetrics()
    first_job_id = sc.dagScheduler().numTotalJobs()
    yield metrics
    sc.listenerBus().waitUntilEmpty()
    jobs = map(
        tracker.getJobInfo, range(first_job_id, sc.dagScheduler().numTotalJobs())
    )
    for stage_id in {sid for job in jobs if job for sid in job.stageIds}:
        if tracker.getStageInfo(stage_id):
            stage = sc.statusStore().lastStageAttempt(stage_id)
            metrics.rows += stage.shuffleWriteRecords()
            metrics.size += stage.shuffleWriteBytes()
