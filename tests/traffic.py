"""Context managers for collecting shuffle and task memory metrics from Spark jobs."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def shuffled_rows(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list populated on exit with the shuffle write record count of each stage in the block."""
    shuffle_counts = []
    with stages_run(spark) as stages:
        yield shuffle_counts
    shuffle_counts += [stage.shuffleWriteRecords() for stage in stages]


@contextmanager
def task_megabytes(spark: SparkSession) -> Iterator[list[float]]:
    """Yield a list populated on exit with the peak execution memory, in MB, of each task in the block."""
    peaks_mb = []
    status_store = spark.sparkContext._jsc.sc().statusStore()
    with stages_run(spark) as stages:
        yield peaks_mb
    for stage in stages:
        tasks = status_store.taskList(
            stage.stageId(), stage.attemptId(), stage.numTasks()
        )
        task_metrics = (
            tasks.apply(index).taskMetrics() for index in range(tasks.size())
        )
        peaks_mb += [
            metrics.get().peakExecutionMemory() / 1e6
            for metrics in task_metrics
            if metrics.isDefined()
        ]


@contextmanager
def stages_run(spark: SparkSession) -> Iterator[list]:
    """Yield a list populated on exit with Spark's `StageData` for each stage in the block."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    stage_data = []
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield stage_data
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    stage_data += [
        status_store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]
