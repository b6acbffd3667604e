"""Helpers for inspecting shuffles and broadcast joins through Spark's stage metrics and query plans."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tests.support import settings


def measure_shuffle_rows[T](
    spark: SparkSession, action: Callable[[], T]
) -> tuple[T, int]:
    """Run `action` with automatic broadcast joins disabled and return its result and shuffle write row count."""
    result, stages = _capture_stages(spark, action)
    return result, sum(stage.shuffleWriteRecords() for stage in stages)


def measure_shuffle_bytes[T](
    spark: SparkSession, action: Callable[[], T]
) -> tuple[T, int]:
    """Like `measure_shuffle_rows`, but measure shuffle writes in compressed bytes."""
    result, stages = _capture_stages(spark, action)
    return result, sum(stage.shuffleWriteBytes() for stage in stages)


def _capture_stages[T](spark: SparkSession, action: Callable[[], T]) -> tuple[T, list]:
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            result = action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage
        for job in tracker.getJobIdsForGroup(job_group_id)
        for stage in tracker.getJobInfo(job).stageIds
    }
    tracked_stage_ids = (stage for stage in stage_ids if tracker.getStageInfo(stage))
    return result, [store.lastStageAttempt(stage) for stage in tracked_stage_ids]


def get_broadcast_join_keys(rows: DataFrame) -> str:
    """Return the join keys of every broadcast hash join in the physical plan."""
    plan = rows._jdf.queryExecution().executedPlan().toString()
    return " ".join(re.findall(r"BroadcastHashJoin \[(.*?)\]", plan))
