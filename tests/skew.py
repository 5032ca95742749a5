"""Helpers for measuring shuffle skew across a job's tasks."""

from collections.abc import Callable

from pyspark.sql import SparkSession

# Simulate large tables: disable automatic broadcast joins and lower AQE size thresholds to 4 KB.
LARGE_TABLE_SETTINGS = {
    "spark.sql.shuffle.partitions": "24",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    # With so few partitions, a skewed one exceeds the median by far less than with thousands.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
}


def measure_max_task_shuffle_rows(
    spark: SparkSession, job: Callable[[], object]
) -> int:
    """Run `job` and return the maximum number of shuffle records read by any of its tasks."""
    sc = spark.sparkContext
    gateway = spark.sparkContext._gateway
    tracker = sc.statusTracker()
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    previous_job_ids = set(tracker.getJobIdsForGroup())
    job()
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    new_job_ids = set(tracker.getJobIdsForGroup()) - previous_job_ids
    quantiles = gateway.new_array(gateway.jvm.double, 1)
    quantiles[0] = 1.0
    summaries = [
        sc._jsc.sc().statusStore().taskSummary(stage_id, 0, quantiles)
        for stage_id in {
            stage_id
            for job_id in new_job_ids
            for stage_id in tracker.getJobInfo(job_id).stageIds
        }
    ]
    read_metrics = (
        summary.get().shuffleReadMetrics()
        for summary in summaries
        if summary.isDefined()
    )
    return int(max(metrics.readRecords().apply(0) for metrics in read_metrics))
