"""Aggregate job gauges across instances that collect on independent schedules."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncgauge.catalog import DEFAULT_PREFIX, JOB_GAUGES
from syncgauge.functions.labels import in_metric_families
from syncgauge.functions.times import ceil_time
from syncgauge.operators.history import (
    filter_finite_values,
    filter_ok_runs,
    filter_history_by_runs,
)
from syncgauge.sources.tables import read_history


def fleet_job_gauges(
    history: DataFrame,
    runs: DataFrame,
    step: timedelta = timedelta(minutes=15),
    lookback_steps: int = 4,
    prefix: str = DEFAULT_PREFIX,
) -> DataFrame:
    """Return the sum and maximum of each job gauge across instances at every multiple of `step`.

    Each instance contributes its latest sample at or before the grid time, provided the sample is
    less than `lookback_steps` steps old, so an instance that stops reporting leaves the total.
    """
    gauges = filter_finite_values(history).filter(
        in_metric_families(prefix, *JOB_GAUGES.values())
    )
    # Keep only the last sample in each step, since no other can be the latest at a grid time.
    latest_per_step = (
        filter_history_by_runs(gauges, filter_ok_runs(runs))
        .groupBy("instance", "metric", ceil_time("collected_at", step).alias("due"))
        .agg(F.max(F.struct("collected_at", "run_id", "value")).alias("sample"))
    )
    grid_times = F.array(
        *(F.col("due") + step * offset for offset in range(lookback_steps))
    )
    return (
        latest_per_step.withColumn("grid_at", F.explode(grid_times))
        .groupBy("grid_at", "metric", "instance")
        .agg(F.max_by("sample.value", "due").alias("value"))
        .groupBy("grid_at", "metric")
        .agg(
            F.count("*").alias("instance_count"),
            F.sum("value").alias("total"),
            F.max("value").alias("max_value"),
        )
    )


def run_fleet_job_gauges(
    spark: SparkSession, folder: str, prefix: str = DEFAULT_PREFIX
) -> DataFrame:
    """Aggregate the job gauges of all instances on a shared 15-minute grid."""
    return fleet_job_gauges(*read_history(spark, folder), prefix=prefix)
