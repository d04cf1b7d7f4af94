"""Sync counts and volumes derived from gauges alone.

The sync gauges report a connection's latest sync in every collection, so summing them would count
the same sync repeatedly. Instead, a sync is counted only when the gauge values change.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncgauge.catalog import DEFAULT_PREFIX, SYNC_GAUGES
from syncgauge.functions.labels import in_metric_families, label
from syncgauge.functions.numbers import coalesce_zero
from syncgauge.functions.times import to_utc_date
from syncgauge.operators.history import RUN_KEYS, filter_finite_values, filter_ok_runs
from syncgauge.operators.lookups import broadcast_if_small
from syncgauge.operators.ordered import with_previous_row
from syncgauge.sources.tables import read_history
from syncgauge.storage.scratch import materialize

_CONNECTION_KEYS = ["instance", "connection_id"]
_TOTAL_COLUMNS = {
    "sync_seconds": "duration_seconds",
    "records_committed": "records_committed",
    "bytes_committed": "bytes_committed",
}


def pivot_sync_gauges(
    history: DataFrame, runs: DataFrame, prefix: str = DEFAULT_PREFIX
) -> DataFrame:
    """Pivot the five sync gauges to columns for each successful run and connection with all five."""
    run_days = filter_ok_runs(runs).select(
        *RUN_KEYS, to_utc_date("finished_at").alias("run_day")
    )
    gauge_aggs = [
        F.max(F.when(in_metric_families(prefix, suffix), F.col("value"))).alias(name)
        for name, suffix in SYNC_GAUGES.items()
    ]
    return (
        filter_finite_values(history)
        .filter(in_metric_families(prefix, *SYNC_GAUGES.values()))
        .groupBy(*RUN_KEYS, label("connection_id").alias("connection_id"))
        .agg(*gauge_aggs)
        .dropna()
        .join(broadcast_if_small(run_days), RUN_KEYS)
    )


def compute_throughput_from_gauges(
    history: DataFrame, runs: DataFrame, prefix: str = DEFAULT_PREFIX
) -> DataFrame:
    """Compute the reading count, new sync count and sync totals per instance, connection and day.

    A reading counts as a new sync if any gauge differs from the previous reading. The first reading
    never counts, because its sync could be of any age. Multiple syncs between two runs count as one.
    """
    readings = materialize(pivot_sync_gauges(history, runs, prefix))
    is_new_sync = F.col("gauges") != F.col("previous.gauges")
    total_aggs = [
        coalesce_zero(F.sum(F.when(is_new_sync, F.col("gauges")[gauge]))).alias(name)
        for name, gauge in _TOTAL_COLUMNS.items()
    ]
    gauge_struct = F.struct(*SYNC_GAUGES).alias("gauges")
    readings = readings.select(*_CONNECTION_KEYS, "run_id", "run_day", gauge_struct)
    return (
        with_previous_row(readings, _CONNECTION_KEYS, ["run_id"], "gauges")
        .groupBy(*_CONNECTION_KEYS, "run_day")
        .agg(
            F.count("*").alias("reading_count"),
            F.count_if(is_new_sync).alias("sync_count"),
            *total_aggs
        )
    )


def run_throughput_from_gauges(
    spark: SparkSession, folder: str, prefix: str = DEFAULT_PREFIX
) -> DataFrame:
    """Compute each connection's daily sync count and volume from the gauge history alone."""
    return compute_throughput_from_gauges(*read_history(spark, folder), prefix)
