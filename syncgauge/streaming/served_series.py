"""Maintain each instance's current series from separate streams of samples and run outcomes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from syncgauge.functions.numbers import finite_or_null
from syncgauge.operators.history import (
    RUN_KEYS,
    deduplicate_history,
    get_latest_ok_runs,
    filter_ok_runs,
    filter_history_by_runs,
)
from syncgauge.operators.lookups import broadcast_if_small
from syncgauge.sources.tables import stream_table
from syncgauge.storage.scratch import materialize, new_scratch_path
from syncgauge.storage.tables import StoredTable, partition_by_bucket
from syncgauge.streaming.runner import DEFAULT_INTERVAL_SECONDS, start_stream

# Nearly every instance gets its own bucket, so a batch rewrites only the instances that changed.
# Empty buckets add no overhead.
INSTANCE_BUCKETS = 2**16

# A state row is either a sample or a successful run's log entry (`ok` true, `metric` null).
_STORED_SERIES_SCHEMA = """
    instance string, run_id bigint, metric string, labels string, value double, ok boolean
"""
_SERVED_SCHEMA = (
    "instance string, run_id bigint, metric string, label_key string, value double"
)


def served_series_table(
    spark: SparkSession, path: str, buckets: int = INSTANCE_BUCKETS
) -> StoredTable:
    """Return the table of current series that `stream_served_snapshot` writes under `path`."""
    return StoredTable(
        spark,
        f"{path}/served",
        _SERVED_SCHEMA,
        partition_by_bucket("instance", buckets),
    )


def stream_served_snapshot(
    history: DataFrame,
    runs: DataFrame,
    path: str,
    interval_seconds: int | None = DEFAULT_INTERVAL_SECONDS,
    buckets: int = INSTANCE_BUCKETS,
) -> StreamingQuery:
    """Maintain a table containing only the rows of each instance's latest successful run.

    Samples may arrive before or after their run log entry, with unbounded delay. Samples of newer
    runs are therefore buffered in a state table, hidden from readers, until their run is logged as
    successful or is superseded by a later successful run.
    """
    served_table = served_series_table(history.sparkSession, path, buckets)
    state_table = StoredTable(
        served_table.spark,
        f"{path}/held",
        _STORED_SERIES_SCHEMA,
        served_table.partitioning,
    )

    def drop_superseded_runs(df: DataFrame) -> DataFrame:
        latest_ok_runs = materialize(
            get_latest_ok_runs(df).withColumnRenamed("run_id", "good_run_id")
        )
        return (
            df.join(broadcast_if_small(latest_ok_runs), "instance", "left")
            .filter(F.isnull("good_run_id") | (F.col("run_id") >= F.col("good_run_id")))
            .select(*df.columns)
            .distinct()
        )

    def process_batch(batch: DataFrame) -> None:
        affected_partitions = state_table.merge(batch, drop_superseded_runs)
        state = state_table.read(affected_partitions)
        current_samples = filter_history_by_runs(
            state.filter(F.isnull("ok")).drop("ok"), filter_ok_runs(state)
        )
        served_table.replace(affected_partitions, deduplicate_history(current_samples))

    samples = history.select(
        *RUN_KEYS, "metric", "labels", finite_or_null("value").alias("value")
    )
    events = samples.unionByName(
        filter_ok_runs(runs).select(*RUN_KEYS, "ok"), allowMissingColumns=True
    )
    return start_stream(events, process_batch, f"{path}/checkpoint", interval_seconds)


def run_stream_served_snapshot(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    interval_seconds: int | None = None,
    buckets: int = INSTANCE_BUCKETS,
) -> DataFrame:
    """Stream the metric history and run log, and return the series that each instance serves."""
    target = target or new_scratch_path(spark, "served-series")
    history = stream_table(spark, folder, "metric_history")
    runs = stream_table(spark, folder, "collection_runs")
    stream_served_snapshot(
        history, runs, target, interval_seconds, buckets
    ).awaitTermination()
    return served_series_table(spark, target, buckets).read()
