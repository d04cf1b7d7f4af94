"""Sessionize each connection's failures into bursts, so one notification can cover each burst."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from syncgauge.functions.text import has_status
from syncgauge.functions.times import HOUR, to_utc_date, floor_time
from syncgauge.operators.lookups import broadcast_if_small
from syncgauge.sources.tables import stream_table
from syncgauge.storage.scratch import materialize, new_scratch_path
from syncgauge.storage.tables import StoredTable, partition_by_day
from syncgauge.streaming.runner import DEFAULT_INTERVAL_SECONDS, start_stream

MAX_GAP = 6 * HOUR

_FAILURES_SCHEMA = (
    "change_id bigint, connection_id string, job_id bigint, failed_at timestamp_ntz"
)
_BURSTS_SCHEMA = """
    connection_id string, first_failed_at timestamp_ntz, last_failed_at timestamp_ntz,
    failed_jobs bigint
"""


def failure_bursts_table(spark: SparkSession, path: str) -> StoredTable:
    """The bursts under a path, partitioned by the day of their last failure."""
    return StoredTable(
        spark, f"{path}/bursts", _BURSTS_SCHEMA, partition_by_day("last_failed_at")
    )


def filter_failure_events(changes: DataFrame) -> DataFrame:
    """Select changes that mark a connection's job as failed. Later changes don't retract them."""
    is_failure = (
        (F.col("op") != "delete") & F.isnotnull("config_id") & has_status("failed")
    )
    return changes.filter(is_failure).select(
        "change_id",
        F.col("config_id").alias("connection_id"),
        "job_id",
        F.col("changed_at").alias("failed_at"),
    )


def failure_bursts(failures: DataFrame, max_gap: timedelta = MAX_GAP) -> DataFrame:
    """Group the output of `filter_failure_events` into bursts, splitting on gaps over `max_gap`.

    Failures within one period of length `max_gap` always share a burst. They are pre-aggregated by
    period, so the window processes only a few rows per day however often a connection fails.
    """
    period_keys = ["connection_id", "period"]
    failures = failures.withColumn("period", floor_time("failed_at", max_gap))
    window = Window.partitionBy("connection_id").orderBy("period")
    is_new_burst = F.col("first") - F.lag("last").over(window) > F.lit(max_gap)
    periods = (
        failures.groupBy(*period_keys)
        .agg(F.min("failed_at").alias("first"), F.max("failed_at").alias("last"))
        .withColumn("breaks", is_new_burst)
        .select(*period_keys, F.count_if("breaks").over(window).alias("burst"))
    )
    return (
        failures.join(periods, period_keys)
        .groupBy("connection_id", "burst")
        .agg(
            F.min("failed_at").alias("first_failed_at"),
            F.max("failed_at").alias("last_failed_at"),
            F.count_distinct("job_id").alias("failed_jobs"),
        )
        .drop("burst")
    )


def stream_failure_bursts(
    changes: DataFrame,
    path: str,
    interval_seconds: int | None = DEFAULT_INTERVAL_SECONDS,
    max_gap: timedelta = MAX_GAP,
) -> StreamingQuery:
    """Maintain the bursts table incrementally. A late failure is counted and may merge two bursts.

    Each micro-batch recomputes a connection's bursts from the earliest one it can affect.
    """
    spark = changes.sparkSession
    failure_log = StoredTable(
        spark, f"{path}/failures", _FAILURES_SCHEMA, partition_by_day("failed_at")
    )
    bursts_table = failure_bursts_table(spark, path)

    def get_partitions_since(table: StoredTable, lower_bounds: DataFrame) -> list:
        return table.partitions(
            since=lower_bounds.agg(F.min(to_utc_date("since"))).first()[0]
        )

    def process_batch(batch_df: DataFrame) -> None:
        new_failures = materialize(batch_df.distinct())
        if new_failures.isEmpty():
            return
        failure_log.append_new(new_failures, ["change_id"])

        cutoffs = new_failures.groupBy("connection_id").agg(
            (F.min("failed_at") - max_gap).alias("since")
        )
        partitions = get_partitions_since(bursts_table, cutoffs)
        existing_bursts = bursts_table.read(partitions).join(
            cutoffs, "connection_id", "left"
        )
        is_affected = (F.col("last_failed_at") >= F.col("since")).eqNullSafe(True)
        burst_starts = existing_bursts.filter(is_affected).select(
            "connection_id", "first_failed_at"
        )
        recompute_bounds = materialize(
            cutoffs.union(burst_starts)
            .groupBy("connection_id")
            .agg(F.min("since").alias("since"))
        )
        failures = (
            failure_log.read(get_partitions_since(failure_log, recompute_bounds))
            .join(broadcast_if_small(recompute_bounds), "connection_id")
            .filter(F.col("failed_at") >= F.col("since"))
        )
        unchanged = existing_bursts.filter(~is_affected).drop("since")
        bursts_table.replace(
            partitions, unchanged.unionByName(failure_bursts(failures, max_gap))
        )

    return start_stream(
        filter_failure_events(changes),
        process_batch,
        f"{path}/checkpoint",
        interval_seconds,
    )


def run_stream_failure_bursts(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    interval_seconds: int | None = None,
) -> DataFrame:
    """Stream the change feed and return each connection's failure bursts."""
    target = target or new_scratch_path(spark, "failure-bursts")
    changes = stream_table(spark, folder, "job_changes")
    stream_failure_bursts(changes, target, interval_seconds).awaitTermination()
    return failure_bursts_table(spark, target).read()
