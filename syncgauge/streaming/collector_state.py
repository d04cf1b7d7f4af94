"""Monitor the run log for collectors that are down or have stopped reporting."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from syncgauge.functions.times import HOUR
from syncgauge.operators.lookups import broadcast_if_small
from syncgauge.sources.tables import stream_table
from syncgauge.storage.scratch import materialize, new_scratch_path
from syncgauge.storage.tables import DEFAULT_BUCKETS, StoredTable, partition_by_bucket
from syncgauge.streaming.runner import DEFAULT_INTERVAL_SECONDS, start_stream

SILENCE_TIMEOUT = 2 * HOUR

_RUNS_SCHEMA = "instance string, run_id bigint, finished_at timestamp_ntz, ok boolean"
_STATE_SCHEMA = """
    instance string, last_run_id bigint, last_finished_at timestamp_ntz,
    last_success_at timestamp_ntz, consecutive_failures bigint, state string
"""


def collector_state_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the output table of `stream_collector_state`, with one row per instance."""
    return StoredTable(spark, f"{path}/state", _STATE_SCHEMA)


def collector_state(
    runs: DataFrame, silence_timeout: timedelta = SILENCE_TIMEOUT
) -> DataFrame:
    """Classify each instance as 'silent', 'down' or 'up' based on its latest run.

    The timeout is measured against the latest run of any instance rather than the wall clock, so
    a log shipping delay doesn't mark every instance as silent.
    """
    run = F.struct("run_id", "finished_at", "ok")
    instance_stats = (
        _with_run_markers(runs)
        .groupBy("instance")
        .agg(
            F.max(run).alias("last"),
            F.max(F.when(F.col("ok"), run)).alias("good"),
            F.count_if(F.col("since_success") & ~F.col("ok")).alias(
                "consecutive_failures"
            ),
        )
    )
    max_finished_at = runs.agg(F.max("finished_at")).scalar()
    state = (
        F.when(F.col("last.finished_at") < max_finished_at - silence_timeout, "silent")
        .when(F.col("last.ok"), "up")
        .otherwise("down")
    )
    return instance_stats.select(
        "instance",
        F.col("last.run_id").alias("last_run_id"),
        F.col("last.finished_at").alias("last_finished_at"),
        F.col("good.finished_at").alias("last_success_at"),
        "consecutive_failures",
        state.alias("state"),
    )


def stream_collector_state(
    runs: DataFrame,
    path: str,
    interval_seconds: int | None = DEFAULT_INTERVAL_SECONDS,
    buckets: int = DEFAULT_BUCKETS,
    silence_timeout: timedelta = SILENCE_TIMEOUT,
) -> StreamingQuery:
    """Maintain `collector_state` incrementally, retaining only the runs that can still affect it.

    These are each instance's runs from its latest success onward, since a late-arriving success
    may fall between failures, and its last run to finish, which feeds the global max finish time.
    """
    spark = runs.sparkSession
    runs_table = StoredTable(
        spark, f"{path}/runs", _RUNS_SCHEMA, partition_by_bucket("instance", buckets)
    )
    state_table = collector_state_table(spark, path)

    def prune_runs(df: DataFrame) -> DataFrame:
        is_relevant = F.col("since_success") | F.col("finished_last")
        return _with_run_markers(df).filter(is_relevant).distinct()

    def process_batch(batch_df: DataFrame) -> None:
        runs_table.merge(batch_df, prune_runs)
        state_table.overwrite(collector_state(runs_table.read(), silence_timeout))

    return start_stream(runs, process_batch, f"{path}/checkpoint", interval_seconds)


def _with_run_markers(runs: DataFrame) -> DataFrame:
    run_id = F.col("run_id")
    latest_run_ids = runs.groupBy("instance").agg(
        F.max(F.when(F.col("ok"), run_id)).alias("newest_success"),
        F.max_by(run_id, "finished_at").alias("latest_finisher"),
    )
    flagged_runs = runs.join(broadcast_if_small(latest_run_ids), "instance").select(
        *runs.columns,
        (F.isnull("newest_success") | (run_id >= F.col("newest_success"))).alias(
            "since_success"
        ),
        (run_id == F.col("latest_finisher")).alias("finished_last"),
    )
    # Materialize: Spark won't split a skewed key if the next step can reuse the join partitioning.
    return materialize(flagged_runs)


def run_stream_collector_state(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    interval_seconds: int | None = None,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Stream the run log and return whether each collector is up, down or silent."""
    target = target or new_scratch_path(spark, "collector-state")
    runs = stream_table(spark, folder, "collection_runs")
    stream_collector_state(runs, target, interval_seconds, buckets).awaitTermination()
    return collector_state_table(spark, target).read()
