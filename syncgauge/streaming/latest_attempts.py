"""Incrementally maintain the latest sync attempt for each connection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from syncgauge.functions.outputs import VOLUME_COLUMNS
from syncgauge.operators.attempts import (
    with_attempt_times,
    latest_attempt,
    with_attempts,
    with_sync_metrics,
)
from syncgauge.operators.connections import exclude_deleted_connections
from syncgauge.operators.jobs import sync_jobs
from syncgauge.operators.lookups import broadcast_if_small
from syncgauge.sources.tables import read_tables, stream_table
from syncgauge.storage.scratch import materialize, new_scratch_path
from syncgauge.storage.tables import DEFAULT_BUCKETS, StoredTable, partition_by_bucket
from syncgauge.streaming.runner import DEFAULT_INTERVAL_SECONDS, start_stream

# The start time and raw output are stored as tiebreakers against attempts in later batches.
_LATEST_SCHEMA = """
    config_id string, id bigint, started_at timestamp_ntz, finished_at timestamp_ntz, output string,
    duration_seconds double,
    records_committed double, records_emitted double, bytes_committed double, bytes_emitted double
"""


def stream_last_sync_stats(
    attempts: DataFrame,
    connections: DataFrame,
    jobs: DataFrame,
    path: str,
    interval_seconds: int | None = DEFAULT_INTERVAL_SECONDS,
    buckets: int = DEFAULT_BUCKETS,
) -> StreamingQuery:
    """Upsert the latest attempt per connection from each micro-batch into the stored table.

    A late-arriving older attempt never overwrites a newer one. Attempts with no matching row in
    `jobs` are ignored.
    """
    table = _latest_attempts_table(attempts.sparkSession, path, buckets)

    def upsert_batch(batch: DataFrame) -> None:
        syncs = sync_jobs(_lookup_jobs_for_attempts(jobs, batch))
        job_attempts = with_attempt_times(
            with_attempts(syncs, batch, keep_untried=False)
        )
        updates = exclude_deleted_connections(latest_attempt(job_attempts), connections)
        table.merge(with_sync_metrics(updates), latest_attempt)

    return start_stream(attempts, upsert_batch, f"{path}/checkpoint", interval_seconds)


def read_last_sync_stats(
    spark: SparkSession, path: str, buckets: int = DEFAULT_BUCKETS
) -> DataFrame:
    """Read the sync stats that `stream_last_sync_stats` writes under `path`."""
    stored = _latest_attempts_table(spark, path, buckets).read()
    return stored.select(
        F.col("config_id").alias("connection_id"),
        F.col("id").alias("job_id"),
        "finished_at",
        "duration_seconds",
        *VOLUME_COLUMNS,
    )


def _lookup_jobs_for_attempts(jobs: DataFrame, attempts: DataFrame) -> DataFrame:
    """Return the jobs referenced by a batch of attempts, without shuffling all jobs per batch."""
    job_ids = materialize(attempts.select(F.col("job_id").alias("id")).distinct())
    min_id, max_id = job_ids.agg(F.min("id"), F.max("id")).first()
    # Job ids increase over time, so the range filter lets the scan skip files of older jobs.
    return jobs.filter(F.col("id").between(min_id, max_id)).join(
        broadcast_if_small(job_ids), "id", "semi"
    )


def _latest_attempts_table(spark: SparkSession, path: str, buckets: int) -> StoredTable:
    return StoredTable(
        spark,
        f"{path}/latest",
        _LATEST_SCHEMA,
        partition_by_bucket("config_id", buckets),
    )


def run_stream_last_sync_stats(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    interval_seconds: int | None = None,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Stream the attempts table and return the latest sync stats for each connection."""
    target = target or new_scratch_path(spark, "last-sync")
    attempts = stream_table(spark, folder, "attempts")
    tables = read_tables(spark, folder, "connections", "jobs")
    stream_last_sync_stats(
        attempts, *tables, target, interval_seconds, buckets
    ).awaitTermination()
    return read_last_sync_stats(spark, target, buckets)
