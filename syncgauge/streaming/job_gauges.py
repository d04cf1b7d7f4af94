"""The five job gauges, updated incrementally from the change feed of the jobs table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from syncgauge.catalog import DEFAULT_PREFIX
from syncgauge.functions.labels import metric_name
from syncgauge.functions.text import ACTIVE_STATUSES, has_status
from syncgauge.functions.times import DAY, timestamp_literal, utc_now
from syncgauge.operators.jobs import job_time
from syncgauge.period import FEED_END
from syncgauge.plans.collection.job_counts import job_outcome_counts, running_jobs
from syncgauge.plans.collection.snapshot import job_count_samples
from syncgauge.plans.warehouse import job_copy
from syncgauge.sources.tables import read_table, stream_table
from syncgauge.storage.scratch import new_scratch_path
from syncgauge.storage.tables import DEFAULT_ID_SPAN, Partition, StoredTable
from syncgauge.streaming.runner import DEFAULT_INTERVAL_SECONDS, start_stream


def job_gauges_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the output table of `stream_job_gauges`, which holds the five gauges."""
    return StoredTable(spark, f"{path}/gauges", "metric string, value double")


def stream_job_gauges(
    changes: DataFrame,
    jobs: DataFrame,
    path: str,
    interval_seconds: int | None = DEFAULT_INTERVAL_SECONDS,
    as_of: datetime | None = None,
    id_span: int = DEFAULT_ID_SPAN,
    prefix: str = DEFAULT_PREFIX,
) -> StreamingQuery:
    """Merge each batch of changes into a replica of `jobs` and publish all five gauges atomically.

    Counting jobs rather than changes counts each job once, in its latest state. The few active or
    recent jobs that can still affect a gauge are kept in a separate table, so a batch reads only
    the replica partitions it changed. The lookback windows end at `as_of` (by default each batch's
    processing time), which must not move backwards between restarts.
    """
    spark = jobs.sparkSession
    metric = metric_name("metric", prefix)
    replica_table = job_copy.job_copy_table(spark, f"{path}/jobs", id_span)
    countable_table = job_copy.job_copy_table(spark, f"{path}/countable", id_span)
    gauges_table = job_gauges_table(spark, path)

    def publish_gauges(partitions: list[Partition]) -> None:
        now = as_of or utc_now()
        is_countable = has_status(*ACTIVE_STATUSES) | (
            job_time() >= timestamp_literal(now - DAY)
        )
        countable_table.replace(
            partitions, replica_table.read(partitions).filter(is_countable)
        )
        countable_jobs = job_copy.current_jobs(countable_table)
        counts = running_jobs(countable_jobs), job_outcome_counts(countable_jobs, now)
        gauges_table.overwrite(job_count_samples(*counts).withColumn("metric", metric))

    def process_batch(batch_df: DataFrame) -> None:
        publish_gauges(job_copy.merge_job_changes(replica_table, batch_df))

    job_copy.seed_job_copy(replica_table, jobs)
    if not gauges_table.exists():
        publish_gauges(replica_table.partitions())
    return start_stream(changes, process_batch, f"{path}/checkpoint", interval_seconds)


def run_stream_job_gauges(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    interval_seconds: int | None = None,
    as_of: datetime | None = FEED_END,
    id_span: int = DEFAULT_ID_SPAN,
) -> DataFrame:
    """Stream the change feed and return the resulting job gauges."""
    target = target or new_scratch_path(spark, "job-gauges")
    changes = stream_table(spark, folder, "job_changes")
    jobs = read_table(spark, folder, "jobs")
    stream_job_gauges(
        changes, jobs, target, interval_seconds, as_of, id_span
    ).awaitTermination()
    return job_gauges_table(spark, target).read()
