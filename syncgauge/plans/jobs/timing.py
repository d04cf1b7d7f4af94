"""Sync wait times, retries and durations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncgauge.functions.numbers import coalesce_zero
from syncgauge.functions.text import has_status
from syncgauge.functions.times import to_utc_date, duration_seconds, elapsed_seconds
from syncgauge.operators.attempts import deduplicate_attempts, with_attempts
from syncgauge.operators.connections import with_connection
from syncgauge.operators.jobs import sync_jobs
from syncgauge.operators.quantiles import compute_exact_percentiles
from syncgauge.sources.tables import read_tables
from syncgauge.storage.scratch import materialize

DURATION_QUANTILES = {"p50_seconds": 0.5, "p95_seconds": 0.95, "p99_seconds": 0.99}


def compute_daily_wait_and_retries(jobs: DataFrame, attempts: DataFrame) -> DataFrame:
    """Compute sync, attempt and retry counts and exact wait time percentiles per creation date.

    Wait time is measured from job creation to the start of the first attempt. `rescued_jobs`
    counts the jobs that succeeded after more than one attempt.
    """
    attempt_stats = (
        deduplicate_attempts(attempts)
        .groupBy(F.col("job_id").alias("id"))
        .agg(F.count("*").alias("tries"), F.min("created_at").alias("first_try"))
    )
    job_stats = materialize(
        sync_jobs(jobs)
        .filter(F.isnotnull("created_at"))
        .join(attempt_stats, "id", "left")
        .select(
            to_utc_date("created_at").alias("created_day"),
            coalesce_zero("tries").alias("tries"),
            has_status("succeeded").alias("succeeded"),
            elapsed_seconds("created_at", "first_try").alias("wait"),
        )
    )
    is_retried = F.col("tries") > 1
    daily_counts = job_stats.groupBy("created_day").agg(
        F.count("*").alias("sync_jobs"),
        F.sum("tries").alias("attempt_count"),
        F.count_if(is_retried).alias("retried_jobs"),
        F.count_if(is_retried & F.col("succeeded")).alias("rescued_jobs"),
    )
    percentiles = {"median_wait_seconds": 50, "p95_wait_seconds": 95}
    daily_waits = compute_exact_percentiles(
        job_stats, ["created_day"], "wait", percentiles
    )
    return daily_counts.join(daily_waits, "created_day", "left").select(
        *daily_counts.columns, *percentiles
    )


def estimate_duration_quantiles(
    connections: DataFrame,
    jobs: DataFrame,
    attempts: DataFrame,
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate p50, p95 and p99 sync attempt durations per destination using mergeable sketches.

    Attempts missing either of their own timestamps are excluded. Attempts without a destination
    form a single group.
    """
    timed_attempts = deduplicate_attempts(
        attempts.dropna(subset=["created_at", "updated_at"])
    )
    job_destinations = with_connection(sync_jobs(jobs), connections).select(
        "id", "destination_id"
    )
    approx_quantiles = F.percentile_approx(
        duration_seconds("attempt_created_at", "attempt_updated_at"),
        list(DURATION_QUANTILES.values()),
        int(1 / rank_error),
    )
    return (
        with_attempts(job_destinations, timed_attempts, keep_untried=False)
        .groupBy("destination_id")
        .agg(
            F.count("*").alias("attempt_count"),
            *(
                approx_quantiles[index].alias(name)
                for index, name in enumerate(DURATION_QUANTILES)
            ),
        )
    )


def run_daily_wait_and_retries(spark: SparkSession, folder: str) -> DataFrame:
    """Report daily sync wait times and how often syncs succeeded after a retry."""
    return compute_daily_wait_and_retries(
        *read_tables(spark, folder, "jobs", "attempts")
    )


def run_approx_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Report approximate median and tail durations of sync attempts for each destination."""
    return estimate_duration_quantiles(
        *read_tables(spark, folder, "connections", "jobs", "attempts")
    )
