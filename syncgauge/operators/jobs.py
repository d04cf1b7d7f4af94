"""Filters on jobs."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from syncgauge.functions.text import ACTIVE_STATUSES, SYNC, has_status, is_one_of
from syncgauge.functions.times import timestamp_literal


def job_time() -> Column:
    """Return when a job or attempt was last modified: `updated_at`, falling back to `created_at`."""
    return F.coalesce("updated_at", "created_at")


def is_sync() -> Column:
    """Return whether both `scope` and `config_type` indicate a sync. Never null."""
    return is_one_of("scope", SYNC) & is_one_of("config_type", SYNC)


def sync_jobs(jobs: DataFrame) -> DataFrame:
    """Return only sync jobs, excluding resets, checks and other job types."""
    return jobs.filter(is_sync())


def active_jobs(jobs: DataFrame) -> DataFrame:
    """Return the running or pending jobs, regardless of type or age."""
    return jobs.filter(has_status(*ACTIVE_STATUSES))


def filter_recent_jobs(
    jobs: DataFrame, as_of: datetime, lookback: timedelta
) -> DataFrame:
    """Return the jobs last modified at or after `as_of - lookback`, with no upper bound."""
    cutoff = timestamp_literal(as_of - lookback)
    updated_at = F.col("updated_at")
    created_at = F.col("created_at")
    # Unlike a filter on `job_time()`, this predicate is pushed down to Parquet and JDBC sources.
    return jobs.filter(
        (updated_at >= cutoff) | (updated_at.isNull() & (created_at >= cutoff))
    )


def filter_completed_syncs(jobs: DataFrame) -> DataFrame:
    """Return the sync jobs that failed or succeeded, adding a boolean `failed` column."""
    completed_syncs = sync_jobs(jobs).filter(has_status("failed", "succeeded"))
    return completed_syncs.withColumn("failed", has_status("failed"))
