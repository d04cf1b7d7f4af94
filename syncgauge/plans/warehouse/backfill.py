"""Backfill point-in-time gauge values for the period before collection began.

Unlike a live collection, a backfill ignores events after each `as_of`.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from syncgauge.functions.text import TERMINAL_STATUSES, has_status
from syncgauge.functions.times import (
    DAY,
    HOUR,
    ceil_time,
    check_aligned,
    timestamp_literal,
)
from syncgauge.operators.attempts import (
    with_attempt_times,
    filter_attempts_by_jobs,
    latest_attempt,
    with_attempts,
    with_sync_metrics,
)
from syncgauge.operators.connections import exclude_deleted_connections
from syncgauge.operators.frames import create_time_grid
from syncgauge.operators.jobs import job_time, filter_recent_jobs, sync_jobs
from syncgauge.operators.ranking import get_latest_per_key
from syncgauge.period import AS_OF, PERIOD_START
from syncgauge.sources.tables import read_table, read_tables
from syncgauge.storage.scratch import materialize, new_scratch_path
from syncgauge.storage.tables import StoredTable, partition_by_day

LAST_SYNC_SCHEMA = """
    as_of timestamp_ntz, connection_id string, job_id bigint,
    duration_seconds double, records_committed double
"""


def outcome_counts_backfill(
    jobs: DataFrame, first: datetime, last: datetime
) -> DataFrame:
    """Compute the four outcome gauges at every whole hour from `first` through `last`.

    Lookback windows include both bounds, so a job exactly on the hour counts for one extra hour.
    """
    hour_bucket = ceil_time(job_time(), HOUR)
    hourly_counts = (
        filter_recent_jobs(jobs, first, DAY)
        .filter(
            has_status(*TERMINAL_STATUSES) & (job_time() <= timestamp_literal(last))
        )
        .groupBy(
            hour_bucket.alias("due"),
            (hour_bucket == job_time()).alias("on_the_hour"),
            F.lower("status").alias("status"),
        )
        .count()
    )

    def count_in_window(status: str, hours: int) -> Column:
        in_window = F.col("hours_later") < F.col("on_the_hour").cast("int") + hours
        total = F.sum(F.when(in_window & (F.col("status") == status), F.col("count")))
        return total.alias(f"{status}_last_{hours}h")

    gauges = (
        hourly_counts.withColumn(
            "hours_later", F.explode(F.sequence(F.lit(0), F.lit(24)))
        )
        .groupBy((F.col("due") + F.col("hours_later") * F.lit(HOUR)).alias("as_of"))
        .agg(
            count_in_window("failed", 1),
            count_in_window("failed", 24),
            count_in_window("succeeded", 24),
            count_in_window("cancelled", 24),
        )
    )
    hourly_grid = create_time_grid(jobs.sparkSession, "as_of", first, last, HOUR)
    return hourly_grid.join(gauges, "as_of", "left").fillna(0)


def last_sync_backfill_table(spark: SparkSession, path: str) -> StoredTable:
    """The table that `store_last_sync_backfill` fills, partitioned by day."""
    return StoredTable(spark, path, LAST_SYNC_SCHEMA, partition_by_day("as_of"))


def last_sync_backfill(
    connections: DataFrame,
    jobs: DataFrame,
    attempts: DataFrame,
    first: datetime,
    last: datetime,
) -> DataFrame:
    """Return each connection's latest finished sync attempt per midnight, `first` through `last`.

    Each attempt is ranked only at the first midnight at or after it finished, and the latest one
    is forward-filled over days without a sync. Jobs are selected by timestamp first, so only the
    selected jobs' outputs are read.
    """
    first, last = check_aligned(first, DAY), check_aligned(last, DAY)
    day_keys = ["config_id", "due"]

    def build_candidates(jobs_df: DataFrame, attempts_df: DataFrame) -> DataFrame:
        return (
            with_attempt_times(with_attempts(jobs_df, attempts_df))
            .filter(F.col("finished_at") <= timestamp_literal(last))
            .withColumn(
                "due",
                F.greatest(ceil_time("finished_at", DAY), timestamp_literal(first)),
            )
        )

    syncs = sync_jobs(jobs).filter(F.isnotnull("config_id"))
    latest_per_day = get_latest_per_key(
        build_candidates(syncs, attempts), day_keys, ["finished_at", "id"]
    )
    latest_jobs = materialize(
        exclude_deleted_connections(latest_per_day, connections)
        .select("id", "config_id", "created_at", "updated_at")
        .distinct()
    )
    latest_attempts = latest_attempt(
        build_candidates(latest_jobs, filter_attempts_by_jobs(attempts, latest_jobs)),
        day_keys,
    )

    # A connection has at most one row per day here, so every window partition is small.
    next_due = F.lead("due").over(Window.partitionBy("config_id").orderBy("due"))
    days_to_fill = F.date_diff(
        F.coalesce(next_due, timestamp_literal(last + DAY)), "due"
    )
    return (
        with_sync_metrics(latest_attempts)
        .withColumn("days_held", days_to_fill)
        .withColumn(
            "days_later", F.explode(F.sequence(F.lit(0), F.col("days_held") - 1))
        )
        .select(
            (F.col("due") + F.col("days_later") * F.lit(DAY)).alias("as_of"),
            F.col("config_id").alias("connection_id"),
            F.col("id").alias("job_id"),
            "duration_seconds",
            "records_committed",
        )
    )


def store_last_sync_backfill(
    table: StoredTable,
    connections: DataFrame,
    jobs: DataFrame,
    attempts: DataFrame,
    first: datetime,
    last: datetime,
) -> None:
    """Overwrite only the daily partitions from `first` through `last`."""
    first, last = check_aligned(first, DAY), check_aligned(last, DAY)
    if last < first:
        raise ValueError(f"the backfill ends ({last}) before it starts ({first})")
    days = [(first + offset * DAY).date() for offset in range((last - first).days + 1)]
    table.replace(days, last_sync_backfill(connections, jobs, attempts, first, last))


def run_outcome_counts_backfill(
    spark: SparkSession,
    folder: str,
    first: datetime = PERIOD_START,
    last: datetime = AS_OF,
) -> DataFrame:
    """Backfill the four outcome gauges for every hour of a past period."""
    return outcome_counts_backfill(read_table(spark, folder, "jobs"), first, last)


def run_last_sync_backfill(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    first: datetime = PERIOD_START + DAY,
    last: datetime = AS_OF,
) -> DataFrame:
    """Backfill and store each connection's latest sync metrics as of every past midnight."""
    table = last_sync_backfill_table(
        spark, target or new_scratch_path(spark, "last-sync-backfill")
    )
    tables = read_tables(spark, folder, "connections", "jobs", "attempts")
    store_last_sync_backfill(table, *tables, first, last)
    return table.read()
