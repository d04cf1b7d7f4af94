"""Sync service load: job concurrency, stuck jobs and overlapping syncs."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from syncgauge.functions.text import ACTIVE_STATUSES, has_status
from syncgauge.functions.times import (
    HOUR,
    to_utc_date,
    floor_time,
    timestamp_literal,
    seconds_between,
)
from syncgauge.operators.frames import create_time_grid
from syncgauge.operators.jobs import active_jobs, job_time, sync_jobs
from syncgauge.operators.lookups import broadcast_if_small
from syncgauge.operators.ordered import sum_before, with_running_aggregates
from syncgauge.period import AS_OF, PERIOD_START
from syncgauge.sources.tables import read_table

# HyperLogLog with 2**15 registers has a standard error of about 0.6 %.
SKETCH_BITS = 15


def stuck_jobs(
    jobs: DataFrame, as_of: datetime, max_idle: timedelta = 6 * HOUR
) -> DataFrame:
    """Return active jobs that have been idle for longer than `max_idle` or have no timestamp.

    A job is `superseded`, and safe to cancel, if a later job on the same connection succeeded.
    """
    latest_successes = (
        jobs.filter(has_status("succeeded"))
        .groupBy("config_id")
        .agg(F.max("id").alias("success"))
    )
    return (
        active_jobs(jobs)
        .filter(
            job_time().isNull() | (job_time() < timestamp_literal(as_of - max_idle))
        )
        .join(broadcast_if_small(latest_successes), "config_id", "left")
        .select(
            F.col("id").alias("job_id"),
            F.col("config_id").alias("connection_id"),
            F.lower("status").alias("status"),
            seconds_between(job_time(), timestamp_literal(as_of)).alias("idle_seconds"),
            (F.col("success") > F.col("id")).eqNullSafe(True).alias("superseded"),
        )
    )


def find_overlapping_syncs(jobs: DataFrame) -> DataFrame:
    """Return syncs created while an earlier sync on the same connection was still open.

    A job ends at its last update, regardless of status. Open jobs are counted with a running sum
    over start and end events (a sweep line), which avoids a self-join.
    """
    created_at = F.col("created_at")
    updated_at = F.col("updated_at")
    has_duration = (updated_at > created_at).eqNullSafe(True)

    def build_event(event_time: Column, is_start: bool, delta: Column) -> Column:
        return F.struct(
            event_time.alias("at"), F.lit(is_start).alias("opens"), delta.alias("delta")
        )

    start_event = build_event(created_at, True, has_duration.cast("int"))
    end_event = build_event(updated_at, False, F.lit(-1))
    events = (
        sync_jobs(jobs)
        .dropna(subset=["config_id", "created_at"])
        .select(
            "config_id",
            "id",
            F.inline(F.array(start_event, end_event)),
            has_duration.alias("lasts"),
        )
        .filter(F.col("opens") | F.col("lasts"))
    )
    # At equal timestamps, end events sort before start events so back-to-back jobs don't overlap.
    order_cols = ["at", "opens", "id"]
    running_counts = with_running_aggregates(
        events, ["config_id"], order_cols, open_jobs=sum_before("delta")
    )
    return running_counts.filter(F.col("opens") & (F.col("open_jobs") > 0)).select(
        F.col("id").alias("job_id"),
        F.col("config_id").alias("connection_id"),
        F.col("at").alias("created_at"),
        "open_jobs",
    )


def build_running_jobs_timeline(
    jobs: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Return the initial and peak number of open jobs for each hour from `start` until `end`.

    A job is open from its creation until its last update, or indefinitely if its status is active.
    """
    created_at = F.col("created_at")
    is_active = has_status(*ACTIVE_STATUSES)

    def build_event(event_time: Column, delta: int) -> Column:
        return F.struct(event_time.alias("at"), F.lit(delta).alias("delta"))

    events = F.array(
        build_event(created_at, 1),
        build_event(F.when(~is_active, F.col("updated_at")), -1),
    )
    hourly_grid = create_time_grid(jobs.sparkSession, "at", start, end - HOUR, HOUR)
    net_deltas = (
        jobs.filter(
            created_at.isNotNull() & (is_active | (F.col("updated_at") > created_at))
        )
        .select(F.inline(events))
        .filter(F.col("at") < timestamp_literal(end))
        .unionByName(hourly_grid.withColumn("delta", F.lit(0)))
        # Clamp earlier events to `start` so they contribute to the initial count.
        .groupBy(F.greatest("at", timestamp_literal(start)).alias("at"))
        .agg(F.sum("delta").alias("delta"))
    )
    open_jobs = F.col("open_before") + F.col("delta")
    return (
        with_running_aggregates(net_deltas, [], ["at"], open_before=sum_before("delta"))
        .groupBy(floor_time("at", HOUR).alias("hour_start"))
        .agg(
            F.min_by(open_jobs, "at").alias("open_at_start"),
            F.max(open_jobs).alias("peak_open"),
        )
    )


def estimate_active_connections(jobs: DataFrame, days: int = 7) -> DataFrame:
    """Estimate rolling distinct counts of synced and failing connections for each day with syncs.

    The window covers `days` calendar days, including the current one. Daily HyperLogLog sketches
    are built once and then merged, so connection ids are never shuffled.
    """
    # Hash the id first, because the sketch would otherwise skip empty strings.
    connection_hash = F.xxhash64("config_id")
    failed_connection_hash = F.when(has_status("failed"), connection_hash)
    daily_sketches = (
        sync_jobs(jobs)
        .filter(F.isnotnull("config_id") & job_time().isNotNull())
        .groupBy(to_utc_date(job_time()).alias("day"))
        .agg(
            F.count("*").alias("jobs"),
            F.hll_sketch_agg(connection_hash, SKETCH_BITS).alias("synced"),
            F.hll_sketch_agg(failed_connection_hash, SKETCH_BITS).alias("failing"),
        )
    )
    window_end_dates = F.array(*(F.date_add("day", offset) for offset in range(days)))
    return (
        daily_sketches.withColumn("job_day", F.explode(window_end_dates))
        .groupBy("job_day")
        .agg(
            F.sum(F.when(F.col("day") == F.col("job_day"), F.col("jobs"))).alias(
                "job_count"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("synced")).alias(
                "synced_connections"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("failing")).alias(
                "failing_connections"
            ),
        )
        .filter(F.isnotnull("job_count"))
    )


def run_stuck_jobs(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Report jobs that count as running but have not been updated for hours."""
    return stuck_jobs(read_table(spark, folder, "jobs"), as_of)


def run_overlapping_syncs(spark: SparkSession, folder: str) -> DataFrame:
    """Report syncs that started before the connection's earlier syncs had ended."""
    return find_overlapping_syncs(read_table(spark, folder, "jobs"))


def run_running_jobs_timeline(
    spark: SparkSession,
    folder: str,
    start: datetime = PERIOD_START,
    end: datetime = AS_OF,
) -> DataFrame:
    """Report the initial and peak number of open jobs per hour."""
    return build_running_jobs_timeline(read_table(spark, folder, "jobs"), start, end)


def run_approx_active_connections(
    spark: SparkSession, folder: str, days: int = 7
) -> DataFrame:
    """Report approximate weekly active and failing connection counts for each day."""
    return estimate_active_connections(read_table(spark, folder, "jobs"), days)
