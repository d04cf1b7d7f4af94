"""Sync health, data freshness and error budgets per connection and team."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from syncgauge.functions.numbers import coalesce_zero
from syncgauge.functions.text import ACTIVE_STATUSES, has_status, normalize_status
from syncgauge.functions.times import (
    DAY,
    elapsed_seconds,
    timestamp_literal,
    seconds_between,
)
from syncgauge.operators.connections import filter_active_connections
from syncgauge.operators.jobs import (
    filter_completed_syncs,
    job_time,
    filter_recent_jobs,
    sync_jobs,
)
from syncgauge.operators.ordered import max_before, with_running_aggregates
from syncgauge.operators.quantiles import compute_exact_percentiles
from syncgauge.period import AS_OF
from syncgauge.plans.collection.inventory import connection_states
from syncgauge.sources.tables import read_tables


def connection_dashboard(
    connections: DataFrame,
    jobs: DataFrame,
    critical_connections: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Return each live connection's status, sync counts, success rate and critical flag.

    The success rate is succeeded / (succeeded + failed) over all time; other statuses are ignored.
    """
    is_failed = has_status("failed")
    is_succeeded = has_status("succeeded")
    latest_job = F.max(
        F.struct(job_time(), "id", normalize_status("status").alias("status"))
    )
    sync_stats = (
        sync_jobs(jobs)
        .groupBy(F.col("config_id").alias("connection_id"))
        .agg(
            F.count("*").alias("sync_jobs"),
            F.count_if(has_status(*ACTIVE_STATUSES)).alias("active_jobs"),
            F.count_if(
                is_failed & (job_time() >= timestamp_literal(as_of - DAY))
            ).alias("failed_last_24h"),
            F.try_divide(
                F.count_if(is_succeeded), F.count_if(is_succeeded | is_failed)
            ).alias("rate"),
            latest_job["status"].alias("last_job_status"),
        )
    )
    count_cols = ["sync_jobs", "active_jobs", "failed_last_24h"]
    critical_flags = critical_connections.select(
        "connection_id", F.lit(True).alias("watched")
    ).distinct()
    return (
        connection_states(connections)
        .join(sync_stats, "connection_id", "left")
        .join(critical_flags, "connection_id", "left")
        .select(
            "connection_id",
            "connection_name",
            "status",
            F.isnotnull("watched").alias("critical"),
            *(coalesce_zero(name).alias(name) for name in count_cols),
            F.col("rate").alias("success_rate"),
            "last_job_status",
        )
    )


def compute_connection_freshness(
    connections: DataFrame,
    jobs: DataFrame,
    as_of: datetime,
    tolerance: float = 2.0,
    default_interval: timedelta = DAY,
) -> DataFrame:
    """Classify each active connection as 'fresh', 'overdue' or 'never' by its last successful sync.

    The source tables have no schedule, so the sync interval is inferred as the median gap between
    sync creation times. A connection is overdue if its last success is more than `tolerance`
    intervals old.
    """
    active_connections = filter_active_connections(connections).select(
        F.col("id").alias("config_id")
    )
    syncs = sync_jobs(jobs)
    last_successes = (
        syncs.filter(has_status("succeeded"))
        .groupBy("config_id")
        .agg(F.max(job_time()).alias("last_success_at"))
    )
    sync_starts = syncs.select("config_id", "created_at").dropna().distinct()
    lagged_starts = with_running_aggregates(
        sync_starts, ["config_id"], ["created_at"], previous=max_before("created_at")
    )
    median_intervals = compute_exact_percentiles(
        lagged_starts.withColumn("gap", seconds_between("previous", "created_at")),
        ["config_id"],
        "gap",
        {"usual_gap_seconds": 50},
    )
    age = elapsed_seconds("last_success_at", timestamp_literal(as_of))
    max_age = (
        F.coalesce("usual_gap_seconds", F.lit(default_interval.total_seconds()))
        * tolerance
    )
    freshness = (
        F.when(age.isNull(), "never").when(age > max_age, "overdue").otherwise("fresh")
    )
    return (
        active_connections.join(last_successes, "config_id", "left")
        .join(median_intervals, "config_id", "left")
        .select(
            F.col("config_id").alias("connection_id"),
            "last_success_at",
            age.alias("age_seconds"),
            "usual_gap_seconds",
            freshness.alias("freshness"),
        )
    )


def compute_team_error_budget(
    jobs: DataFrame,
    critical_connections: DataFrame,
    as_of: datetime,
    objective: float = 0.95,
    days: int = 28,
) -> DataFrame:
    """Compute the error budget consumed by each team's critical connections.

    `objective` is the target sync success rate (SLO) over the `days` up to `as_of`. `budget_used`
    is the failure rate over that window divided by the allowed failure rate, and `burn_rate` is
    the same ratio for the last 24 hours. Values above 1 mean the objective is being missed.
    """
    if not 0 <= objective < 1:
        raise ValueError(
            f"the objective must be at least 0 and below 1, not {objective}"
        )
    is_failed = F.col("failed")
    in_last_24h = job_time() >= timestamp_literal(as_of - DAY)
    connection_stats = (
        filter_completed_syncs(filter_recent_jobs(jobs, as_of, days * DAY))
        .filter(job_time() <= timestamp_literal(as_of))
        .groupBy(F.col("config_id").alias("connection_id"))
        .agg(
            F.count("*").alias("syncs"),
            F.count_if(is_failed).alias("failures"),
            F.count_if(in_last_24h).alias("syncs_today"),
            F.count_if(is_failed & in_last_24h).alias("failures_today"),
        )
    )

    def compute_budget_ratio(failures_col: str, syncs_col: str) -> Column:
        return F.try_divide(F.sum(failures_col), F.sum(syncs_col) * (1 - objective))

    return (
        critical_connections.select("team", "connection_id")
        .distinct()
        .join(connection_stats, "connection_id", "left")
        .groupBy("team")
        .agg(
            F.count("*").alias("connection_count"),
            coalesce_zero(F.sum("syncs")).alias("ended_jobs"),
            coalesce_zero(F.sum("failures")).alias("failed_jobs"),
            compute_budget_ratio("failures", "syncs").alias("budget_used"),
            compute_budget_ratio("failures_today", "syncs_today").alias("burn_rate"),
        )
    )


def run_connection_dashboard(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Report the status, job counts and success rate of each live connection."""
    tables = read_tables(spark, folder, "connections", "jobs", "critical_connections")
    return connection_dashboard(*tables, as_of)


def run_connection_freshness(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Report whether each active connection is overdue relative to its median sync interval."""
    return compute_connection_freshness(
        *read_tables(spark, folder, "connections", "jobs"), as_of
    )


def run_team_error_budget(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF, objective: float = 0.95
) -> DataFrame:
    """Report whether each team's critical connections meet a success rate objective."""
    tables = read_tables(spark, folder, "jobs", "critical_connections")
    return compute_team_error_budget(*tables, as_of, objective)
