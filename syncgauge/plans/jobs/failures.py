"""Root cause analysis for the failure gauges: failed jobs, incidents and endpoint outages."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from syncgauge.catalog import NAME_LABELS
from syncgauge.functions.documents import extract_json_field
from syncgauge.functions.numbers import coalesce_zero
from syncgauge.functions.text import display_name, has_status
from syncgauge.functions.times import (
    DAY,
    HOUR,
    floor_time,
    timestamp_literal,
    seconds_between,
)
from syncgauge.operators.attempts import (
    with_attempt_times,
    filter_attempts_by_jobs,
    deduplicate_attempts,
    with_attempts,
)
from syncgauge.operators.connections import with_connection, with_endpoint_names
from syncgauge.operators.jobs import (
    filter_completed_syncs,
    job_time,
    filter_recent_jobs,
    sync_jobs,
)
from syncgauge.operators.stretches import find_streaks
from syncgauge.period import AS_OF
from syncgauge.sources.tables import (
    SourceTables,
    read_source_tables,
    read_table,
    read_tables,
    rebalance_scan,
)
from syncgauge.storage.scratch import materialize


def find_recent_failed_jobs(tables: SourceTables, as_of: datetime) -> DataFrame:
    """Return exactly the jobs in the 24-hour failure gauge, with name labels and attempt counts."""
    failed_jobs = materialize(
        filter_recent_jobs(tables.jobs, as_of, DAY).filter(has_status("failed"))
    )
    attempt_counts = (
        deduplicate_attempts(filter_attempts_by_jobs(tables.attempts, failed_jobs))
        .groupBy(F.col("job_id").alias("id"))
        .count()
    )
    enriched_jobs = with_connection(
        failed_jobs.join(attempt_counts, "id", "left"), tables.connections
    )
    return with_endpoint_names(enriched_jobs, tables.actors).select(
        F.col("id").alias("job_id"),
        job_time().alias("failed_at"),
        (job_time() >= timestamp_literal(as_of - HOUR)).alias("within_1h"),
        F.col("config_id").alias("connection_id"),
        *NAME_LABELS,
        coalesce_zero("count").alias("attempt_count"),
    )


def find_failure_incidents(jobs: DataFrame) -> DataFrame:
    """Return one row per streak of consecutive failed syncs on a connection, with recovery time.

    Only a success ends an incident; cancelled and unfinished jobs neither end nor extend it.
    """
    incidents = find_streaks(
        _get_sync_outcomes(jobs), ["config_id"], ["at", "id"], F.col("failed")
    )
    return incidents.select(
        F.col("config_id").alias("connection_id"),
        F.col("first.id").alias("first_job_id"),
        F.col("first.at").alias("started_at"),
        F.col("length").alias("failed_jobs"),
        F.col("after.at").alias("recovered_at"),
        seconds_between("first.at", "after.at").alias("recovery_seconds"),
    )


def endpoint_outages(
    actors: DataFrame,
    connections: DataFrame,
    jobs: DataFrame,
    period: timedelta = 6 * HOUR,
    min_connections: int = 2,
    min_failure_rate: float = 0.5,
) -> DataFrame:
    """Find time windows in which multiple connections sharing a source or destination failed."""
    # Pre-aggregate by connection to shrink the join and avoid a distinct count.
    connection_stats = (
        _get_sync_outcomes(jobs)
        .groupBy("config_id", floor_time("at", period).alias("period_start"))
        .agg(F.count("*").alias("ended"), F.count_if("failed").alias("failures"))
    )
    endpoints = connections.select(
        F.col("id").alias("config_id"),
        F.explode(F.array_distinct(F.array("source_id", "destination_id"))).alias(
            "actor_id"
        ),
    ).dropna()
    outages = (
        connection_stats.join(endpoints, "config_id")
        .groupBy("actor_id", "period_start")
        .agg(
            F.sum("ended").alias("ended_jobs"),
            F.sum("failures").alias("failed_jobs"),
            F.count_if(F.col("failures") > 0).alias("failing_connections"),
        )
        .filter(F.col("failing_connections") >= min_connections)
        .filter(F.col("failed_jobs") >= F.col("ended_jobs") * min_failure_rate)
    )
    return outages.join(actors, F.col("actor_id") == F.col("id"), "left").select(
        "actor_id",
        "period_start",
        display_name("name").alias("actor_name"),
        "ended_jobs",
        "failed_jobs",
        "failing_connections",
    )


def summarize_failure_reasons(jobs: DataFrame, attempts: DataFrame) -> DataFrame:
    """Count sync attempts and affected connections per failure reason.

    Error messages are too high-cardinality to use as gauge labels. `reason` is the message with
    quoted names and numbers masked, so that occurrences of the same error are grouped together.
    """

    def extract_reason(failure: Column) -> Column:
        message = F.try_variant_get(failure, "$.message", "string")
        masked_message = F.regexp_replace(message, '"[^"]*"', '"?"')
        return F.regexp_replace(
            F.regexp_replace(masked_message, "[0-9]+", "#"), r"[ \t\r\n]+", " "
        )

    failures = extract_json_field("output", ["failures"], "array<variant>")["part"]
    reasons = F.array_compact(F.transform(failures, extract_reason))
    attempt_reasons = deduplicate_attempts(
        attempts.withColumn("reason", F.explode(reasons))
    )
    return (
        with_attempt_times(
            with_attempts(sync_jobs(jobs), attempt_reasons, keep_untried=False)
        )
        .groupBy("reason")
        .agg(
            F.count("*").alias("attempt_count"),
            F.count_distinct("config_id").alias("connection_count"),
            F.min("finished_at").alias("first_seen"),
            F.max("finished_at").alias("last_seen"),
        )
    )


def _get_sync_outcomes(jobs: DataFrame) -> DataFrame:
    return (
        filter_completed_syncs(jobs)
        .select("config_id", "id", job_time().alias("at"), "failed")
        .dropna()
    )


def run_recent_failed_jobs(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Report the jobs counted by the failure gauges."""
    return find_recent_failed_jobs(read_source_tables(spark, folder), as_of)


def run_failure_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Report streaks of consecutive failed syncs per connection and their time to recovery."""
    return find_failure_incidents(read_table(spark, folder, "jobs"))


def run_endpoint_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Report sources and destinations whose connections failed in the same time window."""
    return endpoint_outages(
        *read_tables(spark, folder, "actors", "connections", "jobs")
    )


def run_failure_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Report sync failure reasons with the number of attempts and connections affected."""
    jobs, attempts = read_tables(spark, folder, "jobs", "attempts")
    return summarize_failure_reasons(jobs, rebalance_scan(attempts))
