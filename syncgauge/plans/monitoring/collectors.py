"""Availability and outage reports for the collectors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncgauge.functions.times import to_utc_date, elapsed_seconds
from syncgauge.operators.ordered import with_previous_row
from syncgauge.operators.stretches import find_streaks
from syncgauge.sources.tables import read_table


def compute_collection_availability(runs: DataFrame) -> DataFrame:
    """Return the success rate, run duration, top error and longest gap per instance and day.

    A gap is measured from the previous run by run ID, even if that run was on a different day.
    """
    is_failed = ~F.col("ok")
    stats_by_error = (
        with_previous_row(runs, ["instance"], ["run_id"], "finished_at")
        .groupBy(
            "instance",
            to_utc_date("finished_at").alias("run_day"),
            F.when(is_failed, F.col("error_class")).alias("error"),
        )
        .agg(
            F.count("*").alias("runs"),
            F.count_if(is_failed).alias("failures"),
            F.sum("duration_seconds").alias("seconds"),
            F.max("duration_seconds").alias("slowest"),
            F.max(elapsed_seconds("previous.finished_at", "finished_at")).alias("gap"),
        )
    )
    run_count = F.sum("runs")
    failed_runs = F.sum("failures")
    error_rank = F.when(F.isnotnull("error"), F.struct(-F.col("runs"), "error"))
    return stats_by_error.groupBy("instance", "run_day").agg(
        run_count.alias("run_count"),
        failed_runs.alias("failed_runs"),
        ((run_count - failed_runs) / run_count).alias("availability"),
        (F.sum("seconds") / run_count).alias("mean_duration_seconds"),
        F.max("slowest").alias("max_duration_seconds"),
        F.min(error_rank)["error"].alias("top_error"),
        F.max("gap").alias("longest_gap_seconds"),
    )


def find_collection_outages(runs: DataFrame) -> DataFrame:
    """Return one row per streak of failed runs, with the maximum staleness of the served data."""
    outages = find_streaks(
        runs, ["instance"], ["run_id"], ~F.col("ok"), ["finished_at", "error_class"]
    )
    stale_until = F.coalesce("after.finished_at", "last.finished_at")
    return outages.select(
        "instance",
        F.col("first.run_id").alias("first_run_id"),
        F.col("first.finished_at").alias("started_at"),
        F.col("first.error_class").alias("first_error"),
        F.col("length").alias("failed_runs"),
        F.col("before.finished_at").alias("last_success_at"),
        F.col("after.finished_at").alias("recovered_at"),
        elapsed_seconds("before.finished_at", stale_until).alias("stale_seconds"),
    )


def run_collection_availability(spark: SparkSession, folder: str) -> DataFrame:
    """Report each collector's daily success rate, run duration and longest gap between runs."""
    return compute_collection_availability(read_table(spark, folder, "collection_runs"))


def run_collection_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Report the periods in which a collector kept failing and served stale data."""
    return find_collection_outages(read_table(spark, folder, "collection_runs"))
