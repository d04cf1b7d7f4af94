"""Job status transitions, which are only available from the change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncgauge.functions.text import normalize_status
from syncgauge.functions.times import duration_seconds
from syncgauge.operators.ordered import with_previous_row
from syncgauge.sources.tables import read_table


def compute_job_status_dwell(changes: DataFrame) -> DataFrame:
    """Compute the transition count and the mean and max dwell time per (from, to) status pair.

    Changes are processed in commit order. Updates that leave the status unchanged don't reset the
    dwell time, and a delete is treated as the status 'deleted'.
    """
    state = F.when(F.col("op") == "delete", "deleted").otherwise(
        normalize_status("status")
    )
    job_states = changes.select(
        "job_id", "change_id", "changed_at", state.alias("state")
    ).distinct()
    state_changes = (
        with_previous_row(job_states, ["job_id"], ["change_id"], "state")
        .filter(~F.col("state").eqNullSafe(F.col("previous.state")))
        .drop("previous")
    )
    dwell_seconds = duration_seconds("previous.changed_at", "changed_at")
    return (
        with_previous_row(
            state_changes, ["job_id"], ["change_id"], "state", "changed_at"
        )
        .filter(F.isnotnull("previous"))
        .groupBy(
            F.col("previous.state").alias("from_status"),
            F.col("state").alias("to_status"),
        )
        .agg(
            F.count("*").alias("transitions"),
            F.avg(dwell_seconds).alias("mean_dwell_seconds"),
            F.max(dwell_seconds).alias("max_dwell_seconds"),
        )
    )


def run_job_status_dwell(spark: SparkSession, folder: str) -> DataFrame:
    """Report job status transitions and the time spent in each status."""
    return compute_job_status_dwell(read_table(spark, folder, "job_changes"))
