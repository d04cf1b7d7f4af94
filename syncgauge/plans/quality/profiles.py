"""Source data profiling, to compare actual values with what the collector expects."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncgauge.functions.documents import (
    extract_json_shape,
    extract_json_paths_with_fallback,
)
from syncgauge.functions.text import CONNECTION_STATUSES, JOB_STATUSES, SYNC, is_one_of
from syncgauge.sources.tables import read_table, read_tables, rebalance_scan


def profile_status_values(connections: DataFrame, jobs: DataFrame) -> DataFrame:
    """Return each raw status and job type with its share of rows and whether it is recognised."""
    known_job_values = {
        "status": JOB_STATUSES,
        "scope": (SYNC,),
        "config_type": (SYNC,),
    }
    connection_profile = _profile_column_values(
        connections, "connections", {"status": CONNECTION_STATUSES}
    )
    return connection_profile.unionByName(
        _profile_column_values(jobs, "jobs", known_job_values)
    )


def profile_output_paths(attempts: DataFrame) -> DataFrame:
    """Return each JSON path and type in valid outputs, with its row count and first and last seen.

    A path that appears or disappears shows when the output format changed. Outputs have few
    distinct shapes, so rows are aggregated by shape first and paths are extracted once per shape.
    """
    shapes = attempts.groupBy(extract_json_shape("output").alias("shape")).agg(
        F.count("*").alias("attempt_rows"),
        F.min("created_at").alias("first_seen"),
        F.max("created_at").alias("last_seen"),
    )
    return (
        shapes.select("*", F.inline(extract_json_paths_with_fallback("shape")))
        .groupBy("path", "json_type")
        .agg(
            F.sum("attempt_rows").alias("attempt_rows"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def _profile_column_values(
    df: DataFrame, table: str, known_values: dict[str, tuple[str, ...]]
) -> DataFrame:
    is_recognised = F.coalesce(
        *(
            F.when(F.col("column_name") == column, is_one_of("raw_value", *values))
            for column, values in known_values.items()
        )
    )
    return (
        df.unpivot([], list(known_values), "column_name", "raw_value")
        .groupBy("column_name", "raw_value")
        .agg(F.count("*").alias("row_count"))
        .select(
            F.lit(table).alias("table_name"),
            "*",
            (F.col("row_count") / df.agg(F.count("*")).scalar()).alias("share"),
            is_recognised.alias("recognised"),
        )
    )


def run_status_value_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the status and job type values in use, flagging those the collector recognises."""
    return profile_status_values(*read_tables(spark, folder, "connections", "jobs"))


def run_output_path_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the JSON paths and types in attempt outputs over time to detect schema drift."""
    return profile_output_paths(rebalance_scan(read_table(spark, folder, "attempts")))
