"""A typed fact table of all sync attempts, so analysts do not have to parse the JSON output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncgauge.functions.numbers import coalesce_zero
from syncgauge.functions.outputs import VOLUME_COLUMNS
from syncgauge.functions.text import normalize_status
from syncgauge.functions.times import duration_seconds
from syncgauge.operators.attempts import (
    with_attempt_times,
    deduplicate_attempts,
    with_attempts,
    with_parsed_output,
)
from syncgauge.operators.jobs import sync_jobs
from syncgauge.sources.tables import read_tables, rebalance_scan
from syncgauge.storage.scratch import materialize, new_scratch_path
from syncgauge.storage.tables import StoredTable, partition_by_day

FACTS_SCHEMA = """
    job_id bigint, connection_id string, job_status string,
    started_at timestamp_ntz, finished_at timestamp_ntz, duration_seconds double,
    records_committed double, records_emitted double, bytes_committed double, bytes_emitted double,
    output_state string
"""
QUARANTINE_SCHEMA = """
    job_id bigint, connection_id string, started_at timestamp_ntz, finished_at timestamp_ntz,
    output_state string, raw_output string
"""


def attempt_facts_table(spark: SparkSession, path: str) -> StoredTable:
    """The facts under a path, partitioned by the day on which the attempt finished."""
    return StoredTable(
        spark, f"{path}/facts", FACTS_SCHEMA, partition_by_day("finished_at")
    )


def attempt_quarantine_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the quarantine table under `path`: unparseable attempts with their raw output."""
    return StoredTable(spark, f"{path}/quarantine", QUARANTINE_SCHEMA)


def attempt_facts(jobs: DataFrame, attempts: DataFrame) -> DataFrame:
    """Return one row per distinct sync attempt, plus one per sync job without attempts.

    `output_state` is 'ok', 'absent', 'malformed' or 'bad_leaf'. Only the last two states keep
    `raw_output`, so most of the JSON is never shuffled. Unknown volumes default to 0.
    """
    error_state = F.when(F.col("malformed"), "malformed").when(
        F.size("bad_leaves") > 0, "bad_leaf"
    )
    parsed_attempts = with_parsed_output(attempts).select(
        *attempts.columns,
        *VOLUME_COLUMNS,
        error_state.when(F.isnotnull("output"), "ok").alias("output_state"),
        F.when(error_state.isNotNull(), F.col("output")).alias("raw_output"),
    )
    # The join reads the attempts twice, so materialize them to parse the JSON only once.
    parsed_attempts = materialize(
        deduplicate_attempts(parsed_attempts).drop("output_digest")
    )
    return with_attempt_times(with_attempts(sync_jobs(jobs), parsed_attempts)).select(
        F.col("id").alias("job_id"),
        F.col("config_id").alias("connection_id"),
        normalize_status("status").alias("job_status"),
        "started_at",
        "finished_at",
        duration_seconds("started_at", "finished_at").alias("duration_seconds"),
        *(coalesce_zero(name).alias(name) for name in VOLUME_COLUMNS),
        F.coalesce("output_state", F.lit("absent")).alias("output_state"),
        "raw_output",
    )


def store_attempt_facts(
    jobs: DataFrame,
    attempts: DataFrame,
    facts_table: StoredTable,
    quarantine_table: StoredTable,
) -> None:
    """Overwrite the fact and quarantine tables. Attempts with unparseable output go to both."""
    facts = attempt_facts(jobs, attempts)
    quarantine_table.overwrite(facts.filter(F.isnotnull("raw_output")))
    facts_table.overwrite(facts)


def run_attempt_facts(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Build the day-partitioned fact table of sync attempts and quarantine unparseable outputs."""
    target = target or new_scratch_path(spark, "attempt-facts")
    facts_table = attempt_facts_table(spark, target)
    quarantine_table = attempt_quarantine_table(spark, target)
    jobs, attempts = read_tables(spark, folder, "jobs", "attempts")
    store_attempt_facts(jobs, rebalance_scan(attempts), facts_table, quarantine_table)
    return facts_table.read()
