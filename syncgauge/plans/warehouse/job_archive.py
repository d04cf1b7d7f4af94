"""Split the job history into a working set that the gauges still need and an archive.

Collecting from the working set gives the same gauges as collecting from the full history, and its
cost does not grow with the history. Both sets are partitions of one stored table, with separate
directories for jobs and attempts, so a job and its attempts move between sets atomically.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncgauge.functions.numbers import coalesce_zero
from syncgauge.functions.text import ACTIVE_STATUSES, has_status
from syncgauge.functions.times import DAY, timestamp_literal
from syncgauge.operators.jobs import job_time
from syncgauge.operators.lookups import broadcast_if_small
from syncgauge.period import AS_OF
from syncgauge.plans.collection.last_sync import latest_sync_jobs
from syncgauge.sources.schemas import SCHEMAS, get_ddl
from syncgauge.sources.tables import read_tables
from syncgauge.storage.scratch import materialize, new_scratch_path
from syncgauge.storage.tables import DEFAULT_ID_SPAN, Partitioning, StoredTable

ARCHIVED_REASONS = ("orphan", "old")

# Each row is either a job or an attempt. Attempt rows store their job's id in `id`.
_SCHEMA = f"{get_ddl('jobs')}, output string, kind string, archived boolean"
_WORKING_PARTITIONS = ["working-jobs", "working-attempts"]


def job_archive_table(
    spark: SparkSession, path: str, id_span: int = DEFAULT_ID_SPAN
) -> StoredTable:
    """Return the table that holds both the working set and the archive.

    The archive is partitioned by id range, so an update rewrites only the affected ranges.
    """
    archive_partition = f"concat('archived-', kind, '-', id div {id_span:d})"
    partitioning = Partitioning(
        "part", f"if(archived, {archive_partition}, concat('working-', kind))"
    )
    return StoredTable(spark, path, _SCHEMA, partitioning)


def read_working_set(table: StoredTable) -> tuple[DataFrame, DataFrame]:
    """Return the `jobs` and `attempts` that a collection needs."""
    return _split_jobs_and_attempts(table.read(_WORKING_PARTITIONS))


def read_archived_set(table: StoredTable) -> tuple[DataFrame, DataFrame]:
    """Return the archived `jobs` and `attempts`."""
    return _split_jobs_and_attempts(table.read().filter(F.col("archived")))


def classify_jobs_for_archive(
    jobs: DataFrame, attempts: DataFrame, as_of: datetime
) -> DataFrame:
    """Return one row per job id with its `reason`, `archived` flag and attempt count.

    The working set keeps 'active' jobs, 'recent' jobs from the last day, and each connection's
    'latest_sync'. The rest are archived as 'old', or as 'orphan' if only attempts reference the id.
    """
    latest_job_ids = latest_sync_jobs(jobs, attempts).select(
        "id", F.lit(True).alias("wins")
    )
    attempt_counts = attempts.groupBy(F.col("job_id").alias("id")).count()
    reason = (
        F.when(F.isnull("is_job"), "orphan")
        .when(has_status(*ACTIVE_STATUSES), "active")
        .when(job_time() >= timestamp_literal(as_of - DAY), "recent")
        .when(F.col("wins"), "latest_sync")
        .otherwise("old")
    )
    return (
        jobs.withColumn("is_job", F.lit(True))
        .join(latest_job_ids, "id", "left")
        .join(attempt_counts, "id", "full")
        .select(
            F.col("id").alias("job_id"),
            reason.alias("reason"),
            reason.isin(*ARCHIVED_REASONS).alias("archived"),
            coalesce_zero("count").alias("attempt_rows"),
        )
    )


def archive_job_history(
    table: StoredTable, jobs: DataFrame, attempts: DataFrame, as_of: datetime
) -> DataFrame:
    """Upsert jobs and attempts, then reclassify them together with the stored working set.

    Returns the result of `classify_jobs_for_archive`. Input rows may be new or already stored. An
    incoming job replaces the stored one, and a duplicated attempt keeps the larger of its incoming
    and stored row counts. An archived job referenced by the input is reclassified, and moves back
    to the working set with all its attempts if it is needed.
    """
    rows = _union_jobs_and_attempts(jobs, attempts)
    affected_partitions = []
    unchanged_rows = table.read([])
    if table.exists():
        incoming_ids = materialize(rows.select("id").distinct())
        partition_keys = incoming_ids.withColumn(
            "kind", F.explode(F.lit(["jobs", "attempts"]))
        )
        candidate_rows = table.read(
            table.partitions_of(partition_keys.withColumn("archived", F.lit(True)))
        )
        matched_rows = candidate_rows.join(incoming_ids, "id", "left_semi")
        affected_partitions = table.partitions_of(matched_rows)
        unchanged_rows = table.read(affected_partitions).join(
            incoming_ids, "id", "left_anti"
        )
        stored_jobs, stored_attempts = _split_jobs_and_attempts(
            table.read(_WORKING_PARTITIONS).unionByName(matched_rows)
        )
        jobs = jobs.unionByName(stored_jobs.join(jobs.select("id"), "id", "left_anti"))
        stored_only_attempts = stored_attempts.exceptAll(
            attempts.select(*stored_attempts.columns)
        )
        attempts = attempts.unionByName(materialize(stored_only_attempts))

    classified_jobs = materialize(classify_jobs_for_archive(jobs, attempts, as_of))
    working_ids = classified_jobs.filter(~F.col("archived")).select(
        F.col("job_id").alias("id"), "archived"
    )
    rows = _union_jobs_and_attempts(jobs, attempts).join(
        broadcast_if_small(working_ids), "id", "left"
    )
    table.replace(
        _WORKING_PARTITIONS + affected_partitions,
        rows.fillna({"archived": True}).unionByName(unchanged_rows),
    )
    return classified_jobs


def _union_jobs_and_attempts(jobs: DataFrame, attempts: DataFrame) -> DataFrame:
    attempt_rows = attempts.withColumnRenamed("job_id", "id").withColumn(
        "kind", F.lit("attempts")
    )
    return jobs.withColumn("kind", F.lit("jobs")).unionByName(
        attempt_rows, allowMissingColumns=True
    )


def _split_jobs_and_attempts(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    df = df.withColumn("job_id", F.col("id"))
    kinds = ("jobs", "attempts")
    return tuple(
        df.filter(F.col("kind") == kind).select(*SCHEMAS[kind]) for kind in kinds
    )


def run_archive_job_history(
    spark: SparkSession, folder: str, target: str | None = None, as_of: datetime = AS_OF
) -> DataFrame:
    """Split jobs and attempts into the working set that the gauges need and an archive."""
    table = job_archive_table(spark, target or new_scratch_path(spark, "job-archive"))
    return archive_job_history(
        table, *read_tables(spark, folder, "jobs", "attempts"), as_of
    )
