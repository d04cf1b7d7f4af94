"""Operators for joining jobs to their attempts.

The JSON `output` column accounts for most of the attempts table's size, and the table can be
heavily skewed towards one job. These operators therefore avoid shuffling outputs where possible,
and never put raw attempts on a join side where Spark cannot split skewed partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from syncgauge.functions.outputs import VOLUME_COLUMNS, read_output, sync_totals
from syncgauge.functions.times import duration_seconds
from syncgauge.operators.lookups import join_by_id
from syncgauge.operators.ranking import get_latest_per_key

ATTEMPT_ORDER = ("finished_at", "id", "started_at", "output")


def with_attempts(
    jobs: DataFrame, attempts: DataFrame, keep_untried: bool = True
) -> DataFrame:
    """Return one row per job and attempt, adding `attempt_created_at` and `attempt_updated_at`.

    Other attempt columns keep their names. If `keep_untried` is set, a job without attempts yields
    one row with null attempt columns. This left join is implemented as an inner join plus an anti
    join, because Spark cannot split a skewed key on the right side of an outer join.
    """
    renamed_attempts = attempts.withColumnsRenamed(
        {
            "job_id": "id",
            "created_at": "attempt_created_at",
            "updated_at": "attempt_updated_at",
        }
    )
    job_attempts = jobs.join(renamed_attempts, "id")
    if not keep_untried:
        return job_attempts
    unmatched_jobs = jobs.join(
        renamed_attempts.select("id").distinct(), "id", "left_anti"
    )
    return job_attempts.unionByName(unmatched_jobs, allowMissingColumns=True)


def with_attempt_times(job_attempts: DataFrame) -> DataFrame:
    """Add `started_at` and `finished_at` from the attempt's timestamps, falling back to the job's."""
    return job_attempts.withColumns(
        {
            "started_at": F.coalesce("attempt_created_at", "created_at"),
            "finished_at": F.coalesce("attempt_updated_at", "updated_at"),
        }
    )


def latest_attempt(
    job_attempts: DataFrame, keys: Sequence[str] = ("config_id",)
) -> DataFrame:
    """Return the latest attempt per key (by default, per connection).

    Attempts are ordered by finish time, with ties broken by job id, start time and output.
    """
    return get_latest_per_key(job_attempts, keys, ATTEMPT_ORDER)


def with_last_attempt(jobs: DataFrame, attempts: DataFrame) -> DataFrame:
    """Add `started_at`, `finished_at` and `output` from each job's last attempt.

    Attempts are ordered by finish time, then start time, then output. Null timestamps fall back to
    the job's, so the last attempt cannot be determined before the join. Attempts with the same
    null pattern can be compared though, so each job is pre-aggregated to at most four candidates
    before the shuffle.
    """
    attempt = F.struct("updated_at", "created_at", "output")
    null_mask = F.isnull("updated_at").cast("int") * 2 + F.isnull("created_at").cast(
        "int"
    )
    candidates = attempts.groupBy(F.col("job_id").alias("id")).agg(
        F.array(
            *(F.max(F.when(null_mask == mask, attempt)) for mask in range(4))
        ).alias("_finalists")
    )

    def fill_timestamps(candidate: Column) -> Column:
        return F.struct(
            F.coalesce(candidate["updated_at"], "updated_at").alias("finished_at"),
            F.coalesce(candidate["created_at"], "created_at").alias("started_at"),
            candidate["output"].alias("output"),
        )

    return (
        jobs.join(candidates, "id", "left")
        .withColumn(
            "_last",
            F.array_max(F.transform(F.array_compact("_finalists"), fill_timestamps)),
        )
        .select(
            *jobs.columns,
            F.coalesce("_last.started_at", "created_at").alias("started_at"),
            F.coalesce("_last.finished_at", "updated_at").alias("finished_at"),
            "_last.output",
        )
    )


def filter_attempts_by_jobs(attempts: DataFrame, jobs: DataFrame) -> DataFrame:
    """Return the attempts of the given (materialized) jobs, pruning the scan by job id range."""
    return join_by_id(
        attempts, jobs.select(F.col("id").alias("job_id")), ["job_id"], "left_semi"
    )


def output_digest() -> Column:
    """Return the 32-byte SHA-256 digest of `output`, used in its place when comparing rows."""
    return F.unhex(F.sha2("output", 256))


def deduplicate_attempts(attempts: DataFrame) -> DataFrame:
    """Replace `output` with `output_digest` and drop duplicate rows."""
    return (
        attempts.withColumn("output_digest", output_digest()).drop("output").distinct()
    )


def with_parsed_output(attempts: DataFrame) -> DataFrame:
    """Add the fields parsed by `read_output` as columns."""
    # Filters are not pushed down below a generator, so they cannot make Spark re-parse the output.
    return attempts.select("*", F.inline(F.array(read_output("output"))))


def with_sync_metrics(attempts: DataFrame, strict: bool = False) -> DataFrame:
    """Add `duration_seconds` and the four volume columns, each defaulting to 0 when unknown."""
    return attempts.withColumn("_totals", sync_totals("output", strict)).select(
        *attempts.columns,
        duration_seconds("started_at", "finished_at").alias("duration_seconds"),
        *(f"_totals.{name}" for name in VOLUME_COLUMNS),
    )
