"""Sync volume rollups, record count reconciliation and volume anomaly detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncgauge.functions.numbers import coalesce_zero, integer_divide
from syncgauge.functions.text import has_status
from syncgauge.functions.times import to_utc_date
from syncgauge.operators.attempts import (
    with_attempt_times,
    filter_attempts_by_jobs,
    deduplicate_attempts,
    with_attempts,
    with_last_attempt,
    with_parsed_output,
)
from syncgauge.operators.connections import with_connection
from syncgauge.operators.jobs import sync_jobs
from syncgauge.operators.ordered import with_trailing_values
from syncgauge.operators.ranking import get_latest_per_key
from syncgauge.sources.tables import read_tables, rebalance_scan
from syncgauge.storage.scratch import materialize


def route_volume_rollup(
    connections: DataFrame, jobs: DataFrame, attempts: DataFrame
) -> DataFrame:
    """Roll up attempts, records and bytes by day, destination and source, with subtotals.

    `depth` is the number of grouping columns for a row (0 is the grand total). It distinguishes
    subtotal nulls from nulls caused by an unknown day or endpoint.
    """
    volume_cols = ["records_committed", "bytes_committed"]
    rollup_cols = ["finish_day", "destination_id", "source_id"]
    parsed_attempts = deduplicate_attempts(
        with_parsed_output(attempts).select(*attempts.columns, *volume_cols)
    )
    # Pre-aggregate by connection and day to reduce the input to the join and the rollup.
    daily_totals = (
        with_attempt_times(
            with_attempts(sync_jobs(jobs), parsed_attempts, keep_untried=False)
        )
        .groupBy("config_id", to_utc_date("finished_at").alias("finish_day"))
        .agg(
            F.count("*").alias("attempt_count"),
            *(F.sum(coalesce_zero(name)).alias(name) for name in volume_cols),
        )
    )
    measure_cols = ["attempt_count", *volume_cols]
    return (
        with_connection(daily_totals, connections)
        .rollup(*rollup_cols)
        .agg(
            (len(rollup_cols) - F.bit_count(F.grouping_id())).alias("depth"),
            *(F.sum(name).alias(name) for name in measure_cols),
        )
        .select("depth", *rollup_cols, *measure_cols)
    )


def find_record_count_mismatches(jobs: DataFrame, attempts: DataFrame) -> DataFrame:
    """Return successful syncs whose last attempt has different emitted and committed record counts.

    Jobs whose last attempt is missing either count are inconclusive and excluded. Outputs are
    reduced to the two counts at scan time. The raw output, which is the tiebreaker for equal
    timestamps, is fetched only for jobs whose tied attempts have different counts.
    """
    emitted = F.col("records_emitted")
    committed = F.col("records_committed")
    job_cols = ["id", "config_id", "created_at", "updated_at"]
    successful_syncs = sync_jobs(jobs).filter(has_status("succeeded")).select(*job_cols)
    record_counts = with_parsed_output(attempts).select(
        "job_id",
        "created_at",
        "updated_at",
        F.struct(emitted, committed).alias("numbers"),
    )
    # Grouping by a struct gives a new shuffle key, so a skewed job is not held in a single task.
    count_bounds = (
        with_attempt_times(
            with_attempts(successful_syncs, record_counts, keep_untried=False)
        )
        .groupBy(F.struct(*job_cols).alias("job"), "finished_at", "started_at")
        .agg(F.min("numbers").alias("least"), F.max("numbers").alias("greatest"))
    )
    latest_bounds = get_latest_per_key(
        count_bounds, ["job"], ["finished_at", "started_at"]
    )
    latest_bounds = materialize(latest_bounds.select("job.*", "least", "greatest"))
    is_unambiguous = F.col("least") == F.col("greatest")
    tied_jobs = latest_bounds.filter(~is_unambiguous).select(*job_cols)
    resolved_ties = with_parsed_output(
        with_last_attempt(tied_jobs, filter_attempts_by_jobs(attempts, tied_jobs))
    )
    return (
        latest_bounds.filter(is_unambiguous)
        .select(*job_cols, "least.*")
        .unionByName(resolved_ties.select(*job_cols, emitted, committed))
        .filter(emitted != committed)
        .select(
            F.col("id").alias("job_id"),
            F.col("config_id").alias("connection_id"),
            emitted,
            committed,
            (emitted - committed).alias("missing_records"),
        )
    )


def detect_volume_anomalies(
    jobs: DataFrame,
    attempts: DataFrame,
    baseline_jobs: int = 10,
    min_baseline_jobs: int = 5,
    factor: float = 10.0,
) -> DataFrame:
    """Return successful syncs whose volume is more than `factor` times above or below baseline.

    The baseline is the median volume of the connection's previous `baseline_jobs` successful
    syncs. A job's volume is the maximum committed record count across its attempts; jobs with no
    count are skipped.
    """
    records = F.col("records_committed")
    baseline = F.col("baseline_records")
    job_volumes = (
        with_parsed_output(attempts)
        .groupBy(F.col("job_id").alias("id"))
        .agg(F.max(records).alias("records_committed"))
    )
    successful_syncs = (
        sync_jobs(jobs)
        .filter(has_status("succeeded"))
        .join(job_volumes, "id")
        .select("config_id", "created_at", "id", records)
        .dropna()
    )
    windowed_syncs = with_trailing_values(
        successful_syncs,
        ["config_id"],
        ["created_at", "id"],
        "records_committed",
        baseline_jobs,
    )
    sorted_volumes = F.sort_array("trailing")
    window_size = F.size("trailing")
    median_low, median_high = (
        F.get(sorted_volumes, integer_divide(index, 2).cast("int"))
        for index in (window_size - 1, window_size)
    )
    anomaly_type = F.when(records * factor < baseline, "drop").when(
        records > baseline * factor, "spike"
    )
    return (
        windowed_syncs.filter(window_size >= min_baseline_jobs)
        .withColumn("baseline_records", (median_low + median_high) / 2)
        .filter((baseline > 0) & anomaly_type.isNotNull())
        .select(
            F.col("id").alias("job_id"),
            F.col("config_id").alias("connection_id"),
            records,
            baseline,
            anomaly_type.alias("kind"),
        )
    )


def run_route_volume_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Report committed records and bytes per day, destination and source, with subtotals."""
    connections, jobs, attempts = read_tables(
        spark, folder, "connections", "jobs", "attempts"
    )
    return route_volume_rollup(connections, jobs, rebalance_scan(attempts))


def run_uncommitted_records(spark: SparkSession, folder: str) -> DataFrame:
    """Report successful syncs whose committed and emitted record counts differ."""
    return find_record_count_mismatches(*read_tables(spark, folder, "jobs", "attempts"))


def run_volume_anomalies(
    spark: SparkSession, folder: str, factor: float = 10.0
) -> DataFrame:
    """Report successful syncs whose record count dropped or spiked relative to previous syncs."""
    jobs, attempts = read_tables(spark, folder, "jobs", "attempts")
    return detect_volume_anomalies(jobs, rebalance_scan(attempts), factor=factor)
