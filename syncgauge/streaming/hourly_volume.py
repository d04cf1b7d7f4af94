"""Hourly record and byte totals, including late attempts and deduplicating redelivered ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from syncgauge.functions.numbers import coalesce_zero
from syncgauge.functions.outputs import VOLUME_COLUMNS
from syncgauge.functions.times import HOUR, floor_time, timestamp_literal
from syncgauge.operators.attempts import with_parsed_output
from syncgauge.operators.jobs import job_time
from syncgauge.sources.tables import rebalance_scan, stream_table
from syncgauge.storage.scratch import materialize, new_scratch_path
from syncgauge.storage.tables import StoredTable, partition_by_day
from syncgauge.streaming.runner import DEFAULT_INTERVAL_SECONDS, start_stream

_VOLUME_COLUMNS = ", ".join(f"{name} double" for name in VOLUME_COLUMNS)
_DEDUP_STATE_SCHEMA = (
    f"hour_start timestamp_ntz, digest binary, malformed boolean, {_VOLUME_COLUMNS}"
)
_TOTALS_SCHEMA = f"hour_start timestamp_ntz, attempt_count bigint, malformed_count bigint, {_VOLUME_COLUMNS}"


def hourly_volume_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the output table of `stream_hourly_volume`, with one row of totals per hour."""
    return StoredTable(spark, f"{path}/totals", _TOTALS_SCHEMA)


def stream_hourly_volume(
    attempts: DataFrame,
    path: str,
    interval_seconds: int | None = DEFAULT_INTERVAL_SECONDS,
) -> StreamingQuery:
    """Maintain hourly attempt totals across all job types.

    Each distinct attempt adds one small row to a deduplication table. Duplicates fall into the
    same hour regardless of when they arrive, so a micro-batch needs only its own hours from that
    table to deduplicate attempts and recompute the totals.
    """
    spark = attempts.sparkSession
    dedup_table = StoredTable(
        spark, f"{path}/seen", _DEDUP_STATE_SCHEMA, partition_by_day("hour_start")
    )
    totals_table = hourly_volume_table(spark, path)

    def process_batch(batch_df: DataFrame) -> None:
        entries = materialize(_build_dedup_entries(rebalance_scan(batch_df)))
        affected_hours = entries.select("hour_start").distinct()
        earliest_hour = affected_hours.agg(F.min("hour_start")).first()[0]
        if earliest_hour is None:
            return
        dedup_table.append_new(entries, ["digest"])
        recomputed_totals = (
            dedup_table.read(dedup_table.partitions_of(affected_hours))
            .filter(F.col("hour_start") >= timestamp_literal(earliest_hour))
            .join(affected_hours, "hour_start", "left_semi")
            .groupBy("hour_start")
            .agg(
                F.count("*").alias("attempt_count"),
                F.count_if("malformed").alias("malformed_count"),
                *(F.sum(name).alias(name) for name in VOLUME_COLUMNS),
            )
        )
        unchanged_totals = totals_table.read().join(
            affected_hours, "hour_start", "left_anti"
        )
        totals_table.overwrite(unchanged_totals.unionByName(recomputed_totals))

    return start_stream(attempts, process_batch, f"{path}/checkpoint", interval_seconds)


def _build_dedup_entries(attempts: DataFrame) -> DataFrame:
    # Casting to string preserves microseconds, and JSON distinguishes null from any other value.
    row_json = F.to_json(
        F.array(*(F.col(name).cast("string") for name in attempts.columns))
    )
    return (
        with_parsed_output(attempts.filter(job_time().isNotNull()))
        .select(
            floor_time(job_time(), HOUR).alias("hour_start"),
            F.unhex(F.sha2(row_json, 256)).alias("digest"),
            "malformed",
            *(coalesce_zero(name).alias(name) for name in VOLUME_COLUMNS),
        )
        .distinct()
    )


def run_stream_hourly_volume(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    interval_seconds: int | None = None,
) -> DataFrame:
    """Stream the attempts table and return the records and bytes synced per hour."""
    target = target or new_scratch_path(spark, "hourly-volume")
    attempts = stream_table(spark, folder, "attempts")
    stream_hourly_volume(attempts, target, interval_seconds).awaitTermination()
    return hourly_volume_table(spark, target).read()
