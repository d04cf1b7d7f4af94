"""Statistics for synced data streams, which are too high-cardinality to use as gauge labels."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from syncgauge.functions.numbers import coalesce_zero
from syncgauge.functions.outputs import extract_stream_stats
from syncgauge.operators.attempts import output_digest
from syncgauge.operators.jobs import sync_jobs
from syncgauge.sources.tables import read_tables, rebalance_scan

_RECORD_COUNT_COLUMNS = ["records_emitted", "records_committed"]


def build_synced_stream_inventory(jobs: DataFrame, attempts: DataFrame) -> DataFrame:
    """Return the attempt count, record totals and last delivery time per connection and stream.

    Duplicate attempts count once, but all entries within an attempt are summed, even if they share
    a stream name. A delivery is an entry with committed records, dated by its attempt's end time.
    """

    def sum_record_counts() -> list[Column]:
        return [
            F.sum(coalesce_zero(name)).alias(name) for name in _RECORD_COUNT_COLUMNS
        ]

    attempt_keys = ["job_id", "created_at", "updated_at", "output_digest"]
    attempt_streams = (
        attempts.withColumn("output_digest", output_digest())
        .select(
            *attempt_keys,
            F.posexplode(extract_stream_stats("output")).alias("place", "entry"),
        )
        .select(*attempt_keys, "place", "entry.*")
        .distinct()
        .groupBy(*attempt_keys, "stream_name")
        .agg(
            *sum_record_counts(),
            F.bool_or(F.col("records_committed") > 0).alias("delivered"),
        )
    )
    syncs = sync_jobs(jobs).select("id", "config_id", "updated_at")
    finished_at = F.coalesce("updated_at", "job_updated_at")
    return (
        attempt_streams.join(
            syncs.toDF("job_id", "connection_id", "job_updated_at"), "job_id"
        )
        .groupBy("connection_id", "stream_name")
        .agg(
            F.count("*").alias("attempt_count"),
            *sum_record_counts(),
            F.max(F.when(F.col("delivered"), finished_at)).alias("last_delivered_at"),
        )
    )


def run_synced_stream_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Report each connection's streams with their record counts and last delivery time."""
    jobs, attempts = read_tables(spark, folder, "jobs", "attempts")
    return build_synced_stream_inventory(jobs, rebalance_scan(attempts))
