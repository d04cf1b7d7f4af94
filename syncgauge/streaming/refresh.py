"""Streaming queries that refresh the published snapshot.

Job statuses change and lookback windows advance even when no new rows arrive, so every refresh
runs a full collection over the current state of the tables.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from syncgauge.catalog import DEFAULT_PREFIX, HEALTH_GAUGES, normalize_prefix
from syncgauge.functions.labels import in_metric_families
from syncgauge.functions.times import as_utc
from syncgauge.plans.publishing.publish import (
    Source,
    check_source,
    publish_snapshot,
    served_snapshot,
)
from syncgauge.sources.tables import stream_table
from syncgauge.storage.scratch import new_scratch_path
from syncgauge.storage.snapshots import SnapshotStore
from syncgauge.streaming.runner import (
    DEFAULT_INTERVAL_SECONDS,
    validate_interval,
    start_stream,
)

# Maximum delay before a timer-based collector retries a failure, regardless of its interval.
RETRY_SECONDS = 10


def refresh_stream(
    requests: DataFrame,
    source: Source,
    store: SnapshotStore,
    instance: str,
    interval_seconds: int | None = DEFAULT_INTERVAL_SECONDS,
    prefix: str = DEFAULT_PREFIX,
    strict: bool = False,
    max_age: timedelta = timedelta(0),
) -> StreamingQuery:
    """Publish a snapshot whenever a `requested_at` is later than the published snapshot's `as_of`.

    Requests in the same micro-batch trigger one collection, as of the latest request. It is skipped
    if the published snapshot is less than `max_age` older than that request. A failed collection
    is logged, the previous snapshot is retained and the stream continues. Progress is restored
    from the run log, so replaying a batch after a restart does not publish duplicates.
    """
    check_source(source)
    validate_interval(interval_seconds)
    prefix = normalize_prefix(prefix)
    last_run_id, last_as_of = _get_refresh_progress(store, instance)
    query = None

    def refresh(batch: DataFrame) -> None:
        nonlocal last_run_id, last_as_of
        as_of = batch.agg(F.max("requested_at")).first()[0]
        if as_of is None or (
            last_as_of and (as_of <= last_as_of or as_of < last_as_of + max_age)
        ):
            return
        record = publish_snapshot(
            source, store, instance, last_run_id + 1, as_of, prefix, strict
        )
        last_run_id = record.run_id
        if record.ok:
            last_as_of = record.as_of
        elif query is not None and not query.isActive:
            # Stopping the stream cancels the collection. Fail the batch so it replays on restart.
            raise InterruptedError(f"run {record.run_id} was cut short by a stop")

    checkpoint = f"{store.path}/checkpoints/{instance}"
    query = start_stream(requests, refresh, checkpoint, interval_seconds)
    return query


def refresh_on_timer(
    source: Source,
    store: SnapshotStore,
    instance: str,
    interval_seconds: int = DEFAULT_INTERVAL_SECONDS,
    prefix: str = DEFAULT_PREFIX,
    strict: bool = False,
) -> StreamingQuery:
    """Refresh whenever the published snapshot is `interval_seconds` old in wall-clock time."""
    validate_interval(interval_seconds)
    ticks = store.spark.readStream.format("rate").option("numPartitions", 1).load()
    requests = ticks.select(as_utc("timestamp").alias("requested_at"))
    poll_seconds = min(interval_seconds, RETRY_SECONDS)
    max_age = timedelta(seconds=interval_seconds)
    return refresh_stream(
        requests, source, store, instance, poll_seconds, prefix, strict, max_age
    )


def _get_refresh_progress(
    store: SnapshotStore, instance: str
) -> tuple[int, datetime | None]:
    """Return the instance's last logged run id and its latest published `as_of`."""
    max_published_as_of = F.max(F.when(F.col("ok"), F.col("as_of")))
    last_run_id, as_of = (
        store.recent_runs(instance).agg(F.max("run_id"), max_published_as_of).first()
    )
    return last_run_id or 0, as_of


def run_refresh_stream(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    instance: str = "main",
    prefix: str = DEFAULT_PREFIX,
    interval_seconds: int | None = None,
) -> DataFrame:
    """Treat every scrape as a refresh request and return the resulting served data."""
    store = SnapshotStore(spark, target or new_scratch_path(spark, "snapshots"))
    scrapes = stream_table(spark, folder, "scrapes")
    requests = scrapes.select(F.col("scraped_at").alias("requested_at"))
    refresh_stream(
        requests, folder, store, instance, interval_seconds, prefix
    ).awaitTermination()
    return (
        served_snapshot(store, instance, prefix)
        .filter(F.isnotnull("as_of") & ~in_metric_families(prefix, *HEALTH_GAUGES))
        .select("as_of", "metric", "label_key", "value")
    )
