"""Helpers for starting `foreachBatch` streaming queries that update stored tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

DEFAULT_INTERVAL_SECONDS = 30
MAX_INTERVAL_SECONDS = 3600


def validate_interval(interval_seconds: int | None) -> None:
    """Raise ValueError unless the interval is None or an integer from 0 to 3600 seconds."""
    if interval_seconds is None:
        return
    if (
        type(interval_seconds) is not int
        or not 0 <= interval_seconds <= MAX_INTERVAL_SECONDS
    ):
        raise ValueError(
            f"the interval must be 0 to {MAX_INTERVAL_SECONDS} seconds, not {interval_seconds!r}"
        )


def start_stream(
    df: DataFrame,
    process_batch: Callable[[DataFrame], object],
    checkpoint: str,
    interval_seconds: int | None,
) -> StreamingQuery:
    """Start a query that calls `process_batch` on each micro-batch, at most once per interval.

    If `interval_seconds` is None, the query processes all available data and then stops.
    """
    validate_interval(interval_seconds)
    writer = df.writeStream.foreachBatch(lambda batch, _: process_batch(batch))
    if interval_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{interval_seconds} seconds")
    return writer.start(checkpointLocation=checkpoint)
