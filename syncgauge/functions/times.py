"""Arithmetic on timezone-naive UTC timestamps (`timestamp_ntz`).

Built-ins such as `date_trunc` and `unix_micros` depend on the session time zone. These expressions
do not, so results are consistent across time zones and daylight saving transitions.
"""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from syncgauge.functions import ColumnOrName, as_column

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1)


def to_naive_utc(dt: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive input is assumed to be in UTC already."""
    if dt.tzinfo is None:
        return dt
    return dt.astimezone(timezone.utc).replace(tzinfo=None)


def utc_now() -> datetime:
    """Return the current time as a naive UTC datetime."""
    return to_naive_utc(datetime.now(timezone.utc))


def check_aligned(dt: datetime, step: timedelta) -> datetime:
    """Return `dt` as naive UTC if it is aligned to `step`; raise ValueError otherwise."""
    dt = to_naive_utc(dt)
    if (dt - EPOCH) % step:
        raise ValueError(f"{dt} is not a multiple of {step}")
    return dt


def timestamp_literal(dt: datetime) -> Column:
    """Build a UTC `timestamp_ntz` literal from a datetime."""
    return F.lit(to_naive_utc(dt).isoformat()).cast("timestamp_ntz")


def as_utc(timestamp: ColumnOrName) -> Column:
    """Convert a timezone-aware timestamp to UTC. A plain cast would use the session time zone."""
    return timestamp_literal(EPOCH) + F.unix_micros(timestamp) * F.lit(
        timedelta(microseconds=1)
    )


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return `end - start` in signed fractional seconds; null if either is null."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)").cast("double")


def elapsed_seconds(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return `end - start` in fractional seconds; 0 if negative, null if either is null."""
    seconds = seconds_between(start, end)
    return F.when(seconds < 0, 0.0).otherwise(seconds)


def duration_seconds(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return `end - start` in fractional seconds; 0 if negative or if either is null."""
    return F.greatest(seconds_between(start, end), F.lit(0.0))


def epoch_seconds(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to fractional seconds since the Unix epoch."""
    return seconds_between(timestamp_literal(EPOCH), timestamp)


def to_utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return as_column(timestamp).cast("date")


def floor_time(timestamp: ColumnOrName, step: timedelta) -> Column:
    """Round a timestamp down to a multiple of `step`."""
    if step <= timedelta(0) or step.microseconds:
        raise ValueError(f"step must be a positive number of whole seconds, not {step}")
    midnight = to_utc_date(timestamp).cast("timestamp_ntz")
    seconds = F.unix_date(to_utc_date(timestamp)).cast("long") * int(
        DAY.total_seconds()
    )
    seconds += (as_column(timestamp) - midnight).cast("long")
    floored_seconds = seconds - F.pmod(seconds, F.lit(int(step.total_seconds())))
    return timestamp_literal(EPOCH) + floored_seconds.cast("interval second")


def ceil_time(timestamp: ColumnOrName, step: timedelta) -> Column:
    """Round a timestamp up to a multiple of `step`."""
    return floor_time(as_column(timestamp) - timedelta(microseconds=1), step) + step
