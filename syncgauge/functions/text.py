"""Column expressions for identifiers, display names and statuses. Whitespace is never trimmed."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from syncgauge.functions import ColumnOrName, as_column

UNKNOWN = "unknown"

# The sync service's status and job type values, in lowercase.
CONNECTION_STATUSES = ("active", "inactive", "deprecated")
ACTIVE_STATUSES = ("running", "pending", "incomplete")
TERMINAL_STATUSES = ("succeeded", "failed", "cancelled")
JOB_STATUSES = ACTIVE_STATUSES + TERMINAL_STATUSES
SYNC = "sync"


def to_string_key(key: ColumnOrName) -> Column:
    """Cast an identifier or enum value to a string. Nulls are preserved."""
    return as_column(key).cast("string")


def is_blank(text: ColumnOrName) -> Column:
    """Check whether the string is null or empty."""
    return as_column(text).isNull() | (as_column(text) == "")


def display_name(name: ColumnOrName, fallback: ColumnOrName | None = None) -> Column:
    """Return the name, or `fallback` ('unknown' by default) if it is null or empty."""
    fallback_col = F.lit(UNKNOWN) if fallback is None else as_column(fallback)
    return F.when(is_blank(name), fallback_col).otherwise(as_column(name))


def normalize_status(status: ColumnOrName) -> Column:
    """Lowercase the status; null becomes 'unknown' and an empty string stays empty."""
    return F.coalesce(F.lower(status), F.lit(UNKNOWN))


def is_one_of(value: ColumnOrName, *allowed_values: str) -> Column:
    """Check whether the lowercased value is in `allowed_values`. Never null."""
    return as_column(value).isNotNull() & F.lower(value).isin(*allowed_values)


def has_status(*statuses: str) -> Column:
    """Check whether the lowercased `status` column is in `statuses`. Never null."""
    return is_one_of("status", *statuses)
