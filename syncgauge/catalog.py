"""Metric families published by a collector, and their naming rules."""

import re
from typing import NamedTuple

DEFAULT_PREFIX = "elt"

# Valid metric and label names in the Prometheus text format.
NAME_PATTERN = "[a-zA-Z_][a-zA-Z0-9_]*"

UP = "exporter_up"
LAST_SUCCESS = "exporter_last_success_timestamp_seconds"
COLLECTION_DURATION = "exporter_last_collection_duration_seconds"
RUNNING_JOBS = "running_jobs"
FAILED_1H = "sync_failed_last_1h"
FAILED_24H = "sync_failed_last_24h"
SUCCEEDED_24H = "sync_succeeded_last_24h"
CANCELLED_24H = "sync_cancelled_last_24h"
CONNECTION_INFO = "connection_info"
CONNECTION_STATUS = "connection_status"
SYNC_DURATION = "sync_last_duration_seconds"
RECORDS_COMMITTED = "sync_records_committed"
RECORDS_EMITTED = "sync_records_emitted"
BYTES_COMMITTED = "sync_bytes_committed"
BYTES_EMITTED = "sync_bytes_emitted"

HEALTH_GAUGES = (UP, LAST_SUCCESS, COLLECTION_DURATION)

# Map each job count column and latest-sync statistics column to its metric family.
JOB_GAUGES = {
    "running_jobs": RUNNING_JOBS,
    "failed_last_1h": FAILED_1H,
    "failed_last_24h": FAILED_24H,
    "succeeded_last_24h": SUCCEEDED_24H,
    "cancelled_last_24h": CANCELLED_24H,
}
SYNC_GAUGES = {
    "duration_seconds": SYNC_DURATION,
    "records_committed": RECORDS_COMMITTED,
    "records_emitted": RECORDS_EMITTED,
    "bytes_committed": BYTES_COMMITTED,
    "bytes_emitted": BYTES_EMITTED,
}

# Only the info metric has display name labels, so a rename churns one series instead of seven.
NAME_LABELS = ("connection_name", "source_name", "destination_name")


class MetricFamily(NamedTuple):
    """A gauge family's unprefixed name, help text and label names."""

    suffix: str
    help_text: str
    label_names: tuple[str, ...] = ()


# In publishing order.
METRIC_FAMILIES = (
    MetricFamily(UP, "1 if the newest collection succeeded, else 0."),
    MetricFamily(
        LAST_SUCCESS, "End of the newest successful collection, in Unix seconds."
    ),
    MetricFamily(
        COLLECTION_DURATION, "Length of the newest collection, successful or not."
    ),
    MetricFamily(RUNNING_JOBS, "Jobs that are under way or waiting."),
    MetricFamily(FAILED_1H, "Jobs that failed during the past hour."),
    MetricFamily(FAILED_24H, "Jobs that failed during the past day."),
    MetricFamily(SUCCEEDED_24H, "Jobs that succeeded during the past day."),
    MetricFamily(CANCELLED_24H, "Jobs that were cancelled during the past day."),
    MetricFamily(
        CONNECTION_INFO,
        "Display names of a connection.",
        ("connection_id", *NAME_LABELS),
    ),
    MetricFamily(
        CONNECTION_STATUS,
        "Present status of a connection.",
        ("connection_id", "status"),
    ),
    MetricFamily(
        SYNC_DURATION, "Length of the latest sync attempt.", ("connection_id",)
    ),
    MetricFamily(
        RECORDS_COMMITTED,
        "Records that the latest sync attempt stored.",
        ("connection_id",),
    ),
    MetricFamily(
        RECORDS_EMITTED,
        "Records that the latest sync attempt read.",
        ("connection_id",),
    ),
    MetricFamily(
        BYTES_COMMITTED,
        "Bytes that the latest sync attempt stored.",
        ("connection_id",),
    ),
    MetricFamily(
        BYTES_EMITTED, "Bytes that the latest sync attempt read.", ("connection_id",)
    ),
)


def check_name(name: str, description: str) -> str:
    """Return `name` if it is a valid metric or label name; raise ValueError otherwise."""
    if re.fullmatch(NAME_PATTERN, name) is None:
        raise ValueError(
            f"{description} {name!r} must hold only ASCII letters, digits and underscores,"
            " and must not start with a digit"
        )
    return name


def normalize_prefix(prefix: str) -> str:
    """Normalize a configured metric prefix, e.g. ' Data-Ops_ ' becomes 'data_ops'.

    Falls back to the default if the prefix is empty after stripping. Raises ValueError if it is
    not a valid start of a metric name.
    """
    stripped = prefix.strip().strip("-_")
    if not stripped:
        return DEFAULT_PREFIX
    return check_name(stripped.lower().replace("-", "_"), "metric prefix")


def full_metric_name(suffix: str, prefix: str = DEFAULT_PREFIX) -> str:
    """Return the prefixed name under which a metric family is published."""
    return f"{normalize_prefix(prefix)}_{suffix}"
