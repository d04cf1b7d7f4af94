"""Column expressions for metric names and labels.

Labels are stored as JSON strings because Spark can neither group nor join on maps. Stored JSON
may list the labels in any order. The *label key* is the canonical form used to compare label
sets: compact JSON with sorted keys.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from syncgauge.catalog import DEFAULT_PREFIX, full_metric_name, normalize_prefix
from syncgauge.functions import ColumnOrName
from syncgauge.functions.text import UNKNOWN, to_string_key

MAX_LABEL_CHARS = 200
EMPTY_LABELS = "{}"


def metric_name(suffix: ColumnOrName, prefix: str = DEFAULT_PREFIX) -> Column:
    """Build the full metric name from a column of metric family suffixes."""
    return F.concat(F.lit(f"{normalize_prefix(prefix)}_"), suffix)


def in_metric_families(prefix: str, *suffixes: str) -> Column:
    """Check whether the `metric` column matches one of the given families under `prefix`."""
    return F.col("metric").isin(
        [full_metric_name(suffix, prefix) for suffix in suffixes]
    )


def normalize_label_value(value: ColumnOrName) -> Column:
    """Truncate a label value to 200 code points, replacing null with 'unknown'."""
    return F.coalesce(
        F.substring(to_string_key(value), 1, MAX_LABEL_CHARS), F.lit(UNKNOWN)
    )


def encode_labels(labels: Column) -> Column:
    """Serialize a map of labels to its label key."""
    return F.to_json(F.map_from_entries(F.sort_array(F.map_entries(labels))))


def decode_labels(labels: ColumnOrName = "labels") -> Column:
    """Parse a JSON string into a map of labels."""
    return F.from_json(labels, "map<string,string>")


def label_key(labels: ColumnOrName = "labels") -> Column:
    """Normalize a JSON string of labels to its label key."""
    return encode_labels(decode_labels(labels))


def label(name: str, labels: ColumnOrName = "labels") -> Column:
    """Extract one label's value from a JSON string; null if the label is missing."""
    return decode_labels(labels)[name]


def encode_label_columns(*columns: str) -> Column:
    """Build a label key from the given columns, using the column names as label names."""
    if not columns:
        return F.lit(EMPTY_LABELS)
    return F.to_json(
        F.struct(*(normalize_label_value(name).alias(name) for name in sorted(columns)))
    )
