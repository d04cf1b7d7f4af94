"""Formatting and parsing of individual lines in the Prometheus text format."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from syncgauge.catalog import NAME_PATTERN
from syncgauge.functions import ColumnOrName, as_column
from syncgauge.functions.numbers import DECIMAL_PATTERN

VALUE_PATTERN = rf"(?:{DECIMAL_PATTERN}|NaN|[+-]Inf)"

# Possessive quantifiers keep matching linear and avoid stack overflows on long label values.
_ESCAPED_TEXT_PATTERN = r'(?:[^"\\]++|\\[\\"n])*+'
_LABEL_PATTERN = rf'{NAME_PATTERN}="{_ESCAPED_TEXT_PATTERN}"'
_SAMPLE_LINE_PATTERN = rf"\A{NAME_PATTERN}(?:\{{{_LABEL_PATTERN}(?:,{_LABEL_PATTERN})*+\}})? {VALUE_PATTERN}\z"


def escape_label(value: Column) -> Column:
    """Escape only backslashes, double quotes and newlines in a label value."""
    for char, escaped in (("\\", "\\\\"), ('"', '\\"'), ("\n", "\\n")):
        value = F.replace(value, F.lit(char), F.lit(escaped))
    return value


def unescape_label(value: Column) -> Column:
    """Unescape a label value; the inverse of `escape_label`."""

    def unescape_segment(segment: Column) -> Column:
        return F.replace(
            F.replace(segment, F.lit('\\"'), F.lit('"')), F.lit("\\n"), F.lit("\n")
        )

    # Split on escaped backslashes first, so that one followed by 'n' is not read as a newline.
    unescaped = F.array_join(
        F.transform(F.split(value, r"\\\\"), unescape_segment), "\\"
    )
    return F.when(value.contains("\\"), unescaped).otherwise(value)


def format_series(metric: ColumnOrName, labels: Column) -> Column:
    """Format `metric{name="value",...}` with sorted labels; omit the braces for an empty map."""
    pairs = F.transform(
        F.sort_array(F.map_entries(labels)),
        lambda pair: F.concat(
            pair["key"], F.lit('="'), escape_label(pair["value"]), F.lit('"')
        ),
    )
    label_block = F.concat(F.lit("{"), F.array_join(pairs, ","), F.lit("}"))
    return F.concat_ws("", metric, F.nullif(label_block, F.lit("{}")))


def format_value(value: ColumnOrName) -> Column:
    """Format the value as a string that round-trips to the same double. Nulls are preserved."""
    value = as_column(value)
    return (
        F.when(value == float("inf"), "+Inf")
        .when(value == float("-inf"), "-Inf")
        .otherwise(value.cast("string"))
    )


def is_sample_line(line: ColumnOrName) -> Column:
    """Check whether the line consists of a metric name, optional labels, one space and a value."""
    return as_column(line).rlike(_SAMPLE_LINE_PATTERN)


def parse_metric_name(line: ColumnOrName) -> Column:
    """Extract the metric name from a sample line."""
    return F.substring_index(F.substring_index(line, " ", 1), "{", 1)


def parse_sample_labels(line: ColumnOrName) -> Column:
    """Parse a sample line's labels into an array of (key, value), keeping duplicate names."""

    def parse_label(pair: Column) -> Column:
        name = F.substring_index(pair, "=", 1)
        quoted = F.substr(pair, F.length(name) + 2)
        unquoted = F.substr(quoted, F.lit(2), F.length(quoted) - 2)
        return F.struct(name.alias("key"), unescape_label(unquoted).alias("value"))

    pairs = F.regexp_extract_all(line, F.lit(rf"[{{,]({_LABEL_PATTERN})"), 1)
    return F.transform(pairs, parse_label)


def parse_sample_value(line: ColumnOrName) -> Column:
    """Parse a sample line's value as a double."""
    return F.substring_index(line, " ", -1).try_cast("double")
