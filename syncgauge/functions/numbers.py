"""Numeric column expressions for gauge values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from syncgauge.functions import ColumnOrName, as_column

# A decimal number with optional sign and exponent. Stricter than a cast, which also accepts '1d'.
DECIMAL_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"


def to_gauge_value(value: ColumnOrName, default: float = 0.0) -> Column:
    """Cast the value to a double, falling back to `default` if it is null or unparseable."""
    return F.coalesce(as_column(value).try_cast("double"), F.lit(float(default)))


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse a decimal string as a double; null for any other string."""
    text = as_column(text)
    return F.when(text.rlike(rf"\A{DECIMAL_PATTERN}\z"), text.try_cast("double"))


def is_finite(value: ColumnOrName) -> Column:
    """Return false for infinities and NaN (which Spark orders above infinity); null for null."""
    value = as_column(value)
    return (value > float("-inf")) & (value < float("inf"))


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), as_column(value))


def coalesce_zero(value: ColumnOrName) -> Column:
    """Replace null with a zero of the value's type."""
    return F.coalesce(value, F.lit(0))


def integer_divide(dividend: ColumnOrName, divisor: int) -> Column:
    """Perform integer division, which stays exact for values beyond double precision."""
    return F.call_function("div", as_column(dividend), F.lit(divisor))
