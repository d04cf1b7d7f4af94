"""Gaps-and-islands detection of streaks, such as incidents and outages.

A streak is a maximal sequence of consecutive rows that satisfy a condition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from syncgauge.operators.ordered import max_before, with_running_aggregates


def get_streak_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    condition: Column,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the rows in each streak, plus the non-matching row that ends it.

    Besides the keys, the result has `row` (a struct of `order_by` and `extra_cols`), `inside`
    (whether the row satisfies the condition) and `before` (the last preceding row that does not, or
    null). The keys and `before` identify a streak.
    """
    row_struct = F.struct(*order_by, *extra_cols)
    in_streak = F.col("inside")
    flagged = with_running_aggregates(
        df.select(
            *keys,
            *order_by,
            *extra_cols,
            F.coalesce(condition, F.lit(False)).alias("inside")
        ),
        keys,
        order_by,
        before=max_before(F.when(~in_streak, row_struct)),
        previous=max_before(F.struct(*order_by, in_streak)),
    )
    return flagged.filter(in_streak | F.col("previous.inside")).select(
        *keys, "before", in_streak, row_struct.alias("row")
    )


def summarize_streaks(streak_rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate the output of `get_streak_rows` to one row per streak.

    `first` and `last` are the streak's first and last rows, `before` and `after` are the adjacent
    rows outside it (null if the key has none), and `length` is the number of rows in the streak.
    """
    matching_row = F.when(F.col("inside"), F.col("row"))
    return streak_rows.groupBy(*keys, "before").agg(
        F.min(matching_row).alias("first"),
        F.max(matching_row).alias("last"),
        F.count_if("inside").alias("length"),
        F.min(F.when(~F.col("inside"), F.col("row"))).alias("after"),
    )


def find_streaks(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    condition: Column,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Return one row per streak, with the columns described in `summarize_streaks`."""
    return summarize_streaks(
        get_streak_rows(df, keys, order_by, condition, extra_cols), keys
    )
