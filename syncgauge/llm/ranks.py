"""Distributed row numbering for groups that are far too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from syncgauge.llm.corpus import save_stage, unique_column_name
from syncgauge.operators.ordered import with_row_number


def with_rank(
    df: DataFrame, group_col: str, order_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add a zero-based, consecutive row number per group, replacing any existing `output_col`.

    The input is evaluated once. Tied rows get distinct numbers and are still spread across tasks.
    """
    sort_keys = {f"order_{i}": F.col(column) for i, column in enumerate(order_cols)}
    sort_keys["tie"] = F.monotonically_increasing_id()
    # Materialize to keep the tie-breakers stable; nest the input to avoid column name collisions.
    nested = save_stage(
        df.select(
            F.col(group_col).alias("group"),
            *(key.alias(alias) for alias, key in sort_keys.items()),
            F.struct("*").alias("row"),
        )
    )
    temp_col = unique_column_name(df, f"_{output_col}")
    numbered = with_row_number(nested, ["group"], list(sort_keys))
    flattened = numbered.select("row.*", (F.col("position") - 1).alias(temp_col))
    return flattened.withColumn(output_col, F.col(temp_col)).drop(temp_col)
