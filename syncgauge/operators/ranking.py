"""Top-N and latest-row selection per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from syncgauge.functions import ColumnOrName


def get_top_n_per_key(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    order_by: Sequence[ColumnOrName],
    n: int,
) -> DataFrame:
    """Return the top `n` rows per key by descending `order_by`, nulls last.

    The `place` column holds each row's 1-based rank.

    Spark applies the limit on both sides of the shuffle (`WindowGroupLimit`), so even a heavily
    skewed key shuffles at most `n` rows from each input partition.
    """
    window = Window.partitionBy(*keys).orderBy(*map(F.desc_nulls_last, order_by))
    return df.withColumn("place", F.row_number().over(window)).filter(
        F.col("place") <= n
    )


def get_latest_per_key(
    df: DataFrame, keys: Sequence[ColumnOrName], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the top row per key by descending `order_by`, nulls last.

    Null keys form their own group.
    """
    return get_top_n_per_key(df, keys, order_by, 1).drop("place")
