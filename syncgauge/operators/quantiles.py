"""Exact percentiles for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from syncgauge.operators.ordered import sum_after, sum_before, with_running_aggregates


def compute_exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute nearest-rank percentiles per key: the value at ascending rank ceil(p * n / 100).

    Returns one row per key that has a non-null value, with `value_count` and, for each name in
    `percentiles`, that column and `<name>_exceeded`, the number of values strictly above it.

    Spark's built-in exact percentile collects all of a key's values in one task's memory. This
    implementation counts each distinct value first and then ranks the values in parallel.
    """
    value_counts = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("_equal"))
    )
    ranked = with_running_aggregates(
        value_counts,
        keys,
        [value_col],
        _below=sum_before("_equal"),
        _above=sum_after("_equal"),
    )
    rank = F.col("_below") + F.col("_equal")
    agg_exprs = []
    for name, percentile in percentiles.items():
        meets_percentile = rank * 100 >= (rank + F.col("_above")) * percentile
        agg_exprs.append(F.min(F.when(meets_percentile, F.col(value_col))).alias(name))
        agg_exprs.append(
            F.max(F.when(meets_percentile, F.col("_above"))).alias(f"{name}_exceeded")
        )
    return ranked.groupBy(*keys).agg(F.sum("_equal").alias("value_count"), *agg_exprs)
