"""Mergeable quantile sketches stored as plain rows: DDSketch (Masson, Rim and Lee, 2019).

A sketch counts values in geometrically growing buckets. It is a DataFrame of key columns, `bucket`
and `weight`, so sketches from different days or machines are merged by summing their weights.
Unlike a sampling-based sketch it is independent of input order, so a task retry cannot change a
threshold.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.01

# Smaller values are clamped to this minimum. Values up to 10**9 then need about 1,700 buckets.
MIN_TRACKED_VALUE = 1e-6

_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def build_sketches(df: DataFrame, key_cols: Sequence[str], value_col: str) -> DataFrame:
    """Build one sketch per key from a non-negative numeric column."""
    bucket = F.ceil(
        F.log(F.greatest(value_col, F.lit(MIN_TRACKED_VALUE)))
        / math.log(_BUCKET_GROWTH_FACTOR)
    )
    return df.groupBy(*key_cols, bucket.alias("bucket")).agg(
        F.count("*").alias("weight")
    )


def merge_sketches(sketches_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Merge the sketches that have the same values in `key_cols`."""
    return sketches_df.groupBy(*key_cols, "bucket").agg(F.sum("weight").alias("weight"))


def sketch_quantiles(
    sketches_df: DataFrame, key_cols: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return each key's total `weight` and one quantile column per entry in `probabilities`.

    Each quantile is the smallest bucket value whose cumulative fraction reaches the probability.
    """
    key_window = Window.partitionBy(*key_cols)
    cumulative_fraction = F.sum("weight").over(key_window.orderBy("bucket")) / F.sum(
        "weight"
    ).over(key_window)
    bucket_value = F.pow(F.lit(_BUCKET_GROWTH_FACTOR), "bucket") * (1 - RELATIVE_ERROR)
    quantile_cols = [
        F.min(F.when(F.col("reached") >= probability, bucket_value)).alias(name)
        for name, probability in probabilities.items()
    ]
    return (
        sketches_df.withColumn("reached", cumulative_fraction)
        .groupBy(*key_cols)
        .agg(F.sum("weight").alias("weight"), *quantile_cols)
    )
