"""Small constant DataFrames and unions, built in the JVM without starting Python workers."""

from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from syncgauge.functions.times import check_aligned, timestamp_literal


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty and can prune from joins and unions."""
    fields = StructType.fromDDL(schema)
    null_cols = [F.lit(None).cast(field.dataType).alias(field.name) for field in fields]
    return spark.range(0).select(*null_cols).limit(0)


def create_literal_df(
    spark: SparkSession, schema: str, rows: Sequence[Sequence]
) -> DataFrame:
    """Create a DataFrame from a few rows of literal values, such as a catalog."""
    if not rows:
        return create_empty_df(spark, schema)
    row_type = StructType.fromDDL(schema)
    structs = [F.struct(*map(F.lit, row)).cast(row_type) for row in rows]
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*structs)))


def create_time_grid(
    spark: SparkSession, col_name: str, start: datetime, end: datetime, step: timedelta
) -> DataFrame:
    """Create one row per multiple of `step` from `start` to `end` inclusive, in column `col_name`."""
    start = check_aligned(start, step)
    end = check_aligned(end, step)
    indices = spark.range(max((end - start) // step + 1, 0), numPartitions=1)
    return indices.select(
        (timestamp_literal(start) + F.col("id") * F.lit(step)).alias(col_name)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames, matching columns by name."""
    return reduce(lambda left, right: left.unionByName(right), dfs)
