"""Repartitioning to a target partition size ahead of high-cardinality aggregations.

Spark partially aggregates each input split before the shuffle. When nearly every row is its own
group, as in deduplication, this saves nothing and holds the whole split in memory, at about thirty
times its size on disk. Repartitioning first lets the scan stream and bounds memory use per task.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from syncgauge.functions import ColumnOrName

ROWS_PER_TASK_SETTING = "spark.syncgauge.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 350_000


def repartition_by_keys(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    row_count: int,
    group_sizes: DataFrame | None = None,
) -> DataFrame:
    """Repartition by `keys`, with enough partitions for up to `row_count` rows.

    Later aggregations need no further shuffle if they group by these keys. All rows of a key go to
    one partition, so choose high-cardinality keys to avoid skew.

    `group_sizes` lists every value of one column, such as the day, with its row count. It is
    broadcast, so it must be small. Each value is assigned a proportional range of partitions
    instead of being spread over all of them. The result then has a `task` column with the partition
    id, which later aggregations must group by in place of the keys.
    """
    num_partitions = _get_num_partitions(df.sparkSession, row_count)
    if group_sizes is None:
        return df.repartition(num_partitions, *keys)
    return _with_partition_id(df, keys, num_partitions, group_sizes).repartitionById(
        num_partitions, "task"
    )


def repartition_by_key_range(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Like `repartition_by_keys`, but co-locate adjacent keys. Reads the input three times."""
    return df.repartitionByRange(
        _get_num_partitions(df.sparkSession, df.count()), *keys
    )


def _with_partition_id(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    num_partitions: int,
    group_sizes: DataFrame,
) -> DataFrame:
    """Add a `task` partition id by splitting the groups' cumulative row offsets into equal ranges.

    The hash of `keys` determines a row's offset within its group.
    """
    group_offsets = group_sizes.toDF("_group", "_size").select(
        "*",
        (F.sum("_size").over(Window.orderBy("_group")) - F.col("_size")).alias(
            "_start"
        ),
        F.sum("_size").over(Window.partitionBy()).alias("_total"),
    )
    row_offset = F.col("_start") + F.pmod(F.xxhash64(*keys), F.col("_size"))
    partition_id = (
        (row_offset * num_partitions / F.col("_total")).cast("int").alias("task")
    )
    join_condition = F.col(group_sizes.columns[0]).eqNullSafe(F.col("_group"))
    return df.join(F.broadcast(group_offsets), join_condition).select(
        *df.columns, partition_id
    )


def _get_num_partitions(spark: SparkSession, row_count: int) -> int:
    rows_per_task = int(
        spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK))
    )
    return max(
        math.ceil(row_count / rows_per_task), spark.sparkContext.defaultParallelism
    )
