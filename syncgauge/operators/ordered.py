"""Skew-resistant running totals, previous-row lookups and row numbers.

A window partitioned by key sends all rows of a key to one task, and a single connection or instance
can account for a third of a table. These operators range-partition by the key *and* order columns
instead, which yields evenly sized partitions regardless of key distribution. Window functions run
within each partition, and results for keys that span several partitions are merged using one
summary row per partition.

`order_by` lists the sort columns (ascending, nulls first) and should be unique within each key.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from syncgauge.functions import ColumnOrName, as_column
from syncgauge.functions.numbers import coalesce_zero, integer_divide
from syncgauge.operators.lookups import broadcast_if_small
from syncgauge.storage.scratch import materialize

_TRAILING_BLOCK_ROWS = 4096


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of `value` over the preceding (or following) rows with the same key."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    looks_ahead: bool = False

    def over(
        self, value: Column, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        """Return the aggregate as a window expression that excludes the current row."""
        # Reverse the sort to look ahead, as unbounded following frames take quadratic time.
        direction = F.desc if self.looks_ahead else F.asc
        window = Window.partitionBy(*partition_by).orderBy(*map(direction, order_by))
        return self.aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )


def _null_safe_add(left: Column, right: Column) -> Column:
    return coalesce_zero(left) + coalesce_zero(right)


def sum_before(value: ColumnOrName) -> RunningAggregate:
    """Sum `value` over the preceding rows, defaulting to 0 if there are none."""
    return RunningAggregate(as_column(value), F.sum, _null_safe_add)


def sum_after(value: ColumnOrName) -> RunningAggregate:
    """Sum `value` over the following rows, defaulting to 0 if there are none."""
    return RunningAggregate(as_column(value), F.sum, _null_safe_add, looks_ahead=True)


def max_before(value: ColumnOrName) -> RunningAggregate:
    """Take the maximum non-null value over the preceding rows.

    For a struct that starts with the order columns, this is the previous row.
    """
    return RunningAggregate(as_column(value), F.max, F.greatest)


def min_after(value: ColumnOrName) -> RunningAggregate:
    """Take the minimum non-null value over the following rows.

    For a struct that starts with the order columns, this is the next row.
    """
    return RunningAggregate(as_column(value), F.min, F.least, looks_ahead=True)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **aggregates: RunningAggregate
) -> DataFrame:
    """Add one column per running aggregate. If `keys` is empty, the whole table is one group."""
    partitioned = df.repartitionByRange(*keys, *order_by).withColumn(
        "_slice", F.spark_partition_id()
    )
    if not keys:
        partitioned, keys = partitioned.withColumn("_all", F.lit(0)), ["_all"]
    # Range bounds are sampled, so materialize the partitions to keep them stable across both reads.
    partitioned = materialize(partitioned)
    group_cols = [*keys, "_slice"]

    summaries = partitioned.groupBy(*group_cols).agg(
        *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
    )
    cross_partition_aggs = [
        agg.over(F.col(name), keys, ["_slice"]).alias(name)
        for name, agg in aggregates.items()
    ]
    # Only the first and last key of a partition can span other partitions, so this DataFrame has
    # at most two rows per shuffle partition regardless of table size.
    carryover = summaries.select(
        F.struct(*group_cols).alias("_piece"),
        F.struct(*cross_partition_aggs).alias("_carried"),
        F.count("*").over(Window.partitionBy(*keys)).alias("_slices"),
    ).filter(F.col("_slices") > 1)

    local_aggs = {
        name: agg.over(agg.value, group_cols, order_by)
        for name, agg in aggregates.items()
    }
    merged_aggs = {
        name: agg.combine(F.col(name), F.col("_carried")[name])
        for name, agg in aggregates.items()
    }
    return (
        partitioned.withColumns(local_aggs)
        .join(F.broadcast(carryover), F.struct(*group_cols) == F.col("_piece"), "left")
        .withColumns(merged_aggs)
        .select(*df.columns, *aggregates)
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], name: str = "position"
) -> DataFrame:
    """Add a consecutive 1-based row number within each key."""
    zero_indexed = with_running_aggregates(
        df, keys, order_by, **{name: sum_before(F.lit(1))}
    )
    return zero_indexed.withColumn(name, F.col(name) + 1)


def with_presorted_row_number(
    df: DataFrame, keys: Sequence[str], name: str = "position"
) -> DataFrame:
    """Like `with_row_number`, but without a shuffle. `df` must be sorted and then materialized."""
    indexed = df.withColumns(
        {"_slice": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
    )
    preceding_count = F.sum("_rows").over(
        Window.partitionBy(*keys).orderBy("_slice")
    ) - F.col("_rows")
    offsets = materialize(
        indexed.groupBy(*keys, "_slice")
        .agg(F.count("*").alias("_rows"), F.min("_row").alias("_first"))
        .select(
            *keys, "_slice", (preceding_count + 1 - F.col("_first")).alias("_shift")
        )
    )
    return indexed.join(broadcast_if_small(offsets), [*keys, "_slice"]).select(
        *df.columns, (F.col("_row") + F.col("_shift")).alias(name)
    )


def with_previous_row(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *value_cols: str
) -> DataFrame:
    """Add `previous`: a struct of `order_by` and `value_cols` from the key's previous row, or null."""
    return with_running_aggregates(
        df, keys, order_by, previous=max_before(F.struct(*order_by, *value_cols))
    )


def with_trailing_values(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: str,
    window_size: int,
    block_size: int = _TRAILING_BLOCK_ROWS,
) -> DataFrame:
    """Add `trailing`: the non-null `value`s of the key's previous `window_size` rows, oldest first.

    Rows are split into blocks, and the last `window_size` rows of each are replicated to the next.
    """
    block_size = max(block_size, window_size)
    row_number = F.col("_position")
    primary_block = integer_divide(row_number, block_size)
    target_blocks = F.sequence(
        primary_block, integer_divide(row_number + window_size, block_size)
    )
    window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(row_number)
        .rowsBetween(-window_size, -1)
    )
    return (
        with_row_number(df, keys, order_by, "_position")
        .withColumn("_block", F.explode(target_blocks))
        .withColumn("trailing", F.collect_list(value).over(window))
        .filter(F.col("_block") == primary_block)
        .drop("_position", "_block")
    )
