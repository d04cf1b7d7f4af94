"""Bitmask encoding of the runs in which a series was present.

Most series appear in many consecutive runs with the same long label string. When only presence
matters, the rows of 64 consecutive run ids (a *block*) are aggregated into one bitmask before the
first shuffle. This also removes duplicates and leaves up to 64 times fewer labels to shuffle and
parse. Sparse run ids compress less well but give the same results.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from syncgauge.functions import ColumnOrName, as_column
from syncgauge.functions.labels import label_key
from syncgauge.operators.lookups import broadcast_if_small
from syncgauge.storage.scratch import materialize

BLOCK_KEYS = ["instance", "block"]

_BLOCK_BITS = 6
_MAX_BIT_INDEX = 2**_BLOCK_BITS - 1


def get_block_id(run_id: ColumnOrName = "run_id") -> Column:
    """Return the id of the block that contains the run."""
    return F.shiftright(run_id, _BLOCK_BITS)


def get_run_bitmask() -> Column:
    """Return a bitmask with only the bit for the row's `run_id` set."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), _get_bit_index("run_id"))


def mask_contains_run(mask: ColumnOrName, run_id: ColumnOrName = "run_id") -> Column:
    """Check whether the run's bit is set. The mask must belong to the run's block."""
    return F.getbit(mask, _get_bit_index(run_id)) == 1


def decode_run_ids(mask: ColumnOrName) -> Column:
    """Decode a bitmask for the row's `block` into an ascending array of run ids."""
    block_start = F.shiftleft("block", _BLOCK_BITS)
    bits = F.bin(mask)
    # Spark interprets the filter per element, so only scan from the lowest to the highest set bit.
    min_run_id = block_start + (F.length(bits) - F.length(F.rtrim(bits, F.lit("0"))))
    max_run_id = block_start + (F.length(bits) - 1)
    return F.filter(
        F.sequence(min_run_id, max_run_id),
        lambda run_id: mask_contains_run(mask, run_id),
    )


def build_series_presence(
    history: DataFrame, *keys: str, in_ranges: bool = False, **conditions: Column
) -> DataFrame:
    """Return one row per series, block and extra `keys`, with a bitmask of its runs in `shown`.

    Each condition adds a bitmask column of the runs in which the series' row satisfied it.

    `in_ranges` range-partitions the data to co-locate an instance's series with similar labels, at
    the cost of a checkpoint. Later groupings by instance or by the first label then benefit from
    partial aggregation before their shuffle.
    """
    mask_conditions = {"shown": F.lit(True), **conditions}
    partial_masks = (
        history.groupBy(
            "instance", get_block_id().alias("block"), "metric", "labels", *keys
        )
        .agg(
            *(
                _aggregate_run_mask(condition).alias(name)
                for name, condition in mask_conditions.items()
            )
        )
        .withColumn("label_key", label_key())
        .drop("labels")
    )
    if in_ranges:
        partial_masks = _repartition_for_grouping(
            partial_masks, ["instance", "label_key", "block", "metric"]
        )
    return partial_masks.groupBy(*BLOCK_KEYS, "metric", "label_key", *keys).agg(
        *(F.bit_or(name).alias(name) for name in mask_conditions)
    )


def filter_published_presence(presence: DataFrame, runs: DataFrame) -> DataFrame:
    """Restrict `shown` to successful runs and drop rows whose mask becomes empty."""
    runs_by_block = runs.groupBy("instance", get_block_id().alias("block"))
    return (
        presence.join(
            broadcast_if_small(
                runs_by_block.agg(_aggregate_run_mask(F.col("ok")).alias("_ok"))
            ),
            BLOCK_KEYS,
        )
        .withColumn("shown", F.col("shown").bitwiseAND(F.col("_ok")))
        .filter(F.col("shown") != 0)
        .drop("_ok")
    )


def merge_presence(presence: DataFrame) -> DataFrame:
    """Merge rows that match on all other columns by taking the bitwise OR of their `shown` masks."""
    keys = [name for name in presence.columns if name != "shown"]
    return presence.groupBy(*keys).agg(F.bit_or("shown").alias("shown"))


def subtract_presence(presence: DataFrame, existing: DataFrame) -> DataFrame:
    """Remove the runs in `existing` from `shown` and drop rows whose mask becomes empty."""
    keys = [name for name in presence.columns if name != "shown"]
    combined = presence.unionByName(existing.withColumnRenamed("shown", "_seen"), True)
    masks = combined.groupBy(*keys).agg(
        *(F.bit_or(name).alias(name) for name in ("shown", "_seen"))
    )
    return _clear_run_bits(masks, F.col("_seen")).drop("_seen")


def deduplicate_presence(
    presence: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Within each key and block, keep each run only in the row with the highest `order_by` values."""
    window = Window.partitionBy(*keys, "block").orderBy(*map(F.desc, order_by))
    preceding_mask = F.bit_or("shown").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return _clear_run_bits(presence, preceding_mask)


def _repartition_for_grouping(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition into twice as many partitions, as the next aggregation holds each row twice."""
    # Sorting helps repeated labels compress. Materializing avoids parsing them again when Spark
    # samples the range boundaries.
    sorted_df = materialize(df.sortWithinPartitions(*order_by))
    return sorted_df.repartitionByRange(
        max(2 * sorted_df.rdd.getNumPartitions(), 1), *order_by
    )


def _clear_run_bits(presence: DataFrame, mask: Column) -> DataFrame:
    remaining_mask = F.col("shown").bitwiseAND(
        F.bitwise_not(F.coalesce(mask, F.lit(0)))
    )
    return presence.withColumn("shown", remaining_mask).filter(F.col("shown") != 0)


def _aggregate_run_mask(condition: Column) -> Column:
    return F.bit_or(
        F.call_function("shiftleft", condition.cast("long"), _get_bit_index("run_id"))
    )


def _get_bit_index(run_id: ColumnOrName) -> Column:
    return as_column(run_id).bitwiseAND(_MAX_BIT_INDEX).cast("int")
