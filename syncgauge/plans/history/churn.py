"""Series churn between runs. A rename or a status change retires one series and adds another.

A series is present in a run if the history has a row for it, regardless of that row's value.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from syncgauge.operators.history import (
    RUN_KEYS,
    SERIES_KEYS,
    deduplicate_history,
    filter_ok_runs,
)
from syncgauge.operators.lookups import broadcast_if_small, join_by_id
from syncgauge.operators.ordered import max_before, with_running_aggregates
from syncgauge.operators.presence import (
    BLOCK_KEYS,
    get_block_id,
    mask_contains_run,
    build_series_presence,
)
from syncgauge.operators.ranking import get_top_n_per_key
from syncgauge.sources.tables import read_history
from syncgauge.storage.scratch import materialize


def find_stale_series(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Return the rows of `previous` whose (instance, metric, label_key) is not in `current`."""
    return previous.join(current.select(*SERIES_KEYS), SERIES_KEYS, "left_anti")


def find_newly_stale_series(history: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the series in each instance's previous successful run that its latest one lacks."""
    run_pairs = (
        get_top_n_per_key(filter_ok_runs(runs), ["instance"], ["run_id"], 2)
        .groupBy("instance")
        .agg(
            F.min("run_id").alias("previous_run_id"),
            F.max("run_id").alias("current_run_id"),
        )
        .filter(F.col("previous_run_id") < F.col("current_run_id"))
        .withColumn("run_id", F.explode(F.array("previous_run_id", "current_run_id")))
    )
    recent_history = join_by_id(
        history.select(*RUN_KEYS, "metric", "labels"), run_pairs, RUN_KEYS, "inner"
    )
    snapshots = materialize(deduplicate_history(recent_history))
    is_current = F.col("run_id") == F.col("current_run_id")
    return find_stale_series(
        snapshots.filter(~is_current), snapshots.filter(is_current)
    ).drop("run_id")


def compute_series_churn(history: DataFrame, runs: DataFrame) -> DataFrame:
    """Count each successful run's series, and those added and retired since the previous one."""
    run_ids = filter_ok_runs(runs).select(*RUN_KEYS)
    run_pairs = materialize(
        with_running_aggregates(
            run_ids, ["instance"], ["run_id"], previous=max_before("run_id")
        ).withColumns(
            {
                "block": get_block_id("run_id"),
                "previous_block": get_block_id("previous"),
            }
        )
    )
    same_block = F.col("block") == F.col("previous_block")
    previous_mask = F.when(same_block, F.col("shown")).otherwise(F.col("shown_earlier"))
    in_current = mask_contains_run("shown")
    in_previous = mask_contains_run(previous_mask, "previous").eqNullSafe(True)
    conditions = {
        "series_count": in_current,
        "added_series": in_current & ~in_previous,
        "retired_series": in_previous & ~in_current,
    }
    # A block has at most 64 runs, which bounds the join fan-out per presence pattern.
    churn = (
        _count_presence_patterns(history, run_pairs.filter(~same_block))
        .join(run_pairs, BLOCK_KEYS)
        .groupBy(*RUN_KEYS)
        .agg(
            *(
                F.sum(F.when(condition, F.col("count"))).alias(name)
                for name, condition in conditions.items()
            )
        )
    )
    return run_ids.join(churn, RUN_KEYS, "left").fillna(0)


def _count_presence_patterns(
    history: DataFrame, block_transitions: DataFrame
) -> DataFrame:
    """Count the series per block for each pair of current-block and previous-block masks."""

    def build_mask_struct(
        block_col: str, current_mask: Column, previous_mask: Column
    ) -> Column:
        return F.struct(
            F.col(block_col).alias("block"),
            current_mask.alias("shown"),
            previous_mask.alias("shown_earlier"),
        )

    mask = F.col("shown")
    empty_mask = F.lit(0).cast("long")
    next_blocks = block_transitions.select("instance", "previous_block", "block").toDF(
        *BLOCK_KEYS, "next_block"
    )
    mask_structs = F.array(
        build_mask_struct("block", mask, empty_mask),
        build_mask_struct("next_block", empty_mask, mask),
    )
    return (
        build_series_presence(history)
        .join(broadcast_if_small(next_blocks), BLOCK_KEYS, "left")
        .select(*SERIES_KEYS, F.inline(mask_structs))
        .groupBy(*SERIES_KEYS, "block")
        .agg(*(F.bit_or(name).alias(name) for name in ("shown", "shown_earlier")))
        .groupBy(*BLOCK_KEYS, "shown", "shown_earlier")
        .count()
    )


def run_stale_series(spark: SparkSession, folder: str) -> DataFrame:
    """Find the series that became stale in each instance's latest snapshot."""
    return find_newly_stale_series(*read_history(spark, folder))


def run_series_churn(spark: SparkSession, folder: str) -> DataFrame:
    """Count the series added and retired by each successful run."""
    return compute_series_churn(*read_history(spark, folder))
