"""Operators for filtering gauge history against the run log.

History also contains duplicate deliveries and rows written by failed or unfinished runs. A row is
valid only once the run log marks its run as ok.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from syncgauge.functions.labels import label_key
from syncgauge.functions.numbers import is_finite
from syncgauge.operators.lookups import broadcast_if_small, join_by_id
from syncgauge.operators.presence import (
    get_block_id,
    mask_contains_run,
    get_run_bitmask,
)
from syncgauge.operators.shuffles import repartition_by_keys

RUN_KEYS = ["instance", "run_id"]
SERIES_KEYS = ["instance", "metric", "label_key"]


def filter_ok_runs(runs: DataFrame) -> DataFrame:
    """Return the runs that published a snapshot."""
    return runs.filter(F.col("ok"))


def get_latest_ok_runs(runs: DataFrame) -> DataFrame:
    """Return (instance, run_id) of the snapshot each instance serves: its highest ok run id."""
    return filter_ok_runs(runs).groupBy("instance").agg(F.max("run_id").alias("run_id"))


def filter_history_by_runs(history: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the raw history rows written by the given runs."""
    return _join_runs(history, runs, "left_semi")


def exclude_runs_from_history(history: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the raw history rows not written by any of the given runs."""
    return _join_runs(history, runs, "left_anti")


def get_latest_snapshot_rows(history: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the raw rows of each instance's latest ok run, with no fallback to older runs.

    Only the files and row groups that may contain those run ids are read.
    """
    return join_by_id(history, get_latest_ok_runs(runs), RUN_KEYS, "left_semi")


def deduplicate_history(history: DataFrame) -> DataFrame:
    """Replace `labels` with the normalized `label_key` and drop duplicate rows."""
    return _with_label_key(history).distinct()


def filter_finite_values(history: DataFrame) -> DataFrame:
    """Drop the rows whose value is null, NaN or infinite."""
    return history.filter(is_finite("value"))


def published_samples(
    history: DataFrame,
    runs: DataFrame,
    together: Sequence[str] = (*RUN_KEYS, "label_key"),
) -> DataFrame:
    """Return the distinct finite samples of all ok runs.

    The result is partitioned by the `together` columns, so grouping by them needs no extra shuffle.
    """
    samples = _with_label_key(
        filter_history_by_runs(filter_finite_values(history), filter_ok_runs(runs))
    )
    return repartition_by_keys(samples, together, history.count()).distinct()


def get_current_samples(history: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the distinct finite samples of each instance's latest ok run."""
    return deduplicate_history(
        get_latest_snapshot_rows(filter_finite_values(history), runs)
    )


def _with_label_key(history: DataFrame) -> DataFrame:
    return history.withColumn("labels", label_key()).withColumnRenamed(
        "labels", "label_key"
    )


def _join_runs(history: DataFrame, runs: DataFrame, how: str) -> DataFrame:
    """Join history to runs encoded as bitmasks.

    Bitmasks fit up to 64 times more runs in a broadcast, which avoids shuffling the history.
    """
    runs_by_block = runs.groupBy(
        F.col("instance").alias("_instance"), get_block_id().alias("_block")
    )
    bitmasks = broadcast_if_small(
        runs_by_block.agg(F.bit_or(get_run_bitmask()).alias("_runs"))
    )
    in_block = (F.col("instance") == F.col("_instance")) & (
        get_block_id() == F.col("_block")
    )
    return history.join(bitmasks, in_block & mask_contains_run("_runs"), how)
