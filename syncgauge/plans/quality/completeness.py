"""Completeness audit of stored snapshots, since a run logged as ok can still be missing rows."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from syncgauge.catalog import (
    CONNECTION_INFO,
    CONNECTION_STATUS,
    DEFAULT_PREFIX,
    JOB_GAUGES,
    SYNC_GAUGES,
)
from syncgauge.functions.labels import label, metric_name
from syncgauge.operators.history import RUN_KEYS, filter_ok_runs
from syncgauge.operators.lookups import broadcast_if_small
from syncgauge.operators.presence import (
    BLOCK_KEYS,
    decode_run_ids,
    build_series_presence,
)
from syncgauge.sources.tables import read_history, read_table


def check_snapshot_completeness(
    history: DataFrame,
    runs: DataFrame,
    families: DataFrame,
    prefix: str = DEFAULT_PREFIX,
) -> DataFrame:
    """Return one row per successful run with its series count and counts of missing data.

    A complete snapshot has all five job gauges, paired info and status series, and either all five
    sync gauges or none for each connection. Sync gauges without an info series (orphans) are also
    counted, but are valid: they come from jobs whose connection is missing.
    """
    known_metrics = families.select(
        metric_name("suffix", prefix).alias("metric"), "suffix"
    )
    presence = build_series_presence(history, in_ranges=True)
    series = presence.join(broadcast_if_small(known_metrics), "metric", "left")
    missing_job_gauges = len(JOB_GAUGES) - F.col("jobs")
    fault_count = (
        missing_job_gauges
        + F.col("unpaired_connections")
        + F.col("partial_connections")
    )
    return (
        filter_ok_runs(runs)
        .join(_count_per_run(_build_weighted_masks(series)), RUN_KEYS, "left")
        .fillna(0)
        .select(
            *RUN_KEYS,
            "series_count",
            missing_job_gauges.alias("missing_job_gauges"),
            "unpaired_connections",
            "partial_connections",
            "orphan_connections",
            (fault_count == 0).alias("is_complete"),
        )
    )


def _presence_mask_for(*suffixes: str) -> Column:
    return F.when(F.col("suffix").isin(*suffixes), F.col("shown")).otherwise(0)


def _build_connection_fault_masks() -> dict[str, Column]:
    """Return one aggregate per fault type, to apply to a connection's series within a block.

    Each evaluates to a bitmask of the runs in which the connection had that fault.
    """
    info_mask, status_mask = (
        F.bit_or(_presence_mask_for(name))
        for name in (CONNECTION_INFO, CONNECTION_STATUS)
    )
    any_sync_mask = F.bit_or(_presence_mask_for(*SYNC_GAUGES.values()))
    sync_masks = [F.bit_or(_presence_mask_for(name)) for name in SYNC_GAUGES.values()]
    all_sync_mask = reduce(lambda left, right: left.bitwiseAND(right), sync_masks)
    return {
        "unpaired_connections": info_mask.bitwiseXOR(status_mask),
        "partial_connections": any_sync_mask.bitwiseXOR(all_sync_mask),
        "orphan_connections": any_sync_mask.bitwiseAND(F.bitwise_not(info_mask)),
    }


def _build_weighted_masks(series: DataFrame) -> DataFrame:
    """Aggregate each block into per-connection fault masks and distinct series presence masks.

    `weight` is 1 for a connection row and the number of series for a presence mask row. Grouping
    sets produce both row types in one pass; each has nulls in the other type's mask columns.
    """
    series_masks = {
        "series_count": F.col("shown"),
        "jobs": _presence_mask_for(*JOB_GAUGES.values()),
    }
    connection_keys = [*BLOCK_KEYS, "connection_id"]
    mask_keys = [*BLOCK_KEYS, *series_masks]
    is_connection = F.grouping("connection_id") == 0
    fault_masks = _build_connection_fault_masks()
    return (
        series.withColumns(
            {"connection_id": label("connection_id", "label_key"), **series_masks}
        )
        .groupingSets([connection_keys, mask_keys], *connection_keys, *series_masks)
        .agg(
            F.when(is_connection, 1).otherwise(F.count("*")).alias("weight"),
            *(
                F.when(is_connection, mask).alias(name)
                for name, mask in fault_masks.items()
            ),
        )
        .drop("connection_id")
    )


def _count_per_run(masks: DataFrame) -> DataFrame:
    """For each run and mask column, sum the `weight` of the rows whose mask includes the run."""
    mask_columns = masks.drop(*BLOCK_KEYS, "weight").columns
    return (
        masks.unpivot([*BLOCK_KEYS, "weight"], mask_columns, "name", "mask")
        .filter(F.col("mask") != 0)
        .groupBy(*BLOCK_KEYS, "name", "mask")
        .agg(F.sum("weight").alias("count"))
        .withColumn("run_id", F.explode(decode_run_ids("mask")))
        .groupBy(*RUN_KEYS)
        .agg(
            *(
                F.sum(F.when(F.col("name") == name, F.col("count"))).alias(name)
                for name in mask_columns
            )
        )
    )


def run_snapshot_completeness(
    spark: SparkSession, folder: str, prefix: str = DEFAULT_PREFIX
) -> DataFrame:
    """Report the gauges missing from each successful run's snapshot."""
    families = read_table(spark, folder, "metric_families")
    return check_snapshot_completeness(*read_history(spark, folder), families, prefix)
