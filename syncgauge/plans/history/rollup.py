"""Hourly downsampling of the gauge history, for dashboards over long time ranges."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from syncgauge.functions.times import HOUR, to_utc_date, floor_time
from syncgauge.operators.history import (
    SERIES_KEYS,
    filter_finite_values,
    published_samples,
    exclude_runs_from_history,
)
from syncgauge.operators.presence import (
    get_block_id,
    mask_contains_run,
    get_run_bitmask,
)
from syncgauge.operators.shuffles import repartition_by_keys
from syncgauge.plans.history.loads import IncrementalRunLog, get_state_table
from syncgauge.sources.schemas import get_ddl
from syncgauge.sources.tables import read_history, rebalance_scan
from syncgauge.storage.scratch import save_step, new_scratch_path
from syncgauge.storage.tables import StoredTable, partition_by_day

_HOUR_SCHEMA = (
    "instance string, metric string, label_key string, hour_start timestamp_ntz"
)
ROLLUP_SCHEMA = f"""
    {_HOUR_SCHEMA}, sample_count bigint, min_value double, max_value double, mean_value double,
    closing_value double
"""

# A partial aggregate covers one series, hour and block. `taken` is the bitmask of included runs.
_PARTIALS_SCHEMA = f"""
    {_HOUR_SCHEMA}, block bigint, taken bigint, total double, min_value double, max_value double,
    closing_run bigint, closing_value double
"""
_HOUR_KEYS = [*SERIES_KEYS, "hour_start"]
_PARTIAL_KEYS = [*_HOUR_KEYS, "block"]
_PARTIAL_AGG_COLUMNS = [
    "taken",
    "total",
    "min_value",
    "max_value",
    "closing_run",
    "closing_value",
]

# Labels dominate the row size. Partitioning by label set and day lets them compress well.
_LABEL_SET_KEYS = ["instance", "label_key"]
_LABEL_SET_DAY_KEYS = [*_LABEL_SET_KEYS, "day"]


def hourly_rollup_table(spark: SparkSession, path: str) -> StoredTable:
    """The table that `update_hourly_rollup` keeps, partitioned by day."""
    return StoredTable(spark, path, ROLLUP_SCHEMA, partition_by_day("hour_start"))


def history_hourly_rollup(history: DataFrame, runs: DataFrame) -> DataFrame:
    """Aggregate published samples per series and hour. The highest run id sets `closing_value`."""
    return _select_rollup_columns(
        _merge_partials(_build_sample_partials(history, runs, _HOUR_KEYS), _HOUR_KEYS)
    )


def update_hourly_rollup(
    table: StoredTable, history: DataFrame, runs: DataFrame
) -> None:
    """Merge unprocessed samples into the rollup, rewriting only the affected day partitions.

    The result equals a single full load, regardless of how the two inputs are batched, replayed or
    purged between loads. Samples that arrive before their run log entry are buffered until it does.
    """
    partials_table = get_state_table(table, "parts", _PARTIALS_SCHEMA)
    run_log = IncrementalRunLog(table, runs)
    pending_table = get_state_table(
        table, "waiting", get_ddl("metric_history"), partition_by_day("collected_at")
    )
    incoming = filter_finite_values(history).unionByName(pending_table.read())

    if partials_table.exists():
        stored_partials = partials_table.read(pending_table.partitions_of(incoming))
        processed_masks = stored_partials.select(
            *_PARTIAL_KEYS, F.col("taken").alias("counted")
        )
        new_partials = _build_sample_partials(incoming, run_log.known, _PARTIAL_KEYS)
        new_partials = new_partials.join(processed_masks, _PARTIAL_KEYS, "left").filter(
            ~mask_contains_run("counted").eqNullSafe(True)
        )
        new_partials = save_step(
            _merge_partials(new_partials, _PARTIAL_KEYS).drop("sample_count")
        )
        partials = partials_table.read(table.partitions_of(new_partials)).unionByName(
            new_partials
        )
        partials = repartition_by_keys(
            _with_day(partials), _LABEL_SET_DAY_KEYS, partials.count()
        )
    else:
        partials = _build_sample_partials(incoming, run_log.known, _LABEL_SET_DAY_KEYS)

    # Collect each hour's partials so that one aggregation feeds both the rollup and its state table.
    partials_list = F.collect_list(F.struct("block", *_PARTIAL_AGG_COLUMNS)).alias(
        "parts"
    )
    hourly = save_step(
        _merge_partials(
            _merge_partials(partials, [*_PARTIAL_KEYS, "day"]),
            [*_HOUR_KEYS, "day"],
            partials_list,
        )
    )
    affected_days = table.partitions_of(hourly)
    table.replace(
        affected_days, _select_rollup_columns(hourly), split_by=_LABEL_SET_KEYS
    )
    partials_table.replace(
        affected_days,
        hourly.select(*_HOUR_KEYS, F.inline("parts")),
        split_by=_LABEL_SET_KEYS,
    )
    pending_table.overwrite(
        exclude_runs_from_history(incoming, run_log.known).distinct()
    )
    run_log.record()


def _build_sample_partials(
    history: DataFrame, runs: DataFrame, partition_keys: list[str]
) -> DataFrame:
    """Return one partial aggregate per published sample, repartitioned by `partition_keys`."""
    value_cols = dict.fromkeys(
        ["total", "min_value", "max_value", "closing_value"], F.col("value")
    )
    key_cols = {"hour_start": floor_time("collected_at", HOUR), "block": get_block_id()}
    run_cols = {"taken": get_run_bitmask(), "closing_run": F.col("run_id")}
    keyed_history = _with_day(history.withColumns(key_cols))
    return published_samples(keyed_history, runs, partition_keys).withColumns(
        value_cols | run_cols
    )


def _with_day(df: DataFrame) -> DataFrame:
    return df.withColumn("day", to_utc_date("hour_start"))


def _merge_partials(
    partials: DataFrame, keys: list[str], *extra_aggs: Column
) -> DataFrame:
    return partials.groupBy(*keys).agg(
        F.sum(F.bit_count("taken")).alias("sample_count"),
        F.bit_or("taken").alias("taken"),
        F.sum("total").alias("total"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
        F.max("closing_run").alias("closing_run"),
        F.max_by("closing_value", "closing_run").alias("closing_value"),
        *extra_aggs,
    )


def _select_rollup_columns(hourly: DataFrame) -> DataFrame:
    mean = (F.col("total") / F.col("sample_count")).alias("mean_value")
    agg_cols = ["sample_count", "min_value", "max_value", mean, "closing_value"]
    return hourly.select(*_HOUR_KEYS, *agg_cols)


def run_history_hourly_rollup(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Build or update the table of hourly aggregates per series."""
    table = hourly_rollup_table(
        spark, target or new_scratch_path(spark, "hourly-rollup")
    )
    history, runs = read_history(spark, folder)
    update_hourly_rollup(table, rebalance_scan(history), runs)
    return table.read()
