"""Series cardinality, which determines the size and cost of a metric store."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from syncgauge.functions.labels import decode_labels, label_key
from syncgauge.functions.times import to_utc_date
from syncgauge.operators.history import SERIES_KEYS
from syncgauge.operators.presence import (
    get_block_id,
    merge_presence,
    deduplicate_presence,
    filter_published_presence,
    get_run_bitmask,
    build_series_presence,
    subtract_presence,
)
from syncgauge.plans.history.loads import get_state_table
from syncgauge.sources.tables import read_history, read_table
from syncgauge.storage.scratch import materialize, new_scratch_path
from syncgauge.storage.tables import StoredTable, partition_by_day

# A Theta sketch of 2**14 hashes is exact up to that many series and within about 0.8% beyond that.
# Unlike HyperLogLog, its estimate does not depend on row order or partitioning.
SKETCH_BITS = 14

SUMMARY_SCHEMA = "metric string, collected_day date, row_count bigint, sketch binary"

# `shown` is the bitmask of runs in which a series had exactly `copies` rows with the same raw label
# string. `spelling` is the hash of that string.
_PRESENCE_SCHEMA = """
    metric string, collected_day date, series bigint, spelling bigint, block bigint,
    copies bigint, shown bigint
"""


def label_cardinality(history: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute the published series count and value statistics per metric family and label."""
    series = (
        filter_published_presence(build_series_presence(history), runs)
        .select(*SERIES_KEYS)
        .distinct()
    )
    return (
        series.select(
            "metric", F.explode(decode_labels("label_key")).alias("label_name", "text")
        )
        .groupBy("metric", "label_name", "text")
        .count()
        .groupBy("metric", "label_name")
        .agg(
            F.sum("count").alias("series_count"),
            F.count("*").alias("distinct_values"),
            F.max("count").alias("max_series_per_value"),
            F.max(F.length("text")).alias("max_value_chars"),
        )
    )


def series_summary_table(spark: SparkSession, path: str) -> StoredTable:
    """The table of daily summaries, partitioned by day."""
    return StoredTable(spark, path, SUMMARY_SCHEMA, partition_by_day("collected_day"))


def build_daily_series_summaries(history: DataFrame) -> DataFrame:
    """Compute the row count and a mergeable sketch of the series per metric family and day."""
    return _summarize_presence(_build_row_presence(history))


def store_series_summaries(table: StoredTable, history: DataFrame) -> None:
    """Merge history into the summary table.

    The input may be the full history, only late-arriving rows, or what remains after retention.
    Loads are idempotent: a row's count is its highest number of copies in any single load. Only
    the day partitions with new data are rewritten.
    """
    state_table = get_state_table(table, "seen", _PRESENCE_SCHEMA)
    new_presence = materialize(_build_row_presence(history))
    if state_table.exists():
        new_presence = materialize(
            subtract_presence(
                new_presence, state_table.read(table.partitions_of(new_presence))
            )
        )
    affected_days = table.partitions_of(new_presence)
    merged_presence = merge_presence(
        state_table.read(affected_days).unionByName(new_presence)
    )
    table.replace(affected_days, _summarize_presence(merged_presence))
    state_table.replace(affected_days, merged_presence)


def approx_series_cardinality(summaries: DataFrame) -> DataFrame:
    """Estimate the daily and cumulative distinct series counts per metric family."""
    cumulative_window = Window.partitionBy("metric").orderBy("collected_day")
    return summaries.select(
        "metric",
        "collected_day",
        "row_count",
        F.theta_sketch_estimate("sketch").alias("day_series"),
        F.theta_sketch_estimate(_merge_sketches().over(cumulative_window)).alias(
            "total_series"
        ),
    )


def estimate_series_cardinality(
    summaries: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate the distinct series count per metric family over an inclusive date range."""
    return (
        summaries.filter(F.col("collected_day").between(start_date, end_date))
        .groupBy("metric")
        .agg(F.theta_sketch_estimate(_merge_sketches()).alias("series"))
    )


def _build_row_presence(history: DataFrame) -> DataFrame:
    """Build presence masks with duplicate counts, hashing labels first to keep the shuffle small."""
    series_hash = F.xxhash64("instance", label_key()).alias("series")
    group_cols = [
        "metric",
        to_utc_date("collected_at").alias("collected_day"),
        series_hash,
        "run_id",
    ]
    row_counts = history.groupBy(
        *group_cols, F.xxhash64("labels").alias("spelling")
    ).count()
    masks = row_counts.withColumns(
        {"block": get_block_id(), "shown": get_run_bitmask()}
    ).drop("run_id")
    return merge_presence(masks.withColumnRenamed("count", "copies"))


def _summarize_presence(presence: DataFrame) -> DataFrame:
    daily_keys = ["metric", "collected_day"]
    return (
        deduplicate_presence(presence, [*daily_keys, "series", "spelling"], ["copies"])
        .groupBy(*daily_keys)
        .agg(
            F.sum(F.col("copies") * F.bit_count("shown")).alias("row_count"),
            F.theta_sketch_agg("series", SKETCH_BITS).alias("sketch"),
        )
    )


def _merge_sketches() -> Column:
    return F.theta_union_agg("sketch", SKETCH_BITS)


def run_label_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Report which labels drive the series cardinality of each metric family."""
    return label_cardinality(*read_history(spark, folder))


def run_approx_series_cardinality(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Store daily series sketches and use them to estimate daily and cumulative cardinality."""
    table = series_summary_table(
        spark, target or new_scratch_path(spark, "series-summaries")
    )
    store_series_summaries(table, read_table(spark, folder, "metric_history"))
    return approx_series_cardinality(table.read())
