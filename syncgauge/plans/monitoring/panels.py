"""Common dashboard queries that filter, aggregate, rank and enrich series.

The functions take samples with a `label_key` column, as returned by `get_current_samples` and
`served_snapshot`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncgauge import catalog
from syncgauge.catalog import DEFAULT_PREFIX, NAME_LABELS, full_metric_name
from syncgauge.functions.labels import decode_labels, in_metric_families, label
from syncgauge.functions.text import UNKNOWN
from syncgauge.operators.history import (
    get_latest_snapshot_rows,
    get_current_samples,
    filter_finite_values,
    deduplicate_history,
    published_samples,
)
from syncgauge.sources.tables import read_history
from syncgauge.storage.scratch import materialize

DEFAULT_METRIC_PATTERN = f"{DEFAULT_PREFIX}_(running_jobs|sync_failed_last_[0-9]+h)"

_MAX_LISTED_NAMES = 1000


def select_series(samples: DataFrame, name_pattern: str) -> DataFrame:
    """Return the samples or history rows whose metric name fully matches a regular expression.

    An IN filter can be pushed down to the scan but a regex cannot, so the matching names are
    collected first.
    """
    matching = samples.filter(F.col("metric").rlike(rf"\A(?:{name_pattern})\z"))
    metric_names = [
        row.metric
        for row in matching.select("metric").distinct().take(_MAX_LISTED_NAMES + 1)
    ]
    if len(metric_names) > _MAX_LISTED_NAMES:
        return matching
    return samples.filter(F.col("metric").isin(metric_names))


def sum_by_labels(
    samples: DataFrame, metric: str, label_names: Sequence[str]
) -> DataFrame:
    """Return a metric family's `total` and instance count, grouped by the given labels."""
    return (
        samples.filter(F.col("metric") == metric)
        .groupBy(*(label(name, "label_key").alias(name) for name in label_names))
        .agg(
            F.sum("value").alias("total"),
            F.count_distinct("instance").alias("instance_count"),
        )
    )


def get_top_series(
    samples: DataFrame, metric: str, k: int = 10, label_name: str = "connection_id"
) -> DataFrame:
    """Return a metric family's top `k` series by value as (place, instance, <label_name>, value).

    Ties are broken by label value and then by instance, both ascending.
    """
    top_series = (
        filter_finite_values(samples)
        .filter(F.col("metric") == metric)
        .select("value", label(label_name, "label_key").alias(label_name), "instance")
        .orderBy(F.desc("value"), label_name, "instance")
        .limit(k)
    )
    ranking = F.sort_array(
        F.collect_list(F.struct(-F.col("value"), *top_series.columns))
    )
    return (
        top_series.agg(ranking.alias("ranking"))
        .select(F.posexplode("ranking"))
        .select(
            (F.col("pos") + 1).alias("place"),
            "col.instance",
            f"col.{label_name}",
            "col.value",
        )
    )


def volume_by_connection(samples: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Pivot the four volume gauges to one row per instance and connection, null where missing."""
    columns = (
        "records_emitted",
        "records_committed",
        "bytes_emitted",
        "bytes_committed",
    )
    suffixes = [catalog.SYNC_GAUGES[name] for name in columns]
    volume_aggs = [
        F.max(F.when(in_metric_families(prefix, suffix), F.col("value"))).alias(name)
        for name, suffix in zip(columns, suffixes)
    ]
    return (
        samples.filter(in_metric_families(prefix, *suffixes))
        .groupBy("instance", label("connection_id", "label_key").alias("connection_id"))
        .agg(*volume_aggs)
    )


def with_info_labels(samples: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Return the series labelled only by `connection_id`, with names from their info series.

    `samples` must hold one snapshot per instance. Names default to 'unknown' if there is no info
    series. If a stale info series exists alongside the new one, the lexicographically greatest
    names are used, so the join never duplicates a sample.
    """
    labels = F.col("labels")
    decoded = samples.withColumn("labels", decode_labels("label_key")).withColumn(
        "connection_id", labels["connection_id"]
    )
    name_lookup = (
        decoded.filter(in_metric_families(prefix, catalog.CONNECTION_INFO))
        .groupBy("instance", "connection_id")
        .agg(
            F.max(F.struct(*(labels[name].alias(name) for name in NAME_LABELS))).alias(
                "names"
            )
        )
    )
    return (
        decoded.filter(F.map_keys(labels) == F.array(F.lit("connection_id")))
        .join(name_lookup, ["instance", "connection_id"], "left")
        .select(
            "instance",
            "metric",
            "connection_id",
            *(
                F.coalesce(f"names.{name}", F.lit(UNKNOWN)).alias(name)
                for name in NAME_LABELS
            ),
            "value",
        )
    )


def run_select_series(
    spark: SparkSession, folder: str, name_pattern: str = DEFAULT_METRIC_PATTERN
) -> DataFrame:
    """Return the time series of metrics matching a pattern (running and failed jobs by default)."""
    history, runs = read_history(spark, folder)
    return published_samples(select_series(history, name_pattern), runs)


def run_connections_by_status(
    spark: SparkSession, folder: str, prefix: str = DEFAULT_PREFIX
) -> DataFrame:
    """Count the fleet's connections by current status."""
    samples = get_current_samples(*read_history(spark, folder))
    return sum_by_labels(
        samples, full_metric_name(catalog.CONNECTION_STATUS, prefix), ["status"]
    )


def run_top_sync_durations(
    spark: SparkSession, folder: str, k: int = 10, prefix: str = DEFAULT_PREFIX
) -> DataFrame:
    """Return the fleet's top `k` connections by latest sync duration."""
    samples = get_current_samples(*read_history(spark, folder))
    slowest_syncs = get_top_series(
        samples, full_metric_name(catalog.SYNC_DURATION, prefix), k
    )
    return slowest_syncs.withColumnRenamed("value", "duration_seconds")


def run_volume_by_connection(
    spark: SparkSession, folder: str, prefix: str = DEFAULT_PREFIX
) -> DataFrame:
    """Return the records and bytes emitted and committed by each connection's latest sync."""
    return volume_by_connection(
        get_current_samples(*read_history(spark, folder)), prefix
    )


def run_with_info_labels(
    spark: SparkSession, folder: str, prefix: str = DEFAULT_PREFIX
) -> DataFrame:
    """Return the current per-connection gauges with human-readable names."""
    history, runs = read_history(spark, folder)
    # Both sides of the join use this small result, so materialize it to avoid a second history scan.
    latest_snapshot = materialize(
        deduplicate_history(get_latest_snapshot_rows(history, runs))
    )
    return filter_finite_values(with_info_labels(latest_snapshot, prefix))
