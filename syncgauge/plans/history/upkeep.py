"""Retention cleanup and migration of the stored metric history."""

from collections.abc import Mapping
from datetime import datetime
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from syncgauge.catalog import DEFAULT_PREFIX, check_name
from syncgauge.functions import chain_transforms
from syncgauge.functions.labels import decode_labels, encode_labels, metric_name
from syncgauge.functions.numbers import finite_or_null, coalesce_zero
from syncgauge.functions.times import DAY, to_utc_date, timestamp_literal
from syncgauge.operators.history import RUN_KEYS, filter_ok_runs, filter_history_by_runs
from syncgauge.operators.lookups import broadcast_if_small
from syncgauge.operators.ranking import get_latest_per_key
from syncgauge.operators.shuffles import repartition_by_keys
from syncgauge.period import AS_OF
from syncgauge.sources.schemas import get_ddl
from syncgauge.sources.tables import read_history, read_table, rebalance_scan
from syncgauge.storage.scratch import materialize, new_scratch_path
from syncgauge.storage.tables import StoredTable, partition_by_day

RETAINED_OUTCOMES = ("served", "kept", "in_flight")

# Repartition keys for deduplication: duplicates share these values, and few other rows do.
_RUN_LABEL_KEYS = [*RUN_KEYS, "labels"]


def history_table(spark: SparkSession, path: str) -> StoredTable:
    """A `metric_history` table, partitioned by day."""
    return StoredTable(
        spark, path, get_ddl("metric_history"), partition_by_day("collected_at")
    )


def with_retention_outcome(
    history: DataFrame, runs: DataFrame, keep_from: datetime
) -> DataFrame:
    """Add an `outcome` column with the retention status of each row's (instance, run_id).

    Retained outcomes are 'served' (the current snapshot, regardless of age), 'kept' (an ok run
    that finished at or after `keep_from`) and 'in_flight' (not logged, possibly still running).
    The others are 'expired', 'failed' and 'abandoned' (not logged, although a later run was).
    """
    latest_runs = runs.groupBy("instance").agg(
        F.max("run_id").alias("newest_run"),
        F.max(F.when(F.col("ok"), F.col("run_id"))).alias("served_run"),
    )
    is_ok, run_id = F.col("ok"), F.col("run_id")
    outcome = (
        F.when(run_id == F.col("served_run"), "served")
        .when(is_ok & (F.col("finished_at") >= timestamp_literal(keep_from)), "kept")
        .when(is_ok, "expired")
        .when(~is_ok, "failed")
        .when(run_id < F.col("newest_run"), "abandoned")
        .otherwise("in_flight")
    )
    joined = history.join(runs, RUN_KEYS, "left").join(
        broadcast_if_small(latest_runs), "instance", "left"
    )
    return joined.select(*history.columns, outcome.alias("outcome"))


def apply_history_retention(
    table: StoredTable, runs: DataFrame, keep_from: datetime
) -> DataFrame:
    """Overwrite a history table with the deduplicated rows of its retained runs.

    The overwrite is atomic, so served snapshots stay readable throughout and an interrupted
    cleanup is safe to rerun. Returns one row per run in the original table, with its outcome and
    its row counts before and after.
    """
    run_day_counts = (
        table.read()
        .groupBy(*RUN_KEYS, to_utc_date("collected_at").alias("collected_at"))
        .count()
    )
    outcomes = materialize(with_retention_outcome(run_day_counts, runs, keep_from))
    retained_runs = outcomes.filter(F.col("outcome").isin(*RETAINED_OUTCOMES))
    # Prune partitions: most days have no retained run, so their labels and values are never read.
    pruned_history = table.read(table.partitions_of(retained_runs))
    retained_rows = table.with_partition(
        filter_history_by_runs(pruned_history, retained_runs)
    )
    partition_col = table.partitioning.name
    partition_sizes = (
        table.with_partition(retained_runs).groupBy(partition_col).sum("count")
    )
    repartitioned = repartition_by_keys(
        retained_rows, _RUN_LABEL_KEYS, pruned_history.count(), partition_sizes
    )
    table.overwrite(_deduplicate_by_sort(repartitioned, partition_col), dealt=True)

    counts_before = outcomes.groupBy(*RUN_KEYS, "outcome").agg(
        F.sum("count").alias("rows_before")
    )
    return counts_before.join(
        table.read().groupBy(*RUN_KEYS).count(), RUN_KEYS, "left"
    ).select(*counts_before.columns, coalesce_zero("count").alias("rows_after"))


def relabel_history(
    history: DataFrame,
    runs: DataFrame,
    families: DataFrame,
    new_prefix: str,
    external_labels: Mapping[str, str],
    old_prefix: str = DEFAULT_PREFIX,
) -> DataFrame:
    """Return the published history with a new metric prefix and external labels added.

    Existing labels take precedence over external labels of the same name, so no two series merge.
    Metrics outside the catalog and duplicate rows are dropped, and non-finite values become null.
    An invalid prefix or label name raises ValueError immediately.
    """
    name_mapping = families.select(
        metric_name("suffix", old_prefix).alias("metric"),
        metric_name("suffix", new_prefix).alias("new_metric"),
    )
    label_pairs = [
        (check_name(name, "label name"), value)
        for name, value in external_labels.items()
    ]
    external_map = F.create_map(*map(F.lit, chain.from_iterable(label_pairs))).cast(
        "map<string,string>"
    )

    def add_external_labels(labels: Column) -> Column:
        return F.map_concat(
            labels, F.map_filter(external_map, lambda name, _: labels[name].isNull())
        )

    relabelled = (
        filter_history_by_runs(history, filter_ok_runs(runs))
        .join(broadcast_if_small(name_mapping), "metric")
        .select(
            *RUN_KEYS,
            "collected_at",
            F.col("new_metric").alias("metric"),
            encode_labels(chain_transforms(decode_labels(), add_external_labels)).alias(
                "labels"
            ),
            finite_or_null("value").alias("value"),
        )
    )
    return repartition_by_keys(relabelled, _RUN_LABEL_KEYS, history.count()).distinct()


def _deduplicate_by_sort(df: DataFrame, partition_col: str) -> DataFrame:
    """Deduplicate using the sort the partitioned write needs anyway, so tasks buffer rows once."""
    columns = [partition_col, *df.drop(partition_col).columns]
    # Adding zero normalizes -0.0 to 0.0, so the result is the same whichever duplicate is kept.
    return get_latest_per_key(df, columns, [partition_col]).withColumn(
        "value", F.col("value") + 0.0
    )


def run_history_retention(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    keep_from: datetime = AS_OF - DAY,
) -> DataFrame:
    """Purge expired runs, partial writes and duplicates from the history table at `target`.

    A missing table is initialized from the history in `folder`, which is never modified.
    """
    history, runs = read_history(spark, folder)
    table = history_table(spark, target or new_scratch_path(spark, "history"))
    if not table.exists():
        table.overwrite(history)
    return apply_history_retention(table, runs, keep_from)


def run_relabel_history(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    new_prefix: str = "data_ops",
    environment: str = "prod",
) -> DataFrame:
    """Copy the history to a new table with a new metric prefix and an `environment` label."""
    history, runs = read_history(spark, folder)
    families = read_table(spark, folder, "metric_families")
    external_labels = {"environment": environment}
    migrated = relabel_history(
        rebalance_scan(history), runs, families, new_prefix, external_labels
    )
    table = history_table(
        spark, target or new_scratch_path(spark, "relabelled-history")
    )
    table.overwrite(migrated)
    return table.read().withColumnRenamed("labels", "label_key")
