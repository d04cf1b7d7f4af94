"""Rebuild the run log and gauge history for instances that only have archived scrapes.

A collector serves cached results until its next collection, and every collection changes at least
one of its three health gauges. Consecutive scrapes with identical health gauges therefore belong
to the same run.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from syncgauge import catalog
from syncgauge.functions.labels import EMPTY_LABELS
from syncgauge.functions.numbers import coalesce_zero
from syncgauge.operators.history import RUN_KEYS
from syncgauge.operators.lookups import broadcast_if_small
from syncgauge.operators.ordered import (
    sum_before,
    with_previous_row,
    with_running_aggregates,
)
from syncgauge.plans.history.upkeep import history_table
from syncgauge.plans.monitoring import scrapes
from syncgauge.sources.schemas import get_ddl
from syncgauge.storage.scratch import materialize, new_scratch_path
from syncgauge.storage.tables import StoredTable, partition_by_day

_HEALTH_GAUGES = {
    "up": catalog.UP,
    "success": catalog.LAST_SUCCESS,
    "duration_seconds": catalog.COLLECTION_DURATION,
}
_SCRAPE_ORDER = ["scraped_at", "scrape_id"]


def get_rebuilt_tables(
    spark: SparkSession, path: str
) -> tuple[StoredTable, StoredTable]:
    """Return the `metric_history` and `collection_runs` tables written by `history_from_scrapes`."""
    runs_table = StoredTable(
        spark,
        f"{path}/runs",
        get_ddl("collection_runs"),
        partition_by_day("finished_at"),
    )
    return history_table(spark, f"{path}/history"), runs_table


def assign_scrape_run_ids(samples: DataFrame) -> DataFrame:
    """Return each valid scrape with its `health` and a `run_id` numbered from 1 per instance.

    A scrape is valid if it has exactly one sample of each health gauge, under any prefix, and none
    of their values is null.
    """

    def get_single_value(suffix: str) -> Column:
        value = F.max(F.when(_is_gauge(suffix), F.col("value")))
        return F.when(F.count_if(_is_gauge(suffix)) == 1, value)

    valid_scrapes = materialize(
        samples.filter(_is_health_gauge())
        .groupBy("instance", *_SCRAPE_ORDER)
        .agg(
            *(
                get_single_value(suffix).alias(name)
                for name, suffix in _HEALTH_GAUGES.items()
            )
        )
        .dropna()
        .select("instance", *_SCRAPE_ORDER, F.struct(*_HEALTH_GAUGES).alias("health"))
    )
    new_run_flag = (~F.col("health").eqNullSafe(F.col("previous.health"))).cast("long")
    with_previous = with_previous_row(
        valid_scrapes, ["instance"], _SCRAPE_ORDER, "health"
    )
    flagged = materialize(
        with_previous.select(*valid_scrapes.columns, new_run_flag.alias("opens"))
    )
    running_counts = with_running_aggregates(
        flagged, ["instance"], _SCRAPE_ORDER, earlier=sum_before("opens")
    )
    return running_counts.select(
        *valid_scrapes.columns, (F.col("earlier") + F.col("opens")).alias("run_id")
    )


def history_from_scrapes(
    samples: DataFrame, history_target: StoredTable, runs_target: StoredTable
) -> DataFrame:
    """Rebuild both tables from all scraped samples and return the runs with their series counts.

    A run takes the timestamp of its first scrape, and each of its series comes from the first
    scrape that contains it. A failed run has no series, because the data it serves is stale.
    """
    run_scrapes = materialize(assign_scrape_run_ids(samples))
    first_scrape = F.min(F.struct(*_SCRAPE_ORDER, "health"))
    runs = materialize(
        run_scrapes.groupBy(*RUN_KEYS).agg(
            first_scrape["scrape_id"].alias("first_scrape_id"),
            first_scrape["scraped_at"].alias("finished_at"),
            (first_scrape["health"]["up"] >= 1).alias("ok"),
            first_scrape["health"]["duration_seconds"].alias("duration_seconds"),
            F.count("*").alias("scrape_count"),
        )
    )
    ok_run_times = runs.filter(F.col("ok")).select(
        *RUN_KEYS, F.col("finished_at").alias("collected_at")
    )
    ok_scrapes = materialize(
        run_scrapes.select("scrape_id", *RUN_KEYS)
        .join(ok_run_times, RUN_KEYS)
        .drop("instance")
    )
    history_target.overwrite(
        samples.filter(~_is_health_gauge())
        .join(broadcast_if_small(ok_scrapes), "scrape_id")
        .groupBy(
            *RUN_KEYS, "collected_at", "metric", F.col("label_key").alias("labels")
        )
        .agg(F.min(F.struct(*_SCRAPE_ORDER, "value"))["value"].alias("value"))
    )
    runs_target.overwrite(runs.withColumn("error_class", F.lit(None)))
    series_counts = history_target.read().groupBy(*RUN_KEYS).count()
    return runs.join(series_counts, RUN_KEYS, "left").select(
        *runs.columns, coalesce_zero("count").alias("series_count")
    )


def _is_gauge(suffix: str) -> Column:
    return F.col("metric").endswith(f"_{suffix}")


def _is_health_gauge() -> Column:
    return (F.col("label_key") == EMPTY_LABELS) & F.greatest(
        *map(_is_gauge, _HEALTH_GAUGES.values())
    )


def run_history_from_scrapes(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Rebuild the run log and gauge history from scrapes, deduplicating cached responses."""
    target = target or new_scratch_path(spark, "scraped-history")
    samples = scrapes.run_ingest_scrapes(spark, folder, target)
    return history_from_scrapes(samples, *get_rebuilt_tables(spark, target))
