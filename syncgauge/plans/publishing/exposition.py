"""Render samples in the Prometheus text exposition format, for scrapers and import tools."""

import uuid
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from syncgauge import catalog
from syncgauge.catalog import DEFAULT_PREFIX, full_metric_name
from syncgauge.functions.exposition import format_series, format_value
from syncgauge.functions.labels import EMPTY_LABELS, decode_labels, metric_name
from syncgauge.functions.times import EPOCH, to_naive_utc
from syncgauge.operators.frames import create_literal_df
from syncgauge.operators.lookups import broadcast_if_small
from syncgauge.operators.ordered import with_presorted_row_number
from syncgauge.period import AS_OF
from syncgauge.plans.collection.snapshot import metrics_snapshot
from syncgauge.plans.publishing.health import last_good_snapshot
from syncgauge.plans.publishing.publish import served_snapshot
from syncgauge.sources.tables import read_history, read_source_tables, read_table
from syncgauge.storage.scratch import materialize, new_scratch_path
from syncgauge.storage.snapshots import SnapshotStore
from syncgauge.storage.tables import StoredTable

# Section order within a metric family, and the sort key for exposition lines.
_HELP, _TYPE, _SERIES = range(3)
_LINE_ORDER = ["family_no", "section", "line_text"]


def get_builtin_families(spark: SparkSession) -> DataFrame:
    """Return the metric catalog as a DataFrame, for callers without a `metric_families` table."""
    rows = [
        (family.suffix, family_no, family.help_text)
        for family_no, family in enumerate(catalog.METRIC_FAMILIES, start=1)
    ]
    return create_literal_df(
        spark, "suffix string, family_no int, help_text string", rows
    )


def render_exposition(
    samples: DataFrame, families: DataFrame, path: str, prefix: str = DEFAULT_PREFIX
) -> DataFrame:
    """Write the samples to a new directory as exposition text.

    Concatenating the part files in name order gives the full text.

    Returns one row per line: (family_no, line_no, line_text, value). Every family gets HELP and
    TYPE lines, even if it has no series. A series' `line_text` excludes its value, and null values
    are written as NaN. Samples of metrics outside `families` are dropped. Lines are shuffled once.
    """
    lines = _sort_lines(_build_lines(samples, families, families, prefix, []), [])
    lines.select(_format_line()).write.text(path)
    return _number_lines(lines, [])


def render_store(store: SnapshotStore, instance: str, path: str) -> DataFrame:
    """Render an instance's served snapshot, using the prefix it was published with."""
    [prefix] = (
        store.recent_runs(instance)
        .agg(F.max_by("prefix", F.struct("ok", "run_id")))
        .first()
    )
    if prefix is None:
        raise ValueError(f"instance {instance} has logged no run in {store.path}")
    samples = served_snapshot(store, instance, prefix).withColumnRenamed(
        "label_key", "labels"
    )
    return render_exposition(samples, get_builtin_families(store.spark), path, prefix)


def render_served_exposition(
    history: DataFrame,
    runs: DataFrame,
    families: DataFrame,
    path: str,
    prefix: str = DEFAULT_PREFIX,
) -> DataFrame:
    """Write a separate exposition per instance and return all lines, keyed by `instance`.

    After a failed run, an instance serves its last good snapshot with `exporter_up` set to 0. The
    output is written to a new directory, then `served_texts_table` switches to it atomically.
    """
    samples = last_good_snapshot(history, runs, prefix).withColumnRenamed(
        "label_key", "labels"
    )
    # Safe to collect into one row: the catalog size does not depend on the number of instances.
    all_families = families.agg(
        F.collect_list(F.struct("suffix", "family_no", "help_text"))
    )
    header_families = (
        runs.select("instance").distinct().withColumn("families", all_families.scalar())
    )
    header_families = header_families.select("instance", F.inline("families"))
    lines = _sort_lines(
        _build_lines(samples, families, header_families, prefix, ["instance"]),
        ["instance"],
    )

    # Hash the instance name so that it is always a valid directory name.
    output_path = f"{path}/texts/{uuid.uuid4().hex}"
    digest = F.sha2("instance", 256)
    sorted_lines = lines.withColumn("digest", digest).sortWithinPartitions(
        "digest", *_LINE_ORDER
    )
    sorted_lines.select(_format_line(), "digest").write.partitionBy("digest").text(
        output_path
    )
    partition_path = F.concat(F.lit(f"{output_path}/digest="), digest)
    index = lines.select("instance").distinct().withColumn("folder", partition_path)
    served_texts_table(runs.sparkSession, path).overwrite(index)
    return _number_lines(lines, ["instance"])


def served_texts_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the table that maps each instance to the `folder` with its current exposition.

    Concatenating a folder's part files in name order gives the full text.
    """
    return StoredTable(spark, path, "instance string, folder string")


def _build_lines(
    samples: DataFrame,
    families: DataFrame,
    header_families: DataFrame,
    prefix: str,
    keys: Sequence[str],
) -> DataFrame:
    """Build the header and series lines of one exposition per distinct value of `keys`.

    `header_families` lists the families that get HELP and TYPE lines in each exposition.
    """
    metric = metric_name("suffix", prefix).alias("metric")

    def build_header(section: int, keyword: str, content: Column) -> Column:
        text = F.concat_ws(" ", F.lit(f"# {keyword}"), metric, content)
        return F.struct(F.lit(section).alias("section"), text.alias("line_text"))

    header_structs = build_header(_HELP, "HELP", F.col("help_text")), build_header(
        _TYPE, "TYPE", F.lit("gauge")
    )
    headers = header_families.select(
        *keys, "family_no", F.inline(F.array(*header_structs))
    )
    family_numbers = broadcast_if_small(families.select(metric, "family_no"))
    series = samples.join(family_numbers, "metric").select(
        *keys,
        "family_no",
        F.lit(_SERIES).alias("section"),
        format_series("metric", decode_labels()).alias("line_text"),
        "value",
    )
    return series.unionByName(headers, allowMissingColumns=True)


def _sort_lines(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    return materialize(lines.orderBy(*keys, *_LINE_ORDER))


def _number_lines(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    numbered = with_presorted_row_number(lines, [*keys, "family_no"], "line_no")
    return numbered.select(*keys, "family_no", "line_no", "line_text", "value")


def _format_line() -> Column:
    value = F.when(
        F.col("section") == _SERIES, F.coalesce(format_value("value"), F.lit("NaN"))
    )
    return F.concat_ws(" ", "line_text", value).alias("line")


def run_render_exposition(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    as_of: datetime = AS_OF,
    prefix: str = DEFAULT_PREFIX,
) -> DataFrame:
    """Run one collection and write all fifteen gauge families as exposition text.

    To keep the output deterministic for the given tables, the health gauges report a collection
    that succeeded at `as_of` with zero duration.
    """
    health_values = {
        catalog.UP: 1.0,
        catalog.LAST_SUCCESS: (to_naive_utc(as_of) - EPOCH).total_seconds(),
        catalog.COLLECTION_DURATION: 0.0,
    }
    health_samples = create_literal_df(
        spark,
        "metric string, labels string, value double",
        [
            (full_metric_name(suffix, prefix), EMPTY_LABELS, value)
            for suffix, value in health_values.items()
        ],
    )
    samples = metrics_snapshot(read_source_tables(spark, folder), as_of, prefix)
    families = read_table(spark, folder, "metric_families")
    target = target or new_scratch_path(spark, "exposition")
    return render_exposition(
        samples.unionByName(health_samples), families, target, prefix
    )


def run_served_exposition(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    prefix: str = DEFAULT_PREFIX,
) -> DataFrame:
    """Write each instance's last good snapshot and current health as a separate exposition."""
    families = read_table(spark, folder, "metric_families")
    target = target or new_scratch_path(spark, "served-texts")
    return render_served_exposition(
        *read_history(spark, folder), families, target, prefix
    )
