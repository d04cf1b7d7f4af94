"""Past connection names and statuses, which are only recorded in the gauge history."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from syncgauge.catalog import (
    CONNECTION_INFO,
    CONNECTION_STATUS,
    DEFAULT_PREFIX,
    NAME_LABELS,
)
from syncgauge.functions.labels import decode_labels, in_metric_families
from syncgauge.functions.times import DAY
from syncgauge.operators.history import RUN_KEYS, filter_ok_runs
from syncgauge.operators.lookups import broadcast_if_small
from syncgauge.operators.ordered import (
    sum_after,
    sum_before,
    with_previous_row,
    with_running_aggregates,
)
from syncgauge.operators.presence import (
    get_block_id,
    merge_presence,
    deduplicate_presence,
    decode_run_ids,
    build_series_presence,
    subtract_presence,
)
from syncgauge.plans.history.loads import IncrementalRunLog, get_state_table
from syncgauge.sources.tables import read_history
from syncgauge.storage.scratch import materialize, new_scratch_path
from syncgauge.storage.tables import DEFAULT_BUCKETS, StoredTable, partition_by_bucket

VERSIONS_SCHEMA = """
    instance string, connection_id string, first_run_id bigint,
    connection_name string, source_name string, destination_name string,
    valid_from timestamp_ntz, valid_to timestamp_ntz, run_count bigint
"""

_OBSERVATIONS_SCHEMA = """
    instance string, block bigint, connection_id string,
    connection_name string, source_name string, destination_name string, shown bigint
"""

_CONNECTION_KEYS = ["instance", "connection_id"]


def name_versions_table(
    spark: SparkSession, path: str, num_buckets: int = DEFAULT_BUCKETS
) -> StoredTable:
    """Return the table maintained by `update_name_versions`."""
    return StoredTable(
        spark, path, VERSIONS_SCHEMA, partition_by_bucket("instance", num_buckets)
    )


def update_name_versions(
    table: StoredTable,
    history: DataFrame,
    runs: DataFrame,
    prefix: str = DEFAULT_PREFIX,
) -> None:
    """Incrementally update the SCD Type 2 table of connection names from the history and run log.

    A version is a streak of an instance's consecutive successful runs in which a connection has the
    same three names. It is valid until the next successful run, or open (`valid_to` is null) if
    there is none. Each instance is rebuilt starting from its earliest run with new data. A state
    table records which names were observed in which runs, so a load does not need to include
    previously loaded rows.
    """
    state_table = get_state_table(table, "sightings", _OBSERVATIONS_SCHEMA)
    run_log = IncrementalRunLog(table, runs)
    info_presence = build_series_presence(
        history.filter(in_metric_families(prefix, CONNECTION_INFO))
    )
    label_cols = [
        F.col("decoded")[name].alias(name) for name in ("connection_id", *NAME_LABELS)
    ]
    decoded = info_presence.withColumn("decoded", decode_labels("label_key"))
    incoming = materialize(decoded.select("instance", "block", *label_cols, "shown"))
    new_observations = materialize(
        subtract_presence(incoming, state_table.read(table.partitions_of(incoming)))
    )

    changed_runs = new_observations.select(
        "instance", decode_run_ids("shown")[0].alias("run_id")
    )
    changed_runs = changed_runs.unionByName(
        filter_ok_runs(run_log.new).select(*RUN_KEYS)
    )
    restart_points = materialize(
        changed_runs.groupBy("instance").agg(F.min("run_id").alias("restart"))
    )
    buckets = table.partitions_of(restart_points)
    restart_points = broadcast_if_small(restart_points)
    stored_versions = table.read(buckets)
    observations = state_table.read(buckets).unionByName(new_observations)
    recent_observations = observations.join(restart_points, "instance").filter(
        F.col("block") >= get_block_id("restart")
    )
    rebuilt = _rebuild_versions(
        stored_versions,
        recent_observations,
        filter_ok_runs(run_log.known).join(restart_points, "instance"),
    )
    table.replace(
        buckets,
        stored_versions.join(restart_points, "instance", "left_anti").unionByName(
            rebuilt
        ),
    )
    state_table.merge(new_observations, merge_presence)
    run_log.record()


def find_connection_status_changes(
    history: DataFrame, runs: DataFrame, prefix: str = DEFAULT_PREFIX
) -> DataFrame:
    """Return every status change between the successful runs in which a connection appears.

    `changes_last_24h` counts the connection's changes in the 24 hours up to this one, both ends
    inclusive. A high count indicates a flapping connection.
    """
    statuses = _get_max_labels(
        history.filter(in_metric_families(prefix, CONNECTION_STATUS)), "status"
    )
    timestamped = statuses.join(
        filter_ok_runs(runs).select(
            *RUN_KEYS, F.col("finished_at").alias("changed_at")
        ),
        RUN_KEYS,
    )
    changes = (
        with_previous_row(timestamped, _CONNECTION_KEYS, ["run_id"], "status")
        .filter(F.col("status") != F.col("previous.status"))
        .select(
            *_CONNECTION_KEYS,
            "run_id",
            "changed_at",
            F.col("previous.status").alias("from_status"),
            F.col("status").alias("to_status"),
        )
    )

    def build_event(event_time: Column, sort_order: int, delta: int) -> Column:
        return F.struct(
            event_time.alias("at"),
            F.lit(sort_order).alias("turn"),
            F.lit(delta).alias("delta"),
        )

    # At equal timestamps, add new changes first, then read the count, then expire day-old changes.
    changed_at = F.col("changed_at")
    events = F.array(
        build_event(changed_at, 0, 1),
        build_event(changed_at, 1, 0),
        build_event(changed_at + DAY, 2, -1),
    )
    running_counts = with_running_aggregates(
        changes.select("*", F.inline(events)),
        _CONNECTION_KEYS,
        ["at", "turn", "run_id"],
        changes_last_24h=sum_before("delta"),
    )
    return running_counts.filter(F.col("delta") == 0).drop("at", "turn", "delta")


def _get_max_labels(samples: DataFrame, *label_names: str) -> DataFrame:
    """Return the given labels per run and connection, taking the max if a stale series remains."""
    labels = F.col("decoded")
    return (
        samples.withColumn("decoded", decode_labels())
        .groupBy(*RUN_KEYS, labels["connection_id"].alias("connection_id"))
        .agg(
            F.max(F.struct(*(labels[name].alias(name) for name in label_names))).alias(
                "greatest"
            )
        )
        .select(*RUN_KEYS, "connection_id", "greatest.*")
    )


def _rebuild_versions(
    stored_versions: DataFrame, observations: DataFrame, runs: DataFrame
) -> DataFrame:
    """Return all versions for the instances in `runs`, recomputed from each `restart` run onward."""
    is_before_restart = F.col("run_id") < F.col("restart")
    timeline = materialize(
        with_running_aggregates(
            runs.select(*RUN_KEYS, "finished_at", is_before_restart.alias("settled")),
            ["instance"],
            ["run_id"],
            position=sum_before(F.lit(1)),
            settled_later=sum_after(F.col("settled").cast("int")),
        )
    )

    # A segment is a range of runs: a stored version truncated at `restart`, or one new observation.
    version_keys = [*_CONNECTION_KEYS, *NAME_LABELS]
    segment_cols = [*version_keys, "position", "run_id", "finished_at"]
    stored_segments = (
        stored_versions.withColumnRenamed("first_run_id", "run_id")
        .join(timeline.filter(F.col("settled")), RUN_KEYS)
        .select(
            *segment_cols,
            F.least("run_count", F.col("settled_later") + 1).alias("run_count"),
        )
    )
    new_segments = (
        deduplicate_presence(observations, _CONNECTION_KEYS, NAME_LABELS)
        .withColumn("run_id", F.explode(decode_run_ids("shown")))
        .join(timeline.filter(~F.col("settled")), RUN_KEYS)
        .select(*segment_cols, F.lit(1).alias("run_count"))
    )
    # Gaps and islands: segments are contiguous exactly when they have equally many missed runs
    # before them.
    segments = with_running_aggregates(
        stored_segments.unionByName(new_segments),
        version_keys,
        ["position"],
        shown=sum_before("run_count"),
    )
    versions = segments.groupBy(
        *version_keys, (F.col("position") - F.col("shown")).alias("missed")
    ).agg(
        F.min("run_id").alias("first_run_id"),
        F.min_by("finished_at", "run_id").alias("valid_from"),
        F.sum("run_count").alias("run_count"),
        F.max(F.col("position") + F.col("run_count")).alias("position"),
    )
    end_times = timeline.select(
        "instance", "position", F.col("finished_at").alias("valid_to")
    )
    return versions.join(end_times, ["instance", "position"], "left").select(
        *stored_versions.columns
    )


def run_connection_name_versions(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    num_buckets: int = DEFAULT_BUCKETS,
    prefix: str = DEFAULT_PREFIX,
) -> DataFrame:
    """Build or update the table of each connection's names and their validity periods."""
    table = name_versions_table(
        spark, target or new_scratch_path(spark, "name-versions"), num_buckets
    )
    update_name_versions(table, *read_history(spark, folder), prefix)
    return table.read()


def run_connection_status_changes(
    spark: SparkSession, folder: str, prefix: str = DEFAULT_PREFIX
) -> DataFrame:
    """Find every connection status change, with a rolling 24-hour change count."""
    return find_connection_status_changes(*read_history(spark, folder), prefix)
