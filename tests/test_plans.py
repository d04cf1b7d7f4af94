"""Tests for physical plan properties that matter at scale but do not show in small results."""

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F

from syncgauge.operators import graph, lookups
from syncgauge.operators.history import get_latest_snapshot_rows
from syncgauge.operators.lookups import (
    MAX_BROADCAST_SETTING,
    broadcast_if_small,
    join_by_id,
)
from syncgauge.operators.ranking import get_latest_per_key
from syncgauge.period import AS_OF
from syncgauge.plans.history.upkeep import with_retention_outcome
from syncgauge.plans.jobs import volumes
from syncgauge.plans.jobs.load import stuck_jobs
from syncgauge.plans.models import duration
from syncgauge.plans.topology.dependencies import find_endpoint_groups
from syncgauge.reports import reports
from syncgauge.sources.tables import read_history, read_table
from syncgauge.streaming import collector_state


def get_query_plan(df) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def get_scan_details(plan: str, field_name: str) -> str:
    return " ".join(re.findall(rf"^{field_name}: (.*)$", plan, re.MULTILINE))


@pytest.fixture
def large_tables(spark):
    """Disable broadcast joins so that queries are planned as if every table were large."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set(MAX_BROADCAST_SETTING, 0)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.unset(MAX_BROADCAST_SETTING)


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("top_sync_durations", "EqualTo(metric,elt_sync_last_duration_seconds)"),
        ("connections_by_status", "EqualTo(metric,elt_connection_status)"),
        ("fleet_job_gauges", "In(metric,"),
        ("select_series", "In(metric,"),
        ("threshold_alerts", "GreaterThanOrEqual(run_id,"),
        ("volume_by_connection", "GreaterThanOrEqual(run_id,"),
    ],
)
def test_filters_are_pushed_down_to_scan(spark, awkward_folder, name, pushed):
    assert pushed in get_scan_details(
        get_query_plan(reports()[name](spark, awkward_folder)), "PushedFilters"
    )


def test_ranking_applies_window_group_limit_before_shuffle(spark, awkward_folder):
    latest_df = get_latest_per_key(
        read_table(spark, awkward_folder, "jobs"), ["config_id"], ["id"]
    )
    assert "row_number(), 1, Partial" in get_query_plan(latest_df)


@pytest.mark.parametrize("kind", ["string", "binary"])
@pytest.mark.parametrize(("max_bytes", "broadcast"), [(10**6, True), (10**5, False)])
def test_lookup_is_broadcast_only_within_size_threshold(
    spark, large_tables, max_bytes, broadcast, kind
):
    spark.conf.set(MAX_BROADCAST_SETTING, max_bytes)
    lookup_df = spark.range(100).withColumn(
        "text", F.repeat(F.lit("x"), 2000).cast(kind)
    )
    joined_df = spark.range(1000).join(broadcast_if_small(lookup_df), "id")
    assert ("BroadcastHashJoin" in get_query_plan(joined_df)) == broadcast


def test_latest_snapshot_does_not_shuffle_history(spark, awkward_folder, large_tables):
    spark.conf.set(MAX_BROADCAST_SETTING, 1000)
    plan = get_query_plan(
        get_latest_snapshot_rows(*read_history(spark, awkward_folder))
    )
    assert "BroadcastHashJoin LeftSemi" in plan and "SortMergeJoin" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "connection_dashboard",
        "dangling_references",
        "endpoint_outages",
        "duration_regression",
        "label_cardinality",
        "outcome_counts_backfill",
        "route_volume_rollup",
        "stuck_jobs",
    ],
)
def test_reports_do_not_force_broadcast_of_large_tables(
    spark, awkward_folder, large_tables, name
):
    plan = get_query_plan(reports()[name](spark, awkward_folder))
    assert not re.search("Broadcast|Cartesian|Python", plan)


@pytest.mark.parametrize("fetched_rows", [0, 1000])
def test_id_ranges_cover_every_id(spark, monkeypatch, fetched_rows):
    monkeypatch.setattr(lookups, "_MAX_FETCHED_ROWS", fetched_rows)
    ids = [-(2**63), -5, 0, *range(10, 10**6, 20_011), 10**12, 2**63 - 1]
    lookup_df = spark.range(1).select(F.explode(F.lit(ids)).alias("id"))
    joined_df = join_by_id(
        lookup_df.union(spark.range(7)), lookup_df, ["id"], "left_semi"
    )
    assert sorted(row.id for row in joined_df.collect()) == sorted([*ids, 0])


def test_unmonitored_connections_are_filtered_before_first_shuffle(
    spark, awkward_folder
):
    plan = get_query_plan(reports()["duration_regression"](spark, awkward_folder))
    plan_above_scan = plan[: plan.index("Scan parquet")]
    assert plan_above_scan[plan_above_scan.rindex("Exchange") :].count("LeftSemi") == 2


def test_raw_output_column_is_pruned_before_any_shuffle(
    spark, awkward_folder, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        volumes, "materialize", lambda df: plans.append(get_query_plan(df)) or df
    )
    volumes.run_uncommitted_records(spark, awkward_folder)
    shuffle_inputs = re.findall(r"\) Exchange\nInput (.*)", plans[0])
    assert shuffle_inputs and not any("output" in columns for columns in shuffle_inputs)


def make_skewed_df(spark, *columns):
    """Build a DataFrame in which 75% of the rows share the same `key`."""
    key_expr = "if(id % 4 = 0, string(id), 'hot') AS key"
    time_expr = "make_timestamp_ntz(2024, 1, 1, 0, 0, 0) AS time"
    return (
        spark.range(0, 8000, 1, 8)
        .selectExpr("id", key_expr, time_expr)
        .selectExpr(*columns)
    )


def make_skewed_runs(spark):
    return make_skewed_df(
        spark, "key AS instance", "id AS run_id", "time AS finished_at", "id < 9 AS ok"
    )


def hot_jobs(spark):
    status_expr = "if(id % 7 = 0, 'succeeded', 'running') AS status"
    time_exprs = "time AS created_at", "time AS updated_at"
    return stuck_jobs(
        make_skewed_df(spark, "id", "key AS config_id", status_expr, *time_exprs), AS_OF
    )


def hot_component(spark):
    endpoint_exprs = "key AS source_id", "concat(key, '-end') AS destination_id"
    return find_endpoint_groups(
        make_skewed_df(spark, "string(id) AS id", *endpoint_exprs, "false AS tombstone")
    )


def hot_hub(spark):
    # The hub has the smallest hash, so all of its neighbours select it as their representative.
    hub_id = spark.range(8000).orderBy(F.xxhash64(F.lit(0), "id")).first().id
    edges_df = make_skewed_df(
        spark, "id AS tail", f"if(key = 'hot', {hub_id}, id + 1) AS head"
    )
    return graph._select_representatives(edges_df, seed=0)


def hot_examples(spark):
    numeric_exprs = [f"ln(id + 1) AS {name}" for name in ("label", *duration.KNOTS)]
    examples_df = make_skewed_df(
        spark, "key AS config_id", "id % 3 = 0 AS training", *numeric_exprs
    )
    return duration._fit_and_predict(examples_df).select("fitted")


def hot_landmarks(spark):
    return collector_state._with_run_markers(make_skewed_runs(spark))


def hot_retention(spark):
    stored_df = make_skewed_df(spark, "key AS instance", "id AS run_id")
    return with_retention_outcome(stored_df, make_skewed_runs(spark), AS_OF)


@pytest.mark.parametrize(
    "query",
    [hot_jobs, hot_component, hot_hub, hot_examples, hot_landmarks, hot_retention],
)
def test_aqe_splits_skewed_join_when_broadcast_is_disabled(spark, monkeypatch, query):
    session = spark.newSession()
    settings = {
        MAX_BROADCAST_SETTING: 0,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 1000,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": 1000,
    }
    for name, value in settings.items():
        session.conf.set(name, value)
    monkeypatch.setattr(collector_state, "materialize", lambda df: df)
    result_df = query(session)
    result_df.collect()
    assert "skew=true" in get_query_plan(result_df)
