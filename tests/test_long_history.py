"""Tests that full-history jobs limit shuffles and task sizes to fit cluster disk and memory."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from syncgauge.operators.history import published_samples, filter_history_by_runs
from syncgauge.operators.lookups import MAX_BROADCAST_SETTING
from syncgauge.operators.shuffles import ROWS_PER_TASK_SETTING
from syncgauge.plans.history.rollup import hourly_rollup_table, update_hourly_rollup
from syncgauge.plans.history.upkeep import (
    apply_history_retention,
    history_table,
    relabel_history,
)
from tests.compare import assert_same_rows
from tests.tables import at, make_df, table
from tests.test_plans import get_query_plan

TIME = at("01-30 10:00")


@pytest.fixture
def session(spark):
    """Return a session with isolated config where only the library's size check can broadcast."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


def make_run_log(session, run_ids):
    return table(
        session, "collection_runs", [("i", n, TIME, 1.0, True, None) for n in run_ids]
    )


def make_history_with_duplicates(session, run_ids):
    """Build one series whose value is the run ID, duplicating each row with reordered labels."""
    label_variants = '{"a":"1","b":"2"}', '{"b": "2", "a": "1"}'
    rows = [
        ("i", n, TIME, "elt_m", labels, float(n))
        for labels in label_variants
        for n in run_ids
    ]
    return table(session, "metric_history", rows)


def test_rollup_shuffles_once_for_grouping_and_once_per_table(
    session, tmp_path, monkeypatch
):
    history = make_history_with_duplicates(session, range(101))
    runs = make_run_log(session, range(101))
    plans = []
    original_write = DataFrameWriter.parquet
    original_checkpoint = type(history).checkpoint

    def spy_write(writer, path):
        plans.append(get_query_plan(writer._df))
        original_write(writer, path)

    def spy_checkpoint(df):
        plans.append(get_query_plan(df))
        return original_checkpoint(df)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    monkeypatch.setattr(type(history), "checkpoint", spy_checkpoint)
    rollup_table = hourly_rollup_table(session, str(tmp_path))
    update_hourly_rollup(rollup_table, history, runs)

    series_key = "i", "elt_m", '{"a":"1","b":"2"}'
    assert_same_rows(rollup_table.read(), [(*series_key, TIME, 101, 0, 100, 50, 100)])
    shuffle_inputs = re.findall(r"\) Exchange\nInput (.*)", "".join(plans))
    assert sum("label_key" in columns for columns in shuffle_inputs) == 3


def test_filtering_by_large_run_log_does_not_shuffle_history(session):
    session.conf.set(MAX_BROADCAST_SETTING, 20_000)
    logged_run_ids = [-65, -1, *range(0, 6400, 2), 2**40]
    history = make_history_with_duplicates(
        session, [-65, -64, -1, 0, 63, 64, 6400, 2**40, 2**40 + 64]
    )
    filtered_df = filter_history_by_runs(history, make_run_log(session, logged_run_ids))
    assert "BroadcastHashJoin LeftSemi" in get_query_plan(filtered_df)
    assert_same_rows(
        filtered_df, make_history_with_duplicates(session, [-65, -1, 0, 64, 2**40])
    )


def relabelled(history, runs):
    families_df = make_df(history.sparkSession, "suffix string", [("m",)])
    return relabel_history(history, runs, families_df, "new", {"environment": "prod"})


@pytest.mark.parametrize("job", [relabelled, published_samples])
@pytest.mark.parametrize("samples", [1000, 4000])
def test_partition_size_stays_bounded_as_history_grows(session, job, samples):
    session.conf.set(ROWS_PER_TASK_SETTING, 100)
    result_df = job(
        make_history_with_duplicates(session, range(samples)),
        make_run_log(session, range(samples)),
    )

    # A partial aggregation before the shuffle would buffer an entire input split.
    plan = get_query_plan(result_df)
    assert plan[: plan.index("Exchange")].count("HashAggregate") == 2
    partition_sizes = [
        row["count"]
        for row in result_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == samples and max(partition_sizes) <= 100


def make_stored_history(session, path, rows):
    stored_history = history_table(session, str(path))
    stored_history.overwrite(table(session, "metric_history", rows))
    return stored_history


def test_retention_shuffles_and_sorts_retained_rows_once(
    session, tmp_path, monkeypatch
):
    rows = [("i", n, TIME, "elt_m", "{}", 1.0) for n in range(10)]
    stored_history = make_stored_history(session, tmp_path, rows * 2)
    plans = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer, path):
        plans.append(get_query_plan(writer._df.sortWithinPartitions("day")))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    apply_history_retention(stored_history, make_run_log(session, range(10)), TIME)

    assert_same_rows(stored_history.read(), rows)
    plan_nodes = re.findall(
        r"\) (Exchange|Sort|HashAggregate)\nInput .*labels", "".join(plans)
    )
    assert plan_nodes == ["Exchange", "Sort"]


def test_retention_splits_large_partition_evenly_and_writes_one_file_per_small_partition(
    session, tmp_path
):
    session.conf.set(ROWS_PER_TASK_SETTING, 250)
    timestamps = [at("01-01"), at("01-02"), None, TIME]
    rows = [
        ("i", run_id, timestamp, "elt_m", f'{{"n":"{n}"}}', 1.0)
        for run_id, timestamp in enumerate(timestamps)
        for n in range(4000 if timestamp == TIME else 10)
    ]
    stored_history = make_stored_history(session, tmp_path, rows)
    apply_history_retention(stored_history, make_run_log(session, range(4)), TIME)

    assert_same_rows(stored_history.read(), rows)
    assert (
        len(stored_history.read(["2024-01-01", "2024-01-02", None]).inputFiles()) == 3
    )
    file_row_counts = (
        stored_history.read().groupBy("_metadata.file_path").count().collect()
    )
    assert max(row["count"] for row in file_row_counts) <= 300


def test_retention_deduplicates_rows_with_nulls_and_special_floats(session, tmp_path):
    values = None, float("nan"), float("inf"), 0.0, 1.0
    expected = [("i", 1, TIME, "elt_m", "{}", value) for value in values]
    expected += [
        ("i", 1, None, None, None, None),
        ("i", 1, at("01-29"), "elt_m", "{ }", 1.0),
    ]
    null_key_rows = [
        (None, 1, TIME, "elt_m", "{}", 1.0),
        ("i", None, TIME, "elt_m", "{}", 1.0),
    ]
    negative_zero = ("i", 1, TIME, "elt_m", "{}", -0.0)
    stored_history = make_stored_history(
        session, tmp_path, [negative_zero, *expected, *expected, *null_key_rows]
    )

    report = apply_history_retention(stored_history, make_run_log(session, [1]), TIME)
    assert_same_rows(
        report,
        [
            ("i", 1, "served", 15, 7),
            (None, 1, "in_flight", 1, 0),
            ("i", None, "in_flight", 1, 0),
        ],
    )
    assert sorted(
        repr(tuple(row)) for row in stored_history.read().collect()
    ) == sorted(map(repr, expected))


def test_retention_can_delete_all_rows(session, tmp_path):
    stored_history = make_stored_history(
        session, tmp_path, [("i", 1, TIME, "elt_m", "{}", 1.0)]
    )
    runs = make_run_log(session, [2])
    assert_same_rows(
        apply_history_retention(stored_history, runs, TIME),
        [("i", 1, "abandoned", 1, 0)],
    )
    assert (
        stored_history.read().isEmpty()
        and apply_history_retention(stored_history, runs, TIME).isEmpty()
    )
