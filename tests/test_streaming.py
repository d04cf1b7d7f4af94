"""Tests that streaming output is independent of batching, arrival order, duplicates and restarts."""

import itertools
import os
import random
import threading
import time

import pytest

from syncgauge.functions.times import HOUR
from syncgauge.reports import reports
from syncgauge.sources.schemas import SchemaError
from syncgauge.sources.tables import stream_table
from syncgauge.streaming.refresh import refresh_stream
from tests.compare import assert_same_rows
from tests.example import EXAMPLE_TABLES
from tests.tables import at, make_df, write_tables

# Streaming source tables for each report.
STREAM_SOURCE_TABLES = {
    "refresh_stream": ["scrapes"],
    "stream_collector_state": ["collection_runs"],
    "stream_failure_bursts": ["job_changes"],
    "stream_hourly_volume": ["attempts"],
    "stream_job_gauges": ["job_changes"],
    "stream_last_sync_stats": ["attempts"],
    "stream_served_snapshot": ["metric_history", "collection_runs"],
}


def test_late_failure_merges_two_bursts(spark, tmp_path):
    change_ids = itertools.count()

    def process_failures(*failures):
        changes = [
            (
                next(change_ids),
                "update",
                at(failed_at),
                job_id,
                "c",
                None,
                None,
                "failed",
                None,
                None,
            )
            for job_id, failed_at in failures
        ]
        input_dir = write_tables(tmp_path, job_changes=changes)
        return reports()["stream_failure_bursts"](
            spark, input_dir, f"{input_dir}/state"
        )

    first_burst = ("c", at("02-01 01:00"), at("02-01 01:00"), 1)
    on_time_failures = [
        (9, "02-01 01:00"),
        (1, "02-01 13:00"),
        (2, "02-01 19:00"),
        (3, "02-02 07:00"),
    ]
    assert_same_rows(
        process_failures(*on_time_failures),
        [
            first_burst,
            ("c", at("02-01 13:00"), at("02-01 19:00"), 2),
            ("c", *[at("02-02 07:00")] * 2, 1),
        ],
    )
    assert_same_rows(
        process_failures((1, "02-02 01:00")),
        [first_burst, ("c", at("02-01 13:00"), at("02-02 07:00"), 3)],
    )


def test_new_file_is_processed_regardless_of_modification_time(spark, tmp_path):
    for instance, mtime in (("punctual", time.time()), ("late", 0)):
        existing_files = set(tmp_path.glob("*.parquet/*"))
        write_tables(
            tmp_path, collection_runs=[(instance, 1, at("01-01"), 1.0, True, None)]
        )
        [new_file] = set(tmp_path.glob("*.parquet/*")) - existing_files
        os.utime(new_file, (mtime, mtime))
        states_df = reports()["stream_collector_state"](
            spark, str(tmp_path), f"{tmp_path}/state"
        )
    assert_same_rows(states_df.select("instance"), [("punctual",), ("late",)])


def test_samples_are_served_only_after_their_run_is_logged_as_successful(
    spark, tmp_path
):
    def process_batch(samples=(), outcomes=()):
        input_dir = write_tables(
            tmp_path,
            metric_history=[
                ("i", run_id, at("01-01"), metric, "{}", 1.0)
                for run_id, metric in samples
            ],
            collection_runs=[
                ("i", run_id, at("01-01"), 1.0, ok, None) for run_id, ok in outcomes
            ],
        )
        snapshot_df = reports()["stream_served_snapshot"](
            spark, input_dir, f"{input_dir}/state"
        )
        return sorted((row.run_id, row.metric) for row in snapshot_df.collect())

    assert process_batch(samples=[(2, "a"), (3, "b"), (4, "c")]) == []
    assert process_batch(outcomes=[(2, True), (3, False)]) == [(2, "a")]
    assert process_batch(samples=[(1, "d"), (2, "e")], outcomes=[(1, True)]) == [
        (2, "a"),
        (2, "e"),
    ]
    assert process_batch(outcomes=[(5, True)]) == []
    assert process_batch(samples=[(5, "f")], outcomes=[(4, True)]) == [(5, "f")]


def test_micro_batch_rewrites_only_affected_instances(spark, tmp_path):
    def process_batch_and_list_files(instances, run_id):
        runs = [
            (instance, run_id, at("01-01"), 1.0, True, None) for instance in instances
        ]
        history = [(*run[:3], "m", "{}", 1.0) for run in runs]
        input_dir = write_tables(tmp_path, metric_history=history, collection_runs=runs)
        snapshot_df = reports()["stream_served_snapshot"](
            spark, input_dir, f"{input_dir}/state"
        )
        return set(snapshot_df.inputFiles())

    files_before = process_batch_and_list_files("abcdefghijklmnopqrst", 1)
    assert (
        spark.read.parquet(*process_batch_and_list_files("a", 2) - files_before).count()
        == 1
    )


def test_stream_raises_on_missing_table_or_column(spark, tmp_path):
    input_dir = write_tables(tmp_path, jobs=EXAMPLE_TABLES["jobs"])
    schema = "job_id bigint, created_at timestamp_ntz, updated_at timestamp_ntz"
    make_df(spark, schema, [(1, None, None)]).write.parquet(
        f"{input_dir}/attempts.parquet"
    )
    with pytest.raises(SchemaError, match="lacks the columns: output"):
        reports()["stream_hourly_volume"](spark, input_dir)
    with pytest.raises(SchemaError, match="missing table: job_changes"):
        reports()["stream_failure_bursts"](spark, input_dir)
    assert stream_table(
        spark, input_dir, "job_changes", wait_for_files=True
    ).isStreaming
