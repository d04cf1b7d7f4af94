"""Tests for persisted reports: incremental loads match a full load and reruns are idempotent."""

import random
from datetime import date
from pathlib import Path

import pytest
from syncgauge.plans.history.from_scrapes import get_rebuilt_tables
from syncgauge.plans.monitoring.scrapes import scrape_quarantine_table
from syncgauge.plans.warehouse import attempt_facts, backfill
from syncgauge.reports import load_reference_sql, reports
from tests.compare import assert_matches_sql, assert_same_rows
from tests.example import EXAMPLE_TABLES
from tests.tables import at, stats, table, write_tables

HISTORY_REPORTS = ["connection_name_versions", "history_hourly_rollup"]


def stop(*_):
    raise SystemExit


@pytest.mark.parametrize("name", HISTORY_REPORTS)
def test_incremental_load_does_not_require_purged_samples(
    spark, awkward_rows, awkward_folder, tmp_path, name
):
    history = awkward_rows["metric_history"]
    runs = awkward_rows["collection_runs"]
    hot_run_ids = sorted(run[1] for run in runs if run[0] == "hot")

    def is_at_or_after_hot_run(run_index, row):
        return row[0] == "hot" and row[1] >= hot_run_ids[run_index]

    first_load_dir = write_tables(
        tmp_path / "first",
        metric_history=history,
        collection_runs=[run for run in runs if not is_at_or_after_hot_run(100, run)],
    )
    second_load_dir = write_tables(
        tmp_path / "second",
        metric_history=[row for row in history if is_at_or_after_hot_run(70, row)],
        collection_runs=runs,
    )
    reports()[name](spark, first_load_dir, str(tmp_path / "target"))
    updated_df = reports()[name](spark, second_load_dir, str(tmp_path / "target"))
    assert_matches_sql(updated_df, awkward_folder, load_reference_sql(name))


def run_incremental_loads(spark, tmp_path, report_name, *batches):
    """Run the report on each (history, runs) batch separately and return the final result."""
    for batch_id, (history, runs) in enumerate(batches):
        input_dir = write_tables(
            tmp_path / str(batch_id), metric_history=history, collection_runs=runs
        )
        result_df = reports()[report_name](spark, input_dir, str(tmp_path / "target"))
    return result_df


@pytest.mark.parametrize("name", HISTORY_REPORTS)
def test_incremental_loads_match_full_load(
    spark, awkward_rows, awkward_folder, tmp_path, name
):
    history = awkward_rows["metric_history"]
    runs = awkward_rows["collection_runs"]
    result_df = run_incremental_loads(
        spark, tmp_path, name, *((history[n::2], runs[n::2]) for n in range(2))
    )
    assert_matches_sql(result_df, awkward_folder, load_reference_sql(name))


def test_late_samples_merge_into_hourly_rollup_after_purge(spark, tmp_path):
    runs = [("i", run_id, at("01-30 10:00"), 1.0, True, None) for run_id in range(3)]
    samples = [
        (*run[:3], "m", "{}", value) for run, value in zip(runs, (1.0, 2.0, 90.0))
    ]
    # Retention purges a duplicate from run 0 and a late row arrives, so its row count is unchanged.
    late_samples = [samples[0], (*runs[0][:3], "late", "{}", 5.0), samples[2]]
    batches = (samples[:2] * 2, runs), (late_samples, runs), (late_samples, runs)
    rollup_df = run_incremental_loads(
        spark, tmp_path, "history_hourly_rollup", *batches
    )
    aggregates_df = rollup_df.drop("instance", "label_key", "hour_start")
    assert_same_rows(aggregates_df, [("m", 3, 1, 90, 31, 90), ("late", 1, 5, 5, 5, 5)])


def test_late_run_merges_name_versions_after_purge(spark, tmp_path):
    labels = '{"connection_id":"c","connection_name":"n","source_name":"s","destination_name":"d"}'
    runs = [
        ("i", run_id, at(f"01-0{run_id}"), 1.0, True, None) for run_id in (1, 3, 4, 2)
    ]
    rows = [(*run[:3], "elt_connection_info", labels, 1.0) for run in runs]
    batches = (rows[:3], runs[:3]), (rows[2:], runs)
    versions_df = run_incremental_loads(
        spark, tmp_path, "connection_name_versions", *batches
    )
    assert_same_rows(versions_df, [("i", "c", 1, "n", "s", "d", at("01-01"), None, 4)])


def test_late_series_updates_daily_cardinality_idempotently(spark, tmp_path):
    rows = [
        ("i", 1, at("01-30"), "m", f'{{"n":"{series_id}"}}', 1.0)
        for series_id in range(11)
    ]
    batches = (rows[:10] + rows[:2], []), (rows[10:], []), (rows[10:] + rows[:1], [])
    cardinality_df = run_incremental_loads(
        spark, tmp_path, "approx_series_cardinality", *batches
    )
    assert_same_rows(cardinality_df, [("m", date(2024, 1, 30), 13, 11, 11)])


def test_rebuilt_history_takes_each_series_from_its_first_scrape(spark, tmp_path):
    health_metrics = "x_exporter_up 1\nx_exporter_last_success_timestamp_seconds 5\n"
    health_metrics += "x_exporter_last_collection_duration_seconds 2\n"
    scrapes = [(9, "i", at("01-01"), 200, f"{health_metrics}a NaN\n")]
    scrapes += [(1, "i", at("01-02"), 200, f"{health_metrics}a 1\nb 3\n")]
    target_dir = str(tmp_path / "target")
    reports()["history_from_scrapes"](
        spark, write_tables(tmp_path, scrapes=scrapes), target_dir
    )
    history_df, runs_df = (
        stored_table.read() for stored_table in get_rebuilt_tables(spark, target_dir)
    )
    run = "i", 1, at("01-01")
    assert_same_rows(runs_df, [(*run, 2, True, None)])
    assert_same_rows(history_df, [(*run, "a", "{}", None), (*run, "b", "{}", 3)])


def test_relabel_rejects_invalid_prefix_before_writing(spark, awkward_folder, tmp_path):
    with pytest.raises(ValueError, match="metric prefix"):
        reports()["relabel_history"](
            spark, awkward_folder, str(tmp_path), new_prefix="9x"
        )
    assert not any(tmp_path.iterdir())


def test_malformed_attempts_are_quarantined_and_facts_partitioned_by_day(
    spark, tmp_path
):
    input_dir = write_tables(tmp_path, **EXAMPLE_TABLES)
    target_dir = str(tmp_path / "target")
    # A synthetic attempt with malformed output, delivered twice.
    write_tables(tmp_path, attempts=[(3, None, None, "{oops")] * 2)
    for _ in range(2):
        reports()["attempt_facts"](spark, input_dir, target_dir)

    quarantine_df = attempt_facts.attempt_quarantine_table(spark, target_dir).read()
    assert_same_rows(
        quarantine_df.select("job_id", "output_state", "raw_output"),
        [(2, "bad_leaf", stats('"abc"', 5, 5, 5)), (3, "malformed", "{oops")],
    )
    facts_table = attempt_facts.attempt_facts_table(spark, target_dir)
    assert_same_rows(facts_table.read([date(2024, 1, 1)]).select("job_id"), [(7,)])
    assert_same_rows(facts_table.read([None]).select("job_id"), [(5,), (6,), (13,)])


def test_rejected_lines_and_failed_scrapes_are_quarantined_once(spark, tmp_path):
    # Synthetic malformed and failed scrape responses.
    body = '# HELP\n\nm 1\njunk\nm{a="",a=""} 2\nm 3'
    responses = [(200, body), (503, "busy"), (200, None), (None, None)]
    scrapes = [
        (scrape_id, "i", at("01-30"), *response)
        for scrape_id, response in enumerate(responses)
    ]
    input_dir = write_tables(tmp_path, scrapes=scrapes * 2)
    target_dir = str(tmp_path / "target")
    for _ in range(2):
        samples_df = reports()["ingest_scrapes"](spark, input_dir, target_dir)

    assert_same_rows(samples_df.select("metric", "value"), [("m", 1)])
    assert_same_rows(
        scrape_quarantine_table(spark, target_dir)
        .read()
        .drop("instance", "scraped_at"),
        [
            (0, 4, "not_a_sample", "junk"),
            (0, 5, "repeated_label", 'm{a="",a=""} 2'),
            (0, 6, "cut_off", "m 3"),
            (1, None, "http_503", "busy"),
            (2, None, "no_body", None),
            (3, None, "no_answer", None),
        ],
    )


def test_backfill_rerun_overwrites_only_the_requested_day(spark, tmp_path):
    input_dir = write_tables(tmp_path, **EXAMPLE_TABLES)
    target_dir = str(tmp_path / "target")
    rows_before = set(
        reports()["last_sync_backfill"](spark, input_dir, target_dir).collect()
    )
    write_tables(tmp_path, attempts=[(7, at("01-05"), at("01-05 00:01"), stats(8))])
    reports()["last_sync_backfill"](
        spark, input_dir, target_dir, at("01-10"), at("01-10")
    )

    rows_after = set(
        backfill.last_sync_backfill_table(spark, target_dir).read().collect()
    )
    assert_same_rows(rows_before - rows_after, [(at("01-10"), "c9", 7, 0, 0)])
    assert_same_rows(rows_after - rows_before, [(at("01-10"), "c9", 7, 60, 8)])
