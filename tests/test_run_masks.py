"""Tests for reports built on run bitmasks: decoding cost, shuffles and edge cases."""

import re
from datetime import timedelta

from pyspark.sql import functions as F

from syncgauge import catalog
from syncgauge.operators.presence import decode_run_ids, build_series_presence
from syncgauge.plans.monitoring import alerts
from syncgauge.plans.quality.completeness import check_snapshot_completeness
from tests.compare import assert_same_rows
from tests.tables import at, make_df, table
from tests.test_plans import get_query_plan

HIGH_VALUE_RULE = ("high", "elt_x", ">", 5.0, 0)
METRIC_SUFFIXES = [
    catalog.CONNECTION_INFO,
    catalog.CONNECTION_STATUS,
    *catalog.JOB_GAUGES.values(),
    *catalog.SYNC_GAUGES.values(),
]


def minute(n):
    return at("01-30") + timedelta(minutes=n)


def make_run_rows(run_ids):
    return [
        ("i", run_id, minute(n), 1.0, True, None) for n, run_id in enumerate(run_ids)
    ]


def sample(run_id, value=1.0, labels="{}", metric="elt_x", instance="i"):
    return instance, run_id, minute(0), metric, labels, value


def compute_alert_episodes(spark, samples, runs, rules):
    return alerts.find_alert_episodes(
        table(spark, "metric_history", samples),
        table(spark, "collection_runs", runs),
        table(spark, "alert_rules", rules),
    )


def compute_snapshot_completeness(spark, samples, runs, suffixes=METRIC_SUFFIXES):
    return check_snapshot_completeness(
        table(spark, "metric_history", samples),
        table(spark, "collection_runs", runs),
        make_df(spark, "suffix string", [(suffix,) for suffix in suffixes]),
    )


def test_bitmask_decodes_to_run_ids(spark):
    masks = 0, 1, 2, 0b101000, -1, -2, 2**62, 2**63 - 1, -(2**63), 1 - 2**63
    rows = [
        (block, mask) for block in (-(2**57), -1, 0, 7, 2**57 - 1) for mask in masks
    ]
    decoded_df = make_df(spark, "block bigint, mask bigint", rows).select(
        "*", decode_run_ids("mask")
    )
    for block, mask, run_ids in decoded_df.collect():
        assert run_ids == [block * 64 + bit for bit in range(64) if mask >> bit & 1]


def test_decoding_scans_only_from_lowest_to_highest_set_bit(spark, monkeypatch):
    monkeypatch.setattr(F, "filter", lambda candidates, condition: candidates)
    masks_df = make_df(spark, "block bigint, mask bigint", [(1, 0b1000), (1, 0b101000)])
    assert [row[0] for row in masks_df.select(decode_run_ids("mask")).collect()] == [
        [67],
        [67, 68, 69],
    ]


def test_alert_episodes_handle_nulls_and_duplicates(spark):
    samples = [
        sample(63, 9.0),
        sample(63, 9.0, "{ }"),
        sample(64, None),
        sample(65, 9.0),
    ]
    samples += [sample(900), sample(63, 9.0, None), sample(None, 9.0)]
    samples += [sample(63, 9.0, instance=None), sample(64, metric=None)]
    runs = make_run_rows([63, 64, 65, 900, None])
    rules = [
        HIGH_VALUE_RULE,
        HIGH_VALUE_RULE,
        ("no_limit", "elt_x", ">", None, 0),
        ("no_hold", "elt_x", ">", 5.0, None),
    ]
    # Run 65 is duplicated in collection_runs, so it is counted twice.
    assert_same_rows(
        compute_alert_episodes(spark, samples, [*runs, runs[2]], rules),
        [
            ("high", "i", "{}", 63, minute(0), minute(0), minute(3), 3),
            ("high", "i", None, 63, minute(0), minute(0), None, 1),
        ],
    )
    assert compute_alert_episodes(spark, [], [], rules).isEmpty()


def test_completeness_check_uses_one_range_shuffle_and_one_explode(spark):
    plan = get_query_plan(
        compute_snapshot_completeness(spark, [sample(1)], make_run_rows([1]))
    )
    assert plan.count("rangepartitioning(instance") == 1
    assert len(re.findall(r"\) Generate\n", plan)) == 1


def test_range_partitioning_splits_long_series_evenly(spark):
    history_df = table(spark, "metric_history", [sample(n * 1000) for n in range(800)])
    presence_df = build_series_presence(history_df, in_ranges=True)
    partition_sizes = [
        row["count"]
        for row in presence_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 800 and max(partition_sizes) <= 150


def test_completeness_check_handles_empty_history(spark):
    assert_same_rows(
        compute_snapshot_completeness(spark, [], make_run_rows([1])),
        [("i", 1, 0, 5, 0, 0, 0, False)],
    )
