"""Tests for model accuracy on held-out jobs and on synthetic data with known patterns."""

import json
import math
import random
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from syncgauge.functions.times import HOUR, timestamp_literal
from syncgauge.period import TRAINING_END
from syncgauge.plans.models import duration, failure_risk
from syncgauge.plans.models.gauge_anomalies import detect_gauge_anomalies
from syncgauge.plans.models.load_forecast import job_load_forecast
from syncgauge.plans.models.workload_clusters import connection_workload_clusters
from syncgauge.reports import reports
from syncgauge.sources.tables import read_table, read_tables
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    query_duckdb,
    sample_folder,
)
from tests.tables import at, stats, table

SCALES = ["sf0.01", "sf0.1"]

COMPLETED_SYNCS_SQL = """
    SELECT *, lower(status) = 'failed' AS failed FROM jobs
    WHERE lower(scope) = 'sync' AND lower(config_type) = 'sync'
      AND lower(status) IN ('failed', 'succeeded')
"""
SINGLE_ATTEMPT_SYNCS_SQL = f"""
    SELECT id AS job_id, j.created_at < '2024-01-24' AS training,
      max(date_diff('microsecond', a.created_at, a.updated_at)) / 1e6 AS actual_seconds
    FROM ({COMPLETED_SYNCS_SQL}) AS j JOIN (SELECT DISTINCT * FROM attempts) AS a ON a.job_id = id
    WHERE NOT failed AND j.created_at IS NOT NULL
    GROUP BY ALL HAVING count(*) = 1 AND actual_seconds > 0
"""


def sync(job_id, connection_id, status, created_at, updated_at):
    return job_id, connection_id, "sync", "sync", status, created_at, updated_at


@pytest.mark.parametrize(("scale", "least_auc"), [("sf0.01", 0.62), ("sf0.1", 0.70)])
def test_failure_risk_meets_minimum_auc_on_holdout(spark, scale, least_auc):
    predictions = reports()["sync_failure_risk"](spark, sample_folder(scale)).toPandas()
    failures = predictions.failed.sum()
    successes = (~predictions.failed).sum()
    u_statistic = (
        predictions.failure_risk.rank()[predictions.failed].sum()
        - failures * (failures + 1) / 2
    )
    assert u_statistic / (failures * successes) >= least_auc
    assert abs(predictions.failure_risk.mean() - predictions.failed.mean()) <= 0.07


def test_failure_risk_scores_every_holdout_sync(spark, awkward_folder):
    predictions = reports()["sync_failure_risk"](spark, awkward_folder)
    sql = f"SELECT id AS job_id, failed FROM ({COMPLETED_SYNCS_SQL}) WHERE created_at >= '2024-01-24'"
    valid_df = predictions.where(F.col("failure_risk").between(0, 1)).drop(
        "failure_risk"
    )
    assert_matches_sql(valid_df, awkward_folder, sql)


def test_risk_features_do_not_leak_future_outcomes(spark):
    def build_features(target_status, target_end, other_status, other_end):
        jobs = [
            sync(1, "c", "failed", at("01-01"), at("01-02")),
            sync(2, "c", other_status, at("01-03"), other_end),
            sync(3, "c", target_status, at("01-05"), target_end),
        ]
        connections_df = table(
            spark, "connections", [("c", "n", "a", "b", "active", False)]
        )
        features_df = failure_risk.build_risk_features(
            connections_df, table(spark, "jobs", jobs)
        )
        return features_df.where("job_id = 3").first().features

    baseline = build_features("succeeded", at("01-06"), "succeeded", at("01-07"))
    assert build_features("failed", at("01-04"), "failed", at("01-05")) == baseline
    assert build_features("failed", None, "failed", None) == baseline
    assert build_features("succeeded", at("01-06"), "failed", at("01-04")) != baseline


@pytest.mark.parametrize("scale", SCALES)
def test_duration_model_outperforms_median_baseline(spark, scale):
    folder = sample_folder(scale)
    predictions = reports()["sync_duration_model"](spark, folder).toPandas()
    sql = f"SELECT median(actual_seconds) FROM ({SINGLE_ATTEMPT_SYNCS_SQL}) WHERE training"
    [(median,)] = query_duckdb(folder, sql).fetchall()
    log_mae = np.abs(
        np.log(predictions.actual_seconds / predictions.expected_seconds)
    ).mean()
    assert log_mae <= 0.7 * np.abs(np.log(predictions.actual_seconds / median)).mean()
    assert (
        predictions.slow
        == (predictions.actual_seconds > 2 * predictions.expected_seconds)
    ).all()


def test_duration_model_scores_every_holdout_sync(spark, awkward_folder):
    predictions = reports()["sync_duration_model"](spark, awkward_folder)
    valid_df = predictions.where(
        (F.col("expected_seconds") > 0) & (F.col("expected_seconds") < math.inf)
    )
    sql = f"SELECT job_id, actual_seconds FROM ({SINGLE_ATTEMPT_SYNCS_SQL}) WHERE NOT training"
    assert_matches_sql(valid_df.select("job_id", "actual_seconds"), awkward_folder, sql)


def test_duration_model_distinguishes_slowdown_from_higher_volume(spark):
    workloads = {job_id: ("01-10", 10 ** (job_id % 4 + 3), 1) for job_id in range(80)}
    workloads |= {
        100: ("01-25", 10**6, 1),
        101: ("01-25", 10**3, 5),
        102: ("01-25", 10**3, 1),
    }
    jobs = [
        sync(job_id, "c", "succeeded", at(day), None)
        for job_id, (day, _, _) in workloads.items()
    ]
    attempts = [
        (
            job_id,
            at(day),
            at(day) + timedelta(seconds=30 + records / 500) * slowdown,
            stats(0, records),
        )
        for job_id, (day, records, slowdown) in workloads.items()
    ]
    tables = table(spark, "jobs", jobs), table(spark, "attempts", attempts)
    large_job, slow_job, small_job = sorted(
        duration.sync_duration_model(*tables, TRAINING_END).collect()
    )
    assert (large_job.slow, slow_job.slow, small_job.slow) == (False, True, False)
    assert slow_job.expected_seconds == small_job.expected_seconds


@pytest.mark.parametrize("earlier_jobs", [0, 1, 2])
def test_models_handle_little_or_no_training_data(spark, earlier_jobs):
    days = ["01-25", "01-02", "01-03"][: earlier_jobs + 1]
    syncs = [sync(n, None, "succeeded", at(day), None) for n, day in enumerate(days)]
    jobs_df = table(spark, "jobs", syncs)
    attempts = [
        (n, at(day), at(day) + (n + 1) * HOUR, None) for n, day in enumerate(days)
    ]
    duration_df = duration.sync_duration_model(
        jobs_df, table(spark, "attempts", attempts), TRAINING_END
    )
    assert 0 < duration_df.first().expected_seconds < math.inf
    risk_df = failure_risk.sync_failure_risk(
        table(spark, "connections", []), jobs_df, TRAINING_END
    )
    assert 0 < risk_df.first().failure_risk < 1


@pytest.mark.parametrize("scale", SCALES)
def test_load_forecast_outperforms_mean_baseline(spark, scale):
    folder = sample_folder(scale)
    forecast = reports()["job_load_forecast"](spark, folder).toPandas()
    sql = "SELECT count_if(created_at < '2024-01-24') / (23 * 24) FROM jobs"
    [(hourly_mean,)] = query_duckdb(folder, sql).fetchall()
    mae = (forecast.actual_jobs - forecast.expected_jobs).abs().mean()
    assert mae <= 0.8 * (forecast.actual_jobs - hourly_mean).abs().mean()
    assert (forecast.expected_jobs >= 0).all()


def test_load_forecast_counts_holdout_jobs_without_training_on_them(
    spark, awkward_folder
):
    jobs_df = read_table(spark, awkward_folder, "jobs")
    forecast = job_load_forecast(jobs_df, TRAINING_END)
    train_only_forecast = job_load_forecast(
        jobs_df.where(F.col("created_at") < timestamp_literal(TRAINING_END)),
        TRAINING_END,
    )
    assert_same_rows(
        forecast.drop("actual_jobs"), train_only_forecast.drop("actual_jobs")
    )
    sql = """
        SELECT range AS hour_start, count(id) AS actual_jobs
        FROM range(TIMESTAMP '2024-01-24', TIMESTAMP '2024-01-31', INTERVAL 1 HOUR)
        LEFT JOIN jobs ON date_trunc('hour', created_at) = range GROUP BY ALL
    """
    assert_matches_sql(forecast.drop("expected_jobs"), awkward_folder, sql)


def test_load_forecast_trains_on_jobs_of_any_age(spark):
    start_times = [at("01-01 09:00") - timedelta(days=age) for age in range(12, 32)]
    jobs = [
        sync(job_id, "c", "succeeded", start, None)
        for job_id, start in enumerate(start_times)
    ]
    for row in job_load_forecast(table(spark, "jobs", jobs), TRAINING_END).collect():
        assert (row.expected_jobs > 0) == (row.hour_start.hour == 9)


def test_load_forecast_learns_weekend_seasonality(spark):
    days = [at("01-01 09:00") + timedelta(days=offset) for offset in range(30)]
    start_times = [day for day in days if day.weekday() < 5] * 4
    jobs = [
        sync(job_id, "c", "succeeded", start, None)
        for job_id, start in enumerate(start_times)
    ]
    for row in job_load_forecast(table(spark, "jobs", jobs), TRAINING_END).collect():
        assert row.expected_jobs == pytest.approx(row.actual_jobs)


@pytest.mark.parametrize("scale", SCALES)
def test_workload_clusters_explain_most_variance(spark, scale):
    clustered = reports()["connection_workload_clusters"](
        spark, sample_folder(scale)
    ).toPandas()
    features = np.log1p(clustered[["job_count", "mean_seconds"]]).assign(
        rate=clustered.failure_rate
    )
    features = (features - features.mean()) / features.std(ddof=0)
    inertia = (
        ((features - features.groupby(clustered.cluster_no).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert inertia <= 0.45 * (features**2).to_numpy().sum()
    assert set(clustered.cluster_no) <= set(range(5))


def test_workload_clusters_include_every_connection_with_enough_jobs(
    spark, awkward_folder
):
    sql = f"""
        SELECT config_id AS connection_id, count(*) AS job_count, avg(failed::INT) AS failure_rate,
          avg(greatest(date_diff('microsecond', created_at, updated_at) / 1e6, 0)) AS mean_seconds
        FROM ({COMPLETED_SYNCS_SQL}) WHERE config_id IS NOT NULL GROUP BY ALL HAVING job_count >= 5
    """
    clustered = connection_workload_clusters(
        *read_tables(spark, awkward_folder, "jobs")
    )
    assert_matches_sql(clustered.drop("cluster_no"), awkward_folder, sql)


@pytest.mark.parametrize(
    ("third_status", "clusters"), [("succeeded", 1), ("failed", 2)]
)
def test_identical_workloads_share_a_cluster(spark, third_status, clusters):
    outcomes = [("a", "succeeded"), ("b", "succeeded"), ("c", third_status)] * 5
    jobs = [
        sync(job_id, *outcome, None, None) for job_id, outcome in enumerate(outcomes)
    ]
    a, b, c = sorted(connection_workload_clusters(table(spark, "jobs", jobs)).collect())
    assert a.cluster_no == b.cluster_no
    assert len({a.cluster_no, c.cluster_no}) == clusters


def test_detects_only_injected_gauge_anomalies(spark):
    rng = random.Random(3)
    patterns = {
        "steady": lambda hour: 100,
        "nightly": lambda hour: 900 if hour % 24 < 4 else 100,
        "spiky": lambda hour: 1000 if 50 <= hour < 53 else 100,
        "missed_night": lambda hour: 900 if hour % 24 < 4 and hour // 24 != 3 else 100,
        "grown": lambda hour: 400 if hour >= 80 else 100,
    }
    runs = [
        ("i", hour, at("01-20") + hour * HOUR, 1.0, hour != 30, None)
        for hour in range(168)
    ]
    history = [
        (
            *run[:3],
            "m",
            json.dumps({"shape": name}),
            pattern(run[1]) * rng.uniform(0.95, 1.05),
        )
        for run in runs
        for name, pattern in patterns.items()
    ]
    # Samples from a failed run and infinite values must not be flagged as anomalies.
    history = [
        (*row[:5], {30: 1e9, 31: math.inf}.get(row[1], row[5])) for row in history
    ]
    anomalies_df = detect_gauge_anomalies(
        table(spark, "metric_history", history * 2),
        table(spark, "collection_runs", runs),
    )
    assert_same_rows(
        anomalies_df.select("label_key", "kind", "first_run_id", "sample_count"),
        [
            ('{"shape":"spiky"}', "spike", 50, 3),
            ('{"shape":"missed_night"}', "dip", 72, 4),
            ('{"shape":"grown"}', "shift_up", 80, 88),
        ],
    )


def test_gauge_anomalies_flag_transient_zeros_and_short_series(spark):
    runs = [("i", n, at("01-20") + n * HOUR / 6, 1.0, True, None) for n in range(100)]
    zero_value_run_ids = {10, *range(50, 60)}
    history = [
        (
            *run[:3],
            "elt_sync_bytes_emitted",
            '{"connection_id":"c"}',
            0 if run[1] in zero_value_run_ids else 5e6,
        )
        for run in runs
    ]
    history += [
        (*run[:3], "elt_connection_status", '{"status":"new"}', 1) for run in runs[97:]
    ]
    anomalies_df = detect_gauge_anomalies(
        table(spark, "metric_history", history), table(spark, "collection_runs", runs)
    )
    assert_same_rows(
        anomalies_df.select("kind", "first_run_id", "sample_count", "maybe_under_way"),
        [("dip", 10, 1, True), ("dip", 50, 10, False), ("too_short", 97, 3, False)],
    )
