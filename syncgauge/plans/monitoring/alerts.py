"""Evaluate alert rules, backtest them against history and suggest thresholds."""

import operator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from syncgauge import catalog
from syncgauge.catalog import DEFAULT_PREFIX, full_metric_name
from syncgauge.functions.labels import EMPTY_LABELS, in_metric_families, label
from syncgauge.functions.times import seconds_between
from syncgauge.operators.frames import create_literal_df
from syncgauge.operators.history import (
    RUN_KEYS,
    filter_finite_values,
    filter_ok_runs,
    filter_history_by_runs,
)
from syncgauge.operators.lookups import broadcast_if_small
from syncgauge.operators.presence import (
    mask_contains_run,
    filter_published_presence,
    decode_run_ids,
    build_series_presence,
)
from syncgauge.operators.quantiles import compute_exact_percentiles
from syncgauge.operators.ranking import get_top_n_per_key
from syncgauge.operators.stretches import get_streak_rows, summarize_streaks
from syncgauge.plans.publishing.health import last_good_snapshot
from syncgauge.sources.schemas import get_ddl
from syncgauge.sources.tables import read_history, read_table
from syncgauge.storage.scratch import materialize

COMPARISONS = {
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "==": operator.eq,
    "!=": operator.ne,
}

# Key columns that identify one rule applied to one series.
_ALERT_KEYS = ["rule_name", "hold_seconds", "instance", "label_key"]


def build_default_rules(
    spark: SparkSession,
    max_daily_failures: float,
    max_running_jobs: float,
    max_collection_seconds: float,
    prefix: str = DEFAULT_PREFIX,
) -> DataFrame:
    """Return the five rules recommended for every installation as an `alert_rules` table.

    `suggest_alert_thresholds` derives the three thresholds from history.
    """
    rules = [
        ("collector_down", catalog.UP, "<", 1),
        ("recent_failure", catalog.FAILED_1H, ">", 0),
        ("many_failures", catalog.FAILED_24H, ">", max_daily_failures),
        ("many_running_jobs", catalog.RUNNING_JOBS, ">", max_running_jobs),
        ("slow_collection", catalog.COLLECTION_DURATION, ">", max_collection_seconds),
    ]
    rows = [
        (name, full_metric_name(suffix, prefix), op, threshold, 0)
        for name, suffix, op, threshold in rules
    ]
    return create_literal_df(spark, get_ddl("alert_rules"), rows)


def is_rule_breached() -> Column:
    """Evaluate `value op threshold`. An unknown `op` fails the job instead of being ignored."""
    comparison_cases = [
        F.when(F.col("op") == op, compare(F.col("value"), F.col("threshold")))
        for op, compare in COMPARISONS.items()
    ]
    unknown_op_error = F.raise_error(
        F.concat(F.lit("unknown comparison in alert rule "), "rule_name")
    )
    return F.when(
        F.col("op").isin(*COMPARISONS), F.coalesce(*comparison_cases)
    ).otherwise(unknown_op_error)


def threshold_alerts(samples: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one row per rule and finite sample that breaches it, ignoring `hold_seconds`."""
    return (
        filter_finite_values(samples)
        .join(broadcast_if_small(rules), "metric")
        .filter(is_rule_breached())
        .select("rule_name", "instance", "metric", "label_key", "value", "threshold")
    )


def find_alert_episodes(
    history: DataFrame, runs: DataFrame, rules: DataFrame, prefix: str = DEFAULT_PREFIX
) -> DataFrame:
    """Backtest the rules against the history to see how noisy they are before anyone is paged.

    An episode is a streak of consecutive samples in a series that breach a rule. It fires at its
    first sample at least `hold_seconds` after its start and resolves at the next non-breaching
    sample. Episodes that never fire are excluded. A sample's timestamp is its run's `finished_at`.
    """
    run_times = broadcast_if_small(runs.select(*RUN_KEYS, "finished_at"))
    evaluations = _evaluate_rules(
        history, runs, broadcast_if_small(rules), prefix
    ).join(run_times, RUN_KEYS)
    streak_rows = materialize(
        get_streak_rows(
            materialize(evaluations),
            _ALERT_KEYS,
            ["run_id"],
            F.col("broken"),
            ["finished_at"],
        )
    )

    episode_key = F.struct(*_ALERT_KEYS, "before").alias("episode")
    episodes = summarize_streaks(streak_rows, _ALERT_KEYS).select(
        episode_key,
        F.col("first.run_id").alias("first_run_id"),
        F.col("first.finished_at").alias("started_at"),
        F.col("after.finished_at").alias("resolved_at"),
        F.col("length").alias("sample_count"),
    )
    series_keys = ["rule_name", "instance", "label_key"]
    start_cols = ["first_run_id", "started_at"]
    hold_elapsed = seconds_between("started_at", "row.finished_at") >= F.col(
        "episode.hold_seconds"
    )
    return (
        streak_rows.filter(F.col("inside"))
        .select(episode_key, "row")
        .join(episodes, "episode")
        .filter(hold_elapsed)
        .groupBy(
            *(f"episode.{name}" for name in series_keys),
            *start_cols,
            "resolved_at",
            "sample_count",
        )
        .agg(F.min_by("row.finished_at", "row.run_id").alias("fired_at"))
        .select(*series_keys, *start_cols, "fired_at", "resolved_at", "sample_count")
    )


def suggest_alert_thresholds(
    history: DataFrame,
    runs: DataFrame,
    percentile: int = 95,
    prefix: str = DEFAULT_PREFIX,
) -> DataFrame:
    """Return each instance's median and upper percentile for gauges with no natural threshold."""
    gauges = filter_finite_values(history).filter(
        in_metric_families(prefix, catalog.RUNNING_JOBS, catalog.FAILED_24H)
    )
    stored_samples = (
        filter_history_by_runs(gauges, filter_ok_runs(runs))
        .select(*RUN_KEYS, "metric", "value")
        .distinct()
    )
    durations = filter_ok_runs(runs).select(
        *RUN_KEYS,
        F.lit(full_metric_name(catalog.COLLECTION_DURATION, prefix)).alias("metric"),
        F.col("duration_seconds").alias("value"),
    )
    percentiles = {"typical_value": 50, "threshold": percentile}
    return (
        compute_exact_percentiles(
            stored_samples.unionByName(durations),
            ["instance", "metric"],
            "value",
            percentiles,
        )
        .drop("typical_value_exceeded")
        .withColumnRenamed("threshold_exceeded", "values_above")
    )


def duration_regression(
    history: DataFrame,
    runs: DataFrame,
    connections: DataFrame | None = None,
    baseline_samples: int = 5,
    factor: float = 2.0,
    prefix: str = DEFAULT_PREFIX,
) -> DataFrame:
    """Compare each connection's latest sync duration with the mean of the preceding samples.

    If `connections` is given, only its `connection_id`s are reported. Connections with no earlier
    samples or a baseline of 0 are excluded.
    """
    keys = ["instance", "connection_id"]
    durations = filter_finite_values(history).filter(
        in_metric_families(prefix, catalog.SYNC_DURATION)
    )
    samples = filter_history_by_runs(durations, filter_ok_runs(runs)).select(
        *RUN_KEYS, label("connection_id").alias("connection_id"), "value"
    )
    if connections is not None:
        connection_ids = broadcast_if_small(
            connections.select("connection_id").distinct()
        )
        samples = samples.join(connection_ids, "connection_id", "left_semi")
    latest = F.col("latest_seconds")
    baseline = F.col("baseline_seconds")
    return (
        get_top_n_per_key(samples.distinct(), keys, ["run_id"], baseline_samples + 1)
        .groupBy(*keys)
        .agg(
            F.max("run_id").alias("run_id"),
            F.max_by("value", "run_id").alias("latest_seconds"),
            F.avg(F.when(F.col("place") > 1, F.col("value"))).alias("baseline_seconds"),
        )
        .filter(baseline != 0)
        .withColumns(
            {"ratio": latest / baseline, "regressed": latest > baseline * factor}
        )
    )


def _evaluate_rules(
    history: DataFrame, runs: DataFrame, rules: DataFrame, prefix: str
) -> DataFrame:
    """Flag rule breaches per run as `broken`, for run log health gauges and stored samples."""
    run_log_gauges = {
        catalog.UP: F.col("ok").cast("double"),
        catalog.COLLECTION_DURATION: F.col("duration_seconds"),
    }
    gauge_cols = [
        value.alias(full_metric_name(suffix, prefix))
        for suffix, value in run_log_gauges.items()
    ]
    health_evaluations = (
        runs.unpivot(RUN_KEYS, gauge_cols, "metric", "value")
        .withColumn("label_key", F.lit(EMPTY_LABELS))
        .join(rules, "metric")
        .select(*_ALERT_KEYS, "run_id", is_rule_breached().alias("broken"))
    )
    stored_samples = filter_finite_values(history).filter(
        ~in_metric_families(prefix, *run_log_gauges)
    )
    return health_evaluations.unionByName(
        _evaluate_sample_rules(stored_samples, runs, rules)
    )


def _evaluate_sample_rules(
    samples: DataFrame, runs: DataFrame, rules: DataFrame
) -> DataFrame:
    """Evaluate the rules on published samples, pruning redundant non-breaching rows.

    A non-breaching sample that follows another in the same block of runs can neither belong to an
    episode nor resolve one.
    """
    samples_with_rules = samples.join(rules, "metric")
    presence_masks = build_series_presence(
        samples_with_rules, "rule_name", "hold_seconds", breaches=is_rule_breached()
    )
    index = F.col("index")
    follows_breach = mask_contains_run("breaches", F.get("run_ids", index - 1))
    return (
        filter_published_presence(presence_masks, runs)
        .withColumn("run_ids", decode_run_ids("shown"))
        .select("*", F.posexplode_outer("run_ids").alias("index", "run_id"))
        .filter(mask_contains_run("breaches") | (index == 0) | follows_breach)
        .select(*_ALERT_KEYS, "run_id", mask_contains_run("breaches").alias("broken"))
    )


def run_threshold_alerts(
    spark: SparkSession, folder: str, prefix: str = DEFAULT_PREFIX
) -> DataFrame:
    """Return the served gauges that currently breach an alert rule."""
    gauges = last_good_snapshot(*read_history(spark, folder), prefix)
    return threshold_alerts(gauges, read_table(spark, folder, "alert_rules"))


def run_alert_episodes(
    spark: SparkSession, folder: str, prefix: str = DEFAULT_PREFIX
) -> DataFrame:
    """Report when each alert would have started, fired and resolved over the full history."""
    rules = read_table(spark, folder, "alert_rules")
    return find_alert_episodes(*read_history(spark, folder), rules, prefix)


def run_suggest_alert_thresholds(
    spark: SparkSession, folder: str, percentile: int = 95, prefix: str = DEFAULT_PREFIX
) -> DataFrame:
    """Suggest per-instance thresholds for running jobs, daily failures and collection duration."""
    return suggest_alert_thresholds(*read_history(spark, folder), percentile, prefix)


def run_duration_regression(
    spark: SparkSession, folder: str, factor: float = 2.0, prefix: str = DEFAULT_PREFIX
) -> DataFrame:
    """Check whether each critical connection's latest sync was much slower than its baseline."""
    critical_connections = read_table(spark, folder, "critical_connections")
    return duration_regression(
        *read_history(spark, folder), critical_connections, factor=factor, prefix=prefix
    )
