"""Detect spikes, dips and level shifts in gauge history without per-gauge thresholds.

Each series is decomposed into a level, daily seasonality and noise. The level may have one change
point, placed where a step function fits the series best. All three components are estimated from
percentiles, so anomalies don't distort the baseline. Values are compared on a log scale, where a
doubling looks the same for job counts and byte counts.

Samples are first averaged per minute, so the size of each window partition is bounded by the time
range of the series rather than by its row count.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from syncgauge.catalog import DEFAULT_PREFIX, SYNC_GAUGES
from syncgauge.functions.labels import in_metric_families
from syncgauge.functions.times import DAY, to_utc_date, floor_time
from syncgauge.operators.history import SERIES_KEYS, published_samples
from syncgauge.sources.tables import read_history, rebalance_scan
from syncgauge.storage.scratch import materialize

RESOLUTION = timedelta(minutes=1)

# Seasonality is estimated per time-of-day slot, for slots whose data covers the minimum span.
SLOT_HOURS = 2
MIN_SEASONALITY_SPAN = 1.5 * DAY

# 80% of normally distributed values lie within this many standard deviations of the mean.
_NOISE_QUANTILE, _NOISE_DEVIATIONS = 0.8, 1.2816

# Lower bound on the relative noise estimate, which applies even to a constant series.
MIN_NOISE = 0.05


def detect_gauge_anomalies(
    history: DataFrame,
    runs: DataFrame,
    sensitivity: float = 5.0,
    min_points: int = 8,
    prefix: str = DEFAULT_PREFIX,
) -> DataFrame:
    """Return one row per anomaly in a published series, keyed by series, `kind` and `first_run_id`.

    A 'spike' or 'dip' is a streak of points more than `sensitivity` standard deviations above or
    below the expected value, summarized by its most extreme point. A 'shift_up' or 'shift_down' is
    a level shift that lasts to the end of the series (so `ended_at` is null). It requires at least
    `min_points` on each side, so its threshold is halved. `score` is the distance in standard
    deviations.

    The sync gauges report 0 while an attempt is in progress, but also after a sync that moved no
    data, so a dip to 0 shorter than `min_points` is flagged with `maybe_under_way`. A series with
    fewer than `min_points` in total has no baseline yet and yields one row of kind 'too_short'.
    """
    points = (
        published_samples(history, runs)
        .groupBy(*SERIES_KEYS, floor_time("collected_at", RESOLUTION).alias("minute"))
        .agg(
            F.avg(_to_log_scale(F.col("value"))).alias("y"),
            F.count("*").alias("samples"),
            F.min("run_id").alias("run_id"),
        )
        .withColumn("points", F.count("*").over(Window.partitionBy(*SERIES_KEYS)))
    )
    scored = _with_scores(
        _with_level(_with_seasonality(points), min_points), sensitivity
    )
    is_shift = F.abs("shift") > sensitivity / 2
    is_too_short = F.col("points") < min_points
    flagged = materialize(scored.filter((F.col("side") != 0) | is_shift | is_too_short))
    maybe_in_progress = (
        in_metric_families(prefix, *SYNC_GAUGES.values())
        & (F.col("kind") == "dip")
        & (F.col("observed_value") == 0)
        & (F.col("sample_count") < min_points)
    )
    return (
        _summarize_spikes_and_dips(flagged.filter(~is_too_short))
        .unionByName(
            _summarize_level_shifts(flagged.filter(is_shift)), allowMissingColumns=True
        )
        .unionByName(
            _summarize_short_series(flagged.filter(is_too_short)),
            allowMissingColumns=True,
        )
        .withColumn("maybe_under_way", maybe_in_progress)
    )


def _with_seasonality(points: DataFrame) -> DataFrame:
    """Add the seasonal component `rhythm`: each slot's median deviation from the daily median."""
    day_window = Window.partitionBy(*SERIES_KEYS, "day")
    slot_window = Window.partitionBy(*SERIES_KEYS, "slot")
    has_min_span = F.max("minute").over(slot_window) - F.min("minute").over(
        slot_window
    ) >= F.lit(MIN_SEASONALITY_SPAN)
    return (
        points.withColumn("day", to_utc_date("minute"))
        .withColumn("slot", F.floor(F.hour("minute") / SLOT_HOURS))
        .withColumn("deviation", F.col("y") - F.median("y").over(day_window))
        .withColumn(
            "rhythm",
            F.when(has_min_span, F.median("deviation").over(slot_window)).otherwise(
                0.0
            ),
        )
    )


def _with_level(points: DataFrame, min_points: int) -> DataFrame:
    """Split each deseasonalized series at its best change point and add each segment's `level`."""
    series_window = Window.partitionBy(*SERIES_KEYS)
    segment_window = Window.partitionBy(*SERIES_KEYS, "shifted")
    preceding_window = series_window.orderBy("minute").rowsBetween(
        Window.unboundedPreceding, -1
    )
    deseasonalized = F.col("y") - F.col("rhythm")
    left_count = F.col("left")
    right_count = F.col("points") - F.col("left")
    cusum = F.sum(deseasonalized).over(preceding_window) - F.count("*").over(
        preceding_window
    ) * F.avg(deseasonalized).over(series_window)
    gain = F.when(
        F.least(left_count, right_count) >= min_points,
        F.col("surplus") ** 2 / (left_count * right_count),
    )
    return (
        points.withColumns(
            {"left": F.count("*").over(preceding_window), "surplus": cusum}
        )
        .withColumn(
            "shifted", F.col("minute") >= F.max_by("minute", gain).over(series_window)
        )
        .withColumns(
            {
                "level": F.median(deseasonalized).over(segment_window),
                "level_samples": F.sum("samples").over(segment_window),
            }
        )
        .withColumn("expected", F.col("level") + F.col("rhythm"))
    )


def _with_scores(points: DataFrame, sensitivity: float) -> DataFrame:
    """Add `score` and `shift` in noise units, direction `side` (-1, 0, 1) and streak ID `stretch`."""
    series_window = Window.partitionBy(*SERIES_KEYS)
    ordered_window = series_window.orderBy("minute")
    residual = F.col("y") - F.col("expected")
    direction = F.col("side")
    robust_stddev = (
        F.percentile(F.abs(residual), _NOISE_QUANTILE).over(series_window)
        / _NOISE_DEVIATIONS
    )
    # Counts change in steps of at least one, which is a large relative change for a small count.
    quantization_noise = F.log1p(F.exp(-F.min(F.abs("level")).over(series_window))) / 2
    return (
        points.withColumn(
            "noise", F.greatest(robust_stddev, quantization_noise, F.lit(MIN_NOISE))
        )
        .withColumn("score", residual / F.col("noise"))
        .withColumn(
            "side", F.when(F.abs("score") > sensitivity, F.signum("score")).otherwise(0)
        )
        .withColumn("old_level", F.lag("level").over(ordered_window))
        .withColumn("turns", direction != F.lag(direction).over(ordered_window))
        .withColumn("stretch", F.count_if("turns").over(ordered_window))
        .withColumn("shift", (F.col("level") - F.col("old_level")) / F.col("noise"))
    )


def _summarize_spikes_and_dips(points: DataFrame) -> DataFrame:
    peak = F.max(F.struct(F.abs("score").alias("score"), "expected", "y"))
    kind = F.when(F.col("side") > 0, "spike").otherwise("dip")
    return (
        points.filter(F.col("side") != 0)
        .groupBy(*SERIES_KEYS, kind.alias("kind"), "stretch")
        .agg(
            *_build_span_aggregates(),
            _from_log_scale(peak["expected"]).alias("expected_value"),
            _from_log_scale(peak["y"]).alias("observed_value"),
            peak["score"].alias("score"),
        )
        .drop("stretch")
    )


def _summarize_short_series(points: DataFrame) -> DataFrame:
    return points.groupBy(*SERIES_KEYS).agg(
        F.lit("too_short").alias("kind"), *_build_span_aggregates()
    )


def _build_span_aggregates() -> list[Column]:
    return [
        F.min("run_id").alias("first_run_id"),
        F.min("minute").alias("started_at"),
        (F.max("minute") + RESOLUTION).alias("ended_at"),
        F.sum("samples").alias("sample_count"),
    ]


def _summarize_level_shifts(change_points: DataFrame) -> DataFrame:
    return change_points.select(
        *SERIES_KEYS,
        F.when(F.col("shift") > 0, "shift_up").otherwise("shift_down").alias("kind"),
        F.col("run_id").alias("first_run_id"),
        F.col("minute").alias("started_at"),
        F.col("level_samples").alias("sample_count"),
        _from_log_scale(F.col("old_level")).alias("expected_value"),
        _from_log_scale(F.col("level")).alias("observed_value"),
        F.abs("shift").alias("score"),
    )


def _to_log_scale(value: Column) -> Column:
    return F.signum(value) * F.log1p(F.abs(value))


def _from_log_scale(value: Column) -> Column:
    return F.signum(value) * F.expm1(F.abs(value))


def run_gauge_anomaly_detection(
    spark: SparkSession,
    folder: str,
    sensitivity: float = 5.0,
    prefix: str = DEFAULT_PREFIX,
) -> DataFrame:
    """Detect spikes, dips and level shifts relative to each series' level and daily seasonality."""
    history, runs = read_history(spark, folder)
    return detect_gauge_anomalies(
        rebalance_scan(history), runs, sensitivity, prefix=prefix
    )
