"""Forecast hourly job counts for the coming days."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from syncgauge.functions.numbers import coalesce_zero
from syncgauge.functions.times import (
    DAY,
    HOUR,
    floor_time,
    timestamp_literal,
    to_naive_utc,
    seconds_between,
)
from syncgauge.operators.frames import create_time_grid
from syncgauge.period import TRAINING_END
from syncgauge.sources.tables import read_table
from syncgauge.storage.scratch import materialize


def job_load_forecast(
    jobs: DataFrame,
    training_end: datetime,
    horizon: timedelta = 7 * DAY,
    half_life: timedelta = 56 * DAY,
) -> DataFrame:
    """Return expected and actual jobs created per hour over the `horizon` from `training_end`.

    All earlier jobs are used, with weights that decay exponentially by `half_life`. Schedules
    repeat daily, so the baseline is the hour-of-day mean. A few weeks of data give noisy
    hour-of-week means, so the forecast moves towards them only to the extent that weekdays differ
    by more than noise (James-Stein shrinkage).
    """
    training_end, forecast_end = to_naive_utc(training_end), training_end + horizon
    created_at = F.col("created_at")
    hour_start = F.col("hour_start")
    actual_jobs = F.col("actual_jobs")
    hourly_counts = materialize(
        jobs.filter(created_at < timestamp_literal(forecast_end))
        .groupBy(floor_time(created_at, HOUR).alias("hour_start"))
        .agg(F.count("*").alias("actual_jobs"))
    )
    # Exclude days before the first job, which carry no information about the load.
    first_day = (
        hourly_counts.agg(F.min(floor_time(hour_start, DAY))).first()[0] or training_end
    )
    hourly_grid = (
        create_time_grid(
            jobs.sparkSession,
            "hour_start",
            min(first_day, training_end),
            forecast_end - HOUR,
            HOUR,
        )
        .join(hourly_counts, "hour_start", "left")
        .fillna(0)
        .withColumns({"hour": F.hour(hour_start), "weekday": F.weekday(hour_start)})
    )

    weight = 0.5 ** (
        seconds_between(hour_start, timestamp_literal(training_end))
        / half_life.total_seconds()
    )
    total_weight = F.col("mass")
    effective_weeks = F.col("weeks")
    weekly_mean = F.col("weekly_mean")
    daily_mean = F.col("daily_mean")
    mean, mean_square = (
        F.sum(weight * actual_jobs**power) / F.sum(weight) for power in (1, 2)
    )
    hour_window = Window.partitionBy("hour")
    hour_of_day_mean = F.sum(total_weight * weekly_mean).over(hour_window) / F.sum(
        total_weight
    ).over(hour_window)
    profile = materialize(
        hourly_grid.filter(hour_start < timestamp_literal(training_end))
        .groupBy("hour", "weekday")
        .agg(
            F.sum(weight).alias("mass"),
            # Effective sample size: the number of equally weighted weeks with the same precision.
            (F.sum(weight) ** 2 / F.sum(weight**2)).alias("weeks"),
            mean.alias("weekly_mean"),
            F.greatest(mean_square - mean**2, F.lit(0.0)).alias("variance"),
        )
        .withColumn("daily_mean", hour_of_day_mean)
    )
    within_variance = F.try_divide(
        F.sum(effective_weeks * F.col("variance")), F.sum(effective_weeks - 1)
    )
    between_variance = F.try_divide(
        F.sum(effective_weeks * (weekly_mean - daily_mean) ** 2), F.count("*") - 24
    )
    weekly_weight = profile.agg(
        F.greatest(1 - F.try_divide(within_variance, between_variance), F.lit(0.0))
    ).scalar()
    expected_jobs = coalesce_zero(
        daily_mean + weekly_weight * (weekly_mean - daily_mean)
    )
    return (
        hourly_grid.filter(hour_start >= timestamp_literal(training_end))
        .join(profile, ["hour", "weekday"], "left")
        .select(hour_start, actual_jobs, expected_jobs.alias("expected_jobs"))
    )


def run_job_load_forecast(
    spark: SparkSession, folder: str, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Return a one-week forecast of jobs created per hour, along with the actual counts."""
    return job_load_forecast(read_table(spark, folder, "jobs"), training_end)
