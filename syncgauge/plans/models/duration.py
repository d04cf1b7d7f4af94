"""Predict sync duration to distinguish real slowdowns from increased data volume.

Small syncs are dominated by fixed overhead, while large ones scale with volume. Log duration is
therefore modelled as a piecewise-linear function of log records and log bytes, plus a
per-connection offset.
"""

import math
from datetime import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncgauge.functions.numbers import finite_or_null, coalesce_zero
from syncgauge.functions.text import has_status
from syncgauge.functions.times import timestamp_literal, seconds_between
from syncgauge.operators.attempts import deduplicate_attempts, with_parsed_output
from syncgauge.operators.jobs import sync_jobs
from syncgauge.operators.lookups import broadcast_if_small
from syncgauge.period import TRAINING_END
from syncgauge.sources.tables import read_tables, rebalance_scan
from syncgauge.storage.scratch import materialize

# Knots of the linear spline, in records and bytes before the log transform.
KNOTS = {
    "log_records": (1, 1e2, 1e3, 1e4, 1e5, 1e6, 1e7),
    "log_bytes": (1, 1e6, 1e8, 1e10),
}

# Shrinks each connection's offset towards zero, as if it had this many extra zero-residual jobs.
PRIOR_JOBS = 1.0

# Fallback prediction when there is no training data.
DEFAULT_SECONDS = 60.0


def build_duration_examples(jobs: DataFrame, attempts: DataFrame) -> DataFrame:
    """Return duration and log volumes of successful single-attempt syncs with positive duration."""
    metric_exprs = {
        "actual_seconds": seconds_between("created_at", "updated_at"),
        "log_records": F.log1p(
            finite_or_null(F.coalesce("records_emitted", "records_committed"))
        ),
        "log_bytes": F.log1p(
            finite_or_null(F.coalesce("bytes_emitted", "bytes_committed"))
        ),
    }
    attempt_metrics = (
        with_parsed_output(attempts)
        .withColumns(metric_exprs)
        .select(*attempts.columns, *metric_exprs)
    )
    single_attempt_jobs = (
        deduplicate_attempts(attempt_metrics)
        .groupBy("job_id")
        .agg(
            F.count("*").alias("tries"),
            *(F.max(name).alias(name) for name in metric_exprs),
        )
        .filter((F.col("tries") == 1) & (F.col("actual_seconds") > 0))
    )
    return (
        sync_jobs(jobs)
        .filter(has_status("succeeded") & F.isnotnull("created_at"))
        .join(single_attempt_jobs, F.col("id") == F.col("job_id"))
        .select("job_id", "config_id", "created_at", *metric_exprs)
    )


def sync_duration_model(
    jobs: DataFrame,
    attempts: DataFrame,
    training_end: datetime,
    slow_factor: float = 2.0,
) -> DataFrame:
    """Train on syncs created before `training_end` and score the rest.

    A sync is `slow` if it took more than `slow_factor` times its expected duration.
    """
    examples = materialize(build_duration_examples(jobs, attempts)).withColumns(
        {
            "label": F.log("actual_seconds"),
            "training": F.col("created_at") < timestamp_literal(training_end),
        }
    )
    min_label, max_label = (
        examples.filter("training").agg(F.min("label"), F.max("label")).first()
    )
    if min_label == max_label:
        constant_seconds = DEFAULT_SECONDS if max_label is None else math.exp(max_label)
        predictions = examples.withColumn("expected_seconds", F.lit(constant_seconds))
    else:
        # Clip the prediction so that outlier volumes cannot drive it to zero or infinity.
        clipped_prediction = F.greatest(
            F.least("fitted", F.lit(max_label + 5)), F.lit(min_label)
        )
        predictions = _fit_and_predict(examples).withColumn(
            "expected_seconds", F.exp(clipped_prediction)
        )

    is_slow = F.col("actual_seconds") > F.col("expected_seconds") * slow_factor
    return predictions.filter(~F.col("training")).select(
        "job_id", "actual_seconds", "expected_seconds", is_slow.alias("slow")
    )


def _fit_and_predict(examples: DataFrame) -> DataFrame:
    """Fit on the `training` rows only and add the predicted `label` to all rows as `fitted`."""
    training_data = examples.filter("training")
    mean_exprs = [F.avg(name).alias(f"usual_{name}") for name in KNOTS]
    global_means = training_data.agg(*mean_exprs).first()
    # Impute missing volumes with the connection mean, falling back to the global mean.
    imputed_volumes = {
        name: F.coalesce(
            name, f"usual_{name}", F.lit(global_means[f"usual_{name}"] or 0.0)
        )
        for name in KNOTS
    }
    hinge_features = [
        F.greatest(imputed_volumes[name] - math.log(knot), F.lit(0.0))
        for name, knots in KNOTS.items()
        for knot in knots
    ]
    connection_means = broadcast_if_small(
        training_data.groupBy("config_id").agg(*mean_exprs)
    )
    featurized = materialize(
        examples.join(connection_means, "config_id", "left")
    ).withColumn("features", array_to_vector(F.array(*hinge_features)))

    model = LinearRegression(regParam=0.001, solver="normal").fit(
        featurized.filter("training")
    )
    base_predictions = model.transform(featurized)
    offset = F.sum(F.col("label") - F.col("prediction")) / (F.count("*") + PRIOR_JOBS)
    connection_offsets = (
        base_predictions.filter("training")
        .groupBy("config_id")
        .agg(offset.alias("offset"))
    )
    return base_predictions.join(
        broadcast_if_small(connection_offsets), "config_id", "left"
    ).withColumn("fitted", F.col("prediction") + coalesce_zero("offset"))


def run_sync_duration_model(
    spark: SparkSession, folder: str, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Report the expected and actual duration of each recent sync, and whether it was slow."""
    jobs, attempts = read_tables(spark, folder, "jobs", "attempts")
    return sync_duration_model(jobs, rebalance_scan(attempts), training_end)
