"""Predict the probability that a sync fails, as of its creation time.

Failures are correlated: a connection whose last sync failed tends to fail again, as do connections
whose source or destination recently failed in other syncs. A logistic regression uses
point-in-time features from the job history of all three entities.
"""

from datetime import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from syncgauge.functions.numbers import coalesce_zero
from syncgauge.functions.times import (
    HOUR,
    duration_seconds,
    timestamp_literal,
    seconds_between,
)
from syncgauge.operators.connections import with_connection
from syncgauge.operators.jobs import filter_completed_syncs
from syncgauge.operators.ordered import max_before, sum_before, with_running_aggregates
from syncgauge.period import TRAINING_END
from syncgauge.sources.tables import read_tables
from syncgauge.storage.scratch import materialize

ENTITY_COLUMNS = ("config_id", "source_id", "destination_id")

# Additive smoothing for short histories: the number of pseudo-observations and their failure rate.
PRIOR_JOBS = 5
PRIOR_FAILURE_RATE = 0.1

# Time constant of the failure recency feature, which decays to 1/e over this interval.
FAILURE_DECAY_TIME = 3 * HOUR


def build_risk_features(connections: DataFrame, jobs: DataFrame) -> DataFrame:
    """Return (job_id, created_at, failed, features) for each completed sync with a creation time.

    A job reads its entities' history when it is created and contributes its outcome when it ends.
    The end time is clamped to at least the creation time, so a job's label cannot leak into its
    own features even if its timestamps are reversed.
    """
    syncs = with_connection(
        filter_completed_syncs(jobs).filter(F.isnotnull("created_at")), connections
    )

    def build_event(event_time: Column, outcome: Column) -> Column:
        return F.struct(event_time.alias("at"), outcome.cast("int").alias("outcome"))

    ended_at = F.when(F.isnotnull("updated_at"), F.greatest("updated_at", "created_at"))
    job_events = F.array(
        build_event(F.col("created_at"), F.lit(None)),
        build_event(ended_at, F.col("failed")),
    )
    events = (
        syncs.unpivot(
            ["id", "created_at", "updated_at", "failed"],
            ENTITY_COLUMNS,
            "party",
            "party_id",
        )
        .select("party", "party_id", "id", "failed", F.inline(job_events))
        .filter(F.isnotnull("at") & (F.isnotnull("party_id") | F.isnull("outcome")))
    )
    entity_history = with_running_aggregates(
        events,
        ["party", "party_id"],
        ["at", "outcome", "id"],
        jobs=sum_before(F.isnotnull("outcome").cast("int")),
        failures=sum_before("outcome"),
        last_failure=max_before(F.when(F.col("outcome") == 1, F.col("at"))),
        last_success=max_before(F.when(F.col("outcome") == 0, F.col("at"))),
    )
    features = [
        F.max(F.when(F.col("party") == entity, feature))
        for feature in _build_history_features()
        for entity in ENTITY_COLUMNS
    ]
    return (
        entity_history.filter(F.isnull("outcome"))
        .groupBy(F.col("id").alias("job_id"), F.col("at").alias("created_at"), "failed")
        .agg(F.array(*features).alias("features"))
    )


def sync_failure_risk(
    connections: DataFrame, jobs: DataFrame, training_end: datetime
) -> DataFrame:
    """Train on the syncs created before `training_end` and score the remaining syncs."""
    examples = materialize(build_risk_features(connections, jobs)).withColumns(
        {
            "features": array_to_vector(F.col("features")),
            "label": F.col("failed").cast("double"),
        }
    )
    is_training = F.col("created_at") < timestamp_literal(training_end)
    train_df = examples.filter(is_training)
    test_df = examples.filter(~is_training)

    train_count, failure_count = train_df.agg(
        F.count("*"), F.count_if("failed")
    ).first()
    if 0 < failure_count < train_count:
        regression = GeneralizedLinearRegression(
            family="binomial", regParam=0.01, tol=1e-3
        )
        scored = regression.fit(train_df).transform(test_df)
    else:
        # The training set has fewer than two classes, so use the Laplace-smoothed failure rate.
        scored = test_df.withColumn(
            "prediction", F.lit((failure_count + 1) / (train_count + 2))
        )
    return scored.select("job_id", "failed", F.col("prediction").alias("failure_risk"))


def _build_history_features() -> list[Column]:
    rate = (F.col("failures") + PRIOR_JOBS * PRIOR_FAILURE_RATE) / (
        F.col("jobs") + PRIOR_JOBS
    )
    is_failing = F.coalesce(
        F.col("last_failure") > F.col("last_success"), F.isnotnull("last_failure")
    )
    failure_recency = F.exp(
        -seconds_between("last_failure", "at") / FAILURE_DECAY_TIME.total_seconds()
    )
    hours_failing = (
        duration_seconds("last_success", "last_failure") / HOUR.total_seconds()
    )
    return [
        F.log(rate / (1 - rate)),
        is_failing.cast("double"),
        coalesce_zero(failure_recency),
        F.log1p(hours_failing),
    ]


def run_sync_failure_risk(
    spark: SparkSession, folder: str, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Return the predicted failure probability and actual outcome of each recent sync."""
    return sync_failure_risk(
        *read_tables(spark, folder, "connections", "jobs"), training_end
    )
