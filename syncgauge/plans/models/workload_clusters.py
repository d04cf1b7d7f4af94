"""Cluster connections with similar workloads so they can share alert thresholds."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncgauge.functions.times import duration_seconds
from syncgauge.operators.jobs import filter_completed_syncs
from syncgauge.sources.tables import read_table
from syncgauge.storage.scratch import materialize


def build_workload_profiles(jobs: DataFrame, min_jobs: int = 5) -> DataFrame:
    """Return the count, failure rate and mean duration of each connection's completed syncs."""
    return (
        filter_completed_syncs(jobs)
        .filter(F.isnotnull("config_id"))
        .groupBy(F.col("config_id").alias("connection_id"))
        .agg(
            F.count("*").alias("job_count"),
            F.avg(F.col("failed").cast("int")).alias("failure_rate"),
            F.avg(duration_seconds("created_at", "updated_at")).alias("mean_seconds"),
        )
        .filter(F.col("job_count") >= min_jobs)
    )


def connection_workload_clusters(
    jobs: DataFrame, num_clusters: int = 5, num_starts: int = 3
) -> DataFrame:
    """Return the `build_workload_profiles` rows with a `cluster_no` from 0 to `num_clusters - 1`.

    Counts and durations span orders of magnitude, so they are log-transformed, and all three
    features are standardized to carry equal weight. K-means can converge to a poor local optimum,
    so it is fitted with `num_starts` seeds and the model with the lowest training cost is used.
    """
    profiles = materialize(build_workload_profiles(jobs))
    features = [F.log1p("job_count"), F.col("failure_rate"), F.log1p("mean_seconds")]
    feature_stats = profiles.agg(
        *(F.array(F.avg(feature), F.stddev_pop(feature)) for feature in features)
    ).first()
    scaled_features = [
        (feature - mean) / stddev
        for feature, (mean, stddev) in zip(features, feature_stats)
        if stddev
    ]
    if not scaled_features:
        return profiles.withColumn("cluster_no", F.lit(0))

    features_df = profiles.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    models = [
        KMeans(k=num_clusters, seed=seed, tol=0.01, predictionCol="cluster_no").fit(
            features_df
        )
        for seed in range(num_starts)
    ]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features_df).drop("features")


def run_connection_workload_clusters(
    spark: SparkSession, folder: str, num_clusters: int = 5
) -> DataFrame:
    """Cluster connections by sync count, duration and failure rate."""
    return connection_workload_clusters(read_table(spark, folder, "jobs"), num_clusters)
