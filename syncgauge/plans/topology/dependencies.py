"""Impact analysis for outages and failing syncs.

Both jobs use a graph with actors as nodes and connections as edges. Linking connections to each
other directly would create an edge for every pair that shares a heavily used destination.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncgauge.operators.connections import (
    filter_active_connections,
    filter_live_connections,
)
from syncgauge.operators.graph import connected_components, find_nearest_origins
from syncgauge.operators.jobs import filter_completed_syncs, job_time
from syncgauge.operators.lookups import broadcast_if_small
from syncgauge.operators.ranking import get_latest_per_key
from syncgauge.sources.tables import read_table, read_tables
from syncgauge.storage.scratch import materialize


def find_endpoint_groups(connections: DataFrame) -> DataFrame:
    """Group live connections into connected components, linked through shared actors.

    `group_id` is the group's smallest connection id. A connection without actors is its own group.
    """
    edges = _to_edges(filter_live_connections(connections))
    components = materialize(connected_components(edges))
    members = materialize(
        edges.withColumn("node", F.coalesce("tail", "head"))
        .join(components, "node", "left")
        .select("connection_id", F.coalesce("component", "node").alias("component"))
    )
    actor_counts = components.groupBy("component").agg(
        F.count("*").alias("linked_actors")
    )
    groups = (
        members.groupBy("component")
        .agg(
            F.min("connection_id").alias("group_id"), F.count("*").alias("connections")
        )
        .join(actor_counts, "component", "left")
    )
    isolated_actor_count = F.isnotnull("component").cast("long")
    return members.join(broadcast_if_small(groups), "component", "left").select(
        "connection_id",
        F.coalesce("group_id", "connection_id").alias("group_id"),
        F.coalesce("connections", F.lit(1)).alias("group_connections"),
        F.coalesce("linked_actors", isolated_actor_count).alias("group_actors"),
    )


def find_downstream_failure_impact(
    connections: DataFrame, jobs: DataFrame
) -> DataFrame:
    """Return the active connections that are failing or transitively downstream of a failing one.

    A connection is failing if its latest completed (failed or succeeded) sync failed. `hops` is the
    distance to the nearest failing connection, and the cause is the smallest id at that distance.
    """
    latest = get_latest_per_key(
        filter_completed_syncs(jobs), ["config_id"], [job_time(), "id"]
    )
    outcomes = latest.select(F.col("config_id").alias("connection_id"), "failed")
    edges = materialize(
        _to_edges(filter_active_connections(connections))
        .join(outcomes, "connection_id", "left")
        .fillna({"failed": False})
    )
    failing = edges.filter(F.col("failed")).withColumn("origin", F.col("connection_id"))
    downstream_nodes = find_nearest_origins(
        edges, failing.select(F.col("head").alias("node"), "origin").dropna()
    )
    affected = edges.filter(~F.col("failed")).join(
        downstream_nodes, F.col("tail") == F.col("node")
    )

    cause = F.col("origin").alias("cause_connection_id")
    return failing.select("connection_id", F.lit(0).alias("hops"), cause).unionByName(
        affected.select(
            "connection_id", (F.col("hops") + 1).cast("int").alias("hops"), cause
        )
    )


def _to_edges(connections: DataFrame) -> DataFrame:
    return connections.select("id", "source_id", "destination_id").toDF(
        "connection_id", "tail", "head"
    )


def run_endpoint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group connections that are linked through shared sources and destinations."""
    return find_endpoint_groups(read_table(spark, folder, "connections"))


def run_downstream_failure_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Find the connections whose input goes stale because an upstream sync is failing."""
    return find_downstream_failure_impact(
        *read_tables(spark, folder, "connections", "jobs")
    )
