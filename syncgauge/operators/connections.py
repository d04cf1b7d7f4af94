"""Filters and lookups on connections and their actors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from syncgauge.functions.text import display_name, has_status, to_string_key
from syncgauge.operators.lookups import broadcast_if_small


def filter_live_connections(connections: DataFrame) -> DataFrame:
    """Drop soft-deleted connections. A false or null `tombstone` means the connection is live."""
    return connections.filter(~F.col("tombstone").eqNullSafe(True))


def filter_active_connections(connections: DataFrame) -> DataFrame:
    """Return the live connections with an active status, which are expected to sync."""
    return filter_live_connections(connections).filter(has_status("active"))


def with_endpoint_names(connections: DataFrame, actors: DataFrame) -> DataFrame:
    """Add `source_name` and `destination_name`, using 'unknown' for missing or unnamed actors."""
    actors = broadcast_if_small(actors.select("id", "name"))
    for role in ("source", "destination"):
        join_key, name_col = f"{role}_id", f"{role}_name"
        joined = connections.join(actors.toDF(join_key, name_col), join_key, "left")
        connections = joined.withColumn(name_col, display_name(name_col))
    return connections


def with_connection(jobs: DataFrame, connections: DataFrame) -> DataFrame:
    """Left join connections on `config_id` to add `connection_name`, actor ids and `tombstone`.

    Unmatched jobs get their `config_id` as the connection name and nulls in the other new columns.
    """
    connection_lookup = connections.select(
        to_string_key("id").alias("config_id"),
        F.col("name").alias("connection_name"),
        "source_id",
        "destination_id",
        "tombstone",
    )
    return (
        jobs.withColumn("config_id", to_string_key("config_id"))
        .join(broadcast_if_small(connection_lookup), "config_id", "left")
        .withColumn("connection_name", display_name("connection_name", "config_id"))
    )


def exclude_deleted_connections(jobs: DataFrame, connections: DataFrame) -> DataFrame:
    """Drop rows whose `config_id` references a deleted connection. Unmatched rows are kept."""
    deleted_ids = connections.filter(F.col("tombstone")).select(
        to_string_key("id").alias("config_id")
    )
    return jobs.join(deleted_ids, "config_id", "left_anti")
