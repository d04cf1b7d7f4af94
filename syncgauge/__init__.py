"""Monitoring of data-sync pipelines on Apache Spark.

A sync service replicates data over *connections* between *actors*. Each run of a connection is a
*job* with *attempts*. This package computes gauges from those four tables, publishes them as
snapshots, and analyses both the job history and the metric history.
"""

__version__ = "0.1.0"
