"""Readers for Parquet input tables, each stored as `<table>.parquet` under a common folder."""

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from syncgauge.sources.schemas import (
    SOURCE_TABLES,
    SchemaError,
    conform_to_schema,
    get_ddl,
)

# Split a larger backlog into several micro-batches, so that a restart reprocesses at most one.
MAX_BATCH_BYTES = 256 * 2**30


class SourceTables(NamedTuple):
    """The four tables of the sync service, in their declared schemas."""

    actors: DataFrame
    connections: DataFrame
    jobs: DataFrame
    attempts: DataFrame


def load_tables(dfs: Mapping[str, DataFrame]) -> SourceTables:
    """Build SourceTables from DataFrames; raise SchemaError for a missing table or column."""
    if missing := [table for table in SOURCE_TABLES if table not in dfs]:
        raise SchemaError(f"missing tables: {', '.join(missing)}")
    return SourceTables(
        **{table: conform_to_schema(dfs[table], table) for table in SOURCE_TABLES}
    )


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a table with its declared schema; raise SchemaError for a missing table or column."""
    df = _read_if_exists(spark, folder, table)
    if df is None:
        raise SchemaError(
            f"missing table: {table} (looked for {_table_path(folder, table)})"
        )
    return conform_to_schema(df, table)


def read_tables(spark: SparkSession, folder: str, *tables: str) -> list[DataFrame]:
    """Read several tables from one folder and return them in the requested order."""
    return _read_concurrently(read_table, spark, folder, tables)


def read_source_tables(spark: SparkSession, folder: str) -> SourceTables:
    """Read the four source tables used by a collection run."""
    return SourceTables(*read_tables(spark, folder, *SOURCE_TABLES))


def read_history(spark: SparkSession, folder: str) -> list[DataFrame]:
    """Read the metric history and the run log that determines which of its rows are valid."""
    return read_tables(spark, folder, "metric_history", "collection_runs")


def read_raw_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read the source tables that exist, without schema validation."""
    dfs = _read_concurrently(_read_if_exists, spark, folder, SOURCE_TABLES)
    return {table: df for table, df in zip(SOURCE_TABLES, dfs) if df is not None}


def rebalance_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores if its splits would leave at least half of them idle.

    Splits are sized by bytes on disk. JSON compresses so well that parsing a single split can
    become a straggler task. A scan with enough splits is returned unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores) if df.rdd.getNumPartitions() * 2 <= num_cores else df
    )


def stream_table(
    spark: SparkSession,
    folder: str,
    table: str,
    max_batch_bytes: int = MAX_BATCH_BYTES,
    wait_for_files: bool = False,
) -> DataFrame:
    """Read a table as a file stream; raise SchemaError for a missing table or column.

    With `wait_for_files`, a table that has no files yet is treated as empty.
    """
    if not wait_for_files or _read_if_exists(spark, folder, table) is not None:
        read_table(spark, folder, table)
    # The file source requires a folder or a glob; a glob also matches a single file.
    pattern = _table_path(folder, f"{{{table}}}")
    # By default it also skips files over a week older than the newest one it has seen.
    options = {"maxBytesPerTrigger": max_batch_bytes, "maxFileAge": "36500d"}
    return spark.readStream.schema(get_ddl(table)).options(**options).parquet(pattern)


def _read_concurrently(
    read_fn: Callable, spark: SparkSession, folder: str, tables: Sequence[str]
) -> list:
    """Open tables in parallel, since each blocks on a file listing and a single-task job."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(read_fn), spark, folder, table)
            for table in tables
        ]
    return [future.result() for future in futures]


def _read_if_exists(spark: SparkSession, folder: str, table: str) -> DataFrame | None:
    """Read a table with its stored schema; return None if its path is missing or has no files."""
    try:
        return spark.read.parquet(_table_path(folder, table))
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def _table_path(folder: str, table: str) -> str:
    return f"{folder}/{table}.parquet"
