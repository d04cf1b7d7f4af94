"""Test helpers for building DataFrames and Parquet tables from inline rows."""

import uuid
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from syncgauge.sources.schemas import get_ddl

ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}


def at(text: str) -> datetime:
    """Parse a string such as '01-30 22:50' as a datetime in 2024."""
    return datetime.fromisoformat(f"2024-{text}")


def make_arrow_table(schema: str, rows) -> pa.Table:
    columns = [column.split() for column in schema.split(",")]
    arrow_schema = pa.schema(
        [(name, ARROW_TYPES[data_type]) for name, data_type in columns]
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def table(spark: SparkSession, name: str, rows) -> DataFrame:
    return make_df(spark, get_ddl(name), rows)


def write_tables(folder: Path, **tables) -> str:
    """Append one Parquet file to each named table in the folder and return the folder path."""
    for name, rows in tables.items():
        table_path = Path(folder) / f"{name}.parquet"
        table_path.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(get_ddl(name), rows),
            table_path / f"{uuid.uuid4().hex}.parquet",
        )
    return str(folder)


def evaluate_expression(
    spark: SparkSession, data_type: str, values, expression
) -> list:
    """Evaluate the expression with each value as column `x`, returning results in input order."""
    df = make_df(spark, f"n int, x {data_type}", list(enumerate(values)))
    return [row[1] for row in sorted(df.select("n", expression).collect())]


def stats(committed, emitted=0, bytes_committed=0, bytes_emitted=0) -> str:
    """Build an attempt's output JSON, using the arguments as raw `totalStats` field values."""
    fields = (
        f'"recordsCommitted":{committed},"recordsEmitted":{emitted},'
        f'"bytesCommitted":{bytes_committed},"bytesEmitted":{bytes_emitted}'
    )
    return '{"sync":{"standardSyncOutput":{"totalStats":{' + fields + "}}}}"
