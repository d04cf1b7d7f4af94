"""Text exports of the source tables: a file or folder `<table>.csv` or `<table>.jsonl` each.

CSV follows PostgreSQL's `COPY ... CSV HEADER`: quotes are doubled, a value may span lines, an
unquoted empty field is null and a quoted one is an empty string. Multiline CSV is not splittable,
so export a large table as many files. Timestamps are in UTC, without a time zone.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncgauge.operators.frames import create_empty_df
from syncgauge.sources.schemas import SCHEMAS, SOURCE_TABLES, SchemaError, get_ddl
from syncgauge.sources.tables import SourceTables, read_source_tables
from syncgauge.storage import files
from syncgauge.storage.scratch import new_scratch_path

# A fixed line separator stops the parser from rewriting carriage returns inside values.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


def write_csv_export(rows: DataFrame, folder: str, table: str) -> None:
    """Export a table as CSV that round-trips losslessly through `read_export`."""
    rows.write.options(**_CSV_DIALECT, **_TIMESTAMP_OPTIONS).csv(
        f"{folder}/{table}.csv"
    )


def write_json_export(rows: DataFrame, folder: str, table: str) -> None:
    """Export a table as JSON Lines that round-trips losslessly through `read_export`."""
    rows.write.options(**_TIMESTAMP_OPTIONS).json(
        f"{folder}/{table}.jsonl", ignoreNullFields=False
    )


def read_export(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read an export with its declared schema, ignoring extra columns and column order.

    A missing table or column raises SchemaError immediately. A record that doesn't match the
    schema, or has a null key, fails the job that reads it.
    """
    if files.exists(spark, path := f"{folder}/{table}.csv"):
        df = _read_csv(spark, path, table)
    elif files.exists(spark, path := f"{folder}/{table}.jsonl"):
        df = _read_json(spark, path, table)
    else:
        raise SchemaError(
            f"missing table: {table} (no {table}.csv or {table}.jsonl in {folder})"
        )
    key, *other_columns = SCHEMAS[table]
    null_key_error = F.raise_error(f"a record of table {table} has no {key}")
    return df.select(F.coalesce(key, null_key_error).alias(key), *other_columns)


def load_table_exports(
    spark: SparkSession, folder: str, target: str | None = None
) -> SourceTables:
    """Convert the four exports to Parquet tables in a new folder and return those tables.

    Converting parses every field exactly once, so a malformed record fails here and not in
    whichever downstream job happens to read its column.
    """
    target = target or new_scratch_path(spark, "loaded-exports")
    exports = {table: read_export(spark, folder, table) for table in SOURCE_TABLES}
    for table, df in exports.items():
        df.write.parquet(f"{target}/{table}.parquet")
    return read_source_tables(spark, target)


def _read_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    # Spark reads any field equal to `nullValue` as null, even a quoted one. A random sentinel
    # never matches the data, so only unquoted empty fields become null.
    options = {
        **_CSV_DIALECT,
        "multiLine": True,
        "mode": "FAILFAST",
        "nullValue": uuid.uuid4().hex,
    }
    header = spark.read.csv(path, **options).columns
    if not header:
        return create_empty_df(spark, get_ddl(table))
    _require_columns(table, [name for name in SCHEMAS[table] if name not in header])
    schema = ", ".join(
        f"`{name}` {SCHEMAS[table].get(name, 'string')}" for name in header
    )
    return spark.read.csv(
        path,
        schema,
        enforceSchema=False,
        unescapedQuoteHandling="RAISE_ERROR",
        **options,
    )


def _read_json(spark: SparkSession, path: str, table: str) -> DataFrame:
    # Some writers omit null fields, so a column is missing only if no record has it.
    keys_df = spark.read.text(path).select(F.json_object_keys("value").alias("names"))
    checks = [
        F.bool_or(F.array_contains("names", name)).alias(name)
        for name in SCHEMAS[table]
    ]
    has_column = keys_df.agg(*checks).first()
    _require_columns(
        table, [name for name in SCHEMAS[table] if has_column[name] is False]
    )
    return spark.read.json(
        path, get_ddl(table), mode="FAILFAST", allowSingleQuotes=False
    )


def _require_columns(table: str, missing_columns: list[str]) -> None:
    if missing_columns:
        raise SchemaError(
            f"table {table} lacks the columns: {', '.join(missing_columns)}"
        )
