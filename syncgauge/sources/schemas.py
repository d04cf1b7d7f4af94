"""The declared columns of every input table, and the check that a frame has them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    CharType,
    IntegralType,
    NullType,
    NumericType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
    VarcharType,
)

from syncgauge.functions.times import as_utc

SCHEMAS = {
    "actors": {"id": "string", "name": "string"},
    "connections": {
        "id": "string",
        "name": "string",
        "source_id": "string",
        "destination_id": "string",
        "status": "string",
        "tombstone": "boolean",
    },
    "jobs": {
        "id": "bigint",
        "config_id": "string",
        "scope": "string",
        "config_type": "string",
        "status": "string",
        "created_at": "timestamp_ntz",
        "updated_at": "timestamp_ntz",
    },
    "attempts": {
        "job_id": "bigint",
        "created_at": "timestamp_ntz",
        "updated_at": "timestamp_ntz",
        "output": "string",
    },
    "job_changes": {
        "change_id": "bigint",
        "op": "string",
        "changed_at": "timestamp_ntz",
        "job_id": "bigint",
        "config_id": "string",
        "scope": "string",
        "config_type": "string",
        "status": "string",
        "created_at": "timestamp_ntz",
        "updated_at": "timestamp_ntz",
    },
    "collection_runs": {
        "instance": "string",
        "run_id": "bigint",
        "finished_at": "timestamp_ntz",
        "duration_seconds": "double",
        "ok": "boolean",
        "error_class": "string",
    },
    "metric_history": {
        "instance": "string",
        "run_id": "bigint",
        "collected_at": "timestamp_ntz",
        "metric": "string",
        "labels": "string",
        "value": "double",
    },
    "scrapes": {
        "scrape_id": "bigint",
        "instance": "string",
        "scraped_at": "timestamp_ntz",
        "http_status": "int",
        "body": "string",
    },
    "critical_connections": {"connection_id": "string", "team": "string"},
    "metric_families": {
        "suffix": "string",
        "family_no": "int",
        "help_text": "string",
        "label_names": "string",
    },
    "alert_rules": {
        "rule_name": "string",
        "metric": "string",
        "op": "string",
        "threshold": "double",
        "hold_seconds": "int",
    },
}

# The tables of the sync service itself, which a collection reads.
SOURCE_TABLES = ("actors", "connections", "jobs", "attempts")

# The types that convert to each declared type without changing their meaning.
_COMPATIBLE_TYPES = {
    "string": (StringType, VarcharType, CharType),
    "bigint": (IntegralType,),
    "int": (IntegralType,),
    "double": (NumericType,),
    "boolean": (BooleanType,),
    "timestamp_ntz": (TimestampNTZType, TimestampType),
}


class SchemaError(ValueError):
    """An input table is missing, or lacks a declared column, or has it in an unusable type."""


def get_ddl(table: str) -> str:
    """The table's declared schema as DDL text."""
    return ", ".join(f"{name} {declared}" for name, declared in SCHEMAS[table].items())


def find_missing_columns(frame: DataFrame, table: str) -> list[str]:
    """The declared columns that the frame lacks."""
    return [name for name in SCHEMAS[table] if name not in frame.columns]


def find_mistyped_columns(frame: DataFrame, table: str) -> list[str]:
    """The declared columns that the frame has in a type that cannot stand in."""
    declared = SCHEMAS[table]
    return [
        field.name
        for field in frame.schema
        if field.name in declared
        and not _is_compatible_type(field, declared[field.name])
    ]


def select_compatible_columns(frame: DataFrame, table: str) -> DataFrame:
    """Those declared columns that the frame has in a usable type, converted and in order."""
    fields = {field.name: field for field in frame.schema}
    return frame.select(
        *(
            _cast_column(fields[name], declared)
            for name, declared in SCHEMAS[table].items()
            if name in fields and _is_compatible_type(fields[name], declared)
        )
    )


def conform_to_schema(frame: DataFrame, table: str) -> DataFrame:
    """Exactly the declared columns in their declared types; SchemaError names any at fault."""
    if missing := find_missing_columns(frame, table):
        raise SchemaError(f"table {table} lacks the columns: {', '.join(missing)}")
    if mistyped := find_mistyped_columns(frame, table):
        raise SchemaError(
            f"table {table} has the wrong type for: {', '.join(mistyped)}"
        )
    return select_compatible_columns(frame, table)


def _is_compatible_type(field: StructField, declared: str) -> bool:
    # Some installations number their connections and actors; ids are compared as text anyway.
    is_id = field.name == "id" or field.name.endswith("_id")
    if is_id and isinstance(field.dataType, IntegralType):
        return True
    return isinstance(field.dataType, (NullType, *_COMPATIBLE_TYPES[declared]))


def _cast_column(field: StructField, declared: str) -> Column | str:
    if field.dataType.simpleString() == declared:
        return field.name
    if isinstance(field.dataType, TimestampType):
        return as_utc(field.name).alias(field.name)
    return F.col(field.name).cast(declared)
