"""Validate the source tables against the collector's assumptions.

The sync service's schema is not a stable interface. Schema drift rarely causes a failure; instead
the gauges silently report zero or 'unknown'. These checks show where and how often that happens.
"""

from collections.abc import Iterator, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from syncgauge.functions.numbers import coalesce_zero
from syncgauge.functions.outputs import get_output_errors, read_output
from syncgauge.functions.text import (
    CONNECTION_STATUSES,
    JOB_STATUSES,
    has_status,
    is_blank,
    to_string_key,
)
from syncgauge.operators.attempts import output_digest, with_parsed_output
from syncgauge.operators.frames import create_literal_df, union_all
from syncgauge.operators.jobs import is_sync, job_time
from syncgauge.plans.collection.last_sync import latest_syncs
from syncgauge.sources import schemas
from syncgauge.sources.tables import (
    SourceTables,
    read_source_tables,
    read_tables,
    read_raw_tables,
    rebalance_scan,
)

FINDINGS_SCHEMA = "table_name string, check_name string, violations bigint"


class RowCheck(NamedTuple):
    """A row-level check: `needs` lists its required columns and `broken` flags a violation."""

    name: str
    needs: set[str]
    broken: Column


def build_row_checks() -> dict[str, list[RowCheck]]:
    """Return the row-level checks, keyed by table name."""
    time_columns = {"created_at", "updated_at"}
    blank_name = RowCheck("blank_name", {"name"}, is_blank("name"))
    reversed_times = RowCheck(
        "reversed_times", time_columns, F.col("updated_at") < F.col("created_at")
    )
    return {
        "actors": [blank_name],
        "connections": [
            blank_name,
            RowCheck("unknown_status", {"status"}, ~has_status(*CONNECTION_STATUSES)),
        ],
        "jobs": [
            RowCheck("unknown_status", {"status"}, ~has_status(*JOB_STATUSES)),
            RowCheck("not_sync", {"scope", "config_type"}, ~is_sync()),
            RowCheck("null_config_id", {"config_id"}, F.isnull("config_id")),
            RowCheck("no_time", time_columns, job_time().isNull()),
            reversed_times,
        ],
        "attempts": [
            reversed_times,
            RowCheck("null_output", {"output"}, F.isnull("output")),
            RowCheck("malformed_json", {"output"}, F.col("malformed")),
            RowCheck("absent_leaf", {"output"}, F.col("incomplete")),
            RowCheck("non_numeric_leaf", {"output"}, F.size("bad_leaves") > 0),
        ],
    }


def validate_tables(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table and check, with the number of violations.

    `tables` may have any schema. Schema problems are reported as additional rows
    ('missing_table', 'missing_column:<name>', 'wrong_type:<name>'), and every check whose required
    columns are usable still runs.
    """
    checks = build_row_checks()
    findings = [create_literal_df(spark, FINDINGS_SCHEMA, list(_check_schemas(tables)))]
    for table in schemas.SOURCE_TABLES:
        if table not in tables:
            continue
        df = schemas.select_compatible_columns(tables[table], table)
        applicable_checks = [
            check for check in checks[table] if check.needs <= set(df.columns)
        ]
        parsed_df = with_parsed_output(df) if "output" in df.columns else df
        if table == "attempts" and df.columns == list(schemas.SCHEMAS[table]):
            findings.append(
                _unpivot_findings(
                    table,
                    _count_violations_and_duplicates(parsed_df, applicable_checks),
                )
            )
        elif applicable_checks:
            counts = [
                F.count_if(check.broken).alias(check.name)
                for check in applicable_checks
            ]
            findings.append(_unpivot_findings(table, parsed_df.agg(*counts)))
    return union_all(findings)


def find_strict_collection_blockers(
    connections: DataFrame, jobs: DataFrame, attempts: DataFrame
) -> DataFrame:
    """Return the errors that would fail a strict collection: (connection_id, job_id, fault).

    Only each connection's latest attempt is checked. `fault` is 'malformed_json' or the name of a
    non-numeric leaf field.
    """
    latest = latest_syncs(connections, jobs, attempts).withColumn(
        "reading", read_output("output")
    )
    return latest.select(
        F.col("config_id").alias("connection_id"),
        F.col("id").alias("job_id"),
        F.explode(get_output_errors(F.col("reading"))).alias("fault"),
    )


def dangling_references(tables: SourceTables) -> DataFrame:
    """Return each foreign key value with no parent row, and the number of rows referencing it."""
    foreign_keys = {
        "connections.source_id": (tables.connections, tables.actors),
        "connections.destination_id": (tables.connections, tables.actors),
        "jobs.config_id": (tables.jobs, tables.connections),
        "attempts.job_id": (tables.attempts, tables.jobs),
    }

    def find_missing_keys(
        name: str, child_df: DataFrame, parent_df: DataFrame
    ) -> DataFrame:
        key = F.col(name.partition(".")[2])
        key_counts = child_df.filter(key.isNotNull()).groupBy(key.alias("id")).count()
        return key_counts.join(parent_df, "id", "left_anti").select(
            F.lit(name).alias("reference_name"),
            to_string_key("id").alias("missing_key"),
            F.col("count").alias("row_count"),
        )

    return union_all(
        find_missing_keys(name, *table_pair)
        for name, table_pair in foreign_keys.items()
    )


def _check_schemas(tables: Mapping[str, DataFrame]) -> Iterator[tuple[str, str, int]]:
    for table in schemas.SOURCE_TABLES:
        if table not in tables:
            yield table, "missing_table", 1
            continue
        for column in schemas.find_missing_columns(tables[table], table):
            yield table, f"missing_column:{column}", 1
        for column in schemas.find_mistyped_columns(tables[table], table):
            yield table, f"wrong_type:{column}", 1


def _count_violations_and_duplicates(
    attempts: DataFrame, checks: list[RowCheck]
) -> DataFrame:
    """Count check violations and duplicate rows (by output digest), reading each output once."""
    violation_flags = [check.broken.alias(check.name) for check in checks]
    dedup_keys = ["job_id", "created_at", "updated_at", output_digest()]
    row_counts = attempts.groupBy(*dedup_keys, *violation_flags).count()
    violation_counts = {
        check.name: F.when(F.col(check.name), F.col("count")) for check in checks
    }
    violation_counts["repeated_row"] = F.col("count") - 1
    return row_counts.agg(
        *(
            coalesce_zero(F.sum(count)).alias(name)
            for name, count in violation_counts.items()
        )
    )


def _unpivot_findings(table: str, counts: DataFrame) -> DataFrame:
    return counts.withColumn("table_name", F.lit(table)).unpivot(
        "table_name", counts.columns, "check_name", "violations"
    )


def run_validate_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Count the source rows that violate each of the collector's assumptions."""
    tables = read_raw_tables(spark, folder)
    if "attempts" in tables:
        tables["attempts"] = rebalance_scan(tables["attempts"])
    return validate_tables(spark, tables)


def run_strict_collection_blockers(spark: SparkSession, folder: str) -> DataFrame:
    """List the attempt outputs that must be fixed before collections can run in strict mode."""
    tables = read_tables(spark, folder, "connections", "jobs", "attempts")
    return find_strict_collection_blockers(*tables)


def run_dangling_references(spark: SparkSession, folder: str) -> DataFrame:
    """List the ids of missing actors, connections and jobs that cause unknown names and orphans."""
    return dangling_references(read_source_tables(spark, folder))
