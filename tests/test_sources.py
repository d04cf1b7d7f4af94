"""Tests for schema enforcement, source table validation and CSV/JSON exports."""

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from syncgauge.plans.quality.validation import run_validate_tables, validate_tables
from syncgauge.sources import exports
from syncgauge.sources.schemas import SOURCE_TABLES, SchemaError, conform_to_schema
from syncgauge.sources.tables import load_tables, read_source_tables
from tests.compare import assert_same_rows
from tests.example import EXAMPLE_TABLES
from tests.tables import at, table, write_tables

# Synthetic strings that commonly break CSV and JSON writers or readers.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    '"',
    '""',
    "\\",
    "\\N",
    "null",
    "a,b",
    " pad ",
    "\n",
    "a\r\nb\rc",
]
EDGE_CASE_TEXTS += [
    "#x",
    "\x00",
    "\x00a",
    "\ufeff",
    "é😀\u2028",
    '\\"',
    "\t",
    "\r",
    'x"\n' * 40_000,
]


@pytest.fixture
def frames(spark):
    return {name: table(spark, name, rows) for name, rows in EXAMPLE_TABLES.items()}


def test_conform_to_schema_drops_extra_columns_and_casts_compatible_types(spark):
    jobs_df = spark.sql("""
        SELECT 'x' AS extra, 7 AS config_id, 1 AS id, 's' AS scope, 't' AS config_type,
          NULL AS status, TIMESTAMP '2024-01-01 12:00:00.000001+02:00' AS created_at,
          NULL AS updated_at
        """)
    expected = [(1, "7", "s", "t", None, at("01-01 10:00:00.000001"), None)]
    assert conform_to_schema(jobs_df, "jobs").dtypes == table(spark, "jobs", []).dtypes
    assert_same_rows(conform_to_schema(jobs_df, "jobs"), expected)


def test_schema_error_identifies_missing_table_or_invalid_column(
    spark, frames, tmp_path
):
    with pytest.raises(SchemaError, match="jobs lacks the columns: scope"):
        load_tables(frames | {"jobs": frames["jobs"].drop("scope")})
    with pytest.raises(SchemaError, match="jobs has the wrong type for: created_at"):
        load_tables(
            frames | {"jobs": frames["jobs"].withColumn("created_at", F.lit(1))}
        )
    with pytest.raises(SchemaError, match="attempts"):
        load_tables({name: frames[name] for name in SOURCE_TABLES[:3]})
    with pytest.raises(SchemaError, match="missing table: connections"):
        read_source_tables(spark, write_tables(tmp_path, actors=[]))


def test_validation_reports_schema_errors_and_runs_remaining_checks(spark, frames):
    invalid_dfs = {
        "actors": frames["actors"].select(F.lit(1).alias("other")),
        "jobs": frames["jobs"]
        .drop("scope")
        .withColumn("created_at", F.lit("yesterday")),
        "attempts": frames["attempts"].drop("output"),
    }
    assert_same_rows(
        validate_tables(spark, invalid_dfs),
        [
            ("actors", "missing_column:id", 1),
            ("actors", "missing_column:name", 1),
            ("connections", "missing_table", 1),
            ("jobs", "missing_column:scope", 1),
            ("jobs", "wrong_type:created_at", 1),
            ("jobs", "unknown_status", 1),
            ("jobs", "null_config_id", 1),
            ("attempts", "missing_column:output", 1),
            ("attempts", "reversed_times", 1),
        ],
    )


def test_validation_reports_all_tables_missing_for_empty_directory(spark, tmp_path):
    (tmp_path / "jobs.parquet").mkdir()
    findings_df = run_validate_tables(spark, str(tmp_path))
    assert_same_rows(
        findings_df, [(name, "missing_table", 1) for name in SOURCE_TABLES]
    )


@pytest.mark.parametrize("write", [exports.write_csv_export, exports.write_json_export])
def test_export_round_trip_is_lossless(spark, tmp_path, write):
    timestamps = [
        None,
        at("03-10 02:30:00.000001"),
        datetime(1, 1, 1),
        datetime(9999, 12, 31, 23),
    ]
    rows_by_table = {
        "actors": [(text, text) for text in EDGE_CASE_TEXTS[1:]],
        "connections": [
            ("c", *[text] * 4, flag)
            for text in EDGE_CASE_TEXTS
            for flag in (None, True)
        ],
        "jobs": [],
        "attempts": [
            (-(2**63), ts, ts, text) for ts in timestamps for text in EDGE_CASE_TEXTS
        ],
    }
    for name in SOURCE_TABLES:
        source_df = table(spark, name, rows_by_table[name]).withColumn(
            "extra", F.lit(1.5)
        )
        write(
            source_df.select(*sorted(source_df.columns, reverse=True)),
            str(tmp_path),
            name,
        )
    for name, loaded_df in (
        exports.load_table_exports(spark, str(tmp_path))._asdict().items()
    ):
        assert loaded_df.dtypes == table(spark, name, []).dtypes
        assert_same_rows(loaded_df, rows_by_table[name])


@pytest.mark.parametrize(
    ("file", "content", "named"),
    [
        ("other.csv", "", "missing table: actors"),
        ("actors.csv", "id,title\na,b\n", "actors lacks the columns: name"),
        ("actors.jsonl", '{"id":"a","title":"b"}\n', "actors lacks the columns: name"),
    ],
)
def test_read_export_raises_on_missing_table_or_column(
    spark, tmp_path, file, content, named
):
    Path(tmp_path, file).write_text(content)
    with pytest.raises(SchemaError, match=named):
        exports.read_export(spark, str(tmp_path), "actors")


# Synthetic malformed records.
@pytest.mark.parametrize(
    ("suffix", "record"),
    [
        ("csv", "x,,,"),
        ("csv", "1,soon,,"),
        ("csv", "1,,"),
        ("csv", "1,,,,"),
        ("csv", ",,,{}"),
        ("jsonl", '{"job_id":"x"}'),
        ("jsonl", '{"job_id":1,"created_at":"soon"}'),
        ("jsonl", '{"job_id":1'),
        ("jsonl", "{}"),
    ],
)
def test_read_export_raises_on_malformed_record(spark, tmp_path, suffix, record):
    valid_content = {
        "csv": "job_id,created_at,updated_at,output\n1,,,\n",
        "jsonl": '{"job_id":1,"created_at":null,"updated_at":null,"output":null}\n',
    }[suffix]
    path = tmp_path / f"attempts.{suffix}"
    path.write_text(valid_content)
    assert_same_rows(
        exports.read_export(spark, str(tmp_path), "attempts"), [(1, None, None, None)]
    )
    path.write_text(f"{valid_content}{record}\n")
    with pytest.raises(Exception, match="MALFORMED_RECORD|has no job_id"):
        exports.read_export(spark, str(tmp_path), "attempts").collect()
