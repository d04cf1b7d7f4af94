"""End-to-end CLI tests, from publishing metrics to running reports on them."""

import json

import pytest

from syncgauge.cli import main
from syncgauge.functions.times import utc_now
from syncgauge.reports import reports
from syncgauge.sources.exports import write_csv_export
from tests.compare import assert_same_rows
from tests.example import EXAMPLE_TABLES, EXAMPLE_SERIES_COUNT
from tests.tables import table, write_tables


def test_publish_render_export_and_monitor(spark, tmp_path, capsys):
    tables_dir = write_tables(tmp_path / "tables", **EXAMPLE_TABLES)
    store_arg = f"--store {tmp_path}/store"
    assert (
        main(
            f"publish {store_arg} --tables {tables_dir} --run-id 1 --as-of 2024-01-31".split()
        )
        == 0
    )
    assert main(f"publish {store_arg} --tables {tmp_path} --run-id 2".split()) == 1
    logged_runs = [json.loads(line) for line in capsys.readouterr().out.splitlines()]
    assert [run["error_class"] for run in logged_runs] == [None, "SchemaError"]

    main(f"render {store_arg} --output {tmp_path}/text".split())
    lines = "".join(
        part.read_text() for part in sorted(tmp_path.glob("text/part-*"))
    ).splitlines()
    assert len(lines) == 2 * 15 + 3 + EXAMPLE_SERIES_COUNT
    assert lines[1:3] == ["# TYPE elt_exporter_up gauge", "elt_exporter_up 0.0"]
    assert 'elt_sync_last_duration_seconds{connection_id="c1"} 90.5' in lines

    main(f"export {store_arg} --output {tmp_path}/gauges".split())
    main(
        f"run top_sync_durations {tmp_path}/gauges --k 1 --output {tmp_path}/top".split()
    )
    assert_same_rows(spark.read.parquet(f"{tmp_path}/top"), [(1, "main", "c2", 3600)])


def test_publish_from_csv_exports_with_custom_prefix(spark, tmp_path):
    for name, rows in EXAMPLE_TABLES.items():
        write_csv_export(table(spark, name, rows), str(tmp_path), name)
    store_arg = f"--store {tmp_path}/store"
    assert (
        main(
            f"publish {store_arg} --exports {tmp_path} --run-id 1 --prefix My-App".split()
        )
        == 0
    )

    main(f"render {store_arg} --output {tmp_path}/text".split())
    assert ("my_app_running_jobs 4.0",) in spark.read.text(f"{tmp_path}/text").collect()


def test_reports_default_to_current_time(spark, tmp_path):
    jobs = [
        (1, None, None, None, "failed", utc_now(), None),
        (2, *EXAMPLE_TABLES["jobs"][1][1:]),
    ]
    folder = write_tables(tmp_path, jobs=jobs)
    main(f"run job_outcome_counts {folder} --output {tmp_path}/o".split())
    assert_same_rows(spark.read.parquet(f"{tmp_path}/o"), [(1, 1, 0, 0)])


def test_invalid_config_exits_with_error_message(spark, monkeypatch, capsys):
    monkeypatch.delenv("PGHOST", raising=False)
    with pytest.raises(SystemExit, match="2"):
        main(["check-database"])
    assert "host must not be empty" in capsys.readouterr().err


def test_help_lists_every_report(capsys):
    with pytest.raises(SystemExit, match="0"):
        main(["run", "--help"])
    assert set(reports()) <= set(capsys.readouterr().out.split())
