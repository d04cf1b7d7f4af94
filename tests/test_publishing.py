"""Tests for publishing under failures and interruptions, and for rendering served metrics."""

from pathlib import Path

import pytest

from syncgauge.catalog import METRIC_FAMILIES
from syncgauge.functions.times import DAY
from syncgauge.plans.monitoring.scrapes import run_ingest_scrapes
from syncgauge.plans.publishing.exposition import (
    run_render_exposition,
    run_served_exposition,
)
from tests.example import EXAMPLE_TABLES
from tests.tables import write_tables

# Dummy credential used only in tests.
SECRET = "hunter2-not-a-real-password"


@pytest.fixture
def source(tmp_path):
    return write_tables(tmp_path / "source", **EXAMPLE_TABLES)


def unreachable():
    raise ConnectionError(f"login failed for password {SECRET}")


def test_exposition_files_match_rendered_lines_in_order(
    spark, awkward_folder, tmp_path
):
    rendered_rows = sorted(
        run_render_exposition(spark, awkward_folder, str(tmp_path / "text")).collect()
    )
    part_files = sorted((tmp_path / "text").glob("part-*"))
    *written_lines, trailing_text = (
        b"".join(part.read_bytes() for part in part_files).decode().split("\n")
    )
    assert len(part_files) > 1 and trailing_text == ""
    for line, row in zip(written_lines, rendered_rows, strict=True):
        if row.value is None:
            assert line == row.line_text
        else:
            series, _, value = line.rpartition(" ")
            assert (series, float(value)) == (row.line_text, row.value)
