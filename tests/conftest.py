"""Shared fixtures: a local SparkSession and folders of input tables."""

import pytest

from syncgauge.session import build_session
from syncgauge.sources.schemas import SCHEMAS
from tests.awkward import generate_edge_case_tables
from tests.tables import write_tables

TEST_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "4g",
    "spark.shuffle.sort.bypassMergeThreshold": "0",
    # AQE would otherwise coalesce small inputs into one partition and hide partition boundary bugs.
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    # Results must not depend on the session time zone, so use one with a half-hour UTC offset.
    "spark.sql.session.timeZone": "America/St_Johns",
}


@pytest.fixture(scope="session")
def spark():
    # Retry failed tasks, as a cluster would.
    session = build_session("local[*,2]", TEST_SETTINGS)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def awkward_rows():
    return generate_edge_case_tables(seed=1)


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory, awkward_rows):
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward_rows)


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory, awkward_rows):
    reference_tables = {
        table: awkward_rows[table] for table in ("metric_families", "alert_rules")
    }
    tables = {table: reference_tables.get(table, []) for table in SCHEMAS}
    return write_tables(tmp_path_factory.mktemp("empty"), **tables)
