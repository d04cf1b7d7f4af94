"""Tests for atomic writes to stored tables and the shared checkpoint directory."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from syncgauge.storage import files, tables
from syncgauge.storage.scratch import materialize, get_checkpoint_dir
from syncgauge.storage.tables import StoredTable, partition_by_bucket, partition_by_day
from tests.compare import assert_same_rows
from tests.tables import at, make_df

SCHEMA = "n int, time timestamp_ntz"
ROWS = [(1, at("01-01 23:59")), (2, at("01-02")), (3, None)]


@pytest.fixture
def stored(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), SCHEMA, partition_by_day("time"))
    table.overwrite(make_df(spark, SCHEMA, ROWS))
    return table


def test_unwritten_table_reads_as_empty(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), SCHEMA)
    assert not table.exists()
    assert (table.read().columns, table.read().count()) == (["n", "time"], 0)


def test_read_prunes_day_partitions_and_supports_null_partition(stored):
    assert_same_rows(stored.read([date(2024, 1, 1), None]), [ROWS[0], ROWS[2]])
    assert_same_rows(stored.read(stored.partitions(since=date(2024, 1, 2))), [ROWS[1]])
    assert len(stored.read([date(2024, 1, 1)]).inputFiles()) == 1


def test_replace_does_not_affect_other_partitions_or_existing_readers(spark, stored):
    snapshot_df = stored.read()
    null_partition_files = stored.read([None]).inputFiles()
    stored.replace(
        [date(2024, 1, 1), date(2024, 1, 2)], make_df(spark, SCHEMA, [(9, at("01-02"))])
    )
    assert_same_rows(stored.read(), [(9, at("01-02")), (3, None)])
    assert_same_rows(snapshot_df, ROWS)
    assert stored.read([None]).inputFiles() == null_partition_files
    unreferenced_dirs = [Path(directory).name for directory in stored.unused_folders()]
    assert unreferenced_dirs == ["day=2024-01-01", "day=2024-01-02"]


def test_failed_write_leaves_table_unchanged(stored):
    failing_col = F.when(F.col("n") == 2, F.raise_error("disk full")).otherwise(0)
    with pytest.raises(Exception, match="disk full"):
        stored.overwrite(stored.read().withColumn("n", failing_col))
    assert_same_rows(stored.read(), ROWS)


def test_append_skips_existing_keys_and_compacts_partitions(spark, stored, monkeypatch):
    monkeypatch.setattr(tables, "MAX_FOLDERS_PER_PARTITION", 3)
    for n in range(4, 9):
        stored.append_new(make_df(spark, SCHEMA, [(n - 1, None), (n, None)]), ["n"])
    assert_same_rows(stored.read([None]), [(n, None) for n in range(3, 9)])
    assert len({Path(file).parent for file in stored.read([None]).inputFiles()}) <= 3


def test_read_raises_on_partitioning_mismatch(spark, stored):
    with pytest.raises(ValueError, match="partitioned by"):
        StoredTable(spark, stored.path, SCHEMA, partition_by_bucket("n")).read()


def test_marker_file_is_never_overwritten(spark, tmp_path):
    path = str(tmp_path / "marker")
    files.create_text_file(spark, path, "é")
    with pytest.raises(FileExistsError):
        files.create_text_file(spark, path, "other")
    assert files.read_text(spark, path) == "é"


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_materialized_dataframe_can_be_joined_with_its_source(spark, adaptive):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", adaptive)
    df = session.range(4).select((F.col("id") % 2).alias("key"))
    assert df.join(materialize(df.groupBy("key").count()), "key", "left").count() == 4


def make_fake_session(master, conf):
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_checkpoint_dir_is_read_from_spark_conf():
    conf = {"spark.checkpoint.dir": "hdfs:///shared"}
    assert get_checkpoint_dir(make_fake_session("yarn", conf)) == "hdfs:///shared"


def test_checkpoint_dir_falls_back_to_temp_dir_only_in_local_mode():
    local_session = make_fake_session("local[2]", {})
    assert Path(get_checkpoint_dir(local_session)).is_dir() and get_checkpoint_dir(
        local_session
    ) == get_checkpoint_dir(local_session)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_fake_session("yarn", {}))
