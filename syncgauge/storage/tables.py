"""Parquet tables with atomic commits.

Overwriting a Parquet folder in place exposes partial writes to readers, and loses the table if
the job fails. Here every write goes to a new folder under `data/`, and then a small manifest under
`commits/` lists the folders that make up the table. Readers use the latest manifest, so they always
see a consistent snapshot. Unchanged partitions are carried over to the new manifest rather than
rewritten. A table supports one writer at a time, and nothing is ever deleted.
"""

import json
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from syncgauge.operators.frames import create_empty_df
from syncgauge.operators.shuffles import repartition_by_key_range
from syncgauge.storage import files
from syncgauge.storage.scratch import materialize

# Increase this for a large table: an update rewrites at least one whole bucket.
DEFAULT_BUCKETS = 8

# The number of consecutive ids per partition, which bounds the rows that one change rewrites.
DEFAULT_ID_SPAN = 65_536

# Each append adds a folder; a partition with more than this many is compacted into one.
MAX_FOLDERS_PER_PARTITION = 32

# A partition value: a date or bucket number, or either as a string. None is for null dates.
Partition = date | int | str | None


class Partitioning(NamedTuple):
    """A table's partition column name and the SQL expression that computes its value."""

    name: str
    sql: str


def partition_by_day(time_column: str) -> Partitioning:
    """Partition by UTC date, with null timestamps in the None partition."""
    return Partitioning("day", f"CAST({time_column} AS DATE)")


def partition_by_bucket(
    key_sql: str, num_buckets: int = DEFAULT_BUCKETS
) -> Partitioning:
    """Hash-partition by key into a fixed number of buckets."""
    return Partitioning("bucket", f"pmod(xxhash64({key_sql}), {num_buckets:d})")


def partition_by_id_range(id_column: str, span: int = DEFAULT_ID_SPAN) -> Partitioning:
    """Range-partition sequential ids, so partition size stays fixed as the table grows."""
    return Partitioning("ids", f"{id_column} div {span:d}")


@dataclass(frozen=True)
class StoredTable:
    """A versioned Parquet table with a declared schema (DDL) and optional partitioning."""

    spark: SparkSession
    path: str
    schema: str
    partitioning: Partitioning | None = None

    def exists(self) -> bool:
        """Return whether the table has any commit, even an empty one."""
        return files.exists(self.spark, self._commit_path(1))

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions. Later writes don't affect it."""
        _, folders = self._newest_commit()
        if partitions is not None:
            folders = _filter_partition_folders(folders, partitions)
        if not folders:
            return create_empty_df(self.spark, self.schema)
        paths = [f"{self.path}/data/{folder}" for folder in sorted(folders)]
        return self.spark.read.schema(self.schema).parquet(*paths)

    def partitions(self, since: date | None = None) -> list[Partition]:
        """List the non-empty partitions, optionally only the dates on or after `since`."""
        names = set(map(_parse_partition_name, self._newest_commit()[1]))
        return [
            name
            for name in names
            if since is None or (name and name >= since.isoformat())
        ]

    def partitions_of(self, df: DataFrame) -> list[Partition]:
        """Return the distinct partition values of the rows in `df`."""
        return [row[0] for row in df.select(self._partition()).distinct().collect()]

    def with_partition(self, df: DataFrame) -> DataFrame:
        """Add the partition column to `df`."""
        return df.select("*", self._partition())

    def overwrite(self, df: DataFrame, dealt: bool = False) -> None:
        """Atomically replace the whole table.

        Set `dealt` to skip the shuffle if `df` already has the column from `with_partition` and
        has been repartitioned so that each task holds only a few table partitions.
        """
        version, _ = self._newest_commit()
        self._commit(version + 1, self._write(df, dealt=dealt))

    def replace(
        self,
        partitions: Collection[Partition],
        df: DataFrame,
        split_by: Sequence[str] = (),
    ) -> None:
        """Drop the given partitions and append `df` in a single commit.

        Write tasks are sized by compressed bytes, so highly compressible rows can exhaust a task's
        memory. Save such data first and pass `split_by` to range-partition it by those columns.
        """
        version, folders = self._newest_commit()
        retained_folders = folders - _filter_partition_folders(folders, partitions)
        self._commit(version + 1, retained_folders | self._write(df, split_by))

    def append_new(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Append the rows whose (non-null) `keys` are not already in the target partitions.

        `df` is evaluated twice, so it should be materialized.
        """
        if self.exists():
            existing_keys = self.read(self.partitions_of(df)).select(*keys).distinct()
            df = df.join(existing_keys, list(keys), "left_anti")
        self.replace([], df)
        counts = Counter(map(_parse_partition_name, self._newest_commit()[1]))
        if to_compact := [
            name for name, n in counts.items() if n > MAX_FOLDERS_PER_PARTITION
        ]:
            self.replace(to_compact, self.read(to_compact))

    def merge(
        self, updates: DataFrame, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> list[Partition]:
        """Rewrite the partitions affected by `updates` as `merge_fn(existing rows + updates)`.

        Returns the affected partitions.
        """
        updates = updates.select(*self._columns())
        if not self.exists():
            self.overwrite(merge_fn(updates))
            return self.partitions()
        updates = materialize(updates)
        if partitions := self.partitions_of(updates):
            self.replace(
                partitions, merge_fn(self.read(partitions).unionByName(updates))
            )
        return partitions

    def unused_folders(self) -> list[str]:
        """List the orphaned folders left by replaced or uncommitted writes.

        They are safe to delete while no write is in progress, once readers that started before
        the latest commit have finished.
        """
        _, live_folders = self._newest_commit()
        write_ids = files.list_subfolders(self.spark, f"{self.path}/data")
        all_folders = {
            folder for write_id in write_ids for folder in self._folders_of(write_id)
        }
        return [
            f"{self.path}/data/{folder}"
            for folder in sorted(all_folders - live_folders)
        ]

    def _columns(self) -> list[Column]:
        fields = StructType.fromDDL(self.schema)
        return [F.col(field.name).cast(field.dataType) for field in fields]

    def _partition(self) -> Column:
        return F.expr(self.partitioning.sql).alias(self.partitioning.name)

    def _write(
        self, df: DataFrame, split_by: Sequence[str] = (), dealt: bool = False
    ) -> set[str]:
        write_id = uuid.uuid4().hex
        if self.partitioning is None:
            writer = df.select(*self._columns()).write
        elif dealt:
            partition_col = self.partitioning.name
            writer = df.select(*self._columns(), partition_col).write.partitionBy(
                partition_col
            )
        else:
            partition_col = self.partitioning.name
            df = self.with_partition(df.select(*self._columns()))
            if split_by:
                df = repartition_by_key_range(df, [partition_col, *split_by])
            else:
                # Rebalancing gives small partitions one file each and splits large ones over tasks.
                df = df.hint("rebalance", partition_col)
            writer = df.write.partitionBy(partition_col)
        writer.parquet(f"{self.path}/data/{write_id}")
        return self._folders_of(write_id)

    def _folders_of(self, write_id: str) -> set[str]:
        if self.partitioning is None:
            return {write_id}
        names = files.list_subfolders(self.spark, f"{self.path}/data/{write_id}")
        return {f"{write_id}/{name}" for name in names}

    def _layout(self) -> str | None:
        return self.partitioning.sql if self.partitioning else None

    def _commit_path(self, version: int) -> str:
        return f"{self.path}/commits/{version:012d}.json"

    def _commit(self, version: int, folders: set[str]) -> None:
        commit = {"partitioned_by": self._layout(), "folders": sorted(folders)}
        files.create_text_file(
            self.spark, self._commit_path(version), json.dumps(commit)
        )

    def _newest_commit(self) -> tuple[int, set[str]]:
        # Versions are contiguous, so exponential search finds the latest without listing them all.
        version, step = 0, 1
        while step:
            if files.exists(self.spark, self._commit_path(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        if version == 0:
            return 0, set()
        commit = json.loads(files.read_text(self.spark, self._commit_path(version)))
        if commit["partitioned_by"] != self._layout():
            raise ValueError(
                f"{self.path} is partitioned by {commit['partitioned_by']}, not {self._layout()}"
            )
        return version, set(commit["folders"])


def _parse_partition_name(folder: str) -> str | None:
    name = folder.rpartition("=")[2]
    return None if name == "__HIVE_DEFAULT_PARTITION__" else name


def _filter_partition_folders(
    folders: set[str], partitions: Collection[Partition]
) -> set[str]:
    names = {None if partition is None else str(partition) for partition in partitions}
    return {folder for folder in folders if _parse_partition_name(folder) in names}
