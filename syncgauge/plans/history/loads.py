"""Incremental load state for tables derived from the history.

A load may contain the full history, only new rows, or what remains after retention. Each derived
table therefore has *state tables* that record exactly which runs and rows it has processed. They
are written after the main table, so an interrupted load can safely be rerun.
"""

from pyspark.sql import DataFrame

from syncgauge.operators.history import RUN_KEYS
from syncgauge.storage.scratch import materialize
from syncgauge.storage.tables import Partitioning, StoredTable, partition_by_day

_RUNS_SCHEMA = "instance string, run_id bigint, finished_at timestamp_ntz, ok boolean"


def get_state_table(
    table: StoredTable, name: str, schema: str, partitioning: Partitioning | None = None
) -> StoredTable:
    """Return a state table stored under `table`'s path, with the same partitioning by default."""
    path = f"{table.path}/{name}"
    return StoredTable(table.spark, path, schema, partitioning or table.partitioning)


class IncrementalRunLog:
    """Run log accumulated across loads: `new` holds the runs this load adds, `known` all runs."""

    def __init__(self, table: StoredTable, runs: DataFrame) -> None:
        self._stored = get_state_table(
            table, "runs", _RUNS_SCHEMA, partition_by_day("finished_at")
        )
        existing_runs = self._stored.read()
        self.new = materialize(
            runs.select(*existing_runs.columns).join(
                existing_runs, RUN_KEYS, "left_anti"
            )
        )
        self.known = existing_runs.unionByName(self.new)

    def record(self) -> None:
        """Write the new runs to the state table. Call this as the last step of a load."""
        self._stored.merge(self.new, lambda df: df)
