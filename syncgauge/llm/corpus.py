"""Corpus reader and DataFrame utilities shared by all corpus operators."""

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from syncgauge.storage.scratch import save_step

_STAGE_SETTINGS = {
    # A stage's shuffle files are not needed once its table is written. Without cleanup they remain
    # until the next garbage collection, so the files of all stages would accumulate on disk.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Rows hold full texts or packed arrays, so limit batches by bytes rather than by row count.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(15 * 2**20),
}

# The original settings of each session, with one entry per stage write in progress.
_original_settings: dict[SparkSession, list[Mapping[str, str]]] = {}
_settings_lock = threading.Lock()


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the `documents` table (doc_id, text, lang, source, n_chars)."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def to_utf8_bytes(column: str = "text") -> Column:
    """Cast a text column to binary, replacing null with empty bytes."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b""))


def select_id_and_bytes(documents: DataFrame) -> DataFrame:
    """Select `doc_id` as long and `text` as binary, the input schema that tasks expect."""
    return documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), to_utf8_bytes().alias("text")
    )


def count_text_bytes(documents: DataFrame) -> int:
    """Return the total size of all texts in bytes, including one terminator byte per text."""
    return (
        documents.agg(F.sum(F.octet_length(to_utf8_bytes()).cast("long") + 1)).first()[
            0
        ]
        or 0
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def materialize_if_shuffled(df: DataFrame) -> DataFrame:
    """Return a DataFrame that is cheap to reread and keeps its row order across task retries.

    A plain scan is returned unchanged. A plan that contains a shuffle is materialized.
    """
    is_scan = "Exchange" not in df._jdf.queryExecution().executedPlan().toString()
    return df if is_scan else save_stage(df)


def save_stage(df: DataFrame) -> DataFrame:
    """Write `df` to the shared folder, clean up its shuffle files and return the saved copy.

    The session settings are overridden during the write and restored afterwards.
    """
    with stage_settings(df.sparkSession):
        return save_step(df)


@contextmanager
def stage_settings(spark: SparkSession) -> Iterator[None]:
    """Apply the stage write settings. With concurrent writes, the last to finish reverts them."""

    def apply_settings(settings: Mapping[str, str]) -> None:
        for name, value in settings.items():
            spark.conf.set(name, value)

    with _settings_lock:
        active_writes = _original_settings.setdefault(spark, [])
        original = (
            active_writes[0]
            if active_writes
            else {name: spark.conf.get(name) for name in _STAGE_SETTINGS}
        )
        apply_settings(_STAGE_SETTINGS)
        active_writes.append(original)
    try:
        yield
    finally:
        with _settings_lock:
            active_writes.pop()
            if not active_writes:
                del _original_settings[spark]
                apply_settings(original)
