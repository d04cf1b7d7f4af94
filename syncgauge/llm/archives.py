"""Write pages as WARC archives with revisit records, and read them back.

Tasks stream the archives to any file system Arrow supports (a shared mount, HDFS, S3, GCS).
Each task attempt uses unique file names, and only archives listed in the `manifest` table, which
Spark commits, are valid. A lost executor therefore leaves at most an orphaned file.
"""

import io
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime
from functools import partial
from itertools import chain

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from syncgauge.llm.corpus import save_stage, to_utf8_bytes
from syncgauge.llm.warc import (
    Page,
    Record,
    build_info_record,
    build_page_record,
    read_records,
)
from syncgauge.operators.lookups import broadcast_if_small

# A revisit record itself takes about 500 bytes, so smaller payloads are not deduplicated.
DEFAULT_MIN_REVISIT_BYTES = 1000
DEFAULT_ARCHIVE_BYTES = 256 * 2**20

# Fallback date for captures without a timestamp.
UNKNOWN_TIME = datetime(1970, 1, 1)

MANIFEST_SCHEMA = "archive string, records long, bytes long"
RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "record_type": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to": pa.int64(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "payload": pa.binary(),
    }
)

_BUFFER_BYTES = 4 * 2**20


def write_archives(
    pages_df: DataFrame,
    target: str,
    captured_at: Column | None = None,
    min_revisit_bytes: int = DEFAULT_MIN_REVISIT_BYTES,
    archive_bytes: int = DEFAULT_ARCHIVE_BYTES,
) -> None:
    """Write one WARC record per row (`page_id`, `url`, `html`) to a new directory.

    `target` must be an absolute path or URI. Payloads of at least `min_revisit_bytes` are
    deduplicated: the page with the largest id becomes a response record and the others become
    revisit records that refer to it. `captured_at` is a timestamp without time zone, in UTC.

    Null html defaults to empty, a null URL to about:blank, and a null timestamp to `UNKNOWN_TIME`.
    Null ids sort first. Duplicate rows produce duplicate records. Other columns are ignored.
    Long pages are never truncated, and empty input produces an empty manifest.
    """
    timestamp = F.lit(None) if captured_at is None else captured_at
    ts_str = F.coalesce(
        timestamp.cast("timestamp_ntz").cast("string"), F.lit(str(UNKNOWN_TIME))
    )
    date = F.concat(
        F.substring(ts_str, 1, 10), F.lit("T"), F.substring(ts_str, 12, 8), F.lit("Z")
    )
    page = F.struct(
        F.col("page_id").cast("long").alias("page_id"), "url", date.alias("date")
    )
    payloads_df = pages_df.select(
        page.alias("page"), to_utf8_bytes("html").alias("payload")
    )

    is_large = F.octet_length("payload") >= min_revisit_bytes
    hashed_df = payloads_df.where(is_large).withColumn("digest", F.sha1("payload"))
    # Shuffle only digests to find duplicates. Materializing them lets Spark split a skewed join.
    originals_df = save_stage(
        hashed_df.groupBy("digest")
        .agg(F.max("page").alias("original"), F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
        .select("digest", "original.*")
    )
    is_revisit = F.col("date").isNotNull() & ~F.col("page_id").eqNullSafe(
        F.col("page.page_id")
    )
    records_df = (
        hashed_df.join(broadcast_if_small(originals_df), "digest", "left")
        .select(
            "page",
            "payload",
            F.when(is_revisit, F.struct(*Page._fields)).alias("original"),
        )
        .unionByName(payloads_df.where(~is_large), allowMissingColumns=True)
    )
    manifest_df = records_df.mapInArrow(
        partial(_write, target, archive_bytes), MANIFEST_SCHEMA
    )
    manifest_df.write.parquet(f"{target}/manifest")


def read_manifest(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the manifest, which lists each archive's name, page record count and size in bytes."""
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{archive_dir}/manifest")


def read_archives(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read all response and revisit records as `RECORD_SCHEMA` rows, validating their payloads."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for archive, record in iter_archive_records(archive_dir, batches):
            rows.append((archive, *record))
            buffered_bytes += record.length + len(record.payload or b"")
            if buffered_bytes >= _BUFFER_BYTES:
                yield to_record_batch(rows, RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
        if rows:
            yield to_record_batch(rows, RECORD_SCHEMA)

    return read_partitioned_manifest(spark, archive_dir).mapInArrow(
        read_partition, from_arrow_schema(RECORD_SCHEMA)
    )


def read_partitioned_manifest(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the manifest in partitions of about one full archive, or smaller to use all cores."""
    manifest_df = read_manifest(spark, archive_dir)
    num_archives, total_bytes = manifest_df.agg(F.count("*"), F.sum("bytes")).first()
    num_tasks = max(
        (total_bytes or 0) // DEFAULT_ARCHIVE_BYTES + 1,
        spark.sparkContext.defaultParallelism,
    )
    return manifest_df.repartition(max(min(num_tasks, num_archives), 1))


def iter_archive_records(
    archive_dir: str, manifest: Iterable[pa.RecordBatch]
) -> Iterator[tuple[str, Record]]:
    """Yield (archive name, record) for each record of the listed archives. Runs inside a task."""
    for batch in manifest:
        file_system, root = FileSystem.from_uri(archive_dir)
        for archive, expected_size in zip(
            batch["archive"].to_pylist(), batch["bytes"].to_pylist()
        ):
            with file_system.open_input_file(f"{root}/{archive}") as source:
                if source.size() != expected_size:
                    raise ValueError(
                        f"{archive} has {source.size()} bytes instead of {expected_size}"
                    )
                for record in read_records(io.BufferedReader(source, _BUFFER_BYTES)):
                    yield archive, record


def to_record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """Convert a non-empty list of rows to an Arrow record batch."""
    return pa.record_batch(list(map(list, zip(*rows))), schema=schema)


def _write(
    target: str, archive_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for first_row in rows:
        file_system, root = FileSystem.from_uri(target)
        file_system.create_dir(root)
        file_name = f"{uuid.uuid4().hex}.warc.gz"
        num_records = 0
        with file_system.open_output_stream(
            f"{root}/{file_name}", None, _BUFFER_BYTES
        ) as archive:
            bytes_written = archive.write(build_info_record(first_row["page"]["date"]))
            for row in chain([first_row], rows):
                original = row["original"] and Page(**row["original"])
                bytes_written += archive.write(
                    build_page_record(Page(**row["page"]), row["payload"], original)
                )
                num_records += 1
                if bytes_written >= archive_bytes:
                    break
        yield pa.record_batch(
            {"archive": [file_name], "records": [num_records], "bytes": [bytes_written]}
        )
