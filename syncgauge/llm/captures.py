"""Build the capture index for a directory of WARC archives with an external merge sort.

Tasks read the archives and sort their captures into *runs*. Spark range-partitions the runs into
equally sized partitions, and each partition merges its slices of the runs with a loser tree. Read
in order, the partitions form the full index, in which each URL's history is contiguous.

A URL can span partitions, so even one with a third of all captures does not cause skew.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import islice
from operator import attrgetter
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from syncgauge.llm.archives import (
    RECORD_SCHEMA,
    read_partitioned_manifest,
    read_manifest,
    iter_archive_records,
    to_record_batch,
    write_archives,
)
from syncgauge.llm.corpus import save_stage
from syncgauge.storage.scratch import new_scratch_path

# A task holds one run or one range partition in memory, at about 1 KB per capture.
DEFAULT_CAPTURES_PER_TASK = 100_000

# (archive, offset) is unique per capture, so row comparisons never go past the sort columns.
_SORT_COLUMNS = ["url_key", "date", "payload_digest", "archive", "offset"]
_DETAIL_COLUMNS = [
    "length",
    "url",
    "page_id",
    "record_type",
    "payload_bytes",
    "refers_to",
]
_CAPTURE_SCHEMA = pa.schema(
    [
        ("url_key", pa.string()),
        *map(RECORD_SCHEMA.field, _SORT_COLUMNS[1:] + _DETAIL_COLUMNS),
    ]
)
_RUN_SCHEMA = _CAPTURE_SCHEMA.append(pa.field("run", pa.string()))
_MERGED_SCHEMA = _CAPTURE_SCHEMA.append(pa.field("line", pa.int64()))

_DEFAULT_PORTS = {"http": 80, "https": 443}
_ROWS_PER_BATCH = 10_000


def url_key(url: str) -> str:
    """The sort-friendly form (SURT) of a URL, as in `com,example)/a?b=1&c=2`.

    It ignores case, scheme, login, `www.`, default ports, the fragment, a final slash and the order
    of the parameters. A URL without a readable host is only lower-cased.
    """
    try:
        parts = urlsplit(url.lower())
        host, port = parts.hostname, parts.port
    except ValueError:
        host = None
    if not host:
        return url.lower()
    key = ",".join(reversed(host.removeprefix("www.").strip(".").split(".")))
    if port not in (None, _DEFAULT_PORTS.get(parts.scheme)):
        key += f":{port}"
    key += f"){parts.path.rstrip('/') or '/'}"
    return f"{key}?{'&'.join(sorted(parts.query.split('&')))}" if parts.query else key


def merge_runs(runs: Sequence[Iterable[tuple]]) -> Iterator[tuple]:
    """K-way merge sorted runs using a loser tree (Knuth, 5.4.1).

    Each internal node stores the run that lost the comparison there. The winning run's next row is
    compared only with the losers on its path to the root, which takes one comparison per level.
    """
    iterators = list(map(iter, runs))
    heads = [next(iterator, None) for iterator in iterators]
    num_runs = len(iterators)
    if not num_runs:
        return

    def rank_runs(left: int, right: int) -> tuple[int, int]:
        left_wins = (
            heads[right] is None
            or heads[left] is not None
            and heads[left] < heads[right]
        )
        return (left, right) if left_wins else (right, left)

    winners = [0] * num_runs + list(range(num_runs))
    losers = [0] * num_runs
    for node in range(num_runs - 1, 0, -1):
        winners[node], losers[node] = rank_runs(
            winners[2 * node], winners[2 * node + 1]
        )
    winner = winners[1]
    while heads[winner] is not None:
        yield heads[winner]
        heads[winner], node = next(iterators[winner], None), num_runs + winner
        while node := node // 2:
            winner, losers[node] = rank_runs(winner, losers[node])


def build_capture_index(
    spark: SparkSession, folder: str, captures_per_task: int = DEFAULT_CAPTURES_PER_TASK
) -> DataFrame:
    """Index each response and revisit record with a zero-based `position` by `url_key` and `date`.

    Ties are broken by digest, archive and offset. Duplicate records are kept. The other columns
    match `read_archives`, without the payload.
    """
    generate_runs = partial(_generate_sorted_runs, folder, captures_per_task)
    runs_df = save_stage(
        read_partitioned_manifest(spark, folder).mapInArrow(
            generate_runs, from_arrow_schema(_RUN_SCHEMA)
        )
    )
    num_captures = read_manifest(spark, folder).agg(F.sum("records")).first()[0] or 0
    num_partitions = max(
        num_captures // captures_per_task + 1, spark.sparkContext.defaultParallelism
    )
    merged_df = save_stage(
        runs_df.repartitionByRange(num_partitions, *_SORT_COLUMNS)
        .mapInArrow(_merge_range_partition, from_arrow_schema(_MERGED_SCHEMA))
        .withColumn("range", F.spark_partition_id())
    )
    # The unpartitioned window is cheap because it sees only one row per range partition.
    preceding_count = F.sum("count").over(Window.orderBy("range")) - F.col("count")
    offsets_df = (
        merged_df.groupBy("range")
        .count()
        .select("range", preceding_count.alias("start"))
    )
    position = (F.col("start") + F.col("line")).alias("position")
    return merged_df.join(F.broadcast(offsets_df), "range").select(
        position, *_CAPTURE_SCHEMA.names
    )


def get_capture_history(index_df: DataFrame, url: str) -> DataFrame:
    """Return all captures in the index that share the URL's canonical key, oldest first."""
    return index_df.where(F.col("url_key") == url_key(url)).orderBy("position")


def _generate_sorted_runs(
    folder: str, run_length: int, manifest: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    get_details = attrgetter(*_DETAIL_COLUMNS)
    captures = (
        (
            url_key(record.url),
            record.date,
            record.payload_digest,
            archive,
            record.offset,
            *get_details(record),
        )
        for archive, record in iter_archive_records(folder, manifest)
    )
    while run := sorted(islice(captures, run_length)):
        *_, archive, offset = run[0][: len(_SORT_COLUMNS)]
        yield to_record_batch(
            [(*capture, f"{archive}:{offset}") for capture in run], _RUN_SCHEMA
        )


def _merge_range_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Merge the run slices in one range partition and number the resulting rows.

    In practice a shuffle preserves row order within a run. An out-of-order row starts a new slice.
    """
    slices, open_slices = [], {}
    for batch in batches:
        *columns, run_ids = (column.to_pylist() for column in batch.columns)
        for run_id, capture in zip(run_ids, zip(*columns)):
            if run_id not in open_slices or capture < open_slices[run_id][-1]:
                open_slices[run_id] = []
                slices.append(open_slices[run_id])
            open_slices[run_id].append(capture)
    numbered_rows = (
        (*capture, row_number) for row_number, capture in enumerate(merge_runs(slices))
    )
    while rows := list(islice(numbered_rows, _ROWS_PER_BATCH)):
        yield to_record_batch(rows, _MERGED_SCHEMA)


def run_archived_pages(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Archive the `pages` table and return the capture index built from the written archives."""
    target = target or new_scratch_path(spark, "archives")
    write_archives(spark.read.parquet(f"{folder}/pages.parquet"), target)
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return build_capture_index(spark, target).select(*columns, "url_key", "position")
