"""Exact substring deduplication across documents, using a depth-limited radix sort of all suffixes.

A full suffix array would sort entire suffixes, but only their first `width` bytes determine whether
they start a duplicate. The first sort passes are shuffles: windows are partitioned into buckets by
the digits of their anchor's hash (see `windows`), in one pass for a gigabyte and three for 100 TB.
Each bucket is then radix sorted in memory, and the groups that stay equal through the last digit
are exactly the duplicate windows. Hashes are used only for partitioning and ordering; equality is
always checked on the bytes.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncgauge.llm.arrays import (
    merge_ranges,
    mix64,
    lengths_to_offsets,
    group_indices_by_key,
    chunk_ranges,
)
from syncgauge.llm.blobs import (
    BLOB_SCHEMA,
    DEFAULT_FAN_OUT,
    Columns,
    Route,
    build_blob_batch,
    reduce_blobs_by_key,
    pack,
)
from syncgauge.llm.corpus import (
    materialize_if_shuffled,
    select_id_and_bytes,
    read_documents,
    save_stage,
    count_text_bytes,
)
from syncgauge.llm.texts import Texts, iter_text_batches
from syncgauge.llm.windows import Segments, Spans, WindowSorter
from syncgauge.operators.frames import union_all

DEFAULT_WIDTH = 50

# Target bytes of text per bucket. Sorting a bucket takes about 25 times as much memory.
DEFAULT_BUCKET_BYTES = 4 * 2**20

# Fraction of documents sampled to detect hot anchors. It affects load balancing, not results.
DEFAULT_PROBE_SHARE = 0.005

_MAX_HOT_ANCHORS = 2**20
_SEGMENTS_PER_BATCH = 300_000
_BATCH_BYTES = 4 * 2**20

_SPAN_TYPE = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_CLEANED_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"


def remove_repeats(
    documents: DataFrame,
    width: int = DEFAULT_WIDTH,
    bucket_bytes: int = DEFAULT_BUCKET_BYTES,
    probe_share: float = DEFAULT_PROBE_SHARE,
    fan_out: int = DEFAULT_FAN_OUT,
) -> DataFrame:
    """Remove every `width`-byte substring that also occurs in a document with a smaller `doc_id`.

    Returns one row per input row: `doc_id`, `n_bytes`, the maximal removed `spans` (start, end) and
    the `kept` bytes, which may not be valid UTF-8. Duplicates within a single document are kept.

    Null text is treated as empty, and long text is searched in full. Rows with a null id pass
    through unchanged and cause no removals. Rows that share an id are treated as one document: spans
    found in any of them are removed from all. Other columns are ignored, and empty input returns
    no rows.
    """
    sorter = WindowSorter(width)
    texts_df = materialize_if_shuffled(select_id_and_bytes(documents))
    with_id_df = texts_df.filter(F.col("doc_id").isNotNull())
    parallelism = texts_df.sparkSession.sparkContext.defaultParallelism
    route = Route.to(
        max(count_text_bytes(with_id_df) // bucket_bytes + 1, parallelism), fan_out
    )
    partitioner = _SegmentPartitioner(
        sorter, route, _find_hot_anchors(with_id_df, sorter, bucket_bytes, probe_share)
    )

    def find_spans_in_wave(wave: int) -> DataFrame:
        blobs_df = with_id_df.mapInArrow(
            partial(partitioner.send, wave=wave), BLOB_SCHEMA
        )
        for hop in range(1, route.hops):
            blobs_df = reduce_blobs_by_key(
                blobs_df, partial(partitioner.relay, hop), BLOB_SCHEMA
            )
        return save_stage(
            reduce_blobs_by_key(
                blobs_df, partial(_sort_bucket, sorter), "doc_id long, span long"
            )
        )

    # The shuffle files of all hops are on disk at once. Splitting the anchors into as many waves as
    # there are hops limits disk usage to one copy of the data.
    spans_df = union_all(map(find_spans_in_wave, range(route.hops)))
    # The collected set is bounded: a document has no more distinct spans than bytes.
    doc_spans_df = spans_df.groupBy("doc_id").agg(F.collect_set("span").alias("spans"))
    null_id_df = texts_df.filter(F.col("doc_id").isNull())
    annotated_df = with_id_df.join(doc_spans_df, "doc_id", "left").unionByName(
        null_id_df, True
    )
    return annotated_df.mapInArrow(_remove_spans, _CLEANED_SCHEMA)


@dataclass(frozen=True)
class _SegmentPartitioner:
    """Partitions segments by anchor, and the windows of hot (`crowded`) anchors by content.

    Duplicates found at an intermediate hop are resolved immediately, and their spans are forwarded
    under negative keys.
    """

    sorter: WindowSorter
    route: Route
    crowded: np.ndarray

    def send(
        self, batches: Iterator[pa.RecordBatch], wave: int = 0
    ) -> Iterator[pa.RecordBatch]:
        def filter_to_wave(segments: Segments) -> Segments:
            wave_ids = mix64(self.sorter.anchor_keys(segments)) % self.route.hops
            return segments.take(np.flatnonzero(wave_ids == wave))

        segment_batches = _iter_segments(self.sorter, batches)
        if self.route.hops > 1:
            segment_batches = _coalesce_segments(map(filter_to_wave, segment_batches))
        for segments, resolved_spans in map(self.sorter.collapse, segment_batches):
            source_key = int(mix64(segments.document + segments.start).sum())
            yield from self._deal(0, source_key, segments, resolved_spans)

    def relay(
        self, hop: int, key: int, _: dict, blobs: Iterator[Columns]
    ) -> Iterator[pa.RecordBatch]:
        if key < 0:
            yield from (build_blob_batch({key: pack(*spans)}) for spans in blobs)
            return
        segment_batches = _coalesce_segments(
            _unpack_segments(self.sorter, blob) for blob in blobs
        )
        for segments, resolved_spans in map(self.sorter.collapse, segment_batches):
            yield from self._deal(hop, key, segments, resolved_spans)

    def _deal(
        self, hop: int, source_key: int, segments: Segments, resolved_spans: Spans
    ) -> Iterator[pa.RecordBatch]:
        sorter = self.sorter
        num_buckets = self.route.destinations

        def build_shuffle_batch(
            segments: Segments, keys: np.ndarray, resolved_spans: Spans
        ) -> pa.RecordBatch:
            blobs = (
                {-1 - source_key % num_buckets: pack(*resolved_spans)}
                if len(resolved_spans[0])
                else {}
            )
            for target_key, indices in group_indices_by_key(
                self.route.stops(hop, keys % num_buckets, source_key)
            ):
                content, *metadata = segments.take(indices)
                blobs[target_key] = pack(content.tobytes(), *metadata)
            return build_blob_batch(blobs)

        anchors = sorter.anchor_keys(segments)
        is_hot = np.isin(anchors, self.crowded)
        if is_hot.any():
            hot_segments = segments.take(np.flatnonzero(is_hot))
            for start, end in chunk_ranges(
                lengths_to_offsets(hot_segments.windows), _SEGMENTS_PER_BATCH
            ):
                windows = sorter.single_windows(
                    hot_segments.take(np.arange(start, end))
                )
                windows, duplicate_spans = sorter.collapse(windows)
                yield build_shuffle_batch(
                    windows, sorter.content_keys(windows), duplicate_spans
                )
            segments, anchors = segments.take(np.flatnonzero(~is_hot)), anchors[~is_hot]
        yield build_shuffle_batch(segments, anchors, resolved_spans)


def _find_hot_anchors(
    texts_df: DataFrame, sorter: WindowSorter, bucket_bytes: int, probe_share: float
) -> np.ndarray:
    """Return the anchors that occur in so many distinct contexts that each would fill a bucket."""

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segments, _ in map(sorter.collapse, _iter_segments(sorter, batches)):
            columns = {
                "anchor": sorter.anchor_keys(segments),
                "windows": segments.windows,
            }
            yield pa.record_batch(columns)

    hot_anchors_df = (
        texts_df.sample(probe_share, seed=0)
        .mapInArrow(extract_anchors, "anchor long, windows long")
        .groupBy("anchor")
        .agg(F.sum("windows").alias("windows"))
        .filter(F.col("windows") > bucket_bytes * probe_share)
    )
    top_rows = (
        save_stage(hot_anchors_df).orderBy(F.desc("windows")).take(_MAX_HOT_ANCHORS)
    )
    return np.array([row.anchor for row in top_rows], np.int64)


def _iter_segments(
    sorter: WindowSorter, batches: Iterable[pa.RecordBatch]
) -> Iterator[Segments]:
    return _coalesce_segments(
        segments
        for batch, texts in iter_text_batches(batches, _BATCH_BYTES)
        for segments in sorter.segments(batch["doc_id"].to_numpy(), texts)
    )


def _coalesce_segments(segment_batches: Iterable[Segments]) -> Iterator[Segments]:
    buffer, size = [], 0
    for segments in segment_batches:
        buffer.append(segments)
        size += segments.size
        if size >= _SEGMENTS_PER_BATCH:
            buffer, size = [Segments.joined(buffer)], 0
            yield buffer.pop()
    if buffer:
        yield Segments.joined(buffer)


def _unpack_segments(sorter: WindowSorter, blob: Columns) -> Segments:
    content, *metadata = blob
    return Segments(
        np.frombuffer(content, "<u8").reshape(-1, sorter.row_words), *metadata
    )


def _sort_bucket(
    sorter: WindowSorter, bucket: int, _: dict, blobs: Iterator[Columns]
) -> Iterator[pa.RecordBatch]:
    if bucket < 0:
        yield from map(_build_span_batch, blobs)
        return
    buffer, size, limit = [], 0, _SEGMENTS_PER_BATCH
    for blob in blobs:
        buffer.append(_unpack_segments(sorter, blob))
        size += buffer[-1].size
        # A common passage arrives once from every task, so compact early to limit memory usage.
        if size > limit:
            yield _build_span_batch(_compact_buffered_segments(sorter, buffer))
            size = buffer[0].size
            limit = max(limit, 2 * size)
    yield _build_span_batch(_compact_buffered_segments(sorter, buffer))
    yield _build_span_batch(sorter.repeated_spans(buffer.pop()))


def _compact_buffered_segments(sorter: WindowSorter, buffer: list[Segments]) -> Spans:
    """Reduce the buffer in place to its unresolved segments and return the resolved spans.

    At most two copies of the data are in memory at any time.
    """
    buffer[:] = [Segments.joined(buffer)]
    buffer[0], resolved_spans = sorter.collapse(buffer[0])
    return resolved_spans


def _build_span_batch(spans: Spans) -> pa.RecordBatch:
    """Pack each span into a long: start in the high 32 bits, end in the low. Spans may overlap."""
    doc_ids, starts, ends = spans
    return pa.record_batch({"doc_id": doc_ids, "span": starts << 32 | ends})


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, (data, offsets) in iter_text_batches(batches, _BATCH_BYTES):
        lengths = np.diff(offsets)
        packed_spans = batch["spans"].flatten().to_numpy()
        rows = np.repeat(
            np.arange(len(batch)), batch["spans"].value_lengths().fill_null(0)
        )
        starts, ends = packed_spans >> 32, np.minimum(
            packed_spans & 0xFFFFFFFF, lengths[rows]
        )
        rows, starts, ends = merge_ranges(
            *(array[starts < ends] for array in (rows, starts, ends))
        )

        boundaries = np.column_stack([starts, ends]) + offsets[rows, None]
        run_lengths = np.diff(boundaries.ravel(), prepend=0, append=len(data))
        keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
        span_offsets = np.searchsorted(rows, np.arange(len(batch) + 1))
        cleaned_texts = Texts(
            data[keep_mask], offsets - lengths_to_offsets(ends - starts)[span_offsets]
        )
        spans = pa.StructArray.from_arrays([starts, ends], fields=list(_SPAN_TYPE))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": lengths,
                "spans": pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans),
                "kept": cleaned_texts.to_arrow().cast(pa.binary()),
            }
        )


def run_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's deduplication statistics and the SHA-256 of its remaining bytes."""
    return remove_repeats(read_documents(spark, folder)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
