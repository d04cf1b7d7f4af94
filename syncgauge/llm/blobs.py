"""Shuffle compressed arrays instead of individual rows.

Some operators shuffle one item per word or per few bytes of the corpus. As Spark rows, these would
be many times larger than the text. Instead, each task emits one compressed columnar *blob* per key,
in a DataFrame with `BLOB_SCHEMA`.

A larger corpus needs more keys, which would eventually shrink each blob to a single item. Beyond a
few hundred keys, items therefore follow a multi-hop shuffle `Route` that keeps blobs large.
"""

import math
import struct
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import count, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOB_SCHEMA = "key long, blob binary"

# Maximum number of keys that one batch of items is split across.
DEFAULT_FAN_OUT = 320

Columns = list[np.ndarray | bytes]
BlobReducer = Callable[
    [int, dict[str, Columns], Iterator[Columns]], Iterable[pa.RecordBatch]
]

# Column header: minimum value, length and byte plane count. Plane header: compressed size.
_COLUMN, _PLANE = "<qqB", "<I"
_RAW_BYTES = -1


@dataclass(frozen=True)
class Route:
    """A multi-hop shuffle to `base ** hops` destinations that resolves one key digit per hop."""

    base: int
    hops: int

    @classmethod
    def to(cls, min_destinations: int, fan_out: int) -> "Route":
        """Return the route with the fewest hops that reaches at least `min_destinations`."""
        hops = next(
            hops for hops in count(1) if max(fan_out, 2) ** hops >= min_destinations
        )
        return cls(math.ceil(min_destinations ** (1 / hops) - 1e-9), hops)

    @property
    def destinations(self) -> int:
        return self.base**self.hops

    def stops(self, hop: int, destinations: np.ndarray, origin: int) -> np.ndarray:
        """Return the shuffle keys for a zero-based hop.

        Unresolved digits are salted with the sender's `origin` to balance the load.
        """
        stride = self.base ** (self.hops - hop - 1)
        return destinations // stride * stride + origin % stride


def pack(*columns: np.ndarray | bytes) -> bytes:
    """Compress byte strings and integer arrays into a blob, splitting integers into byte planes."""
    compress = zstandard.ZstdCompressor(level=1).compress
    parts = []
    for column in columns:
        if isinstance(column, bytes):
            min_value = 0
            length = _RAW_BYTES
            planes = [column]
        else:
            min_value = int(column.min()) if len(column) else 0
            length = len(column)
            residuals = (column.astype("<i8", copy=False) - min_value).view("<u8")
            num_planes = (int(residuals.max(initial=0)).bit_length() + 7) // 8
            planes = [
                np.ascontiguousarray(residuals.view(np.uint8)[i::8])
                for i in range(num_planes)
            ]
        parts.append(struct.pack(_COLUMN, min_value, length, len(planes)))
        for plane in map(compress, planes):
            parts += [struct.pack(_PLANE, len(plane)), plane]
    return b"".join(parts)


def unpack(blob: bytes) -> Columns:
    """Decompress a blob into its columns, returning all integer arrays as int64."""
    decompress = zstandard.ZstdDecompressor().decompress
    columns, offset = [], 0
    while offset < len(blob):
        min_value, length, num_planes = struct.unpack_from(_COLUMN, blob, offset)
        planes = []
        offset = offset + struct.calcsize(_COLUMN)
        for _ in range(num_planes):
            start = offset + struct.calcsize(_PLANE)
            offset = start + struct.unpack_from(_PLANE, blob, offset)[0]
            planes.append(decompress(blob[start:offset]))
        if length == _RAW_BYTES:
            columns.append(planes[0])
            continue
        residuals = np.zeros(length, "<i8")
        for i, plane in enumerate(planes):
            residuals.view(np.uint8)[i::8] = np.frombuffer(plane, np.uint8)
        columns.append(residuals + min_value)
    return columns


def build_blob_batch(blobs: Mapping[int, bytes], **metrics: int) -> pa.RecordBatch:
    """Build a record batch with `BLOB_SCHEMA` plus a constant long column for each metric."""
    columns = {
        "key": pa.array(list(blobs), pa.int64()),
        "blob": pa.array(list(blobs.values()), pa.binary()),
    }
    for name, value in metrics.items():
        columns[name] = pa.array([int(value)] * len(blobs), pa.int64())
    return pa.record_batch(columns)


def reduce_blobs_by_key(
    blobs_df: DataFrame,
    reducer: BlobReducer,
    schema: str,
    side_inputs: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Call `reducer(key, side_inputs, blobs)` for each key of `blobs_df`, with all blobs unpacked.

    Blobs are streamed one at a time, so a key may have any number of them, and their order is
    deterministic across task attempts. A side input has at most one blob per key and is omitted
    from the dictionary for keys where it has none.
    """
    side_names = list(side_inputs or {})
    input_dfs = [*(side_inputs or {}).values(), blobs_df]
    tagged_dfs = (
        df.select(F.col("key").cast("long"), F.lit(role).alias("role"), "blob")
        for role, df in enumerate(input_dfs)
    )
    combined_df = reduce(lambda left, right: left.union(right), tagged_dfs)

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            (key.as_py(), role.as_py(), blob.as_py())
            for batch in batches
            for key, role, blob in zip(*batch.columns)
        )
        for key, key_rows in groupby(rows, itemgetter(0)):
            side_data = {}
            for role, role_rows in groupby(key_rows, itemgetter(1)):
                blobs = (unpack(blob) for _, _, blob in role_rows)
                if role < len(side_names):
                    side_data[side_names[role]] = next(blobs)
                else:
                    yield from reducer(key, side_data, blobs)

    partitioned_df = combined_df.withColumn("digest", F.xxhash64("blob")).repartition(
        "key"
    )
    sorted_df = partitioned_df.sortWithinPartitions("key", "role", "digest")
    return sorted_df.drop("digest").mapInArrow(reduce_partition, schema)
