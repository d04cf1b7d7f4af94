"""Vectorized NumPy helpers for variable-length ranges and groups."""

from collections.abc import Iterator

import numpy as np

# Constants of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# Mask n keeps the first n bytes of a little-endian 64-bit word.
BYTE_PREFIX_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective 64-bit hash with full avalanche."""
    values = values.view(np.uint64)
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return the zero-padded 64-bit word at each byte offset from 0 to `len(data)` inclusive."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive ranges, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def expand_ranges(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the range index and in-range offset of every element of consecutive ranges."""
    range_ids = np.repeat(np.arange(len(lengths)), lengths)
    return range_ids, np.arange(len(range_ids)) - lengths_to_offsets(lengths)[range_ids]


def flag_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def group_indices_by_key(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (key, ascending indices) for each distinct key in order. Keys must be non-negative."""
    if not len(keys):
        return
    # Downcast the keys because NumPy uses radix sort for narrow integer types.
    order = np.argsort(keys.astype(np.min_scalar_type(keys.max())), kind="stable")
    starts = np.flatnonzero(flag_run_starts(keys[order])).tolist()
    for start, end in zip(starts, [*starts[1:], len(keys)]):
        yield int(keys[order[start]]), order[start:end]


def chunk_ranges(offsets: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Group consecutive ranges into (start, end) chunks whose total size is at most `max_size`.

    A range larger than `max_size` gets its own chunk.
    """
    start = 0
    while start < len(offsets) - 1:
        end = max(
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
            start + 1,
        )
        yield start, end
        start = end


def merge_ranges(
    group_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent ranges within each group. Positions must be below 2**32."""
    unique_ids, ranks = np.unique(group_ids, return_inverse=True)
    starts = np.sort(ranks << 32 | starts)
    ends = np.sort(ranks << 32 | ends)
    is_new_range = np.ones(len(starts), bool)
    is_new_range[1:] = starts[1:] > ends[:-1]
    starts = starts[is_new_range]
    ends = ends[np.roll(is_new_range, -1)]
    return unique_ids[starts >> 32], starts & 0xFFFFFFFF, ends & 0xFFFFFFFF
