"""Extract and sort the *windows* of a corpus: its suffixes, truncated to a fixed length.

A window's *anchor* is its minimizer, the short substring with the smallest hash. Equal windows have
equal anchors, so the anchor can serve as the most significant radix sort digit. Adjacent windows
usually share an anchor too, and are shuffled together as one *segment* (the super-k-mers of Li et
al., 2013). This takes about 3.5 bytes per byte of text, compared with 50 for individual windows.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from operator import getitem
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from syncgauge.llm.arrays import (
    BYTE_PREFIX_MASKS,
    GOLDEN_RATIO_64,
    expand_ranges,
    merge_ranges,
    mix64,
    flag_run_starts,
    sliding_uint64_view,
)
from syncgauge.llm.radix import find_duplicate_groups, group_minimum
from syncgauge.llm.texts import Texts

# Anchors are selected in batches of this many windows, so positions fit in the low bits of a hash.
_STEP, _POSITION_BITS = 2**16, 20

# Byte ranges as parallel arrays of document ids, start offsets and end offsets.
Spans = tuple[np.ndarray, np.ndarray, np.ndarray]


class Segments(NamedTuple):
    """Runs of `windows` consecutive windows, starting at byte `start` of `document`.

    Each row of `content` holds a segment's bytes as zero-padded 64-bit words. `anchor_at` is the
    byte offset of the shared anchor within that row.
    """

    content: np.ndarray
    windows: np.ndarray
    anchor_at: np.ndarray
    document: np.ndarray
    start: np.ndarray

    @classmethod
    def joined(cls, parts: Sequence["Segments"]) -> "Segments":
        return cls(*map(np.concatenate, zip(*parts)))

    @property
    def size(self) -> int:
        return len(self.windows)

    def take(self, indices: np.ndarray) -> "Segments":
        return Segments(*(column.take(indices, axis=0) for column in self))


@dataclass(frozen=True)
class WindowSorter:
    """Splits texts into segments and finds duplicate windows of `width` bytes."""

    width: int

    def __post_init__(self) -> None:
        if not 1 <= self.width <= 1024:
            raise ValueError("windows must be 1 to 1024 bytes wide")

    @property
    def anchor_bytes(self) -> int:
        return min(max(self.width // 4, 1), 16)

    @property
    def slack(self) -> int:
        """The number of bytes in a window outside its anchor."""
        return self.width - self.anchor_bytes

    @property
    def row_words(self) -> int:
        return (self.width + self.slack + 7) // 8

    def segments(self, doc_ids: np.ndarray, texts: Texts) -> Iterator[Segments]:
        """Yield bounded batches of segments covering all windows that lie within a single text."""
        data, offsets = texts
        byte_rows = self._rows_of(data)
        # Positions where windows start or stop fitting within a single text.
        boundaries = np.sort(np.concatenate([offsets, offsets - self.width + 1]))
        for batch_start in range(0, len(data) - self.width + 1, _STEP):
            anchors = self._choose_anchors(
                data[batch_start : batch_start + _STEP + self.width - 1]
            )
            is_start = flag_run_starts(anchors)
            in_batch = slice(
                *np.searchsorted(boundaries, [batch_start, batch_start + len(is_start)])
            )
            is_start[boundaries[in_batch] - batch_start] = True
            local_starts = np.flatnonzero(is_start)
            window_counts = np.diff(local_starts, append=len(is_start))
            text_idx = np.searchsorted(offsets, local_starts + batch_start, "right") - 1
            in_bounds = local_starts + batch_start + self.width <= offsets[text_idx + 1]
            local_starts = local_starts[in_bounds]
            window_counts = window_counts[in_bounds]
            text_idx = text_idx[in_bounds]
            starts = local_starts + batch_start
            content = self._content(byte_rows, starts, window_counts)
            yield Segments(
                content,
                window_counts,
                anchors[local_starts] - local_starts,
                doc_ids[text_idx],
                starts - offsets[text_idx],
            )

    def single_windows(self, segments: Segments) -> Segments:
        """Explode the segments into one segment per window."""
        segment_idx, window_idx = expand_ranges(segments.windows)
        byte_rows = self._rows_of(segments.content.view(np.uint8).ravel())
        window_counts = np.ones_like(segment_idx)
        content = self._content(
            byte_rows, segment_idx * 8 * self.row_words + window_idx, window_counts
        )
        anchor_offsets = segments.anchor_at[segment_idx] - window_idx
        starts = segments.start[segment_idx] + window_idx
        return Segments(
            content,
            window_counts,
            anchor_offsets,
            segments.document[segment_idx],
            starts,
        )

    def anchor_keys(self, segments: Segments) -> np.ndarray:
        """Return a hash of each segment's anchor."""
        anchor_offsets = (
            np.arange(segments.size) * 8 * self.row_words + segments.anchor_at
        )
        return _hash_windows(
            _segment_uint64_view(segments), anchor_offsets, self.anchor_bytes
        )

    def content_keys(self, segments: Segments) -> np.ndarray:
        """Return a hash of each segment's content."""
        weights = mix64(np.arange(1, self.row_words + 1)) | np.uint64(1)
        xor_folded = segments.content ^ (segments.content >> 32)
        return mix64(xor_folded @ weights).view(np.int64)

    def collapse(self, segments: Segments) -> tuple[Segments, Spans]:
        """Deduplicate whole segments, removing those that also occur in an earlier document.

        Returns the remaining segments, which still contain every distinct window, and the spans of
        the removed duplicates.
        """
        digits = [
            partial(getitem, column)
            for column in (segments.windows, *segments.content.T)
        ]
        duplicates = _exclude_first_document(
            *find_duplicate_groups(self.content_keys(segments), digits),
            segments.document
        )
        starts = segments.start[duplicates]
        ends = starts + segments.windows[duplicates] + self.width - 1
        remaining = segments.take(np.delete(np.arange(segments.size), duplicates))
        return remaining, merge_ranges(segments.document[duplicates], starts, ends)

    def repeated_spans(self, segments: Segments) -> Spans:
        """Radix sort the windows and return the spans of those that occur in an earlier document.

        The first digit is a window's *core*: its anchor plus half of the slack, taken from a side
        with enough bytes. Each segment has at most two cores, so this pass filters out unique text
        before segments are exploded into windows. The remaining digits are the window's bytes,
        eight at a time.
        """
        words = _segment_uint64_view(segments)
        half_slack = self.slack // 2
        # The core extends left of the anchor for windows before `split_idx`, and right for the rest.
        split_idx = np.clip(segments.anchor_at - half_slack + 1, 0, segments.windows)
        window_counts = np.concatenate([split_idx, segments.windows - split_idx])
        nonempty_cores = np.flatnonzero(window_counts)
        is_right, segment_idx = np.divmod(nonempty_cores, max(segments.size, 1))
        row_offsets = segment_idx * 8 * self.row_words
        core_offsets = (
            row_offsets + segments.anchor_at[segment_idx] - half_slack * (1 - is_right)
        )
        duplicate_cores, is_group_start = find_duplicate_groups(
            _hash_windows(words, core_offsets, self.anchor_bytes + half_slack), []
        )

        member_idx, window_idx = expand_ranges(
            window_counts[nonempty_cores[duplicate_cores]]
        )
        group_ids = np.cumsum(is_group_start)[member_idx]
        core_idx = duplicate_cores[member_idx]
        window_idx += (split_idx[segment_idx] * is_right)[core_idx]
        window_offsets = row_offsets[core_idx] + window_idx
        segment_idx = segment_idx[core_idx]
        digits = [
            lambda indices, word_offset=word_offset, mask=mask: words[
                window_offsets[indices] + word_offset
            ]
            & mask
            for word_offset, mask in _get_word_masks(self.width)
        ]
        groups = find_duplicate_groups(
            group_ids * self.width + core_offsets[core_idx] - window_offsets, digits
        )
        duplicates = _exclude_first_document(*groups, segments.document[segment_idx])
        starts = segments.start[segment_idx[duplicates]] + window_idx[duplicates]
        return merge_ranges(
            segments.document[segment_idx[duplicates]], starts, starts + self.width
        )

    def _choose_anchors(self, data: np.ndarray) -> np.ndarray:
        """Return the offset in `data` of each window's anchor, choosing the leftmost on a tie."""
        num_candidates = len(data) - self.anchor_bytes + 1
        tail_offset = max(self.anchor_bytes - 8, 0)
        words = sliding_uint64_view(data) & BYTE_PREFIX_MASKS[min(self.anchor_bytes, 8)]
        min_hashes = (
            words[:num_candidates] * GOLDEN_RATIO_64
            + words[tail_offset : tail_offset + num_candidates]
        ) * GOLDEN_RATIO_64
        min_hashes = min_hashes >> _POSITION_BITS << _POSITION_BITS | np.arange(
            num_candidates, dtype=np.uint64
        )
        covered = 1
        while covered <= self.slack:
            shift = min(covered, self.slack + 1 - covered)
            min_hashes = np.minimum(min_hashes[:-shift], min_hashes[shift:])
            covered = covered + shift
        return min_hashes.view(np.int64) & (2**_POSITION_BITS - 1)

    def _rows_of(self, data: np.ndarray) -> np.ndarray:
        row_bytes = 8 * self.row_words
        return sliding_window_view(
            np.concatenate([data, np.zeros(row_bytes, np.uint8)]), row_bytes
        )

    def _content(
        self, byte_rows: np.ndarray, starts: np.ndarray, window_counts: np.ndarray
    ) -> np.ndarray:
        lengths = np.arange(self.slack + 2)[:, None] + self.width - 1
        masks = BYTE_PREFIX_MASKS[
            np.clip(lengths - 8 * np.arange(self.row_words), 0, 8)
        ]
        return byte_rows[starts].view("<u8") & masks.take(window_counts, axis=0)


def _exclude_first_document(
    indices: np.ndarray, is_group_start: np.ndarray, doc_ids: np.ndarray
) -> np.ndarray:
    """Return the indices whose document id is greater than the minimum in their group."""
    return indices[doc_ids[indices] > group_minimum(doc_ids[indices], is_group_start)]


def _segment_uint64_view(segments: Segments) -> np.ndarray:
    return sliding_uint64_view(segments.content.view(np.uint8).ravel())


def _get_word_masks(length: int) -> list[tuple[int, np.uint64]]:
    """Return the offset and mask of each 64-bit word in a string of `length` bytes."""
    return [
        (word_offset, BYTE_PREFIX_MASKS[min(length - word_offset, 8)])
        for word_offset in range(0, length, 8)
    ]


def _hash_windows(words: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    digest = np.zeros(len(starts), np.uint64)
    for word_offset, mask in _get_word_masks(length):
        digest = mix64(digest + (words[starts + word_offset] & mask))
    return digest.view(np.int64)
