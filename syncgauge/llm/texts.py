"""Text batches stored as one contiguous byte array, so tasks avoid Python loops over words."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from syncgauge.llm.arrays import (
    BYTE_PREFIX_MASKS,
    GOLDEN_RATIO_64,
    expand_ranges,
    mix64,
    lengths_to_offsets,
    chunk_ranges,
    sliding_uint64_view,
)

# Chunks of this size stay in the CPU cache across passes.
_CACHE_CHUNK_BYTES = 2**18


class Texts(NamedTuple):
    """A batch of texts, where text i is `data[offsets[i]:offsets[i + 1]]`."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Create a view of an Arrow string or binary column, which must not contain nulls."""
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[column.offset :][: len(column) + 1]
        data = np.frombuffer(data or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)

    def parts(self, max_bytes: int) -> Iterator["Texts"]:
        """Yield the texts in chunks bounded by `max_bytes`. A longer text gets its own chunk."""
        for start, end in chunk_ranges(self.offsets, max_bytes):
            offsets = self.offsets[start : end + 1]
            yield Texts(self.data[offsets[0] : offsets[-1]], offsets - offsets[0])


def iter_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Yield size-bounded slices of the batches, each with a view of its `text` column."""
    for batch in batches:
        start = 0
        for chunk in Texts.of(batch["text"]).parts(max_bytes):
            num_rows = len(chunk.offsets) - 1
            yield batch.slice(start, num_rows), chunk
            start += num_rows


def hash_words(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every word in one or more texts, and the word count of each text.

    Words are split on ASCII whitespace, and A-Z are lowercased before hashing.
    """
    hashes, counts = zip(*map(_hash_words_chunk, texts.parts(_CACHE_CHUNK_BYTES)))
    return np.concatenate(hashes).view(np.int64), np.concatenate(counts)


def encode_by_word(
    texts: Texts,
    is_word_start: np.ndarray,
    encode: Callable[[Texts], pa.ListArray],
    max_bytes: int,
) -> pa.ListArray:
    """Return the token ids of each text, given word boundaries that no token crosses.

    `is_word_start` flags the first byte of each word. Most words recur, so they are deduplicated
    before being passed to `encode`, `max_bytes` at a time.
    """
    is_word_start = np.append(is_word_start, True)
    is_word_start[texts.offsets] = True
    word_offsets = np.flatnonzero(is_word_start)
    words = Texts(texts.data, word_offsets).to_arrow().dictionary_encode()
    encoded_chunks = [
        encode(chunk) for chunk in Texts.of(words.dictionary).parts(max_bytes)
    ]
    ids = pa.concat_arrays([pa.array([], pa.list_(pa.int32())), *encoded_chunks]).take(
        words.indices
    )
    return to_id_list_array(
        ids.values, ids.offsets.to_numpy()[np.searchsorted(word_offsets, texts.offsets)]
    )


def to_id_list_array(ids: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array of 32-bit ids."""
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), pa.array(ids, pa.int32())
    )


def _hash_words_chunk(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = texts
    # Unsigned bytes wrap around on underflow, so one comparison checks a range.
    in_word = (data != ord(" ")) & (data - ord("\t") > ord("\r") - ord("\t"))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts

    blocks = sliding_uint64_view(
        data + (data - ord("A") < 26) * np.uint8(ord("a") - ord("A"))
    )
    hashes = mix64(blocks[starts] & BYTE_PREFIX_MASKS[np.minimum(lengths, 8)])
    long_word_idx = np.flatnonzero(lengths > 8)
    tail_block_counts = (lengths[long_word_idx] - 1) // 8
    word_idx, block_idx = expand_ranges(tail_block_counts)
    word_idx = long_word_idx[word_idx]
    byte_offsets = 8 * (block_idx + 1)
    tail_blocks = (
        blocks[starts[word_idx] + byte_offsets]
        & BYTE_PREFIX_MASKS[np.minimum(lengths[word_idx] - byte_offsets, 8)]
    )
    tail_blocks = mix64(tail_blocks + byte_offsets.view(np.uint64) * GOLDEN_RATIO_64)
    hashes[long_word_idx] += np.add.reduceat(
        tail_blocks, lengths_to_offsets(tail_block_counts)[:-1]
    )
    return hashes + lengths.view(np.uint64), np.diff(np.searchsorted(starts, offsets))
