"""Unigram and bigram counts of a corpus, partitioned into a grid of blocks.

The vocabulary is hash-partitioned into *stripes*. Bigrams whose first word, the *context*, is in
stripe i and whose second word is in stripe j form *block* (i, j). A task processing a block needs
only those two stripes, so the vocabulary is never broadcast, and the bigrams of even the most
frequent word are spread over a whole row of blocks.

Words are identified by a 64-bit hash. With a billion distinct words, the probability of any hash
collision is 3%.
"""

import json
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from syncgauge.llm.arrays import mix64, group_indices_by_key, flag_run_starts
from syncgauge.llm.blobs import (
    BLOB_SCHEMA,
    Columns,
    Route,
    build_blob_batch,
    reduce_blobs_by_key,
    pack,
)
from syncgauge.llm.corpus import (
    materialize_if_shuffled,
    save_stage,
    count_text_bytes,
    to_utf8_bytes,
)
from syncgauge.llm.texts import Texts, iter_text_batches, hash_words

# End-of-text token. It also serves as the context of a text's first token.
END_TOKEN = 0

BATCH_BYTES = 16 * 2**20
_MAX_BUFFERED_ENTRIES = 2_000_000
_RELAYED_AT_ONCE = 1_000_000

# Above this many stripes, bigrams are shuffled in two hops: to their grid row, then their block.
MAX_DIRECT_STRIPES = 48


@dataclass(frozen=True)
class BlockPartitioner:
    """Routes bigrams to their blocks, which can be replicated to mitigate skew.

    Each block has `usual` replicas unless `busy` overrides its count. A shuffled blob holds its
    batch id, one value per bigram, and the dictionary-encoded bigrams: the distinct contexts, the
    distinct words, and each bigram's index into both.
    """

    stripes: int
    usual: int = 1
    busy: dict[int, int] = field(default_factory=dict)

    def split(
        self, contexts: np.ndarray, words: np.ndarray, name: np.ndarray, hop: int = 0
    ) -> Iterator[tuple[int, np.ndarray, Columns]]:
        """Yield each shuffle key for this hop with its bigrams' indices and dictionary encoding.

        `name` is the batch id, which is used to salt the keys.
        """
        grid_size, salt = self.stripes, int(name[0])
        route = (
            Route(grid_size, 2)
            if grid_size > MAX_DIRECT_STRIPES
            else Route(grid_size**2, 1)
        )
        blocks = (contexts % grid_size).astype(np.int32) * grid_size + (
            words % grid_size
        ).astype(np.int32)
        for key, indices in group_indices_by_key(route.stops(hop, blocks, salt)):
            if hop == route.hops - 1:
                key += salt % self.busy.get(key, self.usual) * grid_size**2
            unique_contexts, context_idx = np.unique(
                contexts[indices], return_inverse=True
            )
            unique_words, word_idx = np.unique(words[indices], return_inverse=True)
            yield key, indices, [unique_contexts, unique_words, context_idx, word_idx]

    def delivered(self, first_hop_df: DataFrame) -> DataFrame:
        """Return the blobs from the first `split` keyed by block, running a second hop if needed."""
        return (
            reduce_blobs_by_key(first_hop_df, self._relay, BLOB_SCHEMA)
            if self.stripes > MAX_DIRECT_STRIPES
            else first_hop_df
        )

    def replicated(self, blocks_df: DataFrame) -> DataFrame:
        """Copy each block's blob to the keys of all its replicas."""
        num_replicas = F.lit(self.usual)
        num_blocks = self.stripes**2
        if self.busy:
            overrides = F.from_json(F.lit(json.dumps(self.busy)), "map<string, long>")
            num_replicas = F.coalesce(
                F.try_element_at(overrides, F.col("key").cast("string")), num_replicas
            )
        keys = F.sequence(
            F.col("key"), num_replicas.cast("long") * num_blocks - 1, F.lit(num_blocks)
        )
        return blocks_df.select(F.explode(keys).alias("key"), "blob")

    def _relay(
        self, _: int, __: dict, blobs: Iterator[Columns]
    ) -> Iterator[pa.RecordBatch]:
        for first_blob in blobs:
            buffer, size = [], 0
            for batch_id, values, contexts, words, context_idx, word_idx in chain(
                [first_blob], blobs
            ):
                buffer.append(
                    (batch_id, values, contexts[context_idx], words[word_idx])
                )
                if (size := size + len(values)) >= _RELAYED_AT_ONCE:
                    break
            batch_ids, values, contexts, words = map(np.concatenate, zip(*buffer))
            batch_id = compute_batch_id(np.append(batch_ids, contexts[0]))
            parts = self.split(contexts, words, batch_id, hop=1)
            yield build_blob_batch(
                {
                    key: pack(batch_id, values[indices], *encoded)
                    for key, indices, encoded in parts
                }
            )


@dataclass(frozen=True)
class BigramCounts:
    """Materialized count blobs, keyed by stripe and by block (i * stripes + j).

    A `vocabulary` blob holds a stripe's sorted word hashes and their counts. A `pairs` blob holds
    a block's sorted, delta-encoded bigram ids (context index * size of stripe j + word index) and
    their counts, which sum to the `tokens` column.
    """

    stripes: int
    tokens: int
    distinct_tokens: int
    vocabulary: DataFrame
    pairs: DataFrame


def count_bigrams(documents_df: DataFrame, block_bytes: int) -> BigramCounts:
    """Count all unigrams and bigrams, using about one block per `block_bytes` of text."""
    texts_df = materialize_if_shuffled(
        documents_df.select(to_utf8_bytes().alias("text"))
    )
    stripes = math.isqrt(count_text_bytes(texts_df) // block_bytes) + 1
    counts_schema = f"{BLOB_SCHEMA}, tokens long, size long"

    word_counts_df = texts_df.mapInArrow(
        partial(_map_word_counts, stripes), BLOB_SCHEMA
    )
    vocab_df = save_stage(
        reduce_blobs_by_key(word_counts_df, _reduce_word_counts, counts_schema)
    )
    num_tokens, vocab_size = vocab_df.agg(F.sum("tokens"), F.sum("size")).first()

    sides = {
        "contexts": replicate_to_block_rows(vocab_df, stripes),
        "words": replicate_to_block_columns(vocab_df, stripes),
    }
    grid = BlockPartitioner(stripes)
    bigrams_df = grid.delivered(
        texts_df.mapInArrow(partial(_map_bigram_counts, grid), BLOB_SCHEMA)
    )
    bigrams_df = save_stage(
        reduce_blobs_by_key(bigrams_df, _reduce_bigram_counts, counts_schema, sides)
    )
    return BigramCounts(stripes, num_tokens or 0, vocab_size or 0, vocab_df, bigrams_df)


def replicate_to_block_rows(
    stripes_df: DataFrame, stripes: int, blob: str = "blob"
) -> DataFrame:
    """Copy each stripe's blob to every block whose contexts are in that stripe."""
    first_block = F.col("key") * stripes
    blocks = F.sequence(first_block, first_block + (stripes - 1))
    return stripes_df.select(F.explode(blocks).alias("key"), F.col(blob).alias("blob"))


def replicate_to_block_columns(
    stripes_df: DataFrame, stripes: int, blob: str = "blob"
) -> DataFrame:
    """Copy each stripe's blob to every block whose second words are in that stripe."""
    blocks = F.sequence(F.col("key"), F.lit(stripes**2 - 1), F.lit(stripes))
    return stripes_df.select(F.explode(blocks).alias("key"), F.col(blob).alias("blob"))


def hash_tokens(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return all token hashes and the token count of each text, including its `END_TOKEN`.

    Rolling the hashes by one gives each token's context.
    """
    hashes, words_per_text = hash_words(texts)
    return np.insert(hashes, np.cumsum(words_per_text), END_TOKEN), words_per_text + 1


def compute_batch_id(contents: np.ndarray) -> np.ndarray:
    """Hash a batch's contents to a non-negative id, returned as a one-element array."""
    return (mix64(contents).sum(keepdims=True) >> 1).view(np.int64)


def _map_word_counts(
    stripes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for _, texts in iter_text_batches(batches, BATCH_BYTES):
        keys, counts = np.unique(hash_tokens(texts)[0], return_counts=True)
        by_stripe = group_indices_by_key(keys % stripes)
        yield build_blob_batch(
            {
                stripe: pack(keys[indices], counts[indices])
                for stripe, indices in by_stripe
            }
        )


def _reduce_word_counts(
    stripe: int, _: dict, blobs: Iterator[Columns]
) -> Iterator[pa.RecordBatch]:
    keys, counts = _sum_counts_by_key(blobs)
    yield build_blob_batch(
        {stripe: pack(keys, counts)}, tokens=counts.sum(), size=len(keys)
    )


def _map_bigram_counts(
    grid: BlockPartitioner, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for _, texts in iter_text_batches(batches, BATCH_BYTES):
        tokens, lengths = hash_tokens(texts)
        batch_id = compute_batch_id(tokens[np.cumsum(lengths) - lengths])
        blobs = {}
        for key, _, encoded in grid.split(np.roll(tokens, 1), tokens, batch_id):
            contexts, words, context_idx, word_idx = encoded
            bigrams, counts = np.unique(
                context_idx << 32 | word_idx, return_counts=True
            )
            blobs[key] = pack(
                batch_id, counts, contexts, words, bigrams >> 32, bigrams & 0xFFFFFFFF
            )
        yield build_blob_batch(blobs)


def _reduce_bigram_counts(
    block: int, sides: dict[str, Columns], blobs: Iterator[Columns]
) -> Iterator[pa.RecordBatch]:
    context_vocab = sides["contexts"][0]
    word_vocab = sides["words"][0]

    def assign_bigram_ids(blob: Columns) -> Columns:
        _, counts, contexts, words, context_idx, word_idx = blob
        row_offsets = np.searchsorted(context_vocab, contexts) * len(word_vocab)
        return [
            row_offsets[context_idx] + np.searchsorted(word_vocab, words)[word_idx],
            counts,
        ]

    bigram_ids, counts = _sum_counts_by_key(map(assign_bigram_ids, blobs))
    blob = pack(np.diff(bigram_ids, prepend=0), counts)
    yield build_blob_batch({block: blob}, tokens=counts.sum(), size=len(bigram_ids))


def _sum_counts_by_key(partial_counts: Iterable[Columns]) -> Columns:
    """Sum (keys, counts) by key. Memory scales with the distinct keys, not the number of inputs."""

    def merge_buffer(buffer: list[Columns]) -> Columns:
        keys, counts = map(np.concatenate, zip(*buffer))
        buffer.clear()
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]
        run_starts = np.flatnonzero(flag_run_starts(keys))
        return [keys[run_starts], np.add.reduceat(counts, run_starts)]

    buffer, size, limit = [], 0, _MAX_BUFFERED_ENTRIES
    for part in partial_counts:
        buffer.append(part)
        size += len(part[0])
        if size > limit:
            buffer = [merge_buffer(buffer)]
            size = len(buffer[0][0])
            limit = max(limit, 2 * size)
    return merge_buffer(buffer)
