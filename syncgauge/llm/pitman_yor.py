"""Train a hierarchical Pitman-Yor language model (Teh, 2006) by distributed Gibbs sampling.

In Chinese restaurant process terms, every context word has a restaurant whose customers are the
tokens that follow it. Each of its tables sends a customer to the *root* restaurant shared by all
contexts, whose base distribution is uniform over the vocabulary plus one unknown word.

A sweep resamples the contexts block by block and then the root stripe by stripe (see `bigrams`). As
in other distributed samplers (Newman et al., 2009), the contexts use the root state from the
previous sweep. Every draw is seeded by its sweep and partition, so task retries are deterministic.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from syncgauge.llm.bigrams import (
    BigramCounts,
    count_bigrams,
    replicate_to_block_columns,
    replicate_to_block_rows,
)
from syncgauge.llm.blobs import (
    BLOB_SCHEMA,
    Columns,
    build_blob_batch,
    reduce_blobs_by_key,
    pack,
)
from syncgauge.llm.corpus import save_stage
from syncgauge.llm.seating import Prior

# Bytes of text per block. Processing a block takes about six times as much memory.
DEFAULT_BLOCK_BYTES = 24 * 2**20

# Each kind of draw uses a separate random stream.
_CONTEXT_OPENNESS, _CONTEXT_TABLES, _ROOT_OPENNESS, _ROOT_TABLES = range(4)


@dataclass(frozen=True)
class SamplerConfig:
    """The priors, the number of burn-in sweeps, and the number of sweeps kept as samples."""

    context_prior: Prior = Prior(discount=0.85, strength=10.0)
    root_prior: Prior = Prior(discount=0.6, strength=100.0)
    burn_in: int = 3
    samples: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if self.burn_in < 0 or self.samples < 1:
            raise ValueError(
                "the burn-in cannot be negative, and one sample is the least"
            )

    def random(
        self, sweep: int, stream: int, partition: int = 0
    ) -> np.random.Generator:
        return np.random.default_rng([self.seed, sweep, stream, partition])


@dataclass(frozen=True)
class RootRestaurant:
    """The root restaurant's customer and table totals, and its uniform base probability."""

    prior: Prior
    customers: int
    tables: int
    uniform: float

    def predict(self, customers: np.ndarray, tables: np.ndarray) -> np.ndarray:
        return self.prior.predict(
            customers, tables, self.customers, self.tables, self.uniform
        )


@dataclass(frozen=True)
class SeatingState:
    """The sampler state after one sweep, stored as blobs aligned with the bigram counts.

    `pairs` holds the table count per bigram, `contexts` the total table count per context, and
    `words` each word's customer and table counts in the root.
    """

    pairs: DataFrame
    contexts: DataFrame
    words: DataFrame
    root: RootRestaurant


@dataclass(frozen=True)
class LanguageModel:
    """The bigram counts of the training texts and the seatings sampled from the posterior."""

    counts: BigramCounts
    context_prior: Prior
    seatings: tuple[SeatingState, ...]


def train_language_model(
    documents: DataFrame,
    sampler: SamplerConfig = SamplerConfig(),
    block_bytes: int = DEFAULT_BLOCK_BYTES,
) -> LanguageModel:
    """Train a language model on the `text` column.

    A null text contributes only an end-of-text token, duplicate rows count each time, and other
    columns are ignored. A model trained on empty input assigns probability 1 to the unknown word.
    """
    counts = count_bigrams(documents, block_bytes)
    seatings = [None]
    for sweep in range(sampler.burn_in + sampler.samples):
        seatings.append(_run_gibbs_sweep(counts, sampler, sweep, seatings[-1]))
    return LanguageModel(
        counts, sampler.context_prior, tuple(seatings[-sampler.samples :])
    )


def _run_gibbs_sweep(
    counts: BigramCounts,
    sampler: SamplerConfig,
    sweep: int,
    previous: SeatingState | None,
) -> SeatingState:
    stripes = counts.stripes
    vocabulary = counts.vocabulary
    uniform_prob = 1 / (counts.distinct_tokens + 1)
    if previous:
        root = previous.root
        sides = {"tables": replicate_to_block_rows(previous.contexts, stripes)}
        sides["root"] = replicate_to_block_columns(previous.words, stripes)
    else:
        root = RootRestaurant(
            sampler.root_prior, counts.tokens, counts.distinct_tokens, uniform_prob
        )
        sides = {
            "contexts": replicate_to_block_rows(vocabulary, stripes),
            "words": replicate_to_block_columns(vocabulary, stripes),
        }

    resample = partial(_resample_block, sampler, sweep, stripes, root)
    blocks = reduce_blobs_by_key(
        counts.pairs,
        resample,
        f"{BLOB_SCHEMA}, of_contexts binary, of_words binary",
        sides,
    )
    if sweep >= sampler.burn_in:
        blocks = save_stage(blocks)

    # Offset the root keys by `stripes` so that context sums and root sums share one shuffle.
    key = F.col("key")
    context_sums = F.struct(
        F.floor(key / stripes).alias("key"), F.col("of_contexts").alias("blob")
    )
    root_sums = F.struct(
        (stripes + key % stripes).alias("key"), F.col("of_words").alias("blob")
    )
    partial_sums = blocks.select(F.inline(F.array(context_sums, root_sums)))
    resample = partial(_resample_stripe, sampler, sweep, stripes, root)
    totals = save_stage(
        reduce_blobs_by_key(
            partial_sums, resample, f"{BLOB_SCHEMA}, customers long, tables long"
        )
    )

    words = totals.filter(key >= stripes).withColumn("key", key - stripes)
    customers, tables = words.agg(F.sum("customers"), F.sum("tables")).first()
    root = RootRestaurant(root.prior, customers or 0, tables or 0, uniform_prob)
    return SeatingState(blocks, totals.filter(key < stripes), words, root)


def _resample_block(
    sampler: SamplerConfig,
    sweep: int,
    stripes: int,
    root: RootRestaurant,
    block: int,
    sides: dict[str, Columns],
    blobs: Iterator[Columns],
) -> Iterator[pa.RecordBatch]:
    """Sample the table counts of a block's bigrams, and sum them by context and by word."""
    if sweep:
        context_tables = sides["tables"][0]
        parent_probs = root.predict(*sides["root"])
    else:
        # Initial state: one table per token, and one root table per word.
        context_tables = sides["contexts"][1]
        parent_probs = root.predict(sides["words"][1], 1)
    pair_deltas, customers = next(blobs)
    context_idx, word_idx = np.divmod(np.cumsum(pair_deltas), len(parent_probs))

    # Blocks in the same row share their restaurants, so they all draw the same values here.
    prior = sampler.context_prior
    block_row = block // stripes
    new_table_weights = prior.draw_openness(
        context_tables, sampler.random(sweep, _CONTEXT_OPENNESS, block_row)
    )
    weights = new_table_weights[context_idx] * parent_probs[word_idx]
    tables = prior.draw_tables(
        customers, weights, sampler.random(sweep, _CONTEXT_TABLES, block)
    )
    yield pa.record_batch(
        {
            "key": [block],
            "blob": [pack(tables)],
            "of_contexts": [
                pack(np.bincount(context_idx, tables, len(new_table_weights)))
            ],
            "of_words": [pack(np.bincount(word_idx, tables, len(parent_probs)))],
        }
    )


def _resample_stripe(
    sampler: SamplerConfig,
    sweep: int,
    stripes: int,
    root: RootRestaurant,
    key: int,
    _: dict,
    blobs: Iterator[Columns],
) -> Iterator[pa.RecordBatch]:
    """Sum a stripe's table counts and, for a word stripe, resample its tables in the root."""
    table_sums = sum(blob[0] for blob in blobs)
    if key < stripes:
        yield build_blob_batch({key: pack(table_sums)}, customers=0, tables=0)
        return
    new_table_weight = root.prior.draw_openness(
        root.tables, sampler.random(sweep, _ROOT_OPENNESS)
    )
    weights = np.full(len(table_sums), new_table_weight * root.uniform)
    root_tables = root.prior.draw_tables(
        table_sums, weights, sampler.random(sweep, _ROOT_TABLES, key)
    )
    yield build_blob_batch(
        {key: pack(table_sums, root_tables)},
        customers=table_sums.sum(),
        tables=root_tables.sum(),
    )
