"""Distributed scoring of texts with a Pitman-Yor model that is too large for a single machine.

Tokens are shuffled to the model's blocks, and each block returns a partial sum per document. A
token's probability is the mean of its predictive probabilities under all sampled seatings.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from syncgauge.llm.arrays import flag_run_starts
from syncgauge.llm.bigrams import (
    BATCH_BYTES,
    BlockPartitioner,
    compute_batch_id,
    replicate_to_block_columns,
    replicate_to_block_rows,
    hash_tokens,
)
from syncgauge.llm.blobs import (
    BLOB_SCHEMA,
    Columns,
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
from syncgauge.llm.pitman_yor import (
    DEFAULT_BLOCK_BYTES,
    LanguageModel,
    RootRestaurant,
    train_language_model,
)
from syncgauge.llm.seating import Prior
from syncgauge.llm.texts import iter_text_batches

FOLDS, HELD_OUT_FOLD = 7, 2

# Scores are shuffled as fixed-point integers in this unit, so sums do not depend on row order.
_SCORE_UNIT = 2.0**-28

_NULL_ID = -(2**63)
_SUM_COLUMNS = ["n_tokens", "n_known", "base_score", "score"]


def score_documents(
    model: LanguageModel, documents: DataFrame, block_bytes: int = DEFAULT_BLOCK_BYTES
) -> DataFrame:
    """Compute `n_tokens`, `n_known`, `base_score`, `score` and `perplexity` per `doc_id`.

    Tokens are the words, with A-Z lower-cased, plus an end-of-text token; a null or empty text has
    only that token. `score` is the log10 probability of the text under the model, and `base_score`
    the same under a unigram model with add-one smoothing. Rows that share an id, including null,
    are scored as one document, so duplicate rows count each time. Long texts are not truncated,
    other columns are ignored, and empty input returns no rows.
    """
    counts = model.counts
    stripes = model.counts.stripes
    texts = materialize_if_shuffled(select_id_and_bytes(documents))
    texts = texts.withColumn("doc_id", F.coalesce("doc_id", F.lit(_NULL_ID)))
    grid = _plan_replicas(model, count_text_bytes(texts) / block_bytes)

    sides = {
        "contexts": replicate_to_block_rows(counts.vocabulary, stripes),
        "words": replicate_to_block_columns(counts.vocabulary, stripes),
        "pairs": counts.pairs,
    }
    for sample, seating in enumerate(model.seatings):
        sides[f"contexts {sample}"] = replicate_to_block_rows(seating.contexts, stripes)
        sides[f"words {sample}"] = replicate_to_block_columns(seating.words, stripes)
        sides[f"pairs {sample}"] = seating.pairs
    sides = {name: grid.replicated(blobs) for name, blobs in sides.items()}

    tokens = grid.delivered(
        texts.mapInArrow(partial(_map_tokens_to_blocks, grid), BLOB_SCHEMA)
    )
    roots = [seating.root for seating in model.seatings]
    score_fn = partial(_score_block, model.context_prior, roots, counts.tokens)
    partial_scores = reduce_blobs_by_key(tokens, score_fn, BLOB_SCHEMA, sides)
    schema = ", ".join(f"{name} long" for name in ["doc_id", *_SUM_COLUMNS])
    grouped = reduce_blobs_by_key(partial_scores, _sum_partial_scores, schema).groupBy(
        "doc_id"
    )
    return (
        save_stage(grouped.agg(*(F.sum(name).alias(name) for name in _SUM_COLUMNS)))
        .withColumn("doc_id", F.nullif("doc_id", F.lit(_NULL_ID)))
        .withColumns(
            {name: F.col(name) * _SCORE_UNIT for name in ("base_score", "score")}
        )
        .withColumn(
            "perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens"))
        )
    )


def held_out(id_col: str = "doc_id") -> Column:
    """Return whether a document is in the held-out test fold, which is excluded from training."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % FOLDS == HELD_OUT_FOLD


def _plan_replicas(model: LanguageModel, tasks: float) -> BlockPartitioner:
    """Plan replicas for the blocks expected to receive more than twice the target load per task.

    Load is estimated from the training texts. A block is overloaded when it holds a very frequent
    word or bigram, or when the model is small relative to the texts being scored.
    """
    num_blocks = model.counts.stripes**2
    num_tokens = max(model.counts.tokens, 1)
    default_replicas = max(math.ceil(tasks / num_blocks / 2), 1)
    replicas = F.ceil(F.col("tokens") / num_tokens * tasks / 2)
    hot_blocks = (
        model.counts.pairs.filter(replicas > default_replicas)
        .select("key", replicas)
        .collect()
    )
    return BlockPartitioner(model.counts.stripes, default_replicas, dict(hot_blocks))


def _map_tokens_to_blocks(
    grid: BlockPartitioner, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Partition tokens by block, with document ids and the batch id that regroups their sums."""
    for batch, texts in iter_text_batches(batches, BATCH_BYTES):
        doc_ids = batch["doc_id"].to_numpy()
        tokens, lengths = hash_tokens(texts)
        batch_id = compute_batch_id(doc_ids)
        doc_ends = np.cumsum(lengths)
        blobs = {}
        for key, positions, encoded in grid.split(np.roll(tokens, 1), tokens, batch_id):
            tokens_per_doc = np.diff(np.searchsorted(positions, doc_ends), prepend=0)
            blobs[key] = pack(batch_id, np.repeat(doc_ids, tokens_per_doc), *encoded)
        yield build_blob_batch(blobs)


def _score_block(
    prior: Prior,
    roots: Sequence[RootRestaurant],
    training_tokens: int,
    _: int,
    sides: dict[str, Columns],
    blobs: Iterator[Columns],
) -> Iterator[pa.RecordBatch]:
    def pop_lookup(
        name: str, num_columns: int
    ) -> tuple[np.ndarray, np.ndarray, list[Columns]]:
        """Pop the keys, counts and per-sample counts. Index -1 holds zeros for unknown keys."""
        empty = [np.zeros(0, np.int64)]
        keys, counts = sides.pop(name, 2 * empty)
        samples = (
            sides.pop(f"{name} {n}", num_columns * empty) for n in range(len(roots))
        )
        return (
            keys,
            _append_zero_sentinel(counts),
            [list(map(_append_zero_sentinel, sample)) for sample in samples],
        )

    context_keys, context_customers, context_tables = pop_lookup("contexts", 1)
    word_keys, word_counts, root_samples = pop_lookup("words", 2)
    pair_keys, pair_customers, pair_tables = pop_lookup("pairs", 1)
    np.cumsum(pair_keys, out=pair_keys)

    for batch_id, doc_ids, contexts, words, context_codes, word_codes in blobs:
        contexts, words = _lookup_indices(context_keys, contexts), _lookup_indices(
            word_keys, words
        )
        context_idx = contexts[context_codes]
        word_idx = words[word_codes]
        encoded_pairs = np.where(
            (context_idx < 0) | (word_idx < 0),
            -1,
            context_idx * len(word_keys) + word_idx,
        )
        unique_pairs, pair_codes = np.unique(encoded_pairs, return_inverse=True)
        pair_idx = _lookup_indices(pair_keys, unique_pairs)[pair_codes]

        customers, total_customers, prob_sum = (
            pair_customers[pair_idx],
            context_customers[context_idx],
            0,
        )
        for root, root_counts, (tables,), (total_tables,) in zip(
            roots, root_samples, pair_tables, context_tables
        ):
            parent_probs = root.predict(*(column[words] for column in root_counts))[
                word_codes
            ]
            prob_sum += prior.predict(
                customers,
                tables[pair_idx],
                total_customers,
                total_tables[context_idx],
                parent_probs,
            )
        unigram_probs = (word_counts[words] + 1.0) / (
            training_tokens + 1 / roots[0].uniform
        )

        doc_starts = np.flatnonzero(flag_run_starts(doc_ids))
        id_deltas = np.diff(doc_ids[doc_starts], prepend=0)
        n_tokens = np.diff(doc_starts, append=len(doc_ids))
        n_known = np.add.reduceat(word_idx >= 0, doc_starts, dtype=np.int64)
        scores = [
            np.rint(np.add.reduceat(log_probs, doc_starts) / _SCORE_UNIT)
            for log_probs in (
                np.log10(unigram_probs)[word_codes],
                np.log10(prob_sum / len(roots)),
            )
        ]
        yield build_blob_batch(
            {int(batch_id[0]): pack(id_deltas, n_tokens, n_known, *scores)}
        )


def _append_zero_sentinel(counts: np.ndarray) -> np.ndarray:
    """Append a zero to the counts and downcast them to the smallest dtype that fits."""
    return np.append(counts, 0).astype(np.min_scalar_type(counts.max(initial=0)))


def _lookup_indices(sorted_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the index of each key in `sorted_keys`, or -1 if it is missing."""
    indices = np.searchsorted(sorted_keys, keys)
    found = indices < len(sorted_keys)
    found[found] = sorted_keys[indices[found]] == keys[found]
    return np.where(found, indices, -1)


def _sum_partial_scores(
    _: int, __: dict, blobs: Iterator[Columns]
) -> Iterator[pa.RecordBatch]:
    partial_scores = ([np.cumsum(id_deltas), *metrics] for id_deltas, *metrics in blobs)
    doc_ids, *metrics = map(np.concatenate, zip(*partial_scores))
    doc_ids, doc_idx = np.unique(doc_ids, return_inverse=True)
    sums = np.zeros((len(metrics), len(doc_ids)), np.int64)
    for total, metric in zip(sums, metrics):
        np.add.at(total, doc_idx, metric)
    yield pa.record_batch([doc_ids, *sums], names=["doc_id", *_SUM_COLUMNS])


def run_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on the six of seven folds that are not held out, then score every document."""
    documents = read_documents(spark, data_dir)
    model = train_language_model(documents.filter(~held_out()))
    return score_documents(model, documents).select(
        "doc_id",
        held_out().alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.counts.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )
