"""Test the language model's sampling, token counts and predictions on held-out texts."""

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from syncgauge.llm import bigrams, perplexity
from syncgauge.llm.bigrams import hash_tokens
from syncgauge.llm.blobs import unpack
from syncgauge.llm.perplexity import run_perplexity, score_documents
from syncgauge.llm.pitman_yor import SamplerConfig, train_language_model
from syncgauge.llm.seating import Prior, log_stirling
from syncgauge.llm.texts import Texts
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    prose,
    with_conflicting_columns,
    write_documents,
)

SHORT_CHAIN_SAMPLER = SamplerConfig(burn_in=0, samples=2)
WORDS = [f"w{n}" for n in range(30)]


def tokens(text: str | None) -> list[bytes]:
    return [*re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower()), b" end"]


def walk(seed: int, length: int = 60) -> str:
    """Generate a random-walk text in which each word has only two possible successors."""
    rng = random.Random(seed)
    index = seed % len(WORDS)
    words = []
    for _ in range(length):
        words.append(WORDS[index := (7 * index + rng.choice([1, 2])) % len(WORDS)])
    return " ".join(words)


def exact_table_count_distribution(
    prior: Prior, customers: int, parent_prob: float
) -> np.ndarray:
    """Return the exact table count distribution for one dish in the Chinese restaurant process."""
    weights = Counter({0: 1.0})
    for seated in range(customers):
        previous_weights, weights = weights, Counter()
        for tables, weight in previous_weights.items():
            weights[tables] += weight * (seated - prior.discount * tables)
            weights[tables + 1] += (
                weight * (prior.strength + prior.discount * tables) * parent_prob
            )
    return (
        np.array([weights[tables] for tables in range(customers + 1)]) / weights.total()
    )


def test_gibbs_sampler_converges_to_chinese_restaurant_posterior():
    prior = Prior(0.7, 2.0)
    rng = np.random.default_rng(1)
    num_chains = 40_000
    customers = tables = np.full(num_chains, 8)
    for _ in range(15):
        tables = prior.draw_tables(
            customers, prior.draw_openness(tables, rng) * 0.3, rng
        )
    frequencies = np.bincount(tables, minlength=9) / num_chains
    assert frequencies == pytest.approx(
        exact_table_count_distribution(prior, 8, 0.3), abs=0.01
    )


@pytest.mark.parametrize("weight", [0.01, 2, 50, 400, 20_000])
@pytest.mark.parametrize("discount", [0.3, 0.85])
def test_sampled_table_counts_match_exact_distribution_for_many_customers(
    discount, weight
):
    table_counts = np.arange(601)
    log_weights = log_stirling(discount, 600)[600] + table_counts * math.log(weight)
    probs = np.exp(log_weights - np.logaddexp.reduce(log_weights))
    mean = probs @ table_counts
    customers = np.full(20_000, 600)
    weights = np.full(20_000, float(weight))
    samples = Prior(discount, 1).draw_tables(
        customers, weights, np.random.default_rng(2)
    )
    assert samples.mean() == pytest.approx(mean, rel=0.04)
    assert samples.std() == pytest.approx(
        math.sqrt(probs @ (table_counts - mean) ** 2), rel=0.1
    )


def test_report_matches_brute_force_counts_and_beats_unigram_baseline(spark, tmp_path):
    texts = [*map(walk, range(300)), *EDGE_CASE_TEXTS, prose(60_000, 1)]
    texts += map(prose, range(40), range(40))
    held_out = [
        zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in range(len(texts))
    ]
    texts[held_out.index(True)] += " Unheard-of w1 W2"
    counts = Counter(
        token
        for text, is_held_out in zip(texts, held_out)
        if not is_held_out
        for token in tokens(text)
    )
    rows = collect_by_id(run_perplexity(spark, write_documents(tmp_path, texts)))

    smoothed_total = counts.total() + len(counts) + 1
    for doc_id, text in enumerate(texts):
        token_counts = [counts[token] for token in tokens(text)]
        assert rows[doc_id][1:5] == (
            held_out[doc_id],
            len(token_counts),
            sum(map(bool, token_counts)),
            counts.total(),
        )
        unigram_score = sum(
            math.log10((count + 1) / smoothed_total) for count in token_counts
        )
        assert rows[doc_id].base_score == pytest.approx(unigram_score, abs=1e-6)
        assert -math.inf < rows[doc_id].score < 0
    held_out_rows = [rows[doc_id] for doc_id in range(300) if held_out[doc_id]]
    assert all(row.score > row.base_score for row in held_out_rows)
    assert 2 < np.median([row.perplexity for row in held_out_rows]) < 2.6


@pytest.fixture(scope="module")
def striped_model(spark):
    texts = [*map(walk, range(40)), "w1 w2 " * 1000]
    return train_language_model(
        documents(spark, texts), SHORT_CHAIN_SAMPLER, block_bytes=2500
    )


def dense_predictions(model) -> tuple[list[int], np.ndarray]:
    """Return the word keys and the mean bigram probability matrix (last column: unknown word)."""

    def unpack_by_key(blobs_df) -> dict:
        return {
            row.key: unpack(row.blob)
            for row in blobs_df.select("key", "blob").collect()
        }

    def concat_arrays(blobs_df) -> list[np.ndarray]:
        parts = [part for _, part in sorted(unpack_by_key(blobs_df).items())]
        return list(map(np.concatenate, zip(*parts)))

    keys, _ = concat_arrays(model.counts.vocabulary)
    stripe_ids = keys % model.counts.stripes
    pairs = unpack_by_key(model.counts.pairs)

    def to_dense_matrix(arrays_by_block: dict) -> np.ndarray:
        block_ids = np.add.outer(stripe_ids * model.counts.stripes, stripe_ids)
        dense = np.zeros(block_ids.shape)
        for block_id, (deltas, _) in pairs.items():
            dense.flat[np.flatnonzero(block_ids == block_id)[np.cumsum(deltas)]] = (
                arrays_by_block[block_id][-1]
            )
        return np.pad(dense, [(0, 0), (0, 1)])

    customers, samples = to_dense_matrix(pairs), []
    for seating in model.seatings:
        tables = to_dense_matrix(unpack_by_key(seating.pairs))
        root_counts = [np.append(counts, 0) for counts in concat_arrays(seating.words)]
        assert ((customers > 0) <= tables).all() and (tables <= customers).all()
        assert (tables.sum(0) == root_counts[0]).all()
        totals = customers.sum(1)[:, None], concat_arrays(seating.contexts)[0][:, None]
        parent_probs = seating.root.predict(*root_counts)
        samples.append(
            model.context_prior.predict(customers, tables, *totals, parent_probs)
        )
    assert (samples[0] != samples[1]).any()
    return keys.tolist(), np.mean(samples, axis=0)


def test_scores_match_normalized_distribution_across_blocks(spark, striped_model):
    assert striped_model.counts.stripes == 3
    keys, probs = dense_predictions(striped_model)
    assert probs.sum(axis=1) == pytest.approx(1)

    texts = [walk(77), " ".join(WORDS), ""]
    rows = collect_by_id(score_documents(striped_model, documents(spark, texts)))
    for doc_id, text in enumerate(texts):
        word_indices = list(map(keys.index, hash_tokens(Texts.of(pa.array([text])))[0]))
        expected = np.log10(probs[np.roll(word_indices, 1), word_indices]).sum()
        assert rows[doc_id].score == pytest.approx(expected)


def test_replicating_hot_blocks_preserves_scores(spark, striped_model):
    df = documents(spark, [*map(walk, range(100, 130)), "w1 w2 " * 3000])
    assert perplexity._plan_replicas(striped_model, tasks=12).busy
    scores_df = score_documents(striped_model, df.repartition(5), block_bytes=2000)
    assert_same_rows(scores_df, score_documents(striped_model, df))


def test_two_stage_bigram_shuffle_matches_direct_shuffle(
    spark, striped_model, monkeypatch
):
    df = documents(spark, [*map(walk, range(100, 130)), "w1 w2 " * 3000])

    def collect_counts_and_scores():
        pairs_df = bigrams.count_bigrams(df, block_bytes=4000).pairs
        scores_df = score_documents(striped_model, df, block_bytes=2000)
        return sorted(pairs_df.collect()), sorted(scores_df.collect())

    direct_result = collect_counts_and_scores()
    monkeypatch.setattr(bigrams, "MAX_DIRECT_STRIPES", 2)
    monkeypatch.setattr(bigrams, "_RELAYED_AT_ONCE", 300)
    assert collect_counts_and_scores() == direct_result


def test_handles_null_ids_duplicate_rows_and_conflicting_columns(spark, striped_model):
    rows = [(None, "w1 w2"), (1, "w1 w2"), (2, "w1 w2"), (2, "w1 w2"), (3, None)]
    scores = collect_by_id(
        score_documents(striped_model, with_conflicting_columns(documents(spark, rows)))
    )
    assert [scores[doc_id].n_tokens for doc_id in (None, 1, 2, 3)] == [3, 3, 6, 1]
    assert scores[None].score == scores[1].score == scores[2].score / 2


def test_training_and_scoring_handle_empty_input(spark):
    model = train_language_model(
        documents(spark, []), SamplerConfig(burn_in=0, samples=1)
    )
    assert score_documents(model, documents(spark, [])).collect() == []
    assert score_documents(model, documents(spark, ["a b"])).first()[1:] == (
        3,
        0,
        0,
        0,
        1,
    )
