"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from syncgauge.llm.crowds import find_cores
from syncgauge.llm.minhash import Similarity
from syncgauge.llm.near_copies import drop_near_copies, near_copies
from syncgauge.llm.texts import Texts
from syncgauge.llm.tiles import crowded_tiles
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    read_sample_texts,
    with_conflicting_columns,
)
from tests.tables import make_df


def brute_force_clusters(texts: list[str | None]) -> list[tuple[int, int, int]]:
    shingle_sets = []
    for text in texts:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        shingle_sets.append(
            {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}
        )
    cluster_ids, link_counts = list(range(len(texts))), [0] * len(texts)
    for left, right in combinations(range(len(texts)), 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and 5 * overlap >= 4 * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            link_counts[left], link_counts[right] = (
                link_counts[left] + 1,
                link_counts[right] + 1,
            )
            min_id, max_id = sorted([cluster_ids[left], cluster_ids[right]])
            cluster_ids = [
                min_id if cluster_id == max_id else cluster_id
                for cluster_id in cluster_ids
            ]
    return list(zip(range(len(texts)), cluster_ids, link_counts))


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


def test_clusters_and_link_counts_match_brute_force_across_tiles(spark):
    base_words = prose(600, 1).split()
    long_text = prose(30_000, 2)
    variants = [
        apply_random_edits(prose(200, 3), 1 + seed % 4, seed) for seed in range(70)
    ]
    # Each text in the chain is similar only to its neighbours.
    chain = [" ".join(base_words[start : start + 150]) for start in range(0, 200, 12)]
    # Two pairs sharing 80 and 79 of the longer text's 100 shingles.
    borderline = [prose(104, 4), prose(84, 4), prose(104, 5), prose(83, 5)]
    texts = [
        *read_sample_texts().values(),
        *variants,
        *variants[:9],
        *chain,
        *borderline,
        *EDGE_CASE_TEXTS * 2,
    ]
    texts += [long_text, apply_random_edits(long_text, 300, 6), variants[0].upper()]
    expected = brute_force_clusters(texts)
    assert 20 < max(link_count for *_, link_count in expected) < len(variants) + 10
    assert_same_rows(near_copies(documents(spark, texts), block_documents=16), expected)


@pytest.mark.parametrize("count_links", [True, False])
def test_dense_clusters_have_no_missing_or_double_counted_links(spark, count_links):
    original, passage = prose(400, 10), prose(300, 11)
    # Edit counts range from well inside a cluster core to too many to meet the similarity threshold.
    copies = [apply_random_edits(original, 1 + seed % 11, seed) for seed in range(90)]
    variant = apply_random_edits(original, 6, 100)
    variant_copies = [apply_random_edits(variant, 1, seed) for seed in range(101, 141)]
    passage_texts = [
        f"{passage} {prose(10 + 2 * seed, 200 + seed)}" for seed in range(80)
    ]
    passage_copies = [
        apply_random_edits(text, 1, seed)
        for seed, text in enumerate(passage_texts[::8])
    ]
    texts = [
        *copies,
        *copies[:5],
        *variant_copies,
        *passage_texts,
        *passage_copies,
        *passage_texts[-2:],
        original,
    ]
    result_df = near_copies(
        documents(spark, texts), block_documents=12, count_links=count_links
    )
    assert_same_rows(
        result_df,
        [row if count_links else row[:2] for row in brute_force_clusters(texts)],
    )


def test_near_duplicates_and_shared_passages_avoid_all_pairs_comparison(
    spark, monkeypatch
):
    tile_row_counts = []

    def spy_crowded_tiles(members_df):
        tiles_df = crowded_tiles(members_df)
        tile_row_counts.append(tiles_df.count())
        return tiles_df

    monkeypatch.setattr("syncgauge.llm.near_copies.crowded_tiles", spy_crowded_tiles)
    original = prose(300, 12)
    passage = prose(200, 13)
    group_size = 1000
    texts = [apply_random_edits(original, 1, seed) for seed in range(group_size)]
    texts += [f"{passage} {prose(80, 100 + seed)}" for seed in range(group_size)]
    expected = [
        (i, 0, group_size - 1) if i < group_size else (i, i, 0)
        for i in range(2 * group_size)
    ]
    assert_same_rows(near_copies(documents(spark, texts), block_documents=50), expected)
    # Comparing all pairs of blocks would produce several hundred rows per document.
    assert tile_row_counts[0] < group_size


def test_core_membership_and_exclusion_at_threshold_boundaries(spark):
    def collect_cores(mutual: bool) -> dict:
        return dict(find_cores(candidates_df, Similarity(), mutual).collect())

    # The pivot has 100 shingles. The other texts drop 10, 11, 20 or 21 of them, or add 25 or 26.
    texts = [prose(104 - missing, 14) for missing in (0, 10, 11, 20, 21)]
    texts += [f"{texts[0]} {prose(extra, extra)}" for extra in (25, 26)]
    rows = [(doc_id, 0, doc_id == 0, text) for doc_id, text in enumerate(texts)]
    candidates_df = make_df(
        spark, "doc_id bigint, pivot bigint, is_pivot boolean, text string", rows
    )
    assert collect_cores(mutual=True) == {
        0: 0,
        1: 0,
        2: None,
        3: None,
        4: None,
        5: None,
    }
    assert collect_cores(mutual=False) == {0: 0, 1: 0, 2: 0, 3: 0, 4: None, 5: 0}


def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs():
    config = Similarity()

    def count_retained_pairs(shared_words: int) -> int:
        texts = [
            prose(num_words, seed)
            for seed in range(500)
            for num_words in (104, shared_words)
        ]
        signatures = config.signatures(config.shingle_sets(Texts.of(pa.array(texts))))
        pairs = np.arange(1000).reshape(-1, 2).T
        estimated_jaccard = (signatures[pairs[0]] == signatures[pairs[1]]).mean(axis=1)
        jaccard = (shared_words - 4) / 100
        assert estimated_jaccard.mean() == pytest.approx(jaccard, abs=0.01)
        assert estimated_jaccard.var() == pytest.approx(
            jaccard * (1 - jaccard) / 200, rel=0.25
        )
        return config.prune(signatures, pairs, 0, config.least_matches()).shape[1]

    assert (count_retained_pairs(84), count_retained_pairs(44)) == (500, 0)


def test_handles_null_ids_duplicate_rows_and_conflicting_columns(spark):
    text = prose(300, 7)
    rows = [
        (None, text),
        (1, text),
        (1, text),
        *[(2, apply_random_edits(text, 1, 8))] * 2,
        (3, None),
        (4, ""),
    ]
    df = with_conflicting_columns(documents(spark, rows))
    expected = [(None, None, 0), (1, 1, 1), (2, 1, 1), (3, 3, 0), (4, 4, 0)]
    assert_same_rows(near_copies(df), expected)
    deduplicated_df = drop_near_copies(df)
    assert deduplicated_df.columns == df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id"), [(None,), (1,), (1,), (3,), (4,)]
    )


def test_empty_input_returns_no_rows(spark):
    assert near_copies(documents(spark, [])).collect() == []
