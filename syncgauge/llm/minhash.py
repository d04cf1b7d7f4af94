"""Word shingling, MinHash signatures, and per-task pruning and verification of candidate pairs."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from syncgauge.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    lengths_to_offsets,
    flag_run_starts,
)
from syncgauge.llm.texts import Texts, hash_words

VALUE_BYTES = 2

# Signatures are compared this many bands at a time, and pairs are pruned after each step.
_BANDS_PER_STEP = 4

_SHINGLES_AT_ONCE = 512
_COLUMNS_AT_ONCE = 2**13
_PAIRS_AT_ONCE = 2**12
_SIMILARITY_GRID = np.linspace(0, 1, 4001)[1:-1]


@dataclass(frozen=True)
class Similarity:
    """Similarity threshold and MinHash LSH parameters for near-duplicate detection.

    Two texts become a candidate pair when all `band_values` MinHash values match in one of the
    `bands`. A pair is pruned when the posterior probability that it reaches the threshold falls
    below `tolerance`. With the defaults, the false negative rate is below one in a million at the
    threshold and negligible above it. A lower threshold needs more or shorter bands.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 40
    band_values: int = 5
    tolerance: float = 1e-8

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_values) < 1
        ):
            raise ValueError(
                "the threshold must lie in (0, 1], and all sizes be positive"
            )

    @property
    def values(self) -> int:
        return self.bands * self.band_values

    def shingle_sets(self, texts: Texts) -> list[np.ndarray]:
        """Return the sorted, distinct 64-bit shingle hashes of each text.

        A text with at least one but fewer than `shingle_words` words yields one short shingle.
        """
        word_hashes, word_counts = hash_words(texts)
        padding = self.shingle_words - 1
        padded = np.insert(
            word_hashes, np.repeat(np.cumsum(word_counts), padding), 0
        ).view(np.uint64)
        hashes = np.zeros(len(padded) - padding, np.uint64)
        for position in range(self.shingle_words):
            hashes = (
                hashes * GOLDEN_RATIO_64 + padded[position : position + len(hashes)]
            )
        hashes = mix64(hashes)
        shingle_counts = np.maximum(word_counts - padding, word_counts > 0).tolist()
        sets = (
            np.sort(hashes[start : start + n])
            for start, n in zip(
                lengths_to_offsets(word_counts + padding), shingle_counts
            )
        )
        return [shingles[flag_run_starts(shingles)] for shingles in sets]

    def signatures(self, sets: Sequence[np.ndarray]) -> np.ndarray:
        """Compute one row of 16-bit MinHash values per shingle set."""
        multipliers = mix64(np.arange(1, self.values + 1)).astype(np.uint32) | 1
        min_hashes = np.full((len(sets), self.values), 2**32 - 1, np.uint32)
        for row, shingles in zip(min_hashes, sets):
            odd_hashes = shingles.astype(np.uint32) | 1
            for start in range(0, len(odd_hashes), _SHINGLES_AT_ONCE):
                hashed = (
                    multipliers[:, None] * odd_hashes[start : start + _SHINGLES_AT_ONCE]
                )
                np.minimum(row, hashed.min(axis=1), out=row)
        return (min_hashes ^ (min_hashes >> 16)).astype("<u2")

    def posterior(self, matches: int, num_compared: int) -> float:
        """Return the probability that a pair reaches the threshold, assuming a uniform prior."""
        log_likelihood = matches * np.log(_SIMILARITY_GRID) + (
            num_compared - matches
        ) * np.log1p(-_SIMILARITY_GRID)
        density = np.exp(log_likelihood - log_likelihood.max())
        return (
            density[_SIMILARITY_GRID >= min(self.threshold, _SIMILARITY_GRID[-1])].sum()
            / density.sum()
        )

    def least_matches(self) -> list[int]:
        """Return the minimum cumulative match count a pair needs at each step to avoid pruning."""
        min_matches, matches = [], 0
        for step in range(math.ceil(self.bands / _BANDS_PER_STEP)):
            num_compared = (
                min((step + 1) * _BANDS_PER_STEP, self.bands) * self.band_values
            )
            while (
                matches < num_compared
                and self.posterior(matches, num_compared) < self.tolerance
            ):
                matches += 1
            min_matches.append(matches)
        return min_matches

    def prune(
        self,
        signatures: np.ndarray,
        pairs: np.ndarray,
        band: int,
        min_matches: Sequence[int],
    ) -> np.ndarray:
        """Filter a band's candidate `pairs` (two rows of indexes) to those that need verification.

        Implements BayesLSH-Lite (Satuluri and Parthasarathy, 2012). Pairs that also match in an
        earlier band are dropped, so that each pair is verified and counted only once.
        """
        matches = np.zeros(pairs.shape[1], np.int16)
        step_width = _BANDS_PER_STEP * self.band_values
        for step, required_matches in enumerate(min_matches):
            values = np.ascontiguousarray(
                signatures[:, step * step_width : (step + 1) * step_width].T
            )
            is_equal = values.take(pairs[0], axis=1) == values.take(pairs[1], axis=1)
            band_matches = is_equal.reshape(-1, self.band_values, len(matches)).sum(
                1, dtype=np.int16
            )
            matches += band_matches.sum(0, dtype=np.int16)
            matched_earlier = (
                band_matches[: max(band - step * _BANDS_PER_STEP, 0)]
                == self.band_values
            )
            keep_mask = (matches >= required_matches) & ~matched_earlier.any(0)
            pairs = pairs[:, keep_mask]
            matches = matches[keep_mask]
            if not len(matches):
                break
        return pairs

    def verify(self, sets: Sequence[np.ndarray], pairs: np.ndarray) -> np.ndarray:
        """Return the pairs whose exact Jaccard similarity reaches the threshold."""
        sizes = np.array(list(map(len, sets)))
        intersection_sizes = _compute_intersection_sizes(sets, sizes, pairs)
        return pairs[
            :,
            intersection_sizes / (sizes[pairs].sum(0) - intersection_sizes)
            >= self.threshold,
        ]


def find_connected_components(num_nodes: int, edges: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node index in its connected component."""
    labels = np.arange(num_nodes)
    while (labels[edges[0]] != labels[edges[1]]).any():
        np.minimum.at(labels, labels[edges].max(0), labels[edges].min(0))
        while (labels != labels[labels]).any():
            labels = labels[labels]
    return labels


def _compute_intersection_sizes(
    sets: Sequence[np.ndarray], sizes: np.ndarray, pairs: np.ndarray
) -> np.ndarray:
    """Count each pair's shared shingles, using bitsets of the shingles in two or more sets."""
    shingles = np.concatenate(sets)
    set_ids = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(shingles)
    is_run_start = flag_run_starts(shingles[order])
    is_shared = ~(is_run_start & np.append(is_run_start[1:], True))
    set_ids = set_ids[order[is_shared]]
    columns = np.cumsum(is_run_start[is_shared]) - 1

    intersection_sizes = np.zeros(pairs.shape[1], np.int64)
    num_columns = columns.max(initial=-1) + 1
    for column_start in range(0, num_columns, _COLUMNS_AT_ONCE):
        entries = slice(
            *np.searchsorted(columns, [column_start, column_start + _COLUMNS_AT_ONCE])
        )
        membership = np.zeros(
            (
                len(sets),
                -(-min(num_columns - column_start, _COLUMNS_AT_ONCE) // 64) * 64,
            ),
            bool,
        )
        membership[set_ids[entries], columns[entries] - column_start] = True
        bitsets = np.packbits(membership, axis=1).view(np.uint64)
        for pair_start in range(0, len(intersection_sizes), _PAIRS_AT_ONCE):
            left, right = pairs[:, pair_start : pair_start + _PAIRS_AT_ONCE]
            popcounts = np.bitwise_count(bitsets[left] & bitsets[right])
            intersection_sizes[
                pair_start : pair_start + _PAIRS_AT_ONCE
            ] += popcounts.sum(axis=1, dtype=np.int64)
    return intersection_sizes
