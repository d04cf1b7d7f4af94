"""A most-significant-digit radix sort that refines only the groups that may contain duplicates."""

from collections.abc import Callable, Iterable

import numpy as np

from syncgauge.llm.arrays import flag_run_starts

# Maps an array of item indices to one digit per item.
DigitExtractor = Callable[[np.ndarray], np.ndarray]


def find_duplicate_groups(
    leading_digits: np.ndarray, extractors: Iterable[DigitExtractor]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of duplicate items, ordered by group, and a mask of the group starts.

    Items are indices into `leading_digits`, and are duplicates when all their digits match. Each
    pass sorts the remaining groups by the next digit and drops singletons, so later digits are
    extracted for only a few items.
    """
    indices = np.argsort(leading_digits)
    indices, is_group_start = _drop_singleton_groups(
        indices, flag_run_starts(leading_digits[indices])
    )
    for extract_digit in extractors:
        digits = extract_digit(indices)
        splits = flag_run_starts(digits) & ~is_group_start
        if not splits.any():
            continue
        group_ids = np.cumsum(is_group_start)
        needs_sort = np.zeros(group_ids[-1] + 1, bool)
        needs_sort[group_ids[splits]] = True
        to_sort = np.flatnonzero(needs_sort[group_ids])
        order = to_sort[np.lexsort((digits[to_sort], group_ids[to_sort]))]
        indices[to_sort], digits[to_sort] = indices[order], digits[order]
        indices, is_group_start = _drop_singleton_groups(
            indices, is_group_start | flag_run_starts(digits)
        )
    return indices, is_group_start


def group_minimum(values: np.ndarray, is_group_start: np.ndarray) -> np.ndarray:
    """Return, for each element, the minimum value in its group."""
    return np.minimum.reduceat(values, np.flatnonzero(is_group_start))[
        np.cumsum(is_group_start) - 1
    ]


def _drop_singleton_groups(
    indices: np.ndarray, is_group_start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    keep = ~(is_group_start & np.roll(is_group_start, -1))
    return indices[keep], is_group_start[keep]
