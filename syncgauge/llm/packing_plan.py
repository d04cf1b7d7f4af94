"""Plan the bin packing of pieces into sequences, using only a histogram of piece lengths.

Implements the linear grouping scheme of Fernandez de la Vega and Lueker (1981):

1. Large pieces are sorted into groups of equal cardinality and rounded up to the maximum length in
   their group, which leaves few distinct sizes.
2. A linear program selects the *configurations* of those sizes that need the fewest sequences.
3. The rounded pieces are replaced with the actual pieces.
4. Small pieces and the few remaining large pieces are packed with best-fit decreasing.

Sequences with the same piece lengths share one `PackingPattern`, so the running time and plan size
are bounded by the sequence length and the number of groups, regardless of the number of pieces.
"""

from collections import Counter, deque
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

# Rounding adds at most one sequence per this many large pieces.
DEFAULT_GROUPS = 768

# A piece is large if its length exceeds this fraction of the sequence capacity.
DEFAULT_LARGE_SHARE = 1 / 8

# The LP is solved to within this relative optimality gap. Every basis is a feasible packing, so
# reaching the iteration limit first can only reduce packing efficiency.
_GAP = 1e-4
_MAX_PRICINGS = 100
_OFFERS_PER_PRICING = 100


class PackingPattern(NamedTuple):
    """A number of `sequences` that each hold the same `pieces`, given as a count per length."""

    sequences: int
    pieces: Counter[int]


def plan_packing(
    histogram: Mapping[int, int],
    capacity: int,
    groups: int = DEFAULT_GROUPS,
    large_share: float = DEFAULT_LARGE_SHARE,
) -> list[PackingPattern]:
    """Return packing patterns that hold exactly the pieces in `histogram` (a count per length)."""
    if any(length is None or not 1 <= length <= capacity for length in histogram):
        raise ValueError(f"every piece must be 1 to {capacity} tokens long")
    remaining = Counter(histogram)
    # Exclude full-length pieces: each fills a whole sequence and would only waste groups.
    large_pieces = {
        length: n
        for length, n in remaining.items()
        if large_share * capacity < length < capacity
    }
    pieces_by_size = _group_linearly(large_pieces, groups)
    demand = {
        size: sum(count for _, count in queue) for size, queue in pieces_by_size.items()
    }

    patterns = []
    for num_sequences, sizes in _solve_configuration_lp(demand, capacity):
        patterns += _fill_configuration(num_sequences, sizes, pieces_by_size)
    for num_sequences, pieces in patterns:
        remaining.subtract(
            {length: count * num_sequences for length, count in pieces.items()}
        )
    return _pack_best_fit_decreasing(patterns, +remaining, capacity)


def _group_linearly(
    histogram: Mapping[int, int], groups: int
) -> dict[int, deque[tuple[int, int]]]:
    """Map each rounded size to the (length, count) pairs of the pieces rounded up to it."""
    cardinality = -(-sum(histogram.values()) // groups)
    pieces_by_size, size, free_slots = {}, 0, 0
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            if not free_slots:
                size, free_slots = length, cardinality
            num_assigned = min(count, free_slots)
            pieces_by_size.setdefault(size, deque()).append((length, num_assigned))
            count = count - num_assigned
            free_slots = free_slots - num_assigned
    return pieces_by_size


def _solve_configuration_lp(
    demand: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Solve the configuration LP by column generation (Gilmore and Gomory), then round down."""
    if not demand:
        return []
    sizes = np.array(list(demand))
    demand_counts = np.array(list(demand.values()), float)
    # Demands are mostly equal, so perturb them to keep the simplex method from stalling on ties.
    perturbed_demand = demand_counts * (
        1 + 1e-7 * np.random.default_rng(0).random(len(sizes))
    )
    basis, inverse = _build_initial_basis(sizes, perturbed_demand, capacity)
    solution = (inverse * perturbed_demand).sum(axis=1)
    lower_bound = sizes @ demand_counts / capacity
    for _ in range(_MAX_PRICINGS):
        dual_prices = inverse.sum(axis=0)
        candidates = _solve_pricing_knapsack(sizes, dual_prices, capacity)
        candidate_values = (candidates * dual_prices).sum(axis=1)
        lower_bound = max(lower_bound, solution.sum() / candidate_values.max())
        if solution.sum() <= lower_bound * (1 + _GAP):
            break
        for entering in candidates[np.argsort(-candidate_values)[:_OFFERS_PER_PRICING]]:
            direction = inverse[:, entering > 0] @ entering[entering > 0]
            if direction.sum() > 1 + _GAP:
                positive_rows = np.flatnonzero(direction > 1e-7)
                leaving = positive_rows[
                    np.argmin(solution[positive_rows] / direction[positive_rows])
                ]
                nonzero_rows = np.flatnonzero(np.abs(direction) > 1e-12)
                for array in (inverse, solution):
                    pivot_row = array[leaving] / direction[leaving]
                    array[nonzero_rows] -= np.multiply.outer(
                        direction[nonzero_rows], pivot_row
                    )
                    array[leaving] = pivot_row
                basis[:, leaving] = entering
    return [
        PackingPattern(
            int(num_sequences), +Counter(dict(zip(demand, configuration.tolist())))
        )
        for num_sequences, configuration in zip(
            (inverse * demand_counts).sum(axis=1) + 1e-6, basis.T
        )
        if num_sequences >= 1
    ]


def _build_initial_basis(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a greedy initial basis and its inverse, given `sizes` in descending order.

    Each configuration in the basis exhausts the remaining demand for one size.
    """
    basis = np.zeros((len(sizes), len(sizes)), int)
    inverse = np.zeros((len(sizes), len(sizes)))
    # Row n of `coefficients` expresses `remaining[n]` as a linear combination of the demands.
    remaining = demand.copy()
    coefficients = np.eye(len(sizes))
    is_active = np.ones(len(sizes), bool)
    for configuration, inverse_row in zip(basis.T, inverse):
        free_space = capacity
        while len(fitting := np.flatnonzero(is_active & (sizes <= free_space))):
            configuration[fitting[0]], free_space = divmod(
                free_space, sizes[fitting[0]]
            )
        used = np.flatnonzero(configuration)
        exhausted = used[np.argmin(remaining[used] / configuration[used])]
        inverse_row[:], is_active[exhausted] = (
            coefficients[exhausted] / configuration[exhausted],
            False,
        )
        remaining[used] -= (
            configuration[used] * remaining[exhausted] / configuration[exhausted]
        )
        coefficients[used] -= np.outer(configuration[used], inverse_row)
    return basis, inverse


def _solve_pricing_knapsack(
    sizes: np.ndarray, dual_prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Solve the unbounded knapsack: for each size, return the best configuration containing it."""
    # A piece that does not fit gives a negative index, which wraps around to the -inf padding.
    best_value = np.concatenate([np.zeros(capacity + 1), np.full(capacity, -np.inf)])
    last_item = np.zeros(capacity + 1, int)
    min_size = sizes.min()
    for start in range(min_size, capacity - min_size + 1, min_size):
        capacities = np.arange(start, start + min_size)
        candidate_values = best_value[capacities[:, None] - sizes] + dual_prices
        last_item[capacities], best_value[capacities] = candidate_values.argmax(
            axis=1
        ), candidate_values.max(axis=1, initial=0)
    counts = np.eye(len(sizes), dtype=int)
    capacities = capacity - sizes
    while len(active_rows := np.flatnonzero(best_value[capacities] > 0)):
        counts[active_rows, last_item[capacities[active_rows]]] += 1
        capacities[active_rows] -= sizes[last_item[capacities[active_rows]]]
    return counts


def _fill_configuration(
    num_sequences: int,
    sizes: Counter[int],
    pieces_by_size: Mapping[int, deque[tuple[int, int]]],
) -> list[PackingPattern]:
    """Fill a configuration's slots with actual pieces, removing them from `pieces_by_size`."""
    patterns = [PackingPattern(num_sequences, Counter())]
    for size in sizes.elements():
        queue, next_patterns = pieces_by_size[size], []
        for num_unfilled, pieces in patterns:
            while num_unfilled and queue:
                length, count = queue.popleft()
                if count > num_unfilled:
                    queue.appendleft((length, count - num_unfilled))
                next_patterns.append(
                    PackingPattern(min(count, num_unfilled), pieces + Counter([length]))
                )
                num_unfilled -= next_patterns[-1].sequences
            if num_unfilled:
                next_patterns.append(PackingPattern(num_unfilled, pieces))
        patterns = next_patterns
    return [pattern for pattern in patterns if pattern.pieces]


def _pack_best_fit_decreasing(
    patterns: list[PackingPattern], remaining: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Place each piece, longest first, in the fullest sequence it fits in, or else in a new one."""
    by_free_space = [[] for _ in range(capacity + 1)]

    def add_pattern(num_sequences: int, pieces: Counter[int]) -> None:
        if num_sequences and pieces:
            used_space = sum(length * count for length, count in pieces.items())
            by_free_space[capacity - used_space].append(
                PackingPattern(num_sequences, pieces)
            )

    for pattern in patterns:
        add_pattern(*pattern)
    for length, count in sorted(remaining.items(), reverse=True):
        while count:
            free_space = next(
                (space for space in range(length, capacity) if by_free_space[space]),
                capacity,
            )
            num_sequences, pieces = (
                by_free_space[free_space].pop()
                if by_free_space[free_space]
                else (count, Counter())
            )
            # A sequence that receives a piece remains the best fit until it runs out of space.
            per_sequence = min(free_space // length, count)
            num_filled = min(num_sequences, count // per_sequence)
            add_pattern(num_filled, pieces + Counter({length: per_sequence}))
            add_pattern(num_sequences - num_filled, pieces)
            count -= num_filled * per_sequence
    return [pattern for patterns in by_free_space for pattern in patterns]
