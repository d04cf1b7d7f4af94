"""Tests comparing the sliced window operators with plain Python results on skewed data."""

import math
import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from syncgauge.operators import ordered
from syncgauge.operators.quantiles import compute_exact_percentiles
from syncgauge.operators.stretches import find_streaks
from tests.compare import assert_same_rows
from tests.tables import make_df


@pytest.fixture(scope="module")
def sequences():
    """Return the ordered list of values for each key."""
    rng = random.Random(2)
    sizes = {"hot": 700, None: 90, "": 40, "one": 1, "z": 5}
    return {
        key: [rng.randrange(-3, 9) for _ in range(size)] for key, size in sizes.items()
    }


@pytest.fixture
def rows(spark, sequences):
    records = [
        (key, *item) for key, values in sequences.items() for item in enumerate(values)
    ]
    return make_df(
        spark,
        "key string, n int, v int",
        random.Random(0).sample(records, len(records)),
    )


def test_running_aggregates_span_slice_boundaries(rows, sequences):
    sparse_column = F.when(F.col("n") % 300 == 7, F.col("n"))
    result_df = ordered.with_running_aggregates(
        rows,
        ["key"],
        ["n"],
        before=ordered.sum_before("v"),
        after=ordered.sum_after("v"),
        last_rare=ordered.max_before(sparse_column),
        next_rare=ordered.min_after(sparse_column),
    )
    expected = [
        (key, n, value, sum(values[:n]), sum(values[n + 1 :]))
        + (max(range(7, n, 300), default=None),)
        + (min((m for m in range(7, len(values), 300) if m > n), default=None),)
        for key, values in sequences.items()
        for n, value in enumerate(values)
    ]
    assert_same_rows(result_df, expected)


def test_skewed_key_is_split_across_slices(rows, monkeypatch):
    materialized_dfs = []
    monkeypatch.setattr(
        ordered, "materialize", lambda df: materialized_dfs.append(df) or df
    )
    ordered.with_row_number(rows, ["key"], ["n"])
    max_slice_size = (
        materialized_dfs[0].groupBy("_slice").count().agg(F.max("count")).first()[0]
    )
    assert max_slice_size <= rows.count() / 4


def test_row_number_is_global_without_partition_keys(rows):
    numbered_rows = (
        ordered.with_row_number(rows, [], ["v", "n", "key"])
        .orderBy("v", "n", "key")
        .collect()
    )
    assert [row.position for row in numbered_rows] == list(
        range(1, len(numbered_rows) + 1)
    )


@pytest.mark.parametrize("block_rows", [1, 16, 4096])
def test_trailing_values_span_block_boundaries(rows, sequences, block_rows):
    result_df = ordered.with_trailing_values(rows, ["key"], ["n"], "v", 10, block_rows)
    expected = [
        (key, n, value, values[max(n - 10, 0) : n])
        for key, values in sequences.items()
        for n, value in enumerate(values)
    ]
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("floor", [-9, 0, 9])
def test_find_streaks_returns_boundaries_and_adjacent_rows(rows, sequences, floor):
    expected = []
    for key, values in sequences.items():
        for is_streak, group in groupby(
            enumerate(values), key=lambda item: item[1] > floor
        ):
            positions = [n for n, _ in group]
            before = positions[0] - 1 if positions[0] else None
            after = positions[-1] + 1 if positions[-1] + 1 < len(values) else None
            if is_streak:
                expected.append(
                    (key, before, positions[0], positions[-1], after, len(positions))
                )
    streaks_df = find_streaks(rows, ["key"], ["n"], F.col("v") > floor)
    columns = ["key", "before.n", "first.n", "last.n", "after.n", "length"]
    assert_same_rows(streaks_df.select(*columns), expected)


@pytest.mark.parametrize("percent", [1, 50, 95, 100])
def test_exact_percentiles_use_nearest_rank(rows, sequences, percent):
    expected = []
    for key, values in sequences.items():
        percentile = sorted(values)[math.ceil(percent * len(values) / 100) - 1]
        expected.append(
            (key, len(values), percentile, sum(value > percentile for value in values))
        )
    assert_same_rows(
        compute_exact_percentiles(rows, ["key"], "v", {"p": percent}), expected
    )
