"""Test repeated passage removal against a brute-force lookup of all byte windows."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from syncgauge.llm import repeats
from syncgauge.llm.blobs import Route, unpack
from syncgauge.llm.corpus import select_id_and_bytes
from syncgauge.llm.repeats import remove_repeats, run_repeated_passages
from syncgauge.llm.texts import Texts
from syncgauge.llm.windows import Segments, WindowSorter
from tests.compare import assert_same_rows, sample_folder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    prose,
    read_sample_texts,
    with_conflicting_columns,
)


def brute_force_remove_repeats(
    texts: dict[int, str | None], width: int
) -> dict[int, tuple[list, bytes]]:
    """Return the removed spans and remaining bytes for each document."""
    seen, results = set(), {}
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        windows = [
            data[start : start + width] for start in range(len(data) - width + 1)
        ]
        repeat_mask = bytearray(len(data))
        for start, window in enumerate(windows):
            if window in seen:
                repeat_mask[start : start + width] = b"x" * width
        seen.update(windows)
        remaining = bytes(
            byte for byte, is_repeat in zip(data, repeat_mask) if not is_repeat
        )
        results[doc_id] = [
            match.span() for match in re.finditer(b"x+", repeat_mask)
        ], remaining
    return results


def assert_matches_brute_force(spark, texts: dict, width: int = 50, **options):
    result = collect_by_id(
        remove_repeats(documents(spark, texts.items()), width, **options)
    )
    actual = {
        doc_id: (list(map(tuple, row.spans)), bytes(row.kept))
        for doc_id, row in result.items()
    }
    assert actual == brute_force_remove_repeats(texts, width)


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(st.text("ab\x00", max_size=90), max_size=6),
    st.sampled_from([1, 2, 5, 8, 9, 17]),
)
def test_window_sorter_matches_brute_force(texts, width):
    sorter = WindowSorter(width)
    segment_batches = list(
        sorter.segments(np.arange(len(texts)), Texts.of(pa.array(texts, pa.string())))
    )
    covered = set()
    if segment_batches:
        remaining_segments, resolved_spans = sorter.collapse(
            Segments.joined(segment_batches)
        )
        for spans in (resolved_spans, sorter.repeated_spans(remaining_segments)):
            covered |= {
                (doc_id, offset)
                for doc_id, *span in zip(*spans)
                for offset in range(*span)
            }
    expected = brute_force_remove_repeats(dict(enumerate(texts)), width)
    assert covered == {
        (doc_id, offset)
        for doc_id, (spans, _) in expected.items()
        for span in spans
        for offset in range(*span)
    }


def test_sample_corpus_matches_brute_force(spark):
    texts = read_sample_texts()
    expected = []
    for doc_id, (spans, remaining) in brute_force_remove_repeats(texts, 50).items():
        size = len(texts[doc_id].encode())
        digest = hashlib.sha256(remaining).hexdigest()
        expected.append((doc_id, size, size - len(remaining), len(spans), digest))
    assert any(0 < row[2] < row[1] for row in expected)
    assert_same_rows(run_repeated_passages(spark, sample_folder("sf0.001")), expected)


def test_borderline_edge_case_and_long_texts_match_brute_force(spark):
    source, long_text = prose(60, 1), prose(40_000, 2)
    texts = {
        -5: source,
        1: f"<{source[10:59]}>",
        2: f"[{source[100:150]}]",
        # These two cover 60 consecutive bytes of the source, but matches never span documents.
        3: source[200:230],
        4: source[230:260],
        5: 2 * prose(30, 3),
        6: long_text,
        2**62: f"{long_text[:70_000]}!{long_text[150_000:]}",
    }
    assert_matches_brute_force(spark, texts | dict(enumerate(2 * EDGE_CASE_TEXTS, 10)))


def make_texts_with_common_line() -> dict[int, str]:
    """Build texts that share one line, which is too short to count as a repeat by itself."""
    rng = random.Random(4)
    line = "Every page of this site ends with this very line"
    return {
        n: f"{rng.getrandbits(120):x}{line}{rng.getrandbits(120):x}" for n in range(600)
    }


@pytest.mark.parametrize("fan_out", [100, 4])
def test_hot_anchors_and_multi_stage_shuffles_preserve_results(spark, fan_out):
    texts = make_texts_with_common_line() | {
        1000 + n: prose(20 + n, n % 7) for n in range(40)
    }
    assert_matches_brute_force(
        spark, texts, bucket_bytes=2000, probe_share=1.0, fan_out=fan_out
    )


def test_route_reaches_millions_of_buckets_with_bounded_fan_out():
    route = Route.to(25_000_000, fan_out=320)
    assert route.hops == 3 and 25_000_000 <= route.destinations < 26_000_000
    destinations = np.random.default_rng(1).integers(route.destinations, size=10**6)
    origin = 12345
    for hop in range(route.hops):
        next_buckets = route.stops(hop, destinations, origin)
        assert len(np.unique(next_buckets)) <= 320
        destinations = destinations[next_buckets == next_buckets[0]]
        origin = next_buckets[0]
    assert set(destinations) == {origin}


def test_hot_anchors_are_distributed_across_buckets(spark):
    sorter = WindowSorter(50)
    texts_df = select_id_and_bytes(
        documents(spark, make_texts_with_common_line().items())
    )
    batches = texts_df.toArrow().to_batches()

    def max_bucket_fraction(hot_anchors):
        partitioner = repeats._SegmentPartitioner(
            sorter, Route(base=40, hops=1), hot_anchors
        )
        rows = pa.Table.from_batches(partitioner.send(batches)).to_pylist()
        window_counts = np.zeros(40)
        for row in rows:
            if row["key"] >= 0:
                window_counts[row["key"]] += unpack(row["blob"])[1].sum()
        return window_counts.max() / window_counts.sum()

    assert max_bucket_fraction(np.array([], np.int64)) > 0.2
    assert (
        max_bucket_fraction(repeats._find_hot_anchors(texts_df, sorter, 1000, 1.0))
        < 0.08
    )


def test_handles_null_ids_duplicate_rows_and_conflicting_columns(spark):
    text = prose(20, 5)
    rows = [(None, text), (1, text), (1, text), (2, text), (2, text), (2, "short")]
    result_df = remove_repeats(with_conflicting_columns(documents(spark, rows)))
    full_length = len(text)
    expected = [
        (None, full_length),
        (1, full_length),
        (1, full_length),
        (2, 0),
        (2, 0),
        (2, 0),
    ]
    assert_same_rows(result_df.selectExpr("doc_id", "length(kept)"), expected)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).collect() == []


def test_rejects_zero_window_width():
    with pytest.raises(ValueError, match="1 to 1024"):
        WindowSorter(0)
