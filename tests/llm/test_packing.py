"""Test sequence packing: token IDs, complete and contiguous sequences, and packing efficiency."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from syncgauge.llm import tokens
from syncgauge.llm.packing import (
    DEFAULT_TOKENIZER,
    assemble_sequences,
    pack_pieces,
    run_packed_sequences,
)
from syncgauge.llm.packing_plan import plan_packing
from syncgauge.llm.texts import Texts, encode_by_word
from syncgauge.llm.tokens import tokenize_into_pieces, resolve_tokenizer_path
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    read_sample_texts,
    with_conflicting_columns,
    write_documents,
)
from tests.tables import make_df


@pytest.fixture(scope="module")
def tokenizer():
    hf_tokenizer = Tokenizer.from_file(resolve_tokenizer_path(DEFAULT_TOKENIZER))
    hf_tokenizer.encode_special_tokens = True
    return hf_tokenizer


def assert_valid_packing(rows, capacity: int) -> int:
    """Assert each sequence is contiguous from offset 0 and within capacity; return the sequence count."""
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def count_packed_sequences(histogram: dict[int, int], capacity: int, **options) -> int:
    patterns = plan_packing(histogram, capacity, **options)
    packed_counts = Counter()
    for num_sequences, pieces in patterns:
        assert 0 < sum(pieces.elements()) <= capacity
        packed_counts.update(
            {length: count * num_sequences for length, count in pieces.items()}
        )
    assert packed_counts == Counter(histogram)
    return sum(pattern.sequences for pattern in patterns)


@settings(max_examples=100, deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 60), st.integers(1, 10**11)), st.integers(1, 30))
def test_plan_assigns_every_piece_exactly_once(histogram, groups):
    count_packed_sequences(histogram, 60, groups=groups)


def test_configuration_packing_outperforms_best_fit_worst_case():
    histogram = {520: 6000, 272: 6000, 264: 6000, 240: 12_000}
    assert count_packed_sequences(histogram, 1024, large_share=1) == 11_000
    assert count_packed_sequences(histogram, 1024) < 9000 * 1.01


def test_plan_is_near_optimal_for_many_distinct_lengths():
    lengths = (
        np.random.default_rng(1).lognormal(6.3, 0.9, 300_000).astype(int) % 1024 + 1
    )
    assert (
        count_packed_sequences(Counter(lengths.tolist()), 1024)
        < lengths.sum() / 1024 * 1.004
    )


def test_encode_by_word_matches_full_text_encoding(tokenizer):
    encode = tokens._WordEncoder(tokenizer.to_str())

    @settings(max_examples=300, deadline=None, database=None)
    @given(st.lists(st.text("   \n\tas'1.é’ 　\x85\x1c東", max_size=25), max_size=5))
    def check(texts):
        batch = Texts.of(pa.array(texts, pa.string()))
        ids = encode_by_word(
            batch, tokens._flag_word_starts(batch), encode, 40
        ).to_pylist()
        assert ids == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]

    check()


def test_report_pieces_match_tokenizer_output(spark, tmp_path, tokenizer):
    texts = [
        *read_sample_texts().values(),
        *EDGE_CASE_TEXTS,
        "a <|endoftext|>",
        prose(30_000, 1),
    ]
    texts += [" the" * count for count in (1022, 1023, 1024, 2047)]
    expected = []
    for doc_id, text in enumerate(texts):
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        ends = range(len(ids), 0, -1024)[::-1]
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            expected.append(
                (doc_id, piece, start, end - start, zlib.crc32(ids[start:end]))
            )
    rows = run_packed_sequences(spark, write_documents(tmp_path, texts)).collect()
    assert_same_rows([row[:5] for row in rows], expected)
    assert (
        assert_valid_packing(rows, 1024) < sum(row.length for row in rows) / 1024 * 1.03
    )


def test_handles_null_ids_duplicate_rows_and_conflicting_columns(spark):
    rows = [(None, "a b c"), (1, "a b c d e f"), (1, "a b c d e f"), (2, None)]
    df = with_conflicting_columns(documents(spark, rows))
    pieces_df = tokenize_into_pieces(
        df, resolve_tokenizer_path(DEFAULT_TOKENIZER), capacity=5, end_id=9
    )
    packed_df = pack_pieces(
        pieces_df.selectExpr("*", "'mine' AS rank", "'mine' AS offset"), 5
    )
    packed_rows = packed_df.collect()
    assert {row.rank for row in packed_rows} == {"mine"}
    assert sorted(row.length for row in packed_rows) == [1, 2, 2, 4, 5, 5]
    assert assert_valid_packing(packed_rows, 5) == 4

    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    for row in packed_rows:
        assert sequences[row.sequence_id][4 * row.offset :][: 4 * row.length] == row.ids


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert run_packed_sequences(spark, write_documents(tmp_path, [])).collect() == []


def test_rejects_oversized_pieces_and_unsupported_tokenizers(spark):
    with pytest.raises(ValueError, match="1 to 5 tokens"):
        pack_pieces(
            make_df(spark, "doc_id bigint, piece int, length bigint", [(1, 0, 6)]), 5
        )
    with pytest.raises(ValueError, match="byte-level"):
        tokenize_into_pieces(
            documents(spark, []), resolve_tokenizer_path("word_bpe_49k.json"), 5, 2
        )
