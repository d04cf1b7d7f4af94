"""Tests for exact deduplication results and the prefilter that selects texts for full hashing."""

from syncgauge.llm import exact_copies as module
from syncgauge.llm.exact_copies import (
    EXACT_COPIES_SQL,
    drop_exact_copies,
    find_exact_duplicates,
    run_exact_copies,
)
from tests.compare import assert_matches_sql, assert_same_rows, sample_folder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
    write_documents,
)

LONG_TEXT = prose(30_000, 1)
# Texts that differ only in case, in one non-ASCII letter, or in the last character.
SIMILAR_TEXTS = [
    "Same",
    "sAME",
    "École",
    "école",
    f"{LONG_TEXT}a",
    f"{LONG_TEXT}b",
    f"{LONG_TEXT.upper()}A",
]


def test_sample_corpus_matches_reference_sql(spark):
    folder = sample_folder("sf0.01")
    assert (
        assert_matches_sql(run_exact_copies(spark, folder), folder, EXACT_COPIES_SQL)
        == 1000
    )


def test_edge_cases_and_near_duplicates_match_reference_sql(spark, tmp_path):
    split_multibyte_texts = ["x" + "é" * 40, "X" + "é" * 40]
    folder = write_documents(
        tmp_path,
        [*EDGE_CASE_TEXTS, *SIMILAR_TEXTS, *split_multibyte_texts, *EDGE_CASE_TEXTS],
    )
    assert_matches_sql(run_exact_copies(spark, folder), folder, EXACT_COPIES_SQL)


def test_saturated_bitmap_does_not_change_results(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(module, "_MAX_WORDS", 1)
    folder = write_documents(tmp_path, [prose(n % 150, n % 300) for n in range(500)])
    assert_matches_sql(run_exact_copies(spark, folder), folder, EXACT_COPIES_SQL)


def test_hashes_only_texts_with_same_length_and_prefix(spark):
    texts = ["a length of its own", "same length A", "else length B", "same length C"]
    hashed = module._add_candidate_digest(
        documents(spark, texts), "digest", prefix_bytes=4
    )
    assert_same_rows(hashed.filter("digest IS NOT NULL").select("doc_id"), [(1,), (3,)])


def test_handles_null_ids_duplicate_rows_and_conflicting_columns(spark):
    rows = [(None, "a"), (1, "A"), (None, "b"), (2, "c"), (2, "c"), (3, None), (4, "")]
    df = with_conflicting_columns(documents(spark, rows))
    actual = find_exact_duplicates(df).select(
        "doc_id", "keep_id", "group_size", "kept", "digest"
    )
    expected = [
        (None, 1, 2, False),
        (1, 1, 2, True),
        (None, None, 1, True),
        (2, 2, 2, True),
    ]
    expected += [(2, 2, 2, True), (3, 4, 2, False), (4, 4, 2, True)]
    assert_same_rows(actual, [(*row, "mine") for row in expected])

    deduplicated = drop_exact_copies(df)
    assert deduplicated.columns == df.columns
    assert_same_rows(
        deduplicated.select("doc_id", "text"),
        [(1, "A"), (None, "b"), (2, "c"), (4, "")],
    )


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []
