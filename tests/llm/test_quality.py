"""Test the quality rules: text statistics, quantile sketches and per-source thresholds."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from syncgauge.llm.quality import drop_low_quality, run_quality_rules
from syncgauge.llm.sketches import (
    RELATIVE_ERROR,
    build_sketches,
    merge_sketches,
    sketch_quantiles,
)
from tests.compare import assert_same_rows, sample_folder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    prose,
    read_sample_table,
    read_sample_texts,
    with_conflicting_columns,
    write_documents,
)
from tests.tables import make_df


def brute_force(text: str | None) -> tuple:
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text or "")
    lines = [line for line in (text or "").split("\n") if word_pattern.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeat_starts = [
        start for start, trigram in enumerate(trigrams) if trigram_counts[trigram] > 1
    ]
    num_repeated = len(
        {start + offset for start in repeat_starts for offset in range(3)}
    )
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 100 * num_repeated > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        failed,
    )


def make_symbol_heavy_text(seed: int) -> str:
    return prose(80, seed).replace(" ", "| ")


@pytest.fixture(scope="module")
def sample_verdicts(spark):
    return collect_by_id(run_quality_rules(spark, sample_folder("sf0.01")))


def test_sample_corpus_counts_match_brute_force(sample_verdicts):
    expected = {
        doc_id: brute_force(text)
        for doc_id, text in read_sample_texts("sf0.01").items()
    }
    assert {doc_id: row[1:7] for doc_id, row in sample_verdicts.items()} == expected


def test_filter_results_agree_with_quality_labels(sample_verdicts):
    kept_by_label = {0: [], 1: []}
    for label in read_sample_table("labels", "sf0.01").to_pylist():
        if not (row := sample_verdicts[label["doc_id"]]).base_failed:
            kept_by_label[label["quality"]].append(row.kept)
    assert np.mean(kept_by_label[1]) > 0.98 and np.mean(kept_by_label[0]) < 0.1


def test_counts_match_brute_force_for_edge_case_long_and_borderline_texts(
    spark, tmp_path
):
    half_repeated = f"{prose(25, 1)} {prose(50, 2)} {prose(25, 1)}"
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c",
        "a a a a",
        "a b c x a b c",
        "#*$%&|<> @",
        prose(49, 3),
    ]
    texts += [
        prose(50, 3),
        half_repeated,
        half_repeated.replace(prose(50, 2), prose(49, 2)),
        prose(100_000, 4, 60),
    ]
    rows = collect_by_id(run_quality_rules(spark, write_documents(tmp_path, texts)))
    assert [rows[doc_id][1:7] for doc_id in range(len(texts))] == list(
        map(brute_force, texts)
    )
    assert not any(row.kept and row.base_failed for row in rows.values())


def test_thresholds_are_computed_per_source(spark):
    rows = [(n, prose(80, n), "en", "news") for n in range(120)]
    rows += [(200 + n, make_symbol_heavy_text(n), "en", "tables") for n in range(25)]
    rows += [(300 + n, make_symbol_heavy_text(n), None, None) for n in range(20)]
    # Outliers in a large source, and in a small source that falls back to its language's thresholds.
    outliers = [
        (400, make_symbol_heavy_text(1), "en", "news"),
        (401, make_symbol_heavy_text(2), "en", "tiny"),
    ]
    outliers += [(402, prose(80, 3).upper(), "xx", "tiny"), (403, None, "en", "news")]
    inliers = [
        (None, prose(80, 4), "xx", "tiny"),
        *[(500, prose(80, 5), "en", "tiny")] * 2,
    ]
    df = with_conflicting_columns(documents(spark, rows + outliers + inliers))
    filtered_df = drop_low_quality(df, min_texts=20)
    assert filtered_df.columns == df.columns
    assert_same_rows(
        filtered_df.select("doc_id", "verdict"),
        [(row[0], "mine") for row in rows + inliers],
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_low_quality(documents(spark, [])).collect() == []


def test_merged_sketches_match_single_sketch_and_meet_error_bound(spark):
    values = np.random.default_rng(1).lognormal(0, 2, 4001)
    df = make_df(
        spark, "part int, x double", [(n % 7, x) for n, x in enumerate(values.tolist())]
    )
    df = df.withColumn("key", F.lit("all"))
    merged_df = merge_sketches(build_sketches(df, ["key", "part"], "x"), ["key"])
    assert_same_rows(merged_df, build_sketches(df, ["key"], "x"))

    quantiles = {"low": 0.01, "middle": 0.5, "high": 0.99}
    estimates = sketch_quantiles(merged_df, ["key"], quantiles).first()
    exact = np.quantile(values, list(quantiles.values()), method="inverted_cdf")
    assert [estimates[name] for name in quantiles] == pytest.approx(
        exact, rel=RELATIVE_ERROR
    )
