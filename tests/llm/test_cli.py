"""End-to-end tests for the corpus CLI commands, from Parquet input to output folder."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from syncgauge.llm.cli import main
from tests.llm.corpus import prose, write_documents
from tests.tables import make_arrow_table

# The password is a dummy test value.
TEXTS = [
    prose(200, 0),
    prose(200, 0),
    f"{prose(200, 0)} more",
    "password=made-up-1",
    None,
]


@pytest.fixture
def run(spark, tmp_path):
    write_documents(tmp_path, TEXTS)

    def run_job(job, *options, source="documents.parquet", result="") -> list:
        main([job, str(tmp_path / source), str(tmp_path / job), *options])
        rows = spark.read.parquet(str(tmp_path / job / result)).collect()
        return sorted(rows, key=lambda row: row[0])

    return run_job


@pytest.mark.parametrize(
    ("command", "kept"),
    [
        ("filter-quality", [0, 1, 2]),
        ("drop-exact-copies", [1, 2, 3, 4]),
        ("drop-near-copies --threshold 0.999", [0, 2, 3, 4]),
    ],
)
def test_filter_commands_write_retained_rows(run, command, kept):
    assert [row[:2] for row in run(*command.split())] == [
        (doc_id, TEXTS[doc_id]) for doc_id in kept
    ]


def test_removes_repeated_spans_and_masks_secrets(run):
    assert [row.text for row in run("cut-repeats")] == [
        TEXTS[0],
        "",
        " more",
        TEXTS[3],
        "",
    ]
    masked = run("mask-secrets", "--mask", "?")
    assert [row.text for row in masked] == [*TEXTS[:3], "password=?", None]


def test_texts_similar_to_training_data_have_lower_perplexity(run, tmp_path_factory):
    training_folder = write_documents(tmp_path_factory.mktemp("training"), TEXTS[:2])
    scores = run("score", "--training", f"{training_folder}/documents.parquet")
    assert scores[0].perplexity < scores[3].perplexity


def test_encode_decode_round_trip(run):
    run("encode")
    assert [row.text for row in run("decode", source="encode")] == [*TEXTS[:4], ""]


def test_packed_sequences_can_be_sharded(run):
    sequences = run("pack", "--capacity", "64", "--end-id", "50256")
    token_ids = [np.frombuffer(row.ids, "<u4") for row in sequences]
    assert max(map(len, token_ids)) == 64 and (
        np.concatenate(token_ids) == 50256
    ).sum() == len(TEXTS)
    sharded = run("shard", "--shards", "2", "--key", "sequence_id", source="pack")
    assert [row[:-1] for row in sharded] == sequences and {
        row.shard for row in sharded
    } == {0, 1}


def test_archive_command_writes_index(run, tmp_path):
    pages = [
        (1, "http://example.com/b", "x" * 1000),
        (2, "http://example.com/a", "x" * 1000),
    ]
    pq.write_table(
        make_arrow_table("page_id bigint, url string, html string", pages),
        tmp_path / "p",
    )
    index = run("archive", source="p", result="index")
    assert [(row.page_id, row.record_type) for row in index] == [
        (2, "response"),
        (1, "revisit"),
    ]


def test_rejects_existing_output_path(run):
    run("mask-secrets")
    with pytest.raises(AnalysisException, match="already exists"):
        run("mask-secrets")
