"""Test jump consistent hashing: shard balance, minimal data movement and contiguous slots."""

import zlib
from collections import defaultdict

import numpy as np
import pytest

from syncgauge.llm.arrays import mix64
from syncgauge.llm.sharding import (
    assign_shards,
    jump_hash,
    find_moved_rows,
    run_shards,
    compute_shard_id,
    write_shards,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    with_conflicting_columns,
    write_documents,
)


def assert_contiguous_slots(rows) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.mark.parametrize(
    ("key", "shards", "shard"),
    [(1, 1, 0), (42, 57, 43), (0xDEAD10CC, 666, 361), (256, 1024, 520)],
)
def test_jump_hash_matches_known_values(key, shards, shard):
    assert jump_hash(np.array([key]), shards).tolist() == [shard]


@pytest.mark.parametrize("shards", [1, 2, 8, 100])
def test_adding_shard_stays_balanced_and_moves_keys_only_to_new_shard(shards):
    keys = mix64(np.arange(200_000))
    before = jump_hash(keys, shards)
    after = jump_hash(keys, shards + 1)
    assert set(after[before != after]) == {shards}
    assert np.bincount(after) == pytest.approx(len(keys) / (shards + 1), rel=0.1)


def test_report_describes_every_document(spark, tmp_path):
    texts = EDGE_CASE_TEXTS * 30
    rows = collect_by_id(run_shards(spark, write_documents(tmp_path, texts)))
    for doc_id, text in enumerate(texts):
        row, data = rows[doc_id], (text or "").encode()
        assert (row.size, row.text_crc32, row.law) == (
            len(data) + 1,
            zlib.crc32(data),
            "key",
        )
        assert row.grown_shard in (row.shard, 8)
    assert {row.shard for row in rows.values()} == set(range(8))
    assert_contiguous_slots(rows.values())

    # Shard assignment depends on neither the text nor the other rows.
    subset_df = documents(
        spark, [(doc_id, "other") for doc_id in range(0, len(texts), 3)]
    )
    moved = [(row.doc_id, row.shard) for row in rows.values() if row.grown_shard == 8]
    expected = [(doc_id, shard) for doc_id, shard in moved if doc_id % 3 == 0]
    assert_same_rows(
        find_moved_rows(subset_df, 8, 9).select("doc_id", "shard"), expected
    )


def test_handles_null_keys_hot_keys_and_conflicting_columns(spark):
    rows = [(None, "a")] * 3 + [(7, "b")] * 200 + [(n, "c") for n in range(100, 400)]
    sharded_rows = assign_shards(
        with_conflicting_columns(documents(spark, rows)), 4
    ).collect()
    assert len(sharded_rows) == len(rows)
    assert_contiguous_slots(sharded_rows)
    assert len({(row.doc_id, row.shard) for row in sharded_rows}) == 302
    assert {(row.position, row.row, row["_slice"]) for row in sharded_rows} == {
        ("mine",) * 3
    }


def test_writes_rows_to_assigned_shards(spark, tmp_path):
    df = documents(spark, EDGE_CASE_TEXTS * 3)
    output_path = str(tmp_path / "shards")
    write_shards(df, output_path, 3)
    assert_same_rows(
        spark.read.parquet(output_path),
        df.withColumn("shard", compute_shard_id("doc_id", 3)),
    )


def test_handles_empty_input_and_rejects_zero_shards(spark):
    assert assign_shards(documents(spark, []), 8).collect() == []
    with pytest.raises(ValueError, match="at least one"):
        compute_shard_id("doc_id", 0)
