"""Sharding by jump consistent hashing (Lamping and Veach, 2014).

A row's shard depends only on its key and the number of shards, so no lookup table is needed. When
shards are added, rows move only to the new shards, and only as many as needed to stay balanced.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from syncgauge.llm.corpus import read_documents, to_utf8_bytes
from syncgauge.llm.ranks import with_rank

DEFAULT_SHARDS = 8

# The multiplier of the paper's linear congruential generator.
_LCG_MULTIPLIER = np.uint64(2862933555777941757)


def jump_hash(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the shard id of each 64-bit key: its last jump target below `num_shards`."""
    shard_ids = np.zeros(len(keys), np.int32)
    active_indices = np.arange(len(keys))
    state = keys.view(np.uint64)
    while len(active_indices):
        state = state * _LCG_MULTIPLIER + np.uint64(1)
        target = (shard_ids[active_indices] + 1.0) * (2.0**31 / ((state >> 33) + 1))
        in_range = target < num_shards
        active_indices = active_indices[in_range]
        state = state[in_range]
        shard_ids[active_indices] = target[in_range]
    return shard_ids


def compute_shard_id(key_col: str, num_shards: int) -> Column:
    """Return the zero-based shard id. Keys of any type are hashed as strings, so 7 and "7" match."""
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    return _make_jump_hash_udf(num_shards)(F.xxhash64(F.col(key_col).cast("string")))


def assign_shards(df: DataFrame, num_shards: int, key_col: str = "doc_id") -> DataFrame:
    """Add each row's `shard` and `slot`, its consecutive zero-based index in the shard by key order.

    Rows with equal keys, including null keys, share a shard and get distinct slots. Existing `shard`
    and `slot` columns are replaced, and empty input returns no rows. Text columns, whether null,
    empty or long, do not affect the result but are shuffled, so drop them or use `write_shards`.
    """
    return with_rank(
        df.withColumn("shard", compute_shard_id(key_col, num_shards)),
        "shard",
        [key_col],
        "slot",
    )


def find_moved_rows(
    df: DataFrame, num_shards: int, new_num_shards: int, key_col: str = "doc_id"
) -> DataFrame:
    """Return the rows that move when shards are added, with old `shard` and new `grown_shard`."""
    shard_cols = {
        "shard": compute_shard_id(key_col, num_shards),
        "grown_shard": compute_shard_id(key_col, new_num_shards),
    }
    return df.withColumns(shard_cols).filter(F.col("shard") != F.col("grown_shard"))


def write_shards(
    df: DataFrame, output_path: str, num_shards: int, key_col: str = "doc_id"
) -> None:
    """Write Parquet to a new directory partitioned by `shard`. Large shards use multiple tasks."""
    sharded_df = df.withColumn("shard", compute_shard_id(key_col, num_shards)).hint(
        "rebalance", "shard"
    )
    sharded_df.write.partitionBy("shard").parquet(output_path)


def _make_jump_hash_udf(num_shards: int) -> Callable[[Column], Column]:
    @F.arrow_udf("int")
    def jump_hash_udf(keys: pa.Array) -> pa.Array:
        return pa.array(jump_hash(keys.to_numpy(), num_shards))

    return jump_hash_udf


def run_shards(
    spark: SparkSession, folder: str, num_shards: int = DEFAULT_SHARDS
) -> DataFrame:
    """Return each document's size, checksum, shard and slot, and its shard after adding one more."""
    metadata_df = read_documents(spark, folder).select(
        "doc_id",
        (F.octet_length(to_utf8_bytes()).cast("long") + 1).alias("size"),
        F.crc32(to_utf8_bytes()).alias("text_crc32"),
        F.lit("key").alias("law"),
        compute_shard_id("doc_id", num_shards + 1).alias("grown_shard"),
    )
    columns = ["doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"]
    return assign_shards(metadata_df, num_shards).select(*columns)
