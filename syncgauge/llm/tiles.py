"""MinHash LSH buckets and their partitioning into tiles of bounded size.

Documents whose signatures match in a band share a *bucket*. A bucket that is too large for one task
is split into blocks, and each pair of blocks that must be compared is a *tile*.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from syncgauge.llm.corpus import save_stage
from syncgauge.llm.minhash import VALUE_BYTES, Similarity

# Upper bounds on the average number of documents and shingles per block.
DEFAULT_BLOCK_DOCUMENTS = 400
_BLOCK_SHINGLES = 500_000

TILE_COLUMNS = ["bucket", "band", "low", "high"]
TILE_SCHEMA = "bucket long, band int, low long, high long"


def get_bucket_members(
    signatures_df: DataFrame, config: Similarity, block_documents: int
) -> DataFrame:
    """Return (bucket, band, doc_id, weight, load) for buckets with more than one document.

    `weight` is the block capacity a document uses, and `load` is the total weight of its bucket.
    """
    band_bytes = config.band_values * VALUE_BYTES
    band_values = F.substring("signature", F.col("band") * band_bytes + 1, band_bytes)
    weight = F.greatest("shingles", F.lit(_BLOCK_SHINGLES // block_documents))
    banded_df = signatures_df.withColumn(
        "band", F.explode(F.lit(list(range(config.bands))))
    ).select(
        F.xxhash64("band", band_values).alias("bucket"),
        "band",
        "doc_id",
        weight.alias("weight"),
    )
    agg_exprs = F.count("*").alias("size"), F.sum("weight").alias("load")
    candidate_buckets_df = (
        banded_df.groupBy("bucket")
        .agg(*agg_exprs)
        .filter(F.col("size") > 1)
        .drop("size")
    )
    # Materializing the aggregate and the join result leaves Spark free to split a skewed bucket.
    return save_stage(banded_df.join(save_stage(candidate_buckets_df), "bucket"))


def is_oversized_bucket() -> Column:
    """Return whether a member's bucket needs more than one block."""
    return F.col("load") > _BLOCK_SHINGLES


def build_single_block_tiles(members_df: DataFrame) -> DataFrame:
    """Return (*TILE_COLUMNS, doc_id, block) for buckets that fit in one block, and so one tile."""
    zero_cols = dict.fromkeys(["low", "high", "block"], F.lit(0).cast("long"))
    return members_df.withColumns(zero_cols).select(*TILE_COLUMNS, "doc_id", "block")


def crowded_tiles(members_df: DataFrame) -> DataFrame:
    """Return (*TILE_COLUMNS, doc_id, block) for buckets of any size, given a nullable `core` column.

    The largest core in a bucket gets its own (inner) blocks, numbered after those of the remaining
    members (outer). Inner blocks are paired only with outer blocks, so a bucket that consists of a
    single core produces no tiles.
    """
    members_df = save_stage(members_df)
    core_weights_df = members_df.groupBy("bucket", "core").agg(
        F.sum("weight").alias("weight")
    )
    largest_core = F.max(F.when(F.col("core").isNotNull(), F.struct("weight", "core")))
    inner_load = F.coalesce(largest_core["weight"], F.lit(0))
    layout_df = core_weights_df.groupBy("bucket").agg(
        largest_core["core"].alias("largest"),
        F.ceil(inner_load / _BLOCK_SHINGLES).alias("inner"),
        F.ceil((F.sum("weight") - inner_load) / _BLOCK_SHINGLES).alias("outer"),
    )

    num_inner = F.col("inner")
    num_outer = F.col("outer")
    doc_hash = F.xxhash64("doc_id")
    in_largest_core = F.col("core") == F.col("largest")
    block = F.when(in_largest_core, num_outer + F.pmod(doc_hash, num_inner)).otherwise(
        F.pmod(doc_hash, num_outer)
    )
    num_paired_blocks = F.when(in_largest_core, num_outer).otherwise(
        num_outer + num_inner
    )
    return (
        members_df.join(save_stage(layout_df.filter(num_outer > 0)), "bucket")
        .withColumn("block", block)
        # Repartition before the explode so that no single task expands a whole bucket.
        .repartition("doc_id")
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_paired_blocks - 1)))
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .select(*TILE_COLUMNS, "doc_id", "block")
    )
