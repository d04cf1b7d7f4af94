"""Near-duplicate detection by a Jaccard self-join on word shingles, with Bayesian pruning.

1. Documents with identical shingle sets are deduplicated to one representative.
2. Representatives are bucketed by each band of their MinHash signatures. In oversized buckets,
   exact bounds resolve most pairs (see `crowds`). The remaining pairs are split into `tiles`.
3. Within each tile, signatures are compared incrementally and unlikely pairs are pruned.
4. Only documents in a remaining candidate pair are reread, and those pairs are verified exactly.
5. Each tile emits link counts and a spanning forest, whose connected components are the clusters.

Pairs exist only inside a task, so the row count scales with the documents in a tile rather than
with its pairs. No bucket is skipped, and there is no limit on the matches per document.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from syncgauge.llm.arrays import flag_run_starts
from syncgauge.llm.corpus import select_id_and_bytes, read_documents, save_stage
from syncgauge.llm.crowds import choose_pivots, find_cores
from syncgauge.llm.minhash import Similarity, find_connected_components
from syncgauge.llm.texts import Texts, iter_text_batches
from syncgauge.llm.tiles import (
    DEFAULT_BLOCK_DOCUMENTS,
    TILE_COLUMNS,
    TILE_SCHEMA,
    get_bucket_members,
    crowded_tiles,
    is_oversized_bucket,
    build_single_block_tiles,
)
from syncgauge.operators.graph import connected_components
from syncgauge.operators.lookups import broadcast_if_small

_BATCH_BYTES = 2**20


def near_copies(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    block_documents: int = DEFAULT_BLOCK_DOCUMENTS,
    count_links: bool = True,
) -> DataFrame:
    """Return the cluster (`class_id`) and number of similar documents (`n_links`) per `doc_id`.

    A cluster is a connected component of similar documents, identified by its smallest id. Text is
    ASCII-lowercased and split on ASCII whitespace. The threshold is inclusive. A text shorter than
    one shingle matches only texts with the same words, and a null or blank text matches nothing.
    If `count_links` is false, `n_links` is omitted and the same clusters need fewer comparisons.

    Rows with the same id are treated as one document; if their texts differ, only one is used. Rows
    with a null id cannot be linked and produce one row with a null `class_id`. Other columns are
    ignored. Long texts are compared in full, and empty input returns no rows.
    """
    texts = select_id_and_bytes(documents).withColumn("version", F.xxhash64("text"))
    schema = "doc_id long, version long, digest binary, shingles long, signature binary"
    signatures = save_stage(
        _deduplicate_by_id(
            texts.mapInArrow(partial(_compute_signatures, similarity), schema)
        )
    )
    is_linkable = F.col("doc_id").isNotNull() & (F.col("shingles") > 0)
    first_values = [F.first(name).alias(name) for name in ("shingles", "signature")]
    representatives = save_stage(
        signatures.filter(is_linkable)
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"), *first_values
        )
    )

    links = save_stage(
        _find_links(representatives, texts, similarity, block_documents, count_links)
    )
    clusters_by_digest = representatives.join(
        _assign_clusters(links), "doc_id", "left"
    ).select(
        "digest",
        F.coalesce("class_id", "doc_id").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    unlinkable_docs = signatures.filter(~is_linkable).select(
        "doc_id", "doc_id", F.lit(0)
    )
    linkable_docs = signatures.filter(is_linkable).join(
        save_stage(clusters_by_digest), "digest"
    )
    clustered = linkable_docs.select("doc_id", "class_id", "n_links").union(
        unlinkable_docs
    )
    return clustered if count_links else clustered.drop("n_links")


def drop_near_copies(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return, unchanged, the rows with the smallest id in each cluster and those with a null id."""
    clusters = near_copies(documents, similarity, count_links=False)
    duplicate_ids = save_stage(
        clusters.filter(F.col("doc_id") != F.col("class_id")).select("doc_id")
    )
    ids_to_drop = broadcast_if_small(duplicate_ids)
    return documents.join(
        ids_to_drop, documents["doc_id"] == ids_to_drop["doc_id"], "left_anti"
    )


def _deduplicate_by_id(df: DataFrame) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("version"))
    return (
        df.withColumn("rank", row_number)
        .filter(F.col("rank") == 1)
        .drop("rank", "version")
    )


def _join_text(df: DataFrame, texts: DataFrame) -> DataFrame:
    """Join `text` on `doc_id`. If the ids can be broadcast, only their texts are shuffled."""
    df = save_stage(df)
    doc_ids = broadcast_if_small(save_stage(df.select("doc_id").distinct()))
    matched_texts = texts.filter(F.col("doc_id").isNotNull()).join(
        doc_ids, "doc_id", "left_semi"
    )
    return df.join(_deduplicate_by_id(matched_texts), "doc_id")


def _find_links(
    representatives: DataFrame,
    texts: DataFrame,
    similarity: Similarity,
    block_documents: int,
    count_links: bool,
) -> DataFrame:
    """Return each linked document's `links` count and component root (`head`) per tile or core."""
    members = get_bucket_members(representatives, similarity, block_documents)
    tiles = build_single_block_tiles(members.filter(~is_oversized_bucket()))
    oversized_members = members.filter(is_oversized_bucket())
    if oversized_members.isEmpty():
        with_null_core = representatives.withColumn("core", F.lit(None).cast("long"))
        return _find_tile_links(tiles, with_null_core, texts, similarity)

    pivot_assignments = _join_text(choose_pivots(oversized_members), texts)
    cores = save_stage(find_cores(pivot_assignments, similarity, mutual=count_links))
    tiles = tiles.union(crowded_tiles(oversized_members.join(cores, "doc_id")))
    representatives = representatives.join(cores, "doc_id", "left")
    return _find_tile_links(tiles, representatives, texts, similarity).union(
        _find_core_links(representatives)
    )


def _find_tile_links(
    tiles: DataFrame,
    representatives: DataFrame,
    texts: DataFrame,
    similarity: Similarity,
) -> DataFrame:
    """Prune each tile's candidate pairs by signature, then verify the remaining pairs exactly.

    Pruning gives each document a `partners` bitmask of its candidates later in the same tile.
    """
    with_signatures = tiles.join(
        representatives.select("doc_id", "copies", "core", "signature"), "doc_id"
    )
    prune = partial(_prune_tiles, similarity, similarity.least_matches())
    schema = f"{TILE_SCHEMA}, doc_id long, copies long, partners binary"
    candidates = _join_text(
        _partition_by_tile(with_signatures).mapInArrow(prune, schema), texts
    )
    verify = partial(_verify_tiles, similarity)
    return _partition_by_tile(candidates).mapInArrow(
        verify, "doc_id long, head long, links long"
    )


def _find_core_links(representatives: DataFrame) -> DataFrame:
    core_members = save_stage(
        representatives.filter("core IS NOT NULL").select("doc_id", "core", "copies")
    )
    core_sizes = save_stage(
        core_members.groupBy("core").agg(F.sum("copies").alias("size"))
    )
    return core_members.join(core_sizes, "core").select(
        "doc_id", "core", F.col("size") - F.col("copies")
    )


def _assign_clusters(links: DataFrame) -> DataFrame:
    """Return (doc_id, class_id, links) for each representative that has a link."""
    edges = links.select(F.col("doc_id").alias("tail"), "head")
    components = save_stage(
        connected_components(edges).withColumnRenamed("node", "doc_id")
    )
    cluster_ids = save_stage(
        components.groupBy("component").agg(F.min("doc_id").alias("class_id"))
    )
    link_counts = links.groupBy("doc_id").agg(F.sum("links").alias("links"))
    return (
        components.join(cluster_ids, "component")
        .join(link_counts, "doc_id", "left")
        .drop("component")
    )


def _partition_by_tile(df: DataFrame) -> DataFrame:
    return df.repartition(*TILE_COLUMNS).sortWithinPartitions(*TILE_COLUMNS, "doc_id")


def _compute_signatures(
    similarity: Similarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, texts in iter_text_batches(batches, _BATCH_BYTES):
        shingle_sets = similarity.shingle_sets(texts)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "version": batch["version"],
                "digest": [
                    xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                ],
                "shingles": list(map(len, shingle_sets)),
                "signature": [
                    row.tobytes() for row in similarity.signatures(shingle_sets)
                ],
            }
        )


def _rebatch_by_tile(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[int]]]:
    """Rebatch sorted rows so that no tile is split, and yield each batch with its tile offsets."""
    remainder = None
    for batch in filter(len, batches):
        combined = batch if remainder is None else pa.concat_batches([remainder, batch])
        run_starts = [
            flag_run_starts(combined[name].to_numpy()) for name in TILE_COLUMNS
        ]
        tile_offsets = np.flatnonzero(np.any(run_starts, axis=0)).tolist()
        if len(tile_offsets) > 1:
            yield combined.slice(0, tile_offsets[-1]), tile_offsets
        remainder = combined.slice(tile_offsets[-1])
    if remainder is not None:
        yield remainder, [0, len(remainder)]


def _prune_tiles(
    similarity: Similarity, least_matches: list[int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, tile_offsets in _rebatch_by_tile(batches):
        signatures = (
            Texts.of(batch["signature"]).data.view("<u2").reshape(len(batch), -1)
        )
        band, low_block, high_block, block = (
            batch[name].to_numpy() for name in (*TILE_COLUMNS[1:], "block")
        )
        core = batch["core"].fill_null(0).to_numpy()
        no_core = batch["core"].is_null().to_numpy(zero_copy_only=False)
        candidate_rows, partner_masks = [], []
        for start, end in zip(tile_offsets, tile_offsets[1:]):
            positions = np.arange(end - start)
            tile_blocks = block[start:end]
            pair_mask = positions[:, None] < positions
            if low_block[start] != high_block[start]:
                pair_mask &= tile_blocks[:, None] != tile_blocks
            tile_cores = core[start:end]
            tile_no_core = no_core[start:end]
            if not tile_no_core.all():
                pair_mask &= (
                    (tile_cores[:, None] != tile_cores)
                    | tile_no_core[:, None]
                    | tile_no_core
                )
            if not pair_mask.any():
                continue
            pairs = np.array(np.nonzero(pair_mask))
            pairs = similarity.prune(
                signatures[start:end], pairs, band[start], least_matches
            )
            if pairs.size:
                pair_mask[:] = False
                pair_mask[*pairs] = True
                candidates = np.flatnonzero(pair_mask.any(0) | pair_mask.any(1))
                candidate_rows += (start + candidates).tolist()
                partner_masks += map(
                    bytes, np.packbits(pair_mask[candidates][:, candidates], axis=1)
                )
        candidate_batch = batch.select([*TILE_COLUMNS, "doc_id", "copies"]).take(
            pa.array(candidate_rows, pa.int64())
        )
        yield candidate_batch.append_column(
            "partners", pa.array(partner_masks, pa.binary())
        )


def _verify_tiles(
    similarity: Similarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, tile_offsets in _rebatch_by_tile(batches):
        doc_ids = batch["doc_id"].to_numpy()
        copy_counts = batch["copies"].to_numpy()
        chunks = Texts.of(batch["text"]).parts(_BATCH_BYTES)
        shingle_sets = [
            shingles for chunk in chunks for shingles in similarity.shingle_sets(chunk)
        ]
        mask_bytes, mask_offsets = Texts.of(batch["partners"])
        root_ids = doc_ids.copy()
        link_counts = np.zeros(len(batch), np.int64)
        for start, end in zip(tile_offsets, tile_offsets[1:]):
            partner_masks = mask_bytes[mask_offsets[start] : mask_offsets[end]].reshape(
                end - start, -1
            )
            pairs = np.array(np.nonzero(np.unpackbits(partner_masks, axis=1)))
            pairs = similarity.verify(shingle_sets[start:end], pairs)
            np.add.at(
                link_counts,
                start + pairs.ravel(),
                copy_counts[start + pairs[::-1].ravel()],
            )
            root_ids[start:end] = doc_ids[
                start + find_connected_components(end - start, pairs)
            ]
        yield pa.record_batch(
            {"doc_id": doc_ids, "head": root_ids, "links": link_counts}
        ).filter(link_counts > 0)


def run_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of similar documents."""
    return near_copies(read_documents(spark, folder))
