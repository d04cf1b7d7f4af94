"""Resolve most pairs in an oversized MinHash bucket without pairwise comparison.

A bucket becomes oversized when it holds many near duplicates of one text, or many texts that share
a long passage. Comparing all of its pairs is then too expensive. Instead, each document is first
compared with a single *pivot*, and the shingle differences give two exact similarity bounds:

- Lower bound: documents close to the same pivot form its *core* and need no pairwise comparison.
- Upper bound: an *outlier* has so many shingles found in no other document of an oversized bucket
  that it cannot be similar to any of them.

Both bounds are linear in the number of documents. Unresolved pairs are compared individually.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from syncgauge.llm.arrays import lengths_to_offsets
from syncgauge.llm.corpus import save_stage
from syncgauge.llm.minhash import Similarity
from syncgauge.llm.texts import Texts, iter_text_batches
from syncgauge.operators.lookups import broadcast_if_small

_BATCH_BYTES = 2**20
_SHINGLE_DIFF_SCHEMA = (
    "doc_id long, pivot long, is_pivot boolean, shared long, missing long, extra long, "
    "listed array<long>"
)


def choose_pivots(oversized_members: DataFrame) -> DataFrame:
    """Return (doc_id, pivot, is_pivot) for the (doc_id, bucket, load) rows of oversized buckets.

    Each bucket's candidate is its most representative member: the one with the highest total load
    across its buckets. Each document is assigned the most frequent candidate among its buckets.
    The choice of pivot affects only performance.
    """
    total_load = F.sum("load").over(Window.partitionBy("doc_id"))
    candidates = save_stage(
        oversized_members.withColumn(
            "nominee", F.struct(total_load.alias("reach"), "doc_id")
        )
        .groupBy("bucket")
        .agg(F.max("nominee").alias("nominee"))
    )
    vote_counts = (
        oversized_members.join(candidates, "bucket")
        .groupBy("doc_id", "nominee")
        .count()
    )
    top_candidate = F.max(F.struct("count", "nominee"))["nominee"]["doc_id"]
    assignments = save_stage(
        vote_counts.groupBy("doc_id").agg(top_candidate.alias("pivot"))
    )
    pivots = assignments.select(
        F.col("pivot").alias("doc_id"), F.lit(True).alias("is_pivot")
    )
    return assignments.join(pivots.distinct(), "doc_id", "left").fillna(
        {"is_pivot": False}
    )


def find_cores(
    assignments: DataFrame, similarity: Similarity, mutual: bool
) -> DataFrame:
    """Return (doc_id, core) for non-outliers, given the `choose_pivots` output joined with `text`.

    `core` is the pivot's id, or null for a document in no core. Core members are similar to their
    pivot, so they belong to the same cluster. If `mutual` is set, they are also pairwise similar.
    """
    assignments = save_stage(assignments)
    pivots = save_stage(
        assignments.filter("is_pivot")
        .select("doc_id", "text")
        .toDF("pivot", "pivot_text")
    )
    with_pivot_text = assignments.join(broadcast_if_small(pivots), "pivot")
    shingle_diffs = save_stage(
        with_pivot_text.mapInArrow(
            partial(_diff_shingles, similarity), _SHINGLE_DIFF_SCHEMA
        )
    )

    # Every shingle of a document is listed by that document or by its pivot. A shingle listed only
    # once therefore occurs in no other document, unless it was listed by a pivot.
    unique_counts = (
        shingle_diffs.select("doc_id", F.explode("listed").alias("shingle"))
        .groupBy("shingle")
        .agg(F.count("*").alias("listings"), F.min("doc_id").alias("doc_id"))
        .filter(F.col("listings") == 1)
        .groupBy("doc_id")
        .agg(F.count("*").alias("unique"))
    )
    shingle_count = F.col("shared") + F.col("extra")
    upper_bound = (shingle_count - F.coalesce("unique", F.lit(0))) / shingle_count
    in_core = _similarity_lower_bound(mutual) >= similarity.threshold
    return (
        shingle_diffs.join(unique_counts, "doc_id", "left")
        .filter(F.col("is_pivot") | (upper_bound >= similarity.threshold))
        .select("doc_id", F.when(in_core, F.col("pivot")).alias("core"))
    )


def _similarity_lower_bound(mutual: bool) -> Column:
    """Return a document's Jaccard similarity to its pivot, or a pairwise bound if `mutual` is set.

    The pairwise bound is the similarity to a document that differs from the pivot by the same
    amount but in other shingles. For any two documents with the same pivot, the mediant of their
    two bounds is a lower bound on their similarity.
    """
    shared = F.col("shared")
    missing = F.col("missing")
    extra = F.col("extra")
    if mutual:
        return (shared - missing) / (shared + missing + 2 * extra)
    return shared / (shared + missing + extra)


def _diff_shingles(
    similarity: Similarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count each document's shared, missing and extra shingles relative to its pivot.

    `listed` holds all shingles for a pivot, and only the extra shingles for any other document.
    """
    for batch, texts in iter_text_batches(batches, _BATCH_BYTES):
        unique_pivots = np.unique_all(batch["pivot"].to_numpy())
        unique_pivot_sets = similarity.shingle_sets(
            Texts.of(batch["pivot_text"].take(unique_pivots.indices))
        )
        pivot_sets = [
            unique_pivot_sets[index] for index in unique_pivots.inverse_indices
        ]
        doc_sets = similarity.shingle_sets(texts)
        extra_sets = [
            doc_set[
                pivot_set.take(pivot_set.searchsorted(doc_set), mode="clip") != doc_set
            ]
            for doc_set, pivot_set in zip(doc_sets, pivot_sets)
        ]
        listed_sets = [
            doc_set if is_pivot else extra_set
            for doc_set, extra_set, is_pivot in zip(
                doc_sets, extra_sets, batch["is_pivot"].to_pylist()
            )
        ]
        shared_counts = _get_set_sizes(doc_sets) - _get_set_sizes(extra_sets)
        offsets = pa.array(lengths_to_offsets(_get_set_sizes(listed_sets)), pa.int32())
        yield pa.record_batch(
            {
                **{name: batch[name] for name in ("doc_id", "pivot", "is_pivot")},
                "shared": shared_counts,
                "missing": _get_set_sizes(pivot_sets) - shared_counts,
                "extra": _get_set_sizes(extra_sets),
                "listed": pa.ListArray.from_arrays(
                    offsets, np.concatenate(listed_sets).view(np.int64)
                ),
            }
        )


def _get_set_sizes(sets: list[np.ndarray]) -> np.ndarray:
    return np.fromiter(map(len, sets), np.int64, len(sets))
