"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. Results are checkpointed as Parquet in the shared
directory and read back, so losing an executor recomputes at most a few tasks of one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncgauge.llm.corpus import read_documents, save_stage
from syncgauge.llm.exact_copies import drop_exact_copies
from syncgauge.llm.near_copies import drop_near_copies
from syncgauge.llm.packing import packing_manifest
from syncgauge.llm.quality import drop_low_quality
from syncgauge.llm.secret_scan import redact_secrets


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, repetitive and outlier documents, including those with null or empty text."""
    return drop_low_quality(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest ID. Identical rows collapse to one."""
    return drop_exact_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ID in each near-duplicate cluster. Blank texts and null IDs are kept."""
    return drop_near_copies(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute `n_chars`. No rows are dropped, and nulls are preserved."""
    redacted_df = docs.withColumn("text", redact_secrets())
    return redacted_df.withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a sequence. Null or empty text counts as one EOS token."""
    return packing_manifest(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("secret_scan", mask_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table and return the packing manifest.

    The first four stages pass extra columns through unchanged. An empty table yields no rows.
    """
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = save_stage(stage(spark, docs, sf_dir))
    return docs
