"""Exact deduplication by progressive refinement, using only built-in Spark functions.

Texts are duplicates if they are identical after ASCII lowercasing. They are grouped by length,
then groups with more than one member are split by a prefix hash. Only the remaining duplicate
candidates are lowercased and hashed in full.

The candidate groups from each step are broadcast to the next scan as a bitmap of bounded size, so
no text is shuffled for comparison. A bitmap collision costs an extra hash but never changes the
result.
"""

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from syncgauge.llm.corpus import (
    read_documents,
    save_stage,
    unique_column_name,
    to_utf8_bytes,
)

DEFAULT_PREFIX_BYTES = 64

# The bitmap has one 64-bit word per few groups, capped at a size that is safe to broadcast.
# Far more groups saturate it, in which case every text is hashed, still without a shuffle.
_GROUPS_PER_WORD, _MAX_WORDS = 2, 2**22

EXACT_COPIES_SQL = """
WITH folded AS (
    SELECT doc_id, translate(
        coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS text
    FROM documents
)
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    doc_id = keep_id AS kept, sha256(text) AS text_sha256
FROM folded
WINDOW copies AS (PARTITION BY text)
"""


def lowercase_sha256() -> Column:
    """Return the hex SHA-256 digest of the ASCII-lowercased `text` column."""
    return F.sha2(_ascii_lower(F.coalesce("text", F.lit(""))), 256)


def find_exact_duplicates(
    documents: DataFrame, prefix_bytes: int = DEFAULT_PREFIX_BYTES
) -> DataFrame:
    """Return every row with `text` dropped and `keep_id`, `group_size` and `kept` added.

    The largest `doc_id` in each duplicate group is kept; a null id is kept only if the group has no
    other id. Null text is treated as empty. Repeated rows are each counted and get the same result.
    Other columns pass through, unless they share a name with one of the three new columns. Long
    texts are compared in full, and empty input returns no rows.
    """
    digest = unique_column_name(documents, "digest")
    group_col = unique_column_name(documents, "copies")
    df = save_stage(_add_candidate_digest(documents, digest, prefix_bytes).drop("text"))
    group_stats = F.struct(F.max("doc_id").alias("keep_id"), F.count("*").alias("size"))
    candidates = df.filter(F.col(digest).isNotNull())
    # Materialize so that the join uses a plain shuffle, in which Spark can split a skewed group.
    groups = save_stage(candidates.groupBy(digest).agg(group_stats.alias(group_col)))
    singleton_stats = F.struct(
        F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("size")
    )
    keep_id = F.col(group_col)["keep_id"]
    result_columns = {
        "keep_id": keep_id,
        "group_size": F.col(group_col)["size"],
        "kept": keep_id.eqNullSafe(F.col("doc_id")),
    }
    return (
        candidates.join(groups, digest)
        .unionByName(
            df.filter(F.col(digest).isNull()).withColumn(group_col, singleton_stats)
        )
        .withColumns(result_columns)
        .drop(digest, group_col)
    )


def drop_exact_copies(
    documents: DataFrame, prefix_bytes: int = DEFAULT_PREFIX_BYTES
) -> DataFrame:
    """Return the rows that `find_exact_duplicates` keeps, unchanged. Repeated rows appear once."""
    digest = unique_column_name(documents, "digest")
    rank_col = unique_column_name(documents, "rank")
    df = _add_candidate_digest(documents, digest, prefix_bytes)
    # Spark also applies the rank limit before the shuffle, so each task sends one text per group.
    id_desc_window = Window.partitionBy(digest).orderBy(F.desc("doc_id"))
    deduplicated = (
        df.filter(F.col(digest).isNotNull())
        .withColumn(rank_col, F.row_number().over(id_desc_window))
        .filter(F.col(rank_col) == 1)
    )
    return (
        df.filter(F.col(digest).isNull())
        .union(deduplicated.drop(rank_col))
        .drop(digest)
    )


def _add_candidate_digest(
    documents: DataFrame, digest: str, prefix_bytes: int
) -> DataFrame:
    """Add a `digest` column with the full hash for duplicate candidates and null for other rows."""
    length = F.octet_length(to_utf8_bytes())
    # Latin-1 maps each byte to one character, even if the prefix ends inside a multibyte character.
    prefix = _ascii_lower(
        F.decode(F.substring(to_utf8_bytes(), 1, prefix_bytes), "ISO-8859-1")
    )
    df = documents.withColumn(digest, F.lit(True))
    for group_hash in (F.xxhash64(length), F.xxhash64(length, prefix)):
        df = _refine_candidates(df, digest, group_hash)
    return df.withColumn(digest, F.when(F.col(digest), lowercase_sha256()))


def _refine_candidates(df: DataFrame, flag_col: str, group_hash: Column) -> DataFrame:
    """Clear `flag_col` on rows whose `group_hash` is unique among the flagged rows."""
    group_sizes = df.filter(F.col(flag_col)).groupBy(group_hash.alias("key")).count()
    duplicate_keys = save_stage(group_sizes.filter(F.col("count") > 1).select("key"))
    num_words = min(duplicate_keys.count() // _GROUPS_PER_WORD + 1, _MAX_WORDS)

    key_col, word_col, bits_col = (
        unique_column_name(df, name) for name in ("key", "word", "bits")
    )

    def word_index(name: str) -> Column:
        return F.pmod(F.shiftright(name, 6), F.lit(num_words))

    def bit_index(name: str) -> Column:
        return F.col(name).bitwiseAND(63).cast("int")

    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index("key"))
    bitmap = duplicate_keys.groupBy(word_index("key").alias(word_col)).agg(
        F.bit_or(mask).alias(bits_col)
    )
    return (
        df.withColumn(key_col, F.when(F.col(flag_col), group_hash))
        .join(F.broadcast(bitmap), word_index(key_col) == F.col(word_col), "left")
        .withColumn(flag_col, F.getbit(bits_col, bit_index(key_col)).eqNullSafe(1))
        .drop(key_col, word_col, bits_col)
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def run_exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return the exact deduplication result and text digest for every document."""
    documents = read_documents(spark, folder)
    with_digest = documents.select(
        "doc_id", "text", lowercase_sha256().alias("text_sha256")
    )
    return find_exact_duplicates(with_digest).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )
