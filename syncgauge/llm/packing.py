"""Pack documents into as few training sequences as possible, splitting only overlong documents.

Only the histogram of piece lengths is collected to the driver. The resulting plan (see
`packing_plan`) gives the position of the n-th piece of each length, so placing the pieces takes
only a rank and one join.
"""

from collections import Counter
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncgauge.llm.corpus import read_documents, save_stage, unique_column_name
from syncgauge.llm.packing_plan import DEFAULT_GROUPS, PackingPattern, plan_packing
from syncgauge.llm.ranks import with_rank
from syncgauge.llm.tokens import tokenize_into_pieces, resolve_tokenizer_path

DEFAULT_CAPACITY = 1024
DEFAULT_END_ID = 2
DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# A placement assigns the pieces of `length` with ranks in [`first`, `end`) to consecutive sequences
# beginning with `sequence`. Each sequence gets `each` pieces, starting at `offset`.
_PLACEMENT_COLUMNS = ["length", "first", "end", "each", "sequence", "offset"]


def pack_pieces(
    pieces: DataFrame, capacity: int, num_groups: int = DEFAULT_GROUPS
) -> DataFrame:
    """Add a 0-based `sequence_id` and a contiguous `offset` to pieces (doc_id, piece, length).

    Every row gets its own position, including duplicate rows and rows with a null id. A null or
    out-of-range length raises an error. Other columns pass through, unless they share a name with
    one of the two new columns. Pieces of equal length are placed in id order, and empty input
    returns no rows.
    """
    rank_col = unique_column_name(pieces, "rank")
    placement_col = unique_column_name(pieces, "place")
    pieces = save_stage(pieces)
    # The sizes of the histogram and the plan are bounded by `capacity` and `num_groups` alone.
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    patterns = plan_packing(
        dict(pieces.groupBy(valid_length).count().collect()), capacity, num_groups
    )
    schema = pa.schema([(name, pa.int64()) for name in _PLACEMENT_COLUMNS])
    plan = pa.Table.from_pylist(
        [dict(zip(_PLACEMENT_COLUMNS, row)) for row in _iter_placements(patterns)],
        schema,
    )
    plan = pieces.sparkSession.createDataFrame(plan).select(
        F.struct("*").alias(placement_col)
    )

    placement = F.col(placement_col)
    relative_rank = F.col(rank_col) - placement["first"]
    join_condition = (
        (F.col("length") == placement["length"])
        & (relative_rank >= 0)
        & (F.col(rank_col) < placement["end"])
    )
    return (
        with_rank(pieces, "length", ["doc_id", "piece"], rank_col)
        .join(F.broadcast(plan), join_condition)
        .withColumn(
            "sequence_id",
            placement["sequence"]
            + F.call_function("div", relative_rank, placement["each"]),
        )
        .withColumn(
            "offset",
            placement["offset"]
            + relative_rank % placement["each"] * placement["length"],
        )
        .drop(rank_col, placement_col)
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return the concatenated token `ids` and the `parts` (doc_id, offset, length) per sequence."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    # The collected list is bounded because a sequence has no more pieces than tokens.
    return packed_pieces.groupBy("sequence_id").agg(
        F.aggregate(
            parts["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.transform(parts, lambda part: part.dropFields("ids")).alias("parts"),
    )


def packing_manifest(
    documents: DataFrame, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return the placement of every document piece, with its token ids replaced by a checksum."""
    tokenizer_path = resolve_tokenizer_path(DEFAULT_TOKENIZER, tokenizer_folder)
    pieces = tokenize_into_pieces(
        documents, tokenizer_path, DEFAULT_CAPACITY, DEFAULT_END_ID
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), DEFAULT_CAPACITY
    )


def _iter_placements(patterns: Sequence[PackingPattern]) -> Iterator[tuple[int, ...]]:
    next_rank, sequence_id = Counter(), 0
    for num_sequences, pieces in patterns:
        offset = 0
        for length, per_sequence in sorted(pieces.items(), reverse=True):
            yield length, next_rank[length], next_rank[
                length
            ] + per_sequence * num_sequences, per_sequence, sequence_id, offset
            next_rank[length] += per_sequence * num_sequences
            offset += per_sequence * length
        sequence_id += num_sequences


def run_packed_sequences(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Pack the corpus into 1,024-token sequences and return each piece's sequence and offset."""
    return packing_manifest(read_documents(spark, folder), tokenizer_folder)
