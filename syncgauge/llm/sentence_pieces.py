"""SentencePiece encoding and decoding of a corpus, with ids identical to the reference library's.

Neither operation needs a shuffle. Each task indexes the distinct words of a whole batch of texts at
once; see `piece_model` for the algorithm.
"""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncgauge.llm.arrays import lengths_to_offsets, chunk_ranges
from syncgauge.llm.corpus import read_documents, to_utf8_bytes
from syncgauge.llm.piece_model import (
    SPACE_MARKER,
    PieceEncoder,
    PieceModel,
    load_piece_model,
)
from syncgauge.llm.texts import iter_text_batches
from syncgauge.llm.tokens import resolve_tokenizer_path

DEFAULT_MODEL = "piece_bpe_32k.model"

_BATCH_BYTES = 12 * 2**20
_MAX_IDS_PER_BATCH = 2**19


def encode_documents(documents: DataFrame, model: PieceModel) -> DataFrame:
    """Return each row's `doc_id`, token `ids`, and whether they decode to the text (`round_trip`).

    Only two inputs fail to round-trip: U+2581, which SentencePiece treats as a space, and invalid
    UTF-8, which becomes U+FFFD. Null text is treated as empty and has no ids. Each row is encoded
    independently and in full, regardless of its id or length. Other columns are ignored, and empty
    input returns no rows.
    """
    normalized_text = F.replace(
        F.make_valid_utf8("text"), F.lit(SPACE_MARKER), F.lit(" ")
    )
    texts_df = documents.select(
        "doc_id", "text", normalized_text.alias("readable")
    ).select(
        F.col("doc_id").cast("long"),
        to_utf8_bytes("readable").alias("text"),
        F.col("readable").eqNullSafe(F.col("text")).alias("intact"),
    )
    schema = "doc_id long, ids array<int>, round_trip boolean"
    return texts_df.mapInArrow(partial(_encode_batches, model), schema)


def decode_documents(encoded_df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode (`doc_id`, `ids`) rows into (`doc_id`, `text`) rows.

    A null list, control ids and the unknown id produce no text. Invalid UTF-8 bytes become U+FFFD,
    and an out-of-vocabulary id raises an error. Other columns are ignored.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _split_by_id_count(batch):
                text = model.decode(chunk["ids"]).cast(pa.binary())
                yield pa.record_batch({"doc_id": chunk["doc_id"], "text": text})

    ids_df = encoded_df.select(
        F.col("doc_id").cast("long"), F.col("ids").cast("array<int>")
    )
    decoded_df = ids_df.mapInArrow(decode_batches, "doc_id long, text binary")
    return decoded_df.withColumn(
        "text", F.make_valid_utf8(F.col("text").cast("string"))
    )


def _encode_batches(
    model: PieceModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = PieceEncoder(model)
    for batch, texts in iter_text_batches(batches, _BATCH_BYTES):
        for chunk in _split_by_id_count(
            batch.append_column("ids", encoder.encode(texts))
        ):
            matches_text = pc.equal(
                model.decode(chunk["ids"]), chunk["text"].cast(pa.large_binary())
            )
            encoded = chunk.select(["doc_id", "ids"])
            yield encoded.append_column(
                "round_trip", pc.and_(matches_text, chunk["intact"])
            )


def _split_by_id_count(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices with a bounded number of token ids."""
    offsets = lengths_to_offsets(batch["ids"].value_lengths().fill_null(0).to_numpy())
    return (
        batch.slice(start, end - start)
        for start, end in chunk_ranges(offsets, _MAX_IDS_PER_BATCH)
    )


def run_sentence_pieces(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode back to its text."""
    model = load_piece_model(resolve_tokenizer_path(DEFAULT_MODEL, tokenizer_folder))
    encoded_df = encode_documents(read_documents(spark, folder), model)
    n_tokens = F.size("ids").cast("long").alias("n_tokens")
    return encoded_df.select("doc_id", n_tokens, "ids", "round_trip")
