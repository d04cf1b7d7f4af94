"""Command-line interface for corpus jobs. Each reads a Parquet table and writes a new directory."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncgauge.llm import (
    archives,
    captures,
    exact_copies,
    near_copies,
    packing,
    quality,
    repeats,
    secret_scan,
    sentence_pieces,
    sharding,
)
from syncgauge.llm.minhash import Similarity
from syncgauge.llm.perplexity import score_documents
from syncgauge.llm.piece_model import PieceModel, load_piece_model
from syncgauge.llm.pitman_yor import train_language_model
from syncgauge.llm.tokens import tokenize_into_pieces, resolve_tokenizer_path
from syncgauge.session import build_session


def filter_quality(
    rows: DataFrame,
    target: str,
    spreads: float = quality.DEFAULT_IQR_MULTIPLIER,
    min_texts: int = quality.DEFAULT_MIN_TEXTS,
) -> None:
    """Filter out documents that are short, repetitive or outliers within their source."""
    quality.drop_low_quality(rows, spreads, min_texts).write.parquet(target)


def drop_exact_copies(rows: DataFrame, target: str) -> None:
    """Deduplicate identical texts, keeping the document with the largest id."""
    exact_copies.drop_exact_copies(rows).write.parquet(target)


def drop_near_copies(
    rows: DataFrame,
    target: str,
    threshold: float = Similarity.threshold,
    bands: int = Similarity.bands,
    band_values: int = Similarity.band_values,
) -> None:
    """Drop near-duplicates, keeping the smallest id. Lower thresholds need more or shorter bands."""
    minhash_config = Similarity(
        threshold=threshold, bands=bands, band_values=band_values
    )
    near_copies.drop_near_copies(rows, minhash_config).write.parquet(target)


def cut_repeats(
    rows: DataFrame, target: str, width: int = repeats.DEFAULT_WIDTH
) -> None:
    """Remove passages that occur in earlier texts. A split UTF-8 character becomes U+FFFD."""
    text = F.make_valid_utf8(F.col("kept").cast("string")).alias("text")
    repeats.remove_repeats(rows, width).select("doc_id", text, "spans").write.parquet(
        target
    )


def score(rows: DataFrame, target: str, training: str = "") -> None:
    """Compute each text's perplexity with a model trained on --training (default: the source)."""
    model = train_language_model(
        rows.sparkSession.read.parquet(training) if training else rows
    )
    score_documents(model, rows).write.parquet(target)


def mask_secrets(
    rows: DataFrame, target: str, mask: str = secret_scan.DEFAULT_MASK
) -> None:
    """Redact secrets in the text column, keeping all rows."""
    rows.withColumn("text", secret_scan.redact_secrets(mask=mask)).write.parquet(target)


def encode(rows: DataFrame, target: str, model: str = "") -> None:
    """Encode each text as token ids using the SentencePiece model file given by --model."""
    sentence_pieces.encode_documents(rows, _resolve_piece_model(model)).write.parquet(
        target
    )


def decode(rows: DataFrame, target: str, model: str = "") -> None:
    """Decode the token ids produced by `encode` back into text."""
    sentence_pieces.decode_documents(rows, _resolve_piece_model(model)).write.parquet(
        target
    )


def pack(
    rows: DataFrame,
    target: str,
    tokenizer: str = "",
    capacity: int = packing.DEFAULT_CAPACITY,
    end_id: int = packing.DEFAULT_END_ID,
) -> None:
    """Tokenize texts with the --tokenizer file and pack the token ids into training sequences."""
    tokenizer = tokenizer or resolve_tokenizer_path(packing.DEFAULT_TOKENIZER)
    packed_df = packing.pack_pieces(
        tokenize_into_pieces(rows, tokenizer, capacity, end_id), capacity
    )
    packing.assemble_sequences(packed_df).write.parquet(target)


def shard(
    rows: DataFrame,
    target: str,
    shards: int = sharding.DEFAULT_SHARDS,
    key: str = "doc_id",
) -> None:
    """Write the rows to one subdirectory per shard."""
    sharding.write_shards(rows, target, shards, key)


def archive(rows: DataFrame, target: str) -> None:
    """Write pages as WARC archives, plus a capture `index` table, to an absolute path or URI."""
    archives.write_archives(rows, target)
    captures.build_capture_index(rows.sparkSession, target).write.parquet(
        f"{target}/index"
    )


JOBS = (
    filter_quality,
    drop_exact_copies,
    drop_near_copies,
    cut_repeats,
    score,
    mask_secrets,
    encode,
    decode,
    pack,
    shard,
    archive,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = vars(_build_parser().parse_args(argv))
    job, master, source = (options.pop(name) for name in ("job", "master", "source"))
    spark = SparkSession.getActiveSession() or build_session(master)
    job(spark.read.parquet(source), **options)


def _resolve_piece_model(path: str) -> PieceModel:
    return load_piece_model(
        path or resolve_tokenizer_path(sentence_pieces.DEFAULT_MODEL)
    )


def _build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. Job parameters with defaults become options."""
    parser = argparse.ArgumentParser(
        prog="python -m syncgauge.llm", description=__doc__
    )
    parser.add_argument("--master", help="where Spark runs, unless spark-submit says")
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for job in JOBS:
        name = job.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("source", help="the Parquet table to read")
        subparser.add_argument("target", help="the new folder to write")
        for param in inspect.signature(job).parameters.values():
            if param.default is not param.empty:
                flag = f"--{param.name.replace('_', '-')}"
                default = param.default
                help_text = "default: %(default)s" if default else None
                subparser.add_argument(
                    flag, type=param.annotation, default=default, help=help_text
                )
    return parser
