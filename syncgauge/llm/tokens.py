"""Byte-level BPE tokenization of documents, with splitting to a maximum sequence length."""

import json
import os
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from syncgauge.llm.arrays import expand_ranges, lengths_to_offsets
from syncgauge.llm.corpus import select_id_and_bytes
from syncgauge.llm.texts import (
    Texts,
    encode_by_word,
    to_id_list_array,
    iter_text_batches,
)

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

_BATCH_BYTES = 16 * 2**20

# Distinct words are concatenated into lines to amortize the tokenizer's per-string overhead.
_WORD_BYTES_AT_ONCE, _LINE_BYTES = 2**17, 2**11

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_WHITESPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file. `folder` defaults to the value of TOKENIZER_DIR."""
    folder = folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not folder:
        raise ValueError(f"give the folder of {name}, or set {TOKENIZER_DIR_ENV_VAR}")
    return os.path.join(folder, name)


def tokenize_into_pieces(
    documents: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split the ids into pieces of at most `capacity`.

    Only documents that exceed `capacity` are split, and only their first piece may be short. Returns
    `doc_id`, `piece` (zero-based), `start`, `length` and `ids` (little-endian uint32).

    Null or empty text yields only `end_id`, and special token strings are encoded as ordinary text.
    Every row produces its own pieces, even with a null or duplicate id. Other columns are ignored,
    and empty input returns no rows.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    _check_byte_level(json.loads(definition))
    # Safe to broadcast: the vocabulary size does not depend on the corpus.
    broadcast_definition = documents.sparkSession.sparkContext.broadcast(definition)
    texts_df = select_id_and_bytes(
        documents.select("doc_id", F.make_valid_utf8("text").alias("text"))
    )
    schema = "doc_id long, piece int, start long, length long, ids binary"
    return texts_df.mapInArrow(
        partial(_tokenize_and_split, broadcast_definition, capacity, end_id), schema
    )


def _check_byte_level(definition: dict) -> None:
    """Raise unless the definition is a plain byte-level tokenizer.

    Words can be encoded independently only if the tokenizer itself splits before spaces.
    """
    pre_tokenizer = definition["pre_tokenizer"] or {}
    splits_on_spaces = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    unsupported_features = [
        definition.get(step) for step in ("normalizer", "truncation", "padding")
    ]
    unsupported_features += [
        token for token in definition["added_tokens"] if not token["special"]
    ]
    if (
        not splits_on_spaces
        or pre_tokenizer["add_prefix_space"]
        or any(unsupported_features)
    ):
        raise ValueError("expected a plain byte-level BPE tokenizer")


def _tokenize_and_split(
    definition: Broadcast, capacity: int, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = None
    for batch, texts in iter_text_batches(batches, _BATCH_BYTES):
        encoder = encoder or _WordEncoder(definition.value)
        encoded = encode_by_word(
            texts, _flag_word_starts(texts), encoder, _WORD_BYTES_AT_ONCE
        )
        offsets = encoded.offsets.to_numpy()
        ids = np.insert(encoded.values.to_numpy(), offsets[1:], end_id).astype(
            "<i4", copy=False
        )

        token_counts = np.diff(offsets).astype(np.int64) + 1
        extra_piece_counts, remainders = np.divmod(token_counts - 1, capacity)
        row_idx, piece_idx = expand_ranges(extra_piece_counts + 1)
        ends = remainders[row_idx] + 1 + piece_idx * capacity
        lengths = np.minimum(ends, capacity)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_idx),
                "piece": piece_idx.astype(np.int32),
                "start": ends - lengths,
                "length": lengths,
                "ids": Texts(ids.view(np.uint8), 4 * lengths_to_offsets(lengths))
                .to_arrow()
                .cast("binary"),
            }
        )


def _flag_word_starts(texts: Texts) -> np.ndarray:
    """Return a mask of the spaces followed by non-whitespace, each of which starts a token."""
    data, offsets = texts
    is_non_whitespace = np.arange(256) > ord(" ")
    is_non_whitespace[_WHITESPACE_LEAD_BYTES] = False
    is_word_start = data == ord(" ")
    is_word_start[:-1] &= np.frombuffer(
        data[1:].tobytes().translate(is_non_whitespace.tobytes()), bool
    )
    is_word_start[offsets[offsets > 0] - 1] = False
    return is_word_start


class _WordEncoder:
    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        # In a byte-level vocabulary, each character of a token represents one byte.
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def __call__(self, words: Texts) -> pa.ListArray:
        data, offsets = words
        # Two words may share a line only if the tokenizer is guaranteed to split them again.
        continues_line = _flag_word_starts(words)[offsets[:-1]]
        continues_line &= np.diff(offsets[:-1] // _LINE_BYTES, prepend=-1) == 0
        lines = Texts(
            data, np.append(offsets[:-1][~continues_line], len(data))
        ).to_arrow()
        lines = lines.cast(pa.large_string()).to_pylist()
        encodings = self._tokenizer.encode_batch_fast(lines, add_special_tokens=False)
        ids = pa.array(
            [encoding.ids for encoding in encodings], pa.list_(pa.int32())
        ).values.to_numpy()
        return to_id_list_array(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )
