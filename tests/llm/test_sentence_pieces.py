"""Test encoding against the SentencePiece library, and the encode/decode round trip."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from syncgauge.llm.piece_model import PieceEncoder, load_piece_model
from syncgauge.llm.sentence_pieces import (
    DEFAULT_MODEL,
    decode_documents,
    encode_documents,
    run_sentence_pieces,
)
from syncgauge.llm.texts import Texts
from syncgauge.llm.tokens import resolve_tokenizer_path
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    prose,
    read_sample_texts,
    with_conflicting_columns,
    write_documents,
)


@pytest.fixture(scope="module")
def model():
    return load_piece_model(resolve_tokenizer_path(DEFAULT_MODEL))


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=resolve_tokenizer_path(DEFAULT_MODEL))


def test_encoding_matches_sentencepiece_and_round_trips(model, library):
    encoder = PieceEncoder(model)
    pieces = (
        model.pieces.to_arrow().take(model.searched).cast(pa.large_string()).to_pylist()
    )
    concatenated_pieces = st.lists(st.sampled_from(pieces), max_size=12).map("".join)
    text_strategy = (
        concatenated_pieces | st.text(" -=ae\n", max_size=60) | st.text(max_size=20)
    )

    @settings(max_examples=200, deadline=None, database=None)
    @given(st.lists(text_strategy.filter(lambda text: "▁" not in text), max_size=8))
    def check(texts):
        ids = encoder.encode(Texts.of(pa.array(texts, pa.string())))
        assert ids.to_pylist() == [library.encode(text) for text in texts]
        assert model.decode(ids).to_pylist() == [text.encode() for text in texts]

    check()


def test_report_ids_match_sentencepiece(spark, tmp_path, library):
    texts = [
        *read_sample_texts("sf0.01").values(),
        *EDGE_CASE_TEXTS,
        prose(100_000, 1),
        " " * 999,
        "a▁b",
    ]
    rows = collect_by_id(run_sentence_pieces(spark, write_documents(tmp_path, texts)))
    for doc_id, text in enumerate(texts):
        ids = library.encode(text or "")
        assert rows[doc_id][1:] == (len(ids), ids, text != "a▁b")


def test_round_trip_handles_null_ids_duplicate_rows_and_conflicting_columns(
    spark, model
):
    rows = [(None, " héllo  wörld "), (1, "東京🦆"), (1, "東京🦆"), (2, None)]
    encoded_df = encode_documents(
        with_conflicting_columns(documents(spark, rows)), model
    )
    assert_same_rows(
        decode_documents(encoded_df, model),
        [(doc_id, text or "") for doc_id, text in rows],
    )


def test_decodes_edge_case_id_lists(spark, model, library):
    id_lists = [
        None,
        [],
        [1, *library.encode("hi"), 2],
        [library.piece_to_id("<0xC3>")],
    ]
    df = spark.createDataFrame(pa.table({"doc_id": range(4), "ids": id_lists}))
    assert_same_rows(decode_documents(df, model), list(enumerate(["", "", "hi", "�"])))
    with pytest.raises(ValueError, match="ids must lie"):
        model.decode(pa.array([[32_000]]))


def test_empty_input_returns_no_rows(spark, model):
    assert encode_documents(documents(spark, []), model).collect() == []
