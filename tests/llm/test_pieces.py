from __future__ import annotations

import os
import random
from pathlib import Path

import pytest
import sentencepiece
from hypothesis import given
from hypothesis import strategies as st

from stockflow.llm.piece_model import load_piece_model
from stockflow.llm.pieces import decode_pieces, encode_texts
from stockflow.llm.queries import piece_encoding
from stockflow.sources.tables import read_with_inferred_schema
from tests.llm.corpus import documents, generate_text, with_conflicting_columns
from tests.support import collect_column, make_df, rows


@pytest.fixture(scope="module")
def model_path():
    return Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def model(model_path):
    return load_piece_model(model_path)


@pytest.fixture(scope="module")
def library(model_path):
    return sentencepiece.SentencePieceProcessor(model_file=str(model_path))


def test_encoding_matches_sentencepiece_and_round_trips(spark, model, library):
    rng = random.Random(1)
    pieces = [
        library.id_to_piece(piece_id).replace("▁", " ")
        for piece_id in range(259, len(library))
    ]
    texts = [
        "",
        " ",
        "  two  spaces ",
        "a\n\tb\r\n",
        "\0a\0",
        "😀𓀀é ﬁ",
        "<s> <0x41>",
        " " * 77 + "x",
        "same",
        "same",
    ]
    texts += [
        "a" * 50_000,
        generate_text(1, 2000).replace(" ", ""),
        " ".join([generate_text(2, 1000)] * 700),
        generate_text(2, 1500),
    ]
    texts += ["".join(rng.choices(pieces, k=30)) for _ in range(1000)]
    encoded = encode_texts(
        with_conflicting_columns(documents(spark, texts)).coalesce(1), model
    ).toArrow()
    assert encoded["piece_ids"].to_pylist() == library.encode(texts)
    assert all(encoded["round_trip"].to_pylist())
    assert (
        collect_column(
            decode_pieces(spark.createDataFrame(encoded.select(["piece_ids"])), model),
            "text",
        )
        == texts
    )


@given(texts=st.lists(st.text(), min_size=30, max_size=60))
def test_encoding_matches_sentencepiece_for_arbitrary_text(
    spark, model, library, texts
):
    assert collect_column(
        encode_texts(documents(spark, texts).coalesce(1), model), "piece_ids"
    ) == library.encode(texts)


def test_nulls_propagate_and_whitespace_marker_does_not_round_trip(
    spark, model, library
):
    encoded = encode_texts(documents(spark, [None], (None, "a▁b")), model)
    assert rows(encoded) == [
        (0, None, None, None),
        (None, "a▁b", library.encode("a b"), False),
    ]
    assert decode_pieces(encode_texts(documents(spark, []), model), model).isEmpty()


def test_invalid_and_special_ids_decode_without_error(spark, model, library):
    hello_ids = library.encode("hello")
    edge_cases = [
        None,
        [],
        [1, *hello_ids, 0, None, -7, 10**6, 2],
        [*hello_ids, library.piece_to_id("<0xC3>")],
    ]
    decoded = decode_pieces(
        make_df(spark, "piece_ids ARRAY<INT>", *zip(edge_cases)), model
    )
    assert collect_column(decoded, "text") == [None, "", "hello", "hello�"]


def test_rejects_non_bpe_model(model_path, tmp_path):
    # Appending an empty trainer spec selects the default model type, which is not BPE.
    (tmp_path / "other.model").write_bytes(model_path.read_bytes() + b"\x12\x00")
    with pytest.raises(ValueError, match="BPE"):
        load_piece_model(tmp_path / "other.model")


def test_encodes_all_sample_documents_losslessly(spark, small_dir, library):
    result = (
        piece_encoding(spark, small_dir)
        .join(read_with_inferred_schema(spark, small_dir, "documents"), "doc_id")
        .toArrow()
    )
    assert result["piece_ids"].to_pylist() == library.encode(result["text"].to_pylist())
    assert len(result) == 1000 and all(result["round_trip"].to_pylist())
