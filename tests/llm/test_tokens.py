"""Tests for the transducer: parity with the SentencePiece library and exact round trips."""

import os
import struct
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from castmart.llm import tokens
from castmart.llm.piece_model import parse_piece_model
from castmart.llm.transducer import PieceTransducer
from tests.llm.corpus import BLANK_TEXTS, TEXT_SCHEMA, TextGenerator

EDGE_CASE_TEXTS = [
    "  a   b" + " " * 37,
    "<s> </s> <0x41> <unk>",
    "江戸 😀 ₧\0\r\n",
    "a" * 3_000,
    "=-" * 99,
]
FRAGMENT_STRATEGY = st.sampled_from([*" ▁abﬁＡ\t\u0301", "  ", "ab", "the", "ing"])
TEXTS_STRATEGY = st.lists(
    st.lists(FRAGMENT_STRATEGY | st.text(max_size=3)).map("".join), min_size=1
)


def encode_model_field(field_number, value):
    """Encode a protobuf field. Appending it to a model file overrides the existing value."""

    def encode_varint(n):
        return (
            bytes([n]) if n < 128 else bytes([n % 128 + 128]) + encode_varint(n // 128)
        )

    if isinstance(value, bytes):
        return encode_varint(8 * field_number + 2) + encode_varint(len(value)) + value
    if isinstance(value, float):
        return encode_varint(8 * field_number + 5) + struct.pack("<f", value)
    return encode_varint(8 * field_number) + encode_varint(value)


def standard_model():
    return Path(os.environ["TOKENIZER_DIR"], tokens.DEFAULT_MODEL).read_bytes()


def squeezing_model():
    return standard_model() + encode_model_field(3, encode_model_field(4, True))


def rewriting_model():
    rules = SentencePieceNormalizer(
        rule_name="nmt_nfkc_cf"
    ).serialized_normalizer_spec()
    return standard_model() + encode_model_field(
        3,
        rules
        + encode_model_field(3, True)
        + encode_model_field(4, True)
        + encode_model_field(5, True),
    )


def unigram_model():
    """Build a unigram model with a hand-written vocabulary and no byte pieces or leading space."""
    scores = {
        "▁": -2,
        "a": -3,
        "b": -3.5,
        "ab": -4.25,
        "ba": -4,
        "▁a": -5.5,
        "aba": -9,
        "the": -6,
    }
    model = encode_model_field(
        1, encode_model_field(1, b"<unk>") + encode_model_field(3, 2)
    )
    for piece, score in scores.items():
        model += encode_model_field(
            1,
            encode_model_field(1, piece.encode()) + encode_model_field(2, float(score)),
        )
    return model + encode_model_field(
        3, encode_model_field(3, False) + encode_model_field(4, False)
    )


@cache
def both_tokenizers(make_model):
    model_bytes = make_model()
    return PieceTransducer(parse_piece_model(model_bytes)), SentencePieceProcessor(
        model_proto=model_bytes
    )


@pytest.mark.parametrize(
    "make_model", [standard_model, squeezing_model, rewriting_model, unigram_model]
)
@settings(deadline=None, derandomize=True)
@given(texts=TEXTS_STRATEGY)
def test_encode_and_decode_match_sentencepiece(make_model, texts):
    transducer, reference = both_tokenizers(make_model)
    ids = transducer.encode(pa.array(texts))
    assert ids.to_pylist() == reference.encode(texts, num_threads=1)
    assert transducer.decode(ids) == [
        reference.decode(row_ids) if row_ids else "" for row_ids in ids.to_pylist()
    ]


def test_adjacent_piece_encoding_matches_sentencepiece():
    transducer, reference = both_tokenizers(standard_model)
    pieces = [reference.id_to_piece(id_) for id_ in range(len(reference))]
    texts = [
        piece + pieces[n * n % 3_000] for n, piece in enumerate(pieces)
    ] + EDGE_CASE_TEXTS
    assert transducer.encode(pa.array(texts)).to_pylist() == reference.encode(
        texts, num_threads=1
    )


def test_round_trip_handles_edge_cases_long_texts_and_duplicates(spark, frame):
    texts = [*BLANK_TEXTS, *EDGE_CASE_TEXTS * 2, TextGenerator("cc").text(300_000)]
    tokenizer = tokens.load_tokenizer(spark)
    docs = frame(
        f"{TEXT_SCHEMA}, n_tokens string", [(1, text, "mine") for text in texts]
    )
    rows = (
        tokens.decode(tokens.encode(docs, tokenizer), tokenizer).toArrow().to_pylist()
    )
    assert [row["decoded"] for row in rows] == [text or "" for text in texts]
    assert all(
        row["round_trip"] and row["n_tokens"] == len(row["token_ids"]) for row in rows
    )


def test_flags_lossy_text_and_decodes_invalid_ids(frame):
    transducer, reference = both_tokenizers(standard_model)
    assert (
        not tokens.encode(frame(TEXT_SCHEMA, [(1, "a▁b")]), transducer)
        .first()
        .round_trip
    )
    word_id = reference.piece_to_id("▁word")
    invalid_byte_id = reference.piece_to_id("<0xFF>")
    id_lists = [
        None,
        [],
        [1, word_id, word_id, 2],
        [None, -1, 10**6],
        [invalid_byte_id],
    ]
    result = tokens.decode(
        frame("token_ids array<int>", [(ids,) for ids in id_lists]), transducer
    )
    assert [row.decoded for row in result.collect()] == [
        "",
        "",
        "word word",
        " ⁇ " * 3,
        "\ufffd",
    ]


def test_invalid_utf8_is_encoded_as_replacement_characters(spark):
    # This text is intentionally corrupted.
    docs = spark.range(1).selectExpr("string(X'61FF62') AS text")
    transducer, reference = both_tokenizers(standard_model)
    assert tokens.encode(docs, transducer).first().token_ids == reference.encode(
        "a\ufffdb"
    )


def test_rejects_model_with_whitespace_as_suffix():
    with pytest.raises(ValueError, match="spaces as suffixes"):
        parse_piece_model(
            unigram_model() + encode_model_field(2, encode_model_field(24, True))
        )
