"""Parity tests comparing the rebuilt tokenizers with the sentencepiece library on full texts."""

import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import models

from marketmill.errors import UnreadableInputError
from marketmill.llm.tokens import piece_model
from marketmill.llm.tokens.chunks import get_tokenizer_path
from marketmill.llm.tokens.piece_model import SPACE_MARK, PieceModel
from marketmill.llm.tokens.sentence_pieces import (
    PieceDecoder,
    PieceEncoder,
    decode_documents,
    encode_documents,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_noisy_texts,
    random_text,
    with_edge_case_rows,
)
from tests.support.compare import assert_same_rows, collect_by_key, rows_of


@pytest.fixture(scope="module")
def model_path():
    return get_tokenizer_path("piece_bpe_32k.model")


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value % 128 + 128]) + _encode_varint(value // 128)
    )


def _encode_field(field_number: int, value: int | float | bytes) -> bytes:
    if isinstance(value, bytes):
        return _encode_varint(field_number * 8 + 2) + _encode_varint(len(value)) + value
    if isinstance(value, float):
        return _encode_varint(field_number * 8 + 5) + struct.pack("<f", value)
    return _encode_varint(field_number * 8) + _encode_varint(value)


def _build_unigram_model(
    byte_fallback: bool,
    add_dummy_prefix: bool,
    collapse_whitespace: bool,
    extra_pieces: list[str],
) -> bytes:
    """Build a serialized unigram model with synthetic pieces and scores."""
    rng = random.Random(0)
    normal_pieces = [
        *"▁theCas.7",
        "▁the",
        "th",
        "he",
        "▁C",
        "at",
        "Cat",
        "▁▁",
        "'s",
        *extra_pieces,
    ]
    pieces = [("<unk>", 0.0, piece_model.UNKNOWN), ("<s>", 0.0, piece_model.CONTROL)]
    pieces.append(("<|endoftext|>", 0.0, piece_model.USER_DEFINED))
    pieces += [
        (f"<0x{byte:02X}>", 0.0, piece_model.BYTE)
        for byte in range(256 * byte_fallback)
    ]
    # Score the double space marker below two single markers, or odd-length runs would have tied segmentations.
    pieces += [
        (text, -20.0 if text == "▁▁" else rng.uniform(-9, -2), piece_model.NORMAL)
        for text in normal_pieces
    ]
    piece_fields = [
        _encode_field(
            1,
            _encode_field(1, text.encode())
            + _encode_field(2, score)
            + _encode_field(3, piece_type),
        )
        for text, score, piece_type in pieces
    ]
    return b"".join(
        [
            *piece_fields,
            _encode_field(2, _encode_field(35, byte_fallback)),
            _encode_field(
                3,
                _encode_field(3, add_dummy_prefix)
                + _encode_field(4, collapse_whitespace),
            ),
        ]
    )


def test_encoding_matches_sentencepiece_and_round_trips(spark, model_path):
    rows = with_edge_case_rows(
        [
            random_text(0, 30_000),
            *random_noisy_texts(2000),
            *(" " * n_spaces + "a" for n_spaces in range(70)),
        ]
    )
    reference = SentencePieceProcessor(model_file=model_path)
    encoded_df = encode_documents(make_documents_df(spark, rows), model_path)
    texts = [(doc_id, text or "") for doc_id, text in rows]
    expected = [
        (doc_id, reference.encode(text), True, SPACE_MARK not in text)
        for doc_id, text in texts
    ]
    assert_same_rows(rows_of(encoded_df), expected)
    decoded_df = decode_documents(encoded_df, model_path)
    assert_same_rows(
        rows_of(decoded_df),
        [(doc_id, text.replace(SPACE_MARK, " ")) for doc_id, text in texts],
    )


def test_decoding_matches_sentencepiece_and_returns_null_for_invalid_ids(
    spark, model_path
):
    rng = random.Random(0)
    reference = SentencePieceProcessor(model_file=model_path)
    candidate_ids = [0, reference.piece_to_id(SPACE_MARK), *range(3, 400, 7)]
    valid_id_lists = [
        [1, *rng.choices(candidate_ids, k=rng.randint(0, 8)), 2] for _ in range(300)
    ]
    id_lists = [*valid_id_lists, None, [5, None], [-1], [2**40]]
    decoded_df = decode_documents(
        spark.createDataFrame(enumerate(id_lists), "doc_id long, ids array<long>"),
        model_path,
    )
    assert collect_by_key(decoded_df, "doc_id", "text") == dict(
        enumerate([*map(reference.decode, valid_id_lists), *[None] * 4])
    )


@pytest.mark.parametrize("extra", [[], ["e▁C"]], ids=["within_words", "across_words"])
@pytest.mark.parametrize("collapse", [False, True])
@pytest.mark.parametrize("prefix", [False, True])
@pytest.mark.parametrize("byte_fallback", [False, True])
def test_unigram_models_match_sentencepiece(byte_fallback, prefix, collapse, extra):
    model = _build_unigram_model(byte_fallback, prefix, collapse, extra)
    reference = SentencePieceProcessor(model_proto=model)
    texts = [
        *random_noisy_texts(1000),
        *(text for text in EDGE_CASE_TEXTS if text is not None and "<0x" not in text),
    ]
    ids, parity = PieceEncoder(model, verify=True)(pa.array(texts))
    assert ids.to_pylist() == reference.encode(texts)
    assert parity.all()
    assert PieceDecoder(model)(ids).to_pylist() == list(
        map(reference.decode, ids.to_pylist())
    )


def test_parity_check_detects_incorrectly_rebuilt_tokenizer(model_path, monkeypatch):
    def build_bpe_without_merges(model: PieceModel) -> models.Model:
        return models.BPE(
            {piece.text: token_id for token_id, piece in enumerate(model.pieces)},
            [],
            byte_fallback=True,
        )

    monkeypatch.setattr(PieceModel, "_byte_pairs", build_bpe_without_merges)
    _, parity = PieceEncoder(Path(model_path).read_bytes(), verify=True)(
        pa.array(["1 2", "1 the 2", ""])
    )
    assert parity.tolist() == [True, False, True]


def test_rejects_corrupt_model(model_path):
    for content in (b"", b"not a model", Path(model_path).read_bytes()[:1001]):
        with pytest.raises(UnreadableInputError):
            PieceModel.parse(content)
