"""Tests for token counting and packing, checked against the tokenizers library on full texts."""

import json
import struct
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from marketmill.errors import InvalidRequestError, UnreadableInputError
from marketmill.llm.tokens import chunks
from marketmill.llm.tokens.byte_pairs import create_encoder
from marketmill.llm.tokens.counts import count_tokens
from marketmill.llm.tokens.packing import (
    assemble_sequences,
    best_fit_decreasing,
    pack_documents,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    make_documents_df,
    hypothesis_settings,
    random_noisy_texts,
    random_text,
    with_edge_case_rows,
)
from tests.support.compare import assert_same_rows, rows_of


def _unpack_token_ids(packed: bytes) -> list[int]:
    return [token_id for (token_id,) in struct.iter_unpack("<I", packed)]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_counts_match_reference_tokenizer(spark, name):
    path = chunks.get_tokenizer_path(name)
    rows = with_edge_case_rows([random_text(0, 30_000), *random_noisy_texts(500)])
    encode = Tokenizer.from_file(path).encode
    expected = [
        (doc_id, len((text or "").encode()), len(encode(text or "").ids))
        for doc_id, text in rows
    ]
    assert_same_rows(
        rows_of(count_tokens(make_documents_df(spark, rows), path)), expected
    )


@pytest.mark.parametrize("operator", [count_tokens, pack_documents])
def test_rejects_tokenizer_with_cross_word_merges_or_missing_file(
    spark, tmp_path, operator
):
    # A synthetic vocabulary whose only merge crosses a word boundary.
    model = {"type": "BPE", "vocab": {"a": 0, " ": 1, "a ": 2}, "merges": [["a", " "]]}
    (tmp_path / "joining.json").write_text(
        json.dumps({"version": "1.0", "model": model})
    )
    with pytest.raises(InvalidRequestError, match="joining.json"):
        operator(make_documents_df(spark, []), f"{tmp_path}/joining.json")
    with pytest.raises(UnreadableInputError, match="absent.json"):
        operator(make_documents_df(spark, []), f"{tmp_path}/absent.json")


def test_fast_encoder_matches_reference_on_all_tokens_and_latin_characters():
    definition = chunks.read_vocabulary_file(
        chunks.get_tokenizer_path("byte_bpe_50k.json")
    )
    tokenizer = chunks.load_tokenizer(definition)
    encoder = create_encoder(definition)
    tokens = tokenizer.decode_batch(
        [[token_id] for token_id in range(tokenizer.get_vocab_size())], False
    )
    texts = [
        *tokens,
        *map(str.__add__, tokens, reversed(tokens)),
        *(f"a{chr(code_point) * 2} 1" for code_point in range(0x260)),
    ]
    assert not isinstance(encoder, chunks.ChunkEncoder)
    assert encoder(texts).to_pylist() == [
        encoding.ids for encoding in tokenizer.encode_batch_fast(texts)
    ]


def test_chunk_cache_reuses_results_and_stays_correct_after_eviction(monkeypatch):
    monkeypatch.setattr(chunks, "_MOST_REMEMBERED", 2)
    compute_counts = Counter()
    cache = chunks.ChunkCache(
        lambda misses: compute_counts.update(misses)
        or pa.array(map(str.upper, misses), pa.string())
    )
    for text in ("a b c b", "d c b", "a c"):
        assert (
            "".join(cache(chunks.split_before_spaces(pa.array([text]))).to_pylist())
            == text.upper()
        )
    assert compute_counts == {"a": 1, " b": 1, " c": 3, "d": 1}


@hypothesis_settings
@given(
    st.integers(1, 70).flatmap(
        lambda capacity: st.tuples(
            st.just(capacity), st.lists(st.integers(1, capacity), min_size=1)
        )
    )
)
def test_best_fit_decreasing_matches_brute_force(case):
    capacity, lengths = case
    bin_ids, _ = best_fit_decreasing(np.array(lengths), capacity)
    assert sorted(np.bincount(bin_ids, lengths)) == brute_force.best_fit_bin_sizes(
        lengths, capacity
    )


def test_packing_includes_each_token_once_and_splits_only_long_documents(spark):
    path = chunks.get_tokenizer_path("byte_bpe_50k.json")
    capacity = 64
    boundary_texts = [" ".join(["the"] * n_tokens) for n_tokens in (63, 64, 127, 128)]
    rows = with_edge_case_rows(
        [*boundary_texts, random_text(0, 5000), *random_noisy_texts(500)]
    )
    pieces_df = pack_documents(
        make_documents_df(spark, rows), path, capacity, end_id=7, pieces_per_shard=300
    )

    expected = []
    encode = Tokenizer.from_file(path).encode
    for doc_id, text in rows:
        ids = [*encode(text or "").ids, 7]
        stops = sorted(range(len(ids), 0, -capacity))
        for piece_index, (start, stop) in enumerate(zip([0, *stops], stops)):
            expected.append((doc_id, piece_index, start, stop - start, ids[start:stop]))
    pieces = sorted(pieces_df.collect(), key=lambda piece: piece.offset)
    assert_same_rows(
        [(*piece[:4], _unpack_token_ids(piece.token_ids)) for piece in pieces], expected
    )

    sequences = assemble_sequences(pieces_df).collect()
    for sequence in sequences:
        sequence_pieces = [
            piece for piece in pieces if piece.sequence_id == sequence.sequence_id
        ]
        *offsets, size = accumulate(
            (piece.length for piece in sequence_pieces), initial=0
        )
        assert sequence.offsets == offsets and size <= capacity
        assert sequence.token_ids == b"".join(
            piece.token_ids for piece in sequence_pieces
        )
    assert len(sequences) <= 1.02 * len(
        brute_force.best_fit_bin_sizes((piece.length for piece in pieces), capacity)
    )
