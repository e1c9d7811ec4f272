"""Count tokens without materializing token ids.

A tokenizer splits a text into pre-tokens, then splits each pre-token into subwords regardless of context. Each block
is reduced to per-document pre-token frequencies. Each distinct pre-token in the corpus is then tokenized once, on
the shard that owns it, and its subword count is joined back to the frequencies and summed.
"""

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from marketmill.errors import InvalidRequestError
from marketmill.llm.core import arrays, codec, terms
from marketmill.llm.core.blocks import (
    Layout,
    select_id_and_text,
    cogroup_apply,
    iter_numbered_blocks,
)
from marketmill.llm.core.cells import Exchange, read_responses
from marketmill.llm.core.storage import Workspace, materialize
from marketmill.llm.tokens import chunks

_FREQUENCIES_SCHEMA = (
    f"block long, doc_id array<long>, packed binary, {terms.TERMS_COLUMN_DDL}"
)

# Represents any added token, which counts as one token. Real pre-tokens are never empty, so it cannot collide.
_ADDED_TOKEN_PLACEHOLDER = ""


class _PreTokenizer:
    """Runs the tokenizer stages that precede the model: added token splitting, normalisation and pre-tokenization."""

    def __init__(self, tokenizer: Tokenizer):
        added_tokens = sorted(
            (token.content for token in tokenizer.get_added_tokens_decoder().values()),
            key=len,
        )
        self._between_added = re.compile(
            "|".join(map(re.escape, reversed(added_tokens))) or "(?!)"
        ).split
        self._normalise = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._memo = chunks.ChunkCache(
            lambda new_chunks: pa.array(
                map(self._of_chunk, new_chunks), pa.list_(pa.string())
            )
        )

    def _of_chunk(self, chunk: str) -> list[str]:
        pre_tokens = []
        for segment in self._between_added(chunk):
            pre_tokens += [
                pre_token for pre_token, _ in self._split(self._normalise(segment))
            ]
            pre_tokens.append(_ADDED_TOKEN_PLACEHOLDER)
        return pre_tokens[:-1]

    def __call__(self, texts: pa.Array | pa.ChunkedArray) -> pa.ListArray:
        text_chunks = chunks.split_before_spaces(texts)
        return chunks.concat_chunk_values(text_chunks, self._memo(text_chunks))


def _count_subword_tokens(tokenizer: Tokenizer, pre_tokens: pa.Array) -> np.ndarray:
    tokenize = tokenizer.model.tokenize
    pre_token_array = pre_tokens.to_numpy(zero_copy_only=False)
    return np.array(
        [
            1 if pre_token == _ADDED_TOKEN_PLACEHOLDER else len(tokenize(pre_token))
            for pre_token in pre_token_array
        ],
        np.int64,
    )


def _require_independent_pre_tokens(tokenizer: Tokenizer, path: str) -> None:
    probe_text = chunks.build_probe_text(tokenizer)
    expected_count = len(tokenizer.encode(probe_text, add_special_tokens=False))
    pre_tokens = (
        tokenizer.pre_tokenizer
        and _PreTokenizer(tokenizer)(pa.array([probe_text])).flatten()
    )
    if (
        not pre_tokens
        or _count_subword_tokens(tokenizer, pre_tokens).sum() != expected_count
    ):
        raise InvalidRequestError(
            f"the tokenizer at {path} does not split texts into independent pre-tokens at spaces"
        )


def _build_frequency_batch(
    block: int, documents: pa.Table, pre_tokens: pa.ListArray, exchange: Exchange
) -> pa.RecordBatch:
    """Return a single-row batch holding the block's per-document pre-token frequencies."""
    encoded = pre_tokens.flatten().dictionary_encode()
    term_indices = encoded.indices.to_numpy()
    term_positions, term_cells = terms.index_terms(
        block, encoded.dictionary, np.bincount(term_indices), exchange
    )
    doc_indices = arrays.parent_indices(arrays.list_lengths(pre_tokens))
    doc_term_keys, frequencies = np.unique(
        doc_indices * len(encoded.dictionary) + term_positions[term_indices],
        return_counts=True,
    )
    byte_lengths = pc.binary_length(documents["text"]).to_numpy().astype(np.int64)
    return pa.record_batch(
        {
            "block": [block],
            "doc_id": arrays.to_list_array(
                documents["doc_id"].combine_chunks(), [len(documents)]
            ),
            "packed": [
                codec.pack(byte_lengths, np.diff(doc_term_keys, prepend=0), frequencies)
            ],
            "terms": term_cells,
        }
    )


def _sum_token_counts(block: pa.Table, replies: pa.Table) -> pa.Table:
    byte_lengths, key_deltas, frequencies = codec.unpack_row(block)
    totals = np.zeros(len(byte_lengths), np.int64)
    if len(replies):
        (subword_counts,) = read_responses(replies)
        doc_indices, term_indices = np.divmod(
            np.cumsum(key_deltas), len(subword_counts)
        )
        np.add.at(totals, doc_indices, frequencies * subword_counts[term_indices])
    return pa.table(
        {
            "doc_id": block["doc_id"][0].values,
            "n_bytes": byte_lengths,
            "n_tokens": totals,
        }
    )


def count_tokens(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each row, using a ``tokenizers`` JSON file.

    Special tokens are not added, and any that appear in a text count as one token each. A null or empty text has zero
    tokens. Rows are counted independently, so ids may be null or duplicated. Raises ``InvalidRequestError`` if the
    tokenizer's output for a pre-token depends on its context.
    Texts are never truncated, other columns are ignored, and empty input gives empty output.
    """
    spark = documents.sparkSession
    tokenizer_broadcast = spark.sparkContext.broadcast(
        chunks.read_vocabulary_file(tokenizer_path)
    )
    _require_independent_pre_tokens(
        chunks.load_tokenizer(tokenizer_broadcast.value), tokenizer_path
    )
    layout = Layout.of(documents)
    exchange = Exchange(layout.shards)

    def compute_frequencies(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pre_tokenize = _PreTokenizer(chunks.load_tokenizer(tokenizer_broadcast.value))
        for block, table in iter_numbered_blocks(batches, layout.block_bytes):
            yield _build_frequency_batch(
                block, table, pre_tokenize(table["text"]), exchange
            )

    def count_subwords(cells: pa.Table) -> pa.Table:
        pre_tokens, _, requests = terms.read_terms(cells)
        counts = _count_subword_tokens(
            chunks.load_tokenizer(tokenizer_broadcast.value), pre_tokens.dictionary
        )
        return exchange.answer(requests, counts[pre_tokens.indices.to_numpy()])

    with Workspace(spark) as workspace:
        frequencies = select_id_and_text(documents).mapInArrow(
            compute_frequencies, _FREQUENCIES_SCHEMA
        )
        blocks = workspace.store(frequencies, layout.by_block)
        subword_counts = exchange.serve(
            terms.explode_term_cells(blocks), count_subwords
        )
        return materialize(
            cogroup_apply(
                blocks.drop("terms"),
                subword_counts,
                "block",
                _sum_token_counts,
                "doc_id long, n_bytes long, n_tokens long",
            )
        )
