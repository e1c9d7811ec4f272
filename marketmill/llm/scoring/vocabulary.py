"""Tokenize documents, build the language model's vocabulary, and encode documents as blocks of token ids.

A text is tokenized into its words, with ASCII letters lowercased, followed by one end token. The vocabulary is an
ordinary sharded table. Frequent words get small ids, which lets n-grams pack into a few bytes.
"""

from collections.abc import Iterable, Iterator
from itertools import starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from marketmill.llm.core import arrays, codec, terms
from marketmill.llm.core.blocks import (
    select_id_and_text,
    cogroup_apply,
    iter_numbered_blocks,
)
from marketmill.llm.core.cells import Exchange, read_responses
from marketmill.llm.core.memory import reusing_memory
from marketmill.llm.core.words import TokenizedTexts

START, UNKNOWN, _FIRST_WORD = 0, 1, 2

VOCABULARY_SCHEMA = "shard long, token string, id long, count long"

# ``log_counts`` is the sum of log10(count + 1) over each document's tokens. ``packed`` holds all the token ids.
ENCODED_SCHEMA = (
    "block long, doc_id array<long>, training array<boolean>, n_tokens array<long>, n_known array<long>, "
    "log_counts array<double>, score array<double>, packed binary"
)

# Words never contain whitespace, so the end token cannot collide with a word.
_END_TOKEN = "\n"


def tokenize_documents(
    documents: DataFrame, training: Column, block_bytes: int, exchange: Exchange
) -> DataFrame:
    """Return one row per block, with tokens as indices into its terms. Only ``training`` rows add to term counts."""

    @reusing_memory
    def tokenize_block(block: int, table: pa.Table) -> pa.RecordBatch:
        words = TokenizedTexts(pc.ascii_lower(table["text"]))
        tokens = pa.concat_arrays([words.vocabulary, pa.array([_END_TOKEN])])
        token_ids = np.insert(words.ids, words.offsets[1:], len(words.vocabulary))
        training_ids = token_ids[
            np.repeat(table["training"].to_numpy(), words.counts + 1)
        ]
        term_positions, term_cells = terms.index_terms(
            block, tokens, np.bincount(training_ids, minlength=len(tokens)), exchange
        )
        return pa.record_batch(
            {
                "block": [block],
                "doc_id": arrays.to_list_array(
                    table["doc_id"].combine_chunks(), [len(table)]
                ),
                "training": arrays.to_list_array(
                    table["training"].combine_chunks(), [len(table)]
                ),
                "packed": [
                    codec.pack(
                        words.counts + 1, arrays.downcast(term_positions)[token_ids]
                    )
                ],
                "terms": term_cells,
            }
        )

    def tokenize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return starmap(tokenize_block, iter_numbered_blocks(batches, block_bytes))

    schema = f"block long, doc_id array<long>, training array<boolean>, packed binary, {terms.TERMS_COLUMN_DDL}"
    return select_id_and_text(
        documents, training.eqNullSafe(True).alias("training")
    ).mapInArrow(tokenize_partition, schema)


def build_vocabulary(blocks: DataFrame, exchange: Exchange) -> DataFrame:
    """Return each distinct training token in the ``tokenize_documents`` output with its id and count."""

    def assign_ids(cells: pa.Table) -> pa.Table:
        tokens, counts, _ = terms.read_terms(cells)
        totals = np.zeros(len(tokens.dictionary), np.int64)
        np.add.at(totals, tokens.indices.to_numpy(), counts)
        table = pa.table({"token": tokens.dictionary, "count": totals}).filter(
            totals > 0
        )
        table = table.sort_by([("count", "descending"), ("token", "ascending")])
        shard = np.full(len(table), cells["shard"][0].as_py())
        ids = _FIRST_WORD + np.arange(len(table)) * exchange.shards + shard
        return pa.table(
            {
                "shard": shard,
                "token": table["token"],
                "id": ids,
                "count": table["count"],
            }
        )

    return (
        exchange.delivered(terms.explode_term_cells(blocks), "shard")
        .groupBy("shard")
        .applyInArrow(assign_ids, VOCABULARY_SCHEMA)
    )


def encode_blocks(
    blocks: DataFrame, vocabulary_df: DataFrame, exchange: Exchange
) -> DataFrame:
    """Encode the ``tokenize_documents`` output as vocabulary ids, with ``score`` initialised to zero."""

    def lookup_tokens(vocabulary_shard: pa.Table, cells: pa.Table) -> pa.Table:
        tokens, _, requests = terms.read_terms(cells)
        matches = (
            vocabulary_shard.select(["id", "count"])
            .take(pc.index_in(tokens.dictionary, vocabulary_shard["token"]))
            .take(tokens.indices)
        )
        ids = matches["id"].fill_null(UNKNOWN)
        counts = matches["count"].fill_null(0)
        return exchange.answer(requests, ids.to_numpy(), counts.to_numpy())

    @reusing_memory
    def encode_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        lengths, term_indices = codec.unpack_row(block)
        ids, counts = read_responses(responses)
        starts = arrays.offsets_of(lengths)[:-1]
        return pa.table(
            {
                **{name: block[name] for name in ("block", "doc_id", "training")},
                "n_tokens": [lengths],
                "n_known": [
                    np.add.reduceat((counts > 0)[term_indices], starts, dtype=np.int64)
                ],
                "log_counts": [
                    np.add.reduceat(np.log10(counts + 1)[term_indices], starts)
                ],
                "score": [np.zeros(len(lengths))],
                "packed": [codec.pack(arrays.downcast(ids)[term_indices])],
            }
        )

    responses = exchange.consult(
        vocabulary_df, terms.explode_term_cells(blocks), lookup_tokens
    )
    return cogroup_apply(
        blocks.drop("terms"), responses, "block", encode_block, ENCODED_SCHEMA
    )


def grams_of(block: pa.Table, order: int) -> list[np.ndarray]:
    """Return the document index, the ``order - 1`` preceding ids and the id of each token in an encoded block."""
    (ids,) = codec.unpack_row(block)
    lengths = block["n_tokens"][0].values.to_numpy()
    ngrams = [ids]
    starts = arrays.offsets_of(lengths)[:-1]
    while len(ngrams) < order:
        ngrams.insert(0, np.roll(ngrams[0], 1))
        ngrams[0][starts] = START
    return [arrays.parent_indices(lengths), *ngrams]
