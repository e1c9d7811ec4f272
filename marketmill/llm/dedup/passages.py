"""Passage-level deduplication: remove passages that occur in an earlier document, using Aho-Corasick matching.

1. Count window hashes across the corpus to find each document's candidate passages, which may be duplicates.
2. Shuffle the candidates into shards and verify them word by word. All windows of a verified passage first occur in
   the same document.
3. Send each passage to the blocks that may contain it. Each block compiles its passages into automata of bounded size
   and scans all its documents with them to locate every occurrence.

Hashes are only used for candidate selection and partitioning, so the result is exact. Documents are only scanned with
their own block's automata, so the work scales linearly with the corpus size.
"""

from collections.abc import Iterator
from itertools import chain, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sha2, substring, unhex
from pyspark.sql.types import StructType

from marketmill.errors import InvalidRequestError
from marketmill.llm.core import arrays
from marketmill.llm.core.blocks import (
    Layout,
    assign_blocks,
    select_id_and_text,
    cogroup_apply,
    pack_passthrough_columns,
    unpack_passthrough_columns,
)
from marketmill.llm.core.census import read_hash_occurrences, count_hash_occurrences
from marketmill.llm.core.storage import Workspace, materialize
from marketmill.llm.core.words import TokenizedTexts, window_hashes, window_ids

_RESULT_SCHEMA = "n_words long, n_removed long, removed_spans array<struct<start: long, length: long>>"

# More frequent windows are sharded by content, since sharding by first document would put all copies in one shard.
_MAX_RARE_WINDOW_OCCURRENCES = 8

_MAX_WINDOWS_PER_PASSAGE = 256
_WORDS_PER_AUTOMATON = 200_000

# Encode each word as a few 5-bit symbols, because the automaton searches a state's transitions linearly.
_SYMBOL_BITS = 5


def _hash_windows(words: TokenizedTexts, window: int) -> tuple[np.ndarray, np.ndarray]:
    starts, text_indices = words.windows(window)
    return window_hashes(words.hashes(), window)[starts], text_indices


def _window_minimizers(
    hashes: np.ndarray, starts: np.ndarray, window: int
) -> np.ndarray:
    """Return each window's minimizer, which depends only on its words and is likely shared by adjacent windows."""
    ngram_size = window // 3 + 1
    ngram_hashes = window_hashes(hashes, ngram_size)
    minimizers = ngram_hashes[starts]
    for shift in range(1, window - ngram_size + 1):
        np.minimum(minimizers, ngram_hashes[starts + shift], out=minimizers)
    return minimizers.view(np.int64)


def _find_window_runs(
    starts: np.ndarray, *keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive windows with equal keys."""
    return arrays.find_runs(starts - np.arange(len(starts)), *keys)


def _find_candidate_passages(blocks: DataFrame, window: int, shards: int) -> DataFrame:
    """Return each block's distinct candidate passages, split so that identical windows always go to the same shard."""

    def extract_candidates(block: pa.Table, block_occurrences: pa.Table) -> pa.Table:
        words = TokenizedTexts(block["text"])
        hashes = words.hashes()
        starts, text_indices = words.windows(window)
        frequencies, shard_keys = read_hash_occurrences(
            window_hashes(hashes, window)[starts], block_occurrences, shards
        )
        is_candidate = (frequencies > 1) & block["doc_id"].is_valid().to_numpy()[
            text_indices
        ]
        starts = starts[is_candidate]
        text_indices = text_indices[is_candidate]
        shard_keys = shard_keys[is_candidate]
        is_frequent = frequencies[is_candidate] > _MAX_RARE_WINDOW_OCCURRENCES
        shard_keys[is_frequent] = _window_minimizers(
            hashes, starts[is_frequent], window
        )

        positions_in_run = arrays.concat_ranges(
            0, _find_window_runs(starts, text_indices, shard_keys)[1]
        )
        chunk_indices = positions_in_run // np.where(
            is_frequent, window, _MAX_WINDOWS_PER_PASSAGE
        )
        run_starts, run_lengths = _find_window_runs(
            starts, text_indices, shard_keys, chunk_indices
        )
        block_candidates = pa.table(
            {
                "block": block["block"].take(text_indices[run_starts]),
                "shard": arrays.hash_to_bucket(
                    arrays.hash_rows(shard_keys[run_starts]), shards
                ),
                "stretch": words.joined(starts[run_starts], run_lengths + window - 1),
                "doc_id": block["doc_id"].take(text_indices[run_starts]),
            }
        )
        grouped = block_candidates.group_by(
            ["block", "shard", "stretch"], use_threads=False
        )
        return grouped.aggregate([("doc_id", "min"), ("doc_id", "max")])

    occurrences = count_hash_occurrences(
        blocks, lambda texts: _hash_windows(TokenizedTexts(texts), window), shards
    )
    schema = "block long, shard long, stretch string, doc_id_min long, doc_id_max long"
    candidates = cogroup_apply(
        blocks.select("block", "doc_id", "text"),
        occurrences,
        "block",
        extract_candidates,
        schema,
    )
    return candidates.withColumn(
        "digest", substring(unhex(sha2("stretch", 256)), 1, 16)
    )


def _verify_candidate_passages(candidates: DataFrame, window: int) -> DataFrame:
    """Return the passages to search for in each block, each with the first document that contains all its windows."""

    def verify_shard(shard: pa.Table) -> pa.Table:
        words = TokenizedTexts(shard["stretch"])
        starts, candidate_indices = words.windows(window)
        ids = arrays.dense_ranks(window_ids(words.ids, window)[starts])
        min_doc_ids = np.full(len(ids), np.iinfo(np.int64).max)
        np.minimum.at(
            min_doc_ids, ids, shard["doc_id_min"].to_numpy()[candidate_indices]
        )
        is_duplicate = (
            min_doc_ids[ids] < shard["doc_id_max"].to_numpy()[candidate_indices]
        )
        starts = starts[is_duplicate]
        candidate_indices = candidate_indices[is_duplicate]
        first_doc_ids = min_doc_ids[ids[is_duplicate]]
        run_starts, run_lengths = _find_window_runs(
            starts, candidate_indices, first_doc_ids
        )
        return pa.table(
            {
                "digest": shard["digest"].take(candidate_indices[run_starts]),
                "passage": words.joined(starts[run_starts], run_lengths + window - 1),
                "first_doc_id": first_doc_ids[run_starts],
            }
        )

    distinct_candidates = candidates.groupBy("shard", "digest", "stretch").agg(
        F.min("doc_id_min").alias("doc_id_min"), F.max("doc_id_max").alias("doc_id_max")
    )
    passages = distinct_candidates.groupBy("shard").applyInArrow(
        verify_shard, "digest binary, passage string, first_doc_id long"
    )
    return candidates.select("digest", "block").join(passages, "digest").drop("digest")


def _encode_words(words: TokenizedTexts) -> tuple[str, int]:
    """Encode all words as one string of fixed-width codes, and return the string and the code width.

    The first symbol of each code uses a lower character range than the rest, so matches align with word boundaries.
    """
    width = max(1, -(-len(words.vocabulary).bit_length() // _SYMBOL_BITS))
    codes = np.empty((len(words.ids), width), np.uint8)
    for position in range(width):
        codes[:, position] = (
            words.ids >> position * _SYMBOL_BITS
        ) % 2**_SYMBOL_BITS + (0x40 if position else 0x20)
    return codes.tobytes().decode("ascii"), width


def _find_occurrences(
    words: TokenizedTexts, n_documents: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Search the first ``n_documents`` texts for the remaining texts, which are the passages.

    Yields a document index, the indices of the matched passages and the exclusive end word offset of each match.
    """
    symbols, width = _encode_words(words)
    texts = [
        symbols[start:stop]
        for start, stop in pairwise((words.offsets * width).tolist())
    ]
    documents = texts[:n_documents]
    passages = texts[n_documents:]
    for batch in arrays.slice_by_weight(
        words.counts[n_documents:], _WORDS_PER_AUTOMATON
    ):
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for passage_index, passage in enumerate(passages[batch], batch.start):
            automaton.add_word(passage, passage_index)
        automaton.make_automaton()
        for doc_index, text in enumerate(documents):
            matches = np.fromiter(chain.from_iterable(automaton.iter(text)), np.int64)
            if len(matches):
                yield doc_index, matches[1::2], words.offsets[doc_index] + (
                    matches[::2] + 1
                ) // width


def _remove_spans(
    words: TokenizedTexts, doc_index: int, spans: list[tuple[int, int]]
) -> bytes:
    """Remove word spans from a text, keeping the whitespace on one side of each, preferably a side with a newline."""
    word_start, word_stop = words.offsets[doc_index : doc_index + 2]
    position, end = words.bounds[doc_index : doc_index + 2]
    parts = []
    for start, stop in spans:
        if start > word_start:
            parts.append(words.data[position : words.ends[start - 1]].tobytes())
            if stop < word_stop:
                before, after = (
                    words.data[words.ends[i - 1] : words.starts[i]].tobytes()
                    for i in (start, stop)
                )
                parts.append(before if b"\n" in before else after)
        position = words.starts[stop] if stop < word_stop else end
    return b"".join([*parts, words.data[position:end].tobytes()])


def _remove_block_passages(block: pa.Table, passages: pa.Table) -> pa.Table:
    passages = passages.group_by(
        ["passage", "first_doc_id"], use_threads=False
    ).aggregate([])
    words = TokenizedTexts(
        pa.chunked_array([*block["text"].chunks, *passages["passage"].chunks])
    )
    word_counts = words.counts[: len(block)]
    passage_lengths = words.counts[len(block) :]
    doc_ids = block["doc_id"].fill_null(np.iinfo(np.int64).min).to_numpy()
    first_doc_ids = passages["first_doc_id"].to_numpy()

    coverage_deltas = np.zeros(word_counts.sum() + 1, np.int64)
    for doc_index, passage_indices, stops in _find_occurrences(words, len(block)):
        is_duplicate = first_doc_ids[passage_indices] < doc_ids[doc_index]
        np.add.at(
            coverage_deltas,
            stops[is_duplicate] - passage_lengths[passage_indices[is_duplicate]],
            1,
        )
        np.add.at(coverage_deltas, stops[is_duplicate], -1)
    removed_words = np.flatnonzero(np.cumsum(coverage_deltas))
    word_doc_indices = arrays.parent_indices(word_counts)[removed_words]
    run_starts, span_lengths = _find_window_runs(removed_words, word_doc_indices)
    span_starts = removed_words[run_starts]
    span_doc_indices = word_doc_indices[run_starts]

    texts = block["text"].cast(pa.binary()).to_pylist()
    spans = list(zip(span_starts.tolist(), (span_starts + span_lengths).tolist()))
    for first, count in zip(*arrays.find_runs(span_doc_indices)):
        texts[span_doc_indices[first]] = _remove_spans(
            words, span_doc_indices[first], spans[first : first + count]
        )
    span_structs = pa.StructArray.from_arrays(
        [span_starts - words.offsets[span_doc_indices], span_lengths],
        ["start", "length"],
    )
    return pa.table(
        {
            **{name: block[name] for name in block.column_names},
            "text": pa.array(texts, pa.binary()).cast(pa.string()),
            "n_words": word_counts,
            "n_removed": np.bincount(word_doc_indices, minlength=len(block)),
            "removed_spans": arrays.to_list_array(
                span_structs, np.bincount(span_doc_indices, minlength=len(block))
            ),
        }
    )


def _deduplicate_passages(
    documents: DataFrame, window: int, *passthrough_columns: Column
) -> DataFrame:
    if window < 1:
        raise InvalidRequestError(f"a window must have at least one word, not {window}")
    layout = Layout.of(documents)
    blocks = materialize(
        assign_blocks(select_id_and_text(documents, *passthrough_columns), layout),
        layout.by_block,
    )
    with Workspace(documents.sparkSession) as workspace:
        candidates = workspace.store(
            _find_candidate_passages(blocks, window, layout.shards)
        )
        passages = materialize(
            _verify_candidate_passages(candidates, window).repartition(
                layout.buckets, "block"
            ),
            layout.by_block,
        )
    schema = StructType([*blocks.schema, *StructType.fromDDL(_RESULT_SCHEMA)])
    return cogroup_apply(
        blocks, passages, "block", _remove_block_passages, schema
    ).drop("block", "row")


def find_repeated_passages(documents: DataFrame, window: int = 13) -> DataFrame:
    """Return each row's ``doc_id``, deduplicated ``text``, ``n_words``, ``n_removed`` and ``removed_spans``.

    A word is removed if it is part of ``window`` consecutive words that also occur in a document with a smaller id,
    ignoring whitespace differences. Windows are matched against the original input, and the remaining text keeps its
    formatting. Spans use zero-based word offsets.

    A null text is treated as empty. Repeats within a document or between rows with the same id are kept. A row with a
    null id is neither deduplicated nor used to deduplicate other rows.
    Texts are never truncated, other columns are ignored, and an empty input produces an empty result.
    """
    return _deduplicate_passages(documents, window)


def remove_repeated_passages(documents: DataFrame, window: int = 13) -> DataFrame:
    """Deduplicate texts as in ``find_repeated_passages``, keeping all columns and dropping fully removed rows.

    Rows that had no words to begin with are kept, and a null text becomes empty. Other columns may have any name.
    """
    deduplicated = _deduplicate_passages(documents, window, pack_passthrough_columns())
    is_fully_removed = (col("n_removed") > 0) & (col("n_removed") == col("n_words"))
    return deduplicated.filter(~is_fully_removed).select(
        unpack_passthrough_columns(documents.columns)
    )
