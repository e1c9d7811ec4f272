"""Word tokenization, as a Spark expression and on arrays inside a task. Words are delimited by ASCII whitespace."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_replace,
    split,
)

from marketmill.llm.core import arrays

_WINDOW_HASH_BASE = np.uint64(0xD6E8FEB86659FD93)


def text_or_empty(col_name: str = "text") -> Column:
    """Return a text column with nulls as empty strings and invalid UTF-8 bytes as replacement characters."""
    return coalesce(make_valid_utf8(col(col_name).cast("string")), lit(""))


def words_of(text: Column) -> Column:
    """Split a text into an array of words."""
    return array_remove(split(regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are ASCII whitespace."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


class TokenizedTexts:
    """The words of a batch of texts, stored in flat arrays.

    Word ``i`` is ``vocabulary[ids[i]]`` and spans ``data[starts[i]:ends[i]]``. Text ``t`` spans
    ``data[bounds[t]:bounds[t + 1]]`` and has ``counts[t]`` words, starting at word ``offsets[t]``.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        self.data, self.bounds = arrays.strings_to_buffers(texts)
        is_word_byte = ~is_whitespace(self.data)
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[self.bounds] = False
        self.starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.bounds)
        self.counts = np.diff(self.offsets)
        encoded = arrays.buffers_to_strings(
            self.data[is_word_byte], arrays.offsets_of(self.ends - self.starts)
        ).dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.ids = encoded.indices.to_numpy().astype(np.int64)

    def hashes(self) -> np.ndarray:
        """Return a hash of each word that is stable across tasks."""
        return arrays.hash_strings(self.vocabulary)[self.ids]

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and the text index of every sliding window of ``width`` words within a text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return arrays.concat_ranges(self.offsets[:-1], counts), arrays.parent_indices(
            counts
        )

    def joined(self, start_indices: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Join each range of words into a string, separated by single spaces."""
        words = self.vocabulary.take(
            self.ids[arrays.concat_ranges(start_indices, lengths)]
        )
        return pc.binary_join(arrays.to_list_array(words, lengths), " ")


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every full sliding window of ``width`` words."""
    n_windows = max(len(hashes) - width + 1, 0)
    sums = np.zeros(n_windows, np.uint64)
    for shift in range(width):
        sums *= _WINDOW_HASH_BASE
        sums += hashes[shift : shift + n_windows]
    return arrays.hash_rows(sums)


def window_ids(ids: np.ndarray, width: int) -> np.ndarray:
    """Like ``window_hashes``, but return collision-free ids that are comparable only within one call."""
    span = 1
    while span < width:
        step = min(span, width - span)
        if ids.max(initial=0) >= 2**31:
            ids = arrays.dense_ranks(ids)
        ids = arrays.composite_key(ids[:-step], ids[step:])
        span += step
    return ids
