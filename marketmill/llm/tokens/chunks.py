"""Split texts into chunks at token boundaries, so a tokenizer processes each distinct chunk once, not whole documents."""

import os
from collections.abc import Callable, Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import AddedToken, Tokenizer

from marketmill.errors import InvalidRequestError, UnreadableInputError
from marketmill.llm.core import arrays
from marketmill.llm.core.words import is_whitespace

# Non-ASCII Unicode whitespace, plus the SentencePiece space marker.
_UNICODE_SPACES = "\x85\xa0\u1680\u180e\u2028\u2029\u202f\u205f\u3000▁" + "".join(
    map(chr, range(0x2000, 0x200B))
)
_UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(space.encode()[-2:], "big") for space in _UNICODE_SPACES
]

# Contains a split point, so it can never appear within a chunk.
SEPARATOR = "\ue000 \ue001"

_CHUNKS_PER_STRING = 128
_CHUNKS_PER_CALL = 2**14
_MOST_REMEMBERED = 2**19

# Synthetic text used to check that a tokenizer produces the same tokens with and without chunking.
PROBE_TEXT = (
    "It's  a Test,\n\n of 12.5 e\u0301 ΟΔΟΣ 你好 \u00a0 \t spaces   and ends. \n"
)


def get_tokenizer_path(name: str) -> str:
    """Return the path of a vocabulary file in the directory set by the TOKENIZER_DIR environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise InvalidRequestError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_vocabulary_file(path: str) -> bytes:
    """Read a local vocabulary file. Operators broadcast its contents, so executors do not need their own copy."""
    try:
        return Path(path).read_bytes()
    except OSError as error:
        raise UnreadableInputError(
            f"cannot read a tokenizer at {path}: {error}"
        ) from error


def load_tokenizer(tokenizer_json: bytes) -> Tokenizer:
    """Load a tokenizer from JSON with truncation and padding disabled."""
    tokenizer = Tokenizer.from_buffer(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def build_probe_text(tokenizer: Tokenizer) -> str:
    """Return ``PROBE_TEXT`` followed by each added token between spaces, inside a word and in uppercase."""
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    return PROBE_TEXT + "".join(
        f"a  {token}  b{token}c {token.upper()} " for token in added_tokens
    )


def configure_threads(num_threads: int) -> None:
    """Set the thread count for batch encoding. The first value above one that a process uses cannot be changed."""
    os.environ["TOKENIZERS_PARALLELISM"] = str(num_threads > 1).lower()
    if num_threads > 1:
        os.environ["RAYON_NUM_THREADS"] = str(num_threads)


def split_before_spaces(texts: pa.Array | pa.ChunkedArray) -> pa.ListArray:
    """Split each text losslessly into chunks, starting a new chunk at each space that follows non-whitespace."""
    data, text_offsets = arrays.strings_to_buffers(texts)
    space_positions = np.flatnonzero((data[1:] == 0x20) & ~is_whitespace(data[:-1])) + 1
    preceding_bytes = (
        data[space_positions - 2].astype(np.uint16) << 8 | data[space_positions - 1]
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[space_positions[~np.isin(preceding_bytes, _UNICODE_SPACE_SUFFIXES)]] = (
        True
    )
    is_boundary[text_offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    return arrays.to_list_array(
        arrays.buffers_to_strings(data, chunk_offsets),
        np.diff(np.searchsorted(chunk_offsets, text_offsets)),
    )


def concat_chunk_values(chunks: pa.ListArray, values: pa.ListArray) -> pa.ListArray:
    """Concatenate per-chunk value lists into one list per text."""
    offsets = arrays.offsets_of(arrays.list_lengths(values))[chunks.offsets.to_numpy()]
    return arrays.to_list_array(values.flatten(), np.diff(offsets))


def split_on_separator(ids: np.ndarray, separator_id: int) -> pa.ListArray:
    """Split ``ids`` into separator-terminated lists, dropping the separators."""
    is_separator = ids == separator_id
    return arrays.to_list_array(
        ids[~is_separator], np.diff(np.flatnonzero(is_separator), prepend=-1) - 1
    )


class ChunkCache:
    """Memoizes an expensive per-chunk function in a bounded cache."""

    def __init__(self, compute: Callable[[list[str]], pa.Array]):
        self._compute = compute
        self._chunks = pa.array([], pa.string())
        self._values = compute([])

    def __call__(self, chunks: pa.ListArray) -> pa.Array:
        """Return the value for every chunk of every text, computing only the cache misses."""
        num_cached = len(self._chunks)
        encoded = pa.concat_arrays([self._chunks, chunks.flatten()]).dictionary_encode()
        new_values = (
            self._compute(
                encoded.dictionary.slice(start, _CHUNKS_PER_CALL)
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            for start in range(num_cached, len(encoded.dictionary), _CHUNKS_PER_CALL)
        )
        values = pa.concat_arrays([self._values, *new_values])
        # Frequent chunks tend to appear early, so keep the oldest entries when the cache is full.
        self._chunks, self._values = (
            encoded.dictionary[:_MOST_REMEMBERED],
            values[:_MOST_REMEMBERED],
        )
        return values.take(encoded.indices[num_cached:])


class ChunkEncoder:
    """Encodes short chunks in batches joined by a separator token. Mutates the tokenizer by adding that token."""

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.add_tokens([AddedToken(SEPARATOR, normalized=False)])
        self._tokenizer = tokenizer
        self._separator = tokenizer.token_to_id(SEPARATOR)

    def __call__(self, chunks: Sequence[str]) -> pa.ListArray:
        """Return the token ids of each chunk."""
        joined_chunks = [
            SEPARATOR.join(chunks[start : start + _CHUNKS_PER_STRING]) + SEPARATOR
            for start in range(0, len(chunks), _CHUNKS_PER_STRING)
        ]
        encodings = self._tokenizer.encode_batch_fast(
            joined_chunks, add_special_tokens=False
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.int32
        )
        return split_on_separator(ids, self._separator)
