"""NumPy and Arrow helpers for the inside of a task."""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)

# So many rows stay in a core's cache over several passes.
_CACHE_CHUNK_ROWS = 2**15


def downcast(values: np.ndarray) -> np.ndarray:
    """Non-negative integers in 32 bits if they fit, which halves the memory that every later step moves."""
    return values.astype(np.int32) if values.max(initial=0) < 2**31 else values


def offsets_of(lengths: Sequence[int]) -> np.ndarray:
    """Where items of these lengths start when laid end to end, and where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """For items of these lengths laid end to end, the item that each place belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The numbers of several ranges, one range after another."""
    offsets = offsets_of(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def _change_mask(columns: Sequence[np.ndarray]) -> np.ndarray:
    changes = np.zeros(len(columns[0]), bool)
    changes[:1] = True
    for column in columns:
        changes[1:] |= column[1:] != column[:-1]
    return changes


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and lengths of the stretches in which no column changes."""
    starts = np.flatnonzero(_change_mask(columns))
    return starts, np.diff(starts, append=len(columns[0]))


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices, each of which weighs less than ``limit`` without its last item."""
    starts, _ = find_runs(offsets_of(weights)[:-1] // limit)
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(weights)])
    )


def _pack_radix_digits(
    columns: Sequence[np.ndarray], free_bits: int
) -> list[np.ndarray]:
    """The bits that the columns use, least significant first, in as few words as hold them above ``free_bits``."""
    digits = [np.zeros(len(columns[0]), np.uint64)]
    used = free_bits
    values = np.empty_like(digits[0])
    for column in reversed(columns):
        values.view(np.int64)[:] = column
        unfilled, shift = digits[-1], np.uint64(used)
        room = 64 - used
        used = used + int(values.max(initial=0)).bit_length()
        while used > 64:
            digits.append(values >> np.uint64(room))
            digits[-1] <<= np.uint64(free_bits)
            room = room + 64 - free_bits
            used = used - 64 + free_bits
        values <<= shift
        unfilled |= values
    return digits


def _radix_sort(columns: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The stable order of the rows as unsigned numbers, and which of them then differ from the one before.

    The digits carry their position, since a plain sort is much faster than ``argsort``.
    """
    count = len(columns[0])
    position_bits = count.bit_length()
    positions = np.arange(count, dtype=np.uint32)
    order, digits, sorted_digits = None, _pack_radix_digits(columns, position_bits), []

    def origins(keys: np.ndarray) -> np.ndarray:
        return keys.view(np.int64) & (2**position_bits - 1)

    while digits:
        keys = digits.pop(0) if order is None else digits.pop(0).take(order)
        keys |= positions
        keys.sort()
        sorted_digits = [
            *(earlier.take(origins(keys)) for earlier in sorted_digits),
            keys,
        ]
        order = origins(sorted_digits[0])
    for keys in sorted_digits:
        keys >>= np.uint64(position_bits)
    return order, _change_mask(sorted_digits)


def unique_rows(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first position of each distinct row, ascending as unsigned numbers, and each row's place among those."""
    order, changes = _radix_sort(columns)
    places = np.empty(len(order), np.int32)
    places[order] = np.cumsum(changes, dtype=np.int32)
    return order[changes], np.subtract(places, 1, dtype=np.int64)


def dense_ranks(values: np.ndarray) -> np.ndarray:
    """Each value's place among the distinct values."""
    return unique_rows(values)[1]


def composite_key(*columns: np.ndarray) -> np.ndarray:
    """One integer per row of non-negative columns, which compares exactly as the rows do."""
    keys = columns[0].astype(np.int64, copy=False)
    for column in columns[1:]:
        base = int(column.max(initial=0)) + 1
        if (int(keys.max(initial=0)) + 1) * base >= 2**63:
            keys = dense_ranks(keys)
            if len(keys) * base >= 2**63:
                column, base = dense_ranks(column), len(column)
        keys = keys * base + column
    return keys


def hash_rows(*columns: np.ndarray) -> np.ndarray:
    """An unsigned 64-bit hash of each row of integer columns."""
    hashes = np.full(len(columns[0]), _GOLDEN_RATIO)
    for start in range(0, len(hashes), _CACHE_CHUNK_ROWS):
        part = hashes[start : start + _CACHE_CHUNK_ROWS]
        for column in columns:
            part += column[start : start + _CACHE_CHUNK_ROWS].astype(
                np.uint64, copy=False
            )
            for _ in range(2):
                part *= _GOLDEN_RATIO
                part ^= part >> np.uint64(29)
    return hashes


def hash_to_bucket(hashes: np.ndarray, buckets: np.ndarray | int) -> np.ndarray:
    """A number below ``buckets`` that rises with the hash and depends only on its upper half."""
    return (
        (hashes >> np.uint64(32)) * np.asarray(buckets, np.uint64) >> np.uint64(32)
    ).view(np.int64)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """An unsigned 64-bit hash of each string."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def strings_to_buffers(
    strings: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings laid end to end, and their offsets. A null is empty."""
    strings = strings.cast(pa.large_binary()).fill_null(b"")
    if isinstance(strings, pa.ChunkedArray):
        strings = strings.combine_chunks()
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def buffers_to_strings(
    data: np.ndarray, offsets: np.ndarray, kind: pa.DataType = pa.string()
) -> pa.Array:
    """The inverse of ``bytes_of``, without copying the bytes."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(kind, len(offsets) - 1, buffers)


def to_list_array(
    values: np.ndarray | pa.Array, lengths: Sequence[int]
) -> pa.ListArray:
    """The values cut into lists of these lengths."""
    return pa.ListArray.from_arrays(pa.array(offsets_of(lengths), pa.int32()), values)


def list_lengths(lists: pa.ListArray) -> np.ndarray:
    """The length of each list, 0 for a null."""
    return lists.value_lengths().fill_null(0).to_numpy().astype(np.int64)
