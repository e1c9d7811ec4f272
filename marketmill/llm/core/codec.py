"""Compression of numeric columns into a single binary value, in which small numbers take only a few bits."""

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard

# Column header: type code, whether it is the dictionary for the next column, bytes used per value, and length.
_HEADER_FORMAT = "<c?BQ"

# Wider columns are dictionary-encoded: they mostly hold probabilities or row ids and have low cardinality.
_MAX_PLAIN_BYTE_WIDTH = 4


def _byte_width(column: np.ndarray) -> int:
    return (
        int(column.view(f"<u{column.itemsize}").max(initial=0)).bit_length() + 7
    ) // 8


def _iter_byte_planes(
    column: np.ndarray, is_dictionary: bool = False
) -> Iterator[bytes]:
    width = _byte_width(column)
    yield struct.pack(
        _HEADER_FORMAT, column.dtype.char.encode(), is_dictionary, width, len(column)
    )
    for plane in column.view(np.uint8).reshape(-1, column.itemsize).T[:width]:
        yield plane.tobytes()


def pack(*columns: np.ndarray) -> bytes:
    """Compress numeric columns of any lengths, entropy-coding each byte plane of a column separately."""
    planes = []
    for column in map(np.ascontiguousarray, columns):
        if _byte_width(column) > _MAX_PLAIN_BYTE_WIDTH:
            dictionary, column = np.unique(column, return_inverse=True)
            planes.extend(_iter_byte_planes(dictionary, is_dictionary=True))
        planes.extend(_iter_byte_planes(column))
    compressor = zstandard.ZstdCompressor(level=1).compressobj(sum(map(len, planes)))
    chunks = [
        compressor.compress(plane) + compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join([*chunks, compressor.flush()])


def unpack(packed: bytes) -> list[np.ndarray]:
    """Decompress the columns encoded by ``pack``."""
    data = zstandard.decompress(packed)
    columns, offset, dictionary = [], 0, None
    while offset < len(data):
        type_code, is_dictionary, width, length = struct.unpack_from(
            _HEADER_FORMAT, data, offset
        )
        offset += struct.calcsize(_HEADER_FORMAT)
        column = np.zeros(length, type_code.decode())
        for plane in column.view(np.uint8).reshape(-1, column.itemsize).T[:width]:
            plane[:] = np.frombuffer(data, np.uint8, length, offset)
            offset += length
        if not is_dictionary:
            columns.append(column if dictionary is None else dictionary[column])
        dictionary = column if is_dictionary else None
    return columns


def unpack_row(table: pa.Table, name: str = "packed") -> list[np.ndarray]:
    """Decompress the columns packed into a single-row table."""
    return unpack(table[name][0].as_py())
