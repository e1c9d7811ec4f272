"""Best-fit packing of documents into training sequences (Ding et al., 2024).

Only documents longer than a sequence are split. The pieces are hash-partitioned into shards of bounded size, and
each shard is packed with best-fit decreasing. Only lengths are shuffled; token ids stay where they were encoded.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from marketmill.errors import InvalidRequestError
from marketmill.llm.core import arrays
from marketmill.llm.core.blocks import (
    Layout,
    select_id_and_text,
    join_by_block,
    iter_numbered_blocks,
    with_row_ids,
)
from marketmill.llm.core.storage import materialize
from marketmill.llm.tokens import chunks
from marketmill.llm.tokens.byte_pairs import create_encoder

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, token_ids binary, block long, row long"
_TOKEN_ID_DTYPE = np.dtype("<u4")


class OpenBins:
    """Bins indexed by remaining capacity, using a segment tree that stores the maximum capacity of each subtree."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._bins = defaultdict(list)

    def put(self, bin_id: int, remaining: int) -> None:
        """Add a bin with the given remaining capacity."""
        self._bins[remaining].append(bin_id)
        self._set_leaf(remaining, remaining)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit bin for a positive ``length`` and return its id and remaining capacity, or ``None``."""
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < length)
        remaining = node - self._leaves
        bin_id = self._bins[remaining].pop()
        if not self._bins[remaining]:
            self._set_leaf(remaining, 0)
        return bin_id, remaining

    def _set_leaf(self, remaining: int, value: int) -> None:
        node = self._leaves + remaining
        while node and self._largest[node] != value:
            self._largest[node] = value
            value = max(value, self._largest[node ^ 1])
            node //= 2


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's zero-based bin id and its offset in that bin. Equal lengths are placed in input order."""
    bin_ids = np.empty_like(lengths)
    offsets = np.empty_like(lengths)
    bins, num_bins = OpenBins(capacity), 0
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        bin_id, remaining = bins.take_tightest(length) or (num_bins, capacity)
        num_bins = max(num_bins, bin_id + 1)
        bin_ids[item], offsets[item] = bin_id, capacity - remaining
        bins.put(bin_id, remaining - length)
    return bin_ids, offsets


class _CachedEncoder:
    def __init__(self, tokenizer_json: bytes):
        self._memo = chunks.ChunkCache(create_encoder(tokenizer_json))

    def __call__(self, texts: pa.Array | pa.ChunkedArray) -> pa.ListArray:
        text_chunks = chunks.split_before_spaces(texts)
        return chunks.concat_chunk_values(text_chunks, self._memo(text_chunks))


def _require_splittable_at_spaces(tokenizer_json: bytes, path: str) -> None:
    tokenizer = chunks.load_tokenizer(tokenizer_json)
    probe = chunks.build_probe_text(tokenizer)
    if (
        _CachedEncoder(tokenizer_json)(pa.array([probe]))[0].as_py()
        != tokenizer.encode(probe, add_special_tokens=False).ids
    ):
        raise InvalidRequestError(
            f"the tokenizer at {path} forms tokens across the spaces between words"
        )


def _split_into_pieces(
    doc_ids: pa.ChunkedArray, encoded: pa.ListArray, capacity: int, end_id: int
) -> pa.Table:
    """Append ``end_id`` to each document and split it so that only the first piece can be shorter than ``capacity``."""
    token_counts = arrays.list_lengths(encoded)
    ids = np.insert(
        encoded.flatten().to_numpy().astype(_TOKEN_ID_DTYPE),
        np.cumsum(token_counts),
        end_id,
    )
    full_pieces = token_counts // capacity
    first_lengths = token_counts % capacity + 1
    doc_indices = arrays.parent_indices(full_pieces + 1)
    piece_indices = arrays.concat_ranges(0, full_pieces + 1)
    lengths = np.where(piece_indices == 0, first_lengths[doc_indices], capacity)
    offsets = arrays.offsets_of(lengths) * _TOKEN_ID_DTYPE.itemsize
    return pa.table(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": first_lengths[doc_indices] + piece_indices * capacity - lengths,
            "length": lengths,
            "token_ids": arrays.buffers_to_strings(
                ids.view(np.uint8), offsets, pa.binary()
            ),
        }
    )


def _compute_placements(
    pieces: DataFrame, capacity: int, pieces_per_shard: int
) -> DataFrame:
    num_shards = max(1, math.ceil(pieces.count() / pieces_per_shard))

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("row")
        bin_ids, offsets = best_fit_decreasing(shard["length"].to_numpy(), capacity)
        sequence_ids = bin_ids * num_shards + shard["shard"][0].as_py()
        return pa.table(
            {"row": shard["row"], "sequence_id": sequence_ids, "offset": offsets}
        )

    lengths = pieces.select(
        "row", "length", pmod(xxhash64("row"), lit(num_shards)).alias("shard")
    )
    return lengths.groupBy("shard").applyInArrow(
        pack_shard, "row long, sequence_id long, offset long"
    )


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    end_id: int = 0,
    pieces_per_shard: int = 2**15,
) -> DataFrame:
    """Tokenize documents and pack them into sequences of at most ``capacity`` tokens.

    Returns one row per piece with ``doc_id``, ``piece``, ``start``, ``length``, ``token_ids``, ``sequence_id`` and
    ``offset``. Each document is encoded with a JSON tokenizer file from the tokenizers library and terminated with
    ``end_id``. ``piece`` is zero-based, ``start`` is its position in the document and ``offset`` is its position in
    the sequence, which has no gaps. ``token_ids`` holds little-endian unsigned 32-bit integers. Sharding adds about
    one extra sequence per ``pieces_per_shard`` pieces.

    A null or empty text encodes to just ``end_id``. Every row is packed, even with a null or duplicate id. Pieces of
    equal length are placed in row order.
    Texts are never truncated, other columns are ignored, and empty input produces empty output.
    """
    if capacity < 1:
        raise InvalidRequestError(
            f"a sequence must hold at least one token, not {capacity}"
        )
    tokenizer_json = documents.sparkSession.sparkContext.broadcast(
        chunks.read_vocabulary_file(tokenizer_path)
    )
    _require_splittable_at_spaces(tokenizer_json.value, tokenizer_path)
    layout = Layout.of(documents)

    def encode_and_split(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks.configure_threads(1)
        encoder = _CachedEncoder(tokenizer_json.value)
        for block_id, table in iter_numbered_blocks(batches, layout.block_bytes):
            block_pieces = _split_into_pieces(
                table["doc_id"], encoder(table["text"]), capacity, end_id
            )
            yield from with_row_ids(block_id, block_pieces).to_batches()

    pieces = materialize(
        select_id_and_text(documents).mapInArrow(encode_and_split, _PIECES_SCHEMA),
        layout.by_block,
    )
    return join_by_block(
        pieces, _compute_placements(pieces, capacity, pieces_per_shard), layout
    ).drop("block", "row")


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Group ``pack_documents`` output into one row per sequence with ``token_ids``, ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "token_ids")))
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        aggregate(
            "pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
        ).alias("token_ids"),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )
