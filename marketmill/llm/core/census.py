"""Corpus-wide occurrence counts and first occurrences of the hashes that appear in more than one document.

Hashes are truncated to 32 bits within their shard. Colliding hashes are counted as one, consistently across blocks,
so duplicate detection can have false positives but no false negatives.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marketmill.llm.core import arrays, cells
from marketmill.llm.core.blocks import make_row_ids

_KEY_BITS = 32
_KEY_MASK = 2**_KEY_BITS - 1

TextHasher = Callable[[pa.ChunkedArray], tuple[np.ndarray, np.ndarray]]


def _make_shard_keys(hashes: np.ndarray, num_shards: int) -> np.ndarray:
    return (
        arrays.hash_to_bucket(hashes, num_shards) << _KEY_BITS
        | hashes.view(np.int64) & _KEY_MASK
    )


def count_hash_occurrences(
    blocks: DataFrame, hash_fn: TextHasher, num_shards: int
) -> DataFrame:
    """Count hashes across the corpus and return the cells that each block decodes with ``read_hash_occurrences``.

    ``hash_fn`` takes a block's texts and returns their hashes and the index of each hash's text.
    """
    exchange = cells.Exchange(num_shards)

    def count_block_hashes(block: pa.Table) -> pa.Table:
        block = block.sort_by("row")
        hashes, text_indices = hash_fn(block["text"])
        keys = _make_shard_keys(hashes, num_shards)
        order = np.argsort(keys)
        keys = keys[order]
        text_indices = text_indices[order]
        starts, lengths = arrays.find_runs(keys)
        first = np.minimum.reduceat(text_indices, starts)
        last = np.maximum.reduceat(text_indices, starts)
        keys = keys[starts]
        counts = np.where(first == last, 1, lengths)
        return exchange.ask(
            block["block"][0].as_py(),
            keys >> _KEY_BITS,
            keys & _KEY_MASK,
            counts,
            first,
        )

    def merge_counts(request_cells: pa.Table) -> pa.Table:
        requests = cells.read_requests(request_cells)
        keys, counts, text_indices = requests.columns
        row_ids = make_row_ids(
            np.repeat(requests.senders, requests.sizes[0]), text_indices
        )
        order = np.argsort(keys)
        starts, lengths = arrays.find_runs(keys[order])
        counts[order] = np.repeat(np.add.reduceat(counts[order], starts), lengths)
        row_ids[order] = np.repeat(np.minimum.reduceat(row_ids[order], starts), lengths)
        return exchange.answer(requests, counts, np.where(counts > 1, row_ids, 0))

    texts = blocks.select("block", "row", "text")
    return exchange.serve(
        texts.groupBy("block").applyInArrow(count_block_hashes, cells.CELL_SCHEMA),
        merge_counts,
    )


def read_hash_occurrences(
    hashes: np.ndarray, responses: pa.Table, num_shards: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the occurrence count and the first row id for each of a block's hashes.

    A hash that appears in only one document has a count of 1, and its row id is not meaningful.
    """
    if not len(hashes):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    counts, first_row_ids = cells.read_responses(responses)
    indices = arrays.dense_ranks(_make_shard_keys(hashes, num_shards))
    return counts[indices], first_row_ids[indices]
