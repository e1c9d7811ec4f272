"""Dictionary-encoded blocks, whose documents are indices into a list of distinct terms, and the sharding of those terms.

Each such block is one row. Its terms are stored as pre-encoded cells, so that a shard can compute a value once per
term and respond to all blocks with ``Exchange.answer``. The responses are then aligned with the block's term indices.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline

from marketmill.llm.core import arrays
from marketmill.llm.core.cells import Exchange, Letters

TERMS_COLUMN_DDL = "terms array<struct<address: long, sender: long, packed: binary>>"


def index_terms(
    block: int, terms: pa.Array, counts: np.ndarray, exchange: Exchange
) -> tuple[np.ndarray, pa.Array]:
    """Sort distinct terms and their counts by shard. Return their new indices and the value of the ``terms`` column."""
    shard_ids = arrays.hash_to_bucket(arrays.hash_strings(terms), exchange.shards)
    order, new_indices = arrays.unique_rows(shard_ids, np.arange(len(terms)))
    data, offsets = arrays.strings_to_buffers(terms.take(order))
    starts, n_terms = arrays.find_runs(shard_ids[order])
    sizes = np.array([offsets[starts + n_terms] - offsets[starts], n_terms, n_terms])
    cells = exchange.send(
        block, shard_ids[order][starts], sizes, [data, np.diff(offsets), counts[order]]
    )
    cell_structs = pa.StructArray.from_arrays(
        [column.combine_chunks() for column in cells.columns], cells.column_names
    )
    return new_indices, arrays.to_list_array(cell_structs, [len(cells)])


def explode_term_cells(blocks: DataFrame) -> DataFrame:
    """Explode the ``terms`` column of all blocks into one row per cell."""
    return blocks.select(inline("terms"))


def read_terms(cells: pa.Table) -> tuple[pa.DictionaryArray, np.ndarray, Letters]:
    """Return a shard's terms as the blocks sent them, each term's count in its block, and the requests to respond to."""
    requests = Letters.read(cells)
    data, lengths, counts = requests.columns
    return (
        arrays.buffers_to_strings(data, arrays.offsets_of(lengths)).dictionary_encode(),
        counts,
        requests,
    )
