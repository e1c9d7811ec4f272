"""Group documents into blocks of a few megabytes, which bounds task memory regardless of key skew.

Blocks are built from rows in input order and materialized once, bucketed by block. Text is therefore never shuffled:
results from other tasks are shuffled to the block instead. Materializing also fixes the block and row IDs, so a
retried task sees the same ones.
"""

import gc
import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    get,
    lit,
    octet_length,
    shiftright,
    sort_array,
    struct,
)
from pyspark.sql.types import LongType, StructField, StructType

from marketmill.llm.core.storage import BucketSpec
from marketmill.llm.core.words import text_or_empty

BLOCK_BYTES = 4 * 2**20

# Added to each row's text size, so that a block of empty texts is bounded too.
_ROW_OVERHEAD_BYTES = 64

# A row ID packs the input partition ID, the block index in that partition and the row index in that block.
_BLOCK_BITS = 16
_ROW_INDEX_BITS = 24

# More objects than a task allocates, but fewer than the library imports create.
_GC_FREEZE_MIN_OBJECTS = 20_000


@dataclass(frozen=True)
class Layout:
    """Partitioning settings for a corpus: document block size, number of key shards and number of file buckets."""

    block_bytes: int
    shards: int
    buckets: int

    @classmethod
    def of(cls, documents: DataFrame) -> "Layout":
        """Derive a layout from the corpus size, using every core while capping the partition sizes."""
        row_bytes = (
            coalesce(octet_length(col("text").cast("string")), lit(0)).cast("long")
            + _ROW_OVERHEAD_BYTES
        )
        total_bytes = documents.agg(F.sum(row_bytes)).first()[0] or 1
        cores = documents.sparkSession.sparkContext.defaultParallelism
        max_buckets = int(
            documents.sparkSession.conf.get("spark.sql.sources.bucketing.maxBuckets")
        )
        return cls(
            block_bytes=min(BLOCK_BYTES, math.ceil(total_bytes / cores)),
            shards=max(cores, math.ceil(total_bytes / (2 * BLOCK_BYTES))),
            buckets=min(
                max(cores, math.ceil(total_bytes / (4 * BLOCK_BYTES))), max_buckets
            ),
        )

    @property
    def by_block(self) -> BucketSpec:
        return BucketSpec("block", self.buckets)

    @property
    def by_shard(self) -> BucketSpec:
        return BucketSpec("shard", self.buckets)


def select_id_and_text(documents: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select ``doc_id`` and ``text``, cast to the types that tasks expect, plus any extra columns."""
    return documents.select(
        col("doc_id").cast("long").alias("doc_id"),
        text_or_empty().alias("text"),
        *extra_columns,
    )


def pack_passthrough_columns() -> Column:
    """Pack every column except ``text`` into a ``document`` struct, avoiding name collisions with operator columns."""
    return struct("*").dropFields("text").alias("document")


def unpack_passthrough_columns(columns: Iterable[str]) -> list[Column]:
    """Restore the input columns from the ``pack_passthrough_columns`` struct and the current ``text``."""
    return [
        col("text") if name == "text" else col("document")[name].alias(name)
        for name in columns
    ]


def iter_blocks(
    batches: Iterable[pa.RecordBatch], limit: int = BLOCK_BYTES, text: str = "text"
) -> Iterator[pa.Table]:
    """Regroup batches into tables that each hold less than ``limit`` bytes of text, excluding their last row."""
    buffered, remaining_bytes = [], limit
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch[text]).to_numpy().astype(np.int64)
            + _ROW_OVERHEAD_BYTES
        )
        start = 0
        while (last := int(np.searchsorted(end_offsets, remaining_bytes))) < len(
            end_offsets
        ):
            yield pa.Table.from_batches([*buffered, batch[start : last + 1]])
            buffered = []
            remaining_bytes = end_offsets[last] + limit
            start = last + 1
        if start < len(end_offsets):
            # Copy the remaining rows, since a slice would keep the whole batch in memory.
            buffered.append(batch.take(np.arange(start, len(end_offsets))))
        remaining_bytes -= end_offsets[-1] if len(end_offsets) else 0
    if buffered:
        yield pa.Table.from_batches(buffered)


def iter_numbered_blocks(
    batches: Iterable[pa.RecordBatch], limit: int
) -> Iterator[tuple[int, pa.Table]]:
    """Like ``iter_blocks``, with a block ID that is unique across tasks. Materialize any output that uses these IDs."""
    return enumerate(
        iter_blocks(batches, limit), TaskContext.get().partitionId() << _BLOCK_BITS
    )


def make_row_ids(block_ids: np.ndarray | int, row_indices: np.ndarray) -> np.ndarray:
    """Build row IDs that are unique across the corpus from block IDs and row indices within those blocks."""
    return (block_ids << _ROW_INDEX_BITS) + row_indices


def with_row_ids(block_id: int, table: pa.Table) -> pa.Table:
    """Append the ``block`` and ``row`` ID columns."""
    table = table.append_column("block", pa.array(np.full(len(table), block_id)))
    return table.append_column(
        "row", pa.array(make_row_ids(block_id, np.arange(len(table))))
    )


def assign_blocks(texts: DataFrame, layout: Layout) -> DataFrame:
    """Add ``block`` and ``row`` IDs to the output of ``select_id_and_text``. Materialize it ``by_block`` before use."""

    def assign_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, table in iter_numbered_blocks(batches, layout.block_bytes):
            yield from with_row_ids(block_id, table).to_batches()

    id_fields = [StructField("block", LongType()), StructField("row", LongType())]
    return texts.mapInArrow(assign_ids, StructType([*texts.schema, *id_fields]))


def cogroup_apply(
    stored_df: DataFrame,
    incoming_df: DataFrame,
    key: str,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Cogroup the stored and incoming rows by ``key`` and apply ``func`` to each block or shard."""

    def apply_to_group(stored: pa.Table, incoming: pa.Table) -> pa.Table:
        # Spark runs a full GC after each task. Unless frozen, library objects take about as long to scan as the task.
        if len(gc.get_objects()) > _GC_FREEZE_MIN_OBJECTS:
            gc.freeze()
        return func(stored, incoming)

    # Re-alias the columns to avoid ambiguous references when one side derives from the other.
    stored_df = stored_df.toDF(*stored_df.columns)
    return (
        stored_df.groupBy(key)
        .cogroup(incoming_df.groupBy(key))
        .applyInArrow(apply_to_group, schema)
    )


def join_by_block(blocks: DataFrame, values: DataFrame, layout: Layout) -> DataFrame:
    """Join the columns of ``values`` onto stored blocks. ``values`` must have exactly one row per ``row`` ID."""
    value_columns = [name for name in values.columns if name != "row"]
    partitioned_df = values.withColumn(
        "block", shiftright("row", _ROW_INDEX_BITS)
    ).repartition(layout.buckets, "block")
    values_by_block = partitioned_df.groupBy("block").agg(
        sort_array(collect_list(struct("row", *value_columns))).alias("values")
    )
    row_values = get(
        "values", col("row").bitwiseAND(2**_ROW_INDEX_BITS - 1).cast("int")
    )
    joined_df = blocks.join(values_by_block.hint("shuffle_hash"), "block")
    return joined_df.select(
        *blocks.columns, *(row_values[name].alias(name) for name in value_columns)
    )
