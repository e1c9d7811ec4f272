"""Candidate generation for the parity-sketch similarity join, and pairwise comparison in tiles of bounded size.

Sketch segments are counted across the corpus and used for prefix filtering: if a document can differ from a similar
one by at most ``d`` shingles, the two share one of their ``d + 1`` rarest segments. Most documents share none of these
and are pruned. The rest are assigned to candidate groups, keyed by the first row containing each such shared segment,
so every similar pair has at least one group in common.
"""

import math
from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    explode,
    inline,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from marketmill.llm.core import arrays, blocks
from marketmill.llm.core.census import read_hash_occurrences, count_hash_occurrences
from marketmill.llm.dedup.sketches import (
    ShingleSets,
    SimilarityConfig,
    compute_segment_keys,
)

TILE_BYTES = 2**20

# Fixed cost added to each member's text size, which caps the number of short texts in a tile.
_MEMBER_OVERHEAD_BYTES = 1024

_CANDIDATE_SCHEMA = "block long, row long, doc_id long, n_shingles long, groups array<long>, typicality double, text string"


def find_candidates(
    texts: DataFrame, similarity: SimilarityConfig, shards: int
) -> DataFrame:
    """Return every document with its candidate groups, and its text if it has any. Store the result by block."""

    def extract_keys(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        text_indices, segment_counts, keys = compute_segment_keys(
            ShingleSets(column, similarity.shingle_words), similarity
        )
        return keys, np.repeat(text_indices, segment_counts)

    def assign_groups(block: pa.Table, block_occurrences: pa.Table) -> pa.Table:
        shingle_sets = ShingleSets(block["text"], similarity.shingle_words)
        text_indices, segment_counts, keys = compute_segment_keys(
            shingle_sets, similarity
        )
        frequencies, first_rows = read_hash_occurrences(keys, block_occurrences, shards)
        frequency_order = np.argsort(
            arrays.composite_key(
                arrays.parent_indices(segment_counts),
                frequencies,
                arrays.concat_ranges(0, segment_counts),
            )
        )
        prefix_lengths = np.minimum(
            similarity.largest_difference(shingle_sets.sizes[text_indices]) + 1,
            segment_counts,
        )
        prefix_indices = frequency_order[
            arrays.concat_ranges(arrays.offsets_of(segment_counts)[:-1], prefix_lengths)
        ]
        shared_indices = prefix_indices[frequencies[prefix_indices] > 1]

        text_indices = np.repeat(text_indices, segment_counts)
        selected_indices = shared_indices[
            arrays.unique_rows(
                text_indices[shared_indices], first_rows[shared_indices]
            )[0]
        ]
        n_groups = np.bincount(text_indices[selected_indices], minlength=len(block))
        n_keys = np.maximum(np.bincount(text_indices, minlength=len(block)), 1)
        return pa.table(
            {
                **{name: block[name] for name in ("block", "row", "doc_id")},
                "n_shingles": shingle_sets.sizes,
                "groups": arrays.to_list_array(first_rows[selected_indices], n_groups),
                "typicality": np.bincount(text_indices, np.log(frequencies), len(block))
                / n_keys,
                "text": pc.if_else(pa.array(n_groups > 0), block["text"], None),
            }
        )

    occurrences = count_hash_occurrences(texts, extract_keys, shards)
    candidates = blocks.cogroup_apply(
        texts.select("block", "row", "doc_id", "text"),
        occurrences,
        "block",
        assign_groups,
        _CANDIDATE_SCHEMA,
    )
    return candidates.withColumn(
        "weight", octet_length("text").cast("long") + _MEMBER_OVERHEAD_BYTES
    )


def num_group_parts(
    member_count: Column, total_weight: Column, tile_bytes: int
) -> Column:
    """Return the number of parts to split a group into, at most one per member."""
    return least(member_count, ceil(total_weight / tile_bytes))


def member_part_index(num_parts_col: str) -> Column:
    """Hash-partition a group's members and return each member's part index."""
    return pmod(xxhash64("row", "group"), col(num_parts_col))


def explode_part_indices(num_parts_col: str) -> Column:
    """Generate one row per part index of the group."""
    return explode(sequence(lit(0), col(num_parts_col) - 1))


class Tile:
    """A batch of group members to compare, sorted by descending ``typicality``. ``seats`` holds one row per member."""

    def __init__(
        self,
        members: pa.Table,
        shingle_sets: ShingleSets,
        text_indices: np.ndarray,
        n_segments: int,
        similarity: SimilarityConfig,
    ):
        self.seats = members
        self._sets = shingle_sets
        self._texts = text_indices
        self._shared, self._total = similarity.ratio.as_integer_ratio()
        self._sizes = shingle_sets.sizes[text_indices]
        self._sketches = shingle_sets.sketches(
            text_indices, np.full(len(text_indices), n_segments)
        )[0].reshape(len(text_indices), -1)

    def similar(
        self, member: int, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the candidates that are similar to ``member``, with the intersection and union size of each pair.

        Candidates are prefiltered by the Hamming distance of their sketches, then verified on the exact shingle sets.
        """
        distances = np.bitwise_count(
            self._sketches[candidates] ^ self._sketches[member]
        ).sum(axis=1, dtype=np.int64)
        candidates = candidates[
            self._close(distances, self._sizes[candidates] + self._sizes[member])
        ]
        summed_sizes = self._sizes[candidates] + self._sizes[member]
        intersection_sizes = self._sets.intersections(
            self._texts[member], self._texts[candidates]
        )
        is_similar = self._close(summed_sizes - 2 * intersection_sizes, summed_sizes)
        return (
            candidates[is_similar],
            intersection_sizes[is_similar],
            (summed_sizes - intersection_sizes)[is_similar],
        )

    def _close(self, differences: np.ndarray, summed_sizes: np.ndarray) -> np.ndarray:
        return differences * (self._total + self._shared) <= summed_sizes * (
            self._total - self._shared
        )


def process_tiles(
    assignments: DataFrame,
    candidates: DataFrame,
    similarity: SimilarityConfig,
    layout: blocks.Layout,
    tile_func: Callable[[Tile], Iterable[tuple]],
    columns: Sequence[str],
) -> DataFrame:
    """Apply ``tile_func`` to each tile and return the integer rows it produces.

    Each assignment maps a candidate's ``row`` and ``weight`` to a ``tile``. Both inputs should be materialized.
    Assignments are joined to the stored texts, which are then shuffled only once, into tasks of about one block each.
    """

    def process_task(task: pa.Table) -> pa.Table:
        task = task.sort_by(
            [("tile", "ascending"), ("typicality", "descending"), ("row", "ascending")]
        )
        unique_indices, text_indices = arrays.unique_rows(task["row"].to_numpy())
        shingle_sets = ShingleSets(
            task["text"].take(unique_indices), similarity.shingle_words
        )
        segment_counts = similarity.segments(similarity.band_tops(shingle_sets.sizes))
        results = []
        for start, length in zip(*arrays.find_runs(task["tile"].to_numpy())):
            tile_text_indices = text_indices[start : start + length]
            results.extend(
                tile_func(
                    Tile(
                        task.slice(start, length),
                        shingle_sets,
                        tile_text_indices,
                        segment_counts[tile_text_indices].min(),
                        similarity,
                    )
                )
            )
        return pa.table(
            list(np.array(results, np.int64).reshape(-1, len(columns)).T), columns
        )

    parallelism = assignments.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(
        parallelism,
        math.ceil(
            (assignments.agg(F.sum("weight")).first()[0] or 0) / blocks.BLOCK_BYTES
        ),
    )
    assignments_by_row = assignments.groupBy("row").agg(
        collect_list(struct(assignments.drop("row", "weight").columns)).alias("seats")
    )
    members = blocks.join_by_block(
        candidates,
        candidates.select("row").join(assignments_by_row, "row", "left"),
        layout,
    )
    members = members.select("row", "doc_id", "typicality", "text", inline("seats"))
    partitioned = members.withColumn(
        "task", pmod("tile", lit(n_tasks)).cast("int")
    ).repartitionById(n_tasks, "task")
    return partitioned.groupBy("task").applyInArrow(
        process_task, ", ".join(f"{name} long" for name in columns)
    )
