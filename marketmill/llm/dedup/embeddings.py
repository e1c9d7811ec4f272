"""Near-duplicate detection for embeddings: candidates from a forest of spill trees, verified by exact cosine similarity.

Identical vectors are first deduplicated into one point. The points of a leaf are compared in tiles of bounded size, so
a leaf that no hyperplane could split is distributed over many tasks. A pair that shares several leaves is counted only
in the leaf with the smallest id. A tile therefore emits one count and one link per point, and the full set of pairs is
never materialized.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    exists,
    explode,
    forall,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from marketmill.errors import InvalidRequestError
from marketmill.llm.core import arrays
from marketmill.llm.core.components import connected_components, with_component_ids
from marketmill.llm.core.expressions import bind_once
from marketmill.llm.core.storage import Workspace, materialize
from marketmill.llm.dedup.forest import ForestConfig, as_matrix, assign_leaves
from marketmill.operators.frames import with_columns_no_pushdown
from marketmill.operators.skew import select_keys_to_salt, salted_join

_VECTOR_ELEMENTS_PER_TASK = 2**21
_RESULT_COLUMNS = ("point", "vec_id", "linked_id", "n_links")


def _is_valid_vector(vector: Column) -> Column:
    all_finite = forall(
        vector, lambda value: isnotnull(value) & (F.abs(value) < math.inf)
    )
    return all_finite & exists(vector, lambda value: value != 0)


def _l2_normalize(vector: Column) -> Column:
    """Scale a vector to unit length. Dividing by its largest magnitude first avoids overflow and underflow."""

    def divide(values: Column, divisor: Column) -> Column:
        return bind_once(
            divisor,
            lambda bound_divisor: transform(
                values, lambda value: value / bound_divisor
            ),
        )

    def norm(values: Column) -> Column:
        return sqrt(aggregate(values, lit(0.0), lambda acc, value: acc + value * value))

    scaled = divide(vector, greatest(array_max(vector), -array_min(vector)))
    return bind_once(scaled, lambda values: divide(values, norm(values)))


def _deduplicate_vectors(df: DataFrame) -> DataFrame:
    """Return one row per distinct vector and label, with its smallest id and its row count."""
    grouped = df.filter(isnotnull("digest")).groupBy("digest", "root", "vector")
    return grouped.agg(
        F.min("vec_id").alias("vec_id"), count("*").alias("copies")
    ).select(
        monotonically_increasing_id().alias("point"),
        _l2_normalize(col("vector")).alias("unit"),
        "digest",
        "root",
        "vec_id",
        "copies",
    )


def _shares_earlier_leaf(leaves: pa.ListArray, leaf_id: int) -> np.ndarray:
    """Return a mask of the pairs of points that share a leaf with an id smaller than ``leaf_id``."""
    leaf_ids = leaves.flatten().to_numpy()
    point_indices = arrays.parent_indices(arrays.list_lengths(leaves))
    columns = arrays.dense_ranks(leaf_ids[leaf_ids < leaf_id])
    incidence = np.zeros((len(leaves), columns.max(initial=0) + 1), np.float32)
    incidence[point_indices[leaf_ids < leaf_id], columns] = 1
    return incidence @ incidence.T > 0


def _min_component_ids(adjacency: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Return the smallest id in each point's connected component, using breadth-first search."""
    min_ids = ids.copy()
    unvisited = np.ones(len(ids), bool)
    for start in np.argsort(ids):
        frontier = [start] if unvisited[start] else []
        while len(frontier):
            min_ids[frontier], unvisited[frontier] = ids[start], False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return min_ids


def _compare_tile(tile: pa.RecordBatch, threshold: float) -> np.ndarray:
    """Return the ``_RESULT_COLUMNS`` of the linked points. A tile with two parts only compares pairs across them."""
    unit_vectors = as_matrix(tile["unit"])
    parts = tile["part"].to_numpy()
    adjacency = np.triu(unit_vectors @ unit_vectors.T >= threshold, 1)
    if tile["part"][0] != tile["other_part"][0]:
        adjacency &= parts[:, None] != parts
    adjacency = adjacency | adjacency.T
    linked_indices = np.flatnonzero(adjacency.any(axis=0))
    if not len(linked_indices):
        return np.zeros((len(_RESULT_COLUMNS), 0), np.int64)
    tile = tile.take(linked_indices)
    adjacency = adjacency[np.ix_(linked_indices, linked_indices)]
    adjacency &= ~_shares_earlier_leaf(tile["leaves"], tile["node"][0].as_py())
    ids = tile["vec_id"].to_numpy()
    counts = adjacency @ tile["copies"].to_numpy()
    return np.array(
        [tile["point"].to_numpy(), ids, _min_component_ids(adjacency, ids), counts]
    )[:, counts > 0]


def _compare_leaves(
    points: DataFrame, leaves: DataFrame, threshold: float, tile_size: int
) -> DataFrame:
    def compare_tiles(task_rows: pa.Table) -> pa.Table:
        (batch,) = task_rows.sort_by("tile").combine_chunks().to_batches()
        tiles = (
            batch.slice(start, length)
            for start, length in zip(*arrays.find_runs(batch["tile"].to_numpy()))
        )
        return pa.table(
            list(np.hstack([_compare_tile(tile, threshold) for tile in tiles])),
            _RESULT_COLUMNS,
        )

    num_parts = ceil(col("count") / tile_size)
    num_assignments = leaves.agg(F.sum(num_parts)).first()[0] or 0
    max_dim = points.agg(F.max(size("unit"))).first()[0] or 0
    parallelism = points.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(
        parallelism, math.ceil(num_assignments * max_dim / _VECTOR_ELEMENTS_PER_TASK)
    )

    leaves_by_point = leaves.groupBy("point").agg(
        collect_list(struct("node", num_parts.alias("parts"))).alias("own")
    )
    point_columns = (
        "point",
        "vec_id",
        "copies",
        "unit",
        col("own.node").alias("leaves"),
    )
    members = points.join(leaves_by_point, "point").select(
        *point_columns, inline("own")
    )
    assignments = members.select(
        "*",
        pmod(xxhash64("point"), col("parts")).alias("part"),
        explode(sequence(lit(0), col("parts") - 1)).alias("other_part"),
    )
    tile_id = xxhash64(
        "node", least("part", "other_part"), greatest("part", "other_part")
    )
    assignments = assignments.withColumns(
        {"tile": tile_id, "task": pmod(tile_id, lit(num_tasks)).cast("int")}
    )
    schema = ", ".join(f"{name} long" for name in _RESULT_COLUMNS)
    return (
        assignments.repartitionById(num_tasks, "task")
        .groupBy("task")
        .applyInArrow(compare_tiles, schema)
    )


def find_similar_vectors(
    embeddings: DataFrame,
    threshold: float = 0.98,
    label: Column | str = "label",
    forest: ForestConfig = ForestConfig(),
    tile_size: int = 512,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row of ``vec_id`` and ``embedding``.

    Two vectors are linked if they have the same ``label``, share a leaf and have a cosine similarity of at least
    ``threshold`` in double precision. ``n_links`` counts the directly linked rows, ``component_id`` is the smallest id
    in the connected component, and ``kept`` is true for the rows with that id. Pass ``lit(0)`` as the label to compare
    all vectors.

    A vector that is null, empty or zero, or has a null or non-finite element, is never linked. Neither is a row with a
    null label or id; a row with a null id is kept, with a null component. Vectors of different dimensions are never
    linked. Identical vectors are always linked, including duplicate rows, and rows with the same id are in the same
    component. Other columns are ignored, and empty input produces empty output.
    """
    if not 0 < threshold <= 1 or tile_size < 1:
        raise InvalidRequestError(
            f"need a cosine in (0, 1] and a positive tile size, not {threshold} and {tile_size}"
        )
    vectors = embeddings.select(
        col("vec_id").cast("long").alias("vec_id"),
        col("embedding").cast("array<double>").alias("vector"),
        when(isnotnull(label), xxhash64(label, size("embedding"))).alias("root"),
    )
    digest = concat_ws(
        ":", *(xxhash64(lit(seed), "root", "vector") for seed in range(2))
    )
    is_comparable = (
        isnotnull("vec_id") & isnotnull("root") & _is_valid_vector(col("vector"))
    )
    vectors = with_columns_no_pushdown(vectors, digest=when(is_comparable, digest))

    with Workspace(embeddings.sparkSession) as workspace:
        points = workspace.store(_deduplicate_vectors(vectors))
        leaves = workspace.store(
            assign_leaves(points, threshold, forest, workspace).filter(col("count") > 1)
        )
        matches = workspace.store(_compare_leaves(points, leaves, threshold, tile_size))

        link_counts = matches.groupBy("point").agg(F.sum("n_links").alias("n_links"))
        n_links = coalesce("n_links", lit(0)) + col("copies") - 1
        point_links = points.join(link_counts, "point", "left").select(
            "digest", col("vec_id").alias("linked_id"), n_links.alias("n_links")
        )
        hot_keys = select_keys_to_salt(points, "digest", "copies")
        row_links = workspace.store(
            salted_join(
                vectors.select("vec_id", "digest"),
                point_links,
                "digest",
                "left",
                hot_keys,
            )
        )

        links = matches.select("vec_id", "linked_id").union(
            row_links.select("vec_id", "linked_id")
        )
        result = with_component_ids(
            row_links, connected_components(links, workspace), "vec_id"
        ).select(
            "vec_id",
            coalesce("n_links", lit(0)).alias("n_links"),
            "component_id",
            col("vec_id").eqNullSafe(col("component_id")).alias("kept"),
        )
        return materialize(result)
