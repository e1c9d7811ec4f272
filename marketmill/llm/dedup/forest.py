"""A forest of random-projection spill trees, built over a table of unit vectors.

A node is split by a random hyperplane through the mean of its vectors, and vectors close to the hyperplane go to both
children. Each pass over the data computes statistics for the nodes that are still too large and splits them several
levels deep. A node's hyperplane is derived from its id, so the trees never need to be stored or broadcast.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    col,
    explode,
    least,
    lit,
    log2,
    xxhash64,
)

from marketmill.errors import InvalidRequestError
from marketmill.llm.core import arrays
from marketmill.llm.core.storage import Workspace
from marketmill.operators.frames import union_all
from marketmill.operators.skew import select_keys_to_salt, salted_join

_NUM_PROJECTIONS = 1024
_LEVELS_PER_PASS = 8
_VECTOR_ELEMENTS_PER_BATCH = 2**18

# A node whose RMS distance from its mean is within this many link distances is a cluster of near duplicates, which no
# hyperplane can split.
_MIN_SPREAD = 2


@dataclass(frozen=True)
class ForestConfig:
    """Parameters of the spill tree forest.

    ``spill`` is the margin around a hyperplane within which a vector goes to both children, as a fraction of the
    maximum distance between linked vectors. More trees and a larger spill improve recall, at the cost of replicating
    each vector more often. Nodes still larger than ``leaf_size`` after ``passes`` passes remain leaves.
    """

    trees: int = 8
    leaf_size: int = 128
    spill: float = 0.6
    passes: int = 4
    seed: int = 0

    def __post_init__(self):
        if self.trees < 1 or self.leaf_size < 1 or self.spill < 0:
            raise InvalidRequestError(
                f"a forest needs a tree, room in its leaves and no negative spill, not {self}"
            )


def as_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Convert vectors of equal length to a matrix with one row per vector."""
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _route_to_descendants(
    batch: pa.RecordBatch, directions: np.ndarray, margin: float
) -> pa.RecordBatch:
    """Route each vector down from its current node and return a row for every descendant that it ends up in."""
    centred = as_matrix(batch["unit"]) - as_matrix(batch["mean"])
    row_indices, nodes, levels = (
        np.arange(len(batch)),
        batch["node"].to_numpy(),
        batch["levels"].to_numpy(),
    )
    for level in range(levels.max()):
        normals = directions[
            arrays.hash_to_bucket(arrays.hash_rows(nodes), len(directions))
        ]
        projections = np.einsum("ij,ij->i", centred[row_indices], normals)
        at_max_depth = levels[row_indices] <= level
        side_masks = [
            ~at_max_depth & (projections <= margin),
            ~at_max_depth & (projections > -margin),
        ]
        children = [
            arrays.hash_rows(nodes[mask], np.full(mask.sum(), side)).view(np.int64)
            for side, mask in enumerate(side_masks)
        ]
        nodes = np.concatenate([nodes[at_max_depth], *children])
        row_indices = np.concatenate(
            [row_indices[mask] for mask in (at_max_depth, *side_masks)]
        )
    return pa.record_batch({"point": batch["point"].take(row_indices), "node": nodes})


def _split(members: DataFrame, margin: float, seed: int) -> DataFrame:
    def route_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = arrays.list_lengths(batch["unit"])
            for dim in np.unique(dims).tolist():
                directions = np.random.default_rng([seed, dim]).standard_normal(
                    (_NUM_PROJECTIONS, dim), np.float32
                )
                rows, step = batch.filter(dims == dim), math.ceil(
                    _VECTOR_ELEMENTS_PER_BATCH / dim
                )
                yield from (
                    _route_to_descendants(rows.slice(start, step), directions, margin)
                    for start in range(0, len(rows), step)
                )

    return members.mapInArrow(route_batches, "point long, node long")


def assign_leaves(
    points: DataFrame, threshold: float, forest: ForestConfig, workspace: Workspace
) -> DataFrame:
    """Return a row of ``point`` and ``node`` for every leaf that contains a point, with the leaf's size as ``count``.

    ``points`` has a unique ``point`` id, its ``unit`` vector, and a ``root`` blocking key. Only points with the same
    ``root`` can be linked.
    """
    link_distance = math.sqrt(2 - 2 * threshold)
    vectors = points.select("point", col("unit").cast("array<float>"))
    roots = array(*(xxhash64("root", lit(tree)) for tree in range(forest.trees)))
    members = points.select("point", explode(roots).alias("node"))
    leaves = []
    for passes_left in range(forest.passes, -1, -1):
        node_sizes = workspace.store(members.groupBy("node").count())
        hot_keys = select_keys_to_salt(node_sizes, "node")
        oversized_nodes = node_sizes.filter(
            (col("count") > forest.leaf_size) & lit(passes_left > 0)
        )
        node_vectors = salted_join(
            members, oversized_nodes, "node", "inner", hot_keys
        ).join(vectors, "point")
        means = node_vectors.groupBy("node", "count").agg(
            Summarizer.mean(array_to_vector(col("unit"))).alias("mean")
        )
        means = means.withColumn("mean", vector_to_array(col("mean"), "float32"))
        variance = aggregate("mean", lit(1.0), lambda acc, value: acc - value * value)
        levels = least(
            ceil(log2(col("count") / forest.leaf_size)) + 1, lit(_LEVELS_PER_PASS)
        )
        splittable_nodes = means.filter(variance > (_MIN_SPREAD * link_distance) ** 2)
        splits = workspace.store(
            splittable_nodes.select("node", "mean", levels.alias("levels"))
        )

        leaves.append(
            salted_join(
                members,
                node_sizes.join(splits, "node", "left_anti"),
                "node",
                "inner",
                hot_keys,
            )
        )
        if splits.isEmpty():
            break
        members_to_route = salted_join(
            node_vectors.drop("count"), splits, "node", "inner", hot_keys
        )
        members = workspace.store(
            _split(members_to_route, forest.spill * link_distance, forest.seed)
        )
    return union_all(leaves)
