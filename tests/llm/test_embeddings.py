"""Tests for the spill-tree forest against a brute-force all-pairs comparison."""

import math

import numpy as np
import pyarrow as pa

from marketmill.llm.core.storage import Workspace
from marketmill.llm.dedup.embeddings import find_similar_vectors
from marketmill.llm.dedup.forest import ForestConfig, assign_leaves
from tests.llm import brute_force
from tests.llm.corpora import with_clashing_columns
from tests.support.compare import assert_same_rows, rows_of


def _make_embeddings_df(spark, rows):
    ids, vectors, labels = zip(*rows)
    columns = {
        "vec_id": pa.array(ids),
        "embedding": pa.array(vectors, pa.list_(pa.float64())),
        "label": labels,
    }
    return with_clashing_columns(spark.createDataFrame(pa.table(columns)))


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_link_counts_and_components_match_brute_force(spark):
    rng = np.random.default_rng(0)
    centres = _l2_normalize(rng.normal(size=(400, 32)))
    clustered = np.repeat(centres, [500, *[3] * 99, *[1] * 300], axis=0)
    random_walk = centres[1] + np.cumsum(rng.normal(0, 0.03, (40, 32)), axis=0)
    vectors = np.vstack(
        [
            clustered + rng.normal(0, 0.024, clustered.shape),
            random_walk,
            np.tile(centres[2], (600, 1)),
        ]
    )
    ids = rng.permutation(len(vectors))
    labels = (rng.random(len(vectors)) < 0.1).astype(int)

    adjacency = (_l2_normalize(vectors) @ _l2_normalize(vectors).T >= 0.98) & (
        labels[:, None] == labels
    )
    components = brute_force.smallest_reached(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    link_counts = zip(ids.tolist(), (adjacency.sum(axis=1) - 1).tolist())
    expected = [
        (vec_id, n_links, components[vec_id], components[vec_id] == vec_id)
        for vec_id, n_links in link_counts
    ]
    df = _make_embeddings_df(spark, zip(ids, vectors, labels))
    assert_same_rows(
        rows_of(
            find_similar_vectors(df, forest=ForestConfig(leaf_size=32), tile_size=100)
        ),
        expected,
    )


def test_high_recall_at_threshold_with_few_candidate_pairs(spark):
    rng, n_pairs = np.random.default_rng(1), 2000
    anchors = _l2_normalize(rng.normal(size=(n_pairs, 64)) + 0.5)
    noise = rng.normal(size=(n_pairs, 64))
    orthogonal = _l2_normalize(
        noise - anchors * (noise * anchors).sum(axis=1, keepdims=True)
    )
    unit_vectors = np.vstack(
        [anchors, 0.98 * anchors + math.sqrt(1 - 0.98**2) * orthogonal]
    )
    points_df = spark.createDataFrame(
        pa.table(
            {
                "point": range(2 * n_pairs),
                "unit": list(unit_vectors),
                "root": [0] * 2 * n_pairs,
            }
        )
    )
    with Workspace(spark) as workspace:
        leaf_rows = rows_of(
            assign_leaves(
                points_df, 0.98, ForestConfig(leaf_size=16), workspace
            ).select("point", "node", "count")
        )
    assignments = {(point, node) for point, node, _ in leaf_rows}
    assert (
        len(
            {
                point
                for point, node in assignments
                if (point + n_pairs, node) in assignments
            }
        )
        > 0.99 * n_pairs
    )
    assert sum(size for _, _, size in leaf_rows) < 0.1 * (2 * n_pairs) ** 2


def test_invalid_vectors_are_not_linked_and_threshold_is_inclusive(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ] * 2
    rows = [
        *((10 + i, vector, 1) for i, vector in enumerate(invalid_vectors)),
        *[
            (1, [1.0, 0.0], 1),
            (1, [1.0, 0.0], 1),
            (2, [1e300, 0.0], 1),
            (3, [1e-300, 0.0], 1),
            (4, [3.0, 4.0], 1),
        ],
        *[
            (5, [1.0, 0.0], None),
            (6, [1.0, 0.0], None),
            (7, [1.0, 0.0], 2),
            (8, [1.0, 0.0, 0.0], 1),
        ],
        (None, [1.0, 0.0], 1),
    ]
    singleton_rows = [
        (vec_id, 0, vec_id, True)
        for vec_id in [5, 6, 7, 8, None, *range(10, 10 + len(invalid_vectors))]
    ]
    linked_rows = [(vec_id, 4, 1, vec_id == 1) for vec_id in (1, 1, 2, 3, 4)]
    assert_same_rows(
        rows_of(find_similar_vectors(_make_embeddings_df(spark, rows), threshold=0.6)),
        singleton_rows + linked_rows,
    )
