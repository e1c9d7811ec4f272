"""Tests for the parity-sketch similarity join against a brute-force all-pairs comparison."""

from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from marketmill.errors import InvalidRequestError
from marketmill.llm.dedup.jaccard import find_near_duplicates, remove_near_duplicates
from marketmill.llm.dedup.link_counts import count_links
from marketmill.llm.dedup.sketches import ShingleSets, SimilarityConfig
from marketmill.llm.dedup.tiles import TILE_BYTES
from tests.llm import brute_force
from tests.llm.corpora import (
    make_documents_df,
    apply_random_edits,
    hypothesis_settings,
    random_text,
    with_edge_case_rows,
)
from tests.support.compare import assert_same_rows, collect_by_key, rows_of


def _make_corpus() -> list[tuple]:
    base_text = random_text("absent", 120)
    long_text = random_text("long", 20_000)
    return with_edge_case_rows(
        [
            *(
                apply_random_edits(random_text(size, size), seed, size * seed // 60)
                for size in range(4, 200, 7)
                for seed in range(4)
            ),
            *(
                apply_random_edits(base_text, seed, edits=2 + seed % 3)
                for seed in range(120)
            ),
            *accumulate(
                range(30),
                lambda text, seed: apply_random_edits(text, seed, edits=2),
                initial=random_text("drifts", 150),
            ),
            *(random_text(seed, 25, vocabulary=3) for seed in range(40)),
            *[
                long_text,
                apply_random_edits(long_text, 0, edits=200),
                "two WORDS",
                "two words two",
                "école",
                "ÉCOLE",
            ],
        ]
    )


@pytest.mark.parametrize(
    ("width", "threshold", "tile_bytes"),
    [(3, 0.9, 8000), (5, 0.8, TILE_BYTES), (2, 0.4, 30_000), (1, 1.0, TILE_BYTES)],
)
def test_components_match_brute_force(spark, width, threshold, tile_bytes):
    rows = _make_corpus()
    components_df, links_df = find_near_duplicates(
        make_documents_df(spark, rows), SimilarityConfig(width, threshold), tile_bytes
    )
    assert_same_rows(
        rows_of(components_df), brute_force.jaccard_components(rows, width, threshold)
    )
    shingle_sets = {doc_id: brute_force.shingles(text, width) for doc_id, text in rows}
    for src, dst, n_shared, n_union in rows_of(links_df):
        assert src < dst and (n_shared, n_union) == (
            len(shingle_sets[src] & shingle_sets[dst]),
            len(shingle_sets[src] | shingle_sets[dst]),
        )


def test_link_counts_match_brute_force(spark):
    rows = _make_corpus()
    shingle_sets = [
        brute_force.shingles(text, 3) if doc_id is not None else set()
        for doc_id, text in rows
    ]
    expected_counts = [
        sum(5 * len(a & b) >= 4 * len(a | b) for b in shingle_sets) - 1 if a else 0
        for a in shingle_sets
    ]
    result_df = count_links(
        make_documents_df(spark, rows), SimilarityConfig(3, 0.8), tile_bytes=50_000
    )
    assert_same_rows(
        rows_of(result_df),
        [(doc_id, count) for (doc_id, _), count in zip(rows, expected_counts)],
    )
    assert count_links(make_documents_df(spark, [])).count() == 0


def test_threshold_is_inclusive_in_every_size_band(spark):
    def make_text(pair_id: int, size: int) -> str:
        return " ".join(f"{pair_id}-{position}" for position in range(size))

    rows, expected = [], {}
    for scale in range(1, 40):
        for pair_id, subset_size in (
            (2 * scale, 9 * scale),
            (2 * scale + 1, 9 * scale - 1),
        ):
            rows += [
                (2 * pair_id, make_text(pair_id, 10 * scale)),
                (2 * pair_id + 1, make_text(pair_id, subset_size)),
            ]
            expected |= {
                2 * pair_id: 2 * pair_id,
                2 * pair_id + 1: 2 * pair_id + pair_id % 2,
            }
    components_df = find_near_duplicates(
        make_documents_df(spark, rows), SimilarityConfig(1, 0.9)
    ).components
    assert collect_by_key(components_df, "doc_id", "component_id") == expected


def test_large_duplicate_cluster_is_split_across_tasks_with_few_links(
    spark, settings, event_log
):
    settings(
        {
            "spark.sql.shuffle.partitions": 12,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    original = random_text("original", 200)
    n_copies = 3000
    df = make_documents_df(
        spark,
        (
            (doc_id, apply_random_edits(original, doc_id, edits=doc_id % 2))
            for doc_id in range(n_copies)
        ),
    )
    with event_log.watch() as activity:
        components_df, links_df = find_near_duplicates(df, tile_bytes=100_000)
    assert rows_of(components_df.groupBy("component_id").count()) == [(0, n_copies)]
    assert links_df.count() < 4 * n_copies
    shuffled_rows = sum(
        task["Shuffle Read Metrics"]["Total Records Read"] for task in activity.tasks
    )
    assert (
        activity.most_rows_shuffled_to_a_task() < n_copies
        and shuffled_rows < 100 * n_copies
    )


def test_dedup_keeps_one_row_per_component_and_preserves_schema(spark):
    original = random_text("original", 200)
    rows = [
        (9, original),
        (4, apply_random_edits(original, 1, 1)),
        (4, apply_random_edits(original, 1, 1)),
        (7, random_text(7, 200)),
        (8, ""),
    ]
    df = make_documents_df(spark, [*rows, (None, original), (3, "")])
    deduplicated_df = remove_near_duplicates(df)
    assert deduplicated_df.dtypes == df.dtypes
    assert_same_rows(
        rows_of(deduplicated_df.select("doc_id", "text")),
        [*rows[2:], (None, original), (3, "")],
    )


@hypothesis_settings
@given(
    st.sets(st.integers(0, 200), min_size=1),
    st.sets(st.integers(0, 200), min_size=1),
    st.integers(1, 9),
)
def test_hamming_distance_is_bounded_by_symmetric_difference(left, right, n_segments):
    shingle_sets = ShingleSets(
        pa.array([" ".join(map(str, items)) for items in (left, right)]), width=1
    )
    left_sketch, right_sketch = shingle_sets.sketches(
        np.arange(2), np.full(2, n_segments)
    )[0].reshape(2, -1)
    assert np.bitwise_count(left_sketch ^ right_sketch).sum() <= len(left ^ right)


@pytest.mark.parametrize("arguments", [(0, 0.5), (3, 0), (3, 1.1)])
def test_invalid_similarity_config_raises(arguments):
    with pytest.raises(InvalidRequestError):
        SimilarityConfig(*arguments)
