"""Tests for column serialisation, block batching, tokenization and connected components."""

import random
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from marketmill.llm.core import arrays, cells, codec
from marketmill.llm.core.blocks import iter_blocks
from marketmill.llm.core.components import connected_components
from marketmill.llm.core.storage import BucketSpec, Workspace
from marketmill.llm.core.words import TokenizedTexts, window_ids
from tests.llm import brute_force
from tests.llm.corpora import hypothesis_settings
from tests.support.compare import collect_by_key


@hypothesis_settings
@given(
    st.lists(st.integers(-(2**63), 2**63 - 1)),
    st.lists(st.floats(allow_nan=False)),
    st.lists(st.booleans()),
)
def test_codec_round_trip_preserves_values_and_dtypes(integers, doubles, flags):
    columns = [
        np.array(integers, np.int64),
        np.array(doubles, np.float64),
        np.array(flags, bool),
    ]
    unpacked = codec.unpack(codec.pack(*columns))
    assert [(column.dtype, column.tolist()) for column in unpacked] == [
        (column.dtype, column.tolist()) for column in columns
    ]


@hypothesis_settings
@given(st.lists(st.tuples(*[st.sampled_from([0, 1, 2**40, 2**62])] * 3), min_size=1))
def test_composite_keys_preserve_sort_order_on_overflow(rows):
    _, ranks = arrays.unique_rows(*np.array(rows).T)
    assert ranks.tolist() == [sorted(set(rows)).index(row) for row in rows]


@hypothesis_settings
@given(st.lists(st.none() | st.text("ab é\t\n\x0b\x1c\N{NO-BREAK SPACE}")))
def test_tokens_do_not_span_text_boundaries(texts):
    tokenized = TokenizedTexts(pa.array(texts, pa.string()))
    tokens = tokenized.vocabulary.take(tokenized.ids).to_pylist()
    assert [tokens[start:stop] for start, stop in pairwise(tokenized.offsets)] == list(
        map(brute_force.words, texts)
    )


@hypothesis_settings
@given(st.lists(st.sampled_from([0, 1, 10**6]), max_size=60), st.integers(1, 13))
def test_window_ids_are_equal_iff_windows_are_equal(token_ids, width):
    windows = brute_force.windows(token_ids, width)
    actual_ids = window_ids(np.array(token_ids, np.int64), width).tolist()
    assert len(actual_ids) == len(windows)
    assert (
        len(set(actual_ids)) == len(set(windows)) == len(set(zip(actual_ids, windows)))
    )


@hypothesis_settings
@given(st.lists(st.lists(st.integers(0, 900))))
def test_iter_blocks_yields_each_row_once_in_bounded_blocks(sizes):
    batches = [
        pa.record_batch(
            {"text": pa.array(["x" * size for size in row_sizes], pa.string())}
        )
        for row_sizes in sizes
    ]
    blocks = [
        list(map(len, block["text"].to_pylist()))
        for block in iter_blocks(batches, limit=500)
    ]
    assert sum(blocks, []) == sum(sizes, [])
    assert all(block and sum(block[:-1]) < 500 and len(block) < 10 for block in blocks)


def test_relays_keep_shuffle_size_linear_and_preserve_response_order(
    spark, monkeypatch, event_log
):
    monkeypatch.setattr(cells, "FAN_OUT", 6)
    exchange = cells.Exchange(shards=200)
    shards = np.repeat(np.arange(200), 2)

    def build_requests(row: pa.Table) -> pa.Table:
        return exchange.ask(
            row["id"][0].as_py(), shards, row["id"][0].as_py() + np.arange(400)
        )

    def handle_requests(request_cells: pa.Table) -> pa.Table:
        requests = cells.read_requests(request_cells)
        return exchange.answer(
            requests, 1000 * requests.columns[0] + request_cells["shard"][0].as_py()
        )

    def check_responses(response_cells: pa.Table) -> pa.Table:
        expected = 1000 * (response_cells["block"][0].as_py() + np.arange(400)) + shards
        return pa.table(
            {
                "right": [
                    np.array_equal(cells.read_responses(response_cells)[0], expected)
                ]
            }
        )

    requests_df = (
        spark.range(0, 200 << 30, 1 << 30)
        .groupBy("id")
        .applyInArrow(build_requests, cells.CELL_SCHEMA)
    )
    with event_log.watch() as activity:
        results = (
            exchange.serve(requests_df, handle_requests)
            .groupBy("block")
            .applyInArrow(check_responses, "right boolean")
            .collect()
        )
    assert [row.right for row in results] == [True] * 200
    assert activity.rows_shuffled() < 200 * 200 / 4


def test_connected_components_handles_chains_stars_and_duplicate_edges(spark):
    rng = random.Random(0)
    edges = [
        *pairwise(range(40)),
        *pairwise(rng.sample(range(100, 200), 100)),
        *((5000, leaf) for leaf in range(1000, 2000)),
        *[(-3, -7), (-7, -3), (77, 77)],
    ]
    expected = brute_force.smallest_reached(
        {node for edge in edges for node in edge}, edges
    )
    with Workspace(spark) as workspace:
        components_df = connected_components(
            spark.createDataFrame([*edges, (None, 1)], "a long, b long"), workspace
        )
        assert collect_by_key(components_df, "node", "component_id") == {
            node: root for node, root in expected.items() if node != root
        }


def test_workspace_cleans_up_files_and_tables_on_failure(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    before = set(checkpoint_dir.glob("_*")), spark.catalog.listTables()
    with pytest.raises(OSError), Workspace(spark) as workspace:
        assert workspace.store(spark.range(9), BucketSpec("id", 2)).count() == 9
        raise OSError("connection lost")
    assert (set(checkpoint_dir.glob("_*")), spark.catalog.listTables()) == before
