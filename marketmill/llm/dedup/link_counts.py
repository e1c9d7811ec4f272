"""Exact per-document counts of similar documents, computed with the parity-sketch similarity join.

Unlike connected components, these counts require comparing every pair of distinct texts in a candidate group.
Identical texts are deduplicated first, and a pair that shares several groups is counted only in the group with the
smallest id, so pairs are never materialized.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    sha2,
    when,
    xxhash64,
)

from marketmill.llm.core import arrays
from marketmill.llm.core.blocks import Layout, assign_blocks, select_id_and_text
from marketmill.llm.core.storage import Workspace, materialize
from marketmill.llm.dedup.sketches import SimilarityConfig
from marketmill.llm.dedup.tiles import (
    TILE_BYTES,
    Tile,
    explode_part_indices,
    process_tiles,
    find_candidates,
    member_part_index,
    num_group_parts,
)
from marketmill.operators.skew import select_keys_to_salt, salted_join


def _count_tile_links(tile: Tile) -> Iterator[tuple[int, int]]:
    """Count each member's links within a tile. A tile spanning two parts only compares members across those parts."""
    row_ids, copy_counts, parts, other_parts = (
        tile.seats[name].to_numpy() for name in ("row", "count", "part", "other_part")
    )
    earlier_groups = tile.seats["earlier_groups"].combine_chunks()
    group_ids = earlier_groups.flatten().to_numpy()
    lengths = arrays.list_lengths(earlier_groups)
    member_indices = arrays.parent_indices(lengths)
    link_counts = np.zeros(len(row_ids), np.int64)
    for member, member_groups in enumerate(
        np.split(group_ids, np.cumsum(lengths)[:-1])
    ):
        should_compare = (parts == other_parts[member]) & (row_ids > row_ids[member])
        should_compare[member_indices[np.isin(group_ids, member_groups)]] = False
        matches, _, _ = tile.similar(member, np.flatnonzero(should_compare))
        link_counts[member] += copy_counts[matches].sum()
        link_counts[matches] += copy_counts[member]
    return zip(row_ids[link_counts > 0], link_counts[link_counts > 0])


def _assign_tiles(
    distinct_texts: DataFrame, tile_bytes: int, workspace: Workspace
) -> DataFrame:
    """Assign each distinct text to one tile per part of each of its candidate groups."""
    members = distinct_texts.select(
        "row", "weight", "count", "groups", explode("groups").alias("group")
    )
    num_parts = num_group_parts(count("*"), F.sum("weight"), tile_bytes).alias("parts")
    groups = workspace.store(
        members.groupBy("group")
        .agg(count("*").alias("size"), num_parts)
        .filter("size > 1")
    )
    members = salted_join(
        members, groups, "group", "inner", select_keys_to_salt(groups, "group", "size")
    )
    part_pairs = members.select(
        "*",
        member_part_index("parts").alias("part"),
        explode_part_indices("parts").alias("other_part"),
    )
    tile = xxhash64(
        "group", least("part", "other_part"), greatest("part", "other_part")
    ).alias("tile")
    earlier_groups = F.filter("groups", lambda group: group < col("group")).alias(
        "earlier_groups"
    )
    return part_pairs.select(
        tile, "row", "weight", "count", "part", "other_part", earlier_groups
    )


def count_links(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_bytes: int = TILE_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``n_links``, the number of other similar rows, including duplicate rows.

    Rows with a null id, a null text or no words have no links. The similarity threshold is inclusive. Texts are never
    truncated, other columns are ignored, and an empty input produces an empty result.
    """
    layout = Layout.of(documents)
    with Workspace(documents.sparkSession) as workspace:
        texts = workspace.store(
            assign_blocks(select_id_and_text(documents), layout), layout.by_block
        )
        candidates = workspace.store(
            find_candidates(texts, similarity, layout.shards), layout.by_block
        )
        with_digest = candidates.withColumn(
            "digest", when(isnotnull("doc_id"), sha2("text", 256))
        )
        by_digest = with_digest.filter(isnotnull("digest")).groupBy(
            "digest", "groups", "weight"
        )
        distinct_texts = workspace.store(
            by_digest.agg(F.min("row").alias("row"), count("*").alias("count"))
        )

        assignments = workspace.store(
            _assign_tiles(distinct_texts, tile_bytes, workspace)
        )
        tile_counts = process_tiles(
            assignments,
            candidates,
            similarity,
            layout,
            _count_tile_links,
            ("row", "n_links"),
        )
        totals = distinct_texts.join(
            tile_counts.groupBy("row").agg(F.sum("n_links").alias("others")),
            "row",
            "left",
        )
        totals = totals.select(
            "digest", (coalesce("others", lit(0)) + col("count") - 1).alias("n_links")
        )
        skewed_keys = select_keys_to_salt(distinct_texts, "digest")
        link_counts = salted_join(
            with_digest.select("doc_id", "digest"),
            totals,
            "digest",
            "left",
            skewed_keys,
        )
        return materialize(
            link_counts.select("doc_id", coalesce("n_links", lit(0)).alias("n_links"))
        )
