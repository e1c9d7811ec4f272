"""An exact Jaccard self-join on word shingles using parity sketches, reduced to connected components.

The first pass splits a large candidate group into tiles and replicates its most typical member, the anchor, to all of
them, so any number of duplicates are connected in linear time. The second pass compares only the members outside the
group's largest component with the members of all other tiles. No connection is missed, but links between documents
that are already connected are neither verified nor written.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    struct,
    xxhash64,
)

from marketmill.llm.core import blocks
from marketmill.llm.core.blocks import Layout
from marketmill.llm.core.components import connected_components, with_component_ids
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

_LINK_COLUMNS = ("doc_id", "other_doc_id", "n_shared", "n_union")


class NearDuplicates(NamedTuple):
    """``components`` has one row per document. ``links`` has enough verified pairs to connect each component."""

    components: DataFrame
    links: DataFrame


def _spanning_links(tile: Tile) -> Iterator[tuple[int, ...]]:
    """Yield one link from each ``probe`` to every other component of the tile that has a member similar to it."""
    doc_ids, component_ids, is_probe = (
        np.array(tile.seats[name]) for name in ("doc_id", "component_id", "probe")
    )
    unvisited = np.ones(len(doc_ids), bool)
    for probe in np.flatnonzero(is_probe):
        unvisited[probe] = False
        candidates = np.flatnonzero(unvisited & (component_ids != component_ids[probe]))
        if len(candidates):
            candidates, n_shared, n_union = tile.similar(probe, candidates)
            matched_components, first_indices = np.unique(
                component_ids[candidates], return_index=True
            )
            yield from (
                (*sorted(doc_ids[[probe, candidates[i]]]), n_shared[i], n_union[i])
                for i in first_indices
            )
            component_ids = np.where(
                np.isin(component_ids, matched_components),
                component_ids[probe],
                component_ids,
            )


def _assign_first_pass_tiles(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Assign each member to one tile of its group, and replicate the group's anchor to all of its tiles."""
    anchors = groups.filter(col("parts") > 1).select(
        "group", "anchor.*", explode_part_indices("parts").alias("part")
    )
    assignments = (
        members.withColumn("part", member_part_index("parts"))
        .select(anchors.columns)
        .union(anchors)
    )
    tile_id = xxhash64("group", "part").alias("tile")
    return assignments.select(
        tile_id,
        "row",
        "weight",
        col("doc_id").alias("component_id"),
        lit(True).alias("probe"),
    )


def _assign_second_pass_tiles(
    members: DataFrame, hot_keys: list, tile_bytes: int
) -> DataFrame:
    """Assign tiles so that each member outside its group's largest component is compared with the whole group."""
    component_sizes = members.groupBy("group", "component_id").agg(
        F.sum("weight").alias("weight"), count("*").alias("count")
    )
    largest = F.max(struct("weight", "count", "component_id"))
    num_probe_parts = num_group_parts(
        F.sum("count") - largest["count"],
        F.sum("weight") - largest["weight"],
        tile_bytes,
    )
    group_stats = component_sizes.groupBy("group").agg(
        largest["component_id"].alias("largest"), num_probe_parts.alias("probe_parts")
    )
    members = salted_join(
        members, group_stats.filter(col("probe_parts") > 0), "group", "inner", hot_keys
    )

    def assign_tiles(
        df: DataFrame, probe_part: Column, part: Column, probe: bool
    ) -> DataFrame:
        with_parts = df.select("*", probe_part.alias("probe_part"), part.alias("part"))
        tile_id = xxhash64("group", "probe_part", "part").alias("tile")
        return with_parts.select(
            tile_id, "row", "weight", "component_id", lit(probe).alias("probe")
        )

    probe_members = members.filter(col("component_id") != col("largest"))
    probes = assign_tiles(
        probe_members,
        member_part_index("probe_parts"),
        explode_part_indices("parts"),
        probe=True,
    )
    return probes.union(
        assign_tiles(
            members,
            explode_part_indices("probe_parts"),
            member_part_index("parts"),
            probe=False,
        )
    )


def _similarity_join(
    texts: DataFrame,
    similarity: SimilarityConfig,
    layout: Layout,
    tile_bytes: int,
    workspace: Workspace,
) -> NearDuplicates:
    candidates = workspace.store(
        find_candidates(texts, similarity, layout.shards), layout.by_block
    )
    member_columns = ("typicality", "row", "doc_id", "weight")
    members = candidates.filter(isnotnull("doc_id")).select(
        explode("groups").alias("group"), *member_columns
    )
    groups = members.groupBy("group").agg(
        count("*").alias("count"),
        num_group_parts(count("*"), F.sum("weight"), tile_bytes).alias("parts"),
        F.max(struct(*member_columns)).alias("anchor"),
    )
    groups = workspace.store(groups.filter(col("count") > 1))
    hot_keys = select_keys_to_salt(groups, "group")
    members = salted_join(
        members, groups.select("group", "parts"), "group", "inner", hot_keys
    )

    def find_verified_links(assignments: DataFrame) -> DataFrame:
        tile_links = process_tiles(
            workspace.store(assignments),
            candidates,
            similarity,
            layout,
            _spanning_links,
            _LINK_COLUMNS,
        )
        return workspace.store(tile_links.distinct())

    links = find_verified_links(_assign_first_pass_tiles(members, groups))
    components = connected_components(links.select("doc_id", "other_doc_id"), workspace)
    if not groups.filter(col("parts") > 1).isEmpty():
        split_group_members = workspace.store(
            with_component_ids(members.filter(col("parts") > 1), components, "doc_id")
        )
        second_pass_links = find_verified_links(
            _assign_second_pass_tiles(split_group_members, hot_keys, tile_bytes)
        )
        components = connected_components(
            components.union(second_pass_links.select("doc_id", "other_doc_id")),
            workspace,
        )
        links = links.union(second_pass_links)
    doc_components = with_component_ids(
        candidates.select("row", "doc_id", "n_shingles"), components, "doc_id"
    )
    return NearDuplicates(doc_components, links)


def find_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_bytes: int = TILE_BYTES,
) -> NearDuplicates:
    """Cluster documents into the connected components of their similarity graph.

    ``components`` has ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in the component, for each row.
    ``links`` has ``doc_id``, the larger ``other_doc_id``, and the sizes of their shingle intersection (``n_shared``)
    and union (``n_union``). ``tile_bytes`` limits how much text is compared at once and does not affect the components.

    A text that is null or has no words is never linked, and neither is a row with a null id, whose component is null.
    Rows with the same id are in the same component. The threshold is inclusive. Texts are never truncated, other
    columns are ignored, and empty input produces empty output.
    """
    layout = Layout.of(documents)
    with Workspace(documents.sparkSession) as workspace:
        texts = workspace.store(
            blocks.assign_blocks(blocks.select_id_and_text(documents), layout),
            layout.by_block,
        )
        components, links = _similarity_join(
            texts, similarity, layout, tile_bytes, workspace
        )
        return NearDuplicates(
            materialize(components.select("doc_id", "n_shingles", "component_id")),
            materialize(links),
        )


def remove_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the first row with the smallest id in each component of ``find_near_duplicates``, with all its columns.

    All rows with a null id are kept. So are texts without words, with a null text returned as an empty string.
    Duplicate rows are reduced to one. Passthrough columns may have any names, and empty input produces empty output.
    """
    layout = Layout.of(documents)
    packed_docs = blocks.select_id_and_text(
        documents, blocks.pack_passthrough_columns()
    )
    texts = materialize(blocks.assign_blocks(packed_docs, layout), layout.by_block)
    with Workspace(documents.sparkSession) as workspace:
        components = _similarity_join(
            texts, similarity, layout, TILE_BYTES, workspace
        ).components
        representatives = (
            components.filter(col("doc_id") == col("component_id"))
            .groupBy("doc_id")
            .agg(F.min("row"))
        )
        kept_row_ids = representatives.drop("doc_id").union(
            components.filter(isnull("doc_id")).select("row")
        )
        keep_flags = kept_row_ids.toDF("row").withColumn("kept", lit(True))
        row_flags = materialize(texts.select("row").join(keep_flags, "row", "left"))
    return (
        blocks.join_by_block(texts, row_flags, layout)
        .filter("kept")
        .select(blocks.unpack_passthrough_columns(documents.columns))
    )
