"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least

from marketmill.llm.core.storage import Workspace
from marketmill.operators.skew import select_keys_to_salt, salted_join


def _canonicalize_edges(links: DataFrame) -> DataFrame:
    """Drop self-loops, direct each edge from its larger node to its smaller one, and deduplicate."""
    edges = links.toDF("one", "other").filter(col("one") != col("other"))
    return edges.select(
        greatest("one", "other").alias("node"), least("one", "other").alias("parent")
    ).distinct()


def connected_components(links: DataFrame, workspace: Workspace) -> DataFrame:
    """Map each linked ``node`` to its ``component_id``, the smallest node in its component, which is itself omitted.

    ``links`` is an edge list with two integer columns. An iteration never increases the number of edges, and the number
    of iterations is logarithmic in the longest path. High-degree nodes are salted, and only their ids are collected to
    the driver.
    """
    edges = workspace.store(_canonicalize_edges(links))
    while True:
        symmetric_edges = edges.union(edges.select("parent", "node"))
        nodes = workspace.store(
            symmetric_edges.groupBy("node").agg(
                F.min("parent").alias("lowest"), count("*").alias("count")
            )
        )
        non_roots = nodes.filter(col("lowest") < col("node"))
        if non_roots.filter(col("count") > 1).isEmpty():
            return edges.withColumnRenamed("parent", "component_id")
        hot_keys = select_keys_to_salt(nodes, "node")
        large_star = salted_join(
            edges,
            non_roots.select(col("node").alias("parent"), "lowest"),
            "parent",
            "left",
            hot_keys,
        )
        large_star = large_star.select(
            "node", coalesce("lowest", "parent").alias("parent")
        )
        min_parents = large_star.groupBy("node").agg(F.min("parent").alias("lowest"))
        small_star = salted_join(
            large_star, min_parents, "node", "inner", hot_keys
        ).select("parent", "lowest")
        edges = workspace.store(_canonicalize_edges(min_parents.union(small_star)))


def with_component_ids(df: DataFrame, components: DataFrame, key: str) -> DataFrame:
    """Add the ``component_id`` of each row's key, defaulting to the key itself if no smaller node is connected to it."""
    joined = salted_join(
        df, components.withColumnRenamed("node", key), key, "left", crowded=[]
    )
    return joined.withColumn("component_id", coalesce("component_id", key))
