"""Lloyd's k-means with explicit initial centres, fitting several values of k in the same passes over the data.

MLlib's DataFrame API does not accept initial centres, which these jobs need to stay comparable across runs.
Each iteration is a single aggregation over the points, and only one row per centre is collected to the driver.
"""

import json
import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    count,
    desc,
    expr,
    from_json,
    inline,
    lit,
)

from marketmill.errors import ConvergenceError
from marketmill.operators.frames import cached
from marketmill.operators.joins import join_aggregates

Centres = list[list[float]]


def assign_clusters(
    points: DataFrame, features: Sequence[str], clusterings: Sequence[Centres]
) -> DataFrame:
    """Return one row per point and clustering, with ``k``, the nearest ``cluster_id`` and the ``squared_distance``.

    Ties go to the smaller ``cluster_id``.
    """
    n_features = len(features)

    def squared_distance_sql(cluster_id: int) -> str:
        diffs = (
            f"(`{name}` - get(_centres, {cluster_id * n_features + axis}))"
            for axis, name in enumerate(features)
        )
        return " + ".join(f"{diff} * {diff}" for diff in diffs)

    # Pass the centres as data rather than inlined constants, so every iteration reuses the same generated code.
    flattened = [
        {"k": len(centres), "_centres": [x for centre in centres for x in centre]}
        for centres in clusterings
    ]
    models = from_json(
        lit(json.dumps(flattened)), "array<struct<k: int, _centres: array<double>>>"
    )
    distances_sql = ", ".join(
        map(squared_distance_sql, range(max(map(len, clusterings), default=1)))
    )
    return (
        points.select("*", inline(models))
        .withColumn("_distances", expr(f"array({distances_sql})"))
        .withColumn("squared_distance", array_min("_distances"))
        .withColumn(
            "cluster_id", expr("int(array_position(_distances, squared_distance) - 1)")
        )
        .drop("_centres", "_distances")
    )


def _find_farthest_point(
    points: DataFrame, features: Sequence[str], centres: Centres
) -> list[float]:
    assigned = assign_clusters(points, features, [centres])
    return list(
        assigned.orderBy(desc("squared_distance"), *features).select(*features).first()
    )


def fit_centres(
    points: DataFrame,
    features: Sequence[str],
    initial_centres: Mapping[int, Centres],
    max_iterations: int,
    tolerance: float = 0.0,
    refill_empty: bool = False,
    must_converge: bool = False,
) -> dict[int, Centres]:
    """Fit the centres for each k by iteratively moving them to the mean of their assigned points.

    A clustering has converged once an update would reduce its squared error by at most the fraction ``tolerance``.
    An empty cluster keeps its centre or, with ``refill_empty``, is reseeded at the point farthest from any centre.
    With ``must_converge``, raises ``ConvergenceError`` if any clustering has not converged after ``max_iterations``.
    """
    centres = dict(initial_centres)
    unconverged = sorted(initial_centres)
    agg_exprs = [
        count("*").alias("size"),
        F.sum("squared_distance").alias("error"),
        array(*map(avg, features)).alias("mean"),
    ]
    with cached(points.select(*features)) as cached_points:
        for _ in range(max_iterations):
            if not unconverged:
                break
            assigned = assign_clusters(
                cached_points, features, [centres[k] for k in unconverged]
            )
            cluster_stats = (
                assigned.groupBy("k", "cluster_id").agg(*agg_exprs).collect()
            )
            for k in list(unconverged):
                clusters = {row.cluster_id: row for row in cluster_stats if row.k == k}
                updated = [
                    clusters[index].mean if index in clusters else old
                    for index, old in enumerate(centres[k])
                ]
                gain = sum(
                    row.size * math.dist(row.mean, centres[k][index]) ** 2
                    for index, row in clusters.items()
                )
                error = sum(row.error for row in clusters.values())
                if refill_empty and len(clusters) < k and error > 0:
                    updated[min(set(range(k)) - set(clusters))] = _find_farthest_point(
                        cached_points, features, updated
                    )
                elif gain <= tolerance * error:
                    unconverged.remove(k)
                    continue
                centres[k] = updated
    if unconverged and must_converge:
        raise ConvergenceError(
            f"k-means for k in {unconverged} still moves after {max_iterations} rounds"
        )
    return centres


def summarise_clusters(
    points: DataFrame, features: Sequence[str], clusterings: Sequence[Centres]
) -> DataFrame:
    """Return one row per ``k`` and ``cluster_id`` with its ``centre``, ``size`` and ``squared_error``."""
    records = [
        {"k": len(centres), "cluster_id": index, "centre": centre}
        for centres in clusterings
        for index, centre in enumerate(centres)
    ]
    centre_array = from_json(
        lit(json.dumps(records)),
        "array<struct<k: int, cluster_id: int, centre: array<double>>>",
    )
    centres_df = points.sparkSession.range(1, numPartitions=1).select(
        inline(centre_array)
    )
    stats_df = (
        assign_clusters(points, features, clusterings)
        .groupBy("k", "cluster_id")
        .agg(count("*").alias("size"), F.sum("squared_distance").alias("squared_error"))
    )
    # A plain join would add a not-null filter on cluster_id, which recomputes all distances.
    return join_aggregates(centres_df, stats_df, ["k", "cluster_id"], "left").fillna(0)
