"""K-means clustering of buyers on standardised recency, frequency and monetary (RFM) features."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, inline, lit, sqrt, struct

from marketmill.functions import measures as m
from marketmill.operators import kmeans
from marketmill.operators.ranking import ntile_from_rank
from marketmill.plans.buyers import (
    SCALED_COLUMNS,
    rank_buyers,
    rfm_scores,
    with_segments,
)
from marketmill.schemas import BUYER_SEGMENTS

FEATURE_COLUMNS = tuple(SCALED_COLUMNS.values())


def _compute_centres(assignments: DataFrame) -> dict[int, kmeans.Centres]:
    """Return the mean feature vector of each ``cluster_id``, keyed by ``k``."""
    means = (
        assignments.groupBy("k", "cluster_id")
        .agg(array(*map(avg, FEATURE_COLUMNS)))
        .collect()
    )
    centres: dict[int, kmeans.Centres] = {}
    for k, _, mean in sorted(means):
        centres.setdefault(k, []).append(mean)
    return centres


def refine_segments(transactions: DataFrame, max_iterations: int = 20) -> DataFrame:
    """Refine buyer segments with k-means, initialised from the equal-sized RFM segments.

    Clusters are labelled in descending order of their centre's RFM score. Cluster sizes may vary widely.
    """
    k = len(BUYER_SEGMENTS)
    segmented = with_segments(rfm_scores(transactions))
    initial_centres = _compute_centres(segmented.withColumn("k", lit(k)))
    points = segmented.select(
        "user_id", col("cluster_id").alias("start_cluster_id"), *FEATURE_COLUMNS
    )
    centres = kmeans.fit_centres(
        points, FEATURE_COLUMNS, initial_centres, max_iterations
    )[k]

    scores = [
        frequency + monetary - recency for recency, frequency, monetary in centres
    ]
    ranked_cluster_ids = sorted(range(k), key=lambda index: -scores[index])
    labels = [BUYER_SEGMENTS[ranked_cluster_ids.index(index)] for index in range(k)]
    return kmeans.assign_clusters(points, FEATURE_COLUMNS, [centres]).select(
        "user_id",
        "start_cluster_id",
        col("cluster_id").cast("bigint"),
        sqrt("squared_distance").alias("distance"),
        m.label_at(col("cluster_id"), labels).alias("segment_label"),
    )


def compare_cluster_counts(
    transactions: DataFrame,
    k_values: Iterable[int] = range(2, 9),
    tolerance: float = 0.001,
    max_iterations: int = 300,
) -> DataFrame:
    """Return cluster centres, sizes and squared errors for each k, for use with the elbow method.

    Each k is initialised from k equal-sized groups in score order, so the result is deterministic and never
    worse than that grouping. Values of k above the number of distinct points are skipped. Raises
    ``ConvergenceError`` if k-means does not converge within ``max_iterations``.
    """
    ranked, num_buyers = rank_buyers(rfm_scores(transactions))
    points = ranked.select(*FEATURE_COLUMNS)
    k_values = sorted(set(k_values))
    max_k = points.distinct().limit(max(k_values)).count()
    assignment_structs = [
        struct(lit(k), ntile_from_rank(col("rank"), num_buyers, k))
        for k in k_values
        if k <= max_k
    ]
    assignments = inline(
        array(*assignment_structs).cast("array<struct<k: int, cluster_id: bigint>>")
    )
    initial_centres = _compute_centres(ranked.select(*FEATURE_COLUMNS, assignments))
    fitted_centres = kmeans.fit_centres(
        points,
        FEATURE_COLUMNS,
        initial_centres,
        max_iterations,
        tolerance,
        refill_empty=True,
        must_converge=True,
    )

    # Floating-point means depend on summation order, so round them to make reruns reproducible.
    clusterings = [
        [[round(x, 9) for x in centre] for centre in centres]
        for centres in fitted_centres.values()
    ]
    centre = col("centre")
    return kmeans.summarise_clusters(points, FEATURE_COLUMNS, clusterings).select(
        "k",
        "cluster_id",
        *(
            centre[axis].alias(name)
            for axis, name in enumerate(("centre_r", "centre_f", "centre_m"))
        ),
        col("size").alias("user_count"),
        "squared_error",
    )
