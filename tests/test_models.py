"""Tests for k-means against a NumPy reference implementation, and for the repurchase model on a holdout period."""

import json

import numpy as np
import pytest

from marketmill import schemas
from marketmill.errors import ConvergenceError, UnreadableInputError
from marketmill.jobs.features import score_repurchase, train_repurchase_model
from marketmill.operators import kmeans
from marketmill.plans import clusters, repurchase
from marketmill.queries import buyers, expand_sql, load_sql_definition
from marketmill.sources.parquet import read_table
from tests.support.compare import (
    assert_same_rows,
    get_data_dir,
    rows_of,
    fetch_sql_rows,
)
from tests.support.rows import days_ago, make_df, order


def _load_ranked_points(data_dir: str) -> tuple[list[str], np.ndarray]:
    sql = expand_sql("""
        SELECT user_id, r_scaled, f_scaled, m_scaled
        FROM (${buyer_rfm_zscores})
        ORDER BY round(rfm_score, 9) DESC, user_id
    """)
    rows = fetch_sql_rows(data_dir, sql)
    return [row[0] for row in rows], np.array([row[1:] for row in rows])


def _find_nearest_centroids(
    points: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    return squared_distances.argmin(axis=1), squared_distances.min(axis=1)


def _within_cluster_sse(groups) -> float:
    return sum(
        ((group - group.mean(axis=0)) ** 2).sum() for group in groups if len(group)
    )


def test_rfm_kmeans_matches_twenty_lloyd_iterations(spark, data_dir):
    user_ids, points = _load_ranked_points(data_dir)
    quartiles = np.array_split(points, 4)
    initial_assignments = np.repeat(range(4), list(map(len, quartiles)))
    centroids = np.array([quartile.mean(axis=0) for quartile in quartiles])
    for _ in range(20):
        assignments, _ = _find_nearest_centroids(points, centroids)
        for cluster_id in set(assignments):
            centroids[cluster_id] = points[assignments == cluster_id].mean(axis=0)
    assignments, squared_distances = _find_nearest_centroids(points, centroids)
    centroid_ranks = np.argsort(np.argsort(centroids @ [1, -1, -1], kind="stable"))
    labels = [schemas.BUYER_SEGMENTS[rank] for rank in centroid_ranks[assignments]]
    expected = list(
        zip(
            user_ids,
            initial_assignments.tolist(),
            assignments.tolist(),
            np.sqrt(squared_distances).tolist(),
            labels,
        )
    )
    assert_same_rows(rows_of(buyers.rfm_kmeans(spark, data_dir)), expected)


def test_kmeans_converges_and_beats_quantile_baseline_for_every_k(spark, data_dir):
    _, points = _load_ranked_points(data_dir)
    results = np.array(
        sorted(rows_of(buyers.rfm_cluster_count_search(spark, data_dir)))
    )
    assert results[:, :2].tolist() == [
        [k, cluster_id] for k in range(2, 9) for cluster_id in range(k)
    ]
    for k in range(2, 9):
        rows = results[results[:, 0] == k]
        assignments, squared_distances = _find_nearest_centroids(points, rows[:, 2:5])
        assert rows[:, 5].tolist() == np.bincount(assignments, minlength=k).tolist()
        assert rows[:, 6] == pytest.approx(
            np.bincount(assignments, squared_distances, minlength=k)
        )
        assert (
            _within_cluster_sse(
                points[assignments == cluster_id] for cluster_id in range(k)
            )
            >= 0.99 * squared_distances.sum()
        )
        assert squared_distances.sum() <= _within_cluster_sse(np.array_split(points, k))


def test_cluster_search_is_independent_of_partitioning(spark, awkward_dir):
    orders_df = read_table(spark, awkward_dir, "transactions")
    assert_same_rows(
        *(
            rows_of(clusters.compare_cluster_counts(df, [3]))
            for df in (orders_df, orders_df.repartition(5))
        )
    )


@pytest.mark.parametrize(
    ("amounts", "counts"), [([], set()), ([5, 5], set()), ([1] * 9 + [2, 3], {2, 3})]
)
def test_cluster_count_never_exceeds_distinct_points(spark, amounts, counts):
    rows = [
        order(buyer_id=f"b{i}", total_amount=amount) for i, amount in enumerate(amounts)
    ]
    results = clusters.compare_cluster_counts(
        make_df(spark, schemas.TRANSACTIONS, rows)
    ).collect()
    assert {row.k for row in results} == counts
    assert all(row.user_count for row in results)


def test_cluster_search_raises_when_not_converged(spark):
    orders_df = read_table(spark, get_data_dir("sf0.001"), "transactions")
    with pytest.raises(ConvergenceError, match="after 1 rounds"):
        clusters.compare_cluster_counts(orders_df, [3], max_iterations=1)


def test_kmeans_assigns_ties_to_first_centroid_and_keeps_empty_cluster_centroid(spark):
    points_df = spark.range(0, 3).selectExpr("double(id) AS x")
    assert kmeans.fit_centres(points_df, ["x"], {3: [[0.0], [2.0], [99.0]]}, 5) == {
        3: [[0.5], [2.0], [99.0]]
    }


def _roc_auc(scores: np.ndarray, labels: np.ndarray) -> float:
    return (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2


def test_reported_auc_is_exact(spark):
    scores_df = spark.range(5000, numPartitions=1).selectExpr(
        "id / 5000 AS probability", "id AS recency_days"
    )
    predictions_df = scores_df.selectExpr(
        "*", "pmod(hash(recency_days), 5000) < recency_days AS repurchased"
    )
    scores, _, labels = map(np.array, zip(*rows_of(predictions_df)))
    assert repurchase.evaluate_predictions(predictions_df)["auc"] == pytest.approx(
        _roc_auc(scores, labels), abs=1e-12
    )


def test_predictions_cover_every_buyer_known_at_cutoff(spark, data_dir):
    rows = rows_of(buyers.buyer_repurchase_model(spark, data_dir))
    assert_same_rows(
        [row[:3] for row in rows],
        fetch_sql_rows(data_dir, load_sql_definition("repurchase_outcomes")),
    )
    assert all(0 <= row[3] <= 1 for row in rows)


def test_model_beats_recency_baseline_on_holdout_and_is_saved(spark, tmp_path):
    orders_df = read_table(spark, get_data_dir("sf0.01"), "transactions")
    _, recency, labels, probabilities = map(
        np.array, zip(*rows_of(train_repurchase_model(orders_df, str(tmp_path))))
    )
    auc = _roc_auc(probabilities, labels)
    assert auc > _roc_auc(-recency, labels)
    assert abs(probabilities.mean() - labels.mean()) < 0.1
    assert json.loads((tmp_path / "quality.json").read_text())["auc"] == pytest.approx(
        auc, abs=0.005
    )
    assert score_repurchase(orders_df, str(tmp_path)).filter(
        "probability BETWEEN 0 AND 1"
    ).count() > len(probabilities)
    with pytest.raises(UnreadableInputError):
        score_repurchase(orders_df, f"{tmp_path}/absent")


def test_orders_after_cutoff_do_not_leak_into_predictions(spark, awkward_dir):
    orders_df = read_table(spark, awkward_dir, "transactions")
    cutoff = days_ago(30)

    def fit_and_predict(df):
        model = repurchase.fit(df, cutoff)
        assert model.weights
        return rows_of(repurchase.predict(df, model, cutoff).drop("repurchased"))

    assert_same_rows(
        fit_and_predict(orders_df),
        fit_and_predict(orders_df.filter(orders_df.order_date <= cutoff)),
    )


@pytest.mark.parametrize(
    ("ages", "expected"), [([], []), ([0, 40], [("b1", 10, True, 0.5)])]
)
def test_model_predicts_default_probability_with_insufficient_history(
    spark, tmp_path, ages, expected
):
    orders_df = make_df(
        spark, schemas.TRANSACTIONS, (order(order_date=days_ago(age)) for age in ages)
    )
    assert rows_of(train_repurchase_model(orders_df, str(tmp_path))) == expected
