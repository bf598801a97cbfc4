import numpy as np
import pytest

from fundgauge.model import peers
from fundgauge.queries import models
from fundgauge.schemas import FEATURES
from tests.builders import bar_date, make_df
from tests.compare import run_reference_sql

SCHEMA = "fund_symbol string, date date, " + ", ".join(
    f"{name} double" for name in FEATURES
)


def generate_random_features(count):
    return np.random.default_rng(4).normal(size=(count, len(FEATURES)))


def make_features_df(spark, values):
    return make_df(
        spark,
        SCHEMA,
        [(f"F{n:05}", bar_date(1), *v) for n, v in enumerate(values.tolist())],
    )


def standardize(values):
    has_variance = values.min(axis=0) < values.max(axis=0)
    return (
        has_variance
        * (values - values.mean(axis=0))
        / np.where(has_variance, values.std(axis=0), 1)
    )


def load_sample_features(folder):
    features_pdf = (
        run_reference_sql("latest_complete_row", folder)
        .to_pandas()
        .sort_values("fund_symbol")
    )
    return features_pdf[list(FEATURES)].to_numpy()


def assert_valid_clusters(result_df, values):
    actual = result_df.toPandas().sort_values("fund_symbol")
    points = standardize(values)
    cluster_ids = actual.cluster_no.to_numpy()
    num_clusters = min(5, len(np.unique(points, axis=0)))
    assert list(actual.cluster_no.unique()) == list(range(num_clusters))
    assert list(actual.cluster_funds) == list(np.bincount(cluster_ids)[cluster_ids])
    centroids = np.stack(
        [
            points[cluster_ids == cluster_id].mean(axis=0)
            for cluster_id in range(num_clusters)
        ]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(points)), cluster_ids]
    assert list(actual.distance) == pytest.approx(assigned_distances, abs=1e-9)
    assert (distances.argmin(axis=1) == cluster_ids).mean() >= 0.95


def recall(result_df, values):
    actual = result_df.toPandas().sort_values(["fund_symbol", "position"])
    points = standardize(values)
    k = min(5, len(points) - 1)
    assert list(actual.position) == list(range(1, k + 1)) * len(points)
    assert actual.equals(
        actual.sort_values(["fund_symbol", "distance", "similar_symbol"])
    )
    assert not actual.duplicated(["fund_symbol", "similar_symbol"]).any()
    fund_idx, neighbour_idx = actual.fund_symbol.unique().searchsorted(
        [actual.fund_symbol, actual.similar_symbol]
    )
    distances = np.stack([np.linalg.norm(points - point, axis=1) for point in points])
    np.fill_diagonal(distances, np.inf)
    assert list(actual.distance) == pytest.approx(
        distances[fund_idx, neighbour_idx], abs=1e-9
    )
    return (
        distances[fund_idx, neighbour_idx] <= np.sort(distances)[fund_idx, k - 1]
    ).mean()


def test_sample_fund_clusters_are_valid(spark, small):
    assert_valid_clusters(
        models.fund_clusters(spark, small), load_sample_features(small)
    )


@pytest.mark.parametrize(
    "copies", [[1], [4, 1, 2], [300, 1, 1, 1, 1], [300, 200, 1, 1, 1, 1]]
)
def test_duplicate_points_share_a_cluster_and_no_cluster_is_empty(spark, copies):
    values = generate_random_features(len(copies)).repeat(copies, axis=0)
    assert_valid_clusters(peers.fund_clusters(make_features_df(spark, values)), values)


def test_points_too_close_for_kmeans_get_separate_clusters(spark):
    values = generate_random_features(2).repeat([1, 4], axis=0)
    values[1:, 0] += np.arange(4) * 1e-13
    actual = peers.fund_clusters(make_features_df(spark, values)).toPandas()
    assert sorted(actual.cluster_no) == [0, 1, 2, 3, 4]


def test_neighbours_within_one_block_are_exact(spark, small):
    assert (
        recall(models.similar_funds_approx(spark, small), load_sample_features(small))
        == 1
    )


def test_similar_funds_query_has_high_recall_across_several_blocks(spark, small):
    result_df = models.similar_funds_approx(spark, small, block_funds=24)
    assert (
        len(load_sample_features(small)) > 3 * 24
        and recall(result_df, load_sample_features(small)) >= 0.9
    )


def test_neighbour_search_has_high_recall_across_many_blocks(spark):
    values = generate_random_features(3000)
    values[:, 3] = 0.1
    values[:1000] = values[0]
    assert (
        recall(
            peers.find_similar_funds(make_features_df(spark, values), block_funds=256),
            values,
        )
        >= 0.95
    )


def test_returns_all_other_funds_when_fewer_than_k_exist(spark):
    assert (
        recall(
            peers.find_similar_funds(
                make_features_df(spark, generate_random_features(3))
            ),
            generate_random_features(3),
        )
        == 1
    )
    assert (
        peers.find_similar_funds(
            make_features_df(spark, generate_random_features(1))
        ).count()
        == 0
    )
