from math import inf, nan

import numpy as np
import pytest

from fundgauge.llm import embedding_dedup, plain_sql, queries, recall_audit
from fundgauge.llm.crowds import NO_BALL
from fundgauge.llm.embedding_dedup import IndexSettings, link_embeddings
from fundgauge.llm.proximity_graph import ProximityGraph, robust_edges
from tests.builders import collect_column, make_df, collect_sorted_tuples
from tests.compare import assert_same_rows
from tests.llm.corpus import run_duckdb_query, with_clashing_columns


def make_embeddings_df(spark, rows):
    return with_clashing_columns(
        make_df(spark, "vec_id long, embedding array<double>", rows)
    )


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_vectors_at_cosine(vectors, cosine, seed):
    """Return a random vector with exactly the given cosine similarity to each unit vector."""
    noise = np.random.default_rng(seed).normal(size=vectors.shape)
    orthogonal = l2_normalize(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


@pytest.fixture(scope="module")
def cloud():
    """Return test vectors covering the main similarity patterns.

    Includes isolated vectors, pairs just above and below the threshold, transitive chains,
    exact duplicates and one large dense cluster.
    """
    base = l2_normalize(np.random.default_rng(0).normal(size=(1000, 32)))
    above = make_vectors_at_cosine(base[:200], 0.9501, 1)
    below = make_vectors_at_cosine(base[200:300], 0.9499, 2)
    cluster = make_vectors_at_cosine(base[[300] * 700], 0.98, 3)
    return np.vstack(
        [
            base,
            above,
            below,
            make_vectors_at_cosine(above[:50], 0.96, 4),
            cluster,
            base[[0, 0, 999]],
        ]
    )


def true_links(vectors):
    return (vectors @ vectors.T >= 0.95).sum(axis=1) - 1


def test_graph_is_sparse_and_search_from_medoid_finds_neighbors_of_unseen_queries():
    points = l2_normalize(np.random.default_rng(5).normal(size=(1000, 32)))
    sources, targets = robust_edges(points, degree=16, alpha=1.2)
    assert len(sources) <= 2 * 16 * len(points)
    graph = ProximityGraph(points, np.bincount(sources), targets)
    assert (
        graph.in_range(make_vectors_at_cosine(points, 0.96, 6), 0.95, beam=8, own=False)
        .diagonal()
        .mean()
        > 0.97
    )


def test_small_shards_and_split_blocks_have_high_recall_and_no_false_positives(
    spark, cloud
):
    settings = IndexSettings(shard_size=256, block_size=400, fan_out=5)
    result = link_embeddings(
        make_embeddings_df(spark, enumerate((3 * cloud).tolist())), settings=settings
    )
    actual = result.vectors.orderBy("vec_id").toPandas()
    expected = true_links(cloud)
    assert (actual.n_links <= expected).all()
    assert actual.n_links[expected > 9].sum() >= 0.999 * expected[expected > 9].sum()
    assert actual.n_links[expected <= 9].sum() >= 0.97 * expected[expected <= 9].sum()
    assert result.recall == pytest.approx((actual.n_links / expected).mean(), abs=0.005)
    assert set(actual.component_id[1350:2050]) == {300}


def test_dense_cluster_skips_pairwise_comparison_but_links_to_outside_neighbors(
    spark, monkeypatch
):
    base = l2_normalize(np.random.default_rng(7).normal(size=(300, 32)))
    vectors = np.vstack(
        [
            base,
            make_vectors_at_cosine(base[[0] * 3000], 0.995, 8),
            make_vectors_at_cosine(base[[0] * 40], 0.955, 9),
        ]
    )
    original_summarise = embedding_dedup._summarise

    def summarise_with_ball_check(tile, left, right):
        assert NO_BALL in tile["ball"].to_pylist()
        return original_summarise(tile, left, right)

    monkeypatch.setattr(embedding_dedup, "_summarise", summarise_with_ball_check)
    embeddings_df = make_embeddings_df(spark, enumerate(vectors.tolist()))
    result_df = link_embeddings(
        embeddings_df, settings=IndexSettings(block_size=400, audit_sample=0)
    ).vectors
    assert collect_column(result_df, "n_links", "vec_id") == list(true_links(vectors))
    assert result_df.where("kept").count() == 300


def test_link_missed_by_first_shard_is_counted_once(spark, cloud, monkeypatch):
    original_graph = embedding_dedup._graph

    def assign_to_three_shards(nodes_df, *_):
        return nodes_df.selectExpr("node", "explode(array(1L, 2L, 3L)) AS shard")

    def build_graph_without_first_shard_edges(block):
        graph = original_graph(block)
        if block["shard"][0].as_py() == 1:
            graph.degrees[:] = 0
        return graph

    monkeypatch.setattr(embedding_dedup, "_shards", assign_to_three_shards)
    monkeypatch.setattr(
        embedding_dedup, "_graph", build_graph_without_first_shard_edges
    )
    embeddings_df = make_embeddings_df(spark, list(enumerate(cloud.tolist()))[::10])
    result = link_embeddings(embeddings_df, settings=IndexSettings(block_size=80))
    assert_same_rows(
        result.vectors,
        run_duckdb_query(plain_sql.EMBEDDING_DEDUP, embeddings=embeddings_df),
    )


def test_failed_recall_audit_retries_with_wider_search(spark, cloud, caplog):
    caplog.set_level("INFO", "fundgauge.llm.embedding_dedup")
    embeddings_df = make_embeddings_df(spark, enumerate(cloud[:1200].tolist()))
    result = link_embeddings(
        embeddings_df, settings=IndexSettings(overlap=1, shard_size=128)
    )
    assert len(caplog.records) > 1
    link_count = result.vectors.toPandas().n_links.sum()
    assert link_count / true_links(cloud[:1200]).sum() == pytest.approx(result.recall)
    assert result.recall >= 0.98


@pytest.mark.parametrize("count", [1000, 4000])
def test_audit_of_table_without_links_uses_single_scan_and_synthetic_probes(
    spark, monkeypatch, count
):
    sample_sizes = []
    original_scan = recall_audit._true_links
    monkeypatch.setattr(
        recall_audit,
        "_true_links",
        lambda *args: sample_sizes.append(len(args[1])) or original_scan(*args),
    )
    embeddings_df = make_embeddings_df(
        spark, enumerate(np.random.default_rng(1).normal(size=(count, 32)).tolist())
    )
    result = link_embeddings(
        embeddings_df, settings=IndexSettings(audit_sample=300, audit_probes=200)
    )
    assert sample_sizes == [300]
    assert result.recall == result.planted_recall >= 0.98
    assert collect_sorted_tuples(result.vectors) == [
        (n, 0, n, True) for n in range(count)
    ]


def test_broken_search_fails_audit_even_without_true_links(spark, monkeypatch):
    monkeypatch.setattr(
        embedding_dedup, "robust_edges", lambda *_: np.zeros((2, 0), int)
    )
    with pytest.raises(RuntimeError, match="recall of only 0.0"):
        link_embeddings(make_embeddings_df(spark, enumerate(np.eye(40).tolist())))


def test_query_matches_reference_sql_with_and_without_links(
    spark, cloud, small, tmp_path
):
    near_duplicates_df = make_embeddings_df(spark, list(enumerate(cloud.tolist()))[::5])
    near_duplicates_df.write.parquet(str(tmp_path / "embeddings.parquet"))
    for input_dir in (str(tmp_path), small):
        embeddings_df = queries.read_table(spark, input_dir, "embeddings")
        expected = run_duckdb_query(plain_sql.EMBEDDING_DEDUP, embeddings=embeddings_df)
        assert_same_rows(queries.embedding_dedup(spark, input_dir), expected)


def test_edge_case_rows(spark):
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [1.0, nan], [1.0, inf]]
    rows = [(20, [1e300, 1e300]), (21, [1e-300, 1.1e-300]), (21, [1e-300, 1.1e-300])]
    rows += [(None, [2.0, 2.0]), (22, [1.0, 1.0, 0.0]), (23, [-1.0, -1.0])]
    result = link_embeddings(
        make_embeddings_df(spark, [*enumerate(invalid_vectors * 2), *rows])
    )
    assert collect_sorted_tuples(result.vectors) == [
        (None, 3, 20, False),
        *((n, 0, n, True) for n in range(12)),
        (20, 3, 20, True),
        *[(21, 3, 20, False)] * 2,
        (22, 0, 22, True),
        (23, 0, 23, True),
    ]


def test_single_precision_vectors_are_compared_in_double_precision(spark):
    base = l2_normalize(np.random.default_rng(10).normal(size=(200, 32)))
    # Rounding to float32 puts each pair's similarity slightly above or below the threshold.
    float32_vectors = np.vstack([base, make_vectors_at_cosine(base, 0.95, 11)]).astype(
        np.float32
    )
    expected = true_links(l2_normalize(float32_vectors.astype(np.float64)))
    assert 100 < expected.sum() < 300
    invalid_vectors = [[1.0, nan], [-inf, 1.0], [-0.0, 0.0], [None, 1.0]] * 2
    rows = enumerate(float32_vectors.tolist() + invalid_vectors)
    result_df = link_embeddings(
        make_df(spark, "vec_id long, embedding array<float>", rows)
    ).vectors
    assert collect_column(result_df, "n_links", "vec_id") == [
        *expected,
        *[0] * len(invalid_vectors),
    ]


def test_empty_table(spark):
    assert link_embeddings(make_embeddings_df(spark, [])).vectors.collect() == []
