import pytest

from fundgauge.llm import linking, plain_sql, queries
from fundgauge.llm.near_dedup import (
    drop_near_duplicates,
    min_sketch_overlap,
    find_near_duplicates,
)
from tests.builders import collect_sorted_tuples
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    brute_force_components,
    make_documents_df,
    replace_random_words,
    prose,
    shingles,
    similar,
    run_duckdb_query,
    words,
)


def assert_matches_brute_force(spark, texts, **options):
    shingle_sets = dict(enumerate(map(shingles, texts)))
    expected = [
        (doc_id, len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in brute_force_components(shingle_sets, similar).items()
    ]
    result_df = find_near_duplicates(
        make_documents_df(spark, enumerate(texts)), **options
    )
    assert collect_sorted_tuples(result_df.drop("row_key")) == expected
    return len({row[2] for row in expected})


def test_query_matches_reference_sql(spark, small):
    docs_df = queries.read_table(spark, small, "documents")
    assert_same_rows(
        queries.near_dedup(spark, small),
        run_duckdb_query(plain_sql.NEAR_DEDUP, documents=docs_df),
    )


def test_links_pairs_at_threshold_but_not_below(spark):
    texts = []
    for quarter in range(1, 121):
        at_threshold = words(quarter, 4 * quarter + 4)
        below_threshold = words(1000 + quarter, 4 * quarter + 4)
        texts += map(
            " ".join,
            (
                at_threshold,
                at_threshold[:-quarter],
                below_threshold,
                below_threshold[: -quarter - 1],
            ),
        )
    assert assert_matches_brute_force(spark, texts) == 3 * 120


def test_sparse_cluster_split_across_blocks_keeps_all_links(spark):
    base_words = words(1, 120)
    shared_prefix = prose(2, 40)
    cluster = [
        replace_random_words(base_words, seed, 1 + seed % 6) for seed in range(150)
    ]
    # Each of these can link to the cluster only through the one text it extends.
    extended_texts = [f"{cluster[n]} {prose(100 + n, 30)}" for n in range(0, 150, 7)]
    unrelated_texts = [
        f"{shared_prefix} {prose(300 + n, 3 + n % 20)}" for n in range(80)
    ]
    assert (
        20
        < assert_matches_brute_force(
            spark, cluster + extended_texts + unrelated_texts, block=16
        )
        < 200
    )


def test_dense_cluster_skips_tiling(spark, monkeypatch):
    monkeypatch.setattr(linking, "_rim_tiles", pytest.fail)
    cluster = [replace_random_words(words(1, 300), seed, 1) for seed in range(400)]
    assert assert_matches_brute_force(spark, cluster, block=32) == 1


def test_templated_texts_skip_tiling(spark, monkeypatch):
    monkeypatch.setattr(linking, "_rim_tiles", pytest.fail)
    # No two templated texts are similar, but the shorter ones are similar to the template itself.
    template = prose(1, 124)
    templated_texts = [f"{template} {prose(10 + n, 25 + n % 32)}" for n in range(320)]
    assert (
        assert_matches_brute_force(spark, [*templated_texts, template], block=16)
        == 1 + 160
    )


def test_overlapping_chunks_scale_linearly(spark, monkeypatch):
    monkeypatch.setattr(linking, "_rim_tiles", pytest.fail)
    row_counts = []
    original_classify = linking._classify

    def classify_spy(tiles_df, *args, **kwargs):
        row_counts[-1] += tiles_df.count()
        return original_classify(tiles_df, *args, **kwargs)

    monkeypatch.setattr(linking, "_classify", classify_spy)
    for num_chunks in (300, 1200):
        row_counts.append(0)
        # Adjacent chunks have a similarity of 0.67; only the last chunk is a near duplicate.
        tokens = words(1, 20 * num_chunks + 104)
        chunks = [
            " ".join(tokens[start : start + 104])
            for start in [*range(0, 20 * num_chunks, 20), 41]
        ]
        assert assert_matches_brute_force(spark, chunks, block=64) == num_chunks
    assert row_counts[1] < 4.4 * row_counts[0]


def test_two_clusters_just_below_threshold_skip_tiling(spark, monkeypatch):
    monkeypatch.setattr(linking, "_rim_tiles", pytest.fail)
    versions = [words(1, 240) + words(seed, 60) for seed in (2, 3)]
    texts = [replace_random_words(versions[seed % 2], seed, 1) for seed in range(600)]
    assert assert_matches_brute_force(spark, texts, block=32) == 2


def test_handles_edge_case_rows(spark):
    long_doc_words = words(3, 150_000)
    rows = [(1, None), (2, ""), (3, " \n"), (4, "One TWO"), (5, "one\ttwo ")]
    rows += [(6, "Été"), (7, "été")]
    rows += [
        (8, " ".join(long_doc_words)),
        (9, replace_random_words(long_doc_words, 1, 99)),
        (4, "One TWO"),
        (None, "one two"),
    ]
    docs_df = make_documents_df(spark, [*rows, (None, "nameless")])
    assert collect_sorted_tuples(
        find_near_duplicates(docs_df), "doc_id", "component_id", "kept"
    ) == [
        (None, None, True),
        (None, 4, False),
        *((doc_id, doc_id, True) for doc_id in (1, 2, 3, 4, 4)),
        (5, 4, False),
        *((doc_id, doc_id, True) for doc_id in (6, 7, 8)),
        (9, 8, False),
    ]
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert [row[0] for row in collect_sorted_tuples(deduped_df)] == [
        None,
        1,
        2,
        3,
        4,
        6,
        7,
        8,
    ]


def test_handles_empty_table(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_lower_miss_rate_lowers_min_sketch_overlap():
    assert [
        min_sketch_overlap(64, 0.75, miss_rate) for miss_rate in (1e-3, 1e-6, 0)
    ] == [37, 30, 1]
