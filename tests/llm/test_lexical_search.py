import math
import re
from collections import Counter
from random import Random

import numpy as np
import pytest

from fundgauge.llm import dual_tree, plain_sql, queries
from fundgauge.llm.dual_tree import TopKSearch, build_tree_levels
from fundgauge.llm.lexical_search import Bm25Params, search
from tests.builders import make_df, collect_sorted_tuples
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    make_documents_df,
    prose,
    run_duckdb_query,
    with_clashing_columns,
    words,
)


def make_items_df(spark, rows):
    return with_clashing_columns(make_df(spark, "item_id long, text string", rows))


def tokenize_terms(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_bm25(docs, items, k=10, k1=8, b=90):
    """Score every document against every item with BM25 and return the top k per item."""
    doc_term_counts = [
        (doc_id, Counter(tokenize_terms(text)))
        for doc_id, text in docs
        if tokenize_terms(text)
    ]
    doc_freqs = Counter(term for _, counts in doc_term_counts for term in counts)
    total_terms = sum(counts.total() for _, counts in doc_term_counts)
    results = []
    for item_id in {item_id for item_id, _ in items}:
        query_terms = {
            term
            for other_id, text in items
            if other_id == item_id
            for term in tokenize_terms(text)
        }
        scores = []
        for doc_id, counts in doc_term_counts:
            length_norm = (
                100 - b + b * counts.total() * len(doc_term_counts) // total_terms
            )
            score = sum(
                math.floor(
                    1000
                    * math.log(
                        (2 * len(doc_term_counts) + 2) / (2 * doc_freqs[term] + 1)
                    )
                )
                * (10**9 * counts[term] // (1000 * counts[term] + k1 * length_norm))
                for term in query_terms & counts.keys()
            )
            scores += [(-score, doc_id is None, doc_id or 0, doc_id)] * (score > 0)
        ranked = enumerate(sorted(scores, key=lambda hit: hit[:3])[:k], 1)
        results += [
            (item_id, rank, doc_id, -score) for rank, (score, *_, doc_id) in ranked
        ]
    return Counter(results)


def build_hierarchy(vectors):
    row_indices, col_indices = np.nonzero(vectors)
    return build_tree_levels(
        np.bincount(row_indices), col_indices, vectors[row_indices, col_indices]
    )


@pytest.mark.parametrize("portion", [50, dual_tree.PORTION])
def test_dual_tree_prunes_most_pairs_and_returns_exact_top_k(monkeypatch, portion):
    monkeypatch.setattr(dual_tree, "PORTION", portion)
    rng = np.random.default_rng(0)

    def make_topic_vectors(count):
        topic_mask = np.arange(80) // 10 == (np.arange(count) * 8 // count)[:, None]
        return rng.integers(1, 99, topic_mask.shape) * topic_mask + (
            rng.random(topic_mask.shape) < 0.1
        )

    items = make_topic_vectors(37)
    docs = make_topic_vectors(1500)
    searcher = TopKSearch(build_hierarchy(items), k=5)
    for doc_ids in np.arange(1500).reshape(-1, 3).T:
        searcher.visit(
            build_hierarchy(docs[doc_ids]), np.zeros(len(doc_ids), bool), doc_ids
        )
    expected = np.argsort(-items @ docs.T, axis=1, stable=True)[:, :5]
    assert (searcher.best["id"] == expected).all()
    assert searcher.scored_pairs < 0.5 * len(items) * len(docs)


def test_query_matches_reference_sql(spark, small):
    tables = {
        name: queries.read_table(spark, small, name)
        for name in ("documents", "benchmark")
    }
    expected = run_duckdb_query(plain_sql.LEXICAL_SEARCH, **tables)
    assert_same_rows(queries.lexical_search(spark, small), expected)


def test_matches_brute_force_with_batched_items_small_trees_and_many_ties(spark):
    rng, vocabulary = Random(1), words(1, 300)

    def random_text(max_words):
        zipf_weights = [1 / rank for rank in range(1, 301)]
        return " ".join(
            rng.choices(vocabulary, zipf_weights, k=rng.randint(0, max_words))
        )

    duplicate_text = random_text(40)
    docs = [(-n, random_text(90) if n % 3 else duplicate_text) for n in range(900)]
    items = [(n, random_text(12)) for n in range(40)] + [(40, duplicate_text)]
    options = {
        "k": 7,
        "bm25": Bm25Params(12, 75),
        "batch_bytes": 3000,
        "docs_per_tree": 50,
    }
    result_df = search(
        make_documents_df(spark, docs), make_items_df(spark, items), **options
    )
    assert Counter(collect_sorted_tuples(result_df)) == brute_force_bm25(
        docs, items, 7, 12, 75
    )


def test_handles_edge_case_rows(spark):
    long_text = prose(1, 200_000)
    docs = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, "Été a_B"),
        (4, "Été a_B"),
        (None, "Été a_B"),
    ]
    docs += [(5, "été\xa0a 9"), (6, f"{long_text} end"), (2**63 - 1, "Été a-b")]
    items = [
        (1, None),
        (2, ""),
        (3, "absent"),
        (4, "b B b"),
        (5, "END"),
        (5, "9"),
        (5, "9"),
    ]
    items += [(None, "Été"), (6, long_text)]
    actual = collect_sorted_tuples(
        search(make_documents_df(spark, docs), make_items_df(spark, items))
    )
    assert Counter(actual) == brute_force_bm25(docs, items)
    assert [doc_id for item_id, _, doc_id, _ in actual if item_id == 4] == [
        4,
        4,
        2**63 - 1,
        None,
    ]


def test_term_in_every_document_of_large_corpus_scores_zero(spark):
    docs_df = make_documents_df(spark, [(n, "same") for n in range(600)])
    assert search(docs_df, make_items_df(spark, [(1, "same")])).collect() == []


def test_handles_empty_tables(spark):
    assert (
        search(make_documents_df(spark, []), make_items_df(spark, [(1, "a")])).collect()
        == []
    )
    assert (
        search(make_documents_df(spark, [(1, "a")]), make_items_df(spark, [])).collect()
        == []
    )
